"""Erasure of everything held on people who asked to be forgotten, from clear
records, sealed records and raw uploads alike."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldseal.operators.envelope import unseal
from fieldseal.sources.uploads import field_named, file_lines


def person(ssn: Column) -> Column:
    """The nine digits that name a person, however they are grouped; NULL for
    placeholders and anything else."""
    digits = F.translate(ssn, " -", "")
    return F.when(digits.rlike(r"^[0-9]{9}\z") & (digits != "000000000"), digits)


def without_lines(body: Column, line_numbers: Column) -> Column:
    """``body`` without the physical lines of these ascending numbers (from 1),
    each with its line end; all other bytes stay.

    The lines between two erased ones are taken as one slice, so the work grows
    with the length of the body only.
    """
    lines = F.split(body, "(?<=\n)", -1)
    edges = F.concat(F.array(F.lit(0)), line_numbers, F.array(F.size(lines) + 1))
    stretch = lambda edge, i: F.slice(lines, edge + 1, F.coalesce(F.get(edges, i + 1) - edge - 1, F.lit(0)))
    return F.array_join(F.flatten(F.transform(edges, stretch)), "")


def erase_people(requests: DataFrame, clear: DataFrame, sealed: DataFrame, uploads: DataFrame, master_keys: DataFrame, output: str) -> DataFrame:
    """Write all three stores without the people whose ``ssn`` is in ``requests``.

    Sealed rows are found by decrypting their ssn; rows that do not open are
    kept as they are.  Upload lines are erased whatever their number of fields,
    in rejected and re-sent files too.  The new stores lie in ``output`` under
    ``clear``, ``sealed`` and ``uploads``.

    Returns one row per erased item: store, id (record_id or file_id), line_no
    (uploads only; header = 1).  The list is written first and holds no personal
    data, so a run that is cut short can be checked against it.
    """
    spark = clear.sparkSession
    asked = requests.select(person(F.col("ssn")).alias("person")).filter(F.col("person").isNotNull()).distinct()

    def found(store: str, items: DataFrame, ssn: Column, item_id: str, line_no: Column) -> DataFrame:
        named = items.select(F.lit(store).alias("store"), F.col(item_id).alias("id"), line_no.cast("int").alias("line_no"), person(ssn).alias("person"))
        return named.join(asked, "person", "left_semi").select("store", "id", "line_no").distinct()

    none = F.lit(None)
    opened = unseal(sealed.select("record_id", "ssn"), ["ssn"], master_keys)
    (
        found("cardholder_records", clear, F.col("ssn"), "record_id", none)
        .union(found("sealed_records", opened, F.col("ssn"), "record_id", none))
        .union(found("landing_files", file_lines(uploads), field_named("ssn"), "file_id", F.col("line_no")))
        .write.parquet(f"{output}/erased")
    )
    erased = spark.read.parquet(f"{output}/erased")

    for store, rows, name in (("cardholder_records", clear, "clear"), ("sealed_records", sealed, "sealed")):
        gone = erased.filter(F.col("store") == store).select(F.col("id").alias("record_id"))
        rows.join(gone, "record_id", "left_anti").select(*rows.columns).write.parquet(f"{output}/{name}")
    lines = erased.filter("store = 'landing_files'").groupBy(F.col("id").alias("file_id")).agg(F.array_sort(F.collect_list("line_no")).alias("gone"))
    rest = F.when(F.col("gone").isNull(), F.col("body")).otherwise(without_lines(F.col("body"), F.col("gone")))
    uploads.join(lines, "file_id", "left").withColumn("body", rest).select(*uploads.columns).write.parquet(f"{output}/uploads")
    return erased
