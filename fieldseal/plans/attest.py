"""Compact proofs of what a table held, compared from the root down.

Every record gets a digest of its rows.  Records are dealt to branches by a
digest of their id, and each branch gets a digest of what is below it, up to
one root for the whole table.  Two tables with equal roots hold the same rows,
equally often.  If the roots differ, only branches that differ are read.

A proof holds record ids and digests, no cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldseal.operators.targets import quoted, to_plaintext

#: Hex digits that name a branch on each level, from the records up to the root.
LEVELS = (6, 4, 2, 0)
BRANCH_DIGITS = 2


def row_digest(table: DataFrame) -> Column:
    """SHA-256 over all columns; NULL and empty values differ."""

    def told_apart(name: str, dtype) -> Column:
        value = to_plaintext(quoted(name), dtype)
        text = F.hex(value) if dtype.typeName() == "binary" else value
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[told_apart(f.name, f.dataType) for f in table.schema.fields]), 256)


def _joined(digests: Column) -> Column:
    return F.sha2(F.array_join(F.array_sort(F.collect_list(digests)), ","), 256)


def write_proof(table: DataFrame, output: str, id_column: str = "record_id") -> str:
    """Write the proof of ``table`` to ``output`` and return its root.

    ``records`` has a digest for each record, in the order of the tree,
    ``branches`` one for each branch, and ``root`` the root, '' for an empty table.
    Rows that share an id are one record; how often each of them occurs is part
    of its digest.
    """
    spark, record = table.sparkSession, F.col("record")
    counted = table.select(quoted(id_column).alias("record"), row_digest(table).alias("row")).groupBy("record", "row").agg(F.count("*").alias("n"))
    records = counted.groupBy("record").agg(_joined(F.concat("row", F.lit("*"), F.col("n").cast("string"))).alias("digest"))
    named = F.coalesce(record.cast("string"), F.lit("-"))
    placed = records.withColumn("place", F.substring(F.sha2(named, 256), 1, LEVELS[0]))
    ordered = placed.withColumn("branch", F.substring("place", 1, BRANCH_DIGITS)).repartitionByRange("place").sortWithinPartitions("place")
    ordered.write.parquet(f"{output}/records")

    level = spark.read.parquet(f"{output}/records").select("place", F.concat(named, F.lit("="), "digest").alias("digest"))
    for digits in LEVELS:
        level = level.groupBy(F.substring("place", 1, digits).alias("place")).agg(_joined(F.concat("place", F.lit("="), "digest")).alias("digest"))
        if digits <= BRANCH_DIGITS:
            path = f"{output}/{'branches' if digits else 'root'}"
            level.write.parquet(path)
            level = spark.read.parquet(path)
    return root_of(spark, output)


def root_of(spark: SparkSession, proof: str) -> str:
    root = spark.read.parquet(f"{proof}/root").first()
    return root.digest if root else ""


def changed_records(spark: SparkSession, earlier: str, later: str) -> DataFrame:
    """record_id and change for every record by which two proofs differ:
    'removed', 'added', or 'altered' if it has other values or occurs more or
    less often.  The scan skips stretches that hold only branches with equal digests."""
    differing: list[str] = []
    if root_of(spark, earlier) != root_of(spark, later):
        sides = [spark.read.parquet(f"{proof}/branches") for proof in (earlier, later)]
        unequal = sides[0].exceptAll(sides[1]).union(sides[1].exceptAll(sides[0]))
        differing = [r.place for r in unequal.select("place").distinct().collect()]
    a, b = (spark.read.parquet(f"{proof}/records").filter(F.col("branch").isin(differing)).select("record", "digest").alias(name) for proof, name in ((earlier, "a"), (later, "b")))
    change = F.when(F.col("b.digest").isNull(), "removed").when(F.col("a.digest").isNull(), "added").otherwise("altered")
    joined = a.join(b, F.col("a.record").eqNullSafe(F.col("b.record")), "full").filter(~F.col("a.digest").eqNullSafe(F.col("b.digest")))
    return joined.select(F.coalesce("a.record", "b.record").alias("record_id"), change.alias("change"))
