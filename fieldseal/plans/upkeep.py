"""Jobs that keep stored sealed tables in good order: recovery of damaged
cells, merging of small batch files, and the move from cells under one supplied
key to envelope cells."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldseal.functions import status as S
from fieldseal.functions.cells import cell_parts, envelope
from fieldseal.functions.codec import gcm_try_decrypt, to_base64
from fieldseal.operators.columns import decrypt_columns
from fieldseal.operators.envelope import seal, unseal
from fieldseal.operators.keyring import KeyRing, open_headers, resolve_keyring
from fieldseal.operators.lookup import lookup_join, pinned
from fieldseal.plans.common import PROTECTED, STATUS_NAMES, sealed_and_keys
from fieldseal.plans.key_audits import payload_bytes, protected_cells
from fieldseal.plans.unsealing import unsealed_with_status
from fieldseal.session import fresh_path
from fieldseal.sources.csv_files import read_csv, write_csv

BATCH_FILE_BYTES = 128 << 20


# Damaged cells -------------------------------------------------------------


def lenient_payload(part: Column) -> Column:
    """Bytes of a base64 text after dropping foreign characters and padding it
    anew; NULL when one character is left over, which holds no whole byte."""
    text = F.regexp_replace(part, "[^A-Za-z0-9+/]", "")
    padded = F.concat(text, F.repeat(F.lit("="), F.pmod(-F.length(text), F.lit(4))))
    return F.when(F.length(text) % 4 != 1, F.unbase64(padded))


def file_data_keys(sealed: DataFrame, master_keys: DataFrame) -> DataFrame:
    """``key_path, key_column, wrapped_key, data_key``: the data keys that can
    still be opened, per batch file and protected column that names them."""
    cells = protected_cells(sealed).filter(F.col("cell").isNotNull())
    named = cells.select(
        F.col("source_path").alias("key_path"), F.col("column_name").alias("key_column"), F.get(cell_parts(F.col("cell")), 0).alias("header")
    ).distinct()
    # Pinned before the filter, so that each distinct header is unwrapped once.
    ring, rows = pinned(open_headers(named.select(F.col("header").alias("wrapped_key")), master_keys))
    openable = ring.filter(F.col("data_key").isNotNull()).select("wrapped_key", "data_key")
    return lookup_join(named, openable, ["header"], ["wrapped_key"], how="inner", rows=rows).drop("header")


def salvage_cells(sealed: DataFrame, master_keys: DataFrame) -> DataFrame:
    """Every non-NULL protected cell that does not open, with a repaired cell
    where one of its parts opens under a key of the same file and column.

    Returns ``record_id, column_name, source_path, cell, status, repaired``;
    ``repaired`` is NULL for cells that are lost.  No plaintext is kept: a part
    only has to authenticate, and the cell is put together from its payload and
    the header of the key that opened it.
    """
    opened = unsealed_with_status(sealed.withColumns({f"__cell_{c}": F.col(c) for c in PROTECTED}), master_keys)
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"__cell_{c}").alias("cell"), F.col(STATUS_NAMES[c]).alias("status")) for c in PROTECTED
    ]))
    damaged = (
        opened.select("record_id", "source_path", cells.alias("c")).select("record_id", "source_path", "c.*")
        .filter(~F.col("status").isin(S.OK, S.NULL)).distinct()
    )
    tried = lookup_join(damaged, file_data_keys(sealed, master_keys), ["source_path", "column_name"], ["key_path", "key_column"])
    parts = tried.select("*", F.posexplode(cell_parts(F.col("cell"))).alias("place", "part")).withColumn("payload", lenient_payload(F.col("part")))
    found = F.when(
        gcm_try_decrypt(F.col("payload"), F.col("data_key")).isNotNull(),
        F.struct("place", "wrapped_key", to_base64(F.col("payload")).alias("payload")),
    )
    best = parts.groupBy("record_id", "column_name", "source_path", "cell", "status").agg(F.min(found).alias("best"))
    return best.withColumn("repaired", envelope(F.col("best.wrapped_key"), F.col("best.payload"))).drop("best")


def damaged_cell_salvage(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Recover damaged cells with the data keys of their batch file, write the
    sealed table with the repaired cells in place, and report every damaged
    cell with its recovered value."""
    sealed, keys = sealed_and_keys(spark, tables_dir)
    output = output or fresh_path(spark, "salvage")
    salvage_cells(sealed, keys).write.parquet(f"{output}/repairs")
    repairs = spark.read.parquet(f"{output}/repairs")
    whole = sealed
    for c in PROTECTED:
        mine = repairs.filter((F.col("column_name") == c) & F.col("repaired").isNotNull())
        side = mine.select(F.col("record_id").alias("__id"), F.col("cell").alias("__cell"), F.col("repaired").alias("__repaired"))
        whole = lookup_join(whole, side, ["record_id", c], ["__id", "__cell"]).withColumn(c, F.coalesce("__repaired", c)).select(*sealed.columns)
    whole.write.parquet(f"{output}/sealed")
    report = repairs.withColumns({"recovered": F.col("repaired").isNotNull(), "value": F.col("repaired")})
    return unseal(report, ["value"], keys, on_error="raise").select("record_id", "column_name", "source_path", "status", "recovered", "value")


# Small batch files ---------------------------------------------------------


def bundle_files(files: DataFrame, target_bytes: int) -> DataFrame:
    """Which of ``files`` (file, bytes) to merge: ``file, bundle``, where no
    bundle exceeds ``target_bytes`` and each holds two files or more.

    Files of more than 1/2, 1/4, 1/8 ... of the target form classes, of which
    1, 2, 4 ... files always fit together.  What is left over in each class is
    then merged, smallest first, with the smallest file of over half the
    target.  So if any two files fit together, some are merged.  Only names and
    sizes are shuffled.
    """
    size_class = F.least(F.floor(F.log2(F.lit(float(target_bytes)) / F.greatest("bytes", F.lit(1)))), F.lit(30)).cast("int")
    in_class = Window.partitionBy("class").orderBy("bytes", "file")
    per_bundle = F.pow(F.lit(2.0), F.col("class"))
    dealt = (
        files.filter(F.col("bytes") <= target_bytes).withColumn("class", size_class)
        .withColumn("place", F.row_number().over(in_class) - 1)
        .withColumn("group", F.floor(F.col("place") / per_bundle))
    )
    groups = dealt.groupBy("class", "group").agg(F.sum("bytes").alias("bytes"), F.count("*").alias("n"))
    left_over = (F.col("n") < F.pow(F.lit(2.0), F.col("class"))) | ((F.col("class") == 0) & (F.col("group") == 0))
    smallest_first = Window.orderBy("bytes", "class")  # over one row per class
    rest = (
        groups.filter(left_over).withColumn("filled", F.sum("bytes").over(smallest_first))
        .select("class", "group", (F.col("filled") <= target_bytes).alias("fits"))
    )
    name = F.when(F.col("fits"), "rest").otherwise(F.concat_ws("-", "class", "group"))
    named = dealt.join(rest, ["class", "group"], "left").select("file", name.alias("bundle"))
    merged = named.groupBy("bundle").agg(F.count("*").alias("n")).filter("n > 1").select("bundle")
    return named.join(merged, "bundle").select("file", "bundle")


def _rows_with_file(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    return read_csv(spark, folder, schema=schema).select(*schema.names, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes"))


def compact_batches(spark: SparkSession, folder: str, schema: T.StructType, output: str, target_bytes: int = BATCH_FILE_BYTES) -> DataFrame:
    """Merge the small CSV files under ``folder`` into files of at most
    ``target_bytes`` and return the rows of all files now in force, with
    ``compacted_file``, the file that holds each.

    Merged files are written to ``output/merged``.  Only when all of them are
    complete is the list of files they replace written to ``output/replaced``,
    so a run that is cut short changes nothing.  Replaced files are left for
    their owner to delete.
    """
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").load(folder)
    moves = bundle_files(listed.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes")), target_bytes)
    moves.write.parquet(f"{output}/planned")
    moves = spark.read.parquet(f"{output}/planned").select(F.col("file").alias("moved"), "bundle")
    rows = _rows_with_file(spark, folder, schema)
    small = lookup_join(rows.filter(F.col("bytes") <= target_bytes), moves, ["file"], ["moved"], how="inner")
    write_csv(small.select(*schema.names, "bundle").repartition("bundle"), f"{output}/merged", partition_by=["bundle"])
    moves.write.parquet(f"{output}/replaced")

    replaced = spark.read.parquet(f"{output}/replaced").select("moved")
    stayed = lookup_join(rows, replaced, ["file"], ["moved"]).filter(F.col("moved").isNull())
    current = stayed.select(*schema.names, F.col("file").alias("compacted_file"))
    if replaced.isEmpty():
        return current
    return current.union(_rows_with_file(spark, f"{output}/merged", schema).select(*schema.names, "file"))


# Cells under one supplied key ------------------------------------------------


def migrate_to_envelopes(old: DataFrame, cells: Mapping[str, str], key: bytes, ring: KeyRing, master_keys: DataFrame, output: str) -> DataFrame:
    """Move a table from cells under the supplied ``key`` to envelope cells.

    ``cells`` maps each protected column, which may still hold clear values, to
    the column of its old cells.  The new table, written to ``output``, holds
    envelope cells in the protected columns and neither clear values nor old
    cells.  An old cell that does not decrypt fails the job; the old table is
    only read, so it can be dropped once this function has returned.

    Returns record_id, the values read back through the master keys alone, and
    the payload bytes of their cells.
    """
    kept = [c for c in old.columns if c not in cells.values()]
    bare = old.drop(*cells).withColumnsRenamed({cell: column for column, cell in cells.items()})
    clear = decrypt_columns(bare, list(cells), key, strict=True).select(*kept)
    seal(clear, list(cells), ring).write.parquet(output)
    new = old.sparkSession.read.parquet(output)
    lengths = {f"__{c}_len": payload_bytes(F.col(c)).cast("int") for c in cells}
    opener = resolve_keyring(ring, list(cells), master_keys)
    return unseal(new.withColumns(lengths), list(cells), ring=opener, on_error="raise").select("record_id", *cells, *lengths)
