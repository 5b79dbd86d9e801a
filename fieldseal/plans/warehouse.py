"""Jobs that store and load tables: CSV folders that read back exactly,
declared tables loaded from sealed CSV batches, SQL decryption and merges of
newly sealed records into a sealed table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldseal.operators.envelope import seal, unseal
from fieldseal.operators.keyring import KeyRing, generate_keyring, headers_in, open_headers, resolve_keyring
from fieldseal.operators.lookup import lookup_join
from fieldseal.operators.sql_function import register_decrypt_function, register_live_decrypt_function
from fieldseal.plans.common import PROTECTED, sealed_and_keys, spread, table
from fieldseal.session import fresh_name, fresh_path
from fieldseal.sources.csv_files import read_csv, write_csv
from fieldseal.sources.warehouse import create_table, load_table, read_positional

KEY_ID = "mk-pci-2025"
LOADED_COLUMNS = ("first_last_name", "ssn", "credit_card_number")


def roundtrip_csv(spark: SparkSession, df: DataFrame, output: str) -> DataFrame:
    """Write ``df`` as a CSV folder with headers, replacing earlier output, and
    read it back with ``df``'s own schema."""
    write_csv(df, output, mode="overwrite")
    return read_csv(spark, output, schema=df.schema)


def csv_sink(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The clear records written to a CSV folder and read back typed."""
    clear = spread(table(spark, tables_dir, "cardholder_records"))
    return roundtrip_csv(spark, clear, output or fresh_path(spark, "clear_csv"))


def sealed_csv_export(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The sealed table exported to a CSV folder and read back unchanged."""
    sealed = table(spark, tables_dir, "sealed_records")
    return roundtrip_csv(spark, sealed, output or fresh_path(spark, "sealed_csv"))


def export_batches(sealed: DataFrame, output: str) -> DataFrame:
    """Write the loaded columns as one CSV file per ``source_path`` (with header)
    under ``output/file=<sha256 of path>``; returns ``source_path, file_key``."""
    keyed = sealed.withColumn("file", F.sha2(F.col("source_path"), 256))
    write_csv(
        keyed.select("file", *LOADED_COLUMNS).repartition("file"),
        output,
        partition_by=["file"],
    )
    return keyed.select("source_path", "file").distinct()


def load_batches(spark: SparkSession, tables_dir: str, output: str) -> tuple[str, DataFrame]:
    """Declare a table, export sealed batches as CSV and append them by
    position; returns the table name and per-path loaded and rejected counts."""
    sealed = table(spark, tables_dir, "sealed_records")
    names = export_batches(sealed, f"{output}/batches")
    name = fresh_name("sealed_load")
    create_table(spark, name, location=f"{output}/table")
    rows = read_positional(spark, f"{output}/batches", len(LOADED_COLUMNS))
    rows = rows.withColumn("file", F.regexp_extract("file_path", "file=([0-9a-f]+)", 1))
    report = load_table(spark, name, rows.drop("file_path").withColumnRenamed("file", "file_path"))
    names = names.withColumnRenamed("file", "__file")
    report = lookup_join(report, names, ["file_path"], ["__file"], how="inner").select(
        "source_path", "loaded", "rejected"
    )
    return name, report


def table_load(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Loaded and rejected rows per sealed batch file."""
    _, report = load_batches(spark, tables_dir, output or fresh_path(spark, "table_load"))
    return report


DECRYPT_QUERY = (
    "SELECT first_last_name, decrypt_column(ssn) AS decrypted_ssn, "
    "decrypt_column(credit_card_number) AS decrypted_credit_card_number FROM {table}"
)


def load_and_query_sealed(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Load sealed batches into a declared table and read names with decrypted
    SSN and card number through the SQL function ``decrypt_column``."""
    output = output or fresh_path(spark, "load_and_query")
    name, report = load_batches(spark, tables_dir, output)
    report.write.parquet(f"{output}/load_report")
    keys = table(spark, tables_dir, "master_keys")
    loaded = spark.table(name)
    register_decrypt_function(spark, resolve_keyring(loaded, PROTECTED, keys), fresh_name("key_ring"))
    return spark.sql(DECRYPT_QUERY.format(table=name))


def sql_decrypt_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names beside decrypted SSN and card number from plain SQL, failures as text."""
    sealed, keys = sealed_and_keys(spark, tables_dir)
    view = fresh_name("sealed")
    sealed.createOrReplaceTempView(view)
    register_decrypt_function(spark, resolve_keyring(sealed, PROTECTED, keys), fresh_name("key_ring"))
    return spark.sql(DECRYPT_QUERY.format(table=view))


def sql_function_live_keys(
    spark: SparkSession, tables_dir: str, withdrawn: str = "mk-pci-2024", output: str | None = None
) -> DataFrame:
    """A decrypt function that consults the key store at query time.

    The same SQL query runs twice: with every master key in the store, and
    after ``withdrawn`` is taken out of it.  Each run's rows are stored and the
    two are returned side by side (``key_store``), so cells under the withdrawn
    key read 'Failed to decrypt DEK' in the second run.
    """
    sealed, keys = sealed_and_keys(spark, tables_dir)
    output = output or fresh_path(spark, "live_keys")
    view, store, fn = fresh_name("sealed"), fresh_name("key_store"), fresh_name("decrypt_live")
    sealed.createOrReplaceTempView(view)
    keys.select("key_id", "master_key").createOrReplaceTempView(store)
    register_live_decrypt_function(spark, view, list(PROTECTED), store, fresh_name("live_ring"), fn)
    query = (
        f"SELECT '{{state}}' AS key_store, record_id, first_last_name, {fn}(ssn) AS decrypted_ssn, "
        f"{fn}(credit_card_number) AS decrypted_credit_card_number FROM {view}"
    )
    spark.sql(query.format(state="all keys")).write.parquet(f"{output}/all_keys")
    keys.filter(F.col("key_id") != F.lit(withdrawn)).select("key_id", "master_key").createOrReplaceTempView(store)
    spark.sql(query.format(state=f"{withdrawn} withdrawn")).write.parquet(f"{output}/withdrawn")
    return spark.read.parquet(f"{output}/all_keys").unionByName(spark.read.parquet(f"{output}/withdrawn"))


def upsert_by_key(
    spark: SparkSession,
    target: str,
    updates: DataFrame,
    key: str,
    staging: str,
    prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Merge ``updates`` into catalog table ``target`` by ``key``.

    Update rows replace target rows with the same key or are inserted; target
    rows without an update are kept.  Repeated update rows for one key are one
    row, which ``prepare`` then brings into the form of the target.  The merged
    rows are staged with their ``action`` and then written over the target, so
    the target holds each key once.  Returns the staged rows.
    """
    current = spark.table(target)
    cols = current.columns
    incoming = prepare(updates.select(*cols).dropDuplicates([key]))
    old = current.select(*[F.col(c).alias(f"__old_{c}") for c in cols])
    new = incoming.select(*[F.col(c).alias(f"__new_{c}") for c in cols])
    merged = old.join(new, F.col(f"__old_{key}") == F.col(f"__new_{key}"), "full_outer")
    has_old, has_new = F.col(f"__old_{key}").isNotNull(), F.col(f"__new_{key}").isNotNull()
    out = merged.select(
        *[F.when(has_new, F.col(f"__new_{c}")).otherwise(F.col(f"__old_{c}")).alias(c) for c in cols],
        F.when(has_new & has_old, "updated").when(has_new, "inserted").otherwise("kept").alias("action"),
    )
    out.write.parquet(staging)
    staged = spark.read.parquet(staging)
    staged.select(*cols).write.insertInto(target, overwrite=True)
    return staged


def upsert_sealed_by_record(
    spark: SparkSession, target_rows: DataFrame, updates: DataFrame, master_keys: DataFrame, ring: KeyRing, output: str | None = None
) -> DataFrame:
    """Seal ``updates`` under ``ring``, merge them into a sealed table made from
    ``target_rows`` (already sealed) by record_id, and return the merged table
    decrypted with the action per record."""
    output = output or fresh_path(spark, "upsert")
    name = fresh_name("sealed_target")
    cols = target_rows.columns
    target_rows.write.option("path", f"{output}/table").saveAsTable(name)
    # Records are sealed once repeats are gone: clear rows are a fraction of the size to sort and shuffle.
    staged = upsert_by_key(
        spark, name, updates.select(*cols), "record_id", f"{output}/staging", prepare=lambda rows: seal(rows, PROTECTED, ring)
    )
    # New cells bear the headers of ``ring``, so only kept records are searched for others.
    kept = headers_in(staged.filter(F.col("action") == "kept"), PROTECTED).select("wrapped_key")
    headers = kept.union(ring.frame.select("wrapped_key"))
    opened = unseal(staged, PROTECTED, ring=open_headers(headers, master_keys))
    return opened.select("record_id", "first_last_name", "ssn", "credit_card_number", "action")


def fresh_ring(spark: SparkSession, master_keys: DataFrame, key_id: str = KEY_ID) -> KeyRing:
    return generate_keyring(spark, master_keys, key_id, list(PROTECTED))


# Equivalent SQL (DuckDB dialect): a CSV round trip must give back its source.

CSV_SINK_SQL = "SELECT * FROM cardholder_records"

SEALED_CSV_EXPORT_SQL = "SELECT * FROM sealed_records"
