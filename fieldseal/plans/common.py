"""Table access and names shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PROTECTED = ("ssn", "credit_card_number")
STATUS_NAMES = {"ssn": "ssn_status", "credit_card_number": "card_status"}
SHORT = {"ssn": "ssn", "credit_card_number": "card"}


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """``df`` spread over at least one partition per core.

    Per-row AES work is CPU-bound, and a table stored in a few large files is
    read by as few tasks.  Tables that already have enough partitions (any
    large table) are returned unchanged, so this adds no shuffle at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def sealed_and_keys(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The sealed table, spread for decryption, and the master keys."""
    return spread(table(spark, tables_dir, "sealed_records")), table(spark, tables_dir, "master_keys")
