"""Streaming jobs over a folder of tables.

Each job replays its input table into a landing folder in two waves of files.
The stream runs over the first wave and stops; the second wave lands and the
stream is restarted from the same checkpoint.  The result is read from the
sink, so it shows that the restart neither lost nor repeated a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldseal.functions.cells import payload_text_of
from fieldseal.functions.codec import from_base64
from fieldseal.operators.envelope import unseal
from fieldseal.operators.keyring import headers_in, kept_keyring, open_headers
from fieldseal.plans.common import PROTECTED, STATUS_NAMES, sealed_and_keys, table
from fieldseal.session import fresh_path, reliable_checkpoint
from fieldseal.streaming.streams import (
    file_stream,
    first_delivery_stream,
    land_files,
    receipt_stream,
    seal_stream,
    seal_stream_key_per_batch,
    status_by_hour_stream,
    try_decrypt_stream,
)


def wave_of(df: DataFrame) -> F.Column:
    """Which of two arrival waves a row lands in (all copies of a record together)."""
    return F.pmod(F.xxhash64(F.col("record_id")), F.lit(2))


def run_in_two_waves(spark: SparkSession, source: DataFrame, root: str, start, split_copies: bool = False) -> None:
    """Land ``source`` in two waves under ``root/landing`` and run the stream
    made by ``start(stream)`` after each, restarting from its checkpoint.  What
    landed or streamed in an earlier call on the same ``root`` is not repeated.
    With ``split_copies`` rows land in turn, so copies may come in either wave."""
    staged = source.withColumn("__wave", wave_of(source))
    if split_copies:
        staged = reliable_checkpoint(source.withColumn("__wave", F.monotonically_increasing_id() % 2))
    for wave in (0, 1):
        land_files(staged.filter(F.col("__wave") == wave).drop("__wave"), f"{root}/landing/wave-{wave}")
        query = start(file_stream(spark, f"{root}/landing/*", source.schema))
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


def recovered(cell_value: F.Column, source: F.Column) -> F.Column:
    """True when a decrypted value equals its source; NULL for NULL sources."""
    return F.when(source.isNotNull(), F.coalesce(cell_value == source, F.lit(False)))


def sources_by_record(clear: DataFrame) -> DataFrame:
    """Source values of the protected columns, one row per record_id."""
    return clear.select("record_id", *[F.col(c).alias(f"__src_{c}") for c in PROTECTED]).dropDuplicates(["record_id"])


def stream_seal_records(spark: SparkSession, tables_dir: str, key_id: str = "mk-pci-2025", root: str | None = None) -> DataFrame:
    """Seal clear records as they stream in under one ring made before the
    stream starts, then check every sealed row against its source."""
    clear = table(spark, tables_dir, "cardholder_records")
    keys = table(spark, tables_dir, "master_keys")
    root = root or fresh_path(spark, "stream_seal")
    ring = kept_keyring(spark, keys, key_id, list(PROTECTED), f"{root}/keyring")
    run_in_two_waves(
        spark, clear, root, lambda s: seal_stream(s, PROTECTED, ring, f"{root}/sink", f"{root}/checkpoint")
    )
    sink = spark.read.parquet(f"{root}/sink")
    lengths = {
        f"__len_{c}": F.octet_length(from_base64(payload_text_of(F.col(c)))).cast("int") for c in PROTECTED
    }
    opened = unseal(sink.withColumns(lengths), PROTECTED, ring=ring.frame)
    paired = opened.join(sources_by_record(clear), "record_id", "left")
    return paired.select(
        "record_id",
        recovered(F.col("ssn"), F.col("__src_ssn")).alias("ssn_recovered"),
        recovered(F.col("credit_card_number"), F.col("__src_credit_card_number")).alias("card_recovered"),
        F.col("__len_ssn").alias("ssn_len"),
        F.col("__len_credit_card_number").alias("card_len"),
    )


def stream_redelivery_dedup(spark: SparkSession, tables_dir: str, root: str | None = None, remember: str = "1 hour") -> DataFrame:
    """Clear records as they stream in, each delivered once, before sealing makes
    copies impossible to recognise."""
    clear = table(spark, tables_dir, "cardholder_records")
    root = root or fresh_path(spark, "stream_dedup")
    start = lambda s: first_delivery_stream(s, "record_id", f"{root}/sink", f"{root}/checkpoint", remember)
    run_in_two_waves(spark, clear, root, start, split_copies=True)
    return spark.read.schema(clear.schema).parquet(f"{root}/sink").select(*clear.columns)


def overdue_records(sink: DataFrame, hours: int) -> DataFrame:
    """Records of a receipt stream's ``sink`` whose earliest receipt came more than
    ``hours`` after they were loaded ('late') or has not come yet ('missing')."""
    facts = ("source_path", "ingested_at", "sealed_at")
    latest = sink.groupBy("record_id").agg(F.max_by(F.struct(*facts), "batch_id").alias("r")).select("record_id", "r.*")
    due = F.col("ingested_at") + F.make_dt_interval(hours=F.lit(hours))
    overdue = latest.filter(F.col("ingested_at").isNotNull() & (F.col("sealed_at").isNull() | (F.col("sealed_at") > due)))
    status = F.when(F.col("sealed_at").isNull(), "missing").otherwise("late")
    return overdue.select("record_id", "source_path", "ingested_at", status.alias("status"), "sealed_at")


def stream_seal_reconcile(spark: SparkSession, tables_dir: str, hours: int = 24, root: str | None = None) -> DataFrame:
    """Watch clear records and sealing receipts as two streams and report every
    record that was sealed late or not at all.  Half of the records land before
    their receipts and half after them, with a restart in between."""
    root = root or fresh_path(spark, "stream_reconcile")
    sides = {name: table(spark, tables_dir, name) for name in ("cardholder_records", "seal_receipts")}
    for wave in (0, 1):
        for turn, (name, rows) in enumerate(sides.items()):
            land_files(rows.filter(wave_of(rows) == (wave + turn) % 2), f"{root}/landing/{name}/wave-{wave}")
        query = receipt_stream(*[file_stream(spark, f"{root}/landing/{name}/*", rows.schema) for name, rows in sides.items()], f"{root}/sink", f"{root}/checkpoint")
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return overdue_records(spark.read.parquet(f"{root}/sink"), hours)


def stream_seal_key_per_batch(
    spark: SparkSession, tables_dir: str, key_id: str = "mk-pci-2024", root: str | None = None
) -> DataFrame:
    """Seal each micro-batch under fresh data keys and check recovery with the
    recorded keys of every batch."""
    clear = table(spark, tables_dir, "cardholder_records")
    keys = table(spark, tables_dir, "master_keys")
    root = root or fresh_path(spark, "stream_seal_per_batch")
    run_in_two_waves(
        spark,
        clear,
        root,
        lambda s: seal_stream_key_per_batch(
            s, PROTECTED, keys, key_id, f"{root}/sink", f"{root}/keys", f"{root}/checkpoint"
        ),
    )
    sink = spark.read.parquet(f"{root}/sink")
    ring = open_headers(spark.read.parquet(f"{root}/keys"), keys)
    opened = unseal(sink, PROTECTED, ring=ring)
    paired = opened.join(sources_by_record(clear), "record_id", "left")
    return paired.select(
        "record_id",
        recovered(F.col("ssn"), F.col("__src_ssn")).alias("ssn_recovered"),
        recovered(F.col("credit_card_number"), F.col("__src_credit_card_number")).alias("card_recovered"),
    )


def fixed_ring(sealed: DataFrame, master_keys: DataFrame) -> DataFrame:
    """Every data key a master key opens among the headers of ``sealed``.  The
    headers are found once and stored; the keys are opened when they are read."""
    headers = reliable_checkpoint(headers_in(sealed, PROTECTED).select("wrapped_key").distinct())
    return open_headers(headers, master_keys).filter(F.col("data_key").isNotNull())


def stream_try_decrypt(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Open the sealed table as it streams in against a fixed ring."""
    sealed, keys = sealed_and_keys(spark, tables_dir)
    root = root or fresh_path(spark, "stream_decrypt")
    ring = fixed_ring(sealed, keys)
    run_in_two_waves(
        spark,
        sealed,
        root,
        lambda s: try_decrypt_stream(s, PROTECTED, ring, STATUS_NAMES, f"{root}/sink", f"{root}/checkpoint"),
    )
    return spark.read.parquet(f"{root}/sink").select(
        "record_id", "first_last_name", "ssn", "ssn_status", "credit_card_number", "card_status"
    )


def stream_status_by_hour(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Running counts of decrypt outcomes per load hour and column."""
    sealed, keys = sealed_and_keys(spark, tables_dir)
    root = root or fresh_path(spark, "stream_status")
    ring = fixed_ring(sealed, keys)
    run_in_two_waves(
        spark,
        sealed,
        root,
        lambda s: status_by_hour_stream(s, PROTECTED, ring, "loaded_at", f"{root}/sink", f"{root}/checkpoint"),
    )
    return spark.read.parquet(f"{root}/sink").select("hour", "column_name", "status", "cells")
