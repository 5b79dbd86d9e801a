"""Streaming sealing and decryption.

Sources are folders of parquet files that keep receiving new files; a table
can be replayed into such a folder with :func:`replay_files`.  Every job keeps
a checkpoint on shared storage, so a stopped job restarts where it left off.

* Sealing runs in ``foreachBatch``: each micro-batch is sealed and written to
  the partition ``batch_id=<n>`` of the sink with dynamic partition overwrite.
  A batch that is replayed after a failure overwrites its own partition, so no
  row is lost or written twice.
* Decryption is a stream-static join to a key ring resolved once; the file
  sink's commit log gives exactly-once output.
* Status counts are a stateful aggregation without a watermark, so a row
  counts in its hour whenever it arrives; state lives in the checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fieldseal.operators.envelope import seal, unseal
from fieldseal.operators.keyring import KeyRing, generate_keyring


def land_files(df: DataFrame, folder: str) -> None:
    """Write ``df`` to ``folder`` as parquet files, unless it has landed before."""
    df.write.mode("ignore").parquet(folder)


def file_stream(spark: SparkSession, folders: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the parquet files arriving in ``folders`` (a path pattern),
    all that are new at a time unless ``files_per_batch`` says less."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folders)


def _batch_writer(sink: str, transform):
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch, batch_id).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(sink)
        )

    return write


def seal_stream(
    stream: DataFrame, columns: Sequence[str], ring: KeyRing, sink: str, checkpoint: str
) -> StreamingQuery:
    """Seal ``columns`` of every arriving row under one fixed ``ring`` (made
    before the stream starts) and append them to ``sink``."""
    writer = _batch_writer(sink, lambda batch, _: seal(batch, columns, ring))
    return (
        stream.writeStream.foreachBatch(writer)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def seal_stream_key_per_batch(
    stream: DataFrame,
    columns: Sequence[str],
    master_keys: DataFrame,
    key_id: str,
    sink: str,
    keys_sink: str,
    checkpoint: str,
) -> StreamingQuery:
    """Seal every micro-batch under data keys of its own, wrapped by ``key_id``.

    The wrapped keys of each batch are recorded in ``keys_sink`` under the same
    ``batch_id``; a replayed batch draws new keys and overwrites both
    partitions, so a key never spans two batches.
    """
    spark = stream.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        ring = generate_keyring(spark, master_keys, key_id, list(columns))
        sealed = seal(batch, columns, ring).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        record = ring.frame.select("column_name", "key_id", "wrapped_key").withColumn(
            "batch_id", F.lit(batch_id).cast("bigint")
        )
        for df, path in ((sealed, sink), (record, keys_sink)):
            (
                df.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id")
                .parquet(path)
            )

    return (
        stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def first_delivery_stream(stream: DataFrame, id_column: str, sink: str, checkpoint: str, remember: str = "1 hour") -> StreamingQuery:
    """Append to ``sink`` the first delivery of every record and drop later ones.

    Records are timed by their arrival, so none is ever too late.  The stream's
    state holds the ids that arrived within ``remember``, and catches most
    copies; it expires.  A copy that comes later is found by its id in the sink.
    """
    spark = stream.sparkSession
    schema = T.StructType([*stream.schema.fields, T.StructField("batch_id", T.LongType())])
    spark.createDataFrame([], stream.schema).write.mode("ignore").parquet(sink)

    def unknown(batch: DataFrame, batch_id: int) -> DataFrame:
        earlier = spark.read.schema(schema).parquet(sink).filter(F.col("batch_id") != batch_id)
        return batch.join(earlier.select(id_column), id_column, "left_anti").select(*stream.columns)

    timed = stream.withColumn("__arrived", F.current_timestamp()).withWatermark("__arrived", remember)
    return (
        timed.dropDuplicatesWithinWatermark([id_column]).drop("__arrived")
        .writeStream.foreachBatch(_batch_writer(sink, unknown))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def receipt_stream(records: DataFrame, receipts: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Bring records (record_id, source_path, ingested_at) and their sealing
    receipts (record_id, sealed_at) together, whichever arrives first.

    ``sink`` gets a row for each record that a micro-batch changed, with its
    earliest receipt so far; the row with the highest batch_id holds.  A receipt
    may come at any time, so the state keeps four values for every record.
    """
    sides = records.select("record_id", "source_path", "ingested_at").withColumn("sealed_at", F.lit(None).cast("timestamp_ntz"))
    events = sides.unionByName(receipts.select("record_id", "sealed_at"), allowMissingColumns=True)
    known = events.groupBy("record_id").agg(*[F.min(c).alias(c) for c in ("source_path", "ingested_at", "sealed_at")])
    return (
        known.writeStream.outputMode("update")
        .foreachBatch(_batch_writer(sink, lambda batch, _: batch))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def try_decrypt_stream(
    stream: DataFrame,
    columns: Sequence[str],
    ring: DataFrame,
    status_names: dict[str, str],
    sink: str,
    checkpoint: str,
) -> StreamingQuery:
    """Open arriving sealed rows against a fixed ``ring`` (``wrapped_key,
    data_key``); bad cells become NULL with their status."""
    opened = unseal(stream, columns, ring=ring, status_names=status_names)
    return (
        opened.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def hour_of(time: Column) -> Column:
    """``time`` cut to its hour, without a time zone."""
    return F.make_timestamp_ntz(F.year(time), F.month(time), F.day(time), F.hour(time), F.lit(0), F.lit(0))


def status_by_hour_stream(
    stream: DataFrame,
    columns: Sequence[str],
    ring: DataFrame,
    time_col: str,
    sink: str,
    checkpoint: str,
) -> StreamingQuery:
    """Running counts of decrypt outcomes per hour of ``time_col`` and column.

    No watermark is set, so late rows still count in their hour.  The complete
    result (hours x columns x statuses, small by nature) replaces ``sink`` after
    every micro-batch.
    """
    names = {c: f"__status_{i}" for i, c in enumerate(columns)}
    opened = unseal(stream, columns, ring=ring, status_names=names)
    cells = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(names[c]).alias("status")) for c in columns])
    )
    counts = (
        opened.select(hour_of(F.col(time_col)).alias("hour"), cells.alias("c"))
        .groupBy("hour", "c.column_name", "c.status")
        .agg(F.count(F.lit(1)).alias("cells"))
    )

    def write(batch: DataFrame, _: int) -> None:
        batch.write.mode("overwrite").parquet(sink)

    return (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
