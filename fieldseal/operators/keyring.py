"""Key rings: data keys made for sealing, and data keys found for unsealing.

A master key table has columns ``key_id string, master_key binary`` (32-byte
AES keys).  A data key is wrapped under a master key as AES-GCM
``nonce | encrypted key | tag`` (60 bytes, 80 base64 characters); that base64
text is the header of every cell sealed with it.  Unwrapping needs no key id:
each master key is tried and the GCM tag picks the right one.

Fresh keys come from the operating system's secure random source, never from
``rand()``.  A new ring is fixed once made, because ``aes_encrypt`` draws a new
nonce on every evaluation and would otherwise re-wrap differently per action.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldseal.functions.cells import header_of
from fieldseal.functions.codec import (
    DATA_KEY_BYTES,
    from_base64,
    gcm_encrypt,
    is_padded_base64,
    to_base64,
    unwrap_key,
)
from fieldseal.operators.targets import quoted
from fieldseal.session import fresh_path

RING_SCHEMA = "column_name string, key_id string, wrapped_key string, data_key binary"


@dataclass
class KeyRing:
    """Data keys for sealing.

    ``frame`` has ``column_name, key_id, wrapped_key, data_key`` plus the
    ``group_cols`` when keys are made per group.  ``headers`` maps each column to
    its wrapped key for an ungrouped ring.
    """

    frame: DataFrame
    group_cols: tuple[str, ...] = ()
    headers: dict[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return list(self.headers) if self.headers else [
            r[0] for r in self.frame.select("column_name").distinct().collect()
        ]


def master_key_of(master_keys: DataFrame, key_id: str) -> Column:
    """The master key named ``key_id`` as an uncorrelated scalar subquery.

    Evaluating it fails the job when no such key exists, so sealing under an
    unknown key fails before any output is made.  The key bytes never appear in
    a query plan.
    """
    chosen = master_keys.filter(F.col("key_id") == F.lit(key_id)).agg(
        F.when(F.count(F.lit(1)) == 1, F.first("master_key")).otherwise(
            F.raise_error(F.lit(f"master key {key_id} is not in the key table"))
        )
    )
    return chosen.scalar()


def master_key_list(master_keys: DataFrame) -> Column:
    """All master keys as one array of ``struct(key_id, master_key)``, in key_id order."""
    return master_keys.agg(F.array_sort(F.collect_list(F.struct("key_id", "master_key")))).scalar()


def opener(wrapped: Column, keys: Column) -> Column:
    """``struct(key_id, data_key)`` of the first master key that opens ``wrapped``."""
    tried = F.transform(
        keys, lambda m: F.struct(m["key_id"].alias("key_id"), unwrap_key(wrapped, m["master_key"]).alias("data_key"))
    )
    return F.get(F.filter(tried, lambda t: t["data_key"].isNotNull()), 0)


def _validate_names(columns: Sequence[str]) -> list[str]:
    if columns is None or isinstance(columns, str) or len(columns) == 0:
        raise ValueError("a non-empty list of columns is required")
    if len(set(columns)) != len(columns):
        raise ValueError("a column is named twice")
    return list(columns)


def generate_keyring(
    spark: SparkSession, master_keys: DataFrame, key_id: str, columns: Sequence[str]
) -> KeyRing:
    """One fresh 32-byte data key per column, wrapped under master key ``key_id``.

    The keys are drawn on the driver (one per column), wrapped once by Spark and
    kept as local data, so every later action sees the same ring.
    """
    if not key_id:
        raise ValueError("a master key id is required")
    names = _validate_names(columns)
    plain = [(c, key_id, secrets.token_bytes(DATA_KEY_BYTES)) for c in names]
    fresh = spark.createDataFrame(plain, "column_name string, key_id string, data_key binary")
    mk = master_key_of(master_keys, key_id)
    wrapped = dict(
        fresh.select("column_name", to_base64(gcm_encrypt(F.col("data_key"), mk)).alias("w"))
        .collect()
    )
    rows = [(c, k, wrapped[c], key) for c, k, key in plain]
    frame = spark.createDataFrame(rows, RING_SCHEMA)
    return KeyRing(frame, (), {c: wrapped[c] for c in names})


def kept_keyring(spark: SparkSession, master_keys: DataFrame, key_id: str, columns: Sequence[str], location: str) -> KeyRing:
    """The ring stored at ``location``, made there by the first call.

    Only wrapped keys are stored, so a job that is stopped and started again
    goes on with the same keys and headers."""
    fresh = generate_keyring(spark, master_keys, key_id, columns)
    fresh.frame.drop("data_key").coalesce(1).write.mode("ignore").parquet(location)
    rows = spark.read.schema("column_name string, key_id string, wrapped_key string").parquet(location)
    frame = rows.withColumn("data_key", unwrap_key(F.unbase64("wrapped_key"), master_key_of(master_keys, key_id)))
    return KeyRing(frame, (), {r.column_name: r.wrapped_key for r in rows.collect()})


def kept_secret(spark: SparkSession, master_keys: DataFrame, key_id: str, location: str) -> Column:
    """The secret key stored at ``location``, made there by the first call, for
    indexes and tokens that later runs must be able to compute again.  It is
    stored only wrapped under ``key_id``, without which the job fails."""
    kept = kept_keyring(spark, master_keys, key_id, ["index"], location)
    failure = F.raise_error(F.lit(f"master key {key_id} does not open the key in {location}")).cast("binary")
    return F.coalesce(kept.frame.select("data_key").scalar(), failure)


def _random_key_adder(n_bytes: int):
    """A ``mapInPandas`` function adding a fresh random ``data_key`` per row.

    Built as a closure so that it travels to the Python workers by value and
    needs no import of this package there.
    """

    def add_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import os as _os

        for pdf in batches:
            pdf["data_key"] = [_os.urandom(n_bytes) for _ in range(len(pdf))]
            yield pdf

    return add_keys


def generate_group_keyring(
    groups: DataFrame,
    master_keys: DataFrame,
    key_id: str,
    columns: Sequence[str],
    location: str | None = None,
) -> KeyRing:
    """A fresh data key per column and per distinct row of ``groups``.

    Keys are drawn on the executors, wrapped under ``key_id`` in the same task,
    and only the wrapped form is written to ``location`` (shared storage).  The
    ring read back unwraps each key once, so it is fixed and no plain key is
    ever stored.
    """
    if not key_id:
        raise ValueError("a master key id is required")
    names = _validate_names(columns)
    spark = groups.sparkSession
    group_cols = tuple(groups.columns)
    location = location or fresh_path(spark, "keyring")
    mk = master_key_of(master_keys, key_id)
    pairs = groups.distinct().withColumn(
        "column_name", F.explode(F.array(*[F.lit(c) for c in names]))
    )
    schema = T.StructType(pairs.schema.fields + [T.StructField("data_key", T.BinaryType())])
    keyed = pairs.mapInPandas(_random_key_adder(DATA_KEY_BYTES), schema)
    keyed.select(
        *[quoted(g) for g in group_cols],
        "column_name",
        F.lit(key_id).alias("key_id"),
        to_base64(gcm_encrypt(F.col("data_key"), mk)).alias("wrapped_key"),
    ).write.mode("errorifexists").parquet(location)
    stored = spark.read.parquet(location)
    frame = stored.withColumn("data_key", unwrap_key(F.unbase64("wrapped_key"), mk))
    return KeyRing(frame, group_cols)


def headers_in(df: DataFrame | KeyRing, columns: Sequence[str]) -> DataFrame:
    """``(column_name, wrapped_key)`` for every cell with exactly two parts.

    A key ring in place of a table gives the headers of all cells sealed with it."""
    if isinstance(df, KeyRing):
        return df.frame.filter(F.col("column_name").isin(list(columns))).select("column_name", "wrapped_key")
    return df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), header_of(quoted(c)).alias("wrapped_key")) for c in columns])
        ).alias("h")
    ).select("h.column_name", "h.wrapped_key").filter(F.col("wrapped_key").isNotNull())


def resolve_keyring(df: DataFrame | KeyRing, columns: Sequence[str], master_keys: DataFrame) -> DataFrame:
    """Every distinct wrapped key in ``columns`` with the master key that opens it.

    Columns: ``wrapped_key, key_id, data_key`` (both NULL when no master key
    opens it).  Headers are de-duplicated with a map-side partial aggregate
    before the shuffle, so each key is unwrapped once however many cells use it
    and however skewed their spread.

    For a table that was sealed with one known ring, pass that ring as ``df``:
    its wrapped keys are opened without reading the table for them.
    """
    distinct = headers_in(df, columns).select("wrapped_key")
    return open_headers(distinct, master_keys)


def open_headers(headers: DataFrame, master_keys: DataFrame) -> DataFrame:
    """Distinct ``wrapped_key`` values of ``headers`` with the master key that
    opens each: ``wrapped_key, key_id, data_key`` (both NULL when none does)."""
    distinct = headers.select("wrapped_key").filter(is_padded_base64(F.col("wrapped_key"))).distinct()
    # A subquery may not sit inside a lambda, so the key list is projected first.
    with_keys = distinct.withColumn("__fs_master_keys", master_key_list(master_keys))
    opened = opener(from_base64(F.col("wrapped_key")), F.col("__fs_master_keys"))
    return with_keys.select(
        "wrapped_key", opened["key_id"].alias("key_id"), opened["data_key"].alias("data_key")
    )
