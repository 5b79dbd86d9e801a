"""Joining a large table to a small lookup table by key, safe under skew.

A lookup (a key ring, a list of files) is normally tiny and is broadcast, so the
large side is never shuffled.  Its size is counted first; beyond the bound the
join falls back to a shuffle join in which the large side is spread over
``salt_buckets`` sub-keys and the lookup is replicated to match, so one key
holding a third of all rows still splits over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldseal.operators.targets import quoted

# Lookup rows at or below which the lookup is broadcast (a ring row is ~150 bytes).
BROADCAST_ROWS = 200_000
SALT_BUCKETS = 64


def pinned(lookup: DataFrame) -> tuple[DataFrame, int]:
    """Persist a lookup so that counting it and joining it read it once.

    It stays in memory, because a key ring holds plain keys."""
    lookup = lookup.persist(StorageLevel.MEMORY_ONLY)
    return lookup, lookup.count()


def with_copies(rows: DataFrame, column: str, name: str, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``rows`` with, in ``name``, how many of them hold the same value in
    ``column``; 0 for NULL.

    Only values that occur twice or more are joined.  Where these are too many
    to broadcast, both sides are shuffled once, and adaptive execution splits a
    value that many rows hold.  ``rows`` is read twice, so it should be stored."""
    value, number = "__fs_value", "__fs_copies"
    counts = rows.groupBy(quoted(column).alias(value)).agg(F.count(quoted(column)).alias(number))
    shared, found = pinned(counts.filter(F.col(number) > 1))
    joined = rows.join(F.broadcast(shared) if found <= broadcast_rows else shared, rows[column] == shared[value], "left")
    copies = F.when(quoted(column).isNull(), 0).otherwise(F.coalesce(number, F.lit(1))).cast("bigint")
    return joined.withColumn(name, copies).drop(value, number)


def lookup_join(
    big: DataFrame,
    lookup: DataFrame,
    big_keys: Sequence[str],
    lookup_keys: Sequence[str],
    how: str = "left",
    rows: int | None = None,
    broadcast_rows: int = BROADCAST_ROWS,
    salt_buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """``big`` joined to ``lookup`` on ``big_keys[i] = lookup_keys[i]``.

    Column names of the two sides must not collide.  ``rows`` is the lookup's
    row count when already known.
    """
    if how not in ("left", "inner"):
        raise ValueError("lookup joins are 'left' or 'inner'")
    if rows is None:
        lookup, rows = pinned(lookup)
    cond = [big[b] == lookup[k] for b, k in zip(big_keys, lookup_keys)]
    if rows <= broadcast_rows:
        return big.join(F.broadcast(lookup), cond, how)
    salt = "__fs_salt"
    salted_big = big.withColumn(
        salt, F.pmod(F.xxhash64(*[quoted(c) for c in big.columns]), F.lit(salt_buckets))
    )
    salted_lookup = lookup.withColumn(
        salt + "_l", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1)))
    )
    cond = [salted_big[b] == salted_lookup[k] for b, k in zip(big_keys, lookup_keys)]
    cond.append(salted_big[salt] == salted_lookup[salt + "_l"])
    return salted_big.join(salted_lookup, cond, how).drop(salt, salt + "_l")
