"""Sealed dates and amounts that can be searched by range without opening a cell.

A value, as a whole number in hexadecimal, lies in a tree of intervals: all
numbers that begin with the same digits are one interval.  Beside the cell lies
a keyed tag of each interval that holds the value.  Any range is made up of a
few such intervals, so a search compares a few tags for equality.

The tags depend on a secret key, which is stored only wrapped.  Without it
nobody can tell which interval a tag stands for or which value is larger.  They
do show which records share an interval.
"""

from __future__ import annotations

import datetime
from collections.abc import Mapping
from decimal import ROUND_CEILING, ROUND_FLOOR, Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldseal.functions.keyed import keyed_tag
from fieldseal.operators.envelope import seal
from fieldseal.operators.keyring import generate_keyring, kept_secret
from fieldseal.plans.sealing import clear_and_keys
from fieldseal.session import fresh_path

FANOUT = 16
EPOCH = datetime.date(1970, 1, 1)
Bound = datetime.date | Decimal | int
DEFAULT_RANGES = {
    "birth_date": (datetime.date(1980, 1, 1), datetime.date(1989, 12, 31)),
    "credit_limit": (Decimal("1000.00"), Decimal("5000.00")),
}


def levels(dtype: T.DataType) -> int:
    """Hexadecimal digits that hold every value of ``dtype``, sign included."""
    if isinstance(dtype, T.DateType):
        return 7
    digits = dtype.precision if isinstance(dtype, T.DecimalType) else 18
    if digits > 18:
        raise ValueError("amounts of more than 18 digits cannot be indexed")
    return -(-((10**digits).bit_length() + 1) // 4)


def _number(value: Column, dtype: T.DataType) -> Column:
    """``value`` as a whole number that is not negative, in the same order."""
    if isinstance(dtype, T.DateType):
        plain = F.unix_date(value).cast("long")
    elif isinstance(dtype, T.DecimalType):
        plain = (value * F.lit(10**dtype.scale)).cast("long")
    else:
        plain = value.cast("long")
    return plain + F.lit(FANOUT ** levels(dtype) // 2)


def range_index(value: Column, dtype: T.DataType, key: Column, name: str) -> Column:
    """Tags of the intervals that hold ``value``, smallest first; NULL for NULL.
    ``key`` must be a column of the table, not a subquery."""
    # One small expression for all levels: written out for each, they make up
    # a method too long for the JVM to compile.
    places = F.array(*[F.struct(F.lit(level).alias("level"), F.lit(4 * level).alias("bits")) for level in range(levels(dtype))])
    tags = lambda number: F.transform(places, lambda p: keyed_tag(key, name, p["level"], F.call_function("shiftright", number, p["bits"])))
    return F.when(value.isNotNull(), F.get(F.transform(F.array(_number(value, dtype)), tags), 0))


def intervals(low: Bound, high: Bound, dtype: T.DataType) -> list[tuple[int, int]]:
    """(level, number) of the fewest intervals that make up ``low`` to ``high``."""
    top = FANOUT ** levels(dtype)
    if isinstance(dtype, T.DateType):
        first, last = (low - EPOCH).days, (high - EPOCH).days
    else:
        unit = 10 ** getattr(dtype, "scale", 0)
        first, last = int((Decimal(low) * unit).to_integral_value(ROUND_CEILING)), int((Decimal(high) * unit).to_integral_value(ROUND_FLOOR))
    first, last = max(first + top // 2, 0), min(last + top // 2, top - 1)
    found = []
    for level in range(levels(dtype)):
        highest = level == levels(dtype) - 1
        while first <= last and (highest or first % FANOUT):
            found.append((level, first))
            first += 1
        while first <= last and last % FANOUT != FANOUT - 1:
            found.append((level, last))
            last -= 1
        first, last = first // FANOUT, (last + 1) // FANOUT - 1
    return found


def in_range(spark: SparkSession, index: Column, key: Column, name: str, low: Bound, high: Bound, dtype: T.DataType) -> Column:
    """Whether the value behind ``index`` is from ``low`` to ``high``, both included."""
    wanted = spark.createDataFrame(intervals(low, high, dtype), "level int, number long")
    tags = wanted.agg(F.collect_set(keyed_tag(key, name, F.col("level"), F.col("number")))).scalar()
    return F.coalesce(F.arrays_overlap(index, tags), F.lit(False))


def seal_with_range_index(clear: DataFrame, columns: list[str], master_keys: DataFrame, key_id: str, output: str) -> None:
    """Write ``clear`` to ``output/sealed`` with ``columns`` sealed and the tags
    of each in ``<column>_range``.  The index key is kept in ``output/index_key``."""
    key = kept_secret(clear.sparkSession, master_keys, key_id, f"{output}/index_key")
    types = {f.name: f.dataType for f in clear.schema.fields}
    keyed = clear.withColumn("__key", key)
    indexed = keyed.withColumns({f"{c}_range": range_index(F.col(c), types[c], F.col("__key"), c) for c in columns}).drop("__key")
    seal(indexed, columns, generate_keyring(clear.sparkSession, master_keys, key_id, columns)).write.parquet(f"{output}/sealed")


def records_in_ranges(
    spark: SparkSession, output: str, master_keys: DataFrame, key_id: str, ranges: Mapping[str, tuple[Bound, Bound]], types: Mapping[str, T.DataType]
) -> DataFrame:
    """record_id and, for each column of ``ranges``, whether its value lies in
    the range, for records where one does.  No cell is opened."""
    key = kept_secret(spark, master_keys, key_id, f"{output}/index_key")
    found = {c: in_range(spark, F.col(f"{c}_range"), key, c, low, high, types[c]) for c, (low, high) in ranges.items()}
    stored = spark.read.parquet(f"{output}/sealed").select("record_id", *[f.alias(c) for c, f in found.items()])
    return stored.filter(" OR ".join(f"`{c}`" for c in ranges)).distinct()


def range_index_seal(
    spark: SparkSession, tables_dir: str, ranges: Mapping[str, tuple[Bound, Bound]] = DEFAULT_RANGES, key_id: str = "mk-pci-2025", output: str | None = None
) -> DataFrame:
    """Seal birth dates and credit limits with a range index beside each, and
    find the records within a range of either in the stored table."""
    clear, keys = clear_and_keys(spark, tables_dir)
    output = output or fresh_path(spark, "range_indexed")
    columns = list(DEFAULT_RANGES)
    seal_with_range_index(clear, columns, keys, key_id, output)
    types = {f.name: f.dataType for f in clear.schema.fields}
    found = records_in_ranges(spark, output, keys, key_id, ranges, types)
    return found.withColumnsRenamed({"birth_date": "born_in_range", "credit_limit": "limit_in_range"})
