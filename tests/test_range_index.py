"""Range searches over sealed columns against filters of the clear table."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldseal.plans import range_index
from fieldseal.plans.common import table

DATE, AMOUNT = T.DateType(), T.DecimalType(12, 2)
TYPES = {"birth_date": DATE, "credit_limit": AMOUNT}


def clear_rows(spark, tables_dir, ranges):
    inside = lambda v, bounds: v is not None and bounds[0] <= v <= bounds[1]
    rows = table(spark, tables_dir, "cardholder_records").collect()
    found = {(r.record_id, *[inside(r[c], b) for c, b in ranges.items()]) for r in rows}
    return sorted(r for r in found if any(r[1:]))


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_ranges_give_the_records_of_the_clear_table(spark, data_root, name, tmp_path):
    tables_dir, output = f"{data_root}/{name}", f"{tmp_path}/sealed"
    found = range_index.range_index_seal(spark, tables_dir, output=output)
    assert found.columns == ["record_id", "born_in_range", "limit_in_range"]
    assert sorted(map(tuple, found.collect())) == clear_rows(spark, tables_dir, range_index.DEFAULT_RANGES)

    keys = table(spark, tables_dir, "master_keys")
    for ranges in (
        {"birth_date": (datetime.date(1955, 5, 5), datetime.date(1955, 5, 5)), "credit_limit": (Decimal("-1"), Decimal("99999999"))},
        {"credit_limit": (Decimal("999.999"), Decimal("1234.567"))},
        {"birth_date": (datetime.date(1990, 1, 1), datetime.date(1980, 1, 1))},
        {"birth_date": (datetime.date.min, datetime.date.max)},
    ):
        again = range_index.records_in_ranges(spark, output, keys, "mk-pci-2025", ranges, TYPES)
        assert sorted(map(tuple, again.collect())) == clear_rows(spark, tables_dir, ranges)

    stored = spark.read.parquet(f"{output}/sealed")
    assert dict(stored.dtypes)["birth_date"] == dict(stored.dtypes)["credit_limit"] == "string"
    assert "data_key" not in spark.read.parquet(f"{output}/index_key").columns
    with pytest.raises(Exception, match="not in the key table"):
        range_index.records_in_ranges(spark, output, keys.filter("key_id != 'mk-pci-2025'"), "mk-pci-2025", ranges, TYPES).collect()


@pytest.mark.parametrize("low, high", [(0, 0), (-5, 5), (15, 16), (-4096, 4095), (17, 65_000), (3, 2)])
def test_intervals_cover_a_range_exactly(low, high):
    start = 16 ** range_index.levels(T.LongType()) // 2
    covered = [n - start for level, first in range_index.intervals(low, high, T.LongType()) for n in range(first * 16**level, (first + 1) * 16**level)]
    assert sorted(covered) == list(range(low, high + 1))
    assert len(range_index.intervals(low, high, T.LongType())) <= 30 * 5


def test_amounts_that_do_not_fit_are_refused():
    with pytest.raises(ValueError):
        range_index.levels(T.DecimalType(20, 2))


def test_the_tags_of_all_levels_are_one_expression(spark):
    days = spark.createDataFrame([(datetime.date(1980, 1, 2), b"k")], "day date, key binary")
    indexed = days.select(range_index.range_index(F.col("day"), DATE, F.col("key"), "day").alias("tags"))
    assert len(indexed.first().tags) == 7 and indexed._jdf.queryExecution().optimizedPlan().toString().count("sha2") == 1
