"""Round trips: supplied keys, envelope cells, typed columns and CSV folders."""

from __future__ import annotations

import datetime
import decimal
import os
import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fieldseal.operators.columns import decrypt_columns, encrypt_columns, random_key
from fieldseal.operators.envelope import seal, unseal
from fieldseal.operators.keyring import generate_keyring

MASTER_KEYS = [("mk-a", bytes(range(32))), ("mk-b", bytes(range(32, 64)))]


def keys_frame(spark):
    return spark.createDataFrame(MASTER_KEYS, "key_id string, master_key binary")


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(max_size=200)), min_size=1, max_size=20))
def test_supplied_key_round_trip_any_text(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v string")
    key = random_key()
    cells = encrypt_columns(df, ["v"], key).collect()
    assert all(c.v is None or ("\r" not in c.v and "\n" not in c.v) for c in cells)
    back = decrypt_columns(encrypt_columns(df, ["v"], key), ["v"], key).orderBy("id").collect()
    assert [r.v for r in back] == values


def test_equal_values_give_different_cells(spark):
    df = spark.createDataFrame([("same",)] * 50, "v string")
    cells = encrypt_columns(df, ["v"], random_key()).select("v").distinct().count()
    assert cells == 50


def test_mixed_batches_open_with_their_own_keys(spark):
    keys = keys_frame(spark)
    df = spark.createDataFrame([(i, f"v{i}", None if i % 5 == 0 else f"w{i}") for i in range(40)], "id int, a string, b string")
    first = seal(df.filter("id < 20"), ["a", "b"], generate_keyring(spark, keys, "mk-a", ["a", "b"]))
    second = seal(df.filter("id >= 20"), ["a", "b"], generate_keyring(spark, keys, "mk-b", ["a", "b"]))
    opened = unseal(second.unionByName(first), ["a", "b"], keys, on_error="raise").orderBy("id").collect()
    assert [tuple(r) for r in opened] == [tuple(r) for r in df.orderBy("id").collect()]


def test_unknown_master_key_fails_before_output(spark):
    import pytest

    with pytest.raises(Exception):
        generate_keyring(spark, keys_frame(spark), "mk-missing", ["a"])


def test_ring_is_fixed_once_made(spark):
    ring = generate_keyring(spark, keys_frame(spark), "mk-a", ["a", "b"])
    first = sorted(r.wrapped_key for r in ring.frame.collect())
    second = sorted(r.wrapped_key for r in ring.frame.collect())
    assert first == second and len(set(first)) == 2


def test_typed_columns_restore_exactly(spark):
    rows = [
        (1, datetime.date(1990, 2, 3), decimal.Decimal("12.30"), datetime.datetime(2024, 1, 2, 3, 4, 5, 678901), True),
        (2, None, None, None, None),
    ]
    schema = "id int, d date, m decimal(12,2), t timestamp_ntz, b boolean"
    df = spark.createDataFrame(rows, schema)
    ring = generate_keyring(spark, keys_frame(spark), "mk-a", ["d", "m", "t", "b"])
    types = {f.name: f.dataType for f in df.schema.fields}
    opened = unseal(seal(df, ["d", "m", "t", "b"], ring), ["d", "m", "t", "b"], keys_frame(spark), types=types)
    assert sorted(opened.collect()) == sorted(df.collect())


def test_nested_targets_are_refused(spark):
    import pytest

    df = spark.createDataFrame([([1, 2],)], "xs array<int>")
    with pytest.raises(ValueError):
        encrypt_columns(df, ["xs"], random_key())
