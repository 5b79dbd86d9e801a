"""Choosing protected columns: awkward names, positions, case, and bad requests."""

from __future__ import annotations

import pytest

from fieldseal.operators.columns import decrypt_columns, encrypt_columns, random_key
from fieldseal.operators.envelope import seal, unseal
from fieldseal.operators.keyring import generate_keyring

NAMES = ["key", "card number", "a.b", "select", "we`ird", "SSN"]


@pytest.fixture(scope="module")
def awkward(spark):
    rows = [tuple(f"{n}-{i}" for n in NAMES) for i in range(5)] + [tuple([None] * len(NAMES))]
    return spark.createDataFrame(rows, [*NAMES])


def test_awkward_names_round_trip_in_place(spark, awkward):
    key = random_key()
    targets = ["key", "card number", "a.b", "select", "we`ird", "ssn"]
    sealed = encrypt_columns(awkward, targets, key)
    assert sealed.columns == awkward.columns
    assert sorted(decrypt_columns(sealed, targets, key).collect(), key=str) == sorted(awkward.collect(), key=str)


def test_positions_and_suffix_append(spark, awkward):
    key = random_key()
    out = encrypt_columns(awkward, [0, 2], key, suffix="_enc")
    assert out.columns == [*NAMES, "key_enc", "a.b_enc"]
    back = decrypt_columns(out, ["key_enc", "a.b_enc"], key, suffix="_dec")
    assert all(r["key"] == r["key_enc_dec"] and r["a.b"] == r["a.b_enc_dec"] for r in back.collect())


@pytest.mark.parametrize("columns", [[], ["missing"], ["key", "key"], [99]])
def test_bad_column_requests_fail_early(spark, awkward, columns):
    with pytest.raises(ValueError):
        encrypt_columns(awkward, columns, random_key())


def test_empty_and_all_null_tables(spark):
    keys = spark.createDataFrame([("mk", bytes(range(32)))], "key_id string, master_key binary")
    ring = generate_keyring(spark, keys, "mk", ["v"])
    empty = spark.createDataFrame([], "v string")
    assert unseal(seal(empty, ["v"], ring), ["v"], keys, on_error="raise").count() == 0
    nulls = spark.createDataFrame([(None,), (None,)], "v string")
    assert [r.v for r in unseal(seal(nulls, ["v"], ring), ["v"], keys, on_error="raise").collect()] == [None, None]


def test_plaintext_equal_to_a_failure_message_is_still_a_value(spark):
    keys = spark.createDataFrame([("mk", bytes(range(32)))], "key_id string, master_key binary")
    ring = generate_keyring(spark, keys, "mk", ["v"])
    df = spark.createDataFrame([("Failed to decrypt value",)], "v string")
    out = unseal(seal(df, ["v"], ring), ["v"], keys, on_error="message", status_names={"v": "s"}).collect()[0]
    assert (out.v, out.s) == ("Failed to decrypt value", "ok")
