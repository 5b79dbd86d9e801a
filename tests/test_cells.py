"""Envelope cells: every failure path gets its own status, checked in order.

The master key, data key and cells below are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fieldseal.functions.status import MESSAGES
from fieldseal.operators.envelope import inspect_cells, unseal
from fieldseal.operators.sql_function import register_decrypt_function
from fieldseal.operators.keyring import resolve_keyring

MASTER = bytes(range(0x20, 0x40))
W = "AQEBAQEBAQEBAQEBYCWvZxjVj1KrMKaQPu9o27oxDSjxG6sPb2QLohnhxBt0ctT2sRUjzeYCJGosoWRR"
P = "AgICAgICAgICAgICohgplonpHGv7tZMbsdLhisfknX565F1nkCxx"
T = "AgICAgICAgICAgICohgplonpHGv7tZMbsdLhisfknX565F1nkCxw"
E = "AwMDAwMDAwMDAwMDwbQcAe6IC0D4c2vns6rfLw=="

CASES = [
    (None, "null", None),
    (f"{W}::{P}", "ok", "900-00-0001"),
    (f"{W}::{E}", "ok", ""),
    (f"{W}::\r\n{P}", "ok", "900-00-0001"),
    ("", "bad_format", None),
    ("plain", "bad_format", None),
    (f"{W}::{P}::x", "bad_format", None),
    (f"!!!!::{P}", "bad_key_encoding", None),
    (f"AAA\n::{P}", "bad_key_encoding", None),
    (f"AAAA::{P}", "key_unavailable", None),
    (f"::{P}", "key_unavailable", None),
    ("AAAA::!!!!", "key_unavailable", None),
    (f"{W}::!!!!", "bad_payload_encoding", None),
    (f"{W}::YQ", "bad_payload_encoding", None),
    (f"{W}:::{P}", "bad_payload_encoding", None),
    (f"{W}::", "auth_failed", None),
    (f"{W}::AAAA", "auth_failed", None),
    (f"{W}::{T}", "auth_failed", None),
]


@pytest.fixture(scope="module")
def cells(spark):
    rows = [(i, c) for i, (c, _, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, "id int, cell string")


@pytest.fixture(scope="module")
def master_keys(spark):
    return spark.createDataFrame([("mk-test", MASTER)], "key_id string, master_key binary")


def test_every_status_and_value(cells, master_keys):
    out = unseal(cells, ["cell"], master_keys, status_names={"cell": "status"}).orderBy("id").collect()
    assert [(r.cell, r.status) for r in out] == [(v, s) for _, s, v in CASES]


def test_message_mode_and_sql_function_agree(spark, cells, master_keys):
    msgs = unseal(cells, ["cell"], master_keys, on_error="message").orderBy("id").collect()
    register_decrypt_function(spark, resolve_keyring(cells, ["cell"], master_keys), "test_cells_ring", "test_decrypt")
    cells.createOrReplaceTempView("test_cells")
    via_sql = spark.sql("SELECT id, test_decrypt(cell) AS v FROM test_cells ORDER BY id").collect()
    expected = [MESSAGES.get(s, v) if s not in ("ok", "null") else v for _, s, v in CASES]
    assert [r.cell for r in msgs] == expected
    assert [r.v for r in via_sql] == expected


def test_strict_mode_fails_on_a_bad_cell(cells, master_keys):
    good = cells.filter(F.col("id").isin(0, 1, 2, 3))
    assert len(unseal(good, ["cell"], master_keys, on_error="raise").collect()) == 4
    with pytest.raises(Exception):
        unseal(cells, ["cell"], master_keys, on_error="raise").collect()


def test_inspect_needs_no_key(cells):
    out = {r.id: r for r in inspect_cells(cells, ["cell"], {"cell": "c"}).collect()}
    assert out[1].c_well_formed and out[1].c_key_bytes == 60 and out[1].c_body_bytes == 11
    assert out[1].c_nonce_hex == "02" * 12
    assert out[2].c_body_bytes == 0
    assert not out[0].c_well_formed and out[0].c_key_bytes is None
    assert not out[15].c_well_formed


def test_plans_carry_no_key_bytes(spark, cells, master_keys):
    plan = unseal(cells, ["cell"], master_keys)._jdf.queryExecution().toString()
    assert MASTER.hex() not in plan.lower()
    assert "pythonudf" not in plan.lower().replace("_", "")


def test_sealing_plan_carries_no_data_key(spark):
    from fieldseal.operators.envelope import seal
    from fieldseal.operators.keyring import generate_keyring

    keys = spark.createDataFrame([("mk-test", MASTER)], "key_id string, master_key binary")
    ring = generate_keyring(spark, keys, "mk-test", ["v"])
    plain = [bytes(r.data_key) for r in ring.frame.collect()]
    df = spark.createDataFrame([("a",), ("b",)], "v string")
    sealed = seal(df, ["v"], ring)
    plan = sealed._jdf.queryExecution().toString().lower()
    assert all(k.hex() not in plan for k in plain)
    assert all(str(list(k))[1:-1].replace(" ", "") not in plan.replace(" ", "") for k in plain)
    assert sealed.count() == 2
