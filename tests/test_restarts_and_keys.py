"""Jobs that are stopped and started again, and what they leave in storage.

The master key, cells and uploads below are made up for the tests.
"""

from __future__ import annotations

import datetime
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fieldseal.functions.codec import DATA_KEY_BYTES
from fieldseal.operators.columns import decrypt_columns, encrypt_columns
from fieldseal.operators.envelope import rewrap_headers
from fieldseal.operators.keyring import kept_keyring, master_key_of, resolve_keyring
from fieldseal.operators.sql_function import register_decrypt_function
from fieldseal.plans import uploads
from fieldseal.streaming import jobs as streaming
from tests.test_cells import MASTER, P, W

HEADER = "first_last_name,ssn,credit_card_number\n"


@pytest.fixture(scope="module")
def master_keys(spark):
    return spark.createDataFrame([("mk-pci-2025", bytearray(MASTER))], "key_id string, master_key binary")


def landed(spark, *files):
    rows = [(i, path, HEADER + body, datetime.datetime(2025, month, day)) for i, path, body, month, day in files]
    return spark.createDataFrame(rows, "file_id long, path string, body string, arrived_at timestamp_ntz")


def test_late_files_of_a_finished_month_are_sealed_once(spark, master_keys, tmp_path):
    first = [(1, "a.csv", "x,1,2\ny,3,4\n", 5, 3), (2, "b.csv", "z,5\n", 6, 1)]
    later = [(3, "c.csv", "v,7,8\n", 5, 20), (4, "a.csv", "x,1,2\ny,3,4\n", 5, 21), (5, "d.csv", "", 7, 1)]
    root = str(tmp_path / "uploads")
    run = lambda files, **how: uploads.seal_increment(spark, landed(spark, *files), master_keys, root, "mk-pci-2025", **how)
    assert run(first, max_chunks=1) == ["2025-05"]
    assert run(first + later, commit=False) == ["2025-05", "2025-06", "2025-07"]
    assert run(first + later) == ["2025-05", "2025-06", "2025-07"]
    assert run(first + later) == []
    report = uploads.incremental_report(spark, landed(spark, *first, *later), root).collect()
    assert sorted(map(tuple, report)) == [(1, "sealed", 2, 0), (2, "sealed", 0, 1), (3, "sealed", 1, 0), (4, "resent", 0, 0), (5, "sealed", 0, 0)]


def test_streams_go_on_after_a_second_start(spark, small, tmp_path):
    root = str(tmp_path / "stream")
    once = Counter(map(tuple, streaming.stream_seal_records(spark, small, root=root).collect()))
    headers = lambda: {r[0] for r in spark.read.parquet(f"{root}/sink").select(F.split("ssn", "::")[0]).where("ssn IS NOT NULL").distinct().collect()}
    before = headers()
    assert Counter(map(tuple, streaming.stream_seal_records(spark, small, root=root).collect())) == once
    assert headers() == before and len(before) == 1


def test_no_plain_key_is_stored(spark, master_keys, tmp_path):
    ring = kept_keyring(spark, master_keys, "mk-pci-2025", ["ssn"], str(tmp_path / "ring"))
    again = kept_keyring(spark, master_keys, "mk-pci-2025", ["ssn"], str(tmp_path / "ring"))
    keys = [bytes(r.frame.first().data_key) for r in (ring, again)]
    assert keys[0] == keys[1] and len(keys[0]) == DATA_KEY_BYTES
    cells = spark.createDataFrame([(f"{W}::{P}",)], "ssn string")
    keys.append(bytes(resolve_keyring(cells, ["ssn"], master_keys).first().data_key))
    rewrap_headers(cells, ["ssn"], master_keys, master_key_of(master_keys, "mk-pci-2025"))[0].collect()
    checkpoints = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    for folder in (str(tmp_path), checkpoints):
        for at, _, names in os.walk(folder):
            for name in names:
                with open(os.path.join(at, name), "rb") as stored:
                    content = stored.read()
                assert not any(key in content for key in keys)


def test_rewrapping_keeps_everything_after_the_separator(spark, master_keys):
    cells = spark.createDataFrame([(f"{W}::{P}",), (f"{W}:::{P}",), (f"{W}::",)], "ssn string")
    rotated, _ = rewrap_headers(cells, ["ssn"], master_keys, master_key_of(master_keys, "mk-pci-2025"))
    rows = [r.ssn for r in rotated.collect()]
    assert sorted(c[len(W):] for c in rows) == sorted([f"::{P}", f":::{P}", "::"])
    assert not any(c.startswith(W) for c in rows)


def test_altered_padding_does_not_decrypt(spark):
    key = bytes(32)
    cell = encrypt_columns(spark.createDataFrame([("abc",)], "v string"), ["v"], key).first().v
    assert cell.endswith("=")
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    at = len(cell.rstrip("=")) - 1
    spare_bits = cell[:at] + letters[letters.index(cell[at]) + 1] + cell[at + 1 :]
    altered = spark.createDataFrame([(cell,), (spare_bits,), (cell.replace("=", " "),), (cell.rstrip("="),)], "v string")
    assert [r.v for r in decrypt_columns(altered, ["v"], key, strict=False).collect()] == ["abc", None, None, None]


def test_sql_function_joins_its_ring(spark, master_keys):
    """The key is found by a join, so its cost does not grow with the ring."""
    cells = spark.createDataFrame([(f"{W}::{P}",), (None,)], "ssn string")
    register_decrypt_function(spark, resolve_keyring(cells, ["ssn"], master_keys), "joined_ring", "open_joined")
    cells.createOrReplaceTempView("cells_to_join")
    opened = spark.sql("SELECT open_joined(ssn) AS ssn FROM cells_to_join")
    assert "Join" in opened._jdf.queryExecution().optimizedPlan().toString()
    assert {r.ssn for r in opened.collect()} == {"900-00-0001", None}
