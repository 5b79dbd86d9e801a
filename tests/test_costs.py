"""Expensive steps run once for each cell, and files stay small enough for one task."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from fieldseal.operators.columns import decrypt_columns, encrypt_columns
from fieldseal.operators.envelope import seal, unseal
from fieldseal.operators.keyring import generate_keyring
from fieldseal.operators.lookup import with_copies
from fieldseal.plans import warehouse
from fieldseal.plans.common import PROTECTED
from fieldseal.plans.sealing import TYPED, bound_cell_seal, typed_column_roundtrip
from fieldseal.plans.upkeep import migrate_to_envelopes


def mentions(df, name):
    return df._jdf.queryExecution().optimizedPlan().toString().count(name)


def scans(df, kind):
    return df._jdf.queryExecution().executedPlan().toString().count(f"FileScan {kind}")


def test_a_cell_is_decrypted_once(spark):
    cells = spark.createDataFrame([(1, "YWJj::YWJj")], "id long, cell string")
    ring = spark.createDataFrame([("YWJj", b"k" * 32)], "wrapped_key string, data_key binary")
    for on_error in ("raise", "null", "message"):
        assert mentions(unseal(cells, ["cell"], ring=ring, on_error=on_error, status_names={"cell": "status"}), "aesDecrypt") == 1


def test_bound_cells_are_not_sealed_again_to_find_headers(spark, small, monkeypatch):
    monkeypatch.setattr("fieldseal.operators.envelope.resolve_keyring", None)
    rows = bound_cell_seal(spark, small).collect()
    assert rows and all(r.ssn_ok in (True, None) and r.card_ok in (True, None) and not r.swapped_ssn_opens for r in rows)


def test_a_cell_under_a_supplied_key_is_decrypted_once(spark):
    cells = spark.createDataFrame([(1, "YWJj")], "id long, cell string")
    assert mentions(decrypt_columns(cells, ["cell"], b"k" * 32), "aesDecrypt") == 1


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_copies_are_counted_without_repeating_the_shared_values(spark, broadcast_rows):
    rows = spark.createDataFrame([(i, value) for i, value in enumerate(["a", "b", None, "a", None, "c", "a", "b"])], "id long, value string")
    counted = with_copies(rows, "value", "copies", broadcast_rows=broadcast_rows)
    assert [r.copies for r in counted.orderBy("id").collect()] == [3, 2, 0, 3, 0, 1, 3, 2]
    assert mentions(counted, "Generate") == 0


def test_merged_records_are_sealed_once_repeats_are_gone(spark, monkeypatch):
    # Numbers and master keys are made up for this test.
    schema = "record_id long, first_last_name string, ssn string, credit_card_number string"
    keys = spark.createDataFrame([("old", b"o" * 32), ("new", b"n" * 32)], "key_id string, master_key binary")
    target = spark.createDataFrame([(1, "A", "1", None), (2, "B", "2", "22")], schema)
    updates = spark.createDataFrame([(2, "C", "3", "33")] * 5 + [(3, "D", None, "44")] * 4, schema)
    sealed = []

    def counted(rows, *args):
        sealed.append(rows.count())
        return seal(rows, *args)

    monkeypatch.setattr(warehouse, "seal", counted)
    old, new = (warehouse.fresh_ring(spark, keys, name) for name in ("old", "new"))
    merged = warehouse.upsert_sealed_by_record(spark, seal(target, PROTECTED, old), updates, keys, new)
    assert sorted(map(tuple, merged.collect())) == [
        (1, "A", "1", None, "kept"), (2, "C", "3", "33", "updated"), (3, "D", None, "44", "inserted"),
    ]
    assert sealed == [2]


def test_migrated_cells_are_read_back_in_one_scan(spark, tmp_path):
    # Numbers and keys are made up for this test.
    keys = spark.createDataFrame([("new", b"n" * 32)], "key_id string, master_key binary")
    rows = [(1, "1", "11"), (2, None, ""), (2, None, ""), (3, "é", None), (None, None, None)]
    cells = {"ssn": "old_ssn", "credit_card_number": "old_card"}
    for name, some in (("rows", rows), ("none", [])):
        clear = spark.createDataFrame(some, "record_id long, ssn string, credit_card_number string")
        old = encrypt_columns(clear, PROTECTED, b"o" * 32, names=cells)
        ring = generate_keyring(spark, keys, "new", list(PROTECTED))
        moved = migrate_to_envelopes(old, cells, b"o" * 32, ring, keys, f"{tmp_path}/{name}")
        assert scans(moved, "parquet") == 1
        size = lambda v: None if v is None else len(v.encode()) + 28
        assert Counter(map(tuple, moved.collect())) == Counter((i, s, c, size(s), size(c)) for i, s, c in some)


def test_typed_cells_are_read_back_in_one_scan(spark, tmp_path):
    # Records and the master key are made up for this test.
    keys = spark.createDataFrame([("mk", b"k" * 32)], "key_id string, master_key binary")
    opened = datetime(2024, 1, 2, 3, 4, 5, 678901)
    rows = [(1, date(1990, 2, 3), Decimal("12.30"), opened, True), (2, None, Decimal("-0.01"), None, False)]
    rows += [rows[1], (3, None, None, None, None), (None, date(1, 1, 1), None, opened, None)]
    schema = "record_id long, birth_date date, credit_limit decimal(12,2), opened_at timestamp_ntz, card_active boolean"
    for name, some in (("rows", rows), ("none", [])):
        folder = f"{tmp_path}/{name}"
        spark.createDataFrame(some, schema).write.parquet(f"{folder}/cardholder_records.parquet")
        keys.write.parquet(f"{folder}/master_keys.parquet")
        back = typed_column_roundtrip(spark, folder, "mk")
        assert scans(back, "csv") == 1 and back.columns == ["record_id", *TYPED]
        assert Counter(map(tuple, back.collect())) == Counter(some)
