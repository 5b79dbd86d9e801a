"""Records and their sealing receipts, in two streams, against plain look-ups."""

from __future__ import annotations

import datetime

import pytest

from fieldseal.plans.common import table
from fieldseal.streaming.jobs import stream_seal_reconcile

DAY = datetime.timedelta(hours=24)


def expected(spark, tables_dir):
    sealed = {}
    for r in table(spark, tables_dir, "seal_receipts").collect():
        sealed[r.record_id] = min(sealed.get(r.record_id, r.sealed_at), r.sealed_at)
    for r in table(spark, tables_dir, "cardholder_records").select("record_id", "source_path", "ingested_at").distinct().collect():
        at = sealed.get(r.record_id)
        if at is None or at > r.ingested_at + DAY:
            yield (*r, "missing" if at is None else "late", at)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_late_and_missing_receipts_are_told_apart(spark, data_root, name):
    found = [tuple(r) for r in stream_seal_reconcile(spark, f"{data_root}/{name}").collect()]
    assert len(found) == len(set(found)) and set(found) == set(expected(spark, f"{data_root}/{name}"))
    assert {r[3] for r in found} == {"late", "missing"}


def test_edges_and_unknown_records(spark, tmp_path):
    at = datetime.datetime(2025, 3, 1)
    second = datetime.timedelta(seconds=1)
    records = [(i, "file", at) for i in range(1, 7)] + [(1, "file", at)]
    receipts = [(1, at + DAY), (2, at + DAY + second), (3, at - DAY), (4, at + 9 * DAY), (4, at + second), (9, at), (5, at + 400 * DAY), (5, at + 500 * DAY)]
    spark.createDataFrame(records, "record_id long, source_path string, ingested_at timestamp_ntz").write.parquet(f"{tmp_path}/cardholder_records.parquet")
    spark.createDataFrame(receipts, "record_id long, sealed_at timestamp_ntz").write.parquet(f"{tmp_path}/seal_receipts.parquet")
    found = {(r.record_id, r.status, r.sealed_at) for r in stream_seal_reconcile(spark, str(tmp_path)).collect()}
    assert found == {(2, "late", at + DAY + second), (5, "late", at + 400 * DAY), (6, "missing", None)}
