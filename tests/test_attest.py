"""Proofs of tables against changes made to small tables."""

from __future__ import annotations

from fieldseal.plans.attest import changed_records, write_proof

SCHEMA = "record_id long, name string, cell binary"
ROWS = [(i, f"name {i}", bytes([i % 256])) for i in range(2000)] + [(5000, None, b""), (5001, "", None), (5002, "a", b"b"), (5002, "a", b"b"), (None, "no id", b"")]


def proof(spark, rows, path):
    return write_proof(spark.createDataFrame(rows, SCHEMA).repartition(3), str(path))


def test_order_does_not_matter_and_counts_do(spark, tmp_path):
    root = proof(spark, ROWS, tmp_path / "a")
    assert proof(spark, ROWS[::-1], tmp_path / "b") == root
    assert changed_records(spark, f"{tmp_path}/a", f"{tmp_path}/b").collect() == []
    assert proof(spark, [*ROWS, ROWS[7]], tmp_path / "c") != root
    assert [tuple(r) for r in changed_records(spark, f"{tmp_path}/a", f"{tmp_path}/c").collect()] == [(7, "altered")]
    assert set(spark.read.parquet(f"{tmp_path}/a/records").columns) == {"record", "digest", "place", "branch"}


def test_each_change_is_named(spark, tmp_path):
    later = [r for r in ROWS if r[0] not in (3, 4, None)]
    later = [{5000: (5000, "", b""), 5001: (5001, None, None), 5002: (5002, "ab", b""), 9: (9, "name 9", b"\x0a")}.get(r[0], r) for r in later] + [(7000, None, None)]
    proof(spark, ROWS, tmp_path / "a")
    proof(spark, later, tmp_path / "b")
    found = {tuple(r) for r in changed_records(spark, f"{tmp_path}/a", f"{tmp_path}/b").collect()}
    assert found == {(3, "removed"), (4, "removed"), (None, "removed"), (7000, "added"), *((i, "altered") for i in (9, 5000, 5001, 5002))}
    plan = changed_records(spark, f"{tmp_path}/a", f"{tmp_path}/b")._jdf.queryExecution().toString()
    assert "PushedFilters: [In(branch" in plan


def test_empty_tables(spark, tmp_path):
    assert proof(spark, [], tmp_path / "a") == ""
    proof(spark, ROWS[:2], tmp_path / "b")
    assert {tuple(r) for r in changed_records(spark, f"{tmp_path}/a", f"{tmp_path}/b").collect()} == {(0, "added"), (1, "added")}
