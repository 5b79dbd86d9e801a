"""Grants in force at load time against a look-up for each cell."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from fieldseal.operators.envelope import unseal
from fieldseal.plans import grant_history
from fieldseal.plans.common import PROTECTED, table


def expected(spark, tables_dir):
    keys = {r.key_id: bytes(r.master_key) for r in table(spark, tables_dir, "master_keys").collect()}
    grants = table(spark, tables_dir, "grant_history").collect()
    ids, statuses = {c: f"{c}_key" for c in PROTECTED}, {c: f"{c}_status" for c in PROTECTED}
    cells = unseal(table(spark, tables_dir, "sealed_records"), PROTECTED, table(spark, tables_dir, "master_keys"), status_names=statuses, key_id_names=ids)
    out = {}
    for r in cells.distinct().collect():
        for c in PROTECTED:
            for g in grants if r[statuses[c]] == "ok" else ():
                in_force = g.granted_at <= r.loaded_at and (g.revoked_at is None or r.loaded_at < g.revoked_at)
                if in_force and keys.get(g.key_id) == keys[r[ids[c]]]:
                    place = (g.reader, r.record_id, c)
                    out[place] = max(out.get(place, (datetime.datetime.min, 0)), (g.granted_at, g.grant_id))
    return {(*place, grant_id, at) for place, (at, grant_id) in out.items()}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_open_cells_and_their_grants(spark, data_root, name):
    found = [tuple(r) for r in grant_history.grants_as_of(spark, f"{data_root}/{name}").collect()]
    assert set(found) == expected(spark, f"{data_root}/{name}") and len(found) == len(set(found))


def test_edges_ties_and_keys_of_two_names(spark, small, tmp_path):
    table(spark, small, "sealed_records").write.parquet(f"{tmp_path}/sealed_records.parquet")
    keys = table(spark, small, "master_keys")
    keys.union(keys.filter("key_id = 'mk-pci-2025'").withColumn("key_id", F.lit("another name"))).write.parquet(f"{tmp_path}/master_keys.parquet")
    times = sorted({r.loaded_at for r in table(spark, small, "sealed_records").collect()})
    at, day = times[len(times) // 2], datetime.timedelta(days=1)
    rows = [
        (1, "from then", "mk-pci-2025", at, None), (2, "until then", "mk-pci-2025", times[0], at), (3, "never", "mk-pci-2025", at, at),
        (4, "backwards", "mk-pci-2025", at, at - day), (5, "tie", "mk-pci-2025", times[0], None), (6, "tie", "another name", times[0], None),
        (7, "Tie", "no such key", times[0], None), (8, "too late", "mk-pci-2025", times[-1] + day, None),
    ]
    spark.createDataFrame(rows, "grant_id long, reader string, key_id string, granted_at timestamp_ntz, revoked_at timestamp_ntz").write.parquet(f"{tmp_path}/grant_history.parquet")
    found = {tuple(r) for r in grant_history.grants_as_of(spark, str(tmp_path)).collect()}
    assert found == expected(spark, str(tmp_path))
    assert {r[0] for r in found} == {"from then", "until then", "tie"} and {r[3] for r in found if r[0] == "tie"} == {6}
