"""Planned grant changes against decrypting as each reader, before and after."""

from __future__ import annotations

import datetime

import pytest

from fieldseal.operators.envelope import unseal
from fieldseal.plans import unsealing
from fieldseal.plans.common import PROTECTED, table


def open_cells(spark, tables_dir, key_ids):
    keys = table(spark, tables_dir, "master_keys").filter(" OR ".join(f"key_id = '{k}'" for k in key_ids) or "false")
    names = {c: f"{c}_status" for c in PROTECTED}
    rows = unseal(table(spark, tables_dir, "sealed_records"), PROTECTED, keys, on_error="null", status_names=names).collect()
    return {(r.record_id, c, r.source_path) for r in rows for c in PROTECTED if r[f"{c}_status"] == "ok"}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_gains_and_losses_match_decrypting_as_the_reader(spark, data_root, name):
    tables_dir = f"{data_root}/{name}"
    found = unsealing.reader_grant_changes(spark, tables_dir).collect()
    assert len(found) == len({tuple(r) for r in found})
    grants = {(r.reader, r.key_id) for r in table(spark, tables_dir, "key_grants").collect()}
    changes = [r for r in table(spark, tables_dir, "grant_changes").collect() if r.action in ("grant", "revoke")]
    after = set(grants)
    for r in sorted(changes, key=lambda r: (r.effective_at or datetime.datetime.min, r.change_id)):
        (after.add if r.action == "grant" else after.discard)((r.reader, r.key_id))
    readers = sorted({r for r, _ in grants | after if r is not None})
    opened = {}
    for reader in readers[:: max(len(readers) // 4, 1)]:
        sides = []
        for held in (grants, after):
            keys = tuple(sorted(k for r, k in held if r == reader and k is not None))
            opened.setdefault(keys, None)
            opened[keys] = opened[keys] or open_cells(spark, tables_dir, keys)
            sides.append(opened[keys])
        expected = {(i, c, "lost", p) for i, c, p in sides[0] - sides[1]} | {(i, c, "gained", p) for i, c, p in sides[1] - sides[0]}
        assert {tuple(r)[1:] for r in found if r.reader == reader} == expected
