"""Planned lifetimes of master keys, and what they do to sealed cells."""

from __future__ import annotations

import datetime
from collections import Counter

import pytest
from pyspark.sql import Row

from fieldseal.operators.envelope import unseal
from fieldseal.plans.common import PROTECTED, table
from fieldseal.plans.key_lifecycle import enforce_lifetimes, key_lifecycle_enforce, planned_actions

AT = datetime.datetime(2027, 1, 1)
PAST, FUTURE = AT, AT + datetime.timedelta(microseconds=1)


def test_successors_are_followed_to_the_first_in_force():
    plan = lambda key, retired, destroyed, heir: Row(key_id=key, retired_at=retired, destroy_at=destroyed, successor_id=heir)
    lifetimes = [
        plan("a", PAST, FUTURE, "b"), plan("b", PAST, None, "absent"), plan("absent", None, None, "c"), plan("c", FUTURE, None, None),
        plan("loop", PAST, None, "pool"), plan("pool", PAST, None, "loop"), plan("self", PAST, None, "self"), plan("end", PAST, None, None),
        plan("gone", PAST, PAST, "c"), plan("lost", PAST, None, "nowhere"), plan("over", PAST, None, "gone"),
    ]
    present = ["a", "b", "c", "loop", "pool", "self", "end", "gone", "lost", "over", "free"]
    found = {key: (action, heir) for key, action, heir in planned_actions(present, lifetimes, AT)}
    stuck = {key: ("stuck", key) for key in ("loop", "pool", "self", "end", "lost")}
    assert found == stuck | {"a": ("rewrapped", "c"), "b": ("rewrapped", "c"), "over": ("rewrapped", "c"), "c": ("kept", "c"), "free": ("kept", "free"), "gone": ("erased", None)}


@pytest.mark.parametrize("name, at", [("sf0.001", AT), ("odd", AT), ("sf0.001", datetime.datetime(2200, 1, 1))])
def test_cells_move_or_go_and_keep_their_values(spark, data_root, tmp_path, name, at):
    tables_dir = f"{data_root}/{name}"
    keys, lifetimes = table(spark, tables_dir, "master_keys"), table(spark, tables_dir, "key_lifetimes")
    ids = {c: f"{c}_key" for c in PROTECTED}
    opened = lambda sealed: unseal(sealed, PROTECTED, keys, key_id_names=ids).collect()
    source = table(spark, tables_dir, "sealed_records")
    plan = {key: (action, heir) for key, action, heir in planned_actions([r.key_id for r in keys.collect()], lifetimes.collect(), at)}

    found = [tuple(r) for r in key_lifecycle_enforce(spark, tables_dir, at=at, output=f"{tmp_path}/out").collect()]
    filled = {(r.record_id, c) for r in source.collect() for c in PROTECTED if r[c] is not None}
    expected = {(r.record_id, c, r[ids[c]], *plan.get(r[ids[c]], ("unknown", None))) for r in opened(source) for c in PROTECTED if (r.record_id, c) in filled}
    assert set(found) == expected and len(found) == len(expected)

    after = spark.read.parquet(f"{tmp_path}/out/table")
    heir = lambda key: plan[key][1] if key else None
    kept = lambda r, c: (None, None) if plan.get(r[ids[c]], ("", ""))[0] == "erased" else (r[c], heir(r[ids[c]]))
    assert Counter((r.record_id, *[(r[c], r[ids[c]]) for c in PROTECTED]) for r in opened(after)) == Counter((r.record_id, *[kept(r, c) for c in PROTECTED]) for r in opened(source))
    again = enforce_lifetimes(after, keys, lifetimes, at)
    assert Counter(map(tuple, again.select(*after.columns).collect())) == Counter(map(tuple, after.collect()))
