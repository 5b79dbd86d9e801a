"""The line index against plain sets, after additions and removals."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from fieldseal.llm.line_index import CuckooFilter, LineIndex

SCHEMA = "doc_id long, text string, line string, document int"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SHARED = "All rights are reserved by the authors."


def key(line):
    return line.strip(" \t\n\v\f\r").translate(LOWER)


def expected(rows):
    held = defaultdict(set)
    age = lambda doc_id: -1 if doc_id is None else doc_id
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            held[key(line)].add(age(doc_id))
    gone = lambda doc_id, line: len(key(line)) >= 20 and len(held[key(line)]) >= 3 and max(held[key(line)]) != age(doc_id)
    return sorted((age(i), None if t is None else "\n".join(x for x in t.split("\n") if not gone(i, x))) for i, t in rows if t is not None)


def cleaned(index, rows, spark):
    found = index.clean(spark.createDataFrame([(*r, "other", 5) for r in rows], SCHEMA)).collect()
    assert all(r.line == "other" and r.document == 5 for r in found) and len(found) == len(rows)
    return sorted((-1 if r.doc_id is None else r.doc_id, r.text) for r in found if r.text is not None)


def made_rows():
    draw = np.random.default_rng(5)
    common = [f"{SHARED} Part {k} of the notice" for k in range(12)]
    rows = [(i, "\n".join([f"Own line number {i}, nobody else has it", *draw.choice(common, 3), "short", "", common[i % 12].upper() + " \t"])) for i in range(60)]
    return rows + [
        (100, SHARED), (101, f"  {SHARED.lower()}\r\n{SHARED}\nrest"), (102, f"{SHARED}\n{SHARED}"), (None, SHARED), (None, f"{SHARED}\nwithout an id"),
        (103, None), (104, ""), (105, "\n\n"), (106, "é" * 19 + "\n" + "é" * 20), (107, "é" * 19 + "\n" + "é" * 20), (108, "é" * 19 + "\n" + "é" * 20),
        (109, (SHARED + "\n") * 50_000 + "the end"), (110, "\n".join(f"line {k} of a very long text" for k in range(50_000))), (111, SHARED),
    ]


def test_lines_go_and_come_back_as_documents_are_added_and_removed(spark, tmp_path):
    rows = made_rows()
    frame = lambda some: spark.createDataFrame([(*r, "other", 5) for r in some], SCHEMA)
    index = LineIndex(spark, f"{tmp_path}/index", shards=3)
    index.add(frame(rows))
    assert cleaned(index, rows, spark) == expected(rows)
    more = [(i + 500, text) for i, text in rows[:20]] + [(600, SHARED)]
    index.add(frame(more))
    assert cleaned(index, rows + more, spark) == expected(rows + more)
    index.remove(frame(more + rows[20:]))
    assert cleaned(index, rows[:20], spark) == expected(rows[:20])
    index.remove(frame(rows[2:20]))
    assert cleaned(index, rows[:2], spark) == expected(rows[:2]) == sorted(rows[:2])


def test_a_stopped_change_leaves_the_index_as_it_was(spark, tmp_path, monkeypatch):
    rows = [(i, SHARED) for i in range(2)]
    frame = lambda some: spark.createDataFrame(some, "doc_id long, text string")
    index = LineIndex(spark, f"{tmp_path}/index")
    index.add(frame(rows))
    with monkeypatch.context() as broken:
        broken.setattr("fieldseal.llm.line_index.FILTER", "shard int, slots nothing")
        with pytest.raises(Exception):
            index.add(frame([(2, SHARED)]))
    assert [r.text for r in index.clean(frame(rows)).collect()] == [SHARED, SHARED]


def test_empty_table(spark, tmp_path):
    index, nothing = LineIndex(spark, f"{tmp_path}/index"), spark.createDataFrame([], "doc_id long, text string")
    index.add(nothing)
    assert index.clean(nothing).collect() == []


def test_filter_holds_what_was_added_and_forgets_what_was_removed():
    lines = np.random.default_rng(1).integers(0, 1 << 63, (20_000, 2)).astype(np.uint64)
    held = CuckooFilter.holding(lines[:6000])
    assert held.holds(lines[:6000]).all() and held.holds(lines[6000:]).mean() < 0.01
    held.remove(lines[:3000])
    assert held.holds(lines[3000:6000]).all() and held.holds(lines[:3000]).mean() < 0.01
    assert held.add(lines[6000:9000]) and held.holds(lines[3000:9000]).all()
