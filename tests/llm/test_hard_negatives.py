"""Mined negatives against a comparison of every anchor with every row."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fieldseal.llm.hard_negatives import FARTHEST, Tree, _other_leaves, mine_hard_negatives, plant, whole_numbers

SCHEMA = "id long, label int, vector array<double>, rank string"


def expected(rows, is_anchor, positives=5, negatives=3):
    rows = sorted({(i, label, tuple(v)) for i, label, v in rows if None not in (i, label, v) and len(v)})
    width = max((len(v) for *_, v in rows), default=0)
    filled = np.array([v + (0,) * (width - len(v)) for *_, v in rows])
    out = set()
    for a, (anchor, label, _) in enumerate(rows):
        if is_anchor(anchor):
            scores = (filled @ filled[a]).astype(int)
            order = sorted((-s, i, k) for k, (s, (i, *_)) in enumerate(zip(scores, rows)) if i != anchor)
            for top, positive, _ in [x for x in order if rows[x[2]][1] == label][:positives]:
                fits = [x for x in order if rows[x[2]][1] != label and 50 * -top <= 100 * -x[0] <= 95 * -top]
                out |= {(anchor, positive, k + 1, i, -top, -s) for k, (s, i, _) in enumerate(fits[:negatives])}
    return out


def test_tree_search_finds_what_a_full_comparison_finds(spark, monkeypatch):
    monkeypatch.setattr("fieldseal.llm.hard_negatives.plant", lambda rows: plant(rows, sample_rows=200, leaf_rows=60, fanout=4))
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(6, 8))
    rows = [(i, int(i % 5), np.floor(40 * (centres[i % 6] + 0.3 * draw.normal(size=8))).tolist()) for i in range(900)]
    rows += [(i, i % 3, rows[0][2]) for i in range(900, 1200)]  # one vector, very often
    table = spark.createDataFrame([(*r, "other") for r in rows], SCHEMA)
    found = [tuple(r) for r in mine_hard_negatives(table, F.col("id") % 20 == 0).collect()]
    wanted = expected(rows, lambda i: i % 20 == 0)
    assert set(found) == wanted and len(found) == len(wanted) > 500


def test_vectors_are_not_copied_for_every_leaf_of_a_batch():
    vectors = np.random.default_rng(5).normal(size=(400, 4))
    tree = Tree(float(np.sqrt((vectors**2).sum(1).max())))
    tree.grow(tree.lifted(vectors), leaf_sample=10, fanout=4)
    home = tree.deal(tree.lifted(vectors), measure=True)
    every = [np.array([edge]) for edge in (-FARTHEST, FARTHEST)]
    batch = pd.DataFrame({"vector": list(vectors), "home": home, "low": [every[0]] * 400, "high": [every[1]] * 400})
    (out,) = _other_leaves(tree)(iter([batch]))
    assert len(out) == 400 and tree.leaves > 30
    assert all(sorted([*leaves, own]) == list(range(tree.leaves)) for leaves, own in zip(out["leaves"], home))


def test_odd_rows(spark):
    rows = [
        (0, 1, [4.0, 3.0]), (0, 1, [4.0, 3.0]), (1, 1, [4.0]), (2, 1, [4.0]), (3, 2, [3.0, 0.0]), (4, 3, [3.0]),
        (5, None, [4.0, 3.0]), (6, 2, None), (None, 2, [3.0, 0.0]), (7, 2, []), (8, 2, [-4.0, 0.0]), (9, 2, [0.0, 0.0]),
    ]
    table = spark.createDataFrame([(*r, "other") for r in rows], SCHEMA)
    found = [tuple(r) for r in mine_hard_negatives(table, F.col("id") == 0).collect()]
    assert set(found) == expected(rows, lambda i: i == 0) == {(0, p, r, n, 16, 12) for p in (1, 2) for r, n in ((1, 3), (2, 4))}
    assert len(found) == 4
    assert mine_hard_negatives(table.limit(0), F.col("id") == 0).collect() == []
    assert mine_hard_negatives(table, F.col("id") == 77).collect() == []


@pytest.mark.parametrize("vector, whole", [([0.5, -0.001], [128, -1]), ([0.5, None], None), ([float("nan")], None), ([float("-inf")], None), (None, None), ([], [])])
def test_components_become_whole_numbers(spark, vector, whole):
    table = spark.createDataFrame([(vector,)], "v array<float>")
    assert table.select(whole_numbers(F.col("v")).alias("w")).first().w == whole
