import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from fieldseal.llm import repeated_text
from fieldseal.llm.repeated_text import common_prefixes, remove_repeats, repeated_ranges, suffix_array

SCHEMA = "doc_id long, text string, start int, row string"


def expected(texts: list[str | None], length: int) -> list[tuple]:
    raws = [(t or "").encode() for t in texts]
    seen = Counter(r[i : i + length] for r in raws for i in range(len(r) - length + 1))
    rows = []
    for doc_id, raw in enumerate(raws):
        gone = [False] * len(raw)
        for i in range(len(raw) - length + 1):
            if seen[raw[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        spans = sum(g and not before for before, g in zip([False, *gone], gone))
        rows.append((doc_id, len(raw), len(raw) - len(kept), spans, hashlib.sha256(kept).hexdigest()))
    return rows


def prose(random_words: random.Random, count: int) -> str:
    return " ".join("".join(random_words.choices("abcdéfgh", k=5)) for _ in range(count))


@pytest.mark.parametrize("letters", [1, 2, 4])
def test_suffix_array_and_common_prefixes_match_sorting(letters):
    draw = np.random.default_rng(letters)
    for _ in range(60):
        data = draw.integers(0, letters, draw.integers(1, 70)).astype(np.uint8)
        raw = data.tobytes()
        order = sorted(range(len(raw)), key=lambda i: raw[i:])
        assert suffix_array(data).tolist() == order
        shared = [0]
        for a, b in zip(order, order[1:]):
            pairs = list(zip(raw[a:], raw[b:]))
            shared.append(next((k for k, (x, y) in enumerate(pairs) if x != y), len(pairs)))
        assert common_prefixes(data, np.array(order)).tolist() == shared


@pytest.mark.parametrize("shard_pieces, halvings", [(2048, 4), (4, 4), (2, 1)])
def test_repeats_match_brute_force(spark, monkeypatch, shard_pieces, halvings):
    """A small shard size cuts the pieces of one passage up, and after a single
    halving deals it over many shards."""
    monkeypatch.setattr(repeated_text, "SHARD_PIECES", shard_pieces)
    monkeypatch.setattr(repeated_text, "HALVINGS", halvings)
    r = random.Random(5)
    passage = prose(r, 60)
    texts = [None, "", "a" * 900, "b" * 199, "c" * 200, "ab" * 300, passage, passage, passage[:150], prose(r, 90)]
    texts += [prose(r, 12) + passage + prose(r, 12) for _ in range(25)] + [prose(r, 9) + passage[40:260]]
    texts += [prose(r, 20) + passage[:120] + prose(r, 20) for _ in range(12)]  # a line shorter than a window
    rows = [(i, t, 7, "other") for i, t in enumerate(texts)]
    result = remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, result)) == expected(texts, 200)


def test_repeated_rows_and_empty_table(spark):
    text = "one two three four five " * 3 + "x" * 200
    both = remove_repeats(spark.createDataFrame([(1, text, 0, ""), (1, text, 0, ""), (None, None, None, None)], SCHEMA)).collect()
    assert sorted((r.n_bytes, r.n_removed) for r in both) == [(0, 0), (len(text), len(text)), (len(text), len(text))]
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).collect() == []


def test_the_search_is_no_part_of_the_plan_that_collects_its_ranges(spark):
    texts = spark.createDataFrame([(i, "x" * 300) for i in range(3)], "row long, text string")
    plan = repeated_ranges(texts)._jdf.queryExecution().optimizedPlan().toString()
    assert "MapInPandas" not in plan and "Union" not in plan
