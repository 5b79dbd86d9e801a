import random
import re

import numpy as np
import xxhash

from fieldseal.llm import simhash_dedup
from fieldseal.llm.components import components
from fieldseal.llm.simhash_dedup import close_pairs, fingerprint, fingerprint_links, keep_one_per_group, near_duplicate_groups


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reference_roots(values: list[int], radius: int) -> dict[int, int]:
    root = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= radius and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def flipped(r: random.Random, value: int, count: int) -> int:
    for bit in r.sample(range(64), count):
        value ^= 1 << bit
    return value


def test_fingerprint():
    for text in (None, "", " \t\n", "One", "One TWO", "É a\x0bb\x0cc d e f " * 9, "a b c a b c a b c"):
        assert fingerprint(text) % 2**64 == reference_fingerprint(text)


def test_close_pairs_match_bit_counts():
    r = random.Random(1)
    values = [r.getrandbits(64) for _ in range(40)]
    values += [flipped(r, v, r.randrange(7)) for v in values * 2]
    found = set(zip(*(side.tolist() for side in close_pairs(np.array(values, np.uint64), 3))))
    assert found == {(i, j) for i, a in enumerate(values) for j, b in enumerate(values) if (a ^ b).bit_count() <= 3}


def test_links_reach_all_fingerprints_within_the_radius(spark, monkeypatch):
    """Tiles of four rows split every bucket, as a hot one would be."""
    monkeypatch.setattr(simhash_dedup, "TILE_ROWS", 4)
    r = random.Random(2)
    values = [r.getrandbits(64) for _ in range(12)]
    for _ in range(90):
        values.append(flipped(r, r.choice(values), r.randrange(1, 5)))
    values = sorted(set(values))
    signed = spark.createDataFrame([(v - 2**64 if v >> 63 else v,) for v in values], "fingerprint long")
    roots = {row.node % 2**64: row.root % 2**64 for row in components(fingerprint_links(signed)).collect()}
    expected = reference_roots(values, 3)
    groups = lambda root: {frozenset(v for v in values if root.get(v, v) == k) for k in {root.get(v, v) for v in values}}
    assert groups(roots) == groups(expected)


def test_groups_and_kept_documents(spark):
    long_text = " ".join(f"word{i}" for i in range(300))
    rows = [(5, long_text), (3, long_text + " end"), (3, long_text + " end"), (8, None), (9, ""), (7, "other words here"), (None, long_text)]
    documents = spark.createDataFrame([(*r, "kept", "c") for r in rows], "doc_id long, text string, fingerprint string, component_id string")
    found = {(r.doc_id, r.component_id) for r in near_duplicate_groups(documents).collect()}
    assert found == {(5, 3), (3, 3), (8, 8), (9, 8), (7, 7), (None, 3)}
    kept = keep_one_per_group(spark, documents, "")
    assert kept.columns == documents.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["3", "7", "8"]
    assert near_duplicate_groups(documents.limit(0)).collect() == []


def test_one_row_is_kept_whatever_the_ids(spark):
    first, second, third = (" ".join(f"{w}{i}" for i in range(200)) for w in ("x", "y", "z"))
    rows = [(None, first), (None, first), (None, first + " end"), (None, second), (1, third), (2, third), (2, "an unlike text"), (2, "an unlike text")]
    documents = spark.createDataFrame(rows, "doc_id int, text string")
    kept = [(r.doc_id, r.text[:2]) for r in keep_one_per_group(spark, documents, "").collect()]
    assert sorted(kept, key=str) == [(1, "z0"), (2, "an"), (None, "x0"), (None, "y0")]
    assert keep_one_per_group(spark, documents.limit(0), "").collect() == []
