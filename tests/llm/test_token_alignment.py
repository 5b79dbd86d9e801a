"""Aligned tokens against sets of token ends, text by text."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

from tokenizers import Tokenizer

from fieldseal.llm.token_alignment import TokenizerPair, align_texts, measure_alignment, tokenizer_files

TEXTS = [
    "The quick brown fox, naïve café.", "The quick brown fox, naïve café.", "", None, " ", "two  spaces\n\nand\tlines\r\n", "日本語 and 😀 emoji",
    "<|endoftext|> <s> </s> [INST]", "a lower one eighth block ▁ reads as a space", "x", "0123456789" * 9, "word " * 30_000, "a" * 40_000,
]


def expected(texts, files):
    both, reader = TokenizerPair(*files), Tokenizer.from_str(files[0])
    reader.encode_special_tokens = True
    counts, found = Counter(), []
    for text in texts:
        a, b = reader.encode(" " + (text or ""), add_special_tokens=False).ids, both.pieces.encode(text or "")
        spelled = [(i, both.a_bytes[i]) for i in a], [(i, both.b_bytes[i]) for i in b]
        if not text or any(b"".join(x for _, x in side) != (" " + text).encode() for side in spelled):
            found.append(None)
            continue
        ends = []
        for side in spelled:
            at, ending = 0, {}
            for i, raw in side:
                at += len(raw)
                ending[at] = i
            ends.append(ending)
        groups, held = [], ([], [])
        for at in sorted(ends[0].keys() | ends[1].keys()):
            for side, ending in zip(held, ends):
                side += [ending[at]] if at in ending else []
            if at in ends[0] and at in ends[1]:
                groups.append("|".join(",".join(map(str, side)) for side in held))
                counts[ends[0][at], ends[1][at]] += 1
                held = ([], [])
        links = [(ends[0][at], ends[1][at]) for at in ends[0] if at in ends[1]]
        found.append((len(a), len(b), groups, links))
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    for one in found:
        if one is None:
            yield 0, 0, 0, 0, 0, 0, ""
        else:
            a, b, groups, links = one
            yield a, b, len(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), hashlib.sha256(";".join(groups).encode()).hexdigest()


def test_measures_match_a_plain_alignment(spark):
    files = tokenizer_files()
    rows = [(k if k else None, text, "other", -1) for k, text in enumerate(TEXTS)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, high string, copies int")
    found = {r.doc_id: tuple(r)[1:] for r in measure_alignment(documents, files).collect()}
    wanted = list(expected(TEXTS, files))
    assert found == {doc_id: measures for (doc_id, *_), measures in zip(rows, wanted)}
    assert sum(m[0] == 0 for m in wanted) == 3


def test_each_distinct_text_is_aligned_once(spark):
    documents = spark.createDataFrame([(i, "one two three" if i % 3 else "four") for i in range(30)], "doc_id long, text string")
    rows = align_texts(documents, tokenizer_files(), with_groups=True).collect()
    assert sorted(r.copies for r in rows) == [10, 20]
    assert all(hashlib.sha256(r.groups.encode()).hexdigest() == r.groups_sha256 for r in rows)


def test_empty_table(spark):
    assert measure_alignment(spark.createDataFrame([], "doc_id long, text string"), tokenizer_files()).collect() == []
