"""Align the tokens of two tokenizers, and count which tokens correspond.

A byte-level BPE (A) and a sentence-piece model (B) cut the same bytes into
tokens.  Where both end a token, the text is cut into groups, the smallest
pieces that both can say exactly.  The two tokens that end a group are linked.

Corpora repeat texts, so the corpus is first dealt by whole text.  Each
distinct text is tokenized and aligned once, its links count as often as the
text occurs, and its measures are joined back to every document that holds it.

One of two linked tokens ends with the other one's bytes.  There are thus no
more kinds of links than both vocabularies have bytes, however large the
corpus is, and their counts may be held in memory.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldseal.llm.texts import corpus_table, stored

#: How the byte-level BPE cuts a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ALIGNED = "high long, low long, copies long, n_a long, n_b long, n_groups long, pairs array<long>, times array<long>, groups_sha256 string"
MEASURES = ["n_a", "n_b", "n_groups", "groups", "pairs", "times"]
ROWS = 500


class TokenizerPair:
    """Both tokenizers, made from the contents of their files."""

    def __init__(self, byte_level_json: str, piece_model: bytes):
        self.byte_level_json, self.piece_model = byte_level_json, piece_model

    @cached_property
    def pieces(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.piece_model)

    @cached_property
    def a_bytes(self) -> dict[int, bytes]:
        """Each printable character of an entry stands for its own byte, and
        those from U+0100 on for the other bytes, in order."""
        own = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [byte for byte in range(256) if byte not in own]
        byte_of = {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(others)}
        parsed = json.loads(self.byte_level_json)
        special = {token["content"] for token in parsed["added_tokens"]}
        return {i: bytes(map(byte_of.__getitem__, token)) for token, i in parsed["model"]["vocab"].items() if token not in special}

    @cached_property
    def b_bytes(self) -> dict[int, bytes]:
        def spelled(i: int) -> bytes:
            piece = self.pieces.id_to_piece(i)
            return bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()

        return {i: spelled(i) for i in range(self.pieces.get_piece_size())}

    @cached_property
    def merger(self) -> tiktoken.Encoding:
        """Entries are numbered in the order in which they are merged."""
        return tiktoken.Encoding("a", pat_str=PATTERN, mergeable_ranks={token: i for i, token in self.a_bytes.items()}, special_tokens={})

    @cached_property
    def sizes(self) -> tuple[np.ndarray, np.ndarray]:
        return tuple(np.array([len(table.get(i, b"")) for i in range(max(table) + 1)]) for table in (self.a_bytes, self.b_bytes))

    @cached_property
    def spellings(self) -> list[str]:
        """Token ids followed by the mark behind them: ',' within a side, '|'
        between the sides and ';' between groups."""
        a, b = map(len, self.sizes)
        return [f"{i}{mark}" for size, marks in ((a, ",|"), (b, ",;")) for mark in marks for i in range(size)]

    def align(self, text: str) -> tuple[int, int, int, str, np.ndarray, np.ndarray]:
        """Tokens of A and B, groups, the groups written out, and the kinds of
        links (A id * 2^32 + B id) with how often each occurs.

        All are empty for a text that is empty or that a tokenizer alters."""
        nothing = 0, 0, 0, "", np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not text:
            return nothing
        a, b = self.merger.encode_ordinary(" " + text), self.pieces.encode(text, num_threads=1)
        raw = b" " + text.encode()
        if any(b"".join(map(table.__getitem__, ids)) != raw for ids, table in ((a, self.a_bytes), (b, self.b_bytes))):
            return nothing
        a, b = np.array(a), np.array(b)
        a_ends, b_ends = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        beside = np.searchsorted(b_ends, a_ends)
        a_last = np.flatnonzero(b_ends[beside] == a_ends)
        b_last = beside[a_last]
        pairs, times = np.unique((a[a_last] << 32) | b[b_last], return_counts=True)

        a_group, b_group = (np.searchsorted(last, np.arange(len(ids))) for last, ids in ((a_last, a), (b_last, b)))
        written = np.empty(len(a) + len(b), np.int64)
        a_size, b_size = map(len, self.sizes)
        a[a_last] += a_size
        b[b_last] += b_size
        written[np.arange(len(a)) + np.append(0, b_last + 1)[a_group]] = a
        written[np.arange(len(b)) + (a_last + 1)[b_group]] = b + 2 * a_size
        groups = "".join(map(self.spellings.__getitem__, written.tolist()))[:-1]
        return len(a), len(b), len(a_last), groups, pairs, times


def tokenizer_files(byte_level_json: str | None = None, piece_model: str | None = None) -> tuple[str, bytes]:
    """Contents of the two files, by default those in the folder TOKENIZER_DIR."""
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(byte_level_json or f"{folder}/byte_bpe_50k.json", encoding="utf-8") as a, open(piece_model or f"{folder}/piece_bpe_32k.model", "rb") as b:
        return a.read(), b.read()


@lru_cache(maxsize=1)
def _tokenizers(files: tuple[str, bytes]) -> TokenizerPair:
    return TokenizerPair(*files)


def text_key(text: Column) -> list[Column]:
    """Two independent hashes that together stand for a text."""
    return [F.xxhash64(text).alias("high"), F.xxhash64(F.lit(1), text).alias("low")]


def align_texts(documents: DataFrame, files: tuple[str, bytes], with_groups: bool = False) -> DataFrame:
    """One row per distinct text of ``documents``: its key (high, low), copies,
    n_a, n_b, n_groups, groups_sha256 (of ``a1,a2|b1;a3|b2,b3``; '' without
    tokens), and its kinds of links as ``pairs`` and ``times``.  ``with_groups``
    adds the groups as they are written out."""
    shared = documents.sparkSession.sparkContext.broadcast(files)

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both = _tokenizers(shared.value)
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                some = batch.iloc[at : at + ROWS]
                found = pd.DataFrame([both.align(text) for text in some["text"]], columns=MEASURES, index=some.index)
                found["groups_sha256"] = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in found["groups"]]
                yield pd.concat([some.drop(columns="text"), found if with_groups else found.drop(columns="groups")], axis=1)

    texts = documents.select(F.coalesce("text", F.lit("")).alias("text")).groupBy("text").agg(F.count("*").alias("copies"))
    return texts.select(*text_key(F.col("text")), "copies", "text").mapInPandas(align, ALIGNED + ", groups string" * with_groups)


def count_links(aligned: DataFrame) -> DataFrame:
    """(pair, n) for every kind of link, over all copies of all texts."""
    kinds = aligned.select("copies", F.inline(F.arrays_zip("pairs", "times")))
    return kinds.groupBy(F.col("pairs").alias("pair")).agg(F.sum(F.col("times") * F.col("copies")).alias("n"))


def measure_alignment(documents: DataFrame, files: tuple[str, bytes]) -> DataFrame:
    """``documents`` (doc_id, text) aligned: doc_id, n_a, n_b, n_groups,
    n_links, n_best (links whose kind is the commonest of their B token, ties
    included), count_sum (how common the kinds of its links are, summed) and
    groups_sha256.

    One row per row of ``documents``, repeated and NULL ids included.  NULL and
    empty texts, and texts that a tokenizer alters, have no tokens: zeros and
    an empty digest.  Further columns are ignored.
    """
    aligned = stored(align_texts(documents, files), "alignment")
    counts = count_links(aligned).toPandas().sort_values("pair")
    kinds, n = counts["pair"].to_numpy(np.int64), counts["n"].to_numpy(np.int64)
    best = n == counts.groupby(kinds & 0xFFFFFFFF)["n"].transform("max").to_numpy(np.int64)
    shared = documents.sparkSession.sparkContext.broadcast((kinds, n, best))

    def weigh(pairs: pd.Series, times: pd.Series) -> pd.DataFrame:
        kinds, n, best = shared.value
        rows = []
        for pair, often in zip(pairs, times):
            at = np.searchsorted(kinds, pair)
            rows.append((often.sum(), often[best[at]].sum(), (often * n[at]).sum()) if len(pair) else (0, 0, 0))
        return pd.DataFrame(rows, columns=["n_links", "n_best", "count_sum"])

    weighed = F.pandas_udf(weigh, "n_links long, n_best long, count_sum long")("pairs", "times")
    measured = aligned.select("high", "low", "n_a", "n_b", "n_groups", weighed.alias("w"), "groups_sha256")
    keyed = documents.select("doc_id", *text_key(F.coalesce("text", F.lit(""))))
    return keyed.join(measured, ["high", "low"]).select("doc_id", "n_a", "n_b", "n_groups", "w.*", "groups_sha256")


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers correspond in every document."""
    return measure_alignment(corpus_table(spark, tables_dir, "documents"), tokenizer_files())
