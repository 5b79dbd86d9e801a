"""Quality classifier over learned subword embeddings.

A document is the average of the vectors of its words and of the 3- to 5-byte
n-grams inside them, looked up in a hashed table (a word that repeats the one
before it adds further vectors); a softmax layer turns the
average into class probabilities.  Vectors and layer are trained together by
stochastic gradient descent on a bounded sample of labelled documents.

Scoring needs no vectors: the layer is linear, so each table entry is reduced
to the one number it adds to the log-odds, and a document's score is the mean
of these numbers over all features of its whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldseal.llm.texts import byte_blocks, corpus_table, id_hash_remainder

BUCKETS = 1 << 16
NGRAMS = (3, 4, 5)
REPEATED_WORD = range(4)
MIXER = np.uint64(0x9E3779B97F4A7C15)
WORD_BASE = np.uint64(0x5851F42D4C957F2D)
REJECT_BELOW = 0.3


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


def feature_buckets(data: np.ndarray, pieces: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(positions, buckets) of the n-grams of each length, then of the words
    and of the words that repeat the one before them.

    An n-gram may begin or end with white space, which marks a word boundary,
    but has none inside.  Texts begin at ``pieces`` and end with a space; no
    feature reaches from one into the next.
    """
    closing = pieces[1:] - 1
    space = (data == 32) | ((data >= 9) & (data <= 13))
    wide = data.astype(np.uint64)
    shift = np.uint64(64 - 16)
    for n in NGRAMS:
        count = len(data) - n + 1
        if count <= 0:
            continue
        packed = np.full(count, n, np.uint64)
        for k in range(n):
            packed = (packed << np.uint64(8)) | wide[k : k + count]
        inner = ~space[1 : 1 + count]
        for k in range(2, n - 1):
            inner &= ~space[k : k + count]
        inner[closing[closing < count]] = False
        at = np.flatnonzero(inner)
        yield at, ((packed[at] * MIXER) >> shift).astype(np.int64)
    edges = np.flatnonzero(np.diff(np.concatenate(([True], space, [True])).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    if len(starts):
        inverse = pow(int(WORD_BASE), -1, 1 << 64)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((wide + np.uint64(1)) * _powers(int(WORD_BASE), len(data)), dtype=np.uint64)))
        hashes = (sums[ends] - sums[starts]) * _powers(inverse, len(data))[starts]
        yield starts, ((hashes * MIXER) >> shift).astype(np.int64)
        same = hashes[1:] == hashes[:-1]
        first = np.searchsorted(starts, pieces)
        same[first[(first > 0) & (first < len(starts))] - 1] = False
        again = starts[1:][same]
        for bucket in REPEATED_WORD:
            yield again, np.full(len(again), bucket)


@dataclass(frozen=True)
class QualityModel:
    """Log-odds that each bucket adds, and the constant term."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: pd.Series) -> np.ndarray:
        """Probability of the good class for each whole text."""
        totals, counts = np.zeros(len(texts)), np.zeros(len(texts))
        for rows, starts, data in byte_blocks(texts):
            gained, found = np.zeros(len(data)), np.zeros(len(data))
            for at, buckets in feature_buckets(data, starts):
                gained[at] += self.weights[buckets]
                found[at] += 1
            np.add.at(totals, rows, np.add.reduceat(gained, starts))
            np.add.at(counts, rows, np.add.reduceat(found, starts))
        return 1 / (1 + np.exp(-np.clip(totals / np.maximum(counts, 1) + self.bias, -500, 500)))


def _histograms(texts: pd.Series) -> pd.DataFrame:
    found = []
    for text in texts:
        counts = np.zeros(BUCKETS)
        for _, starts, data in byte_blocks([text]):
            for _, buckets in feature_buckets(data, starts):
                counts += np.bincount(buckets, minlength=BUCKETS)
        used = np.flatnonzero(counts)
        found.append((used.astype(np.uint16).tobytes(), (counts[used] / max(counts.sum(), 1)).astype(np.float32).tobytes()))
    return pd.DataFrame(found, columns=["buckets", "shares"])


def train(examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, dimensions: int = 8, epochs: int = 4, rate: float = 0.1, seed: int = 7) -> QualityModel:
    """Fit vectors and softmax layer to (buckets, shares) per document.

    The rarer class gets as much total weight as the other, up to four times
    per document.  A step on the vectors is scaled so that the document's mean
    moves equally far whatever its length.  With one class only, or no examples, the model returns the
    smoothed share of good labels for every text.
    """
    good = float(np.mean(labels)) if len(labels) else 0.5
    prior = (good * len(labels) + 1) / (len(labels) + 2)
    if good in (0.0, 1.0) or not len(labels):
        return QualityModel(np.zeros(BUCKETS, np.float32), float(np.log(prior / (1 - prior))))
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 1 / dimensions, (BUCKETS, dimensions)).astype(np.float32)
    layer = np.zeros((dimensions, 2), np.float32)
    offset = np.zeros(2, np.float32)
    importance = np.minimum(4, np.where(labels == 1, 0.5 / good, 0.5 / (1 - good)))
    steps, step = epochs * len(examples), 0
    for _ in range(epochs):
        for k in random.permutation(len(examples)):
            buckets, shares = examples[k]
            now = rate * (1 - step / steps)
            step += 1
            mean = shares @ vectors[buckets]
            logits = mean @ layer + offset
            odds = np.exp(logits - logits.max())
            error = odds / odds.sum()
            error[int(labels[k])] -= 1
            error *= importance[k]
            back = layer @ error
            layer -= now * np.outer(mean, error)
            offset -= now / 10 * error
            vectors[buckets] -= (now / max(shares @ shares, 1e-9)) * shares[:, None] * back
    return QualityModel((vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float32), float(offset[1] - offset[0]))


def fit(documents: DataFrame, labels: DataFrame, sample_rows: int = 3000) -> QualityModel:
    """Train on at most ``sample_rows`` labelled documents.

    ``labels`` holds doc_id and quality (0 or 1); rows with a NULL in either
    are left out.  The sample is the rows with the lowest hash of their id, so
    it is the same in every run.  Only bucket counts reach the driver, never
    texts: at most BUCKETS pairs per sampled document.
    """
    chosen = (
        labels.select("doc_id", F.col("quality").cast("int").alias("quality"))
        .where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(sample_rows)
    )
    histogram = F.pandas_udf(_histograms, "struct<buckets:binary,shares:binary>")
    rows = (
        documents.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .repartition(documents.sparkSession.sparkContext.defaultParallelism)
        .select("doc_id", "quality", histogram("text").alias("f"))
        .select("doc_id", "quality", "f.buckets", "f.shares")
        .toPandas()
        .sort_values(["doc_id", "quality"])
    )
    examples = [(np.frombuffer(b, np.uint16), np.frombuffer(s, np.float32)) for b, s in zip(rows["buckets"], rows["shares"])]
    return train(examples, rows["quality"].to_numpy())


def scorer(spark: SparkSession, model: QualityModel):
    """A column function that scores whole texts; NULL counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(texts))

    return score


def fit_on_training_split(spark: SparkSession, tables_dir: str, documents: DataFrame) -> QualityModel:
    """Train on the labelled documents outside the held-out fifth of ids."""
    labels = corpus_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    return fit(documents, labels)


def held_out(doc_id: Column) -> Column:
    """Whether the id belongs to the fifth that training never sees."""
    return id_hash_remainder(doc_id, 5) == 0


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document: doc_id, held_out, score (0 to 1), predicted (1 from 0.3 on)."""
    documents = corpus_table(spark, tables_dir, "documents")
    score = scorer(spark, fit_on_training_split(spark, tables_dir, documents))
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= REJECT_BELOW).cast("int"))


def keep_good_documents(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """``documents`` without those the classifier rejects; every column stays."""
    score = scorer(spark, fit_on_training_split(spark, tables_dir, documents))
    return documents.where(score("text") >= REJECT_BELOW)
