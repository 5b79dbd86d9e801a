"""Language identification by a bidirectional recurrent network over bytes.

Two gated recurrent units read every stretch of a text, one from the left and
one from the right, and label each byte with language probabilities from what
both have seen.  A document's probabilities are the mean over all its bytes.
The network is trained by backpropagation through time on short passages from
a bounded sample of labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldseal.llm.texts import byte_blocks, corpus_table, id_hash_remainder

UNITS = 8
STRETCH = 48
READ_BYTES = 1 << 18
UNKNOWN = "und"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class Reader:
    """One direction: what each byte adds to the gates (update, reset, new
    state), the recurrent weights, and the layer from state to languages."""

    byte: np.ndarray
    recurrent: np.ndarray
    label: np.ndarray

    def step(self, codes: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """(new state, update gate, reset gate, candidate, its recurrent part)."""
        inputs, fed = self.byte[codes], state @ self.recurrent
        gates = _sigmoid(inputs[:, : 2 * UNITS] + fed[:, : 2 * UNITS])
        update, reset = gates[:, :UNITS], gates[:, UNITS:]
        recalled = fed[:, 2 * UNITS :]
        candidate = np.tanh(inputs[:, 2 * UNITS :] + reset * recalled)
        return candidate + update * (state - candidate), update, reset, candidate, recalled

    def gradients(self, codes: np.ndarray, steps: list[tuple[np.ndarray, ...]], error: np.ndarray) -> list[np.ndarray]:
        """Backpropagation through time, given each step's results and the
        error of the label layer's output at each step."""
        at_gates = np.empty((*codes.shape, 3 * UNITS), np.float32)
        recurrent, label = np.zeros_like(self.recurrent), np.zeros_like(self.label)
        back = np.zeros((codes.shape[1], UNITS), np.float32)
        for t in range(len(codes) - 1, -1, -1):
            state, update, reset, candidate, recalled = steps[t]
            before = steps[t - 1][0] if t else np.zeros_like(state)
            label += state.T @ error[t]
            back = back + error[t] @ self.label.T
            new = back * (1 - update) * (1 - candidate**2)
            at_gates[t, :, :UNITS] = back * (before - candidate) * update * (1 - update)
            at_gates[t, :, UNITS : 2 * UNITS] = new * recalled * reset * (1 - reset)
            at_gates[t, :, 2 * UNITS :] = new
            fed = at_gates[t].copy()
            fed[:, 2 * UNITS :] *= reset
            recurrent += before.T @ fed
            back = back * update + fed @ self.recurrent.T
        flat, rows = codes.ravel(), at_gates.reshape(-1, 3 * UNITS)
        byte = np.stack([np.bincount(flat, rows[:, k], 256) for k in range(3 * UNITS)], 1)
        return [byte.astype(np.float32), recurrent, label]


@dataclass
class LanguageModel:
    languages: list[str]
    readers: tuple[Reader, Reader]
    bias: np.ndarray

    def probabilities(self, texts: pd.Series) -> np.ndarray:
        """Mean probabilities over all bytes of each whole text."""
        totals, counts = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for rows, starts, data in byte_blocks(texts, READ_BYTES):
            lengths = np.diff(np.append(starts, len(data)))
            stretches = -(-lengths // STRETCH)
            first = np.cumsum(stretches) - stretches
            laid = np.full(stretches.sum() * STRETCH, 32, np.uint8)
            place = np.arange(len(data)) + np.repeat(first * STRETCH - starts, lengths)
            laid[place] = data
            real = np.zeros(len(laid), np.float32)
            real[place] = 1
            sums = self._label(np.ascontiguousarray(laid.reshape(-1, STRETCH).T), np.ascontiguousarray(real.reshape(-1, STRETCH).T))
            np.add.at(totals, rows, np.add.reduceat(sums, first))
            np.add.at(counts, rows, lengths)
        return totals / counts[:, None]

    def _label(self, codes: np.ndarray, real: np.ndarray) -> np.ndarray:
        """Sum of the probabilities at the real positions of each column."""
        onward, backward = self.readers
        logits = np.empty((*codes.shape, len(self.languages)), np.float32)
        state = np.zeros((codes.shape[1], UNITS), np.float32)
        for t in range(len(codes)):
            state = onward.step(codes[t], state)[0]
            np.matmul(state, onward.label, out=logits[t])
        state, sums = np.zeros_like(state), np.zeros((codes.shape[1], len(self.languages)), np.float32)
        for t in range(len(codes) - 1, -1, -1):
            state = backward.step(codes[t], state)[0]
            odds = np.exp(np.clip(logits[t] + state @ backward.label + self.bias, -60, 60))
            sums += odds * (real[t] / odds.sum(1))[:, None]
        return sums


def train(passages: list[bytes], labels: list[str], steps: int = 300, batch: int = 256, rate: float = 0.01, seed: int = 3) -> LanguageModel:
    """Fit the network to passages of up to STRETCH bytes; Adam optimiser,
    every language drawn equally often."""
    languages = sorted(set(labels))
    random = np.random.default_rng(seed)

    def reader() -> Reader:
        return Reader(*(random.normal(0, 0.3, shape).astype(np.float32) for shape in ((256, 3 * UNITS), (UNITS, 3 * UNITS), (UNITS, len(languages)))))

    model = LanguageModel(languages, (reader(), reader()), np.zeros(len(languages), np.float32))
    if len(languages) < 2:
        return model
    codes = np.frombuffer(b"".join(p[:STRETCH].ljust(STRETCH) for p in passages), np.uint8).reshape(-1, STRETCH)
    truth = np.searchsorted(languages, labels)
    members = [np.flatnonzero(truth == k) for k in range(len(languages))]
    weights = [w for r in model.readers for w in (r.byte, r.recurrent, r.label)] + [model.bias]
    mean, spread = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        wanted = random.integers(0, len(languages), batch)
        text = codes[[random.choice(members[k]) for k in wanted]].T
        passes = []
        for r, order in zip(model.readers, (text, text[::-1])):
            state, results = np.zeros((batch, UNITS), np.float32), []
            for now in order:
                results.append(r.step(now, state))
                state = results[-1][0]
            passes.append(results)
        logits = np.stack([a[0] @ model.readers[0].label + b[0] @ model.readers[1].label + model.bias for a, b in zip(passes[0], passes[1][::-1])])
        error = np.exp(logits - logits.max(2, keepdims=True))
        error /= error.sum(2, keepdims=True)
        error[:, np.arange(batch), wanted] -= 1
        error /= batch * STRETCH
        slopes = model.readers[0].gradients(text, passes[0], error) + model.readers[1].gradients(text[::-1], passes[1], error[::-1]) + [error.sum((0, 1))]
        now = rate * (1 - step / (steps + 1))
        for w, m, v, g in zip(weights, mean, spread, slopes):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= now * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return model


def fit(documents: DataFrame, per_language: int = 1000, passages: int = 8) -> LanguageModel:
    """Train on at most ``per_language`` documents of each language.

    ``documents`` holds doc_id, text and lang; rows with a NULL or empty text,
    or a NULL in lang, are left out.  Each sampled document gives ``passages``
    short passages, evenly spaced over its whole text, and only these reach
    the driver.
    """
    usable = documents.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & (F.length("text") > 0))
    # About twice the wanted rows pass the draw, so a language that fills most of the table sorts no more than others.
    draw = F.xxhash64("doc_id").bitwiseAND((1 << 52) - 1) / float(1 << 52)
    counts = usable.groupBy("lang").agg(F.count("*").alias("n"))
    order = Window.partitionBy("lang").orderBy("draw", "doc_id")
    chosen = (
        usable.select("doc_id", "lang", draw.alias("draw")).join(F.broadcast(counts), "lang")
        .where(F.col("draw") * F.col("n") <= 2 * per_language)
        .withColumn("turn", F.row_number().over(order)).where(F.col("turn") <= per_language)
    )
    start = lambda k: F.floor(F.length("text") * k / passages).cast("int") + 1
    rows = (
        usable.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "lang")), "doc_id")
        .select("doc_id", "lang", F.posexplode(F.array(*[F.substring("text", start(k), F.lit(STRETCH)) for k in range(passages)])).alias("k", "passage"))
        .toPandas().sort_values(["doc_id", "k", "lang", "passage"])
    )
    return train([p.encode() for p in rows["passage"]], list(rows["lang"]))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` with one more column, ``language``: name and score of the
    likeliest language of the whole text.  Texts without a letter, NULL and
    empty ones included, are ``und`` with score 0, as are all texts if the
    model has learned no language."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def likeliest(texts: pd.Series) -> pd.DataFrame:
        model = shared.value
        readable = np.array([bool(t) and any(map(str.isalpha, t)) for t in texts], bool) & bool(model.languages)
        names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        if readable.any():
            found = model.probabilities(texts[readable])
            names[readable] = np.array(model.languages, object)[found.argmax(1)]
            scores[readable] = np.minimum(found.max(1), 1)
        return pd.DataFrame({"name": names, "score": scores})

    return documents.withColumn("language", F.pandas_udf(likeliest, "struct<name:string,score:double>")("text"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned outside a held-out third of ids."""
    documents = corpus_table(spark, tables_dir, "documents")
    held_out = id_hash_remainder(F.col("doc_id"), 3) == 1
    model = fit(documents.where(~held_out))
    named = identify_languages(documents.select("doc_id", held_out.alias("held_out"), "text"), model)
    return named.select("doc_id", "held_out", F.col("language.name").alias("lang_pred"), "language.score")
