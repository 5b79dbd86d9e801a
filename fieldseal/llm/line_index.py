"""An index of lines that drops boilerplate from a growing corpus, reversibly.

A line that many documents share (a licence line, a navigation bar) is kept in
one of them, the one with the largest id.  Documents can be added and removed
at any time, and lines become common, or cease to be, accordingly.

The index is a folder of tables:

* ``references``: which document holds which line, with +1 for each addition
  and -1 for each removal.  Their sum is the exact reference count.
* ``common``: the lines held by enough documents, and the newest of these.
* ``filters``: cuckoo filters of the common lines, one for each shard of the
  lines.  A filter tells of most lines, in a few bits each, that they are not
  common; only the others are looked up in ``common``.  Unlike a Bloom filter
  it can forget a line that is no longer common.

Every change works on the lines that it touches, writes tables of its own and
comes into force with its last step, an entry in ``changes``.  One that is
stopped before leaves the index as it was.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldseal.llm.texts import corpus_table
from fieldseal.session import fresh_path

SPACE = b" \t\n\v\f\r"
SLOTS = 4
SHARD_LINES = 1 << 18
NO_ID = -(1 << 63)
CHANGES = "number int, name string, shards int"
REFERENCE = "line binary, document long, change int"
COMMON = "line binary, shard int, documents long, newest long"
FILTER = "shard int, slots binary"


def line_digest(line: bytes, shortest: int) -> bytes | None:
    """Digest of a line without outer white space and with A-Z in lower case;
    None if fewer than ``shortest`` characters are left."""
    key = line.strip(SPACE).lower()
    if len(key) < shortest or len(key) < 4 * shortest and len(key.decode()) < shortest:
        return None
    return xxhash.xxh3_128_digest(key)


class CuckooFilter:
    """16-bit fingerprints in buckets of four; each has two possible buckets."""

    def __init__(self, slots: np.ndarray):
        self.slots = slots

    @classmethod
    def holding(cls, lines: np.ndarray) -> CuckooFilter:
        """A filter of ``lines`` with room for as many again."""
        buckets = 1 << max(2, int(np.ceil(np.log2(max(len(lines), 1) * 2 / SLOTS))))
        while not (made := cls(np.zeros((buckets, SLOTS), np.uint16))).add(lines):
            buckets *= 2
        return made

    def _places(self, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprint and first bucket of digests given as pairs of numbers."""
        mark = (lines[:, 0] & np.uint64(0xFFFF)).astype(np.uint16)
        return np.maximum(mark, 1), (lines[:, 1] % np.uint64(len(self.slots))).astype(np.int64)

    def _other(self, mark: np.ndarray, bucket: np.ndarray) -> np.ndarray:
        return bucket ^ ((mark.astype(np.int64) * 0x5BD1E995 >> 7) & (len(self.slots) - 1))

    def holds(self, lines: np.ndarray) -> np.ndarray:
        """False only for lines that were never added, or were removed."""
        mark, bucket = self._places(lines)
        return ((self.slots[bucket] == mark[:, None]) | (self.slots[self._other(mark, bucket)] == mark[:, None])).any(1)

    def _swap(self, mark: np.ndarray, bucket: np.ndarray, old: np.ndarray, new: np.ndarray) -> np.ndarray:
        """Write ``new`` over one slot that holds ``old``; returns who found none.
        Of several that want the same bucket, one goes first."""
        left = np.arange(len(mark))
        for slot in range(SLOTS):
            while len(left):
                fits = left[self.slots[bucket[left], slot] == old[left]]
                _, first = np.unique(bucket[fits], return_index=True)
                taken = fits[first]
                self.slots[bucket[taken], slot] = new[taken]
                left = np.setdiff1d(left, taken, assume_unique=True)
                if not len(taken):
                    break
        return left

    def add(self, lines: np.ndarray) -> bool:
        """Add ``lines``, each of them new; False if there is no room."""
        mark, bucket = self._places(lines)
        draw = np.random.default_rng(7)
        for _ in range(200):
            for _ in range(2):
                left = self._swap(mark, bucket, np.zeros_like(mark), mark)
                mark, bucket = mark[left], self._other(mark[left], bucket[left])
            if not len(mark):
                return True
            _, first = np.unique(bucket, return_index=True)  # one newcomer for each full bucket pushes another out
            slot = draw.integers(SLOTS, size=len(first))
            pushed = self.slots[bucket[first], slot].copy()
            self.slots[bucket[first], slot] = mark[first]
            mark[first] = pushed
            bucket[first] = self._other(pushed, bucket[first])
        return False

    def remove(self, lines: np.ndarray) -> None:
        """Forget ``lines``, each of which was added before."""
        mark, bucket = self._places(lines)
        left = self._swap(mark, bucket, mark, np.zeros_like(mark))
        self._swap(mark[left], self._other(mark[left], bucket[left]), mark[left], np.zeros_like(mark[left]))


def _numbers(lines: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(lines), np.uint64).reshape(-1, 2)


def _updated_filter(filters: pd.DataFrame, lines: pd.DataFrame) -> pd.DataFrame:
    """The filter of one shard after some lines became common (``turn`` 1) or
    ceased to be (-1); made anew from all common lines if it is full or missing."""
    kept = lines[lines["turn"] >= 0]
    full = True
    if len(filters):
        held = CuckooFilter(np.frombuffer(filters["slots"].iloc[0], np.uint16).reshape(-1, SLOTS).copy())
        held.remove(_numbers(lines.loc[lines["turn"] < 0, "line"]))
        full = not held.add(_numbers(lines.loc[lines["turn"] > 0, "line"]))
    if full:
        held = CuckooFilter.holding(_numbers(kept["line"]))
    return pd.DataFrame({"shard": [(filters if len(filters) else lines)["shard"].iloc[0]], "slots": [held.slots.tobytes()]})


def _admitted(filters: pd.DataFrame, lines: pd.DataFrame) -> pd.DataFrame:
    if not len(filters) or not len(lines):
        return lines.iloc[:0][["line", "document"]]
    held = CuckooFilter(np.frombuffer(filters["slots"].iloc[0], np.uint16).reshape(-1, SLOTS))
    return lines.loc[held.holds(_numbers(lines["line"])), ["line", "document"]]


@dataclass(frozen=True)
class LineIndex:
    """The index in ``folder``, on storage that all executors share.

    Lines of at least ``shortest`` characters count; they are common once
    ``min_documents`` documents hold them.  Rows that share an id are one
    document, and so are all rows without an id, which counts as the smallest.
    The number of ``shards`` stays as the first addition sets it: by default one
    for every ``SHARD_LINES`` of its lines, so name it if far more will follow.
    """

    spark: SparkSession
    folder: str
    min_documents: int = 3
    shortest: int = 20
    shards: int = 0

    def _changes(self) -> list:
        try:
            return self.spark.read.schema(CHANGES).parquet(f"{self.folder}/changes").orderBy("number").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def _table(self, name: str, schema: str, changes: list) -> DataFrame:
        paths = [f"{self.folder}/{name}/{c.name}" for c in changes]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _lines(self, documents: DataFrame) -> DataFrame:
        """(line, document), once for each row and line that counts."""
        shortest = self.shortest

        def digests(texts: pd.Series) -> pd.Series:
            return pd.Series([list({line_digest(x, shortest) for x in (t or "").encode().split(b"\n")} - {None}) for t in texts])

        found = F.pandas_udf(digests, "array<binary>")("text")
        return documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("document"), F.explode(found).alias("line"))

    def add(self, documents: DataFrame) -> None:
        """Add ``documents`` (doc_id, text)."""
        self._change(documents, 1)

    def remove(self, documents: DataFrame) -> None:
        """Take out ``documents``, given as they were added."""
        self._change(documents, -1)

    def _change(self, documents: DataFrame, change: int) -> None:
        changes, name = self._changes(), uuid.uuid4().hex
        path = lambda table: f"{self.folder}/{table}/{name}"
        self._lines(documents).select("line", "document", F.lit(change).alias("change")).write.parquet(path("references"))
        touched = self.spark.read.schema(REFERENCE).parquet(path("references"))
        shards = changes[-1].shards if changes else self.shards or max(1, -(-touched.count() // SHARD_LINES))

        holders = touched
        if changes:
            known = self._table("references", REFERENCE, changes)
            holders = holders.union(known.join(touched.select("line").distinct(), "line", "left_semi"))
        counted = (
            holders.groupBy("line", "document").agg(F.sum("change").alias("n")).where("n > 0")
            .groupBy("line").agg(F.count("*").alias("documents"), F.max("document").alias("newest")).where(F.col("documents") >= self.min_documents)
            .select("line", F.pmod(F.xxhash64("line"), F.lit(shards)).cast("int").alias("shard"), "documents", "newest")
        )
        before = self._table("common", COMMON, changes[-1:])
        untouched = before.join(touched.select("line").distinct(), "line", "left_anti") if changes else before
        untouched.union(counted).write.parquet(path("common"))

        now = self.spark.read.schema(COMMON).parquet(path("common"))
        sides = before.select("line", "shard", F.lit(-1).alias("turn")).union(now.select("line", "shard", F.lit(1).alias("turn")))
        turned = sides.groupBy("line", "shard").agg(F.sum("turn").alias("turn"))  # 0: common before and after
        filters = self._table("filters", FILTER, changes[-1:])
        filters.groupBy("shard").cogroup(turned.groupBy("shard")).applyInPandas(_updated_filter, FILTER).write.parquet(path("filters"))
        self.spark.createDataFrame([(len(changes), name, shards)], CHANGES).write.mode("append").parquet(f"{self.folder}/changes")

    def dropped_lines(self, documents: DataFrame) -> DataFrame:
        """(document, lines): digests of the common lines of each of
        ``documents`` that a newer document keeps."""
        changes = self._changes()
        shards = changes[-1].shards if changes else 1
        lines = self._lines(documents).withColumn("shard", F.pmod(F.xxhash64("line"), F.lit(shards)).cast("int"))
        # A shard with a very common line is probed in several parts, each with a copy of the filter.
        parts = max(1, self.spark.sparkContext.defaultParallelism // shards)
        lines = lines.withColumn("part", F.pmod(F.xxhash64("document", "line"), F.lit(parts)))
        filters = self._table("filters", FILTER, changes[-1:]).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
        admitted = filters.groupBy("shard", "part").cogroup(lines.groupBy("shard", "part")).applyInPandas(_admitted, "line binary, document long")
        common = self._table("common", COMMON, changes[-1:]).select("line", "newest")
        return admitted.join(common, "line").where("document != newest").groupBy("document").agg(F.collect_set("line").alias("lines"))

    def clean(self, documents: DataFrame) -> DataFrame:
        """``documents``, which must be in the index, without the common lines
        that a newer document keeps, and with ``lines_dropped``.  All occurrences
        of such a line go; other lines stay as they are.  A NULL text stays NULL."""
        shortest = self.shortest

        def rest(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
            rows = []
            for text, digests in zip(texts, dropped):
                if text is None or digests is None:
                    rows.append((text, 0))
                    continue
                gone, lines = set(digests), text.encode().split(b"\n")
                kept = [line for line in lines if line_digest(line, shortest) not in gone]
                rows.append((b"\n".join(kept).decode(), len(lines) - len(kept)))
            return pd.DataFrame(rows, columns=["text", "dropped"])

        own = [F.col(f"d.`{name}`") for name in documents.columns]
        joined = documents.alias("d").join(self.dropped_lines(documents).alias("x"), F.coalesce(F.col("d.doc_id").cast("long"), F.lit(NO_ID)) == F.col("x.document"), "left")
        touched = F.col("x.lines").isNotNull()
        left = F.pandas_udf(rest, "text string, dropped long")(F.when(touched, F.col("d.text")), F.col("x.lines"))
        judged = joined.select(F.struct(*own).alias("own"), touched.alias("touched"), left.alias("left"))
        text = F.when(F.col("touched"), F.col("left.text")).otherwise(F.col("own.text"))
        return judged.select(*[text.alias(n) if n == "text" else F.col(f"own.`{n}`") for n in documents.columns], F.col("left.dropped").alias("lines_dropped"))


def line_dedup_report(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Lines that three or more documents share, dropped from all but the newest:
    how many lines each document had and lost, and a digest of the rest."""
    documents = corpus_table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    index = LineIndex(spark, folder or fresh_path(spark, "lines"))
    index.add(documents)
    cleaned = index.clean(documents.withColumn("n_lines", F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + F.lit(1).cast("long")))
    return cleaned.select("doc_id", "n_lines", F.col("lines_dropped").alias("n_dropped"), F.sha2("text", 256).alias("kept_sha256"))
