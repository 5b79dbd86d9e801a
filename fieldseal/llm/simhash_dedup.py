"""Near-duplicate documents by SimHash fingerprints.

Every text is reduced to 64 bits, a majority vote over the hashes of its word
shingles.  Texts whose fingerprints differ in few bits are linked, and linked
texts form a group.

Finding the links: a radius of r bits leaves at least two of r + 2 blocks of
the fingerprint untouched, so any two fingerprints to be linked agree on some
pair of blocks.  Distinct fingerprints are dealt out by each pair of blocks
and compared inside these buckets only.  Comparison is bit-sliced: 64
fingerprints share one machine word per bit position, a carry-save counter adds
up the differing bits of all of them at once, and such a block of 64 is given
up as soon as every count in it is beyond the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldseal.llm.components import components
from fieldseal.llm.texts import corpus_table, row_key
from fieldseal.session import reliable_checkpoint

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
TILE_ROWS = 1024
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a whole text; 0 when it has no word.

    A-Z are lower-cased, shingles count as often as they occur, and a text of
    fewer words is one shingle.
    """
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    last = min(shingle_words, len(words)) - 1
    starts = np.concatenate(([0], ends + 1))[: len(words) - last].tolist()
    stops = ends[last:].tolist()
    digest, votes = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for at in range(0, len(starts), 1 << 16):
        hashes = np.array([digest(line[a:b], SEED) for a, b in zip(starts[at : at + (1 << 16)], stops[at : at + (1 << 16)])], ">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(starts)).tobytes(), "big", signed=True)


def with_fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, *more: Column) -> DataFrame:
    """(doc_id, ``more``, fingerprint as a signed long) for every row."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return documents.select("doc_id", *more, of("text").alias("fingerprint"))


def close_pairs(values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (i, j) of ``values`` (unsigned 64-bit) that differ in at
    most ``radius`` bits, i == j included.

    ``planes[b]`` holds bit b of all values side by side, 64 to a block.  For
    each value and block the plane, flipped where the value's own bit is set,
    marks who differs at b; the marks are added into binary counters, and
    ``far`` keeps who has passed the radius.  Padding and the value itself count
    as far, so that blocks without a close value can be given up early.
    """
    n = len(values)
    blocks = -(-n // 64)
    padded = np.zeros(blocks * 64, np.uint64)
    padded[:n] = values
    bits = np.unpackbits(padded.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    planes = np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(np.uint64)
    flips = (-bits[:n].T.astype(np.int64)).view(np.uint64)

    full, own = np.uint64(2**64 - 1), np.arange(n)
    far = np.zeros((n, blocks), np.uint64)
    if n % 64:
        far[:, -1] = full << np.uint64(n % 64)
    far[own, own // 64] |= np.uint64(1) << (own % 64).astype(np.uint64)
    far = far.ravel()
    value, block = np.divmod(np.arange(n * blocks), max(blocks, 1))
    width = (radius + 1).bit_length()
    start = (1 << width) - 1 - radius
    counter = [np.full(len(far), full * np.uint64(start >> k & 1)) for k in range(width)]
    for b in range(BITS):
        carry = planes[b, block] ^ flips[b, value]
        for row in counter:
            carry, row[...] = row & carry, row ^ carry
        far |= carry
        if b % 8 == 7:
            open_blocks = np.flatnonzero(far != full)
            value, block, far = value[open_blocks], block[open_blocks], far[open_blocks]
            counter = [row[open_blocks] for row in counter]
    where, bit = np.nonzero(np.unpackbits((~far).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    return np.concatenate((own, value[where])), np.concatenate((own, block[where] * 64 + bit))


def spanning_links(values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join exactly what close pairs join: each value with the
    first value of its group, so their number stays below the number of rows."""
    left, right = close_pairs(values, radius)
    label = np.arange(len(values))
    while True:
        lower = label.copy()
        np.minimum.at(lower, left, label[right])
        lower = lower[lower]
        if (lower == label).all():
            break
        label = lower
    moved = np.flatnonzero(label != np.arange(len(values)))
    return values[moved], values[label[moved]]


def _links_within_groups(radius: int):
    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: pd.DataFrame | None = None

        def compare(rows: pd.DataFrame) -> pd.DataFrame:
            values = np.unique(rows["fingerprint"].to_numpy()).view(np.uint64)
            u, v = spanning_links(values, radius)
            return pd.DataFrame({"u": u.view(np.int64), "v": v.view(np.int64)})

        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            while len(held) > TILE_ROWS:
                groups = held["bucket"].to_numpy()
                edges = np.flatnonzero(groups[1:] != groups[:-1]) + 1
                later = edges[edges >= TILE_ROWS]
                if not len(later):
                    break
                yield compare(held.iloc[: later[0]])
                held = held.iloc[later[0] :]
        if held is not None and len(held):
            yield compare(held)

    return links


def fingerprint_links(fingerprints: DataFrame, radius: int = MAX_DISTANCE) -> DataFrame:
    """(u, v): links that join all fingerprints within ``radius`` bits.

    A bucket larger than a tile is cut into tiles, and each pair of its tiles
    is a group of its own, so no task ever holds a whole hot bucket.
    """
    blocks = np.array_split(np.arange(BITS), radius + 2)
    masks = [int(sum(1 << int(b) for b in np.concatenate(pair))) for pair in combinations(blocks, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = fingerprints.select(
        "fingerprint",
        F.explode(F.array(*[F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(m).cast("long"))) for k, m in enumerate(signed)])).alias("key"),
    )
    crowded = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key", F.ceil(F.col("n") / TILE_ROWS).cast("int").alias("tiles"))
    tile = F.pmod(F.xxhash64("fingerprint", F.lit("tile")), F.col("tiles")).cast("int")
    dealt = (
        keyed.join(crowded, "key")
        .withColumn("tile", tile)
        .select("fingerprint", "key", "tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other"))
        .select("fingerprint", F.xxhash64("key", F.least("tile", "other"), F.greatest("tile", "other")).alias("bucket"))
    )
    return dealt.repartition("bucket").sortWithinPartitions("bucket").mapInPandas(_links_within_groups(radius), "u long, v long").distinct()


def with_roots(distinct: DataFrame, radius: int = MAX_DISTANCE) -> DataFrame:
    """``distinct`` fingerprints with one more column, ``root``: the smallest
    fingerprint of the group."""
    roots = components(fingerprint_links(distinct, radius)).withColumnRenamed("node", "fingerprint")
    return distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))


def near_duplicate_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per row of ``documents``: doc_id, fingerprint (16 hex
    digits) and component_id, the smallest doc_id of the group.  NULL and
    empty texts have fingerprint zero and are linked like any other.  Rows
    with a NULL doc_id get the component of their text; a group with no other
    id has component NULL.
    """
    prints = reliable_checkpoint(with_fingerprints(documents, shingle_words))
    distinct = reliable_checkpoint(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    rooted = with_roots(distinct, radius)
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(lowest, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(corpus_table(spark, tables_dir, "documents"))


def keep_one_per_group(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """``documents`` with exactly one row of each near-duplicate group: the one
    with the smallest doc_id, or one without an id if the group has no other.

    Only hashes of rows are grouped and compared.  Texts are shuffled by group
    only where the chosen row was delivered several times.
    """
    prints = with_fingerprints(documents, SHINGLE_WORDS, row_key(documents).alias("row"))
    rows = reliable_checkpoint(prints.groupBy("fingerprint", "doc_id", "row").agg(F.count("*").alias("n")))
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row", "fingerprint", "n")
    firsts = reliable_checkpoint(rows.groupBy("fingerprint").agg(F.min(order).alias("first")))
    chosen = reliable_checkpoint(with_roots(firsts).groupBy("root").agg(F.min("first").alias("first")).select("first.row", "first.n"))
    repeated = chosen.where("n > 1").select(F.col("row").alias("marked_row"))
    dropped = rows.join(chosen.where("n = 1"), "row", "left_anti").select(F.col("row").alias("marked_row"))
    kept = documents.join(dropped, row_key(documents) == dropped["marked_row"], "left_anti")
    if repeated.isEmpty():
        return kept
    again = documents.join(repeated, row_key(documents) == repeated["marked_row"])
    return kept.union(again.dropDuplicates(["marked_row"]).drop("marked_row"))
