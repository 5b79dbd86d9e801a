"""Remove long strings that occur more than once in a corpus, byte by byte.

Every string of ``length`` bytes is a window.  Comparing all windows of a
corpus with each other is narrowed down in three steps that lose no repeat:

1. The smallest hash among the 32-byte strings inside a window is its anchor.
   Equal windows have equal anchors.  Neighbouring windows with the same
   anchor form a piece, about one for every 85 bytes of text.
2. Pieces whose anchor occurs once are done with.  The others are counted by
   anchor and digest.  Those found twice repeat as a whole.  Pieces whose
   anchor also occurs in different pieces may repeat in part.
3. The latter, one of each kind, are dealt to shards by anchor.  A shard sorts
   its suffixes in a suffix array, by Larsson-Sadakane refinement: groups that
   share a prefix are split by the ranks of what follows, which doubles the
   prefix.  Neighbours whose common prefix, found by Kasai's rule, is as long
   as a window are repeats.

A short line that very many documents share gives an anchor with very many
pieces.  These are first cut in two, again and again, and dealt by what all
windows of a part have in common besides the anchor, so that only parts that
agree in ever more bytes stay together.  What is still too much for one shard is
spread over several, whose windows are merged afterwards by binary search.

Digests and positions are shuffled for all pieces, and texts, compressed, to
take out the pieces of step 3 and to bring the found ranges back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldseal.llm.texts import corpus_table
from fieldseal.session import fresh_path, reliable_checkpoint

LENGTH = 200
ANCHOR_BYTES = 32
READ_BYTES = 1 << 20
SHARD_PIECES = 2048
SHARD_BYTES = 1 << 19
HALVINGS = 4
MIX_A, MIX_B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
PLACE_BITS = 21
PIECE = ("row", "start", "windows", "anchor", "digest")
PART = "group long, part long, anchor long, digest long, base int, bytes binary, core int, size int"


def _packed(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number."""
    wide = data.astype(np.uint64)
    for size in (1, 2, 4):
        wide = (wide[:-size] << np.uint64(8 * size)) | wide[size:]
    return wide


def _anchor_hashes(data: np.ndarray) -> np.ndarray:
    hashes = _packed(data)
    for size in (8, 16):
        hashes = hashes[:-size] * MIX_A + (hashes[size:] ^ (hashes[size:] >> np.uint64(31))) * MIX_B
        hashes ^= hashes >> np.uint64(29)
    return hashes


def pieces(data: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, windows, anchors): runs of windows whose smallest anchor hash,
    the leftmost of equals, is at the same place."""
    hashes = _anchor_hashes(data)
    lowest = (hashes >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | np.arange(len(hashes), dtype=np.uint64)
    span, reach = length - ANCHOR_BYTES + 1, 1
    while reach < span:
        step = min(reach, span - reach)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        reach += step
    place = (lowest & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    starts = np.flatnonzero(np.diff(place, prepend=-1))
    return starts, np.diff(np.append(starts, len(place))), hashes[place[starts]].view(np.int64)


def _all_pieces(length: int):
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, held = [], 0
            for row, text in zip(batch["row"], batch["text"]):
                raw = (text or "").encode()
                for at in range(0, len(raw) - length + 1, READ_BYTES):
                    part = raw[at : at + READ_BYTES + length - 1]
                    starts, windows, anchors = pieces(np.frombuffer(part, np.uint8), length)
                    ends = (starts + windows + length - 1).tolist()
                    digests = [xxhash.xxh3_64_intdigest(part[a:b]) for a, b in zip(starts.tolist(), ends)]
                    found.append((np.full(len(starts), row), starts + at, windows, anchors, np.array(digests, np.uint64).view(np.int64)))
                    held += len(starts)
                    if held > 100_000:
                        yield pd.DataFrame(dict(zip(PIECE, map(np.concatenate, zip(*found)))))
                        found, held = [], 0
            if found:
                yield pd.DataFrame(dict(zip(PIECE, map(np.concatenate, zip(*found)))))

    return cut


def _split_groups(rank: np.ndarray, active: np.ndarray, shift: int) -> np.ndarray:
    """Refine the groups of equal ``rank`` among the positions ``active`` by
    the rank ``shift`` bytes on; returns the positions that still share one."""
    following = rank[active + shift]
    order = np.lexsort((following, rank[active]))
    active, following = active[order], following[order]
    group, index = rank[active], np.arange(len(active))
    outer = np.diff(group, prepend=-1) != 0
    inner = outer | (np.diff(following, prepend=-1) != 0)
    first = np.maximum.accumulate(np.where(outer, index, 0))
    head = np.maximum.accumulate(np.where(inner, index, 0))
    rank[active] = group + head - first
    alone = inner & np.append(inner[1:], True)
    return active[~alone]


def suffix_array(data: np.ndarray) -> np.ndarray:
    """The positions of ``data`` in the order of the suffixes that start there."""
    size = len(data)
    keys = _packed(np.append(data, np.zeros(7, np.uint8)))
    order = np.argsort(keys)
    heads = np.append(True, keys[order][1:] != keys[order][:-1])
    rank = np.append(np.zeros(size, np.int64), -1 - np.arange(8))
    rank[order] = np.maximum.accumulate(np.where(heads, np.arange(size), 0))
    active, depth = order[~(heads & np.append(heads[1:], True))], 8
    while len(active):
        active = _split_groups(rank, active, depth)
        depth *= 2
    order[rank[:size]] = np.arange(size)
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """How many bytes each suffix, in ``order``, shares with the one before it.

    By Kasai's rule a suffix shares one byte less than its left neighbour in
    the text does, if the byte before it is the same in both; only the others
    are compared."""
    size = len(data)
    place = np.arange(size)
    before = np.full(size, -1)
    before[order[1:]] = order[:-1]
    fresh = (before < 1) | (data[place - 1] != data[np.maximum(before, 1) - 1])
    fresh[0] = True
    words = _packed(np.append(data, np.zeros(15, np.uint8)))
    shared = np.zeros(size, np.int64)
    active = np.flatnonzero(fresh & (before >= 0))
    while len(active):
        here, there = active + shared[active], before[active] + shared[active]
        inside = np.maximum(here, there) < size
        active, here, there = active[inside], here[inside], there[inside]
        differ = words[here] ^ words[there]
        shared[active] += sum((differ >> np.uint64(8 * byte) == 0).astype(np.int64) for byte in range(8))
        active = active[differ == 0]
    shared = np.minimum(shared, size - np.maximum(place, before))
    last = np.maximum.accumulate(np.where(fresh, place, 0))
    return (shared[last] - (place - last))[order]


def repeated_windows(data: np.ndarray, windows: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Those of the positions ``windows`` whose next ``length`` bytes equal
    those of another one."""
    order = suffix_array(data)
    group = np.cumsum(common_prefixes(data, order) < length)
    wanted = np.zeros(len(data), bool)
    wanted[windows] = True
    wanted = wanted[order]
    return order[wanted & (np.bincount(group, wanted)[group] > 1)]


def _repeats_in_shards(length: int):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def shard(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.drop_duplicates(["anchor", "digest", "base"])  # documents given twice bring their pieces twice
            data = np.frombuffer(b"".join(rows["bytes"]), np.uint8)
            sizes = rows["bytes"].map(len).to_numpy()
            begin, windows = np.cumsum(sizes) - sizes, sizes - length + 1
            owner = np.repeat(np.arange(len(rows)), windows)
            offset = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
            at = begin[owner] + offset
            again = np.isin(at, repeated_windows(data, at, length))
            edge = np.flatnonzero(np.diff(np.where(again, owner, -1), prepend=-1, append=-1))
            runs = edge[:-1][again[edge[:-1]]]
            stops = edge[1:][again[edge[:-1]]]
            result = pd.DataFrame({"piece": runs, "lower": offset[runs], "upper": offset[runs] + stops - runs, "window": None})
            shared = np.flatnonzero(rows["shards"].to_numpy()[owner] > 1)
            if len(shared):
                whole = data.tobytes()
                marks = np.array([xxhash.xxh3_64_intdigest(whole[a : a + length]) for a in at[shared].tolist()], np.uint64).view(np.int64)
                marks, one = np.unique(marks, return_index=True)
                shared = shared[one]
                result = pd.concat([result, pd.DataFrame({"piece": shared, "lower": offset[shared], "upper": offset[shared] + 1, "window": marks})])
            source = rows.iloc[owner[result["piece"].to_numpy(np.int64)]]
            result[["lower", "upper"]] += source["base"].to_numpy()[:, None]
            return result.assign(anchor=source["anchor"].to_numpy(), digest=source["digest"].to_numpy(), window=result["window"].astype("Int64")).drop(columns="piece")

        held: pd.DataFrame | None = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            while True:
                keys, filled = held["shard"].to_numpy(), np.cumsum(held["bytes"].map(len).to_numpy())
                edges = np.flatnonzero(keys[1:] != keys[:-1]) + 1
                full = edges[filled[edges - 1] >= SHARD_BYTES]
                if not len(full):
                    break
                yield shard(held.iloc[: full[0]])
                held = held.iloc[full[0] :].reset_index(drop=True)
        if held is not None and len(held):
            yield shard(held)

    return search


def _found_twice(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of a partition, sorted by ``window``, whose window is there twice."""
    held: pd.DataFrame | None = None
    for batch in batches:
        held = batch if held is None else pd.concat([held, batch], ignore_index=True)
        values = held["window"].to_numpy()
        last = np.searchsorted(values, values[-1]) if len(values) else 0
        done = values[:last]
        twice = np.searchsorted(done, done, "right") - np.searchsorted(done, done) > 1
        yield held.iloc[:last][twice]
        tail = held.iloc[last:]
        if len(tail) > 2 * 10_000:  # one window, again and again: two rows are enough to go on
            yield tail.iloc[2:]
            tail = tail.iloc[:2]
        held = tail
    if held is not None and len(held) > 1:
        yield held


def _packed_texts(texts: pd.Series) -> pd.Series:
    pack = zstandard.ZstdCompressor()
    return pd.Series([pack.compress((text or "").encode()) for text in texts])


def _slices(length: int):
    def slices(packed: pd.Series, starts: pd.Series, windows: pd.Series) -> pd.Series:
        unpack = zstandard.ZstdDecompressor()
        raws = (unpack.decompress(p) for p in packed)
        return pd.Series([[raw[a : a + n + length - 1] for a, n in zip(s, w)] for raw, s, w in zip(raws, starts, windows)])

    return slices


def _without(packed: pd.Series, starts: pd.Series, stops: pd.Series) -> pd.DataFrame:
    rows, unpack = [], zstandard.ZstdDecompressor()
    for text, lower, upper in zip(packed, starts, stops):
        raw = unpack.decompress(text)
        change = np.zeros(len(raw) + 1, np.int64)
        if lower is not None and len(lower):
            np.add.at(change, np.asarray(lower), 1)
            np.add.at(change, np.asarray(upper), -1)
        gone = np.cumsum(change[:-1]) > 0
        rest = np.frombuffer(raw, np.uint8)[~gone].tobytes()
        spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
        rows.append((len(raw), len(raw) - len(rest), spans, hashlib.sha256(rest).hexdigest()))
    return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])


def _stored(table: DataFrame) -> DataFrame:
    """``table`` written to the shared folder, in columns, and read back."""
    path = fresh_path(table.sparkSession, "repeats")
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def _halved(length: int):
    """Cut pieces in two: windows that have more bytes before the part that they
    all share, and those that have more behind it.  The shared part grows by
    these bytes, and its hash is the group.  Equal windows stay in one group."""

    def halve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for anchor, digest, base, raw, core, size in batch[["anchor", "digest", "base", "bytes", "core", "size"]].itertuples(index=False):
                if not size:
                    core, size = int(np.argmax(_anchor_hashes(np.frombuffer(raw, np.uint8)).view(np.int64) == anchor)), ANCHOR_BYTES
                windows, wider = len(raw) - length + 1, -(-(length - size) // 2)
                middle = min(max(core - wider + 1, 0), windows)
                for first, last, begin, end in ((0, middle, core - wider, core + size), (middle, windows, core, core + length - wider + 1)):
                    if first < last:
                        part = raw[first : last + length - 1]
                        group, kind = xxhash.xxh3_64_intdigest(raw[begin:end]), xxhash.xxh3_64_intdigest(part)
                        rows.append((group, kind, anchor, digest, base + first, part, begin - first, min(end - begin, length)))
            made = pd.DataFrame(rows, columns=[field.split()[0] for field in PART.split(", ")])
            yield made.assign(group=made["group"].astype(np.uint64).astype(np.int64), part=made["part"].astype(np.uint64).astype(np.int64))

    return halve


def _parts_of_crowded_anchors(pieces: DataFrame, length: int) -> tuple[list[DataFrame], list[DataFrame]]:
    """Parts of ``pieces`` (anchor, digest, bytes) to be searched in shards, one
    of each kind, and the ranges of parts that are there twice as a whole."""
    searched: list[DataFrame] = []
    whole: list[DataFrame] = []
    crowded = pieces.withColumns({name: F.lit(0) for name in ("base", "core", "size")})
    for turn in range(HALVINGS):
        if crowded.isEmpty():
            break
        parts = _stored(crowded.mapInPandas(_halved(length), PART))
        kinds = _stored(parts.groupBy("group", "part").agg(F.count("*").alias("n"), F.min(F.struct("anchor", "digest", "base")).alias("one")))
        sizes = kinds.groupBy("group").agg(F.ceil(F.count("*") / SHARD_PIECES).cast("int").alias("shards"))
        windows = F.octet_length("bytes") - length + 1
        twice = parts.join(kinds.where("n > 1").select("group", "part"), ["group", "part"])
        whole.append(twice.select("anchor", "digest", F.col("base").alias("lower"), (F.col("base") + windows).alias("upper")))
        firsts = parts.join(kinds.select("group", "part", "one.*"), ["group", "part", "anchor", "digest", "base"]).join(sizes, "group")
        last = turn == HALVINGS - 1
        shard = F.xxhash64("group", F.pmod("part", "shards"))
        searched.append(firsts.where(F.lit(last) | (F.col("shards") == 1)).select(shard.alias("shard"), "shards", "anchor", "digest", "base", "bytes"))
        crowded = firsts.where("shards > 1")
    return searched, whole


def repeated_ranges(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """(row, starts, stops): the byte ranges of ``texts`` (row, text) that are
    covered by strings of ``length`` bytes found at another place too."""
    cut = _stored(texts.mapInPandas(_all_pieces(length), "row long, start int, windows int, anchor long, digest long"))
    shared = _stored(  # as a plain table, so that Spark can split the join at a hot anchor
        cut.groupBy("anchor").agg(F.count("*").alias("n"), F.min("digest").alias("low"), F.max("digest").alias("high"))
        .where("n > 1").select("anchor", (F.col("low") != F.col("high")).alias("varied"))
    )
    cut = _stored(cut.join(shared, "anchor"))
    kinds = _stored(cut.groupBy("anchor", "digest", "varied", "windows").agg(F.count("*").alias("n"), F.min(F.struct("row", "start")).alias("one")))
    varied = kinds.where("varied")
    crowds = varied.groupBy("anchor").agg((F.count("*") > SHARD_PIECES).alias("crowded"))
    wanted = (
        varied.join(crowds, "anchor").groupBy("one.row")
        .agg(F.collect_list(F.struct("anchor", "digest", "one.start", "windows", "crowded")).alias("wanted"))
    )
    pack, taken = F.pandas_udf(_packed_texts, "binary"), F.pandas_udf(_slices(length), "array<binary>")
    varied_pieces = _stored(
        texts.select("row", pack("text").alias("packed")).join(wanted, "row")
        .select("wanted", taken("packed", F.col("wanted.start"), F.col("wanted.windows")).alias("bytes"))
        .select(F.explode(F.arrays_zip("wanted", "bytes")).alias("p"))
        .select("p.wanted.crowded", "p.wanted.anchor", "p.wanted.digest", "p.bytes")
    )
    searched, whole = _parts_of_crowded_anchors(varied_pieces.where("crowded").drop("crowded"), length)
    others = varied_pieces.where("NOT crowded").select(F.xxhash64("anchor").alias("shard"), F.lit(1).alias("shards"), "anchor", "digest", F.lit(0).alias("base"), "bytes")
    to_search = reduce(DataFrame.union, searched, others)
    found = reliable_checkpoint(
        to_search.repartition("shard").sortWithinPartitions("shard")
        .mapInPandas(_repeats_in_shards(length), "lower int, upper int, window long, anchor long, digest long")
    )
    across = found.where("window IS NOT NULL").repartition("window").sortWithinPartitions("window").mapInPandas(_found_twice, found.schema)
    partly = reduce(DataFrame.union, whole, found.where("window IS NULL").union(across).select("anchor", "digest", "lower", "upper"))
    wholly = kinds.where("n > 1").select("anchor", "digest", F.lit(0).alias("lower"), F.col("windows").alias("upper"))
    # Stored, since each task that collects rows is sent the whole plan behind them
    ranges = _stored(wholly.union(partly.join(kinds.where("n = 1").select("anchor", "digest"), ["anchor", "digest"])))
    return (
        cut.join(ranges, ["anchor", "digest"])
        .groupBy("row").agg(F.collect_list(F.struct((F.col("start") + F.col("lower")).alias("a"), (F.col("start") + F.col("upper") + length - 1).alias("b"))).alias("r"))
        .select("row", F.col("r.a").alias("starts"), F.col("r.b").alias("stops"))
    )


def remove_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """What is left of each row of ``documents`` (doc_id, text) without its
    repeated strings of ``length`` bytes.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and
    kept_sha256 (of the remaining bytes, joined).  Strings are judged on the
    full texts, may overlap, and may repeat inside one document; every copy is
    removed.  NULL counts as empty, and rows that repeat a whole text lose it.
    """
    texts = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), "text")
    ranges = repeated_ranges(texts.select("row", "text"), length)
    rest = F.pandas_udf(_without, "struct<n_bytes:long,n_removed:long,n_spans:long,kept_sha256:string>")
    packed = texts.select("doc_id", "row", F.pandas_udf(_packed_texts, "binary")("text").alias("packed"))
    return packed.join(ranges, "row", "left").select("doc_id", rest("packed", "starts", "stops").alias("r")).select("doc_id", "r.*")


def repeated_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of the rest."""
    return remove_repeats(corpus_table(spark, tables_dir, "documents"))
