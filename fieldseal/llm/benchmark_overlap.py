"""Find benchmark items inside training documents, lightly edited ones too.

Texts become lower-cased words of letters and digits, and these become
overlapping five-word shingles.  A window that is similar enough to an item
lacks only a few of its shingles, so it holds at least one of any choice of one
more than these few.  The choice falls on the item's rarest shingles: sharing
one of them makes a document and an item a pair to look at, and wording that
many items have in common makes none.

For such a pair, windows of the item's length are laid so that a shared
shingle falls into the same place as in the item.  Windows and items get a
64-bit SimHash.  Cut into one block more than the search radius, two
fingerprints within the radius must agree on a block, so an equality join on
item and block finds every such window.  These are then verified by the exact
weighted similarity of their shingles: the sum of the smaller counts over the
sum of the larger ones.

Shingles of a window at a similarity of 0.8 give fingerprints about ten bits
apart, rarely more than twenty, hence the radius.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldseal.llm.texts import corpus_table, let, positions, row_key
from fieldseal.session import reliable_checkpoint

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
RADIUS = 20
BROADCAST_ROWS = 2_000_000  # of two or three numbers each


def shingle_hashes(text: Column) -> Column:
    """Hashes of all five-word shingles in order; a shorter text is one
    shingle, and a text without words has none."""
    tokens = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")

    def hashes(w: Column) -> Column:
        full = F.transform(positions(F.size(w) - SHINGLE_WORDS + 1), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(SHINGLE_WORDS)]))
        short = F.when(F.size(w) > 0, F.array(F.xxhash64(F.array_join(w, " ")))).otherwise(F.array().cast("array<bigint>"))
        return F.when(F.size(w) >= SHINGLE_WORDS, full).otherwise(short)

    return let(tokens, hashes)


def simhash(hashes: Column) -> Column:
    """A long whose bit b is set if it is set in over half of ``hashes``."""

    def vote(total: Column, bit: Column) -> Column:
        ones = F.size(F.filter(hashes, lambda h: F.getbit(h, bit) == 1))
        return total.bitwiseOR(F.call_function("shiftleft", (2 * ones > F.size(hashes)).cast("long"), bit))

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), vote)


def _blocks(fingerprint: Column, radius: int) -> Column:
    """(number, value) of each of radius + 1 blocks that cover all 64 bits."""
    edges = [round(64 * k / (radius + 1)) for k in range(radius + 2)]
    return F.array(*[
        F.struct(F.lit(k).alias("block"), F.shiftrightunsigned(fingerprint, a).bitwiseAND((1 << (b - a)) - 1).alias("bits"))
        for k, (a, b) in enumerate(zip(edges, edges[1:]))
    ])


def _small(table: DataFrame) -> DataFrame:
    """``table``, stored, and marked for broadcast while it has few rows."""
    table = reliable_checkpoint(table)
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def _rarest_shingles(items: DataFrame, min_similarity: float) -> DataFrame:
    """(item, h): so many of an item's shingles, those in the fewest items
    first, that no window at ``min_similarity`` or more lacks them all."""
    each = items.select("item", F.size("hashes").alias("n"), F.explode("hashes").alias("h"))
    uses = each.groupBy("h").agg(F.countDistinct("item").alias("uses"))
    turn = F.row_number().over(Window.partitionBy("item").orderBy("uses", "h"))
    needed = F.ceil(min_similarity * F.col("n") - 1e-9)
    return each.join(uses, "h").withColumn("turn", turn).where(F.col("turn") <= F.col("n") - needed + 1).select("item", "h").distinct()


def _windows(documents: DataFrame, items: DataFrame, min_similarity: float) -> DataFrame:
    """(row, id, item, start, hashes) of the item-sized windows around shared
    shingles, for documents (row, id, text) that share a rare one.

    All documents are read for their shingles, but only the keys of the pairs
    found and the texts of their documents are shuffled.
    """
    shingles = documents.select("row", F.explode(F.array_distinct(shingle_hashes(F.col("text")))).alias("h"))
    pairs = reliable_checkpoint(shingles.join(_small(_rarest_shingles(items, min_similarity)), "h").select("row", "item").distinct())
    held = documents.join(_small(pairs.select("row").distinct()), "row", "left_semi")
    held = reliable_checkpoint(held.select("row", "id", shingle_hashes(F.col("text")).alias("hashes")).dropDuplicates(["row"]))

    places = items.select("item", F.size("hashes").alias("n"), F.posexplode("hashes").alias("at", "h"))
    hits = held.select("row", F.posexplode("hashes").alias("pos", "h")).join(pairs.join(places, "item"), ["row", "h"])
    spans = hits.select("row", "item", F.greatest(F.col("pos") - F.col("at"), F.lit(0)).alias("start"), (F.col("pos") - F.col("at") + F.col("n")).alias("stop")).distinct()
    per_document = spans.groupBy("row").agg(F.collect_list(F.struct("item", "start", "stop")).alias("spans"))
    cut = F.transform("spans", lambda s: F.struct(s["item"].alias("item"), s["start"].alias("start"), F.slice("hashes", s["start"] + 1, s["stop"] - s["start"]).alias("hashes")))
    return held.join(per_document, "row").select("row", "id", F.explode(cut).alias("w")).select("row", "id", "w.*")


def matching_windows(documents: DataFrame, benchmark: DataFrame, min_similarity: float = MIN_SIMILARITY, radius: int = RADIUS) -> DataFrame:
    """(row, id, start, item_id, similarity) of the windows that resemble an
    item; ``row`` is the ``row_key`` of the document, so that rows without an
    id, or with the same one, are told apart."""
    texts = documents.select(row_key(documents).alias("row"), F.col("doc_id").alias("id"), "text")
    items = benchmark.select("item_id", shingle_hashes(F.col("text")).alias("hashes")).where(F.size("hashes") > 0).distinct()
    items = reliable_checkpoint(items.withColumn("item", F.xxhash64("item_id", "hashes")).withColumn("item_print", simhash(F.col("hashes"))))
    windows = _windows(texts, items, min_similarity).withColumn("print", simhash(F.col("hashes"))).withColumn("window", F.xxhash64("hashes"))
    windows = reliable_checkpoint(windows)

    distinct = windows.select("window", "item", "print").distinct()
    near = (
        distinct.select("window", "item", "print", F.inline(_blocks(F.col("print"), radius)))
        .join(items.select("item", "item_print", F.inline(_blocks(F.col("item_print"), radius))), ["item", "block", "bits"])
        .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= radius)
        .select("window", "item")
        .distinct()
    )
    near = reliable_checkpoint(near)
    contents = windows.select("window", "hashes").dropDuplicates(["window"])
    counted = (
        near.join(contents, "window").select("window", "item", F.explode("hashes").alias("h"), F.lit(1).alias("ours"), F.lit(0).alias("theirs"))
        .union(near.join(items.select("item", "hashes"), "item").select("window", "item", F.explode("hashes"), F.lit(0), F.lit(1)))
        .groupBy("window", "item", "h")
        .agg(F.sum("ours").alias("ours"), F.sum("theirs").alias("theirs"))
    )
    similar = (
        counted.groupBy("window", "item")
        .agg((F.sum(F.least("ours", "theirs")) / F.sum(F.greatest("ours", "theirs"))).alias("similarity"))
        .where(F.col("similarity") >= min_similarity)
        .join(items.select("item", "item_id"), "item")
    )
    return windows.join(similar, ["window", "item"]).select("row", "id", "start", "item_id", "similarity")


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame, min_similarity: float = MIN_SIMILARITY, radius: int = RADIUS) -> DataFrame:
    """Benchmark items (item_id, text) found in documents (doc_id, text).

    Returns one row per document and item: doc_id, item_id, first_shingle
    (position of the best window, in words from 0) and similarity.  NULL and
    empty texts match nothing.  Rows of ``documents`` with equal ids, NULL
    included, are searched one by one and reported together.
    """
    return (
        matching_windows(documents.select("doc_id", "text"), benchmark, min_similarity, radius)
        .groupBy(F.col("id").alias("doc_id"), "item_id")
        .agg(F.max(F.struct("similarity", (-F.col("start")).alias("back"))).alias("best"))
        .select("doc_id", "item_id", (-F.col("best.back")).alias("first_shingle"), "best.similarity")
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the place and similarity."""
    return find_benchmark_items(corpus_table(spark, tables_dir, "documents"), corpus_table(spark, tables_dir, "benchmark"))


def drop_contaminated(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """``documents`` without those that hold a benchmark item.  Every row is
    judged by its own text, whatever its id."""
    found = matching_windows(documents, corpus_table(spark, tables_dir, "benchmark")).select(F.col("row").alias("found_row")).distinct()
    return documents.join(found, row_key(documents) == found["found_row"], "left_anti")
