"""Mine hard negatives: rows of another label that score almost like a positive.

Scores are inner products.  With one more component, which gives every vector
the length of the longest, a score becomes a distance: the higher the score,
the nearer the row.  A range of scores is then a ring around the anchor.

A tree of split points directs the search.  Every node deals its rows to the
nearest of up to ``fanout`` split points and stores, for each split point and
each subtree, how near and how far that subtree's rows are.  An anchor skips a
subtree if some split point shows that the ring can't meet it.  Leaves are
compared in full, so results are exact.

The split points come from a bounded sample; the ranges, and the leaves, cover
every row.  Large leaves are dealt to several tasks, and so are many anchors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldseal.llm.texts import stored
from fieldseal.session import reliable_checkpoint

FANOUT = 8
SAMPLE_ROWS = 20_000
LEAF_ROWS = 8192
ANCHOR_ROWS = 16_384
CHUNK = 256
FARTHEST = 1 << 60
QUERY = "anchor long, id long, label int, vector array<double>, home int, low array<long>, high array<long>"
FOUND = "anchor long, slot int, found_id long, score long"


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    square = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T
    return np.sqrt(np.maximum(square, 0))


@dataclass
class Tree:
    """``children[n][j]`` is the node behind split point j of node n, or leaf k
    as -1 - k.  ``near`` and ``far`` hold the ranges, (split point, subtree)."""

    length: float
    points: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    near: list[np.ndarray] = field(default_factory=list)
    far: list[np.ndarray] = field(default_factory=list)
    leaves: int = 0

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """``vectors`` with the component that makes them all equally long."""
        rest = self.length**2 - (vectors * vectors).sum(1)
        return np.column_stack([vectors, np.sqrt(np.maximum(rest, 0))])

    def grow(self, sample: np.ndarray, leaf_sample: float, fanout: int) -> int:
        """Split ``sample`` until at most ``leaf_sample`` rows are together."""
        points = sample[:1]
        if len(sample) > leaf_sample:
            apart = _distances(sample, points)[:, 0]
            while len(points) < fanout and apart.max() > 1e-3:  # the row farthest from all points so far
                points = np.vstack([points, sample[apart.argmax()]])
                apart = np.minimum(apart, _distances(sample, points[-1:])[:, 0])
        if len(points) < 2:
            self.leaves += 1
            return -self.leaves
        node, size = len(self.points), len(points)
        self.points.append(points)
        self.near.append(np.full((size, size), np.inf))
        self.far.append(np.full((size, size), -np.inf))
        self.children.append([])
        nearest = _distances(sample, points).argmin(1)
        self.children[node] = [self.grow(sample[nearest == j], leaf_sample, fanout) for j in range(size)]
        return node

    def deal(self, rows: np.ndarray, measure: bool = False) -> np.ndarray:
        """The leaf of each of ``rows``; with ``measure`` the ranges are widened to hold them."""
        leaf = np.zeros(len(rows), np.int64)
        open_nodes = [(0, np.arange(len(rows)))] if self.points else []
        while open_nodes:
            node, at = open_nodes.pop()
            if node < 0 or not len(at):
                leaf[at] = -1 - node
                continue
            apart = _distances(rows[at], self.points[node])
            nearest = apart.argmin(1)
            for j, child in enumerate(self.children[node]):
                here = nearest == j
                if measure and here.any():
                    self.near[node][:, j] = np.minimum(self.near[node][:, j], apart[here].min(0))
                    self.far[node][:, j] = np.maximum(self.far[node][:, j], apart[here].max(0))
                open_nodes.append((child, at[here]))
        return leaf

    def meets(self, anchor: np.ndarray, low: np.ndarray, high: np.ndarray) -> list[int]:
        """Leaves that may hold rows with a score from ``low`` to ``high``, for any of these ranges."""
        limit = self.length * np.sqrt(anchor @ anchor) + 1
        square = anchor @ anchor + self.length**2
        inner = np.sqrt(np.maximum(square - 2 * np.minimum(high, limit), 0)) - 1e-3
        outer = np.sqrt(np.maximum(square - 2 * np.maximum(low, -limit), 0)) + 1e-3
        inner, outer = inner[low <= high], outer[low <= high]
        place = np.append(anchor, 0.0)[None]
        found, open_nodes = [], [0 if self.points else -1]
        while open_nodes and len(inner):
            node = open_nodes.pop()
            if node < 0:
                found.append(-1 - node)
                continue
            apart = _distances(place, self.points[node])[0][:, None]
            nearest = np.maximum(self.near[node] - apart, apart - self.far[node]).max(0)
            farthest = (self.far[node] + apart).min(0)
            ring = (nearest[:, None] <= outer) & (farthest[:, None] >= inner)
            open_nodes += [child for child, meets in zip(self.children[node], ring.any(1)) if meets]
        return found


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """Each component times ``scale``, rounded down, so that inner products are
    exact; NULL if the vector or a component is NULL or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def plant(rows: DataFrame, sample_rows: int = SAMPLE_ROWS, leaf_rows: int = LEAF_ROWS, fanout: int = FANOUT) -> tuple[Tree, DataFrame, int]:
    """The tree over ``rows`` (id, label, vector), the rows with their ``leaf``
    and ``part`` of it, and the number of rows."""
    size = rows.agg(F.count("*"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))).first()
    tree = Tree(float(np.sqrt(size[1] or 0)))
    sample = rows.select("id", "vector").orderBy(F.xxhash64("id", "vector")).limit(sample_rows).toPandas()
    if len(sample):
        tree.grow(tree.lifted(np.stack(sample["vector"])), leaf_rows * len(sample) / size[0], fanout)

    def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(leaf=tree.deal(tree.lifted(np.stack(batch["vector"]))))

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(max(tree.leaves, 1), np.int64)
        for batch in batches:
            if len(batch):
                counts += np.bincount(tree.deal(tree.lifted(np.stack(batch["vector"])), measure=True), minlength=len(counts))
        yield pd.DataFrame({"node": -1, "i": 0, "j": np.arange(len(counts)), "near": 0.0, "far": 0.0, "n": counts})
        for node, near in enumerate(tree.near):
            i, j = np.indices(near.shape).reshape(2, -1)
            yield pd.DataFrame({"node": node, "i": i, "j": j, "near": near.ravel(), "far": tree.far[node].ravel(), "n": 0})

    placed = stored(rows.mapInPandas(dealt, "id long, label int, vector array<double>, leaf int"), "vectors")
    ranges = placed.mapInPandas(measured, "node int, i int, j int, near double, far double, n long")
    parts = np.ones(max(tree.leaves, 1), np.int64)
    for r in ranges.groupBy("node", "i", "j").agg(F.min("near").alias("near"), F.max("far").alias("far"), F.sum("n").alias("n")).collect():
        if r.node < 0:
            parts[r.j] = -(-r.n // leaf_rows) or 1
        else:
            tree.near[r.node][r.i, r.j], tree.far[r.node][r.i, r.j] = r.near, r.far
    numbers = rows.sparkSession.createDataFrame([(k, int(n)) for k, n in enumerate(parts)], "leaf int, parts int")
    return tree, placed.join(F.broadcast(numbers), "leaf").withColumn("part", F.pmod(F.xxhash64("id"), "parts")), size[0]


def _compare(wanted: int, same_label: bool):
    """The best ``wanted`` rows of a leaf for each anchor and range of scores."""

    def compare(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(rows):
            rows = rows.sort_values("id")
            ids, labels, vectors = rows["id"].to_numpy(), rows["label"].to_numpy(), np.stack(rows["vector"])
            for at in range(0, len(queries), CHUNK):
                some = queries.iloc[at : at + CHUNK]
                scores = np.stack(some["vector"]) @ vectors.T
                fits = ((some["label"].to_numpy()[:, None] == labels) == same_label) & (some["id"].to_numpy()[:, None] != ids)
                for slot in range(some["low"].map(len).max()):
                    low, high = (np.array([x[slot] if slot < len(x) else other for x in some[name]]) for name, other in (("low", 1), ("high", 0)))
                    left = np.where(fits & (scores >= low[:, None]) & (scores <= high[:, None]), scores, -np.inf)
                    for _ in range(wanted):
                        best = left.argmax(1)  # the first of equals, which has the smallest id
                        line = np.flatnonzero(left[np.arange(len(some)), best] > -np.inf)
                        if not len(line):
                            break
                        found.append(pd.DataFrame({"anchor": some["anchor"].to_numpy()[line], "slot": slot, "found_id": ids[best[line]], "score": left[line, best[line]].astype(np.int64)}))
                        left[line, best[line]] = -np.inf
        return pd.concat(found) if found else pd.DataFrame({name.split()[0]: [] for name in FOUND.split(", ")})

    return compare


def _best(found: DataFrame, wanted: int) -> DataFrame:
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)


def _other_leaves(tree: Tree):
    """Adds to each anchor the ``leaves`` it must visit besides its own.  They
    stay one row per anchor here, as a batch with a copy of the vector for every
    leaf would grow with the table."""

    def add_leaves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(leaves=[[k for k in tree.meets(v, low, high) if k != home] for v, low, high, home in zip(batch["vector"], batch["low"], batch["high"], batch["home"])])

    return add_leaves


def search(tree: Tree, rows: DataFrame, queries: DataFrame, blocks: int, wanted: int, same_label: bool) -> DataFrame:
    """anchor, slot, found_id, score and rank: for each anchor and each of its
    ranges ``low[slot]`` to ``high[slot]`` the best ``wanted`` rows.

    The anchor's own leaf comes first.  What is found there narrows the ranges
    before the tree chooses the other leaves."""
    block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    copied = rows.select(*[F.col(name).alias(name) for name in ("leaf", "part", "id", "label", "vector")], block)
    parts = F.broadcast(rows.select("leaf", "part").distinct())

    def visit(visits: DataFrame) -> DataFrame:
        dealt = visits.withColumn("block", F.pmod(F.xxhash64("anchor"), F.lit(blocks)).cast("int")).join(parts, "leaf")
        keys = ("leaf", "part", "block")
        return dealt.groupBy(*keys).cogroup(copied.groupBy(*keys)).applyInPandas(_compare(wanted, same_label), FOUND)

    first = reliable_checkpoint(_best(visit(queries.withColumn("leaf", F.col("home"))), wanted))
    full = first.where(F.col("rank") == wanted).groupBy("anchor").agg(F.map_from_entries(F.collect_list(F.struct("slot", "score"))).alias("reached"))
    narrowed = F.transform("low", lambda x, slot: F.greatest(x, F.try_element_at("reached", slot)))
    rest = queries.join(full, "anchor", "left").withColumn("low", narrowed).drop("reached")
    visits = rest.mapInPandas(_other_leaves(tree), QUERY + ", leaves array<int>").withColumn("leaf", F.explode("leaves")).drop("leaves")
    return _best(first.drop("rank").union(visit(visits)), wanted)


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, lowest_percent: int = 50, highest_percent: int = 95
) -> DataFrame:
    """For each anchor and each of its best ``positives`` rows of the same
    label, the best ``negatives`` rows of other labels whose score is
    ``lowest_percent`` to ``highest_percent`` of the positive's.

    ``rows`` has id, label and vector, of whole numbers (see
    ``whole_numbers``); ``is_anchor`` is a condition on them.  Returns
    anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score.  Ties go to the smaller id.  Rows with a NULL take no
    part, repeated rows count once, shorter vectors are filled up with zeros,
    and rows that share the anchor's id are never its partners.  A positive
    with a negative score has no negatives.  Further columns are ignored.
    """
    usable = rows.select(F.col("id").cast("long"), F.col("label").cast("int"), "vector").dropna().where(F.size("vector") > 0)
    widest = F.coalesce(usable.agg(F.max(F.size("vector"))).scalar(), F.lit(0))
    filled = F.concat("vector", F.array_repeat(F.lit(0.0), widest - F.size("vector")))
    kept = stored(usable.withColumn("vector", filled).distinct(), "vectors")
    tree, placed, _ = plant(kept)

    key = F.xxhash64("id", "label", "vector").alias("anchor")
    everything = [F.array(F.lit(edge).cast("long")).alias(name) for name, edge in (("low", -FARTHEST), ("high", FARTHEST))]
    anchors = reliable_checkpoint(placed.where(is_anchor).select(key, "id", "label", "vector", F.col("leaf").alias("home"), *everything))
    blocks = max(1, -(-anchors.count() // ANCHOR_ROWS))
    near = search(tree, placed, anchors, blocks, positives, same_label=True)
    near = reliable_checkpoint(near.select("anchor", (F.col("rank") - 1).alias("slot"), F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")))

    ranges = near.groupBy("anchor").agg(F.transform(F.array_sort(F.collect_list(F.struct("slot", "positive_score"))), lambda s: s["positive_score"]).alias("scores"))
    ranged = anchors.drop("low", "high").join(ranges, "anchor").select(
        "anchor", "id", "label", "vector", "home",
        F.transform("scores", lambda s: -F.floor(-s * lowest_percent / 100)).alias("low"),
        F.transform("scores", lambda s: F.floor(s * highest_percent / 100)).alias("high"),
    )
    found = search(tree, placed, reliable_checkpoint(ranged), blocks, negatives, same_label=False)
    return (
        found.join(near, ["anchor", "slot"]).join(anchors.select("anchor", F.col("id").alias("anchor_id")), "anchor")
        .select("anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
    )
