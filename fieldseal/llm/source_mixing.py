"""Mix document sources to target shares of words by entropy balancing.

Each document gets a rate, the number of copies it is worth on average.  Among
all rates that give every source its target number of words, entropy balancing
picks those that stay closest to one copy per document.  They are an
exponential tilt of the document's size, bent so that no rate passes the cap:

    rate = cap / (1 + (cap - 1) * exp(-tilt * size / mean size of the source))

The tilts maximise a concave dual, whose gradient and curvature are sums over
documents.  Newton steps compute these sums on the executors, over one row for
each source and size; only the largest remaining gap reaches the driver.

Rates are then rounded to whole copies.  Documents get their rate rounded
down, and one copy more in the order of a fixed random number over the
remaining fraction, until the source has its words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldseal.llm.texts import WORD_CHARACTER, corpus_table
from fieldseal.session import reliable_checkpoint

WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
NEWTON_STEPS = 25
TOLERANCE = 1e-4
STEEPEST = 60.0
BINS_PER_UNIT, LAST_BIN = 1 << 12, 1 << 15


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(f"{WORD_CHARACTER}+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, cap: int = MAX_COPIES) -> DataFrame:
    """Target words of each source of ``sizes`` (source, source_size, mean_size).

    Sources in order of their names, NULL last, take the weights in turn and
    share the sum of all sizes.  No target passes ``cap`` times the source's
    size; what is cut off is shared again by weight.  The windows run over one
    row per source.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(named) - 1) % len(weights))
    limit = cap * F.col("source_size")
    filling = Window.orderBy("fill", F.col("source").asc_nulls_last())
    before, onward = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))) / F.sum("weight").over(onward)
    return (
        sizes.withColumn("weight", weight)
        .withColumn("fill", limit / F.col("weight"))
        .withColumn("level", level)
        .withColumn("full", F.col("level") >= F.col("fill"))
        .withColumn("level", F.max(F.when(~F.col("full"), F.col("level"))).over(everything))
        .withColumn("target", F.when(F.col("full"), limit).otherwise(F.col("weight") * F.col("level")).cast("double"))
        .select("source", "source_size", "mean_size", "target", "full")
    )


def _rate(size: Column, cap: int) -> Column:
    """Copies per document, from the columns tilt, mean_size and full of its source."""
    tilted = cap / (1 + (cap - 1) * F.exp(-F.col("tilt") * size / F.col("mean_size")))
    return F.when(F.col("full"), F.lit(float(cap))).otherwise(tilted)


def _exact_sum(value: Column) -> Column:
    """A sum of doubles that does not depend on their order."""
    return F.sum(value.cast("decimal(38,9)")).cast("double")


def _solve_tilts(spectrum: DataFrame, targets: DataFrame, cap: int) -> DataFrame:
    """``targets`` with the tilt of each source.

    A Newton step that leaves the interval known to hold the solution is
    replaced by halving that interval.
    """
    state = targets.select("*", F.lit(0.0).alias("tilt"), F.lit(-STEEPEST).alias("low"), F.lit(STEEPEST).alias("high"))
    for _ in range(NEWTON_STEPS):
        rate, share = _rate(F.col("size"), cap), F.col("size") / F.col("mean_size")
        sums = (
            spectrum.join(state, spectrum["of"].eqNullSafe(state["source"]))
            .groupBy("source", "source_size", "mean_size", "target", "full", "tilt", "low", "high")
            .agg(_exact_sum(F.col("n") * F.col("size") * rate).alias("words"), _exact_sum(F.col("n") * F.col("size") * share * rate * (1 - rate / cap)).alias("slope"))
        )
        gap = F.col("words") - F.col("target")
        newton = F.col("tilt") - F.try_divide(gap, F.col("slope"))
        state = reliable_checkpoint(
            sums.withColumn("low", F.when(gap < 0, F.col("tilt")).otherwise(F.col("low")))
            .withColumn("high", F.when(gap > 0, F.col("tilt")).otherwise(F.col("high")))
            .withColumn("gap", F.when(F.col("full") | (F.col("target") == 0), 0.0).otherwise(F.try_divide(F.abs(gap), F.col("target"))))
            .withColumn("next", F.when((newton > F.col("low")) & (newton < F.col("high")), newton).otherwise((F.col("low") + F.col("high")) / 2))
            .withColumn("tilt", F.when(F.col("gap") <= TOLERANCE / 10, F.col("tilt")).otherwise(F.col("next")))
        )
        worst = state.agg(F.max("gap")).first()[0]
        state = state.select("source", "source_size", "mean_size", "target", "full", "tilt", "low", "high")
        if worst is None or worst <= TOLERANCE:
            break
    return state.drop("low", "high").withColumn("tilt", F.round("tilt", 6))


def _copies_and_turn(cap: int) -> tuple[Column, Column]:
    """Copies by rounding down, and the turn at which a document gets one more."""
    rate = _rate(F.col("size"), cap)
    whole = F.floor(rate)
    return whole, F.when(whole < cap, F.col("draw") / F.greatest(rate - whole, F.lit(1e-9)))


def with_copies(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, cap: int = MAX_COPIES, column: str = "mix") -> DataFrame:
    """Every row of ``documents`` (doc_id, text, source), with one more column.

    ``column`` replaces one of the same name; it holds size, source_size, target and copies: the words of the text,
    those of its source, the source's target, and how often the mix takes the
    document.  Rows with a NULL source form a source of their own, empty texts
    have size 0, and rows equal in id and text get equal copies.
    """
    facts = F.struct(
        word_count(F.col("text")).alias("size"),
        ((F.xxhash64("doc_id", "text").bitwiseAND((1 << 52) - 1) + 0.5) / float(1 << 52)).alias("draw"),
    )
    rows = reliable_checkpoint(documents.select(F.col("source").alias("of"), facts.alias("facts")).select("of", "facts.*"))
    spectrum = reliable_checkpoint(rows.groupBy("of", "size").agg(F.count("*").alias("n")))
    sizes = spectrum.groupBy(F.col("of").alias("source")).agg(
        F.sum(F.col("size") * F.col("n")).alias("source_size"),
        F.greatest(F.sum(F.col("size") * F.col("n")) / F.sum("n"), F.lit(1e-9)).alias("mean_size"),
    )
    plan = _solve_tilts(spectrum, reliable_checkpoint(source_targets(sizes, weights, cap)), cap)

    whole, turn = _copies_and_turn(cap)
    binned = rows.join(plan, rows["of"].eqNullSafe(plan["source"])).select(
        "source", "target", "size", whole.alias("whole"), turn.alias("turn"),
        F.coalesce(F.least(F.floor(turn * BINS_PER_UNIT), F.lit(LAST_BIN)), F.lit(LAST_BIN)).alias("bin"),
    )
    by_bin = binned.groupBy("source", "bin").agg(
        F.first("target").alias("target"), F.sum(F.col("whole") * F.col("size")).alias("given"),
        F.sum(F.when(F.col("turn").isNotNull(), F.col("size")).otherwise(0)).alias("words"),
    )
    up_to = Window.partitionBy("source").orderBy("bin")
    edge = (
        by_bin.withColumn("wanted", F.col("target") - F.sum("given").over(Window.partitionBy("source")))
        .withColumn("before", F.sum("words").over(up_to) - F.col("words"))
        .where((F.col("before") < F.col("wanted")) & (F.col("before") + F.col("words") >= F.col("wanted")))
        .select(F.col("source").alias("edge_source"), F.col("bin").alias("edge_bin"), (F.col("wanted") - F.col("before")).alias("missing"))
    )
    inside = Window.partitionBy("source").orderBy("turn")
    last_turn = (
        binned.join(edge, binned["source"].eqNullSafe(edge["edge_source"]) & (F.col("bin") == F.col("edge_bin")))
        .withColumn("so_far", F.sum("size").over(inside))
        .groupBy("source", "edge_bin")
        .agg(F.max(F.when(F.col("so_far") - F.col("size") / 2 <= F.col("missing"), F.col("turn"))).alias("last_turn"))
        .select(F.col("source").alias("edge_source"), F.coalesce("last_turn", F.col("edge_bin") / BINS_PER_UNIT).alias("last_turn"))
    )
    decided = reliable_checkpoint(plan.join(last_turn, plan["source"].eqNullSafe(last_turn["edge_source"]), "left").drop("edge_source"))

    whole, turn = _copies_and_turn(cap)
    copies = whole + F.coalesce(turn <= F.col("last_turn"), F.lit(False)).cast("int")
    return (
        documents.select(F.struct(*[F.col(c) for c in documents.columns if c.lower() != column.lower()]).alias("row"), facts.alias("facts"))
        .select("row", "facts.*")
        .join(decided, F.col("row.source").eqNullSafe(decided["source"]))
        .select("row.*", F.struct("size", "source_size", "target", copies.cast("int").alias("copies")).alias(column))
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of every document, beside its source's target."""
    mixed = with_copies(corpus_table(spark, tables_dir, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken"), "source", "mix.copies")


def _unused(name: str, documents: DataFrame) -> str:
    """``name``, followed by as many underscores as it takes to be new to ``documents``."""
    taken = {c.lower() for c in documents.columns}
    while name in taken:
        name += "_"
    return name


def write_out_copies(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """The mixed corpus: each document as many times as the mix takes it, with
    its number from 1 in the column ``copy``, or ``copy_`` if ``documents``
    has a column ``copy`` of its own."""
    mix = _unused("mix", documents)
    mixed = with_copies(documents, column=mix).where(F.col(mix)["copies"] > 0)
    numbers = F.sequence(F.lit(1), F.col(mix)["copies"])
    return mixed.select(*documents.columns, F.explode(numbers).alias(_unused("copy", documents)))
