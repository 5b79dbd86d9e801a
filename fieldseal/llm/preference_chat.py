"""Training examples for preference learning from pairs of conversations.

A chosen and a rejected conversation usually begin alike.  Their longest
common prefix of turns is rendered once, as the prompt; what follows on either
side is rendered as that side's completion.  Only text written by the
assistant in a completion is to be learned, so every rendered turn carries the
span of characters that the loss may see.

The result has one row per rendered turn, so no conversation, however long,
has to fit into one row or task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"
LAST = 2**63 - 1


def _rendered(role: Column, text: Column) -> Column:
    return F.concat(F.lit(TURN_START), role, F.lit("\n"), text, F.lit(TURN_END))


def preference_examples(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Prompt and completions of each pair of conversations.

    Both tables hold conv_id, turn, role and text; equal ids form a pair.
    Returns conv_id, part (prompt, chosen or rejected), turn, role, rendered,
    and loss_start and loss_end, the span of ``rendered`` to learn from (equal
    where there is nothing to learn), end marker included.

    A conversation on one side only has no prompt.  If both sides are equal,
    all turns are prompt.  NULL roles and texts count as empty, turns without
    a number come last, turns with the same number are compared as a set, and
    exact repeats of a turn within a side count once.
    """

    def side(table: DataFrame, is_chosen: bool) -> DataFrame:
        return table.select(
            "conv_id", F.coalesce(F.col("turn").cast("long"), F.lit(LAST)).alias("turn"),
            F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
            F.lit(is_chosen).alias("is_chosen"),
        )

    turns = (
        side(chosen, True).union(side(rejected, False))
        .groupBy("conv_id", "turn", "role", "text")
        .agg(F.max("is_chosen").alias("in_chosen"), F.max(~F.col("is_chosen")).alias("in_rejected"))
    )
    parting = turns.where(~(F.col("in_chosen") & F.col("in_rejected"))).groupBy(F.col("conv_id").alias("parted")).agg(F.min("turn").alias("parting"))
    placed = turns.join(parting, F.col("conv_id").eqNullSafe(F.col("parted")), "left")
    common = F.col("parting").isNull() | (F.col("turn") < F.col("parting"))
    parts = F.when(common, F.array(F.lit("prompt"))).otherwise(
        F.array_compact(F.array(F.when(F.col("in_chosen"), "chosen"), F.when(F.col("in_rejected"), "rejected")))
    )
    learned = (F.col("role") == LEARNED_ROLE) & (F.col("part") != "prompt")
    whole = F.length("rendered")
    return (
        placed.select("conv_id", F.explode(parts).alias("part"), F.nullif("turn", F.lit(LAST)).alias("turn"), "role", _rendered(F.col("role"), F.col("text")).alias("rendered"))
        .withColumn("loss_start", F.when(learned, len(TURN_START) + F.length("role") + 1).otherwise(whole))
        .withColumn("loss_end", whole)
    )
