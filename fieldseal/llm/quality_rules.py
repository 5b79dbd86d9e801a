"""Rule-based quality filter: a table of thresholds over text statistics.

Statistics are ordinary column expressions, and the whole table is compiled
into one projection, so filtering is a single pass without shuffle or Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldseal.llm.texts import WORD_CHARACTER, corpus_table, let, positions, words

SYMBOLS = "#*$%&|<>"
# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "a and as be by for from in is it of on or that the this to was with "
    "au dans de des du en est et il la le les ou par pas pour que qui sur un une "
    "auf das dem den der des die ein eine für ist mit nicht sich und von zu "
    "con del el en es la las lo los no por que se su un una y"
).split()


@dataclass(frozen=True)
class Rule:
    """Keep a text only while ``measure`` lies in [low, high]."""

    measure: str
    low: float = float("-inf")
    high: float = float("inf")


RULES = (
    Rule("word_length", 2.0, 14.0),
    Rule("symbols_per_word", high=0.3),
    Rule("stop_word_share", low=0.02),
    Rule("duplicate_line_share", high=0.5),
    Rule("table_line_share", high=0.5),
)


def repeated_words(tokens: Column) -> Column:
    """Number of words inside three-word windows that occur twice or more.

    Windows are hashed and sorted with their positions, so equal windows are
    neighbours and the work stays near-linear in the length of the text.
    """
    hashes = F.transform(positions(F.size(tokens) - 2), lambda i: F.xxhash64(F.get(tokens, i), F.get(tokens, i + 1), F.get(tokens, i + 2)))

    def covered(ordered: Column) -> Column:
        def repeats(entry: Column, i: Column) -> Column:
            own = entry["h"]
            return F.coalesce(F.get(ordered, i - 1)["h"] == own, F.lit(False)) | F.coalesce(F.get(ordered, i + 1)["h"] == own, F.lit(False))

        at = F.transform(F.filter(ordered, repeats), lambda e: e["i"])
        return F.size(F.array_distinct(F.flatten(F.transform(at, lambda i: F.array(i, i + 1, i + 2)))))

    def count(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(let(ordered, covered))

    return let(hashes, count).cast("long")


def text_statistics(text: Column) -> Column:
    """A struct of counts over a whole text; NULL counts as empty."""
    filled = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(filled, "\n"), lambda line: line.rlike(WORD_CHARACTER))

    def counts(tokens: Column) -> Column:
        return F.struct(
            F.size(tokens).cast("long").alias("n_words"),
            F.length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(filled, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
            let(lines, lambda kept: F.struct(
                F.size(kept).cast("long").alias("all"),
                (F.size(kept) - F.size(F.array_distinct(kept))).cast("long").alias("repeated"),
                F.size(F.filter(kept, lambda line: line.contains("|"))).cast("long").alias("tabular"),
            )).alias("lines"),
            repeated_words(tokens).alias("n_repeat_words"),
            F.size(F.filter(tokens, lambda w: F.lower(w).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        )

    return let(words(text), counts)


def verdict(statistics: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """True where every rule of the table holds."""
    n_words, n_lines = F.greatest(statistics["n_words"], F.lit(1)), F.greatest(statistics["lines"]["all"], F.lit(1))
    measures = {
        "word_length": statistics["word_chars"] / n_words,
        "symbols_per_word": statistics["n_symbols"] / n_words,
        "stop_word_share": statistics["n_stop_words"] / n_words,
        "duplicate_line_share": statistics["lines"]["repeated"] / n_lines,
        "table_line_share": statistics["lines"]["tabular"] / n_lines,
    }
    passed = F.lit(True)
    for rule in rules:
        passed = passed & measures[rule.measure].between(rule.low, rule.high)
    return passed


def judge_quality(documents: DataFrame, rules: tuple[Rule, ...] = RULES, min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """Statistics and verdict of every row of ``documents`` (doc_id, text).

    ``base_failed`` marks texts that are too short or repeat themselves too
    much; ``kept`` asks for more: every rule of the table must hold too.  NULL
    and empty texts have no words and fail.
    """
    s = F.col("s")
    return documents.select("doc_id", text_statistics(F.col("text")).alias("s")).select(
        "doc_id", "s.n_words", "s.word_chars", "s.n_symbols", s["lines"]["repeated"].alias("n_dup_lines"), "s.n_repeat_words",
        ((s["n_words"] < min_words) | (100 * s["n_repeat_words"] > max_repeat_percent * s["n_words"])).alias("base_failed"),
        verdict(s, rules).alias("passes"),
    ).withColumn("kept", ~F.col("base_failed") & F.col("passes")).drop("passes")


def quality_rule_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics and keep-or-drop verdict of every document."""
    return judge_quality(corpus_table(spark, tables_dir, "documents"))
