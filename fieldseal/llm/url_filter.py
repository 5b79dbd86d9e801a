"""URL filter: explicit rules first, then what they teach about path templates.

Rules allow or block a host with its subdomains below a path.  They label the
pages they cover.  For all other pages, paths are generalised into templates
(``/en/7817.html`` becomes ``/en/*``) that form a tree under each host:
host, first segment, whole template.  Branches of one host whose labels do not
differ beyond chance are merged, and a page is blocked if the labelled pages
around it, the nearest counting most, were mostly blocked.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldseal.llm.texts import corpus_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
VARIABLE_SEGMENT = r"[0-9]|^.{25,}$|%[0-9A-Fa-f]{2}"
LEVEL_WEIGHTS = (1.0, 8.0, 64.0)
PRIOR_PAGES = 4.0
SIMILAR_WITHIN = 2.0
BLOCK_FROM = 0.5


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` (allow or block) for ``host/path...`` and all subdomains."""

    verdict: str
    prefix: str


RULES = (
    UrlRule("allow", "org/"),
    UrlRule("block", "example.org/es/"),
    UrlRule("block", "example.org/en/1"),
    UrlRule("allow", "com/fr/"),
    UrlRule("block", "com/de/"),
)


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the path, A-Z lower-cased; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """From the host's end up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> Column:
    """The longest rule that fits, as a struct (rule, verdict); NULL if none does."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.prefix)):
        domain, slash, rest = rule.prefix.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + rest)
        chosen = F.when(fits, F.struct(F.lit(rule.prefix).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def path_template(path: Column) -> Column:
    """The path with variable segments (digits, escapes, very long) as ``*``."""
    segments = F.filter(F.split(path, "/"), lambda s: s != "")
    return F.concat(F.lit("/"), F.array_join(F.transform(segments, lambda s: F.when(s.rlike(VARIABLE_SEGMENT), "*").otherwise(s)), "/"))


def _merge_similar(branches: DataFrame) -> DataFrame:
    """Give branches of a host whose blocked share is within chance of the
    host's the summed counts of all such branches."""
    host = branches.groupBy("host").agg(F.sum("labelled").alias("host_labelled"), F.sum("blocked").alias("host_blocked"))
    joined = branches.join(host, "host")
    share = (F.col("host_blocked") + 1) / (F.col("host_labelled") + 2)
    apart = F.abs(F.col("blocked") - F.col("labelled") * share) > SIMILAR_WITHIN * F.sqrt(F.col("labelled") * share * (1 - share))
    marked = joined.select("host", "branch", "labelled", "blocked", F.when(apart, F.col("branch")).alias("own"))
    merged = marked.groupBy("host", "own").agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
    return marked.select("host", "branch", "own").join(
        merged.withColumnRenamed("host", "h").withColumnRenamed("own", "o"), (F.col("host") == F.col("h")) & F.col("own").eqNullSafe(F.col("o"))
    ).select("host", "branch", F.col("labelled").alias("branch_labelled"), F.col("blocked").alias("branch_blocked"))


def template_verdicts(pages: DataFrame) -> DataFrame:
    """Verdict of every (host, template) of ``pages`` (host, template, verdict).

    Pages are counted per template first, so a hot host costs one row per
    template and task in every later step.
    """
    branch = F.element_at(F.split("template", "/"), 2)
    templates = pages.groupBy("host", "template").agg(
        F.count("verdict").alias("labelled"), F.count(F.when(F.col("verdict") == "block", 1)).alias("blocked")
    ).withColumn("branch", branch)
    branches = templates.groupBy("host", "branch").agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
    hosts = branches.groupBy("host").agg(F.sum("labelled").alias("host_labelled"), F.sum("blocked").alias("host_blocked"))
    overall = hosts.agg(((F.sum("host_blocked") + 1) / (F.sum("host_labelled") + 2)).alias("prior"))
    far, middle, near = LEVEL_WEIGHTS
    blocked = far * F.col("host_blocked") + middle * F.col("branch_blocked") + near * F.col("blocked") + PRIOR_PAGES * F.col("prior")
    labelled = far * F.col("host_labelled") + middle * F.col("branch_labelled") + near * F.col("labelled") + PRIOR_PAGES
    return (
        templates.join(_merge_similar(branches), ["host", "branch"]).join(hosts, "host").join(F.broadcast(overall))
        .select("host", "template", F.when(blocked / labelled >= BLOCK_FROM, "block").otherwise("allow").alias("learned"))
    )


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES) -> DataFrame:
    """Allow or block every row of ``pages`` (page_id, url).

    Returns page_id, host, path, rule (NULL if none fits) and verdict.  A NULL
    url, or one without ``://``, has an empty host and path and is judged with
    all others of that kind.
    """
    host, path = F.col("host"), F.col("path")
    ruled = (
        pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
        .withColumn("ruled", matching_rule(host, path, rules))
        .select("page_id", "host", "path", "ruled.rule", "ruled.verdict", path_template(path).alias("template"))
    )
    return ruled.join(template_verdicts(ruled), ["host", "template"]).select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", "learned").alias("verdict")
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page."""
    return judge_urls(corpus_table(spark, tables_dir, "pages"))
