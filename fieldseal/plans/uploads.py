"""Jobs over raw CSV uploads: header checks, parsing, line quarantine,
re-send detection, sealing of uploads and incremental, restartable sealing.

Upload bodies are parsed with built-in expressions (see
:mod:`fieldseal.sources.uploads`).  Lines are shuffled once, to spread large
files over all tasks; the per-file key ring and the re-send check shuffle small
summaries of each file only.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldseal.operators.envelope import seal
from fieldseal.operators.keyring import generate_group_keyring
from fieldseal.plans.common import table
from fieldseal.session import fresh_path
from fieldseal.sources.uploads import (
    EXPECTED_HEADER,
    REQUIRED,
    field_named,
    file_lines,
    has_required,
    header_line,
    header_names,
    split_fields,
)

KEY_ID = "mk-pci-2025"


def csv_header_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per upload: its header line, whether the required names are present
    (trimmed, case-insensitive), the extra names in file order, and whether the
    header is exactly the expected one."""
    files = table(spark, tables_dir, "landing_files")
    header = header_line(F.col("body"))
    raw_names = F.transform(F.split(header, ",", -1), lambda n: F.trim(n))
    lowered = F.transform(raw_names, lambda n: F.lower(n))
    required = F.array(*[F.lit(r) for r in REQUIRED])
    return files.select(
        "file_id",
        header.alias("header"),
        has_required(lowered).alias("has_required"),
        F.filter(raw_names, lambda n: ~F.array_contains(required, F.lower(n))).alias("extra_columns"),
        (header == F.lit(EXPECTED_HEADER)).alias("exact"),
    )


def exact_header(names: F.Column) -> F.Column:
    """True when the trimmed, lower-cased header is exactly the three required names."""
    return names == F.array(*[F.lit(r) for r in REQUIRED])


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines of uploads whose header is exactly the three expected names,
    as string columns; only lines with exactly three fields are returned."""
    files = table(spark, tables_dir, "landing_files")
    files = files.filter(exact_header(header_names(F.col("body"))))
    lines = file_lines(files).filter(F.col("field_count") == 3)
    return lines.select(
        "file_id",
        "line_no",
        *[F.get(F.col("fields"), i).alias(name) for i, name in enumerate(REQUIRED)],
    )


def line_checks(files: DataFrame) -> DataFrame:
    """Every non-blank data line with ``reason`` NULL when its field count
    matches the header, else ``too_few_fields`` or ``too_many_fields``."""
    lines = file_lines(files)
    reason = (
        F.when(F.col("field_count") < F.col("header_count"), "too_few_fields")
        .when(F.col("field_count") > F.col("header_count"), "too_many_fields")
    )
    return lines.withColumn("reason", reason)


def csv_line_quarantine(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Lines whose field count differs from their header's, written to a
    quarantine table and returned from it."""
    files = table(spark, tables_dir, "landing_files")
    output = output or fresh_path(spark, "line_quarantine")
    bad = line_checks(files).filter(F.col("reason").isNotNull())
    bad.select("file_id", "line_no", "reason", "field_count", "header_count").write.parquet(output)
    return spark.read.parquet(output)


IDENTITY = ["path", "body_length", "body_digest"]


def upload_facts(files: DataFrame) -> DataFrame:
    """``file_id, arrived_at`` and what tells uploads apart: path, length and
    SHA-256 of the body, so that only fixed-size digests are ever compared."""
    return files.select(
        "file_id", "arrived_at", "path", F.length("body").alias("body_length"), F.sha2(F.col("body"), 256).alias("body_digest")
    )


def upload_identity(files: DataFrame) -> DataFrame:
    """``file_id, duplicate_of``: the earliest-arrived other file with the same
    path and body (ties: smaller file_id), for files that arrived after it.

    Each upload's first copy is found with a map-side partial aggregate, which
    stays balanced when one upload is re-sent very often.
    """
    facts = upload_facts(files)
    first = facts.groupBy(IDENTITY).agg(F.min(F.struct("arrived_at", "file_id")).alias("__first"))
    first_id = F.col("__first.file_id")
    return facts.join(first, IDENTITY).select("file_id", "path", F.when(first_id != F.col("file_id"), first_id).alias("duplicate_of"))


def landing_file_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per upload: its path and, for a re-sent copy, the file it repeats."""
    return upload_identity(table(spark, tables_dir, "landing_files"))


def classify_files(files: DataFrame) -> DataFrame:
    """``file_id, outcome``: ``resent``, ``rejected`` (required header name
    missing) or ``accepted``."""
    ids = upload_identity(files).select("file_id", "duplicate_of")
    named = files.select("file_id", has_required(header_names(F.col("body"))).alias("__ok"))
    return ids.join(named, "file_id").select(
        "file_id",
        F.when(F.col("duplicate_of").isNotNull(), "resent")
        .when(~F.col("__ok"), "rejected")
        .otherwise("accepted")
        .alias("outcome"),
    )


def seal_lines(
    good: DataFrame, file_ids: DataFrame, master_keys: DataFrame, key_id: str, keyring_location: str
) -> DataFrame:
    """Seal ssn and credit_card_number of parsed lines under a fresh data key
    per column and file; ``file_ids`` lists the files to make keys for, so the
    ring is made without parsing any line."""
    ring = generate_group_keyring(file_ids.select("file_id"), master_keys, key_id, ["ssn", "credit_card_number"], location=keyring_location)
    staged = good.withColumns(
        {"ssn_len": F.octet_length("ssn").cast("int"), "card_len": F.octet_length("credit_card_number").cast("int")}
    )
    sealed = seal(staged, ["ssn", "credit_card_number"], ring)
    return sealed.select(
        "file_id",
        "line_no",
        "first_last_name",
        F.col("ssn").alias("ssn_cell"),
        F.col("credit_card_number").alias("card_cell"),
        "ssn_len",
        "card_len",
    )


def seal_landing_uploads(spark: SparkSession, tables_dir: str, key_id: str = KEY_ID, output: str | None = None) -> DataFrame:
    """Parse uploads, skip re-sent files, reject files without the required
    header names, quarantine lines with a wrong field count, and seal the rest;
    writes ``sealed``, ``quarantine`` and ``skipped`` (re-sent and rejected
    files) tables."""
    files = table(spark, tables_dir, "landing_files")
    keys = table(spark, tables_dir, "master_keys")
    output = output or fresh_path(spark, "sealed_uploads")
    classify_files(files).write.parquet(f"{output}/outcomes")
    outcomes = spark.read.parquet(f"{output}/outcomes")
    good, bad = accepted_lines_with(files, outcomes, staging=f"{output}/lines")
    accepted = outcomes.filter(F.col("outcome") == "accepted")
    seal_lines(good, accepted, keys, key_id, f"{output}/keyring").write.parquet(f"{output}/sealed")
    bad.write.parquet(f"{output}/quarantine")
    outcomes.filter(F.col("outcome") != "accepted").write.parquet(f"{output}/skipped")
    return spark.read.parquet(f"{output}/sealed")


# Incremental sealing -------------------------------------------------------


def arrival_chunk(arrived_at: F.Column) -> F.Column:
    """Unit of incremental progress: the month a file arrived in."""
    return F.date_format(arrived_at, "yyyy-MM")


def recorded_progress(spark: SparkSession, root: str, files: DataFrame) -> DataFrame:
    """One row per file whose results are fully written, with its identity,
    outcome and the run that wrote it; empty before the first run commits."""
    schema = files.select("file_id", "arrived_at").withColumns(
        {"path": F.lit(""), "body_length": F.lit(0), "body_digest": F.lit(""), "outcome": F.lit(""), "run": F.lit("")}
    ).schema
    try:
        return spark.read.schema(schema).parquet(f"{root}/progress")
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
        return spark.createDataFrame([], schema)


def seal_increment(
    spark: SparkSession,
    files: DataFrame,
    master_keys: DataFrame,
    root: str,
    key_id: str = KEY_ID,
    max_chunks: int | None = None,
    commit: bool = True,
) -> list[str]:
    """One run of incremental sealing; returns the arrival months it worked on.

    Pending are all files without a progress record, whenever they arrived.
    They are taken in arrival order, at most ``max_chunks`` months of them, and
    only their bodies are read and hashed.  Each run writes its sealed and
    quarantined lines to folders of its own and then appends one progress
    record per file.  Readers see only runs with such records, so a run that is
    cut short leaves nothing behind that counts, and the next run redoes its
    files.  ``commit=False`` stops a run just before the records.
    """
    progress = recorded_progress(spark, root, files)
    pending = files.join(progress.select("file_id"), "file_id", "left_anti").withColumn("chunk", arrival_chunk(F.col("arrived_at")))
    todo = [r[0] for r in pending.select("chunk").distinct().orderBy("chunk").collect()][:max_chunks]
    if not todo:
        return []
    batch = pending.filter(F.col("chunk").isin(todo))
    run = fresh_path(spark, "run").rsplit("/", 1)[-1]
    known = progress.select(IDENTITY).distinct().withColumn("known", F.lit(True))
    outcome = F.when(F.col("known"), "resent").otherwise(F.col("outcome"))
    (
        upload_facts(batch).join(classify_files(batch), "file_id").join(known, IDENTITY, "left")
        .select("file_id", "arrived_at", *IDENTITY, outcome.alias("outcome"), F.lit(run).alias("run"))
        .write.parquet(f"{root}/outcomes/{run}")
    )
    outcomes = spark.read.parquet(f"{root}/outcomes/{run}")
    good, bad = accepted_lines_with(batch, outcomes, staging=f"{root}/lines/{run}")
    seal_lines(good, outcomes.filter("outcome = 'accepted'"), master_keys, key_id, f"{root}/keyrings/{run}").write.parquet(f"{root}/sealed/run={run}")
    bad.write.parquet(f"{root}/quarantine/run={run}")
    if commit:
        outcomes.write.mode("append").parquet(f"{root}/progress")
    return todo


def accepted_lines_with(
    files: DataFrame, outcomes: DataFrame, staging: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Lines of accepted files: (good lines with the three fields by name,
    quarantined lines with their reason).

    With ``staging`` the checked lines are written there once and both results
    read from it, so every line is parsed once however many outputs use it.
    """
    accepted = files.join(outcomes.filter(F.col("outcome") == "accepted").select("file_id"), "file_id", "left_semi")
    checked = line_checks(accepted).select(
        "file_id", "line_no", "reason", "field_count", "header_count", *[field_named(r).alias(r) for r in REQUIRED]
    )
    if staging is not None:
        checked.write.parquet(staging)
        checked = files.sparkSession.read.parquet(staging)
    good = checked.filter(F.col("reason").isNull()).select("file_id", "line_no", *REQUIRED)
    bad = checked.filter(F.col("reason").isNotNull()).select("file_id", "line_no", "reason", "field_count", "header_count")
    return good, bad


def incremental_report(spark: SparkSession, files: DataFrame, root: str) -> DataFrame:
    """Per upload after all runs: outcome and lines sealed and quarantined."""

    def lines_in(name: str) -> DataFrame:
        written = spark.read.schema("file_id bigint, run string").parquet(f"{root}/{name}")
        return written.groupBy("file_id", "run").agg(F.count(F.lit(1)).alias(name))

    progress = recorded_progress(spark, root, files).select("file_id", "run", "outcome")
    found = progress.join(lines_in("sealed"), ["file_id", "run"], "left").join(lines_in("quarantine"), ["file_id", "run"], "left")
    accepted = F.col("outcome") == "accepted"
    return files.select("file_id").join(found, "file_id", "left").select(
        "file_id",
        F.when(accepted, "sealed").otherwise(F.col("outcome")).alias("outcome"),
        F.when(accepted, F.coalesce("sealed", F.lit(0))).otherwise(0).cast("bigint").alias("lines_sealed"),
        F.when(accepted, F.coalesce("quarantine", F.lit(0))).otherwise(0).cast("bigint").alias("lines_quarantined"),
    )


def incremental_seal_restart(spark: SparkSession, tables_dir: str, key_id: str = KEY_ID, root: str | None = None) -> DataFrame:
    """Seal uploads in arrival order across interrupted runs.

    The first run stops after one chunk; the second is cut just before it
    records progress; the third resumes and finishes.  The report then shows
    every file sealed exactly once.
    """
    files = table(spark, tables_dir, "landing_files")
    keys = table(spark, tables_dir, "master_keys")
    root = root or fresh_path(spark, "incremental_seal")
    seal_increment(spark, files, keys, root, key_id, max_chunks=1)
    seal_increment(spark, files, keys, root, key_id, max_chunks=2, commit=False)
    while seal_increment(spark, files, keys, root, key_id, max_chunks=8):
        pass
    return incremental_report(spark, files, root)


def csv_scan_paths(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write each distinct upload path with its body as a file, then read every
    path whose header is the expected one in a single scan and report the rows
    and malformed rows each contributed.

    Lines end at LF or CRLF only and are cut into fields as in ``csv_scan``.
    The files are scanned as text, so large ones are read by many tasks.  The
    header line always has the expected fields, so it is taken off the count.
    """
    files = table(spark, tables_dir, "landing_files")
    output = output or fresh_path(spark, "upload_files")
    distinct = files.select("path", "body").dropDuplicates(["path"])
    stored = distinct.withColumn("__ok", exact_header(header_names(F.col("body")))).withColumn("__dir", F.sha2(F.col("path"), 256))
    (
        stored.select("__dir", "body")
        .repartition("__dir")
        .write.partitionBy("__dir")
        .option("lineSep", "\n")
        .text(f"{output}/files")
    )
    chosen = stored.filter("__ok").select("path", "__dir")
    scanned = spark.read.schema("value string, __dir string").option("lineSep", "\n").text(f"{output}/files")
    # Joining on the folder column prunes the scan to the chosen files.
    lines = scanned.join(chosen.select("__dir"), "__dir", "left_semi").withColumn("line", F.regexp_replace("value", "\r$", ""))
    counts = lines.filter("line != ''").groupBy("__dir").agg(
        (F.count(F.lit(1)) - 1).alias("rows"), F.count_if(F.size(split_fields(F.col("line"))) != len(REQUIRED)).alias("malformed")
    )
    return chosen.join(counts, "__dir").select("path", "rows", "malformed")


# Equivalent SQL (DuckDB dialect) stating what some jobs above return, used to
# test them against an independent engine over the same tables.

CSV_HEADER_VALIDATION_SQL = """
WITH h AS (
  SELECT file_id,
         regexp_replace(split_part(regexp_replace(body, '^' || chr(65279), ''), chr(10), 1), chr(13) || '$', '') AS header
  FROM landing_files
), n AS (
  SELECT file_id, header,
         list_transform(string_split(header, ','), lambda x: trim(x)) AS names
  FROM h
)
SELECT file_id, header,
       list_contains(list_transform(names, lambda x: lower(x)), 'first_last_name')
         AND list_contains(list_transform(names, lambda x: lower(x)), 'ssn')
         AND list_contains(list_transform(names, lambda x: lower(x)), 'credit_card_number') AS has_required,
       list_filter(names, lambda x: lower(x) NOT IN ('first_last_name', 'ssn', 'credit_card_number')) AS extra_columns,
       header = 'first_last_name,ssn,credit_card_number' AS exact
FROM n
"""

LANDING_FILE_DEDUP_SQL = """
SELECT file_id, path, CASE WHEN first_id <> file_id THEN first_id END AS duplicate_of
FROM (
  SELECT file_id, path,
         first_value(file_id) OVER (PARTITION BY path, body ORDER BY arrived_at, file_id) AS first_id
  FROM landing_files
)
"""
