"""Jobs about keys and ciphertext: key rings, key usage, grants, nonce and
volume audits, length profiles, re-wrapping and re-sealing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldseal.functions import status as S
from fieldseal.functions.cells import cell_parts, header_of, nonce_hex, payload_text_of
from fieldseal.functions.codec import (
    OVERHEAD_BYTES,
    from_base64,
    gcm_try_decrypt,
    is_padded_base64,
    strip_line_breaks,
)
from fieldseal.operators.envelope import inspect_cells, rewrap_headers, seal, unseal
from fieldseal.operators.keyring import generate_group_keyring, generate_keyring, master_key_of, resolve_keyring
from fieldseal.operators.lookup import lookup_join
from fieldseal.operators.targets import quoted
from fieldseal.plans.common import PROTECTED, STATUS_NAMES, sealed_and_keys, table
from fieldseal.session import fresh_path, reliable_checkpoint

# Encryptions one random-nonce AES-GCM key may safely perform (NIST SP 800-38D).
GCM_RANDOM_NONCE_LIMIT = 2**32


def protected_cells(sealed: DataFrame, extra: tuple[str, ...] = ("source_path",)) -> DataFrame:
    """One row per protected cell: ``extra`` columns, ``column_name``, ``cell``."""
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("cell")) for c in PROTECTED]))
    return sealed.select(*extra, cells.alias("x")).select(*extra, "x.column_name", "x.cell")


def payload_bytes(cell: F.Column) -> F.Column:
    """Decoded payload length of a two-part cell with valid base64 payload, else NULL."""
    parts = cell_parts(cell)
    payload = from_base64(F.when(F.size(parts) == 2, strip_line_breaks(F.get(parts, 1))))
    return F.octet_length(payload)


def keyring_generate(spark: SparkSession, tables_dir: str, key_id: str = "mk-pci-2025", columns=PROTECTED) -> DataFrame:
    """Make one data key per column under ``key_id`` and report the ring's facts."""
    keys = table(spark, tables_dir, "master_keys")
    ring = generate_keyring(spark, keys, key_id, list(columns))
    mk = master_key_of(keys, key_id)
    frame = ring.frame.withColumn("__bin", F.unbase64("wrapped_key"))
    frame = frame.withColumn("__mk", mk)
    opened = gcm_try_decrypt(F.col("__bin"), F.col("__mk"))
    facts = frame.select(
        "column_name",
        "key_id",
        F.octet_length("data_key").cast("int").alias("key_len"),
        F.octet_length("__bin").cast("int").alias("wrapped_len"),
        F.coalesce(opened == F.col("data_key"), F.lit(False)).alias("opens"),
        "data_key",
    )
    distinct = facts.agg(F.count_distinct("data_key")).scalar()
    return facts.withColumn("distinct_in_ring", distinct).drop("data_key")


def keyring_resolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct wrapped key in the sealed table, the master key that opens
    it, and how many cells, columns and files use it.  No plain key is output."""
    sealed, keys = sealed_and_keys(spark, tables_dir)
    ring = resolve_keyring(sealed, PROTECTED, keys).select("wrapped_key", "key_id")
    cells = protected_cells(sealed).withColumn("parts", cell_parts(F.col("cell")))
    cells = cells.filter(F.size("parts") == 2).select(
        "source_path", "column_name", F.get("parts", 0).alias("wrapped_key")
    )
    usage = cells.groupBy("wrapped_key").agg(
        F.count(F.lit(1)).alias("cells"),
        F.array_sort(F.collect_set("column_name")).alias("columns"),
        F.count_distinct("source_path").alias("files"),
    )
    return usage.join(ring, "wrapped_key", "left").select("wrapped_key", "key_id", "cells", "columns", "files")


def key_usage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per master key, the batch files and cells that depend on it, with load
    times; cells whose key no master key opens are reported under NULL."""
    sealed, keys = sealed_and_keys(spark, tables_dir)
    ring = resolve_keyring(sealed, PROTECTED, keys).select("wrapped_key", "key_id")
    cells = protected_cells(sealed, ("source_path", "loaded_at")).withColumn("parts", cell_parts(F.col("cell")))
    hdr = F.get("parts", 0)
    cells = cells.filter((F.size("parts") == 2) & is_padded_base64(hdr)).select(
        "source_path", "loaded_at", hdr.alias("wrapped_key")
    )
    per_header = cells.groupBy("wrapped_key", "source_path").agg(
        F.count(F.lit(1)).alias("cells"), F.min("loaded_at").alias("first"), F.max("loaded_at").alias("last")
    )
    ring = ring.withColumnRenamed("wrapped_key", "__ring_key")
    attributed = lookup_join(per_header, ring, ["wrapped_key"], ["__ring_key"]).drop("__ring_key")
    usage = attributed.groupBy("key_id").agg(
        F.count_distinct("source_path").alias("files"),
        F.sum("cells").alias("cells"),
        F.min("first").alias("first_loaded"),
        F.max("last").alias("last_loaded"),
    )
    known = keys.select("key_id").join(usage.filter(F.col("key_id").isNotNull()), "key_id", "left").select(
        "key_id",
        F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
        F.coalesce("cells", F.lit(0)).cast("bigint").alias("cells"),
        "first_loaded",
        "last_loaded",
    )
    unknown = usage.filter(F.col("key_id").isNull()).select(
        "key_id", F.col("files").cast("bigint"), F.col("cells").cast("bigint"), "first_loaded", "last_loaded"
    )
    return known.unionByName(unknown)


def key_age_report(spark: SparkSession, tables_dir: str, policy_days: int = 365) -> DataFrame:
    """Per master key: its age in whole days at the latest load into the sealed
    table, the cells and files that depend on it, and whether it is due for
    rotation under a policy of ``policy_days``.

    Age is measured against the data (the latest ``loaded_at``), not the wall
    clock, so the report is repeatable.
    """
    sealed, keys = sealed_and_keys(spark, tables_dir)
    usage = key_usage_report(spark, tables_dir).filter(F.col("key_id").isNotNull())
    latest = sealed.agg(F.max("loaded_at")).scalar()
    age = F.floor(F.timestamp_diff("DAY", F.col("created_at"), latest)).cast("bigint")
    return keys.select("key_id", "created_at").join(usage, "key_id", "left").select(
        "key_id",
        "created_at",
        age.alias("age_days"),
        F.coalesce("cells", F.lit(0)).cast("bigint").alias("cells"),
        F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
        (age > F.lit(int(policy_days))).alias("rotation_due"),
    )


def grant_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grants of absent keys, repeated grants, and master keys nobody holds."""
    keys = table(spark, tables_dir, "master_keys").select("key_id")
    grants = table(spark, tables_dir, "key_grants")
    pairs = grants.groupBy("reader", "key_id").agg(F.count(F.lit(1)).alias("grants"))
    known = keys.withColumn("__known", F.lit(True))
    pairs = pairs.join(known, "key_id", "left").select(
        "reader",
        "key_id",
        "grants",
        F.when(F.col("__known").isNull(), "key_missing").when(F.col("grants") > 1, "repeated").otherwise("ok").alias("issue"),
    )
    ungranted = keys.join(grants.select("key_id"), "key_id", "left_anti").select(
        F.lit(None).cast("string").alias("reader"), "key_id", F.lit(0).cast("bigint").alias("grants"), F.lit("ungranted").alias("issue")
    )
    return pairs.unionByName(ungranted)


def distinct_encryptions(sealed: DataFrame, *facts: F.Column) -> DataFrame:
    """``wrapped_key`` and ``facts`` of every distinct two-part cell.  Cells are
    told apart by digest, so that long ones are not shuffled."""
    cells = protected_cells(sealed, ()).filter(F.size(cell_parts(F.col("cell"))) == 2)
    return cells.select(header_of(F.col("cell")).alias("wrapped_key"), *facts, F.sha2("cell", 256).alias("digest")).distinct()


def nonce_reuse_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nonces used by more than one distinct cell under the same wrapped key."""
    nonce = nonce_hex(from_base64(payload_text_of(F.col("cell")))).alias("nonce_hex")
    cells = distinct_encryptions(table(spark, tables_dir, "sealed_records"), nonce).filter(F.col("nonce_hex").isNotNull())
    return cells.groupBy("wrapped_key", "nonce_hex").agg(F.count(F.lit(1)).alias("cells")).filter(F.col("cells") > 1)


def data_key_volume_check(spark: SparkSession, tables_dir: str, limit: int = GCM_RANDOM_NONCE_LIMIT) -> DataFrame:
    """Encryptions per data key (distinct cell texts per wrapped key) against the
    safe limit for random nonces."""
    cells = distinct_encryptions(table(spark, tables_dir, "sealed_records"))
    counts = cells.groupBy("wrapped_key").agg(F.count(F.lit(1)).alias("encryptions"))
    return counts.select(
        "wrapped_key",
        "encryptions",
        (F.col("encryptions") / F.lit(float(limit))).alias("share_of_limit"),
        (F.col("encryptions") > F.lit(limit)).alias("over_limit"),
    )


def revealed_lengths(sealed: DataFrame) -> DataFrame:
    """``column_name, cell, plain_bytes`` for cells whose payload decodes to a
    full GCM payload; the plaintext length is what any reader can see."""
    cells = protected_cells(sealed, ()).withColumn("payload_bytes", payload_bytes(F.col("cell")))
    cells = cells.filter(F.col("payload_bytes") >= OVERHEAD_BYTES)
    return cells.withColumn("plain_bytes", (F.col("payload_bytes") - OVERHEAD_BYTES).cast("int"))


def ciphertext_length_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Without any key: cells and stored characters per revealed plaintext length."""
    sealed = table(spark, tables_dir, "sealed_records")
    return (
        revealed_lengths(sealed)
        .groupBy("column_name", "plain_bytes")
        .agg(F.count(F.lit(1)).alias("cells"), F.sum(F.length("cell")).cast("bigint").alias("stored_chars"))
    )


def payload_length_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of revealed plaintext length per column (rank error
    about 1/accuracy of the count), with exact count and maximum."""
    sealed = table(spark, tables_dir, "sealed_records")
    lengths = revealed_lengths(sealed)
    q = F.percentile_approx("plain_bytes", [0.5, 0.9, 0.99], accuracy)
    return (
        lengths.groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("cells"), q.alias("q"), F.max("plain_bytes").alias("max_bytes"))
        .select(
            "column_name",
            "cells",
            F.get("q", 0).cast("int").alias("p50"),
            F.get("q", 1).cast("int").alias("p90"),
            F.get("q", 2).cast("int").alias("p99"),
            F.col("max_bytes").cast("int"),
        )
    )


def envelope_inspect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split cells into wrapped key, nonce and sealed bytes without any key."""
    sealed = table(spark, tables_dir, "sealed_records")
    out = inspect_cells(sealed, PROTECTED, {"credit_card_number": "card"})
    return out.select(
        "record_id",
        "ssn_well_formed",
        "ssn_key_bytes",
        "ssn_body_bytes",
        "ssn_nonce_hex",
        "card_well_formed",
        "card_key_bytes",
        "card_body_bytes",
        "card_nonce_hex",
    )


def reloaded_batch_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch files loaded more than once: how often, and the extra rows to remove."""
    sealed = table(spark, tables_dir, "sealed_records")
    cols = [c for c in sealed.columns if c != "loaded_at"]
    copies = sealed.groupBy(*[quoted(c) for c in cols]).agg(F.count(F.lit(1)).alias("n"))
    per_file = copies.groupBy("source_path").agg(
        F.max("n").alias("loads"), F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_file.filter(F.col("loads") > 1).select(
        "source_path", "loads", "rows", (F.col("rows") - F.col("distinct_rows")).alias("extra_rows")
    )


def _old_copies(df: DataFrame) -> DataFrame:
    return df.withColumns({f"__old_{c}": F.col(c) for c in PROTECTED})


def _payload_text(c: F.Column) -> F.Column:
    return F.get(F.split(c, "::", -1), 1)


def key_rotation_rewrap(spark: SparkSession, tables_dir: str, target: str = "mk-pci-2025", output: str | None = None) -> DataFrame:
    """Re-wrap every openable cell's data key under ``target`` with payloads
    untouched, write the rotated table, and check each new cell.

    The old-to-new header map is materialised once, so every cell under one old
    header gets the same new header.  Old cells are written beside the new ones
    in a staging table so the row-by-row check needs no join.
    """
    sealed, keys = sealed_and_keys(spark, tables_dir)
    output = output or fresh_path(spark, "rewrapped")
    rewrapped, _ = rewrap_headers(_old_copies(sealed), PROTECTED, keys, master_key_of(keys, target))
    rewrapped.write.parquet(f"{output}/staging")
    staged = spark.read.parquet(f"{output}/staging")
    staged.select(*sealed.columns).write.parquet(f"{output}/table")
    target_only = keys.filter(F.col("key_id") == F.lit(target))
    checks = staged.withColumns({f"__new_{c}": F.col(c) for c in PROTECTED})
    flags = {}
    for c in PROTECTED:
        old, new = F.col(f"__old_{c}"), F.col(f"__new_{c}")
        short = "ssn" if c == "ssn" else "card"
        flags[f"{short}_rewrapped"] = F.coalesce(old != new, F.lit(False))
        flags[f"{short}_payload_kept"] = F.when(old.isNotNull(), _payload_text(old).eqNullSafe(_payload_text(new)))
    checks = checks.withColumns(flags)
    old_open = unseal(checks, [f"__old_{c}" for c in PROTECTED], keys, status_names={f"__old_{c}": f"__os_{c}" for c in PROTECTED})
    both = unseal(old_open, [f"__new_{c}" for c in PROTECTED], target_only)
    same = {}
    for c in PROTECTED:
        short = "ssn" if c == "ssn" else "card"
        same[f"{short}_same"] = F.when(
            F.col(f"__os_{c}") == S.OK, F.coalesce(F.col(f"__new_{c}") == F.col(f"__old_{c}"), F.lit(False))
        )
    return both.withColumns(same).select(
        "record_id", "ssn_rewrapped", "card_rewrapped", "ssn_payload_kept", "card_payload_kept", "ssn_same", "card_same"
    )


def reseal_fresh_data_keys(spark: SparkSession, tables_dir: str, target: str = "mk-pci-2024", output: str | None = None) -> DataFrame:
    """Full key rotation: every cell that opens is decrypted and sealed again
    under a fresh data key per (batch file, column), wrapped by ``target``;
    other cells are kept.  The resealed table is written, then checked."""
    sealed, keys = sealed_and_keys(spark, tables_dir)
    output = output or fresh_path(spark, "resealed")
    opened = unseal(_old_copies(sealed), PROTECTED, keys, status_names=STATUS_NAMES)
    groups = opened.filter((F.col("ssn_status") == S.OK) | (F.col("card_status") == S.OK)).select("source_path")
    ring = generate_group_keyring(groups, keys, target, list(PROTECTED), location=f"{output}/keyring")
    resealed = seal(opened, PROTECTED, ring)
    kept = {
        c: F.when(F.col(STATUS_NAMES[c]) == S.OK, F.col(c)).otherwise(F.col(f"__old_{c}")) for c in PROTECTED
    }
    resealed.withColumns(kept).write.parquet(f"{output}/staging")
    staged = spark.read.parquet(f"{output}/staging")
    staged.select(*sealed.columns).write.parquet(f"{output}/table")
    target_only = keys.filter(F.col("key_id") == F.lit(target))
    return _reseal_report(spark, staged, keys, target_only, output)


def _reseal_report(spark: SparkSession, staged: DataFrame, keys: DataFrame, target_only: DataFrame, output: str) -> DataFrame:
    """Row-by-row check of a resealed staging table."""
    frame = staged.withColumns(
        {f"__new_{c}": F.col(c) for c in PROTECTED} | {f"__oc_{c}": F.col(f"__old_{c}") for c in PROTECTED}
    )
    frame = unseal(frame, [f"__old_{c}" for c in PROTECTED], keys)
    frame = unseal(frame, [f"__new_{c}" for c in PROTECTED], target_only)
    out = {}
    for c in PROTECTED:
        short = "ssn" if c == "ssn" else "card"
        done = F.col(STATUS_NAMES[c]) == S.OK
        out[f"{short}_resealed"] = done
        out[f"{short}_plain_kept"] = F.when(done, F.coalesce(F.col(f"__new_{c}") == F.col(f"__old_{c}"), F.lit(False)))
        old_nonce = nonce_hex(from_base64(strip_line_breaks(_payload_text(F.col(f"__oc_{c}")))))
        new_nonce = nonce_hex(from_base64(_payload_text(F.col(c))))
        out[f"{short}_new_nonce"] = F.when(done, F.coalesce(old_nonce != new_nonce, F.lit(False)))
    made = staged.select(F.explode(F.array(*[
        F.when(F.col(STATUS_NAMES[c]) == S.OK, F.substring_index(F.col(c), "::", 1)) for c in PROTECTED
    ])).alias("h")).agg(F.count_distinct("h")).scalar()
    return frame.withColumns(out).withColumn("keys_made", made).select(
        "record_id", "ssn_resealed", "card_resealed", "ssn_plain_kept", "card_plain_kept",
        "ssn_new_nonce", "card_new_nonce", "keys_made",
    )


# Equivalent SQL (DuckDB dialect) for the keyless audits above.  Base64 checks
# follow the cell rules: a length divisible by four and the standard alphabet
# with at most two trailing '='; the decoded length follows from the text.


def _padded_sql(x: str) -> str:
    return f"(length({x}) % 4 = 0 AND regexp_full_match({x}, '[A-Za-z0-9+/]*={{0,2}}'))"


def _decoded_len_sql(x: str) -> str:
    return f"(length({x}) // 4 * 3 - CASE WHEN suffix({x}, '==') THEN 2 WHEN suffix({x}, '=') THEN 1 ELSE 0 END)"


_PAYLOAD_SQL = "replace(replace(split_part(cell, '::', 2), chr(13), ''), chr(10), '')"

_CELLS_SQL = """
  SELECT 'ssn' AS column_name, ssn AS cell FROM sealed_records
  UNION ALL
  SELECT 'credit_card_number', credit_card_number FROM sealed_records
"""

GRANT_CONSISTENCY_CHECK_SQL = """
SELECT g.reader, g.key_id, g.grants,
       CASE WHEN m.key_id IS NULL THEN 'key_missing' WHEN g.grants > 1 THEN 'repeated' ELSE 'ok' END AS issue
FROM (SELECT reader, key_id, count(*) AS grants FROM key_grants GROUP BY reader, key_id) g
LEFT JOIN master_keys m ON g.key_id = m.key_id
UNION ALL
SELECT CAST(NULL AS VARCHAR), key_id, 0, 'ungranted'
FROM master_keys WHERE key_id NOT IN (SELECT key_id FROM key_grants)
"""

DATA_KEY_VOLUME_CHECK_SQL = f"""
WITH cells AS ({_CELLS_SQL})
SELECT split_part(cell, '::', 1) AS wrapped_key,
       count(DISTINCT cell) AS encryptions,
       CAST(count(DISTINCT cell) AS DOUBLE) / 4294967296.0 AS share_of_limit,
       count(DISTINCT cell) > 4294967296 AS over_limit
FROM cells
WHERE cell IS NOT NULL AND len(string_split(cell, '::')) = 2
GROUP BY 1
"""

RELOADED_BATCH_DETECTION_SQL = """
WITH copies AS (
  SELECT source_path, count(*) AS n FROM sealed_records
  GROUP BY record_id, source_path, first_last_name, ssn, credit_card_number
)
SELECT source_path, max(n) AS loads, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(n) - count(*) AS BIGINT) AS extra_rows
FROM copies GROUP BY source_path HAVING max(n) > 1
"""

CIPHERTEXT_LENGTH_PROFILE_SQL = f"""
WITH cells AS ({_CELLS_SQL}),
parts AS (
  SELECT column_name, cell, {_PAYLOAD_SQL} AS p FROM cells
  WHERE cell IS NOT NULL AND len(string_split(cell, '::')) = 2
),
sized AS (
  SELECT column_name, cell, {_decoded_len_sql('p')} - 28 AS plain_bytes FROM parts WHERE {_padded_sql('p')}
)
SELECT column_name, CAST(plain_bytes AS INTEGER) AS plain_bytes, count(*) AS cells,
       CAST(sum(length(cell)) AS BIGINT) AS stored_chars
FROM sized WHERE plain_bytes >= 0 GROUP BY column_name, plain_bytes
"""


def _inspect_sql(column: str, prefix: str) -> str:
    two = f"(len(string_split({column}, '::')) = 2)"
    header = f"split_part({column}, '::', 1)"
    payload = f"replace(replace(split_part({column}, '::', 2), chr(13), ''), chr(10), '')"
    header_ok = f"({column} IS NOT NULL AND {two} AND {_padded_sql(header)})"
    well = f"({header_ok} AND {_padded_sql(payload)} AND {_decoded_len_sql(payload)} >= 28)"
    return f"""coalesce({well}, false) AS {prefix}_well_formed,
       CASE WHEN {header_ok} THEN CAST({_decoded_len_sql(header)} AS INTEGER) END AS {prefix}_key_bytes,
       CASE WHEN {well} THEN CAST({_decoded_len_sql(payload)} - 28 AS INTEGER) END AS {prefix}_body_bytes,
       CASE WHEN {well} THEN lower(substr(hex(from_base64({payload})), 1, 24)) END AS {prefix}_nonce_hex"""


ENVELOPE_INSPECT_SQL = f"""
SELECT record_id,
       {_inspect_sql('ssn', 'ssn')},
       {_inspect_sql('credit_card_number', 'card')}
FROM sealed_records
"""

NONCE_REUSE_AUDIT_SQL = f"""
WITH cells AS (SELECT DISTINCT cell FROM ({_CELLS_SQL}) WHERE cell IS NOT NULL),
parts AS (
  SELECT cell, split_part(cell, '::', 1) AS wrapped_key, {_PAYLOAD_SQL} AS p FROM cells
  WHERE len(string_split(cell, '::')) = 2
)
SELECT wrapped_key, lower(substr(hex(from_base64(p)), 1, 24)) AS nonce_hex, count(*) AS cells
FROM parts WHERE {_padded_sql('p')} AND {_decoded_len_sql('p')} >= 28
GROUP BY 1, 2 HAVING count(*) > 1
"""
