"""Jobs that open the sealed table: tolerant and scoped decryption, statuses,
quarantine, previews and reports over decrypted values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldseal.functions import status as S
from fieldseal.functions.cells import ParsedCell, header_of
from fieldseal.functions.codec import gcm_try_decrypt, strip_line_breaks
from fieldseal.operators.envelope import unseal
from fieldseal.operators.keyring import master_key_list, opener
from fieldseal.plans.common import PROTECTED, STATUS_NAMES, sealed_and_keys, table
from fieldseal.session import fresh_path


def unsealed_with_status(sealed: DataFrame, master_keys: DataFrame, key_ids: bool = False) -> DataFrame:
    """Sealed rows with ssn and credit_card_number opened (NULL when not ok),
    ``ssn_status`` and ``card_status``, and optionally the opening key ids."""
    ids = {"ssn": "ssn_key_id", "credit_card_number": "card_key_id"} if key_ids else None
    return unseal(sealed, PROTECTED, master_keys, status_names=STATUS_NAMES, key_id_names=ids)


def envelope_try_decrypt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tolerant decrypt: each cell opens with its own wrapped key; bad cells become NULL."""
    sealed, keys = sealed_and_keys(spark, tables_dir)
    out = unseal(sealed, PROTECTED, keys, on_error="null")
    return out.select("record_id", "first_last_name", "ssn", "credit_card_number")


def decrypt_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why each protected cell can or cannot be opened; the first failing check wins."""
    sealed, keys = sealed_and_keys(spark, tables_dir)
    return unsealed_with_status(sealed, keys).select("record_id", "ssn_status", "card_status")


def unseal_sealed_table(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Decrypt every cell with the key its header names and write the clear table
    with a status per cell.  Each distinct wrapped key is unwrapped once."""
    sealed, keys = sealed_and_keys(spark, tables_dir)
    out = unsealed_with_status(sealed, keys).select(
        "record_id", "source_path", "first_last_name", "ssn", "credit_card_number", "ssn_status", "card_status"
    )
    output = output or fresh_path(spark, "clear_records")
    out.write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output)


def reader_keys(master_keys: DataFrame, grants: DataFrame, reader: str) -> DataFrame:
    """Master keys granted to ``reader``; repeated grants count once, grants of
    absent keys give nothing."""
    granted = grants.filter(F.col("reader") == F.lit(reader)).select("key_id")
    return master_keys.join(granted, "key_id", "left_semi")


def scoped_decrypt(spark: SparkSession, tables_dir: str, reader: str = "support_tier1") -> DataFrame:
    """Decrypt for one reader, who opens only cells under master keys granted to them."""
    sealed, keys = sealed_and_keys(spark, tables_dir)
    grants = table(spark, tables_dir, "key_grants")
    out = unsealed_with_status(sealed, reader_keys(keys, grants, reader))
    return out.select("record_id", "first_last_name", "ssn", "ssn_status", "credit_card_number", "card_status")


def cell_outcomes(sealed: DataFrame, master_keys: DataFrame) -> DataFrame:
    """One row per protected cell: ``record_id, source_path, loaded_at, column_name,
    status, key_id`` (the master key that opens its header, if any)."""
    out = unsealed_with_status(sealed, master_keys, key_ids=True)
    cells = F.explode(
        F.array(
            F.struct(F.lit("ssn").alias("column_name"), F.col("ssn_status").alias("status"), F.col("ssn_key_id").alias("key_id")),
            F.struct(
                F.lit("credit_card_number").alias("column_name"),
                F.col("card_status").alias("status"),
                F.col("card_key_id").alias("key_id"),
            ),
        )
    )
    return out.select("record_id", "source_path", "loaded_at", cells.alias("c")).select(
        "record_id", "source_path", "loaded_at", "c.column_name", "c.status", "c.key_id"
    )


def opening_names(master_keys: DataFrame) -> DataFrame:
    """``key_id, opens_as``: the id under which a key's cells are reported.
    Master keys with equal bytes open the same cells and share the smallest id."""
    same_key = Window.partitionBy("master_key")
    return master_keys.select("key_id", F.min("key_id").over(same_key).alias("opens_as"))


def changed_grants(grants: DataFrame, changes: DataFrame) -> DataFrame:
    """``reader, key_id, held_before, held_after`` for every key that a reader
    holds now or that a planned change names.

    Of the changes to one reader and key the latest decides; changes that
    neither grant nor revoke are ignored.
    """
    before = grants.select("reader", "key_id").distinct().withColumn("held_before", F.lit(True))
    latest = (
        changes.filter(F.col("action").isin("grant", "revoke")).groupBy("reader", "key_id")
        .agg(F.max(F.struct("effective_at", "change_id", "action")).alias("last"))
        .select("reader", "key_id", (F.col("last.action") == "grant").alias("planned"))
    )
    held = F.coalesce("held_before", F.lit(False))
    return before.join(latest, ["reader", "key_id"], "full").select(
        "reader", "key_id", held.alias("held_before"), F.coalesce("planned", held).alias("held_after")
    )


def reader_grant_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which cells each reader would gain or lose by the planned grant changes.

    The sealed table is decrypted once for all readers.  Master keys with equal
    bytes open the same cells, so they count as one key.
    """
    sealed, keys = sealed_and_keys(spark, tables_dir)
    changed = (
        changed_grants(table(spark, tables_dir, "key_grants"), table(spark, tables_dir, "grant_changes"))
        .join(opening_names(keys), "key_id").groupBy("reader", "opens_as")
        .agg(F.max("held_before").alias("held_before"), F.max("held_after").alias("held_after"))
        .filter(F.col("held_before") != F.col("held_after"))
        .select("reader", "opens_as", F.when(F.col("held_after"), "gained").otherwise("lost").alias("change"))
    )
    cells = cell_outcomes(sealed, keys).filter(F.col("status") == S.OK).select("record_id", "source_path", "column_name", "key_id").distinct()
    return cells.join(changed, F.col("key_id") == F.col("opens_as")).select("reader", "record_id", "column_name", "change", "source_path")


def reader_access_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reader and protected column, cells they can open, cells locked to
    them, other failures and NULL cells.

    Outcomes are first counted per (column, status, opening key) - a handful of
    groups - and each reader's counts are then derived from that summary and
    their granted keys, so the sealed table is decrypted once for all readers.
    """
    sealed, keys = sealed_and_keys(spark, tables_dir)
    grants = table(spark, tables_dir, "key_grants")
    summary = (
        cell_outcomes(sealed, keys)
        .groupBy("column_name", "status", "key_id")
        .agg(F.count(F.lit(1)).alias("cells"))
    )
    summary_list = summary.agg(F.collect_list(F.struct("column_name", "status", "key_id", "cells"))).scalar()
    present = grants.join(opening_names(keys), "key_id")
    readers = grants.select("reader").distinct().join(
        present.groupBy("reader").agg(F.collect_set("opens_as").alias("held")), "reader", "left"
    ).withColumn("held", F.coalesce("held", F.array().cast("array<string>")))
    per_column = readers.withColumn("summary", summary_list).withColumn(
        "column_name", F.explode(F.array(*[F.lit(c) for c in PROTECTED]))
    )

    def total(pred) -> F.Column:
        mine = F.filter("summary", lambda s: (s["column_name"] == F.col("column_name")) & pred(s))
        return F.aggregate(mine, F.lit(0).cast("bigint"), lambda acc, s: acc + s["cells"])

    def held(s):
        return F.coalesce(F.array_contains("held", s["key_id"]), F.lit(False))

    keyed = (S.OK, S.BAD_PAYLOAD_ENCODING, S.AUTH_FAILED)
    return per_column.select(
        "reader",
        "column_name",
        total(lambda s: (s["status"] == S.OK) & held(s)).alias("ok_cells"),
        total(lambda s: (s["status"] == S.KEY_UNAVAILABLE) | (s["status"].isin(*keyed) & ~held(s))).alias("locked_cells"),
        total(
            lambda s: s["status"].isin(S.BAD_FORMAT, S.BAD_KEY_ENCODING)
            | (s["status"].isin(S.BAD_PAYLOAD_ENCODING, S.AUTH_FAILED) & held(s))
        ).alias("other_cells"),
        total(lambda s: s["status"] == S.NULL).alias("null_cells"),
    )


def quarantine_undecryptable(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write fully decryptable rows to a clear table and every failing cell to a
    quarantine (status and cell length only, never the cell text).

    The table is decrypted once, into ``output/opened``.  Its partition
    ``complete=true`` is the clear table; the other one holds no values, only
    the facts about failed cells that the quarantine is made from.
    """
    sealed, keys = sealed_and_keys(spark, tables_dir)
    output = output or fresh_path(spark, "quarantine_job")
    opened = unsealed_with_status(sealed.withColumns({f"__len_{c}": F.length(c) for c in PROTECTED}), keys)
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(STATUS_NAMES[c]).alias("status"), F.col(f"__len_{c}").alias("cell_length"))
        for c in PROTECTED
    ])
    judged = opened.withColumn("failed", F.filter(cells, lambda q: ~q["status"].isin(S.OK, S.NULL)))
    judged = judged.withColumn("complete", F.size("failed") == 0)
    values = {c: F.when(F.col("complete"), F.col(c)) for c in PROTECTED}
    judged.withColumns(values).select(*sealed.columns, "failed", "complete").write.partitionBy("complete").parquet(f"{output}/opened")
    incomplete = spark.read.parquet(f"{output}/opened").filter(~F.col("complete"))
    incomplete.select("record_id", "source_path", F.inline("failed")).write.parquet(f"{output}/quarantine")
    return spark.read.parquet(f"{output}/quarantine")


def decrypt_failure_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decrypt outcomes per batch file and protected column."""
    sealed, keys = sealed_and_keys(spark, tables_dir)
    return (
        cell_outcomes(sealed, keys)
        .groupBy("source_path", "column_name", "status")
        .agg(F.count(F.lit(1)).alias("cells"))
    )


def crypto_erase_by_key(spark: SparkSession, tables_dir: str, withdrawn: str = "mk-pci-eu") -> DataFrame:
    """Cells that withdrawing master key ``withdrawn`` would make unreadable, per file.

    A cell open today becomes ``key_unavailable`` exactly when the withdrawn key
    is the only one that opens its header, so one decrypt pass gives both
    states.  A key that another id holds too takes nothing away.
    """
    sealed, keys = sealed_and_keys(spark, tables_dir)
    cells = cell_outcomes(sealed, keys).filter(F.col("status") == S.OK)
    lost = keys.groupBy("master_key").agg(F.max("key_id").alias("last"), F.min("key_id").alias("first")).filter(
        (F.col("first") == withdrawn) & (F.col("last") == withdrawn)
    )
    erased = F.coalesce(F.col("key_id") == lost.select("first").scalar(), F.lit(False))
    return (
        cells.groupBy("source_path")
        .agg(F.count_if(erased).alias("erased_cells"), F.count_if(~erased).alias("remaining_ok"))
        .filter(F.col("erased_cells") > 0)
    )


def preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """First ``n`` decrypted rows in record_id order, values in full.

    The rows are chosen first (a top-k per task, then a merge) and only they
    are decrypted, with a ring resolved from their own headers.
    """
    sealed, keys = sealed_and_keys(spark, tables_dir)
    top = sealed.select("record_id", "first_last_name", *PROTECTED).orderBy("record_id").limit(n)
    out = unseal(top, PROTECTED, keys, on_error="null")
    return out.select("record_id", "first_last_name", "ssn", "credit_card_number").orderBy("record_id")


def first_row(spark: SparkSession, tables_dir: str, column: str = "ssn") -> DataFrame:
    """One arbitrary value of ``column``; an empty table fails the job."""
    sealed = table(spark, tables_dir, "sealed_records")
    if column not in sealed.columns:
        raise ValueError(f"unknown column {column!r}")
    one = sealed.select(F.col(column).alias("value")).limit(1)
    return one.agg(
        F.when(F.count(F.lit(1)) == 1, F.first("value")).otherwise(
            F.raise_error(F.lit(f"column {column} has no rows"))
        ).alias("value")
    )


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row as stored, ciphertext included; no key is read."""
    return table(spark, tables_dir, "sealed_records").select(
        "record_id", "first_last_name", "ssn", "credit_card_number"
    )


def ssn_value_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decrypted SSN values held by two or more records, with row and file counts."""
    sealed, keys = sealed_and_keys(spark, tables_dir)
    opened = unseal(sealed.select("record_id", "source_path", "ssn"), ["ssn"], keys).filter(F.col("ssn").isNotNull())
    return (
        opened.groupBy("ssn")
        .agg(
            F.count_distinct("record_id").alias("records"),
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("source_path").alias("files"),
        )
        .filter(F.col("records") >= 2)
    )


def approx_distinct_cards_per_file(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct decrypted card numbers per batch file (HyperLogLog++),
    never above the exact number of decrypted values."""
    sealed, keys = sealed_and_keys(spark, tables_dir)
    opened = unseal(sealed.select("source_path", "credit_card_number"), ["credit_card_number"], keys)
    card = F.col("credit_card_number")
    return opened.groupBy("source_path").agg(
        F.count(card).alias("decrypted"),
        F.least(F.approx_count_distinct(card, rsd), F.count(card)).alias("approx_distinct"),
    )


def card_digits(c: F.Column) -> F.Column:
    """Card number with spaces and dashes removed, kept when 12 or more digits."""
    digits = F.regexp_replace(c, "[ -]", "")
    return F.when(digits.rlike("^[0-9]{12,}$"), digits)


def sealed_clear_card_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of clear and sealed records holding the same card number.

    Sealed cells must be decrypted first (equal values give different cells).
    Both sides are de-duplicated before the equi-join on the digit string.
    """
    sealed, keys = sealed_and_keys(spark, tables_dir)
    clear = table(spark, tables_dir, "cardholder_records")
    left = clear.select(F.col("record_id").alias("clear_record_id"), card_digits(F.col("credit_card_number")).alias("digits"))
    opened = unseal(sealed.select("record_id", "credit_card_number"), ["credit_card_number"], keys)
    right = opened.select(F.col("record_id").alias("sealed_record_id"), card_digits(F.col("credit_card_number")).alias("digits"))
    left = left.filter(F.col("digits").isNotNull()).distinct()
    right = right.filter(F.col("digits").isNotNull()).distinct()
    return left.join(right, "digits").select("clear_record_id", "sealed_record_id", "digits")


def first_cell_key_decrypt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decrypt as a first-row sampler does: per column, the key of one sampled
    cell is unwrapped and applied to every row (cells under other keys give
    NULL).  Kept for comparison with that behaviour; prefer
    :func:`envelope_try_decrypt`, which opens each cell with its own key."""
    sealed, keys = sealed_and_keys(spark, tables_dir)
    exprs = {}
    for c in PROTECTED:
        sample = sealed.select(header_of(F.col(c)).alias("h")).filter(F.col("h").isNotNull()).limit(1)
        sample = sample.withColumn("__mk", master_key_list(keys))
        key = sample.select(opener(F.unbase64("h"), F.col("__mk"))["data_key"]).scalar()
        parsed = ParsedCell.names(c, "f")
        payload = parsed.columns()[parsed.payload]
        exprs[c] = gcm_try_decrypt(payload, key).cast("string")
    return sealed.withColumns(exprs).select("record_id", "first_last_name", "ssn", "credit_card_number")


def cell_line_break_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove CR and LF from sealed cells and show each cell still opens the same."""
    sealed, keys = sealed_and_keys(spark, tables_dir)
    new = {f"__new_{c}": strip_line_breaks(F.col(c)) for c in PROTECTED}
    staged = sealed.select("record_id", *PROTECTED).withColumns(new).withColumns(
        {f"__old_{c}": F.col(c) for c in PROTECTED}
    )
    cols = list(PROTECTED) + list(new)
    names = {c: f"__st_{c}" for c in cols}
    opened = unseal(staged, cols, keys, status_names=names)
    out = {}
    for c, short in (("ssn", "ssn"), ("credit_card_number", "card")):
        old_s, new_s = F.col(names[c]), F.col(names[f"__new_{c}"])
        out[f"{short}_fixed"] = F.when(F.col(f"__old_{c}").isNotNull(), F.col(f"__old_{c}").rlike("[\r\n]"))
        both_ok = (old_s == S.OK) & (new_s == S.OK) & F.col(c).eqNullSafe(F.col(f"__new_{c}"))
        both_not = (old_s != S.OK) & (new_s != S.OK)
        out[f"{short}_same"] = (old_s == new_s) & (both_ok | both_not)
    return opened.withColumns(out).select(
        "record_id",
        "ssn_fixed",
        "card_fixed",
        "ssn_same",
        "card_same",
        *[strip_line_breaks(F.col(f"__old_{c}")).alias(c) for c in PROTECTED],
    )


# Equivalent SQL (DuckDB dialect) for the keyless scan above.

TABLE_SCAN_SQL = "SELECT record_id, first_last_name, ssn, credit_card_number FROM sealed_records"
