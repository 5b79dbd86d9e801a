"""Jobs that seal clear records: envelope and supplied-key encryption, typed
and long-text round trips through CSV, bound cells, per-group keys,
partitioned writes, de-duplication and late-arrival routing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldseal.functions import status as S
from fieldseal.functions.cells import header_of
from fieldseal.operators.columns import decrypt_columns, encrypt_columns, random_key
from fieldseal.operators.envelope import seal, unseal
from fieldseal.operators.keyring import generate_group_keyring, generate_keyring, open_headers, resolve_keyring
from fieldseal.operators.verify import compare
from fieldseal.plans.common import PROTECTED, STATUS_NAMES, spread, table
from fieldseal.session import fresh_path
from fieldseal.sources.csv_files import read_csv, write_csv

TYPED = ("birth_date", "credit_limit", "opened_at", "card_active")
DAY_MICROS = 86_400_000_000


def clear_and_keys(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The clear records, spread for encryption, and the master keys."""
    return spread(table(spark, tables_dir, "cardholder_records")), table(spark, tables_dir, "master_keys")


def envelope_encrypt(spark: SparkSession, tables_dir: str, key_id: str = "mk-pci-2025") -> DataFrame:
    """Replace ssn and credit_card_number with envelope cells, one fresh data key
    per column wrapped under ``key_id``."""
    clear, keys = clear_and_keys(spark, tables_dir)
    ring = generate_keyring(spark, keys, key_id, list(PROTECTED))
    return seal(clear, PROTECTED, ring).select("record_id", "first_last_name", "ssn", "credit_card_number")


def encrypt_with_key(spark: SparkSession, tables_dir: str, key: bytes | None = None) -> DataFrame:
    """Append ssn_encrypted and card_encrypted under one supplied key, with cell lengths."""
    clear = spread(table(spark, tables_dir, "cardholder_records"))
    out = encrypt_columns(
        clear, PROTECTED, key or random_key(), names={"ssn": "ssn_encrypted", "credit_card_number": "card_encrypted"}
    )
    return out.select(
        "record_id",
        "ssn_encrypted",
        "card_encrypted",
        F.length("ssn_encrypted").cast("int").alias("ssn_len"),
        F.length("card_encrypted").cast("int").alias("card_len"),
    )


def decrypt_with_key(encrypted: DataFrame, key: bytes) -> DataFrame:
    """Decrypt supplied-key cells of ssn and credit_card_number; any cell that
    does not authenticate under ``key`` fails the job."""
    return decrypt_columns(encrypted, PROTECTED, key, strict=True).select("record_id", "ssn", "credit_card_number")


def envelope_decrypt_strict(sealed: DataFrame, master_keys: DataFrame) -> DataFrame:
    """Decrypt envelope cells with each cell's own key; any non-NULL cell that
    cannot be opened fails the whole job."""
    return unseal(sealed, PROTECTED, master_keys, on_error="raise").select("record_id", "ssn", "credit_card_number")


def per_column(df: DataFrame, columns: dict[str, dict[str, F.Column]]) -> DataFrame:
    """One row per protected column from a single pass: ``columns`` maps each
    column name to the per-row values the report aggregates."""
    fields = list(next(iter(columns.values())))
    cells = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), *[v.alias(k) for k, v in values.items()])
                for c, values in columns.items()
            ]
        )
    )
    return df.select(cells.alias("x")).select("x.column_name", *[f"x.{k}" for k in fields])


def mixed_batch_report(original: DataFrame, sealed: DataFrame, master_keys: DataFrame) -> DataFrame:
    """Per protected column of a table sealed in separate batches: distinct wrapped
    keys, cells recovered and cells lost.  Rows are paired by record_id, whose
    copies hold equal values; the decryption runs once for both columns."""
    opened = unseal(
        sealed.withColumns({f"__h_{c}": header_of(F.col(c)) for c in PROTECTED}), PROTECTED, master_keys
    )
    source = original.select("record_id", *[F.col(c).alias(f"__src_{c}") for c in PROTECTED]).dropDuplicates(["record_id"])
    paired = opened.join(source, "record_id", "left")
    cells = per_column(
        paired,
        {
            c: {"header": F.col(f"__h_{c}"), "value": F.col(c), "source": F.col(f"__src_{c}")}
            for c in PROTECTED
        },
    )
    good = F.col("value").eqNullSafe(F.col("source")) & F.col("value").isNotNull()
    return cells.groupBy("column_name").agg(
        F.count_distinct("header").alias("distinct_headers"),
        F.count_if(F.col("source").isNotNull() & good).alias("recovered"),
        F.count_if(F.col("source").isNotNull() & ~good).alias("lost"),
    )


def typed_column_roundtrip(spark: SparkSession, tables_dir: str, key_id: str = "mk-pci-2025", output: str | None = None) -> DataFrame:
    """Seal date, decimal, timestamp and boolean columns, store as CSV, read back
    and decrypt to the original types."""
    clear, keys = clear_and_keys(spark, tables_dir)
    source = clear.select("record_id", *TYPED)
    types = {f.name: f.dataType for f in source.schema.fields if f.name in TYPED}
    ring = generate_keyring(spark, keys, key_id, list(TYPED))
    output = output or fresh_path(spark, "typed_csv")
    write_csv(seal(source, TYPED, ring), output)
    back = read_csv(spark, output, schema="record_id bigint, " + ", ".join(f"{c} string" for c in TYPED))
    return unseal(back, TYPED, ring=resolve_keyring(ring, TYPED, keys), on_error="raise", types=types)


def long_text_roundtrip(spark: SparkSession, tables_dir: str, key_id: str = "mk-pci-2025", output: str | None = None) -> DataFrame:
    """Seal free-text notes, store them as CSV, read back and decrypt; stored
    cells are single-line whatever the text holds."""
    clear, keys = clear_and_keys(spark, tables_dir)
    ring = generate_keyring(spark, keys, key_id, ["notes"])
    output = output or fresh_path(spark, "notes_csv")
    write_csv(seal(clear.select("record_id", "notes"), ["notes"], ring), output)
    back = read_csv(spark, output, schema="record_id bigint, notes string")
    back = back.withColumn("__stored", F.col("notes"))
    opened = unseal(back, ["notes"], keys, on_error="raise")
    return opened.select(
        "record_id",
        "notes",
        F.when(F.col("__stored").isNotNull(), F.col("__stored").rlike("[\r\n]")).alias("stored_has_break"),
        F.length("__stored").cast("int").alias("stored_len"),
    )


def supplied_key_roundtrip(spark: SparkSession, tables_dir: str, key: bytes | None = None, output: str | None = None) -> DataFrame:
    """Encrypt ssn and card number under one key, write CSV, read it back and
    decrypt; returns recovered values and stored cell facts."""
    clear = spread(table(spark, tables_dir, "cardholder_records"))
    key = key or random_key()
    output = output or fresh_path(spark, "supplied_key_csv")
    write_csv(encrypt_columns(clear, PROTECTED, key), output)
    stored_schema = clear.schema
    back = read_csv(spark, output, schema=stored_schema)
    back = back.withColumns({f"__cell_{c}": F.col(c) for c in PROTECTED})
    opened = decrypt_columns(back, PROTECTED, key, strict=True)
    same = F.lit(False)
    for c in PROTECTED:
        same = same | F.coalesce(F.col(f"__cell_{c}") == F.col(c), F.lit(False))
    return opened.select(
        "record_id",
        "ssn",
        "credit_card_number",
        F.length("__cell_ssn").cast("int").alias("ssn_cell_len"),
        F.length("__cell_credit_card_number").cast("int").alias("card_cell_len"),
        (~same).alias("differs"),
    )


def envelope_roundtrip_verify(spark: SparkSession, tables_dir: str, key_id: str = "mk-pci-2025", output: str | None = None) -> DataFrame:
    """Seal, write, re-read, decrypt, write, re-read and compare with the source
    as multisets; one verdict row."""
    clear, keys = clear_and_keys(spark, tables_dir)
    output = output or fresh_path(spark, "envelope_roundtrip")
    ring = generate_keyring(spark, keys, key_id, list(PROTECTED))
    write_csv(seal(clear, PROTECTED, ring), f"{output}/sealed")
    sealed_schema = ", ".join(
        f"`{f.name}` {'string' if f.name in PROTECTED else f.dataType.simpleString()}" for f in clear.schema.fields
    )
    sealed = read_csv(spark, f"{output}/sealed", schema=sealed_schema)
    headers = sealed.select(F.explode(F.array(*[header_of(F.col(c)) for c in PROTECTED])).alias("h")).agg(
        F.count_distinct("h")
    ).scalar()
    write_csv(unseal(sealed, PROTECTED, keys, on_error="raise"), f"{output}/clear")
    final = read_csv(spark, f"{output}/clear", schema=clear.schema)
    verdict = compare(clear, final)
    return verdict.select(
        F.col("rows_a").alias("rows_in"),
        F.col("rows_b").alias("rows_out"),
        headers.alias("distinct_headers"),
        "missing",
        "extra",
        F.col("equal").alias("identical"),
    )


def plaintext_exposure_check(spark: SparkSession, tables_dir: str, key_id: str = "mk-pci-2025", output: str | None = None) -> DataFrame:
    """Seal, store as CSV and show from the stored files that only NULL-ness and
    length are revealed: no source value appears in its stored cell."""
    clear, keys = clear_and_keys(spark, tables_dir)
    output = output or fresh_path(spark, "exposure_csv")
    ring = generate_keyring(spark, keys, key_id, list(PROTECTED))
    write_csv(seal(clear.select("record_id", *PROTECTED), PROTECTED, ring), output)
    stored = read_csv(spark, output, schema="record_id bigint, ssn string, credit_card_number string")
    source = clear.select("record_id", *[F.col(c).alias(f"__src_{c}") for c in PROTECTED]).dropDuplicates(["record_id"])
    paired = stored.join(source, "record_id", "left")
    cells = per_column(paired, {c: {"src": F.col(f"__src_{c}"), "cell": F.col(c)} for c in PROTECTED})
    src, cell = F.col("src"), F.col("cell")
    leak = src.rlike("[- ]") & F.coalesce(F.instr(cell, src) > 0, F.lit(False))
    return cells.groupBy("column_name").agg(
        F.count(src).alias("cells"),
        (F.count_if(src.isNull() != cell.isNull()) == 0).alias("same_nulls"),
        F.count_distinct(cell).alias("distinct_cells"),
        F.count_if(F.coalesce(leak, F.lit(False))).alias("hyphen_leaks"),
    )


def bound_cell_seal(spark: SparkSession, tables_dir: str, key_id: str = "mk-pci-2025") -> DataFrame:
    """Seal cells bound to their record_id and column; swapped cells must not open."""
    clear, keys = clear_and_keys(spark, tables_dir)
    ring = generate_keyring(spark, keys, key_id, list(PROTECTED))
    src = clear.select("record_id", *[F.col(c).alias(f"__src_{c}") for c in PROTECTED], *PROTECTED)
    sealed = seal(src, PROTECTED, ring, bind_to="record_id")
    staged = sealed.withColumns({"__swap_card": F.col("ssn"), "__swap_ssn": F.col("credit_card_number")})
    staged = staged.withColumnsRenamed({"__swap_card": "__sw_credit_card_number", "__swap_ssn": "__sw_ssn"})
    # All cells carry a header of this ring.  Looking for headers in the cells
    # would seal the whole table again, once for each way of opening it.
    opener = open_headers(ring.frame, keys)
    opened = unseal(staged, PROTECTED, ring=opener, bind_to="record_id")
    # A swapped cell is opened as if it belonged to the other column.
    swapped = opened.withColumnsRenamed({"ssn": "__open_ssn", "credit_card_number": "__open_card"})
    swapped = swapped.withColumnsRenamed({"__sw_credit_card_number": "credit_card_number", "__sw_ssn": "ssn"})
    swapped = unseal(swapped, PROTECTED, ring=opener, bind_to="record_id", status_names={"credit_card_number": "__sw_status"})
    either_null = F.col("__src_ssn").isNull() | F.col("__src_credit_card_number").isNull()
    return swapped.select(
        "record_id",
        F.when(F.col("__src_ssn").isNotNull(), F.coalesce(F.col("__open_ssn") == F.col("__src_ssn"), F.lit(False))).alias("ssn_ok"),
        F.when(
            F.col("__src_credit_card_number").isNotNull(),
            F.coalesce(F.col("__open_card") == F.col("__src_credit_card_number"), F.lit(False)),
        ).alias("card_ok"),
        F.when(~either_null, F.col("__sw_status") == S.OK).alias("swapped_ssn_opens"),
    )


def group_key_seal(spark: SparkSession, tables_dir: str, key_id: str = "mk-pci-2025") -> DataFrame:
    """Seal each upload file's rows under data keys of its own, then discard the
    keys of the first file (in path order) and count what stays readable."""
    clear, keys = clear_and_keys(spark, tables_dir)
    ring = generate_group_keyring(clear.select("source_path"), keys, key_id, list(PROTECTED))
    sealed = seal(clear.select("source_path", *PROTECTED), PROTECTED, ring)
    discarded = ring.frame.agg(F.min("source_path")).scalar()
    kept = ring.frame.filter(F.col("source_path") != discarded).select("wrapped_key", "data_key", "key_id")
    staged = sealed.withColumn("__ssn_header", header_of(F.col("ssn")))
    opened = unseal(staged, PROTECTED, ring=kept, status_names=STATUS_NAMES)
    readable = F.col("ssn_status").isin(S.OK, S.NULL) & F.col("card_status").isin(S.OK, S.NULL)
    return opened.groupBy("source_path").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("__ssn_header").alias("keys"),
        F.count_if(readable).alias("readable"),
    )


def opened_month(ts: F.Column) -> F.Column:
    """First day of the month of an event time."""
    return F.trunc(ts, "month")


def partitioned_seal_write(spark: SparkSession, tables_dir: str, key_id: str = "mk-pci-2025", output: str | None = None) -> DataFrame:
    """Seal de-duplicated records into a table partitioned by opening month,
    overwriting only the partitions written; report rows and recovered rows per
    partition after reading the table back."""
    clear, keys = clear_and_keys(spark, tables_dir)
    output = output or fresh_path(spark, "sealed_by_month")
    unique = clear.dropDuplicates(["record_id"])
    ring = generate_keyring(spark, keys, key_id, list(PROTECTED))
    sealed = seal(unique, PROTECTED, ring).withColumn("opened_month", opened_month(F.col("opened_at")))
    # Rebalancing splits a month by its size, so a hot month has many writers
    # and a small one a single file.
    (
        sealed.hint("rebalance", "opened_month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("opened_month")
        .parquet(output)
    )
    back = spark.read.parquet(output)
    opened = unseal(back.select("record_id", "opened_month", *PROTECTED), PROTECTED, keys)
    source = unique.select("record_id", *[F.col(c).alias(f"__src_{c}") for c in PROTECTED])
    paired = opened.join(source, "record_id", "left")
    ok = F.lit(True)
    for c in PROTECTED:
        ok = ok & F.col(c).eqNullSafe(F.col(f"__src_{c}"))
    return paired.groupBy("opened_month").agg(
        F.count_distinct("record_id").alias("rows"), F.count_if(ok).alias("recovered")
    )


def redelivery_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record with the number of delivered copies.  Copies are equal
    in every column, so they are grouped by all of them, which needs no sort."""
    clear = table(spark, tables_dir, "cardholder_records")
    return clear.groupBy(*clear.columns).agg(F.count(F.lit(1)).alias("copies"))


def late_record_routing(
    spark: SparkSession, tables_dir: str, lateness_days: int = 30, output: str | None = None
) -> DataFrame:
    """Route clear records as on time, late (loaded more than ``lateness_days``
    after the event) or without event time; late rows are written to the
    partitions of their past opening month."""
    clear = table(spark, tables_dir, "cardholder_records")
    output = output or fresh_path(spark, "late_records")
    lag_micros = F.timestamp_diff("MICROSECOND", F.col("opened_at"), F.col("ingested_at"))
    late = lag_micros > F.lit(int(lateness_days) * DAY_MICROS)
    routed = clear.withColumns(
        {
            "route": F.when(F.col("opened_at").isNull(), "no_event_time").when(late, "late").otherwise("on_time"),
            "opened_month": opened_month(F.col("opened_at")),
            "lag_days": F.floor(lag_micros / F.lit(DAY_MICROS)).cast("bigint"),
        }
    )
    (
        routed.filter(F.col("route") == "late")
        .drop("route", "lag_days")
        .hint("rebalance", "opened_month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("opened_month")
        .parquet(output)
    )
    return routed.select("record_id", "route", "opened_month", "lag_days")


# Equivalent SQL (DuckDB dialect) for the jobs above that need no decryption.

REDELIVERY_DEDUP_SQL = """
SELECT record_id, any_value(source_path) AS source_path, any_value(first_last_name) AS first_last_name,
       any_value(ssn) AS ssn, any_value(credit_card_number) AS credit_card_number,
       any_value(birth_date) AS birth_date, any_value(credit_limit) AS credit_limit,
       any_value(opened_at) AS opened_at, any_value(card_active) AS card_active,
       any_value(notes) AS notes, any_value(ingested_at) AS ingested_at, count(*) AS copies
FROM cardholder_records GROUP BY record_id
"""

LATE_RECORD_ROUTING_SQL = """
SELECT record_id,
       CASE WHEN opened_at IS NULL THEN 'no_event_time'
            WHEN date_diff('microsecond', opened_at, ingested_at) > 30 * 86400000000 THEN 'late'
            ELSE 'on_time' END AS route,
       CAST(date_trunc('month', opened_at) AS DATE) AS opened_month,
       CAST(floor(date_diff('microsecond', opened_at, ingested_at) / 86400000000.0) AS BIGINT) AS lag_days
FROM cardholder_records
"""
