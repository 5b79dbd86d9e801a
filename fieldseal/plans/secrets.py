"""Jobs over stored passphrases: key derivation, reuse audit, and a supplied-key
round trip under a derived key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldseal.operators.columns import decrypt_columns, encrypt_columns
from fieldseal.operators.derive import SALT_BYTES, derive_key_column, derive_keys
from fieldseal.plans.common import PROTECTED, spread, table
from fieldseal.session import fresh_path


def derive_keys_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """A 32-byte key per stored passphrase with the salt that reproduces it;
    keys and made salts are written together before anything reads them."""
    secrets = table(spark, tables_dir, "passphrases")
    output = output or fresh_path(spark, "derived_keys")
    derived = derive_keys(secrets, "passphrase", "salt")
    derived.select(
        "secret_id",
        F.col("derived_salt").alias("salt"),
        F.lower(F.hex("derived_key")).alias("key_hex"),
        F.col("derive_status").alias("status"),
    ).write.parquet(output)
    return spark.read.parquet(output)


def passphrase_reuse_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passphrases held by two or more secrets, with owners and the number of
    pairs that would derive the same key (equal non-NULL salts).

    Pairs are counted from per-(passphrase, salt) counts, n * (n - 1) / 2, so no
    pairs are ever formed.
    """
    secrets = table(spark, tables_dir, "passphrases").filter(F.col("passphrase").isNotNull())
    per_salt = (
        secrets.filter(F.col("salt").isNotNull())
        .groupBy("passphrase", "salt")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("passphrase")
        .agg(F.sum(F.col("n") * (F.col("n") - 1) / 2).cast("bigint").alias("same_key_pairs"))
    )
    held = secrets.groupBy("passphrase").agg(
        F.count(F.lit(1)).alias("__n"),
        F.array_sort(F.collect_list("secret_id")).alias("secret_ids"),
        F.array_sort(F.collect_set("owner")).alias("owners"),
    )
    return held.filter(F.col("__n") >= 2).join(per_salt, "passphrase", "left").select(
        "secret_ids", "owners", F.coalesce("same_key_pairs", F.lit(0)).cast("bigint").alias("same_key_pairs")
    )


def reversed_bytes(b: F.Column) -> F.Column:
    """The bytes of a binary value in reverse order (``reverse`` would read
    binary as text)."""
    pairs = F.regexp_extract_all(F.hex(b), F.lit("(..)"), 1)
    return F.unhex(F.array_join(F.reverse(pairs), ""))


def chosen_secret(secrets: DataFrame, secret_id: int | None = None) -> DataFrame:
    """The secret to derive from: ``secret_id`` if given, else the smallest id
    with a passphrase and a 16-byte salt.  One row or none."""
    usable = secrets.filter(F.col("passphrase").isNotNull() & (F.octet_length("salt") == SALT_BYTES))
    if secret_id is not None:
        usable = usable.filter(F.col("secret_id") == F.lit(secret_id))
    return usable.orderBy("secret_id").limit(1)


def derived_key_roundtrip(spark: SparkSession, tables_dir: str, secret_id: int | None = None) -> DataFrame:
    """Encrypt and decrypt ssn and card number under a key derived from one
    stored passphrase; also check that the same passphrase with its salt
    reversed gives a key that opens nothing."""
    secrets = table(spark, tables_dir, "passphrases")
    clear = spread(table(spark, tables_dir, "cardholder_records"))
    one = chosen_secret(secrets, secret_id)
    keys = one.select(
        derive_key_column(F.col("passphrase"), F.col("salt"))["key"].alias("k"),
        derive_key_column(F.col("passphrase"), reversed_bytes(F.col("salt")))["key"].alias("other"),
    )
    keys = keys.agg(
        F.when(F.count(F.lit(1)) == 1, F.first("k")).otherwise(F.raise_error(F.lit("no usable passphrase"))).alias("k"),
        F.first("other").alias("other"),
    )
    # Derivation gives the same bytes every time, so no key has to be stored.
    key, other = keys.select("k").scalar(), keys.select("other").scalar()
    cells = {"ssn": "__ssn_cell", "credit_card_number": "__card_cell"}
    sealed = encrypt_columns(clear.select("record_id", *PROTECTED), PROTECTED, key, names=cells)
    opened = decrypt_columns(sealed, list(cells.values()), key, names={v: k for k, v in cells.items()})
    tried = decrypt_columns(opened, list(cells.values()), other, strict=False, suffix="_other")
    opens_other = F.lit(False)
    for cell in cells.values():
        opens_other = opens_other | F.coalesce(F.col(cell + "_other").isNotNull() & F.col(cell).isNotNull(), F.lit(False))
    return tried.select("record_id", "ssn", "credit_card_number", opens_other.alias("other_salt_opens"))


# Equivalent SQL (DuckDB dialect) for the reuse audit above.

PASSPHRASE_REUSE_AUDIT_SQL = """
WITH p AS (SELECT * FROM passphrases WHERE passphrase IS NOT NULL),
held AS (
  SELECT passphrase, list_sort(list(secret_id)) AS secret_ids, list_sort(list(DISTINCT owner)) AS owners
  FROM p GROUP BY passphrase HAVING count(*) >= 2
),
pairs AS (
  SELECT passphrase, sum(n * (n - 1) // 2) AS same_key_pairs
  FROM (SELECT passphrase, salt, count(*) AS n FROM p WHERE salt IS NOT NULL GROUP BY passphrase, salt)
  GROUP BY passphrase
)
SELECT secret_ids, owners, CAST(coalesce(same_key_pairs, 0) AS BIGINT) AS same_key_pairs
FROM held LEFT JOIN pairs USING (passphrase)
"""
