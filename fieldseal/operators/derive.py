"""Keys derived from passphrases with PBKDF2-HMAC-SHA256.

Spark has no HMAC or PBKDF2 built-in, so derivation is the one place that runs
Python per row: an Arrow-batched pandas UDF over ``hashlib.pbkdf2_hmac``.  At
100,000 iterations a key costs tens of milliseconds, so the secrets are
repartitioned to spread the work over all cores before deriving.

Missing salts are drawn from the operating system's secure source in the same
task, and the result is written out at once: a made salt must never be drawn
again, or its key could not be reproduced.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldseal.operators.targets import quoted

ITERATIONS = 100_000
KEY_BYTES = 32
SALT_BYTES = 16

NO_PASSPHRASE = "no_passphrase"
BAD_SALT = "bad_salt"
NEW_SALT = "new_salt"
OK = "ok"

DERIVED = T.StructType(
    [
        T.StructField("salt", T.BinaryType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("status", T.StringType()),
    ]
)


def _deriver(iterations: int, length: int, salt_bytes: int):
    """The pandas UDF body, built as a closure so it ships by value."""

    def derive(passphrase: pd.Series, salt: pd.Series) -> pd.DataFrame:
        import hashlib
        import os

        salts, keys, statuses = [], [], []
        for p, s in zip(passphrase, salt):
            has_salt = s is not None and not (isinstance(s, float) and pd.isna(s))
            if p is None or (isinstance(p, float) and pd.isna(p)):
                salts.append(bytes(s) if has_salt else None)
                keys.append(None)
                statuses.append(NO_PASSPHRASE)
                continue
            if has_salt and len(s) != salt_bytes:
                salts.append(bytes(s))
                keys.append(None)
                statuses.append(BAD_SALT)
                continue
            used = bytes(s) if has_salt else os.urandom(salt_bytes)
            salts.append(used)
            keys.append(hashlib.pbkdf2_hmac("sha256", p.encode("utf-8"), used, iterations, length))
            statuses.append(OK if has_salt else NEW_SALT)
        return pd.DataFrame({"salt": salts, "key": keys, "status": statuses})

    return derive


def derive_key_column(
    passphrase: Column, salt: Column, iterations: int = ITERATIONS, length: int = KEY_BYTES, salt_bytes: int = SALT_BYTES
) -> Column:
    """``struct(salt, key, status)`` for a passphrase and an optional salt."""
    udf = F.pandas_udf(_deriver(iterations, length, salt_bytes), DERIVED)
    return udf(passphrase, salt)


def derive_keys(
    df: DataFrame,
    secret: str,
    salt: str | None = None,
    iterations: int = ITERATIONS,
    length: int = KEY_BYTES,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``derived_salt``, ``derived_key`` and ``derive_status`` to ``df``.

    ``salt`` names a binary column (NULL means: make one).  Without ``salt`` a
    fresh salt is made for every row, which makes the result non-deterministic:
    write it out before using it more than once.
    """
    parts = partitions or df.sparkSession.sparkContext.defaultParallelism
    salt_col = quoted(salt) if salt else F.lit(None).cast("binary")
    out = df.repartition(parts).withColumn("__derived", derive_key_column(quoted(secret), salt_col, iterations, length))
    return out.withColumns(
        {
            "derived_salt": F.col("__derived.salt"),
            "derived_key": F.col("__derived.key"),
            "derive_status": F.col("__derived.status"),
        }
    ).drop("__derived")
