"""Encryption of columns under one supplied key.

A cell is single-line padded base64 of ``nonce | ciphertext | tag`` (AES-GCM,
random 12-byte nonce).  The key is passed as data - a one-row DataFrame read
through a scalar subquery - so it never appears in a plan, a default column
name or an error message.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldseal.functions.codec import (
    DATA_KEY_BYTES,
    gcm_encrypt,
    gcm_try_decrypt,
    strip_line_breaks,
    to_base64,
)
from fieldseal.operators.targets import from_plaintext, quoted, resolve_targets, to_plaintext

AES_KEY_BYTES = (16, 24, 32)


def key_column(spark: SparkSession, key: bytes | DataFrame | Column) -> Column:
    """A supplied key as a plan-safe column.

    ``key`` is raw bytes (16, 24 or 32), a one-row one-column DataFrame, or an
    existing column.
    """
    if isinstance(key, Column):
        return key
    if isinstance(key, DataFrame):
        return key.scalar()
    if not isinstance(key, (bytes, bytearray)) or len(key) not in AES_KEY_BYTES:
        raise ValueError("a supplied AES key must be 16, 24 or 32 bytes")
    return spark.createDataFrame([(bytes(key),)], "k binary").scalar()


def encrypt_columns(
    df: DataFrame,
    columns: Sequence[str | int],
    key: bytes | DataFrame | Column,
    suffix: str | None = None,
    names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Encrypt ``columns`` under one key.

    By default each column is replaced in place; with ``suffix`` (or explicit
    ``names``) an encrypted copy is appended instead.  NULL stays NULL.
    """
    targets = resolve_targets(df, columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    k = key_column(df.sparkSession, key)
    exprs = {}
    for c in targets:
        out = (names or {}).get(c) or (c + suffix if suffix else c)
        exprs[out] = to_base64(gcm_encrypt(to_plaintext(quoted(c), types[c]), k))
    return df.withColumns(exprs)


def decrypt_columns(
    df: DataFrame,
    columns: Sequence[str | int],
    key: bytes | DataFrame | Column,
    suffix: str | None = None,
    names: Mapping[str, str] | None = None,
    types: Mapping[str, T.DataType | str] | None = None,
    strict: bool = True,
) -> DataFrame:
    """Decrypt cells made by :func:`encrypt_columns`.

    CR and LF inside a cell are ignored.  With ``strict`` (the default) a cell
    that is not valid base64 or does not authenticate under the key fails the
    job; otherwise it becomes NULL.
    """
    targets = resolve_targets(df, columns)
    k = key_column(df.sparkSession, key)
    # Each step is a column of its own, since later ones refer to it more than once.
    text, decoded, opened = ([f"__fs_{step}{i}" for i in range(len(targets))] for step in ("text", "decoded", "opened"))
    staged = df.withColumns({t: strip_line_breaks(quoted(c)) for t, c in zip(text, targets)})
    staged = staged.withColumns({d: F.try_to_binary(F.col(t), F.lit("base64")) for d, t in zip(decoded, text)})
    # Decoding ignores spare bits and missing padding, so only text that encodes back to itself counts.
    payloads = [F.when(to_base64(F.col(d)) == F.col(t), F.col(d)) for d, t in zip(decoded, text)]
    staged = staged.withColumns({o: gcm_try_decrypt(payload, k) for o, payload in zip(opened, payloads)})
    exprs = {}
    for c, o in zip(targets, opened):
        out = (names or {}).get(c) or (c + suffix if suffix else c)
        plain = F.col(o)
        value = from_plaintext(plain, (types or {}).get(c))
        if strict:
            value = F.when(quoted(c).isNull() | plain.isNotNull(), value).otherwise(
                F.raise_error(F.lit(f"a cell of column {c} does not decrypt under the supplied key"))
            )
        exprs[out] = value
    return staged.withColumns(exprs).drop(*text, *decoded, *opened)


def random_key() -> bytes:
    """A fresh 32-byte AES key from the operating system's secure source."""
    import secrets

    return secrets.token_bytes(DATA_KEY_BYTES)
