"""Decryption outcomes of a cell, checked in a fixed order.

The order matters: the wrapped key is unwrapped before the payload is decoded,
so a cell with both a bad key and a bad payload reports the key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL = "null"
BAD_FORMAT = "bad_format"
BAD_KEY_ENCODING = "bad_key_encoding"
KEY_UNAVAILABLE = "key_unavailable"
BAD_PAYLOAD_ENCODING = "bad_payload_encoding"
AUTH_FAILED = "auth_failed"
OK = "ok"

STATUSES = (NULL, BAD_FORMAT, BAD_KEY_ENCODING, KEY_UNAVAILABLE, BAD_PAYLOAD_ENCODING, AUTH_FAILED, OK)

# Text the warehouse decrypt function returns in place of a value, per status.
MESSAGES = {
    BAD_FORMAT: "Invalid encrypted value format",
    BAD_KEY_ENCODING: "Failed to decode encrypted DEK",
    KEY_UNAVAILABLE: "Failed to decrypt DEK",
    BAD_PAYLOAD_ENCODING: "Failed to decode ciphertext",
    AUTH_FAILED: "Failed to decrypt value",
}


def status_expr(
    cell: Column,
    two_parts: Column,
    header_ok: Column,
    data_key: Column,
    payload: Column,
    plaintext: Column,
) -> Column:
    """First failing check of a cell, or ``'ok'``."""
    return (
        F.when(cell.isNull(), F.lit(NULL))
        .when(~two_parts, F.lit(BAD_FORMAT))
        .when(~header_ok, F.lit(BAD_KEY_ENCODING))
        .when(data_key.isNull(), F.lit(KEY_UNAVAILABLE))
        .when(payload.isNull(), F.lit(BAD_PAYLOAD_ENCODING))
        .when(plaintext.isNull(), F.lit(AUTH_FAILED))
        .otherwise(F.lit(OK))
    )


def message_expr(status: Column, value: Column) -> Column:
    """The value when ``ok``, NULL when ``null``, else the failure message."""
    out = F.when(status == OK, value)
    for code, text in MESSAGES.items():
        out = out.when(status == code, F.lit(text))
    return out
