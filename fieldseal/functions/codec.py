"""Base64 and AES-GCM column expressions.

Spark's ``base64`` breaks its output with CRLF every 76 characters and
``unbase64`` silently skips characters outside the alphabet, so neither may be
used bare: cells are written on one line and are validated as strict, padded
standard base64 before they are decoded.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# AES-GCM layout used for every payload and wrapped key: nonce | ciphertext | tag.
NONCE_BYTES = 12
TAG_BYTES = 16
OVERHEAD_BYTES = NONCE_BYTES + TAG_BYTES
DATA_KEY_BYTES = 32
WRAPPED_KEY_BYTES = NONCE_BYTES + DATA_KEY_BYTES + TAG_BYTES

# Standard alphabet followed by at most two padding characters.  The alphabet is
# spelled out because Java looks single characters up in one table, but tries
# ranges one after the other, for every character of every cell.
_ALPHABET = string.ascii_letters + string.digits + "+/"
_PADDED_BASE64 = rf"^[{_ALPHABET}]*={{0,2}}\z"


def strip_line_breaks(c: Column) -> Column:
    """Remove every CR and LF character."""
    return F.replace(F.replace(c, F.lit("\r"), F.lit("")), F.lit("\n"), F.lit(""))


def is_padded_base64(c: Column) -> Column:
    """True when ``c`` is standard padded base64; the empty string qualifies.

    A length that is a multiple of four plus the anchored pattern admits exactly
    the padded forms (0, 1 or 2 ``=`` at the end only).
    """
    return (F.octet_length(c) % 4 == 0) & c.rlike(_PADDED_BASE64)


def to_base64(c: Column) -> Column:
    """Single-line standard padded base64 of a binary column."""
    return strip_line_breaks(F.base64(c))


def from_base64(c: Column) -> Column:
    """Decode ``c`` when it is strict padded base64, else NULL."""
    return F.when(is_padded_base64(c), F.unbase64(c))


def gcm_encrypt(value: Column, key: Column) -> Column:
    """AES-GCM with a fresh random nonce: ``nonce | ciphertext | tag``."""
    return F.aes_encrypt(value, key, F.lit("GCM"))


def gcm_encrypt_bound(value: Column, key: Column, aad: Column) -> Column:
    """AES-GCM with associated data, which must be given again to decrypt."""
    return F.aes_encrypt(value, key, F.lit("GCM"), F.lit("DEFAULT"), F.lit(b""), aad)


def gcm_try_decrypt(payload: Column, key: Column) -> Column:
    """Plaintext bytes, or NULL when the key is wrong, the payload is short or
    the tag does not verify.  An empty plaintext gives empty bytes, not NULL."""
    return F.try_aes_decrypt(payload, key, F.lit("GCM"))


def gcm_try_decrypt_bound(payload: Column, key: Column, aad: Column) -> Column:
    """As :func:`gcm_try_decrypt`, checking associated data as well."""
    return F.try_aes_decrypt(payload, key, F.lit("GCM"), F.lit("DEFAULT"), aad)


def unwrap_key(wrapped: Column, master_key: Column) -> Column:
    """Data key inside a wrapped key, or NULL unless it opens to 32 bytes."""
    opened = gcm_try_decrypt(wrapped, master_key)
    return F.when(F.octet_length(opened) == DATA_KEY_BYTES, opened)
