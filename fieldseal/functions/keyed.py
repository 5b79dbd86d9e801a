"""Keyed digests: equal values give equal digests to whoever holds the key, and
nobody else can compute the digest of a guessed value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "\u001f"


def keyed_digest(key: Column, *parts: Column | str) -> Column:
    """SHA-256 of the key and the parts, in hex; NULL if a part is NULL.

    Texts go last, since their length is not part of the message.  Do not store
    the digest in full: shortened, as in ``keyed_tag``, it cannot be extended."""
    message = [F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts]
    separated = [x for part in message for x in (F.lit(SEPARATOR), part)]
    return F.sha2(F.concat(key, F.concat(*separated).cast("binary")), 256)


def keyed_tag(key: Column, *parts: Column | str) -> Column:
    """A 64-bit number made from the keyed digest; NULL if a part is NULL."""
    known = key.isNotNull()
    for part in parts:
        known = known if isinstance(part, str) else known & part.isNotNull()
    return F.when(known, F.xxhash64(keyed_digest(key, *parts)))
