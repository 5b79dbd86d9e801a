"""Parsing of envelope cells.

An envelope cell is ``base64(wrapped data key) '::' base64(payload)`` where the
payload is ``nonce (12 bytes) | ciphertext | tag (16 bytes)``.  Base64 has no
``:``, so the separator is unambiguous whatever the plaintext holds.  A cell is
parsed into its parts once; every later check reads the parsed parts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldseal.functions.codec import (
    NONCE_BYTES,
    OVERHEAD_BYTES,
    from_base64,
    is_padded_base64,
    strip_line_breaks,
)

SEPARATOR = "::"


def envelope(header: Column, payload_b64: Column) -> Column:
    """Join a base64 header and a base64 payload into one cell (NULL-propagating)."""
    return F.concat(header, F.lit(SEPARATOR), payload_b64)


def cell_parts(cell: Column) -> Column:
    """All ``::``-separated parts, trailing empty parts kept (``'a::'`` has two)."""
    return F.split(cell, SEPARATOR, -1)


def has_two_parts(cell: Column) -> Column:
    """Whether the cell has exactly one separator.  This and ``header_of`` run
    for every cell of a table, so they do without a regular expression."""
    return F.octet_length(cell) - F.octet_length(F.replace(cell, F.lit(SEPARATOR), F.lit(""))) == len(SEPARATOR)


def header_of(cell: Column) -> Column:
    """First part when the cell has exactly two parts, else NULL."""
    return F.when(has_two_parts(cell), F.substring_index(cell, SEPARATOR, 1))


def payload_text_of(cell: Column) -> Column:
    """Second part, CR and LF removed, when the cell has exactly two parts."""
    parts = cell_parts(cell)
    return F.when(F.size(parts) == 2, strip_line_breaks(F.get(parts, 1)))


@dataclass(frozen=True)
class ParsedCell:
    """Hidden column names holding the parsed parts of one protected column."""

    source: str
    two_parts: str
    header: str
    header_ok: str
    payload: str

    @staticmethod
    def names(source: str, tag: str) -> "ParsedCell":
        p = f"__fs_{tag}"
        return ParsedCell(source, f"{p}_two", f"{p}_hdr", f"{p}_hok", f"{p}_pay")

    def columns(self) -> dict[str, Column]:
        """Expressions computing the parts from the source column."""
        cell = F.col(f"`{self.source}`")
        parts = cell_parts(cell)
        two = F.size(parts) == 2
        header = F.when(two, F.get(parts, 0))
        return {
            self.two_parts: two,
            self.header: header,
            self.header_ok: two & is_padded_base64(header),
            self.payload: from_base64(F.when(two, strip_line_breaks(F.get(parts, 1)))),
        }

    def added_to(self, df: DataFrame) -> DataFrame:
        """``df`` with the parts, made in steps: an expression that refers to a
        column of an earlier step does not compute it again."""
        cell, header, payload = F.col(f"`{self.source}`"), F.col(self.header), F.col(self.payload)
        df = df.withColumns({self.two_parts: has_two_parts(cell), self.header: header_of(cell)})
        rest = F.substr(cell, F.length(header) + len(SEPARATOR) + 1)
        df = df.withColumns({self.header_ok: F.col(self.two_parts) & is_padded_base64(header), self.payload: strip_line_breaks(rest)})
        return df.withColumn(self.payload, from_base64(payload))

    def hidden(self) -> list[str]:
        return [self.two_parts, self.header, self.header_ok, self.payload]


def nonce_hex(payload: Column) -> Column:
    """First 12 payload bytes as lower-case hex, for payloads of a full GCM size."""
    return F.when(
        F.octet_length(payload) >= OVERHEAD_BYTES,
        F.lower(F.hex(F.substring(payload, 1, NONCE_BYTES))),
    )
