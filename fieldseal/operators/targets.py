"""Choosing the protected columns of a table and moving values to and from text.

Targets are named by column name or position.  Names match exactly, or else
case-insensitively when that is unambiguous; the schema's own spelling is kept.
Only atomic columns can be protected: a value is encrypted as the UTF-8 text of
its string form (binary as its bytes) and its type is restored on decryption.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Timestamp text with microseconds and an explicit offset, exact in any session zone.
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"

_NESTED = (T.ArrayType, T.MapType, T.StructType)


def quoted(name: str) -> Column:
    """A column reference that survives dots, spaces and backticks in the name."""
    return F.col("`" + name.replace("`", "``") + "`")


def resolve_targets(df: DataFrame, columns: Sequence[str | int]) -> list[str]:
    """Schema names of the chosen columns, validated.

    Raises ``ValueError`` for an empty list, an unknown or repeated column, or a
    nested (array, map or struct) column.
    """
    if columns is None or isinstance(columns, (str, int)) or len(columns) == 0:
        raise ValueError("a non-empty list of columns is required")
    fields = {f.name: f for f in df.schema.fields}
    names = list(fields)
    out: list[str] = []
    for c in columns:
        if isinstance(c, int):
            if not 0 <= c < len(names):
                raise ValueError(f"no column at position {c}")
            name = names[c]
        elif c in fields:
            name = c
        else:
            folded = [n for n in names if n.lower() == str(c).lower()]
            if len(folded) != 1:
                raise ValueError(f"unknown column {c!r}")
            name = folded[0]
        if name in out:
            raise ValueError(f"column {name!r} is named twice")
        if isinstance(fields[name].dataType, _NESTED):
            raise ValueError(f"column {name!r} is nested and cannot be protected")
        out.append(name)
    return out


def to_plaintext(c: Column, dtype: T.DataType) -> Column:
    """The bytes or text that get encrypted for a value of ``dtype``."""
    if isinstance(dtype, (T.StringType, T.BinaryType)):
        return c
    if isinstance(dtype, T.TimestampType):
        return F.date_format(c, TIMESTAMP_TEXT)
    return c.cast("string")


def from_plaintext(text: Column, dtype: T.DataType | str | None) -> Column:
    """Inverse of :func:`to_plaintext`: decrypted bytes back to ``dtype``."""
    if isinstance(dtype, str):
        dtype = T._parse_datatype_string(dtype)
    if dtype is None or isinstance(dtype, T.StringType):
        return text.cast("string")
    if isinstance(dtype, T.BinaryType):
        return text
    if isinstance(dtype, T.TimestampType):
        return F.to_timestamp(text.cast("string"), TIMESTAMP_TEXT)
    return text.cast("string").cast(dtype)
