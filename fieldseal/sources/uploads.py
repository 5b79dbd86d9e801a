"""Parsing raw CSV upload bodies held as text in a table.

Each row holds one whole file.  A body is cut into physical lines (LF or CRLF,
a leading byte-order mark dropped); line 1 is the header; fields split on
commas outside double quotes, and a doubled quote inside a quoted field is one
quote.  Everything is a built-in expression.  A body is cut up in one task;
its lines are then spread over all tasks, so that a huge file is parsed by many.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldseal.operators.targets import quoted

REQUIRED = ("first_last_name", "ssn", "credit_card_number")
EXPECTED_HEADER = ",".join(REQUIRED)

# A comma followed by an even number of quotes up to the end of the line lies
# outside any quoted field.
_OUTSIDE_QUOTES_COMMA = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def without_bom(body: Column) -> Column:
    return F.regexp_replace(body, "^\ufeff", "")


def split_fields(line: Column) -> Column:
    """Fields of one CSV line, quotes removed and doubled quotes undone.

    Lines without a quote, the common case, are split on every comma; only
    lines holding quotes pay for the quote-aware pattern.
    """
    raw = F.when(line.contains('"'), F.split(line, _OUTSIDE_QUOTES_COMMA, -1)).otherwise(F.split(line, ",", -1))

    def unquote(f: Column) -> Column:
        is_quoted = (F.length(f) >= 2) & f.startswith('"') & f.endswith('"')
        inner = F.substring(f, F.lit(2), F.length(f) - 2)
        return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)

    return F.transform(raw, unquote)


def header_line(body: Column) -> Column:
    """First line of a body, BOM and trailing CR removed."""
    first = F.substring_index(without_bom(body), "\n", 1)
    return F.regexp_replace(first, "\r$", "")


def header_names(body: Column) -> Column:
    """Header names of a body, trimmed and lower-cased."""
    return F.transform(split_fields(header_line(body)), lambda n: F.lower(F.trim(n)))


def file_lines(files: DataFrame, id_col: str = "file_id", body_col: str = "body", keep: list[str] | None = None) -> DataFrame:
    """One row per non-blank physical line after the header.

    Columns: the id, ``keep`` columns, ``line_no`` (header = 1), ``fields``,
    ``field_count`` and ``header_count``, plus ``names`` (the file's trimmed,
    lower-cased header names).
    """
    keep = keep or []
    # Header names and the line array are computed before exploding, so the
    # generated rows carry neither the body nor a per-line header parse.
    split = files.select(
        quoted(id_col),
        *[quoted(k) for k in keep],
        header_names(quoted(body_col)).alias("names"),
        F.split(without_bom(quoted(body_col)), "\n", -1).alias("__lines"),
    )
    lines = split.select(
        quoted(id_col),
        *[quoted(k) for k in keep],
        "names",
        F.posexplode("__lines").alias("pos", "raw"),
    )
    lines = lines.filter(F.col("pos") > 0).withColumn("line", F.regexp_replace("raw", "\r$", ""))
    # One body is one row, so a huge upload is split into lines by one task;
    # spreading the lines by (file, position) lets many tasks parse them.
    lines = lines.filter(F.col("line") != "").repartition(quoted(id_col), F.col("pos"))
    fields = split_fields(F.col("line"))
    return lines.select(
        quoted(id_col),
        *[quoted(k) for k in keep],
        "names",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        fields.alias("fields"),
        F.size(fields).cast("int").alias("field_count"),
        F.size("names").cast("int").alias("header_count"),
    )


def field_named(name: str) -> Column:
    """Value of the field whose header name (trimmed, lower-cased) is ``name``."""
    pos = F.array_position(F.col("names"), F.lit(name))
    return F.when(pos > 0, F.get(F.col("fields"), (pos - 1).cast("int")))


def has_required(names: Column) -> Column:
    out = F.lit(True)
    for r in REQUIRED:
        out = out & F.array_contains(names, F.lit(r))
    return out
