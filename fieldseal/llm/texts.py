"""What the corpus operators share: words, bindings inside expressions, and
whole texts handed to numpy in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldseal.session import fresh_path

SPACE = r"[\x20\x09-\x0D]"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
BLOCK_BYTES = 1 << 20


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(table: DataFrame, name: str) -> DataFrame:
    """``table`` written to a new shared folder and read back, so that it is
    made once and a lost executor costs no more than this step."""
    path = fresh_path(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is evaluated once per row however
    often the body, or a function inside it, refers to it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The maximal runs of characters other than ASCII white space; none for NULL."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), f"{SPACE}+"), lambda w: w != "")


def positions(count: Column) -> Column:
    """0 .. count - 1, and an empty array where ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))


def id_hash_remainder(doc_id: Column, modulus: int) -> Column:
    """CRC-32 of the id written as text, modulo ``modulus``: a fixed split of the rows."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % modulus


def row_key(documents: DataFrame) -> Column:
    """A hash of all columns but maps: equal for identical rows only, whether
    or not they have an id."""
    columns = [F.col(f"`{name}`") for name, kind in documents.dtypes if "map<" not in kind]
    return F.struct(F.xxhash64(*columns).alias("wide"), F.hash(*columns).alias("narrow"))


def byte_blocks(texts: Iterable[str | None], size: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Whole texts as UTF-8 bytes in blocks of about ``size`` bytes.

    Yields (rows, starts, data): piece k belongs to text ``rows[k]``, begins at
    ``starts[k]`` of ``data`` and ends with a space of its own, so no piece is
    empty.  A text longer than ``size`` is cut into several pieces.
    """
    rows: list[int] = []
    pieces: list[bytes] = []
    filled = 0

    def block() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        return np.array(rows), np.cumsum(lengths) - lengths, np.frombuffer(b"".join(pieces), np.uint8)

    for row, text in enumerate(texts):
        raw = (text or "").encode()
        for at in range(0, len(raw) or 1, size):
            piece = raw[at : at + size] + b" "
            if pieces and filled + len(piece) > size:
                yield block()
                rows, pieces, filled = [], [], 0
            rows.append(row)
            pieces.append(piece)
            filled += len(piece)
    if pieces:
        yield block()
