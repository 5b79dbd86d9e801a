"""A declared warehouse table of sealed cells, loaded from CSV by position.

The table is a catalog table ``USING parquet`` whose protected columns are
``VARCHAR(65535)`` and whose clear name column is ``VARCHAR(256)``; Spark
enforces the widths on write.  Loading appends CSV files by column position,
skipping one header line, and rejects rows with an over-wide value instead of
cutting them - the rejected rows are reported per file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldseal.sources.csv_files import read_csv
from fieldseal.operators.targets import quoted

SEALED_COLUMNS = (("first_last_name", 256), ("ssn", 65535), ("credit_card_number", 65535))


def create_table(
    spark: SparkSession,
    name: str,
    columns: Sequence[tuple[str, int]] = SEALED_COLUMNS,
    location: str | None = None,
) -> None:
    """Declare ``name`` with ``VARCHAR(width)`` columns, stored as parquet."""
    cols = ", ".join(f"`{c}` VARCHAR({w})" for c, w in columns)
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet{where}")


def declared_widths(spark: SparkSession, name: str) -> list[tuple[str, int]]:
    """Column names and declared widths of a table made by :func:`create_table`."""
    out = []
    for row in spark.sql(f"DESCRIBE TABLE {name}").collect():
        if not row.col_name or row.col_name.startswith("#"):
            break
        t = row.data_type.lower()
        width = int(t[t.index("(") + 1 : t.index(")")]) if "(" in t else None
        out.append((row.col_name, width))
    return out


def read_positional(spark: SparkSession, paths: str | list[str], width: int) -> DataFrame:
    """CSV rows as string columns ``_c0.._c{n-1}`` by position, header skipped,
    with the source file of each row in ``file_path``."""
    schema = ", ".join(f"_c{i} string" for i in range(width))
    df = read_csv(spark, paths, schema=schema, mode="PERMISSIVE")
    return df.select("*", F.col("_metadata.file_path").alias("file_path"))


def load_table(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    """Append positional rows (from :func:`read_positional`) into table ``name``.

    Returns per-file counts ``file_path, loaded, rejected``; a row is rejected
    when any value is longer than its column's declared width in characters.
    """
    widths = declared_widths(spark, name)
    fits = F.lit(True)
    for i, (_, w) in enumerate(widths):
        if w is not None:
            fits = fits & F.coalesce(F.length(F.col(f"_c{i}")) <= w, F.lit(True))
    marked = rows.withColumn("__fs_fits", fits)
    accepted = marked.filter("__fs_fits").select(
        *[F.col(f"_c{i}").alias(c) for i, (c, _) in enumerate(widths)]
    )
    accepted.write.insertInto(name)
    return (
        marked.groupBy("file_path")
        .agg(
            F.count_if(F.col("__fs_fits")).alias("loaded"),
            F.count_if(~F.col("__fs_fits")).alias("rejected"),
        )
    )
