"""Who could open a sealed cell at a given moment, by the log of grants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldseal.functions import status as S
from fieldseal.plans.common import sealed_and_keys, table
from fieldseal.plans.unsealing import cell_outcomes, opening_names


def grants_at(moments: DataFrame, grants: DataFrame) -> DataFrame:
    """``moments`` (key, at) with each reader that held the key then: reader,
    grant_id and granted_at of the latest grant in force, the larger id of equals.

    A grant holds from granted_at up to, not including, revoked_at.
    """
    held = (F.col("g.granted_at") <= F.col("m.at")) & (F.col("g.revoked_at").isNull() | (F.col("m.at") < F.col("g.revoked_at")))
    return (
        moments.alias("m").join(grants.alias("g"), (F.col("m.key") == F.col("g.key")) & held)
        .groupBy("m.key", "m.at", "g.reader").agg(F.max(F.struct("g.granted_at", "g.grant_id")).alias("last"))
        .select("key", "at", "reader", "last.grant_id", "last.granted_at")
    )


def grants_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reader and sealed cell that was open to them when it was loaded, with
    the grant that opened it.

    Cells of one batch share key and load time.  The grants are looked up once
    for each such pair, of which there are few, and then handed to the cells.
    Master keys with equal bytes count as one key.
    """
    sealed, keys = sealed_and_keys(spark, tables_dir)
    opened = cell_outcomes(sealed, keys).filter(F.col("status") == S.OK)
    cells = opened.select("record_id", "column_name", F.col("key_id").alias("key"), F.col("loaded_at").alias("at")).distinct()
    grants = table(spark, tables_dir, "grant_history").join(opening_names(keys), "key_id").withColumnRenamed("opens_as", "key")
    held = grants_at(cells.select("key", "at").distinct(), grants)
    return cells.join(held, ["key", "at"]).select("reader", "record_id", "column_name", "grant_id", "granted_at")
