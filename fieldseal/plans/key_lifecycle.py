"""Apply the planned lifetimes of master keys to a sealed table.

Cells under a retired key move to its successor: their data key is wrapped
anew and the payload stays.  Cells under a destroyed key are erased.
"""

from __future__ import annotations

import datetime
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fieldseal.functions.cells import cell_parts, envelope, header_of
from fieldseal.functions.codec import gcm_encrypt, to_base64
from fieldseal.operators.keyring import resolve_keyring
from fieldseal.operators.lookup import lookup_join
from fieldseal.plans.common import PROTECTED, sealed_and_keys, table
from fieldseal.session import fresh_path, reliable_checkpoint

ACTIONS = "key_id string, action string, new_key_id string"


def planned_actions(key_ids: Iterable[str], lifetimes: Iterable[Row], at: datetime.datetime) -> list[tuple[str, str, str | None]]:
    """(key_id, action, new_key_id) for each master key at time ``at``.

    'erased' for destroyed keys and 'kept' for those in force.  A retired key is
    'rewrapped' under the first of its successors that is in force and present,
    or 'stuck' if they end or loop before that."""
    present, plans = set(key_ids), {r.key_id: r for r in lifetimes}
    over = lambda key, end: key in plans and plans[key][end] is not None and plans[key][end] <= at
    actions = []
    for key in sorted(present):
        if over(key, "destroy_at"):
            actions.append((key, "erased", None))
        elif not over(key, "retired_at"):
            actions.append((key, "kept", key))
        else:
            passed, heir = {key}, plans[key].successor_id
            while heir is not None and heir not in passed and (heir not in present or over(heir, "destroy_at") or over(heir, "retired_at")):
                passed.add(heir)
                heir = plans[heir].successor_id if heir in plans else None
            stuck = heir is None or heir in passed
            actions.append((key, "stuck", key) if stuck else (key, "rewrapped", heir))
    return actions


def enforce_lifetimes(sealed: DataFrame, master_keys: DataFrame, lifetimes: DataFrame, at: datetime.datetime) -> DataFrame:
    """``sealed`` with its cells moved or erased, and for each protected column a
    struct ``<column>_change`` of key_id, action and new_key_id, NULL for NULL cells.

    Every distinct wrapped key is opened and wrapped anew once.  Cells that no
    master key opens are 'unknown' and stay as they are.
    """
    spark = sealed.sparkSession
    key_ids = [r.key_id for r in master_keys.select("key_id").collect()]
    actions = spark.createDataFrame(planned_actions(key_ids, lifetimes.collect(), at), ACTIONS)
    heirs = master_keys.select(F.col("key_id").alias("new_key_id"), F.col("master_key").alias("new_master_key"))
    opened = resolve_keyring(sealed, PROTECTED, master_keys).join(F.broadcast(actions), "key_id").join(F.broadcast(heirs), "new_key_id", "left")
    wrapped = F.when(F.col("action") == "rewrapped", to_base64(gcm_encrypt(F.col("data_key"), F.col("new_master_key"))))
    # Stored, so that all cells under one old header get the same new one.
    changes = reliable_checkpoint(opened.select(F.col("wrapped_key").alias("__old"), wrapped.alias("__new"), F.struct("key_id", "action", "new_key_id").alias("__change")))
    nobody = F.lit(None).cast("string")
    unknown = F.struct(nobody.alias("key_id"), F.lit("unknown").alias("action"), nobody.alias("new_key_id"))
    out = sealed
    for c in PROTECTED:
        out = lookup_join(out.withColumn("__header", header_of(F.col(c))), changes, ["__header"], ["__old"])
        moved = F.when(F.col("__new").isNotNull(), envelope(F.col("__new"), F.get(cell_parts(F.col(c)), 1))).otherwise(F.col(c))
        out = out.withColumns({
            f"{c}_change": F.when(F.col(c).isNotNull(), F.coalesce("__change", unknown)),
            c: F.when(~F.col("__change.action").eqNullSafe("erased"), moved),
        }).drop("__header", "__old", "__new", "__change")
    return out


def key_lifecycle_enforce(spark: SparkSession, tables_dir: str, at: datetime.datetime = datetime.datetime(2027, 1, 1), output: str | None = None) -> DataFrame:
    """Rewrite the sealed table as the lifetimes of its master keys ask for at
    time ``at``, and report what became of each cell."""
    sealed, keys = sealed_and_keys(spark, tables_dir)
    output = output or fresh_path(spark, "lifecycle")
    enforce_lifetimes(sealed, keys, table(spark, tables_dir, "key_lifetimes"), at).write.parquet(f"{output}/changed")
    changed = spark.read.parquet(f"{output}/changed")
    changed.select(*sealed.columns).write.parquet(f"{output}/table")
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"{c}_change").alias("change")) for c in PROTECTED])).alias("c")
    return changed.select("record_id", cells).filter("c.change IS NOT NULL").select("record_id", "c.column_name", "c.change.*").distinct()
