"""Where jobs keep checkpoints and intermediate outputs.

Jobs never use a machine-local temporary folder: on a cluster every path must
be visible to all executors.  The session's ``spark.checkpoint.dir`` names that
shared place; only when it is unset (local runs, tests) does the library fall
back to a folder under the SQL warehouse directory.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Root folder on shared storage for this session's job outputs."""
    root = None
    try:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_fieldseal"
    return root.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared root, unique per call."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def fresh_name(prefix: str) -> str:
    """A unique catalog identifier (table, view or function) for one job run."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point Spark's checkpoint directory at the shared root if it is unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(spark) + "/checkpoints")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` on shared storage and cut its lineage.

    Used where a result must not change when recomputed (fresh random keys) or
    where a long lineage would otherwise be replayed after an executor loss.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
