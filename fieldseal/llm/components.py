"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldseal.session import reliable_checkpoint


def _hang(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Tie neighbours of each node ``u`` to the smallest node around it.

    With ``larger_only`` the neighbours above ``u`` move, otherwise ``u`` and
    those below it.  Connectivity stays as it was.
    """
    turned = edges.select(F.col("v").alias("u"), F.col("u").alias("v"))
    around = edges.union(turned) if larger_only else edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    lowest = around.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    met = around.join(lowest, "u")
    if larger_only:
        tied = met.where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    else:
        tied = met.select(F.col("v").alias("u"), F.col("low").alias("v")).union(lowest.select("u", F.col("low").alias("v")))
    return tied.where("u != v").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (u, v): root is the smallest
    node reachable.  Nodes without links to others are left out, as are NULLs.

    The number of passes grows with the logarithm of the number of nodes, each
    pass is written to the checkpoint folder, and only row counts reach the
    driver.
    """
    edges = reliable_checkpoint(edges.select("u", "v").where("u != v").distinct())
    while True:
        contracted = reliable_checkpoint(_hang(_hang(edges, larger_only=True), larger_only=False))
        settled = contracted.exceptAll(edges).isEmpty() and edges.count() == contracted.count()
        edges = contracted
        if settled:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
