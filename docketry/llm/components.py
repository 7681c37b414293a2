"""Connected components of a large graph by alternating star contractions.

Each round points every node's neighbours at the smallest node among them (Kiveris et al.,
"Connected Components in MapReduce and Beyond", 2014).  Rounds grow with the logarithm of the
graph, edges never multiply, and neither edges nor components pass through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.llm.storage import stored


def _contracted(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Point the neighbours of each node (those above it, or it and those below) at their minimum."""
    one_way = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    around = one_way.union(one_way.select("v", "u")) if larger_only else one_way
    least = around.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    joined = around.join(least, "u")
    if larger_only:
        pointed = joined.where(F.col("v") > F.col("u")).select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        pointed = joined.select(F.col("v").alias("a"), F.col("m").alias("b")).union(
            least.select(F.col("u").alias("a"), F.col("m").alias("b"))
        )
    return pointed.where(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for the nodes of ``edges(a, b)``.

    A component's smallest node has no row.  Self-loops and repeated edges change nothing; no edges
    give no rows.
    """
    edges = edges.select("a", "b").where(F.col("a") != F.col("b"))
    before = None
    while True:
        edges = stored(_contracted(_contracted(edges, larger_only=True), larger_only=False), "components")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
