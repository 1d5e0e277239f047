"""Connected components of an undirected graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylake.llm.common import checkpointed


def _towards_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Re-hang the neighbours of every node on the least node among itself and them.

    With ``larger_only`` a node passes on its larger neighbours, else itself and its smaller ones.
    """
    if larger_only:
        around = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    joined = around.join(least, "a")
    if larger_only:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("root").alias("b")).union(
            least.select("a", F.col("root").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node that has an edge with the least node it can reach.

    ``edges`` has two id columns ``a`` and ``b``; self-loops, repeated and reversed edges are allowed,
    edges with a NULL end are ignored. Returns ``node`` and ``component``. Alternating large and small
    star steps re-hang neighbours on ever smaller nodes until nothing moves, which takes a number of
    steps logarithmic in the longest path. Each step is an aggregate and a join, kept by a checkpoint;
    only a count and a checksum of the edges reach the driver.
    """
    edges = checkpointed(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                         .distinct())
    mark = None
    while True:
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if seen[0] == 0 or seen == mark:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        mark = seen
        edges = checkpointed(_towards_least(_towards_least(edges, True), False))
