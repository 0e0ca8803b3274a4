"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _nearest(links: DataFrame) -> DataFrame:
    """Each node with its least neighbour."""
    return links.groupBy("node").agg(F.min("other").alias("least"))


def connected(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges (a, b)`` but the roots themselves:
    ``root`` is the smallest node that can be reached.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours and itself. The
    number of rounds follows the logarithm of the longest path, and each round is
    two equi-joins whose hot nodes adaptive execution splits. Null ends and loops
    are left out; repeated edges count once.
    """
    links = (
        edges.filter("a != b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
        .distinct()
        .checkpoint()
    )
    state = None
    while True:
        both = links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = (
            both.join(_nearest(both), "node")
            .filter("other > node")
            .select(F.col("other").alias("node"), F.least("least", "node").alias("other"))
            .distinct()
        )
        near = _nearest(large)
        moved = large.join(near, "node").filter("other != least").select(F.col("other").alias("node"), F.col("least").alias("other"))
        links = moved.union(near.select("node", F.col("least").alias("other"))).distinct().checkpoint()
        total = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if total == state:
            return links.select("node", F.col("other").alias("root"))
        state = total
