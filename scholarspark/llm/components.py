"""Connected components of an edge table, without bringing it to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarspark.session import counted_checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every end of ``edges`` (a, b); a component is named after
    its smallest node.

    Each round links the neighbours of every node to the smallest one among them, first
    those above the node and then those below it. Paths shorten until every edge points
    at the smallest node of its component, in a number of rounds that grows with the
    logarithm of the component's size. Edges go to the checkpoint folder every round.
    """
    edges, _ = counted_checkpoint(edges.select("a", "b").filter("a <> b").distinct())
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()
        down, _ = counted_checkpoint(down)
        below = down.groupBy("a").agg(F.min("b").alias("least"))
        small = down.join(below, "a").select("b", "least").filter("b <> least").union(below.select("a", "least")).distinct()
        small, _ = counted_checkpoint(small.toDF("a", "b"))
        # Stars remain: no node that others point at points further itself.
        if small.join(small.select(F.col("b").alias("a")).distinct(), "a", "left_semi").isEmpty() and not _several(small):
            return small.select(F.col("a").alias("node"), F.col("b").alias("component")).union(small.select("b", "b").distinct())
        edges = small


def _several(edges: DataFrame) -> bool:
    """Whether some node still points at more than one other."""
    return not edges.groupBy("a").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").isEmpty()
