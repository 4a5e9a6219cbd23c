"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .scratch import Scratch


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """One contraction step: a node's neighbours are linked to its smallest neighbour instead.

    The large step moves the neighbours above the node, the small one those
    below it. The smallest neighbour is a map-side combined minimum; only the
    join meets the edges of a well-connected node, and it can be split.
    """
    above = edges.select(F.col("low").alias("node"), F.col("high").alias("other"))
    below = edges.select(F.col("high").alias("node"), F.col("low").alias("other"))
    around = above.union(below) if large else below
    least = around.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
    linked = (above if large else below).join(least, "node")
    moved = linked.select(F.col("least").alias("low"), F.col("other").alias("high"))
    if not large:
        moved = moved.union(least.select(F.col("least").alias("low"), F.col("node").alias("high")))
    return moved.where("low < high").distinct()


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with.

    ``edges`` has two columns of nodes in either order. The result has every
    node that is not the smallest of its component. Large and small star steps
    alternate until the edges stay the same, a number of rounds that grows
    with the logarithm of the graph.
    """
    a, b = edges.columns
    now = scratch.save(
        edges.select(F.least(a, b).alias("low"), F.greatest(a, b).alias("high")).where("low < high").distinct()
    )
    seen = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if state == seen:
            return now.select(F.col("high").alias("node"), F.col("low").alias("component"))
        seen = state
        new = scratch.save(_star(_star(now, large=True), large=False))
        scratch.discard(now)
        now = new
