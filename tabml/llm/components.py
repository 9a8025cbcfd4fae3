"""Connected components of a graph given as pairs, by Spark joins.

Large-star and small-star steps alternate: every node links its larger (then its
smaller) neighbours to the smallest node it knows, until each component is a star
around its smallest node. The number of rounds grows with the logarithm of a
component's size. Each round is stored, so the plan stays short and lost executors
cost one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabml.sources.tables import work_path, write_and_reread


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of each node ``a`` (``b``, on one side of it) to the smallest node among them all."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    linked = both.join(least, "a")
    if larger:
        return linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    moved = linked.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b")))


def components(edges: DataFrame) -> DataFrame:
    """``node`` and the smallest node reachable from it (``component``), for every node of ``edges`` (``a``, ``b``).

    Loops and repeated edges are allowed; null ends are ignored. Nodes need an order.
    """
    spark = edges.sparkSession

    def stored(frame: DataFrame) -> DataFrame:
        return write_and_reread(frame.distinct(), work_path(spark, "components", fresh=True))

    def state(frame: DataFrame) -> tuple:
        return tuple(frame.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    now = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    seen = state(now)
    while seen[0]:
        now = stored(_star(_star(now, True).distinct(), False))
        after = state(now)
        if after == seen:
            break
        seen = after
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
