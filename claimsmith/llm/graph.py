"""Connected components by alternating large and small stars, all in joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsmith.llm.storage import stored


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    nearest = both.groupBy("high").agg(F.least("high", F.min("low")).alias("least"))
    return both.where("low > high").join(nearest, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    nearest = edges.groupBy("high").agg(F.min("low").alias("least"))
    rest = edges.join(nearest, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return nearest.select("high", F.col("least").alias("low")).unionByName(rest)


def components(links: DataFrame) -> DataFrame:
    """Label each node of ``links(a, b)`` with the smallest node it reaches: ``(node, component)``.

    Nodes without a link do not appear.  Loops and repeated links are allowed.
    Every round is a pair of grouped minima and joins; the number of rounds grows with
    the logarithm of the longest path, and no neighbour list is ever collected.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    edges, before = stored(edges), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        edges = stored(_small_star(_large_star(edges).distinct()).distinct())
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)
