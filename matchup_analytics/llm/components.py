"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchup_analytics.session import stage_table


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of an edge.

    ``edges`` has columns a and b of type long.  Large-star and small-star steps
    take turns: each hangs neighbours under the smallest node they know, until
    every edge points from a node to its component.  The rounds grow with the
    logarithm of the longest path, and each round's edges are written to the
    shared folder, so a lost executor costs one step.
    """
    edges = stage_table(edges.where("a <> b").distinct(), "edges")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        down = larger.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        down = stage_table(down, "edges")
        least = down.groupBy("a").agg(F.min("b").alias("low"))
        hung = down.join(least, "a").select("a", "b", "low")
        hung = hung.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(hung.select("a", F.col("low").alias("b")))
        edges = stage_table(hung.where("a <> b").distinct(), "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    found = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found.unionByName(found.select(F.col("component").alias("node"), "component").distinct())
