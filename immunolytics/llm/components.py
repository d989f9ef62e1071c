"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immunolytics.llm.storage import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of the links ``a``, ``b``.

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour first to its larger neighbours, then to its smaller ones. The
    number of rows never grows, chains shorten geometrically, and a hub costs
    partial minimums and a join, never a list of its neighbours. Nodes without
    links to others are left out.
    """
    edges = saved(links.where("a != b").selectExpr("greatest(a, b) a", "least(a, b) b").distinct())
    before = None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = edges.unionByName(edges.selectExpr("b a", "a b"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.where("b > a").join(lowest, "a").selectExpr("b a", "low b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a")
        edges = saved(
            small.where("b != low").selectExpr("b a", "low b").unionByName(lowest.selectExpr("a", "low b")).distinct()
        )
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.selectExpr("a node", "b component").unionByName(roots)
