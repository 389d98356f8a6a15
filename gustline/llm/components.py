"""Connected components of an edge table, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.tables import stage_parquet


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``node, component`` for every node of an edge, ``component`` being its smallest reachable node.

    Alternates two steps until the edges are stars around their smallest node. The
    large step links each node's greater neighbours to the smallest one; the small
    step does the same for its lesser neighbours. Both keep connectivity, and the
    number of rounds grows with the logarithm of the longest path. Each round is
    written to the shared checkpoint folder, so plans stay short and a lost executor
    repeats one round at most. Edges with a null end and loops link nothing.
    """
    first, second = F.col(left), F.col(right)
    current = stage_parquet(
        edges.filter(first != second)
        .select(F.greatest(first, second).alias("node"), F.least(first, second).alias("root"))
        .distinct(),
        "component-edges",
    )
    while not _are_stars(current):
        current = stage_parquet(_small_star(_large_star(current)), "component-edges")
    return current.select("node", F.col("root").alias("component")).union(current.select("root", "root").distinct())


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node has one root, and no root has another."""
    if not edges.groupBy("node").count().filter("count > 1").isEmpty():
        return False
    return edges.join(edges.select(F.col("node").alias("root")), "root", "left_semi").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("node", F.col("root").alias("other")).union(edges.select("root", "node"))
    smallest = both.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("low"))
    return (
        both.filter(F.col("other") > F.col("node"))
        .join(smallest, "node")
        .select(F.col("other").alias("node"), F.col("low").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("node").agg(F.min("root").alias("low"))
    joined = edges.join(smallest, "node")
    return (
        joined.select(F.col("root").alias("node"), F.col("low").alias("root"))
        .filter(F.col("node") != F.col("root"))
        .union(smallest)
        .distinct()
    )
