"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialized


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _to_least_of_all(edges: DataFrame) -> DataFrame:
    """Each neighbour above a node is linked to the least node among the node and its neighbours."""
    near = _both_ways(edges)
    least = near.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    return near.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _to_least_below(edges: DataFrame) -> DataFrame:
    """Each node, and its neighbours below it, are linked to the least of those neighbours."""
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u > v")
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    moved = down.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v"))).where("u > v").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node that is not the least of its component.

    `edges` has long columns u and v.  The two steps alternate until the
    edges form stars around the least node of each component.  Every step is
    a grouped minimum and a join, so a node with very many neighbours is
    never gathered in one place; the number of rounds grows with the
    logarithm of the longest path.
    """
    mark = [F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))]
    now = materialized(edges.where("u <> v").select("u", "v").distinct())
    seen = None
    while True:
        state = tuple(now.agg(*mark).first())
        if state == seen or state[0] == 0:
            return now.select(F.greatest("u", "v").alias("node"), F.least("u", "v").alias("root"))
        seen = state
        now = materialized(_to_least_below(_to_least_of_all(now)))
