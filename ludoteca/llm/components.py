"""Connected components of a graph by alternating large-star and small-star rounds.

Each round is a minimum per node and a join back, so no component is gathered in one task,
and the number of rounds grows with the logarithm of the longest path. Edges that already form
stars, as most near copies do, need no round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludoteca.llm.skew import spread_join
from ludoteca.session import stored


def _lowest_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the lowest one around that node."""
    both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    return (spread_join(both, _lowest_neighbour(both), "node", "other", "inner")
            .filter("other > node")
            .select(F.col("other").alias("node"), F.col("low").alias("other")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the lowest of them."""
    low = _lowest_neighbour(edges)
    return (spread_join(edges, low, "node", "other", "inner")
            .select(F.col("other").alias("node"), F.col("low").alias("other")).filter("node != other")
            .unionByName(low.select("node", F.col("low").alias("other"))).distinct())


def _are_stars(edges: DataFrame) -> bool:
    """Whether each node hangs on one other node, which hangs on none: nothing is left to do."""
    ends = edges.select(F.col("node").alias("at"), F.lit(1).alias("up")).unionByName(
        edges.select(F.col("other").alias("at"), F.lit(0).alias("up")))
    return not ends.groupBy("at").agg(F.sum("up").alias("ups"), F.min("up").alias("least")).filter("ups > least").count()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, root) for every node of an edge, root being its component's smallest node.

    Rows with a NULL end and loops link nothing; a node that has only those is not returned,
    and no edges give no rows.
    """
    edges = stored(
        edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
        .filter("node != other").distinct())
    while not _are_stars(edges):
        edges = stored(_small_star(_large_star(edges)))
    return edges.select("node", F.col("other").alias("root")).unionByName(
        edges.select(F.col("other").alias("node"), F.col("other").alias("root")).distinct())
