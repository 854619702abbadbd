"""Connected components of a graph given as a table of links.

Every round gives each node the smallest neighbour it knows and links its other neighbours to that one, first among
larger neighbours and then among smaller ones, until nothing changes. Each component ends as a star around its
smallest node after a number of rounds that grows with the logarithm of its size. Rounds use joins and minimums
only, so no task ever holds the neighbours of one node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuewise.llm.texts import stored


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    ways = _both_ways(links)
    least = ways.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    moved = ways.where(F.col("b") > F.col("a")).join(least, "a")
    return moved.select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where(F.col("b") != F.col("least"))
    return moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (columns a, b); a component is named by its smallest node.

    A link from a node to itself and nulls are left out.
    """
    stars = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        sums = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if sums == before or sums[0] == 0:
            break
        before = sums
        stars = stored(_small_star(_large_star(stars)))
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
