"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopvalue.session import checkpoint


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node it is next to."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _flatten(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them (a > b)."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return least.select("a", F.col("least").alias("b")).union(moved).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has columns ``a`` and ``b``; the result has ``node`` and
    ``component``.  Links are rewired to ever smaller nodes until each
    component is a star, which takes a number of rounds that grows with the
    logarithm of its size.  Every round is one stored table; a node with very
    many links costs a sum, not a group.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        links = checkpoint(_flatten(_towards_smallest(links)))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        before = now
