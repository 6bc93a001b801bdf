"""Connected components of links between rows, in rounds of Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.session import checkpoint_root


def _to_smallest(links: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Ties every node of ``links`` (a, b) to the smallest neighbour of its a."""
    smallest = neighbours.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    return links.join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a > b")


def connected(links: DataFrame) -> DataFrame:
    """node and root (its component's smallest node) of every node of the links (a, b).

    Rounds of large and small stars: each node's larger, then its smaller
    neighbours move to the smallest one, until only stars around the roots are
    left. The number of rounds grows with the logarithm of the longest path.
    Minima are aggregated before the shuffle, and only counts reach Spark's driver.
    """
    checkpoint_root(links.sparkSession)
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    links = links.checkpoint()
    seen = None
    while True:
        state = links.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("h")).first()
        if state == seen:
            break
        seen = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        stars = _to_smallest(both.where("b > a"), both)
        least = stars.groupBy("a").agg(F.min("b").alias("root"))
        small = stars.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a > b")
        links = small.unionByName(least.select("a", F.col("root").alias("b"))).distinct().checkpoint()
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
