"""Connected components of a graph whose links form a distributed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import written


def _are_stars(links: DataFrame) -> bool:
    """Whether every node links to one other node at most, and no node that is linked to has a link of its own."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("into")).union(
        links.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into")).where("out + into > 1").isEmpty()


def _toward_smallest(links: DataFrame) -> DataFrame:
    """Links (a, b) replaced by links from each end to the smallest neighbour of the other.

    For every node, each larger neighbour is linked to the node's smallest
    neighbour (or itself). Then every node's smaller neighbours are linked the
    same way. Both steps keep the components and flatten them toward stars.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    large = written(both.join(written(least, "component-minima"), "a").where("b > a")
                    .select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct(), "component-links")
    least = written(large.groupBy("a").agg(F.min("b").alias("m")), "component-minima")
    small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
    return written(small.union(least.select("a", F.col("m").alias("b"))).distinct(), "component-links")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Each round is a few joins and aggregations over the remaining links; the
    number of rounds grows with the logarithm of the longest chain. Links that
    already lead from every node to its smallest need none. No links give an
    empty table.
    """
    links = written(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "component-links")
    while not _are_stars(links):
        links = _toward_smallest(links)
    members = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.union(links.select("b", "b").distinct())
