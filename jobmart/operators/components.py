"""Connected components of a link table, by joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored


def _is_forest_of_stars(links: DataFrame) -> bool:
    """Whether every child has one parent and no parent is a child."""
    ends = links.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("root")),
                                          F.struct(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("root")))).alias("e"))
    nodes = ends.groupBy("e.node").agg(F.sum("e.up").alias("up"), F.max("e.root").alias("root"))
    return nodes.where((F.col("up") > 1) | ((F.col("up") == 1) & (F.col("root") == 1))).isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b) that is not its component's smallest.

    Nodes may be of any type that can be ordered. Large-star and small-star steps alternate
    until every node hangs on the smallest of its component. Links are stored in the shared
    folder after each round, so a lost executor costs one round at most. The number of rounds
    grows with the logarithm of the longest path.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while not _is_forest_of_stars(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stored(small.unionByName(least.withColumnRenamed("m", "b")).distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
