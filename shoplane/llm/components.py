"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplane.llm.landing import landed


def only_stars(edges: DataFrame) -> bool:
    """Whether every node hangs on one other node at most, and on none if others hang on it."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("hangs"), F.lit(0).alias("holds"))
    ends = ends.unionByName(edges.select(F.col("b").alias("node"), F.lit(0).alias("hangs"),
                                         F.lit(1).alias("holds")))
    nodes = ends.groupBy("node").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds"))
    return nodes.where("hangs + holds > 1").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """(a, b) links between longs to (a, b) rows that link every node of a component, but for the
    least one, to that least node.

    Each turn hangs the larger neighbours of a node on its least neighbour, then the smaller ones
    (large star and small star), until only stars are left; the number of turns grows with the
    logarithm of the longest chain.
    """
    edges = landed(edges.where("a != b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), "links")
    while not only_stars(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"),
                                                            F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.when(F.col("b") == F.col("m"), F.col("a"))
                                              .otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        edges = landed(small.distinct(), "links")
    return edges
