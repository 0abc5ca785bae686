"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.session import materialize


def components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component``, the smallest node that it is connected with.

    ``edges`` has the long columns ``a`` and ``b``. Nodes that no edge between
    different nodes touches are left out. Every round links each node's larger
    neighbours, then its smaller ones, to the smallest node beside it, until
    only stars are left; the number of rounds grows with the logarithm of the
    longest path. Minima are formed before the shuffle and stored before they
    are joined, so that Spark can split the rows of a node with very many
    neighbours among tasks.
    """
    edges = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct())
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("low"))
        lowest = materialize(lowest)
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = materialize(larger.distinct())
        lowest = materialize(larger.groupBy("a").agg(F.min("b").alias("low")))
        smaller = larger.join(lowest, "a").select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        edges = materialize(smaller.select("e.*").where("a <> b").distinct())
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
