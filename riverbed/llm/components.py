"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.session import checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``id, component`` for every vertex of ``a, b`` edges; a component's name is its smallest id.

    Each round points every vertex at the smallest vertex it knows, first from its larger
    neighbours, then from its smaller ones, until nothing changes. The number of rounds grows with
    the logarithm of the longest chain. Minima are taken before the shuffle, so a vertex with very
    many edges costs one row per task.
    """
    checkpoint_dir(edges.sparkSession)

    def both_ways(e: DataFrame) -> DataFrame:
        return e.union(e.select(F.col("b").alias("a"), F.col("a").alias("b")))

    def state(e: DataFrame):
        return e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges = (edges.select("a", "b").where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    seen = state(edges)
    while seen[0]:
        all_edges = both_ways(edges)
        least = all_edges.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = (all_edges.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(least.where("least < a").select("a", F.col("least").alias("b"))).distinct())
        small_least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(small_least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(small_least.select("a", F.col("least").alias("b"))))
        edges = small.where("a <> b").distinct().checkpoint()
        now = state(edges)
        if now == seen:
            break
        seen = now
    return (edges.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component"))
            .union(edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()))
