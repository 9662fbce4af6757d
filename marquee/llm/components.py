"""Connected components of an edge table, by alternating stars.

Each round links every node to the smallest node among its neighbours, so the
number of rounds grows with the logarithm of the longest chain.  A hub's
neighbours are never gathered: minima are aggregated and joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import staged


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def _settled(stars: DataFrame) -> bool:
    """Whether every node points to one root and no root points any further."""
    roles = stars.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        stars.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    moving = roles.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1 and up > 0")
    return moving.count() == 0


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``(a, b)`` edges that is not the smallest of its component."""
    stars = staged(_small_star(edges), "stars")
    while not _settled(stars):
        stars = staged(_small_star(_large_star(stars)), "stars")
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
