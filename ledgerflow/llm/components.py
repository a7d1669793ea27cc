"""Connected components of an edge table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.storage import settle


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a, b) with the smallest node it reaches.

    Returns (node, component); nodes of self-loops and null ends are left out.
    Every step points edges at smaller nodes, once among larger neighbours and
    once among smaller ones, until each component is a star around its
    smallest node.  Steps grow with the logarithm of the longest path.  A node
    with very many neighbours only adds rows to a join, never a list in memory.
    """
    stars = settle(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = settle(larger.distinct())
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(low, "a").select(F.explode(F.array(F.struct("a", "low"), F.struct(F.col("b").alias("a"), "low"))).alias("e"))
        stars = settle(smaller.select("e.a", F.col("e.low").alias("b")).where("a <> b").distinct())
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = now
