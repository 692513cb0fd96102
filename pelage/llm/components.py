"""Connected components of a table of links, without gathering any node's neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pelage.llm.common import stored


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of each node to the smallest of them: the larger neighbours, or the others and the node."""
    both = edges.union(edges.select("b", "a")) if larger else edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("node"), F.least("a", "low").alias("low"))
    joined = both.join(least, F.col("a") == F.col("node"))
    if larger:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    return joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
        least.select(F.col("node").alias("a"), F.col("low").alias("b"))).where("a <> b").distinct()


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked with, for every node of ``edges(a, b)`` but the roots.

    Large-star and small-star steps alternate until nothing changes; their
    number grows with the logarithm of the longest chain.
    """
    edges = stored(edges.where("a <> b").select("a", "b").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        edges = stored(_star(_star(edges, True), False), "links")
