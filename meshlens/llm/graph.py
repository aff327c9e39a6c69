"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from meshlens.llm.common import saved


def _to_minimum(edges: DataFrame) -> DataFrame:
    """For each node ``a`` with neighbours ``b``, edges from all of them to the
    smallest node among them and ``a``.  Counts are combined before the
    shuffle, and a node of many neighbours is a skewed join, not one group."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = edges.join(least, "a")
    return joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b"))).filter("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """The component of each node of ``edges`` (a, b long): node, component (its
    smallest node).  Nodes without a neighbour, self loops included, are left out.

    Rounds alternate between larger and smaller neighbours, so that the rounds
    needed grow with the logarithm of the longest chain."""
    now = saved(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct(), "edges")
    state = _fingerprint(now)
    while True:
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a != b").distinct()
        now = saved(_to_minimum(larger), "edges")
        if state == (state := _fingerprint(now)):
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select("b", "b").distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
