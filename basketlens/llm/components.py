"""Connected components of a graph of any size, by alternating large-star and small-star steps
(Kiveris et al., Connected Components in MapReduce and Beyond, 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.session import materialize


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for all nodes but those smallest ones.

    ``links`` has columns ``a`` and ``b``.  Every step replaces links by links to the smallest
    neighbour, so that no step makes more links than there were, however dense the groups are.
    """
    pairs = materialize(spark, links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                        .where("high > low").distinct(), "links")
    before = None
    while (state := _state(pairs)) != before:
        before = state
        pairs = materialize(spark, _small_star(_large_star(pairs)), "stars")
    return pairs.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _state(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def _large_star(pairs: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to the smallest of it and its neighbours."""
    both = pairs.select(F.col("high").alias("node"), F.col("low").alias("other")).union(pairs.select("low", "high"))
    roots = both.groupBy("node").agg(F.min("other").alias("other")).select("node", F.least("node", "other").alias("root"))
    larger = pairs.select(F.col("low").alias("node"), "high")
    return larger.join(roots, "node").select("high", F.col("root").alias("low")).distinct()


def _small_star(pairs: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of these."""
    roots = pairs.groupBy("high").agg(F.min("low").alias("root"))
    moved = pairs.join(roots, "high").where("low > root").select(F.col("low").alias("high"), F.col("root").alias("low"))
    return moved.union(roots.select("high", "root")).distinct()
