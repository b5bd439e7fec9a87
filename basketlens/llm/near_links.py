"""Links between 64-bit fingerprints that share a bucket and differ in a few bits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.llm.components import connected_components
from basketlens.session import materialize

#: Buckets of up to this many fingerprints are compared pair by pair, larger ones by midpoints.
PAIRWISE = 48


def links_in_buckets(keyed: DataFrame, max_bits: int) -> DataFrame:
    """``a`` and ``b``: links that connect all fingerprints which share a ``key`` and differ in up to ``max_bits`` (1 or 2).

    ``keyed`` has columns ``key`` and ``print``, distinct fingerprints in each bucket.  Large buckets
    would give a number of pairs that grows with their square.  There, every fingerprint is put to
    all points one bit away, and those that meet at a point, 65 at most, are linked to the smallest:
    two fingerprints meet if and only if they differ in two bits or fewer.  For one bit, they meet
    where that bit is left out.
    """
    sized = keyed.withColumn("n", F.count("*").over(Window.partitionBy("key"))).where("n > 1")
    pairs = (
        sized.where(F.col("n") <= PAIRWISE)
        .groupBy("key").agg(F.collect_list("print").alias("prints"))
        .select(F.explode("prints").alias("a"), "prints")
        .select("a", F.explode(F.expr(f"filter(prints, b -> b > a and bit_count(a ^ b) <= {max_bits})")).alias("b"))
    )
    flips = "transform(sequence(0, 63), i -> named_struct('left_out', {}, 'point', {}))"
    if max_bits == 2:
        points = f"concat(array(named_struct('left_out', -1, 'point', print)), {flips.format('-1', 'print ^ shiftleft(1L, i)')})"
    else:
        points = flips.format("i", "print | shiftleft(1L, i)")
    met = (
        sized.where(F.col("n") > PAIRWISE).select("print").distinct()
        .select("print", F.explode(F.expr(points)).alias("meeting"))
        .select(F.min("print").over(Window.partitionBy("meeting")).alias("a"), F.col("print").alias("b"))
        .where("a < b")
    )
    return pairs.union(met)


def print_groups(spark: SparkSession, prints: DataFrame, links: DataFrame) -> DataFrame:
    """``print`` and ``component_id``: the smallest doc_id of all documents whose fingerprints are linked to it.

    ``prints`` has a row for each document: ``doc_id`` and ``print``.
    """
    stars = connected_components(spark, links)
    first = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    rooted = first.join(stars, first["print"] == stars["node"], "left").select(
        "print", "first", F.coalesce("component", "print").alias("root"))
    rooted = materialize(spark, rooted, "rooted")
    heads = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return materialize(spark, rooted.join(heads, "root").select("print", "component_id"), "groups")
