"""Exact running totals over a sorted order without a single-partition window.

Rows are cut into ranges of the order key by sketch quantiles; each range
gets the total of all ranges before it from a small table (one row per range),
and the running total inside a range comes from a window partitioned by the
range.  The ranges are sized so that no partition of the window holds more
than a bounded share of the rows.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.session import materialize

RANGES = 256
# rows per range aimed at when the data is large: the window of one range stays bounded
ROWS_PER_RANGE = 1_000_000


def with_ranges(df: DataFrame, key: str, name: str, ranges: int | None = None) -> DataFrame:
    """Add ``name``, the number of the range that the numeric column ``key`` lies in; later ranges have larger keys."""
    if ranges is None:
        ranges = max(RANGES, df.count() // ROWS_PER_RANGE + 1)
    probs = [i / ranges for i in range(1, ranges)]
    qs = df.agg(F.percentile_approx(key, probs, 10 * ranges).alias("q")).first()["q"] or [0.0]
    # ranges are closed on the left: a key equal to a split starts the next range
    splits = [-float("inf"), *sorted({float(q) for q in qs}), float("inf")]
    return Bucketizer(splits=splits, inputCol=key, outputCol=name, handleInvalid="keep").transform(df)


def running_totals(df: DataFrame, part_col: str, order_col: str, value_cols: list[str], descending: bool = True,
                   ranges: int | None = None) -> DataFrame:
    """Add ``cum_<value>``: the sum of ``value`` over rows of the same part at or before each row.

    "Before" follows ``order_col`` (descending by default); rows with equal
    order values must already be aggregated into one row.
    """
    key = F.col(order_col) * (-1.0 if descending else 1.0)
    ranged = with_ranges(df.withColumn("_key", key.cast("double")), "_key", "_range", ranges)
    totals = ranged.groupBy(part_col, "_range").agg(*[F.sum(v).alias(f"_t_{v}") for v in value_cols])
    before = Window.partitionBy(part_col).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        part_col, "_range", *[F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_o_{v}") for v in value_cols]
    )
    inside = Window.partitionBy(part_col, "_range").orderBy("_key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # offsets has one row per part and range: small, broadcast
    joined = ranged.join(F.broadcast(offsets), [part_col, "_range"])
    return joined.select(
        *df.columns, *[(F.col(f"_o_{v}") + F.sum(v).over(inside)).alias(f"cum_{v}") for v in value_cols]
    )


def with_rank(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add ``name``, each row's place from 1 in the given order, which must tell all rows apart.

    The rows are sorted into ranges of about equal size, however many share their first key; a small table has the rows before each range.
    """
    spark = df.sparkSession
    dealt = materialize(spark, df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranked")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("_range").agg(F.count("*").alias("_n"))
    offsets = sizes.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    # one row per range
    return dealt.join(F.broadcast(offsets), "_range").select(*df.columns, (F.col("_before") + inside).alias(name))
