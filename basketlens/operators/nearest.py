"""Nearest-neighbour join on one number, in both directions, without comparing all pairs.

Rows with equal values share their match, so they are summed first, and of equal controls only the one with
the smallest id can match.  The values are cut into ranges.  Inside a range, windows carry the last and the next
control along; a range without a nearer one takes it from a small table of the ranges' outermost controls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.operators.running import with_ranges


def nearest_by_value(rows: DataFrame, controls: DataFrame, parts: list[str], value: str, id_col: str, measures: list[str],
                     ranges: int | None = None) -> DataFrame:
    """For each value of ``rows`` within its part: the control with the closest value, on a tie the one with the smallest id.

    Returns the part columns, ``value``, ``n`` (rows with it), the sums of their ``measures``, ``match_id``, ``gap`` (distance) and
    ``match_<measure>``.  Rows and controls without a value match nothing; so do rows of parts without a control.
    """
    asked = rows.where(F.col(value).isNotNull()).groupBy(*parts, value).agg(F.count("*").alias("n"), *[F.sum(m).alias(m) for m in measures])
    control = F.struct(F.col(id_col).alias("id"), F.col(value).alias("value"), *[F.col(m) for m in measures])
    offered = controls.where(F.col(value).isNotNull()).groupBy(*parts, value).agg(F.min_by(control, id_col).alias("control"))
    both = with_ranges(asked.join(offered, [*parts, value], "full").withColumn("_key", F.col(value).cast("double")), "_key", "_range", ranges)

    inside = Window.partitionBy(*parts, "_range").orderBy(value)
    upto, onward = inside.rowsBetween(Window.unboundedPreceding, 0), inside.rowsBetween(0, Window.unboundedFollowing)
    placed = both.withColumns({"_below": F.last("control", True).over(upto), "_above": F.first("control", True).over(onward)})
    # one row per part and range, each with its outermost controls
    ends = both.where("control is not null").groupBy(*parts, "_range").agg(F.max_by("control", value).alias("high"), F.min_by("control", value).alias("low"))
    every = both.select(*parts, "_range").distinct().join(ends, [*parts, "_range"], "left")
    across = Window.partitionBy(*parts).orderBy("_range")
    outer = every.select(*parts, "_range", F.last("high", True).over(across.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
                         F.first("low", True).over(across.rowsBetween(1, Window.unboundedFollowing)).alias("_after"))
    found = placed.where("n is not null").join(outer, [*parts, "_range"])
    below, above = F.coalesce("_below", "_before"), F.coalesce("_above", "_after")
    near = F.array_min(F.filter(F.array(*[F.struct(F.abs(F.col(value) - c["value"]).alias("gap"), c["id"].alias("id"), c.alias("control")) for c in (below, above)]),
                                lambda c: c["id"].isNotNull()))
    return found.withColumn("_near", near).where("_near is not null").select(
        *parts, value, "n", *measures, F.col("_near.id").alias("match_id"), F.col("_near.gap").alias("gap"),
        *[F.col("_near.control").getField(m).alias(f"match_{m}") for m in measures])
