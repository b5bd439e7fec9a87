"""Line cleaning: repeated loads once, outlier trims, positive revenue, quantity floor.

The rules, in order (each quantile sees the result of the step before it):

1. lines repeated with the same ``line_id`` count once;
2. ``q1`` = type-1 quantile 0.999 of revenue over all lines; keep revenue < q1;
3. keep revenue > 0;
4. ``q2`` = type-1 quantile 0.999 of quantity over the lines kept so far; keep quantity < q2;
5. a quantity below 1 becomes 1.

Lines equal to a threshold go (strict ``<``).  The period calendar (first and
last purchase day per period) is taken from all input lines, before any rule.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.columns import date_from_code, day_number
from basketlens.operators.quantiles import discrete_quantile

TRIM_PROBABILITY = 0.999
#: Lines that one task compares for repeats, some 50 MB in memory.
LINES_A_TASK = 250_000

REVENUE = "revenue_after_discount_incl_vat"
QUANTITY = "quantity_sold"


def dedupe_lines(lines: DataFrame) -> DataFrame:
    """Keep one row per line_id (repeated loads of a line are copies).

    The shuffle is on line_id, which spreads evenly even when one customer
    code (a shop's counter card) holds a large share of the lines.  It comes
    first, in as many parts as the lines need: a task then compares
    ``LINES_A_TASK`` lines in memory, however many there are in all.
    """
    parts = -(-lines.count() // LINES_A_TASK)
    return lines.repartition(max(1, parts), "line_id").dropDuplicates(["line_id"])


def period_calendar(lines: DataFrame) -> DataFrame:
    """First and last purchase day of every period present in ``lines``."""
    d = date_from_code(F.col("date_code"))
    return (
        lines.filter(F.col("period_code").isNotNull())
        .groupBy("period_code")
        .agg(F.min(d).alias("first_date"), F.max(d).alias("last_date"))
        .withColumn("last_day_number", day_number(F.col("last_date")))
    )


@dataclass
class TrimResult:
    """Thresholds of the two trims and the line counts they were taken over."""

    revenue_threshold: float | None
    revenue_lines: int
    quantity_threshold: float | None
    quantity_lines: int


def trim_thresholds(lines: DataFrame, p: float = TRIM_PROBABILITY) -> TrimResult:
    """Exact type-1 trim thresholds on deduplicated lines (two small driver scalars)."""
    q1, n1 = discrete_quantile(lines, REVENUE, p)
    if q1 is None:
        return TrimResult(None, n1, None, 0)
    kept = revenue_filtered(lines, q1)
    q2, n2 = discrete_quantile(kept, QUANTITY, p)
    return TrimResult(q1, n1, q2, n2)


def revenue_filtered(lines: DataFrame, q1) -> DataFrame:
    """Lines below the revenue threshold and with positive revenue."""
    rev = F.col(REVENUE)
    return lines.filter((rev < F.lit(q1)) & (rev > 0))


def trimmed_lines(lines: DataFrame, trims: TrimResult) -> DataFrame:
    """Lines after both trims and the positive filter, quantity not yet floored."""
    if trims.revenue_threshold is None or trims.quantity_threshold is None:
        return lines.limit(0)
    return revenue_filtered(lines, trims.revenue_threshold).filter(
        F.col(QUANTITY) < F.lit(trims.quantity_threshold)
    )


def floor_quantity(lines: DataFrame) -> DataFrame:
    """A quantity below 1 (goods sold by weight) counts as one unit."""
    q = F.col(QUANTITY)
    return lines.withColumn(QUANTITY, F.when(q < 1, F.lit(1.0)).otherwise(q))
