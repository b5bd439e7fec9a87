"""Exact trim thresholds of a growing line store without scanning the store.

The trims are upper-tail order statistics: the revenue threshold is the
k-th largest valid revenue with k = n - ceil(0.999 n) + 1, about 0.1 % of
the lines, and the quantity threshold is the same statistic over the lines
the revenue trim keeps.  A tail table holds every stored line whose revenue
is at least ``revenue_bound`` or whose quantity is at least
``quantity_bound``; the bounds are chosen so that the tail holds about
``TAIL_MARGIN`` times the lines above each threshold.

The store only grows (a line_id is stored once), so the counts the ranks
need are sums over batches: valid revenues, positive-revenue lines with a
valid quantity, and tail lines above the revenue bound.  While the tail
still reaches both ranks, each batch appends its tail lines and reads only
the tail; when it does not, the thresholds are taken from the store once
and the tail is rebuilt with new bounds.  Either way the thresholds are
exact.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.operators.cleaning import QUANTITY, REVENUE, TRIM_PROBABILITY, TrimResult, revenue_filtered, trim_thresholds
from basketlens.operators.quantiles import discrete_rank, order_statistics

# the tail holds about this many times the lines above each threshold when it is rebuilt
TAIL_MARGIN = 2.0
# rank error of the sketch that places the bounds (the bounds need not be exact)
BOUND_ACCURACY = 10_000


@dataclass
class TailCounts:
    """Additive counts over stored lines."""

    revenue_valid: int
    positive_with_quantity: int
    tail_revenue: int

    def __add__(self, other: "TailCounts") -> "TailCounts":
        return TailCounts(self.revenue_valid + other.revenue_valid,
                          self.positive_with_quantity + other.positive_with_quantity,
                          self.tail_revenue + other.tail_revenue)


def _valid(name: str) -> Column:
    c = F.col(name)
    return c.isNotNull() & ~F.isnan(c)


def _at_least(name: str, bound) -> Column:
    return _valid(name) & (F.col(name) >= F.lit(bound)) if bound is not None else F.lit(False)


def in_tail(revenue_bound, quantity_bound) -> Column:
    """True for a line the tail must hold under the given bounds."""
    return _at_least(REVENUE, revenue_bound) | _at_least(QUANTITY, quantity_bound)


def count_columns(revenue_bound) -> list[Column]:
    """Aggregates of the additive counts; sum them over any grouping to get ``TailCounts``."""
    return [
        F.count_if(_valid(REVENUE)).alias("revenue_valid"),
        F.count_if(_valid(REVENUE) & (F.col(REVENUE) > 0) & _valid(QUANTITY)).alias("positive_with_quantity"),
        F.count_if(_at_least(REVENUE, revenue_bound)).alias("tail_revenue"),
    ]


def counts_of(rows) -> TailCounts:
    """Sum the ``count_columns`` of collected rows."""
    total = TailCounts(0, 0, 0)
    for r in rows:
        total = total + TailCounts(r["revenue_valid"] or 0, r["positive_with_quantity"] or 0, r["tail_revenue"] or 0)
    return total


def _upper(values: DataFrame, column: str, k: int, n: int):
    """The k-th largest of ``n`` values of ``column``."""
    rank = n - k + 1
    return order_statistics(values, column, [rank])[rank]


def thresholds_from_tail(tail: DataFrame, counts: TailCounts, revenue_bound, quantity_bound,
                         p: float = TRIM_PROBABILITY) -> TrimResult | None:
    """Exact trims from the tail, or None when the tail does not reach a rank."""
    n1 = counts.revenue_valid
    if n1 == 0:
        return TrimResult(None, 0, None, 0)
    k1 = n1 - discrete_rank(p, n1) + 1
    if revenue_bound is None or counts.tail_revenue < k1:
        return None
    q1 = _upper(tail.filter(_at_least(REVENUE, revenue_bound)), REVENUE, k1, counts.tail_revenue)
    rev = F.col(REVENUE)
    kept = (rev > 0) & (rev < F.lit(q1))
    # every line at or above q1 lies in the tail, since q1 >= revenue_bound
    split = tail.agg(
        F.count_if(_at_least(REVENUE, q1) & (rev > 0) & _valid(QUANTITY)).alias("above"),
        F.count_if(kept & _at_least(QUANTITY, quantity_bound)).alias("tail_quantity"),
    ).first()
    n2 = counts.positive_with_quantity - split["above"]
    if n2 == 0:
        return TrimResult(q1, n1, None, 0)
    k2 = n2 - discrete_rank(p, n2) + 1
    if quantity_bound is None or split["tail_quantity"] < k2:
        return None
    q2 = _upper(tail.filter(kept & _at_least(QUANTITY, quantity_bound)), QUANTITY, k2, split["tail_quantity"])
    return TrimResult(q1, n1, q2, n2)


def rebuild_bounds(lines: DataFrame, p: float = TRIM_PROBABILITY):
    """Exact trims over ``lines`` and tail bounds for them: ``(trims, revenue_bound, quantity_bound, counts)``.

    ``counts.tail_revenue`` is left 0; the caller counts the tail it writes.
    """
    trims = trim_thresholds(lines, p)
    deep = max(0.0, 1.0 - TAIL_MARGIN * (1.0 - p))
    first = lines.agg(
        F.percentile_approx(F.when(_valid(REVENUE), F.col(REVENUE)), deep, BOUND_ACCURACY).alias("b"),
        *count_columns(None),
    ).first()
    counts = counts_of([first])
    revenue_bound = quantity_bound = None
    if trims.revenue_threshold is not None:
        revenue_bound = min(first["b"], trims.revenue_threshold)
    if trims.quantity_threshold is not None:
        kept = revenue_filtered(lines, trims.revenue_threshold)
        b = kept.agg(F.percentile_approx(F.when(_valid(QUANTITY), F.col(QUANTITY)), deep, BOUND_ACCURACY)).first()[0]
        quantity_bound = min(b, trims.quantity_threshold)
    return trims, revenue_bound, quantity_bound, counts
