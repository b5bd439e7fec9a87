"""Exact order statistics and quantiles, by one method at every size.

A rank is found by narrowing the interval that it lies in.  Each pass over the data
counts exactly how many values lie below, at and inside an interval, and takes a quantile
sketch of those inside.  The sketch names two values close around the rank, about
``GRID``-fold fewer values apart, and the next pass counts these.  A sketch of few values holds
each of them, so the search ends there.  A million values take two passes, a trillion four.  All
groups and ranks share the passes, and only the sketch values and counts reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from fractions import Fraction
from functools import reduce
from operator import and_
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Evenly spaced ranks that a sketch is asked for; its rank error is a tenth of their distance.
GRID = 2000
#: Sketches work with doubles, which hold whole numbers up to this one exactly.
EXACT_DOUBLES = 2 ** 53


class Interval(NamedTuple):
    """The values between two others (None: no bound)."""

    low: Any = None
    high: Any = None


class Counts(NamedTuple):
    """Numbers of values below an interval's lower bound, at it, inside the interval and at its upper bound, and a sketch of those inside."""

    below: int
    at_low: int
    inside: int
    at_high: int
    lowest: Any
    highest: Any
    steps: list


def _valid(column: Column) -> Column:
    return column.isNotNull() & ~F.isnan(column.cast("double"))


def value_column(df: DataFrame, column: str, group_cols: list[str] | None = None) -> DataFrame:
    """The group columns and ``v``, the non-null, non-NaN values of ``column``."""
    return df.select(*(group_cols or []), F.col(column).alias("v")).filter(_valid(F.col("v")))


def _beside(values: DataFrame, group_cols: list[str], names: list[str], arrays: dict[tuple, tuple]) -> DataFrame:
    """``values`` of the groups in ``arrays`` with their group's arrays as columns (one broadcast row per group)."""
    kind = values.schema["v"].dataType
    if not group_cols:
        literals = [F.array(*[F.lit(x).cast(kind) for x in a]) for a in arrays[()]]
        return values.select("v", *[a.alias(n) for n, a in zip(names, literals, strict=True)])
    keys = [f"{c}_of_arrays" for c in group_cols]
    schema = T.StructType([T.StructField(k, values.schema[c].dataType) for k, c in zip(keys, group_cols, strict=True)]
                          + [T.StructField(n, T.ArrayType(kind)) for n in names])
    table = values.sparkSession.createDataFrame([(*g, *a) for g, a in arrays.items()], schema)
    same = reduce(and_, [values[c].eqNullSafe(table[k]) for k, c in zip(keys, group_cols, strict=True)])
    return values.join(F.broadcast(table), same).drop(*keys)


def _counted(values: DataFrame, group_cols: list[str], intervals: dict[tuple, list[Interval]] | None, grid: int) -> dict[tuple, list[Counts]]:
    """Count and sketch the intervals of every group in one pass; None: all values of every group."""
    if intervals is None:
        most, bounded = 1, values.withColumns({end: F.array(F.lit(None).cast(values.schema["v"].dataType)) for end in ("low", "high")})
    else:
        most = max(map(len, intervals.values()))
        bounded = _beside(values, group_cols, ["low", "high"], {g: ([i.low for i in of], [i.high for i in of]) for g, of in intervals.items()})
    steps = F.expr(f"array({', '.join(f'{i / grid!r}D' for i in range(grid + 1))})")
    v, aggs = F.col("v"), []
    for i in range(most):
        low, high = F.get("low", F.lit(i)), F.get("high", F.lit(i))
        x = F.when((F.size("low") > i) & (low.isNull() | (v > low)) & (high.isNull() | (v < high)), v)
        found = [F.count_if(v < low), F.count_if(v == low), F.count(x), F.count_if((v == high) & (low.isNull() | (v > low))), F.min(x), F.max(x),
                 F.percentile_approx(x, steps, 10 * grid)]
        aggs += [f.alias(f"{name}{i}") for f, name in zip(found, Counts._fields, strict=True)]
    rows = bounded.groupBy(*group_cols).agg(*aggs).collect()
    return {tuple(r[c] for c in group_cols): [Counts(*[r[f"{name}{i}"] for name in Counts._fields])
                                              for i in range(1 if intervals is None else len(intervals[tuple(r[c] for c in group_cols)]))] for r in rows}


class Search(NamedTuple):
    """A rank's value lies in ``outer``; ``inner`` is the part of it that is counted next."""

    outer: Interval
    inner: Interval


def _narrowed(rank: int, search: Search, counts: Counts, grid: int) -> tuple[Any, Search | None]:
    """The value at ``rank`` and None, or None and a search among fewer values."""
    low, high = search.inner
    upto = counts.below + counts.at_low
    if rank <= counts.below:
        return None, Search(*[Interval(search.outer.low, low)] * 2)
    if rank <= upto:
        return low, None
    if rank > upto + counts.inside + counts.at_high:
        return None, Search(*[Interval(high, search.outer.high)] * 2)
    if rank > upto + counts.inside:
        return high, None
    place = rank - upto
    if place in (1, counts.inside):
        return counts.lowest if place == 1 else counts.highest, None
    if 2 * counts.inside <= grid and (isinstance(counts.lowest, float) or max(-counts.lowest, counts.highest) <= EXACT_DOUBLES):
        # every value has two steps at least: the one asked for is well inside the rank
        return counts.steps[round((place - 0.5) * grid / counts.inside)], None
    at = place * grid // counts.inside
    # whole numbers beyond the doubles' may be rounded out of the interval
    near = [min(max(counts.steps[i], counts.lowest), counts.highest) for i in (max(0, at - 1), min(at + 2, grid))]
    return None, Search(search.inner, Interval(*near))


def _select(values: DataFrame, group_cols: list[str], ranks: Callable[[int], set[int]], grid: int) -> tuple[dict[tuple, dict], dict[tuple, int]]:
    """The values of every group at the 1-based ascending ranks that ``ranks`` names for its number of values, and that number."""
    counted = _counted(values, group_cols, None, grid)
    sizes = {g: of[0].inside for g, of in counted.items() if of[0].inside}
    everything = Search(Interval(), Interval())
    intervals = {g: [everything.inner] for g in sizes}
    open_ = {g: {r: everything for r in ranks(n) if 1 <= r <= n} for g, n in sizes.items()}
    found: dict[tuple, dict] = {g: {} for g in sizes}
    while True:
        still: dict[tuple, dict] = {}
        for g, searches in open_.items():
            for rank, search in searches.items():
                value, narrower = _narrowed(rank, search, counted[g][intervals[g].index(search.inner)], grid)
                if narrower is None:
                    found[g][rank] = value
                else:
                    still.setdefault(g, {})[rank] = narrower
        if not still:
            return found, sizes
        open_ = still
        intervals = {g: list(dict.fromkeys(search.inner for search in searches.values())) for g, searches in open_.items()}
        counted = _counted(values, group_cols, intervals, grid)


def order_statistics(df: DataFrame, column: str, ranks: list[int], grid: int = GRID) -> dict:
    """Exact values at 1-based ascending ranks of the non-null values of ``column``; ranks beyond them are left out."""
    return _select(value_column(df, column), [], lambda n: set(ranks), grid)[0].get((), {})


def discrete_rank(p, n: int) -> int:
    """Rank of the type-1 quantile: the smallest k with k/n >= p."""
    return max(1, math.ceil(Fraction(str(p)) * n))


def discrete_quantile(df: DataFrame, column: str, p, grid: int = GRID):
    """Type-1 quantile: the smallest value v with at least p of the values <= v.

    Returns ``(value, n)``; value is None when no value is present.
    """
    found, sizes = _select(value_column(df, column), [], lambda n: {discrete_rank(p, n)}, grid)
    return (*found[()].values(), sizes[()]) if sizes else (None, 0)


def interpolated_quantiles(df: DataFrame, column: str, probabilities, grid: int = GRID) -> dict:
    """Type-7 quantiles: position 1 + (n - 1)p of the sorted values, interpolated linearly.

    Returns ``{p: value}``, values None when the column has no value.
    """
    return grouped_interpolated_quantiles(df, [], column, probabilities, grid).get((), dict.fromkeys(probabilities))


def grouped_interpolated_quantiles(df: DataFrame, group_cols: list[str], column: str, probabilities, grid: int = GRID) -> dict:
    """Type-7 quantiles of ``column`` within each group: ``{group tuple: {p: value}}``.

    Meant for few groups, such as the columns of a table: each has a row of
    sketch values on the driver.  Groups without a value are absent.
    """
    def places(n: int) -> dict:
        return {p: (n - 1) * Fraction(str(p)) + 1 for p in probabilities}

    found, sizes = _select(value_column(df, column, group_cols), group_cols,
                           lambda n: {r for place in places(n).values() for r in (math.floor(place), math.ceil(place))}, grid)

    def between(at: dict, place: Fraction) -> float:
        low, high = float(at[math.floor(place)]), float(at[math.ceil(place)])
        return low if low == high else low + float(place - math.floor(place)) * (high - low)

    return {g: {p: between(found[g], place) for p, place in places(n).items()} for g, n in sizes.items()}
