"""Customers over time: who keeps buying, and what each segment will spend."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.columns import date_from_code
from basketlens.operators.cleaning import REVENUE
from basketlens.operators.panel import PanelBuild, clean_lines, segment_level
from basketlens.plans.datasets import panel_build
from basketlens.plans.effects import GROUPS
from basketlens.session import output_root, written

DATASETS = ("dataset1", "dataset2", "dataset3")


# ---------------------------------------------------------------- retention

def retention_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each first buying period and status still buy in each later period, and what they spend."""
    return reduce(DataFrame.union, [_retention(panel_build(spark, data_dir, ds), ds) for ds in DATASETS])


def _retention(build: PanelBuild, dataset: str) -> DataFrame:
    """One pass over the customers: a cohort's row holds all its periods, bought in or not, and is then unfolded."""
    def revenue(p: int):
        return F.coalesce(F.col(f"rev_{p}"), F.lit(0.0)) * F.col("multiplicity")

    cohort = F.coalesce(*[F.when(revenue(p) != 0, p) for p in build.periods]) if build.periods else F.lit(None).cast("int")
    sums = [F.struct(F.lit(p).alias("period_code"), F.count_if(revenue(p) != 0).alias("buyers"), F.sum(revenue(p)).alias("revenue")) for p in build.periods]
    no_sums = F.array().cast("array<struct<period_code: int, buyers: bigint, revenue: double>>")
    kept = build.customers.where("has_history").withColumn("cohort", cohort).where("cohort is not null")
    cohorts = kept.groupBy("cohort", F.col("status").alias("redeemer_latest_ind")).agg(
        F.count("*").alias("customers"), (F.array(*sums) if sums else no_sums).alias("periods"))
    rows = cohorts.select("*", F.inline("periods")).where("period_code >= cohort")
    return rows.select(F.lit(dataset).alias("Dataset"), "cohort", "redeemer_latest_ind", "period_code", "customers", "buyers",
                       (F.col("buyers") / F.col("customers")).alias("retention"), "revenue", (F.col("revenue") / F.col("customers")).alias("revenue_per_customer"))


# ---------------------------------------------------------------- forecast

HORIZON = 28
WEEK = 7
#: How much less a week counts than the next one; 0 repeats the last week.
DECAYS = (1.0, 0.97, 0.9, 0.8, 0.6, 0.3, 0.0)
#: Earlier weeks whose forecasts are compared with what came.
TESTED_WEEKS = 40
FORECAST = "Dataset string, `Group` string, day date, kind string, revenue double, forecast double, low double, high double"


def sales_forecast_all_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue of every layout and segment: forecasts of the next four weeks, and of the last four known ones as a test.

    A forecast is a weighted mean of the same weekday in earlier weeks.  How fast old weeks fade, and the interval
    meant to hold 80 % of days, come from forecasts of earlier weeks of the same series.  Written as table ``sales_forecasts``.
    """
    daily = reduce(DataFrame.union, [daily_revenue(panel_build(spark, data_dir, ds), ds) for ds in DATASETS])
    totals = daily.groupBy("Dataset", F.lit("total_").alias("Group"), "day").agg(F.sum("revenue").alias("revenue"))
    # a layout's series share its first and last day
    span = totals.groupBy("Dataset").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    series = daily.union(totals).join(F.broadcast(span), "Dataset")
    forecasts = series.groupBy("Dataset", "Group").applyInPandas(_forecast_series, FORECAST)
    return written(forecasts, f"{output_root(spark)}/sales_forecasts")


def daily_revenue(build: PanelBuild, dataset: str) -> DataFrame:
    """Revenue per segment and day.  Lines are summed by customer and day first, so one customer's many lines are never shuffled."""
    lines = clean_lines(build.lines, build.trims).withColumn("day", date_from_code(F.col("date_code"))).where("day is not null")
    per_customer = lines.groupBy("customer_code", "day").agg(F.sum(REVENUE).alias("revenue"))
    level = segment_level(F.col("past_revenue"), build.q80, build.q95)
    segments = build.customers.where("has_history").select("customer_code", F.element_at(F.array(*map(F.lit, GROUPS)), level).alias("Group"))
    return per_customer.join(segments, "customer_code").groupBy(F.lit(dataset).alias("Dataset"), "Group", "day").agg(F.sum("revenue").alias("revenue"))


def _forecast_series(rows: pd.DataFrame) -> pd.DataFrame:
    """All forecasts of one series; it has one row per day at most."""
    first, last = rows["first"].iloc[0], rows["last"].iloc[0]
    revenue = np.zeros((last - first).days + 1)
    revenue[[(day - first).days for day in rows["day"]]] = rows["revenue"]
    known = max(len(revenue) - HORIZON, 0)
    parts = []
    for kind, history, start in (("test", revenue[:known], known), ("future", revenue, len(revenue))):
        forecast, low, high = forecast_weeks(history)
        n = len(revenue) - known if kind == "test" else HORIZON
        parts.append(pd.DataFrame({"day": [first + timedelta(days=start + i) for i in range(n)], "kind": kind,
                                   "revenue": revenue[known:] if kind == "test" else np.nan, "forecast": forecast[:n], "low": low[:n], "high": high[:n]}))
    found = pd.concat(parts)
    found["revenue"] = found["revenue"].astype(object).where(found["revenue"].notna(), None)
    found.insert(0, "Group", rows["Group"].iloc[0])
    found.insert(0, "Dataset", rows["Dataset"].iloc[0])
    return found


def forecast_weeks(history: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forecast and bounds of the ``HORIZON`` days after ``history``; with less than a week known, its mean (or 0) throughout."""
    if len(history) < WEEK:
        level = np.full(HORIZON, history.mean() if len(history) else 0.0)
        return level, level, level
    errors = {decay: np.concatenate([actual - _weekdays(before, decay)[:len(actual)] for before, actual in _earlier(history)] or [np.zeros(1)]) for decay in DECAYS}
    decay = min(DECAYS, key=lambda d: np.abs(errors[d]).mean())
    forecast = _weekdays(history, decay)
    under, over = np.quantile(errors[decay], [0.1, 0.9])
    return forecast, np.clip(forecast + min(under, 0), 0, forecast), forecast + max(over, 0)


def _earlier(history: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The history cut in two at earlier weeks' ends: what was known, and the days to forecast."""
    for weeks in range(1, TESTED_WEEKS + 1):
        known = len(history) - weeks * WEEK
        if known >= WEEK:
            yield history[:known], history[known:known + HORIZON]


def _weekdays(history: np.ndarray, decay: float) -> np.ndarray:
    weeks = history[len(history) % WEEK:].reshape(-1, WEEK)
    weight = decay ** np.arange(len(weeks) - 1, -1, -1.0)
    return np.tile(np.maximum(weight @ weeks / weight.sum(), 0), HORIZON // WEEK)
