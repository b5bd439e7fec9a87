"""The balanced customer-by-period panel.

Plan (one shuffle on the customer code after the staged lines):

* clean lines are aggregated per customer with one conditional sum, count and
  maximum per period, plus the set of loyalty statuses seen; Spark combines
  map-side, so a counter card with a huge share of the lines yields one
  partial row per task, not one hot task;
* customers without a kept line in periods 1 to 3 leave;
* a customer whose lines carry both statuses has one grid row per status, and
  every line joins each of them, so each of its lines counts twice and its
  status is the mean 0.5: sums and counts are multiplied by the number of
  statuses, means are unchanged;
* past revenue (periods 1 to 3) gives the spending segment through the
  interpolated 80 % and 95 % quantiles over customers;
* the per-customer row is exploded into one row per observed period, a cell
  without lines gets zeros, and the loyalty measures are derived.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.columns import date_from_code, day_number, indicator, ratio_or_zero
from basketlens.operators.cleaning import (
    QUANTITY,
    REVENUE,
    TrimResult,
    floor_quantity,
    period_calendar,
    trim_thresholds,
    trimmed_lines,
)
from basketlens.operators.quantiles import interpolated_quantiles
from basketlens.session import materialize

NO_PURCHASE_RECENCY = 140
SEGMENT_PROBABILITIES = (0.8, 0.95)
PAST_PERIODS = (1, 2, 3)
PROGRAMME_PERIOD = 4

PANEL_COLUMNS = [
    "customer_code",
    "period_code",
    "initial_expenditure_level",
    "redeemer_latest_ind",
    "total_revenue",
    "average_quantity_sold",
    "quantity_sold",
    "frequency",
    "recency_last_date",
    "average_price",
    "light_buyer",
    "medium_buyer",
    "heavy_buyer",
    "churner",
    "recency",
    "sdid_treatment",
    "period1",
    "period2",
    "period3",
    "period4",
]

OUTCOMES = ["total_revenue", "average_quantity_sold", "frequency", "average_price", "recency"]


@dataclass
class PanelBuild:
    """Everything the panel is derived from, kept for reports and audits."""

    lines: DataFrame  # staged input lines (deduplicated, complete)
    calendar: dict  # period_code -> last day number
    trims: TrimResult
    periods: list
    customers: DataFrame  # one row per customer with a kept line (before the history drop)
    kept_customers: int
    thresholds: dict = field(default_factory=dict)  # {0.8: q80, 0.95: q95}
    panel: DataFrame | None = None

    def study_customers(self) -> DataFrame:
        """Kept customers minus churned redeemers (status 1, no revenue in the programme period)."""
        kept = self.customers.filter("has_history")
        if PROGRAMME_PERIOD not in self.periods:
            return kept
        churned = (F.col("status") == 1) & (F.coalesce(F.col(f"rev_{PROGRAMME_PERIOD}"), F.lit(0.0)) == 0)
        return kept.filter(~churned)

    def study_panel(self) -> DataFrame:
        """The panel of the effect study: no join, the churned redeemers are dropped per customer."""
        if self.kept_customers == 0:
            return self.panel
        return explode_panel(self.study_customers(), self.periods, self.calendar, self.q80, self.q95)

    def study_units(self, group_names: list, outcomes: list, customers=None) -> DataFrame:
        """SDiD unit matrix of the study customers (optionally only those matching ``customers``)."""
        kept = self.study_customers()
        if customers is not None:
            kept = kept.filter(customers)
        return unit_paths(kept, self.periods, self.calendar, self.q80, self.q95, group_names, outcomes)

    @property
    def q80(self):
        return self.thresholds.get(0.8)

    @property
    def q95(self):
        return self.thresholds.get(0.95)


def clean_lines(lines: DataFrame, trims: TrimResult) -> DataFrame:
    """Lines after the trims, the positive filter and the quantity floor (no customer drop)."""
    return floor_quantity(trimmed_lines(lines, trims))


def customer_periods(clean: DataFrame, periods: list) -> DataFrame:
    """One row per customer: per-period revenue, quantity, line count and last day, statuses."""
    return finish_customers(customer_sums(clean, periods), periods)


def sum_columns(periods: list) -> list[str]:
    """The mergeable columns of ``customer_sums``, after the customer code."""
    cols = ["has0", "has1", "other_lo", "other_hi"]
    for p in periods:
        cols += [f"rev_{p}", f"qty_{p}", f"n_{p}", f"last_{p}"]
    return cols


def merge_customer_sums(sums: DataFrame, periods: list) -> DataFrame:
    """Combine several rows of ``customer_sums`` per customer into one.

    Flags and last days merge by maximum, other statuses by minimum and
    maximum, sums and counts by addition, so the sums of two disjoint sets of
    lines merge into the sums of their union.
    """
    aggs = [F.max("has0").alias("has0"), F.max("has1").alias("has1"),
            F.min("other_lo").alias("other_lo"), F.max("other_hi").alias("other_hi")]
    for p in periods:
        aggs += [F.sum(f"rev_{p}").alias(f"rev_{p}"), F.sum(f"qty_{p}").alias(f"qty_{p}"),
                 F.sum(f"n_{p}").alias(f"n_{p}"), F.max(f"last_{p}").alias(f"last_{p}")]
    return sums.groupBy("customer_code").agg(*aggs)


def customer_sums(clean: DataFrame, periods: list) -> DataFrame:
    """Per customer: status flags and extremes, per-period sums, line counts and last days."""
    day = day_number(date_from_code(F.col("date_code")))
    s = F.col("redeemer_latest_ind")
    other = F.when(~s.isin(0, 1), s.cast("double"))
    # plain flags and extremes instead of a set of statuses: the aggregation stays a
    # fixed-width hash aggregate (statuses are 0/1; up to two other values are counted exactly)
    aggs = [
        F.max((s == 0).cast("int")).alias("has0"),
        F.max((s == 1).cast("int")).alias("has1"),
        F.min(other).alias("other_lo"),
        F.max(other).alias("other_hi"),
    ]
    for p in periods:
        in_p = F.col("period_code") == p
        aggs += [
            F.sum(F.when(in_p, F.col(REVENUE))).alias(f"rev_{p}"),
            F.sum(F.when(in_p, F.col(QUANTITY))).alias(f"qty_{p}"),
            F.count(F.when(in_p, F.lit(1))).alias(f"n_{p}"),
            F.max(F.when(in_p, day)).alias(f"last_{p}"),
        ]
    return clean.groupBy("customer_code").agg(*aggs)


def finish_customers(sums: DataFrame, periods: list) -> DataFrame:
    """Add status, line multiplicity, history flag and past revenue to ``customer_sums``."""
    past = [p for p in periods if p in PAST_PERIODS]
    others = F.when(F.col("other_lo").isNull(), 0).when(F.col("other_lo") == F.col("other_hi"), 1).otherwise(2)
    multiplicity = (F.coalesce(F.col("has0"), F.lit(0)) + F.coalesce(F.col("has1"), F.lit(0)) + others).cast("double")
    status_sum = (
        F.coalesce(F.col("has1"), F.lit(0)).cast("double")
        + F.coalesce(F.col("other_lo"), F.lit(0.0))
        + F.when(others == 2, F.col("other_hi")).otherwise(F.lit(0.0))
    )
    history = F.lit(False)
    for p in past:
        history = history | (F.col(f"n_{p}") > 0)
    past_revenue = F.lit(0.0)
    for p in periods:
        if p != PROGRAMME_PERIOD:
            past_revenue = past_revenue + F.coalesce(F.col(f"rev_{p}"), F.lit(0.0))
    return (
        sums
        .withColumn("multiplicity", multiplicity)
        .withColumn("status", status_sum / multiplicity)
        .withColumn("has_history", history)
        # sums of cent amounts, rounded so that segment bounds do not depend on summation order
        .withColumn("past_revenue", F.round(past_revenue * multiplicity, 6))
    )


def segment_level(past_revenue, q80, q95):
    """1 light (< q80), 3 heavy (> q95), 2 medium otherwise (bounds included)."""
    return (
        F.when(past_revenue < F.lit(q80), F.lit(1))
        .when(past_revenue > F.lit(q95), F.lit(3))
        .otherwise(F.lit(2))
    )


def cell_measures(rev, qty, n, last_day, period_last_day, m) -> dict:
    """The measures of one customer-period cell from its line sums (``m``: lines count m times)."""
    total_revenue = F.coalesce(rev, F.lit(0.0)) * m
    quantity = F.coalesce(qty, F.lit(0.0)) * m
    return {
        "total_revenue": total_revenue,
        "average_quantity_sold": F.when(n > 0, qty / n).otherwise(F.lit(0.0)),
        "quantity_sold": quantity,
        "frequency": (n * m).cast("long"),
        "average_price": ratio_or_zero(total_revenue, quantity),
        "recency": F.when(last_day.isNull(), F.lit(NO_PURCHASE_RECENCY)).otherwise(period_last_day - last_day).cast("int"),
    }


def unit_paths(kept: DataFrame, periods: list, calendar: dict, q80, q95, group_names: list, outcomes: list) -> DataFrame:
    """Each customer's four periods of every outcome side by side, straight from the customer table.

    One row per group, outcome and customer with y1..y4 and the treated flag
    (status 1, which marks the programme-period cell as treated): the same
    matrix that pivoting the panel gives, without regrouping its rows.
    """
    m = F.col("multiplicity")
    level = segment_level(F.col("past_revenue"), q80, q95)
    per_period = {}
    for p in (1, 2, 3, 4):
        if p in periods:
            per_period[p] = cell_measures(F.col(f"rev_{p}"), F.col(f"qty_{p}"), F.col(f"n_{p}"), F.col(f"last_{p}"),
                                          F.lit(calendar.get(p)).cast("int"), m)
    stack = F.explode(F.array(*[
        F.struct(F.lit(y).alias("Dependent_variable"),
                 *[(per_period[t][y].cast("double") if t in per_period else F.lit(None).cast("double")).alias(f"y{t}")
                   for t in (1, 2, 3, 4)])
        for y in outcomes
    ]))
    group = F.element_at(F.array(*[F.lit(g) for g in group_names]), level)
    treated = (F.col("status") == 1) & F.lit(PROGRAMME_PERIOD in periods)
    return kept.select(group.alias("Group"), "customer_code", treated.cast("int").alias("treated"),
                       stack.alias("s")).select(
        "Group", "s.Dependent_variable", "customer_code", "s.y1", "s.y2", "s.y3", "s.y4", "treated")


def explode_panel(kept: DataFrame, periods: list, calendar: dict, q80, q95) -> DataFrame:
    """One row per kept customer and observed period, with the loyalty measures."""
    cells = F.array(
        *[
            F.struct(
                F.lit(p).cast("int").alias("period_code"),
                F.col(f"rev_{p}").alias("rev"),
                F.col(f"qty_{p}").alias("qty"),
                F.col(f"n_{p}").alias("n"),
                F.col(f"last_{p}").alias("last_day"),
                F.lit(calendar.get(p)).cast("int").alias("period_last_day"),
            )
            for p in periods
        ]
    )
    m = F.col("multiplicity")
    level = segment_level(F.col("past_revenue"), q80, q95)
    base = kept.select(
        "customer_code",
        level.cast("double").alias("initial_expenditure_level"),
        F.col("status").alias("redeemer_latest_ind"),
        m,
        F.inline(cells),
    )
    out = cell_measures(F.col("rev"), F.col("qty"), F.col("n"), F.col("last_day"), F.col("period_last_day"), m)
    period = F.col("period_code")
    lvl = F.col("initial_expenditure_level")
    return base.select(
        "customer_code",
        "period_code",
        "initial_expenditure_level",
        "redeemer_latest_ind",
        out["total_revenue"].alias("total_revenue"),
        out["average_quantity_sold"].alias("average_quantity_sold"),
        out["quantity_sold"].alias("quantity_sold"),
        out["frequency"].alias("frequency"),
        F.col("last_day").cast("int").alias("recency_last_date"),
        out["average_price"].alias("average_price"),
        indicator(lvl == 1).alias("light_buyer"),
        indicator(lvl == 2).alias("medium_buyer"),
        indicator(lvl == 3).alias("heavy_buyer"),
        indicator(out["total_revenue"] == 0).alias("churner"),
        out["recency"].alias("recency"),
        indicator((period == PROGRAMME_PERIOD) & (F.col("redeemer_latest_ind") == 1)).alias("sdid_treatment"),
        indicator(period == 1).alias("period1"),
        indicator(period == 2).alias("period2"),
        indicator(period == 3).alias("period3"),
        indicator(period == 4).alias("period4"),
    )


def build_panel(spark: SparkSession, lines: DataFrame) -> PanelBuild:
    """Clean staged lines and build the panel.  ``lines`` must be deduplicated already."""
    calendar = {r["period_code"]: r["last_day_number"] for r in period_calendar(lines).collect()}
    trims = trim_thresholds(lines)
    clean = clean_lines(lines, trims)
    periods = sorted(r["period_code"] for r in clean.select("period_code").distinct().collect())
    customers = materialize(spark, customer_periods(clean, periods), "customers")
    return panel_from_customers(spark, lines, calendar, trims, periods, customers)


def panel_from_customers(spark: SparkSession, lines: DataFrame, calendar: dict, trims: TrimResult, periods: list,
                         customers: DataFrame) -> PanelBuild:
    """Finish a panel build from the per-customer table of ``customer_periods``."""
    kept = customers.filter("has_history")
    present = kept.agg(
        F.count(F.lit(1)).alias("customers"),
        *[F.max(F.col(f"n_{p}")).alias(f"max_{p}") for p in periods],
    ).first()
    n_kept = present["customers"]
    # a period is observed only if a kept customer bought in it
    periods = [p for p in periods if (present[f"max_{p}"] or 0) > 0]
    thresholds = interpolated_quantiles(kept, "past_revenue", SEGMENT_PROBABILITIES)
    build = PanelBuild(lines, calendar, trims, periods, customers, n_kept, thresholds)
    if n_kept == 0:
        build.panel = spark.createDataFrame([], panel_schema())
    else:
        build.panel = explode_panel(kept, periods, calendar, build.q80, build.q95)
    return build


def panel_schema():
    from pyspark.sql import types as T

    types = {
        "customer_code": T.LongType(),
        "period_code": T.IntegerType(),
        "frequency": T.LongType(),
        "recency_last_date": T.IntegerType(),
    }
    fields = []
    for c in PANEL_COLUMNS:
        if c in types:
            t = types[c]
        elif c in ("initial_expenditure_level", "redeemer_latest_ind", "total_revenue",
                   "average_quantity_sold", "quantity_sold", "average_price"):
            t = T.DoubleType()
        else:
            t = T.IntegerType()
        fields.append(T.StructField(c, t))
    return T.StructType(fields)


def churned_redeemers(panel: DataFrame) -> DataFrame:
    """Redeemers whose programme-period cell has no revenue (status exactly 1)."""
    return panel.filter(
        (F.col("period_code") == PROGRAMME_PERIOD) & (F.col("churner") == 1) & (F.col("redeemer_latest_ind") == 1)
    ).select("customer_code", "initial_expenditure_level")


def study_panel(panel: DataFrame) -> DataFrame:
    """The panel without churned redeemers, who leave as whole customers."""
    return panel.join(churned_redeemers(panel).select("customer_code"), "customer_code", "left_anti")
