"""DataFrame-in, DataFrame-out functions for analysts.

The jobs in ``basketlens.plans`` read whole layouts from a folder; these
functions take DataFrames the caller already has -- for example lines of one
store, a hand-made training set, or another panel -- and run the same
operators on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.functions.columns import status_label
from basketlens.operators.cleaning import REVENUE, dedupe_lines
from basketlens.operators.panel import OUTCOMES, PanelBuild, build_panel
from basketlens.operators.quantiles import interpolated_quantiles
from basketlens.plans.effects import (
    GROUPS,
    adid_design,
    did_design,
    group_column,
    ols_results,
    results_frame,
    sdid_results,
)
from basketlens.plans.reports import chart_measures
from basketlens.session import materialize


def zero_fill(df: DataFrame) -> DataFrame:
    """Null and NaN in numeric columns become 0."""
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    return df.na.fill(0, subset=numeric)


def clean_panel(spark: SparkSession, lines: DataFrame) -> PanelBuild:
    """Clean standard purchase lines and build the panel (``.panel``), with thresholds and counts.

    ``lines`` has the standard columns; repeated line_ids count once.
    """
    return build_panel(spark, materialize(spark, dedupe_lines(lines), "api-lines"))


def customer_ranges(build: PanelBuild, n: int = 20) -> DataFrame:
    """Kept customers with the number (1..n) of their quantile range of customer code."""
    kept = build.customers.filter("has_history")
    probs = [i / n for i in range(1, n)]
    q = interpolated_quantiles(kept, "customer_code", probs)
    code = F.col("customer_code")
    bucket = F.lit(n)
    for i in range(n - 1, 0, -1):
        if q[probs[i - 1]] is not None:
            bucket = F.when(code <= F.lit(float(q[probs[i - 1]])), F.lit(i)).otherwise(bucket)
    return kept.select("customer_code", bucket.alias("bucket"))


def did(spark: SparkSession, train: DataFrame, validation: DataFrame | None = None, outcomes=OUTCOMES,
        dataset: str = "dataset") -> DataFrame:
    """Segment DiD of each outcome, fitted on ``train``, errors on ``train`` and ``validation``."""
    design = did_design()
    design.outcomes = list(outcomes)
    rows, _ = ols_results(train, validation, design, group_column(), GROUPS, dataset, "DiD")
    return results_frame(spark, rows)


def adid(spark: SparkSession, train: DataFrame, validation: DataFrame | None = None, outcomes=OUTCOMES,
         dataset: str = "dataset", controls=("medium_buyer", "heavy_buyer")) -> DataFrame:
    """Augmented DiD over all rows with control variables; a control equal to the outcome is left out."""
    rows = []
    for y in outcomes:
        r, _ = ols_results(train, validation, adid_design(controls, y), F.lit("total_"), ["total_"], dataset, "ADiD")
        rows += r
    return results_frame(spark, rows)


def sdid(spark: SparkSession, train: DataFrame, outcomes=OUTCOMES, dataset: str = "dataset") -> DataFrame:
    """Synthetic DiD of each segment and outcome: effect, jackknife SE and fit error."""
    rows = sdid_results(spark, train, dataset)
    return results_frame(spark, [r for r in rows if r[3] in set(outcomes)])


def _chart(panel: DataFrame, measure: str) -> DataFrame:
    agg = chart_measures()[measure]
    r = "redeemer_latest_ind"
    out = panel.groupingSets([["period_code", r], ["period_code"]], "period_code", r).agg(
        agg.alias("value"), F.grouping(r).alias("is_total"))
    status = F.when(F.col("is_total") == 1, F.lit(-1.0)).otherwise(F.col(r))
    return out.select("period_code", status.alias("status"), status_label(status).alias("status_label"), "value")


def chart_revenue(panel: DataFrame) -> DataFrame:
    """Revenue by period and status, with a status -1 total per period."""
    return _chart(panel, "revenue")


def chart_quantity(panel: DataFrame) -> DataFrame:
    """Mean quantity per line by period and status, with a total per period."""
    return _chart(panel, "quantity")


def chart_frequency(panel: DataFrame) -> DataFrame:
    """Mean number of lines by period and status, with a total per period."""
    return _chart(panel, "frequency")


def chart_price(panel: DataFrame) -> DataFrame:
    """Mean price by period and status, with a total per period."""
    return _chart(panel, "price")


def chart_recency(panel: DataFrame) -> DataFrame:
    """Mean recency by period and status, with a total per period."""
    return _chart(panel, "recency")


def running_revenue(lines: DataFrame, ranges: DataFrame) -> DataFrame:
    """Revenue per customer range and its running total (the last equals the total)."""
    per = lines.join(ranges, "customer_code").groupBy("bucket").agg(F.sum(REVENUE).alias("revenue"))
    # one row per range: a window over them
    w = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per.withColumn("running_revenue", F.sum("revenue").over(w))
