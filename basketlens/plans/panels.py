"""Panel jobs and the line-level views around them.

Each job takes ``(spark, data_dir)`` where ``data_dir`` holds the source
tables as ``<table>.parquet``, and returns a DataFrame.  Jobs that the study
writes as tables (the panels) write below ``output_root(spark)`` and return
the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.operators.cleaning import QUANTITY, REVENUE, period_calendar, trimmed_lines
from basketlens.operators.panel import PANEL_COLUMNS, PROGRAMME_PERIOD, clean_lines
from basketlens.operators.quantiles import grouped_interpolated_quantiles
from basketlens.plans.datasets import panel_build
from basketlens.session import output_root
from basketlens.sources.layouts import LAYOUTS, incomplete_condition, read_standard
from basketlens.sources.sinks import replace_partition

# Rows of a broadcast key list; beyond it a shuffled join is used.
BROADCAST_ROWS = 2_000_000


def write_panel(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """Build a layout's panel and write it, replacing an earlier run of the same dataset."""
    build = panel_build(spark, data_dir, dataset)
    path = f"{output_root(spark)}/panel"
    replace_partition(build.panel.withColumn("dataset", F.lit(dataset)), path, "dataset", dataset)
    if LAYOUTS[dataset].drop_incomplete:
        dropped = read_standard(spark, data_dir, dataset).agg(F.count_if(incomplete_condition())).first()[0]
        report = spark.createDataFrame([(dataset, dropped)], "dataset string, incomplete_lines bigint")
        replace_partition(report, f"{output_root(spark)}/incomplete_lines", "dataset", dataset)
    return spark.read.parquet(path).filter(F.col("dataset") == dataset).select(*PANEL_COLUMNS)


def panel_dataset1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, balanced customer-by-period panel of the first layout, written as a table."""
    return write_panel(spark, data_dir, "dataset1")


def panel_dataset2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel of the second layout (renamed columns, period 0 read as 3, incomplete lines dropped)."""
    return write_panel(spark, data_dir, "dataset2")


def panel_dataset3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel of the third layout (renamed card column, incomplete lines dropped)."""
    return write_panel(spark, data_dir, "dataset3")


def kept_clean_lines(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """Clean lines of the customers that stay in the panel.

    The customers dropped for lack of history are few per customer but grow
    with the data: they are removed with a broadcast anti join when their
    number is within ``BROADCAST_ROWS``, otherwise with a shuffled semi join.
    """
    build = panel_build(spark, data_dir, dataset)
    clean = clean_lines(build.lines, build.trims)
    dropped = build.customers.filter(~F.col("has_history")).select("customer_code")
    n_dropped = dropped.count()
    if n_dropped <= BROADCAST_ROWS:
        return clean.join(F.broadcast(dropped), "customer_code", "left_anti")
    kept = build.customers.filter("has_history").select("customer_code")
    return clean.join(kept, "customer_code", "left_semi")


def clean_lines_dataset1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept first-layout lines after trims, positive filter, quantity floor and customer drop."""
    return kept_clean_lines(spark, data_dir, "dataset1").select(
        "line_id",
        "customer_code",
        "period_code",
        "date_code",
        F.col(REVENUE).alias("revenue"),
        F.col(QUANTITY).alias("quantity"),
        "redeemer_latest_ind",
    )


def period_calendar_dataset1(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last purchase day of every period of the raw first-layout lines."""
    return period_calendar(read_standard(spark, data_dir, "dataset1")).select(
        "period_code", "first_date", "last_date", F.col("last_day_number").cast("int")
    )


def no_history_customers_dataset1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose clean lines all fall in the programme period; they leave the panel."""
    build = panel_build(spark, data_dir, "dataset1")
    p = PROGRAMME_PERIOD
    if f"n_{p}" not in build.customers.columns:
        return build.customers.limit(0).select(
            "customer_code", F.lit(0).cast("long").alias("lines_period4"), F.lit(0.0).alias("revenue_period4")
        )
    return build.customers.filter(~F.col("has_history") & (F.col(f"n_{p}") > 0)).select(
        "customer_code",
        F.col(f"n_{p}").cast("long").alias("lines_period4"),
        F.col(f"rev_{p}").alias("revenue_period4"),
    )


def purchases_by_period_dataset1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines per customer and period (repeats once, no customer drop), wide."""
    build = panel_build(spark, data_dir, "dataset1")
    cols = build.customers.columns
    return build.customers.select(
        "customer_code",
        *[
            (F.coalesce(F.col(f"n_{p}"), F.lit(0)) if f"n_{p}" in cols else F.lit(0)).cast("long").alias(f"n_period{p}")
            for p in (1, 2, 3, 4)
        ],
    )


def customer_segment_dataset1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spending segment of each kept customer from past revenue and the 80 % / 95 % bounds."""
    build = panel_build(spark, data_dir, "dataset1")
    kept = build.customers.filter("has_history")
    return kept.select(
        "customer_code",
        "past_revenue",
        F.when(F.col("past_revenue") < F.lit(build.q80), 1)
        .when(F.col("past_revenue") > F.lit(build.q95), 3)
        .otherwise(2)
        .alias("level"),
        F.lit(build.q80).cast("double").alias("q80"),
        F.lit(build.q95).cast("double").alias("q95"),
    )


def segment_revenue_dataset1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and past revenue per spending segment, with each segment's share."""
    seg = customer_segment_dataset1(spark, data_dir)
    per_level = seg.groupBy("level").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("past_revenue").alias("past_revenue")
    )
    # at most three rows: the share's denominator is a window over them
    total = F.sum("past_revenue").over(_whole())
    return per_level.select("level", "customers", "past_revenue", F.try_divide(F.col("past_revenue"), total).alias("share"))


def _whole():
    from pyspark.sql import Window

    return Window.partitionBy(F.lit(0))


def churned_redeemers_dataset1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redeemers (status exactly 1) without revenue in the programme period."""
    build = panel_build(spark, data_dir, "dataset1")
    return build.panel.filter(
        (F.col("period_code") == PROGRAMME_PERIOD) & (F.col("churner") == 1) & (F.col("redeemer_latest_ind") == 1)
    ).select("customer_code", "initial_expenditure_level")


def status_share_dataset1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of panel rows per loyalty status (0, 1, or 0.5 for mixed customers)."""
    panel = panel_build(spark, data_dir, "dataset1").panel
    rows = panel.groupBy("redeemer_latest_ind").agg(F.count(F.lit(1)).alias("rows"))
    return rows.select("redeemer_latest_ind", "rows", (F.col("rows") / F.sum("rows").over(_whole())).alias("share"))


def small_quantity_profile_dataset1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and quantity of lines sold in fractions of a unit, after the trims."""
    build = panel_build(spark, data_dir, "dataset1")
    small = trimmed_lines(build.lines, build.trims).filter(F.col(QUANTITY) < 1)
    return distribution_table(spark, small, [REVENUE, QUANTITY], group_cols=[], with_missing=False)


def long_values(df: DataFrame, columns: list[str], keep: list[str] | None = None) -> DataFrame:
    """Unpivot ``columns`` into ``(column_name, x)`` rows, ``x`` as double."""
    stack = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x")) for c in columns])
    )
    keep = keep or []
    return df.select(*keep, stack.alias("s")).select(*keep, "s.column_name", "s.x")


def distribution_table(spark: SparkSession, df: DataFrame, columns: list[str], group_cols: list[str],
                       with_missing: bool) -> DataFrame:
    """Per group and column of ``df``: count (or missing count), min, quartiles, mean, max."""
    return distribution_from_long(spark, long_values(df, columns, group_cols), group_cols, with_missing)


def distribution_from_long(spark: SparkSession, long: DataFrame, group_cols: list[str], with_missing: bool) -> DataFrame:
    """Statistics of ``x`` per group and ``column_name`` of a long table.

    Quartiles are exact, interpolated at position 1 + (n - 1)p.  The result
    has one row per group and column, so the basic statistics are collected.
    Null and NaN are missing values.
    """
    keys = group_cols + ["column_name"]
    valid = F.col("x").isNotNull() & ~F.isnan("x")
    basic = long.groupBy(*keys).agg(
        F.count_if(~F.coalesce(valid, F.lit(False))).alias("n_missing"),
        F.count_if(valid).alias("n"),
        F.min(F.when(valid, F.col("x"))).alias("min"),
        F.avg(F.when(valid, F.col("x"))).alias("mean"),
        F.max(F.when(valid, F.col("x"))).alias("max"),
    )
    stats = basic.collect()
    quart = grouped_interpolated_quantiles(long, keys, "x", (0.25, 0.5, 0.75))
    schema = T.StructType(
        basic.schema.fields
        + [T.StructField("q1", T.DoubleType()), T.StructField("median", T.DoubleType()), T.StructField("q3", T.DoubleType())]
    )
    rows = []
    for r in stats:
        q = quart.get(tuple(r[k] for k in keys), {})
        rows.append(tuple(r[f.name] for f in schema.fields[:-3]) + (q.get(0.25), q.get(0.5), q.get(0.75)))
    out = spark.createDataFrame(rows, schema)
    first = ["n_missing"] if with_missing else ["n"]
    return out.select(*keys, *[F.col(c).cast("long") for c in first], "min", "q1", "median", "mean", "q3", "max")
