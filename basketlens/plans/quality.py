"""Data-quality jobs over the three layouts: standard line table with quarantine,
repeated loads, arrival delays, mixed statuses, cleaning audit, panel balance.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.functions.columns import date_from_code
from basketlens.operators.cleaning import QUANTITY, REVENUE, dedupe_lines, revenue_filtered
from basketlens.operators.panel import OUTCOMES, PANEL_COLUMNS, build_panel
from basketlens.operators.quantiles import interpolated_quantiles
from basketlens.plans.datasets import complete_lines, panel_build
from basketlens.plans.panels import kept_clean_lines
from basketlens.session import materialize, output_root, scratch_path
from basketlens.sources.layouts import LAYOUTS, STANDARD_COLUMNS, read_standard
from basketlens.sources.sinks import replace_partition, replace_table
from basketlens.sources.versions import publish, published
from basketlens.streaming.panel_store import stored_panel, take_in

DATASETS = ("dataset1", "dataset2", "dataset3")


def all_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three layouts as stored (repeats included), standard names, dataset column first."""
    out = None
    for ds in DATASETS:
        df = read_standard(spark, data_dir, ds).select(F.lit(ds).alias("dataset"), *STANDARD_COLUMNS)
        out = df if out is None else out.unionByName(df)
    return out


def invalid_reason():
    """Why a standard line is unusable, or null for a valid line (first failing rule)."""
    reason = None
    for c in STANDARD_COLUMNS:
        cond = F.col(c).isNull()
        text = F.lit(f"null {c}")
        reason = F.when(cond, text) if reason is None else reason.when(cond, text)
    return (
        reason.when(F.isnan(REVENUE), F.lit("revenue is NaN"))
        .when(~F.col("period_code").between(1, 4), F.lit("period_code outside 1-4"))
        .when(date_from_code(F.col("date_code")).isNull(), F.lit("date_code is not a calendar date"))
        .when(~F.col("redeemer_latest_ind").isin(0, 1), F.lit("status not 0 or 1"))
    )


def lines_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """One standard line table for all layouts; invalid lines go to a quarantine table.

    Both tables are partitioned by dataset.  A rerun, also after a stop, replaces
    the lines of all datasets, also of one that no longer has a valid line.
    """
    tagged = all_standard(spark, data_dir).withColumn("reason", invalid_reason())
    root = output_root(spark)
    quarantine = tagged.filter(F.col("reason").isNotNull()).select("dataset", "line_id", "reason").distinct()
    quarantine = materialize(spark, quarantine, "quarantine")
    for dataset in LAYOUTS:
        replace_partition(quarantine.filter(F.col("dataset") == dataset), f"{root}/quarantine_lines", "dataset", dataset)
    valid = tagged.filter(F.col("reason").isNull()).drop("reason").dropDuplicates(["dataset", "line_id"])
    publish(valid, f"{root}/standard_lines", "dataset", LAYOUTS)
    return published(spark, f"{root}/standard_lines", "dataset", valid.schema).select("dataset", *STANDARD_COLUMNS)


def duplicate_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """line_ids loaded more than once per layout, whether the copies agree, and their arrival span."""
    lines = all_standard(spark, data_dir)
    row = F.struct(*[F.col(c) for c in STANDARD_COLUMNS])
    agg = lines.groupBy("dataset", "line_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(row).alias("lo"),
        F.max(row).alias("hi"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    return agg.filter(F.col("copies") > 1).select(
        "dataset", "line_id", "copies", F.col("lo").eqNullSafe(F.col("hi")).cast("int").alias("identical"),
        "first_ingested_at", "last_ingested_at",
    )


def lines_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay from purchase day to arrival per layout and period, to size late-data windows."""
    lines = all_standard(spark, data_dir).dropDuplicates(["dataset", "line_id"])
    day = date_from_code(F.col("date_code"))
    delay = F.datediff(F.to_date("ingested_at"), day)
    usable = lines.filter(F.col("period_code").isNotNull() & day.isNotNull()).withColumn("delay", delay)
    return usable.groupBy("dataset", "period_code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.max("delay").cast("int").alias("max_delay_days"),
        F.count_if(F.col("delay") > 30).alias("lines_over_30_days"),
    ).withColumn("share_over_30_days", F.col("lines_over_30_days") / F.col("lines"))


def mixed_status_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with lines of both loyalty statuses, per layout."""
    lines = all_standard(spark, data_dir).dropDuplicates(["dataset", "line_id"]).filter(
        F.col("customer_code").isNotNull() & F.col("redeemer_latest_ind").isNotNull()
    )
    s = F.col("redeemer_latest_ind")
    agg = lines.groupBy("dataset", "customer_code").agg(
        F.count_if(s == 0).alias("lines_status0"),
        F.count_if(s == 1).alias("lines_status1"),
        F.min(F.when(s == 1, date_from_code(F.col("date_code")))).alias("first_date_status1"),
    )
    return agg.filter((F.col("lines_status0") > 0) & (F.col("lines_status1") > 0))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and customers kept by each cleaning step, per layout."""
    rows = []
    for ds in DATASETS:
        build = panel_build(spark, data_dir, ds)
        raw = read_standard(spark, data_dir, ds).agg(
            F.count(F.lit(1)).alias("raw"), F.count_distinct("line_id").alias("distinct")
        ).first()
        lines = build.lines
        t = build.trims
        rev = F.col(REVENUE)
        below = rev < F.lit(t.revenue_threshold) if t.revenue_threshold is not None else F.lit(False)
        positive = below & (rev > 0)
        qty = positive & (F.col(QUANTITY) < F.lit(t.quantity_threshold)) if t.quantity_threshold is not None else F.lit(False)
        c = lines.agg(
            F.count(F.lit(1)).alias("complete"),
            F.count_if(below).alias("rev"),
            F.count_if(positive).alias("pos"),
            F.count_if(qty).alias("qty"),
        ).first()
        cust = build.customers.agg(
            F.count_if("has_history").alias("kept"), F.count_if(~F.col("has_history")).alias("dropped")
        ).first()
        panel_rows = build.kept_customers * len(build.periods)
        churned = build.customers.filter("has_history").count() - build.study_customers().count()
        rows.append((ds, raw["raw"], raw["distinct"], c["complete"], c["rev"], c["pos"], c["qty"],
                     cust["kept"], cust["dropped"], panel_rows, churned))
    schema = ("dataset string, raw_lines bigint, distinct_lines bigint, complete_lines bigint, after_revenue_trim bigint, "
              "after_positive bigint, after_quantity_trim bigint, kept_customers bigint, dropped_no_history bigint, "
              "panel_rows bigint, churned_redeemers bigint")
    return spark.createDataFrame(rows, schema)


def panel_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance of each panel and reconciliation of its revenue with the clean lines.

    The line side is recomputed from the kept clean lines, independently of
    the per-customer table the panel comes from.
    """
    rows = []
    for ds in DATASETS:
        panel = panel_build(spark, data_dir, ds).panel
        p = panel.agg(
            F.count(F.lit(1)).alias("cells"),
            F.count_distinct("customer_code").alias("customers"),
            F.count_distinct("period_code").alias("periods"),
            F.sum("total_revenue").alias("panel_revenue"),
        ).first()
        distinct_cells = panel.select("customer_code", "period_code").distinct().count()
        per_customer = kept_clean_lines(spark, data_dir, ds).groupBy("customer_code").agg(
            F.sum(REVENUE).alias("r"), F.count_distinct("redeemer_latest_ind").alias("m")
        )
        line_revenue = per_customer.agg(F.sum(F.col("r") * F.col("m"))).first()[0]
        rows.append((ds, p["customers"], p["periods"], p["cells"], p["customers"] * p["periods"] - distinct_cells,
                     p["cells"] - distinct_cells, (p["panel_revenue"] or 0.0) - (line_revenue or 0.0)))
    schema = ("dataset string, customers bigint, periods bigint, cells bigint, missing_cells bigint, "
              "duplicate_cells bigint, revenue_gap double")
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------- approximate statistics

TRIM_RANK_ERROR = 0.0001
BOUND_RANK_ERROR = 0.001


def approx_trim_thresholds_dataset1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and quantity trim thresholds from a quantile sketch (rank error below 0.0001 n)."""
    lines = panel_build(spark, data_dir, "dataset1").lines
    accuracy = int(2 / TRIM_RANK_ERROR)
    rev = lines.filter(~F.isnan(REVENUE)).agg(
        F.percentile_approx(REVENUE, 0.999, accuracy).alias("v"), F.count(F.lit(1)).alias("n")
    ).first()
    kept = revenue_filtered(lines, rev["v"])
    qty = kept.agg(F.percentile_approx(QUANTITY, 0.999, accuracy).alias("v"), F.count(F.lit(1)).alias("n")).first()
    return spark.createDataFrame(
        [("revenue", float(rev["v"]), rev["n"]), ("quantity", float(qty["v"]) if qty["v"] is not None else None, qty["n"])],
        "threshold string, value double, n bigint",
    )


def approx_segment_bounds_dataset1(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 80 % and 95 % past-revenue bounds from a quantile sketch (rank error below 0.001 m)."""
    kept = panel_build(spark, data_dir, "dataset1").customers.filter("has_history")
    accuracy = int(2 / BOUND_RANK_ERROR)
    r = kept.agg(F.percentile_approx("past_revenue", F.array(F.lit(0.8), F.lit(0.95)), accuracy).alias("v")).first()["v"]
    values = r if r is not None else [None, None]
    return spark.createDataFrame([("q80", values[0]), ("q95", values[1])], "bound string, value double")


EXACT_BELOW = 200


def approx_customers_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers per layout and period from HyperLogLog sketches (1 % standard error).

    Groups whose estimate is small are counted exactly in a second, filtered pass.
    """
    lines = all_standard(spark, data_dir).filter(F.col("customer_code").isNotNull() & F.col("period_code").isNotNull())
    est = lines.groupBy("dataset", "period_code").agg(F.approx_count_distinct("customer_code", 0.01).alias("customers"))
    small = [(r["dataset"], r["period_code"]) for r in est.filter(F.col("customers") < EXACT_BELOW).collect()]
    if not small:
        return est
    keys = spark.createDataFrame(small, "dataset string, period_code int")
    exact = lines.join(F.broadcast(keys), ["dataset", "period_code"], "left_semi").groupBy("dataset", "period_code").agg(
        F.count_distinct("customer_code").alias("exact")
    )
    return est.join(F.broadcast(exact), ["dataset", "period_code"], "left").select(
        "dataset", "period_code", F.coalesce("exact", "customers").cast("long").alias("customers")
    )


# ---------------------------------------------------------------- panel variants

DEFAULT_AS_OF = dt.datetime(2024, 3, 31, 0, 0, 0)


def panel_as_of(spark: SparkSession, data_dir: str, cutoff: dt.datetime) -> DataFrame:
    """The first-layout panel rebuilt from the lines that had arrived by ``cutoff``."""
    lines = complete_lines(spark, data_dir, "dataset1").filter(
        F.col("ingested_at") <= F.lit(cutoff).cast("timestamp_ntz")
    )
    staged = materialize(spark, dedupe_lines(lines), "lines-as-of")
    if staged.isEmpty():
        from basketlens.operators.panel import panel_schema

        return spark.createDataFrame([], panel_schema())
    return build_panel(spark, staged).panel.select(*PANEL_COLUMNS)


def panel_as_of_dataset1(spark: SparkSession, data_dir: str, cutoff: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The first-layout panel as known at ``cutoff`` (arrival time), by default the end of March 2024."""
    return panel_as_of(spark, data_dir, cutoff)


DEFAULT_REFRESH_FROM = dt.datetime(2024, 7, 15, 0, 0, 0)


def panel_incremental_dataset1(spark: SparkSession, data_dir: str, cutoff: dt.datetime = DEFAULT_REFRESH_FROM) -> DataFrame:
    """The first-layout panel known at ``cutoff``, stored and then brought up to date with the lines that arrived later.

    Equals the panel built from all lines at once.  The table ``panel_refreshes`` says for both steps how many
    customers were recomputed and what else moved.
    """
    root = scratch_path(spark, "panel-store")
    lines = complete_lines(spark, data_dir, "dataset1")
    early = F.col("ingested_at") <= F.lit(cutoff).cast("timestamp_ntz")
    steps = [take_in(spark, lines.filter(part), number, root) for number, part in enumerate((early, ~early))]
    report = [(name, s["recomputed"], ",".join(s["moved"])) for name, s in zip(("stored", "refreshed"), steps, strict=True)]
    replace_table(spark.createDataFrame(report, "step string, customers_recomputed bigint, moved string"), f"{output_root(spark)}/panel_refreshes")
    return stored_panel(spark, root)


def outcomes_long_dataset1(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five outcomes of every panel cell in long form."""
    panel = panel_build(spark, data_dir, "dataset1").panel
    stack = F.explode(F.array(*[F.struct(F.lit(y).alias("outcome"), F.col(y).cast("double").alias("value")) for y in OUTCOMES]))
    return panel.select("customer_code", "period_code", "initial_expenditure_level", "redeemer_latest_ind",
                        stack.alias("s")).select(
        "customer_code", "period_code", "s.outcome", "s.value", "initial_expenditure_level", "redeemer_latest_ind"
    )


def customer_buckets(spark: SparkSession, data_dir: str, dataset: str, n: int) -> DataFrame:
    """n quantile ranges of kept customer codes with revenue and a running total."""
    build = panel_build(spark, data_dir, dataset)
    kept = build.customers.filter("has_history")
    probs = [i / n for i in range(1, n)]
    q = interpolated_quantiles(kept, "customer_code", probs)
    code = F.col("customer_code")
    bucket = F.lit(n)
    for i in range(n - 1, 0, -1):
        bound = q[probs[i - 1]]
        if bound is not None:
            bucket = F.when(code <= F.lit(float(bound)), F.lit(i)).otherwise(bucket)
    lines = kept_clean_lines(spark, data_dir, dataset)
    per_line = lines.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(REVENUE).alias("revenue")
    )
    per_customer = kept.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("customers"), F.min("customer_code").alias("lowest_code"),
        F.max("customer_code").alias("highest_code"),
    )
    # at most n rows: the running total is a window over them
    running = F.sum("revenue").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per_customer.join(per_line, "bucket").select(
        F.col("bucket").cast("int"), "customers", "lines", "revenue", running.alias("running_revenue"),
        "lowest_code", "highest_code",
    )


def customer_buckets_dataset1(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Five quantile ranges of first-layout customer codes with revenue and running total."""
    return customer_buckets(spark, data_dir, "dataset1", n)
