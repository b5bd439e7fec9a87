"""Descriptive tables, chart tables, histograms and the summary sheet.

Each family of tables (twelve descriptive tables, the chart tables of five
measures by dataset and segment) is one grouping-sets aggregate over the
union of the panels, so all tables of a family come from one scan.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.functions.columns import status_label, trimmed
from basketlens.operators.cleaning import QUANTITY, REVENUE, revenue_filtered
from basketlens.plans.datasets import panel_build
from basketlens.plans.panels import distribution_from_long, long_values
from basketlens.session import output_root
from basketlens.sources.layouts import LAYOUTS, read_raw, table_path
from basketlens.sources.sinks import replace_table

DATASETS = ("dataset1", "dataset2", "dataset3")

def descriptive_measures() -> list:
    """The report's measures; its names call two of the means sums."""
    return [
        F.avg("total_revenue").alias("sum_revenue"),
        F.avg("average_quantity_sold").alias("mean_quantit"),
        F.avg("frequency").alias("sum_frequen"),
        F.avg("average_price").alias("mean_price"),
        F.avg("recency").alias("mean_recency"),
        F.count(F.lit(1)).alias("n_total"),
    ]

# grouping_id over (period_code, initial_expenditure_level, redeemer_latest_ind) -> table name
GROUPING_NAMES = {0: "level_status", 1: "level", 2: "status", 3: "period"}


def panels_union(spark: SparkSession, data_dir: str, datasets=DATASETS) -> DataFrame:
    out = None
    for ds in datasets:
        p = panel_build(spark, data_dir, ds).panel.withColumn("dataset", F.lit(ds))
        out = p if out is None else out.unionByName(p)
    return out


def active_cells(panel: DataFrame) -> DataFrame:
    """Cells with purchases: revenue, quantity, frequency and price all nonzero."""
    return panel.filter(
        (F.col("total_revenue") != 0)
        & (F.col("average_quantity_sold") != 0)
        & (F.col("frequency") != 0)
        & (F.col("average_price") != 0)
    )


def descriptives(panel: DataFrame, extra_keys: list[str]) -> DataFrame:
    """The four descriptive groupings of active cells in one grouping-sets aggregate."""
    p, l, r = "period_code", "initial_expenditure_level", "redeemer_latest_ind"
    sets = [extra_keys + [p, l, r], extra_keys + [p, l], extra_keys + [p, r], extra_keys + [p]]
    agg = active_cells(panel).groupingSets(sets, *extra_keys, p, l, r).agg(
        *descriptive_measures(), (F.grouping(l) * 2 + F.grouping(r)).alias("gid")
    )
    name = F.element_at(F.create_map(*[x for k, v in GROUPING_NAMES.items() for x in (F.lit(k), F.lit(v))]), F.col("gid"))
    return agg.select(*extra_keys, name.alias("grouping"), p, l, r,
                      "sum_revenue", "mean_quantit", "sum_frequen", "mean_price", "mean_recency", "n_total")


def descriptives_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve descriptive tables (three datasets x four groupings), written one folder each."""
    table = descriptives(panels_union(spark, data_dir), ["dataset"])
    path = f"{output_root(spark)}/descriptives"
    table.write.mode("overwrite").partitionBy("dataset", "grouping").parquet(path)
    back = spark.read.parquet(path)
    return back.select("dataset", "grouping", "period_code", "initial_expenditure_level", "redeemer_latest_ind",
                       "sum_revenue", "mean_quantit", "sum_frequen", "mean_price", "mean_recency", "n_total")


def descriptives_dataset1(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-layout descriptives by period, level and status, in report order."""
    p, l, r = "period_code", "initial_expenditure_level", "redeemer_latest_ind"
    panel = panel_build(spark, data_dir, "dataset1").panel
    return (
        active_cells(panel).groupBy(p, l, r).agg(*descriptive_measures()).orderBy(r, l, p)
    )


def chart_measures() -> dict:
    """Revenue is summed, the other four measures are averaged."""
    return {
        "revenue": F.sum("total_revenue"),
        "quantity": F.avg("average_quantity_sold"),
        "frequency": F.avg("frequency"),
        "price": F.avg("average_price"),
        "recency": F.avg("recency"),
    }


def chart_tables(panel: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, period and status the five chart measures, plus a status -1 total row per period."""
    r = "redeemer_latest_ind"
    agg = panel.groupingSets([keys + ["period_code", r], keys + ["period_code"]], *keys, "period_code", r).agg(
        *[m.alias(name) for name, m in chart_measures().items()], F.grouping(r).alias("is_total")
    )
    status = F.when(F.col("is_total") == 1, F.lit(-1.0)).otherwise(F.col(r))
    stack = F.explode(F.array(*[F.struct(F.lit(n).alias("measure"), F.col(n).cast("double").alias("value")) for n in chart_measures()]))
    return agg.select(*keys, "period_code", status.alias("status"), stack.alias("m")).select(
        *keys, "m.measure", "period_code", "status", status_label(F.col("status")).alias("status_label"), "m.value"
    )


def chart_tables_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart tables of the five measures per dataset and scope (all and each segment), one table."""
    panel = panels_union(spark, data_dir)
    scope_of_level = F.element_at(F.array(F.lit("light"), F.lit("medium"), F.lit("heavy")),
                                  F.col("initial_expenditure_level").cast("int"))
    scoped = panel.withColumn("scope", F.explode(F.array(F.lit("all"), scope_of_level)))
    table = chart_tables(scoped, ["dataset", "scope"])
    path = f"{output_root(spark)}/chart_tables"
    replace_table(table, path)
    return spark.read.parquet(path).select("dataset", "scope", "measure", "period_code", "status", "status_label", "value")


def chart_revenue_by_segment_dataset1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by level, period and status, with a status -1 total per level and period."""
    l, r = "initial_expenditure_level", "redeemer_latest_ind"
    panel = panel_build(spark, data_dir, "dataset1").panel
    agg = panel.groupingSets([[l, "period_code", r], [l, "period_code"]], l, "period_code", r).agg(
        F.sum("total_revenue").alias("revenuesum"), F.grouping(r).alias("is_total")
    )
    return agg.select(l, "period_code", F.when(F.col("is_total") == 1, F.lit(-1.0)).otherwise(F.col(r)).alias(r), "revenuesum")


# ---------------------------------------------------------------- histograms

def nice_width(span: float, classes: int) -> float:
    """Smallest 1, 2 or 5 times a power of ten that is at least span / classes."""
    target = span / classes
    if target <= 0:
        return 1.0
    e = math.floor(math.log10(target)) - 1
    while True:
        for m in (1, 2, 5):
            w = m * 10.0 ** e if e >= 0 else m / 10.0 ** (-e)
            if w >= target:
                return w
        e += 1


def histogram_edges(lo: float, hi: float, n: int) -> list[float]:
    """Sturges number of classes, nice width, edges from floor(lo / w)·w to the first >= hi."""
    k = math.ceil(math.log2(n) + 1)
    w = nice_width(hi - lo, k)
    m = math.floor(lo / w)
    edges = [m * w]
    while edges[-1] < hi:
        edges.append((m + len(edges)) * w)
    if len(edges) < 2:
        edges.append((m + 1) * w)
    return edges


def histogram(spark: SparkSession, series: str, values: DataFrame, column: str) -> DataFrame:
    """Counts per bin (closed on the right, the first also holds its lower edge), empty bins included."""
    x = F.col(column)
    stats = values.agg(F.count(x).alias("n"), F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    schema = "series string, lower double, upper double, count bigint"
    if not stats["n"]:
        return spark.createDataFrame([], schema)
    edges = histogram_edges(float(stats["lo"]), float(stats["hi"]), stats["n"])
    # bin index: number of inner edges strictly below x (edges are few, a fixed expression)
    idx = F.lit(0)
    for e in edges[1:-1]:
        idx = idx + (x > F.lit(e)).cast("int")
    counts = values.filter(x.isNotNull()).groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    bins = spark.createDataFrame([(i, edges[i], edges[i + 1]) for i in range(len(edges) - 1)], "bin int, lower double, upper double")
    return bins.join(F.broadcast(counts), "bin", "left").select(
        F.lit(series).alias("series"), "lower", "upper", F.coalesce("count", F.lit(0)).cast("long").alias("count")
    )


def histograms_dataset1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histograms of raw revenue, of quantity after the revenue filters, and of past revenue."""
    build = panel_build(spark, data_dir, "dataset1")
    revenue = histogram(spark, "revenue", build.lines.filter(~F.isnan(REVENUE)), REVENUE)
    quantity = histogram(spark, "quantity", revenue_filtered(build.lines, build.trims.revenue_threshold), QUANTITY)
    past = histogram(spark, "past_revenue", build.customers.filter("has_history"), "past_revenue")
    return revenue.unionByName(quantity).unionByName(past)


# ---------------------------------------------------------------- raw distributions

def line_distribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values, range, quartiles and mean of every numeric column of the raw layouts."""
    longs = None
    for ds in DATASETS:
        layout = LAYOUTS[ds]
        raw = read_raw(spark, data_dir, layout)
        cols = [f.name for f in layout.schema.fields if f.name not in ("line_id", "ingested_at")]
        part = long_values(raw, cols).withColumn("dataset", F.lit(ds))
        longs = part if longs is None else longs.unionByName(part)
    return distribution_from_long(spark, longs, ["dataset"], with_missing=True)


# ---------------------------------------------------------------- summary sheet

SUMMARY_SCHEMA = T.StructType(
    [T.StructField("Dataset", T.StringType()), T.StructField("Control_variable", T.StringType()),
     T.StructField("y", T.DoubleType())]
)

# the five control variables of the report chart, in facet order
CONTROL_VARIABLES = ["Revenue", "Quantity", "Price", "Frequency", "Recency"]


def read_summary_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(SUMMARY_SCHEMA).parquet(table_path(data_dir, "summary_sheet"))


def _normalized_sheet(sheet: DataFrame) -> DataFrame:
    key = F.lower(trimmed("Control_variable"))
    canon = None
    facet = None
    for i, name in enumerate(CONTROL_VARIABLES, start=1):
        canon = (F.when(key == name.lower(), F.lit(name)) if canon is None else canon.when(key == name.lower(), F.lit(name)))
        facet = (F.when(key == name.lower(), F.lit(i)) if facet is None else facet.when(key == name.lower(), F.lit(i)))
    return sheet.select(
        trimmed("Dataset").alias("Dataset"),
        trimmed("Control_variable").alias("raw_variable"),
        canon.alias("Control_variable"),
        facet.alias("facet"),
        "y",
    )


def summary_sheet_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sheet: trimmed labels, canonical variable names, rejects written aside with a reason."""
    norm = _normalized_sheet(read_summary_sheet(spark, data_dir))
    reason = F.when(F.col("Control_variable").isNull(), F.lit("unknown control variable")).when(
        F.col("y").isNull(), F.lit("missing y")
    )
    tagged = norm.withColumn("reason", reason)
    root = output_root(spark)
    rejects = tagged.filter(F.col("reason").isNotNull()).select(
        "Dataset", F.coalesce("Control_variable", "raw_variable").alias("Control_variable"), "y", "reason"
    )
    replace_table(rejects, f"{root}/summary_sheet_rejects")
    clean = tagged.filter(F.col("reason").isNull()).select("Dataset", "Control_variable", "y").distinct()
    replace_table(clean, f"{root}/summary_sheet")
    return spark.read.parquet(f"{root}/summary_sheet")


def summary_by_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total of the sheet's estimates per control variable (facet order) and dataset."""
    norm = _normalized_sheet(read_summary_sheet(spark, data_dir)).filter(F.col("Control_variable").isNotNull())
    distinct = norm.select("Dataset", "Control_variable", "facet", "y").distinct()
    return distinct.groupBy("Control_variable", "facet", "Dataset").agg(
        F.sum("y").alias("total_y"), F.count(F.lit(1)).alias("rows")
    ).orderBy("facet", "Dataset")
