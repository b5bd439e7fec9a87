"""Customers who stay away: for how long, and who will be next."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.functions.columns import date_from_code
from basketlens.operators.panel import NO_PURCHASE_RECENCY, PROGRAMME_PERIOD, PanelBuild, clean_lines, segment_level
from basketlens.plans.datasets import panel_build
from basketlens.plans.effects import GROUPS
from basketlens.session import materialize, output_root, written

DATASETS = ("dataset1", "dataset2", "dataset3")

# ---------------------------------------------------------------- time between visits

CURVE = ["Dataset", "Group", "redeemer_latest_ind", "phase"]


def repurchase_curves_all_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of customers still ``away`` so many days after a visit, before and during the programme.

    A visit is a day with purchases.  Customers not seen again until the end of a phase count as long as they were
    watched (Kaplan-Meier estimate).  Visits are counted by their day and the next visit's day as soon as these are
    known, so all that follows works on a table whose size depends on the calendar only.
    """
    visits = materialize(spark, reduce(DataFrame.union, [_visits(panel_build(spark, data_dir, ds), ds) for ds in DATASETS]), "visits")
    # one row per layout
    span = visits.groupBy("Dataset").agg(F.min(F.when(F.col("programme"), F.col("day"))).alias("start"), F.max("day").alias("last"))
    during = F.coalesce(F.col("day") >= F.col("start"), F.lit(False))
    end = F.when(during | F.col("start").isNull(), F.col("last")).otherwise(F.date_sub("start", 1))
    returned = F.coalesce(F.col("next_day") <= F.col("end"), F.lit(False))
    ended = (
        visits.join(F.broadcast(span), "Dataset")
        .withColumns({"phase": F.when(during, "programme").otherwise("before"), "end": end})
        .groupBy(*CURVE, F.date_diff(F.when(returned, F.col("next_day")).otherwise(F.col("end")), "day").alias("days"))
        .agg(F.sum("n").alias("ended"), F.sum(F.when(returned, F.col("n")).otherwise(0)).alias("returned"))
        .where("days > 0")
    )
    days = ended.groupBy(*CURVE).agg(F.max("days").alias("longest")).select(*CURVE, F.explode(F.sequence(F.lit(1), "longest")).alias("days"))
    curve = Window.partitionBy(*CURVE)
    every_day = days.join(ended, [*CURVE, "days"], "left").withColumns({
        "at_risk": F.sum(F.coalesce("ended", F.lit(0))).over(curve.orderBy(F.desc("days"))), "returned": F.coalesce("returned", F.lit(0))})
    away = F.product(1 - F.col("returned") / F.col("at_risk")).over(curve.orderBy("days"))
    return every_day.select(*CURVE, "days", "at_risk", "returned", away.alias("away"))


def _visits(build: PanelBuild, dataset: str) -> DataFrame:
    """How many visits of a segment and status fell on a day and were followed by one on ``next_day``.

    ``programme`` tells whether any of them had a line of the programme period.
    """
    lines = clean_lines(build.lines, build.trims).withColumn("day", date_from_code(F.col("date_code"))).where("day is not null")
    per_day = lines.groupBy("customer_code", "day").agg(F.max(F.col("period_code") == PROGRAMME_PERIOD).alias("programme"))
    level = segment_level(F.col("past_revenue"), build.q80, build.q95)
    kept = build.customers.where("has_history").select(
        "customer_code", F.element_at(F.array(*map(F.lit, GROUPS)), level).alias("Group"), F.col("status").alias("redeemer_latest_ind"))
    following = F.lead("day").over(Window.partitionBy("customer_code").orderBy("day"))
    return (per_day.join(kept, "customer_code").withColumn("next_day", following)
            .groupBy(F.lit(dataset).alias("Dataset"), "Group", "redeemer_latest_ind", "day", "next_day")
            .agg(F.count("*").alias("n"), F.max("programme").alias("programme")))


# ---------------------------------------------------------------- who will lapse

TARGETS = (PROGRAMME_PERIOD, PROGRAMME_PERIOD + 1)
MEASURES = ["latest", "visits", "revenue", "days_since", "usual_visits", "usual_revenue", "active_share"]


def lapse_forecast_all_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that a customer who bought in the period before buys nothing in the target period.

    The last known period is forecast too, as a test.  A logistic regression per layout and target learns from all
    earlier targets.  It sees purchases before the target only: status and segment become known later.  If all earlier
    customers ended alike, so will these; without any there is no forecast.  Written as table ``lapse_forecasts``.
    """
    cases = materialize(spark, reduce(DataFrame.union, [_cases(spark, panel_build(spark, data_dir, ds), ds) for ds in DATASETS]), "lapse-cases")
    ends = {(r["Dataset"], r["target_period"]): r for r in cases.where("lapsed is not null").groupBy("Dataset", "target_period").agg(
        F.count("*").alias("n"), F.sum("lapsed").alias("lapsed")).collect()}
    forecasts = []
    for dataset in DATASETS:
        for target in TARGETS:
            learned = [r for (ds, t), r in ends.items() if ds == dataset and t < target]
            n, lapsed = sum(r["n"] for r in learned), sum(r["lapsed"] for r in learned)
            of_layout = cases.where(F.col("Dataset") == dataset)
            wanted = of_layout.where(F.col("target_period") == target).withColumn("latest", F.lit(1.0))
            if 0 < lapsed < n:
                known = of_layout.where((F.col("target_period") < target) & F.col("lapsed").isNotNull())
                # earlier periods may have had another level of lapsing; the forecast takes the last one's
                known = known.withColumn("latest", (F.col("target_period") == max(r["target_period"] for r in learned)).cast("double"))
                features = VectorAssembler(inputCols=MEASURES, outputCol="features")
                model = LogisticRegression(labelCol="lapsed", regParam=1e-4, maxIter=50).fit(features.transform(known))
                scored = model.transform(features.transform(wanted)).withColumn("probability", vector_to_array("probability")[1])
            else:
                scored = wanted.withColumn("probability", F.lit(lapsed / n if n else None).cast("double"))
            forecasts.append(scored.select("Dataset", "target_period", "customer_code", "lapsed", "probability"))
    return written(reduce(DataFrame.union, forecasts), f"{output_root(spark)}/lapse_forecasts")


def _cases(spark: SparkSession, build: PanelBuild, dataset: str) -> DataFrame:
    """A row per target period and customer who bought in the period before, with measures of the time until then."""
    def revenue(p: int) -> Column:
        return F.coalesce(F.col(f"rev_{p}"), F.lit(0.0))

    def mean(values: list[Column]) -> Column:
        return reduce(add, values) / len(values)

    cases = []
    for target in range(2, TARGETS[-1] + 1):
        last, before = target - 1, [p for p in build.periods if p < target]
        if last not in before:
            continue
        visits = {p: F.log1p(F.coalesce(F.col(f"n_{p}"), F.lit(0)).cast("double")) for p in before}
        spent = {p: F.log1p(revenue(p)) for p in before}
        since = F.coalesce(F.lit(build.calendar.get(last)).cast("int") - F.col(f"last_{last}"), F.lit(NO_PURCHASE_RECENCY))
        cases.append(F.when(revenue(last) != 0, F.struct(
            F.lit(target).alias("target_period"),
            (revenue(target) == 0).cast("int").alias("lapsed") if target in build.periods else F.lit(None).cast("int").alias("lapsed"),
            visits[last].alias("visits"), spent[last].alias("revenue"), since.cast("double").alias("days_since"),
            mean(list(visits.values())).alias("usual_visits"), mean(list(spent.values())).alias("usual_revenue"),
            mean([(revenue(p) != 0).cast("double") for p in before]).alias("active_share"))))
    if not cases:
        return spark.createDataFrame([], "Dataset string, customer_code bigint, target_period int, lapsed int, " + ", ".join(f"{m} double" for m in MEASURES[1:]))
    return build.customers.where("has_history").select(F.lit(dataset).alias("Dataset"), "customer_code", F.inline(F.array_compact(F.array(*cases))))
