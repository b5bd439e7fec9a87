"""The DataFrame-level functions agree with the jobs built on the same operators."""

import math

from pyspark.sql import functions as F

from basketlens import api
from basketlens.plans import effects, panels, reports
from basketlens.plans.datasets import complete_lines, panel_build
from tests.compare import spark_rows


def test_clean_panel_and_models_match_the_jobs(spark, sf001):
    build = api.clean_panel(spark, complete_lines(spark, sf001, "dataset1"))
    assert spark_rows(build.panel) == spark_rows(panels.panel_dataset1(spark, sf001))
    study = build.study_panel()
    assert spark_rows(api.did(spark, study, dataset="dataset1")) == spark_rows(effects.did_effects_dataset1(spark, sf001))
    assert spark_rows(api.adid(spark, study, dataset="dataset1")) == spark_rows(effects.adid_effects_dataset1(spark, sf001))


def test_charts_and_ranges(spark, sf001):
    panel = panel_build(spark, sf001, "dataset1").panel
    chart = {(r["period_code"], r["status"]): r["value"] for r in api.chart_revenue(panel).collect()}
    for p in (1, 2, 3, 4):
        parts = sum(v for (q, s), v in chart.items() if q == p and s != -1)
        assert math.isclose(chart[(p, -1.0)], parts, rel_tol=1e-9)
    seg = {(r["initial_expenditure_level"], r["period_code"], r["redeemer_latest_ind"]): r["revenuesum"]
           for r in reports.chart_revenue_by_segment_dataset1(spark, sf001).collect()}
    totals = {}
    for (l, p, s), v in seg.items():
        if s == -1:
            totals[p] = totals.get(p, 0.0) + v
    assert all(math.isclose(totals[p], chart[(p, -1.0)], rel_tol=1e-9) for p in totals)
    build = panel_build(spark, sf001, "dataset1")
    ranges = api.customer_ranges(build, 5)
    lines = panels.kept_clean_lines(spark, sf001, "dataset1")
    running = api.running_revenue(lines, ranges).orderBy("bucket").collect()
    total = lines.agg(F.sum("revenue_after_discount_incl_vat")).first()[0]
    assert math.isclose(running[-1]["running_revenue"], total, rel_tol=1e-9)


def test_zero_fill(spark):
    df = spark.createDataFrame([(1, None, float("nan"), "x")], "a int, b double, c double, d string")
    assert api.zero_fill(df).first() == (1, 0.0, 0.0, "x")
