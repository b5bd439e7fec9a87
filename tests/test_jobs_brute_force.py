"""Jobs without reference SQL, checked against brute-force numpy versions or their stated laws."""

import datetime as dt
import math

import numpy as np
import pandas as pd

from basketlens.plans import effects, panel_sql, panels, quality, reports
from basketlens.plans.datasets import panel_build
from tests.compare import duck, duck_rows, spark_rows


def brute_histogram(values):
    values = np.asarray(values, float)
    n, lo, hi = len(values), values.min(), values.max()
    k = math.ceil(math.log2(n) + 1)
    target = (hi - lo) / k
    w = min(m * 10.0 ** e for e in range(-12, 20) for m in (1, 2, 5) if m * 10.0 ** e >= target)
    start = math.floor(lo / w)
    edges = [start * w]
    while edges[-1] < hi:
        edges.append((start + len(edges)) * w)
    counts = [int(((values > a) & (values <= b)).sum()) + (int((values == a).sum()) if i == 0 else 0)
              for i, (a, b) in enumerate(zip(edges[:-1], edges[1:]))]
    return edges, counts


def test_histograms_match_brute_force(spark, sf001):
    got = pd.DataFrame([r.asDict() for r in reports.histograms_dataset1(spark, sf001).collect()])
    build = panel_build(spark, sf001, "dataset1")
    lines = build.lines.toPandas()
    q1 = build.trims.revenue_threshold
    series = {
        "revenue": lines.revenue_after_discount_incl_vat,
        "quantity": lines[(lines.revenue_after_discount_incl_vat < q1) & (lines.revenue_after_discount_incl_vat > 0)].quantity_sold,
        "past_revenue": build.customers.filter("has_history").toPandas().past_revenue,
    }
    for name, values in series.items():
        edges, counts = brute_histogram(values)
        mine = got[got.series == name].sort_values("lower")
        assert np.allclose(mine.lower, edges[:-1]) and np.allclose(mine.upper, edges[1:])
        assert list(mine["count"]) == counts and sum(counts) == len(values)


def test_approximate_thresholds_have_bounded_rank_error(spark, sf001):
    rows = {r["threshold"]: r for r in quality.approx_trim_thresholds_dataset1(spark, sf001).collect()}
    lines = panel_build(spark, sf001, "dataset1").lines.toPandas()
    rev = np.sort(lines.revenue_after_discount_incl_vat.to_numpy())
    for name, values in (("revenue", rev),):
        n = len(values)
        r = math.ceil(0.999 * n)
        v = rows[name]["value"]
        assert rows[name]["n"] == n and v in set(values)
        slack = 0.0001 * n
        assert (values <= v).sum() >= r - slack and (values >= v).sum() >= n - r - slack
    kept = lines[(lines.revenue_after_discount_incl_vat < rows["revenue"]["value"]) & (lines.revenue_after_discount_incl_vat > 0)]
    qty = np.sort(kept.quantity_sold.to_numpy())
    n, r, v = len(qty), math.ceil(0.999 * len(qty)), rows["quantity"]["value"]
    assert rows["quantity"]["n"] == n
    assert (qty <= v).sum() >= r - 0.0001 * n and (qty >= v).sum() >= n - r - 0.0001 * n


def test_approximate_segment_bounds_within_rank_window(spark, sf001):
    bounds = {r["bound"]: r["value"] for r in quality.approx_segment_bounds_dataset1(spark, sf001).collect()}
    past = np.sort(panel_build(spark, sf001, "dataset1").customers.filter("has_history").toPandas().past_revenue)
    m = len(past)
    for name, p in (("q80", 0.8), ("q95", 0.95)):
        lo = max(1, math.floor(p * m) - math.ceil(0.001 * m))
        hi = min(m, math.ceil(p * m) + math.ceil(0.001 * m))
        assert past[lo - 1] <= bounds[name] <= past[hi - 1]


def test_approximate_distinct_customers(spark, sf001):
    got = {(r["dataset"], r["period_code"]): r["customers"] for r in quality.approx_customers_by_period(spark, sf001).collect()}
    exact = dict(((d, p), n) for d, p, n in duck(sf001).sql("""
        SELECT 'dataset1', period_code, count(DISTINCT customer_code) FROM purchase_lines GROUP BY 2
        UNION ALL SELECT 'dataset2', CASE WHEN period_code = 0 THEN 3 ELSE period_code END, count(DISTINCT customer_card_number)
          FROM card_lines WHERE customer_card_number IS NOT NULL AND period_code IS NOT NULL GROUP BY 2
        UNION ALL SELECT 'dataset3', period_code, count(DISTINCT customer_card_number)
          FROM basket_lines WHERE customer_card_number IS NOT NULL AND period_code IS NOT NULL GROUP BY 2""").fetchall())
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert got[key] == n if n < 100 else abs(got[key] - n) <= 0.05 * n


def test_panel_as_of_equals_panel_of_arrived_lines(spark, sf001):
    cutoff = dt.datetime(2023, 11, 15, 12, 0, 0)
    got = spark_rows(quality.panel_as_of(spark, sf001, cutoff))
    con = duck(sf001)
    con.execute(f"CREATE OR REPLACE VIEW purchase_lines AS SELECT * FROM read_parquet('{sf001}/purchase_lines.parquet') "
                f"WHERE ingested_at <= TIMESTAMP '{cutoff}'")
    assert got == duck_rows(con, panel_sql.PANEL_DATASET1_SQL)
    late = quality.panel_as_of(spark, sf001, dt.datetime(2100, 1, 1))
    assert spark_rows(late) == spark_rows(panels.panel_dataset1(spark, sf001))
    assert quality.panel_as_of(spark, sf001, dt.datetime(2000, 1, 1)).count() == 0


def _design(cells, adid=False):
    r = cells.redeemer_latest_ind.to_numpy()
    cols = [np.ones(len(cells)), cells.period2, cells.period3, cells.period4, r]
    if adid:
        cols += [cells.medium_buyer, cells.heavy_buyer]
    cols.append(cells.period4 * r)
    return np.column_stack(cols).astype(float)


def test_predictions_summary_and_adid_match_least_squares(spark, sf001):
    cells = effects.study_panel(spark, sf001, "dataset1").toPandas()
    light = cells[cells.initial_expenditure_level == 1.0]
    x, y = _design(light), light.recency.to_numpy(float)
    b, rss, *_ = np.linalg.lstsq(x, y, rcond=None)
    preds = effects.did_predictions_dataset1(spark, sf001)
    assert preds.count() == 15 * len(cells)
    mine = preds.filter("`Group` = 'light_' AND Dependent_variable = 'recency'").toPandas().sort_values(
        ["customer_code", "period_code"])
    ref = cells.sort_values(["customer_code", "period_code"])
    assert np.allclose(mine.fitted.to_numpy(), _design(ref) @ b, atol=1e-8)
    assert np.allclose(mine.residual, mine.actual - mine.fitted)
    summary = {r["term"]: r for r in effects.ols_summary_dataset1(spark, sf001).collect()
               if r["Group"] == "light_" and r["Dependent_variable"] == "recency"}
    n, k = len(y), 6
    tss = float(((y - y.mean()) ** 2).sum())
    se = np.sqrt(rss[0] / (n - k) * np.diag(np.linalg.inv(x.T @ x)))
    for j, term in enumerate(["intercept", "period2", "period3", "period4", "redeemer_latest_ind",
                              "period4:redeemer_latest_ind"]):
        assert math.isclose(summary[term]["estimate"], b[j], rel_tol=1e-7, abs_tol=1e-8)
        assert math.isclose(summary[term]["se"], se[j], rel_tol=1e-7)
        assert math.isclose(summary[term]["r2"], 1 - rss[0] / tss, rel_tol=1e-7)
        assert summary[term]["n"] == n
    xa, ya = _design(cells, adid=True), cells.total_revenue.to_numpy(float)
    ba, rssa, *_ = np.linalg.lstsq(xa, ya, rcond=None)
    adid = {r["Dependent_variable"]: r for r in effects.adid_effects_dataset1(spark, sf001).collect()}
    assert math.isclose(adid["total_revenue"]["Estimation"], ba[-1], rel_tol=1e-7)
    sea = math.sqrt(rssa[0] / (len(ya) - 8) * np.linalg.inv(xa.T @ xa)[-1, -1])
    assert math.isclose(adid["total_revenue"]["SE"], sea, rel_tol=1e-7)


def test_vif_terms_match_auxiliary_regressions(spark, sf001):
    cells = effects.study_panel(spark, sf001, "dataset1").toPandas()
    x = _design(cells, adid=True)[:, 1:]
    names = ["period2", "period3", "period4", "redeemer_latest_ind", "medium_buyer", "heavy_buyer",
             "period4:redeemer_latest_ind"]
    got = {r["term"]: r["vif"] for r in effects.vif_terms_dataset1(spark, sf001).collect()}
    for j, name in enumerate(names):
        others = np.column_stack([np.ones(len(x))] + [x[:, i] for i in range(x.shape[1]) if i != j])
        beta, *_ = np.linalg.lstsq(others, x[:, j], rcond=None)
        resid = x[:, j] - others @ beta
        r2 = 1 - resid @ resid / ((x[:, j] - x[:, j].mean()) ** 2).sum()
        assert math.isclose(got[name], 1 / (1 - r2), rel_tol=1e-6)
