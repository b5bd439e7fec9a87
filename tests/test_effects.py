"""Effect study: DiD against numpy least squares, split laws, result-table laws and upserts."""

import math

import numpy as np
from pyspark.sql import functions as F

from basketlens.plans import effects
from basketlens.plans.datasets import panel_build

GROUP_OF_LEVEL = {1.0: "light_", 2.0: "medium_", 3.0: "heavy_"}


def test_did_matches_least_squares(spark, sf001):
    got = {(r["Group"], r["Dependent_variable"]): r for r in effects.did_effects_dataset1(spark, sf001).collect()}
    cells = effects.study_panel(spark, sf001, "dataset1").toPandas()
    assert len(got) == 15
    for (g, y), row in got.items():
        sub = cells[cells.initial_expenditure_level.map(GROUP_OF_LEVEL) == g]
        r = sub.redeemer_latest_ind.to_numpy()
        x = np.column_stack([np.ones(len(sub)), sub.period2, sub.period3, sub.period4, r, sub.period4 * r])
        yy = sub[y].to_numpy(float)
        b, rss, *_ = np.linalg.lstsq(x, yy, rcond=None)
        n, k = len(yy), 6
        se = math.sqrt(rss[0] / (n - k) * np.linalg.inv(x.T @ x)[5, 5])
        assert math.isclose(row["Estimation"], b[5], rel_tol=1e-7, abs_tol=1e-9)
        assert math.isclose(row["SE"], se, rel_tol=1e-7)
        aic = n * math.log(2 * math.pi * rss[0] / n) + n + 2 * (k + 1)
        assert math.isclose(row["AIC"], aic, rel_tol=1e-9)
        # in-sample errors are over all study cells, every group included
        xa = np.column_stack([np.ones(len(cells)), cells.period2, cells.period3, cells.period4,
                              cells.redeemer_latest_ind, cells.period4 * cells.redeemer_latest_ind])
        e = cells[y].to_numpy(float) - xa @ b
        assert math.isclose(row["IN_RMSE"], math.sqrt(np.mean(e * e)), rel_tol=1e-7)
        assert math.isclose(row["IN_MAE"], np.mean(np.abs(e)), rel_tol=1e-7)
        assert row["OUT_RMSE"] is None


def test_adid_segments_equal_did_estimates(spark, sf001):
    did = {(r["Group"], r["Dependent_variable"]): r["Estimation"] for r in effects.did_effects_dataset1(spark, sf001).collect()}
    adid = {(r["Group"], r["Dependent_variable"]): r["Estimation"] for r in effects.adid_segments_dataset1(spark, sf001).collect()}
    for key, v in did.items():
        assert math.isclose(adid[key], v, rel_tol=1e-9, abs_tol=1e-9)


def test_split_is_exact_and_whole_customers(spark, sf001):
    split = effects.train_validation_split_dataset1(spark, sf001, seed=5)
    n = split.count()
    assert split.filter("split = 'train'").count() == math.floor(0.8 * n)
    assert split.select("customer_code").distinct().count() == n
    again = effects.train_validation_split_dataset1(spark, sf001, seed=5)
    assert split.exceptAll(again).count() == 0
    sub = effects.train_subsample_dataset2(spark, sf001, seed=5)
    m = sub.count()
    assert sub.filter("in_subsample = 1").count() == math.floor(0.0625 * m)


def test_out_of_sample_laws(spark, sf001):
    rows = effects.did_out_of_sample_dataset1(spark, sf001).collect()
    assert len(rows) == 20
    for r in rows:
        if r["Estimation"] is None:
            continue
        assert 0 <= r["IN_MAE"] <= r["IN_RMSE"] and 0 <= r["OUT_MAE"] <= r["OUT_RMSE"] and r["SE"] >= 0


def test_results_upsert_keeps_one_row_per_key(spark, sf0001):
    table = effects.results_upsert(spark, sf0001)
    keys = ["Dataset", "Analysis_name", "Group", "Dependent_variable"]
    assert table.count() == 145
    assert table.select(*keys).distinct().count() == 145
    counts = {r["Dataset"]: r["count"] for r in table.groupBy("Dataset").count().collect()}
    assert counts == {"dataset1": 35, "dataset2_full": 20, "dataset3_full": 20, "dataset2_part": 35, "dataset3_part": 35}
    # a rerun of one dataset replaces its rows and leaves the others as they were
    before = table.filter(F.col("Dataset") != "dataset1").collect()
    effects.effects_report_dataset1(spark, sf0001)
    after = effects.read_results(spark)
    assert after.count() == 145
    assert sorted(map(tuple, after.filter(F.col("Dataset") != "dataset1").collect())) == sorted(map(tuple, before))
    for r in after.collect():
        for m in ("SE", "IN_RMSE", "IN_MAE", "OUT_RMSE", "OUT_MAE"):
            assert r[m] is None or r[m] >= 0
        if r["IN_MAE"] is not None:
            assert r["IN_MAE"] <= r["IN_RMSE"] + 1e-12


def test_segments_without_treated_give_nulls(spark, sf0001):
    # at the smallest scale the heavy segment of the study panel has no treated customer
    rows = {(r["Group"], r["Dependent_variable"]): r for r in effects.sdid_effects_dataset1(spark, sf0001).collect()}
    build = panel_build(spark, sf0001, "dataset1")
    treated = build.study_panel().filter("sdid_treatment = 1").groupBy("initial_expenditure_level").count().collect()
    with_treated = {GROUP_OF_LEVEL[r[0]] for r in treated}
    for (g, y), r in rows.items():
        assert (r["tau"] is None) == (g not in with_treated)


def test_event_study_matches_least_squares(spark, sf001):
    got = effects.did_event_study_dataset1(spark, sf001).collect()
    assert len(got) == 45
    cells = effects.study_panel(spark, sf001, "dataset1").toPandas()
    sub = cells[cells.initial_expenditure_level == 2.0]
    r = sub.redeemer_latest_ind.to_numpy()
    x = np.column_stack([np.ones(len(sub)), sub.period2, sub.period3, sub.period4, r,
                         sub.period2 * r, sub.period3 * r, sub.period4 * r])
    b, rss, *_ = np.linalg.lstsq(x, sub.frequency.to_numpy(float), rcond=None)
    cov = rss[0] / (len(sub) - 8) * np.linalg.inv(x.T @ x)
    for row in got:
        if row["Group"] == "medium_" and row["Dependent_variable"] == "frequency":
            j = 3 + row["period_code"]
            assert math.isclose(row["estimate"], b[j], rel_tol=1e-7, abs_tol=1e-9)
            assert math.isclose(row["se"], math.sqrt(cov[j, j]), rel_tol=1e-7)
            assert 0 <= row["p"] <= 1 and row["placebo"] == int(row["period_code"] < 4)


def test_fused_did_and_adid_equal_separate_fits(spark, sf001):
    from pyspark.sql import functions as F

    panel = effects.study_panel(spark, sf001, "dataset1")
    split = effects.study_split(spark, sf001, "dataset1", seed=9)
    flag = split.contains(F.col("customer_code"))
    train, validation = panel.filter(flag), panel.filter(~flag)
    fused = effects.did_and_adid_results(train, validation, "d")
    did, _ = effects.ols_results(train, validation, effects.did_design(), effects.group_column(), effects.GROUPS, "d", "DiD")
    adid, _ = effects.ols_results(train, validation, effects.adid_design(), F.lit("total_"), ["total_"], "d", "ADiD")
    assert len(fused) == len(did + adid) == 20
    for a, b in zip(fused, did + adid):
        assert a[:4] == b[:4]
        for x, y in zip(a[4:], b[4:]):
            assert (x is None and y is None) or math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12)
