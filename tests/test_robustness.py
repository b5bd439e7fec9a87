"""Checks of the effects against plain versions on the panels of the small tables."""

import math

import numpy as np
import pytest

from basketlens.operators.nearest import nearest_by_value
from basketlens.operators.panel import OUTCOMES
from basketlens.plans import effects, robustness

GROUPS = effects.GROUPS


def study_cells(spark, data_dir, dataset):
    cells = effects.study_panel(spark, data_dir, dataset).toPandas()
    cells["group"] = [GROUPS[int(level) - 1] for level in cells["initial_expenditure_level"]]
    return cells


def regressors(cells, augmented=False):
    r, last = cells["redeemer_latest_ind"], cells["period4"]
    controls = [cells["medium_buyer"], cells["heavy_buyer"]] if augmented else []
    return np.column_stack([np.ones(len(cells)), cells["period2"], cells["period3"], last, r, *controls, last * r]).astype(float)


def close(a, b, tolerance=1e-7):
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-7))


def fitted(train, cells, outcome, augmented):
    x = regressors(train, augmented)
    if np.linalg.matrix_rank(x) < x.shape[1]:
        return None
    return regressors(cells, augmented) @ np.linalg.lstsq(x, train[outcome].astype(float), rcond=None)[0]


def test_residual_quantiles(spark, sf001):
    cells = study_cells(spark, sf001, "dataset1")
    rows = robustness.residual_quantiles_dataset1(spark, sf001).collect()
    assert len(rows) == 20
    for r in rows:
        own = cells if r.Group == "total_" else cells[cells["group"] == r.Group]
        residual = own[r.Dependent_variable].astype(float) - fitted(own, own, r.Dependent_variable, r.Analysis_name == "ADiD")
        assert r.n == len(own)
        for got, q in zip(r[4:], (0, 0.25, 0.5, 0.75, 1), strict=True):
            assert close(got, float(np.quantile(residual, q)), 1e-6)


def test_cross_validation(spark, sf001):
    cells = study_cells(spark, sf001, "dataset1")
    fold = cells["customer_code"] % 5
    rows = robustness.did_cross_validation_dataset1(spark, sf001).collect()
    assert len(rows) == 40
    for r in (row for row in rows if row.Dependent_variable in ("total_revenue", "recency")):
        errors = {True: [], False: []}
        for g in GROUPS if r.Group == "total_" else [r.Group]:
            own = cells["group"] == g
            for k in range(5):
                asked = cells[own & (fold == k)]
                for inside in (True, False):
                    train = (own if r.Analysis_name == "DiD" else own | True) & (inside | (fold != k))
                    errors[inside].append(asked[r.Dependent_variable] - fitted(cells[train], asked, r.Dependent_variable, r.Analysis_name == "ADiD"))
        for inside, rmse, mae in ((True, r.IN_RMSE, r.IN_MAE), (False, r.OUT_RMSE, r.OUT_MAE)):
            e = np.concatenate(errors[inside])
            assert r.cells == len(e) and close(rmse, math.sqrt((e ** 2).mean())) and close(mae, np.abs(e).mean())


def test_recency_sensitivity(spark, sf001):
    rows = robustness.recency_sensitivity_all_datasets(spark, sf001, (140, 300)).collect()
    assert len(rows) == 18
    known = {(r.Dataset, r.Group): r for r in effects.did_effects_all_datasets(spark, sf001).where("Dependent_variable = 'recency'").collect()}
    cells = study_cells(spark, sf001, "dataset1")
    for r in rows:
        if r.no_purchase_days == 140:
            assert close(r.Estimation, known[r.Dataset, r.Group].Estimation) and close(r.SE, known[r.Dataset, r.Group].SE)
        elif r.Dataset == "dataset1":
            own = cells[cells["group"] == r.Group]
            empty = own["recency_last_date"].isna()
            y = own["recency"].where(~empty, r.no_purchase_days).astype(float)
            x = regressors(own)
            b = np.linalg.lstsq(x, y, rcond=None)[0]
            variance = ((y - x @ b) ** 2).sum() / (len(y) - 6) * np.linalg.inv(x.T @ x)[5, 5]
            assert (r.cells, r.empty_cells) == (len(own), empty.sum())
            assert close(r.Estimation, b[5]) and close(r.SE, math.sqrt(variance))


def test_matched_effects(spark, sf001):
    found = {(r.Dataset, r.Group, r.Dependent_variable): r for r in robustness.matched_effects_all_datasets(spark, sf001).collect()}
    assert len(found) == 45
    for ds in robustness.DATASETS:
        cells = study_cells(spark, sf001, ds)
        before, after = cells[cells["period_code"] != 4].groupby("customer_code"), cells[cells["period_code"] == 4].set_index("customer_code")
        people = after[["group", "redeemer_latest_ind"]].assign(cents=(before["total_revenue"].sum() * 100).round().astype(int))
        change = after[OUTCOMES].astype(float) - before[OUTCOMES].mean()
        for g in GROUPS:
            own = people[people["group"] == g]
            redeemers, controls = own[own["redeemer_latest_ind"] == 1], own[own["redeemer_latest_ind"] == 0]
            match = {c: min(controls.index, key=lambda o: (abs(controls["cents"][o] - cents), o)) for c, cents in redeemers["cents"].items()}
            for y in OUTCOMES:
                r = found[ds, g, y]
                assert (r.redeemers, r.controls_used) == (len(match), len(set(match.values())))
                assert close(r.mean_gap, np.mean([abs(own["cents"][c] - own["cents"][m]) for c, m in match.items()]))
                assert close(r.Estimation, np.mean([change[y][c] - change[y][m] for c, m in match.items()]))


@pytest.mark.parametrize("ranges", [2, 7])
def test_nearest_by_value_over_range_borders(spark, ranges):
    rng = np.random.default_rng(2)
    rows = [("ab"[i % 2], i, int(v), 1.0) for i, v in enumerate(rng.integers(0, 60, 80))]
    controls = [("a", 1000 - i, int(v), float(v)) for i, v in enumerate([3, 3, 20, 22, 57, 57])] + [("c", 1, 5, 1.0), ("a", 7, None, 1.0)]
    schema = "part string, id bigint, v int, m double"
    found = nearest_by_value(spark.createDataFrame([*rows, ("a", 99, None, 1.0)], schema), spark.createDataFrame(controls, schema), ["part"], "v", "id", ["m"], ranges).collect()
    expected = {}
    for part, _, v, _ in rows:
        if part == "a":
            best = min((c for c in controls if c[0] == "a" and c[2] is not None), key=lambda c: (abs(c[2] - v), c[1]))
            expected[v] = (expected.get(v, (0,))[0] + 1, best[1], abs(best[2] - v), best[3])
    assert {r.v: (r.n, r.match_id, r.gap, r.match_m) for r in found} == expected
