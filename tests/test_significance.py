"""Clustered errors and adjusted p-values of the loyalty effects."""

import numpy as np
import pytest

from basketlens.operators.clustered import CustomerType, clustered_effect, holm_adjusted
from basketlens.operators.panel import OUTCOMES
from basketlens.plans import effects, significance


def test_effects_and_errors_equal_those_of_the_cells(spark, sf0001):
    rows = significance.effects_significance_all_datasets(spark, sf0001).toPandas().set_index(["Dataset", "Analysis_name", "Group", "Dependent_variable"])
    assert len(rows) == 60
    for ds in significance.DATASETS:
        cells = effects.study_panel(spark, sf0001, ds).toPandas()
        cells["interaction"] = cells["period4"] * cells["redeemer_latest_ind"]
        for analysis, group, level, controls in [("DiD", g, i + 1, []) for i, g in enumerate(effects.GROUPS)] + [("ADiD", "total_", None, ["medium_buyer", "heavy_buyer"])]:
            own = cells if level is None else cells[cells["initial_expenditure_level"] == level]
            x = own[["period2", "period3", "period4", "redeemer_latest_ind", *controls, "interaction"]].to_numpy(float)
            x = np.column_stack([np.ones(len(x)), x])
            for y in OUTCOMES:
                row = rows.loc[ds, analysis, group, y]
                n = own["customer_code"].nunique()
                assert row["customers"] == n
                if np.linalg.matrix_rank(x) < x.shape[1]:
                    continue
                inverse = np.linalg.inv(x.T @ x)
                b = inverse @ x.T @ own[y].to_numpy(float)
                assert np.isclose(row["Estimation"], b[-1], rtol=1e-8, atol=1e-8)
                scores = (x * (own[y].to_numpy(float) - x @ b)[:, None])
                of_customer = np.unique(own["customer_code"], return_inverse=True)[1]
                sums = np.array([np.bincount(of_customer, s) for s in scores.T])
                scale = n / (n - 1) * (len(x) - 1) / (len(x) - x.shape[1])
                status = own.drop_duplicates("customer_code")["redeemer_latest_ind"]
                if min((status == 0).sum(), (status == 1).sum()) < 2:
                    assert np.isnan(row["SE"]) and np.isnan(row["p"]) and np.isnan(row["p_adjusted"])
                else:
                    assert np.isclose(row["SE"], np.sqrt(scale * (inverse @ sums @ sums.T @ inverse)[-1, -1]), rtol=1e-7, atol=1e-9)


def test_holm_adjustment_by_hand():
    assert holm_adjusted([0.01, None, 0.04, 0.03, 0.9]) == pytest.approx([0.04, None, 0.09, 0.09, 0.9])
    assert holm_adjusted([None]) == [None] and holm_adjusted([0.6, 0.7]) == [1.0, 1.0]


def test_no_effect_without_redeemers():
    same = CustomerType(0.0, 1, 3, np.array([1.0, 2.0]), np.eye(2))
    assert clustered_effect([same], [np.array([[1.0, 0, 0], [1, 1, 0]])]) == (None, None)
    assert clustered_effect([], []) == (None, None)
