"""Batched least squares against numpy, aliasing, information criteria and the t tail."""

import math

import numpy as np
from pyspark.sql import functions as F

from basketlens.operators import ols


def test_batched_fit_matches_lstsq_and_drops_aliased_terms(spark):
    rng = np.random.default_rng(5)
    rows = []
    for g in ("g1", "g2"):
        for i in range(300):
            x1 = float(rng.integers(0, 2))
            x2 = float(rng.normal())
            # in g2 the status column is constant, so its interaction is aliased
            s = float(rng.integers(0, 2)) if g == "g1" else 1.0
            y = 1.5 + 2 * x1 - 0.5 * x2 + 3 * s + 4 * x1 * s + rng.normal(0, 0.3)
            rows.append((g, x1, x2, s, y))
    df = spark.createDataFrame(rows, "g string, x1 double, x2 double, s double, y double")
    design = ols.Design({"x1": F.col("x1"), "x2": F.col("x2"), "s": F.col("s"), "x1:s": F.col("x1") * F.col("s")}, ["y"])
    fits = ols.fit_groups(df, F.col("g"), design)
    res = ols.residual_sums(df, design, fits, F.col("g"))
    for g in ("g1", "g2"):
        sub = [r for r in rows if r[0] == g]
        x = np.array([[1, r[1], r[2], r[3], r[1] * r[3]] for r in sub])
        y = np.array([r[4] for r in sub])
        f = fits[(g, "y")]
        if g == "g1":
            b, rss, *_ = np.linalg.lstsq(x, y, rcond=None)
            assert np.allclose([f.coef[i] for i in range(5)], b, atol=1e-9)
            f.rss = res[(g, "y")]["own_sse"]
            assert math.isclose(f.rss, float(rss[0]), rel_tol=1e-9)
            sigma2 = f.rss / (len(y) - 5)
            se = math.sqrt(sigma2 * np.linalg.inv(x.T @ x)[4, 4])
            assert math.isclose(ols.standard_error(f, "x1:s"), se, rel_tol=1e-9)
            aic, bic = ols.information_criteria(len(y), 5, f.rss)
            loglik = -len(y) / 2 * (math.log(2 * math.pi) + math.log(f.rss / len(y)) + 1)
            assert math.isclose(aic, -2 * loglik + 2 * 6, rel_tol=1e-12)
            assert math.isclose(bic, -2 * loglik + math.log(len(y)) * 6, rel_tol=1e-12)
        else:
            # s is constant (aliased with the intercept), and x1:s equals x1
            assert f.coef[3] is None and f.coef[4] is None
            assert f.k == 3


def test_student_t_two_sided_tail():
    # reference values of the t distribution
    assert math.isclose(ols.t_two_sided_p(2.0, 10), 0.07338803477074, rel_tol=1e-9)
    assert math.isclose(ols.t_two_sided_p(1.96, 1e6), 0.04999579, rel_tol=1e-5)
    assert math.isclose(ols.t_two_sided_p(0.0, 5), 1.0)
    for t in (0.01, 1.0, 7.0, 1e6):  # closed forms for one and two degrees of freedom
        assert math.isclose(ols.t_two_sided_p(t, 1), 2 * math.atan2(1, t) / math.pi, rel_tol=1e-12)
        assert math.isclose(ols.t_two_sided_p(-t, 2), 2 / (2 + t * t + t * math.sqrt(2 + t * t)), rel_tol=1e-12)
    assert math.isclose(ols.t_two_sided_p(4.0, 1e9), math.erfc(4 / math.sqrt(2)), rel_tol=1e-6)


def test_vif_and_generalized_vif_match_direct_regressions():
    rng = np.random.default_rng(2)
    n = 500
    a = rng.normal(size=n)
    b = 0.6 * a + rng.normal(size=n)
    c = rng.normal(size=n)
    x = np.column_stack([np.ones(n), a, b, c])
    corr = ols.correlation_from_sums(x.T @ x, n)
    vifs = ols.variance_inflation(corr)
    for j in range(3):
        others = np.column_stack([np.ones(n)] + [x[:, 1 + k] for k in range(3) if k != j])
        beta, *_ = np.linalg.lstsq(others, x[:, 1 + j], rcond=None)
        resid = x[:, 1 + j] - others @ beta
        r2 = 1 - resid @ resid / np.sum((x[:, 1 + j] - x[:, 1 + j].mean()) ** 2)
        assert math.isclose(vifs[j], 1 / (1 - r2), rel_tol=1e-9)
    # a one-column block gives the ordinary VIF
    assert math.isclose(ols.generalized_vif(corr, [0]), vifs[0], rel_tol=1e-9)
