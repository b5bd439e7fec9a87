"""Exact order statistics must equal those of a full sort; a coarse grid makes small inputs take several rounds."""

import math

import numpy as np
import pytest

from basketlens.operators import quantiles as q


def frame(spark, values, name="v"):
    return spark.createDataFrame([(float(v),) for v in values], f"{name} double")


def test_discrete_quantile_of_one_to_thousand(spark):
    df = frame(spark, range(1, 1001))
    assert q.discrete_quantile(df, "v", 0.999)[0] == 999.0
    assert q.discrete_quantile(df, "v", 0.999, grid=10)[0] == 999.0


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_bracketed_ranks_equal_sorted_ranks(spark, seed):
    rng = np.random.default_rng(seed)
    # many ties (rounded values) and a long tail
    values = np.round(rng.lognormal(2, 1.5, 5000), 0)
    df = frame(spark, values)
    ranks = [1, 17, 2500, 4995, 5000]
    got = q.order_statistics(df, "v", ranks, grid=20)
    srt = np.sort(values)
    assert got == {r: srt[r - 1] for r in ranks}


def test_interpolated_quantiles_match_linear_interpolation(spark):
    rng = np.random.default_rng(7)
    values = rng.normal(100, 30, 1237)
    df = frame(spark, values)
    probs = (0.25, 0.5, 0.8, 0.95)
    for kwargs in ({}, {"grid": 10}):
        got = q.interpolated_quantiles(df, "v", probs, **kwargs)
        for p in probs:
            assert math.isclose(got[p], float(np.quantile(values, p)), rel_tol=1e-12)


def test_grouped_quantiles_mix_small_and_large_groups(spark):
    rng = np.random.default_rng(3)
    rows = [("a", float(x)) for x in rng.normal(0, 1, 30)] + [("b", float(x)) for x in rng.exponential(5, 400)]
    rows += [("c", None), ("c", float("nan"))]  # missing values only: no quantiles for c
    df = spark.createDataFrame(rows, "g string, v double")
    got = q.grouped_interpolated_quantiles(df, ["g"], "v", (0.25, 0.75), grid=10)
    assert set(got) == {("a",), ("b",)}
    for g in ("a", "b"):
        vals = np.array([v for k, v in rows if k == g])
        for p in (0.25, 0.75):
            assert math.isclose(got[(g,)][p], float(np.quantile(vals, p)), rel_tol=1e-12)


def test_strict_trim_removes_every_tie(spark):
    from basketlens.operators.cleaning import trim_thresholds

    # made-up lines: 1000 revenues, the top 5 all equal to the 0.999 quantile value
    revenue = list(range(1, 996)) + [5000] * 5
    df = spark.createDataFrame([(float(r), 1.0) for r in revenue], "revenue_after_discount_incl_vat double, quantity_sold double")
    t = trim_thresholds(df)
    assert t.revenue_threshold == 5000.0
    kept = df.filter(df.revenue_after_discount_incl_vat < t.revenue_threshold).count()
    assert kept == 995


def test_grouped_quantiles_of_large_groups_share_passes(spark):
    rng = np.random.default_rng(21)
    rows = []
    for g in ("a", "b", "c"):
        vals = np.round(rng.lognormal(3, 1, 3000), 1)  # rounded: many ties
        rows += [(g, float(x)) for x in vals]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = (0.25, 0.5, 0.75)
    got = q.grouped_interpolated_quantiles(df, ["g"], "v", probs, grid=20)
    for g in ("a", "b", "c"):
        vals = np.array([v for k, v in rows if k == g])
        for p in probs:
            assert math.isclose(got[(g,)][p], float(np.quantile(vals, p)), rel_tol=1e-12)


def test_grouped_quantiles_with_ties(spark):
    rows = [("a", float(x)) for x in [3, 1, 2, 2, 2, 9, 9]] + [("b", 5.0)] + [("b", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = (0.1, 0.5, 0.9)
    got = q.grouped_interpolated_quantiles(df, ["g"], "v", probs)
    assert set(got) == {("a",), ("b",)}
    vals = np.array([3, 1, 2, 2, 2, 9, 9], dtype=float)
    for p in probs:
        assert math.isclose(got[("a",)][p], float(np.quantile(vals, p)), rel_tol=1e-12)
        assert got[("b",)][p] == 5.0


def test_grouped_quantiles_do_not_depend_on_the_grid(spark):
    rng = np.random.default_rng(5)
    rows = [(g, float(x)) for g in ("a", "b") for x in np.round(rng.normal(10, 3, 700), 2)]
    rows += [("a", float("nan")), ("b", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = (0.25, 0.5, 0.75)
    coarse = q.grouped_interpolated_quantiles(df, ["g"], "v", probs, grid=5)
    fine = q.grouped_interpolated_quantiles(df, ["g"], "v", probs)
    for g in ("a", "b"):
        vals = np.array([v for k, v in rows if k == g and v is not None and not np.isnan(v)])
        for p in probs:
            assert math.isclose(coarse[(g,)][p], float(np.quantile(vals, p)), rel_tol=1e-12)
            assert math.isclose(fine[(g,)][p], float(np.quantile(vals, p)), rel_tol=1e-12)


def test_ranks_inside_long_runs_of_equal_values(spark):
    df = spark.range(300_000).selectExpr("cast(if(id < 100000, 1, if(id < 299998, 2, id)) as double) as v")
    ranks = [1, 100_000, 100_001, 299_998, 299_999, 300_000]
    assert q.order_statistics(df, "v", ranks, grid=50) == dict(zip(ranks, [1.0, 1.0, 2.0, 2.0, 299_998.0, 299_999.0]))


def test_neighbouring_integers_that_doubles_cannot_tell_apart(spark):
    df = spark.range(40).selectExpr("id + 9007199254740992123 as v")
    assert q.order_statistics(df, "v", [1, 7, 20, 40]) == {r: 9007199254740992122 + r for r in (1, 7, 20, 40)}


def test_groups_may_have_null_keys_and_infinite_values(spark):
    inf = float("inf")
    df = spark.createDataFrame([(None, 1.0), (None, 3.0), ("a", -inf), ("a", 5.0), ("a", inf)], "g string, v double")
    assert q.grouped_interpolated_quantiles(df, ["g"], "v", (0.5,)) == {(None,): {0.5: 2.0}, ("a",): {0.5: 5.0}}
