"""Retention, forecasts and the churn contact list."""

import numpy as np
import pandas as pd

from basketlens.operators.running import with_rank
from basketlens.plans import churn, customers, panels
from basketlens.session import output_root


def test_retention_equals_the_panels(spark, sf0001):
    rows = customers.retention_by_cohort(spark, sf0001).toPandas().set_index(["Dataset", "cohort", "redeemer_latest_ind", "period_code"]).sort_index()
    expected = []
    for ds in customers.DATASETS:
        cells = getattr(panels, f"panel_{ds}")(spark, sf0001).toPandas()
        cohort = cells[cells["churner"] == 0].groupby("customer_code")["period_code"].min()
        cells = cells.assign(Dataset=ds, cohort=cells["customer_code"].map(cohort)).query("period_code >= cohort")
        expected.append(cells.groupby(["Dataset", "cohort", "redeemer_latest_ind", "period_code"]).agg(
            customers=("customer_code", "size"), buyers=("churner", lambda c: (c == 0).sum()), revenue=("total_revenue", "sum")))
    expected = pd.concat(expected).sort_index()
    assert list(rows.index) == [(ds, int(c), r, p) for ds, c, r, p in expected.index]
    for column in expected:
        assert np.allclose(rows[column], expected[column])
    assert np.allclose(rows["retention"] * rows["customers"], rows["buyers"])


def test_forecasts_cover_every_series_and_day(spark, sf0001):
    rows = customers.sales_forecast_all_datasets(spark, sf0001).toPandas()
    assert ((rows["low"] <= rows["forecast"]) & (rows["forecast"] <= rows["high"])).all()
    assert (rows.groupby(["Dataset", "Group", "kind"])["day"].nunique() == customers.HORIZON).all()
    assert rows.loc[rows["kind"] == "future", "revenue"].isna().all()
    tested = rows[rows["kind"] == "test"].pivot_table(index=["Dataset", "day"], columns="Group", values="revenue")
    assert np.allclose(tested["total_"], tested.drop(columns="total_").sum(axis=1))


def test_forecast_learns_weekdays_and_spread():
    rng = np.random.default_rng(8)
    days = np.tile([100.0, 50, 60, 70, 80, 200, 0], 60)
    noisy = np.maximum(days + rng.normal(0, 10, len(days)) * (days > 0), 0)
    forecast, low, high = customers.forecast_weeks(noisy[:-28])
    actual = noisy[-28:]
    assert np.abs(actual - forecast).mean() < np.abs(actual - np.tile(noisy[-35:-28], 4)).mean()
    assert 0.6 <= ((low <= actual) & (actual <= high)).mean() <= 1
    for n in (0, 3, 7, 20):
        found = customers.forecast_weeks(days[:n])
        assert all(len(f) == 28 and np.isfinite(f).all() for f in found)


def test_churn_scores_are_held_out_and_ranked(spark, sf001):
    scores = churn.churn_risk_list(spark, sf001).toPandas()
    assert len(scores) == churn.churn_impute(spark, sf001).count() and scores["probability"].between(0, 1).all()
    ranked = scores.sort_values(["probability", "customer_id"], ascending=[False, True])
    assert (ranked["risk_decile"].to_numpy() == np.ceil(np.arange(1, len(ranked) + 1) * 10 / len(ranked))).all()
    churners, others = (scores.loc[scores["label"] == label, "probability"].to_numpy() for label in (1, 0))
    assert (churners[:, None] > others).mean() > 0.7 and abs(scores["probability"].mean() - scores["label"].mean()) < 0.03
    contacts = spark.read.parquet(f"{output_root(spark)}/churn_contacts").toPandas()
    assert set(contacts["customer_id"]) == set(scores.query("label == 0 and risk_decile == 1")["customer_id"])


def test_a_model_never_saw_the_subscribers_it_scores(spark, sf0001):
    """With churners in one part only, the other models learn of them, but its own model knows no churner."""
    data = churn.churn_impute(spark, sf0001)
    part = "pmod(xxhash64(customer_id, 42), 5)"
    scores = churn.held_out_scores(spark, data.withColumn("label", churn.F.expr(f"cast({part} = 0 and customer_id % 2 = 0 as int)")))
    own = scores.where(f"{part} = 0").select("probability").distinct().collect()
    assert [r.probability for r in own] == [0.0]


def test_rank_of_many_equal_rows(spark):
    df = spark.range(5000).selectExpr("id", "cast(id % 2 as double) v")
    ranks = with_rank(df, [churn.F.desc("v"), churn.F.asc("id")], "r").orderBy("r").collect()
    assert [r.r for r in ranks] == list(range(1, 5001))
    assert [r.id for r in ranks] == [*range(1, 5000, 2), *range(0, 5000, 2)]
