"""Time between visits, and forecasts of customers who will lapse."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from basketlens.functions.columns import date_from_code
from basketlens.plans import lapsing, panels


def test_curves_equal_a_count_by_hand(spark, sf0001):
    found = {(*r[:5],): r[5:] for r in lapsing.repurchase_curves_all_datasets(spark, sf0001).collect()}
    expected = {}
    for ds in lapsing.DATASETS:
        lines = panels.kept_clean_lines(spark, sf0001, ds).withColumn("day", date_from_code(lapsing.F.col("date_code")))
        lines = lines.where("day is not null").select("customer_code", "day", "period_code").collect()
        cells = getattr(panels, f"panel_{ds}")(spark, sf0001).select("customer_code", "initial_expenditure_level", "redeemer_latest_ind").distinct().collect()
        kinds = {c: (lapsing.GROUPS[int(level) - 1], status) for c, level, status in cells}
        start, last = min(r.day for r in lines if r.period_code == 4), max(r.day for r in lines)
        days = defaultdict(set)
        for r in lines:
            days[r.customer_code, "programme" if r.day >= start else "before"].add(r.day)
        watched, returned = defaultdict(Counter), defaultdict(Counter)
        for (customer, phase), visits in days.items():
            curve = (ds, *kinds[customer], phase)
            visits = sorted(visits)
            for day, following in zip(visits, visits[1:]):
                watched[curve][(following - day).days] += 1
                returned[curve][(following - day).days] += 1
            end = last if phase == "programme" else start - timedelta(days=1)
            watched[curve][(end - visits[-1]).days] += 1
        for curve, lengths in watched.items():
            away = 1.0
            for day in range(1, max(lengths) + 1):
                at_risk = sum(n for length, n in lengths.items() if length >= day)
                away *= 1 - returned[curve][day] / at_risk
                expected[(*curve, day)] = (at_risk, returned[curve][day], pytest.approx(away, abs=1e-12))
    assert found == expected


def test_forecasts_cover_active_customers_and_rank_them(spark, sf001):
    rows = lapsing.lapse_forecast_all_datasets(spark, sf001).toPandas()
    for ds in lapsing.DATASETS:
        cells = getattr(panels, f"panel_{ds}")(spark, sf001).toPandas().pivot(index="customer_code", columns="period_code", values=["churner", "frequency"])
        for target in lapsing.TARGETS:
            own = rows[(rows["Dataset"] == ds) & (rows["target_period"] == target)].set_index("customer_code")
            active = cells[cells["churner", target - 1] == 0]
            assert sorted(own.index) == sorted(active.index) and own["probability"].between(0, 1).all()
            if target == 4:
                assert (own["lapsed"] == active["churner", 4].reindex(own.index)).all()
                fewest = -active["frequency", 3].reindex(own.index)
                assert _area(own["lapsed"], own["probability"]) > _area(own["lapsed"], fewest) - 0.05
            else:
                assert own["lapsed"].isna().all()


def _area(label, score) -> float:
    """Area under the ROC curve: how often a lapsed customer has the higher score."""
    lapsed, others = score[label == 1].to_numpy(), score[label == 0].to_numpy()
    return np.mean((lapsed[:, None] > others) + 0.5 * (lapsed[:, None] == others))
