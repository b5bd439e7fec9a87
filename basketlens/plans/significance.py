"""Which loyalty effects are beyond chance."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators import ols
from basketlens.operators.clustered import CustomerType, clustered_effect, customer_types, holm_adjusted
from basketlens.operators.panel import OUTCOMES, PROGRAMME_PERIOD, PanelBuild, cell_measures, segment_level
from basketlens.plans.datasets import panel_build
from basketlens.plans.effects import GROUPS

DATASETS = ("dataset1", "dataset2", "dataset3")
#: A smaller standard error means that the model fits exactly, and tests nothing.
EXACT_FIT = 1e-9


def effects_significance_all_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The DiD effect per segment and the augmented DiD effect of every layout, with tests that can be relied on.

    A customer's periods are no independent observations, so errors are clustered by customer.  ``p_adjusted`` allows
    for the number of effects tested.  Without two redeemers and two non-redeemers there is no error.
    """
    rows = []
    for dataset in DATASETS:
        build = panel_build(spark, data_dir, dataset)
        types = customer_types(_paths(build), build.periods) if build.periods else {}
        models = [("DiD", g, y, False) for g in GROUPS for y in OUTCOMES] + [("ADiD", "total_", y, True) for y in OUTCOMES]
        for analysis, group, outcome, segments in models:
            own = [t for t in types.get(outcome, []) if group in ("total_", GROUPS[t.level - 1])]
            estimate, error = clustered_effect(own, [_regressors(t, build.periods, segments) for t in own])
            if min(sum(t.customers for t in own if t.status == status) for status in (0, 1)) < 2:
                error = None
            customers = sum(t.customers for t in own)
            p = ols.t_two_sided_p(estimate / error, customers - 1) if error is not None and error >= EXACT_FIT else None
            rows.append((dataset, analysis, group, outcome, customers, estimate, error, p))
    adjusted = holm_adjusted([r[-1] for r in rows])
    return spark.createDataFrame([(*r, a) for r, a in zip(rows, adjusted, strict=True)],
                                 "Dataset string, Analysis_name string, `Group` string, Dependent_variable string, customers bigint, "
                                 "Estimation double, SE double, p double, p_adjusted double")


def _paths(build: PanelBuild) -> DataFrame:
    """A row per study customer and outcome, with the outcome's value in every period."""
    cells = {p: cell_measures(F.col(f"rev_{p}"), F.col(f"qty_{p}"), F.col(f"n_{p}"), F.col(f"last_{p}"), F.lit(build.calendar.get(p)).cast("int"),
                              F.col("multiplicity")) for p in build.periods}
    outcomes = [F.struct(F.lit(y).alias("outcome"), *[cells[p][y].cast("double").alias(f"y_{p}") for p in build.periods]) for y in OUTCOMES]
    level = segment_level(F.col("past_revenue"), build.q80, build.q95)
    return build.study_customers().select("status", level.alias("level"), F.inline(F.array(*outcomes)))


def _regressors(customer: CustomerType, periods: list[int], segments: bool) -> np.ndarray:
    """A row per period: intercept, periods 2 to 4, status, the segment if asked for, and redeemer in the programme period."""
    segment = [customer.level == 2, customer.level == 3] if segments else []
    return np.array([[1, p == 2, p == 3, p == 4, customer.status, *segment, customer.status * (p == PROGRAMME_PERIOD)] for p in periods], float)
