"""Readers see all earlier rows of a part or all new ones, whenever a run stops."""

import datetime as dt

import pytest

from basketlens.plans import panels, quality
from tests.compare import spark_rows

SCHEMA = "v int, part string"


@pytest.mark.parametrize("cutoff", [None, dt.datetime(2020, 1, 1), dt.datetime(2023, 6, 1), dt.datetime(2030, 1, 1)])
def test_refreshed_panel_equals_one_from_all_lines(spark, sf0001, cutoff):
    refreshed = quality.panel_incremental_dataset1(spark, sf0001, *([cutoff] if cutoff else []))
    assert spark_rows(refreshed) == spark_rows(panels.panel_dataset1(spark, sf0001))
    report = {r.step: r for r in spark.read.parquet(f"{quality.output_root(spark)}/panel_refreshes").collect()}
    if cutoff and cutoff.year == 2030:
        assert (report["refreshed"].customers_recomputed, report["refreshed"].moved) == (0, "")
