"""Every job that has reference SQL gives the same rows as DuckDB on the sf0.01 tables."""

import os

import pytest

from basketlens.plans import churn, effects, panel_sql, panels, quality, reference_sql, reports
from tests.compare import duck, duck_rows, spark_rows
from tests.conftest import data_root

CASES = [
    (panels.panel_dataset1, panel_sql.PANEL_DATASET1_SQL),
    (panels.panel_dataset2, panel_sql.PANEL_DATASET2_SQL),
    (panels.panel_dataset3, panel_sql.PANEL_DATASET3_SQL),
    (panels.clean_lines_dataset1, reference_sql.CLEAN_LINES_DATASET1_SQL),
    (panels.period_calendar_dataset1, reference_sql.PERIOD_CALENDAR_DATASET1_SQL),
    (panels.no_history_customers_dataset1, reference_sql.NO_HISTORY_CUSTOMERS_DATASET1_SQL),
    (panels.purchases_by_period_dataset1, reference_sql.PURCHASES_BY_PERIOD_DATASET1_SQL),
    (panels.customer_segment_dataset1, reference_sql.CUSTOMER_SEGMENT_DATASET1_SQL),
    (panels.segment_revenue_dataset1, reference_sql.SEGMENT_REVENUE_DATASET1_SQL),
    (panels.churned_redeemers_dataset1, reference_sql.CHURNED_REDEEMERS_DATASET1_SQL),
    (panels.status_share_dataset1, reference_sql.STATUS_SHARE_DATASET1_SQL),
    (panels.small_quantity_profile_dataset1, reference_sql.SMALL_QUANTITY_PROFILE_DATASET1_SQL),
    (reports.descriptives_dataset1, reference_sql.DESCRIPTIVES_DATASET1_SQL),
    (reports.chart_revenue_by_segment_dataset1, reference_sql.CHART_REVENUE_BY_SEGMENT_DATASET1_SQL),
    (reports.line_distribution_summary, reference_sql.LINE_DISTRIBUTION_SUMMARY_SQL),
    (reports.summary_by_dataset, reference_sql.SUMMARY_BY_DATASET_SQL),
    (reports.summary_sheet_load, reference_sql.SUMMARY_SHEET_LOAD_SQL),
    (quality.outcomes_long_dataset1, reference_sql.OUTCOMES_LONG_DATASET1_SQL),
    (quality.mixed_status_customers, reference_sql.MIXED_STATUS_CUSTOMERS_SQL),
    (quality.lines_arrival_profile, reference_sql.LINES_ARRIVAL_PROFILE_SQL),
    (quality.duplicate_lines_report, reference_sql.DUPLICATE_LINES_REPORT_SQL),
    (effects.did_cell_means_dataset1, reference_sql.DID_CELL_MEANS_DATASET1_SQL),
    (effects.sdid_panel_dataset1, reference_sql.SDID_PANEL_DATASET1_SQL),
    (effects.sdid_noise_level_dataset1, reference_sql.SDID_NOISE_LEVEL_DATASET1_SQL),
    (churn.churn_clean_telco, reference_sql.CHURN_CLEAN_TELCO_SQL),
    (churn.churn_profile, reference_sql.CHURN_PROFILE_SQL),
    (churn.churn_encode, reference_sql.CHURN_ENCODE_SQL),
    (churn.churn_impute, reference_sql.CHURN_IMPUTE_SQL),
    (reports.descriptives_report, reference_sql.DESCRIPTIVES_REPORT_SQL),
    (reports.chart_tables_report, reference_sql.CHART_TABLES_REPORT_SQL),
    (quality.customer_buckets_dataset1, reference_sql.CUSTOMER_BUCKETS_DATASET1_SQL),
    (quality.cleaning_audit, reference_sql.CLEANING_AUDIT_SQL),
    (quality.panel_balance_check, reference_sql.PANEL_BALANCE_CHECK_SQL),
    (quality.lines_standardized, reference_sql.LINES_STANDARDIZED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    got = spark_rows(job(spark, sf001))
    want = duck_rows(duck(sf001), sql)
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, job, sql):
    """The small copy with nulls, repeated rows and repeated keys."""
    odd = os.path.join(data_root(), "odd")
    got = spark_rows(job(spark, odd))
    want = duck_rows(duck(odd), sql)
    assert len(got) == len(want)
    assert got == want
