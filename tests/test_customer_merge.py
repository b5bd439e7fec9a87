"""Merged per-customer sums of two disjoint line sets equal the sums of their union."""

from basketlens.operators.panel import customer_periods, customer_sums, finish_customers, merge_customer_sums, sum_columns
from tests.compare import spark_rows

SCHEMA = ("customer_code bigint, period_code int, date_code int, revenue_after_discount_incl_vat double, "
          "quantity_sold double, redeemer_latest_ind int")

# made-up lines: a customer with both statuses, one with an unusual status, one seen in one set only
FIRST = [(1, 1, 20230105, 10.0, 1.0, 0), (1, 2, 20230410, 5.5, 2.0, 0), (2, 1, 20230102, 7.0, 1.0, 1),
         (3, 3, 20230801, 2.0, 1.0, 2), (3, 1, 20230101, 4.0, 3.0, 2)]
SECOND = [(1, 2, 20230420, 1.5, 1.0, 1), (1, 4, 20231101, 8.0, 4.0, 1), (2, 3, 20230715, 3.0, 1.0, 1),
          (3, 2, 20230505, 6.0, 2.0, 7), (4, 4, 20231201, 9.0, 1.0, 0)]
PERIODS = [1, 2, 3, 4]


def test_merged_sums_equal_sums_of_union(spark):
    first = spark.createDataFrame(FIRST, SCHEMA)
    second = spark.createDataFrame(SECOND, SCHEMA)
    old = customer_periods(first, PERIODS).select("customer_code", *sum_columns(PERIODS))
    merged = finish_customers(merge_customer_sums(old.unionByName(customer_sums(second, PERIODS)), PERIODS), PERIODS)
    whole = customer_periods(first.unionByName(second), PERIODS)
    cols = whole.columns
    assert spark_rows(merged.select(*cols)) == spark_rows(whole)
