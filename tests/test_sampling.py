"""Seeded exact-size customer samples."""

import math

from pyspark.sql import functions as F

from basketlens.operators.sampling import exact_sample


def test_sample_has_exact_size_and_is_repeatable(spark):
    customers = spark.range(1, 2358).withColumnRenamed("id", "customer_code")
    s = exact_sample(customers, "customer_code", 0.8, seed=11)
    n_in = customers.filter(s.contains(F.col("customer_code"))).count()
    assert n_in == math.floor(0.8 * 2357)
    again = exact_sample(customers, "customer_code", 0.8, seed=11)
    assert again == s
    other = exact_sample(customers, "customer_code", 0.8, seed=12)
    a = {r[0] for r in customers.filter(s.contains(F.col("customer_code"))).collect()}
    b = {r[0] for r in customers.filter(other.contains(F.col("customer_code"))).collect()}
    assert a != b and len(b) == len(a)


def test_small_fraction_and_empty_sample(spark):
    customers = spark.range(1, 41).withColumnRenamed("id", "customer_code")
    s = exact_sample(customers, "customer_code", 0.0625, seed=3)
    assert customers.filter(s.contains(F.col("customer_code"))).count() == 2
    tiny = spark.range(1, 10).withColumnRenamed("id", "customer_code")
    none = exact_sample(tiny, "customer_code", 0.0625, seed=3)
    assert tiny.filter(none.contains(F.col("customer_code"))).count() == 0
