"""Exact-size random samples of customers, and quantile ranges of customer codes.

A customer is drawn when its seeded 64-bit hash is among the k smallest.  The
k-th smallest hash is found as an exact order statistic (no sort of all
customers, no single-partition window); ties on the hash, which become likely
with tens of billions of customers, are broken by the customer code.  The
sample is then a column expression, so the panel rows of drawn customers are
flagged without a join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.operators.quantiles import order_statistics


def seeded_hash(code: Column, seed: int) -> Column:
    return F.xxhash64(code, F.lit(seed))


@dataclass(frozen=True)
class HashSample:
    """Customers whose (hash, code) is at most (hash_bound, code_bound)."""

    seed: int
    size: int
    hash_bound: int | None
    code_bound: int | None

    def contains(self, code: Column) -> Column:
        if self.size == 0 or self.hash_bound is None:
            return F.lit(False)
        h = seeded_hash(code, self.seed)
        bound = F.lit(self.hash_bound)
        return (h < bound) | ((h == bound) & (code <= F.lit(self.code_bound)))


def exact_sample(customers: DataFrame, code_col: str, fraction, seed: int) -> HashSample:
    """A random sample of exactly floor(fraction x customers) distinct customers."""
    keyed = customers.select(F.col(code_col).alias("code")).withColumn("h", seeded_hash(F.col("code"), seed))
    n = keyed.count()
    k = math.floor(Fraction(str(fraction)) * n)
    if k == 0:
        return HashSample(seed, 0, None, None)
    bound = order_statistics(keyed, "h", [k])[k]
    below = keyed.filter(F.col("h") < F.lit(bound)).count()
    ties = keyed.filter(F.col("h") == F.lit(bound))
    code_bound = order_statistics(ties, "code", [k - below])[k - below]
    return HashSample(seed, k, bound, code_bound)


def train_split(customers: DataFrame, seed: int, train_fraction=0.8, code_col: str = "customer_code") -> HashSample:
    """The training customers: exactly floor(80 %) of them, drawn by seeded hash."""
    return exact_sample(customers, code_col, train_fraction, seed)


def split_label(sample: HashSample, code: Column) -> Column:
    return F.when(sample.contains(code), F.lit("train")).otherwise(F.lit("validation"))
