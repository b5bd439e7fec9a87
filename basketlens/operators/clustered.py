"""Standard errors that allow for repeated measurement of the same customers.

All customers of one status and spending level have the same regressors in every period.  So the coefficients of any
panel model, and the spread of its residuals within customers, follow from each such type's number of customers and the
means and covariances of an outcome over the periods: one pass over the customers serves all models.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.operators import ols


@dataclass
class CustomerType:
    """Customers whose regressors agree: their number, and an outcome's means and covariances over the periods."""

    status: float
    level: int
    customers: int
    mean: np.ndarray
    covariance: np.ndarray


def customer_types(paths: DataFrame, periods: list[int]) -> dict[str, list[CustomerType]]:
    """Types of customers by outcome; ``paths`` has a row per customer and outcome, with status, level and ``y_<period>``."""
    values = [F.col(f"y_{p}") for p in periods]
    both = [(i, j) for i in range(len(periods)) for j in range(i, len(periods))]
    found: dict[str, list[CustomerType]] = {}
    for r in paths.groupBy("outcome", "status", "level").agg(
            F.count("*").alias("n"), F.array(*map(F.avg, values)).alias("mean"),
            F.array(*[F.covar_pop(values[i], values[j]) for i, j in both]).alias("covariance")).collect():
        covariance = np.zeros((len(periods), len(periods)))
        for (i, j), c in zip(both, r["covariance"], strict=True):
            covariance[i, j] = covariance[j, i] = c
        found.setdefault(r["outcome"], []).append(CustomerType(r["status"], r["level"], r["n"], np.array(r["mean"]), covariance))
    return found


def clustered_effect(types: list[CustomerType], regressors: list[np.ndarray]) -> tuple[float | None, float | None]:
    """The last regressor's coefficient and its standard error, clustered by customer.

    ``regressors`` holds each type's matrix of periods by regressors.  Regressors that earlier ones determine drop out;
    if the last one does, there is neither value.
    """
    if not types:
        return None, None
    kept = ols.kept_columns(sum(t.customers * x.T @ x for t, x in zip(types, regressors, strict=True)))
    last = regressors[0].shape[1] - 1
    if last not in kept:
        return None, None
    designs = [x[:, kept] for x in regressors]
    inverse = np.linalg.inv(sum(t.customers * x.T @ x for t, x in zip(types, designs, strict=True)))
    coefficients = inverse @ sum(t.customers * x.T @ t.mean for t, x in zip(types, designs, strict=True))
    scores = np.zeros_like(inverse)
    for t, x in zip(types, designs, strict=True):
        residual = t.mean - x @ coefficients
        scores += t.customers * x.T @ (t.covariance + np.outer(residual, residual)) @ x
    customers = sum(t.customers for t in types)
    cells = customers * len(regressors[0])
    if customers < 2 or cells <= len(kept):
        return float(coefficients[-1]), None
    scale = customers / (customers - 1) * (cells - 1) / (cells - len(kept))
    return float(coefficients[-1]), math.sqrt(max(scale * (inverse @ scores @ inverse)[-1, -1], 0.0))


def holm_adjusted(p: list[float | None]) -> list[float | None]:
    """P-values adjusted for testing all of them together, by Holm's step-down rule; nulls are no tests."""
    order = sorted((i for i, value in enumerate(p) if value is not None), key=lambda i: p[i])
    adjusted: list[float | None] = [None] * len(p)
    highest = 0.0
    for done, i in enumerate(order):
        highest = max(highest, (len(order) - done) * p[i])
        adjusted[i] = min(highest, 1.0)
    return adjusted
