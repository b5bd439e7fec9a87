"""Least squares for many small models in two passes over the data.

All models that share a design are fitted together: one grouped aggregate
returns, per group, the cross products X'X, X'y for every outcome and the
count.  The driver solves each k x k system (k <= 8), dropping regressors
that are linear combinations of earlier ones (in column order, as a pivoted
QR would).  A second pass applies the coefficients as literal column
expressions to compute residual sums, so the work per model is independent of
the number of rows and the number of models costs only columns, not passes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALIAS_TOLERANCE = 1e-9


@dataclass
class Design:
    """Named regressors (the intercept is always first) and the outcomes."""

    regressors: dict  # name -> Column, intercept excluded
    outcomes: list

    @property
    def names(self) -> list:
        return ["(Intercept)"] + list(self.regressors)

    def columns(self) -> list:
        return [F.lit(1.0)] + [c.cast("double") for c in self.regressors.values()]


@dataclass
class Fit:
    group: str
    outcome: str
    names: list
    n: int
    coef: list  # None for a dropped regressor
    xtx_inv_diag: list  # None for a dropped regressor
    rss: float | None = None
    tss: float | None = None
    extra: dict = field(default_factory=dict)

    @property
    def k(self) -> int:
        return sum(c is not None for c in self.coef)

    def estimate(self, name: str):
        return self.coef[self.names.index(name)]

    def prediction(self, x: list[Column]) -> Column:
        expr = F.lit(0.0)
        for b, c in zip(self.coef, x):
            if b is not None:
                expr = expr + F.lit(float(b)) * c
        return expr


def cross_product_sums(df: DataFrame, group: Column, design: Design) -> dict:
    """One aggregate: per group, n, X'X, X'y and sum of y (and y^2) for every outcome."""
    x = design.columns()
    k = len(x)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(k):
        for j in range(i, k):
            aggs.append(F.sum(x[i] * x[j]).alias(f"xx_{i}_{j}"))
    for o, y in enumerate(design.outcomes):
        yc = F.col(y).cast("double")
        aggs.append(F.sum(yc).alias(f"sy_{o}"))
        aggs.append(F.sum(yc * yc).alias(f"yy_{o}"))
        for i in range(k):
            aggs.append(F.sum(x[i] * yc).alias(f"xy_{i}_{o}"))
    out = {}
    for r in df.groupBy(group.alias("g")).agg(*aggs).collect():
        xtx = np.zeros((k, k))
        for i in range(k):
            for j in range(i, k):
                xtx[i, j] = xtx[j, i] = r[f"xx_{i}_{j}"] or 0.0
        xty = {
            y: np.array([r[f"xy_{i}_{o}"] or 0.0 for i in range(k)]) for o, y in enumerate(design.outcomes)
        }
        sy = {y: r[f"sy_{o}"] or 0.0 for o, y in enumerate(design.outcomes)}
        yy = {y: r[f"yy_{o}"] or 0.0 for o, y in enumerate(design.outcomes)}
        out[r["g"]] = {"n": r["n"], "xtx": xtx, "xty": xty, "sy": sy, "yy": yy}
    return out


def kept_columns(xtx: np.ndarray, tol: float = ALIAS_TOLERANCE) -> list[int]:
    """Regressors kept in column order; a column explained by earlier kept ones is dropped."""
    kept: list[int] = []
    for j in range(xtx.shape[0]):
        ajj = xtx[j, j]
        if ajj <= 0:
            continue
        if kept:
            akk = xtx[np.ix_(kept, kept)]
            akj = xtx[kept, j]
            resid = ajj - akj @ np.linalg.solve(akk, akj)
        else:
            resid = ajj
        if resid > tol * ajj:
            kept.append(j)
    return kept


def solve(group: str, design: Design, sums: dict) -> list[Fit]:
    """Coefficients of every outcome of one group from its cross products."""
    xtx = sums["xtx"]
    names = design.names
    kept = kept_columns(xtx)
    inv = np.linalg.inv(xtx[np.ix_(kept, kept)]) if kept else None
    fits = []
    for y in design.outcomes:
        coef = [None] * len(names)
        diag = [None] * len(names)
        if kept:
            b = inv @ sums["xty"][y][kept]
            for pos, j in enumerate(kept):
                coef[j] = float(b[pos])
                diag[j] = float(inv[pos, pos])
        n = sums["n"]
        tss = sums["yy"][y] - (sums["sy"][y] ** 2) / n if n else None
        fit = Fit(group, y, names, n, coef, diag, tss=tss)
        fit.extra["mean"] = sums["sy"][y] / n if n else None
        fits.append(fit)
    return fits


def fit_groups(df: DataFrame, group: Column, design: Design) -> dict:
    """``{(group, outcome): Fit}`` for every group present in ``df``."""
    fits = {}
    for g, sums in cross_product_sums(df, group, design).items():
        for f in solve(g, design, sums):
            fits[(g, f.outcome)] = f
    return fits


def residual_sums(df: DataFrame, design: Design, fits: dict, own_group: Column | None) -> dict:
    """One pass: per model, residual sums over all rows of ``df`` and over the model's own group.

    Returns ``{(group, outcome): {"n": rows, "sse": .., "sae": .., "own_n": .., "own_sse": ..}}``.
    """
    return residual_sums_many(df, [(design, fits, own_group)])[0]


def residual_sums_many(df: DataFrame, families: list) -> list:
    """Residual sums of several model families (design, fits, own group) in one pass over ``df``."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    keys = []
    for fam, (design, fits, own_group) in enumerate(families):
        x = design.columns()
        for idx, ((g, y), f) in enumerate(sorted(fits.items(), key=lambda kv: (str(kv[0][0]), kv[0][1]))):
            if f.k == 0:
                continue
            e = F.col(y).cast("double") - f.prediction(x)
            tag = f"{fam}_{idx}"
            aggs.append(F.sum(e * e).alias(f"sse_{tag}"))
            aggs.append(F.sum(F.abs(e)).alias(f"sae_{tag}"))
            if own_group is not None:
                mine = own_group == F.lit(g)
                aggs.append(F.sum(F.when(mine, e * e)).alias(f"own_sse_{tag}"))
                aggs.append(F.count(F.when(mine, F.lit(1))).alias(f"own_n_{tag}"))
            keys.append((fam, tag, (g, y), own_group is not None))
    r = df.agg(*aggs).first()
    out = [dict() for _ in families]
    for fam, tag, key, own in keys:
        entry = {"n": r["rows"], "sse": r[f"sse_{tag}"], "sae": r[f"sae_{tag}"]}
        if own:
            entry["own_sse"] = r[f"own_sse_{tag}"]
            entry["own_n"] = r[f"own_n_{tag}"]
        out[fam][key] = entry
    return out


def sub_sums(sums: dict, columns: list[int]) -> dict:
    """Cross products of a subset of the columns (the intercept must be kept first)."""
    return {
        "n": sums["n"],
        "xtx": sums["xtx"][np.ix_(columns, columns)],
        "xty": {y: v[columns] for y, v in sums["xty"].items()},
        "sy": sums["sy"],
        "yy": sums["yy"],
    }


def add_sums(parts: list) -> dict:
    """Cross products of the union of disjoint row sets."""
    first = parts[0]
    return {
        "n": sum(p["n"] for p in parts),
        "xtx": sum(p["xtx"] for p in parts),
        "xty": {y: sum(p["xty"][y] for p in parts) for y in first["xty"]},
        "sy": {y: sum(p["sy"][y] for p in parts) for y in first["sy"]},
        "yy": {y: sum(p["yy"][y] for p in parts) for y in first["yy"]},
    }


def information_criteria(n: int, k: int, rss: float):
    """Gaussian AIC and BIC with k coefficients plus the variance."""
    if not n or rss is None or rss <= 0:
        return None, None
    base = n * math.log(2 * math.pi * rss / n) + n
    return base + 2 * (k + 1), base + math.log(n) * (k + 1)


def standard_error(fit: Fit, name: str):
    j = fit.names.index(name)
    if fit.coef[j] is None or fit.rss is None or fit.n - fit.k <= 0:
        return None
    return math.sqrt(max(fit.rss / (fit.n - fit.k) * fit.xtx_inv_diag[j], 0.0))


# ---------------------------------------------------------------- Student t

NODES, WEIGHTS = np.polynomial.legendre.leggauss(100)


def _sine_area(angle: float, power: float) -> tuple[float, float]:
    """The integral of sin(x)^power from 0 to ``angle``, as a share of the last value and that value's logarithm.

    Only the stretch before ``angle`` is summed where the integrand has not yet fallen below e^-40 of its last value.
    """
    width = angle
    if power > 0:
        slope = power / math.tan(angle)
        width = min(angle, math.sqrt(80 / power), 40 / slope if slope > 0 else angle)
    x = angle - width * (1 - NODES) / 2
    last = power * math.log(math.sin(angle))
    return float(WEIGHTS @ np.exp(power * np.log(np.sin(x)) - last)) * width / 2, last


def t_two_sided_p(t: float, df: float):
    """P(|T| >= |t|) for Student's t with ``df`` >= 1 degrees of freedom.

    With T = sqrt(df) / tan(x), the tail is the part of the area under sin(x)^(df - 1) that lies below the angle of t.
    """
    if t is None or df is None or df <= 0 or math.isnan(t):
        return None
    if math.isinf(t):
        return 0.0
    tail, last = _sine_area(math.atan2(math.sqrt(df), abs(t)), df - 1)
    half, _ = _sine_area(math.pi / 2, df - 1)
    return min(tail / half * math.exp(last), 1.0)


# ---------------------------------------------------------------- collinearity

def correlation_from_sums(xtx: np.ndarray, n: int) -> np.ndarray | None:
    """Correlation matrix of the non-intercept columns from X'X with the intercept first."""
    means = xtx[0, 1:] / n
    cov = xtx[1:, 1:] / n - np.outer(means, means)
    sd = np.sqrt(np.clip(np.diag(cov), 0, None))
    if np.any(sd <= 1e-12):
        return None
    return cov / np.outer(sd, sd)


def variance_inflation(corr: np.ndarray | None) -> list:
    """1 / (1 - R^2) of every column on the others: the diagonal of the inverse correlation."""
    if corr is None:
        return [None] * 0
    if abs(np.linalg.det(corr)) < 1e-12:
        return [None] * corr.shape[0]
    return [float(v) for v in np.diag(np.linalg.inv(corr))]


def generalized_vif(corr: np.ndarray | None, block: list[int]):
    """det(R_BB) det(R_OO) / det(R) for the columns in ``block``."""
    if corr is None:
        return None
    det = np.linalg.det(corr)
    if abs(det) < 1e-12:
        return None
    other = [i for i in range(corr.shape[0]) if i not in block]
    d_b = np.linalg.det(corr[np.ix_(block, block)])
    d_o = np.linalg.det(corr[np.ix_(other, other)]) if other else 1.0
    return float(d_b * d_o / det)


def centred_sums(df: DataFrame, design: Design, fits: dict, own_group: Column) -> dict:
    """Total sum of squares of each model's outcome around its group mean (one pass)."""
    aggs = []
    keys = []
    for idx, ((g, y), f) in enumerate(sorted(fits.items(), key=lambda kv: (str(kv[0][0]), kv[0][1]))):
        mean = f.extra.get("mean")
        if mean is None:
            continue
        dev = F.col(y).cast("double") - F.lit(mean)
        aggs.append(F.sum(F.when(own_group == F.lit(g), dev * dev)).alias(f"tss_{idx}"))
        keys.append((idx, (g, y)))
    if not aggs:
        return {}
    r = df.agg(*aggs).first()
    return {key: r[f"tss_{idx}"] for idx, key in keys}
