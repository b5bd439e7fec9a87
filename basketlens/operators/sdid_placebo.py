"""Placebo standard errors of synthetic difference-in-differences effects.

A placebo leaves out the treated units and calls as many controls treated.  The spread of the effects that
placebos seem to have is the standard error; unlike the jackknife's, it exists with one treated unit too.

Every placebo is a synthetic-control problem of its own.  Those of all groups and outcomes are solved together: the
controls are stored in blocks of about ``BLOCK``, and each pass over them gives the sums that hundreds of
problems need for their next Newton step, by matrix products within a block.  With one treated unit each
control is the placebo once.  Otherwise random sets are drawn: how many of them fall into each block comes from the
multivariate hypergeometric distribution, and a block's generator draws them there, so every set of the
wanted size is equally likely and no list of units is gathered.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators.sdid import STEP_SIZES, Problem, SdidFit, advance_dual, start_dual, time_weights
from basketlens.session import materialize

BLOCK = 10_000
#: Placebos solved together in a problem, if each control is one.
AT_ONCE = 200
KEY = ["Group", "Dependent_variable"]
PAIRS = [(i, j) for i in range(4) for j in range(i, 4)]
MOMENTS = [f"m{i}" for i in range(4)] + [f"m{i}{j}" for i, j in PAIRS]
NEWTON = ([f"q{i}" for i in range(len(STEP_SIZES))] + ["sw", *[f"swa{i}" for i in range(3)], "na", *[f"sa{i}" for i in range(3)]]
          + [f"saa{i}{j}" for i in range(3) for j in range(i, 3)])
WEIGHTED = ["sw", *[f"swy{i}" for i in range(4)]]


@dataclass
class Placebos:
    """A problem's placebos that are solved together."""

    number: int
    centre: np.ndarray
    seed: int
    #: Of each placebo, how many units it takes from each block; or the units before each block and the placebos' units.
    drawn: np.ndarray | None = None
    before: np.ndarray | None = None
    units: np.ndarray | None = None
    points: np.ndarray | None = None
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def treated(self, block: int, n: int) -> np.ndarray:
        """Whether each of the block's units (rows) is treated in each placebo (columns)."""
        if self.drawn is None:
            return np.arange(n)[:, None] + self.before[block] == self.units[self.ids]
        order = np.random.default_rng([self.seed, self.number, block]).random((n, len(self.drawn)))[:, self.ids]
        last = np.append(np.sort(order, axis=0), np.full((1, len(self.ids)), -1.0), axis=0)
        return order <= last[self.drawn[self.ids, block] - 1, np.arange(len(self.ids))]


def placebo_errors(spark: SparkSession, fit: SdidFit, replications: int = 200, seed: int = 1234) -> dict[tuple[str, str], tuple[int, float]]:
    """Number of placebos and standard error of every problem with more controls than treated units.

    With one treated unit the time grows with the square of the controls, as each of them is compared with all others.
    """
    problems = {key: p for key, p in fit.problems.items() if p.solvable and p.n_control > p.n_treated}
    if not problems:
        return {}
    blocks = _blocks(spark, fit.controls, problems)
    sizes = {key: np.zeros(_block_count(p), np.int64) for key, p in problems.items()}
    for r in blocks.select(*KEY, "block", F.size("y1").alias("n")).collect():
        sizes[r["Group"], r["Dependent_variable"]][r["block"]] = r["n"]
    taus: dict[tuple, list[float]] = {key: [] for key in problems}
    number = {key: i for i, key in enumerate(sorted(problems))}
    wanted = {key: p.n_control if p.n_treated == 1 else replications for key, p in problems.items()}
    while open_ := {key: p for key, p in problems.items() if len(taus[key]) < wanted[key]}:
        work = {}
        for key, p in open_.items():
            placebos = Placebos(number[key], np.array(p.treated_means), seed)
            if p.n_treated == 1:
                placebos.before = np.cumsum(sizes[key]) - sizes[key]
                placebos.units = np.arange(len(taus[key]), min(len(taus[key]) + AT_ONCE, wanted[key]))
            else:
                rng = np.random.default_rng([seed, number[key]])
                placebos.drawn = rng.multivariate_hypergeometric(sizes[key], p.n_treated, replications)
            placebos.ids = np.arange(len(placebos.units if placebos.drawn is None else placebos.drawn))
            work[key] = placebos
        for key, found in _effects(blocks, open_, work).items():
            taus[key] += found
    return {key: (len(t), float(np.std(t))) for key, t in taus.items()}


def _block_count(p: Problem) -> int:
    return math.ceil(p.n_control / BLOCK)


def _blocks(spark: SparkSession, controls: DataFrame, problems: dict) -> DataFrame:
    """The controls' outcomes, in the same order in every pass, one row per block."""
    counts = spark.createDataFrame([(*key, _block_count(p)) for key, p in problems.items()], "`Group` string, Dependent_variable string, blocks int")
    placed = controls.join(F.broadcast(counts), KEY).withColumn("block", F.expr("cast(pmod(xxhash64(customer_code), blocks) as int)"))
    units = F.sort_array(F.collect_list(F.struct("customer_code", "y1", "y2", "y3", "y4"))).alias("units")
    return materialize(spark, placed.groupBy(*KEY, "block").agg(units).select(*KEY, "block", *[f"units.y{t}" for t in (1, 2, 3, 4)]), "sdid-blocks")


def _summed(blocks: DataFrame, work: dict[tuple, Placebos], sums: Callable, names: list[str]) -> dict[tuple, dict]:
    """The sums over all blocks of what ``sums(placebos, outcomes, treated)`` gives: a row per placebo, a column per name."""
    def of_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                group, outcome, block = (batch.column(c)[row].as_py() for c in (*KEY, "block"))
                placebos = work.get((group, outcome))
                if placebos is None:
                    continue
                y = np.stack([batch.column(f"y{t}")[row].values.to_numpy(zero_copy_only=False) for t in (1, 2, 3, 4)], axis=1)
                found = sums(placebos, y, placebos.treated(block, len(y)))
                ids = np.append(placebos.ids, -1)[:len(found)]
                yield pa.RecordBatch.from_arrays([pa.array([group] * len(found)), pa.array([outcome] * len(found)), pa.array(ids), *map(pa.array, found.T.copy())],
                                                 [*KEY, "placebo", *names])

    schema = ", ".join(["`Group` string", "Dependent_variable string", "placebo bigint", *[f"{n} double" for n in names]])
    rows = blocks.mapInArrow(of_blocks, schema).groupBy(*KEY, "placebo").agg(*[F.sum(n).alias(n) for n in names]).collect()
    return {(r["Group"], r["Dependent_variable"], r["placebo"]): r.asDict() for r in rows}


def _moments(placebos: Placebos, y: np.ndarray, treated: np.ndarray) -> np.ndarray:
    """Sums and products of the outcomes of each placebo's treated units, and last those of all units."""
    z = y - placebos.centre
    return np.column_stack([treated, np.ones(len(y))]).T @ np.column_stack([z, *[z[:, i] * z[:, j] for i, j in PAIRS]])


def _slack(placebos: Placebos, y: np.ndarray, treated: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centred paths, and each unit's slack at the current point and along the direction; a treated unit never has a weight."""
    path = y[:, :3] - y[:, :3].mean(axis=1, keepdims=True)
    at, along = placebos.points[:, :4], placebos.points[:, 4:8]
    base = at[:, 3] - path @ at[:, :3].T
    base[treated] = -np.inf
    return path, base, along[:, 3] - path @ along[:, :3].T


def _newton(placebos: Placebos, y: np.ndarray, treated: np.ndarray) -> np.ndarray:
    """What ``advance_dual`` needs of each placebo."""
    path, base, along = _slack(placebos, y, treated)
    tried = [(np.maximum(base + s * along, 0) ** 2).sum(axis=0) for s in STEP_SIZES]
    weight = np.maximum(base + along, 0)
    has = (weight > 0).astype(float)
    weight /= 2 * placebos.points[:, 8]
    products = np.stack([path[:, i] * path[:, j] for i in range(3) for j in range(i, 3)], axis=1)
    return np.column_stack([*tried, weight.sum(axis=0), weight.T @ path, has.sum(axis=0), has.T @ path, has.T @ products])


def _weighted(placebos: Placebos, y: np.ndarray, treated: np.ndarray) -> np.ndarray:
    """Weights of each placebo's controls, and their outcomes by weight."""
    weight = np.maximum(_slack(placebos, y, treated)[1], 0)
    return np.column_stack([weight.sum(axis=0), weight.T @ (y - placebos.centre)])


def _effects(blocks: DataFrame, problems: dict[tuple, Problem], work: dict[tuple, Placebos]) -> dict[tuple, list[float]]:
    """The effect of every placebo: time and unit weights are found anew, with the problem's own regularisation."""
    moments = _summed(blocks, work, _moments, MOMENTS)
    placebo, left_mean = {}, {}
    for key, p in problems.items():
        total = np.array([moments[*key, -1][m] for m in MOMENTS])
        for i in work[key].ids.tolist():
            of_treated = np.array([moments[*key, i][m] for m in MOMENTS])
            n = p.n_control - p.n_treated
            left = (total - of_treated) / n
            cov = np.zeros((4, 4))
            for (a, b), product in zip(PAIRS, left[4:], strict=True):
                cov[a, b] = cov[b, a] = product - left[a] * left[b]
            one = Problem(*key, n, p.n_treated, noise=p.noise, zeta_omega=p.zeta_omega, zeta_lambda=p.zeta_lambda,
                          treated_means=(of_treated[:4] / p.n_treated + work[key].centre).tolist(), cov=cov)
            time_weights(one)
            placebo[*key, i], left_mean[*key, i] = one, left[:4]
    weighted = {k: p for k, p in placebo.items() if start_dual(p)}
    active = dict(weighted)
    while active:
        sums = _summed(blocks, _with_points(work, active), _newton, NEWTON)
        active = {k: p for k, p in active.items() if not advance_dual(p, sums[k])}
    if weighted:
        for k, r in _summed(blocks, _with_points(work, weighted), _weighted, WEIGHTED).items():
            left_mean[k] = np.array([r[f"swy{t}"] for t in range(4)]) / r["sw"]
    found = {key: [] for key in problems}
    for (*key, i), p in placebo.items():
        apart = np.array(p.treated_means) - work[tuple(key)].centre - left_mean[*key, i]
        found[tuple(key)].append(float(apart[3] - p.lam @ apart[:3]))
    return found


def _with_points(work: dict[tuple, Placebos], active: dict[tuple, Problem]) -> dict[tuple, Placebos]:
    """The placebos still to be solved, with point, direction and regularisation of each."""
    chosen = {}
    for key, placebos in work.items():
        ids = [i for i in placebos.ids.tolist() if (*key, i) in active]
        if ids:
            points = np.array([[*active[*key, i].y, active[*key, i].nu, *active[*key, i].direction, active[*key, i].eta] for i in ids])
            chosen[key] = Placebos(placebos.number, placebos.centre, placebos.seed, placebos.drawn, placebos.before, placebos.units, points, np.array(ids))
    return chosen
