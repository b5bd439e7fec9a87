"""Checks of the loyalty effects: placebo errors, residuals, held-out errors, matched customers, assumed recency."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators import ols
from basketlens.operators.nearest import nearest_by_value
from basketlens.operators.panel import OUTCOMES, PROGRAMME_PERIOD, PanelBuild, cell_measures, segment_level
from basketlens.operators.quantiles import grouped_interpolated_quantiles
from basketlens.operators.sdid_placebo import placebo_errors
from basketlens.plans.datasets import panel_build
from basketlens.plans.effects import GROUPS, INTERACTION, adid_design, did_design, group_column, sdid_fit, study_panel

DATASETS = ("dataset1", "dataset2", "dataset3")


def sdid_placebo_dataset1(spark: SparkSession, data_dir: str, replications: int = 200, seed: int = 1234) -> DataFrame:
    """Placebo standard error of every synthetic DiD effect of the first layout.

    ``placebos`` is their number: all controls where one customer is treated, else ``replications``; 0 without
    more controls than treated customers.
    """
    fit = sdid_fit(spark, data_dir, "dataset1")
    errors = placebo_errors(spark, fit, replications, seed)
    rows = []
    for g in GROUPS:
        for y in OUTCOMES:
            p = fit.problems.get((g, y))
            rows.append((g, y, p.n_control if p else 0, p.n_treated if p else 0, *errors.get((g, y), (0, None))))
    return spark.createDataFrame(rows, "`Group` string, Dependent_variable string, n_control bigint, n_treated bigint, placebos bigint, se double")


# ---------------------------------------------------------------- residuals and held-out errors

QUARTILES = (0, 0.25, 0.5, 0.75, 1)


def residual_quantiles_dataset1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest, largest and quartile residuals of every first-layout DiD and augmented DiD model.

    The residuals of all 20 models are computed anew in each pass of the quantile search, so they are never stored.
    """
    panel = study_panel(spark, data_dir, "dataset1")
    models = [("DiD", group_column(), did_design()), ("ADiD", F.lit("total_"), adid_design())]
    residuals, fits = [], {}
    for analysis, group, design in models:
        found = ols.fit_groups(panel, group, design)
        fits |= {(analysis, *key): f for key, f in found.items()}
        for y in OUTCOMES:
            of_group = [F.when(group == g, F.col(y).cast("double") - f.prediction(design.columns())) for (g, outcome), f in found.items() if outcome == y]
            if of_group:
                residuals.append(F.struct(F.lit(analysis).alias("analysis"), group.alias("group"), F.lit(y).alias("outcome"), F.coalesce(*of_group).alias("residual")))
    quantiles = {}
    if residuals:
        cells = panel.select(F.explode(F.array(*residuals)).alias("r")).select("r.*")
        quantiles = grouped_interpolated_quantiles(cells, ["analysis", "group", "outcome"], "residual", QUARTILES)
    rows = []
    for key in [("DiD", g, y) for g in GROUPS for y in OUTCOMES] + [("ADiD", "total_", y) for y in OUTCOMES]:
        f = fits.get(key)
        known = f is not None and f.estimate(INTERACTION) is not None
        rows.append((*key, f.n if f else 0, *[quantiles[key][q] if known else None for q in QUARTILES]))
    return spark.createDataFrame(rows, "Analysis_name string, `Group` string, Dependent_variable string, n bigint, "
                                       "min double, q1 double, median double, q3 double, max double")


FOLDS = 5


def did_cross_validation_dataset1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the segment models and of the augmented model on each segment's own customers, in sample and held out.

    Customers form five folds by their code.  One pass gives the cross products of every segment and fold; a model
    without a fold comes from the sums of the others, and a second pass takes all errors.
    """
    panel = study_panel(spark, data_dir, "dataset1").withColumns({"segment": group_column(), "fold": F.col("customer_code") % FOLDS})
    did, full = did_design(), adid_design()
    own = [full.names.index(n) for n in did.names]
    sums = ols.cross_product_sums(panel, F.struct("segment", "fold"), full)
    sums = {tuple(key): s for key, s in sums.items()}

    def coefficients(design: ols.Design, parts: list, columns: list[int]) -> list | None:
        """Coefficients by outcome, if the cells determine all of them."""
        if not parts:
            return None
        fits = ols.solve("", design, ols.sub_sums(ols.add_sums(parts), columns))
        return None if any(b is None for f in fits for b in f.coef) else [f.coef for f in fits]

    models = {}
    for segment, fold in sums:
        for held_out in (None, fold):
            others = {key: s for key, s in sums.items() if key[1] != held_out}
            models[segment, fold, "DiD", held_out is None] = coefficients(did, [s for (g, _), s in others.items() if g == segment], own)
            models[segment, fold, "ADiD", held_out is None] = coefficients(full, list(others.values()), list(range(len(full.names))))
    kinds = [("DiD", True), ("DiD", False), ("ADiD", True), ("ADiD", False)]
    errors = _errors_by_cell_group(spark, panel, {"DiD": did, "ADiD": full}, models, list(sums), kinds)
    rows = []
    for analysis in ("DiD", "ADiD"):
        for g in [*GROUPS, "total_"]:
            cells = [key for key in sums if g in (key[0], "total_")]
            n = sum(sums[key]["n"] for key in cells)
            for i, y in enumerate(OUTCOMES):
                metrics = []
                for inside in (True, False):
                    if not n or any(models[*key, analysis, inside] is None for key in cells):
                        metrics += [None, None]
                        continue
                    squares, sizes = (sum(errors[key][f"{kind}_{analysis}_{inside}_{i}"] for key in cells) for kind in ("squares", "sizes"))
                    metrics += [math.sqrt(squares / n), sizes / n]
                rows.append((analysis, g, y, n, *metrics))
    return spark.createDataFrame(rows, "Analysis_name string, `Group` string, Dependent_variable string, cells bigint, "
                                       "IN_RMSE double, IN_MAE double, OUT_RMSE double, OUT_MAE double")


def _errors_by_cell_group(spark: SparkSession, panel: DataFrame, designs: dict, models: dict, cells: list, kinds: list) -> dict:
    """Sums of squared and absolute errors of every segment and fold, from the models that its cells need."""
    if not cells:
        return {}
    names = [f"{analysis}_{inside}" for analysis, inside in kinds]
    schema = "segment string, fold bigint, " + ", ".join(f"{n} array<array<double>>" for n in names)
    table = spark.createDataFrame([(*key, *[models[*key, *kind] for kind in kinds]) for key in cells], schema)
    aggs = []
    for (analysis, _), name in zip(kinds, names, strict=True):
        x = designs[analysis].columns()
        for i, y in enumerate(OUTCOMES):
            fitted = reduce(add, [F.col(name)[i][j] * c for j, c in enumerate(x)])
            error = F.col(y).cast("double") - fitted
            aggs += [F.sum(error * error).alias(f"squares_{name}_{i}"), F.sum(F.abs(error)).alias(f"sizes_{name}_{i}")]
    # one row per segment and fold
    joined = panel.join(F.broadcast(table), ["segment", "fold"]).groupBy("segment", "fold").agg(*aggs)
    return {(r["segment"], r["fold"]): r for r in joined.collect()}


# ---------------------------------------------------------------- assumed recency

def recency_sensitivity_all_datasets(spark: SparkSession, data_dir: str, no_purchase_days: Sequence[int] = (140, 210, 280)) -> DataFrame:
    """The DiD effect on recency for several numbers of days assumed for a customer who bought nothing in a period.

    Recency is a known part plus the assumed days in empty cells.  Both parts are outcomes of one pass, and the
    effect and its error for any number of days follow from them.
    """
    empty = F.col("recency_last_date").isNull()
    design = ols.Design(did_design().regressors, ["known", "empty"])
    rows = []
    for dataset in DATASETS:
        panel = study_panel(spark, data_dir, dataset).withColumns({"known": F.when(empty, 0).otherwise(F.col("recency")), "empty": empty.cast("int")})
        sums = ols.cross_product_sums(panel, group_column(), design)
        for g in GROUPS:
            s = sums.get(g)
            known, none = ols.solve(g, design, s) if s else (None, None)
            for days in no_purchase_days:
                if s is None or known.estimate(INTERACTION) is None:
                    rows.append((dataset, g, days, s["n"] if s else 0, int(s["sy"]["empty"]) if s else 0, None, None))
                    continue
                coef = [None if a is None else a + days * b for a, b in zip(known.coef, none.coef, strict=True)]
                fit = ols.Fit(g, "recency", known.names, known.n, coef, known.xtx_inv_diag)
                # no cell has both parts, so the squares add up
                squares = s["yy"]["known"] + days ** 2 * s["yy"]["empty"]
                explained = sum(b * (s["xty"]["known"][i] + days * s["xty"]["empty"][i]) for i, b in enumerate(coef) if b is not None)
                fit.rss = max(squares - explained, 0.0)
                rows.append((dataset, g, days, known.n, int(s["sy"]["empty"]), fit.estimate(INTERACTION), ols.standard_error(fit, INTERACTION)))
    return spark.createDataFrame(rows, "Dataset string, `Group` string, no_purchase_days int, cells bigint, empty_cells bigint, Estimation double, SE double")


# ---------------------------------------------------------------- matched customers

def matched_effects_all_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each redeemer against the non-redeemer of the same segment whose earlier spending is closest.

    ``Estimation`` is the mean difference of their changes from the earlier periods to the programme period,
    ``mean_gap`` the mean distance of their earlier spending in cents.
    """
    customers = reduce(DataFrame.union, [_changes(panel_build(spark, data_dir, ds), ds) for ds in DATASETS])
    pairs = nearest_by_value(customers.where("redeemer"), customers.where("not redeemer"), ["Dataset", "Group"], "past_cents", "customer_code",
                             [f"change_{y}" for y in OUTCOMES])
    per_control = pairs.groupBy("Dataset", "Group", "match_id").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("gap")).alias("gap"),
        *[F.sum(F.col(f"change_{y}") - F.col("n") * F.col(f"match_change_{y}")).alias(y) for y in OUTCOMES])
    found = {(r["Dataset"], r["Group"]): r for r in per_control.groupBy("Dataset", "Group").agg(
        F.sum("n").alias("n"), F.count("*").alias("used"), F.sum("gap").alias("gap"), *[F.sum(y).alias(y) for y in OUTCOMES]).collect()}
    rows = []
    for ds in DATASETS:
        for g in GROUPS:
            r = found.get((ds, g))
            for y in OUTCOMES:
                rows.append((ds, g, y, r["n"], r["used"], r["gap"] / r["n"], None if r[y] is None else r[y] / r["n"]) if r else (ds, g, y, 0, 0, None, None))
    return spark.createDataFrame(rows, "Dataset string, `Group` string, Dependent_variable string, redeemers bigint, controls_used bigint, "
                                       "mean_gap double, Estimation double")


def _changes(build: PanelBuild, dataset: str) -> DataFrame:
    """Study customers of status 0 or 1: earlier spending in cents, and every outcome's change to the programme period."""
    cells = {p: cell_measures(F.col(f"rev_{p}"), F.col(f"qty_{p}"), F.col(f"n_{p}"), F.col(f"last_{p}"), F.lit(build.calendar.get(p)).cast("int"),
                              F.col("multiplicity")) for p in build.periods}
    earlier = [p for p in build.periods if p != PROGRAMME_PERIOD]
    changes = []
    for y in OUTCOMES:
        change = F.lit(None).cast("double")
        if PROGRAMME_PERIOD in build.periods and earlier:
            change = cells[PROGRAMME_PERIOD][y] - reduce(add, [cells[p][y] for p in earlier]) / len(earlier)
        changes.append(change.cast("double").alias(f"change_{y}"))
    level = segment_level(F.col("past_revenue"), build.q80, build.q95)
    return build.study_customers().where(F.col("status").isin(0.0, 1.0)).select(
        F.lit(dataset).alias("Dataset"), F.element_at(F.array(*map(F.lit, GROUPS)), level).alias("Group"), "customer_code",
        (F.col("status") == 1).alias("redeemer"), F.round(F.col("past_revenue") * 100).cast("bigint").alias("past_cents"), *changes)
