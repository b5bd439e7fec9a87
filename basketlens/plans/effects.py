"""Loyalty-effect study: DiD, augmented DiD and synthetic DiD, and the results table.

The study panel is a layout's panel without churned redeemers.  Customers
are split into training and validation sets by a seeded hash (exact sizes,
whole customers); the split is a column expression, so the panel is never
joined to a list of customers.  Every model family is fitted for all groups
and outcomes in one aggregate plus one scoring pass.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.operators import ols
from basketlens.operators.panel import OUTCOMES
from basketlens.operators.sampling import HashSample, exact_sample, split_label
from basketlens.operators.sdid import fit_sdid, fit_sdid_units
from basketlens.plans.datasets import panel_build
from basketlens.session import output_root
from basketlens.sources.sinks import replace_partition
from basketlens.sources.versions import publish, published

GROUPS = ["light_", "medium_", "heavy_"]
INTERACTION = "period4:redeemer_latest_ind"
DEFAULT_SEED = 1234
TRAIN_FRACTION = 0.8
SUBSAMPLE_FRACTION = 0.0625

RESULT_COLUMNS = ["Dataset", "Analysis_name", "Group", "Dependent_variable", "AIC", "BIC", "IN_RMSE", "IN_MAE",
                  "OUT_RMSE", "OUT_MAE", "SE", "Estimation"]
RESULT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in RESULT_COLUMNS[:4]]
    + [T.StructField(c, T.DoubleType()) for c in RESULT_COLUMNS[4:]]
)


def group_column():
    """light_, medium_ or heavy_ from the spending level."""
    return F.element_at(F.array(*[F.lit(g) for g in GROUPS]), F.col("initial_expenditure_level").cast("int"))


def _interaction():
    return F.col("period4") * F.col("redeemer_latest_ind")


def did_design() -> ols.Design:
    """Intercept, period2..4, status and the period-4 x status interaction."""
    return ols.Design(
        {
            "period2": F.col("period2"),
            "period3": F.col("period3"),
            "period4": F.col("period4"),
            "redeemer_latest_ind": F.col("redeemer_latest_ind"),
            INTERACTION: _interaction(),
        },
        OUTCOMES,
    )


def adid_design(controls=("medium_buyer", "heavy_buyer"), outcome: str | None = None) -> ols.Design:
    """DiD regressors plus control variables; a control equal to the outcome is left out."""
    regs = {
        "period2": F.col("period2"),
        "period3": F.col("period3"),
        "period4": F.col("period4"),
        "redeemer_latest_ind": F.col("redeemer_latest_ind"),
    }
    for c in controls:
        if c != outcome:
            regs[c] = F.col(c)
    regs[INTERACTION] = _interaction()
    return ols.Design(regs, OUTCOMES if outcome is None else [outcome])


def _result(dataset, analysis, group, outcome, aic=None, bic=None, in_rmse=None, in_mae=None, out_rmse=None,
            out_mae=None, se=None, est=None):
    return (dataset, analysis, group, outcome, aic, bic, in_rmse, in_mae, out_rmse, out_mae, se, est)


def ols_results(train: DataFrame, validation: DataFrame | None, design: ols.Design, group, groups: list[str],
                dataset: str, analysis: str) -> tuple[list, dict]:
    """Result rows of one model family (one row per group and outcome) and the fits."""
    fits = ols.fit_groups(train, group, design)
    inside = ols.residual_sums(train, design, fits, group)
    outside = ols.residual_sums(validation, design, fits, None) if validation is not None else {}
    return _rows_from_fits(fits, inside, outside, groups, design.outcomes, dataset, analysis), fits


def _rows_from_fits(fits: dict, inside: dict, outside: dict, groups: list, outcomes: list, dataset: str,
                    analysis: str) -> list:
    rows = []
    for g in groups:
        for y in outcomes:
            f = fits.get((g, y))
            if f is None or f.estimate(INTERACTION) is None:
                rows.append(_result(dataset, analysis, g, y))
                continue
            f.rss = inside[(g, y)]["own_sse"]
            aic, bic = ols.information_criteria(f.n, f.k, f.rss)
            ins = inside[(g, y)]
            out = outside.get((g, y))
            rows.append(_result(
                dataset, analysis, g, y, aic, bic,
                math.sqrt(ins["sse"] / ins["n"]) if ins["n"] else None,
                ins["sae"] / ins["n"] if ins["n"] else None,
                math.sqrt(out["sse"] / out["n"]) if out and out["n"] else None,
                out["sae"] / out["n"] if out and out["n"] else None,
                ols.standard_error(f, INTERACTION),
                f.estimate(INTERACTION),
            ))
    return rows


def did_and_adid_results(train: DataFrame, validation: DataFrame | None, dataset: str) -> list:
    """Segment DiD and whole-sample ADiD from one cross-product pass and shared residual passes.

    The ADiD regressors contain the DiD ones, so the per-segment cross
    products of the ADiD design give the DiD sums as a sub-block and the
    whole-sample ADiD sums as their total.
    """
    full = adid_design()
    did = did_design()
    names = full.names
    did_cols = [names.index(n) for n in did.names]
    per_segment = ols.cross_product_sums(train, group_column(), full)
    did_fits, adid_fits = {}, {}
    for g, sums in per_segment.items():
        if g is None:
            continue
        for f in ols.solve(g, did, ols.sub_sums(sums, did_cols)):
            did_fits[(g, f.outcome)] = f
    parts = [s for g, s in per_segment.items()]
    if parts:
        for f in ols.solve("total_", full, ols.add_sums(parts)):
            adid_fits[("total_", f.outcome)] = f
    families = [(did, did_fits, group_column()), (full, adid_fits, F.lit("total_"))]
    inside = ols.residual_sums_many(train, families)
    outside = ols.residual_sums_many(validation, [(d, f, None) for d, f, _ in families]) if validation is not None else [{}, {}]
    return (_rows_from_fits(did_fits, inside[0], outside[0], GROUPS, OUTCOMES, dataset, "DiD")
            + _rows_from_fits(adid_fits, inside[1], outside[1], ["total_"], OUTCOMES, dataset, "ADiD"))


def results_frame(spark: SparkSession, rows: list) -> DataFrame:
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def study_panel(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    return panel_build(spark, data_dir, dataset).study_panel()


# ---------------------------------------------------------------- DiD on the whole study panel

def did_results(spark: SparkSession, data_dir: str, dataset: str, label: str) -> list:
    panel = study_panel(spark, data_dir, dataset)
    rows, _ = ols_results(panel, None, did_design(), group_column(), GROUPS, label, "DiD")
    return rows


def did_effects_dataset1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment DiD effect per outcome with SE, AIC, BIC and in-sample errors over all study cells."""
    return results_frame(spark, did_results(spark, data_dir, "dataset1", "dataset1"))


def did_effects_all_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment DiD effects of all three layouts."""
    rows = []
    for ds in ("dataset1", "dataset2", "dataset3"):
        rows += did_results(spark, data_dir, ds, ds)
    return results_frame(spark, rows)


def adid_effects_dataset1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Augmented DiD over all study customers with segment indicators as controls."""
    panel = study_panel(spark, data_dir, "dataset1")
    rows, _ = ols_results(panel, None, adid_design(), F.lit("total_"), ["total_"], "dataset1", "ADiD")
    return results_frame(spark, rows)


def adid_segments_dataset1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Augmented DiD within each segment; the constant segment controls drop out as aliased."""
    panel = study_panel(spark, data_dir, "dataset1")
    rows, _ = ols_results(panel, None, adid_design(), group_column(), GROUPS, "dataset1", "ADiD")
    return results_frame(spark, rows)


def ols_summary_dataset1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient table (estimate, SE, t, p) and fit statistics of every segment DiD model."""
    panel = study_panel(spark, data_dir, "dataset1")
    design = did_design()
    fits = ols.fit_groups(panel, group_column(), design)
    inside = ols.residual_sums(panel, design, fits, group_column())
    tss = ols.centred_sums(panel, design, fits, group_column())
    terms = ["(Intercept)"] + list(design.regressors)
    out_terms = ["intercept"] + list(design.regressors)
    rows = []
    for g in GROUPS:
        for y in design.outcomes:
            f = fits.get((g, y))
            ok = f is not None and f.estimate(INTERACTION) is not None
            if ok:
                f.rss = inside[(g, y)]["own_sse"]
                f.tss = tss[(g, y)]
                dfree = f.n - f.k
                r2 = 1 - f.rss / f.tss if f.tss else None
                adj = 1 - (1 - r2) * (f.n - 1) / dfree if r2 is not None and dfree > 0 else None
                fstat = ((f.tss - f.rss) / (f.k - 1)) / (f.rss / dfree) if f.k > 1 and dfree > 0 and f.rss > 0 else None
            for term, name in zip(terms, out_terms):
                if not ok or f.coef[f.names.index(term)] is None:
                    rows.append((g, y, name, None, None, None, None, None, None, None, f.n if f else None))
                    continue
                est = f.coef[f.names.index(term)]
                se = ols.standard_error(f, term)
                t = est / se if se else None
                p = ols.t_two_sided_p(t, dfree) if t is not None else None
                rows.append((g, y, name, est, se, t, p, r2, adj, fstat, f.n))
    schema = ("`Group` string, Dependent_variable string, term string, estimate double, se double, t double, "
              "p double, r2 double, adj_r2 double, f double, n bigint")
    return spark.createDataFrame(rows, schema)


def did_predictions_dataset1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted values and residuals of every segment DiD model on every study cell."""
    panel = study_panel(spark, data_dir, "dataset1")
    design = did_design()
    fits = ols.fit_groups(panel, group_column(), design)
    x = design.columns()
    models = [
        F.struct(F.lit(g).alias("Group"), F.lit(y).alias("Dependent_variable"),
                 F.col(y).cast("double").alias("actual"), f.prediction(x).alias("fitted"))
        for (g, y), f in sorted(fits.items(), key=lambda kv: (kv[0][0], kv[0][1]))
        if f.estimate(INTERACTION) is not None
    ]
    if not models:
        return spark.createDataFrame([], "`Group` string, Dependent_variable string, customer_code bigint, "
                                         "period_code int, actual double, fitted double, residual double")
    return panel.select("customer_code", "period_code", F.explode(F.array(*models)).alias("m")).select(
        "m.Group", "m.Dependent_variable", "customer_code", "period_code", "m.actual", "m.fitted",
        (F.col("m.actual") - F.col("m.fitted")).alias("residual"),
    )


def did_cell_means_dataset1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre/post by redeemer/control outcome means per segment and the DiD they imply."""
    panel = study_panel(spark, data_dir, "dataset1")
    r = F.col("redeemer_latest_ind")
    post = F.col("period_code") == 4
    pre = F.col("period_code").isin(1, 2, 3)
    cells = {"pre_redeemer": pre & (r == 1), "pre_control": pre & (r == 0),
             "post_redeemer": post & (r == 1), "post_control": post & (r == 0)}
    aggs = [F.avg(F.when(cond, F.col(y).cast("double"))).alias(f"{y}__{name}") for y in OUTCOMES for name, cond in cells.items()]
    wide = panel.groupBy(group_column().alias("Group")).agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(y).alias("Dependent_variable"), *[F.col(f"{y}__{n}").alias(f"mean_{n}") for n in cells])
        for y in OUTCOMES
    ]))
    long = wide.select("Group", stack.alias("s")).select("Group", "s.*")
    did = (F.col("mean_post_redeemer") - F.col("mean_post_control")) - (F.col("mean_pre_redeemer") - F.col("mean_pre_control"))
    return long.select("Group", "Dependent_variable", "mean_pre_redeemer", "mean_pre_control", "mean_post_redeemer",
                       "mean_post_control", did.alias("did"))


def vif_terms_dataset1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance inflation factor of each augmented-DiD regressor over all study cells."""
    panel = study_panel(spark, data_dir, "dataset1")
    design = ols.Design(adid_design().regressors, [])
    sums = ols.cross_product_sums(panel, F.lit("all"), design).get("all")
    names = list(design.regressors)
    vifs = [None] * len(names)
    if sums and sums["n"]:
        corr = ols.correlation_from_sums(sums["xtx"], sums["n"])
        if corr is not None:
            vifs = ols.variance_inflation(corr)
    return spark.createDataFrame(list(zip(names, vifs)), "term string, vif double")


# predictor -> columns of its block among (period2, period3, period4, redeemer, interaction)
GVIF_BLOCKS = {
    "period2": [0],
    "period3": [1],
    "period4": [2, 3, 4],
    "redeemer_latest_ind": [2, 3, 4],
}


def vif_predictors_dataset1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generalised VIF per predictor of each segment DiD model."""
    panel = study_panel(spark, data_dir, "dataset1")
    design = ols.Design(did_design().regressors, [])
    sums = ols.cross_product_sums(panel, group_column(), design)
    rows = []
    for g in GROUPS:
        s = sums.get(g)
        corr = ols.correlation_from_sums(s["xtx"], s["n"]) if s and s["n"] else None
        for pred, block in GVIF_BLOCKS.items():
            gvif = ols.generalized_vif(corr, block)
            df = len(block)
            rows.append((g, pred, gvif, df, gvif ** (1 / (2 * df)) if gvif is not None and gvif > 0 else None))
    return spark.createDataFrame(rows, "`Group` string, predictor string, gvif double, df int, gvif_adj double")


# ---------------------------------------------------------------- splits

def study_split(spark: SparkSession, data_dir: str, dataset: str, seed: int = DEFAULT_SEED) -> HashSample:
    build = panel_build(spark, data_dir, dataset)
    return exact_sample(build.study_customers(), "customer_code", TRAIN_FRACTION, seed)


def train_validation_split_dataset1(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Study customers split at random into train (exactly floor 80 %) and validation."""
    build = panel_build(spark, data_dir, "dataset1")
    split = study_split(spark, data_dir, "dataset1", seed)
    return build.study_customers().select("customer_code", split_label(split, F.col("customer_code")).alias("split"))


def subsample(spark: SparkSession, data_dir: str, dataset: str, split: HashSample, seed: int) -> HashSample:
    build = panel_build(spark, data_dir, dataset)
    train = build.study_customers().filter(split.contains(F.col("customer_code")))
    return exact_sample(train, "customer_code", SUBSAMPLE_FRACTION, seed + 1)


def train_subsample_dataset2(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The 6.25 % sub-sample of the second layout's training customers."""
    build = panel_build(spark, data_dir, "dataset2")
    split = study_split(spark, data_dir, "dataset2", seed)
    part = subsample(spark, data_dir, "dataset2", split, seed)
    return build.study_customers().filter(split.contains(F.col("customer_code"))).select(
        "customer_code", part.contains(F.col("customer_code")).cast("int").alias("in_subsample")
    )


def out_of_sample_results(panel: DataFrame, train_flag, dataset: str) -> list:
    return did_and_adid_results(panel.filter(train_flag), panel.filter(~train_flag), dataset)


def did_out_of_sample_dataset1(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """DiD per segment and ADiD fitted on training customers, scored on training and validation."""
    split = study_split(spark, data_dir, "dataset1", seed)
    panel = study_panel(spark, data_dir, "dataset1")
    return results_frame(spark, out_of_sample_results(panel, split.contains(F.col("customer_code")), "dataset1"))


# ---------------------------------------------------------------- synthetic DiD

def sdid_results(spark: SparkSession, panel: DataFrame, dataset: str) -> list:
    return sdid_rows(fit_sdid(spark, panel, group_column(), OUTCOMES), dataset)


def sdid_rows(fit, dataset: str) -> list:
    rows = []
    for g in GROUPS:
        for y in OUTCOMES:
            p = fit.problems.get((g, y))
            if p is None or p.tau is None:
                rows.append(_result(dataset, "SDiD", g, y))
            else:
                rows.append(_result(dataset, "SDiD", g, y, in_rmse=p.fit_rmse, se=p.se, est=p.tau))
    return rows


# ---------------------------------------------------------------- effect reports and the results table

def results_path(spark: SparkSession, sample: str) -> str:
    return f"{output_root(spark)}/results-{sample}"


def write_results(spark: SparkSession, rows: list, sample: str = "study") -> list:
    """Replace the results of the run's datasets, all in one step.

    ``sample`` keeps fits of the study's samples apart from those of full panels.  The table is partitioned by
    Dataset.  Rows of other datasets stay, and a run that stops midway leaves all earlier rows.
    """
    datasets = sorted({r[0] for r in rows})
    publish(results_frame(spark, rows), results_path(spark, sample), "Dataset", datasets)
    return datasets


def read_results(spark: SparkSession, datasets=None, sample: str = "study") -> DataFrame:
    df = published(spark, results_path(spark, sample), "Dataset", RESULT_SCHEMA)
    return df if datasets is None else df.filter(F.col("Dataset").isin(list(datasets)))


def record_samples(spark: SparkSession, dataset: str, customers: DataFrame, split: HashSample,
                   part: HashSample | None) -> None:
    cols = [F.col("customer_code"), split_label(split, F.col("customer_code")).alias("split")]
    if part is not None:
        cols.append((split.contains(F.col("customer_code")) & part.contains(F.col("customer_code"))).cast("int").alias("in_subsample"))
    replace_partition(customers.select(*cols).withColumn("dataset", F.lit(dataset)),
                      f"{output_root(spark)}/customer_samples", "dataset", dataset)


def run_effects(spark: SparkSession, data_dir: str, dataset: str, seed: int = DEFAULT_SEED) -> list:
    """Panel, split, DiD, ADiD and SDiD of one layout; returns the result rows."""
    from basketlens.plans.panels import write_panel

    write_panel(spark, data_dir, dataset)
    build = panel_build(spark, data_dir, dataset)
    panel = build.study_panel()
    split = study_split(spark, data_dir, dataset, seed)
    in_train = split.contains(F.col("customer_code"))
    if dataset == "dataset1":
        record_samples(spark, dataset, build.study_customers(), split, None)
        rows = out_of_sample_results(panel, in_train, "dataset1")
        units = build.study_units(GROUPS, OUTCOMES, in_train)
        rows += sdid_rows(fit_sdid_units(spark, units), "dataset1")
        return rows
    part = subsample(spark, data_dir, dataset, split, seed)
    record_samples(spark, dataset, build.study_customers(), split, part)
    rows = out_of_sample_results(panel, in_train, f"{dataset}_full")
    in_part = in_train & part.contains(F.col("customer_code"))
    part_panel = panel.filter(in_part)
    validation = panel.filter(~in_train)
    rows += did_and_adid_results(part_panel, validation, f"{dataset}_part")
    units = build.study_units(GROUPS, OUTCOMES, in_part)
    rows += sdid_rows(fit_sdid_units(spark, units), f"{dataset}_part")
    return rows


def effects_report(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    rows = run_effects(spark, data_dir, dataset)
    datasets = write_results(spark, rows)
    return read_results(spark, datasets)


def effects_report_dataset1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full effect study of the first layout: 35 result rows."""
    return effects_report(spark, data_dir, "dataset1")


def effects_report_dataset2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effect study of the second layout on the full training set and a 6.25 % sub-sample."""
    return effects_report(spark, data_dir, "dataset2")


def effects_report_dataset3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effect study of the third layout on the full training set and a 6.25 % sub-sample."""
    return effects_report(spark, data_dir, "dataset3")


def results_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three effect studies into the accumulated results table and return it."""
    for ds in ("dataset1", "dataset2", "dataset3"):
        write_results(spark, run_effects(spark, data_dir, ds))
    return read_results(spark)


# ---------------------------------------------------------------- synthetic DiD queries

_SDID: dict = {}


def sdid_fit(spark: SparkSession, data_dir: str, dataset: str):
    """The synthetic DiD fit of a layout's whole study panel, once per panel build."""
    build = panel_build(spark, data_dir, dataset)
    key = id(build)
    if key not in _SDID:
        _SDID[key] = fit_sdid_units(spark, build.study_units(GROUPS, OUTCOMES))
    return _SDID[key]


def _problem_rows(fit, make):
    rows = []
    for g in GROUPS:
        for y in OUTCOMES:
            p = fit.problems.get((g, y))
            rows += make(g, y, p)
    return rows


def sdid_panel_dataset1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-by-period matrix (y1..y4, treated flag) of every segment and outcome."""
    return sdid_fit(spark, data_dir, "dataset1").units


def sdid_noise_level_dataset1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Noise level and the two regularisation strengths of every problem."""
    fit = sdid_fit(spark, data_dir, "dataset1")

    def make(g, y, p):
        if p is None:
            return [(g, y, 0, 0, None, None, None)]
        return [(g, y, p.n_control, p.n_treated, p.noise if p.solvable else None,
                 p.zeta_omega if p.solvable else None, p.zeta_lambda if p.solvable else None)]

    return spark.createDataFrame(_problem_rows(fit, make), "`Group` string, Dependent_variable string, n_control bigint, "
                                 "n_treated bigint, noise double, zeta_omega double, zeta_lambda double")


def sdid_time_weights_dataset1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time weights of the three pre-programme periods per problem."""
    fit = sdid_fit(spark, data_dir, "dataset1")

    def make(g, y, p):
        if p is None or p.lam is None:
            return []
        return [(g, y, t, float(p.lam[t - 1])) for t in (1, 2, 3)]

    return spark.createDataFrame(_problem_rows(fit, make), "`Group` string, Dependent_variable string, period_code int, lambda double")


def sdid_unit_weights_dataset1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit weight of every control customer per problem (a distributed table)."""
    return sdid_fit(spark, data_dir, "dataset1").unit_weights_frame(spark)


def sdid_effects_dataset1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synthetic DiD effect per segment and outcome."""
    fit = sdid_fit(spark, data_dir, "dataset1")
    rows = _problem_rows(fit, lambda g, y, p: [(g, y, p.tau if p else None)])
    return spark.createDataFrame(rows, "`Group` string, Dependent_variable string, tau double")


def sdid_jackknife_dataset1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leave-one-unit-out jackknife standard error per segment and outcome."""
    fit = sdid_fit(spark, data_dir, "dataset1")
    rows = _problem_rows(fit, lambda g, y, p: [(g, y, p.se if p else None)])
    return spark.createDataFrame(rows, "`Group` string, Dependent_variable string, se double")


def sdid_fit_rmse_dataset1(spark: SparkSession, data_dir: str) -> DataFrame:
    """sqrt of the two minimised weight objectives (ridge terms included)."""
    fit = sdid_fit(spark, data_dir, "dataset1")
    rows = _problem_rows(fit, lambda g, y, p: [(g, y, p.fit_rmse if p and p.tau is not None else None)])
    return spark.createDataFrame(rows, "`Group` string, Dependent_variable string, fit_rmse double")


def sdid_diagnostics_dataset1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effect, 95 % interval and effective numbers of controls and periods."""
    fit = sdid_fit(spark, data_dir, "dataset1")

    def make(g, y, p):
        if p is None:
            return [(g, y, None, None, None, None, 0, 0, None, None)]
        lo = p.tau - 1.96 * p.se if p.se is not None and p.tau is not None else None
        hi = p.tau + 1.96 * p.se if p.se is not None and p.tau is not None else None
        eff_c = 1.0 / p.sum_w2 if p.sum_w2 and p.tau is not None else None
        eff_t = 1.0 / float((p.lam ** 2).sum()) if p.lam is not None and p.tau is not None else None
        return [(g, y, p.tau, p.se, lo, hi, p.n_control, p.n_treated, eff_c, eff_t)]

    return spark.createDataFrame(_problem_rows(fit, make), "`Group` string, Dependent_variable string, tau double, se double, "
                                 "ci_low double, ci_high double, n_control bigint, n_treated bigint, "
                                 "effective_controls double, effective_periods double")


def sdid_report_dataset1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synthetic DiD rows of the results table, appended under Analysis_name 'SDiD'."""
    fit = sdid_fit(spark, data_dir, "dataset1")
    rows = _problem_rows(fit, lambda g, y, p: [_result("dataset1", "SDiD", g, y) if p is None or p.tau is None else
                                               _result("dataset1", "SDiD", g, y, in_rmse=p.fit_rmse, se=p.se, est=p.tau)])
    write_results(spark, rows, "full_panel")
    return read_results(spark, ["dataset1"], "full_panel").filter(F.col("Analysis_name") == "SDiD")


def sdid_effects_all_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synthetic DiD effect and jackknife error on the full study panels of all three layouts."""
    rows = []
    for ds in ("dataset1", "dataset2", "dataset3"):
        fit = sdid_fit(spark, data_dir, ds)
        rows += _problem_rows(fit, lambda g, y, p, ds=ds: [(ds, g, y, p.tau if p else None, p.se if p else None)])
    return spark.createDataFrame(rows, "Dataset string, `Group` string, Dependent_variable string, tau double, se double")


# ---------------------------------------------------------------- event study

def event_study_design() -> ols.Design:
    """Period dummies, status, and the status interaction of every period after the first."""
    r = F.col("redeemer_latest_ind")
    regs = {"period2": F.col("period2"), "period3": F.col("period3"), "period4": F.col("period4"), "redeemer_latest_ind": r}
    for t in (2, 3, 4):
        regs[f"period{t}:redeemer_latest_ind"] = F.col(f"period{t}") * r
    return ols.Design(regs, OUTCOMES)


def did_event_study_dataset1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-period redeemer effects relative to period 1, per segment and outcome.

    The period-2 and period-3 effects precede the programme: values far from
    zero (small p) question the parallel-trends assumption behind DiD.
    """
    panel = study_panel(spark, data_dir, "dataset1")
    design = event_study_design()
    fits = ols.fit_groups(panel, group_column(), design)
    inside = ols.residual_sums(panel, design, fits, group_column())
    rows = []
    for g in GROUPS:
        for y in OUTCOMES:
            f = fits.get((g, y))
            if f is not None:
                f.rss = inside[(g, y)]["own_sse"]
            for t in (2, 3, 4):
                term = f"period{t}:redeemer_latest_ind"
                est = f.estimate(term) if f is not None else None
                if est is None:
                    rows.append((g, y, t, None, None, None, int(t < 4)))
                    continue
                se = ols.standard_error(f, term)
                p = ols.t_two_sided_p(est / se, f.n - f.k) if se else None
                rows.append((g, y, t, est, se, p, int(t < 4)))
    return spark.createDataFrame(rows, "`Group` string, Dependent_variable string, period_code int, estimate double, "
                                       "se double, p double, placebo int")
