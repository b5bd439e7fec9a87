"""Churn models: probability laws, AUC against a brute-force pair count, confusion totals."""

import math

from pyspark.sql import functions as F

from basketlens.plans import churn


def test_probabilities_and_auc(spark, sf001):
    roc = churn.churn_roc_curve(spark, sf001).collect()
    for model in ("logistic", "forest"):
        preds = churn.predictions(spark, sf001, model).toPandas()
        assert preds.probability.between(0, 1).all()
        pos = preds[preds.label == 1].probability.to_numpy()
        neg = preds[preds.label == 0].probability.to_numpy()
        wins = sum(((p > neg).sum() + 0.5 * (p == neg).sum()) for p in pos)
        auc = wins / (len(pos) * len(neg))
        got = {r["auc"] for r in roc if r["model"] == model}
        assert len(got) == 1 and math.isclose(got.pop(), auc, rel_tol=1e-12)
        points = sorted((r["fpr"], r["tpr"]) for r in roc if r["model"] == model)
        assert points[0] == (0.0, 0.0) and math.isclose(points[-1][0], 1.0) and math.isclose(points[-1][1], 1.0)


def test_logistic_mean_probability_matches_train_rate(spark, sf001):
    train = churn.predictions(spark, sf001, "logistic", split="train")
    r = train.agg(F.avg("probability").alias("p"), F.avg("label").alias("y")).first()
    assert abs(r["p"] - r["y"]) <= 0.02


def test_confusion_covers_all_cells(spark, sf001):
    conf = churn.churn_confusion(spark, sf001).collect()
    assert len(conf) == 8
    for model in ("logistic", "forest"):
        n = churn.predictions(spark, sf001, model).count()
        assert sum(r["count"] for r in conf if r["model"] == model) == n


def test_imputed_file_has_no_nulls_and_importances_sum_to_one(spark, sf001):
    imputed = churn.churn_impute(spark, sf001)
    assert imputed.filter(" OR ".join(f"{c} IS NULL" for c in imputed.columns if c != "label")).count() == 0
    churn.churn_forest(spark, sf001)
    from basketlens.session import output_root

    imp = spark.read.parquet(f"{output_root(spark)}/churn_feature_importances").agg(F.sum("importance")).first()[0]
    assert math.isclose(imp, 1.0, rel_tol=1e-9)


def test_model_job_metrics_in_range(spark, sf001):
    for r in churn.churn_model_job(spark, sf001).collect():
        for m in ("auc", "accuracy", "precision", "recall"):
            assert r[m] is None or 0 <= r[m] <= 1
