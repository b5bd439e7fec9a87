"""Replacing tables and results: nothing of an earlier run stays, nothing of another run goes."""

from pyspark.sql import functions as F

from basketlens.functions.columns import trimmed
from basketlens.plans import churn, effects
from basketlens.sources.sinks import replace_partition


def test_empty_result_replaces_earlier_rows(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = spark.range(5).withColumn("dataset", F.lit("a"))
    replace_partition(rows, path, "dataset", "a")
    replace_partition(rows.withColumn("dataset", F.lit("b")), path, "dataset", "b")
    replace_partition(rows.limit(0), path, "dataset", "a")
    assert {r.dataset for r in spark.read.parquet(path).collect()} == {"b"}
    replace_partition(rows.limit(0), str(tmp_path / "new"), "dataset", "a")
    assert spark.read.parquet(str(tmp_path / "new")).count() == 0


def test_full_panel_results_leave_those_of_the_study(spark):
    row = effects._result("made up", "SDiD", "light", "revenue", est=1.0)
    other = effects._result("made up", "SDiD", "light", "revenue", est=2.0)
    effects.write_results(spark, [row])
    effects.write_results(spark, [other], "full_panel")
    assert [r.Estimation for r in effects.read_results(spark, ["made up"]).collect()] == [1.0]
    assert [r.Estimation for r in effects.read_results(spark, ["made up"], "full_panel").collect()] == [2.0]


def test_white_space_of_any_kind_is_trimmed(spark):
    assert spark.createDataFrame([("\t a b\n ",)], "c string").select(trimmed("c")).first()[0] == "a b"


def test_churn_features_leave_out_the_last_category(spark, sf0001):
    data = churn.churn_impute(spark, sf0001)
    model = churn.feature_pipeline(churn.category_indexer(data), []).fit(data)
    first = model.transform(data).first()
    values = {r.column_name: r.n for r in churn.churn_encode(spark, sf0001).groupBy("column_name").agg(F.count("*").alias("n")).collect()}
    assert all(first[c + "_vec"].size == n - 1 for c, n in values.items())


def test_area_under_the_curve_of_many_rows(spark):
    preds = spark.createDataFrame([("m", 0.9, 1), ("m", 0.1, 0), ("m", 0.5, 1), ("m", 0.5, 0)], "model string, probability double, label int")
    assert churn.roc(preds).select("auc").first()[0] == 0.875
