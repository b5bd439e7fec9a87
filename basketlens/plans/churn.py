"""Churn classifiers on the telecom subscriber file, with Spark ML.

Clean and type the file, fill missing categories with the most frequent
value, index and one-hot encode the categories, split subscribers by a seeded
hash (about 80 % train), fit a logistic regression and a random forest, and
evaluate held-out probabilities: confusion matrix, ROC curve and its area
(ties counted half), accuracy, precision and recall.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.functions.columns import trimmed
from basketlens.operators.running import running_totals, with_rank
from basketlens.operators.sampling import HashSample, exact_sample
from basketlens.plans.datasets import file_signature
from basketlens.session import materialize, output_root, written
from basketlens.sources.layouts import table_path
from basketlens.sources.sinks import replace_table

TEXT_COLUMNS = ["gender", "partner", "dependents", "phone_service", "multiple_lines", "internet_service",
                "online_security", "online_backup", "streaming_tv", "contract", "paperless_billing", "payment_method"]
NUMERIC_COLUMNS = ["senior_citizen", "tenure_months", "monthly_charges", "total_charges"]

TELCO_SCHEMA = T.StructType(
    [T.StructField("customer_id", T.LongType()), T.StructField("gender", T.StringType()),
     T.StructField("senior_citizen", T.IntegerType()), T.StructField("partner", T.StringType()),
     T.StructField("dependents", T.StringType()), T.StructField("tenure_months", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in ["phone_service", "multiple_lines", "internet_service",
                                                  "online_security", "online_backup", "streaming_tv", "contract",
                                                  "paperless_billing", "payment_method"]]
    + [T.StructField("monthly_charges", T.DoubleType()), T.StructField("total_charges", T.StringType()),
       T.StructField("churn", T.StringType())]
)

SEED = 42
MODEL_NAMES = ("logistic", "forest")
TRAIN_FRACTION = 0.8


def read_telco(spark: SparkSession, data_dir: str) -> DataFrame:
    path = table_path(data_dir, "telco_customers")
    found = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    expected = {f.name: f.dataType for f in TELCO_SCHEMA.fields}
    if any(found.get(n) != t for n, t in expected.items()):
        raise ValueError(f"{path} does not match the subscriber schema")
    return spark.read.schema(TELCO_SCHEMA).parquet(path)


def clean_telco(telco: DataFrame) -> DataFrame:
    """Trimmed text, numeric total charges (blank -> null), 0/1 label instead of churn."""
    churn = F.lower(trimmed("churn"))
    cols = []
    for f in TELCO_SCHEMA.fields:
        if f.name == "churn":
            continue
        if f.name == "total_charges":
            text = trimmed("total_charges")
            cols.append(F.when(text == "", F.lit(None)).otherwise(text).try_cast("double").alias("total_charges"))
        elif isinstance(f.dataType, T.StringType):
            cols.append(trimmed(f.name).alias(f.name))
        else:
            cols.append(F.col(f.name))
    label = F.when(churn == "yes", F.lit(1)).when(churn == "no", F.lit(0))
    return telco.select(*cols, label.cast("int").alias("label"))


def churn_clean_telco(spark: SparkSession, data_dir: str) -> DataFrame:
    """The subscriber file typed and tidied."""
    return clean_telco(read_telco(spark, data_dir))


def category_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, category, n) for every non-null value of every text column, one pass."""
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("category")) for c in columns]))
    return df.select(stack.alias("s")).select("s.*").filter(F.col("category").isNotNull()).groupBy(
        "column_name", "category").agg(F.count(F.lit(1)).alias("n"))


def impute(clean: DataFrame) -> DataFrame:
    """total_charges null -> 0; a null category -> the column's most frequent value (alphabetical on ties)."""
    counts = category_counts(clean, TEXT_COLUMNS)
    # one row per column and category: small
    rank = Window.partitionBy("column_name").orderBy(F.desc("n"), F.asc("category"))
    modes = {r["column_name"]: r["category"] for r in
             counts.withColumn("r", F.row_number().over(rank)).filter("r = 1").collect()}
    cols = []
    for c in clean.columns:
        if c == "total_charges":
            cols.append(F.coalesce(F.col(c), F.lit(0.0)).alias(c))
        elif c in modes:
            cols.append(F.coalesce(F.col(c), F.lit(modes[c])).alias(c))
        else:
            cols.append(F.col(c))
    return clean.select(*cols)


def churn_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tidied subscriber file without missing values."""
    return impute(churn_clean_telco(spark, data_dir))


def churn_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index of every category of every text feature: most frequent 0, ties alphabetical."""
    counts = category_counts(churn_impute(spark, data_dir), TEXT_COLUMNS)
    rank = Window.partitionBy("column_name").orderBy(F.desc("n"), F.asc("category"))
    return counts.select("column_name", "category", "n", (F.row_number().over(rank) - 1).cast("int").alias("idx"))


def churn_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers, churners and churn rate per category of every feature and per tenure band."""
    clean = churn_clean_telco(spark, data_dir)
    band = (F.when(F.col("tenure_months") <= 12, "0-12").when(F.col("tenure_months") <= 24, "13-24")
            .when(F.col("tenure_months") <= 48, "25-48").otherwise("49-72"))
    feats = [F.struct(F.lit(c).alias("feature"), F.col(c).alias("category")) for c in TEXT_COLUMNS]
    feats += [F.struct(F.lit("senior_citizen").alias("feature"), F.col("senior_citizen").cast("string").alias("category")),
              F.struct(F.lit("tenure_band").alias("feature"), band.alias("category"))]
    long = clean.select(F.explode(F.array(*feats)).alias("s"), "label").select("s.*", "label")
    return long.groupBy("feature", "category").agg(
        F.count(F.lit(1)).alias("subscribers"), F.count_if(F.col("label") == 1).alias("churners")
    ).withColumn("churn_rate", F.col("churners") / F.col("subscribers"))


def train_sample(data: DataFrame) -> HashSample:
    """Exactly floor(80 %) of the subscribers, drawn by seeded hash."""
    return exact_sample(data, "customer_id", TRAIN_FRACTION, SEED)


def category_indexer(data: DataFrame):
    """Indices of all categories in ``data``, as churn_encode lists them: most frequent 0, ties alphabetical."""
    return StringIndexer(inputCols=TEXT_COLUMNS, outputCols=[c + "_idx" for c in TEXT_COLUMNS],
                         stringOrderType="frequencyDesc", handleInvalid="error").fit(data)


def feature_pipeline(indexer, stages_after: list) -> Pipeline:
    """Features with one 0/1 column per category but the last of each text column."""
    idx = [c + "_idx" for c in TEXT_COLUMNS]
    vec = [c + "_vec" for c in TEXT_COLUMNS]
    return Pipeline(stages=[
        indexer,
        OneHotEncoder(inputCols=idx, outputCols=vec, dropLast=True, handleInvalid="error"),
        VectorAssembler(inputCols=NUMERIC_COLUMNS + vec, outputCol="features"),
        *stages_after,
    ])


def model_stages():
    return {
        "logistic": LogisticRegression(featuresCol="features", labelCol="label", maxIter=200, regParam=0.0),
        "forest": RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=100, maxDepth=8,
                                         seed=SEED),
    }


_MODELS: dict = {}


def fitted_models(spark: SparkSession, data_dir: str) -> dict:
    """Both pipelines fitted on the training subscribers, once per session and input."""
    path = table_path(data_dir, "telco_customers")
    key = (spark.sparkContext.applicationId, path, file_signature(spark, path))
    if key not in _MODELS:
        data = churn_impute(spark, data_dir).filter(F.col("label").isNotNull()).cache()
        sample = train_sample(data)
        train = data.filter(sample.contains(F.col("customer_id")))
        indexer = category_indexer(data)
        models = {name: feature_pipeline(indexer, [stage]).fit(train) for name, stage in model_stages().items()}
        _MODELS[key] = (models, data, sample)
    return _MODELS[key]


def predictions(spark: SparkSession, data_dir: str, model: str, split: str = "test") -> DataFrame:
    models, data, sample = fitted_models(spark, data_dir)
    in_train = sample.contains(F.col("customer_id"))
    rows = data.filter(~in_train if split == "test" else in_train)
    scored = models[model].transform(rows)
    return scored.select("customer_id", "label", vector_to_array("probability")[1].alias("probability"))


def churn_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out churn probabilities of the logistic regression."""
    return predictions(spark, data_dir, "logistic")


def churn_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out churn probabilities of the random forest; feature importances are written aside."""
    models, data, _ = fitted_models(spark, data_dir)
    forest: PipelineModel = models["forest"]
    rf = forest.stages[-1]
    attrs = forest.transform(data).schema["features"].metadata
    names = {}
    for group in attrs.get("ml_attr", {}).get("attrs", {}).values():
        for a in group:
            names[a["idx"]] = a["name"]
    imp = rf.featureImportances.toArray()
    rows = [(names.get(i, f"f{i}"), float(v)) for i, v in enumerate(imp)]
    replace_table(spark.createDataFrame(rows, "feature string, importance double"),
                  f"{output_root(spark)}/churn_feature_importances")
    return predictions(spark, data_dir, "forest")


def all_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions(spark, data_dir, "logistic").withColumn("model", F.lit("logistic")).unionByName(
        predictions(spark, data_dir, "forest").withColumn("model", F.lit("forest")))


def confusion(preds: DataFrame) -> DataFrame:
    cells = [(m, l, p) for m in MODEL_NAMES for l in (0, 1) for p in (0, 1)]
    grid = preds.sparkSession.createDataFrame(cells, "model string, label int, predicted int")
    counts = preds.groupBy("model", "label", (F.col("probability") >= 0.5).cast("int").alias("predicted")).agg(
        F.count(F.lit(1)).alias("count"))
    return grid.join(counts, ["model", "label", "predicted"], "left").select(
        "model", "label", "predicted", F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def churn_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix of both models at probability 0.5, all four cells."""
    return confusion(all_predictions(spark, data_dir))


def roc(preds: DataFrame) -> DataFrame:
    """ROC points per model and distinct probability (highest first), plus (0, 0), and the AUC."""
    per_score = preds.groupBy("model", "probability").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg"))
    cum = running_totals(per_score, "model", "probability", ["pos", "neg"], descending=True)
    # as doubles: the product of two counts can exceed a bigint
    totals = per_score.groupBy("model").agg(F.sum("pos").cast("double").alias("P"), F.sum("neg").cast("double").alias("N"))
    pts = cum.join(F.broadcast(totals), "model")
    # area: each churner beats the non-churners scored below it, ties count half
    auc = pts.groupBy("model").agg(
        F.try_divide(F.sum(F.col("pos") * (F.col("N") - F.col("cum_neg") + 0.5 * F.col("neg"))),
                     F.first("P") * F.first("N")).alias("auc"))
    curve = pts.select("model", F.col("probability").alias("threshold"),
                       F.try_divide(F.col("cum_pos"), F.col("P")).alias("tpr"),
                       F.try_divide(F.col("cum_neg"), F.col("N")).alias("fpr"))
    origin = totals.select("model", F.lit(None).cast("double").alias("threshold"),
                           F.when(F.col("P") > 0, F.lit(0.0)).alias("tpr"),
                           F.when(F.col("N") > 0, F.lit(0.0)).alias("fpr"))
    return curve.unionByName(origin).join(F.broadcast(auc), "model")


def churn_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve and area of both models' held-out probabilities."""
    return roc(all_predictions(spark, data_dir)).select("model", "threshold", "tpr", "fpr", "auc")


def metrics(preds: DataFrame) -> DataFrame:
    auc = roc(preds).select("model", "auc").distinct()
    p = F.col("probability") >= 0.5
    y = F.col("label") == 1
    m = preds.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(p == y).alias("correct"),
        F.count_if(p & y).alias("tp"),
        F.count_if(p).alias("pp"),
        F.count_if(y).alias("ap"),
    )
    return m.join(auc, "model").select(
        "model", "n_test", "auc", (F.col("correct") / F.col("n_test")).alias("accuracy"),
        F.try_divide(F.col("tp"), F.col("pp")).alias("precision"), F.try_divide(F.col("tp"), F.col("ap")).alias("recall"))


def churn_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, encode, split, fit both models, write predictions, models and metrics."""
    root = output_root(spark)
    models, _, _ = fitted_models(spark, data_dir)
    for name, model in models.items():
        model.write().overwrite().save(f"{root}/churn_models/{name}")
    preds = all_predictions(spark, data_dir)
    preds.write.mode("overwrite").partitionBy("model").parquet(f"{root}/churn_predictions")
    back = spark.read.parquet(f"{root}/churn_predictions")
    replace_table(metrics(back), f"{root}/churn_metrics")
    return spark.read.parquet(f"{root}/churn_metrics").select("model", "n_test", "auc", "accuracy", "precision", "recall")


# ---------------------------------------------------------------- contact list

PARTS = 5


def held_out_scores(spark: SparkSession, data: DataFrame) -> DataFrame:
    """Churn probability of every subscriber from a logistic regression fitted on the other four of five random parts.

    Where all subscribers of those parts have one label, it is the probability; where none has a label, it is null.
    """
    features = feature_pipeline(category_indexer(data), []).fit(data).transform(data)
    part = F.pmod(F.xxhash64("customer_id", F.lit(SEED)), F.lit(PARTS)).alias("part")
    features = materialize(spark, features.select("customer_id", "label", "features", part), "churn-features")
    labels = {(r["part"], r["label"]) for r in features.where("label is not null").select("part", "label").distinct().collect()}
    scores = []
    for k in range(PARTS):
        own, known = features.where(F.col("part") == k), {label for other, label in labels if other != k}
        if len(known) == 2:
            model = model_stages()["logistic"].fit(features.where((F.col("part") != k) & F.col("label").isNotNull()))
            probability = vector_to_array("probability")[1]
            own = model.transform(own)
        else:
            probability = F.lit(float(known.pop()) if known else None).cast("double")
        scores.append(own.select("customer_id", "label", probability.alias("probability")))
    return reduce(DataFrame.union, scores)


def churn_risk_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every subscriber's held-out churn probability and risk decile, 1 for the highest risk.

    Written as table ``churn_scores``; the current subscribers of decile 1 go to table ``churn_contacts``.
    """
    data = churn_impute(spark, data_dir)
    if data.isEmpty():
        ranked = data.select("customer_id", "label", F.lit(None).cast("double").alias("probability"), F.lit(0).alias("rank"))
    else:
        ranked = with_rank(held_out_scores(spark, data), [F.desc("probability"), F.asc("customer_id")], "rank")
    decile = F.ceil(F.col("rank") * 10 / F.lit(ranked.count())).cast("int")
    scores = written(ranked.select("customer_id", "label", "probability", decile.alias("risk_decile")), f"{output_root(spark)}/churn_scores")
    replace_table(scores.where("label = 0 and risk_decile = 1"), f"{output_root(spark)}/churn_contacts")
    return scores
