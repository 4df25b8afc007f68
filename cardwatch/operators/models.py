"""Fraud classifiers on the basic features: fit, score, evaluate, save and load.

Models are MLlib pipelines (assembler plus classifier) trained on executors.
Features are fitted on the training rows only and saved next to the model,
so scoring recomputes exactly the features the model was trained on.
"""

from __future__ import annotations

import json
import math
import posixpath
from collections.abc import Callable

import pandas as pd
from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LinearSVC, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.operators.features import FittedFeatures, basic_feature_matrix, clean_amount, fit_features
from cardwatch.operators.metrics import auc_roc, confusion_counts
from cardwatch.operators.split import is_test_row
from cardwatch.schema import BASIC_FEATURES

LABEL = "is_fraud"
# Option saved with a model: the score from which its predictions are fraud.
ALERT_THRESHOLD = "alert_threshold"


def random_forest() -> RandomForestClassifier:
    """Random forest: 100 trees, depth 5, 32 bins, Gini impurity, seed 42, no class weights."""
    return RandomForestClassifier(
        labelCol=LABEL, featuresCol="features", numTrees=100, maxDepth=5, maxBins=32, impurity="gini", seed=42
    )


def gbt() -> GBTClassifier:
    """Gradient-boosted trees: 100 iterations, step 0.1, depth 5, 32 bins, logistic loss, seed 42."""
    return GBTClassifier(
        labelCol=LABEL, featuresCol="features", maxIter=100, stepSize=0.1, maxDepth=5, maxBins=32,
        lossType="logistic", seed=42,
    )


def linear_svc() -> LinearSVC:
    """Linear SVM: 100 iterations, no regularisation, threshold 0 on the margin."""
    return LinearSVC(labelCol=LABEL, featuresCol="features", maxIter=100, regParam=0.0, threshold=0.0)


def logistic_regression() -> LogisticRegression:
    """Logistic regression: 100 iterations, no regularisation, threshold 0.5."""
    return LogisticRegression(labelCol=LABEL, featuresCol="features", maxIter=100, regParam=0.0, threshold=0.5)


ESTIMATORS: dict[str, Callable] = {
    "random_forest": random_forest,
    "gbt": gbt,
    "linear_svc": linear_svc,
    "logistic_regression": logistic_regression,
}


def with_assembler(estimator) -> Pipeline:
    """Assemble the basic inputs into a vector, then the classifier."""
    return Pipeline(stages=[VectorAssembler(inputCols=BASIC_FEATURES, outputCol="features"), estimator])


def score(model: PipelineModel, df: DataFrame, threshold: float | None = None) -> DataFrame:
    """Attach `prediction` (0/1) and `score`: the class-1 probability, or the margin for a linear SVM.

    With a `threshold`, scores from it on are predicted as fraud, instead of by the model's own cut-off.
    """
    out = model.transform(df)
    value = vector_to_array(F.col("probability" if "probability" in out.columns else "rawPrediction")).getItem(1)
    predicted = F.col("prediction") if threshold is None else value >= threshold
    return out.withColumns({
        "prediction": predicted.cast("int"),
        "score": value,
    }).drop("features", "rawPrediction", "probability")


def usable_rows(df: DataFrame) -> DataFrame:
    """Rows whose amount is neither null nor NaN."""
    return df.where(clean_amount(F.col("amt")).isNotNull())


LEAST_TRAINING_PARTITIONS = 8
ROWS_PER_TRAINING_PARTITION = 500_000


def training_partitions(rows: int) -> int:
    return max(LEAST_TRAINING_PARTITIONS, math.ceil(rows / ROWS_PER_TRAINING_PARTITION))


class SplitFeatures:
    """Usable rows split into training and test rows, with features fitted on the training side only.

    By default a hash of the transaction key splits them; `test` is another condition for test rows. Statistics
    of the training rows that are known already are given as `fitted`.

    Features of both sides are computed in one pass and cached once. Tree ensembles
    sample rows per partition, so the layout depends on the data alone: the number of
    partitions follows from the number of rows, rows are placed by a hash of `id` and
    sorted inside each partition. The same data gives the same model on any cluster.
    """

    def __init__(self, df: DataFrame, test: Column | None = None, fitted: FittedFeatures | None = None):
        usable = usable_rows(df).withColumn("_test", is_test_row(F.col("trans_num")) if test is None else test)
        self.fitted = fitted or fit_features(usable.where(~F.col("_test")))
        parts = training_partitions(usable.count())
        matrix = (
            basic_feature_matrix(usable, self.fitted, keep=("_test", "trans_num"))
            .repartition(parts, "id")
            .sortWithinPartitions("id")
        )
        self.matrix = matrix.persist(StorageLevel.MEMORY_AND_DISK)
        self.train = self.matrix.where(~F.col("_test")).drop("_test")
        self.test = self.matrix.where(F.col("_test")).drop("_test")

    def release(self) -> None:
        self.matrix.unpersist()


def evaluate(scored: DataFrame, name: str, weight: str | None = None) -> DataFrame:
    """One row: model, confusion counts, accuracy, recall and exact AUC of the score."""
    counts = confusion_counts(scored, weight=weight)
    auc = auc_roc(scored, LABEL, "score", weight).select("auc").scalar()
    return counts.select(
        F.lit(name).alias("model"),
        "test_rows", "test_frauds", "tn", "fp", "fn", "tp",
        F.try_divide((F.col("tn") + F.col("tp")).cast("double"), F.col("test_rows").cast("double")).alias("accuracy"),
        F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fn")).cast("double")).alias("recall"),
        auc.alias("auc"),
    )


WEIGHT = "rows"


def equal_rows_as_weights(train: DataFrame) -> DataFrame:
    """One row for each combination of the basic inputs and the label, with the number of its rows as its weight."""
    return train.groupBy(*BASIC_FEATURES, LABEL).agg(F.count("*").cast("double").alias(WEIGHT))


def evaluate_model(model: PipelineModel, test: DataFrame, name: str) -> Row:
    """The row of `evaluate` for the test rows. Equal inputs have equal scores, so each is scored once and counted."""
    scored = score(model, equal_rows_as_weights(test)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return evaluate(scored, name, WEIGHT).first()
    finally:
        scored.unpersist()


def fit(split: SplitFeatures, name: str) -> PipelineModel:
    """Fit the named classifier on the training rows.

    Boosted trees pass over their input hundreds of times and draw no rows at random, so for them equal rows
    are one row with a weight. Amounts are in cents and the other inputs are flags: many payments are equal.
    A forest draws each row on its own and keeps them all.
    """
    estimator = ESTIMATORS[name]()
    if name != "gbt":
        return with_assembler(estimator).fit(split.train)
    weighted = equal_rows_as_weights(split.train).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        placed = weighted.repartition(training_partitions(weighted.count()), *BASIC_FEATURES).sortWithinPartitions(*BASIC_FEATURES, LABEL)
        return with_assembler(estimator.setWeightCol(WEIGHT)).fit(placed)
    finally:
        weighted.unpersist()


def evaluate_models(df: DataFrame, names: list[str], save_to: str | None = None) -> DataFrame:
    """Fit each named model on one shared split and evaluate it on the test rows.

    Each model's one-row result is materialised before the next fit, so the
    cached split is reused and the returned table does not refit anything.
    """
    spark = df.sparkSession
    split = SplitFeatures(df)
    rows = []
    try:
        for name in names:
            model = fit(split, name)
            if save_to:
                save_artifacts(model, split.fitted, posixpath.join(save_to, name))
            rows.append(evaluate_model(model, split.test, name))
    finally:
        split.release()
    schema = evaluate_schema()
    return spark.createDataFrame(rows, schema)


def evaluate_schema() -> T.StructType:
    return T.StructType([
        T.StructField("model", T.StringType()),
        *[T.StructField(c, T.LongType()) for c in ("test_rows", "test_frauds", "tn", "fp", "fn", "tp")],
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("recall", T.DoubleType()),
        T.StructField("auc", T.DoubleType()),
    ])


def save_features(fitted: FittedFeatures, path: str) -> None:
    """Write amount statistics, merchant counts and feature options under `path`."""
    spark = fitted.stats.sparkSession
    fitted.stats.write.parquet(posixpath.join(path, "amount_stats"))
    fitted.merchant_counts.write.parquet(posixpath.join(path, "merchant_counts"))
    options = spark.createDataFrame([(json.dumps(fitted.options, sort_keys=True),)], "options string")
    options.coalesce(1).write.parquet(posixpath.join(path, "options"))


def load_features(spark: SparkSession, path: str) -> FittedFeatures:
    """Load what `save_features` wrote."""
    stats = spark.read.parquet(posixpath.join(path, "amount_stats"))
    counts = spark.read.parquet(posixpath.join(path, "merchant_counts"))
    options = json.loads(spark.read.parquet(posixpath.join(path, "options")).first()["options"])
    return FittedFeatures(stats, counts, options)


def save_artifacts(model: PipelineModel, fitted: FittedFeatures, path: str) -> None:
    """Write the model with its amount statistics, merchant counts and feature options under `path`."""
    model.write().save(posixpath.join(path, "model"))
    save_features(fitted, path)


def load_artifacts(spark: SparkSession, path: str) -> tuple[PipelineModel, FittedFeatures]:
    """Load what `save_artifacts` wrote; a missing location fails here, before any scoring."""
    model = PipelineModel.load(posixpath.join(path, "model"))
    return model, load_features(spark, path)


def score_with_artifacts(spark: SparkSession, path: str, df: DataFrame) -> DataFrame:
    """Score usable rows with a saved model and the feature statistics saved with it."""
    model, fitted = load_artifacts(spark, path)
    return score(model, basic_feature_matrix(usable_rows(df), fitted), fitted.options.get(ALERT_THRESHOLD))


def score_external(
    df: DataFrame, predict: Callable[[pd.DataFrame], pd.Series], cols: list[str], keys: list[str],
    out: str = "predictions", out_type: T.DataType = T.IntegerType(),
) -> DataFrame:
    """Run a non-Spark model on Arrow batches of `cols` and attach its output to each row.

    The function receives a pandas frame with exactly `cols`, in that order, and
    returns one value per row; `keys` travel with each batch, so every result is
    attached to the row it came from whatever the batch boundaries.
    """
    schema = T.StructType([df.schema[k] for k in keys] + [T.StructField(out, out_type)])

    def run(batches):
        for batch in batches:
            result = batch[keys].copy()
            result[out] = pd.Series(predict(batch[cols]), index=batch.index)
            yield result

    return df.select(*keys, *[c for c in cols if c not in keys]).mapInPandas(run, schema)
