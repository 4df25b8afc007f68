"""Operators against the Spark built-ins whose results they must equal."""

from __future__ import annotations

import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.sql import Window
from pyspark.sql import functions as F

from cardwatch.operators import cleaning, features, metrics
from cardwatch.plans.transactions import card_txns, select_features
from cardwatch.schema import CARD_TXNS
from cardwatch.sources.records import from_records


def test_zscore_and_flag_equal_the_whole_table_window(spark, small_tables):
    df = card_txns(spark, small_tables).where(F.col("amt").isNotNull() & ~F.isnan("amt"))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    windowed = df.select(
        "id", ((F.col("amt") - F.avg("amt").over(everything)) / F.stddev_samp("amt").over(everything)).alias("z"),
        F.when(F.col("amt") > F.avg("amt").over(everything) + 3 * F.stddev_samp("amt").over(everything), 1).otherwise(0).alias("u"),
    )
    stats = features.amount_stats(df)
    ours = features.with_unusual_amount(features.with_amount_zscore(df, stats), stats).select("id", "amt_zscore", "unusual_amount")
    got = {r["id"]: (r["amt_zscore"], r["unusual_amount"]) for r in ours.collect()}
    for r in windowed.collect():
        assert got[r["id"]][0] == pytest.approx(r["z"], rel=1e-9, abs=1e-12)
        assert got[r["id"]][1] == r["u"]


def _scored(spark, n=500, seed=5):
    rng = random.Random(seed)
    rows = [(int(rng.random() < 0.2), float(rng.randrange(30)), int(rng.random() < 0.5)) for _ in range(n)]
    return spark.createDataFrame(rows, "is_fraud int, score double, prediction int")


def test_accuracy_equals_multiclass_evaluator(spark):
    df = _scored(spark)
    expected = MulticlassClassificationEvaluator(
        labelCol="is_fraud", predictionCol="prediction", metricName="accuracy"
    ).evaluate(df.select(F.col("is_fraud").cast("double"), F.col("prediction").cast("double")))
    assert metrics.accuracy(df).first()["accuracy"] == pytest.approx(expected, abs=1e-12)


def test_auc_equals_binary_evaluator_without_binning(spark):
    df = _scored(spark)
    expected = BinaryClassificationEvaluator(labelCol="is_fraud", rawPredictionCol="score", numBins=0).evaluate(
        df.select(F.col("is_fraud").cast("double"), "score")
    )
    assert metrics.auc_roc(df, "is_fraud", "score").first()["auc"] == pytest.approx(expected, abs=1e-12)


def test_records_casts_and_index_names(spark):
    # A made-up transaction for the test.
    row = (1, None, 4000000000000000001, "Shop", "misc", 1.5, "A", "B", "M", "1 Road", "Town", "CA", 12345,
           1.0, 2.0, 100, "clerk", None, "k1", 1, 1.0, 2.0, 0)
    df = from_records(spark, [row], CARD_TXNS)
    assert df.first()["cc_num"] == 4000000000000000001
    renamed = cleaning.normalize_columns(df.withColumnRenamed("id", "Unnamed: 0"))
    assert renamed.columns[0] == "id"
    cast = cleaning.cast_columns(df.withColumn("zip", F.col("zip")), {"zip": "string"})
    assert dict(cast.dtypes)["zip"] == "string"


def test_feature_profiles(spark, small_tables):
    df = card_txns(spark, small_tables)
    fitted = features.fit_features(df)
    assert len(select_features(df, "full", fitted).columns) == 33
    assert select_features(df, "basic", fitted).columns[1:5] == ["amt", "unusual_amount", "uncommon_merchant", "late_night_transaction"]
    with pytest.raises(ValueError):
        select_features(df, "other", fitted)


def test_csv_reader_with_declared_and_inferred_types(spark, small_tables, tmp_path):
    from cardwatch.sources.csv import read_transactions_csv, write_transactions_csv

    original = card_txns(spark, small_tables)
    path = str(tmp_path / "export")
    write_transactions_csv(original, path, "Unnamed: 0")
    declared = read_transactions_csv(spark, path)
    assert original.exceptAll(declared).count() == 0 and declared.exceptAll(original).count() == 0
    inferred = read_transactions_csv(spark, path, schema=None)
    assert inferred.columns[0] == "id" and inferred.count() == original.count()
