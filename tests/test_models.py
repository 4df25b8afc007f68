"""Model training, evaluation laws, save and reload, and external scoring."""

from __future__ import annotations

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from cardwatch.operators import models
from cardwatch.plans import models as model_jobs
from cardwatch.plans.transactions import card_txns, feature_matrix_full
from cardwatch.schema import BASIC_FEATURES, FULL_PROFILE_COLUMNS
from cardwatch.session import job_folder


@pytest.fixture(scope="module")
def logistic(spark, medium_tables):
    return model_jobs.train_logistic_regression(spark, medium_tables).first()


def test_evaluation_laws(logistic):
    assert logistic["tn"] + logistic["fp"] + logistic["fn"] + logistic["tp"] == logistic["test_rows"]
    assert logistic["fn"] + logistic["tp"] == logistic["test_frauds"]
    assert logistic["accuracy"] == pytest.approx((logistic["tn"] + logistic["tp"]) / logistic["test_rows"])


def test_logistic_regression_learns(logistic):
    assert logistic["test_frauds"] >= 20
    assert logistic["tp"] > 0 and logistic["auc"] > 0.75


def test_boosted_trees_take_equal_rows_once(spark, small_tables, monkeypatch):
    seen = []

    class Watched(GBTClassifier):
        def _fit(self, dataset):
            seen.append(dataset.count())
            return super()._fit(dataset)

    options = {"labelCol": "is_fraud", "maxIter": 3, "seed": 42}
    monkeypatch.setitem(models.ESTIMATORS, "gbt", lambda: Watched(**options))
    rows = card_txns(spark, small_tables)
    copies = rows.crossJoin(spark.range(3).select(F.col("id").alias("copy"))).drop("copy")
    split = models.SplitFeatures(copies)
    try:
        found = models.score(models.fit(split, "gbt"), split.test).select("id", "score").distinct().collect()
        plain = models.with_assembler(GBTClassifier(**options)).fit(split.train)
        expected = dict(models.score(plain, split.test).select("id", "score").distinct().collect())
        assert seen == [split.train.select(*BASIC_FEATURES, "is_fraud").distinct().count()]
        assert {r["id"]: pytest.approx(r["score"]) for r in found} == expected
    finally:
        split.release()


def test_saved_model_predicts_the_same_after_reload(spark, small_tables):
    out = model_jobs.save_and_reload_model(spark, small_tables).collect()
    assert out and all(r["prediction_before"] == r["prediction_after"] for r in out)


def test_loading_a_missing_model_fails_before_scoring(spark, small_tables):
    with pytest.raises(Exception):
        models.load_artifacts(spark, job_folder(spark, "never_written"))


def test_external_model_matches_its_rule_row_by_row(spark, small_tables):
    full = feature_matrix_full(spark, small_tables).toPandas()
    expected = model_jobs.threshold_rule(full[FULL_PROFILE_COLUMNS])
    got = model_jobs.score_with_external_model(spark, small_tables).toPandas()
    assert len(got) == len(full) == got["Id"].nunique()
    merged = full[["Id"]].assign(expected=expected).merge(got, on="Id")
    assert merged["expected"].astype("Int64").equals(merged["predictions"].astype("Int64"))
