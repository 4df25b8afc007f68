"""Jobs that train, evaluate, save, reload and apply fraud models."""

from __future__ import annotations

import posixpath
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.timestamps import parse_timestamp_text
from cardwatch.operators import encoding, features, models
from cardwatch.operators.drift import feature_drift, feature_entries
from cardwatch.operators.feature_parts import fit_parts
from cardwatch.operators.intake import history_rows, validate_intake
from cardwatch.operators.metrics import auc_roc, threshold_curve
from cardwatch.operators.split import TEST_PERCENT, split_bucket, train_test
from cardwatch.plans.transactions import card_txns, full_feature_frame
from cardwatch.schema import FULL_PROFILE_COLUMNS, STORED_CODE_COLUMNS
from cardwatch.session import job_folder
from cardwatch.sources.tables import read_table


def _train_one(spark: SparkSession, folder: str, name: str) -> DataFrame:
    out = job_folder(spark, f"train_{name}")
    return models.evaluate_models(card_txns(spark, folder), [name], save_to=out)


def train_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Random forest on the basic features, saved with its statistics, evaluated on hold-out rows."""
    return _train_one(spark, folder, "random_forest")


def train_gbt(spark: SparkSession, folder: str) -> DataFrame:
    """Gradient-boosted trees on the basic features, saved and evaluated on hold-out rows."""
    return _train_one(spark, folder, "gbt")


def train_linear_svm(spark: SparkSession, folder: str) -> DataFrame:
    """Linear SVM on the basic features, saved and evaluated on hold-out rows."""
    return _train_one(spark, folder, "linear_svc")


def train_logistic_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Logistic regression on the basic features, saved and evaluated on hold-out rows."""
    return _train_one(spark, folder, "logistic_regression")


def train_evaluate_models(spark: SparkSession, folder: str) -> DataFrame:
    """Random forest, boosted trees and linear SVM: hold-out accuracy and confusion counts."""
    out = models.evaluate_models(card_txns(spark, folder), ["random_forest", "gbt", "linear_svc"])
    return out.select("model", "test_rows", "test_frauds", "tn", "fp", "fn", "tp", "accuracy")


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    """Four classifiers on one shared split: accuracy, recall, AUC and confusion counts."""
    return models.evaluate_models(
        card_txns(spark, folder), ["random_forest", "gbt", "linear_svc", "logistic_regression"]
    )


def fit_feature_artifacts(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Fit amount statistics, merchant counts and sorted dictionaries on training rows; store and reload them."""
    location = location or job_folder(spark, "feature_artifacts")
    train, _ = train_test(card_txns(spark, folder))
    fitted = features.fit_features(train)
    codes = encoding.sorted_codes(train, STORED_CODE_COLUMNS)
    dictionaries = codes.select(
        F.concat(F.lit("code_"), F.col("column_name")).alias("artifact"), F.col("value").alias("name"),
        F.col("code").cast("double").alias("value"),
    )
    feature_entries(fitted).unionByName(dictionaries).write.parquet(location)
    return spark.read.parquet(location)


def feature_drift_report(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """How far amounts and merchants of accepted requests have moved from the stored statistics, to decide when to refit.

    `location` names stored artifacts; without it, they are fitted on the export and stored first.
    """
    if location is None:
        location = job_folder(spark, "feature_artifacts")
        fit_feature_artifacts(spark, folder, location)
    stored = spark.read.parquet(location).where(~F.col("artifact").startswith("code_"))
    requests = history_rows(validate_intake(read_table(spark, folder, "intake_requests"))).select("amt", "merchant")
    recent = feature_entries(features.fit_features(requests))
    return feature_drift(stored, recent)


def choose_alert_threshold(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """What alerting from each score on would find and cost; the threshold with the best F1 is saved with the model.

    The forest's scores rarely reach one half, its own cut-off. It is fitted on three fifths of the keys and judged on
    one; the last fifth, the test rows of the other jobs, stays unseen. Whoever loads the model from `location`
    predicts with the saved threshold.
    """
    bucket = split_bucket(F.col("trans_num"))
    split = models.SplitFeatures(card_txns(spark, folder).where(bucket < 100 - TEST_PERCENT), bucket >= 100 - 2 * TEST_PERCENT)
    try:
        model = models.fit(split, "random_forest")
        curve = threshold_curve(models.score(model, split.test), models.LABEL).checkpoint()
        best = curve.where("chosen").first()
        if best:
            split.fitted.options[models.ALERT_THRESHOLD] = best["threshold"]
        models.save_artifacts(model, split.fitted, location or job_folder(spark, "alert_model"))
    finally:
        split.release()
    return curve


def save_and_reload_model(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Fit the random forest, save it with its statistics, reload in a new session and rescore the test rows."""
    location = location or job_folder(spark, "saved_model")
    df = card_txns(spark, folder)
    split = models.SplitFeatures(df)
    try:
        model = models.fit(split, "random_forest")
        models.save_artifacts(model, split.fitted, location)
        before = models.score(model, split.test).select("id", F.col("prediction").alias("prediction_before"))
        before = before.checkpoint(eager=True)
    finally:
        split.release()
    fresh = spark.newSession()
    _, test = train_test(models.usable_rows(card_txns(fresh, folder)))
    after = models.score_with_artifacts(fresh, location, test).select("id", F.col("prediction").alias("prediction_after"))
    return before.join(after, on="id", how="full_outer").select("id", "prediction_before", "prediction_after")


def score_transactions(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Score every usable row with the saved random forest and the statistics saved with it."""
    location = location or job_folder(spark, "scoring_model")
    df = card_txns(spark, folder)
    models.evaluate_models(df, ["random_forest"], save_to=location)
    scored = models.score_with_artifacts(spark, posixpath.join(location, "random_forest"), df)
    return scored.select("id", "prediction", "score")


def threshold_rule(batch: pd.DataFrame) -> pd.Series:
    """A stand-in external model over the 33 full-profile columns.

    1 when 0.004 * amt + late_night_transaction + 0.5 * uncommon_merchant > 2,
    else 0; a missing amount gives no prediction.
    """
    amt = pd.to_numeric(batch["amt"], errors="coerce").astype("float64")
    value = 0.004 * amt + batch["late_night_transaction"].astype("float64") + 0.5 * batch["uncommon_merchant"].astype("float64")
    out = pd.Series(np.where(value > 2, 1, 0), index=batch.index, dtype="Int64")
    return out.mask(amt.isna())


def score_with_external_model(spark: SparkSession, folder: str, predict=threshold_rule) -> DataFrame:
    """Run a caller-supplied model on the 33 ordered full-profile columns of every row."""
    df = card_txns(spark, folder)
    full = full_feature_frame(df, encoding.frequency_codes(df, STORED_CODE_COLUMNS), features.fit_features(df))
    return models.score_external(full, predict, FULL_PROFILE_COLUMNS, keys=["Id"])


TUNING_FOLDS = 3
TUNED_TREES = [20, 50]
TUNED_DEPTHS = [3, 5]


def tune_hyperparameters(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validate a random-forest grid on the training rows; one row per setting, best marked.

    Folds come from a hash of the transaction key, so they are stable under any
    partitioning and keep all lines of one key in one fold. The features of each validation
    use statistics of the other folds alone.
    """
    train, _ = train_test(models.usable_rows(card_txns(spark, folder)))
    folds = train.withColumn("fold", (split_bucket(F.col("trans_num"), "fold") % TUNING_FOLDS).cast("int"))
    parts = fit_parts(folds, "fold")
    scores: dict[tuple[int, int], list[float]] = {setting: [] for setting in product(TUNED_TREES, TUNED_DEPTHS)}
    for fold in range(TUNING_FOLDS):
        split = models.SplitFeatures(folds, F.col("fold") == fold, parts.fitted(F.col("part") != fold))
        try:
            for (trees, depth), found in scores.items():
                model = models.with_assembler(models.random_forest().setNumTrees(trees).setMaxDepth(depth)).fit(split.train)
                scored = models.score(model, models.equal_rows_as_weights(split.test))
                auc = auc_roc(scored, models.LABEL, weight=models.WEIGHT).first()["auc"]
                found += [] if auc is None else [auc]  # a fold with one label only has none
        finally:
            split.release()
    rows = [(*setting, float(np.mean(found)) if found else None) for setting, found in scores.items()]
    best = max(rows, key=lambda r: (r[2] or 0.0, -r[0], -r[1]))  # of equal ones the smallest model
    return spark.createDataFrame([(*r, r == best) for r in rows], "num_trees int, max_depth int, mean_auc double, best boolean")


BACKTEST = (
    "quarter_start date, train_rows long, test_rows long, test_frauds long, tn long, fp long, fn long, tp long, recall double, auc double"
)


def quarterly_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Train the random forest on all quarters before each one and test it on that quarter, as it would have run.

    Amount statistics and merchant counts are taken once from each quarter and added up.
    """
    dated = models.usable_rows(card_txns(spark, folder)).where("trans_date_trans_time is not null")
    rows = dated.withColumn("quarter", F.trunc("trans_date_trans_time", "quarter"))
    parts = fit_parts(rows, "quarter")
    known = sorted((r["part"], r["rows"]) for r in parts.moments.collect())
    results, before = [], 0
    for (quarter, n), (_, earlier) in zip(known[1:], known, strict=False):
        before += earlier
        split = models.SplitFeatures(rows.where(F.col("quarter") <= quarter), F.col("quarter") == quarter, parts.fitted(F.col("part") < quarter))
        try:
            r = models.evaluate_model(models.fit(split, "random_forest"), split.test, "random_forest")
        finally:
            split.release()
        results.append((quarter, before, n, *(r[c] for c in ("test_frauds", "tn", "fp", "fn", "tp", "recall", "auc"))))
    return spark.createDataFrame(results, BACKTEST)


VERDICT_COLUMNS = ["doc_id", "trans_num", "unusual_amount", "uncommon_merchant", "late_night_transaction", "prediction", "score"]


def score_history_documents(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Score every stored document that has an amount with the saved random forest; the verdicts are written to a table.

    `location` names a model saved with its statistics; without it, the forest is trained on the export and saved first.
    """
    output = job_folder(spark, "history_verdicts")
    if location is None:
        models.evaluate_models(card_txns(spark, folder), ["random_forest"], save_to=posixpath.join(output, "model"))
        location = posixpath.join(output, "model", "random_forest")
    model, fitted = models.load_artifacts(spark, location)
    documents = models.usable_rows(read_table(spark, folder, "txn_history"))
    timed = documents.withColumn("trans_ts", parse_timestamp_text(F.col("trans_date_trans_time")))
    inputs = features.with_basic_features(timed, fitted, "trans_ts").fillna(0, ["late_night_transaction"])
    verdicts = posixpath.join(output, "verdicts")
    models.score(model, inputs, fitted.options.get(models.ALERT_THRESHOLD)).select(*VERDICT_COLUMNS).write.parquet(verdicts)
    return spark.read.parquet(verdicts)
