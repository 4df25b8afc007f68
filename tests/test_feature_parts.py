"""Statistics that add up, and the jobs that train on selections of parts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardwatch.operators import models
from cardwatch.operators.feature_parts import fit_parts
from cardwatch.operators.features import fit_features
from cardwatch.plans import models as jobs
from cardwatch.plans.transactions import card_txns


@pytest.mark.parametrize("size", ["small_tables", "odd_tables"])
def test_parts_add_up_to_a_fit_without_one_fold(spark, size, request):
    df = card_txns(spark, request.getfixturevalue(size)).withColumn("fold", F.col("id") % 4)
    parts = fit_parts(df, "fold")
    for fold in range(4):
        found, want = parts.fitted(F.col("part") != fold), fit_features(df.where(F.col("fold") != fold))
        assert tuple(found.stats.first()) == pytest.approx(tuple(want.stats.first()), rel=1e-12)
        assert dict(map(tuple, found.merchant_counts.collect())) == dict(map(tuple, want.merchant_counts.collect()))
    none = parts.fitted(F.col("part") > 99)
    assert tuple(none.stats.first()) == (0, None, None) and none.merchant_counts.count() == 0


def test_backtest_counts_and_earlier_rows(spark, small_tables):
    rows = models.usable_rows(card_txns(spark, small_tables)).where("trans_date_trans_time is not null")
    quarters = dict(map(tuple, rows.groupBy(F.trunc("trans_date_trans_time", "quarter").alias("q")).agg(F.count("*")).collect()))
    found = {r["quarter_start"]: r for r in jobs.quarterly_backtest(spark, small_tables).collect()}
    assert set(found) == set(quarters) - {min(quarters)}
    for quarter, r in found.items():
        assert r["train_rows"] == sum(n for q, n in quarters.items() if q < quarter)
        assert r["test_rows"] == quarters[quarter] == r["tn"] + r["fp"] + r["fn"] + r["tp"]
        assert r["test_frauds"] == r["fn"] + r["tp"]


def test_tuning_marks_the_best_setting(spark, small_tables):
    found = jobs.tune_hyperparameters(spark, small_tables).collect()
    assert {(r["num_trees"], r["max_depth"]) for r in found} == {(t, d) for t in jobs.TUNED_TREES for d in jobs.TUNED_DEPTHS}
    (best,) = [r for r in found if r["best"]]
    assert best["mean_auc"] == max(r["mean_auc"] for r in found)


def test_reported_metrics_equal_those_of_the_saved_models(spark, small_tables):
    location = jobs.job_folder(spark, "test_models")
    df = card_txns(spark, small_tables)
    reported = {r["model"]: r for r in models.evaluate_models(df, ["gbt", "linear_svc"], save_to=location).collect()}
    _, test = jobs.train_test(df)
    for name, r in reported.items():
        rows = models.score_with_artifacts(spark, f"{location}/{name}", test).select("is_fraud", "prediction", "score").collect()
        counts = [sum((y, p) == pair for y, p, _ in rows) for pair in ((0, 0), (0, 1), (1, 0), (1, 1))]
        assert [r[c] for c in ("tn", "fp", "fn", "tp")] == counts and r["test_rows"] == len(rows)
        assert r["accuracy"] == pytest.approx((counts[0] + counts[3]) / len(rows))
        frauds, others = ([s for y, _, s in rows if y == label] for label in (1, 0))
        pairs = sum((a > b) + (a == b) / 2 for a in frauds for b in others)
        assert r["auc"] == pytest.approx(pairs / len(frauds) / len(others)) if frauds else r["auc"] is None


def test_equal_inputs_scored_once_give_the_metrics_of_all_rows(spark, small_tables):
    df = card_txns(spark, small_tables)
    split = models.SplitFeatures(df.unionByName(df))
    try:
        model = models.fit(split, "logistic_regression")
        want = models.evaluate(models.score(model, split.test), "logistic_regression").first()
        assert models.evaluate_model(model, split.test, "logistic_regression") == want
        none = models.evaluate_model(model, split.test.where("false"), "logistic_regression")
        assert none["test_rows"] == none["tp"] == 0 and none["auc"] is None
    finally:
        split.release()
