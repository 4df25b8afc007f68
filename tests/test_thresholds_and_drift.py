"""Alert thresholds and feature drift against plain Python."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cardwatch.operators import models
from cardwatch.operators.drift import feature_drift
from cardwatch.operators.metrics import threshold_curve
from cardwatch.plans import messages
from cardwatch.plans import models as model_jobs
from cardwatch.plans.transactions import card_txns
from cardwatch.session import job_folder


@pytest.mark.parametrize("frauds", [0, 0.3])
def test_threshold_curve_equals_counting(spark, frauds):
    rng = random.Random(3)
    rows = [(rng.randrange(40) / 40, int(rng.random() < frauds)) for _ in range(500)]
    got = sorted(threshold_curve(spark.createDataFrame(rows, "score double, is_fraud int")).collect())
    all_frauds = sum(y for _, y in rows)
    want = []
    for t in sorted({s for s, _ in rows}):
        alerted = [y for s, y in rows if s >= t]
        tp, n = sum(alerted), len(alerted)
        want.append((t, 500, all_frauds, n, tp, tp / n, tp / all_frauds if all_frauds else None, 2 * tp / (n + all_frauds)))
    best = max(want, key=lambda r: (r[7], r[0]))
    assert [tuple(r) for r in got] == [pytest.approx((*w, w is best)) for w in want]


def test_saved_model_predicts_with_the_chosen_threshold(spark, medium_tables):
    place = job_folder(spark, "alert_model_test")
    curve = model_jobs.choose_alert_threshold(spark, medium_tables, place).collect()
    [best] = [r for r in curve if r["chosen"]]
    assert best["tp"] > 0 and min(curve)["alerts"] == best["rows"] and min(curve)["tp"] == best["frauds"]
    scored = models.score_with_artifacts(spark, place, card_txns(spark, medium_tables))
    assert scored.where(F.col("prediction") != (F.col("score") >= best["threshold"]).cast("int")).count() == 0
    assert scored.where("prediction = 1").count() >= best["alerts"]


def test_drift_of_each_entry(spark):
    schema = "artifact string, name string, value double"
    stored = [("amt_mean", None, 50.0), ("amt_stddev", None, None), ("merchant_count", "a", 30.0), ("merchant_count", "b", 10.0)]
    recent = [("amt_mean", None, 60.0), ("amt_stddev", None, 5.0), ("merchant_count", "a", 1.0), ("merchant_count", "A", 3.0)]
    out = {(r["artifact"], r["name"]): tuple(r)[2:] for r in feature_drift(spark.createDataFrame(stored, schema), spark.createDataFrame(recent, schema)).collect()}
    assert out == {
        ("amt_mean", None): (50, 60, pytest.approx(0.2)), ("amt_stddev", None): (None, 5, None),
        ("merchant_count", "a"): (30, 1, -0.5), ("merchant_count", "b"): (10, 0, -0.25), ("merchant_count", "A"): (0, 3, 0.75),
    }
    nothing = feature_drift(spark.createDataFrame(stored, schema), spark.createDataFrame([], schema)).where("artifact = 'merchant_count'")
    assert {r["drift"] for r in nothing.collect()} == {None}


def test_drift_report_reads_stored_artifacts(spark, small_tables):
    place = job_folder(spark, "artifacts_test")
    spark.createDataFrame([("merchant_count", "stored elsewhere", 4.0), ("code_state", "CA", 1.0)], "artifact string, name string, value double").write.parquet(place)
    found = {(r["artifact"], r["name"]): r for r in model_jobs.feature_drift_report(spark, small_tables, place).collect()}
    assert found[("merchant_count", "stored elsewhere")]["drift"] == -1 and ("code_state", "CA") not in found
    bodies = messages.parse_intake_bodies(spark, small_tables)
    rejected = messages.validate_intake(spark, small_tables)
    counts = bodies.join(rejected, "request_id", "left_anti").where("merchant is not null").groupBy("merchant").count().collect()
    assert {name: r["recent"] for (kind, name), r in found.items() if kind == "merchant_count" and r["recent"]} == {r["merchant"]: r["count"] for r in counts}
