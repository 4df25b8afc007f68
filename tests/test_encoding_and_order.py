"""Dictionaries, parallel ordering and exact AUC against brute-force versions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cardwatch.operators import metrics
from cardwatch.operators.ordering import positions_in_order, running_totals


def _values(spark, values):
    return spark.createDataFrame([(v,) for v in values], "x string")


def _dictionary(spark):
    rows = [("x", v, i) for i, v in enumerate(["B", "a", "b", "c"])] + [("x", "a", 1)]
    return spark.createDataFrame(rows, "column_name string, value string, code int")


@pytest.fixture(params=["coalesced", "many_partitions"])
def partitioning(spark, request):
    """Run a test with adaptive coalescing on (few ranges) and off (many ranges)."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "true" if request.param == "coalesced" else "false")
    yield request.param
    spark.conf.set(key, before)


def test_positions_match_brute_force_across_many_groups(spark, partitioning):
    rng = random.Random(7)
    rows = [(f"g{rng.randrange(3)}", rng.randrange(50), f"v{i}") for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, n int, v string")
    got = {(r["g"], r["v"]): r["code"] for r in positions_in_order(df, "g", [F.col("n").desc(), F.col("v")]).collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))
        expected.update({(g, r[2]): i for i, r in enumerate(ordered)})
    assert got == expected


def test_running_totals_match_prefix_sums(spark, partitioning):
    rng = random.Random(11)
    rows = [(float(i), rng.randrange(5)) for i in range(1500)]
    df = spark.createDataFrame(rows, "s double, neg long")
    got = {r["s"]: r["neg_before"] for r in running_totals(df, [F.col("s")], ["neg"]).collect()}
    total, expected = 0, {}
    for s, n in rows:
        expected[s] = total
        total += n
    assert got == expected


def _brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_auc_matches_pair_count_with_ties(spark, partitioning):
    rng = random.Random(3)
    pairs = [(float(rng.randrange(40)), int(rng.random() < 0.3)) for _ in range(600)]
    df = spark.createDataFrame(pairs + [(float("nan"), 1), (None, 0)], "score double, is_fraud int")
    row = metrics.auc_roc(df, "is_fraud", "score").first()
    assert row["positives"] == sum(y for _, y in pairs)
    assert row["auc"] == pytest.approx(_brute_auc(pairs), abs=1e-12)


def test_auc_is_null_without_both_classes(spark):
    df = spark.createDataFrame([(1.0, 0), (2.0, 0)], "score double, is_fraud int")
    row = metrics.auc_roc(df, "is_fraud", "score").first()
    assert row["auc"] is None and row["positives"] == 0 and row["negatives"] == 2


def test_confusion_matrix_keeps_empty_prediction_column(spark):
    df = spark.createDataFrame([(0, 0), (1, 0), (0, 0)], "is_fraud int, prediction int")
    out = {r["is_fraud"]: (r["pred_0"], r["pred_1"]) for r in metrics.confusion_matrix(df).collect()}
    assert out == {0: (2, 0), 1: (1, 0)}


def test_classification_report_edge_ratios(spark):
    df = spark.createDataFrame([(0, 0), (1, 0), (0, 0)], "is_fraud int, prediction int")
    out = {r["class"]: r for r in metrics.classification_report(df).collect()}
    assert out[1]["precision"] is None and out[1]["recall"] == 0.0 and out[1]["f1"] is None
    assert out[0]["precision"] == pytest.approx(2 / 3) and out[0]["recall"] == 1.0
