"""Physical plan properties that matter at scale."""

from __future__ import annotations

import re

import pytest

from cardwatch.operators import intake
from cardwatch.plans import messages, transactions
from cardwatch.sources.tables import read_table, spread_for_cpu

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def rejected_requests(spark, folder):
    return intake.rejections(intake.validate_intake(read_table(spark, folder, "intake_requests")))


@pytest.mark.parametrize("job", [
    transactions.amount_zscore, transactions.unusual_amount_flag, transactions.uncommon_merchant_flag,
    transactions.feature_matrix_basic, transactions.state_risk_summary, transactions.apply_stored_codes,
    transactions.clean_transactions, transactions.card_activity_summary, messages.parse_intake_bodies,
    rejected_requests, messages.apply_verdicts, messages.decode_envelopes,
])
def test_no_python_no_window_no_cross_join(spark, small_tables, job):
    plan = executed(job(spark, small_tables))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "Window" not in plan
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_filter_reaches_the_scan(spark, small_tables):
    plan = executed(transactions.fraud_rows(spark, small_tables))
    assert "EqualTo(is_fraud,1)" in plan


def test_scan_reads_only_needed_columns(spark, small_tables):
    plan = executed(transactions.merchant_counts(spark, small_tables))
    assert "ReadSchema: struct<merchant:string>" in plan


def test_merchant_lookup_reads_only_needed_columns(spark, small_tables):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")  # or long schemas are cut short
    try:
        plan = executed(transactions.state_risk_summary(spark, small_tables))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    read = re.findall(r"ReadSchema: struct<([^>\n]*)>", plan)
    assert read and max(len(columns.split(",")) for columns in read) <= 6


def test_json_parsed_once_per_body(spark, small_tables):
    plan = executed(rejected_requests(spark, small_tables))
    assert plan.count("parseJson") == 1


def test_channel_filter_reaches_the_scan(spark, small_tables):
    plan = executed(messages.apply_verdicts(spark, small_tables))
    assert "StringEndsWith(envelope.subscription,/scored-push)" in plan


def test_spreading_only_touches_narrow_batches(spark):
    cores = spark.sparkContext.defaultParallelism
    wide = spark.range(1000).repartition(cores * 2)
    assert spread_for_cpu(wide) is wide
    narrow = spark.range(1000).coalesce(1)
    assert spread_for_cpu(narrow).rdd.getNumPartitions() == cores
