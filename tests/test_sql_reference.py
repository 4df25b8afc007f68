"""Each job with reference SQL returns the same rows and columns as DuckDB runs of that SQL.

Checked on the smallest scale and on the odd tables (nulls, NaN, repeated rows and keys).
"""

from __future__ import annotations

import pytest

from cardwatch.plans import messages, transactions
from tests.conftest import duck
from tests.helpers import rows_of

CASES = {
    "amount_stats": (transactions.amount_stats, transactions.AMOUNT_STATS_SQL),
    "amount_zscore": (transactions.amount_zscore, transactions.AMOUNT_ZSCORE_SQL),
    "unusual_amount_flag": (transactions.unusual_amount_flag, transactions.UNUSUAL_AMOUNT_FLAG_SQL),
    "merchant_counts": (transactions.merchant_counts, transactions.MERCHANT_COUNTS_SQL),
    "uncommon_merchant_flag": (transactions.uncommon_merchant_flag, transactions.UNCOMMON_MERCHANT_FLAG_SQL),
    "late_night_flag": (transactions.late_night_flag, transactions.LATE_NIGHT_FLAG_SQL),
    "day_part": (transactions.day_part, transactions.DAY_PART_SQL),
    "time_parts": (transactions.time_parts, transactions.TIME_PARTS_SQL),
    "birth_parts_and_age": (transactions.birth_parts_and_age, transactions.BIRTH_PARTS_AND_AGE_SQL),
    "gender_flag": (transactions.gender_flag, transactions.GENDER_FLAG_SQL),
    "fraud_rows": (transactions.fraud_rows, transactions.FRAUD_ROWS_SQL),
    "clean_transactions": (transactions.clean_transactions, transactions.CLEAN_TRANSACTIONS_SQL),
    "train_test_split": (transactions.train_test_split, transactions.TRAIN_TEST_SPLIT_SQL),
    "feature_matrix_basic": (transactions.feature_matrix_basic, transactions.FEATURE_MATRIX_BASIC_SQL),
    "feature_matrix_full": (transactions.feature_matrix_full, transactions.FEATURE_MATRIX_FULL_SQL),
    "frequency_codes": (transactions.frequency_codes, transactions.FREQUENCY_CODES_SQL),
    "sorted_codes": (transactions.sorted_codes, transactions.SORTED_CODES_SQL),
    "apply_stored_codes": (transactions.apply_stored_codes, transactions.APPLY_STORED_CODES_SQL),
    "unseen_category_values": (transactions.unseen_category_values, transactions.UNSEEN_CATEGORY_VALUES_SQL),
    "scale_numeric": (transactions.scale_numeric, transactions.SCALE_NUMERIC_SQL),
    "state_summary": (transactions.state_summary, transactions.STATE_SUMMARY_SQL),
    "state_risk_summary": (transactions.state_risk_summary, transactions.STATE_RISK_SUMMARY_SQL),
    "merchant_risk_profile": (transactions.merchant_risk_profile, transactions.MERCHANT_RISK_PROFILE_SQL),
    "category_fraud_profile": (transactions.category_fraud_profile, transactions.CATEGORY_FRAUD_PROFILE_SQL),
    "hourly_fraud_profile": (transactions.hourly_fraud_profile, transactions.HOURLY_FRAUD_PROFILE_SQL),
    "day_part_fraud_profile": (transactions.day_part_fraud_profile, transactions.DAY_PART_FRAUD_PROFILE_SQL),
    "card_activity_summary": (transactions.card_activity_summary, transactions.CARD_ACTIVITY_SUMMARY_SQL),
    "duplicate_transactions": (transactions.duplicate_transactions, transactions.DUPLICATE_TRANSACTIONS_SQL),
    "confusion_matrix": (transactions.confusion_matrix, transactions.CONFUSION_MATRIX_SQL),
    "prediction_accuracy": (transactions.prediction_accuracy, transactions.PREDICTION_ACCURACY_SQL),
    "classification_report": (transactions.classification_report, transactions.CLASSIFICATION_REPORT_SQL),
    "auc_roc": (transactions.auc_roc, transactions.AUC_ROC_SQL),
    "route_predictions": (transactions.route_predictions, transactions.ROUTE_PREDICTIONS_SQL),
    "dedupe_redeliveries": (messages.dedupe_redeliveries, messages.DEDUPE_REDELIVERIES_SQL),
    "fraud_rate_by_amount_band": (transactions.fraud_rate_by_amount_band, transactions.FRAUD_RATE_BY_AMOUNT_BAND_SQL),
    "card_hourly_bursts": (transactions.card_hourly_bursts, transactions.CARD_HOURLY_BURSTS_SQL),
    "delivery_lag_profile": (messages.delivery_lag_profile, messages.DELIVERY_LAG_PROFILE_SQL),
}


@pytest.mark.parametrize("folder_fixture", ["small_tables", "odd_tables"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, request, folder_fixture, name):
    folder = request.getfixturevalue(folder_fixture)
    job, sql = CASES[name]
    df = job(spark, folder)
    result = duck(folder).execute(sql)
    assert df.columns == [c[0] for c in result.description]
    assert rows_of(df.collect()) == rows_of(result.fetchall())


@pytest.mark.parametrize("name", [
    "time_parts", "late_night_flag", "day_part", "hourly_fraud_profile", "day_part_fraud_profile",
    "card_hourly_bursts", "card_activity_summary", "delivery_lag_profile", "feature_matrix_full",
])
def test_results_do_not_depend_on_the_session_time_zone(spark, small_tables, name):
    job, sql = CASES[name]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        rows = job(spark, small_tables).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert rows_of(rows) == rows_of(duck(small_tables).execute(sql).fetchall())
