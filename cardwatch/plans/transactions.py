"""Jobs over the labelled transaction export (`card_txns`).

Each job takes a session and the folder holding the tables and returns a
DataFrame. Where a job's result can be stated in plain SQL, the constant
`<JOB>_SQL` beside it gives that statement for DuckDB over the same tables
(registered as views under their table names); the tests compare the two.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.timestamps import day_part as day_part_of
from cardwatch.operators import cleaning, encoding, features, metrics, profiles, scaling
from cardwatch.operators.split import with_split
from cardwatch.schema import CARD_TXNS, FREQUENCY_CODE_COLUMNS, FULL_PROFILE_COLUMNS, STORED_CODE_COLUMNS
from cardwatch.session import job_folder
from cardwatch.sources.messages import encode_messages, write_channel
from cardwatch.sources.tables import read_table

AGE_AS_OF = "2026-07-01"


def card_txns(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "card_txns")


def _whole_table_features(df: DataFrame) -> features.FittedFeatures:
    return features.fit_features(df)


# Shared SQL fragments: NaN-free amount statistics and merchant counts over the whole table.
_STATS_CTE = (
    "s AS (SELECT avg(amt) AS m, stddev_samp(amt) AS sd FROM card_txns "
    "WHERE amt IS NOT NULL AND NOT isnan(amt))"
)
_COUNTS_CTE = (
    "c AS (SELECT merchant, count(*) AS n FROM card_txns WHERE merchant IS NOT NULL GROUP BY merchant)"
)
_UNUSUAL = "CASE WHEN t.amt IS NOT NULL AND NOT isnan(t.amt) AND s.sd IS NOT NULL AND t.amt > s.m + 3 * s.sd THEN 1 ELSE 0 END"
_UNCOMMON = "CASE WHEN t.merchant IS NOT NULL AND coalesce(c.n, 0) < 10 THEN 1 ELSE 0 END"
_LATE = "CASE WHEN hour(t.trans_date_trans_time) < 6 OR hour(t.trans_date_trans_time) > 20 THEN 1 ELSE 0 END"
_DAY_PART = (
    "CASE WHEN hour({ts}) BETWEEN 0 AND 5 THEN 'late_night' WHEN hour({ts}) BETWEEN 6 AND 11 THEN 'morning' "
    "WHEN hour({ts}) BETWEEN 12 AND 17 THEN 'afternoon' WHEN hour({ts}) BETWEEN 18 AND 23 THEN 'evening' END"
)


def amount_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Global count, mean and sample deviation of usable amounts."""
    return features.amount_stats(card_txns(spark, folder))


AMOUNT_STATS_SQL = """
SELECT count(amt) AS n, avg(amt) AS amt_mean, stddev_samp(amt) AS amt_stddev
FROM card_txns WHERE amt IS NOT NULL AND NOT isnan(amt)
"""


def amount_zscore(spark: SparkSession, folder: str) -> DataFrame:
    """Each row's amount z-score against whole-table statistics."""
    df = card_txns(spark, folder)
    out = features.with_amount_zscore(df, features.amount_stats(df))
    return out.select("id", "amt_mean", "amt_stddev", "amt_zscore")


AMOUNT_ZSCORE_SQL = f"""
WITH {_STATS_CTE}
SELECT t.id, s.m AS amt_mean, s.sd AS amt_stddev,
  CASE WHEN t.amt IS NULL OR isnan(t.amt) OR s.sd IS NULL OR s.sd = 0 THEN NULL ELSE (t.amt - s.m) / s.sd END AS amt_zscore
FROM card_txns t, s
"""


def unusual_amount_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Flag amounts more than three deviations above the mean."""
    df = card_txns(spark, folder)
    return features.with_unusual_amount(df, features.amount_stats(df)).select("id", "unusual_amount")


UNUSUAL_AMOUNT_FLAG_SQL = f"""
WITH {_STATS_CTE}
SELECT t.id, ({_UNUSUAL})::INTEGER AS unusual_amount FROM card_txns t, s
"""


def merchant_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per exact merchant name."""
    return features.merchant_counts(card_txns(spark, folder))


MERCHANT_COUNTS_SQL = """
SELECT merchant, count(*) AS merchant_count FROM card_txns WHERE merchant IS NOT NULL GROUP BY merchant
"""


def uncommon_merchant_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Flag rows whose merchant appears fewer than ten times in the export."""
    df = card_txns(spark, folder)
    out = features.with_uncommon_merchant(df, features.merchant_counts(df), keep_count=True)
    return out.select("id", "merchant_count", "uncommon_merchant")


UNCOMMON_MERCHANT_FLAG_SQL = f"""
WITH {_COUNTS_CTE}
SELECT t.id, CASE WHEN t.merchant IS NULL THEN NULL ELSE coalesce(c.n, 0) END AS merchant_count,
  ({_UNCOMMON})::INTEGER AS uncommon_merchant
FROM card_txns t LEFT JOIN c ON t.merchant = c.merchant
"""


def late_night_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Hour of each payment and whether it falls between 21:00 and 05:59."""
    return features.with_late_night(card_txns(spark, folder)).select("id", "trans_hour", "late_night_transaction")


LATE_NIGHT_FLAG_SQL = f"""
SELECT t.id, hour(t.trans_date_trans_time)::INTEGER AS trans_hour, ({_LATE})::INTEGER AS late_night_transaction
FROM card_txns t
"""


def day_part(spark: SparkSession, folder: str) -> DataFrame:
    """Part of day of each payment."""
    df = card_txns(spark, folder)
    return df.select("id", day_part_of(F.hour("trans_date_trans_time")).alias("trans_session"))


DAY_PART_SQL = f"""
SELECT id, {_DAY_PART.format(ts="trans_date_trans_time")} AS trans_session FROM card_txns
"""


def time_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar parts of each payment time (Sunday = 1)."""
    out = features.with_time_parts(card_txns(spark, folder))
    return out.select(
        "id", "trans_year", "trans_month", "trans_day", "trans_hour", "trans_day_of_week",
        "transaction_month", "transaction_day", "transaction_day_of_week",
    )


TIME_PARTS_SQL = """
SELECT id, year(ts)::INTEGER AS trans_year, month(ts)::INTEGER AS trans_month, day(ts)::INTEGER AS trans_day,
  hour(ts)::INTEGER AS trans_hour, (dayofweek(ts) + 1)::INTEGER AS trans_day_of_week,
  month(ts)::INTEGER AS transaction_month, day(ts)::INTEGER AS transaction_day,
  (dayofweek(ts) + 1)::INTEGER AS transaction_day_of_week
FROM (SELECT id, trans_date_trans_time AS ts FROM card_txns)
"""


def birth_parts_and_age(spark: SparkSession, folder: str, as_of: str = AGE_AS_OF) -> DataFrame:
    """Birth date parts and age in whole calendar years as of a fixed date."""
    out = features.with_birth_parts(card_txns(spark, folder), as_of)
    return out.select("id", "dob_year", "dob_month", "dob_day", "age")


BIRTH_PARTS_AND_AGE_SQL = """
SELECT id, year(dob)::INTEGER AS dob_year, month(dob)::INTEGER AS dob_month, day(dob)::INTEGER AS dob_day,
  (2026 - year(dob))::INTEGER AS age
FROM card_txns
"""


def gender_flag(spark: SparkSession, folder: str) -> DataFrame:
    """1 for exactly 'M', else 0."""
    df = card_txns(spark, folder)
    return df.select("id", features.gender_flag(F.col("gender")).alias("gender_encoded"))


GENDER_FLAG_SQL = """
SELECT id, (CASE WHEN gender = 'M' THEN 1 ELSE 0 END)::INTEGER AS gender_encoded FROM card_txns
"""


def fraud_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows labelled as fraud."""
    return cleaning.filter_fraud(card_txns(spark, folder))


FRAUD_ROWS_SQL = "SELECT * FROM card_txns WHERE is_fraud = 1"


def clean_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Complete rows, one per transaction key: the latest line."""
    return cleaning.clean_transactions(card_txns(spark, folder))


CLEAN_TRANSACTIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY trans_num ORDER BY id DESC) AS rn FROM card_txns
  WHERE trans_date_trans_time IS NOT NULL AND cc_num IS NOT NULL AND merchant IS NOT NULL
    AND amt IS NOT NULL AND NOT isnan(amt) AND trans_num IS NOT NULL
) WHERE rn = 1
"""


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Training or test side of each row by keyed hash."""
    return with_split(card_txns(spark, folder)).select("id", "trans_num", "split")


SPLIT_TEST_SQL = "('0x' || substr(md5('42:' || {key}), 1, 8))::BIGINT % 100 >= 80"

TRAIN_TEST_SPLIT_SQL = f"""
SELECT id, trans_num, CASE WHEN {SPLIT_TEST_SQL.format(key="trans_num")} THEN 'test' ELSE 'train' END AS split
FROM card_txns
"""


def feature_matrix_basic(spark: SparkSession, folder: str) -> DataFrame:
    """The four basic model inputs and the label, with whole-table statistics."""
    df = card_txns(spark, folder)
    return features.basic_feature_matrix(df, _whole_table_features(df))


FEATURE_MATRIX_BASIC_SQL = f"""
WITH {_STATS_CTE}, {_COUNTS_CTE}
SELECT t.id, t.amt, ({_UNUSUAL})::INTEGER AS unusual_amount, ({_UNCOMMON})::INTEGER AS uncommon_merchant,
  ({_LATE})::INTEGER AS late_night_transaction, t.is_fraud
FROM card_txns t CROSS JOIN s LEFT JOIN c ON t.merchant = c.merchant
WHERE t.amt IS NOT NULL AND NOT isnan(t.amt)
"""


def full_feature_frame(df: DataFrame, codes: DataFrame, fitted: features.FittedFeatures, as_of: str = AGE_AS_OF) -> DataFrame:
    """The 33 ordered inputs of the full profile; category columns become codes (null stays null).

    Features that read names (merchant counts, the gender flag) are derived first;
    the six category columns are replaced by their codes last.
    """
    out = features.with_time_parts(df)
    out = features.with_birth_parts(out, as_of)
    out = out.withColumn("gender_encoded", features.gender_flag(F.col("gender")))
    out = features.with_amount_zscore(out, fitted.stats, keep_stats=False)
    out = features.with_basic_features(out, fitted)
    out = encoding.apply_dictionary(out, codes, STORED_CODE_COLUMNS, unseen="null")
    out = features.with_defaults(out).withColumnRenamed("id", "Id")
    return out.select(*FULL_PROFILE_COLUMNS)


def select_features(
    df: DataFrame, profile: str, fitted: features.FittedFeatures, codes: DataFrame | None = None
) -> DataFrame:
    """Model inputs of a profile: `basic` (id, four inputs, label) or `full` (the 33 ordered columns).

    `codes` is the category dictionary for the full profile; by default the
    frequency codes of `df` itself.
    """
    if profile == "basic":
        return features.basic_feature_matrix(df, fitted)
    if profile == "full":
        return full_feature_frame(df, codes if codes is not None else encoding.frequency_codes(df, STORED_CODE_COLUMNS), fitted)
    raise ValueError(f"unknown feature profile: {profile}")


def feature_matrix_full(spark: SparkSession, folder: str) -> DataFrame:
    """All 33 full-profile inputs, with frequency codes for the category columns."""
    df = card_txns(spark, folder)
    codes = encoding.frequency_codes(df, STORED_CODE_COLUMNS)
    return full_feature_frame(df, codes, _whole_table_features(df))


def _frequency_codes_sql(cols: list[str]) -> str:
    counts = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS value_count "
        f"FROM card_txns WHERE {c} IS NOT NULL GROUP BY {c}"
        for c in cols
    )
    return (
        f"SELECT column_name, value, value_count, (row_number() OVER (PARTITION BY column_name "
        f"ORDER BY value_count DESC, value) - 1)::INTEGER AS code FROM ({counts})"
    )


FEATURE_MATRIX_FULL_SQL = f"""
WITH {_STATS_CTE}, {_COUNTS_CTE}, codes AS ({_frequency_codes_sql(STORED_CODE_COLUMNS)})
SELECT t.id AS "Id", t.cc_num, km.code AS merchant, kc.code AS category, t.amt, kg.code AS gender,
  kci.code AS city, ks.code AS state, t.zip, t.lat, t.long, t.city_pop, kj.code AS job, t.unix_time,
  t.merch_lat, t.merch_long,
  year(t.trans_date_trans_time)::INTEGER AS trans_year, month(t.trans_date_trans_time)::INTEGER AS trans_month,
  day(t.trans_date_trans_time)::INTEGER AS trans_day, year(t.dob)::INTEGER AS dob_year,
  month(t.dob)::INTEGER AS dob_month, day(t.dob)::INTEGER AS dob_day,
  (CASE WHEN t.gender = 'M' THEN 1 ELSE 0 END)::INTEGER AS gender_encoded,
  (2026 - year(t.dob))::INTEGER AS age, hour(t.trans_date_trans_time)::INTEGER AS trans_hour,
  CASE WHEN t.amt IS NULL OR isnan(t.amt) OR s.sd IS NULL OR s.sd = 0 THEN NULL ELSE (t.amt - s.m) / s.sd END AS amt_zscore,
  ({_UNUSUAL})::INTEGER AS unusual_amount, ({_UNCOMMON})::INTEGER AS uncommon_merchant,
  ({_LATE})::INTEGER AS late_night_transaction,
  month(t.trans_date_trans_time)::INTEGER AS transaction_month, day(t.trans_date_trans_time)::INTEGER AS transaction_day,
  (dayofweek(t.trans_date_trans_time) + 1)::INTEGER AS transaction_day_of_week, 5 AS time_duration
FROM card_txns t CROSS JOIN s LEFT JOIN c ON t.merchant = c.merchant
LEFT JOIN codes km ON km.column_name = 'merchant' AND km.value = t.merchant
LEFT JOIN codes kc ON kc.column_name = 'category' AND kc.value = t.category
LEFT JOIN codes kg ON kg.column_name = 'gender' AND kg.value = t.gender
LEFT JOIN codes kci ON kci.column_name = 'city' AND kci.value = t.city
LEFT JOIN codes ks ON ks.column_name = 'state' AND ks.value = t.state
LEFT JOIN codes kj ON kj.column_name = 'job' AND kj.value = t.job
"""


def frequency_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency-ordered codes of the ten descriptive columns."""
    return encoding.frequency_codes(card_txns(spark, folder), FREQUENCY_CODE_COLUMNS)


FREQUENCY_CODES_SQL = _frequency_codes_sql(FREQUENCY_CODE_COLUMNS)


def sorted_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted-order codes of the six online category columns."""
    return encoding.sorted_codes(card_txns(spark, folder), STORED_CODE_COLUMNS)


SORTED_CODES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, value, (row_number() OVER (ORDER BY value) - 1)::INTEGER AS code "
    f"FROM (SELECT DISTINCT {c} AS value FROM card_txns WHERE {c} IS NOT NULL)"
    for c in STORED_CODE_COLUMNS
)


def apply_stored_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The six category columns replaced by stored codes; unseen and null get the dictionary size."""
    df = card_txns(spark, folder)
    dictionary = encoding.stored_dictionary(read_table(spark, folder, "encoder_codes"))
    out = encoding.apply_dictionary(df, dictionary, STORED_CODE_COLUMNS, unseen="keep", suffix="_code")
    return out.select("id", *[f"{c}_code" for c in STORED_CODE_COLUMNS])


APPLY_STORED_CODES_SQL = (
    "WITH d AS (SELECT DISTINCT column_name, value, code FROM encoder_codes), "
    "n AS (SELECT column_name, count(*) AS size FROM d GROUP BY column_name) SELECT t.id, "
    + ", ".join(
        f"coalesce((SELECT d.code FROM d WHERE d.column_name = '{c}' AND d.value = t.{c}), "
        f"(SELECT coalesce(max(size), 0) FROM n WHERE n.column_name = '{c}'))::INTEGER AS {c}_code"
        for c in STORED_CODE_COLUMNS
    )
    + " FROM card_txns t"
)


def unseen_category_values(spark: SparkSession, folder: str) -> DataFrame:
    """Category values of the export that the stored dictionary lacks, with their row counts."""
    df = card_txns(spark, folder)
    return encoding.unseen_values(df, read_table(spark, folder, "encoder_codes"), STORED_CODE_COLUMNS)


UNSEEN_CATEGORY_VALUES_SQL = (
    "SELECT v.column_name, v.value, v.row_count FROM ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS row_count FROM card_txns "
        f"WHERE {c} IS NOT NULL GROUP BY {c}"
        for c in STORED_CODE_COLUMNS
    )
    + ") v WHERE NOT EXISTS (SELECT 1 FROM encoder_codes e WHERE e.column_name = v.column_name AND e.value = v.value)"
)


SCALED_COLUMNS = ["amt", "city_pop", "lat", "long"]


def scale_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Standard and min-max scaled amount, city population and home coordinates."""
    return scaling.scale_numeric(card_txns(spark, folder), SCALED_COLUMNS)


def _scale_sql(cols: list[str]) -> str:
    def clean(c):
        return f"(CASE WHEN {c} IS NULL OR isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END)"
    stats = ", ".join(
        f"avg({clean(c)}) AS {c}_m, stddev_samp({clean(c)}) AS {c}_sd, min({clean(c)}) AS {c}_lo, max({clean(c)}) AS {c}_hi"
        for c in cols
    )
    out = ", ".join(
        f"CASE WHEN {clean('t.' + c)} IS NULL THEN NULL WHEN {c}_sd = 0 THEN 0.0 ELSE ({clean('t.' + c)} - {c}_m) / {c}_sd END AS {c}_std, "
        f"CASE WHEN {clean('t.' + c)} IS NULL THEN NULL WHEN {c}_hi = {c}_lo THEN 0.5 ELSE ({clean('t.' + c)} - {c}_lo) / ({c}_hi - {c}_lo) END AS {c}_minmax"
        for c in cols
    )
    return f"WITH s AS (SELECT {stats} FROM card_txns) SELECT t.id, {out} FROM card_txns t, s"


SCALE_NUMERIC_SQL = _scale_sql(SCALED_COLUMNS)


def state_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-state row counts with distinct cards and merchants."""
    return profiles.state_summary(card_txns(spark, folder))


STATE_SUMMARY_SQL = """
SELECT state, count(cc_num) AS cardholders, count(merchant) AS merchants,
  coalesce(sum(is_fraud), 0)::BIGINT AS fraudulent_transactions,
  count(DISTINCT cc_num) AS distinct_cardholders, count(DISTINCT merchant) AS distinct_merchants
FROM card_txns GROUP BY state
"""


def risk_flags(df: DataFrame) -> DataFrame:
    """The export with the three risk flags from whole-table statistics."""
    return features.with_basic_features(df, _whole_table_features(df))


def state_risk_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per state: transactions, frauds and how many tripped each risk flag."""
    return profiles.state_risk_summary(risk_flags(card_txns(spark, folder)))


STATE_RISK_SUMMARY_SQL = f"""
WITH {_STATS_CTE}, {_COUNTS_CTE}
SELECT t.state, count(*) AS transactions, coalesce(sum(t.is_fraud), 0)::BIGINT AS frauds,
  sum({_UNUSUAL})::BIGINT AS unusual_amounts, sum({_UNCOMMON})::BIGINT AS uncommon_merchants,
  sum({_LATE})::BIGINT AS late_night
FROM card_txns t CROSS JOIN s LEFT JOIN c ON t.merchant = c.merchant
GROUP BY t.state
"""


def merchant_risk_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per merchant volume, frauds, rate, amount total and uncommon flag."""
    return profiles.merchant_risk_profile(card_txns(spark, folder))


MERCHANT_RISK_PROFILE_SQL = """
SELECT merchant, count(*) AS transactions, coalesce(sum(is_fraud), 0)::BIGINT AS frauds,
  coalesce(sum(is_fraud), 0)::DOUBLE / count(*) AS fraud_rate,
  coalesce(sum(CASE WHEN isnan(amt) THEN NULL ELSE amt END), 0.0) AS total_amt,
  (CASE WHEN count(*) < 10 THEN 1 ELSE 0 END)::INTEGER AS uncommon_merchant
FROM card_txns WHERE merchant IS NOT NULL GROUP BY merchant
"""


def category_fraud_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per category fraud rate and mean amounts of fraud and genuine rows."""
    return profiles.category_fraud_profile(card_txns(spark, folder))


CATEGORY_FRAUD_PROFILE_SQL = """
SELECT category, count(*) AS transactions, coalesce(sum(is_fraud), 0)::BIGINT AS frauds,
  coalesce(sum(is_fraud), 0)::DOUBLE / count(*) AS fraud_rate,
  avg(CASE WHEN is_fraud = 1 AND NOT isnan(amt) THEN amt END) AS mean_amt_fraud,
  avg(CASE WHEN is_fraud = 0 AND NOT isnan(amt) THEN amt END) AS mean_amt_genuine
FROM card_txns GROUP BY category
"""


def hourly_fraud_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Volume and fraud by hour of day."""
    return profiles.hourly_fraud_profile(card_txns(spark, folder))


HOURLY_FRAUD_PROFILE_SQL = """
SELECT hour(trans_date_trans_time)::INTEGER AS trans_hour, count(*) AS transactions,
  coalesce(sum(is_fraud), 0)::BIGINT AS frauds, coalesce(sum(is_fraud), 0)::DOUBLE / count(*) AS fraud_rate,
  (CASE WHEN hour(trans_date_trans_time) < 6 OR hour(trans_date_trans_time) > 20 THEN 1 ELSE 0 END)::INTEGER AS late_night
FROM card_txns WHERE trans_date_trans_time IS NOT NULL GROUP BY 1, 5
"""


def day_part_fraud_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Volume and fraud by part of day."""
    return profiles.day_part_fraud_profile(card_txns(spark, folder))


DAY_PART_FRAUD_PROFILE_SQL = f"""
SELECT {_DAY_PART.format(ts="trans_date_trans_time")} AS trans_session, count(*) AS transactions,
  coalesce(sum(is_fraud), 0)::BIGINT AS frauds, coalesce(sum(is_fraud), 0)::DOUBLE / count(*) AS fraud_rate
FROM card_txns WHERE trans_date_trans_time IS NOT NULL GROUP BY 1
"""


def card_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per card activity: volume, frauds, spend, merchants, first and last payment."""
    return profiles.card_activity_summary(card_txns(spark, folder))


CARD_ACTIVITY_SUMMARY_SQL = """
SELECT cc_num, count(*) AS transactions, coalesce(sum(is_fraud), 0)::BIGINT AS frauds,
  coalesce(sum(CASE WHEN isnan(amt) THEN NULL ELSE amt END), 0.0) AS total_amt,
  count(DISTINCT merchant) AS distinct_merchants,
  min(trans_date_trans_time) AS first_ts, max(trans_date_trans_time) AS last_ts
FROM card_txns GROUP BY cc_num
"""


def card_hourly_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Each card's busiest clock hour and the frauds in it, to spot short bursts of card fraud."""
    return profiles.card_hourly_bursts(card_txns(spark, folder))


CARD_HOURLY_BURSTS_SQL = """
WITH h AS (SELECT cc_num, date_trunc('hour', trans_date_trans_time) AS hour, count(*) AS n,
             coalesce(sum(is_fraud), 0)::BIGINT AS frauds
           FROM card_txns WHERE trans_date_trans_time IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY cc_num ORDER BY n DESC, hour) AS rn,
        count(*) OVER (PARTITION BY cc_num) AS active_hours FROM h)
SELECT cc_num, hour AS busiest_hour, n AS busiest_hour_transactions, frauds AS busiest_hour_frauds, active_hours
FROM r WHERE rn = 1
"""


def duplicate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction keys on several lines: exact repeats versus corrections."""
    return cleaning.duplicate_transactions(card_txns(spark, folder))


DUPLICATE_TRANSACTIONS_SQL = (
    "SELECT trans_num, count(*) AS copies, min(id) AS first_id, max(id) AS last_id, count(DISTINCT struct_pack("
    + ", ".join(c for c in CARD_TXNS.fieldNames() if c != "id")
    + ")) AS distinct_versions, count(DISTINCT struct_pack(amt)) > 1 AS amount_changed "
    "FROM card_txns GROUP BY trans_num HAVING count(*) >= 2"
)


def fraud_rate_by_amount_band(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud rate per amount band, to see where the unusual-amount threshold falls against fraud."""
    return profiles.amount_band_profile(card_txns(spark, folder))


FRAUD_RATE_BY_AMOUNT_BAND_SQL = """
WITH b AS (SELECT is_fraud, CASE WHEN amt IS NULL OR isnan(amt) THEN 0 WHEN amt <= 0 THEN 1 WHEN amt < 10 THEN 2
  WHEN amt < 50 THEN 3 WHEN amt < 200 THEN 4 WHEN amt < 1000 THEN 5 ELSE 6 END AS band_order FROM card_txns)
SELECT ['missing', 'refund_or_zero', '0-10', '10-50', '50-200', '200-1000', '1000+'][band_order + 1] AS amount_band,
  band_order::INTEGER AS band_order, count(*) AS transactions, coalesce(sum(is_fraud), 0)::BIGINT AS frauds,
  coalesce(sum(is_fraud), 0)::DOUBLE / count(*) AS fraud_rate
FROM b GROUP BY band_order
"""


def rule_predictions(df: DataFrame) -> DataFrame:
    """The export with `prediction` = unusual_amount from whole-table statistics (a rule-based scorer)."""
    out = features.with_unusual_amount(df, features.amount_stats(df))
    return out.withColumn("prediction", F.col("unusual_amount"))


_RULE_CTE = f"p AS (SELECT t.*, {_UNUSUAL} AS prediction FROM card_txns t, s)"


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Label by rule prediction counts, both prediction columns always present."""
    return metrics.confusion_matrix(rule_predictions(card_txns(spark, folder)))


CONFUSION_MATRIX_SQL = f"""
WITH {_STATS_CTE}, {_RULE_CTE}
SELECT is_fraud, count(*) FILTER (WHERE prediction = 0) AS pred_0, count(*) FILTER (WHERE prediction = 1) AS pred_1
FROM p GROUP BY is_fraud
"""


def prediction_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Share of rows where the rule prediction equals the label."""
    return metrics.accuracy(rule_predictions(card_txns(spark, folder)))


PREDICTION_ACCURACY_SQL = f"""
WITH {_STATS_CTE}, {_RULE_CTE}
SELECT count(*) AS rows, count(*) FILTER (WHERE prediction = is_fraud) AS correct,
  CASE WHEN count(*) = 0 THEN NULL ELSE (count(*) FILTER (WHERE prediction = is_fraud))::DOUBLE / count(*) END AS accuracy
FROM p
"""


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Precision, recall, F1 and support per class of the rule prediction."""
    return metrics.classification_report(rule_predictions(card_txns(spark, folder)))


CLASSIFICATION_REPORT_SQL = f"""
WITH {_STATS_CTE}, {_RULE_CTE},
k AS (SELECT c.class, count(*) FILTER (WHERE p.is_fraud = c.class) AS support,
        count(*) FILTER (WHERE p.prediction = c.class) AS predicted,
        count(*) FILTER (WHERE p.is_fraud = c.class AND p.prediction = c.class) AS hits
      FROM (SELECT 0 AS class UNION ALL SELECT 1) c, p GROUP BY c.class),
r AS (SELECT class, support, predicted,
        CASE WHEN predicted = 0 THEN NULL ELSE hits::DOUBLE / predicted END AS precision,
        CASE WHEN support = 0 THEN NULL ELSE hits::DOUBLE / support END AS recall FROM k)
SELECT class::INTEGER AS class, support, predicted, precision, recall,
  CASE WHEN precision IS NULL OR recall IS NULL THEN NULL WHEN precision = 0 AND recall = 0 THEN 0.0
       ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM r
"""


def auc_roc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact AUC of the amount as a fraud score."""
    return metrics.auc_roc(card_txns(spark, folder), "is_fraud", "amt")


AUC_ROC_SQL = """
WITH d AS (SELECT amt AS s, is_fraud AS y FROM card_txns WHERE amt IS NOT NULL AND NOT isnan(amt)),
g AS (SELECT s, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg FROM d GROUP BY s),
c AS (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g)
SELECT coalesce(sum(pos), 0)::BIGINT AS positives, coalesce(sum(neg), 0)::BIGINT AS negatives,
  CASE WHEN coalesce(sum(pos), 0) = 0 OR coalesce(sum(neg), 0) = 0 THEN NULL
       ELSE sum(pos * below * 2 + pos * neg)::DOUBLE / (2.0 * sum(pos) * sum(neg)) END AS auc
FROM c
"""


def route_predictions(spark: SparkSession, folder: str, channels: str | None = None) -> DataFrame:
    """Fan rule-scored rows out to a results and an alerts channel; returns what the channels hold."""
    from cardwatch.operators.routing import route_predictions as route

    channels = channels or job_folder(spark, "route_predictions")
    scored = rule_predictions(card_txns(spark, folder)).select("id", "prediction")
    results, alerts = route(scored)
    results_path = posixpath.join(channels, "results")
    alerts_path = posixpath.join(channels, "alerts")
    write_channel(results, results_path)
    write_channel(alerts, alerts_path)
    read = spark.read.parquet
    return read(results_path).withColumn("channel", F.lit("results")).unionByName(
        read(alerts_path).withColumn("channel", F.lit("alerts"))
    ).select("id", "channel", F.col("prediction").cast("int").alias("prediction"))


ROUTE_PREDICTIONS_SQL = f"""
WITH {_STATS_CTE}, {_RULE_CTE}
SELECT id, 'results' AS channel, prediction::INTEGER AS prediction FROM p
UNION ALL SELECT id, 'alerts' AS channel, prediction::INTEGER AS prediction FROM p WHERE prediction = 1
"""


def encode_result_messages(spark: SparkSession, folder: str, channel: str | None = None) -> DataFrame:
    """One JSON result message per rule-scored row, written to a channel folder and returned."""
    channel = channel or posixpath.join(job_folder(spark, "encode_result_messages"), "results")
    scored = rule_predictions(card_txns(spark, folder))
    messages = encode_messages(
        scored, ["id", "trans_num", "cc_num", "amt", "trans_date_trans_time", "merchant", "is_fraud", "prediction"]
    ).select("id", "message")
    write_channel(messages, channel)
    return spark.read.parquet(channel)
