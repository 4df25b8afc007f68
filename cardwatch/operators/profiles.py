"""Grouped summaries of transactions for fraud review.

Every summary is a hash aggregation with map-side partial aggregation, so a
hot key (one merchant or card with a large share of rows) is pre-aggregated in
each task before the shuffle. Distinct counts are planned by Spark as a two-step
aggregation on (key, value), which spreads a hot key over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.timestamps import day_part
from cardwatch.operators.features import clean_amount


def _rate(num: str, den: str):
    return F.try_divide(F.col(num).cast("double"), F.col(den).cast("double"))


def state_summary(df: DataFrame) -> DataFrame:
    """Per state as stored: row counts with a card number and a merchant, frauds, distinct cards and merchants."""
    return df.groupBy("state").agg(
        F.count("cc_num").alias("cardholders"),
        F.count("merchant").alias("merchants"),
        F.coalesce(F.sum("is_fraud"), F.lit(0)).cast("bigint").alias("fraudulent_transactions"),
        F.count_distinct("cc_num").alias("distinct_cardholders"),
        F.count_distinct("merchant").alias("distinct_merchants"),
    )


def state_risk_summary(flagged: DataFrame) -> DataFrame:
    """Per state: transactions, frauds and how many rows tripped each risk flag."""
    return flagged.groupBy("state").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.coalesce(F.sum("is_fraud"), F.lit(0)).cast("bigint").alias("frauds"),
        F.sum("unusual_amount").cast("bigint").alias("unusual_amounts"),
        F.sum("uncommon_merchant").cast("bigint").alias("uncommon_merchants"),
        F.sum("late_night_transaction").cast("bigint").alias("late_night"),
    )


def merchant_risk_profile(df: DataFrame, threshold: int = 10) -> DataFrame:
    """Per non-null merchant: volume, frauds, fraud rate, amount total and the uncommon flag."""
    amt = clean_amount(F.col("amt"))
    grouped = df.where(F.col("merchant").isNotNull()).groupBy("merchant").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.coalesce(F.sum("is_fraud"), F.lit(0)).cast("bigint").alias("frauds"),
        F.coalesce(F.sum(amt), F.lit(0.0)).alias("total_amt"),
    )
    return grouped.select(
        "merchant", "transactions", "frauds",
        _rate("frauds", "transactions").alias("fraud_rate"),
        "total_amt",
        F.when(F.col("transactions") < threshold, F.lit(1)).otherwise(F.lit(0)).alias("uncommon_merchant"),
    )


def category_fraud_profile(df: DataFrame) -> DataFrame:
    """Per category: volume, frauds, fraud rate, and mean amounts of fraudulent and genuine rows."""
    amt = clean_amount(F.col("amt"))
    grouped = df.groupBy("category").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.coalesce(F.sum("is_fraud"), F.lit(0)).cast("bigint").alias("frauds"),
        F.avg(F.when(F.col("is_fraud") == 1, amt)).alias("mean_amt_fraud"),
        F.avg(F.when(F.col("is_fraud") == 0, amt)).alias("mean_amt_genuine"),
    )
    return grouped.select(
        "category", "transactions", "frauds", _rate("frauds", "transactions").alias("fraud_rate"),
        "mean_amt_fraud", "mean_amt_genuine",
    )


def hourly_fraud_profile(df: DataFrame, ts: str = "trans_date_trans_time") -> DataFrame:
    """Per hour of day: volume, frauds, fraud rate and whether the hour counts as late night."""
    grouped = (
        df.where(F.col(ts).isNotNull())
        .groupBy(F.hour(ts).alias("trans_hour"))
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.coalesce(F.sum("is_fraud"), F.lit(0)).cast("bigint").alias("frauds"),
        )
    )
    return grouped.select(
        "trans_hour", "transactions", "frauds", _rate("frauds", "transactions").alias("fraud_rate"),
        F.when((F.col("trans_hour") < 6) | (F.col("trans_hour") > 20), F.lit(1)).otherwise(F.lit(0)).alias("late_night"),
    )


def day_part_fraud_profile(df: DataFrame, ts: str = "trans_date_trans_time") -> DataFrame:
    """Per part of day: volume, frauds and fraud rate."""
    grouped = (
        df.where(F.col(ts).isNotNull())
        .groupBy(day_part(F.hour(ts)).alias("trans_session"))
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.coalesce(F.sum("is_fraud"), F.lit(0)).cast("bigint").alias("frauds"),
        )
    )
    return grouped.select(
        "trans_session", "transactions", "frauds", _rate("frauds", "transactions").alias("fraud_rate")
    )


def card_activity_summary(df: DataFrame, ts: str = "trans_date_trans_time") -> DataFrame:
    """Per card number: transactions, frauds, spend, distinct merchants, first and last payment."""
    amt = clean_amount(F.col("amt"))
    return df.groupBy("cc_num").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.coalesce(F.sum("is_fraud"), F.lit(0)).cast("bigint").alias("frauds"),
        F.coalesce(F.sum(amt), F.lit(0.0)).alias("total_amt"),
        F.count_distinct("merchant").alias("distinct_merchants"),
        F.min(ts).alias("first_ts"),
        F.max(ts).alias("last_ts"),
    )


# Amount bands: upper bounds (exclusive) of the positive bands, in dollars, and their names.
AMOUNT_BAND_BOUNDS = [10, 50, 200, 1000]
AMOUNT_BAND_NAMES = ["missing", "refund_or_zero", "0-10", "10-50", "50-200", "200-1000", "1000+"]


def amount_band_profile(df: DataFrame) -> DataFrame:
    """Per amount band: volume, frauds and fraud rate. Null and NaN amounts form the band 'missing'."""
    amt = clean_amount(F.col("amt"))
    order = F.when(amt.isNull(), F.lit(0)).when(amt <= 0, F.lit(1))
    for i, bound in enumerate(AMOUNT_BAND_BOUNDS):
        order = order.when(amt < bound, F.lit(i + 2))
    order = order.otherwise(F.lit(len(AMOUNT_BAND_BOUNDS) + 2))
    grouped = df.groupBy(order.alias("band_order")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.coalesce(F.sum("is_fraud"), F.lit(0)).cast("bigint").alias("frauds"),
    )
    names = F.array(*[F.lit(n) for n in AMOUNT_BAND_NAMES])
    return grouped.select(
        F.element_at(names, F.col("band_order") + 1).alias("amount_band"), "band_order", "transactions", "frauds",
        _rate("frauds", "transactions").alias("fraud_rate"),
    )


def card_hourly_bursts(df: DataFrame, ts: str = "trans_date_trans_time") -> DataFrame:
    """Per card: its busiest clock hour (ties: the earliest), the payments and frauds in it, and active hours.

    Two aggregations, each combined map-side: payments per (card, hour), then
    the busiest hour per card. A card with a large share of all payments is
    reduced to one row per hour before any shuffle, unlike a window per card.
    """
    t = F.col(ts)
    # The clock hour as written, built from its fields so no session time zone shifts it.
    hour = F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))
    hourly = df.where(t.isNotNull()).groupBy("cc_num", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("is_fraud"), F.lit(0)).cast("bigint").alias("frauds")
    )
    # Busiest first, then earliest: the smallest (-n, hour) wins; no time-zone conversion is involved.
    rank_key = F.struct(-F.col("n"), F.col("hour"))
    per_card = hourly.groupBy("cc_num").agg(
        F.min_by(F.struct("hour", "n", "frauds"), rank_key).alias("top"), F.count(F.lit(1)).alias("active_hours")
    )
    return per_card.select(
        "cc_num",
        F.col("top.hour").alias("busiest_hour"),
        F.col("top.n").alias("busiest_hour_transactions"),
        F.col("top.frauds").alias("busiest_hour_frauds"),
        "active_hours",
    )
