"""Risk features of card transactions: amount, merchant, time, cardholder.

Statistics are fitted once and then applied: `fit_features` computes the global
amount statistics (one row) and the per-merchant row counts, and the `with_*`
operators attach features from them. Batch training, batch scoring and streams
all use the same operators, so their features agree.

Whole-table statistics are a one-row aggregate read back as scalar values, never
an unpartitioned window, which would move every row into a single task.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.timestamps import day_of_week, late_night
from cardwatch.operators.lookup import lookup_counts

UNCOMMON_MERCHANT_THRESHOLD = 10
UNUSUAL_AMOUNT_STDDEVS = 3
TIME_DURATION = 5


def clean_amount(amt: Column) -> Column:
    """The amount with NaN turned into null, so NaN never takes part in statistics or flags."""
    return F.when(~F.isnan(amt), amt)


def amount_stats(df: DataFrame, amt: str = "amt") -> DataFrame:
    """One row: `n` non-null, non-NaN amounts, their mean and sample standard deviation."""
    value = clean_amount(F.col(amt))
    return df.agg(
        F.count(value).alias("n"),
        F.avg(value).alias("amt_mean"),
        F.stddev_samp(value).alias("amt_stddev"),
    )


def merchant_counts(df: DataFrame) -> DataFrame:
    """Rows per distinct non-null merchant, compared exactly (case, spaces and Unicode form matter)."""
    return (
        df.where(F.col("merchant").isNotNull())
        .groupBy("merchant")
        .agg(F.count(F.lit(1)).alias("merchant_count"))
    )


def with_amount_stats(df: DataFrame, stats: DataFrame, prefix: str = "_stats_") -> DataFrame:
    """Attach `<prefix>amt_mean` and `<prefix>amt_stddev` from a one-row statistics table.

    Each value is an uncorrelated scalar subquery: Spark computes the one-row
    table once and uses the values as constants in every task, with no join.
    """
    return df.withColumns({
        f"{prefix}amt_mean": stats.select("amt_mean").scalar(),
        f"{prefix}amt_stddev": stats.select("amt_stddev").scalar(),
    })


def zscore(amt: Column, mean: Column, stddev: Column) -> Column:
    """(amt - mean) / stddev; null for a null or NaN amount or a null or zero deviation."""
    value = clean_amount(amt)
    return F.when(stddev.isNotNull() & (stddev != 0), (value - mean) / stddev)


def unusual_amount(amt: Column, mean: Column, stddev: Column, k: int = UNUSUAL_AMOUNT_STDDEVS) -> Column:
    """1 when amt > mean + k * stddev (strict, upper tail only), else 0; nulls and NaN give 0."""
    value = clean_amount(amt)
    return F.when(value > mean + F.lit(k) * stddev, F.lit(1)).otherwise(F.lit(0))


_MEAN, _SD = "_stats_amt_mean", "_stats_amt_stddev"


def with_amount_zscore(df: DataFrame, stats: DataFrame, keep_stats: bool = True) -> DataFrame:
    """Attach `amt_zscore` (and, with `keep_stats`, the `amt_mean` and `amt_stddev` it used)."""
    out = with_amount_stats(df, stats).withColumn("amt_zscore", zscore(F.col("amt"), F.col(_MEAN), F.col(_SD)))
    if keep_stats:
        return out.withColumnsRenamed({_MEAN: "amt_mean", _SD: "amt_stddev"})
    return out.drop(_MEAN, _SD)


def with_unusual_amount(df: DataFrame, stats: DataFrame, k: int = UNUSUAL_AMOUNT_STDDEVS) -> DataFrame:
    """Attach `unusual_amount` from fitted statistics."""
    return (
        with_amount_stats(df, stats)
        .withColumn("unusual_amount", unusual_amount(F.col("amt"), F.col(_MEAN), F.col(_SD), k))
        .drop(_MEAN, _SD)
    )


def with_uncommon_merchant(
    df: DataFrame, counts: DataFrame, threshold: int = UNCOMMON_MERCHANT_THRESHOLD, keep_count: bool = False
) -> DataFrame:
    """Attach `uncommon_merchant`: 1 when the merchant's fitted count is below `threshold`.

    A merchant absent from the counts has count 0 and is uncommon; a null merchant
    never matches and gets 0. Names match exactly. The lookup splits hot
    merchants (a single merchant may hold a large share of all payments) from
    the rest, so no task receives all rows of one merchant.
    """
    row_key = next((c for c in ("id", "trans_num") if c in df.columns), None)
    joined = lookup_counts(df, counts.select("merchant", "merchant_count"), "merchant", "merchant_count", row_key=row_key)
    count = F.coalesce(F.col("merchant_count"), F.lit(0))
    flagged = joined.withColumn(
        "uncommon_merchant",
        F.when(F.col("merchant").isNull(), F.lit(0)).when(count < threshold, F.lit(1)).otherwise(F.lit(0)),
    )
    if keep_count:
        return flagged.withColumn(
            "merchant_count", F.when(F.col("merchant").isNotNull(), count.cast("bigint"))
        )
    return flagged.drop("merchant_count")


def with_late_night(df: DataFrame, ts: str = "trans_date_trans_time") -> DataFrame:
    """Attach `trans_hour` and `late_night_transaction` (hour < 6 or > 20)."""
    hour = F.hour(F.col(ts))
    return df.withColumns({"trans_hour": hour, "late_night_transaction": late_night(hour)})


def with_time_parts(df: DataFrame, ts: str = "trans_date_trans_time", monday_zero: bool = False) -> DataFrame:
    """Attach calendar parts of the transaction time, and the trainer's duplicate columns."""
    t = F.col(ts)
    dow = day_of_week(t, monday_zero)
    return df.withColumns({
        "trans_year": F.year(t),
        "trans_month": F.month(t),
        "trans_day": F.dayofmonth(t),
        "trans_hour": F.hour(t),
        "trans_day_of_week": dow,
        "transaction_month": F.month(t),
        "transaction_day": F.dayofmonth(t),
        "transaction_day_of_week": dow,
    })


def with_birth_parts(df: DataFrame, as_of: str, dob: str = "dob") -> DataFrame:
    """Attach `dob_year`, `dob_month`, `dob_day` and `age` = year of `as_of` minus birth year."""
    d = F.col(dob)
    return df.withColumns({
        "dob_year": F.year(d),
        "dob_month": F.month(d),
        "dob_day": F.dayofmonth(d),
        "age": F.lit(int(as_of[:4])) - F.year(d),
    })


def gender_flag(gender: Column, unknown: int = 0) -> Column:
    """1 for exactly 'M', 0 for exactly 'F', `unknown` for every other value and null."""
    return F.when(gender == "M", F.lit(1)).when(gender == "F", F.lit(0)).otherwise(F.lit(unknown))


def with_defaults(df: DataFrame) -> DataFrame:
    """Constant model input `time_duration` = 5."""
    return df.withColumn("time_duration", F.lit(TIME_DURATION))


@dataclass
class FittedFeatures:
    """Statistics the features are computed from: amount statistics and merchant counts.

    `options` records the feature conventions, so scoring uses the ones training used.
    """

    stats: DataFrame
    merchant_counts: DataFrame
    options: dict = field(default_factory=dict)


DEFAULT_OPTIONS = {
    "uncommon_threshold": UNCOMMON_MERCHANT_THRESHOLD,
    "unusual_stddevs": UNUSUAL_AMOUNT_STDDEVS,
    "late_night_before": 6,
    "late_night_after": 20,
    "gender_unknown": 0,
    "monday_zero": False,
}


def fit_features(df: DataFrame, options: dict | None = None) -> FittedFeatures:
    """Fit amount statistics and merchant counts on `df` (for models: the training rows)."""
    return FittedFeatures(amount_stats(df), merchant_counts(df), {**DEFAULT_OPTIONS, **(options or {})})


def with_basic_features(df: DataFrame, fitted: FittedFeatures, ts: str = "trans_date_trans_time") -> DataFrame:
    """Attach the four basic model inputs' flags: unusual amount, uncommon merchant, late night."""
    opts = {**DEFAULT_OPTIONS, **fitted.options}
    hour = F.hour(F.col(ts))
    out = with_unusual_amount(df, fitted.stats, opts["unusual_stddevs"])
    out = with_uncommon_merchant(out, fitted.merchant_counts, opts["uncommon_threshold"])
    return out.withColumn(
        "late_night_transaction", late_night(hour, opts["late_night_before"], opts["late_night_after"])
    )


def basic_feature_matrix(df: DataFrame, fitted: FittedFeatures, keep: tuple[str, ...] = ()) -> DataFrame:
    """id, the four basic inputs and the label (plus `keep` columns), for rows whose amount is neither null nor NaN."""
    usable = df.where(clean_amount(F.col("amt")).isNotNull())
    return with_basic_features(usable, fitted).select(
        "id", "amt", "unusual_amount", "uncommon_merchant", "late_night_transaction", "is_fraud", *keep
    )
