"""Feature statistics as rows, and how far those of recent payments have moved from the stored ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.operators.features import FittedFeatures

MERCHANT = "merchant_count"


def feature_entries(fitted: FittedFeatures) -> DataFrame:
    """artifact, name and value: amount mean and deviation (null names) and the count of each merchant."""
    stats = fitted.stats.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("artifact"), F.col(c).alias("value")) for c in ("amt_mean", "amt_stddev")])).alias("a")
    ).select("a.artifact", F.lit(None).cast("string").alias("name"), "a.value")
    counts = fitted.merchant_counts.select(
        F.lit(MERCHANT).alias("artifact"), F.col("merchant").alias("name"), F.col("merchant_count").cast("double").alias("value")
    )
    return stats.unionByName(counts)


def feature_drift(stored: DataFrame, recent: DataFrame) -> DataFrame:
    """Each entry of either side with both values and its drift.

    Amount entries drift by their relative change, merchants by the change of their share of all
    counted payments; a merchant missing on one side has 0 there.
    """
    both = stored.withColumn("is_recent", F.lit(False)).unionByName(recent.withColumn("is_recent", F.lit(True)))
    is_merchant = F.col("artifact") == MERCHANT
    sides = {"stored": ~F.col("is_recent"), "recent": F.col("is_recent")}
    values = both.groupBy("artifact", "name").agg(*[F.max(F.when(side, F.col("value"))).alias(name) for name, side in sides.items()])
    values = values.withColumns({c: F.when(is_merchant, F.coalesce(c, F.lit(0.0))).otherwise(F.col(c)) for c in sides})
    totals = both.where(is_merchant).agg(*[F.sum(F.when(side, F.col("value"))).alias(name) for name, side in sides.items()])
    share = {c: F.try_divide(F.col(c), totals.select(c).scalar()) for c in sides}
    drift = F.when(is_merchant, share["recent"] - share["stored"]).otherwise(F.try_divide(F.col("recent") - F.col("stored"), F.col("stored")))
    return values.select("artifact", "name", "stored", "recent", drift.alias("drift"))
