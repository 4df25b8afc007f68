"""Feature statistics of parts of a table, which add up to those of any selection of parts.

The rows are read once. Statistics of all earlier quarters, or of all folds but one, then
follow from a few rows a part and the merchant counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.operators.features import DEFAULT_OPTIONS, FittedFeatures, clean_amount
from cardwatch.session import checkpoint_root


@dataclass
class FeatureParts:
    """`moments` holds part, rows, n, mean and m2 (squared deviations) of the amounts; `counts` part, merchant and merchant_count."""

    moments: DataFrame
    counts: DataFrame

    def fitted(self, chosen: Column) -> FittedFeatures:
        """What `fit_features` would give on the rows of the parts for which `chosen` (a condition on `part`) holds."""
        parts = self.moments.where(chosen & (F.col("n") > 0))
        mean = parts.agg((F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("mean")).scalar()
        spread = F.sum(F.col("m2") + F.col("n") * (F.col("mean") - F.col("all_mean")) ** 2)
        n = F.coalesce(F.sum("n"), F.lit(0))
        stats = parts.withColumn("all_mean", mean).agg(
            n.alias("n"), F.max("all_mean").alias("amt_mean"), F.when(n > 1, F.sqrt(spread / (n - 1))).alias("amt_stddev")
        )
        counts = self.counts.where(chosen).groupBy("merchant").agg(F.sum("merchant_count").alias("merchant_count"))
        return FittedFeatures(stats, counts, dict(DEFAULT_OPTIONS))


def fit_parts(df: DataFrame, part: str) -> FeatureParts:
    """Statistics of each value of column `part`, stored in the shared work folder."""
    checkpoint_root(df.sparkSession)
    amount = clean_amount(F.col("amt"))
    moments = df.groupBy(F.col(part).alias("part")).agg(
        F.count("*").alias("rows"), F.count(amount).alias("n"), F.avg(amount).alias("mean"), (F.var_pop(amount) * F.count(amount)).alias("m2")
    )
    counts = df.where(F.col("merchant").isNotNull()).groupBy(F.col(part).alias("part"), "merchant").agg(F.count("*").alias("merchant_count"))
    return FeatureParts(moments.checkpoint(), counts.checkpoint())
