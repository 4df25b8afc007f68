"""Standard and min-max scaling of numeric columns from one-row statistics read as scalar subqueries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.operators.features import clean_amount


def scaling_stats(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row: mean, sample deviation, min and max of each column over non-null, non-NaN values."""
    aggs = []
    for c in cols:
        v = clean_amount(F.col(c).cast("double"))
        aggs += [
            F.avg(v).alias(f"{c}__mean"),
            F.stddev_samp(v).alias(f"{c}__sd"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
        ]
    return df.agg(*aggs)


def scale_numeric(df: DataFrame, cols: list[str], key: str = "id") -> DataFrame:
    """`key` plus `<c>_std` = (c - mean) / sd (0 when sd is 0) and `<c>_minmax` = (c - min) / (max - min) (0.5 when flat)."""
    stats = scaling_stats(df, cols)
    out = [F.col(key)]
    for c in cols:
        v = clean_amount(F.col(c).cast("double"))
        mean, sd, lo, hi = (stats.select(f"{c}__{s}").scalar() for s in ("mean", "sd", "min", "max"))
        out.append(F.when(v.isNotNull(), F.when(sd == 0, F.lit(0.0)).otherwise((v - mean) / sd)).alias(f"{c}_std"))
        out.append(F.when(v.isNotNull(), F.when(hi == lo, F.lit(0.5)).otherwise((v - lo) / (hi - lo))).alias(f"{c}_minmax"))
    return df.select(*out)
