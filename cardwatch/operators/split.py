"""Keyed hash split into training and test rows.

`randomSplit` assigns rows by position inside partitions, so the same seed gives
different rows under different partitioning. A hash of the transaction key is
stable under any partitioning and row order, and keeps all lines of one key
(repeats and corrections) on the same side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPLIT_SEED = "42"
TEST_PERCENT = 20


def split_bucket(key: Column, seed: str = SPLIT_SEED) -> Column:
    """0-99: the first 8 hex digits of md5('<seed>:' || key), as an unsigned integer, modulo 100."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100


def is_test_row(key: Column, seed: str = SPLIT_SEED, test_percent: int = TEST_PERCENT) -> Column:
    """True for the test side: bucket at least 100 - test_percent."""
    return split_bucket(key, seed) >= 100 - test_percent


def with_split(df: DataFrame, key: str = "trans_num", seed: str = SPLIT_SEED, test_percent: int = TEST_PERCENT) -> DataFrame:
    """Attach `split` = 'test' or 'train'."""
    return df.withColumn(
        "split", F.when(is_test_row(F.col(key), seed, test_percent), F.lit("test")).otherwise(F.lit("train"))
    )


def train_test(df: DataFrame, key: str = "trans_num", seed: str = SPLIT_SEED, test_percent: int = TEST_PERCENT):
    """(training rows, test rows) of `df`."""
    test = is_test_row(F.col(key), seed, test_percent)
    return df.where(~test), df.where(test)
