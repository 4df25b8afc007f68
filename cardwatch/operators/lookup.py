"""Lookups into tables of per-key values: size-checked broadcast and hot-key splitting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.session import checkpoint_root

# A key is hot when it holds at least this share of all rows; at most 1 / share keys can be hot.
HOT_KEY_SHARE = 0.001
# Rows of a hot key that one task takes after the split.
ROWS_PER_TASK = 2_000_000


def broadcast_if_small(lookup: DataFrame, max_rows: int) -> DataFrame:
    """`lookup` marked for broadcast when it holds at most `max_rows` rows, else unchanged.

    The row count is an explicit check, so a lookup that grows with the data falls
    back to a shuffle join (with adaptive skew handling) instead of overloading
    every executor's memory.
    """
    return F.broadcast(lookup) if lookup.count() <= max_rows else lookup


def lookup_counts(
    df: DataFrame, counts: DataFrame, key: str, count: str,
    hot_share: float = HOT_KEY_SHARE, rows_per_task: int = ROWS_PER_TASK,
    row_key: str | None = None,
) -> DataFrame:
    """Left-join `df` to `counts` (one row per `key`, `count` = that key's rows in the data).

    Keys holding at least `hot_share` of all counted rows are hot. There are at
    most 1 / `hot_share` of them, so they are broadcast, and their rows take the
    count from the broadcast table. Each hot row also gets a salt that spreads
    that key over count / `rows_per_task` shuffle partitions, and matches nothing
    on the shuffled side, so no single task receives a hot key's rows. All other
    keys join by an ordinary shuffle join (or broadcast, when adaptive execution
    finds the counts small at run time).

    The counts (one row per key, far fewer rows than the data) are written once
    to the shared checkpoint folder, so the total, the hot keys and the rest are
    all read from that table instead of aggregating the data again for each.

    The salt comes from `row_key`, a column that tells rows apart; without it, from all
    columns, which then all have to be read.
    """
    checkpoint_root(counts.sparkSession)
    counts = counts.checkpoint(eager=True)
    total = counts.agg(F.sum(count)).scalar()
    is_hot = F.col(count) >= total * F.lit(hot_share)
    hot = counts.where(is_hot).select(
        F.col(key).alias("_hot_key"),
        F.col(count).alias("_hot_count"),
        F.ceil(F.col(count) / F.lit(rows_per_task)).cast("long").alias("_hot_buckets"),
    )
    light = counts.where(~is_hot).select(F.col(key).alias("_light_key"), F.col(count).alias("_light_count"))

    flagged = df.join(F.broadcast(hot), df[key] == F.col("_hot_key"), "left")
    salt = F.when(
        F.col("_hot_count").isNotNull(),
        F.pmod(F.xxhash64(*([row_key] if row_key else df.columns)), F.col("_hot_buckets")) + F.lit(1),
    ).otherwise(F.lit(0))
    salted = flagged.withColumn("_salt", salt)
    light_salted = light.withColumn("_light_salt", F.lit(0).cast("long"))
    joined = salted.join(
        light_salted,
        (salted[key] == light_salted["_light_key"]) & (salted["_salt"] == light_salted["_light_salt"]),
        "left",
    )
    return joined.withColumn(count, F.coalesce(F.col("_hot_count"), F.col("_light_count"))).drop(
        "_hot_key", "_hot_count", "_hot_buckets", "_salt", "_light_key", "_light_count", "_light_salt"
    )
