"""Order-dependent values computed in parallel: positions and running totals.

A window with no partition (or with one huge partition) moves all its rows into
one task. Both operators here range-partition the rows by the order instead,
number them inside each sorted partition, and correct each partition with the
totals of the partitions before it. The per-partition table has one row per
partition (per group), so it is tiny and broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.session import checkpoint_root


def _range_tagged(df: DataFrame, keys: list[Column]) -> DataFrame:
    # No fixed partition count: adaptive execution sizes the ranges by data volume
    # and only ever merges neighbouring ranges, so the global order is kept.
    tagged = (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
    )
    # Row ids hold for one evaluation of the range partitioning only; saving the
    # tagged rows to the shared checkpoint folder fixes them for every later use,
    # also when an executor is lost and its tasks rerun.
    checkpoint_root(df.sparkSession)
    return tagged.checkpoint(eager=True)


def positions_in_order(df: DataFrame, group: str, order: list[Column], out: str = "code") -> DataFrame:
    """Attach the 0-based position of each row inside its `group`, following `order`.

    `order` must be a total order within a group.
    """
    tagged = _range_tagged(df, [F.col(group)] + order)
    per_part = tagged.groupBy("_part", group).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")
    )
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    positioned = tagged.join(F.broadcast(offsets.drop("_n")), on=["_part", group])
    return positioned.withColumn(
        out, (F.col("_offset") + F.col("_row") - F.col("_first")).cast("int")
    ).drop("_part", "_row", "_first", "_offset")


def running_totals(df: DataFrame, order: list[Column], values: list[str]) -> DataFrame:
    """Attach `<v>_before` = sum of `v` over all rows strictly earlier in `order` (a total order)."""
    tagged = _range_tagged(df, order)
    per_part = tagged.groupBy("_part").agg(*[F.sum(v).alias(f"_{v}_part") for v in values])
    earlier_parts = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_part",
        *[F.coalesce(F.sum(f"_{v}_part").over(earlier_parts), F.lit(0)).alias(f"_{v}_offset") for v in values],
    )
    within = Window.partitionBy("_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    out = tagged.join(F.broadcast(offsets), on="_part")
    out = out.withColumns({
        f"{v}_before": F.col(f"_{v}_offset") + F.coalesce(F.sum(v).over(within), F.lit(0)) for v in values
    })
    return out.drop("_part", "_row", *[f"_{v}_offset" for v in values])
