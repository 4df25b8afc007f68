"""Stored documents as one table of payments, divided by payment day.

A load merges documents into the days they touch and leaves the others as they are. A
payment keeps the ids of all its documents, so loading a batch again changes nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.timestamps import parse_timestamp_text
from cardwatch.session import checkpoint_root

STORED = (
    "trans_num string, first struct<ingest_seq: bigint, doc_id: string, payment_day: date, cc_num: bigint, merchant: string, amt: double>, "
    "doc_ids array<string>, fraud_flag boolean, payment_day date"
)


def _payments(documents: DataFrame) -> DataFrame:
    """Documents and payments with the same trans_num as one payment; the one stored first stands for it."""
    merged = documents.groupBy("trans_num").agg(
        F.min("first").alias("first"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("doc_ids")))).alias("doc_ids"),
        F.max(F.coalesce("fraud_flag", F.lit(False))).alias("fraud_flag"),
    )
    return merged.withColumn("payment_day", F.col("first.payment_day"))


def _stored(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(STORED).parquet(path)
    except AnalysisException:  # nothing has been loaded yet
        return spark.createDataFrame([], STORED)


def load_documents(documents: DataFrame, path: str) -> None:
    """Merge stored documents into the table at `path`.

    If a load is cut off, load its documents again. Two loads must not run at once.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    day = F.to_date(parse_timestamp_text(F.col("trans_date_trans_time"))).alias("payment_day")
    rows = documents.select(
        "trans_num", F.struct("ingest_seq", "doc_id", day, "cc_num", "merchant", "amt").alias("first"),
        F.array("doc_id").alias("doc_ids"), "fraud_flag",
    )
    new, held = _payments(rows).checkpoint(), _stored(spark, path)
    known = held.select("trans_num", "payment_day").join(new.select("trans_num"), "trans_num", "left_semi")
    # no more rows than there are days
    days = known.select("payment_day").union(new.select("payment_day")).distinct().collect()
    dated = [d for (d,) in days if d is not None]
    touched = F.col("payment_day").isin(dated) | (F.col("payment_day").isNull() & F.lit(len(dated) < len(days)))
    names = ["trans_num", "first", "doc_ids", "fraud_flag"]
    merged = _payments(held.where(touched & F.col("first").isNotNull()).select(*names).unionByName(new.select(*names))).checkpoint()
    # a row without a document keeps every touched day in the write, also one that has lost its last payment
    marks = spark.createDataFrame(days, "payment_day date")
    rows = merged.unionByName(marks, allowMissingColumns=True).repartition("payment_day")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("payment_day").parquet(path)


def payments(spark: SparkSession, path: str) -> DataFrame:
    """One row per payment: payment_day, trans_num, doc_id, cc_num, merchant, amt, copies and fraud_flag."""
    return _stored(spark, path).where("first is not null").select(
        "payment_day", "trans_num", "first.doc_id", "first.cc_num", "first.merchant", "first.amt",
        F.size("doc_ids").cast("long").alias("copies"), "fraud_flag",
    )
