"""The fraud status of stored documents, kept current while documents and verdicts arrive.

Both streams meet in one state per transaction key: the documents that have it and the
earliest verdict. So a verdict waits for its document, however late that comes, and a document
for its verdict. Every batch writes the new status of the documents whose key it touched.
From time to time the whole status is written as a snapshot, so readers need only the
changes since.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardwatch.operators.verdicts import verdicts
from cardwatch.streaming.queries import start
from cardwatch.streaming.sinks import batch_path, complete_batches, write_batch

STATUS = "doc_id string, trans_num string, fraud_flag boolean, flagged_at timestamp_ntz"
BATCHES_PER_SNAPSHOT = 50


def status_changes(documents: DataFrame, bus: DataFrame) -> DataFrame:
    """Status of every document whose key has a new document or verdict (update mode)."""
    # documents without a key have nothing in common
    own_key = F.when(F.col("trans_num").isNull(), F.col("doc_id")).alias("own_key")
    stored = documents.select("trans_num", own_key, F.struct("doc_id", "inserted_at", "fraud_flag").alias("document"))
    arrived = verdicts(bus).select("trans_num", "delivered_at")
    by_key = stored.unionByName(arrived, allowMissingColumns=True).groupBy("trans_num", "own_key").agg(
        F.collect_set("document").alias("documents"), F.min("delivered_at").alias("delivered_at")
    )
    hit = F.col("delivered_at").isNotNull()
    return by_key.select("trans_num", "delivered_at", F.explode("documents").alias("d")).select(
        "d.doc_id", "trans_num", (F.coalesce("d.fraud_flag", F.lit(False)) | hit).alias("fraud_flag"),
        F.when(hit, F.greatest("d.inserted_at", "delivered_at")).alias("flagged_at"),
    )


def start_status(documents: DataFrame, bus: DataFrame, folder: str, snapshot_every: int = BATCHES_PER_SNAPSHOT, **trigger) -> StreamingQuery:
    """Keep the status table under `folder` current with both streams; by default until all that is there is read."""
    spark = documents.sparkSession

    def update(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, posixpath.join(folder, "changes"), batch_id)
        if batch_id % snapshot_every == snapshot_every - 1:
            write_batch(fraud_status(spark, folder), posixpath.join(folder, "snapshots"), batch_id)

    writer = status_changes(documents, bus).writeStream.outputMode("update").foreachBatch(update)
    writer = writer.option("checkpointLocation", posixpath.join(folder, "_checkpoint")).trigger(**(trigger or {"availableNow": True}))
    return start(spark, writer)


def fraud_status(spark: SparkSession, folder: str) -> DataFrame:
    """The status table after the last complete batch: doc_id, trans_num, fraud_flag and flagged_at, one row per document."""
    changes, snapshots = posixpath.join(folder, "changes"), posixpath.join(folder, "snapshots")
    base = max(complete_batches(spark, snapshots), default=-1)
    parts = [(base, batch_path(snapshots, base))] if base >= 0 else []
    parts += [(n, batch_path(changes, n)) for n in complete_batches(spark, changes) if n > base]
    rows = spark.createDataFrame([], STATUS).withColumn("batch", F.lit(0))
    for number, path in parts:
        rows = rows.unionByName(spark.read.schema(STATUS).parquet(path).withColumn("batch", F.lit(number)))
    latest = F.max_by(F.struct("trans_num", "fraud_flag", "flagged_at"), "batch").alias("s")
    return rows.groupBy("doc_id").agg(latest).select("doc_id", "s.*")
