"""The scoring service: feature records from the bus, scored, published, routed.

The saved model is loaded once when the stream starts, so a missing model
fails the job before any output. Every scored record goes to the results
channel; records predicted 1, and only those, also go to the alerts channel.
"""

from __future__ import annotations

import posixpath

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardwatch.functions.codec import STATUS_OK, json_number, json_string, json_whole_number
from cardwatch.operators.models import ALERT_THRESHOLD, load_artifacts, score
from cardwatch.operators.routing import route_predictions
from cardwatch.sources.messages import FEATURE_CHANNEL, decode_envelopes, message_records, on_channel
from cardwatch.streaming.features import distinct_message_stream
from cardwatch.streaming.queries import start
from cardwatch.streaming.sinks import read_batches, write_batch


def carried_features(bus: DataFrame, dedupe=distinct_message_stream) -> DataFrame:
    """Records of the feature channel with the four inputs as carried in each message; null amounts skipped."""
    decoded = decode_envelopes(on_channel(bus, FEATURE_CHANNEL)).where(F.col("status") == STATUS_OK)
    unique = dedupe(decoded.select("message_id", "delivery_id", "delivered_at", "text"))
    records = message_records(unique)
    rec = F.col("record")

    def flag(path: str):
        return json_whole_number(rec, path).try_cast("int")

    out = records.select(
        "message_id",
        json_string(rec, "$.trans_num").alias("trans_num"),
        json_number(rec, "$.amt").alias("amt"),
        flag("$.unusual_amount").alias("unusual_amount"),
        flag("$.uncommon_merchant").alias("uncommon_merchant"),
        flag("$.late_night_transaction").alias("late_night_transaction"),
    )
    return out.where(F.col("amt").isNotNull())


def start_scoring(spark: SparkSession, bus_stream: DataFrame, model_path: str, folder: str) -> StreamingQuery:
    """Start the scoring stream with the model saved at `model_path`."""
    model, fitted = load_artifacts(spark, model_path)
    scored = score(model, carried_features(bus_stream), fitted.options.get(ALERT_THRESHOLD)).select("message_id", "trans_num", "prediction")
    results_path = posixpath.join(folder, "results")
    alerts_path = posixpath.join(folder, "alerts")

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)  # scored once for both channels
        try:
            results, alerts = route_predictions(batch)
            write_batch(results, results_path, batch_id)
            write_batch(alerts, alerts_path, batch_id)
        finally:
            batch.unpersist()

    writer = scored.writeStream.foreachBatch(publish).option("checkpointLocation", posixpath.join(folder, "_checkpoint"))
    return start(spark, writer.trigger(availableNow=True))


def results(spark: SparkSession, folder: str) -> DataFrame:
    return read_batches(spark, posixpath.join(folder, "results"))


def alerts(spark: SparkSession, folder: str) -> DataFrame:
    return read_batches(spark, posixpath.join(folder, "alerts"))
