"""Alert e-mails and fraud verdicts as streams.

The alert outbox and the verdict table are append-only Parquet file sinks:
the sink's commit log lists each batch's files once, so a restart from the
checkpoint adds no row twice. Sending mail is out of scope; the outbox holds
the rows a mailer would send.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardwatch.operators.routing import format_alerts
from cardwatch.operators.verdicts import apply_verdicts, verdicts
from cardwatch.sources.messages import ALERTS_CHANNEL, decode_envelopes, on_channel
from cardwatch.streaming.features import distinct_message_stream
from cardwatch.streaming.queries import start


def _append(df: DataFrame, folder: str, name: str) -> StreamingQuery:
    writer = (
        df.writeStream.format("parquet")
        .option("path", posixpath.join(folder, name))
        .option("checkpointLocation", posixpath.join(folder, f"_checkpoint_{name}"))
        .outputMode("append")
        .trigger(availableNow=True)
    )
    return start(df.sparkSession, writer)


def start_alert_outbox(bus_stream: DataFrame, folder: str, sender: str, recipient: str) -> StreamingQuery:
    """Append one e-mail row per distinct alert message to `<folder>/outbox`."""
    decoded = decode_envelopes(on_channel(bus_stream, ALERTS_CHANNEL)).where(F.col("message_id").isNotNull())
    unique = distinct_message_stream(decoded.select("message_id", "delivered_at", "text"))
    return _append(format_alerts(unique, sender, recipient), folder, "outbox")


def outbox(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(folder, "outbox"))


def start_verdicts(bus_stream: DataFrame, folder: str) -> StreamingQuery:
    """Append every fraud verdict of the results channel to `<folder>/verdicts`."""
    return _append(verdicts(bus_stream), folder, "verdicts")


def verdict_table(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(folder, "verdicts"))


def current_status(spark: SparkSession, history: DataFrame, folder: str) -> DataFrame:
    """Status of every stored document: stored flag or any verdict so far with its exact key."""
    return apply_verdicts(history, verdict_table(spark, folder))
