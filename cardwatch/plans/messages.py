"""Jobs over intake requests, stored history documents and bus deliveries."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardwatch.functions.codec import decode_status, decode_text, json_double, json_integer, json_string, with_parsed
from cardwatch.functions.timestamps import day_part, parse_date_text, parse_timestamp_text
from cardwatch.operators import intake, verdicts
from cardwatch.schema import TRANSACTION_COLUMNS
from cardwatch.session import job_folder
from cardwatch.sources.channels import Channel
from cardwatch.sources.daily_store import load_documents, payments
from cardwatch.sources.messages import decode_envelopes as decode
from cardwatch.sources.messages import encode_messages
from cardwatch.sources.tables import read_table, spread_for_cpu


def decode_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Every bus delivery decoded to text with a status."""
    out = decode(read_table(spark, folder, "bus_messages"))
    return out.select("delivery_id", "message_id", "subscription", "publish_time", "status", "text")


def dedupe_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """One row per bus message id with its delivery count."""
    return verdicts.dedupe_redeliveries(read_table(spark, folder, "bus_messages"))


DEDUPE_REDELIVERIES_SQL = """
SELECT envelope.message.message_id AS message_id,
  arg_min(regexp_extract(envelope.subscription, '[^/]*$'), delivery_id) AS subscription,
  min(delivery_id) AS first_delivery_id, count(*) AS deliveries, max(delivery_attempt) AS max_attempt
FROM bus_messages WHERE envelope.message.message_id IS NOT NULL GROUP BY 1
"""


def parse_feature_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Typed feature records of the feature channel."""
    return verdicts.feature_messages(read_table(spark, folder, "bus_messages"))


def parse_scored_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Result and alert records with key, channel and prediction."""
    out = verdicts.scored_messages(read_table(spark, folder, "bus_messages"))
    return out.select("delivery_id", "message_id", "channel", "trans_num", "record_id", "prediction", "amt")


def parse_intake_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """Typed transaction rows from intake request bodies."""
    return intake.parse_intake_bodies(read_table(spark, folder, "intake_requests"))


def validate_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected intake requests with their reason, from the rejection table; accepted ones are written for intake."""
    output = job_folder(spark, "validate_intake")
    rejected = posixpath.join(output, "rejected")
    validated = intake.validate_intake(read_table(spark, folder, "intake_requests"))
    intake.write_split(validated, posixpath.join(output, "accepted"), rejected)
    return spark.read.schema(intake.rejections(validated).schema).parquet(rejected)


def latest_transaction(spark: SparkSession, folder: str) -> DataFrame:
    """The accepted intake record that arrived last."""
    records = intake.intake_records(intake.validate_intake(read_table(spark, folder, "intake_requests")))
    return intake.latest_record(records).select(
        "request_id", "trans_num", "merchant", "trans_date_trans_time", "trans_session", "fraud_flag"
    )


def append_history(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Stored history plus every accepted intake request, which are appended to `path` (a new folder by default)."""
    history = read_table(spark, folder, "txn_history")
    validated = intake.validate_intake(read_table(spark, folder, "intake_requests"))
    return intake.append_history(history, validated, path or job_folder(spark, "history"))


def parse_times(spark: SparkSession, folder: str) -> DataFrame:
    """Timestamp and birth-date texts of history documents, parsed."""
    history = read_table(spark, folder, "txn_history")
    return history.select(
        "doc_id",
        parse_timestamp_text(F.col("trans_date_trans_time")).alias("trans_ts"),
        parse_date_text(F.col("dob")).alias("dob_date"),
    )


def session_tag_audit(spark: SparkSession, folder: str) -> DataFrame:
    """History documents whose stored day part differs from the one recomputed from their time text."""
    history = read_table(spark, folder, "txn_history")
    recomputed = day_part(F.hour(parse_timestamp_text(F.col("trans_date_trans_time"))))
    audited = history.select(
        "doc_id", "trans_date_trans_time", F.col("trans_session").alias("stored"), recomputed.alias("recomputed")
    )
    return audited.where(~F.col("stored").eqNullSafe(F.col("recomputed")))


def apply_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Current fraud status of every stored document from result verdicts."""
    history = read_table(spark, folder, "txn_history")
    found = verdicts.verdicts(read_table(spark, folder, "bus_messages"))
    return verdicts.apply_verdicts(history, found)


def orphan_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud verdicts whose key matches no stored document."""
    history = read_table(spark, folder, "txn_history")
    found = verdicts.verdicts(read_table(spark, folder, "bus_messages"))
    return verdicts.orphan_verdicts(found, history)


def misrouted_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alert messages whose record does not predict fraud."""
    return verdicts.misrouted_alerts(read_table(spark, folder, "bus_messages"))


LATE_DELIVERY_SECONDS = 300


def delivery_lag_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per subscription: deliveries, redeliveries, and how long deliveries lag behind publishing."""
    bus = read_table(spark, folder, "bus_messages")
    lag = F.timestamp_diff("MICROSECOND", F.col("envelope.message.publish_time"), F.col("delivered_at")) / 1e6
    rows = bus.select(
        F.substring_index(F.col("envelope.subscription"), "/", -1).alias("subscription"),
        F.col("delivery_attempt"), lag.alias("lag"),
    )
    return rows.groupBy("subscription").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(F.col("delivery_attempt") > 1).alias("redeliveries"),
        F.count_if(F.col("lag") > LATE_DELIVERY_SECONDS).alias("late_deliveries"),
        F.avg("lag").alias("mean_lag_seconds"),
        F.max("lag").alias("max_lag_seconds"),
    )


DELIVERY_LAG_PROFILE_SQL = f"""
WITH r AS (SELECT regexp_extract(envelope.subscription, '[^/]*$') AS subscription, delivery_attempt,
  (epoch_us(delivered_at) - epoch_us(envelope.message.publish_time)) / 1e6 AS lag FROM bus_messages)
SELECT subscription, count(*) AS deliveries, count(*) FILTER (WHERE delivery_attempt > 1) AS redeliveries,
  count(*) FILTER (WHERE lag > {LATE_DELIVERY_SECONDS}) AS late_deliveries, avg(lag) AS mean_lag_seconds,
  max(lag) AS max_lag_seconds
FROM r GROUP BY subscription
"""


def unscored_history_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Stored documents whose transaction key no decodable result or alert record carries: never scored."""
    history = read_table(spark, folder, "txn_history")
    scored = verdicts.scored_messages(read_table(spark, folder, "bus_messages")).where(F.col("trans_num").isNotNull())
    never = history.join(scored.select("trans_num").distinct(), on="trans_num", how="left_anti")
    return never.select("doc_id", "trans_num", "ingest_seq", "inserted_at")


POSTED_COLUMNS = [c for c in TRANSACTION_COLUMNS if c not in ("id", "is_fraud")]
REPLAYED = "message_id string, data string"


def replay_history(spark: SparkSession, folder: str, channel: Channel | None = None, publication: str = "replay") -> DataFrame:
    """Publish every stored document again as a raw message, as it was posted, and read the channel back.

    Without a `channel`, the messages go to new Parquet files. Replaying again under the same
    `publication` replaces the messages.
    """
    channel = channel or Channel("parquet", job_folder(spark, "replay_history"))
    history = read_table(spark, folder, "txn_history")
    endless = {c: F.when(F.abs(c) < float("inf"), F.col(c)) for c, kind in history.dtypes if kind == "double"}
    messages = encode_messages(history.withColumns(endless), POSTED_COLUMNS)
    data = F.translate(F.base64(F.encode("message", "UTF-8")), "\r\n", "")
    channel.publish(messages.select(F.col("doc_id").alias("message_id"), data.alias("data")), publication)
    published = channel.read(spark, StructType.fromDDL(REPLAYED))
    doc = F.col("_doc")
    return with_parsed(spread_for_cpu(published), decode_text(F.col("data"), decode_status(F.col("data")))).select(
        "message_id", "data", json_string(doc, "$.trans_date_trans_time").alias("trans_date_trans_time"),
        json_integer(doc, "$.cc_num").alias("cc_num"), json_string(doc, "$.merchant").alias("merchant"),
        json_double(doc, "$.amt").alias("amt"), json_string(doc, "$.trans_num").alias("trans_num"),
    )


def intake_rejection_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected intake requests per day of receipt and reason."""
    requests = intake.validate_intake(read_table(spark, folder, "intake_requests"))
    return requests.where("reason is not null").groupBy(F.to_date("received_at").alias("received_on"), "reason").agg(F.count("*").alias("rejected"))


def verdict_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Per day of insertion, how long flagged documents waited for their first fraud verdict."""
    documents = read_table(spark, folder, "txn_history").unionByName(read_table(spark, folder, "live_documents"))
    deliveries = read_table(spark, folder, "bus_messages").unionByName(read_table(spark, folder, "live_results"))
    first = verdicts.verdicts(deliveries).groupBy("trans_num").agg(F.min("delivered_at").alias("verdict_at"))
    waited = F.timestamp_diff("MICROSECOND", F.col("inserted_at"), F.col("verdict_at")) / 1e6
    flagged = documents.select("trans_num", "inserted_at").join(first, "trans_num").withColumn("seconds", F.when(waited >= 0, waited))
    return flagged.groupBy(F.to_date("inserted_at").alias("inserted_on")).agg(
        F.count("*").alias("flagged"), F.count_if(F.col("seconds").isNull()).alias("verdict_first"),
        F.avg("seconds").alias("mean_seconds"), F.max("seconds").alias("max_seconds"),
    )


def daily_history_store(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """All stored documents as payments in a table divided by day: the history first, then the documents stored since."""
    path = path or job_folder(spark, "daily_history")
    for name in ("txn_history", "live_documents"):
        load_documents(read_table(spark, folder, name), path)
    return payments(spark, path)
