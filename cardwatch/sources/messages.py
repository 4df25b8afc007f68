"""Message-bus payloads and channels.

A delivery carries an envelope whose `message.data` is base64 of UTF-8 JSON.
`decode_envelopes` turns every delivery into text with a status, and
`message_records` turns decoded text into one row per JSON object (a bare
object, or each object of an array). Channels are folders of Parquet messages:
publishing appends, so readers see every message once it is committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from cardwatch.functions.codec import decode_status, decode_text, json_records
from cardwatch.operators.features import clean_amount
from cardwatch.sources.tables import spread_for_cpu

RAW_CHANNEL = "txn-raw-push"
FEATURE_CHANNEL = "txn-features-pull"
RESULTS_CHANNEL = "scored-push"
ALERTS_CHANNEL = "alerts-push"


def subscription_name(envelope_subscription) -> F.Column:
    """The part of a subscription path after its last '/'."""
    return F.substring_index(envelope_subscription, "/", -1)


def decode_envelopes(bus: DataFrame) -> DataFrame:
    """One row per delivery: ids, subscription name, publish time, decode status and text."""
    data = F.col("envelope.message.data")
    status = decode_status(data)
    return spread_for_cpu(bus).select(
        "delivery_id",
        "delivered_at",
        "delivery_attempt",
        F.col("envelope.message.message_id").alias("message_id"),
        subscription_name(F.col("envelope.subscription")).alias("subscription"),
        F.col("envelope.message.publish_time").alias("publish_time"),
        status.alias("status"),
        decode_text(data, status).alias("text"),
    )


def on_channel(bus: DataFrame, *channels: str) -> DataFrame:
    """Deliveries whose subscription name (the part after the last '/') is one of `channels`.

    Written as suffix and equality tests, which reach the Parquet scan as pushed
    filters, instead of a function of the column, which would not.
    """
    sub = F.col("envelope.subscription")
    match = F.lit(False)
    for name in channels:
        match = match | sub.endswith("/" + name) | (sub == name)
    return bus.where(match)


def message_records(decoded: DataFrame, text: str = "text") -> DataFrame:
    """One row per JSON object of each decoded message: its columns plus `element` and `record` (a Variant).

    A bare object is element 0; an array gives one row per object element. Text
    that is not JSON gives no row.
    """
    exploded = decoded.withColumn("_rec", F.explode(json_records(F.col(text))))
    return exploded.withColumn("element", F.col("_rec.pos")).withColumn("record", F.col("_rec.record")).drop("_rec")


def encode_messages(df: DataFrame, cols: list[str], as_array: bool = False) -> DataFrame:
    """Attach `message`: a JSON object (or one-element array) of `cols` per row.

    Nulls are written as explicit nulls, NaN as null, integers exactly to every
    digit, and timestamps as ISO text `YYYY-MM-DDTHH:MM:SS`.
    """
    fields = []
    for c in cols:
        dtype = df.schema[c].dataType
        col = F.col(c)
        if isinstance(dtype, TimestampNTZType):
            # date_format would read the wall clock in the session's zone, where some hours don't exist
            text = col.cast("string")
            col = F.concat(F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 8))
        elif isinstance(dtype, TimestampType):
            col = F.date_format(col, "yyyy-MM-dd'T'HH:mm:ss")
        elif dtype.typeName() in ("double", "float"):
            col = clean_amount(col)
        fields.append(col.alias(c))
    body = F.struct(*fields)
    payload = F.array(body) if as_array else body
    return df.withColumn("message", F.to_json(payload, {"ignoreNullFields": "false"}))


def write_channel(df: DataFrame, path: str) -> None:
    """Publish rows to a channel folder (append)."""
    df.write.mode("append").parquet(path)
