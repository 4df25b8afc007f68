"""Intake of posted transaction bodies: parse, validate, tag and store.

A body is parsed once into a Variant. Numbers sent as strings are accepted,
integers stay exact, and unknown fields (nested devices, long memos) are
ignored. The timestamp is the only required field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.codec import json_double, json_integer, json_string, json_type, with_parsed
from cardwatch.sources.tables import spread_for_cpu
from cardwatch.functions.timestamps import day_part, parse_date_text, parse_timestamp_text

REASON_INVALID_JSON = "invalid_json"
REASON_MISSING_TIMESTAMP = "missing_timestamp"
REASON_BAD_TIMESTAMP = "bad_timestamp"

_TS = "$.trans_date_trans_time"


def with_body(requests: DataFrame, body: str = "body") -> DataFrame:
    """Attach `_doc` (the parsed body, null unless it is a JSON object).

    Parsing is CPU-bound, so a batch read in fewer tasks than cores is spread first.
    """
    return with_parsed(spread_for_cpu(requests), F.col(body))


def rejection_reason(doc: Column) -> Column:
    """Why a parsed request is rejected, or null when it is accepted.

    Checked in order: body not a JSON object; timestamp absent, null or empty;
    timestamp not a string holding a valid timestamp text.
    """
    ts_type = json_type(doc, _TS)
    ts_text = json_string(doc, _TS)
    missing = ts_type.isNull() | (ts_type == "VOID") | (ts_text == "")
    return (
        F.when(doc.isNull(), F.lit(REASON_INVALID_JSON))
        .when(missing, F.lit(REASON_MISSING_TIMESTAMP))
        .when(parse_timestamp_text(ts_text).isNull(), F.lit(REASON_BAD_TIMESTAMP))
    )


def validate_intake(requests: DataFrame, body: str = "body") -> DataFrame:
    """Requests with `_doc` and `reason` attached (null reason: accepted), each computed once per row."""
    return with_parsed(spread_for_cpu(requests), F.col(body), lambda doc: {"reason": rejection_reason(doc)})


def rejections(validated: DataFrame) -> DataFrame:
    """(request_id, reason) of rejected requests."""
    return validated.where(F.col("reason").isNotNull()).select("request_id", "reason")


def accepted(validated: DataFrame) -> DataFrame:
    """Accepted requests only."""
    return validated.where(F.col("reason").isNull())


def intake_records(validated: DataFrame) -> DataFrame:
    """The stored record of each accepted request: key fields, parsed time, day part, fraud flag false."""
    doc = F.col("_doc")
    ts = parse_timestamp_text(json_string(doc, _TS))
    return accepted(validated).select(
        "request_id",
        json_string(doc, "$.trans_num").alias("trans_num"),
        json_integer(doc, "$.cc_num").alias("cc_num"),
        json_string(doc, "$.merchant").alias("merchant"),
        json_double(doc, "$.amt").alias("amt"),
        ts.alias("trans_date_trans_time"),
        day_part(F.hour(ts)).alias("trans_session"),
        F.lit(False).alias("fraud_flag"),
    )


def parse_intake_bodies(requests: DataFrame) -> DataFrame:
    """Typed transaction rows of every request whose body is a JSON object."""
    parsed = with_body(requests).where(F.col("_doc").isNotNull())
    doc = F.col("_doc")
    return parsed.select(
        "request_id",
        parse_timestamp_text(json_string(doc, _TS)).alias("trans_date_trans_time"),
        json_integer(doc, "$.cc_num").alias("cc_num"),
        json_string(doc, "$.merchant").alias("merchant"),
        json_string(doc, "$.category").alias("category"),
        json_double(doc, "$.amt").alias("amt"),
        json_string(doc, "$.gender").alias("gender"),
        json_string(doc, "$.city").alias("city"),
        json_string(doc, "$.state").alias("state"),
        json_integer(doc, "$.zip").try_cast("int").alias("zip"),
        json_string(doc, "$.job").alias("job"),
        parse_date_text(json_string(doc, "$.dob"), us_format=False).alias("dob"),
        json_string(doc, "$.trans_num").alias("trans_num"),
        json_integer(doc, "$.unix_time").alias("unix_time"),
    )


def history_rows(validated: DataFrame) -> DataFrame:
    """Accepted requests in the history layout: text fields as posted, numbers exact."""
    doc = F.col("_doc")
    ts_text = json_string(doc, _TS)
    return accepted(validated).select(
        F.lit("intake").alias("source"),
        F.col("request_id").alias("ingest_seq"),
        json_string(doc, "$.trans_num").alias("trans_num"),
        json_integer(doc, "$.cc_num").alias("cc_num"),
        json_double(doc, "$.amt").alias("amt"),
        json_string(doc, "$.merchant").alias("merchant"),
        ts_text.alias("trans_date_trans_time"),
        day_part(F.hour(parse_timestamp_text(ts_text))).alias("trans_session"),
        F.lit(False).alias("fraud_flag"),
    )


def stored_history_rows(history: DataFrame) -> DataFrame:
    """Stored history documents in the same layout as `history_rows`."""
    return history.select(
        F.lit("stored").alias("source"),
        "ingest_seq", "trans_num", "cc_num", "amt", "merchant", "trans_date_trans_time",
        "trans_session", "fraud_flag",
    )


def append_history(history: DataFrame, validated: DataFrame, path: str) -> DataFrame:
    """Append accepted requests to the folder `path`; return the stored history and all that `path` now holds.

    Only new files are written: neither the stored history nor earlier files of `path` are rewritten.
    """
    rows = history_rows(validated)
    rows.write.mode("append").parquet(path)
    return stored_history_rows(history).unionByName(rows.sparkSession.read.schema(rows.schema).parquet(path))


def write_split(validated: DataFrame, accepted_path: str, rejected_path: str) -> None:
    """Append accepted requests, as posted, and (request_id, reason) of rejected ones to their folders."""
    posted = [c for c in validated.columns if c not in ("_doc", "reason")]
    accepted(validated).select(*posted).write.mode("append").parquet(accepted_path)
    rejections(validated).write.mode("append").parquet(rejected_path)


def latest_record(records: DataFrame, order: str = "request_id") -> DataFrame:
    """The one record with the highest arrival sequence (no row when there is none).

    A top-1 keeps one candidate per task before the final pick, so no task holds all rows.
    """
    return records.orderBy(F.col(order).desc()).limit(1)
