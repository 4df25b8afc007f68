"""Declared schemas of the tables and messages the library reads and writes.

Every read declares its schema: streams need one, and inference costs an extra
scan over the data.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Column order of the labelled transaction export.
TRANSACTION_COLUMNS = [
    "id", "trans_date_trans_time", "cc_num", "merchant", "category", "amt",
    "first", "last", "gender", "street", "city", "state", "zip", "lat", "long",
    "city_pop", "job", "dob", "trans_num", "unix_time", "merch_lat", "merch_long",
    "is_fraud",
]

CARD_TXNS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("trans_date_trans_time", T.TimestampNTZType()),
    T.StructField("cc_num", T.LongType()),
    T.StructField("merchant", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("amt", T.DoubleType()),
    T.StructField("first", T.StringType()),
    T.StructField("last", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("street", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("zip", T.IntegerType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("long", T.DoubleType()),
    T.StructField("city_pop", T.IntegerType()),
    T.StructField("job", T.StringType()),
    T.StructField("dob", T.DateType()),
    T.StructField("trans_num", T.StringType()),
    T.StructField("unix_time", T.LongType()),
    T.StructField("merch_lat", T.DoubleType()),
    T.StructField("merch_long", T.DoubleType()),
    T.StructField("is_fraud", T.IntegerType()),
])

INTAKE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("body", T.StringType()),
])

TXN_HISTORY = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("ingest_seq", T.LongType()),
    T.StructField("inserted_at", T.TimestampNTZType()),
    T.StructField("trans_date_trans_time", T.StringType()),
    T.StructField("cc_num", T.LongType()),
    T.StructField("merchant", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("amt", T.DoubleType()),
    T.StructField("first", T.StringType()),
    T.StructField("last", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("street", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("zip", T.IntegerType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("long", T.DoubleType()),
    T.StructField("city_pop", T.IntegerType()),
    T.StructField("job", T.StringType()),
    T.StructField("dob", T.StringType()),
    T.StructField("trans_num", T.StringType()),
    T.StructField("unix_time", T.LongType()),
    T.StructField("merch_lat", T.DoubleType()),
    T.StructField("merch_long", T.DoubleType()),
    T.StructField("trans_session", T.StringType()),
    T.StructField("fraud_flag", T.BooleanType()),
])

ENVELOPE = T.StructType([
    T.StructField("message", T.StructType([
        T.StructField("data", T.StringType()),
        T.StructField("message_id", T.StringType()),
        T.StructField("publish_time", T.TimestampNTZType()),
    ])),
    T.StructField("subscription", T.StringType()),
])

BUS_MESSAGES = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("delivered_at", T.TimestampNTZType()),
    T.StructField("delivery_attempt", T.IntegerType()),
    T.StructField("envelope", ENVELOPE),
])

ENCODER_CODES = T.StructType([
    T.StructField("column_name", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("code", T.IntegerType()),
])

TABLES = {
    "card_txns": CARD_TXNS,
    "intake_requests": INTAKE_REQUESTS,
    "txn_history": TXN_HISTORY,
    "bus_messages": BUS_MESSAGES,
    "encoder_codes": ENCODER_CODES,
    "live_documents": TXN_HISTORY,
    "live_results": BUS_MESSAGES,
}

# The 33 ordered inputs of the full scoring profile.
FULL_PROFILE_COLUMNS = [
    "Id", "cc_num", "merchant", "category", "amt", "gender", "city", "state",
    "zip", "lat", "long", "city_pop", "job", "unix_time", "merch_lat",
    "merch_long", "trans_year", "trans_month", "trans_day", "dob_year",
    "dob_month", "dob_day", "gender_encoded", "age", "trans_hour", "amt_zscore",
    "unusual_amount", "uncommon_merchant", "late_night_transaction",
    "transaction_month", "transaction_day", "transaction_day_of_week",
    "time_duration",
]

# The four inputs of the basic profile, in model order.
BASIC_FEATURES = ["amt", "unusual_amount", "uncommon_merchant", "late_night_transaction"]

# Category columns the online feature step replaces by stored codes.
STORED_CODE_COLUMNS = ["merchant", "category", "gender", "city", "state", "job"]

# Columns the batch trainer indexes by descending frequency.
FREQUENCY_CODE_COLUMNS = [
    "city", "state", "gender", "merchant", "category", "first", "last", "street",
    "job", "trans_num",
]
