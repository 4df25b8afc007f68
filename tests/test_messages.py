"""Payload decoding, JSON records, intake validation, routing and verdicts on rows built here."""

from __future__ import annotations

import base64
import binascii
import datetime as dt
import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardwatch.functions.codec import decode_status, decode_text, json_integer, json_records
from cardwatch.operators import intake
from cardwatch.operators.routing import NO_DATA_TEXT, format_alerts, route_predictions
from cardwatch.plans import messages
from cardwatch.schema import BUS_MESSAGES, INTAKE_REQUESTS
from cardwatch.sources.messages import decode_envelopes, encode_messages, message_records
from cardwatch.sources.tables import read_stream, read_table


def b64(text: str) -> str:
    return base64.b64encode(text.encode("utf-8")).decode("ascii")


def python_status(data):
    if data is None or data == "":
        return "empty", None
    try:
        raw = base64.b64decode(data, validate=True)
    except (binascii.Error, ValueError):
        return "bad_base64", None
    try:
        return "ok", raw.decode("utf-8")
    except UnicodeDecodeError:
        return "bad_utf8", None


# Payloads made up for the test, several deliberately corrupted.
CASES = [
    None, "", b64('{"a": 1}'), b64("é ünïcode ✓"), "eyJhIjoxfQ", "ey JhIjoxfQ==", "!!!!",
    "YQ==YQ==", "/w==", b64('{"a":1}') + "\n", "YWJj", "YQ=", "YWI=", "000\n", "YWI=\n",
]


def test_decode_status_matches_python_strict_decoder(spark):
    df = spark.createDataFrame([(c,) for c in CASES], "d string")
    out = df.withColumn("s", decode_status(F.col("d"))).withColumn("t", decode_text(F.col("d"), F.col("s"))).collect()
    assert [(r["s"], r["t"]) for r in out] == [python_status(c) for c in CASES]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(
    st.binary(max_size=12).map(lambda b: base64.b64encode(b).decode("ascii")),
    st.text(alphabet="ABCxyz019+/= \n", max_size=12),
), min_size=1, max_size=20))
def test_decode_status_property(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "d string")
    out = df.withColumn("s", decode_status(F.col("d"))).withColumn("t", decode_text(F.col("d"), F.col("s"))).collect()
    assert [(r["s"], r["t"]) for r in out] == [python_status(v) for v in values]


def test_object_and_one_element_array_give_the_same_record(spark):
    df = spark.createDataFrame([(1, '{"amt": 1}'), (2, '[{"amt": 1}]'), (3, '[{"amt": 1}, {"amt": 2}, 5]'), (4, "not json")], "k int, text string")
    out = df.select("k", F.explode(json_records(F.col("text"))).alias("r")).select(
        "k", F.col("r.pos").alias("pos"), json_integer(F.col("r.record"), "$.amt").alias("amt")
    ).orderBy("k", "pos").collect()
    assert [tuple(r) for r in out] == [(1, 0, 1), (2, 0, 1), (3, 0, 1), (3, 1, 2)]


def test_integers_stay_exact_and_non_whole_is_null(spark):
    df = spark.createDataFrame([('{"n": 4000000000000000001}',), ('{"n": "4000000000000000001"}',), ('{"n": 7000001467.0}',), ('{"n": 1.5}',), ('{"n": true}',), ("{}",), ('{"n": "12\\n"}',)], "text string")
    out = df.select(json_integer(F.try_parse_json("text"), "$.n")).collect()
    assert [r[0] for r in out] == [4000000000000000001, 4000000000000000001, 7000001467, None, None, None, None]


def test_result_message_round_trip_is_exact(spark):
    rows = [(1, 4000000000000000001, float("nan"), dt.datetime(2026, 1, 2, 3, 4, 5), "Café ✓", None)]
    df = spark.createDataFrame(rows, "id long, cc_num long, amt double, ts timestamp_ntz, merchant string, is_fraud int")
    message = encode_messages(df, ["id", "cc_num", "amt", "ts", "merchant", "is_fraud"]).first()["message"]
    parsed = json.loads(message)
    assert parsed == {"id": 1, "cc_num": 4000000000000000001, "amt": None, "ts": "2026-01-02T03:04:05", "merchant": "Café ✓", "is_fraud": None}


def _requests(spark, bodies):
    rows = [(i, dt.datetime(2026, 1, 1), "application/json", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, INTAKE_REQUESTS)


def test_validation_reasons_in_order(spark):
    # Made-up intake bodies for the test, including deliberately malformed ones.
    bodies = [
        '{"trans_date_trans_time": "2026-03-02 10:00:00", "cc_num": "4000000000000000001", "amt": "12.50"}',
        '{"trans_date_trans_time": "2026-03-02 10:00:00"',
        '["2026-03-02 10:00:00"]',
        '{"amt": 1}',
        '{"trans_date_trans_time": null}',
        '{"trans_date_trans_time": ""}',
        '{"trans_date_trans_time": "junk"}',
        '{"trans_date_trans_time": "31/02/2026 10:00"}',
        '{"trans_date_trans_time": 20260302}',
        '{"trans_date_trans_time": "2026-03-02T23:59:59+02:00", "merchant": " Odd Case "}',
    ]
    validated = intake.validate_intake(_requests(spark, bodies))
    reasons = [r["reason"] for r in validated.orderBy("request_id").collect()]
    assert reasons == [
        None, "invalid_json", "invalid_json", "missing_timestamp", "missing_timestamp", "missing_timestamp",
        "bad_timestamp", "bad_timestamp", "bad_timestamp", None,
    ]
    records = intake.intake_records(validated).orderBy("request_id").collect()
    assert records[0]["cc_num"] == 4000000000000000001 and records[0]["amt"] == 12.5
    assert records[1]["trans_date_trans_time"] == dt.datetime(2026, 3, 2, 23, 59, 59)
    assert records[1]["trans_session"] == "evening" and records[1]["merchant"] == " Odd Case "
    assert all(r["fraud_flag"] is False for r in records)


def test_latest_arrival_wins_over_payment_time(spark):
    # Made-up intake bodies for the test.
    bodies = ['{"trans_date_trans_time": "2026-03-02 10:00:00"}', '{"trans_date_trans_time": "2020-01-01 01:00:00"}', "{bad"]
    records = intake.intake_records(intake.validate_intake(_requests(spark, bodies)))
    latest = intake.latest_record(records).collect()
    assert len(latest) == 1 and latest[0]["request_id"] == 1


def test_routing_is_row_by_row(spark):
    scored = spark.createDataFrame([(1, 0), (2, 1), (3, 0)], "id int, prediction int")
    results, alerts = route_predictions(scored)
    assert results.count() == 3 and [r["id"] for r in alerts.collect()] == [2]


def test_alert_body_for_empty_message(spark):
    msgs = spark.createDataFrame([("m1", None), ("m2", ""), ("m3", "{}")], "message_id string, text string")
    out = format_alerts(msgs, "from@example.com", "to@example.com").orderBy("message_id").collect()
    assert [r["text"] for r in out] == [NO_DATA_TEXT, NO_DATA_TEXT, "{}"]
    assert {r["subject"] for r in out} == {"Fraud Alert"}


def _bus(spark, rows):
    data = [
        (i, dt.datetime(2026, 1, 1, 0, i), 1, ((payload, mid, dt.datetime(2026, 1, 1)), f"projects/p/subscriptions/{sub}"))
        for i, (sub, mid, payload) in enumerate(rows)
    ]
    return spark.createDataFrame(data, BUS_MESSAGES)


def test_decode_keeps_redeliveries_and_subscription_name(spark):
    # Made-up deliveries for the test; "%%%" is deliberately not base64.
    bus = _bus(spark, [("txn-raw-push", "a", b64("{}")), ("txn-raw-push", "a", b64("{}")), ("alerts-push", "b", "%%%")])
    out = decode_envelopes(bus).orderBy("delivery_id").collect()
    assert [(r["subscription"], r["status"]) for r in out] == [("txn-raw-push", "ok"), ("txn-raw-push", "ok"), ("alerts-push", "bad_base64")]
    assert message_records(decode_envelopes(bus).where("status = 'ok'")).count() == 2


def _files(folder) -> dict[str, bytes]:
    return {str(f.relative_to(folder)): f.read_bytes() for f in folder.rglob("part-*")}


def test_history_is_only_appended_to(spark, small_tables, tmp_path):
    path = tmp_path / "history"
    first = messages.append_history(spark, small_tables, str(path)).count()
    before = _files(path)
    second = messages.append_history(spark, small_tables, str(path)).count()
    after = _files(path)
    stored = read_table(spark, small_tables, "txn_history").count()
    assert before and before.items() < after.items()
    assert second - stored == 2 * (first - stored) > 0


def test_both_outcomes_of_intake_are_written(spark, tmp_path):
    validated = intake.validate_intake(_requests(spark, ['{"trans_date_trans_time": "2026-03-02 10:00:00"}', "junk", None]))
    intake.write_split(validated, str(tmp_path / "accepted"), str(tmp_path / "rejected"))
    accepted, rejected = (spark.read.parquet(str(tmp_path / name)) for name in ("accepted", "rejected"))
    assert [r["body"] for r in accepted.collect()] == ['{"trans_date_trans_time": "2026-03-02 10:00:00"}']
    assert [r["reason"] for r in rejected.collect()] == ["invalid_json"] * 2


def test_stream_starts_on_an_empty_folder(spark, tmp_path):
    assert read_stream(spark, str(tmp_path), BUS_MESSAGES).isStreaming
