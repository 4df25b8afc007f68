"""Streams against their batch forms, and restarts from a checkpoint."""

from __future__ import annotations

import datetime as dt
import posixpath

import pytest
from pyspark.sql import functions as F

from cardwatch.operators import intake
from cardwatch.schema import BUS_MESSAGES, INTAKE_REQUESTS
from cardwatch.session import job_folder
from cardwatch.sources.tables import read_stream, read_table
from cardwatch.streaming import intake as intake_stream
from cardwatch.streaming import outbox as outbox_stream
from tests.helpers import rows_of


def _land(df, folder):
    df.write.mode("append").parquet(folder)


def test_intake_restart_loses_and_repeats_nothing(spark, small_tables):
    folder = job_folder(spark, "test_intake_restart")
    landing = posixpath.join(folder, "landing")
    requests = read_table(spark, small_tables, "intake_requests")
    out = intake_stream.IntakeOutputs(posixpath.join(folder, "service"))
    _land(requests.where("request_id < 60"), landing)
    intake_stream.run_intake(read_stream(spark, landing, INTAKE_REQUESTS), out)
    first_slot = intake_stream.latest_slot(spark, out).first()["request_id"]
    _land(requests.where("request_id >= 60"), landing)
    intake_stream.run_intake(read_stream(spark, landing, INTAKE_REQUESTS), out)

    validated = intake.validate_intake(requests)
    expected = intake.intake_records(validated)
    got = intake_stream.history(spark, out)
    assert rows_of(got.collect()) == rows_of(expected.collect())
    assert got.count() == got.select("request_id").distinct().count()
    rejected = intake_stream.rejections(spark, out)
    assert rows_of(rejected.collect()) == rows_of(intake.rejections(validated).collect())
    assert intake_stream.raw_channel(spark, out).count() == expected.count()
    assert first_slot < 60
    assert intake_stream.latest_slot(spark, out).first()["request_id"] == expected.agg(F.max("request_id")).first()[0]


def test_empty_or_rejected_batch_keeps_slot(spark):
    folder = job_folder(spark, "test_slot")
    landing = posixpath.join(folder, "landing")
    out = intake_stream.IntakeOutputs(posixpath.join(folder, "service"))
    at = dt.datetime(2026, 1, 1)
    good = spark.createDataFrame([(5, at, "application/json", '{"trans_date_trans_time": "2026-01-01 03:00:00"}')], INTAKE_REQUESTS)
    # Made-up rejected request for the test: truncated JSON body.
    bad = spark.createDataFrame([(9, at, "application/json", '{"trans_date_trans_time": ')], INTAKE_REQUESTS)
    _land(good, landing)
    intake_stream.run_intake(read_stream(spark, landing, INTAKE_REQUESTS), out, slot_only=True)
    _land(bad, landing)
    intake_stream.run_intake(read_stream(spark, landing, INTAKE_REQUESTS), out, slot_only=True)
    slot = intake_stream.latest_slot(spark, out).collect()
    assert len(slot) == 1 and slot[0]["request_id"] == 5 and slot[0]["trans_session"] == "late_night"


def test_alert_outbox_restart_adds_no_row_twice(spark, small_tables):
    folder = job_folder(spark, "test_outbox")
    landing = posixpath.join(folder, "landing")
    bus = read_table(spark, small_tables, "bus_messages")
    _land(bus.where("delivery_id % 2 = 0"), landing)
    outbox_stream.start_alert_outbox(read_stream(spark, landing, BUS_MESSAGES), folder, "a@example.com", "b@example.com").awaitTermination()
    _land(bus.where("delivery_id % 2 = 1"), landing)
    outbox_stream.start_alert_outbox(read_stream(spark, landing, BUS_MESSAGES), folder, "a@example.com", "b@example.com").awaitTermination()
    rows = outbox_stream.outbox(spark, folder)
    alert_ids = bus.where(F.col("envelope.subscription").endswith("alerts-push")).select("envelope.message.message_id").distinct()
    assert rows.count() == alert_ids.count() == rows.select("message_id").distinct().count()
