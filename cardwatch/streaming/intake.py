"""The intake service as a stream: validate, tag, publish, store, keep the latest slot.

Each micro-batch of requests is parsed once and fans out to four sinks: the raw
channel (accepted bodies, unchanged, before enrichment), the history table
(every accepted record, resends kept), the rejections table (with reasons) and
the latest slot (the accepted record with the highest request id so far).
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cardwatch.operators import intake
from cardwatch.streaming.queries import start
from cardwatch.streaming.sinks import read_batches, read_slot, update_slot, write_batch


@dataclass
class IntakeOutputs:
    """Locations the intake service writes under one folder."""

    folder: str

    @property
    def raw(self) -> str:
        return posixpath.join(self.folder, "raw")

    @property
    def history(self) -> str:
        return posixpath.join(self.folder, "history")

    @property
    def rejections(self) -> str:
        return posixpath.join(self.folder, "rejections")

    @property
    def slot(self) -> str:
        return posixpath.join(self.folder, "latest")

    @property
    def checkpoint(self) -> str:
        return posixpath.join(self.folder, "_checkpoint")


def process_intake_batch(batch: DataFrame, batch_id: int, out: IntakeOutputs, slot_only: bool = False) -> None:
    """Run one micro-batch of requests through validation and every sink."""
    spark = batch.sparkSession
    validated = intake.validate_intake(batch).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        records = intake.intake_records(validated)
        if not slot_only:
            write_batch(intake.accepted(validated).select("request_id", "body"), out.raw, batch_id)
            write_batch(records, out.history, batch_id)
            write_batch(intake.rejections(validated), out.rejections, batch_id)
        update_slot(spark, out.slot, records, "request_id")
    finally:
        validated.unpersist()


def start_intake(
    requests: DataFrame, out: IntakeOutputs, slot_only: bool = False, available_now: bool = True
) -> StreamingQuery:
    """Start the intake stream over a streaming DataFrame of requests."""
    writer = requests.writeStream.foreachBatch(
        lambda batch, batch_id: process_intake_batch(batch, batch_id, out, slot_only)
    ).option("checkpointLocation", out.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return start(requests.sparkSession, writer)


def run_intake(requests: DataFrame, out: IntakeOutputs, slot_only: bool = False) -> None:
    """Process every request available now, then stop."""
    start_intake(requests, out, slot_only).awaitTermination()


def history(spark: SparkSession, out: IntakeOutputs) -> DataFrame:
    return read_batches(spark, out.history)


def rejections(spark: SparkSession, out: IntakeOutputs) -> DataFrame:
    return read_batches(spark, out.rejections)


def raw_channel(spark: SparkSession, out: IntakeOutputs) -> DataFrame:
    return read_batches(spark, out.raw)


def latest_slot(spark: SparkSession, out: IntakeOutputs) -> DataFrame | None:
    return read_slot(spark, out.slot)
