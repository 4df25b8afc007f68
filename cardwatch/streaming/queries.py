"""Starting and stopping streaming queries."""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.readwriter import DataStreamWriter

STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
DISK_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
IDLE = ("Waiting for next trigger", "Waiting for data to arrive")


@contextmanager
def _disk_state(spark: SparkSession) -> Iterator[None]:
    before = spark.conf.get(STATE_PROVIDER, None)
    spark.conf.set(STATE_PROVIDER, DISK_STATE)
    try:
        yield
    finally:
        spark.conf.unset(STATE_PROVIDER)
        if before:
            spark.conf.set(STATE_PROVIDER, before)


def start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query that keeps its state in RocksDB on the executors' disks, so it may outgrow their memory.

    A query that was started with another store goes on with that one.
    """
    with _disk_state(spark):
        return writer.start()


def stop_after_first_batch(query: StreamingQuery) -> bool:
    """Stop `query` once a batch is complete or there is nothing to read; whether it read anything."""
    while query.isActive and not query.lastProgress:
        status = query.status
        if not status["isTriggerActive"] and status["message"] in IDLE and not query.lastProgress:
            break
        time.sleep(0.05)
    query.stop()
    if query.exception():
        raise query.exception()
    return bool(query.lastProgress and query.lastProgress["numInputRows"])
