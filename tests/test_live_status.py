"""The live status table against its batch form, in any order of arrival and over a stop."""

from __future__ import annotations

import posixpath

import pytest
from cardwatch.schema import BUS_MESSAGES, TXN_HISTORY
from cardwatch.session import job_folder
from cardwatch.sources.tables import read_stream, read_table
from cardwatch.streaming.queries import DISK_STATE, STATE_PROVIDER
from cardwatch.streaming.status import start_status


def found(df) -> set:
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_state_lies_on_disk_and_the_setting_is_put_back(spark, small_tables):
    before = spark.conf.get(STATE_PROVIDER, None)
    folder = job_folder(spark, "test_disk_state")
    documents, results = (read_stream(spark, f"{small_tables}/{t}.parquet", s) for t, s in (("live_documents", TXN_HISTORY), ("live_results", BUS_MESSAGES)))
    query = start_status(documents, results, folder)
    query.awaitTermination()
    assert spark.conf.get(STATE_PROVIDER, None) == before
    saved = spark.read.text(posixpath.join(folder, "_checkpoint", "offsets", "0")).collect()
    assert any(DISK_STATE in line for (line,) in saved)
