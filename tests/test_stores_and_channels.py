"""The daily payment store, replayed messages and reports against plain Python."""

from __future__ import annotations

import base64
import json
import math
import posixpath
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardwatch.functions.timestamps import parse_timestamp_text
from cardwatch.plans import messages
from cardwatch.session import job_folder
from cardwatch.sources.channels import TABLE, Channel
from cardwatch.sources.daily_store import load_documents, payments
from cardwatch.sources.tables import read_table


def stored_documents(spark, folder):
    return read_table(spark, folder, "txn_history").unionByName(read_table(spark, folder, "live_documents"))


def expected_payments(documents) -> set:
    dated = documents.withColumn("day", F.to_date(parse_timestamp_text(F.col("trans_date_trans_time"))))
    groups = defaultdict(list)
    for r in dated.collect():
        groups[r["trans_num"]].append(r)
    rows = set()
    for key, members in groups.items():
        r = min(members, key=lambda m: (m["ingest_seq"], m["doc_id"]))
        copies = len({m["doc_id"] for m in members})
        rows.add((r["day"], key, r["doc_id"], r["cc_num"], r["merchant"], r["amt"], copies, any(m["fraud_flag"] for m in members)))
    return rows


@pytest.mark.parametrize("size", ["small_tables", "odd_tables"])
def test_daily_store_in_any_order_and_loaded_twice(spark, size, request):
    documents = stored_documents(spark, request.getfixturevalue(size))
    want = expected_payments(documents)
    assert {tuple(r) for r in messages.daily_history_store(spark, request.getfixturevalue(size)).collect()} == want
    path = job_folder(spark, "test_daily_store")
    parts = [documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(2)) == k) for k in (1, 0)]
    for part in [*parts, parts[0]]:
        load_documents(part, path)
    rows = [tuple(r) for r in payments(spark, path).collect()]
    assert set(rows) == want and len(rows) == len(want)


def test_a_payment_moves_to_the_day_of_its_first_document(spark, small_tables):
    path = job_folder(spark, "test_daily_store")
    one = read_table(spark, small_tables, "txn_history").limit(1)
    late = one.withColumns({"trans_date_trans_time": F.lit("2026-02-02 10:00:00"), "ingest_seq": F.lit(9).cast("long"), "doc_id": F.lit("b")})
    early = one.withColumns({"trans_date_trans_time": F.lit("2026-02-01 10:00:00"), "ingest_seq": F.lit(8).cast("long"), "doc_id": F.lit("a")})
    load_documents(late, path)
    load_documents(early, path)
    (row,) = payments(spark, path).collect()
    assert (str(row["payment_day"]), row["doc_id"], row["copies"]) == ("2026-02-01", "a", 2)


def test_one_day_reads_one_folder_and_a_load_leaves_others_alone(spark, small_tables):
    path = job_folder(spark, "test_daily_store")
    history = read_table(spark, small_tables, "txn_history")
    load_documents(history, path)

    def files():
        return {r[0] for r in spark.read.parquet(path).select(F.input_file_name()).distinct().collect()}

    before = files()
    day = payments(spark, path).where("payment_day is not null").agg(F.min("payment_day")).first()[0]
    plan = payments(spark, path).where(F.col("payment_day") == day)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(payment_day" in plan
    load_documents(history.where(F.to_date(parse_timestamp_text(F.col("trans_date_trans_time"))) == day), path)
    changed = {f.split("payment_day=")[1].split("/")[0] for f in before ^ files()}
    assert changed == {str(day)}


@pytest.mark.parametrize("kind", ["json", "parquet", TABLE])
def test_replay_to_channels_of_several_kinds(spark, odd_tables, kind):
    folder = job_folder(spark, "test_replay")
    place = "replayed_messages" if kind == TABLE else posixpath.join(folder, "channel")
    options = {"path": posixpath.join(folder, "table")} if kind == TABLE else {"compression": "gzip"}
    channel = Channel(kind, place, options)
    if kind == TABLE:
        spark.sql("DROP TABLE IF EXISTS replayed_messages")
    messages.replay_history(spark, odd_tables, channel)
    found = messages.replay_history(spark, odd_tables, channel).collect()  # a retry
    history = {r["doc_id"]: r for r in read_table(spark, odd_tables, "txn_history").collect()}
    assert sorted(r["message_id"] for r in found) == sorted(history)
    for r in found:
        posted, stored = json.loads(base64.b64decode(r["data"], validate=True)), history[r["message_id"]]
        assert list(posted) == messages.POSTED_COLUMNS and len(posted) == 21
        for name, value in posted.items():
            want = stored[name]
            assert value == (None if isinstance(want, float) and not math.isfinite(want) else want)
        assert all(r[c] == posted[c] for c in ("trans_date_trans_time", "cc_num", "merchant", "amt", "trans_num"))
    channel.publish(spark.createDataFrame([("more", "data")], messages.REPLAYED), "second")
    assert channel.read(spark, StructType.fromDDL(messages.REPLAYED)).count() == len(history) + 1
