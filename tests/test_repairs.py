"""Results that must not depend on the cluster or the session."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from cardwatch.operators import models
from cardwatch.plans.transactions import card_txns
from cardwatch.sources.messages import encode_messages


def test_training_layout_follows_the_rows_not_the_cores(spark, small_tables):
    layouts = []
    for parts in (1, 7):
        split = models.SplitFeatures(card_txns(spark, small_tables).repartition(parts))
        try:
            layouts.append([[r["trans_num"] for r in part] for part in split.matrix.rdd.glom().collect()])
        finally:
            split.release()
    assert len(layouts[0]) == models.LEAST_TRAINING_PARTITIONS
    assert layouts[0] == layouts[1]


def test_wall_clock_times_are_encoded_as_stored(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        # no clock there shows 02:30 on this day
        df = spark.createDataFrame([(datetime.datetime(2026, 3, 8, 2, 30),)], "at timestamp_ntz")
        assert encode_messages(df, ["at"]).select(F.get_json_object("message", "$.at")).first()[0] == "2026-03-08T02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
