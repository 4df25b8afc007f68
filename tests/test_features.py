"""Boundary cases of the feature operators, on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardwatch.functions.timestamps import day_part, late_night, parse_date_text, parse_timestamp_text
from cardwatch.operators import features, profiles
from cardwatch.operators.lookup import lookup_counts

NAN = float("nan")


def test_late_night_hours(spark):
    df = spark.createDataFrame([(0,), (5,), (6,), (20,), (21,), (None,)], "h int")
    assert [r[0] for r in df.select(late_night(F.col("h"))).collect()] == [1, 1, 0, 0, 1, 0]


def test_day_part_edges(spark):
    df = spark.createDataFrame([(h,) for h in (5, 6, 11, 12, 17, 18, 23)] + [(None,)], "h int")
    got = [r[0] for r in df.select(day_part(F.col("h"))).collect()]
    assert got == ["late_night", "morning", "morning", "afternoon", "afternoon", "evening", "evening", None]


def test_gender_flag_default_and_online_rule(spark):
    df = spark.createDataFrame([("M",), ("F",), ("m",), (None,), (" F",), ("U",)], "g string")
    assert [r[0] for r in df.select(features.gender_flag(F.col("g"))).collect()] == [1, 0, 0, 0, 0, 0]
    assert [r[0] for r in df.select(features.gender_flag(F.col("g"), unknown=1)).collect()] == [1, 0, 1, 1, 1, 1]


def test_day_of_week_conventions(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2021, 3, 1, 10),), (dt.datetime(2021, 3, 7, 10),)], "trans_date_trans_time timestamp_ntz"
    )
    assert [r[0] for r in features.with_time_parts(df).select("trans_day_of_week").collect()] == [2, 1]
    monday_zero = features.with_time_parts(df, monday_zero=True)
    assert [r[0] for r in monday_zero.select("trans_day_of_week").collect()] == [0, 6]


def test_age_ignores_birthdays(spark):
    df = spark.createDataFrame([(dt.date(1990, 12, 31),), (dt.date(2000, 12, 31),), (None,)], "dob date")
    out = features.with_birth_parts(df, "2021-01-01").collect()
    assert out[0]["age"] == 31 and out[1]["age"] == 21 and out[2]["age"] is None


def _amounts(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, amt double")


def test_zscore_of_one_two_three(spark):
    df = _amounts(spark, [1.0, 2.0, 3.0])
    out = features.with_amount_zscore(df, features.amount_stats(df)).orderBy("id").collect()
    assert [r["amt_zscore"] for r in out] == [-1.0, 0.0, 1.0]


@pytest.mark.parametrize("values", [[5.0], [4.0, 4.0, 4.0]])
def test_zscore_without_spread_is_null_and_flag_zero(spark, values):
    df = _amounts(spark, values)
    stats = features.amount_stats(df)
    out = features.with_unusual_amount(features.with_amount_zscore(df, stats), stats).collect()
    assert all(r["amt_zscore"] is None for r in out)
    assert all(r["unusual_amount"] == 0 for r in out)


def test_nan_and_null_amounts_are_left_out_of_statistics(spark):
    df = _amounts(spark, [1.0, 2.0, 3.0, NAN, None])
    row = features.amount_stats(df).first()
    assert row["n"] == 3 and row["amt_mean"] == 2.0 and row["amt_stddev"] == 1.0
    out = features.with_amount_zscore(df, features.amount_stats(df)).orderBy("id").collect()
    assert out[3]["amt_zscore"] is None and out[4]["amt_zscore"] is None


def test_unusual_amount_strict_upper_tail(spark):
    stats = spark.createDataFrame([(10.0, 2.0)], "amt_mean double, amt_stddev double")
    df = _amounts(spark, [16.0, 16.01, 0.0, -100.0, NAN, None])
    out = features.with_unusual_amount(df, stats).orderBy("id").collect()
    assert [r["unusual_amount"] for r in out] == [0, 1, 0, 0, 0, 0]


def test_uncommon_merchant_threshold_and_nulls(spark):
    rows = [("nine",)] * 9 + [("ten",)] * 10
    counts = features.merchant_counts(spark.createDataFrame(rows, "merchant string"))
    probe = spark.createDataFrame([(1, "nine"), (2, "ten"), (3, "never"), (4, None), (5, "ten ")], "id int, merchant string")
    out = features.with_uncommon_merchant(probe, counts, keep_count=True).orderBy("id").collect()
    assert [r["uncommon_merchant"] for r in out] == [1, 0, 1, 0, 1]
    assert [r["merchant_count"] for r in out] == [9, 10, 0, None, 0]


def test_state_summary_counts_rows_and_distinct_cards(spark):
    df = spark.createDataFrame(
        [("NY", 1, "a", 0), ("NY", 1, "a", 1), ("NY", 1, "b", 0), ("ny", None, None, 0), (None, 2, "a", 0)],
        "state string, cc_num long, merchant string, is_fraud int",
    )
    out = {r["state"]: r for r in profiles.state_summary(df).collect()}
    assert out["NY"]["cardholders"] == 3 and out["NY"]["distinct_cardholders"] == 1
    assert out["NY"]["merchants"] == 3 and out["NY"]["distinct_merchants"] == 2
    assert out["NY"]["fraudulent_transactions"] == 1
    assert out["ny"]["cardholders"] == 0 and out[None]["cardholders"] == 1


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2026-03-02 10:11:12", dt.datetime(2026, 3, 2, 10, 11, 12)),
        ("2026-03-02T10:11:12", dt.datetime(2026, 3, 2, 10, 11, 12)),
        ("2026-03-02T10:11:12Z", dt.datetime(2026, 3, 2, 10, 11, 12)),
        ("2026-03-02 10:11:12+02:00", dt.datetime(2026, 3, 2, 10, 11, 12)),
        ("2026-03-02 10:11:12.250-05:30", dt.datetime(2026, 3, 2, 10, 11, 12, 250000)),
        ("31/02/2026 10:00", None),
        ("2026-02-31 10:00:00", None),
        ("2026-02-28 24:00:00", None),
        (" 2026-03-02 10:11:12", None),
        ("2026-03-02 10:11:12\n", None),
        ("2026-03-02", None),
        ("", None),
        (None, None),
    ],
)
def test_timestamp_text(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_timestamp_text(F.col("t"))).first()[0] == expected


def test_date_text_both_forms(spark):
    df = spark.createDataFrame([("1990-01-31",), ("01/31/1990",), ("1990-02-30",), ("junk",), (None,), ("1990-01-31\n",)], "d string")
    got = [r[0] for r in df.select(parse_date_text(F.col("d"))).collect()]
    assert got == [dt.date(1990, 1, 31), dt.date(1990, 1, 31), None, None, None, None]


def test_hot_key_lookup_equals_plain_join(spark):
    rows = [(i, "hot") for i in range(60)] + [(100 + i, f"m{i % 7}") for i in range(30)] + [(200, None), (201, "absent")]
    df = spark.createDataFrame(rows, "id int, merchant string")
    counts = features.merchant_counts(df.where("merchant != 'absent'"))
    split = lookup_counts(df, counts, "merchant", "merchant_count", hot_share=0.3, rows_per_task=7)
    plain = df.join(counts, "merchant", "left")
    assert sorted(tuple(r) for r in split.select("id", "merchant", "merchant_count").collect()) == sorted(
        tuple(r) for r in plain.select("id", "merchant", "merchant_count").collect()
    )
