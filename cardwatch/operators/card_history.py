"""What a card did before: habits, merchants where its data may have been stolen, and case files for alerts.

A single card can hold a large share of all payments, so no window spans a whole card. Windows
cover one card's day or one block of arrivals, and a small table of totals carries over what came before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.timestamps import wall_micros
from cardwatch.session import checkpoint_root

DAY = 86_400_000_000
# Stored documents whose arrival numbers share a block are ordered in one task, for each card.
ARRIVALS_PER_BLOCK = 100_000
CASE_FIELDS = ["doc_id", "trans_date_trans_time", "cc_num", "merchant", "category", "amt"]


def card_behaviour(payments: DataFrame) -> DataFrame:
    """Per payment: pace, spend, mean amount and pause since the last one, from the card's strictly earlier payments.

    Every payment adds to its card's running totals when it is made and is taken off the 24-hour totals
    again a day later, so one pass over the ordered events gives them all.
    """
    checkpoint_root(payments.sparkSession)
    rows = payments.select("trans_num", "cc_num", "merchant", F.col("amt").try_cast("decimal(38,6)").alias("amt"), wall_micros(F.col("trans_date_trans_time")).alias("at")).checkpoint()
    none = F.lit(None).cast("string")
    made = F.struct("at", F.lit(1).alias("step"), "amt", F.col("at").alias("paid"), "trans_num", "merchant")
    expired = F.struct(
        (F.col("at") + DAY).alias("at"), F.lit(-1).alias("step"), (-F.col("amt")).alias("amt"), F.lit(None).cast("bigint").alias("paid"),
        none.alias("trans_num"), none.alias("merchant"),
    )
    events = rows.select("cc_num", F.explode(F.array(made, expired)).alias("e")).select("cc_num", "e.*").withColumn("day", F.floor(F.col("at") / DAY))
    is_payment = F.col("paid").isNotNull()
    totals = {
        "recent": F.sum("step"), "recent_amt": F.sum("amt"), "n": F.count("paid"), "all_amt": F.sum(F.when(is_payment, F.col("amt"))), "last": F.max("paid"),
    }
    before = Window.partitionBy("cc_num", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    today = events.select("*", *[total.over(before).alias(name) for name, total in totals.items()]).where(is_payment)
    earlier = Window.partitionBy("cc_num").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("cc_num", "day").agg(*[total.alias(name) for name, total in totals.items()]).select(
        "cc_num", "day", *[(F.max if name == "last" else F.sum)(name).over(earlier).alias(f"past_{name}") for name in totals]
    )
    first = rows.groupBy("cc_num", "merchant").agg(F.min("at").alias("first_at"))

    def total(name: str):
        return F.coalesce(name, F.lit(0)) + F.coalesce(f"past_{name}", F.lit(0))

    return today.join(days, ["cc_num", "day"]).join(first, ["cc_num", "merchant"]).select(
        "trans_num",
        total("recent").cast("bigint").alias("payments_24h"),
        F.round(total("recent_amt"), 2).cast("double").alias("amt_24h"),
        F.try_divide(total("all_amt").cast("double"), total("n").cast("double")).alias("mean_amt_before"),
        ((F.col("at") - F.coalesce("last", "past_last")) / 1_000_000).alias("seconds_since_previous"),
        (F.col("first_at") == F.col("at")).cast("int").alias("new_merchant"),
    )


def compromised_merchants(payments: DataFrame, days: int = 30) -> DataFrame:
    """Per merchant: cards that paid there before any fraud, and those whose first fraud came within `days` after.

    `lift` compares a merchant's share of such cards with that of all merchants together.
    """
    checkpoint_root(payments.sparkSession)
    rows = payments.select("cc_num", "merchant", "is_fraud", wall_micros(F.col("trans_date_trans_time")).alias("at")).checkpoint()
    frauds = rows.where("is_fraud = 1").groupBy("cc_num").agg(F.min("at").alias("first_fraud"))
    exposures = rows.where("is_fraud = 0").join(frauds, "cc_num", "left").where("first_fraud is null or at < first_fraud")
    cards = exposures.groupBy("merchant", "cc_num").agg((F.max("first_fraud") - F.max("at") <= days * DAY).alias("hit"))
    found = cards.groupBy("merchant").agg(F.count("*").alias("cards"), F.count_if("hit").alias("hit_cards")).checkpoint()
    overall = found.agg(F.sum("hit_cards") / F.sum("cards")).scalar()
    rate = F.col("hit_cards") / F.col("cards")
    return found.select("merchant", "cards", "hit_cards", rate.alias("hit_rate"), F.try_divide(rate, overall).alias("lift"))


def case_files(history: DataFrame, alerted: DataFrame, before: int = 5) -> DataFrame:
    """The stored payment of each alerted trans_num (position 0) and the card's latest payments that arrived before it.

    Documents with one trans_num are one payment, for which the first to arrive stands.
    """
    checkpoint_root(history.sparkSession)
    # the first fields are the order of arrival
    payments = history.groupBy("trans_num").agg(F.min(F.struct("ingest_seq", *CASE_FIELDS)).alias("payment"))
    cases = payments.join(alerted.select("trans_num").distinct(), "trans_num").checkpoint()
    cards = cases.select("payment.cc_num").distinct()
    block = F.floor(F.col("payment.ingest_seq") / ARRIVALS_PER_BLOCK).alias("block")
    known = payments.select("trans_num", "payment", "payment.cc_num", block).join(cards, "cc_num", "left_semi").checkpoint()

    arrivals = Window.partitionBy("cc_num", "block")
    near = known.withColumn("near", F.collect_list("payment").over(arrivals.orderBy("payment").rowsBetween(-before, -1)))
    last = known.withColumn("rank", F.row_number().over(arrivals.orderBy(F.col("payment").desc()))).where(F.col("rank") <= before)
    blocks = last.groupBy("cc_num", "block").agg(F.sort_array(F.collect_list("payment")).alias("last"))
    earlier = Window.partitionBy("cc_num").orderBy("block").rowsBetween(-before, -1)
    far = blocks.select("cc_num", "block", F.flatten(F.collect_list("last").over(earlier)).alias("far"))
    past = near.join(cases.select("trans_num"), "trans_num", "left_semi").join(far, ["cc_num", "block"]).select(
        "trans_num", F.slice(F.reverse(F.concat("far", "near")), 1, before).alias("past")
    )
    own = F.array("payment")
    listed = F.when(F.col("past").isNull(), own).otherwise(F.concat(own, "past"))
    return cases.join(past, "trans_num", "left").select(F.col("trans_num").alias("case_trans_num"), F.posexplode(listed).alias("position", "p")).select(
        "case_trans_num", "position", *[f"p.{c}" for c in CASE_FIELDS]
    )
