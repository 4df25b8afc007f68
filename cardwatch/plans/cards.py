"""Jobs that judge payments by the history of their cards."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import card_history
from cardwatch.operators.verdicts import scored_messages
from cardwatch.plans.transactions import CLEAN_TRANSACTIONS_SQL, clean_transactions
from cardwatch.session import job_folder
from cardwatch.sources.tables import read_table


def card_behaviour_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each payment described by its card's own past, because fraud shows as a break with habit."""
    return card_history.card_behaviour(clean_transactions(spark, folder))


CARD_BEHAVIOUR_FEATURES_SQL = f"""
WITH p AS (SELECT *, trans_date_trans_time AS t FROM ({CLEAN_TRANSACTIONS_SQL}))
SELECT trans_num, count(*) OVER recent AS payments_24h, coalesce(round(sum(amt) OVER recent, 2), 0) AS amt_24h,
  avg(amt) OVER past AS mean_amt_before, (epoch_us(t) - epoch_us(max(t) OVER past)) / 1e6 AS seconds_since_previous,
  CASE WHEN min(t) OVER (PARTITION BY cc_num, merchant) < t THEN 0 ELSE 1 END AS new_merchant
FROM p WINDOW
  recent AS (PARTITION BY cc_num ORDER BY t RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
  past AS (PARTITION BY cc_num ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
"""


def compromised_merchants(spark: SparkSession, folder: str) -> DataFrame:
    """Merchants where unusually many cards paid shortly before their first fraud: card data may have been stolen there."""
    return card_history.compromised_merchants(clean_transactions(spark, folder))


COMPROMISED_MERCHANTS_SQL = f"""
WITH p AS (SELECT cc_num, merchant, is_fraud, trans_date_trans_time AS t FROM ({CLEAN_TRANSACTIONS_SQL})),
f AS (SELECT cc_num, min(t) AS fraud FROM p WHERE is_fraud = 1 GROUP BY cc_num),
m AS (SELECT merchant, count(DISTINCT cc_num) AS cards,
    count(DISTINCT CASE WHEN fraud <= t + INTERVAL 30 DAY THEN cc_num END) AS hit_cards
  FROM p LEFT JOIN f USING (cc_num) WHERE is_fraud = 0 AND (fraud IS NULL OR t < fraud) GROUP BY merchant)
SELECT merchant, cards, hit_cards, hit_cards / cards AS hit_rate,
  (hit_cards / cards) / nullif((SELECT sum(hit_cards) / sum(cards) FROM m), 0) AS lift
FROM m
"""


def alert_case_files(spark: SparkSession, folder: str, unmatched: str | None = None) -> DataFrame:
    """Every alerted payment as stored, with the card's five payments before it, for investigators.

    Keys of alerts whose payment isn't stored are written to the table `unmatched` (a new folder by default).
    """
    scored = scored_messages(read_table(spark, folder, "bus_messages"))
    alerted = scored.where((F.col("channel") == "alerts") & F.col("trans_num").isNotNull() & (F.col("_predictions") == 1)).select("trans_num").distinct()
    history = read_table(spark, folder, "txn_history")
    missing = alerted.join(history.select("trans_num").distinct(), "trans_num", "left_anti")
    missing.write.parquet(unmatched or posixpath.join(job_folder(spark, "alert_case_files"), "unmatched"))
    return card_history.case_files(history, alerted)
