"""Card histories against reference SQL and plain Python."""

from __future__ import annotations

import base64
import json

import duckdb
import pytest

from cardwatch.operators import card_history
from cardwatch.plans import cards
from cardwatch.session import job_folder
from tests.conftest import duck
from tests.helpers import rows_of


@pytest.mark.parametrize("folder_fixture", ["medium_tables", "odd_tables"])
@pytest.mark.parametrize(("job", "sql"), [
    (cards.card_behaviour_features, cards.CARD_BEHAVIOUR_FEATURES_SQL), (cards.compromised_merchants, cards.COMPROMISED_MERCHANTS_SQL),
])
def test_job_matches_reference_sql(spark, request, folder_fixture, job, sql):
    folder = request.getfixturevalue(folder_fixture)
    df, result = job(spark, folder), duck(folder).execute(sql)
    assert df.columns == [c[0] for c in result.description]
    got, want = (sorted(map(tuple, rows)) for rows in (df.collect(), result.fetchall()))  # the first column is unique
    assert len(got) == len(want) > 0
    assert all(g == pytest.approx(w) for g, w in zip(got, want, strict=True))


@pytest.mark.parametrize("block", [7, 100_000])
@pytest.mark.parametrize("folder_fixture", ["small_tables", "odd_tables"])
def test_case_files_hold_the_payments_before_each_alert(spark, request, monkeypatch, folder_fixture, block):
    monkeypatch.setattr(card_history, "ARRIVALS_PER_BLOCK", block)
    folder = request.getfixturevalue(folder_fixture)
    con = duckdb.connect()
    alerted = set()
    for (data,) in con.execute(f"SELECT envelope.message.data FROM '{folder}/bus_messages.parquet' WHERE envelope.subscription LIKE '%alerts-push'").fetchall():
        try:
            record = json.loads(base64.b64decode(data or "", validate=True).decode())
        except ValueError:
            continue
        record = record[0] if isinstance(record, list) and len(record) == 1 else record
        if isinstance(record, dict) and isinstance(record.get("trans_num"), str) and record.get("predictions") == 1:
            alerted.add(record["trans_num"])
    fields = ", ".join(card_history.CASE_FIELDS)
    stored = {}
    for trans_num, *payment in con.execute(f"SELECT trans_num, {fields} FROM '{folder}/txn_history.parquet' ORDER BY ingest_seq, doc_id").fetchall():
        stored.setdefault(trans_num, tuple(payment))
    want, past = [], {}
    for trans_num, payment in stored.items():
        earlier = past.setdefault(payment[2], [])
        if trans_num in alerted:
            want += [(trans_num, i, *p) for i, p in enumerate([payment, *(earlier[:-6:-1] if payment[2] is not None else [])])]
        earlier.append(payment)
    unmatched = job_folder(spark, "unmatched_alerts")
    assert want and rows_of(cards.alert_case_files(spark, folder, unmatched).collect()) == rows_of(want)
    assert {r[0] for r in spark.read.parquet(unmatched).collect()} == alerted - set(stored)
