"""Message jobs against plain-Python recomputations over the stored tables."""

from __future__ import annotations

import base64
import binascii
import datetime as dt
import json
import re

import pyarrow.parquet as pq
import pytest

from cardwatch.plans import messages

TS_TEXT = re.compile(r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?\Z")


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def parse_ts(text):
    if not isinstance(text, str):
        return None
    m = TS_TEXT.match(text)
    if not m:
        return None
    try:
        base = dt.datetime.strptime(f"{m.group(1)} {m.group(2)}", "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    micros = int((m.group(3) or ".0")[1:7].ljust(6, "0"))
    return base.replace(microsecond=micros)


def decode(data):
    if data is None or data == "":
        return "empty", None
    try:
        raw = base64.b64decode(data, validate=True)
    except (binascii.Error, ValueError):
        return "bad_base64", None
    try:
        return "ok", raw.decode("utf-8")
    except UnicodeDecodeError:
        return "bad_utf8", None


def as_object(text):
    if text is None or not re.match(r"^\s*\{", text):
        return None
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def records(text):
    try:
        value = json.loads(text)
    except (ValueError, TypeError):
        return []
    items = value if isinstance(value, list) else [value]
    return [(i, r) for i, r in enumerate(items) if isinstance(r, dict)]


def exact_int(value, allow_strings=True):
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, int):
        return value
    if isinstance(value, float):
        return int(value) if value.is_integer() else None
    if allow_strings and isinstance(value, str) and re.fullmatch(r"-?[0-9]+", value):
        return int(value)
    return None


def number(value):
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, (int, float)):
        return float(value)
    if isinstance(value, str) and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?", value):
        return float(value)
    return None


def text_field(obj, key):
    value = obj.get(key)
    return value if isinstance(value, str) else None


def reason(body):
    obj = as_object(body)
    if obj is None:
        return "invalid_json"
    value = obj.get("trans_date_trans_time")
    if value is None or value == "":
        return "missing_timestamp"
    if parse_ts(value) is None:
        return "bad_timestamp"
    return None


@pytest.fixture(params=["small_tables", "odd_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_decode_envelopes(spark, folder):
    expected = set()
    for r in table(folder, "bus_messages"):
        status, text = decode(r["envelope"]["message"]["data"])
        sub = r["envelope"]["subscription"]
        expected.add((r["delivery_id"], r["envelope"]["message"]["message_id"], sub.rsplit("/", 1)[-1] if sub is not None else None, status, text))
    got = {(r["delivery_id"], r["message_id"], r["subscription"], r["status"], r["text"]) for r in messages.decode_envelopes(spark, folder).collect()}
    assert got == expected


def test_validate_intake(spark, folder):
    expected = {(r["request_id"], reason(r["body"])) for r in table(folder, "intake_requests") if reason(r["body"])}
    got = {(r["request_id"], r["reason"]) for r in messages.validate_intake(spark, folder).collect()}
    assert got == expected


def test_parse_intake_bodies(spark, folder):
    expected = {}
    for r in table(folder, "intake_requests"):
        obj = as_object(r["body"])
        if obj is None:
            continue
        dob = text_field(obj, "dob")
        try:
            dob = dt.date.fromisoformat(dob) if dob and re.fullmatch(r"\d{4}-\d{2}-\d{2}", dob) else None
        except ValueError:
            dob = None
        zip_code = exact_int(obj.get("zip"))
        expected[r["request_id"]] = (
            parse_ts(text_field(obj, "trans_date_trans_time")), exact_int(obj.get("cc_num")), text_field(obj, "merchant"),
            text_field(obj, "category"), number(obj.get("amt")), text_field(obj, "gender"), text_field(obj, "city"),
            text_field(obj, "state"), zip_code if zip_code is not None and -2**31 <= zip_code < 2**31 else None,
            text_field(obj, "job"), dob, text_field(obj, "trans_num"), exact_int(obj.get("unix_time")),
        )
    got = {r["request_id"]: tuple(r)[1:] for r in messages.parse_intake_bodies(spark, folder).collect()}
    assert got == expected


def scored(folder):
    out = []
    for r in table(folder, "bus_messages"):
        sub = (r["envelope"]["subscription"] or "").rsplit("/", 1)[-1]
        if sub not in ("scored-push", "alerts-push"):
            continue
        status, text = decode(r["envelope"]["message"]["data"])
        if status != "ok":
            continue
        for _, rec in records(text):
            pred = rec.get("predictions")
            pred = pred if isinstance(pred, (int, float)) and not isinstance(pred, bool) else None
            out.append((r, sub, rec, pred))
    return out


def test_apply_and_orphan_verdicts(spark, folder):
    keys = [(r, rec["trans_num"]) for r, sub, rec, pred in scored(folder)
            if sub == "scored-push" and isinstance(rec.get("trans_num"), str) and pred == 1]
    flagged = {k for _, k in keys}
    history = table(folder, "txn_history")
    expected = {(h["doc_id"], h["trans_num"], bool(h["fraud_flag"]) or h["trans_num"] in flagged) for h in history}
    got = {tuple(r) for r in messages.apply_verdicts(spark, folder).collect()}
    assert got == expected
    stored = {h["trans_num"] for h in history}
    orphans = {}
    for r, k in keys:
        if k not in stored:
            count, first = orphans.get(k, (0, None))
            orphans[k] = (count + 1, r["delivered_at"] if first is None else min(first, r["delivered_at"]))
    got = {r["trans_num"]: (r["verdicts"], r["first_delivered_at"]) for r in messages.orphan_verdicts(spark, folder).collect()}
    assert got == orphans


def test_misrouted_alerts(spark, folder):
    expected = {}
    for r, sub, rec, pred in sorted(scored(folder), key=lambda x: x[0]["delivery_id"]):
        mid = r["envelope"]["message"]["message_id"]
        if sub != "alerts-push" or pred == 1 or mid in expected:
            continue
        whole = int(pred) if pred is not None and float(pred).is_integer() else None
        expected[mid] = (text_field(rec, "trans_num"), whole)
    got = {r["message_id"]: (r["trans_num"], r["prediction"]) for r in messages.misrouted_alerts(spark, folder).collect()}
    assert got == expected


def test_session_tag_audit(spark, folder):
    parts = [(0, 5, "late_night"), (6, 11, "morning"), (12, 17, "afternoon"), (18, 23, "evening")]
    expected = set()
    for h in table(folder, "txn_history"):
        ts = parse_ts(h["trans_date_trans_time"])
        tag = next((name for lo, hi, name in parts if ts is not None and lo <= ts.hour <= hi), None)
        if tag != h["trans_session"]:
            expected.add((h["doc_id"], h["trans_date_trans_time"], h["trans_session"], tag))
    got = {tuple(r) for r in messages.session_tag_audit(spark, folder).collect()}
    assert got == expected


def test_unscored_history_documents(spark, folder):
    carried = {rec["trans_num"] for _, _, rec, _ in scored(folder) if isinstance(rec.get("trans_num"), str)}
    expected = {(h["doc_id"], h["trans_num"]) for h in table(folder, "txn_history") if h["trans_num"] not in carried}
    got = {(r["doc_id"], r["trans_num"]) for r in messages.unscored_history_documents(spark, folder).collect()}
    assert got == expected
