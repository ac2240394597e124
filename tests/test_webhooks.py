"""Webhook verification against Python's own HMAC, on landed tables and on hand-made requests."""

import base64
import datetime as dt
import hashlib
import hmac
import json
import os

import pyarrow.parquet as pq
import pytest

from tidepool.plans import webhooks as W
from tidepool.sources import webhooks as wh


def _header(headers, name):
    for k, v in headers or []:
        if k.lower() == name:
            return v
    return None


def expected_reason(row, secrets):
    h, body = row["headers"], row["body"]
    event = _header(h, "x-event-type")
    if event not in ("payment", "repository", "contact"):
        return "unknown_sender"
    cred = _header(h, "authorization" if event == "contact" else "x-signature")
    if cred is None:
        return "missing_credential"
    try:
        if event == "payment":
            ok = base64.b64decode(cred, validate=True) == hmac.new(secrets["payments_signing"], body, hashlib.sha256).digest()
        elif event == "repository":
            ok = bytes.fromhex(cred) == hmac.new(secrets["repo_signing"], body, hashlib.sha1).digest()
        else:
            ok = cred.encode() == secrets["crm_token"]
    except ValueError:
        ok = False
    if not ok:
        return "bad_credential"
    try:
        return None if isinstance(json.loads(body.decode("utf-8")), dict) else "bad_body"
    except (UnicodeDecodeError, ValueError):
        return "bad_body"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_verdicts_match_python_hmac(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = pq.read_table(f"{base}/http_requests.parquet").to_pylist()
    secrets = {r["secret_name"]: r["secret_value"] for r in pq.read_table(f"{base}/webhook_secrets.parquet").to_pylist()}
    want = {r["request_id"]: expected_reason(r, secrets) for r in rows}
    got = {r["request_id"]: r["reason"] for r in W.verify_requests(W.requests(spark, base), W.secrets(spark, base)).collect()}
    assert got == want
    accepted = {r["request_id"] for r in W.webhook_ingest_json(spark, base).collect()}
    assert accepted == {k for k, v in want.items() if v is None}
    rejects = W.webhook_rejects(spark, base).collect()
    assert {r["request_id"]: r["reason"] for r in rejects} == {k: v for k, v in want.items() if v is not None}
    assert len(rejects) == len({r["request_id"] for r in rejects})


def _requests(spark, rows):
    return spark.createDataFrame(rows, wh.REQUESTS_SCHEMA)


# Secrets and tokens below are made up for the test.
LONG_KEY = b"k" * 100
SECRETS = [("payments_signing", b"pay-secret"), ("repo_signing", LONG_KEY), ("crm_token", b"tok_test")]


def test_hand_made_requests(spark):
    t = dt.datetime(2026, 1, 1)
    body = b'{"amount": 5, "customer": "c1", "type": "charge"}'
    good_pay = base64.b64encode(hmac.new(b"pay-secret", body, hashlib.sha256).digest()).decode()
    good_repo = hmac.new(LONG_KEY, body, hashlib.sha1).hexdigest().upper()
    rows = [
        (1, t, body, {"X-Event-Type": "payment", "x-signature": good_pay}),
        (2, t, body, {"x-event-type": "payment", "x-signature": "%%%not base64%%%"}),
        (3, t, body, {"x-event-type": "payment"}),
        (4, t, body, {"x-event-type": "repository", "X-Signature": good_repo}),
        (5, t, body, {"x-event-type": "repository", "x-signature": "zz"}),
        (6, t, body, {"x-event-type": "contact", "authorization": "tok_test"}),
        (7, t, body, {"x-event-type": "contact", "authorization": "TOK_TEST"}),
        (8, t, b"[1, 2]", {"x-event-type": "contact", "authorization": "tok_test"}),
        (9, t, body, {"x-event-type": "other"}),
        (10, t, body, {}),
        (11, t, b"\xff\xfe", {"x-event-type": "contact", "authorization": "tok_test"}),
    ]
    secrets = spark.createDataFrame(SECRETS, "secret_name string, secret_value binary")
    got = {r["request_id"]: r["reason"] for r in W.verify_requests(_requests(spark, rows), secrets).collect()}
    assert got == {
        1: None, 2: "bad_credential", 3: "missing_credential", 4: None, 5: "bad_credential", 6: None,
        7: "bad_credential", 8: "bad_body", 9: "unknown_sender", 10: "unknown_sender", 11: "bad_body",
    }


def test_header_map_deny_list_and_case(spark):
    t = dt.datetime(2026, 1, 1)
    rows = [(1, t, b"", {"Authorization": "x", "X-Api-Key": "k", "X-Request-Id": "r1", "accept": "a"}), (2, t, b"", {"authorization": "x"})]
    out = {r["request_id"]: r["headers"] for r in wh.header_map(_requests(spark, rows), exclude=["authorization", "x-api-key"]).collect()}
    assert out == {1: {"x-request-id": "r1", "accept": "a"}, 2: {}}
    allow = {r["request_id"]: r["headers"] for r in
             wh.header_map(_requests(spark, rows), only=["accept", "authorization"], exclude=["authorization"]).collect()}
    assert allow == {1: {"accept": "a"}, 2: {}}


def test_ingest_text_and_header_columns(spark):
    t = dt.datetime(2026, 1, 1)
    rows = [(1, t, b"", {"Timestamp": "1", "x-signature": "s"}), (2, t, b"\xff", {}), (3, t, "hé".encode(), {"X-Request-Id": "r"})]
    text = {r["request_id"]: r["body_text"] for r in wh.webhook_ingest(_requests(spark, rows), "text").collect()}
    assert text == {1: "", 2: None, 3: "hé"}
    cols = wh.header_columns(_requests(spark, rows), {"timestamp": "ts", "x-request-id": "ref", "x-signature": "sig"},
                             as_bytes=["sig"])
    got = {r["request_id"]: (r["ts"], r["ref"], r["sig"]) for r in cols.collect()}
    assert got == {1: ("1", None, bytearray(b"s")), 2: (None, None, None), 3: (None, "r", None)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_signature_jobs_match_python_hmac(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = pq.read_table(f"{base}/http_requests.parquet").to_pylist()
    secrets = {r["secret_name"]: r["secret_value"] for r in pq.read_table(f"{base}/webhook_secrets.parquet").to_pylist()}

    def valid(row, secret, digest, decode):
        sig = _header(row["headers"], "x-signature")
        try:
            return sig is not None and decode(sig) == hmac.new(secrets[secret], row["body"], digest).digest()
        except ValueError:
            return False

    pay = {r["request_id"]: (_header(r["headers"], "x-signature") is not None,
                             valid(r, "payments_signing", hashlib.sha256, lambda s: base64.b64decode(s, validate=True)))
           for r in rows if _header(r["headers"], "x-event-type") == "payment"}
    got = {r["request_id"]: (r["has_signature"], r["valid"]) for r in W.verify_payment_signatures(spark, base).collect()}
    assert got == pay
    repo = {r["request_id"]: valid(r, "repo_signing", hashlib.sha1, bytes.fromhex)
            for r in rows if _header(r["headers"], "x-event-type") == "repository"}
    got = {r["request_id"]: r["valid"] for r in W.verify_repo_signatures(spark, base).collect()}
    assert got == repo
    token = {r["request_id"]: (_header(r["headers"], "authorization") or "").encode() == secrets["crm_token"]
             and _header(r["headers"], "authorization") is not None
             for r in rows if _header(r["headers"], "x-event-type") == "contact"}
    got = {r["request_id"]: r["valid"] for r in W.verify_shared_token(spark, base).collect()}
    assert got == token


def _accepted_bodies(base):
    rows = pq.read_table(f"{base}/http_requests.parquet").to_pylist()
    secrets = {r["secret_name"]: r["secret_value"] for r in pq.read_table(f"{base}/webhook_secrets.parquet").to_pylist()}
    out = {}
    for r in rows:
        if expected_reason(r, secrets) is None:
            ts = r["received_at"]
            ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts
            out[r["request_id"]] = (_header(r["headers"], "x-event-type"), ts, json.loads(r["body"].decode()))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_webhook_aggregates_match_brute_force(spark, folder):
    from collections import defaultdict

    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    accepted = _accepted_bodies(base)
    hours = defaultdict(lambda: [0, None])
    totals = defaultdict(lambda: [0, None])
    for event, ts, body in accepted.values():
        h = hours[(event, ts.replace(minute=0, second=0, microsecond=0))]
        h[0] += 1
        amount = body.get("amount") if event == "payment" else None
        if amount is not None:
            h[1] = (h[1] or 0) + amount
        if event == "payment":
            t = totals[(body.get("customer"), body.get("type"))]
            t[0] += 1
            if body.get("amount") is not None:
                t[1] = (t[1] or 0) + body["amount"]
    got = {(r["event_type"], r["hour"]): [r["requests"], r["total_amount"]]
           for r in W.webhook_events_per_hour(spark, base).collect()}
    assert got == dict(hours)
    got = {(r["customer"], r["type"]): [r["payments"], r["amount"]] for r in W.payment_totals_by_customer(spark, base).collect()}
    assert got == dict(totals)
