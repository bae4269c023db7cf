"""Payload labels, decoding and encoding on hand-written JSON cases.

The payloads are made up for the tests, including deliberately broken ones.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from payrail.operators import decode as D
from payrail.operators.encode import decode_unified, encode_unified, roundtrip_differences
from payrail.schemas import FEED_SCHEMA

CASES = [
    ('{"amount":12.5}', "ok", 12.5),
    ('{"amount":"12.5"}', "ok", 12.5),
    ('{"amount":1.5E3}', "ok", 1500.0),
    ('{"amount":1,"x":2}', "ok", 1.0),
    ('{}', "ok", 0.0),
    ('{"Amount":1}', "ok", 0.0),
    ('  {"amount":2}  ', "ok", 2.0),
    ('{"amount":null}', "malformed", None),
    ('{"amount":"abc"}', "malformed", None),
    ('{"amount":"n/a"}', "malformed", None),
    ('{"amount":true}', "malformed", None),
    ('{"amount":1,"timestamp":"junk"}', "malformed", None),
    ('{"amount":1,"timestamp":"2026-03-02"}', "malformed", None),
    ('{"amount":1,"timestamp":"2026-03-02T08:00:05"}', "malformed", None),
    ('{"amount":1', "malformed", None),
    ('[{"amount":1}]', "malformed", None),
    ('{"amount":1} trailing', "malformed", None),
    ('{"amount":1}}', "malformed", None),
    ('{"amount":1},{"amount":2}', "malformed", None),
    ('{"amount":1,"userId":7}', "malformed", None),
    (' ', "malformed", None),
    (' null ', "malformed", None),
    (None, "empty", None),
    ('', "empty", None),
    ('null', "empty", None),
]


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(i, "card-transactions", 0, i, "k", v, dt.datetime(2026, 3, 2, 8, 0)) for i, (v, _, _) in enumerate(CASES)]
    env = spark.createDataFrame(rows, FEED_SCHEMA)
    return {r.seq: r for r in D.check_and_decode(env, "card").collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_label_and_amount(labelled, i):
    value, label, amount = CASES[i]
    row = labelled[i]
    assert row.label == label, value
    if label == "ok":
        assert row.amount == amount


def test_timestamps(spark):
    payloads = {
        0: {"timestamp": "2026-03-02T08:00:05.339064448Z"},
        1: {"timestamp": "2026-03-02T08:00:05Z"},
        2: {"timestamp": 1772438405.339064448},
        3: {"timestamp": None},
        4: {},
    }
    rows = [(i, "t", 0, i, None, json.dumps(p) if i != 2 else '{"timestamp":1772438405.339064448}',
             dt.datetime(2026, 3, 2)) for i, p in payloads.items()]
    env = spark.createDataFrame(rows, FEED_SCHEMA)
    got = {r.seq: (r.label, r.timestamp) for r in D.check_and_decode(env, "gpay").collect()}
    assert got[0] == ("ok", dt.datetime(2026, 3, 2, 8, 0, 5, 339064))
    assert got[1] == ("ok", dt.datetime(2026, 3, 2, 8, 0, 5))
    assert got[2] == ("ok", dt.datetime(2026, 3, 2, 8, 0, 5, 339064))
    assert got[3] == ("ok", None)
    assert got[4] == ("ok", None)


def test_text_fields_are_verbatim(spark):
    payload = json.dumps({"userId": "  USER-1 ", "status": " failed", "cardHolderName": "Zoë Ünal",
                          "cardNetwork": None})
    env = spark.createDataFrame([(1, "t", 0, 1, None, payload, dt.datetime(2026, 3, 2))], FEED_SCHEMA)
    row = D.decode_card(env).collect()[0]
    assert (row.userId, row.status, row.cardHolderName, row.cardNetwork) == ("  USER-1 ", " failed", "Zoë Ünal", None)
    assert row.transactionId is None


def test_encode_writes_nulls_and_iso_time(spark):
    rows = [(1, None, dt.datetime(2026, 3, 2), "t1", None, 5.0, None, "CARD", None, "VISA",
             dt.datetime(2026, 3, 2, 8, 1, 0)),
            (2, "k", dt.datetime(2026, 3, 2), "t2", "u", -1.25, "SUCCESS", "GPAY", "p@gpay", "GPAY-1",
             dt.datetime(2026, 3, 2, 8, 1, 0, 250000)),
            (3, "k", dt.datetime(2026, 3, 2), "t3", "u", 0.0, "PENDING", "GPAY", "p@gpay", "GPAY-1",
             dt.datetime(2026, 3, 2, 8, 1, 0, 123))]
    from payrail.schemas import UNIFIED_SCHEMA

    df = spark.createDataFrame(rows, UNIFIED_SCHEMA)
    enc = {r.seq: (r.key, json.loads(r.value)) for r in encode_unified(df).collect()}
    assert enc[1][0] is None
    assert enc[1][1]["userId"] is None and "status" in enc[1][1]
    assert enc[1][1]["timestamp"] == "2026-03-02T08:01:00Z"
    assert enc[2][1]["timestamp"] == "2026-03-02T08:01:00.250Z"
    assert enc[3][1]["timestamp"] == "2026-03-02T08:01:00.000123Z"
    assert set(enc[2][1]) == {"transactionId", "userId", "amount", "status", "paymentMethod",
                              "paymentReference", "paymentDetail", "timestamp"}
    back = {r.seq: r for r in decode_unified(encode_unified(df)).collect()}
    assert back[3].timestamp == dt.datetime(2026, 3, 2, 8, 1, 0, 123)
    assert roundtrip_differences(df).count() == 0


def test_labels_of_tricky_payloads(spark):
    """Payloads made up to slip through a lenient check."""
    from pyspark.sql import functions as F

    from payrail.config import prepare_session
    from payrail.functions.payload import decoded_timestamp, payload_label, wrapped_payload

    cases = {
        '{"amount":1},0] garbage': "malformed",
        '{"amount":1,"tags":["a]b"]}': "ok",
        '{"amount":"12.50\\n"}': "malformed",
        '{"timestamp":"2026-03-02T08:00:00Z\\n"}': "malformed",
        '{"amount":1,"x":1,"x":2}': "ok",
        '{"timestamp":1e28}': "malformed",
        '{"timestamp":1772438400.9999999999}': "ok",
    }
    rows = prepare_session(spark).createDataFrame([(v,) for v in cases], "value string")
    parsed = rows.withColumn("parsed", wrapped_payload(F.col("value")))
    out = parsed.select("value", payload_label(F.col("value"), F.col("parsed"), ["userId"]).alias("label"),
                        F.unix_micros(decoded_timestamp(F.col("parsed"))).alias("at")).collect()
    assert {r.value: r.label for r in out} == cases
    assert out[-1].at == 1772438400999999
