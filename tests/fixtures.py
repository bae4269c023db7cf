"""Small hand-built feeds for behavioural tests.

All records below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import SparkSession

from payrail.schemas import FEED_SCHEMA

DAY = dt.datetime(2024, 1, 1)


def at(minutes: int = 0, seconds: float = 0.0) -> dt.datetime:
    return DAY + dt.timedelta(minutes=minutes, seconds=seconds)


def card_payload(tx, amount, status, ts):
    return json.dumps({"transactionId": tx, "userId": "user-1", "amount": amount, "status": status,
                       "cardNumber": "XXXX-XXXX-XXXX-1234", "cardHolderName": "User 1",
                       "cardNetwork": "VISA", "expiryDate": "12/28",
                       "timestamp": ts.strftime("%Y-%m-%dT%H:%M:%S.%f") + "Z"})


def gpay_payload(tx, amount, status, ts):
    return json.dumps({"transactionId": tx, "userId": "user-2", "amount": amount, "status": status,
                       "upiId": "user2@gpay", "deviceId": "Pixel", "gpayReferenceId": "GPAY-0000ABCD",
                       "timestamp": ts.strftime("%Y-%m-%dT%H:%M:%S.%f") + "Z"})


# (seq, input, id, amount, status, record_ts); the payload time equals record_ts
# except for seq 12, whose payload says 00:02:00.
GOLDEN = [
    (1, "card", "c1", 1500.00, "SUCCESS", at(0, 0)),
    (2, "gpay", "g1", 40.25, "SUCCESS", at(0, 10)),
    (3, "card", "c2", 99.99, "FAILED", at(5, 0)),
    (4, "card", "c3", 200.00, "SUCCESS", at(0, 59.999)),
    (5, "gpay", "g2", 10.00, "PENDING", at(0, 30)),
    (6, "card", "c4", 0.10, None, at(1, 0)),
    (7, "card", "c5", 0.20, "SUCCESS", at(0, 45)),
    (8, "gpay", "g3", 5.00, "SUCCESS", at(0, 50)),
    (9, "gpay", "g4", 7.50, "failed", at(1, 20)),
    (10, "gpay", "g4", 7.50, "failed", at(1, 20)),
    (11, "gpay", "g5", 300.00, "FAILED", at(1, 30)),
    (12, "card", "c6", -50.00, "SUCCESS", at(11, 0)),
]


def golden_feeds():
    card, gpay = [], []
    for seq, source, tx, amount, status, ts in GOLDEN:
        payload_ts = at(2, 0) if seq == 12 else ts
        if source == "card":
            card.append((seq, "card-transactions", 0, seq, tx, card_payload(tx, amount, status, payload_ts), ts))
        else:
            gpay.append((seq, "gpay-transactions", 0, seq, tx, gpay_payload(tx, amount, status, payload_ts), ts))
    return card, gpay


def write_root(spark: SparkSession, root: str, card_rows, gpay_rows,
               total_requests=(), count_requests=()) -> str:
    """Write feeds and request tables as a data root of single-file tables."""
    os.makedirs(root, exist_ok=True)
    tables = {
        "card_feed": (card_rows, FEED_SCHEMA),
        "wallet_feed": (gpay_rows, FEED_SCHEMA),
        "total_requests": (list(total_requests), "request_id bigint, method string, requested_at timestamp"),
        "count_requests": (list(count_requests),
                           "request_id bigint, method string, as_of timestamp, lookback_minutes int"),
    }
    for name, (rows, schema) in tables.items():
        df = spark.createDataFrame(rows, schema).coalesce(1)
        df.write.mode("overwrite").parquet(os.path.join(root, f"{name}.parquet"))
    return root
