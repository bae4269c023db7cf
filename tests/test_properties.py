"""Property tests: routing laws and the lateness rule against a sequential model.

Feeds are generated by hypothesis; all records are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from payrail.operators import decode as D
from payrail.operators.materialize import materialize
from payrail.operators.routing import is_failed
from payrail.operators.running import running_by_seq
from payrail.operators.windows import assign_record_time, flag_late
from payrail.schemas import FEED_SCHEMA

BASE = dt.datetime(2026, 3, 2, 8, 0)

record = st.tuples(
    st.sampled_from(["card", "gpay"]),
    st.integers(min_value=0, max_value=600_000),          # record time offset, ms
    st.sampled_from(["SUCCESS", "FAILED", "PENDING", "failed", None]),
    st.integers(min_value=1, max_value=3),                 # copies delivered
    st.sampled_from(["ok", "ok", "ok", "broken"]),
)


def build(spark, records):
    card, gpay = [], []
    for seq, (source, offset, status, copies, kind) in enumerate(records, start=1):
        ts = BASE + dt.timedelta(milliseconds=offset)
        payload = (json.dumps({"transactionId": f"t{seq}", "amount": seq / 4, "status": status})
                   if kind == "ok" else '{"amount": 1')
        row = (seq, source, 0, seq, f"t{seq}", payload, ts)
        (card if source == "card" else gpay).extend([row] * copies)
    classified = D.classified_rows(spark.createDataFrame(card, FEED_SCHEMA),
                                   spark.createDataFrame(gpay, FEED_SCHEMA))
    return classified


def sequential_late(records):
    """Walk accepted rows in seq order with one clock; copies share their seq."""
    clock, late = None, {}
    for seq, (source, offset, status, copies, kind) in enumerate(records, start=1):
        if kind != "ok" or status == "FAILED":
            continue
        ts = BASE + dt.timedelta(milliseconds=offset)
        start = ts.replace(second=0, microsecond=0)
        late[seq] = clock is not None and clock >= start + dt.timedelta(minutes=1)
        clock = ts if clock is None else max(clock, ts)
    return late


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(record, min_size=1, max_size=40))
def test_lateness_and_routing_laws(spark, records):
    classified = build(spark, records)
    rows = classified.collect()
    valid = [r for r in rows if r.label == "ok"]
    failed = [r for r in valid if r.status == "FAILED"]
    accepted = [r for r in valid if r.status != "FAILED"]
    assert len(failed) + len(accepted) == len(valid)
    assert len(valid) + sum(1 for r in rows if r.label != "ok") == len(rows)

    acc = materialize(assign_record_time(
        classified.where((classified.label == "ok") & ~is_failed())
        .select("seq", "paymentMethod", "record_ts", "amount")))
    flagged = flag_late(acc).collect()
    want = sequential_late(records)
    assert {r.seq: r.late for r in flagged} == want
    assert sum(1 for r in flagged if r.late) + sum(1 for r in flagged if not r.late) == len(accepted)


def test_running_sum_with_many_copies(spark):
    # One record delivered 3000 times next to ordinary rows: copies share their seq,
    # so each copy's running value includes all of them.
    rows = [(1, "CARD", 1.0)] * 3000 + [(2, "CARD", 2.0), (3, "GPAY", 5.0), (4, "CARD", 0.5)]
    df = spark.createDataFrame(rows, "seq bigint, paymentMethod string, amount double")
    got = {(r.paymentMethod, r.seq): r._run
           for r in running_by_seq(df, ["paymentMethod"], df.amount, "_run", splits=[float("-inf"), 1.5, 2.5, float("inf")]).collect()}
    assert got == {("CARD", 1): 3000.0, ("CARD", 2): 3002.0, ("GPAY", 3): 5.0, ("CARD", 4): 3002.5}


def test_running_sum_when_every_row_shares_one_seq(spark):
    # Made-up rows: one record and its copies only.
    df = spark.createDataFrame([(7, "GPAY", 2.5)] * 5, "seq bigint, paymentMethod string, amount double")
    got = running_by_seq(df, ["paymentMethod"], df.amount, "_run").collect()
    assert [(r.seq, r._run) for r in got] == [(7, 12.5)]


def test_model_without_training_rows_scores_a_constant(spark):
    from payrail.operators.model import score_failures, train_failure_model

    empty = spark.createDataFrame([], "amount double, paymentMethod string, paymentDetail string, status string")
    model = train_failure_model(empty)
    assert model is None
    rows = spark.createDataFrame([(1.0, "CARD", "VISA", "SUCCESS")], empty.schema)
    assert [r.failureScore for r in score_failures(model, rows).collect()] == [0.5]


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(1, 60),
                          st.integers(-500, 500), st.integers(1, 3)), min_size=1, max_size=80))
def test_running_sum_matches_brute_force(spark, rows):
    # Made-up (key, seq, value, copies) rows; copies of a seq repeat its value.
    first = {}
    for key, seq, value, copies in rows:
        first.setdefault((key, seq), (value, copies))
    data = [(k, s, v) for (k, s), (v, c) in first.items() for _ in range(c)]
    df = spark.createDataFrame(data, "k string, seq bigint, v bigint")
    got = {(r.k, r.seq): r.run for r in running_by_seq(df, ["k"], df.v, "run").collect()}
    want = {}
    for (k, s) in first:
        want[(k, s)] = sum(v for (k2, s2, v) in data if k2 == k and s2 <= s)
    assert got == want
