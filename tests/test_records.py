"""Queries on single payments, and jobs that are run again, on small made-up feeds."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from payrail.operators.export import anonymous_payments
from payrail.operators.model import score_failures, train_failure_model
from payrail.operators.payers import declined_payment_followup, payer_velocity
from payrail.plans import queries as Q
from payrail.plans import record_queries as RQ
from payrail.plans.live_lookups import answer_requests
from payrail.plans.routing_job import read_outputs
from payrail.streaming.job import run_stream_job
from tests.compare import diff
from tests.conftest import data_dir
from tests.fixtures import at, card_payload, golden_feeds, write_root
from tests.test_streaming import release, stage_chunks

PAYMENT = ("paymentMethod string, seq bigint, userId string, amount double, status string, "
           "paymentReference string, record_ts timestamp")


def test_ledger_in_portions_equals_one_run(spark, scratch_dir):
    root, table = os.path.join(data_dir(), "sf0.001"), f"{scratch_dir}/ledger"
    third, half = Q.source_card(spark, root).approxQuantile("seq", [0.3, 0.5], 0.0)
    cuts = [None, 0, int(third), int(half), None]
    for after, upto in [*zip(cuts, cuts[1:]), (None, int(third))]:
        ledger = RQ.transaction_ledger_job(spark, root, table, after, upto)
    problem = diff(ledger.collect(), RQ.transaction_ledger_job(spark, root).collect())
    assert not problem, problem


def test_followup_reaches_past_the_end_of_a_range(spark):
    rows = [("CARD", 1, "u", 5.0, "FAILED", None, at(1)), ("GPAY", 900, "u", 6.0, None, None, at(0)),
            ("CARD", 950, "u", 7.0, "FAILED", None, at(2)), ("CARD", 2, None, 8.0, "FAILED", None, at(1))]
    rows += [("CARD", s, f"other {s}", 1.0, "SUCCESS", None, at(3)) for s in range(3, 900)]
    got = {r.seq: (r.outcome, r.nextSeq, r.waitMs) for r in declined_payment_followup(spark.createDataFrame(rows, PAYMENT)).collect()}
    assert got == {1: ("other_method", 900, -60000.0), 950: ("none", None, None), 2: ("none", None, None)}


def test_velocity_equals_a_plain_count(spark):
    """One busy user: equal times, both ends of the look-back, huge and tiny amounts."""
    rows = [("CARD", i, "u", [1.5, 1e300, 1e-9, -2.0][i % 4], "FAILED" if i % 5 == 0 else None,
             [None, "a", "b"][i * i % 3], at(0, 150 * (i * 7 % 40))) for i in range(80)]
    got = {r.seq: r for r in payer_velocity(spark.createDataFrame(rows, PAYMENT)).collect()}
    assert len(got) == 80
    for _, seq, _, _, _, _, time in rows:
        past = [r for r in rows if time - dt.timedelta(minutes=10) <= r[6] < time]
        paid = [r[3] for r in past if r[4] is None]
        assert (got[seq].priorPayments, got[seq].priorFailed) == (len(past), len(past) - len(paid))
        assert got[seq].priorReferences == len({r[5] for r in past} - {None})
        assert got[seq].priorAmount == pytest.approx(sum(paid), rel=1e-12)


def test_field_drift_counts_repeated_fields_once_per_type(spark, scratch_dir):
    values = ['{"amount":1,"amount":2,"amount":"3","new":[1]}', ' {"Amount":null} ', '{"amount":1} x', "[1]", "", None]
    feed = [(i, "card-transactions", 0, i, None, v, at(0)) for i, v in enumerate(values)]
    drift = {(r.field, r.jsonType): (r.payloads, r.known, r.firstSeq, r.lastSeq)
             for r in RQ.payload_field_drift(spark, write_root(spark, scratch_dir, feed, [])).collect()}
    assert {k: v for k, v in drift.items() if k[1] != "absent"} == {
        ("amount", "number"): (1, True, 0, 0), ("amount", "string"): (1, True, 0, 0),
        ("new", "array"): (1, False, 0, 0), ("Amount", "null"): (1, False, 1, 1)}
    assert drift["amount", "absent"] == (1, True, 1, 1) and drift["status", "absent"] == (2, True, 0, 1)


def test_live_answers_between_batches(spark, scratch_dir):
    root = os.path.join(data_dir(), "sf0.001")
    card, wallet, chunks = stage_chunks(root, scratch_dir, 2)
    out, checkpoint = f"{scratch_dir}/out", f"{scratch_dir}/checkpoint"
    totals, counts = (spark.read.parquet(f"{root}/{n}.parquet") for n in ("total_requests", "count_requests"))
    with pytest.raises(LookupError):
        answer_requests(spark, out, totals, counts)
    seen = []
    for i, files in enumerate(chunks):
        release(files, (card, wallet), 1_000_000 + i)
        run_stream_job(spark, card, wallet, out, checkpoint)
        answers = answer_requests(spark, out, totals, counts)
        seen.append(answers.where("kind = 'total'").agg(F.max("totalAmount")).first()[0])
    assert 0 < seen[0] < seen[1]
    for kind, column, query in [("total", "totalAmount", Q.lookup_total_amount), ("count", "windows", Q.tx_count_report)]:
        got = answers.where(F.col("kind") == kind).select("request_id", "method", column)
        assert not diff(got.collect(), query(spark, root).collect())
    # No time and no look-back: the last ten minutes, in which these old feeds have nothing.
    # A look-back of thousands of years finds every window.
    asked = spark.createDataFrame([(1, "card", None), (2, "card", 2_000_000_000)], "request_id bigint, method string, lookback_minutes int")
    windows = {r.request_id: r.windows for r in answer_requests(spark, out, totals.limit(0), asked).collect()}
    every = read_outputs(spark, out)["counts"].where("paymentMethod = 'CARD'").count()
    assert windows[1] == {} and len(windows[2]) == every


def test_unsequenced_counts_lie_between_counted_and_accepted(spark, scratch_dir):
    root = os.path.join(data_dir(), "sf0.001")
    card, wallet, chunks = stage_chunks(root, scratch_dir, 3)
    for i, files in enumerate(chunks):
        release(files, (card, wallet), 1_000_000 + i)
    run_stream_job(spark, card, wallet, f"{scratch_dir}/out", f"{scratch_dir}/checkpoint",
                   max_files_per_trigger=1, sequenced=False)
    outputs = read_outputs(spark, f"{scratch_dir}/out")
    got = {(r.paymentMethod, r.windowStart): r.txCount for r in outputs["counts"].collect()}
    report = Q.late_row_report(spark, root).collect()
    for r in report:
        assert r.counted <= got.get((r.paymentMethod, r.windowStart), 0) <= r.accepted
    assert sum(got.values()) < sum(r.accepted for r in report)
    assert not diff(outputs["totals"].collect(), Q.total_amount_by_method(spark, root).collect())


def test_backfill_removes_counts_that_are_gone(spark, scratch_dir):
    card, wallet = golden_feeds()
    full = write_root(spark, f"{scratch_dir}/full", card, wallet)
    less = write_root(spark, f"{scratch_dir}/less", [r for r in card if r[0] == 12], [])
    table, day = f"{scratch_dir}/counts", "2024-01-01 00:0"
    Q.backfill_counts_range(spark, full, "2024-01-01", "2024-01-02", table)
    before = spark.read.parquet(table).where("windowStart >= '2024-01-01 00:01:00'").count()
    assert Q.backfill_counts_range(spark, less, f"{day}0:00", f"{day}1:00", table).count() == 0
    assert spark.read.parquet(table).count() == before > 0
    assert Q.backfill_counts_range(spark, less, "2024-01-01", "2024-01-01 00:05:00", table).count() == 0
    assert Q.backfill_counts_range(spark, less, "2024-01-01", "2024-01-02", table).count() == 1
    empty = write_root(spark, f"{scratch_dir}/empty", [], [])
    assert Q.backfill_counts_range(spark, empty, "2024-01-01", "2024-01-02", table).count() == 0


def test_archive_can_be_written_again(spark, scratch_dir):
    root = write_root(spark, f"{scratch_dir}/root", *golden_feeds())
    runs = [Q.unified_archive_by_hour(spark, root, archive=f"{scratch_dir}/archive").count() for _ in range(2)]
    assert runs == [10, 10]


def test_large_amounts_count_at_a_point_in_time(spark, scratch_dir):
    card = [(i, "card-transactions", 0, i, None, card_payload(f"t{i}", a, None, at(i)), at(i))
            for i, a in enumerate([1e33, 2.5])]
    root = write_root(spark, scratch_dir, card, [], total_requests=[(1, "card", at(0)), (2, "card", at(9)), (3, "gpay", at(9))])
    assert {r.request_id: r.totalAmount for r in Q.total_amount_as_of(spark, root).collect()} == {1: 1e33, 2: 1e33 + 2.5, 3: 0.0}


def test_risk_model_takes_infinite_amounts(spark):
    rows = [("CARD", i, "u", float("inf") if i % 7 == 0 else float(i), "FAILED" if i % 3 else None, None, at(0)) for i in range(60)]
    payments = spark.createDataFrame(rows, PAYMENT).withColumn("paymentDetail", F.lit("VISA"))
    scores = [r.failureScore for r in score_failures(train_failure_model(payments), payments).collect()]
    assert len(scores) == 60 and all(0 <= s <= 1 for s in scores)


def test_exports_name_nobody_and_can_be_joined(spark, scratch_dir):
    root = os.path.join(data_dir(), "odd")
    once, again, other = (RQ.analytics_export_job(spark, root, secret).orderBy("seq", "userToken").collect()
                          for secret in (b"made up", b"made up", b"another"))
    assert once == again and len(once) == Q.unified_output(spark, root).count()
    assert not {r.userToken for r in once} & {r.userToken for r in other} - {None}
    named = RQ.analytics_export_job(spark, root, b"made up").join(
        Q.merge_transactions(spark, root).select("seq", "paymentMethod", "userId", "paymentReference").distinct(), ["seq", "paymentMethod"])
    for token, name in [("userToken", "userId"), ("referenceToken", "paymentReference")]:
        pairs = {(r[0], r[1]) for r in named.select(token, name).collect()}
        assert len(pairs) == len({t for t, _ in pairs}) == len({n for _, n in pairs}) > 10
        assert all((t is None) == (n is None) for t, n in pairs)
    with pytest.raises(ValueError):
        anonymous_payments(Q.unified_output(spark, root), b"")
