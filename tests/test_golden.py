"""Routing, totals, window edges, lateness and lookups on twelve hand-made rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from payrail.plans import queries as Q
from tests.fixtures import at, golden_feeds, write_root


@pytest.fixture(scope="module")
def golden_root(spark, tmp_path_factory):
    card, gpay = golden_feeds()
    root = str(tmp_path_factory.mktemp("golden"))
    totals = [(1, "card", at(20)), (2, "cash", at(20)), (3, " card", at(20)), (4, None, at(20)),
              (5, "ｃａｒｄ", at(20)), (6, "GPay", at(0, 40))]
    counts = [(1, "card", at(11, 0), 10), (2, "card", at(11, 0.001), 10),
              (3, "GPAY", at(1, 30), 10), (4, "cash", at(11, 0), 10), (5, "card", at(11, 0), 0)]
    return write_root(spark, root, card, gpay, totals, counts)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_routing(spark, golden_root):
    split = {r.seq: r.branch for r in Q.split_by_status(spark, golden_root).collect()}
    assert sorted(s for s, b in split.items() if b == "failed") == [3, 11]
    by_method = {r.seq: r.branch for r in Q.split_by_method(spark, golden_root).collect()}
    assert sorted(s for s, b in by_method.items() if b == "card") == [1, 4, 6, 7, 12]
    assert sorted(s for s, b in by_method.items() if b == "gpay") == [2, 5, 8, 9, 10]
    dead = Q.dead_letter_output(spark, golden_root)
    assert sorted(r.seq for r in dead.collect()) == [3, 11]


def test_totals(spark, golden_root):
    got = dict(rows(Q.total_amount_by_method(spark, golden_root), "paymentMethod", "totalAmount"))
    assert got == pytest.approx({"CARD": 1650.30, "GPAY": 70.25})


def test_lateness_and_counts(spark, golden_root):
    late = {r.seq for r in Q.late_records(spark, golden_root).collect() if r.late}
    assert late == {7, 8}
    counts = rows(Q.tx_count_per_minute(spark, golden_root), "paymentMethod", "windowStart", "txCount")
    assert counts == [("CARD", at(0), 2), ("CARD", at(1), 1), ("CARD", at(11), 1),
                      ("GPAY", at(0), 2), ("GPAY", at(1), 2)]


def test_running_values(spark, golden_root):
    totals = {r.seq: r.runningTotal for r in Q.running_total_by_method(spark, golden_root).collect()}
    want = {1: 1500.00, 2: 40.25, 4: 1700.00, 5: 50.25, 6: 1700.10, 7: 1700.30, 8: 55.25,
            9: 62.75, 10: 70.25, 12: 1650.30}
    assert totals == pytest.approx(want)
    counts = {r.seq: r.runningCount for r in Q.running_count_per_minute(spark, golden_root).collect()}
    assert counts == {1: 1, 2: 1, 4: 2, 5: 2, 6: 1, 9: 1, 10: 2, 12: 1}


def test_total_lookup(spark, golden_root):
    got = {r.request_id: (r.method, r.totalAmount)
           for r in Q.lookup_total_amount(spark, golden_root).collect()}
    assert got[1] == ("CARD", pytest.approx(1650.30))
    assert got[2] == ("CASH", 0.0)
    assert got[3] == (" CARD", 0.0)
    assert got[4] == (None, 0.0)
    assert got[5] == ("ＣＡＲＤ", 0.0)


def test_total_as_of(spark, golden_root):
    got = {r.request_id: r.totalAmount for r in Q.total_amount_as_of(spark, golden_root).collect()}
    assert got[1] == pytest.approx(1650.30)
    # GPay rows at or before 00:00:40 are 40.25 (00:00:10) and 10.00 (00:00:30).
    assert got[6] == pytest.approx(50.25)


def test_count_report(spark, golden_root):
    got = {r.request_id: dict(r.windows) for r in Q.tx_count_report(spark, golden_root).collect()}
    assert got[1] == {"2024-01-01T00:01:00Z": 1, "2024-01-01T00:11:00Z": 1}
    assert got[2] == {"2024-01-01T00:11:00Z": 1}
    assert got[3] == {"2024-01-01T00:00:00Z": 2, "2024-01-01T00:01:00Z": 2}
    assert got[4] == {}
    assert got[5] == {"2024-01-01T00:11:00Z": 1}
    order = [r.windows for r in Q.tx_count_report(spark, golden_root).collect() if r.request_id == 1][0]
    assert list(order) == ["2024-01-01T00:01:00Z", "2024-01-01T00:11:00Z"]


def test_payload_time_is_not_the_window(spark, golden_root):
    windows = {r.seq: r.windowStart for r in Q.assign_record_time_query(spark, golden_root).collect()}
    assert windows[12] == at(11)
    assert windows[4] == at(0)


def test_reconciliation_laws(spark, golden_root):
    for r in Q.routing_reconciliation(spark, golden_root).collect():
        assert r.rows == r.emptyRows + r.malformedRows + r.deadLetters + r.accepted
        assert r.accepted == r.late + r.counted


def test_routing_job_rerun_is_stable(spark, golden_root, scratch_dir):
    from payrail.plans.routing_job import read_outputs, run_routing_job

    card = os.path.join(golden_root, "card_feed.parquet")
    gpay = os.path.join(golden_root, "wallet_feed.parquet")
    first = sorted(map(tuple, run_routing_job(spark, card, gpay, scratch_dir).collect()),
                   key=lambda r: (r[1], r[0]))
    outputs = {k: sorted(map(tuple, v.collect()), key=str) for k, v in read_outputs(spark, scratch_dir).items()}
    again = sorted(map(tuple, run_routing_job(spark, card, gpay, scratch_dir).collect()),
                   key=lambda r: (r[1], r[0]))
    assert first == again
    assert outputs == {k: sorted(map(tuple, v.collect()), key=str)
                       for k, v in read_outputs(spark, scratch_dir).items()}
    routes = {(r[1], r[0]): (r[2], r[3]) for r in first}
    assert routes[("card", 7)] == ("card", True)
    assert routes[("gpay", 11)] == ("dead_letter", None)
    assert sorted(r.seq for r in read_outputs(spark, scratch_dir)["late"].collect()) == [7, 8]
    assert dt.datetime(2024, 1, 1) in {r.windowStart for r in read_outputs(spark, scratch_dir)["counts"].collect()}


def test_counts_when_late_rows_are_kept(spark, golden_root):
    counts = rows(Q.tx_count_per_minute(spark, golden_root, late_policy="keep"),
                  "paymentMethod", "windowStart", "txCount")
    assert counts == [("CARD", at(0), 3), ("CARD", at(1), 1), ("CARD", at(11), 1),
                      ("GPAY", at(0), 3), ("GPAY", at(1), 2)]
    with pytest.raises(ValueError):
        Q.tx_count_per_minute(spark, golden_root, late_policy="sometimes")
