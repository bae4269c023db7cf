"""Queries without reference SQL, checked against brute-force Python versions."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest

from payrail.plans import queries as Q
from tests.conftest import data_dir

SCALE = os.environ.get("PAYRAIL_TEST_SCALE", "sf0.01")


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_dir(), SCALE)


@pytest.fixture(scope="module")
def valid(spark, root):
    return [r.asDict() for r in Q.merge_transactions(spark, root).collect()]


def accepted_of(valid):
    return [r for r in valid if r["status"] != "FAILED"]


def union_find_groups(wallet_rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in wallet_rows:
        if r["userId"] is not None and r["paymentReference"] is not None:
            a, b = find(("u", r["userId"])), find(("h", r["paymentReference"]))
            if a != b:
                parent[a] = b
    members = defaultdict(set)
    for node in list(parent):
        members[find(node)].add(node)
    out = {}
    for nodes in members.values():
        users = sorted((n[1] for n in nodes if n[0] == "u"), key=lambda s: s.encode())
        handles = [n for n in nodes if n[0] == "h"]
        for u in users:
            out[u] = (users[0], len(users), len(handles))
    return out


def test_linked_payer_groups(spark, root, valid):
    wallet = [r for r in valid if r["paymentMethod"] == "GPAY"]
    want = union_find_groups(wallet)
    got = {r.userId: (r.groupId, r.groupUsers, r.groupHandles)
           for r in Q.linked_payer_groups(spark, root).collect()}
    assert got == want


def test_payer_group_spend(spark, root, valid):
    wallet = [r for r in valid if r["paymentMethod"] == "GPAY"]
    groups = union_find_groups(wallet)
    want = defaultdict(lambda: [0, 0.0])
    for gid, _, _ in groups.values():
        want[gid]
    for r in accepted_of(wallet):
        if r["userId"] in groups:
            w = want[groups[r["userId"]][0]]
            w[0] += 1
            w[1] += r["amount"]
    got = {r.groupId: (r.groupUsers, r.txCount, r.totalAmount)
           for r in Q.payer_group_spend(spark, root).collect()}
    assert set(got) == set(want)
    for gid, (n, amt) in want.items():
        assert got[gid][0] == groups[gid][1]
        assert got[gid][1] == n
        assert got[gid][2] == pytest.approx(amt, abs=1e-6)


def test_approx_distinct_users(spark, root, valid):
    exact = defaultdict(set)
    for r in accepted_of(valid):
        if r["userId"] is not None:
            ts = r["record_ts"].replace(second=0, microsecond=0)
            exact[(r["paymentMethod"], ts)].add(r["userId"])
    got = Q.approx_distinct_users_per_minute(spark, root).collect()
    assert got
    for r in got:
        e = len(exact.get((r.paymentMethod, r.windowStart), ()))
        assert abs(r.approxUsers - e) <= max(1.0, 0.05 * e) if e < 20 else abs(r.approxUsers - e) <= 0.05 * e


def test_approx_amount_quantiles(spark, root, valid):
    by_method = defaultdict(list)
    for r in accepted_of(valid):
        by_method[r["paymentMethod"]].append(r["amount"])
    for r in Q.approx_amount_quantiles(spark, root).collect():
        values = sorted(by_method[r.paymentMethod])
        n = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_heavy_hitter_users(spark, root, valid):
    acc = accepted_of(valid)
    counts = Counter(r["userId"] for r in acc if r["userId"] is not None)
    total = len(acc)
    got = {r.userId: r.share for r in Q.heavy_hitter_users(spark, root).collect()}
    for user, n in counts.items():
        share = n / total
        if share >= 0.01:
            assert user in got and abs(got[user] - share) <= 0.001
        if share < 0.005:
            assert user not in got


def test_top_users_by_amount(spark, root, valid):
    spend = defaultdict(float)
    for r in accepted_of(valid):
        if r["userId"] is not None:
            spend[r["userId"]] += r["amount"]
    want = sorted(spend.items(), key=lambda kv: (-round(kv[1], 6), kv[0].encode()))[:10]
    got = sorted(Q.top_users_by_amount(spark, root).collect(), key=lambda r: r.rank)
    assert [r.userId for r in got] == [u for u, _ in want]


def test_failure_risk_model_auc(spark, scratch_dir):
    root = os.path.join(data_dir(), "sf0.1")
    scored = Q.failure_risk_model(spark, root, model_dir=os.path.join(scratch_dir, "model"))
    from pyspark.sql import functions as F

    labels = (Q.merge_transactions(spark, root)
              .select("seq", "paymentMethod", (F.col("status") == "FAILED").alias("y")))
    rows = scored.join(labels.dropDuplicates(["seq", "paymentMethod"]), ["seq", "paymentMethod"]).collect()
    assert len(rows) >= 10_000
    assert all(0.0 <= r.failureScore <= 1.0 for r in rows)
    pos = sorted(r.failureScore for r in rows if r.y)
    neg = sorted(r.failureScore for r in rows if not r.y)
    # AUC by rank counting.
    import bisect

    wins = sum(bisect.bisect_left(neg, p) + 0.5 * (bisect.bisect_right(neg, p) - bisect.bisect_left(neg, p))
               for p in pos)
    auc = wins / (len(pos) * len(neg))
    assert auc >= 0.60, auc
    assert os.path.isdir(os.path.join(scratch_dir, "model"))


def test_failure_streaks_by_user(spark, root, valid):
    by_key = defaultdict(list)
    for r in valid:
        if r["userId"] is not None:
            by_key[(r["userId"], r["paymentMethod"])].append(r)
    want = Counter()
    for key, rows in by_key.items():
        rows.sort(key=lambda r: r["seq"])
        run = []
        # Copies share seq; a run ends at the first accepted row.
        for r in rows + [None]:
            if r is not None and r["status"] == "FAILED":
                run.append(r)
                continue
            if r is not None and run and r["seq"] == run[-1]["seq"]:
                continue
            if run:
                want[(key[0], key[1], run[0]["seq"], run[-1]["seq"], len({x["seq"] for x in run}), len(run))] += 1
            run = []
    got = Counter((r.userId, r.paymentMethod, r.firstSeq, r.lastSeq, r.declined, r.deliveries)
                  for r in Q.failure_streaks_by_user(spark, root).collect())
    assert got == want
