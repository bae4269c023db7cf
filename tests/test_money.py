import random
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from payrail.functions.money import cents, money_sum, sum_amounts
from payrail.operators.aggregates import method_mix_per_hour
from payrail.plans import queries as Q
from payrail.plans import record_queries as RQ
from tests.fixtures import at, card_payload, write_root


def test_no_amount_is_lost(spark):
    total = lambda *amounts: spark.createDataFrame([(a,) for a in amounts], "a double").agg(money_sum(F.col("a"))).first()[0]
    assert total(1e33, 2.5) == 1e33 + 2.5
    assert abs(total(*[0.0000004] * 1000) - 0.0004) < 1e-12
    assert total(0.1, 0.2) == 0.3
    assert total(None) is None


def test_cents_are_rounded_once(spark):
    row = spark.createDataFrame([(0.0049999996, 0.005, 12.345)], "a double, b double, c double").select(
        *[cents(F.col(c)) for c in "abc"]).first()
    assert [float(v) for v in row] == [0.0, 0.01, 12.35]


def test_an_hour_that_sums_to_nothing_has_no_shares(spark):
    rows = spark.createDataFrame([("CARD", 5.0), ("GPAY", -5.0)], "paymentMethod string, amount double")
    out = method_mix_per_hour(rows.withColumn("record_ts", F.lit("2026-03-02 08:00:00").cast("timestamp"))).collect()
    assert len(out) == 2 and all(r.amountShare is None for r in out)


def test_sums_of_any_size_do_not_depend_on_the_order(spark):
    """Made-up amounts of all magnitudes; fractions give the exact sums."""
    rng = random.Random(1)
    amounts = [rng.choice([-1, 1]) * rng.random() * 2.0 ** rng.randrange(-1070, 1000, 70) for _ in range(300)]
    groups = {"all": amounts, "large": [9e31] * 40, "cancel": [1e33, 2.5, -1e33], "tiny": [5e-324] * 3, "none": [None],
              "cents": [round(rng.random() * 1e4, 2) for _ in range(200)], "infinite": [float("inf"), 1.0]}
    seen = set()
    for partitions in (1, 3, 8):
        rows = [(k, a) for k, values in groups.items() for a in values]
        rng.shuffle(rows)
        table = spark.createDataFrame(rows, "k string, amount double").repartition(partitions)
        found = {r.k: (r.n, r.totalAmount) for r in sum_amounts(table, ["k"], {"n": F.count(F.lit(1))}).collect()}
        seen.add(tuple(sorted(found.items(), key=str)))
    assert len(seen) == 1
    for k, values in groups.items():
        n, total = found[k]
        if k in ("none", "infinite"):
            assert (n, total) == (len(values), values[0])
        elif k == "cents":
            assert total == float(sum(Decimal(str(a)) for a in values))
        else:
            assert n == len(values) and abs(Fraction(total) - sum(map(Fraction, values))) <= abs(Fraction(total)) / 2 ** 50


def test_very_large_amounts_stop_no_query(spark, scratch_dir):
    """Two amounts of 9e31 overflow a decimal(38,6); the payloads are made up."""
    card = [(i, "card-transactions", 0, i, None, card_payload(f"t{i}", a, None, at(i)), at(i)) for i, a in enumerate([9e31, 9e31, 2.5])]
    root = write_root(spark, scratch_dir, card, [])
    assert Q.total_amount_by_method(spark, root).first().totalAmount == 1.8e32
    assert sorted(r.runningTotal for r in Q.running_total_by_method(spark, root).collect()) == [9e31, 1.8e32, 1.8e32]
    assert Q.total_amount_by_method_cents(spark, root).first().totalAmount is None
    assert {r.seq: r.priorAmount for r in RQ.payer_velocity(spark, root).collect()} == {0: 0.0, 1: 9e31, 2: 1.8e32}
    assert RQ.overcount_by_method(spark, root).first().reportedTotal == Decimal("180000000000000000000000000000002.50")
