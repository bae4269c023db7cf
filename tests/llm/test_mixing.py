from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from payrail.llm.mixing import Mix, draw_slots, mix_sources, source_targets
from tests.llm.texts import documents, odd_texts


def expected_targets(sizes, share=1.5, passes=2):
    """Share out by weight, cap, and share the excess again until nothing exceeds."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    total, capped = share * sum(sizes.values()), set()
    while True:
        free = {s for s in names if s not in capped}
        rest = total - sum(passes * sizes[s] for s in capped)
        target = {s: passes * sizes[s] if s in capped else rest * weight[s] / sum(weight[f] for f in free) for s in names}
        above = {s for s in free if target[s] > passes * sizes[s]}
        if not above:
            return target
        capped |= above


def test_targets_equal_repeated_resharing(spark):
    for sizes in ({"a": 100, "b": 5000, "c": 10, None: 700, "É": 900, "z": 0}, {"x": 10, "y": 10}, {"one": 7}):
        totals = spark.createDataFrame([*sizes.items()], "source string, source_size long")
        found = {r.source: r.target for r in source_targets(totals, (3, 1, 2), 1.5, 2).collect()}
        assert found == pytest.approx(expected_targets(sizes))


def test_mix_comes_near_its_targets(spark):
    rows = [(i, ("big" if i % 3 else f"s{i % 4}") if i % 50 else None, "w " * (i % 97)) for i in range(3000)]
    rows += [(5000, "big", "long " * 30_000), (5001, "s1", None), (5002, "s2", "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").selectExpr("*", "1 as number", "2 as size")
    first, again = (sorted(map(tuple, Mix(docs.repartition(n)).taken().collect())) for n in (3, 7))
    assert first == again and len(first) == len(rows)
    source = {r[0]: r[1] for r in rows}
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for doc, words, source_size, wanted, got in first:
        assert words == len((rows[doc][2] if doc < 3000 else {5000: "w " * 30_000}.get(doc, "")).split())
        assert got <= 2 * words
        size[source[doc]] += words
        taken[source[doc]] += got
        target[source[doc]] = wanted
    assert target == pytest.approx(expected_targets(size))
    for name in size:
        assert abs(taken[name] - target[name]) <= 0.02 * target[name] + 2 * 256


def test_slots_use_every_block_before_any_again(spark):
    targets = spark.createDataFrame([(0, 40_000, 60_000.0), (1, 9_000, 18_000.0)], "number long, source_size long, target double")
    uses = draw_slots(targets, 10, 500, 2, 7).groupBy("number", "block").count().groupBy("number").agg(
        F.min("count").alias("least"), F.max("count").alias("most"), F.count("*").alias("blocks")).collect()
    assert {r.number: (r.least, r.most, r.blocks) for r in uses}[0] == (1, 2, 4000)
    assert {r.number: r.most for r in uses}[1] == 2


def test_the_mix_holds_the_blocks_texts(spark):
    texts = {i: " ".join(f"{i}:{n}" for n in range(i * 37 % 90)) + " \n" for i in range(60)} | {100: "\t" + "\n".join(f"100:{n}" for n in range(900))}
    docs = spark.createDataFrame([(i, "small" if i % 9 == 0 else "big", t) for i, t in texts.items()], "doc_id long, source string, text string")
    slots = defaultdict(list)
    for r in mix_sources(docs, block=16, shard_slots=50).collect():
        assert r.text in texts[r.doc_id] and r.source == ("small" if r.doc_id % 9 == 0 else "big")
        slots[r.shard, r.slot].append((r.position, r.source, r.text))
    assert len({shard for shard, _ in slots}) > 2 and all(0 <= slot < 50 for _, slot in slots)
    uses = Counter()
    for parts in slots.values():
        parts.sort()
        assert len({source for _, source, _ in parts}) == 1
        sizes = [len(text.split()) for *_, text in parts]
        assert [p for p, *_ in parts] == [sum(sizes[:i]) for i in range(len(sizes))] and sum(sizes) <= 16
        uses.update(word for *_, text in parts for word in text.split())
    assert max(uses.values()) == 2 and min(uses[w] for i, t in texts.items() if i % 9 for w in t.split()) >= 1


def test_null_and_repeated_keys_are_documents_of_their_own(spark):
    rows = [(None, "a", "x " * 500), (None, "b", "y " * 300), (7, "a", "z " * 400), (7, "a", "z " * 400), (7, "a", "u " * 100), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = Mix(docs).taken().collect()
    assert sorted((r.key or 0, r.size) for r in found) == [(0, 0), (0, 300), (0, 500), (7, 100), (7, 400), (7, 400)]
    assert all(r.taken <= 2 * r.size for r in found)
    assert sum(r.taken for r in found) == sum(len(r.text.split()) for r in mix_sources(docs).collect()) > 0


def test_odd_documents(spark):
    docs = documents(spark, odd_texts(), extra="start")
    assert Mix(docs).taken().count() == len(odd_texts())
    assert mix_sources(docs.limit(0)).count() == Mix(docs.limit(0)).taken().count() == 0
    assert {r.taken for r in Mix(documents(spark, [None, ""])).taken().collect()} == {0}
