import random

import payrail.llm.periodic_runs as periodic
from payrail.llm.periodic_runs import periodic_runs, run_digests
from tests.llm.texts import documents, odd_texts


def by_brute_force(words, min_length=12):
    """Stretches of equal words one period apart, the smallest period of each."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                if i + period - start >= max(min_length, 2 * period):
                    found.setdefault((start, i + period - start), period)
                start = i + 1
    runs = sorted((start, length, period) for (start, length), period in found.items())
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return runs, " ".join(w for i, w in enumerate(words) if i not in gone)


def words_of(text):
    return [w.decode() for w in (text or "").encode().split()]


def check(spark, texts, **options):
    docs = documents(spark, texts, extra="runs")
    found = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs, **options).collect()}
    assert found == {r.doc_id: by_brute_force(words_of(r.text), **options) for r in docs.collect()}


def repetitive_texts():
    rng = random.Random(5)
    texts = []
    for _ in range(150):
        phrases = [" ".join(rng.choices("abc", k=rng.randrange(1, 9))) + " " for _ in range(4)]
        texts.append("".join(rng.choice(phrases) * rng.randrange(1, 7) for _ in range(6)))
    return texts


def test_equals_brute_force(spark):
    texts = [t if t is None or len(t) < 10_000 else t[:10_000] for t in odd_texts()]
    check(spark, texts + repetitive_texts() + ["a " * 700, "a b a " * 300 + "x"])


def test_short_runs_and_single_documents(spark, monkeypatch):
    monkeypatch.setattr(periodic, "WORDS_AT_ONCE", 1)
    check(spark, repetitive_texts(), min_length=2)


def test_longest_run_and_ties(spark):
    docs = documents(spark, ["x " + "a b c " * 5 + "y " + "d e f " * 5, "no repeats here"])
    first, none = sorted(run_digests(periodic_runs(docs)).collect(), key=lambda r: r.doc_id)
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (2, 1, 15, 3, 5000)
    assert (none.n_runs, none.start, none.length, none.period, none.exponent_milli) == (0, None, None, None, None)


def test_no_documents(spark):
    assert periodic_runs(documents(spark, ["a"]).limit(0)).count() == 0
