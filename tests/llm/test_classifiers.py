"""The insults and junk here are made up for the tests."""

import random

import numpy as np
from pyspark.sql import functions as F

from payrail.llm.common import best_cut, centred
from payrail.llm.line_quality import Lines, messages, score_quality, sigmoid
from payrail.llm.toxicity import score_toxicity
from tests.llm.texts import documents, odd_texts, prose


def labelled(spark, kinds, rows=240, seed=3):
    """Documents of two kinds in turn, labelled; the last third is held out."""
    rng = random.Random(seed)
    docs = spark.createDataFrame([(i, kinds[i % 2](rng)) for i in range(rows)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("label"))
    return docs, labels.where(F.col("doc_id") < rows * 2 // 3), rows * 2 // 3


def accuracy(scored, first):
    held = [r for r in scored.collect() if r.doc_id >= first]
    assert held and all(0 <= r.score <= 1 for r in held)
    return np.mean([(r.score >= 0.5) == (r.doc_id % 2 == 1) for r in held])


def junk(rng):
    return prose(rng, 12) + "\n" + "\n".join(" | ".join(["Home", "Login", "###", "Next >"] * rng.randrange(1, 5)) for _ in range(9))


def test_quality_of_held_out_documents(spark):
    docs, labels, first = labelled(spark, (junk, lambda rng: prose(rng, 90)))
    assert accuracy(score_quality(docs, labels, "label"), first) >= 0.95


def insulting(rng):
    words = prose(rng, 80).split(" ")
    for _ in range(3):
        words[rng.randrange(len(words))] = rng.choice(["nitwit", "dimwit", "blockhead"])
    return " ".join(words)


def test_toxicity_of_held_out_documents(spark):
    docs, labels, first = labelled(spark, (lambda rng: prose(rng, 80), insulting))
    assert accuracy(score_toxicity(docs, labels, "label"), first) >= 0.95


def test_odd_documents_get_a_score(spark):
    docs = documents(spark, odd_texts(), extra="score")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("quality"), F.lit(None).cast("int").alias("toxic"))
    for scored in (score_quality(docs, labels), score_quality(docs, labels.limit(0)),
                   score_toxicity(docs, labels), score_toxicity(docs, labels, "quality")):
        rows = scored.collect()
        assert len(rows) == len(odd_texts()) and all(0 <= r.score <= 1 for r in rows)
    assert score_quality(docs.limit(0), labels).count() == score_toxicity(docs.limit(0), labels).count() == 0


def test_line_marginals_equal_enumeration():
    rng = np.random.default_rng(1)
    count = np.array([4, 1, 3])
    lines = Lines(rng.normal(size=(8, 3)), np.ones(8), np.cumsum(count) - count, count)
    weights, stay = rng.normal(size=3), 0.7
    good = sigmoid(sum(messages(lines, weights, stay)))
    own = lines.features @ weights
    for first, n in zip(lines.first, count):
        chance = np.zeros(n)
        total = 0.0
        for path in np.ndindex(*[2] * n):
            path = np.array(path)
            worth = np.exp(path @ own[first:first + n] + stay * (path[1:] == path[:-1]).sum())
            total, chance = total + worth, chance + worth * path
        assert np.allclose(good[first:first + n], chance / total)


def test_cut_and_centre():
    assert best_cut(np.array([0.1, 0.2, 0.8, 0.9]), np.array([0, 0, 1, 1])) == 0.5
    assert best_cut(np.array([0.3, 0.3]), np.array([1, 1])) == 0.5
    assert np.allclose(centred(np.array([0.0, 0.1, 0.2, 0.6, 1.0]), 0.2), [0, 0.25, 0.5, 0.75, 1])


def test_spread_toxicity_is_found(spark):
    """Made-up texts of 200 words, a few more of them from the toxic half in toxic ones."""
    rng = random.Random(3)
    words = [f"{a}{b}word" for a in "bcdfghjklm" for b in "aeiou"]

    def text(toxic):
        return " ".join(rng.choice(words[:25] if rng.random() < (0.62 if toxic else 0.38) else words[25:]) for _ in range(200))

    rows = [(i, text(i % 2), i % 2) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = score_toxicity(table.drop("toxic"), table.where("doc_id < 400").select("doc_id", "toxic")).collect()
    held_out = [r for r in scores if r.doc_id >= 400]
    assert sum((r.score >= 0.5) == (r.doc_id % 2 == 1) for r in held_out) > 0.85 * len(held_out)
