import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from payrail.llm import language_model
from payrail.llm.language_model import Seating, score_documents, score_words, word_counts
from payrail.llm.pitman_yor import BITS, Contexts, Spelling, seat, spell
from tests.llm.texts import documents, odd_texts


def tokens(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")] + [None]


@pytest.mark.parametrize("head", [5, 300_000])
def test_base_scores_equal_brute_force(spark, head):
    docs = documents(spark, odd_texts(), extra="n")
    learned = F.col("doc_id") % 4 != 0
    rows = docs.select("doc_id", "text").collect()
    counts = Counter(t for r in rows if r.doc_id % 4 for t in tokens(r.text))
    total, distinct = sum(counts.values()), len(counts)
    found = {r.doc_id: r for r in score_documents(docs, learned, head=head).collect()}
    assert len(found) == len(rows)
    for r in rows:
        own, got = tokens(r.text), found[r.doc_id]
        assert (got.n_tokens, got.n_known, got.train_tokens) == (len(own), sum(t in counts for t in own), total)
        assert got.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in own))
        assert -math.inf < got.score < 0


def test_probabilities_after_any_words_add_up_to_one():
    """Every word of a small vocabulary after every pair of words, a third of them never seen."""
    rng, size = np.random.default_rng(3), 12
    numbers = np.arange(size)
    codes = (numbers[:, None, None] << 2 * BITS | numbers[:, None] << BITS | numbers).ravel()
    customers = rng.poisson(rng.choice([0, 0.3, 5], len(codes)))
    root = rng.dirichlet(np.ones(size))
    contexts = Contexts(codes, customers, root)
    for number in range(3):
        contexts.sweep(number)
        assert contexts.chances().reshape(-1, size).sum(axis=1) == pytest.approx(1)
        assert ((contexts.two.tables > 0) == (customers > 0)).all() and (contexts.two.tables <= customers).all()
        assert contexts.tables(size).sum() == contexts.one.tables.sum()


def test_known_words_leave_room_for_new_ones(spark):
    counts = word_counts(documents(spark, odd_texts()), F.lit(True))
    assert 0.5 < sum(10**w.log_p for w in score_words(counts, 3).collect()) < 1


def test_scores_do_not_depend_on_partitions(spark, monkeypatch):
    """Also with small buckets, so that frequent words are split."""
    monkeypatch.setattr(language_model, "BUCKET", 3000)
    docs, learned = documents(spark, odd_texts()), F.col("doc_id") % 4 != 0
    one, other = ({r.doc_id: r.score for r in score_documents(docs.repartition(n), learned, head=12).collect()} for n in (2, 7))
    assert one == pytest.approx(other, rel=1e-9)


def test_frequent_words_learn_from_all_documents(spark, monkeypatch):
    """In made-up texts one word follows a very frequent one, after ever new words."""
    docs = spark.createDataFrame([(i, " ".join(f"w{i}x{j} often {'this' if j % 8 else f'v{i}x{j}'}" for j in range(20))) for i in range(150)], "doc_id long, text string")
    total = lambda: score_documents(docs, F.col("doc_id") < 140, head=12).where("doc_id >= 140").agg(F.sum("score")).first()[0]
    whole = total()
    monkeypatch.setattr(language_model, "BUCKET", 20)
    assert total() == pytest.approx(whole, rel=0.02)


def test_more_frequent_words_do_not_send_more_rows():
    """The words after each frequent word are added up where they are seated."""
    size, rng = 300, np.random.default_rng(4)
    base = rng.dirichlet(np.ones(size))
    packed = [Seating._pack(pa.table({"code": before << BITS | np.arange(size), "n": rng.integers(1, 9, size)})) for before in range(20)]
    found = lambda tables: pa.Table.from_batches(Seating._seat_pairs(iter(pa.concat_tables(tables).to_batches()), base))
    alone = [found([table]) for table in packed]
    together = found(packed)
    assert together.num_rows == alone[0].num_rows
    sums = [table["tables"].combine_chunks().flatten().to_numpy() for table in [together, *alone]]
    assert (sums[0] == sum(sums[1:])).all() and sums[0][:size].min() >= 20


def test_two_words_before_decide(spark):
    """In made-up texts the third word follows from the two before it, not from one."""
    docs = spark.createDataFrame([(i, " ".join(f"{a} {b} {'same' if a == b else 'other'}" for a, b in
                                               np.random.default_rng(i).choice(["x", "y"], (60, 2)))) for i in range(60)], "doc_id long, text string")
    changed = docs.where("doc_id = 0").selectExpr("100L", "translate(text, 'xy', 'yy')")
    wrong = docs.where("doc_id = 0").selectExpr("101L", "replace(replace(replace(text, 'same', '-'), 'other', 'same'), '-', 'other')")
    score = {r.doc_id: r.score for r in score_documents(docs.union(changed).union(wrong), F.col("doc_id").between(1, 99)).collect()}
    assert score[0] > score[101] + 60
    assert score[0] > -60 * 2 * math.log10(2) - 15


def test_null_and_repeated_keys(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "c"), (1, "a b"), (1, "a b"), (1, "a b c d")], "doc_id long, text string")
    found = score_documents(docs, F.lit(True)).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in found) == [(0, 2), (0, 3), (1, 3), (1, 3), (1, 5)]


@pytest.mark.parametrize("head", [3, 300_000])
def test_the_order_of_words_matters(spark, head):
    line = "one two three four five six seven eight nine ten "
    mixed = " ".join(sorted(line.split() * 5))
    docs = spark.createDataFrame([*[(i, line * 5) for i in range(20)], (100, line * 5), (101, mixed)], "doc_id long, text string")
    score = {r.doc_id: r.score for r in score_documents(docs, F.col("doc_id") < 100, head=head).collect()}
    assert score[100] > score[101] + 20


def test_spelling_is_a_distribution_and_knows_its_words():
    codes, starts = spell([b"", b"the", b"then", "é".encode()])
    assert starts.tolist() == [0, 1, 5, 10] and len(codes) == 13
    used, n = np.unique(codes, return_counts=True)
    chance = 10.0 ** Spelling(used, n * 50, 1).log10.reshape(-1, 256)
    assert np.allclose(chance.sum(axis=1), 1, atol=1e-4)
    assert chance.reshape(-1)[codes].min() > 0.2


def test_tables_follow_the_seating_one_by_one():
    rng, customers, weight, cut = np.random.default_rng(2), 60, 1.5, 0.4
    plain = []
    for _ in range(3000):
        tables = 1
        for seated in range(1, customers):
            tables += rng.random() < weight / (weight + seated - cut * tables)
        plain.append(tables)
    drawn = seat(np.full(3000, customers), np.full(3000, weight), cut, np.arange(3000), 0)
    assert np.mean(drawn) == pytest.approx(np.mean(plain), rel=0.08)
    assert seat(np.array([0, 1]), np.ones(2), cut, np.arange(2), 0).tolist() == [0, 1]


def test_no_documents(spark):
    docs = documents(spark, ["a b", "a"])
    assert score_documents(docs.limit(0), F.lit(True)).count() == 0
    assert {(r.n_known, r.train_tokens) for r in score_documents(docs, F.lit(False)).collect()} == {(0, 0)}
