import random
import re

import numpy as np
from pyspark.sql import functions as F

from payrail.llm.decontaminate import Windows, cut_spans, find_benchmark_passages, search_texts
from payrail.llm.fm_index import FMIndex
from tests.llm.texts import documents, odd_texts, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_brute_force(text, items, window):
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        theirs = words(passage)
        for i in range(max(1, len(theirs) - window + 1) if theirs else 0):
            part = theirs[i:i + window]
            for at in range(len(own) - len(part) + 1):
                if own[at:at + len(part)] == part:
                    hit.update(range(at, at + len(part)))
                    found |= {item} - {None}
    return len(own), len(hit), sorted(found)


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(3)
    text = np.append(rng.integers(0, 5, 3000), 0)
    index = FMIndex(text)
    patterns = np.array([[1, 2, 3], [4, 4, 4], [2, 1, 2], [9, 1, 1]])
    low, high = index.search(patterns)
    for pattern, a, b in zip(patterns, low, high):
        expected = [i for i in range(len(text)) if text[i:i + 3].tolist() == pattern.tolist()]
        assert sorted(index.locate(np.arange(a, b))) == expected


def planted():
    rng = random.Random(9)
    items = [("b", prose(rng, 30)), ("a", prose(rng, 14)), ("c", "Paper glass"), (None, prose(rng, 12)),
             ("d", None), ("e", "..."), ("a", "straße niño 42")]
    texts = odd_texts()
    texts += [f"{prose(rng, 20)} {items[0][1].upper()} {prose(rng, 5)}", items[1][1], " ".join(items[3][1].split()[1:]),
              items[0][1] + items[0][1], f"x{items[1][1]}", items[3][1]]
    return texts, items


def test_findings_equal_brute_force(spark):
    texts, items = planted()
    docs = documents(spark, texts, extra="n_hit")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    expected = {r.doc_id: by_brute_force(r.text, items, 10) for r in docs.where("length(text) < 5000 or text is null").collect()}
    for block_chars in (10**9, 100):  # in one block and in several
        found = {r.doc_id: (r.n_words, r.n_hit, sorted(r["items"]))
                 for r in find_benchmark_passages(docs, benchmark, block_chars=block_chars).collect()}
        assert len(found) == len(texts)
        assert {k: found[k] for k in expected} == expected


def test_cut_text_holds_no_window(spark):
    texts, items = planted()
    docs = documents(spark, texts)
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = find_benchmark_passages(docs, benchmark)
    cut = found.join(docs, "doc_id").select("text", "n_hit", "n_words", cut_spans(F.col("text"), F.col("spans")).alias("cut")).collect()
    for row in cut:
        assert len(words(row.cut)) == row.n_words - row.n_hit
        if not row.n_hit:
            assert row.cut == row.text


def test_no_documents_and_no_benchmark(spark):
    docs = documents(spark, ["some words here"])
    benchmark = spark.createDataFrame([("a", "some words")], "item_id string, text string")
    assert find_benchmark_passages(docs.limit(0), benchmark).count() == 0
    assert find_benchmark_passages(docs, benchmark.limit(0)).first().n_hit == 0


def test_shards_do_not_change_findings(monkeypatch):
    texts, items = planted()
    windows = Windows([(i, (t or "").encode()) for i, t in items], 10)
    data = [(t or "").encode() for t in texts]
    whole = search_texts(data, windows)
    monkeypatch.setattr("payrail.llm.decontaminate.SHARD_WORDS", 50)
    parts = search_texts(data, windows)
    assert whole["items"] == parts["items"] and whole["spans"] == parts["spans"]
