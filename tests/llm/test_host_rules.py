import re
from collections import Counter

from payrail.llm.host_rules import apply_host_rules
from tests.llm.texts import documents, odd_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_brute_force(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    count = Counter(windows)
    inside = {j for i, w in enumerate(windows) if count[w] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


def test_measures_equal_brute_force(spark):
    loop = "one two three four five six seven eight nine ten\n"
    texts = odd_texts() + [loop * 5, loop + "and then " + loop, loop.replace(" ", " # <b>| ") * 2, "a " * 8, "a " * 9]
    docs = documents(spark, texts, extra="rate")
    rows = {r.doc_id: r for r in apply_host_rules(docs, "source").collect()}
    assert len(rows) == len(texts)
    for r in docs.collect():
        got, expected = rows[r.doc_id], by_brute_force(r.text)
        assert (got.n_words, got.word_chars, got.n_symbols, got.n_dup_lines, got.n_repeat_words) == expected
        assert got.base_failed == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])
        assert not (got.kept and got.base_failed)


def test_host_verdicts_are_shrunk(spark):
    good, bad = " ".join(f"w{i}" for i in range(30)), "too short"
    rows = [("junk.example", bad)] * 95 + [("junk.example", good)] * 5 + [("fine.example", good)] * 200
    rows += [(f"site{i}.example", good) for i in range(50)] + [("once.example", bad), (None, good)]
    docs = spark.createDataFrame([(i, host, text) for i, (host, text) in enumerate(rows)], "doc_id long, host string, text string")
    out = apply_host_rules(docs, "host").join(docs, "doc_id").collect()
    assert not any(r.kept for r in out if r.host == "junk.example")
    assert all(r.kept for r in out if r.text == good and r.host != "junk.example")
    assert next(r.host_rate for r in out if r.host == "once.example") < 1


def test_symbols_lines_and_unusual_hosts_count(spark):
    good = " ".join(f"w{i}" for i in range(30))
    symbols, lines = good + " ####", "\n".join([f"line {i}" for i in range(12)] + [f"line {i * 2}" for i in range(6)])  # a third of the lines are repeated
    rows = [(f"site{i % 20}", "a b" if i % 200 < 20 else good) for i in range(4000)]
    rows += [("site1", symbols), ("site1", lines)] + [("poor", symbols)] * 80 + [("poor", good)] * 120
    docs = spark.createDataFrame([(i, host, text) for i, (host, text) in enumerate(rows)], "doc_id long, host string, text string")
    out = apply_host_rules(docs, "host").join(docs, "doc_id").collect()
    assert not any(r.base_failed or r.kept for r in out if r.text in (symbols, lines))
    assert all(r.kept == (r.host != "poor") for r in out if r.text == good)


def test_a_poor_host_stands_out_among_many_tiny_ones(spark):
    good, bad = " ".join(f"w{i}" for i in range(30)), "too short"
    rows = [(f"site{i}", bad if i % 10 == 0 else good) for i in range(2000)] + [("poor", bad)] * 120 + [("poor", good)] * 80
    docs = spark.createDataFrame([(i, host, text) for i, (host, text) in enumerate(rows)], "doc_id long, host string, text string")
    out = apply_host_rules(docs, "host").join(docs, "doc_id").collect()
    assert all(r.kept == (r.host != "poor") for r in out if r.text == good)


def test_no_documents(spark):
    assert apply_host_rules(documents(spark, ["a"]).limit(0), "source").count() == 0
