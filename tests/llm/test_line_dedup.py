import random
import re
from collections import defaultdict

import payrail.llm.line_dedup as line_dedup
from payrail.llm.line_dedup import drop_repeated_lines
from tests.llm.texts import documents, odd_texts


def key_of(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "", line))


def by_brute_force(rows):
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders[key_of(line)].add(doc)
    out = {}
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key_of(x)) < 10 or min(holders[key_of(x)]) == doc]
        out[doc] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def mixed_texts():
    rng = random.Random(4)
    lines = [f"shared line number {i}" for i in range(30)] + ["short", "ÄÖÜäöüßéèê", "123456789", "  Shared LINE number 3\t"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(1, 12))) for _ in range(60)]
    return odd_texts() + texts + ["\n".join(f"own line {i} of one long text" for i in range(5000))]


def check(spark, texts):
    docs = documents(spark, texts, extra="numbers")
    found = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_text) for r in drop_repeated_lines(docs).collect()}
    assert found == by_brute_force([(r.doc_id, r.text) for r in docs.collect()])


def test_equals_brute_force(spark):
    check(spark, mixed_texts())


def test_full_filter_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "MAX_BITS", 512)  # nearly every line becomes a suspect
    check(spark, mixed_texts())


def test_no_documents(spark):
    assert drop_repeated_lines(documents(spark, ["a"]).limit(0)).count() == 0
