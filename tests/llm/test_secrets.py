"""All credentials here are made up for the tests."""

import random
import re

from payrail.llm.secrets import BASE, KINDS, find_secrets, span_text
from pyspark.sql import functions as F
from tests.llm.texts import documents, odd_texts

PATTERNS = {
    "assign": (r"""(?:(?i:(?:password|passwd|secret|token|api_?key)))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]+)", 16),
}


def by_brute_force(text):
    found = []
    for kind, (pattern, least) in PATTERNS.items():
        found += [(m.start(), BASE.index(kind), m.end()) for m in re.finditer(pattern, text or "") if len(m[1]) >= least]
    return ",".join(f"{BASE[k]}:{a}:{b}" for a, k, b in sorted(found))


def test_base_spans_equal_brute_force(spark):
    rng = random.Random(2)
    parts = ["password", "Secret", "token", "API_KEY", "apikey", "=", ":", " ", "  ", '"', "'", "ab12cd34ef56", "short",
             "AKIA", "AKIAABCDEFGHIJ12345", "0123456789abcdef", "deadbeef", "é😀", "\n", "x.y/z+1-2_3=4", "ABC"]
    texts = odd_texts() + ["".join(rng.choices(parts, k=rng.randrange(1, 40))) for _ in range(400)]
    docs = documents(spark, texts, extra="value")
    found = {r.doc_id: r.spans for r in find_secrets(docs).select("doc_id", span_text(F.col("found"), 3).alias("spans")).collect()}
    assert found == {r.doc_id: by_brute_force(r.text) for r in docs.collect()}


def test_ownership_separates_examples_from_live_values(spark):
    example, live = "Zx8" * 10, "Qw7" * 10
    rows = [(i, f"owner{i}", f"see {example} here") for i in range(20)]
    rows += [(100 + i, "one", f"mine {live} é {live}") for i in range(5)] + [(200, None, f"token={live}"), (201, "a", "A" * 40)]
    copied = "Jk4" * 10
    rows += [(300 + i, "one", f"sample {copied}") for i in range(40)] + [(400, "one", f"token={copied}")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = {r.doc_id: r.found for r in find_secrets(docs).collect()}
    assert all(found[i] == [] for i in range(20))
    assert all([(m.start, m.kind, m.end) for m in found[100 + i]] == [(5, 3, 35), (38, 3, 68)] for i in range(5))
    assert [KINDS[m.kind][0] for m in found[200]] == ["assign"] and found[200][0].live
    assert found[201] == []
    assert all(found[300 + i] == [] for i in range(40))  # copied widely by one owner
    assert [m.live for m in found[400]] == [False]
    assert find_secrets(docs.limit(0)).count() == 0
