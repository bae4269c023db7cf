import random

import xxhash

from payrail.llm.simhash import fingerprint_links, near_duplicate_groups
from payrail.operators.graph import components
from tests.llm.texts import documents, odd_texts


def plain_fingerprint(text):
    words = bytes(c + 32 if 65 <= c <= 90 else c for c in (text or "").encode()).split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(values, max_bits):
    """Smallest key reachable over links, for {key: fingerprint}."""
    label = {k: k for k in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if label[a] < label[b] and (values[a] ^ values[b]).bit_count() <= max_bits:
                    label[b], changed = label[a], True
    return label


def test_groups_equal_brute_force(spark):
    docs = documents(spark, odd_texts(), extra="fp")
    expected = {r.doc_id: plain_fingerprint(r.text) for r in docs.collect()}
    labels = groups(expected, 2)
    found = {r.doc_id: r for r in near_duplicate_groups(docs).collect()}
    assert {k: r.fingerprint for k, r in found.items()} == {k: f"{v:016x}" for k, v in expected.items()}
    assert {k: r.component_id for k, r in found.items()} == labels


def test_links_connect_all_near_fingerprints(spark):
    rng = random.Random(5)
    values = {0, 2**64 - 1, 2**63}
    for _ in range(40):
        one = rng.getrandbits(64)
        for _ in range(rng.randrange(1, 8)):
            values.add(one)
            one ^= 1 << rng.randrange(64) | 1 << rng.randrange(64) | (1 << rng.randrange(64)) * rng.randrange(2)
    signed = {v - (v >> 63 << 64): v for v in values}
    expected = groups(signed, 2)
    rows = spark.createDataFrame([(v,) for v in signed], "fp long")
    for largest in (100_000, 1):  # the finer buckets must find the same
        found = {r.node: r.label for r in components(fingerprint_links(rows, 2, largest)).collect()}
        assert {v: found.get(v, v) for v in signed} == expected


def test_no_documents(spark):
    assert near_duplicate_groups(documents(spark, ["a"]).limit(0)).count() == 0
