import random
import re
from collections import Counter

from payrail.llm.spelling import spelling_variants
from tests.llm.texts import documents, odd_texts


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def by_brute_force(texts, min_chars, min_count, ratio):
    lower = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    n = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", lower(t)) if len(w) >= min_chars)
    n = {w: count for w, count in n.items() if count >= min_count}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    best = {w: min(vs, key=lambda v: (-n[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if n[v] >= ratio * n[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {w: (form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


def check(spark, texts, min_chars=7, min_count=2, ratio=10):
    found = spelling_variants(documents(spark, texts, extra="word"), min_chars=min_chars, min_count=min_count, ratio=ratio)
    rows = found.collect()
    assert len(rows) == len({r.word for r in rows})
    assert {r.word: tuple(r)[1:] for r in rows} == {
        w: (form, root, n, near, form_n) for w, (form, root, n, near, form_n) in
        by_brute_force(texts, min_chars, min_count, ratio).items()}


def misspelt_texts():
    """Made-up words with misspellings of misspellings, each rarer than the last."""
    rng = random.Random(6)
    texts = []
    for _ in range(30):
        word = "".join(rng.choices("abcdé", k=rng.randrange(6, 14)))
        for count in (60, 12, 4, 2, 2):
            texts += [f"{word} 1{word.upper()}"] * (count // 2)
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "a", "ñb"]) + word[at + rng.randrange(2):]
    return texts


def test_equals_brute_force(spark):
    check(spark, odd_texts() + misspelt_texts())
    check(spark, odd_texts() + misspelt_texts(), ratio=2)


def test_large_groups_are_divided(spark, monkeypatch):
    monkeypatch.setattr("payrail.llm.spelling.MAX_GROUP", 30)
    monkeypatch.setattr("payrail.llm.spelling.CELLS", 50)
    rng = random.Random(7)
    texts = [" ".join("".join(rng.choices("ab", k=rng.randrange(1, 8))) for _ in range(40)) for _ in range(40)]
    check(spark, texts, min_chars=1, min_count=1, ratio=2)


def test_very_long_words(spark):
    long = "xyz" * 30_000
    check(spark, [long, long, long[:-1], long[:-1] + " plainword plainwords", "plainword plainwords"], ratio=1 + 1)


def test_no_documents(spark):
    assert spelling_variants(documents(spark, ["a"]).limit(0)).count() == 0
