"""Toxicity from two language models, one of toxic and one of ordinary texts.

Both are Kneser-Ney models of words.  A word's class count is the number of the class's
documents that hold it, so a text that repeats itself counts once.  What is discounted
from rare words goes to word stems (the first ``STEM`` bytes), in proportion to the
number of different words that the class has with a stem, and from there to the same
counts over both classes.  Those shared counts keep a rare expression that only one of
the classes happened to use from looking like evidence, and stems catch its variants.

A long text can be toxic in one place or a little everywhere, so the two log-likelihoods
are compared over passages of 1, 2, 4 and more words, up to the whole text.  Long passages
have a limit of their own, and count only if that finds half of what the short ones miss.
Their difference is divided by the root of the
passage's length, by which chance differences grow, and the worst passage counts.

The models are fitted on a bounded sample of labelled documents
(``labelled_sample``), in two halves; each half is also scored by the other's models to
find the cut that becomes a score of 0.5.

Cases: a null or empty text has no passage and gets the score of a difference of 0;
without labels every text does.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame

from payrail.llm.common import LOWER, best_cut, centred, labelled_sample, map_texts

SHORT = 8
STEM = 9
#: Everything but letters, digits and characters beyond ASCII separates words.
TO_WORDS = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in LOWER)


def smoothed(counts: np.ndarray, below: np.ndarray) -> np.ndarray:
    """Probabilities from counts less the Kneser-Ney discounts (for 1, 2 and 3 or more);
    the discounted mass is spread by the distribution ``below``."""
    n1, n2, n3, n4 = (max(float((counts == i).sum()), 1.0) for i in (1, 2, 3, 4))
    rate = n1 / (n1 + 2 * n2)
    steps = [0, 1 - 2 * rate * n2 / n1, 2 - 3 * rate * n3 / n2, 3 - 4 * rate * n4 / n3]
    kept = counts - np.clip(steps, [0, 0.5, 0.75, 1], [0, 1, 2, 3])[np.minimum(counts, 3)]
    total = max(counts.sum(), 1)
    return (kept + max(total - kept.sum(), 0.5) * below) / total


class ClassModels:
    """Toxic minus ordinary log-likelihood of words (``words``) and, for unknown words,
    of their stems (``stems``)."""

    def __init__(self, sample: list[tuple[bytes, int]]):
        held: tuple[Counter, Counter] = Counter(), Counter()
        for text, label in sample:
            held[label].update(set(text.translate(TO_WORDS).split()))
        words = list(held[0] | held[1])
        stems = {stem: i for i, stem in enumerate(dict.fromkeys(w[:STEM] for w in words))}
        stem = np.array([stems[w[:STEM]] for w in words], np.int64)
        counts = [np.array([h[w] for w in words], np.int64) for h in held]
        kinds = [np.bincount(stem[c > 0], minlength=len(stems)) for c in counts]
        shared = (kinds[0] + kinds[1]) / max(sum(map(np.sum, kinds)), 1)
        every = counts[0] + counts[1]
        within = every / np.bincount(stem, every, len(stems))[stem]
        by_stem = [smoothed(k, shared) for k in kinds]
        by_word = [smoothed(c, p[stem] * within) for c, p in zip(counts, by_stem)]
        self.words = dict(zip(words, (np.log(by_word[1]) - np.log(by_word[0])).tolist()))
        self.stems = dict(zip(stems, (np.log(by_stem[1]) - np.log(by_stem[0])).tolist()))

    def differences(self, text: bytes) -> np.ndarray:
        """Toxic minus ordinary log-likelihood of every word; 0 for one of an unknown stem."""
        known = self.words.get
        return np.array([d if (d := known(w)) is not None else self.stems.get(w[:STEM], 0.0)
                         for w in text.translate(TO_WORDS).split()])

    def worst_passages(self, text: bytes) -> tuple[float, float]:
        """The largest difference of any passage, divided by the root of its length: of
        short and of longer ones."""
        total = np.concatenate(([0.0], np.cumsum(self.differences(text))))
        words = len(total) - 1
        lengths = {*(1 << i for i in range(words.bit_length())), words} - {0}
        worst = {n: float((total[n:] - total[:-n]).max()) / n**0.5 for n in lengths}
        return (max((v for n, v in worst.items() if n <= SHORT), default=0.0),
                max((v for n, v in worst.items() if n > SHORT), default=0.0))


def toxic_share(difference: np.ndarray) -> np.ndarray:
    """A normalised difference as a value from 0 to 1."""
    return 0.5 * (1 + np.tanh(difference / 4))


def fit(sample: list[tuple[bytes, int]]) -> tuple[ClassModels, float, float]:
    """The models, and the limits of short and of longer passages."""
    halves = [(ClassModels(sample[1::2]), sample[::2]), (ClassModels(sample[::2]), sample[1::2])]
    scored = [(*model.worst_passages(text), label) for model, rest in halves for text, label in rest]
    short, long, labels = np.array(scored).reshape(-1, 3).T
    short, long = toxic_share(short), toxic_share(long)
    cut = best_cut(short, labels)
    long, missed = long[short < cut], labels[short < cut]
    long_cut = best_cut(long, missed)
    found = missed[long >= long_cut]
    if found.sum() - (1 - found).sum() < max(missed.sum() / 2, 1) or long_cut == 1:
        long_cut = np.inf  # no longer passage counts
    return ClassModels(sample), cut, long_cut


def score_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", key: str = "doc_id",
                   sample: int = 4000) -> DataFrame:
    """``key`` and score (0 to 1, higher is more toxic) for every document.

    ``labels`` are the rows to learn from, at most ``sample`` of them."""
    model, *cuts = fit(labelled_sample(docs, labels, label, key, sample))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: list[bytes]) -> dict[str, np.ndarray]:
        worst = toxic_share(np.array([shared.value.worst_passages(t) for t in texts]).reshape(-1, 2))
        return {"score": np.maximum(*[centred(values, cut) for values, cut in zip(worst.T, cuts)])}

    return map_texts(docs.select(key, "text"), "score double", score)
