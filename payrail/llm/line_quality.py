"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  Its features are shares of character classes, its length
and how much of it repeats, for the line itself and its two neighbours.  Neighbouring
lines tend to share their label.  Forward-backward gives each line's probability of
being good; the mean of these, weighted by line length, is the document's quality.
The cut between good and bad documents, found on the sample, becomes a score of 0.5.

With two labels, all messages are log-odds: a message ``z`` passes a transition as
``log((e^(z+a) + 1) / (e^z + e^a))``, where ``a`` is the weight of staying with the
same label.

The field is fitted on a bounded sample of labelled documents (``labelled_sample``),
whose lines take the label of their document.

Cases: a null or empty text is one empty line and gets the score of such a line;
without labels every score is one half.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from payrail.llm.common import best_cut, centred, labelled_sample, map_texts

CLASSES = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\v\f", b".,;:!?'\"()-",
           b"#*$%&|<>@^~=_+/\\{}[]`", bytes(range(128, 256))]
IS_CLASS = [np.isin(np.arange(256), list(c)) for c in CLASSES]


@dataclass
class Lines:
    features: np.ndarray  # one row for each line: bias, its own, the previous and the next line's
    length: np.ndarray
    first: np.ndarray  # index of each document's first line
    count: np.ndarray

    def steps(self):
        """Per line position: that line's index in every document that has it, longest first."""
        order = np.argsort(-self.count, kind="stable")
        first, count = self.first[order], self.count[order]
        alive = len(order)
        for position in range(count[0] if alive else 0):
            while count[alive - 1] <= position:
                alive -= 1
            yield first[:alive] + position


def read_lines(texts: list[bytes]) -> Lines:
    raw = np.frombuffer(b"".join(t + b"\n" for t in texts), np.uint8)
    ends = np.flatnonzero(raw == 10)
    starts = np.concatenate(([0], ends[:-1] + 1))
    length = ends - starts
    share = [np.add.reduceat(known[raw], starts, dtype=np.int32) / np.maximum(length, 1) for known in IS_CLASS]
    repeated, stale, size, count = [], [], [], np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        seen: set[bytes] = set()
        for line in text.split(b"\n"):
            repeated.append(line in seen)
            seen.add(line)
            words = line.split()
            stale.append(1 - len(set(words)) / len(words) if words else 0)
            size.append(len(line) / len(words) if words else 0)
            count[i] += 1
    own = np.stack([*share, np.log1p(length) / 5, np.log1p(size), np.array(repeated), np.array(stale)], axis=1)
    first = np.cumsum(count) - count
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[first] = 0
    after[first + count - 1] = 0
    return Lines(np.concatenate((np.ones((len(own), 1)), own, before, after), axis=1), length, first, count)


def _pass(odds: np.ndarray, stay: float) -> np.ndarray:
    return np.logaddexp(odds + stay, 0) - np.logaddexp(odds, stay)


def messages(lines: Lines, weights: np.ndarray, stay: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log-odds of each line by itself, from the lines before it, and from those after it."""
    own = lines.features @ weights
    forward, backward = np.zeros_like(own), np.zeros_like(own)
    steps = list(lines.steps())
    for at in steps[1:]:
        forward[at] = _pass(own[at - 1] + forward[at - 1], stay)
    for at in reversed(steps[1:]):
        backward[at - 1] = _pass(own[at] + backward[at], stay)
    return own, forward, backward


def sigmoid(odds: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(odds / 2))


def fit(sample: list[tuple[bytes, int]], rounds: int = 300, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and stay by gradient ascent (Adam) on the conditional likelihood."""
    lines = read_lines([text for text, _ in sample] or [b""])
    label = np.repeat([y for _, y in sample] or [0.5], lines.count)
    follows = np.ones(len(label), bool)
    follows[lines.first] = False
    follows = np.flatnonzero(follows)
    # Every document counts alike, however many lines it has.
    worth = np.repeat(1 / np.maximum(lines.count, 1), lines.count) / max(len(sample), 1)
    state = np.zeros(lines.features.shape[1] + 1)
    mean, square = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, rounds + 1):
        weights, stay = state[:-1], state[-1]
        own, forward, backward = messages(lines, weights, stay)
        gap = (label - sigmoid(own + forward + backward)) * worth
        left, right = (own + forward)[follows - 1], (own + backward)[follows]
        same = np.logaddexp(left + right + stay, stay)
        kept = 1 - sigmoid(same - np.logaddexp(left, right))
        slope = np.append(gap @ lines.features, kept @ worth[follows]) - decay * state
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        state = state + 0.15 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return state[:-1], float(state[-1])


def score(texts: list[bytes], weights: np.ndarray, stay: float) -> np.ndarray:
    lines = read_lines(texts)
    good = sigmoid(sum(messages(lines, weights, stay)))
    weight = np.maximum(lines.length, 1)
    return np.add.reduceat(good * weight, lines.first) / np.add.reduceat(weight, lines.first)


def score_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id",
                  sample: int = 4000, carry: tuple[str, ...] = ()) -> DataFrame:
    """``key``, the columns to ``carry`` and score (0 to 1, higher is better) for every document.

    ``labels`` are the rows to learn from, at most ``sample`` of them."""
    learned = labelled_sample(docs, labels, label, key, sample)
    weights, stay = fit(learned)
    cut = best_cut(score([text for text, _ in learned], weights, stay), np.array([y for _, y in learned])) if learned else 0.5
    return map_texts(docs.select(key, *carry, "text"), "score double",
                     lambda texts: {"score": centred(score(texts, weights, stay), cut) if texts else []})
