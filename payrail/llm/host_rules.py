"""Quality rules per document, and verdicts on whole hosts.

Each text is measured by itself; a document fails when it is too short, mostly repeats
itself, holds many symbols for its words, or repeats many of its lines.  Failures are
then summed by host.  A host with few documents says little about itself, so its failure
rate is drawn towards that of all hosts by a beta prior.  The prior's spread is what hosts
really differ by: two documents of one host both fail more often than two of different
hosts only as far as hosts differ, so the chance noise of small hosts does not widen it.

A document is kept when it breaks no rule itself and its host is not clearly worse than
others: that is, unless even the host's rate less ``deviations`` standard deviations of
what is unknown about it exceeds ``excess`` times the mean rate.

Cases: a null or empty text has no words and fails; a null host is a host of its
own; when hosts differ by no more than chance, every host has about the common rate.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrail.llm.common import map_texts, stage

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long")
LINES = "n_lines long"
SYMBOLS = b"#*$%&|<>"
WHITE = b" \t\n\v\f\r"
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MAX_SYMBOL_PERCENT = 10
MAX_DUP_LINE_PERCENT = 30
REPEAT_WINDOW = 8


def repeated_words(words: list, window: int = REPEAT_WINDOW) -> int:
    """Words inside windows that occur at least twice in the text.

    Windows are numbered by doubling: two neighbouring windows of n words make one
    of 2n.  ``window`` is a power of two.
    """
    if len(words) <= window:
        return 0
    numbers: dict = {}
    codes = np.array([numbers.setdefault(w, len(numbers)) for w in words])
    length = 1
    while length < window:
        pairs = codes[:-length] * len(codes) + codes[length:]
        distinct, codes = np.unique(pairs, return_inverse=True)
        if len(distinct) == len(pairs):
            return 0
        length *= 2
    again = np.flatnonzero(np.bincount(codes)[codes] > 1)
    change = np.zeros(len(words) + 1, np.int64)
    change[again] += 1
    change[again + window] -= 1
    return int((np.cumsum(change) > 0).sum())


def measure(texts: list[bytes]) -> dict:
    out: dict[str, list] = {name.split()[0]: [] for name in f"{MEASURES}, {LINES}".split(", ")}
    for text in texts:
        words = text.split()
        lines = [line for line in text.split(b"\n") if line.strip()]
        out["n_words"].append(len(words))
        out["word_chars"].append(len(text.translate(None, WHITE).decode()))
        out["n_symbols"].append(len(text) - len(text.translate(None, SYMBOLS)))
        out["n_lines"].append(len(lines))
        out["n_dup_lines"].append(len(lines) - len(set(lines)))
        out["n_repeat_words"].append(repeated_words(words))
    return out


def host_failure_rates(measured: DataFrame, host: str, deviations: float, excess: float) -> DataFrame:
    """``host``, documents, failures, the shrunken failure rate of each host, and whether it
    is ``poor``."""
    hosts = measured.groupBy(host).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("_failed").alias("failures"))
    k, n = F.col("failures"), F.col("n")
    mean, both_fail, pairs = hosts.agg(F.avg(k / n), F.sum(k * (k - 1) / n), F.sum(n - 1)).first()
    mean = mean or 0.0
    spread = both_fail / pairs - mean**2 if pairs else 0.0
    strength = min(1e6, max(1.0, mean * (1 - mean) / spread - 1)) if spread > 0 else 1e6
    rate = (k + mean * strength) / (n + strength)
    least = rate - deviations * F.sqrt(rate * (1 - rate) / (n + strength + 1))
    return hosts.select(host, "n", "failures", rate.alias("rate"), (least > excess * mean).alias("poor"))


def apply_host_rules(docs: DataFrame, host: str, key: str = "doc_id", deviations: float = 3.0,
                     excess: float = 2.0) -> DataFrame:
    """``key``, the measures, base_failed, host_rate and kept for every document."""
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    littered = (100 * F.col("n_symbols") > MAX_SYMBOL_PERCENT * F.col("n_words")) | (
        100 * F.col("n_dup_lines") > MAX_DUP_LINE_PERCENT * F.col("n_lines"))
    measured = stage(map_texts(docs.select(key, F.col(host).alias("_host"), "text"), f"{MEASURES}, {LINES}", measure)
                     .withColumn("base_failed", failed).withColumn("_failed", failed | littered), "rule-measures")
    rates = stage(host_failure_rates(measured, "_host", deviations, excess).select(F.col("_host").alias("_named"), "rate", "poor"),
                  "host-rates")
    return (measured.join(rates, F.col("_host").eqNullSafe(F.col("_named")), "left")
            .select(key, *[f.split()[0] for f in MEASURES.split(", ")], "base_failed",
                    F.col("rate").alias("host_rate"),
                    (~F.col("_failed") & ~F.col("poor")).alias("kept")))
