"""Find passages that repeat themselves at once, such as a phrase said ten times over.

A run is a stretch of words with a smallest period: words one period apart are the same,
no neighbouring word continues it, and it holds at least two periods.

Runs are found in a suffix array with its common-prefix lengths.  Where two neighbours
share d words, the array divides into two ranges of suffixes that agree in exactly d
words.  If suffixes i and i + d lie on either side, the d words at i occur twice in a row
and the second time is followed by something else.  So for each suffix of the smaller
side only the places of i - d and i + d in the other side are looked up.  Every such
square is then moved to the left as long as the words agree, and squares of one stretch
merge into a run with their smallest period.

The words of a document are numbered apart from those of all others, so one array holds
many documents and no match crosses from one to the next.  A task needs about 200 bytes a
word for its longest document.

Cases: null, empty and blank texts have no words, hence no runs and an empty rest.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrail.llm.common import map_texts

#: Documents are looked at together up to so many words.
WORDS_AT_ONCE = 200_000


def substring_ranks(symbols: np.ndarray) -> list[np.ndarray]:
    """For each power of two h, from one until all differ: ranks of the h symbols at each place.

    Equal ranks are equal symbols; ranks of the last list order the suffixes.  One more
    place at the end has rank 0.
    """
    size = len(symbols)
    active, key = np.arange(size), symbols.astype(np.int64)
    rank = np.ones(size + 1, np.int32)
    rank[size] = 0
    ranks, reach = [], 0
    while True:
        order = np.argsort(key, kind="stable")
        active, key = active[order], key[order]
        place = np.arange(len(key))
        old, new = rank[active], np.append(True, key[1:] != key[:-1])
        # A group keeps its first place; its parts follow in the order of what comes next.
        group = np.maximum.accumulate(np.where(np.append(True, old[1:] != old[:-1]), place, 0))
        rank = rank.copy()
        rank[active] = old + np.maximum.accumulate(np.where(new, place, 0)) - group
        ranks.append(rank)
        active = active[~(new & np.append(new[1:], True))]
        if not len(active):
            return ranks
        reach = max(1, 2 * reach)
        key = rank[active].astype(np.int64) * (size + 2) + rank[np.minimum(active + reach, size)]


def _common(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols agree from places a and b on."""
    size, length = len(ranks[0]) - 1, np.zeros(len(a), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        same = ranks[level][np.minimum(a + length, size)] == ranks[level][np.minimum(b + length, size)]
        length += same.astype(np.int64) << level
    return length


def _sides(shared: np.ndarray, cuts: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """First place of the left and end of the right range of suffixes that each cut divides.

    The ranges reach as far as neighbours share as much as at the cut; to the right more.
    """
    low, lows = shared, [shared]
    while 2 << len(lows) - 1 <= longest:
        half = 1 << len(lows) - 1
        low = np.minimum(low, np.append(low[half:], np.full(half, -1)))
        lows.append(low)
    left, right, depth, size = cuts.copy(), cuts + 1, shared[cuts], len(shared)
    for level in range(len(lows) - 1, -1, -1):
        step = 1 << level
        left -= step * ((left >= step) & (lows[level][np.maximum(left - step, 0)] >= depth))
        right += step * ((right < size) & (lows[level][np.minimum(right, size - 1)] > depth))
    return left - 1, right


def find_runs(symbols: np.ndarray, longest: int, min_length: int) -> np.ndarray:
    """(start, end, period) of all runs, in this order; ``longest``: symbols of the longest text."""
    none = np.zeros((0, 3), np.int64)
    if len(symbols) < 2:
        return none
    ranks = substring_ranks(symbols)
    size, place = len(symbols), ranks[-1][:-1].astype(np.int64) - 1
    suffix = np.empty(size, np.int64)
    suffix[place] = np.arange(size)
    shared = np.zeros(size, np.int64)
    alike = np.flatnonzero(ranks[0][suffix[1:]] == ranks[0][suffix[:-1]]) + 1
    shared[alike] = _common(ranks, suffix[alike - 1], suffix[alike])
    shared[0] = -1
    left, right = _sides(shared, alike, longest)
    small_left = alike - left < right - alike
    begin, end = np.where(small_left, left, alike), np.where(small_left, alike, right)
    other, other_end = np.where(small_left, alike, left), np.where(small_left, right, alike)
    squares = [np.zeros((2, 0), np.int64)]
    portion = np.cumsum(end - begin) // (4 * WORDS_AT_ONCE)
    for cuts in np.split(np.arange(len(alike)), np.flatnonzero(np.diff(portion)) + 1):
        count = (end - begin)[cuts]
        cut = np.repeat(cuts, count)
        here = suffix[np.arange(len(cut)) + np.repeat(begin[cuts] - (np.cumsum(count) - count), count)]
        depth = shared[alike[cut]]
        for first, partner in ((here, here + depth), (here - depth, here - depth)):
            inside = (partner >= 0) & (partner < size)
            at = place[np.where(inside, partner, 0)]
            inside &= (at >= other[cut]) & (at < other_end[cut])
            squares.append(np.stack((first[inside], depth[inside])))
    first, period = np.concatenate(squares, axis=1)
    finish = first + 2 * period
    for level in range(len(ranks) - 1, -1, -1):
        before = np.maximum(first - (1 << level), 0)
        first = np.where((first >= 1 << level) & (ranks[level][before] == ranks[level][before + period]), before, first)
    found = np.stack((first, finish, period), axis=1)[finish - first >= min_length]
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    return found[np.append(True, (np.diff(found[:, :2], axis=0) != 0).any(axis=1))] if len(found) else none


def _of_texts(texts: list[bytes], min_length: int) -> dict[str, list]:
    runs, rest, waiting = [], [], []

    def look() -> None:
        symbols, begins = [], [0]
        for words in waiting:
            own: dict[bytes, int] = {}
            first = begins[-1]
            symbols += [own.setdefault(w, first + len(own)) for w in words]
            begins.append(len(symbols))
        found = find_runs(np.array(symbols, np.int64), max(map(len, waiting)), min_length)
        edges = np.searchsorted(found[:, 0], begins)
        for words, begin, a, b in zip(waiting, begins, edges, edges[1:]):
            own_runs = found[a:b] - [begin, begin, 0]
            own_runs = own_runs[np.lexsort((own_runs[:, 2], own_runs[:, 0]))]
            runs.append([{"start": s, "length": e - s, "period": p} for s, e, p in own_runs.tolist()])
            if len(own_runs):
                depth = np.zeros(len(words) + 1, np.int64)
                np.add.at(depth, own_runs[:, 0] + own_runs[:, 2], 1)
                np.add.at(depth, own_runs[:, 1], -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(depth)[:-1] == 0)]
            rest.append(b" ".join(words).decode())
        waiting.clear()

    held = 0
    for text in texts:
        waiting.append(text.split())
        held += len(waiting[-1])
        if held >= WORDS_AT_ONCE:
            look()
            held = 0
    if waiting:
        look()
    return {"runs": runs, "collapsed": rest}


def periodic_runs(docs: DataFrame, text: str = "text", min_length: int = 12) -> DataFrame:
    """The other columns of ``docs`` with ``runs``, (start, length, period) of each run of
    ``min_length`` words or more by start and period, and ``collapsed``: the words, joined by
    one space, without those that a run holds after its first period."""
    return map_texts(docs.drop("runs", "collapsed"), "runs array<struct<start:long,length:long,period:long>>, collapsed string",
                     lambda texts: _of_texts(texts, min_length), text)


def run_digests(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per document: number of runs, the longest (ties: the first, then the shortest period)
    and its exponent in thousandths, and digests of all runs and of the collapsed text."""
    longest = F.expr("array_max(transform(runs, r -> struct(r.length as length, -r.start as start, -r.period as period)))")
    lines = F.expr("array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\\n'), '')")
    return (found.withColumn("_r", longest).select(
        key, F.size("runs").cast("long").alias("n_runs"), (-F.col("_r.start")).alias("start"), F.col("_r.length").alias("length"),
        (-F.col("_r.period")).alias("period"), F.expr("1000 * _r.length div -_r.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
