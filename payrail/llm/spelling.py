"""Group the spelling variants of a corpus's words around their most frequent form.

Two words are near if one inserted, deleted or replaced character turns one into the
other.  A single edit leaves everything before and after it alone, so near words share
either their first or their second half.  Words are grouped by such an intact part and
length, and only what lies between is compared.

Inside a group, the sorted list of these middles is scanned with an edit matrix of three
cells a row.  Neighbours in the list share prefixes, so a row is computed once for all
words that start alike, and a range of the list is skipped as soon as its shared prefix
is more than one edit away.  All words of a group are looked up in one such pass.

A group of more than ``MAX_GROUP`` characters is divided again: the edit lies in one half
of the middle, so the other half is intact too.  At the end only words that differ in a
single place remain together, and their number is bounded by the alphabet.

Cases: null and empty texts have no words; a word without near ones is its own root.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrail.llm.common import LOWER, stage

LETTERS = "[A-Za-zÀ-ÿ]"
MAX_GROUP = 2_000_000
#: Characters compared at once, and different words counted before they are passed on.
CELLS = 400_000
COUNTED = 500_000


def word_counts(docs: DataFrame, text: str = "text", min_chars: int = 7) -> DataFrame:
    """word and n, its occurrences, for every run of letters with ``min_chars`` of them."""
    word = re.compile(f"{LETTERS}{{{min_chars},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for content in batch.column(0):
                seen.update(word.findall((content.as_py() or b"").translate(LOWER).decode()))
                if len(seen) > COUNTED:
                    yield _counts(seen)
                    seen = Counter()
        yield _counts(seen)

    counted = docs.select(F.col(text).cast("binary")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _counts(seen: Counter[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])


def _within(words: DataFrame, regions: str) -> DataFrame:
    """Words by what is intact when the edit lies at ``start`` or later, but before ``end``.

    ``regions`` is SQL for an array of (shorter, start, end); ``shorter`` is the length of
    the shorter word of the pairs to find.
    """
    tail = "greatest(shorter - end, 0)"
    return (words.select("word", "n", F.expr(f"inline({regions})")).where("start < end")
            .withColumn("part", F.expr(f"concat_ws(' ', shorter, start, end, left(word, start), right(word, {tail}))"))
            .withColumn("middle", F.expr(f"substring(word, start + 1, length(word) - start - {tail})")))


def words_by_intact_part(words: DataFrame, max_group: int | None = None) -> DataFrame:
    """word, n, shorter, start, end, part and middle; near words meet in one ``part``."""
    max_group = max_group or MAX_GROUP
    halves = "struct({m} as shorter, 0 as start, {m} div 2 as end), struct({m} as shorter, {m} div 2 as start, {m} + 1 as end)"
    rows = _within(words, f"array({halves.format(m='length(word)')}, {halves.format(m='(length(word) - 1)')})")
    done = None
    while True:
        large = stage(rows.where("end - start > 1").groupBy("part").agg(F.sum(F.length("word")).alias("chars")).where(F.col("chars") > max_group), "large-groups")
        fine = rows if large.isEmpty() else rows.join(large, "part", "left_anti")
        done = fine if done is None else done.unionByName(fine)
        if fine is rows:
            return done
        rows = stage(_within(
            rows.join(large, "part", "left_semi").withColumnsRenamed({"shorter": "_m", "start": "_a", "end": "_b"}),
            "array(struct(_m as shorter, _a as start, (_a + _b) div 2 as end), struct(_m as shorter, (_a + _b) div 2 as start, _b as end))"),
            "divided-groups")


def near_pairs(codes: np.ndarray, lengths: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of one part whose middles are exactly one edit apart, both ways.

    ``codes`` holds a middle a row, filled up with at least two zeros.  Middles are in
    order within their part and differ there.
    """
    width = codes.shape[1]
    # How many characters a middle shares with the one before it; -1 where a part begins.
    shared = np.full(len(codes), -1)
    shared[1:][parts[1:] == parts[:-1]] = (codes[1:] != codes[:-1]).argmax(axis=1)[parts[1:] == parts[:-1]]
    word = np.arange(len(codes))
    at = np.maximum.accumulate(np.where(shared < 0, word, 0))
    # Edits from the first d characters of a range to the first d - 1, d and d + 1 of the
    # word looked up; 2 stands for two and more.
    row = np.repeat(np.array([[2], [0], [1]], np.uint8), len(codes), axis=1)
    found = []
    for depth in range(width - 1):
        ended = np.flatnonzero((lengths[at] == depth) & (np.abs(lengths[word] - depth) < 2))
        hit = ended[row[lengths[word[ended]] - depth + 1, ended] == 1]
        found.append((word[hit], at[hit]))
        # Every range divides at its next character; the parts of a range are neighbours.
        begins = np.append(np.flatnonzero(shared < depth), len(codes))
        below = np.flatnonzero((shared <= depth) & (lengths > depth))
        first = np.searchsorted(below, at)
        count = np.searchsorted(below, begins[np.searchsorted(begins, at, "right")]) - first
        state = np.repeat(np.arange(len(at)), count)
        at = below[np.arange(len(state)) + np.repeat(first - (np.cumsum(count) - count), count)]
        word, old, letter = word[state], row[:, state], codes[at, depth]
        before = old[0] + (codes[word, depth - 1] != letter) if depth else np.full(len(word), 2, np.uint8)
        low = np.minimum(before, old[1] + 1)
        same = np.minimum(np.minimum(old[1] + (codes[word, depth] != letter), old[2] + 1), low + 1)
        high = np.minimum(old[2] + (codes[word, depth + 1] != letter), same + 1)
        row = np.minimum(np.stack((low, same, high)), 2).astype(np.uint8)
        live = row.min(axis=0) < 2
        word, at, row = word[live], at[live], row[:, live]
    return tuple(np.concatenate(x) for x in zip(*found))


def as_codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of each word, a row each with two zeros or more at its end, and the lengths."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    width = int(lengths.max()) + 2
    return np.array(words, f"U{width}").view(np.uint32).reshape(len(words), width), lengths


def _nearest(rows: pa.Table, parts: np.ndarray) -> pa.RecordBatch:
    """How many near words the words of whole parts have there, and the most frequent one."""
    codes, lengths = as_codes(rows["middle"].to_pylist())
    n, shorter, start, end = (rows[c].to_numpy() for c in ("n", "shorter", "start", "end"))
    own, near = near_pairs(codes, lengths, parts)
    # Two words can meet in several parts.  Their pair counts in that of the shorter one's
    # length whose range holds the first place where they differ.
    base = (np.minimum(end, shorter) - start)[own]
    place = (codes[own] != codes[near]).argmax(axis=1)
    counts = (np.minimum(lengths[own], lengths[near]) == base) & (place < (end - start)[own])
    own, near = own[counts], near[counts]
    words = rows["word"].combine_chunks()
    order = np.empty(len(words), np.int64)
    order[pc.sort_indices(words).to_numpy()] = np.arange(len(words))
    best = np.lexsort((order[near], -n[near], own))
    own, first, count = np.unique(own[best], return_index=True, return_counts=True)
    form = near[best][first]
    return pa.RecordBatch.from_arrays([words.take(pa.array(own)), pa.array(count), words.take(pa.array(form)), pa.array(n[form])],
                                      ["word", "n_near", "form", "form_n"])


def _starts(part: pa.ChunkedArray) -> np.ndarray:
    """Where a new part begins, the first row included."""
    return np.append(0, np.flatnonzero(pc.not_equal(part[1:], part[:-1]).to_numpy()) + 1)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``_nearest`` of rows in order of part and middle, in bounded sets of whole parts."""
    def scan(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        starts = _starts(rows["part"])
        parts = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(rows))))
        cells = np.cumsum(pc.utf8_length(rows["middle"]).to_numpy() + 2)[starts] // CELLS
        cut = (np.diff(cells) != 0) | (np.diff(rows["shorter"].to_numpy()[starts]) != 0)
        edges = [0, *starts[1:][cut], len(rows)]
        for a, b in zip(edges, edges[1:]):
            yield _nearest(rows[a:b], parts[a:b])

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= 50_000:
            rows = pa.Table.from_batches(held)
            last = _starts(rows["part"])[-1]
            if last:
                yield from scan(rows[:last])
            held, size = rows[last:].to_batches(), len(rows) - last
    if size:
        yield from scan(pa.Table.from_batches(held))


def near_words(words: DataFrame) -> DataFrame:
    """word, n_near, form and form_n, its most frequent near word (ties: the first in
    code-point order), for the words that have any."""
    rows = words_by_intact_part(words)
    found = (rows.repartition("part").sortWithinPartitions("part", "middle")
             .select("word", "n", "shorter", "start", "end", "part", "middle")
             .mapInArrow(_scan, "word string, n_near long, form string, form_n long"))
    best = F.min_by(F.struct("form", "form_n"), F.struct(-F.col("form_n"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("_best")).select("word", "n_near", "_best.*")


def last_forms(links: DataFrame) -> DataFrame:
    """word and root, the end of its chain, from (word, form) links without circles.

    Every pass doubles the distance that a link covers.
    """
    links = links.select("word", F.col("form").alias("root"))
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        links = stage(links.join(further, "root", "left")
                      .select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")),
                      "spelling-roots")
        if links.where("_moved").isEmpty():
            return links.drop("_moved")


def spelling_variants(docs: DataFrame, text: str = "text", min_chars: int = 7, min_count: int = 2,
                      ratio: int = 10) -> DataFrame:
    """word, form, root, n, n_near and form_n for every word with ``min_chars`` letters and
    ``min_count`` occurrences.

    A word's form is its most frequent near word, if that is ``ratio`` times as frequent;
    its root is where the forms of forms end.
    """
    words = stage(word_counts(docs, text, min_chars).where(F.col("n") >= min_count), "vocabulary")
    formed = F.col("form_n") >= ratio * F.col("n")
    found = stage(words.join(near_words(words), "word", "left").select(
        "word", F.when(formed, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(formed, F.col("form_n")).alias("form_n")), "near-words")
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
