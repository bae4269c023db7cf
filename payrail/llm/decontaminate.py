"""Find and cut benchmark passages out of training documents.

Every benchmark text is cut into windows of ``window`` consecutive words (a
shorter text is one window).  Each batch of documents is a shard with its own
FM-index: windows are searched backwards in it, occurrences are located by the
sampled suffix positions, and overlapping ones merge into removal spans.

Only words that occur in the benchmark get a number, so only runs of such words,
at least as long as the shortest window, are indexed; no window can occur
elsewhere.  Documents never move between tasks.

The benchmark travels to every task, in blocks of at most ``block_chars``
characters; a larger benchmark is searched block by block and the findings of a
document are merged.

Cases: a null or empty text has no words; a benchmark text without words has no
window; an item without id marks words but is not listed; benchmark rows with the
same id count as one item.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrail.llm.common import map_texts
from payrail.llm.fm_index import FMIndex

#: Letters, digits and everything beyond ASCII are parts of words; A-Z is lower-cased.
TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
                 for c in range(256))
IS_WORD = np.frombuffer(TO_WORDS, np.uint8) != 32
SHARD_WORDS = 1_000_000
FINDINGS = "n_words long, n_hit long, items array<string>, spans array<struct<start:int,end:int>>"


def word_list(text: bytes) -> list[bytes]:
    return text.translate(TO_WORDS).split()


class Windows:
    """The distinct windows of a benchmark block as word numbers, and their items."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        self.numbers: dict[bytes, int] = {}
        found: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in word_list(text)]
            for i in range(max(1, len(words) - window + 1) if words else 0):
                found.setdefault(tuple(words[i:i + window]), set()).update({item} - {None})
        by_length: dict[int, list] = {}
        for words in found:
            by_length.setdefault(len(words), []).append(words)
        self.patterns = [np.array(p) for _, p in sorted(by_length.items())]
        self.items = [[found[tuple(p)] for p in patterns.tolist()] for patterns in self.patterns]
        self.shortest = min(by_length, default=0)


def _runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches of True."""
    edges = np.diff(np.concatenate(([0], mask.astype(np.int8), [0])))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def _occurrences(numbers: np.ndarray, windows: Windows):
    """(length group, window, word position) arrays of all occurrences."""
    starts, ends = _runs(numbers > 0)
    long = ends - starts >= windows.shortest
    starts, ends = starts[long], ends[long]
    shard = np.cumsum(ends - starts) // SHARD_WORDS
    for cut in np.split(np.arange(len(starts)), np.flatnonzero(np.diff(shard)) + 1):
        if not len(cut):
            continue
        length = ends[cut] - starts[cut] + 1  # with the 0 that ends the run
        at = np.repeat(starts[cut] - np.concatenate(([0], np.cumsum(length)[:-1])), length) + np.arange(length.sum())
        text = numbers[at]
        text[np.cumsum(length) - 1] = 0
        index = FMIndex(text)
        for group, patterns in enumerate(windows.patterns):
            low, high = index.search(patterns)
            count = high - low
            which = np.repeat(np.arange(len(patterns)), count)
            rows = np.arange(len(which)) - np.repeat(np.cumsum(count) - count - low, count)
            yield group, which, at[index.locate(rows)]


def _character_spans(text: bytes, starts: np.ndarray, ends: np.ndarray) -> list[dict]:
    """Word ranges as character ranges of the text, end exclusive."""
    raw = np.frombuffer(text, np.uint8)
    first, last = _runs(IS_WORD[raw])
    characters = np.concatenate(([0], np.cumsum((raw & 0xC0) != 0x80)))
    return [{"start": int(characters[first[a]]), "end": int(characters[last[b - 1]])}
            for a, b in zip(starts, ends)]


def search_texts(texts: list[bytes], windows: Windows) -> dict:
    """The findings (``FINDINGS``) for each text."""
    get = windows.numbers.get
    coded = []
    for text in texts:
        words = word_list(text)
        coded.append(np.fromiter(map(get, words, repeat(0)), np.int32, len(words)))
        coded.append(np.zeros(1, np.int32))  # no run crosses from text to text
    numbers = np.concatenate(coded)
    sizes = np.array([len(c) for c in coded[::2]])
    begin = np.cumsum(sizes + 1) - sizes - 1
    change = np.zeros(len(numbers) + 1, np.int64)
    items: dict[int, set[str]] = {}
    for group, which, position in _occurrences(numbers, windows):
        np.add.at(change, position, 1)
        np.add.at(change, position + windows.patterns[group].shape[1], -1)
        text = np.searchsorted(begin, position, side="right") - 1
        for t, w in np.unique(np.stack((text, which), axis=1), axis=0).tolist():
            items.setdefault(t, set()).update(windows.items[group][w])
    hit = np.cumsum(change[:-1]) > 0
    n_hit, spans = np.zeros(len(texts), np.int64), [[] for _ in texts]
    for t in items:
        own = hit[begin[t]:begin[t] + sizes[t]]
        n_hit[t] = own.sum()
        spans[t] = _character_spans(texts[t], *_runs(own))
    return {"n_words": sizes, "n_hit": n_hit, "spans": spans,
            "items": [sorted(items.get(t, ())) for t in range(len(texts))]}


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id",
                            window: int = 10, block_chars: int = 20_000_000,
                            carry: tuple[str, ...] = ()) -> DataFrame:
    """``key``, the columns to ``carry`` and the findings for every document: words, words inside an
    occurring window, ids of the items found, and the character spans to remove."""
    texts = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary"))
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // block_chars
    found = []
    for block in range(blocks):
        part = texts.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        windows = Windows([(r.item_id, r.text or b"") for r in part.toLocalIterator()], window)
        kept = carry if blocks == 1 else ()
        found.append(map_texts(docs.select(key, *kept, "text"), FINDINGS,
                               lambda batch, windows=windows: search_texts(batch, windows)))
    return found[0] if blocks == 1 else _merge_blocks(found, key, docs.select(key, *carry, "text"))


def _merge_blocks(found: list[DataFrame], key: str, docs: DataFrame) -> DataFrame:
    """One row per document from the findings of several benchmark blocks.

    Spans of different blocks may overlap; their words are counted again from the
    text after the spans are merged."""
    every = found[0]
    for other in found[1:]:
        every = every.unionByName(other)
    union = every.groupBy(key).agg(
        F.first("n_words").alias("n_words"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"))
    merged = union.withColumn("spans", F.expr("""
        aggregate(spans, cast(array() as array<struct<start:int,end:int>>), (done, s) ->
          if(size(done) > 0 and element_at(done, -1).end >= s.start,
             concat(slice(done, 1, size(done) - 1), array(named_struct(
               'start', element_at(done, -1).start, 'end', greatest(element_at(done, -1).end, s.end)))),
             concat(done, array(s))))"""))
    inside = F.expr(r"""aggregate(transform(spans, s ->
        size(regexp_extract_all(substring(text, s.start + 1, s.end - s.start),
                                '[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+', 0))), 0L, (a, b) -> a + b)""")
    return (merged.join(docs, key)
            .select(*docs.drop("text").columns, "n_words", inside.alias("n_hit"), "items", "spans"))


def cut_spans(text, spans):
    """The text without the given character spans (sorted, not overlapping)."""
    def piece(i):
        begin = F.coalesce(F.get(spans, i - 1)["end"], F.lit(0))
        end = F.coalesce(F.get(spans, i)["start"], F.length(text))
        return text.substr(begin + 1, end - begin)
    return F.when(F.size(spans) == 0, text).otherwise(
        F.array_join(F.transform(F.sequence(F.lit(0), F.size(spans)), piece), ""))
