"""Near-duplicate groups by SimHash fingerprints.

A fingerprint bit is set when it is set in more than half of the hashes of the
text's word shingles.  Two texts are linked when their fingerprints differ in at
most ``max_bits`` (2) bits, and linked texts form a group.

Distinct fingerprints are compared, not documents.  Of four 16-bit blocks, two
fingerprints with at most two different bits share at least two, so each
fingerprint goes to six buckets, named by two blocks.  In a bucket they are sorted
by Gray rank and a hierarchy is built over them: a node holds the bits that all
fingerprints below it share and that its parent does not hold yet.  A search adds
up the differences on its way down and leaves a node as soon as there are too many.

A bucket with more than ``max_bucket`` fingerprints is dealt again by six of eight
8-bit blocks.  Such a finer bucket has 16 free bits, so it holds 65,536 at most.

Cases: a text with fewer words than a shingle has one shingle of all its words; a
null or empty text has fingerprint zero, which links like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrail.llm.common import LOWER, map_texts, stage
from payrail.operators.graph import components

SEED = 42
FAN_OUT = 8
PAIR_BLOCK = 4_000_000


def fingerprint(text: bytes, shingle: int) -> int:
    words = text.translate(LOWER).split()
    if not words:
        return 0
    parts = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(SEED)), "<u8")
    bits = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 65536):
        block = hashes[part:part + 65536]
        bits += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int, key: str = "doc_id") -> DataFrame:
    """(``key``, fp): the fingerprint as a signed 64-bit number."""
    def compute(texts: list[bytes]) -> dict:
        return {"fp": np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64)}
    return map_texts(docs.select(key, "text"), "fp long", compute)


def bucket_keys(width: int, equal: int):
    """An array with one key for each choice of ``equal`` blocks of ``width`` bits."""
    keys = []
    for number, blocks in enumerate(combinations(range(64 // width), equal)):
        mask = sum(((1 << width) - 1) << (width * b) for b in blocks)
        mask -= (mask >> 63) << 64  # as a signed number
        keys.append(F.struct(F.lit(number).alias("choice"), F.col("fp").bitwiseAND(F.lit(mask)).alias("shared")))
    return F.array(*keys)


def gray_rank(values: np.ndarray) -> np.ndarray:
    """The place of each value in Gray-code order."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _tree(values: np.ndarray, starts: np.ndarray) -> list[tuple]:
    """Levels from the leaves up: (first child, last child + 1, mask, pattern).

    ``starts`` are the first positions of the buckets, whose roots form the top.
    Masks hold the bits that all values below a node share.
    """
    n = len(values)
    levels = [(np.arange(n), np.arange(n) + 1, np.full(n, ~np.uint64(0)), values)]
    ends = np.append(starts[1:], n)
    while len(levels[-1][0]) > len(starts):
        _, _, mask, pattern = levels[-1]
        nodes = -(-(ends - starts) // FAN_OUT)
        offset = np.cumsum(nodes) - nodes
        within = np.arange(nodes.sum()) - np.repeat(offset, nodes)
        first = np.repeat(starts, nodes) + within * FAN_OUT
        last = np.minimum(first + FAN_OUT, np.repeat(ends, nodes))
        ones = np.bitwise_and.reduceat(pattern & mask, first)
        zeros = np.bitwise_and.reduceat(~pattern & mask, first)
        levels.append((first, last, ones | zeros, ones))
        starts, ends = offset, offset + nodes
    return levels


def near_pairs(values: np.ndarray, starts: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions in the same bucket whose values differ in few bits.

    Values are distinct in a bucket and sorted by Gray rank.
    """
    levels = _tree(values, starts)
    bucket = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(values))))
    step = max(1, PAIR_BLOCK // 512)
    for begin in range(0, len(values), step):
        query = np.arange(begin, min(begin + step, len(values)))
        node, held = bucket[query], np.zeros(len(query), np.uint64)
        off = np.zeros(len(query), np.int64)
        for depth in reversed(range(len(levels))):
            first, last, mask, pattern = levels[depth]
            fresh = mask[node] & ~held
            off = off + np.bitwise_count((values[query] ^ pattern[node]) & fresh)
            near = off <= max_bits
            query, node, off, held = query[near], node[near], off[near], mask[node[near]]
            if depth:
                count = last[node] - first[node]
                child = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - first[node], count)
                query, off, held = (np.repeat(x, count) for x in (query, off, held))
                node = child
        other = node > query
        yield query[other], node[other]


def _bucket_links(max_bits: int):
    """Map sorted (choice, shared, fp) rows to links (src, dst) that connect what is
    near in a bucket, at most one for each row."""
    def links(choice: np.ndarray, shared: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        values = values.view(np.uint64)
        order = np.lexsort((gray_rank(values), shared, choice))
        choice, shared, values = choice[order], shared[order], values[order]
        fresh = np.concatenate(([True], (np.diff(choice) != 0) | (np.diff(shared) != 0)))
        size = np.diff(np.append(np.flatnonzero(fresh), len(values)))
        many = np.repeat(size > 1, size)
        values, starts = values[many], np.flatnonzero(fresh[many])
        label = np.arange(len(values))
        if len(values):
            pairs = [np.concatenate(p) for p in zip(*near_pairs(values, starts, max_bits))]
            before = None
            while before is None or (before != label).any():
                before = label.copy()
                np.minimum.at(label, pairs[0], label[pairs[1]])
                np.minimum.at(label, pairs[1], label[pairs[0]])
                label = label[label]
        linked = np.flatnonzero(label != np.arange(len(label)))
        return pa.RecordBatch.from_pydict({"src": values[linked].view(np.int64), "dst": values[label[linked]].view(np.int64)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            rows = rows if rest is None else [np.concatenate(x) for x in zip(rest, rows)]
            last = np.flatnonzero((rows[0] != rows[0][-1]) | (rows[1] != rows[1][-1]))
            cut = last[-1] + 1 if len(last) else 0  # the last bucket may go on in the next batch
            if cut:
                yield links(*(x[:cut] for x in rows))
            rest = [x[cut:] for x in rows]
        if rest is not None:
            yield links(*rest)
    return run


def fingerprint_links(distinct: DataFrame, max_bits: int = 2, max_bucket: int = 100_000) -> DataFrame:
    """Links (src, dst) that connect all fingerprints within ``max_bits`` (at most 2)."""
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")

    def bucketed(rows: DataFrame, width: int, equal: int) -> DataFrame:
        return rows.select("fp", F.inline(bucket_keys(width, equal)))

    def compared(rows: DataFrame) -> DataFrame:
        return (rows.select("choice", "shared", "fp").repartition("choice", "shared")
                .sortWithinPartitions("choice", "shared").mapInArrow(_bucket_links(max_bits), "src long, dst long"))

    buckets = bucketed(distinct, 16, 2)
    large = stage(buckets.groupBy("choice", "shared").count().where(F.col("count") > max_bucket)
                  .select("choice", "shared"), "large-buckets")
    if large.isEmpty():
        return compared(buckets)
    crowded = buckets.join(large, ["choice", "shared"], "left_semi").select("fp").distinct()
    return compared(buckets.join(large, ["choice", "shared"], "left_anti")).unionByName(
        compared(bucketed(crowded, 8, 6)))


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 2, key: str = "doc_id",
                          max_bucket: int = 100_000) -> DataFrame:
    """``key``, fingerprint (16 hex digits) and component_id, the smallest ``key``
    that is reachable over links, for every document."""
    marked = stage(fingerprints(docs, shingle, key), "fingerprints")
    distinct = stage(marked.groupBy("fp").agg(F.min(key).alias("_first")), "distinct-fingerprints")
    labels = components(fingerprint_links(distinct.select("fp"), max_bits, max_bucket))
    linked = stage(distinct.join(labels.withColumnRenamed("node", "fp"), "fp"), "linked-fingerprints")
    group = linked.groupBy("label").agg(F.min("_first").alias("_group"))
    moved = stage(linked.join(group, "label").select("fp", "_group"), "fingerprint-groups")
    known = distinct.join(moved, "fp", "left").select("fp", F.coalesce("_group", "_first").alias("component_id"))
    return (marked.join(stage(known, "components"), "fp")
            .select(key, F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"))
