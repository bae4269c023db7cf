"""Remove lines that repeat across documents, keeping the first document's copy.

Two Bloom filters tell which lines can repeat at all: one of the lines seen once,
one of those seen twice.  Every task marks its own lines in sparse filter pieces;
pieces of the same slice of the hash space are merged by bit operations (what is in
both "once" filters has been seen twice).  Larger filters have more slices, so that
more tasks share the merging.  Only lines that the finished
"twice" filter knows are shuffled, as 16-byte digests, to confirm the repeat and
find the smallest document that holds them.

The filters take about ``BITS_PER_LINE`` bits a line, up to ``MAX_BITS``.  A corpus
beyond that makes more lines suspects, up to all of them, but the result stays
the same.

Cases: a null or empty text is one empty line; lines are compared without
surrounding white space and with A-Z lower-cased; shorter keys than
``min_chars`` characters always stay; repeats inside one document stay unless an
earlier document has the line.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from payrail.llm.common import LOWER, map_texts, stage

BITS_PER_LINE = 8
MAX_BITS = 1 << 30
#: Bits of a slice of the filters, the part that one task merges at a time.
SLICE_BITS = 1 << 16


def line_keys(text: bytes, min_chars: int) -> Iterator[tuple[int, bytes]]:
    """(line number, key) of the lines long enough to be compared."""
    for number, line in enumerate(text.translate(LOWER).split(b"\n")):
        key = line.strip()
        if len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode()) >= min_chars):
            yield number, key


def _places(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Two filter bits for each hash, both in the slice named by its top bits."""
    width = np.uint64(min(bits, SLICE_BITS))
    own = (hashes >> np.uint64(32)) * np.uint64(bits // int(width)) >> np.uint64(32)
    second = (hashes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
    return np.stack((hashes % width, second % width)) + own * width


def _by_slice(hashes: np.ndarray, bits: int) -> list[bytes]:
    """The sorted filter positions of the hashes, counted from the start of each slice."""
    places = np.unique(_places(hashes, bits))
    cuts = np.searchsorted(places, np.arange(SLICE_BITS, bits, SLICE_BITS, np.uint64))
    parts = np.split((places % np.uint64(SLICE_BITS)).astype(np.uint16), cuts)
    return [part.tobytes() for part in parts]


def _pieces(bits: int, min_chars: int):
    """Map task: its lines as sorted filter positions, once and twice seen, by slice."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = [np.zeros(0, np.uint64)]
        for batch in batches:
            for text in batch.column(0).to_pylist():
                keys = {key for _, key in line_keys(text or b"", min_chars)}
                seen.append(np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys)))
        hashes, count = np.unique(np.concatenate(seen), return_counts=True)
        once, twice = _by_slice(hashes, bits), _by_slice(hashes[count > 1], bits)
        used = [i for i, piece in enumerate(once) if piece]
        yield pa.RecordBatch.from_pydict({"slice": pa.array(used, pa.int32()),
                                          "once": pa.array([once[i] for i in used], pa.binary()),
                                          "twice": pa.array([twice[i] for i in used], pa.binary())})
    return run


def _merged(width: int):
    """Reduce task: the finished "twice" filter of each slice."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for own, once, twice in zip(*(c.to_pylist() for c in batch.columns)):
                if own not in filters:
                    filters[own] = np.zeros(width, bool), np.zeros(width, bool)
                seen_once, seen_twice = filters[own]
                once, twice = np.frombuffer(once, np.uint16), np.frombuffer(twice, np.uint16)
                seen_twice[twice] = True
                seen_twice[once[seen_once[once]]] = True
                seen_once[once] = True
        for own, (_, seen_twice) in filters.items():
            yield pa.RecordBatch.from_pydict({"slice": pa.array([own], pa.int32()),
                                              "bits": pa.array([np.packbits(seen_twice).tobytes()], pa.binary())})
    return run


def twice_seen_filter(docs: DataFrame, min_chars: int) -> np.ndarray:
    """The packed bits of the "twice" filter, at most ``MAX_BITS`` of them."""
    lines = docs.agg(F.sum(F.length("text") - F.length(F.translate("text", "\n", "")) + 1)).first()[0] or 1
    bits = min(MAX_BITS, max(SLICE_BITS, 1 << (int(lines) * BITS_PER_LINE - 1).bit_length()))
    pieces = docs.select(F.col("text").cast("binary")).mapInArrow(
        _pieces(bits, min_chars), "slice int, once binary, twice binary")
    width = min(bits, SLICE_BITS)
    merged = pieces.repartition("slice").mapInArrow(_merged(width), "slice int, bits binary")
    whole = np.zeros((bits // width, width // 8), np.uint8)
    for row in merged.collect():
        whole[row.slice] = np.frombuffer(row.bits, np.uint8)
    return whole.reshape(-1)


def _suspects(texts: list[bytes], packed: np.ndarray, min_chars: int) -> list[list[dict]]:
    found = []
    for text in texts:
        lines: dict[bytes, list[int]] = {}
        for number, key in line_keys(text, min_chars):
            lines.setdefault(key, []).append(number)
        keys = list(lines)
        places = _places(np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys)), len(packed) * 8)
        known = ((packed[places >> np.uint64(3)] << (places & np.uint64(7)).astype(np.uint8)) & 128).all(axis=0)
        found.append([{"digest": hashlib.blake2b(keys[i], digest_size=16).digest(), "lines": lines[keys[i]]}
                      for i in np.flatnonzero(known)])
    return found


def repeated_lines(docs: DataFrame, key: str = "doc_id", min_chars: int = 10) -> DataFrame:
    """(``key``, numbers) of the lines to drop, for documents that lose any."""
    packed = docs.sparkSession.sparkContext.broadcast(twice_seen_filter(docs, min_chars))
    suspects = stage(
        map_texts(docs.select(key, "text"), "found array<struct<digest:binary,lines:array<int>>>",
                  lambda texts: {"found": _suspects(texts, packed.value, min_chars)})
        .select(key, F.inline("found")), "line-suspects")
    first = stage(suspects.groupBy("digest").agg(F.min(key).alias("_first"), F.max(key).alias("_last"))
                  .where(F.col("_first") < F.col("_last")).select("digest", "_first"), "repeated-lines")
    return (suspects.join(first, "digest").where(F.col(key) != F.col("_first"))
            .groupBy(key).agg(F.flatten(F.collect_list("lines")).alias("numbers")))


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", min_chars: int = 10,
                        carry: tuple[str, ...] = ()) -> DataFrame:
    """``key``, the columns to ``carry``, n_lines (before dropping), n_dropped and kept_text for every document."""
    dropped = repeated_lines(docs, key, min_chars)
    rows = docs.select(key, *carry, F.coalesce("text", F.lit("")).alias("text")).join(dropped, key, "left")
    gone = F.when(F.col("numbers").isNull(), F.lit(0)).otherwise(F.size("numbers"))
    return rows.select(
        key, *carry, (F.length("text") - F.length(F.translate("text", "\n", "")) + 1).cast("long").alias("n_lines"),
        gone.cast("long").alias("n_dropped"), without_lines("text", "numbers").alias("kept_text"))


@F.pandas_udf(StringType())
def without_lines(text: pd.Series, numbers: pd.Series) -> pd.Series:
    """The text without the lines of the given numbers."""
    kept = []
    for whole, dropped in zip(text, numbers):
        if dropped is not None:
            gone = set(dropped.tolist())
            whole = "\n".join(line for i, line in enumerate(whole.split("\n")) if i not in gone)
        kept.append(whole)
    return pd.Series(kept)
