"""Pack tokenized documents into training sequences of a fixed capacity.

Documents are cut only where they exceed a whole sequence.  The pieces are placed by best
fit decreasing: longest first, each into the fullest sequence that still has room.  A
segment tree over the remaining capacities finds that sequence in logarithmic time.

Where a piece goes depends on its length alone, so pieces of one length are placed
together: the driver packs the number of pieces per length, at most one row for each
length.  Sequences with equal content form ranges.  A length leaves at most three new
ranges, and a range that is filled up loses at least half of its room, so there are fewer
than 40 steps per unit of capacity, however many documents there are.  The steps are sent
to all tasks, which number their pieces by length and look up where each number belongs.

Cases: a null or empty text is the end token alone; equal texts are packed separately.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from payrail.llm.common import LOWER, stage

#: Words whose tokens a worker remembers, and bytes of tokens that it passes on at once.
REMEMBERED = 1_000_000
PASSED_ON = 8_000_000


@lru_cache(maxsize=1)
def _tokenizer(described: str) -> tuple:
    """The tokenizer, and the tokens of words that this worker has met, in any of its tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    from tokenizers import Tokenizer

    model = Tokenizer.from_str(described)
    model.encode_special_tokens = True
    lowers = bool(model.normalizer) and model.normalizer.normalize_str("A") == "a"
    return model, lowers, {}


def _words(text: bytes, lowers: bool) -> list[bytes]:
    """The words of a text, in lower case if the tokenizer does not tell it apart.

    With combining marks (U+0300 to U+036F) it may: some letters have an accented form in
    one case only.
    """
    if lowers and b"\xcc" not in text and b"\xcd" not in text:
        text = text.translate(LOWER)
    return text.split()


def token_pieces(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", capacity: int = 2048,
                 end: int = 0) -> DataFrame:
    """``key``, piece (from 0), start (tokens of the document before it), length and ids
    (little-endian 32-bit) of every document, closed by the token ``end``.

    ``tokenizer`` is the path of a file whose tokens never span white space, so that words
    can be tokenized one by one and remembered.
    """
    with open(tokenizer, encoding="utf-8") as file:
        described = docs.sparkSession.sparkContext.broadcast(file.read())
    schema = T.StructType([docs.schema[key]] + T._parse_datatype_string("piece int, start long, length long, ids binary").fields)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, lowers, known = _tokenizer(described.value)
        closing = np.array([end], "<u4").tobytes()
        rows, size = [], 0
        for batch in batches:
            for own, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = _words(content.as_py() or b"", lowers)
                if new := list(set(words).difference(known)):
                    if len(known) > REMEMBERED:
                        known.clear()
                        new = list(set(words))
                    encoded = model.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)
                    known.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(new, encoded))
                ids = b"".join([known[w] for w in words]) + closing
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((own, piece, at // 4, len(part) // 4, part))
                size += len(ids)
                if size > PASSED_ON:
                    yield _batch(rows, arrow)
                    rows, size = [], 0
        yield _batch(rows, arrow)

    return docs.select(key, F.col(text).cast("binary")).mapInArrow(run, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


class OpenSequences:
    """Ranges of equally full sequences by the room that they have left."""

    def __init__(self, capacity: int):
        self.ranges: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
        self.leaves = 1 << capacity.bit_length()
        #: Whether any range lies below a node of the tree; node 1 is its root.
        self.any = [False] * (2 * self.leaves)

    def _mark(self, room: int) -> None:
        node = room + self.leaves
        self.any[node] = bool(self.ranges[room])
        while node > 1:
            node //= 2
            self.any[node] = self.any[2 * node] or self.any[2 * node + 1]

    def put(self, room: int, first: int, count: int) -> None:
        if count:
            self.ranges[room].append((first, count))
            self._mark(room)

    def take(self, length: int) -> tuple[int, int, int] | None:
        """The room, first number and count of a range with the least room of at least
        ``length``."""
        node = length + self.leaves
        while not self.any[node]:
            while node & 1:  # nothing further right below this parent
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.any[2 * node])
        room = node - self.leaves
        first, count = self.ranges[room].pop()
        self._mark(room)
        return room, first, count


def best_fit(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where to place ``counts`` pieces of each length, as rows of (length, number of the
    first piece, pieces to a sequence, first sequence, offset)."""
    steps, opened, sequences = [], OpenSequences(capacity), 0
    for length in sorted(counts, reverse=True):
        placed = 0
        while placed < counts[length]:
            left = counts[length] - placed
            room, first, count = opened.take(length) or (capacity, sequences, None)
            # A sequence that takes one piece is then the fullest with room for the next.
            each = min(room // length, left)
            used = left // each if count is None else min(count, left // each)
            steps.append((length, placed, each, first, capacity - room))
            placed += each * used
            opened.put(room - each * length, first, used)
            if count is None:
                sequences += used
            else:
                opened.put(room, first + used, count - used)
    return np.array(steps, np.int64).reshape(-1, 5)


def _numbered(pieces: DataFrame, length: str) -> DataFrame:
    """Pieces with the number of their task and their own among those of their length there."""
    schema = T.StructType(pieces.schema.fields + T._parse_datatype_string("_task long, _number long").fields)
    arrow, column = to_arrow_schema(schema), pieces.columns.index(length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), {}
        for batch in batches:
            numbers = []
            for own in batch.column(column).to_pylist():
                numbers.append(seen.get(own, 0))
                seen[own] = numbers[-1] + 1
            added = [pa.array([task] * len(numbers), pa.int64()), pa.array(numbers, pa.int64())]
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(batch.columns + added, arrow)], schema=arrow)

    return pieces.mapInArrow(run, schema)


def pack(pieces: DataFrame, capacity: int = 2048, length: str = "length") -> DataFrame:
    """The pieces with the sequence_id and offset of their place.

    Their ``length`` lies between 1 and ``capacity``.
    """
    columns = pieces.columns
    pieces = stage(_numbered(pieces, length), "numbered-pieces")
    counts = pieces.groupBy(length, "_task").agg(F.count(F.lit(1)).alias("_count"))
    # One row per length and task; each task's pieces follow those of the tasks before it.
    earlier = Window.partitionBy(length).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    begins = counts.select(length, "_task", F.coalesce(F.sum("_count").over(earlier), F.lit(0)).alias("_before"))
    totals = {r[0]: r[1] for r in pieces.groupBy(length).count().collect()}
    steps = best_fit(totals, capacity)
    # Pieces of all lengths in one row of numbers, so that one search finds the step.
    lengths = sorted(totals, reverse=True)
    base = dict(zip(lengths, accumulate((totals[n] for n in lengths), initial=0)))
    offsets = np.zeros(capacity + 1, np.int64)
    offsets[lengths] = [base[n] for n in lengths]
    plan = pieces.sparkSession.sparkContext.broadcast((offsets, offsets[steps[:, 0]] + steps[:, 1], steps))
    schema = T.StructType([pieces.schema[c] for c in columns] + T._parse_datatype_string("sequence_id long, offset long").fields)
    arrow = to_arrow_schema(schema)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offsets, begins, steps = plan.value
        for batch in batches:
            own, number = (batch.column(len(columns) + i).to_numpy() for i in range(2))
            step = np.searchsorted(begins, offsets[own] + number, "right") - 1
            _, first, each, sequence, offset = steps[step].T
            row, within = np.divmod(number - first, np.maximum(each, 1))
            added = [pa.array(sequence + row), pa.array(offset + within * own)]
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(batch.columns[:len(columns)] + added, arrow)], schema=arrow)

    numbered = pieces.join(begins, [length, "_task"]).select(
        *columns, F.col(length).cast("long").alias("_length"), (F.col("_before") + F.col("_number")).alias("_number"))
    return numbered.mapInArrow(place, schema)


def sequences(packed: DataFrame) -> DataFrame:
    """sequence_id, ids and length of the finished sequences, from packed pieces with ids."""
    whole = packed.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("_p"))
    joined = whole.select("sequence_id", F.expr("aggregate(_p, X'', (a, p) -> a || p.ids)").alias("ids"))
    return joined.withColumn("length", (F.octet_length("ids") / 4).cast("long"))
