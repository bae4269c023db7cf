"""Score documents by a hierarchical Pitman-Yor language model of the corpus.

1. Words are counted over the training documents; a document's end is the empty word,
   which also stands before its first word.  Gibbs sweeps over a restaurant of all words,
   whose base is a spelling model, give every word a probability (``pitman_yor``).  What
   all known words leave is the probability of meeting a new word.
2. The ``head`` most frequent words get numbers of their own.  The others share numbers by
   their hash: about two words a number with a million of them.  Given its number, such a
   word is drawn by its probability of step 1.
3. Every occurrence of a word with the two before it goes, as one number, to the bucket
   of the word before it.  A bucket therefore holds whole restaurants: for two preceding
   words, and for one, whose customers are the tables of the former.  The occurrences are
   shuffled once and staged.
4. All buckets seat their customers once.  The tables of one preceding word are the
   customers of a restaurant of all numbered words.  Given that, the buckets seat them
   again in sweeps, and an occurrence has the mean probability over those after the first.

A word before more than a bucket's occurrences has several buckets, dealt by the word
before it; where both are very frequent, by the word after them, too.  What the first
seating finds in these buckets is added up, so that the restaurant for that word, and the
totals of those for two very frequent words, are those of all training documents.  So are
the discounts, which are estimated after the first seating.
Random draws are made from the words themselves, so results do not depend on partitions.

Cases: a null or empty text is just its end; every word unknown in training counts as
the same event, a new word, as likely as its number suggests; without training documents
that event is certain.  Rows with a null or repeated key are scored each by its own text.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from payrail.llm.common import FREE_SHUFFLES, LOWER, settings, stage
from payrail.llm.pitman_yor import BITS, STRENGTH, Contexts, Restaurants, Spelling, discount, mixed, seat, spell

#: Words that a task counts at once.
COUNTED = 2_000_000
PART = 200_000
#: Occurrences in a bucket, and in what a task sends to the buckets at once.
BUCKET = 500_000
SENT = 500_000
LEARNED = 3 * BITS
WORDS = (1 << LEARNED) - 1
#: Numbers that less frequent words share; those of frequent words follow.
SHARED = 1 << BITS - 1
#: Two preceding words with more buckets each than this are dealt by the word after them.
WIDE = 4
#: Words with buckets of their own whose restaurants a task seats at first.
SEATED = 64
#: Numbered words whose tables go in one row.
BLOCK = 4096
#: The discount of the first seating.
FIRST_CUT = 0.75
#: Texts reach Python in small batches, which keeps tasks small.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
#: A row of the staged occurrences is a whole bucket, so tasks read one at a time.
ONE_AT_A_TIME = {"spark.sql.parquet.columnarReaderBatchSize": "1"}


def tokens(text: bytes) -> list[bytes]:
    """The words and the end."""
    return [*text.translate(LOWER).split(), b""]


def word_counts(docs: DataFrame, training: Column) -> DataFrame:
    """(word, n, others): occurrences in the training documents and in the others."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = {True: [], False: []}

        def flush(learned: bool) -> pa.RecordBatch:
            found = pc.value_counts(pa.chunked_array(waiting[learned], pa.binary()))
            waiting[learned].clear()
            n = found.field("counts").to_numpy()
            return pa.RecordBatch.from_pydict({"word": found.field("values"), "n": n * learned, "others": n * (not learned)})

        for batch in batches:
            texts = {True: [], False: []}
            for text, learned in zip(*(column.to_pylist() for column in batch.columns)):
                texts[learned] += tokens(text or b"")
            for learned, words in texts.items():
                waiting[learned].append(pa.array(words, pa.binary()))
                if sum(map(len, waiting[learned])) > COUNTED:
                    yield flush(learned)
        yield flush(True)
        yield flush(False)

    return (docs.select(F.col("text").cast("binary"), F.coalesce(training, F.lit(False)))
            .mapInArrow(run, "word binary, n long, others long")
            .groupBy("word").agg(F.sum("n").alias("n"), F.sum("others").alias("others")))


class WordModel:
    """The state after one sweep: the spelling model and the totals of the word tables."""

    def __init__(self, spelling: np.ndarray | None, tables: int, cut: float, total: int):
        self.spelling, self.tables, self.cut, self.total = spelling, tables, cut, total

    def draw(self, part: pa.RecordBatch, seed: int):
        """(codes, starts, tables, probability) of the words under this state."""
        words, customers, keys = part.column(0).to_pylist(), part.column(1).to_numpy(), part.column(2).to_numpy()
        codes, starts = spell(words)
        if self.spelling is None:  # before the first sweep every word has one table
            return codes, starts, np.minimum(customers, 1), None
        spelled = 10.0 ** np.add.reduceat(self.spelling[codes], starts, dtype=np.float64)
        new = (STRENGTH + self.cut * self.tables) * spelled
        seats = seat(customers, new, self.cut, keys, seed)
        return codes, starts, seats, (customers - self.cut * seats + new) / (STRENGTH + self.total)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin in range(0, batch.num_rows, PART):
            yield batch.slice(begin, PART)


def sweep(counts: DataFrame, state: WordModel, number: int) -> WordModel:
    """Seat all words given ``state`` and learn the spelling from their tables."""
    shared = counts.sparkSession.sparkContext.broadcast(state)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, tables = np.zeros(32**3 * 256, np.int64), 0
        for part in _parts(batches):
            codes, starts, seats, _ = shared.value.draw(part, number)
            np.add.at(gathered, codes, np.repeat(seats, np.diff(np.append(starts, len(codes)))))
            tables += int(seats.sum())
        used = np.flatnonzero(gathered)
        yield pa.RecordBatch.from_pydict({"code": np.append(used, -1), "n": np.append(gathered[used], tables)})

    rows = (counts.mapInArrow(run, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))).toArrow()
    shared.destroy()
    code, n = (rows.column(i).to_numpy() for i in (0, 1))
    order = np.argsort(code)
    code, n = code[order], n[order]
    tables = int(n[code < 0].sum())
    return WordModel(Spelling(code[code >= 0], n[code >= 0], number).log10, tables, state.cut, state.total)


def score_words(counts: DataFrame, sweeps: int) -> DataFrame:
    """(word, n, others, log_p) of the words with n > 0; log_p is the log10 probability."""
    counts = counts.where("n > 0").select("word", "n", F.xxhash64("word").alias("_key"), "others")
    names = [*counts.columns, "log_p"]
    total, once, twice = counts.agg(F.sum("n"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    states = [WordModel(None, 0, discount(once, twice), total or 0)]
    for number in range(sweeps):
        states.append(sweep(counts, states[-1], number))
    shared = counts.sparkSession.sparkContext.broadcast(states[2:] or states[1:])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            mean = sum(state.draw(part, sweeps)[3] for state in shared.value) / len(shared.value)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(np.log10(np.maximum(mean, 1e-300)))], names)

    scored = counts.mapInArrow(run, T.StructType([*counts.schema, T.StructField("log_p", T.DoubleType())]))
    scored = stage(scored.drop("_key"), "word-scores")
    shared.destroy()
    return scored


def least_count(scored: DataFrame, most: int) -> int:
    """The least count that no more than ``most`` words reach."""
    least, words = 2**62, 0
    for row in scored.groupBy("n").agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("n")).limit(most).collect():
        words += row.words
        if words > most:
            break
        least = row.n
    return least


def pack(values: np.ndarray) -> bytes:
    """Numbers byte by byte, first all lowest bytes, compressed."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T
    return pa.compress(np.ascontiguousarray(planes), "zstd", asbytes=True)


def unpack(data: bytes, size: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, size * width, "zstd"), np.uint8).reshape(width, size)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


class Numbering:
    """The numbers of words, the chance of each number, and the bucket of every occurrence."""

    def __init__(self, counts: DataFrame, scored: DataFrame, head: int):
        least = least_count(scored, head)
        words = scored.where(F.col("n") >= least).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
        self.words = words["word"].combine_chunks()
        n, chances = words["n"].to_numpy(), 10.0 ** words["log_p"].to_numpy()
        self.base = np.log10(n + 1.0)

        rest, number = F.col("n") < least, (F.crc32("word") % SHARED).alias("number")
        times = counts.where(rest).groupBy(number).agg(F.sum(F.col("n") + F.col("others"))).toArrow()
        shared = scored.where(rest).groupBy(number).agg(F.sum(F.pow(F.lit(10.0), "log_p"))).toArrow()
        self.new = max(1 - chances.sum() - sum(shared.column(1).to_pylist()), 1e-12)
        self.chances = np.append(np.full(SHARED, self.new / SHARED), chances)
        self.chances[shared["number"].to_numpy()] += shared.column(1).to_numpy()
        everywhere = np.append(np.zeros(SHARED, np.int64), n + words["others"].to_numpy())
        everywhere[times["number"].to_numpy()] = times.column(1).to_numpy()
        self.shards = everywhere // BUCKET + 1
        own = np.where(self.shards > 1, self.shards, 0)
        #: Buckets of many words; those of a single one follow.
        self.mixed_buckets = int(everywhere[own == 0].sum()) // BUCKET + 1
        self.first_bucket = self.mixed_buckets + np.cumsum(own) - own

    def number(self, words: list[bytes]) -> np.ndarray:
        found = pc.index_in(pa.array(words, self.words.type), value_set=self.words).fill_null(-1).to_numpy().astype(np.int64) + SHARED
        rest = np.flatnonzero(found < SHARED)
        found[rest] = np.fromiter((zlib.crc32(words[i]) % SHARED for i in rest), np.int64, len(rest))
        return found

    def bucket(self, before: np.ndarray, second: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The bucket of ``word`` after ``second`` and ``before``."""
        shards = self.shards[before]
        wide = (shards > WIDE) & (self.shards[second] > WIDE)
        part = mixed(second << BITS | np.where(wide, word, 0), 0) % shards.astype(np.uint64)
        return np.where(shards > 1, self.first_bucket[before] + part.astype(np.int64),
                        (mixed(before, 0) % np.uint64(self.mixed_buckets)).astype(np.int64))

    def send(self, word: np.ndarray, lengths: np.ndarray, learned: np.ndarray) -> Iterator[tuple[int, int, bytes, bytes]]:
        """(bucket, size, codes, documents) of all occurrences in the numbered texts, which
        follow each other in ``word``."""
        ends = np.cumsum(lengths)
        before = np.roll(word, 1)
        before[ends - lengths] = word[ends - 1]  # the end also stands before the first word
        second = np.roll(before, 1)
        second[ends - lengths] = word[ends - 1]
        document = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        bucket = self.bucket(before, second, word)
        codes = learned[document].astype(np.int64) << LEARNED | before << 2 * BITS | second << BITS | word
        order = np.argsort(bucket, kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
            yield int(bucket[own[0]]), len(own), pack(codes[own]), pack(np.diff(document[own], prepend=np.int32(0)))


SENT_ROW = "bucket long, sender long, size int, codes binary, documents binary"


def send_occurrences(docs: DataFrame, key: str, training: Column, numbering) -> DataFrame:
    """One row per bucket with all that was sent to it.  What a document's own sums need
    travels along, in a bucket of its own for each sender."""
    own = T.StructType([T.StructField("key", docs.schema[key].dataType), T.StructField("n_tokens", T.LongType()), T.StructField("known", T.LongType()),
                        T.StructField("base", T.DoubleType()), T.StructField("shared", T.DoubleType()),
                        T.StructField("rest", T.ArrayType(T.BinaryType()))])
    schema = T.StructType([*T._parse_datatype_string(SENT_ROW), T.StructField("own", T.ArrayType(own))])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sender = TaskContext.get().partitionId() << 32
        base, chances = np.append(numbering.value.base, 0.0), numbering.value.chances
        names, texts, learned, waiting = [], [], [], 0

        def flush() -> pa.RecordBatch:
            words = [word for text in texts for word in text]
            lengths = np.fromiter(map(len, texts), np.int64, len(texts))
            at, starts = numbering.value.number(words), np.cumsum(lengths) - lengths
            frequent = at >= SHARED
            sums = (np.add.reduceat(values, starts).tolist() for values in (
                frequent.astype(np.int64), np.where(frequent, base[np.maximum(at - SHARED, 0)], 0.0), np.where(frequent, 0.0, np.log10(chances[at]))))
            rest = np.flatnonzero(~frequent)
            ends = np.searchsorted(rest, starts + lengths).tolist()
            owns = [{"key": name, "n_tokens": size, "known": known, "base": own, "shared": shared, "rest": [words[i] for i in rest[begin:end]]}
                    for name, size, known, own, shared, begin, end in zip(names, lengths.tolist(), *sums, [0, *ends], ends)]
            rows = [{"bucket": bucket, "sender": sender, "size": size, "codes": codes, "documents": documents}
                    for bucket, size, codes, documents in numbering.value.send(at, lengths, np.array(learned))]
            rows.append({"bucket": -1 - sender, "sender": sender, "own": owns})
            return pa.RecordBatch.from_pylist(rows, arrow)

        for batch in batches:
            for name, text, known in zip(*(column.to_pylist() for column in batch.columns)):
                names.append(name), texts.append(tokens(text or b"")), learned.append(known)
                waiting += len(texts[-1])
                if waiting > SENT:
                    yield flush()
                    sender, names, texts, learned, waiting = sender + 1, [], [], [], 0
        if texts:
            yield flush()

    sent = docs.select(key, F.col("text").cast("binary"), F.coalesce(training, F.lit(False))).mapInArrow(run, schema)
    return stage(sent.groupBy("bucket").agg(F.collect_list(F.struct(*schema.names[1:])).alias("sent")), "word-occurrences")


def tally(codes: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different codes in order, each with the sum of its numbers."""
    order = np.argsort(codes)
    codes = codes[order]
    starts = np.flatnonzero(np.diff(codes, prepend=-1))
    return codes[starts], np.add.reduceat(n[order], starts) if len(starts) else n


class Bucket:
    """What was sent to a bucket, unpacked piece by piece."""

    def __init__(self, sent: pa.ListScalar):
        columns = dict(zip((field.name for field in sent.values.type), sent.values.flatten()))
        self.senders, self.sizes = (columns[name].to_pylist() for name in ("sender", "size"))
        self.packed, self.documents = columns["codes"], columns["documents"]

    def codes(self, piece: int) -> np.ndarray:
        return unpack(self.packed[piece].as_buffer(), self.sizes[piece], np.int64)

    def document(self, piece: int) -> np.ndarray:
        return np.cumsum(unpack(self.documents[piece].as_buffer(), self.sizes[piece], np.int32))

    def customers(self) -> tuple[np.ndarray, np.ndarray]:
        """Every different code, and how often it was learned."""
        codes, n = np.zeros(0, np.int64), np.zeros(0, np.int64)
        waiting, size = [], 0
        for piece in range(len(self.sizes)):
            waiting.append(self.codes(piece))
            size += self.sizes[piece]
            if size > BUCKET or piece == len(self.sizes) - 1:
                new = np.concatenate(waiting)
                new = np.sort((new & WORDS) << 1 | new >> LEARNED)
                starts = np.flatnonzero(np.diff(new >> 1, prepend=-1))
                new, learned = new[starts] >> 1, np.add.reduceat(new & 1, starts)
                codes, n = tally(np.append(codes, new), np.append(n, learned)) if len(codes) else (new, learned)
                waiting, size = [], 0
        return codes, n


class Seating:
    """What all buckets found when they seated their customers for the first time.

    ``words`` has the tables of every word after one other, ``cuts`` the discounts after two
    words and after one.  ``pairs`` are restaurants for one preceding word whose buckets
    hold that word alone.  ``contexts``, ``customers`` and ``tables`` are the totals for two very
    frequent preceding words."""

    WORD, PAIR, CONTEXT, TWO, ONE = range(5)

    def __init__(self, buckets: DataFrame, numbering: Numbering):
        spark, base = buckets.sparkSession, numbering.chances
        shared = spark.sparkContext.broadcast((base, numbering.mixed_buckets, numbering.shards > WIDE))
        found = (buckets.where("bucket >= 0").select("bucket", "sent").mapInArrow(lambda batches: Seating._seat(batches, *shared.value), "kind int, code long, n long, m long")
                 .groupBy("kind", "code").agg(F.sum("n").alias("n"), F.sum("m").alias("m")))
        found = stage(found, "first-tables")
        pair = T._parse_datatype_string("before long, size int, words binary, customers binary")
        self.pairs = stage(found.where(F.col("kind") == self.PAIR).select(F.shiftright("code", BITS).alias("before"), "code", "n")
                           .groupBy("before").applyInArrow(self._pack, pair), "frequent-words")
        blocks = (self.pairs.coalesce(int((numbering.shards > 1).sum()) // SEATED + 1)
                  .mapInArrow(lambda batches: Seating._seat_pairs(batches, shared.value[0]), "block int, tables array<long>")
                  .groupBy("block").applyInArrow(self._add, "block int, tables array<long>").toArrow())
        shared.destroy()
        seated = np.zeros(len(base) + 2, np.int64)
        for block, tables in zip(blocks["block"].to_pylist(), blocks["tables"]):
            seated[block * BLOCK:(block + 1) * BLOCK] = tables.values.to_numpy()
        rows = found.where(F.col("kind") != self.PAIR).toArrow().sort_by("code")
        kind, code, n, m = (rows[name].to_numpy() for name in ("kind", "code", "n", "m"))
        self.words = seated[:-2]
        self.words[code[kind == self.WORD]] += n[kind == self.WORD]
        self.cuts = tuple(discount(int(n[kind == level].sum() + once), int(m[kind == level].sum() + twice))
                          for level, once, twice in ((self.TWO, 0, 0), (self.ONE, *seated[-2:])))
        wide = kind == self.CONTEXT
        self.contexts, self.customers, self.tables = code[wide], n[wide], m[wide]

    @classmethod
    def _rows(cls, kind: int, code: np.ndarray, n: np.ndarray, m: np.ndarray | None = None) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"kind": np.full(len(code), kind, np.int32), "code": code, "n": n, "m": np.zeros(len(n), np.int64) if m is None else m})

    @classmethod
    def _once_twice(cls, kind: int, customers: np.ndarray) -> pa.RecordBatch:
        return cls._rows(kind, np.zeros(1, np.int64), np.array([(customers == 1).sum()]), np.array([(customers == 2).sum()]))

    @classmethod
    def _seat(cls, batches: Iterator[pa.RecordBatch], base: np.ndarray, mixed_buckets: int, wide: np.ndarray) -> Iterator[pa.RecordBatch]:
        tables = np.zeros(len(base), np.int64)
        for batch in batches:
            for bucket, sent in zip(batch.column(0).to_pylist(), batch.column(1)):
                codes, customers = Bucket(sent).customers()
                yield cls._once_twice(cls.TWO, customers)
                if bucket < mixed_buckets:
                    contexts = Contexts(codes, customers, base, (FIRST_CUT, FIRST_CUT))
                    contexts.sweep(0)
                    yield cls._once_twice(cls.ONE, contexts.one.customers)
                    tables += contexts.tables(len(base))
                    continue
                two = Restaurants(codes, customers, FIRST_CUT)
                two.sit(base[two.word], 0)
                before = codes[0] >> 2 * BITS
                learned = customers > 0
                yield cls._rows(cls.PAIR, *tally(before << BITS | two.word[learned], two.tables[learned]))
                if wide[before]:
                    many = wide[codes >> BITS & SHARED * 2 - 1]
                    context, n = tally(codes[many] >> BITS, customers[many])
                    yield cls._rows(cls.CONTEXT, context, n, tally(codes[many] >> BITS, two.tables[many])[1])
        used = np.flatnonzero(tables)
        yield cls._rows(cls.WORD, used, tables[used])

    @staticmethod
    def _pack(pairs: pa.Table) -> pa.Table:
        codes, n = tally(pairs["code"].to_numpy(), pairs["n"].to_numpy())
        return pa.table({"before": codes[:1] >> BITS, "size": np.array([len(codes)], np.int32), "words": [pack(np.diff(codes & SHARED * 2 - 1, prepend=0))], "customers": [pack(n)]})

    @staticmethod
    def _pairs(batches: Iterator[pa.RecordBatch], cut: float) -> Iterator[Restaurants]:
        for batch in batches:
            for row in batch.to_pylist():
                words = np.cumsum(unpack(row["words"], row["size"], np.int64))
                yield Restaurants(row["before"] << BITS | words, unpack(row["customers"], row["size"], np.int64), cut)

    @classmethod
    def _seat_pairs(cls, batches: Iterator[pa.RecordBatch], base: np.ndarray) -> Iterator[pa.RecordBatch]:
        """The tables of every word, added up over a task's restaurants, and how many
        dishes there have one and two customers; in blocks, as many for any number of restaurants."""
        sums = np.zeros(len(base) + 2, np.int64)
        for one in cls._pairs(batches, FIRST_CUT):
            one.sit(base[one.word], 1)
            sums[one.word] += one.tables
            sums[-2:] += (one.customers == 1).sum(), (one.customers == 2).sum()
        starts = np.arange(0, len(sums), BLOCK, dtype=np.int32)
        tables = pa.ListArray.from_arrays(np.append(starts, np.int32(len(sums))), sums)
        yield pa.RecordBatch.from_pydict({"block": starts // BLOCK, "tables": tables})

    @staticmethod
    def _add(rows: pa.Table) -> pa.Table:
        sums = rows["tables"].combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1).sum(axis=0)
        return pa.table({"block": rows["block"][:1], "tables": [sums]})

    def root(self, base: np.ndarray, sweeps: int) -> np.ndarray:
        """The probability of every numbered word without regard to the words before it; its
        customers are the tables of all words before it."""
        words, chances = Restaurants(np.arange(len(base)), self.words), []
        for number in range(sweeps):
            words.sit(base, number)
            chances.append(words.chances(base))
        return np.mean(chances[1:] or chances, axis=0)

    def parents(self, numbering: Numbering, root, sweeps: int) -> DataFrame:
        """For every bucket of a single word: the words after it and their probabilities.
        ``rest`` times its probability in ``root`` is that of a word never seen there."""
        cut, buckets = self.cuts[1], {int(word): (int(numbering.first_bucket[word]), int(numbering.shards[word])) for word in np.flatnonzero(numbering.shards > 1)}

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for one in Seating._pairs(batches, cut):
                parent, chances, rest = root.value[one.word], [], []
                for number in range(sweeps):
                    one.sit(parent, 2 * number + 1)
                    chances.append(one.chances(parent))
                    rest.append((STRENGTH + one.cut * one.tables.sum()) / (STRENGTH + one.customers.sum()))
                words, chance = pack(np.diff(one.word, prepend=0)), pack(np.mean(chances[1:] or chances, axis=0).astype(np.float32))
                first, shards = buckets[int(one.codes[0] >> BITS)]
                for bucket in range(first, first + shards):
                    yield pa.RecordBatch.from_pydict({"bucket": [bucket], "known": pa.array([len(one.word)], pa.int32()), "words": [words], "chances": [chance], "rest": [float(np.mean(rest[1:] or rest))]})

        return self.pairs.mapInArrow(run, "bucket long, known int, words binary, chances binary, rest double")


def score_occurrences(buckets: DataFrame, numbering: Numbering, sweeps: int) -> DataFrame:
    """(sender, at, own, model): every document with the log10 probability of its numbers."""
    seating = Seating(buckets, numbering)
    context = buckets.sparkSession.sparkContext
    root = context.broadcast(seating.root(numbering.chances, sweeps))
    wide = context.broadcast((np.append(seating.contexts, 2**62), np.append(seating.customers, -1), np.append(seating.tables, -1)))
    cuts = seating.cuts

    def chances_in_mixed(codes: np.ndarray, customers: np.ndarray) -> Iterator[np.ndarray]:
        contexts = Contexts(codes, customers, root.value, cuts)
        for number in range(sweeps):
            contexts.sweep(number)
            yield contexts.chances()

    def chances_after_one(codes: np.ndarray, customers: np.ndarray, parent: dict) -> Iterator[np.ndarray]:
        known, whole_customers, whole_tables = wide.value
        before = codes[np.flatnonzero(np.diff(codes >> BITS, prepend=-1))] >> BITS
        at = np.searchsorted(known, before)
        at[known[at] != before] = len(known) - 1
        two = Restaurants(codes, customers, cuts[0], (whole_customers[at], whole_tables[at]))
        chances = root.value * (parent["rest"] or 1.0)
        if parent["words"] is not None:
            chances[np.cumsum(unpack(parent["words"], parent["known"], np.int64))] = unpack(parent["chances"], parent["known"], np.float32)
        chances = chances[two.word]
        for number in range(sweeps):
            two.sit(chances, 2 * number)
            yield two.chances(chances)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sent, parent in zip(batch.column(0), batch.drop_columns("sent").to_pylist()):
                sent = Bucket(sent)
                codes, customers = sent.customers()
                single = parent["bucket"] >= numbering_mixed
                total, states = 0.0, 0
                for number, chances in enumerate(chances_after_one(codes, customers, parent) if single else chances_in_mixed(codes, customers)):
                    if number or sweeps == 1:
                        total, states = total + chances, states + 1
                log, rows = np.log10(total / states), []
                for piece, sender in enumerate(sent.senders):
                    document = sent.document(piece)
                    starts = np.flatnonzero(np.diff(document, prepend=-1))
                    sums = np.add.reduceat(log[np.searchsorted(codes, sent.codes(piece) & WORDS)], starts)
                    rows.append({"sender": sender, "bucket": parent["bucket"], "size": len(starts), "sums": sums.astype(np.float32).tobytes(),
                                 "documents": pack(np.diff(document[starts], prepend=0).astype(np.int32))})
                yield pa.RecordBatch.from_pylist(rows, scored)

    fields = T._parse_datatype_string("sender long, bucket long, size int, sums binary, documents binary")
    scored = to_arrow_schema(fields)
    numbering_mixed = numbering.mixed_buckets
    single = buckets.where(F.col("bucket") >= numbering_mixed).select("bucket", "sent").join(seating.parents(numbering, root, sweeps), "bucket", "left")
    both = buckets.where(F.col("bucket").between(0, numbering_mixed - 1)).select("bucket", "sent").unionByName(single, allowMissingColumns=True)
    sums = both.select("sent", "bucket", "known", "words", "chances", "rest").mapInArrow(score, fields)
    sums = sums.groupBy("sender").agg(F.collect_list(F.struct("bucket", "size", "sums", "documents")).alias("sums"))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sender, size, found in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                model = np.zeros(size)
                for s in sorted(found.as_py(), key=lambda s: s["bucket"]):
                    model[np.cumsum(unpack(s["documents"], s["size"], np.int32))] += np.frombuffer(s["sums"], np.float32)
                yield pa.RecordBatch.from_pydict({"sender": [sender], "model": pa.array([model.tolist()], pa.list_(pa.float64()))})

    own = buckets.where("bucket < 0").select(F.col("sent")[0]["sender"].alias("sender"), F.col("sent")[0]["own"].alias("own"))
    model = sums.join(own.select("sender", F.size("own").alias("size")), "sender").select("sender", "size", "sums").mapInArrow(add, "sender long, model array<double>")
    return (own.join(model, "sender").select("sender", F.posexplode(F.arrays_zip("own", "model")).alias("at", "_both"))
            .select("sender", "at", "_both.own.*", "_both.model"))


def score_documents(docs: DataFrame, training: Column, key: str = "doc_id", sweeps: int = 3, head: int = 300_000) -> DataFrame:
    """``key``, n_tokens, n_known, train_tokens, base_score (add-one counts) and score (the
    model's log10 probability) for every document.  ``training`` says which rows to learn
    from; ``head``, at most half a million, how many words have numbers of their own."""
    spark = docs.sparkSession
    with settings(spark, FREE_SHUFFLES | SMALL_BATCHES):
        counts = stage(word_counts(docs, training), "word-counts")
        total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
        scored = score_words(counts, sweeps)
        numbering = Numbering(counts, scored, head)
        shared = spark.sparkContext.broadcast(numbering)
        buckets = send_occurrences(docs, key, training, shared)
        shared.destroy()
        with settings(spark, ONE_AT_A_TIME):
            sums = stage(score_occurrences(buckets, numbering, sweeps), "document-sums")
    tail = (sums.select("sender", "at", F.explode("rest").alias("word")).join(scored, "word", "left").groupBy("sender", "at").agg(
        F.count("n").alias("_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("_base"),
        F.sum(F.coalesce("log_p", F.lit(math.log10(numbering.new)))).alias("_model")))
    both = lambda own, other: F.col(own) + F.coalesce(other, F.lit(0))
    return sums.drop("rest").join(tail, ["sender", "at"], "left").select(
        F.col("key").alias(key), "n_tokens", both("known", "_known").cast("long").alias("n_known"), F.lit(int(total)).alias("train_tokens"),
        (both("base", "_base") - F.col("n_tokens") * math.log10(total + distinct + 1)).alias("base_score"),
        (both("model", "_model") - F.col("shared")).alias("score"))
