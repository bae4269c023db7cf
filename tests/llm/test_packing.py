import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from payrail.llm.packing import best_fit, pack, sequences, token_pieces
from tests.llm.texts import documents, odd_texts


def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def one_by_one(lengths, capacity):
    """Best fit decreasing, a piece at a time: how full each sequence gets."""
    bins = []
    for length in sorted(lengths, reverse=True):
        fitting = [b for b in bins if sum(b) + length <= capacity]
        if fitting:
            max(fitting, key=sum).append(length)
        else:
            bins.append([length])
    return sorted(map(sum, bins))


def test_steps_equal_best_fit_one_by_one():
    rng = random.Random(8)
    for capacity in (1, 7, 30, 100):
        for _ in range(60):
            lengths = [min(capacity, 1 + int(rng.expovariate(3 / capacity))) for _ in range(rng.randrange(150))]
            counts = {n: lengths.count(n) for n in set(lengths)}
            steps = best_fit(counts, capacity).tolist()
            bins = defaultdict(list)
            for i, (length, first, each, sequence, offset) in enumerate(steps):
                follows = i + 1 < len(steps) and steps[i + 1][0] == length
                for number in range((steps[i + 1][1] if follows else counts[length]) - first):
                    own = bins[sequence + number // each]
                    assert sum(own) == offset + number % each * length
                    own.append(length)
            assert sorted(map(sum, bins.values())) == one_by_one(lengths, capacity)


def test_number_of_steps_does_not_depend_on_the_number_of_pieces():
    rng = random.Random(9)
    for power in (3, 6, 12):
        counts = {n: rng.randrange(1, 10 ** power) for n in range(1, 2049)}
        assert len(best_fit(counts, 2048)) < 40 * 2048


def test_packed_sequences_hold_every_document(spark):
    texts = odd_texts() + ["<|endoftext|> is text", "Mixed İ Σας 123 don't x́ y"]
    docs = documents(spark, texts, extra="piece")
    model = Tokenizer.from_file(tokenizer_path())
    model.encode_special_tokens = True
    want = {r.doc_id: [*model.encode(r.text or "", add_special_tokens=False).ids, 0] for r in docs.collect()}
    packed = pack(token_pieces(docs, tokenizer_path(), capacity=100), 100).cache()
    whole = {r.sequence_id: np.frombuffer(r.ids, "<u4").tolist() for r in sequences(packed).collect()}
    assert max(map(len, whole.values())) <= 100 and sum(map(len, whole.values())) == sum(map(len, want.values()))
    found = defaultdict(list)
    for r in sorted(packed.collect(), key=lambda r: (r.doc_id, r.piece)):
        assert (r.piece, r.start) == (len(found[r.doc_id]) / 100, len(found[r.doc_id]))
        assert zlib.crc32(r.ids) == zlib.crc32(np.array(whole[r.sequence_id][r.offset:r.offset + r.length], "<u4").tobytes())
        found[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert found == want
    lengths = [min(100, len(ids) - at) for ids in want.values() for at in range(0, len(ids), 100)]
    assert len(whole) == len(one_by_one(lengths, 100))


def test_no_documents(spark):
    assert pack(token_pieces(documents(spark, ["a"]).limit(0), tokenizer_path())).count() == 0
