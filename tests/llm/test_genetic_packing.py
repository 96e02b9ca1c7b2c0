"""Genetic packing: every id lies in one place, no sequence overflows, and few sequences are needed."""

import os
import zlib
from collections import defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from meterwise.llm import genetic_packing, packing
from meterwise.llm.genetic_packing import best_fit, breed, child, fitness, pack_tightly

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def triplets(count, capacity, seed):
    """Lengths that fill ``count`` sequences exactly, three pieces each."""
    draw = np.random.default_rng(seed)
    a = draw.integers(capacity * 2 // 5, capacity // 2, count)
    b = draw.integers(capacity // 4, capacity // 3, count)
    return np.concatenate([a, b, capacity - a - b])


def test_child_keeps_every_piece_within_bounds():
    lengths = triplets(60, 1000, 1)
    draw = np.random.default_rng(2)
    one, other = np.zeros((2, len(lengths)), np.int64)
    best_fit(list(range(len(lengths))), lengths.tolist(), one, [], 1000)
    best_fit(list(range(len(lengths)))[::-1], lengths.tolist(), other, [], 1000)
    for _ in range(50):
        born = child(one, other, lengths, 1000, draw)
        filled = np.bincount(born, lengths)
        assert filled.max() <= 1000 and filled.min() > 0
        one, other = born, one


def test_breeding_beats_best_fit():
    better = 0
    for seed in range(5):
        lengths = triplets(60, 1000, seed)
        plain = np.zeros(len(lengths), np.int64)
        best_fit(np.argsort(-lengths).tolist(), lengths.tolist(), plain, [], 1000)
        packings = []
        for visit in range(10):
            packings = breed(lengths, packings, 1000, visit)
        assert fitness(packings[0], lengths) <= fitness(plain, lengths)
        better += fitness(packings[0], lengths)[0] < fitness(plain, lengths)[0]
    assert better >= 3


@pytest.mark.parametrize("block", [4096, 8])
def test_packing(spark, monkeypatch, block):
    monkeypatch.setattr(genetic_packing, "BLOCK_PIECES", block)
    draw = np.random.default_rng(3)
    texts = [None, "", " \n", "a", "a", "é" * 50, "word " * 500]
    texts += [" ".join(draw.choice(["red", "green", "7", "naïve"], draw.integers(1, 60))) for _ in range(80)]
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)] + [(3, "a", 1, "x"), (None, "b", 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece int, serial string").repartition(3)
    got = pack_tightly(docs, VOCABULARY, capacity=64).collect()
    tokenizer = Tokenizer.from_file(VOCABULARY)
    want = []
    for doc_id, text, *_ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want += [(doc_id, s // 64, s, len(ids[s:s + 64]), zlib.crc32(ids[s:s + 64].tobytes()))
                 for s in range(0, len(ids), 64)]
    assert sorted(map(str, want)) == sorted(str(tuple(r)[:5]) for r in got)
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 64
    assert len(sequences) <= 1.03 * sum(r.length for r in got) / 64 + 1


def test_empty_table(spark):
    assert pack_tightly(spark.createDataFrame([], "doc_id long, text string"), VOCABULARY).count() == 0


def test_only_unknown_words_are_encoded(monkeypatch):
    """A worker that remembers six words, the empty one included, gives right ids for these and for others."""
    class Letters:
        asked = []

        def encode_batch(self, words, add_special_tokens):
            self.asked += words
            return [SimpleNamespace(ids=[ord(x) for x in word]) for word in words]

    monkeypatch.setattr(packing, "KNOWN_WORDS", 6)
    known = packing._KnownWords()
    for texts, new in ((["a bc a", "", "def bc"], ["a", "bc", "", "def"]), (["bc gh ij klm", "a"], ["gh", "ij", "klm"]),
                       (["klm gh def"], ["klm"])):
        Letters.asked = []
        found = packing._token_pieces(Letters(), known, pa.array(texts), 4, 1)
        ids = defaultdict(list)
        for row, start, piece, _ in found:
            assert start == len(ids[row])
            ids[row] += piece.tolist()
        assert [ids[i] for i in range(len(texts))] == [[ord(x) for x in t.replace(" ", "")] + [1] for t in texts]
        assert Letters.asked == new


def test_small_batches_are_tokenized_together():
    batches = [pa.RecordBatch.from_pydict({"text": [str(i)]}) for i in range(5)]
    assert [b.column("text").to_pylist() for b in packing._in_slices(iter(batches))] == [list("01234")]
