"""Packing tokenized documents into fixed-length training sequences.

Packing works on the histogram of piece lengths, not on the pieces.  Lengths
are placed longest first, each into the packs that are filled least, and equal
packs are kept as one pattern with a count.  The patterns are then dealt to the
pieces by their rank among the pieces of the same length.  The histogram has one
entry per possible length, so planning costs the same for any corpus.
"""

from __future__ import annotations

import heapq
import os
import zlib
from collections import defaultdict
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterwise.llm.text import in_text_batches
from meterwise.session import materialize

SEQUENCE_TOKENS = 4096
END_OF_TEXT = 2
#: Groups that the pieces of one length are numbered in, so that no length is sorted by one task.
RANK_GROUPS = 256
#: Bytes of text tokenized at once.
SLICE_BYTES = 10_000_000
#: Words whose ids a worker remembers.
KNOWN_WORDS = 1_000_000
#: Words encoded in one call; the tokenizer's own results take far more memory than the ids.
ENCODED_WORDS = 10_000
#: Words whose ids are put together at once; a longer document is put together alone.
JOINED_WORDS = 100_000
#: Most pieces in a batch that goes back to Spark.
BATCH_PIECES = 500


def packing_patterns(histogram: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Patterns as (count, lengths in the pack) that hold every piece of the histogram once."""
    open_packs: list[tuple[int, int, int, tuple[int, ...]]] = []
    done, serial = [], 0
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            if open_packs and open_packs[0][0] + length <= capacity:
                used, _, count, pack = heapq.heappop(open_packs)
                taken = min(left, count)
                if count > taken:
                    serial += 1
                    heapq.heappush(open_packs, (used, serial, count - taken, pack))
            else:
                used, taken, pack = 0, left, ()
            left -= taken
            if used + length == capacity:
                done.append((taken, (*pack, length)))
            else:
                serial += 1
                heapq.heappush(open_packs, (used + length, serial, taken, (*pack, length)))
    return done + [(count, pack) for _, _, count, pack in open_packs]


def _places(patterns: list[tuple[int, tuple[int, ...]]], capacity: int) -> np.ndarray:
    """Rows (key of the first rank, first sequence, offset), sorted by key = length and rank in one number."""
    rank, sequence, rows = defaultdict(int), 0, []
    for count, pack in patterns:
        offset = 0
        for length in pack:
            rows.append(((length << 48) + rank[length], sequence, offset))
            rank[length] += count
            offset += length
        sequence += count
    return np.array(sorted(rows), np.int64).reshape(-1, 3)


@dataclass
class _KnownWords:
    """Words met so far with their token ids end to end; word i has ids[starts[i]:starts[i + 1]]."""

    words: pa.Array = field(default_factory=lambda: pa.array([], pa.string()))
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint32))
    starts: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int64))


@lru_cache(maxsize=1)
def _tokenizer(model: str):
    """The tokenizer and the words met so far; a worker keeps them from task to task."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_str(model), _KnownWords()


def _word_ids(tokenizer, known: _KnownWords, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token ids, and for each of the distinct words where its own begin and how many they are.

    Only words that are not known yet become Python strings.
    """
    found = pc.index_in(words, value_set=known.words)
    new = words.filter(found.is_null())
    coded, sizes = [known.ids], []
    for first in range(0, len(new), ENCODED_WORDS):
        some = [x.ids for x in tokenizer.encode_batch(new.slice(first, ENCODED_WORDS).to_pylist(),
                                                      add_special_tokens=False)]
        sizes.extend(map(len, some))
        coded.append(np.fromiter(chain.from_iterable(some), np.uint32))
    ids = np.concatenate(coded)
    starts = np.concatenate([known.starts, known.starts[-1] + np.cumsum(np.array(sizes, np.int64))])
    place = pc.fill_null(found, -1).to_numpy().astype(np.int64)
    place[place < 0] = len(known.words) + np.arange(len(new))
    kept = min(len(new), KNOWN_WORDS - len(known.words))
    if kept > 0:
        known.words = pa.concat_arrays([known.words, new.slice(0, kept)])
        known.starts = starts[:len(known.words) + 1].copy()
        known.ids = ids[:known.starts[-1]].copy()
    return ids, starts[place], np.diff(starts)[place]


def _token_pieces(tokenizer, known: _KnownWords, texts: pa.Array, capacity: int, end_id: int):
    """Pieces of each text as (row, start, ids, tokens in the document).

    The tokenizer never joins across white space, so distinct words are encoded
    once and their ids put together again.
    """
    split = pc.ascii_split_whitespace(texts)
    coded = split.flatten().dictionary_encode()
    flat, starts, sizes = _word_ids(tokenizer, known, coded.dictionary)
    all_codes = coded.indices.to_numpy()
    words = split.offsets.to_numpy() - split.offsets[0].as_py()
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(words, words[first] + JOINED_WORDS, "right")) - 1)
        codes = all_codes[words[first]:words[last]]
        lengths = sizes[codes]
        ends = np.cumsum(lengths)
        ids = flat[np.repeat(starts[codes] - (ends - lengths), lengths) + np.arange(lengths.sum())]
        bounds = np.concatenate([[0], ends])[words[first:last + 1] - words[first]]
        for row in range(first, last):
            own = np.append(ids[bounds[row - first]:bounds[row - first + 1]], np.uint32(end_id)).astype("<u4")
            for start in range(0, len(own), capacity):
                yield row, start, own[start:start + capacity], len(own)
        first = last


def _in_slices(batches):
    """The same rows in batches of up to ``SLICE_BYTES``, so that a word is looked up once for more texts."""
    held, size = [], 0
    for batch in batches:
        if held and size + batch.nbytes > SLICE_BYTES:
            yield pa.concat_batches(held)
            held, size = [], 0
        held.append(batch)
        size += batch.nbytes
    if held:
        yield pa.concat_batches(held)


def token_pieces(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = SEQUENCE_TOKENS, with_ids: bool = False, end_id: int = END_OF_TEXT) -> DataFrame:
    """Documents as token pieces of at most ``capacity`` ids; ``end_id`` is added to each document.

    The tokenizer must not join across ASCII white space.
    """
    with open(tokenizer_file, encoding="utf-8") as source:
        model = docs.sparkSession.sparkContext.broadcast(source.read())

    def cut(batches):
        tokenizer, known = _tokenizer(model.value)
        for batch in _in_slices(batches):
            texts = pc.fill_null(batch.column("text"), "")
            size = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy())])
            first = 0
            while first < len(texts):
                last = max(first + 1, int(np.searchsorted(size, size[first] + SLICE_BYTES, "right")) - 1)
                pieces = _token_pieces(tokenizer, known, texts.slice(first, last - first), capacity, end_id)
                for found in batched(pieces, BATCH_PIECES):
                    columns = [
                        batch.column("doc_id").take(pa.array([first + x[0] for x in found], pa.int64())),
                        pa.array([x[1] for x in found], pa.int64()),
                        pa.array([len(x[2]) for x in found], pa.int64()),
                        pa.array([zlib.crc32(x[2].tobytes()) for x in found], pa.int64()),
                        pa.array([x[3] for x in found], pa.int64()),
                    ]
                    if with_ids:
                        bounds = np.concatenate([[0], np.cumsum([len(x[2]) for x in found])])
                        ids = np.concatenate([x[2] for x in found]).astype(np.int32)
                        columns.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), ids))
                    yield pa.RecordBatch.from_arrays(columns, names)
                # a worker lives on after its task, and would keep this memory from those that follow
                pa.default_memory_pool().release_unused()
                first = last

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"] + ["ids"] * with_ids
    schema = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
    return (in_text_batches(docs).select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(cut, schema + ", ids array<int>" * with_ids))


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Pack whole documents into sequences of ``capacity`` tokens with little padding.

    Returns one row per piece: the id, ``start`` (the document's ids before
    it), ``length``, ``ids_crc32`` (of little-endian unsigned 32-bit ids),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (place in the sequence), and
    with ``with_ids`` the token ids.  Documents longer than a sequence are cut.

    NULL and empty texts give the end token alone.  A repeated row is packed as
    often as it occurs.  Other columns are ignored; an empty table gives none.
    """
    pieces = materialize(token_pieces(docs, tokenizer_file, id_col, text_col, capacity, with_ids), "token-pieces")
    # one group per possible length and salt
    grouped = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "start"), F.lit(RANK_GROUPS)))
    counts = grouped.groupBy("length", "salt").agg(F.count("*").alias("n"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).toLocalIterator()}
    places = docs.sparkSession.sparkContext.broadcast(_places(packing_patterns(histogram, capacity), capacity))
    earlier = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("length", "salt", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    in_group = Window.partitionBy("length", "salt").orderBy("doc_id", "start", "ids_crc32")
    ranked = (grouped.withColumn("rank", F.row_number().over(in_group) - 1)
              .join(offsets, ["length", "salt"]).withColumn("rank", F.col("rank") + F.col("first")))

    @F.arrow_udf("struct<sequence_id:bigint,offset:bigint>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        rows = places.value
        key = (length.to_numpy().astype(np.int64) << 48) + rank.to_numpy()
        at = rows[np.searchsorted(rows[:, 0], key, "right") - 1]
        return pa.StructArray.from_arrays([at[:, 1] + key - at[:, 0], at[:, 2]], ["sequence_id", "offset"])

    placed = ranked.withColumn("place", place("length", "rank"))
    return placed.select(F.col("doc_id").alias(id_col), "start", "length", "ids_crc32", "doc_tokens",
                         "place.sequence_id", "place.offset", *["ids"] * with_ids)
