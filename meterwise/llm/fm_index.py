"""Removing passages of words that an earlier document already has, with an FM-index per shard.

A shard's text is indexed as a wavelet matrix over its Burrows-Wheeler
transform.  Documents are streamed through it backwards: each place extends its
match to the left, word by word, and the number of words matched before the
match becomes unique is its matching statistic.  Places whose statistic reaches
the window length lie in a repeated passage.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.llm.arrow_text import SPACES, mix, word_hashes, words
from meterwise.llm.shared_windows import WindowKind, removed_mask, remove_repeats, window_starts

WINDOW_WORDS = 13
ANCHOR_WORDS = 5
_WORD = np.ones(256, bool)
_WORD[SPACES] = False


class WaveletMatrix:
    """Counts of a symbol before any position, from one bit vector per bit of the symbols."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.levels = []
        current = symbols
        for bit in range(max(1, int(n_symbols - 1).bit_length()) - 1, -1, -1):
            bits = (current >> bit & 1).astype(bool)
            padded = np.zeros(-(-(len(bits) + 1) // 64) * 64, bool)
            padded[:len(bits)] = bits
            blocks = np.packbits(padded, bitorder="little").view(np.uint64)
            before = np.append(0, np.cumsum(np.bitwise_count(blocks), dtype=np.int64))[:-1]
            self.levels.append((bit, blocks, before, len(bits) - int(bits.sum())))
            current = np.concatenate([current[~bits], current[bits]])
        # where each symbol's run begins in the last order
        self.first = np.searchsorted(self._keys(np.sort(current)), self._keys(np.arange(n_symbols)))

    def _keys(self, symbols: np.ndarray) -> np.ndarray:
        """The order of the last level: symbols sorted by their bits from the lowest."""
        keys = np.zeros_like(symbols)
        for bit, *_ in self.levels:
            keys |= (symbols >> bit & 1) << (len(self.levels) - 1 - bit)
        return np.sort(keys) if len(symbols) != len(np.unique(symbols)) else keys

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Occurrences of ``symbol`` before ``position``."""
        at = position
        for bit, blocks, before, zeros in self.levels:
            block, inside = at >> 6, (at & 63).astype(np.uint64)
            ones = before[block] + np.bitwise_count(blocks[block] & ((np.uint64(1) << inside) - np.uint64(1)))
            at = np.where(symbol >> bit & 1, zeros + ones, at - ones)
        return at - self.first[symbol]


def _suffix_order(codes: np.ndarray, depth: int) -> np.ndarray:
    """Positions in the order of the ``depth`` symbols from them on, by doubling ranks.

    This is all that backward search for patterns of up to ``depth`` symbols needs.
    """
    rank, known = codes.astype(np.int64), 1
    while True:
        after = np.zeros_like(rank)
        after[:-known] = rank[known:]
        key = rank * (int(rank.max()) + 1) + after
        order = np.argsort(key, kind="stable")
        known *= 2
        if known >= depth:
            return order
        new = np.append(0, np.cumsum(np.diff(key[order]) != 0))
        rank = np.empty_like(new)
        rank[order] = new


def matching_statistics(codes: np.ndarray, places: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For windows starting at ``places``: words matched elsewhere, from the end, and the final interval.

    The search of a window stops once its match is unique.
    """
    order = _suffix_order(codes, window)
    n_codes = int(codes.max()) + 1
    index = WaveletMatrix(codes[order - 1], n_codes)
    below = np.append(0, np.cumsum(np.bincount(codes, minlength=n_codes)))
    matched, interval = np.zeros(len(places), np.int64), np.full(len(places), -1)
    active = np.arange(len(places))
    low, high = np.zeros(len(places), np.int64), np.full(len(places), len(codes))
    for step in range(window - 1, -1, -1):
        symbol = codes[places[active] + step]
        if step == window - 1:
            low, high = below[symbol], below[symbol + 1]
        else:
            low = below[symbol] + index.rank(symbol, low)
            high = below[symbol] + index.rank(symbol, high)
        repeated = high - low > 1
        active, low, high = active[repeated], low[repeated], high[repeated]
        matched[active] += 1
    interval[active] = low
    return matched, interval


def _classes(symbols: np.ndarray, bounds: np.ndarray, window: int) -> np.ndarray:
    """Number the windows of the pieces so that equal ones have equal numbers."""
    # a code of its own separates the pieces
    _, codes = np.unique(symbols, return_inverse=True)
    piece = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    spread = np.zeros(len(symbols) + len(bounds), np.int64)
    spread[np.arange(len(symbols)) + piece] = codes + 1
    starts = np.flatnonzero(window_starts(bounds, len(symbols), window))
    matched, interval = matching_statistics(spread, starts + piece[starts], window)
    repeated = matched == window
    _, shared = np.unique(interval[repeated], return_inverse=True)
    classes = np.arange(len(symbols)) + len(shared)
    classes[starts[repeated]] = shared
    return classes


def _word_symbols(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, at = words(data, offsets, _WORD)
    return word_hashes(data, starts, ends), at


def _word_grams(symbols: np.ndarray, size: int) -> np.ndarray:
    n = len(symbols) - size + 1
    total = symbols[:n].copy()
    for k in range(1, size):
        total *= np.uint64(0xD6E8FEB86659FD93)
        total += symbols[k:k + n]
    return mix(total)


def _kept_words(ids: pa.ChunkedArray, texts: pa.ChunkedArray, spans: pa.Table) -> pa.Table:
    ids = ids.combine_chunks()
    split = pc.ascii_split_whitespace(pc.fill_null(texts, "").combine_chunks())
    flat, ends = split.flatten(), split.offsets.to_numpy()
    real = pc.binary_length(flat).to_numpy(zero_copy_only=False) > 0
    before = np.append(0, np.cumsum(real))
    bounds = before[ends - ends[0]]
    gone = removed_mask(ids.to_numpy(), bounds, spans)
    kept = np.append(0, np.cumsum(~gone))[bounds]
    left = pa.ListArray.from_arrays(pa.array(kept, pa.int32()), flat.filter(pa.array(real)).filter(pa.array(~gone)))
    n_words = np.diff(bounds)
    return pa.table({"doc_id": ids, "n_words": n_words, "n_removed": n_words - np.diff(kept),
                     "kept_text": pc.binary_join(left, " ")})


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window_words: int = WINDOW_WORDS, anchor_words: int = ANCHOR_WORDS) -> DataFrame:
    """Remove every word of a passage that a document with a smaller id also has.

    A passage is ``window_words`` consecutive words; words end at white space
    and are compared as they are.  Returns one row per input row: the id,
    ``n_words``, ``n_removed`` and ``kept_text`` (the words left, joined by one
    space).  Passages are judged on the input, not on what is left.

    NULL texts have no words.  Rows repeated with one id are the same document
    and do not remove each other.  Other columns are ignored.  A document is
    worked on in one piece, so memory grows with the longest one.
    """
    kind = WindowKind(window_words, anchor_words, _word_symbols, _word_grams, _classes, np.uint64)
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return remove_repeats(source, kind, _kept_words,
                          "doc_id bigint, n_words bigint, n_removed bigint, kept_text string"
                          ).withColumnRenamed("doc_id", id_col)
