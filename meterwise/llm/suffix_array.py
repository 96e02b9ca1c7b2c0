"""Removing byte strings that an earlier document already has, with suffix arrays built by induced sorting.

Suffixes are classed by whether the next one is larger or smaller.  The
leftmost smaller ones are sorted first, by recursion on the string of their
names, and induce the order of all others in two linear passes.  The passes work
bucket by bucket, so each step handles many suffixes at once.  Strings of names
have too many buckets for that; there the order is induced by a sort.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.llm.arrow_text import mix, text_slices
from meterwise.llm.shared_windows import WindowKind, removed_mask, remove_repeats

WINDOW_BYTES = 50
ANCHOR_BYTES = 24
#: A byte that UTF-8 text never holds; it ends each piece.
_END = 255
#: Symbols up to which suffixes are induced bucket by bucket; both ways give the same order.
FEW_SYMBOLS = 256


class _Buckets:
    """One list of suffixes per first symbol, all in one array."""

    def __init__(self, sizes: np.ndarray):
        self.start = np.cumsum(sizes) - sizes
        self.end = self.start.copy()
        self.held = np.empty(int(sizes.sum()), np.int32)

    def add(self, places: np.ndarray, symbols: np.ndarray) -> None:
        """Append ``places`` to the buckets of their symbols, keeping their order."""
        order = np.argsort(symbols, kind="stable")
        counts = np.bincount(symbols, minlength=len(self.end))
        target = (self.end - (np.cumsum(counts) - counts))[symbols[order]]
        target += np.arange(len(places))
        self.held[target] = places[order]
        self.end += counts

    def __getitem__(self, symbol: int) -> np.ndarray:
        return self.held[self.start[symbol]:self.end[symbol]]


def _with_own(current: np.ndarray, run: np.ndarray) -> np.ndarray:
    """``current``, then the suffixes one place before them with the same first symbol, and so on.

    ``run`` tells for each place how many equal symbols stand right before it.
    """
    more = run[current]
    if not more.any():
        return current
    ends = np.cumsum(more + 1)
    step = np.arange(ends[-1]) - np.repeat(ends - more - 1, more + 1)
    return (np.repeat(current, more + 1) - step)[np.argsort(step, kind="stable")]


def _induce(text: np.ndarray, n_symbols: int, ordered: np.ndarray) -> np.ndarray:
    """All suffixes in order, from the leftmost smaller ones in theirs.  The last symbol is 0 and unique."""
    sizes = np.bincount(text, minlength=n_symbols)
    seeds = _Buckets(np.bincount(text[ordered], minlength=n_symbols))
    seeds.add(ordered, text[ordered])
    larger, smaller = _Buckets(sizes), _Buckets(sizes)
    places = np.arange(len(text))
    run = places - np.maximum.accumulate(np.where(np.append(True, text[1:] != text[:-1]), places, 0))
    ordered_larger = []
    for symbol in range(n_symbols):
        own = _with_own(larger[symbol], run)
        ordered_larger.append(own)
        before = np.concatenate([own, seeds[symbol]]) - 1
        symbols = text[before]
        use = (symbols > symbol) & (before >= 0)
        if use.any():
            larger.add(before[use], symbols[use])
    out = []
    for symbol in range(n_symbols - 1, -1, -1):
        own = _with_own(smaller[symbol], run) if symbol else np.array([len(text) - 1], np.int32)
        out += [own, ordered_larger[symbol][::-1]]
        before = np.concatenate(out[-2:]) - 1
        symbols = text[before]
        use = (symbols < symbol) & (before >= 0)
        if use.any():
            smaller.add(before[use], symbols[use])
    return np.concatenate(out)[::-1]


def _leftmost_smaller(text: np.ndarray) -> np.ndarray:
    """Places whose suffix is smaller than the next one while the one before it is larger than it."""
    step = np.zeros(len(text), np.int8)
    step[:-1] = np.sign(text[1:].astype(np.int64) - text[:-1])
    step[-1] = 1
    differs = np.where(step != 0, np.arange(len(text)), len(text) - 1)
    rises = step[np.minimum.accumulate(differs[::-1])[::-1]] > 0
    return np.flatnonzero(rises[1:] & ~rises[:-1]) + 1


def _names(text: np.ndarray, n_symbols: int, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Ranks of substrings that end at a leftmost smaller place, equal for equal ones.

    As many symbols as fit into 64 bits are compared at once.  Where one substring
    begins another, the shorter is the larger, so ones follow its last symbol.
    """
    bits = max(1, (n_symbols - 1).bit_length())
    width = 64 // bits
    packed, held = text.astype(np.uint64), 1
    while held < width:
        step = min(held, width - held)
        following = packed[step:] & np.uint64((1 << bits * step) - 1)
        packed <<= np.uint64(bits * step)
        packed[:-step] |= following
        held += step
    ones = np.array([(1 << bits * (width - k)) - 1 for k in range(width + 1)], np.uint64)
    names = np.zeros(len(start), np.int64)
    tied, done = np.arange(len(start)), 0
    while len(tied):
        left = np.clip(length[tied] - done, 0, width)
        key = packed[np.minimum(start[tied] + done, len(text) - 1)] | ones[left]
        order = np.lexsort((key, names[tied])) if done else np.argsort(key)
        tied, key, left = tied[order], key[order], left[order]
        group = names[tied]
        new_group = np.append(True, group[1:] != group[:-1])
        new = new_group.copy()
        new[1:] |= key[1:] != key[:-1]
        # a name is the number of smaller substrings
        place = np.arange(len(tied))
        first = np.maximum.accumulate(np.where(new, place, 0))
        names[tied] = group + first - np.maximum.accumulate(np.where(new_group, place, 0))
        single = new & np.append(new[1:], True)
        tied = tied[~single & (left == width)]
        done += width
    used = np.zeros(len(start), bool)
    used[names] = True
    return (np.cumsum(used) - 1)[names]


def _sort_by_next(text: np.ndarray, n_symbols: int, leftmost: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """All suffixes in order: by their symbols up to the next leftmost smaller place, then by that one's rank.

    For strings of names, which have too many symbols to go through bucket by bucket.
    """
    places = np.arange(len(text))
    following = np.minimum(np.searchsorted(leftmost, places, "right"), len(leftmost) - 1)
    rank = np.empty(len(text), np.int64)
    rank[ordered] = np.arange(len(ordered))
    names = _names(text, n_symbols, places, leftmost[following] - places + 1)
    return np.argsort(names * len(ordered) + rank[leftmost[following]])


def suffix_array(text: np.ndarray, n_symbols: int) -> np.ndarray:
    """Suffixes of ``text`` in order.  Its last symbol is 0 and occurs nowhere else."""
    if len(text) == 1:
        return np.zeros(1, np.int64)
    leftmost = _leftmost_smaller(text)
    names = _names(text, n_symbols, leftmost, np.append(np.diff(leftmost) + 1, 1))
    n_names = int(names.max()) + 1
    # the string of names is at most half as long
    order = np.argsort(names) if n_names == len(names) else suffix_array(names, n_names)
    if n_symbols <= FEW_SYMBOLS:
        return _induce(text, n_symbols, leftmost[order])
    return _sort_by_next(text, n_symbols, leftmost, leftmost[order])


def permuted_common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each place, the length its suffix shares with the one before it in order.

    Only places whose previous symbol differs from that of their neighbour are
    compared; elsewhere the length is one less than at the place before.
    """
    n = len(text)
    neighbour = np.empty(n, np.int64)
    neighbour[order[1:]] = order[:-1]
    neighbour[order[0]] = n - 1
    places = np.arange(n)
    compared = np.ones(n, bool)
    compared[1:] = (text[:-1] != text[neighbour[1:] - 1]) | (neighbour[1:] == 0)
    padded = np.concatenate([text, np.zeros(16, np.uint8)])
    eights = np.lib.stride_tricks.as_strided(padded[:8].view(np.uint64), (n + 8,), (1,))
    shared = np.zeros(n, np.int64)
    active = np.flatnonzero(compared)
    while len(active):
        a, b = active + shared[active], neighbour[active] + shared[active]
        differ = eights[np.minimum(a, n)] ^ eights[np.minimum(b, n)]
        low = differ & (~differ + np.uint64(1))
        same = np.bitwise_count(low - np.uint64(1)).astype(np.int64) >> 3
        same[differ == 0] = 8
        shared[active] += same
        active = active[(same == 8) & (np.maximum(a, b) < n)]
    shared = np.minimum(shared, n - np.maximum(places, neighbour))
    last = np.maximum.accumulate(np.where(compared, places, 0))
    return np.maximum(shared[last] - (places - last), 0)


def _classes(symbols: np.ndarray, bounds: np.ndarray, window: int) -> np.ndarray:
    """Number the windows of the pieces so that equal ones have equal numbers."""
    piece = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    text = np.full(len(symbols) + len(bounds), _END, np.uint8)
    moved = np.arange(len(symbols)) + piece
    text[moved] = np.minimum(symbols, _END - 1) + np.uint8(1)
    text[-1] = 0
    order = suffix_array(text, 256)
    new_class = permuted_common_prefixes(text, order)[order] < window
    classes = np.empty(len(text), np.int64)
    classes[order] = np.cumsum(new_class)
    return classes[moved]


def _bytes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return data, offsets


def _byte_grams(data: np.ndarray, size: int) -> np.ndarray:
    n = len(data) - size + 1
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.lib.stride_tricks.as_strided(padded[:8].view(np.uint64), (len(data) + 1,), (1,))
    total = np.zeros(n, np.uint64)
    for k in [*range(0, size - 7, 8), size - 8]:
        total ^= eights[k:k + n]
        total *= np.uint64(0xD6E8FEB86659FD93)
        total ^= total >> np.uint64(32)
    return mix(total)


def _kept_bytes(ids: pa.ChunkedArray, texts: pa.ChunkedArray, spans: pa.Table) -> pa.Table:
    ids = ids.combine_chunks()
    parts = []
    for first, last, data, offsets in text_slices(texts):
        own = ids.slice(first, last - first)
        gone = removed_mask(own.to_numpy(), offsets, spans)
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        inner = offsets[:-1][offsets[:-1] < len(data)]
        begins[inner] = gone[inner]
        count = lambda flags, offsets=offsets: np.diff(np.append(0, np.cumsum(flags))[offsets])
        kept = pa.Array.from_buffers(pa.large_binary(), last - first, [
            None, pa.py_buffer(np.append(0, np.cumsum(count(~gone)))), pa.py_buffer(data[~gone])])
        parts.append(pa.table({"doc_id": own, "n_bytes": np.diff(offsets), "n_removed": count(gone),
                               "n_spans": count(begins), "kept_bytes": kept.cast(pa.binary())}))
    return pa.concat_tables(parts) if parts else pa.table(
        {"doc_id": ids, **{name: pa.array([], pa.int64()) for name in ("n_bytes", "n_removed", "n_spans")},
         "kept_bytes": pa.array([], pa.binary())})


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          window_bytes: int = WINDOW_BYTES, anchor_bytes: int = ANCHOR_BYTES) -> DataFrame:
    """Remove every byte of a string of ``window_bytes`` that a document with a smaller id also has.

    Returns one row per input row: the id, ``n_bytes`` (of the text in UTF-8),
    ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept_bytes`` (which
    can begin or end inside a character).  Strings are judged on the input, not
    on what is left, and never cross documents.

    NULL texts are empty.  Rows repeated with one id are the same document and
    do not remove each other.  Other columns are ignored.  A document is worked
    on in one piece, so memory grows with the longest one.
    """
    kind = WindowKind(window_bytes, anchor_bytes, _bytes, _byte_grams, _classes, np.uint8)
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return remove_repeats(source, kind, _kept_bytes,
                          "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_bytes binary"
                          ).withColumnRenamed("doc_id", id_col)
