"""Word hashes of whole Arrow batches of text, with numpy and without a Python object per word."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at once; a longer document is worked on alone.
SLICE_BYTES = 2_000_000
#: Words over this length get a cryptographic hash; different long spans can be built to have equal ``span_hashes``.
LONG_WORD = 256
_BASE = 0x9E3779B97F4A7C15
_MASK = 2**64 - 1

#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = np.frombuffer(b" \t\n\x0b\x0c\r", np.uint8)


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows of about ``slice_bytes``: (first row, last row + 1, bytes, row offsets in them).

    NULL is read as the empty text.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, pa.scalar("" if pa.types.is_string(texts.type) or pa.types.is_large_string(texts.type)
                                          else b"", texts.type))
    if not len(texts):
        return
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + slice_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values in place, so that any of their bits can be used."""
    values ^= values >> np.uint64(31)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(29)
    return values


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for positions below ``n``."""
    found = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        found.append(np.multiply.accumulate(steps))
    return found[0], found[1]


@lru_cache(maxsize=2)
def byte_values(lower: bool) -> np.ndarray:
    """A random 64-bit value for each byte; with ``lower``, A-Z have those of a-z."""
    values = np.random.default_rng(5).integers(1, _MASK, 256, np.uint64, endpoint=True)
    if lower:
        values[65:91] = values[97:123]
    return values


def words(data: np.ndarray, offsets: np.ndarray, word_byte: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of each row: maximal runs of bytes for which ``word_byte`` holds.

    Returns their first bytes, their ends and, per row, the number of words before it (one more entry at the end).
    """
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = word_byte[data]
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    stops = ~inside[1:] & inside[:-1]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_array(data: np.ndarray, offsets: np.ndarray, word_byte: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The words of each row as one binary array, and per row the number of words before it."""
    starts, ends, bounds = words(data, offsets, word_byte)
    places = np.zeros(len(starts) + 1, np.int32)
    np.cumsum(ends - starts, out=places[1:])
    letters = data[word_byte[data]]
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(places), pa.py_buffer(letters)]), bounds


def hash_prefix_sums(data: np.ndarray, lower: bool = False) -> np.ndarray:
    """Running sums from which ``span_hashes`` takes the hash of any span."""
    power, _ = _powers(max(SLICE_BYTES + 1, len(data) + 1))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(byte_values(lower)[data] * power[:len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans; equal spans have equal hashes wherever they lie."""
    _, inverse = _powers(max(SLICE_BYTES + 1, len(sums)))
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """64-bit hashes of words; with ``lower``, A-Z count as a-z."""
    hashes = span_hashes(hash_prefix_sums(data, lower), starts, ends)
    for i in np.flatnonzero(ends - starts > LONG_WORD):
        word = data[starts[i]:ends[i]].tobytes()
        digest = hashlib.blake2b(word.lower() if lower else word, digest_size=8).digest()
        hashes[i] = int.from_bytes(digest, "little")
    return hashes
