"""Periodic runs: stretches of a text that repeat the same few words over and over.

A run is a stretch of words with a smallest period, at least ``MIN_REPEATS``
periods long, that no neighbouring word extends.  Stuck generators, copied menu
lines and broken logs leave such runs, and one period of each is worth keeping.

Short periods are found by comparing the text with itself at every lag.  Longer
ones are found scale by scale, each scale twice as coarse as the one before.  At
the scale of ``g`` words, which covers periods over g/2 and up to g, the lowest
hash of g consecutive words is marked in every window of g/2 + 1 positions.  The
text of a run repeats after one period, so its marks do too, and since g words
hold a whole period, equal marks of a run lie whole periods apart.  Neighbouring
equal marks therefore name every period, and comparing the words themselves from
there in both directions gives the run's exact ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.llm.arrow_text import SPACES, mix, text_slices, word_array
from meterwise.llm.text import in_text_batches

#: A run has at least so many words and so many periods.
MIN_WORDS = 6
MIN_REPEATS = 4
#: Periods up to this many words are found by comparing at every lag.
SHORT_PERIODS = 8

_WORD_BYTE = np.ones(256, bool)
_WORD_BYTE[SPACES] = False
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def _short_runs(words: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Runs with periods up to ``SHORT_PERIODS``, as (start, end, period); multiples of a period recur."""
    for period in range(1, min(SHORT_PERIODS, len(words) - 1) + 1):
        same = np.zeros(len(words) - period + 2, np.int8)
        same[1:-1] = words[period:] == words[:-period]
        edges = np.flatnonzero(np.diff(same)).reshape(-1, 2)
        long = edges[:, 1] - edges[:, 0] >= max(MIN_WORDS, MIN_REPEATS * period) - period
        for start, end in edges[long].tolist():
            yield start, end + period, period


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every window of ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return pick(values[:len(values) - rest], values[rest:]) if rest else values


def _marks(grams: np.ndarray, width: int) -> np.ndarray:
    """Positions that hold the lowest value of at least one window of ``width`` positions."""
    lowest = np.zeros(len(grams) + width - 1, np.uint64)
    lowest[width - 1:len(grams)] = _sliding(grams, width, np.minimum)
    return np.flatnonzero(_sliding(lowest, width, np.maximum) == grams)


def _matching(words: np.ndarray, at: int, lag: int, step: int) -> int:
    """The last position reached from ``at`` in the direction of ``step`` while words equal those ``lag`` later."""
    block = 64
    while True:
        if step > 0:
            ahead = words[at + lag:at + lag + block]
            same = words[at:at + len(ahead)] == ahead
        else:
            first = max(0, at - block)
            same = (words[first:at] == words[first + lag:at + lag])[::-1]
        if not len(same):
            return at
        if not same.all():
            return at + step * int(np.argmin(same))
        at += step * len(same)
        block *= 2


def _long_runs(words: np.ndarray, longest_text: int) -> Iterator[tuple[int, int, int]]:
    """Runs with longer periods, as (start, end, period)."""
    grams = mix((words.astype(np.uint64) + np.uint64(1)) * _SPREAD)
    size = 1
    while MIN_REPEATS * (size + 1) <= longest_text and len(grams) > 2 * size:
        halves, grams = grams, mix(grams[:-size] * _SPREAD + grams[size:])
        size *= 2
        if size <= SHORT_PERIODS:
            continue
        width = size // 2 + 1
        if len(grams) < width:
            return
        marks = _marks(grams, width)
        marks = marks[np.argsort(grams[marks], kind="stable")]
        lags = np.diff(marks)
        near = (grams[marks[1:]] == grams[marks[:-1]]) & (lags > size // 2) & (lags <= size)
        seeds, lags = marks[:-1][near], lags[near]
        # a run's first marks recur after two periods too; most repeats that are no runs end here
        inside = seeds + 2 * lags < len(halves)
        seeds, lags = seeds[inside], lags[inside]
        again = halves[seeds] == halves[seeds + 2 * lags]
        seeds, lags = seeds[again], lags[again]
        order = np.lexsort((seeds, lags))
        known_lag, known_end = 0, 0
        for seed, lag in zip(seeds[order].tolist(), lags[order].tolist(), strict=True):
            if lag == known_lag and seed < known_end:
                continue
            start, end = _matching(words, seed, lag, -1), _matching(words, seed, lag, 1)
            known_lag, known_end = lag, end
            if end + lag - start >= MIN_REPEATS * lag:
                yield start, end + lag, lag


def find_runs(words: np.ndarray, longest_text: int | None = None) -> np.ndarray:
    """All runs of a sequence of word numbers: rows (start, end, period), by start, then period.

    Several texts can be searched at once, with a number of its own between any
    two of them; ``longest_text`` then tells the words of the longest.
    """
    found: dict[tuple[int, int], int] = {}
    for search in (_short_runs(words), _long_runs(words, longest_text or len(words))):
        for start, end, period in search:
            found[start, end] = min(period, found.get((start, end), period))
    runs = sorted((start, period, end) for (start, end), period in found.items())
    return np.array(runs, np.int64).reshape(-1, 3)[:, [0, 2, 1]]


def _strongest(runs: list[tuple[int, int, int]]) -> int:
    """Index of the run with the most periods; the first of equal ones."""
    best = 0
    for i, (_, length, period) in enumerate(runs):
        if length * runs[best][2] > runs[best][1] * period:
            best = i
    return best


def _collapse(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
    """Per text: its runs, the strongest one's index and the text without repeated periods."""
    texts = len(offsets) - 1
    values, bounds = word_array(data, offsets, _WORD_BYTE)
    counts = np.diff(bounds)
    # one number of its own after each text, so that no run crosses texts
    words = -1 - np.arange(len(values) + texts)
    places = np.arange(len(values)) + np.repeat(np.arange(texts), counts)
    words[places] = values.dictionary_encode().indices.to_numpy()
    runs = find_runs(words, int(counts.max(initial=0)))
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 1], -1)
    kept = np.cumsum(change)[places] == 0
    kept_before = np.concatenate([[0], np.cumsum(kept)])[bounds]
    left = pa.ListArray.from_arrays(pa.array(kept_before, pa.int32()), values.filter(pa.array(kept)))
    firsts = bounds[:-1] + np.arange(texts)
    owner = np.searchsorted(firsts, runs[:, 0], "right") - 1
    fields = [runs[:, 0] - firsts[owner], runs[:, 1] - runs[:, 0], runs[:, 2]]
    run_bounds = np.searchsorted(owner, np.arange(texts + 1))
    rows = list(zip(*(f.tolist() for f in fields), strict=True))
    best = [_strongest(rows[a:b]) if b > a else None
            for a, b in zip(run_bounds[:-1].tolist(), run_bounds[1:].tolist(), strict=True)]
    spans = pa.StructArray.from_arrays([pa.array(f, pa.int64()) for f in fields], ["start", "length", "period"])
    return [pa.ListArray.from_arrays(pa.array(run_bounds, pa.int32()), spans), pa.array(best, pa.int32()),
            pc.binary_join(left, b" ").cast(pa.string())]


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the periodic runs of every text, and keep one period of each.

    Words are parted by ASCII white space.  Returns one row per input row: the
    id, ``runs`` (array of start, length and period in words, by start, then
    period), ``strongest`` (the run with the most periods; the first of equal
    ones; NULL without a run) and ``collapsed_text`` (the words that no run
    repeats, joined by one space).

    NULL and empty texts have no runs and an empty ``collapsed_text``.  Repeated
    rows are treated alike, each for itself.  Other columns are ignored; an
    empty table gives none.  A very long text is searched whole, in one task,
    with memory in proportion to its length.
    """
    def search(batches):
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column("text")):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(first, last - first), *_collapse(data, offsets)],
                    ["id", "runs", "best", "collapsed_text"])

    rows = in_text_batches(docs).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = rows.mapInArrow(search, "id long, runs array<struct<start:long,length:long,period:long>>, best int, "
                                    "collapsed_text string")
    return found.select(F.col("id").alias(id_col), "runs", F.get("runs", "best").alias("strongest"), "collapsed_text")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the strongest one, and digests of all runs and of the collapsed text."""
    best = F.col("strongest")
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    return collapse_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best["start"].alias("start"),
        best["length"].alias("length"), best["period"].alias("period"),
        F.floor(best["length"] * 1000 / best["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"))
