"""Finding windows of text that already start in an earlier document.

The work is divided by content, so that equal windows meet wherever they lie:

1.  The smallest hash of a few consecutive symbols inside a window, its anchor,
    is the same for equal windows.  Anchors that only one document has are
    dropped; this leaves the few places where a repeat is possible.
2.  The text around the other anchors goes to the shard of the anchor.  Each
    shard indexes its distinct pieces of text and finds the smallest document
    that holds each window.
3.  The windows to remove go back to their documents.

What travels is packed into arrays, one row per pair of groups.  Copies within
a group of documents are combined before they travel, so text that fills much
of the corpus reaches a shard at most once per group.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.llm.arrow_text import mix, text_slices

#: Text that a group of documents or a shard aims at, and the fewest groups.
GROUP_BYTES = 4_000_000
FEWEST_GROUPS = 64
_LOW = np.uint64(0xFFFFFFFF)
#: Documents are dealt to groups by id: (id mod the prime) times the factor, without its low bits.
_PRIME, _FACTOR, _LOW_BITS = 2_147_483_647, 1_103_515_245, 13


def _group_column(groups: int):
    spread = F.shiftright(F.pmod(F.coalesce("doc_id", F.lit(0)), F.lit(_PRIME)) * F.lit(_FACTOR), _LOW_BITS)
    return F.pmod(spread, F.lit(groups)).cast("int")


def _groups_of(ids: np.ndarray, groups: int) -> np.ndarray:
    return ((ids % _PRIME * _FACTOR >> _LOW_BITS) % groups).astype(np.int32)


@dataclass(frozen=True)
class WindowKind:
    """What a window is made of and how a shard finds equal windows.

    ``symbols`` turns bytes and row offsets into symbols and row bounds.
    ``grams`` hashes ``gram`` consecutive symbols at each place.  ``classes``
    takes pieces of symbols, their bounds and the window length, and gives each
    place the number of its window's class, equal for equal windows.
    """

    window: int
    gram: int
    symbols: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
    grams: Callable[[np.ndarray, int], np.ndarray]
    classes: Callable[[np.ndarray, np.ndarray, int], np.ndarray]
    dtype: type


def _least_within(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def window_starts(bounds: np.ndarray, n: int, window: int) -> np.ndarray:
    """Which of ``n`` places start a window that lies within one row."""
    valid = np.ones(max(n - window + 1, 0), bool)
    late = (bounds[1:, None] - np.arange(1, window)).ravel()
    valid[late[(late >= 0) & (late < len(valid))]] = False
    return valid


def _anchor_runs(symbols: np.ndarray, bounds: np.ndarray, kind: WindowKind):
    """Runs of windows with one anchor: row, first window, number of windows, anchor."""
    if len(symbols) < kind.window:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    anchor = _least_within(kind.grams(symbols, kind.gram), kind.window - kind.gram + 1)
    valid = window_starts(bounds, len(symbols), kind.window)
    edge = np.ones(len(anchor) + 1, bool)
    edge[1:-1] = (anchor[1:] != anchor[:-1]) | (valid[1:] != valid[:-1])
    edges = np.flatnonzero(edge)
    start, length = edges[:-1], np.diff(edges)
    use = valid[start]
    start, length = start[use], length[use]
    return np.searchsorted(bounds, start, "right") - 1, start, length, mix(anchor[start].copy())


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def _grouped(key: np.ndarray, *columns: np.ndarray):
    """Distinct keys, and the columns as one list per key."""
    order = np.argsort(key, kind="stable")
    found, first = np.unique(key[order], return_index=True)
    bounds = np.append(first, len(key))
    return found, [_lists(column[order], bounds) for column in columns]


def _flat(table: pa.Table, name: str) -> np.ndarray:
    column = table.column(name).combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False)


def _ask(kind: WindowKind, groups: int):
    """Anchors of all documents, packed by the group that compares them."""
    names = ["place", "known", "ids", "anchors"]

    def ask(batches):
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for first, last, data, offsets in text_slices(batch.column("text")):
                row, _, _, anchor = _anchor_runs(*kind.symbols(data, offsets), kind)
                # rows repeated with one id are one document, and prove nothing shared
                _, first_row, document = np.unique(ids[first:last], return_index=True, return_inverse=True)
                row = first_row[document][row]
                order = np.argsort(anchor, kind="stable")
                row, anchor = row[order], anchor[order]
                same = np.zeros(len(row), bool)
                same[1:] = anchor[1:] == anchor[:-1]
                new = ~same
                new[1:] |= row[1:] != row[:-1]
                row, anchor, same = row[new], anchor[new], same[new]
                group_start = np.maximum.accumulate(np.where(same, 0, np.arange(len(row))))
                # two documents prove an anchor shared; the others here need no answer
                known = np.arange(len(row)) - group_start >= 2
                # in the order of the documents, their ids repeat and compress well
                order = np.argsort(row, kind="stable")
                row, anchor, known = row[order], anchor[order], known[order]
                own_id = ids[first + row]
                value = (anchor >> np.uint64(32)).astype(np.uint32).view(np.int32)
                for told, place in ((False, ((anchor & _LOW) % np.uint64(groups)).astype(np.int32)),
                                    (True, _groups_of(own_id, groups))):
                    use = known if told else ~known
                    if use.any():
                        keys, lists = _grouped(place[use], own_id[use], value[use])
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(keys, pa.int32()), pa.array(np.full(len(keys), told)), *lists], names)

    return ask


def _answer(groups: int):
    """Anchors that two documents or more have, packed by the documents' groups."""

    def answer(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        told = table.column("known").to_numpy()
        known, asked = table.filter(pa.array(told)), table.filter(pa.array(~told))
        ids, anchors = _flat(asked, "ids"), _flat(asked, "anchors")
        order = np.lexsort((ids, anchors))
        ids, anchors = ids[order], anchors[order]
        shared = np.zeros(len(ids), bool)
        if len(ids):
            first = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
            size = np.diff(np.append(first, len(ids)))
            shared = np.repeat(ids[first] != ids[first + size - 1], size)
        ids = np.concatenate([ids[shared], _flat(known, "ids")])
        anchors = np.concatenate([anchors[shared], _flat(known, "anchors")])
        keys, lists = _grouped(_groups_of(ids, groups), ids, anchors)
        return pa.table([pa.array(keys, pa.int32()), *lists], ["home", "ids", "anchors"])

    return answer


def _gather_pieces(kind: WindowKind, groups: int):
    """The text around shared anchors of one group of documents, packed by shard."""
    names = ["place", "home", "ids", "starts", "sizes", "ends", "pieces"]

    def gather(key: tuple[pa.Scalar, ...], docs: pa.Table, answers: pa.Table) -> pa.Table:
        home = key[0].as_py()
        parts = {name: [] for name in ("id", "start", "place", "piece")}
        asked = _flat(answers, "ids")
        if len(asked) and docs.num_rows:
            ids = docs.column("doc_id").to_numpy()
            numbered = np.unique(ids)
            wanted = np.unique((np.searchsorted(numbered, asked).astype(np.uint64) << np.uint64(32))
                               | _flat(answers, "anchors").view(np.uint32))
            docs = docs.filter(pa.array(np.isin(ids, asked)))
            ids = docs.column("doc_id").to_numpy()
            for first, _, data, offsets in text_slices(docs.column("text")):
                symbols, bounds = kind.symbols(data, offsets)
                row, start, length, anchor = _anchor_runs(symbols, bounds, kind)
                own = ids[first + row]
                use = np.isin((np.searchsorted(numbered, own).astype(np.uint64) << np.uint64(32))
                              | (anchor >> np.uint64(32)), wanted)
                row, start, length, anchor, own = row[use], start[use], length[use], anchor[use], own[use]
                size = (length + kind.window - 1) * symbols.itemsize
                ends = np.cumsum(size)
                at = np.repeat(start * symbols.itemsize - (ends - size), size) + np.arange(size.sum())
                offsets_of = pa.array(np.append(0, ends), pa.int64())
                parts["piece"].append(pa.Array.from_buffers(
                    pa.large_binary(), len(size),
                    [None, offsets_of.buffers()[1], pa.py_buffer(symbols.view(np.uint8)[at])]))
                parts["id"].append(own)
                parts["start"].append(start - bounds[row])
                parts["place"].append(((anchor & _LOW) % np.uint64(groups)).astype(np.int32))
        if not parts["id"]:
            return pa.table([pa.array([], t) for t in _PIECE_TYPES], names)
        own, start, place = (np.concatenate(parts[name]) for name in ("id", "start", "place"))
        piece = pa.chunked_array(parts["piece"]).combine_chunks()
        size = np.diff(np.frombuffer(piece.buffers()[1], np.int64)[piece.offset:piece.offset + len(piece) + 1])
        coded = piece.dictionary_encode().indices.to_numpy()
        least = np.full(coded.max(initial=-1) + 1, np.iinfo(np.int64).max)
        np.minimum.at(least, coded, own)
        sent = own == least[coded]
        tables = []
        if sent.any():
            order = np.flatnonzero(sent)[np.argsort(place[sent], kind="stable")]
            keys, first = np.unique(place[order], return_index=True)
            bounds = np.append(first, len(order))
            moved = piece.take(pa.array(order))
            ends = np.frombuffer(moved.buffers()[1], np.int64)[:len(moved) + 1][bounds]
            data = moved.buffers()[2]
            whole = pa.array([pa.compress(data[low:high], "zstd", asbytes=True)
                              for low, high in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)], pa.binary())
            tables.append(pa.table([
                pa.array(keys, pa.int32()), pa.array(np.full(len(keys), home), pa.int32()),
                _lists(own[order], bounds), _lists(start[order], bounds), _lists(size[order], bounds),
                pa.array([None] * len(keys), pa.list_(pa.int64())), whole], names))
        if not sent.all():
            held = ~sent
            end = start[held] + size[held] // np.dtype(kind.dtype).itemsize
            n = int(held.sum())
            tables.append(pa.table([
                pa.array([home], pa.int32()), pa.array([home], pa.int32()), _lists(own[held], [0, n]),
                _lists(start[held], [0, n]), pa.array([None], pa.list_(pa.int64())), _lists(end, [0, n]),
                pa.array([None], pa.binary())], names))
        return pa.concat_tables(tables)

    return gather


_PIECE_TYPES = [pa.int32(), pa.int32(), *[pa.list_(pa.int64())] * 4, pa.binary()]


def _find_repeats(kind: WindowKind):
    """Index one shard's pieces and report the spans that start in an earlier document."""

    def find(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        indexed = np.array([x is not None for x in table.column("pieces").to_pylist()], bool)
        done, table = table.filter(pa.array(~indexed)), table.filter(pa.array(indexed))
        home = [np.repeat(done.column("home").to_numpy(),
                          done.column("ids").combine_chunks().value_lengths().to_numpy())]
        ids, starts, ends = [_flat(done, "ids")], [_flat(done, "starts")], [_flat(done, "ends")]
        if table.num_rows:
            own, start, size = (_flat(table, name) for name in ("ids", "starts", "sizes"))
            homes = np.repeat(table.column("home").to_numpy(),
                              table.column("ids").combine_chunks().value_lengths().to_numpy())
            rows = table.column("sizes").to_pylist()
            data = b"".join(pa.decompress(x, sum(sizes), "zstd", asbytes=True)
                            for x, sizes in zip(table.column("pieces").to_pylist(), rows, strict=True))
            bounds = pa.array(np.append(0, np.cumsum(size)), pa.int64())
            piece = pa.Array.from_buffers(pa.large_binary(), len(size), [None, bounds.buffers()[1], pa.py_buffer(data)])
            coded = piece.dictionary_encode()
            code, texts = coded.indices.to_numpy(), coded.dictionary
            least = np.full(len(texts), np.iinfo(np.int64).max)
            np.minimum.at(least, code, own)
            _, at, flat = texts.buffers()
            at = np.frombuffer(at, np.int64)[texts.offset:texts.offset + len(texts) + 1] // np.dtype(kind.dtype).itemsize
            symbols = np.frombuffer(flat, np.uint8)[:at[-1] * np.dtype(kind.dtype).itemsize].view(kind.dtype)
            classes = kind.classes(symbols, at, kind.window)
            place = np.flatnonzero(window_starts(at, len(symbols), kind.window))
            holder = np.searchsorted(at, place, "right") - 1
            first_doc = np.full(classes.max(initial=-1) + 1, np.iinfo(np.int64).max)
            np.minimum.at(first_doc, classes[place], least[holder])
            first = first_doc[classes[place]]
            # who comes after the first documents of all windows of a piece loses the whole of it
            later = own > np.maximum.reduceat(first, np.searchsorted(place, at[:-1]))[code]
            home.append(homes[later])
            ids.append(own[later])
            starts.append(start[later])
            ends.append(start[later] + size[later] // np.dtype(kind.dtype).itemsize)
            # others lose the windows that an earlier document has in another piece
            gone = first < least[holder]
            place, holder = place[gone], holder[gone]
            run = np.append(True, (np.diff(place) != 1) | (np.diff(holder) != 0)) if len(place) else np.zeros(0, bool)
            run_start = place[run]
            run_end = place[np.append(run[1:], True)] + kind.window if len(place) else run_start
            run_piece = holder[run]
            # every occurrence of the piece in its first document, which alone can keep a part
            first_holders = np.flatnonzero(~later)
            order = first_holders[np.argsort(code[first_holders], kind="stable")]
            low = np.searchsorted(code[order], run_piece)
            count = np.searchsorted(code[order], run_piece, "right") - low
            which = np.repeat(np.arange(len(run_piece)), count)
            entry = order[np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())]
            home.append(homes[entry])
            ids.append(own[entry])
            starts.append(start[entry] + run_start[which] - at[run_piece[which]])
            ends.append(start[entry] + run_end[which] - at[run_piece[which]])
        keys, lists = _grouped(*(np.concatenate(x) for x in (home, ids, starts, ends)))
        return pa.table([pa.array(keys, pa.int32()), *lists], ["home", "ids", "starts", "ends"])

    return find


def removed_mask(ids: np.ndarray, bounds: np.ndarray, spans: pa.Table) -> np.ndarray:
    """Which symbols of the rows are covered by their documents' spans."""
    own, start, end = (_flat(spans, name) for name in ("ids", "starts", "ends"))
    change = np.zeros(bounds[-1] + 1, np.int32)
    if len(own):
        order = np.argsort(own, kind="stable")
        own, start, end = own[order], start[order], end[order]
        low = np.searchsorted(own, ids)
        count = np.searchsorted(own, ids, "right") - low
        row = np.repeat(np.arange(len(ids)), count)
        span = np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())
        np.add.at(change, bounds[row] + start[span], 1)
        np.add.at(change, bounds[row] + end[span], -1)
    return np.cumsum(change[:-1]) > 0


def remove_repeats(docs: DataFrame, kind: WindowKind, rewrite: Callable, schema: str) -> DataFrame:
    """Remove the windows of ``docs`` (doc_id, text) that also start in a document with a smaller id.

    ``rewrite(ids, texts, spans)`` makes the rows of ``schema`` from a group of
    documents and the spans to remove.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(FEWEST_GROUPS, int(size // GROUP_BYTES))
    docs = docs.withColumn("home", _group_column(groups))
    asked = docs.mapInArrow(_ask(kind, groups), "place int, known boolean, ids array<bigint>, anchors array<int>")
    answers = asked.groupBy("place").applyInArrow(_answer(groups), "home int, ids array<bigint>, anchors array<int>")
    pieces = docs.groupBy("home").cogroup(answers.groupBy("home")).applyInArrow(
        _gather_pieces(kind, groups),
        "place int, home int, ids array<bigint>, starts array<bigint>, sizes array<bigint>, ends array<bigint>, "
        "pieces binary")
    spans = pieces.groupBy("place").applyInArrow(
        _find_repeats(kind), "home int, ids array<bigint>, starts array<bigint>, ends array<bigint>")

    def apply(key: tuple[pa.Scalar, ...], docs: pa.Table, spans: pa.Table) -> pa.Table:
        return rewrite(docs.column("doc_id"), docs.column("text"), spans)

    return docs.groupBy("home").cogroup(spans.groupBy("home")).applyInArrow(apply, schema)
