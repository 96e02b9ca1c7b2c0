"""Packing token pieces into as few sequences as possible with a grouping genetic algorithm.

Pieces are dealt into blocks of bounded size, and several islands breed packings
of each block.  A packing inherits whole sequences: a child takes some of the best
filled ones of one parent, drops the other parent's sequences that hold the same
pieces, and puts the pieces that lost their place where they fit best.  Now and
then every island passes its best packing on to the next one.

The poorly filled sequences of all blocks are taken apart again, and their pieces
form the fewer blocks of the next level, until one block is left.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterwise.llm.packing import SEQUENCE_TOKENS, token_pieces
from meterwise.session import materialize

END_OF_DOCUMENT = 1
#: Pieces in a block.
BLOCK_PIECES = 4096
#: Islands per block, packings on an island, visits of the neighbour's best packing, and children between them.
ISLANDS, PACKINGS, VISITS, CHILDREN = 3, 6, 2, 20
#: Share of a parent's sequences that a child takes over whole.
INHERITED = 0.2
#: Sequences filled less than this are packed again at the next level.
WELL_FILLED = 0.998


def best_fit(pieces: list[int], lengths: list[int], places: np.ndarray, free: list[int], capacity: int) -> None:
    """Put each piece into the sequence that it fills best, or into a new one; ``free`` is the room per sequence."""
    room = sorted((space << 32) + i for i, space in enumerate(free) if space)
    for piece in pieces:
        at = bisect_left(room, lengths[piece] << 32)
        if at < len(room):
            space, place = divmod(room.pop(at), 1 << 32)
        else:
            space, place = capacity, len(free)
            free.append(capacity)
        free[place] = space - lengths[piece]
        if free[place]:
            insort(room, (free[place] << 32) + place)
        places[piece] = place


def fitness(places: np.ndarray, lengths: np.ndarray) -> tuple[int, float]:
    """Lower is better: few sequences, and among equals those with full and empty rather than half-full ones."""
    filled = np.bincount(places, lengths)
    return len(filled), -float(np.square(filled).sum())


def child(one: np.ndarray, other: np.ndarray, lengths: np.ndarray, capacity: int,
          draw: np.random.Generator) -> np.ndarray:
    """A packing with some well-filled sequences of ``other`` and what then can stay of ``one``."""
    filled = np.bincount(other, lengths)
    best = np.argsort(-filled, kind="stable")[:max(1, len(filled) // 2)]
    taken = draw.choice(best, min(len(best), max(1, int(INHERITED * len(filled)))), replace=False)
    number = np.full(len(filled), -1)
    number[taken] = np.arange(len(taken))
    inherited = number[other] >= 0
    own = np.bincount(one, lengths)
    dropped = np.bincount(one, inherited) > 0
    dropped[np.argmin(own)] = True
    displaced = np.flatnonzero(dropped[one] & ~inherited)
    renumbered = np.cumsum(~dropped) - 1 + len(taken)
    places = np.where(inherited, number[other], renumbered[one])
    free = np.concatenate([capacity - filled[taken], capacity - own[~dropped]]).astype(int).tolist()
    order = displaced[np.argsort(-lengths[displaced], kind="stable")]
    best_fit(order.tolist(), lengths.tolist(), places, free, capacity)
    return places


def breed(lengths: np.ndarray, packings: list[np.ndarray], capacity: int, seed: int) -> list[np.ndarray]:
    """The packings of an island after some children, best first; a new island starts with its own.

    It ends early with a packing that no other can beat.
    """
    draw = np.random.default_rng(seed)
    least = max(-(-int(lengths.sum()) // capacity), int((2 * lengths > capacity).sum()))
    ranked = [(fitness(p, lengths), i, p) for i, p in enumerate(packings)]
    spread = 0.0
    while len(ranked) < PACKINGS and not (ranked and min(ranked)[0][0] == least):
        order = np.argsort(-lengths * draw.uniform(1 - spread, 1 + spread, len(lengths)), kind="stable")
        places = np.zeros(len(lengths), np.int64)
        best_fit(order.tolist(), lengths.tolist(), places, [], capacity)
        ranked.append((fitness(places, lengths), len(ranked), places))
        spread = 0.2
    ranked.sort(key=lambda r: r[:2])
    for serial in range(CHILDREN):
        if ranked[0][0][0] == least:
            break
        one, other = sorted(draw.choice(len(ranked), 2, replace=False))
        born = child(ranked[one][2], ranked[other][2], lengths, capacity, draw)
        ranked.append((fitness(born, lengths), len(packings) + PACKINGS + serial, born))
        ranked.sort(key=lambda r: r[:2])
        del ranked[PACKINGS:]
    return [r[2] for r in ranked]


_ISLAND = "block long, island int, serials array<long>, lengths array<int>"
_BRED = _ISLAND + ", packings array<binary>, sequences int, evenness double"


def _breed_islands(batches, capacity: int, visit: int):
    for batch in batches:
        columns = [[], [], []]
        for row in range(batch.num_rows):
            lengths = batch.column("lengths")[row].values.to_numpy().astype(np.int64)
            packings = [np.frombuffer(p.as_py(), "<i4").astype(np.int64) for p in batch.column("packings")[row]]
            seed = [batch.column("block")[row].as_py() % 2**32, batch.column("island")[row].as_py(), visit]
            packings = breed(lengths, packings, capacity, seed)
            sequences, evenness = fitness(packings[0], lengths)
            for column, value in zip(columns, ([p.astype("<i4").tobytes() for p in packings], sequences, evenness),
                                     strict=True):
                column.append(value)
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("block", "island", "serials", "lengths")),
             pa.array(columns[0], pa.list_(pa.binary())), pa.array(columns[1], pa.int32()), pa.array(columns[2])],
            ["block", "island", "serials", "lengths", "packings", "sequences", "evenness"])


def _settle(batches, capacity: int, last: bool):
    """The best packing of each block, one row per piece; poorly filled sequences settle at the last level only."""
    for batch in batches:
        for row in range(batch.num_rows):
            lengths = batch.column("lengths")[row].values.to_numpy().astype(np.int64)
            places = np.frombuffer(batch.column("packings")[row][0].as_py(), "<i4").astype(np.int64)
            order = np.argsort(places, kind="stable")
            before = np.concatenate([[0], np.cumsum(lengths[order])])
            firsts = np.searchsorted(places[order], places[order])
            offsets = np.zeros(len(places), np.int64)
            offsets[order] = before[:-1] - before[firsts]
            filled, held = np.bincount(places, lengths), np.bincount(places)
            poorest = np.argsort(filled, kind="stable")
            # at most half of a block's pieces move on, so the levels come to an end
            again = (np.cumsum(held[poorest]) <= len(places) // 2) & (filled[poorest] < WELL_FILLED * capacity)
            settled = np.ones(len(filled), bool)
            settled[poorest[again]] = last
            block = batch.column("block")[row].as_py()
            yield pa.RecordBatch.from_arrays(
                [batch.column("serials")[row].values, pa.array(lengths, pa.int32()),
                 pa.array(block * BLOCK_PIECES + places), pa.array(offsets), pa.array(settled[places])],
                ["serial", "length", "place", "offset", "settled"])


def _pack_blocks(pieces: DataFrame, capacity: int, last: bool) -> DataFrame:
    """Pack the pieces (serial, length, block) of each block: serial, length, place, offset, settled."""
    listed = F.array_sort(F.collect_list(F.struct("serial", "length")))
    blocks = pieces.groupBy("block").agg(listed.alias("p"))
    islands = blocks.select(
        "block", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
        F.col("p.serial").alias("serials"), F.col("p.length").alias("lengths"),
        F.array().cast("array<binary>").alias("packings"))
    ring = Window.partitionBy("block").orderBy("island")
    for visit in range(VISITS + 1):
        if visit:
            best = F.get("packings", F.lit(0))
            whole = ring.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            visitor = F.coalesce(F.lag(best).over(ring), F.last(best).over(whole))
            islands = islands.withColumn("packings", F.concat("packings", F.array(visitor)))
        islands = islands.select("block", "island", "serials", "lengths", "packings").mapInArrow(
            lambda batches, v=visit: _breed_islands(batches, capacity, v), _BRED)
    best = Window.partitionBy("block").orderBy("sequences", "evenness", "island")
    islands = islands.withColumn("place", F.row_number().over(best)).where("place = 1").drop("place")
    return islands.mapInArrow(lambda batches: _settle(batches, capacity, last),
                              "serial long, length int, place long, offset long, settled boolean")


def pack_tightly(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack documents into as few sequences of at most ``capacity`` tokens as it can.

    Only documents longer than a sequence are cut.  Returns one row per piece:
    the id, ``piece`` (from 0), ``start`` (the document's ids before it),
    ``length``, ``ids_crc32`` (of little-endian unsigned 32-bit ids),
    ``sequence_id`` and ``offset`` (place in the sequence, without gaps).

    NULL and empty texts give the end token alone.  A repeated row is packed as
    often as it occurs.  Pieces of equal length are told apart by their place in
    the input.  Other columns are ignored; an empty table gives none.
    """
    pieces = token_pieces(docs, tokenizer_file, id_col, text_col, capacity, end_id=END_OF_DOCUMENT)
    pieces = materialize(pieces.withColumn("serial", F.monotonically_increasing_id()), "serial-pieces")
    left = pieces.where(F.col("length") < capacity).select(
        "serial", F.col("length").cast("int").alias("length"), F.expr(f"serial div {BLOCK_PIECES}").alias("block"))
    full = pieces.where(F.col("length") == capacity)
    # a full piece is a sequence of its own, with a negative number
    places = full.select("serial", (-1 - F.col("serial")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    level, blocks = 0, left.select("block").distinct().count()
    while blocks:
        packed = materialize(_pack_blocks(left, capacity, blocks == 1), f"packed-{level}")
        sequence = F.col("place") + F.lit(level << 56)
        places = places.union(packed.where("settled").select("serial", sequence.alias("sequence_id"), "offset"))
        left = packed.where(~F.col("settled")).select("serial", "length")
        level, blocks = level + 1, -(-left.count() // BLOCK_PIECES)
        left = left.withColumn("block", F.pmod(F.xxhash64("serial"), F.lit(max(blocks, 1))))
    return pieces.join(places, "serial").select(
        F.col("doc_id").alias(id_col), F.expr(f"int(start div {capacity})").alias("piece"), "start", "length",
        "ids_crc32", "sequence_id", "offset")
