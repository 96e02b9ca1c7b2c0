"""Near-duplicate embeddings: spherical k-means cells and cosine products within them.

Vectors are assigned to the cell of their nearest centroid.  A vector that lies
close enough to the border of another cell to have a near-duplicate beyond it is
also compared there as a guest, so every pair of near-duplicates meets.

Whole cells are put together into packs, and a task compares two packs.  A vector
is copied once for each pack that it may have a near-duplicate in, however many
cells it visits there.  There are few packs, so copies stay few.

Cells save work only where the vectors form groups.  Vectors spread evenly over
many dimensions all lie near every border, and then all pairs are compared.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.llm.components import connected_components
from meterwise.session import materialize

SIMILARITY = 0.95
#: Vectors per cell aimed at, most cells, and rounds of k-means.
CELL_ROWS = 1_000
MAX_CELLS = 4_096
ROUNDS = 3
#: Vectors of one side of a product.
BLOCK_ROWS = 2_048
#: Bytes of the vectors in a pack, and fewest packs aimed at, so that there are enough tasks.
PACK_BYTES = 2**25
LEAST_PACKS = 8
#: Vectors assigned to cells at once, and copies sent on at once.
SLICE_ROWS = 1_024
SENT_ROWS = 16_384


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _centroids(vectors: DataFrame, cells: int, rounds: int) -> np.ndarray:
    """Centroids of spherical k-means over all vectors, started from vectors drawn by hash."""
    start = vectors.orderBy(F.xxhash64("rep_id"), "rep_id").limit(cells).select("unit").toArrow()
    centroids = _matrix(start.column("unit").combine_chunks())
    for _ in range(rounds):
        current = centroids

        def sums(batches, current=current):
            total, seen = np.zeros_like(current), np.zeros(len(current))
            for batch in batches:
                rows = _matrix(batch.column("unit"))
                home = np.argmax(rows @ current.T, axis=1)
                order = np.argsort(home, kind="stable")
                cell, first = np.unique(home[order], return_index=True)
                total[cell] += np.add.reduceat(rows[order], first)
                seen[cell] += 1
            for cell in np.flatnonzero(seen):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([cell]), pa.array([total[cell].tolist()], pa.list_(pa.float64()))], ["cell", "total"])

        moved = (vectors.select("unit").mapInArrow(sums, "cell bigint, total array<double>")
                 .groupBy("cell").applyInPandas(
                     lambda rows: rows.iloc[:1].assign(total=[np.sum(np.stack(rows["total"]), axis=0)]),
                     "cell bigint, total array<double>").toArrow())
        centroids = centroids.copy()
        found = _matrix(moved.column("total").combine_chunks())
        length = np.linalg.norm(found, axis=1, keepdims=True)
        centroids[moved.column("cell").to_numpy()] = found / np.maximum(length, 1e-12)
    return centroids


def _cells(centroids: np.ndarray, similarity: float):
    """A function from vectors to (row, cell, home) for their home and the lower-numbered cells they visit.

    With ``both`` it gives the higher-numbered ones, too.

    Vectors at home on the two sides of a border and linked are at most ``reach``
    apart, so neither lies further than that from the border.
    """
    reach = math.sqrt(max(0.0, 2 - 2 * similarity))
    apart = np.sqrt(np.maximum(0, 2 - 2 * centroids @ centroids.T)) * reach + 1e-9

    def assign(rows: np.ndarray, both: bool = False):
        near = rows @ centroids.T
        home = np.argmax(near, axis=1)
        best = near[np.arange(len(rows)), home]
        # guests are compared in lower-numbered cells only, so no pair meets twice
        other = np.arange(len(centroids)) - home[:, None]
        visits = (best[:, None] - near <= apart[home]) & ((other != 0) if both else (other < 0))
        row, cell = np.nonzero(visits)
        return (np.concatenate([np.arange(len(rows)), row]), np.concatenate([home, cell]),
                np.concatenate([np.ones(len(rows), bool), np.zeros(len(row), bool)]))

    return assign


def _slices(batches):
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


def _packs(held: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """First pack of each cell and how many it fills, for cells that hold so many vectors.

    Cells keep their order.  One with more than ``most`` vectors has packs of its own.
    """
    first, filled = np.zeros(len(held), np.int64), np.maximum(1, -(-held // most))
    pack = rows = 0
    for cell, n in enumerate(held.tolist()):
        if rows and rows + n > most:
            pack, rows = pack + 1, 0
        first[cell] = pack
        rows += n
        if n > most:
            pack, rows = pack + int(filled[cell]), 0
    return first, filled


def _pack_pairs(units: DataFrame, assign, cells: int, most: int) -> DataFrame:
    """Copies of the vectors for each pair of packs (low, high) that they may have a near-duplicate in."""
    def count(batches):
        held = np.zeros(cells, np.int64)
        for part in _slices(batches):
            _, cell, home = assign(_matrix(part.column("unit")))
            held += np.bincount(cell[home], minlength=cells)
        yield pa.RecordBatch.from_arrays([pa.array(range(cells), pa.int64()), pa.array(held)], ["cell", "held"])

    held = (units.select("unit").mapInArrow(count, "cell bigint, held bigint")
            .groupBy("cell").agg(F.sum("held").alias("held")).orderBy("cell").toArrow())
    first, filled = _packs(held.column("held").to_numpy(), most)
    packs = np.arange((first + filled).max())
    fills = (first[:, None] <= packs) & (packs < (first + filled)[:, None])

    def send(batches):
        for part in _slices(batches):
            row, cell, home = assign(_matrix(part.column("unit")), both=True)
            own = cell[home]  # the homes come first, one for each row
            pack = first[own] + part.column("deal").to_numpy() % filled[own]
            visits = np.zeros((part.num_rows, cells), np.float32)
            visits[row, cell] = 1
            at, other = np.nonzero(visits @ fills.astype(np.float32))
            for start in range(0, len(at), SENT_ROWS):
                mine, met = pack[at[start:start + SENT_ROWS]], other[start:start + SENT_ROWS]
                taken = part.select(["rep_id", "copies", "unit"]).take(pa.array(at[start:start + SENT_ROWS]))
                yield pa.RecordBatch.from_arrays(
                    [*taken.columns, *map(pa.array, (np.minimum(mine, met), np.maximum(mine, met), mine))],
                    ["rep_id", "copies", "unit", "low", "high", "pack"])

    return units.select("rep_id", "copies", "unit", F.xxhash64("rep_id").alias("deal")).mapInArrow(
        send, "rep_id bigint, copies bigint, unit array<double>, low bigint, high bigint, pack bigint")


def _links(ids: np.ndarray, copies: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, ...]:
    """Per vector of the linked pairs (a, b): its id, the number linked and the smallest id it reaches."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = at[:len(a)], at[len(a):]
    n_links = (np.bincount(left, copies[b], len(nodes)) + np.bincount(right, copies[a], len(nodes))).astype(np.int64)
    # a vector's smallest neighbour alone can leave a group in parts; the rest are joined below
    root = ids[nodes]
    while True:
        lower = root.copy()
        np.minimum.at(lower, left, root[right])
        np.minimum.at(lower, right, root[left])
        if (lower == root).all():
            return ids[nodes], n_links, root
        root = lower


def _link_packs(key, table: pa.Table, similarity: float, assigned: dict) -> pa.Table:
    """Links between two packs, or within one: per vector the number found and the smallest vector reached."""
    dimension, low, high = (x.as_py() for x in key)
    assign = assigned.get(dimension) or _cells(np.zeros((1, dimension)), similarity)
    ids, copies = table.column("rep_id").to_numpy(), table.column("copies").to_numpy()
    pack, rows = table.column("pack").to_numpy(), _matrix(table.column("unit").combine_chunks())
    hosts, others = np.flatnonzero(pack == low), np.flatnonzero(pack == high)

    def slices(some: np.ndarray, size: int):
        return [some[start:start + size] for start in range(0, len(some), size)]

    home = np.zeros(len(ids), np.int64)
    for some in slices(np.arange(len(ids)), SLICE_ROWS):
        _, cell, at_home = assign(rows[some])
        home[some] = cell[at_home]
    # packs hold cells in order, so those of the lower pack are the hosts
    hosting = np.unique(home[hosts])
    present = np.zeros((len(others), len(hosting)), bool)
    for start in range(0, len(others) if len(hosting) else 0, SLICE_ROWS):
        row, cell, _ = assign(rows[others[start:start + SLICE_ROWS]])
        at = np.minimum(np.searchsorted(hosting, cell), len(hosting) - 1)
        here = hosting[at] == cell
        present[start + row[here], at[here]] = True

    # single precision leaves out what is surely not linked; double precision decides
    rough, least = rows.astype(np.float32), similarity - 1e-6 - 2e-7 * dimension
    found = [(ids[:0], copies[:0], ids[:0])]
    for i, cell in enumerate(hosting):
        met = slices(others[present[:, i]], BLOCK_ROWS)
        for left in slices(hosts[home[hosts] == cell], BLOCK_ROWS):
            for right in met:
                if not (rough[left] @ rough[right].T >= least).any():
                    continue
                a, b = np.nonzero(rows[left] @ rows[right].T >= similarity)
                a, b = left[a], right[b]
                # two vectors of one cell and pack meet twice, and each meets itself
                once = (a < b) | (home[a] != home[b]) | (pack[a] != pack[b])
                if once.any():
                    found.append(_links(ids, copies, a[once], b[once]))
    return pa.table(dict(zip(("rep_id", "n_links", "low"), map(np.concatenate, zip(*found, strict=True)), strict=True)))


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           similarity: float = SIMILARITY, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Link vectors whose cosine is at least ``similarity`` and keep one of each linked group.

    Returns one row per input row: the id, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest id reachable by links) and
    ``kept``.  Every pair at the threshold or above is linked, and no other.

    Vectors that are NULL, zero, or hold NULL, NaN or infinite components link
    with nothing.  Vectors link with others of their own length.  Equal vectors
    are compared once and counted.  Other columns are ignored.
    """
    row_id, vector = F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    largest = F.array_max(F.transform(vector, F.abs))
    whole = vectors.select(row_id, vector.alias("vector"), largest.alias("largest")).where(finite & (largest > 0))
    scaled = whole.select("vec_id", F.expr("transform(vector, x -> x / largest)").alias("scaled"))
    distinct = materialize(
        scaled.groupBy("scaled").agg(F.min("vec_id").alias("rep_id"), F.count("*").alias("copies"))
        .withColumn("length", F.sqrt(F.expr("aggregate(scaled, 0D, (s, x) -> s + x * x)")))
        .select("rep_id", "copies", "scaled", F.expr("transform(scaled, x -> x / length)").alias("unit")), "vectors")
    length = F.size("unit")
    # vectors of a length that fill one block at most need no cells
    large = (distinct.groupBy(length.alias("n")).count()
             .where(F.col("count") > min(BLOCK_ROWS, 2 * cell_rows - 1)).orderBy("n").collect())
    first = F.lit(0).cast("long")
    pairs = distinct.where(~length.isin([n for n, _ in large])).select(
        "rep_id", "copies", "unit", first.alias("low"), first.alias("high"), first.alias("pack"))
    assigned = {}
    for dimension, n in large:
        units = distinct.where(length == dimension)
        cells = int(min(MAX_CELLS, max(1, n // cell_rows)))
        assigned[dimension] = _cells(_centroids(units, cells, ROUNDS), similarity)
        most = max(1, min(PACK_BYTES // (8 * dimension), -(-n // LEAST_PACKS)))
        pairs = pairs.unionByName(_pack_pairs(units, assigned[dimension], cells, most))
    found = materialize(
        pairs.withColumn("length", length).groupBy("length", "low", "high")
        .applyInArrow(lambda key, table: _link_packs(key, table, similarity, assigned),
                      "rep_id bigint, n_links bigint, low bigint"), "vector-links")
    groups = connected_components(found.select(F.col("rep_id").alias("a"), F.col("low").alias("b")))
    counts = found.groupBy("rep_id").agg(F.sum("n_links").alias("n_links"))
    reps = (distinct.select("rep_id", "copies", "scaled").join(counts, "rep_id", "left")
            .join(groups, F.col("rep_id") == F.col("node"), "left")
            .select("scaled", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                    F.coalesce("component", "rep_id").alias("component_id")))
    linked = scaled.join(reps, "scaled").select("vec_id", "n_links", "component_id")
    component = F.coalesce("component_id", "vec_id")
    return vectors.select(row_id).join(linked.dropDuplicates(["vec_id"]), "vec_id", "left").select(
        F.col("vec_id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
