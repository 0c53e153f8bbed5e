"""Groups vectors around centroids, looking at most of them through a coarse copy.

Each dimension is cut into cells, and a vector is stored with the number of its cell
per dimension beside its full components.  For each centroid a table gives how near
and how far the vectors of a cell can be, so adding up the cells of a vector bounds
its distance to every centroid.  Full components are decoded only where the bounds of
two centroids overlap, and where a vector moves to another centroid.

Sums are kept by what moves: a round finds each vector's old and new centroid from the
two sets of centroids alone, so nothing but these is carried from round to round.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinilake.llm.store import stored

DIMENSIONS, CENTROIDS, ROUNDS, SCALE = 64, 8, 10, 1024
#: Bits of a cell's number.  Of vectors that hardly cluster, 8 bits leave one in six undecided, 6 bits two in three.
CELL_BITS = 8
#: Whole components stay below this size, so that distances fit into 64 bits.
LIMIT = 1 << 26
ROWS = 4096


def _whole(column: pa.Array, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows whose vector is complete and finite, and their components as whole numbers."""
    lists = column.cast(pa.large_list(pa.float64()))
    rows = np.flatnonzero(pc.list_value_length(lists).fill_null(-1).to_numpy() == dimensions)
    values = lists.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(len(rows), dimensions)
    with np.errstate(invalid="ignore", over="ignore"):
        values = np.floor(SCALE * values)
        fits = (np.abs(values) < LIMIT).all(axis=1)  # not so for NULL and NaN
    return rows[fits], values[fits].astype(np.int64)


def _packed(rows: np.ndarray) -> pa.Array:
    """One binary value per row of a matrix."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * (rows.shape[1] * rows.itemsize)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))])


def _unpacked(column: pa.Array, kind: type, width: int) -> np.ndarray:
    """The matrix of ``_packed``, without a copy."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros((0, width), dtype=kind)
    start = np.frombuffer(offsets, dtype=np.int64)[column.offset]
    return np.frombuffer(data, dtype=kind, count=len(column) * width, offset=start).reshape(len(column), width)


def cell_bounds(rows: DataFrame, dimensions: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number and sum of all vectors, and (dimension, cell, least and greatest component).

    Cells are narrow where a normal distribution of the same mean and spread is dense.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total, squares = 0, np.zeros(dimensions, dtype=np.int64), np.zeros(dimensions)
        low, high = np.full(dimensions, LIMIT), np.full(dimensions, -LIMIT)
        for batch in batches:
            _, values = _whole(batch.column(0), dimensions)
            if len(values):
                n, total, squares = n + len(values), total + values.sum(axis=0), squares + (values.astype(float) ** 2).sum(axis=0)
                low, high = np.minimum(low, values.min(axis=0)), np.maximum(high, values.max(axis=0))
        columns = [np.arange(dimensions), np.full(dimensions, n), total, squares, low, high]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["dimension", "n", "total", "squares", "low", "high"])

    parts = rows.select("vector").mapInArrow(run, "dimension long, n long, total long, squares double, low long, high long")
    found = parts.groupBy("dimension").agg(F.sum("n"), F.sum("total"), F.sum("squares"), F.min("low"), F.max("high")).collect()
    n, total, squares, low, high = (np.array(x) for x in zip(*(r[1:] for r in sorted(found)), strict=True)) if found else [np.zeros(dimensions, dtype=np.int64)] * 5
    many = np.maximum(n, 1)
    spread = np.sqrt(np.maximum(squares / many - (total / many) ** 2, 0))
    cut = np.array([NormalDist().inv_cdf(k / (1 << CELL_BITS)) for k in range(1, 1 << CELL_BITS)])
    cuts = np.clip(np.floor(total / many + cut[:, None] * spread).astype(np.int64), low, high)
    return int(n[0]), total, np.stack([np.vstack([low, cuts]), np.vstack([cuts, high])]).transpose(2, 1, 0)


def store_cells(rows: DataFrame, bounds: np.ndarray) -> DataFrame:
    """(id, cells, vector) of all whole vectors, from a written table."""
    dimensions = len(bounds)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, values = _whole(batch.column(1), dimensions)
            cells = [np.searchsorted(bounds[i, 1:, 0], values[:, i], side="right") for i in range(dimensions)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(kept)), _packed(np.stack(cells, axis=1).astype(np.uint8)),
                                              _packed(values.astype(np.int32))], names=["id", "cells", "vector"])

    return stored(rows.select("id", "vector").mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, cells binary, vector binary"), "vectors")


class Centroids:
    """Finds the nearest centroid of stored vectors."""

    def __init__(self, places: np.ndarray, bounds: np.ndarray):
        self.places = places
        # Distances less that to a middle point, the same for all centroids: their bounds are much closer.
        middle = places.sum(axis=0) // max(len(places), 1)
        self.base = (places**2 - middle**2).sum(axis=1)
        ends = -2 * (places - middle).T[:, None, None, :] * bounds[:, :, :, None]  # dimension, cell, end, centroid
        self.table = np.concatenate([ends.min(axis=2), ends.max(axis=2)], axis=2)

    def nearest(self, cells: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Per vector the number of its nearest centroid, the smaller of equally near ones."""
        out = np.zeros(len(cells), dtype=np.int64)
        for first in range(0, len(cells), ROWS):
            own = cells[first:first + ROWS]
            reach = np.tile(self.base, (len(own), 2))
            for i, table in enumerate(self.table):
                reach += table[own[:, i]]
            least, most = reach[:, :len(self.base)], reach[:, len(self.base):]
            best, row = most.argmin(axis=1), np.arange(len(own))
            farthest = most[row, best]
            least[row, best] = np.iinfo(np.int64).max
            open_ = np.flatnonzero(least.min(axis=1) <= farthest)
            full = vectors[first + open_].astype(np.int64)
            best[open_] = np.stack([((full - place) ** 2).sum(axis=1) for place in self.places]).argmin(axis=0)
            out[first:first + ROWS] = best
        return out


def _moved(table: DataFrame, old: Centroids | None, new: Centroids, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """What the numbers and sums of vectors per centroid change by; at first all vectors count as the first centroid's."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        change = np.zeros((len(new.places), dimensions + 1), dtype=np.int64)
        for batch in batches:
            cells, vectors = _unpacked(batch.column(0), np.uint8, dimensions), _unpacked(batch.column(1), np.int32, dimensions)
            to = new.nearest(cells, vectors)
            origin = old.nearest(cells, vectors) if old else np.zeros_like(to)
            moves = np.flatnonzero(origin != to)
            full = np.column_stack([vectors[moves].astype(np.int64), np.ones(len(moves), dtype=np.int64)])
            np.add.at(change, to[moves], full)
            np.subtract.at(change, origin[moves], full)
        centroid, place = np.nonzero(change)
        yield pa.RecordBatch.from_arrays([pa.array(centroid), pa.array(place), pa.array(change[centroid, place])], names=["centroid", "place", "n"])

    change = np.zeros((len(new.places), dimensions + 1), dtype=np.int64)
    parts = table.select("cells", "vector").mapInArrow(run, "centroid long, place long, n long")
    for centroid, place, n in parts.groupBy("centroid", "place").agg(F.sum("n")).collect():  # a row per centroid and dimension at most
        change[centroid, place] = n
    return change[:, -1], change[:, :-1]


def cluster(vectors: DataFrame, centroids: int = CENTROIDS, rounds: int = ROUNDS, seed: int = 3, dimensions: int = DIMENSIONS,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, cluster, distance, cluster_inertia, inertia, centroid_sha256) of every whole vector.

    Components count in steps of 1/1024, and all sums and distances are exact.  The
    first centroids are vectors chosen by a hash of ``seed`` and id, and each round moves
    them to the mean of their vectors, rounded down; one without vectors stays.  Vectors
    that are NULL, of another length, or hold a NULL, an infinite or NaN component or one
    beyond 65,536 have no distance and are left out.  Repeated rows count one by one, a
    NULL id is the last to be chosen as a centroid, and other columns are left out.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    n, total, bounds = cell_bounds(rows, dimensions)
    table = store_cells(rows, bounds)
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    chosen = table.orderBy(F.asc_nulls_last(key), "vector").limit(centroids).select("vector").collect()
    places = np.array([np.frombuffer(r.vector, dtype=np.int32) for r in chosen], dtype=np.int64).reshape(len(chosen), dimensions)

    counts, sums = np.zeros(len(places), dtype=np.int64), np.zeros_like(places)
    counts[:1], sums[:1] = n, total
    old, new = None, Centroids(places, bounds)
    for _ in range(rounds if len(places) else 0):
        more, change = _moved(table, old, new, dimensions)
        counts, sums = counts + more, sums + change
        places = np.where(counts[:, None] > 0, sums // np.maximum(counts, 1)[:, None], new.places)
        old, new = new, Centroids(places, bounds)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            full = _unpacked(batch.column(2), np.int32, dimensions)
            own = new.nearest(_unpacked(batch.column(1), np.uint8, dimensions), full)
            distance = ((full - new.places[own]) ** 2).sum(axis=1) if len(own) else own
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(own.astype(np.int32)), pa.array(distance)], names=["id", "cluster", "distance"])

    found = stored(table.mapInArrow(assign, f"id {rows.schema['id'].dataType.simpleString()}, cluster int, distance long"), "clusters")
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    told = [(c, d, sum(inertia.values()), hashlib.sha256(",".join(map(str, places[c])).encode()).hexdigest()) for c, d in inertia.items()]
    told = spark.createDataFrame(told, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(told), "cluster").select(F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
