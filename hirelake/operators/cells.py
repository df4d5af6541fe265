"""Vectors grouped in cells, so that an exact search can skip whole cells.

A cell holds the vectors nearest to its centre, and its radius is the largest
angle between them and the centre.  By the triangle inequality, a query at angle
``a`` to the centre is at least ``a - radius`` away from all of them.  Once a
query knows k listings, cells that can't hold a nearer one are never scored."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.session import new_run_dir, ship_package, written

SAMPLE_VECTORS = 20_000
MAX_CELLS = 1024
SLACK = 1e-6  # radians; covers the rounding of both angles


def unit_rows(column: pa.Array) -> np.ndarray:
    """List vectors of one length as rows of length 1; zero vectors stay zero."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    length = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(length > 0, length, 1)


def learn_centres(sample: np.ndarray, cells: int, rounds: int = 8) -> np.ndarray:
    """Centres by spherical k-means over unit vectors, from evenly picked starts."""
    centres = sample[np.linspace(0, len(sample) - 1, cells).astype(int)]
    for _ in range(rounds):
        nearest = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.where(length > 0, length, 1), centres)
    return centres


@dataclass
class Cells:
    """``members`` has the rows of the indexed table and their ``cell``."""

    members: DataFrame
    centres: np.ndarray
    radii: np.ndarray
    sizes: np.ndarray


def build_cells(vectors: DataFrame, key: str = "dedup_hash", vector: str = "embedding") -> Cells:
    """Put every row of ``vectors(key, vector)`` into a cell.  No vector may be null
    or zero and all must have one length.

    Centres are learned on at most ``SAMPLE_VECTORS`` vectors, picked by hash; the
    radii cover all."""
    rows = vectors.select(key, vector)
    count = rows.count()
    picked = rows.orderBy(F.xxhash64(key), key).limit(SAMPLE_VECTORS).select(vector).toArrow().column(0).combine_chunks()
    number = max(1, min(MAX_CELLS, int(count**0.5)))
    centres = learn_centres(unit_rows(picked), number) if count else np.zeros((1, 1))

    def assign(batches):
        for batch in batches:
            if batch.num_rows:
                cosines = unit_rows(batch.column(1)) @ centres.T
                cell = cosines.argmax(axis=1)
                angle = np.arccos(np.clip(cosines[np.arange(len(cell)), cell], -1, 1))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(cell.astype(np.int32)), pa.array(angle)], names=[key, vector, "cell", "angle"]
                )

    ship_package(vectors.sparkSession)
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    members = written(
        rows.mapInArrow(assign, f"{fields}, cell int, angle double"), new_run_dir(vectors.sparkSession, "vector_cells")
    )
    radii, sizes = np.zeros(number), np.zeros(number, np.int64)
    for r in members.groupBy("cell").agg(F.max("angle").alias("radius"), F.count("*").alias("n")).collect():
        radii[r.cell], sizes[r.cell] = r.radius, r.n
    return Cells(members.drop("angle"), centres, radii, sizes)


def reachable_cells(queries: DataFrame, cells: Cells, first: int) -> DataFrame:
    """``query_id, cell, best, near`` for each query of ``(query_id, q_vec)`` and each
    cell with members: no cosine in the cell exceeds ``best``, and ``near`` marks the
    nearest cells that hold ``first`` members together."""
    filled = np.flatnonzero(cells.sizes)
    centres, radii, sizes = cells.centres[filled], cells.radii[filled], cells.sizes[filled]

    def reach(batches):
        for batch in batches:
            if not batch.num_rows or not len(filled):
                continue
            angle = np.arccos(np.clip(unit_rows(batch.column(1)) @ centres.T, -1, 1))
            best = np.cos(np.maximum(angle - radii - SLACK, 0))
            order = np.argsort(angle, axis=1, kind="stable")
            before = np.cumsum(sizes[order], axis=1) - sizes[order]
            near = np.zeros(angle.shape, bool)
            np.put_along_axis(near, order, before < first, axis=1)
            ids = batch.column(0).take(pa.array(np.repeat(np.arange(batch.num_rows), len(filled))))
            cell = np.tile(filled.astype(np.int32), batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(cell), pa.array(best.ravel()), pa.array(near.ravel())], names=["query_id", "cell", "best", "near"]
            )

    kind = queries.schema["query_id"].dataType.simpleString()
    return queries.select("query_id", "q_vec").mapInArrow(reach, f"query_id {kind}, cell int, best double, near boolean")
