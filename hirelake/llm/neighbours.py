"""Approximate nearest neighbours by cosine with a forest of random-projection trees.

Trees are grown on a bounded sample; every vector is then filed under its leaf in
each tree.  A query opens leaves of all trees in the order of one priority queue,
nearest splits first, and the vectors found there are ranked exactly."""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hirelake.llm.storage import map_batches, stored
from hirelake.llm.vectors import matrix, usable

TREES = 10
LEAF_ROWS = 64
SAMPLE_ROWS = 20_000
PROBES = 280
# A task compares at most about this many filed vectors with as many queries.
GROUP_ROWS = 20_000


@dataclass
class Tree:
    """Splits of one tree.  A child below zero is a leaf, ``-1 - leaf``."""

    normals: np.ndarray
    offsets: np.ndarray
    children: np.ndarray
    leaves: int

    def leaf_of(self, rows: np.ndarray) -> np.ndarray:
        node = np.zeros(len(rows), dtype=np.int64) if len(self.offsets) else np.full(len(rows), -1)
        while (inside := np.flatnonzero(node >= 0)).size:
            at = node[inside]
            side = (rows[inside] * self.normals[at]).sum(axis=1) > self.offsets[at]
            node[inside] = self.children[at, side.astype(int)]
        return -1 - node


def grow(rows: np.ndarray, rng: np.random.Generator, leaf_rows: int) -> Tree:
    """Split at the middle along the line between two random rows until leaves
    have at most ``leaf_rows``; rows that can't be split stay together."""
    normals, offsets, children, leaves = [], [], [], 0
    stack = [(np.arange(len(rows)), None, 0)]
    while stack:
        inside, parent, side = stack.pop()
        split = None
        for _ in range(3 if len(inside) > leaf_rows else 0):
            a, b = rows[rng.choice(inside, 2, replace=False)]
            along = rows[inside] @ (a - b)
            middle = float(np.median(along))
            above = along > middle
            if 0 < above.sum() < len(inside):
                split = a - b, middle, above
                break
        if split:
            child = len(normals)
            length = np.linalg.norm(split[0])
            normals.append(split[0] / length)
            offsets.append(split[1] / length)
            children.append([0, 0])
            stack += [(inside[~split[2]], child, 0), (inside[split[2]], child, 1)]
        else:
            leaves += 1
            child = -leaves
        if parent is not None:
            children[parent][side] = child
    width = rows.shape[1]
    return Tree(np.array(normals).reshape(-1, width), np.array(offsets), np.array(children, dtype=np.int64).reshape(-1, 2), leaves)


def open_leaves(forest: list[Tree], query: np.ndarray, probes: int) -> list[tuple[int, int]]:
    """The first ``probes`` leaves ``(tree, leaf)`` for a query.  All trees share one
    queue, ordered by the worst distance to a split on the way."""
    sides = [t.normals @ query - t.offsets for t in forest]
    queue = [(0.0, t, 0 if len(tree.offsets) else -1) for t, tree in enumerate(forest)]
    found: list[tuple[int, int]] = []
    while queue and len(found) < probes:
        crossed, t, node = heapq.heappop(queue)
        while node >= 0:
            side = float(sides[t][node])
            near, far = forest[t].children[node, :: 1 if side <= 0 else -1].tolist()
            heapq.heappush(queue, (max(crossed, abs(side)), t, far))
            node = near
        found.append((t, -1 - node))
    return found


def nearest(
    df: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id", vector: str = "embedding",
    trees: int = TREES, probes: int = PROBES, sample_rows: int = SAMPLE_ROWS, group_rows: int = GROUP_ROWS,
) -> DataFrame:
    """``query_id, rank, vec_id, score`` for the rows of ``df`` where ``is_query``
    holds: their ``k`` nearest found by cosine among all rows but their own, ties
    to the smaller id.

    Vectors that are null, empty, zero or not finite take no part.  Equal vectors
    are filed once, so repeated ones fill no leaf; of each, the ``k + 1`` smallest
    ids can be returned.  A repeated id counts as one row for each of its vectors.
    Vectors of other lengths are compared as if filled up with zeros.

    Leaves grow with the table.  One with more than ``group_rows`` vectors, or asked
    by as many queries, is cut by hash, and every query meets every cut."""
    rows = df.where(usable(vector) & F.exists(vector, lambda x: x != 0) & F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("vec_id"), F.col(vector).alias("vector"), is_query.alias("asks")
    )
    equal = Window.partitionBy("vector").orderBy("vec_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    members = stored(
        rows.select("vec_id", "vector", F.row_number().over(equal).alias("copy"), F.first("vec_id").over(equal).alias("first"))
        .where(F.col("copy") <= k + 1),
        "distinct_vectors",
    )
    distinct = members.where("copy = 1").select("vec_id", "vector")
    facts = distinct.agg(F.count("*"), F.max(F.size("vector"))).first()
    count, width = facts[0], facts[1] or 1
    draw = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < min(1.0, sample_rows / max(count, 1)) * 1_000_000
    sample = distinct.where(draw).orderBy("vec_id").toArrow()["vector"].combine_chunks()
    points = matrix(sample, width)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    rng = np.random.default_rng(9)
    forest = df.sparkSession.sparkContext.broadcast([grow(points, rng, LEAF_ROWS) for _ in range(trees)])

    def unit(column):
        values = matrix(column, width)
        return values / np.linalg.norm(values, axis=1, keepdims=True)

    def with_leaves(batch, leaves):
        lengths = np.cumsum([0, *map(len, leaves)])
        lists = pa.LargeListArray.from_arrays(lengths, pa.array(np.concatenate(leaves), pa.int64())).cast(pa.list_(pa.int64()))
        return pa.RecordBatch.from_arrays([*batch.columns, lists], names=["vec_id", "vector", "leaves"])

    def file(batches):
        for batch in batches:
            values = unit(batch.column(1))
            if len(values):
                yield with_leaves(batch, np.stack([tree.leaf_of(values) * trees + t for t, tree in enumerate(forest.value)], axis=1))

    def ask(batches):
        for batch in batches:
            opened = [[leaf * trees + t for t, leaf in open_leaves(forest.value, q, probes)] for q in unit(batch.column(1))]
            if opened:
                yield with_leaves(batch, opened)

    def rank(filed: pa.Table, asked: pa.Table) -> pa.Table:
        ids = filed["vec_id"].to_numpy()
        found = [], [], []
        values = unit(filed["vector"].combine_chunks()) if len(ids) and asked.num_rows else None
        for at in range(0, asked.num_rows if len(ids) else 0, 256):
            part = asked.slice(at, 256)
            scores = unit(part["vector"].combine_chunks()) @ values.T
            best = np.argpartition(-scores, min(k, len(ids) - 1), axis=1)[:, : k + 1]
            found[0].append(np.repeat(part["vec_id"].to_numpy(), best.shape[1]))
            found[1].append(ids[best].ravel())
            found[2].append(np.take_along_axis(scores, best, axis=1).ravel())
        kinds = np.int64, np.int64, np.float64
        columns = [np.concatenate([np.empty(0, kind), *x]) for kind, x in zip(kinds, found)]
        return pa.table(dict(zip(("query_id", "first", "score"), columns)))

    schema = f"vec_id bigint, vector {rows.schema['vector'].dataType.simpleString()}, leaves array<bigint>"
    filed = map_batches(distinct, file, schema)
    asked = stored(map_batches(rows.where("asks").select("vec_id", "vector"), ask, schema), "opened_leaves")

    def parts(table, name):
        return table.select(F.explode("leaves").alias("leaf")).groupBy("leaf").agg(F.ceil(F.count("*") / group_rows).alias(name))

    # One row for each leaf of the forest, whose size the sample bounds.  Leaves that no query opens drop out.
    cuts = F.broadcast(stored(parts(filed, "cuts").join(parts(asked, "blocks"), "leaf"), "leaf_cuts"))

    def placed(table, own, others):
        in_leaves = table.select("vec_id", "vector", F.explode("leaves").alias("leaf")).join(cuts, "leaf")
        return in_leaves.select(
            "leaf", "vec_id", "vector", F.pmod(F.xxhash64("vec_id"), own).alias(own),
            F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(others) - 1)).alias(others),
        ).groupBy("leaf", "cuts", "blocks")

    filed, asked = placed(filed, "cuts", "blocks"), placed(asked, "blocks", "cuts")
    found = filed.cogroup(asked).applyInArrow(rank, "query_id bigint, first bigint, score double")
    # Different trees find the same vector; the k + 1 best vectors hold the k best rows.
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "first")
    found = found.groupBy("query_id", "first").agg(F.max("score").alias("near"))
    found = found.withColumnRenamed("near", "score").withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    last = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.select("query_id", "first", "score").join(members.select("first", "vec_id"), "first")
        .where("vec_id <> query_id")
        .withColumn("rank", F.row_number().over(last)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
