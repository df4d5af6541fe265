"""Exact top-k by integer inner product, with vectors bucketed by length.

An inner product is at most the product of both lengths, so with the k-th best
score known so far, a bucket of shorter vectors can be skipped or searched only
in part.  Each bucket sets the cosine a match would need; a high one prunes by
coordinates, a low one by length.  What remains is multiplied out."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hirelake.llm.storage import map_batches, stored
from hirelake.llm.vectors import matrix, usable

SCALE = 1024
BUCKET_ROWS = 1024
FIRST_ROWS = 1024
QUERY_BLOCK = 20_000
STEEP = 0.6


def best_products(
    queries: np.ndarray, own: np.ndarray, least: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(query number, id, score)`` of each query's ``k`` best rows that score at
    least ``least``, ties to the smaller id.  ``own`` has the queries' own ids."""
    lengths = np.sqrt((rows**2).sum(axis=1))
    order = np.lexsort((ids, -lengths))
    ids, rows, lengths = ids[order], rows[order], lengths[order]
    sizes = np.sqrt((queries**2).sum(axis=1))
    focus = np.abs(queries).argmax(axis=1)  # the coordinate that tells most about a query
    least = least.astype(np.float64)
    kept = np.full((len(queries), k), -np.inf), np.full((len(queries), k), np.iinfo(np.int64).max)
    for at in range(0, len(ids), BUCKET_ROWS):
        bucket, longest = rows[at : at + BUCKET_ROWS], lengths[at]
        with np.errstate(divide="ignore", invalid="ignore"):
            cosine = np.where(sizes * longest > 0, least / (sizes * longest), np.where(least > 0, 2.0, -2.0))
        asking = np.flatnonzero(cosine <= 1 + 1e-9)
        steep = cosine[asking] > STEEP
        for group, by_coordinate in ((asking[steep], True), (asking[~steep], False)):
            for start in range(0, len(group), 256):
                part = group[start : start + 256]
                if by_coordinate:
                    # With cosine c to a query whose unit coordinate is q, a row's own
                    # unit coordinate lies within q c -+ sqrt((1 - q q)(1 - c c)).
                    q = queries[part, focus[part]] / sizes[part]
                    c = np.minimum(cosine[part], 1.0)
                    slack = np.sqrt(np.maximum((1 - q * q) * (1 - c * c), 0))
                    low = np.where(-q >= c, -1.0, q * c - slack) - 1e-9
                    high = np.where(q >= c, 1.0, q * c + slack) + 1e-9
                    unit = bucket[:, focus[part]] / np.maximum(lengths[at : at + BUCKET_ROWS, None], 1e-9)
                    near = ((unit >= low) & (unit <= high)).any(axis=1)
                else:
                    with np.errstate(divide="ignore", invalid="ignore"):
                        need = np.where(least[part] > 0, least[part] / sizes[part], 0).min()
                    near = lengths[at : at + BUCKET_ROWS] >= need * (1 - 1e-9)
                few = np.flatnonzero(near)
                if not len(few):
                    continue
                scores = queries[part] @ bucket[few].T
                names = np.broadcast_to(ids[at : at + BUCKET_ROWS][few], scores.shape)
                scores[(names == own[part, None]) | (scores < least[part, None])] = -np.inf
                rival = np.flatnonzero((scores > -np.inf).any(axis=1))
                both = np.hstack((kept[0][part[rival]], scores[rival])), np.hstack((kept[1][part[rival]], names[rival]))
                best = np.lexsort((both[1], -both[0]), axis=1)[:, :k]
                for table, values in zip(kept, both):
                    table[part[rival]] = np.take_along_axis(values, best, axis=1)
                least[part] = np.maximum(least[part], kept[0][part, -1])
    number, place = np.nonzero(kept[0] > -np.inf)
    return number, kept[1][number, place], kept[0][number, place].astype(np.int64)


def largest_products(
    df: DataFrame, is_query: Column, k: int = 10, id_column: str = "vec_id", vector: str = "embedding", scale: int = SCALE,
    query_block: int = QUERY_BLOCK,
) -> DataFrame:
    """``query_id, rank, vec_id, score`` for the rows of ``df`` where ``is_query``
    holds: the ``k`` rows other than their own with the largest inner product
    of ``floor(scale * x)``, ties to the smaller id.

    Exact while sums of products stay below 2**53.  Vectors that are null, empty
    or not finite take no part; zero vectors score 0.  Rows that share an id
    are candidates each; rows with a query's own id never are.
    Queries go out in blocks, each against all rows where these lie, so no row is
    shuffled and no vector is too common."""
    whole = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = stored(
        df.where(usable(vector) & F.col(id_column).isNotNull()).select(
            F.col(id_column).cast("long").alias("vec_id"), whole.alias("vector"), is_query.alias("asks"),
            F.aggregate(whole, F.lit(0.0), lambda s, x: s + x * x).alias("squares"),
            F.pmod(F.xxhash64(F.col(id_column)), F.lit(1 << 20)).alias("draw"),
        ),
        "whole_vectors",
    )
    spark = df.sparkSession
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    asking = rows.where("asks").count()
    # The longest rows give every query a score to beat before the search.
    first = rows.orderBy(F.desc("squares"), "vec_id").limit(FIRST_ROWS).select("vec_id", "vector").toArrow()
    first_ids, first_rows = first["vec_id"].to_numpy(), matrix(first["vector"].combine_chunks(), width)
    found = None
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    blocks = max(1, -(-asking // query_block))
    for block in range(blocks):
        mine = rows.where(F.col("asks") & (F.col("draw") % blocks == block)).select("vec_id", "vector").toArrow()
        own, queries = mine["vec_id"].to_numpy(), matrix(mine["vector"].combine_chunks(), width)
        least = np.full(len(own), -np.inf)
        number, _, scores = best_products(queries, own, least, first_ids, first_rows, k)
        full = np.bincount(number, minlength=len(own)) == k
        lowest = np.full(len(own), np.inf)
        np.minimum.at(lowest, number, scores)
        shared = spark.sparkContext.broadcast((own, queries, np.where(full, lowest, -np.inf)))

        def search(batches, shared=shared):
            own, queries, least = shared.value
            for batch in batches:
                number, ids, scores = best_products(
                    queries, own, least, batch.column(0).to_numpy(), matrix(batch.column(1), width), k
                )
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own[number]), pa.array(ids), pa.array(scores)], names=["query_id", "vec_id", "score"]
                )

        part = map_batches(rows.select("vec_id", "vector"), search, "query_id bigint, vec_id bigint, score bigint")
        ranked = part.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        # Written before the next block begins, so that only one block is held at a time.
        done = stored(ranked.select("query_id", "rank", "vec_id", "score"), "largest_products")
        shared.destroy()
        found = done if found is None else found.union(done)
    return found
