"""Vector searches against brute force over made-up vectors."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from hirelake.llm import neighbours, products

SCHEMA = "vec_id long, embedding array<double>, label int, score string, rank int"


def made_up_vectors(spark, number=900, width=12):
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(0, 1 + i % 7, width).tolist()) for i in range(number)]
    rows += [(number + i, rows[20][1]) for i in range(40)]  # one common vector
    odd = [None, [], [0.0] * width, [1.0, None], [math.nan] * width, [math.inf] * width]
    rows += [(2000 + 10 * i, v) for i, v in enumerate(odd)] + [(None, rows[0][1]), (30, rows[31][1])]
    return spark.createDataFrame([(i, v, 1, "x", 2) for i, v in rows], SCHEMA), rows


def good(v):
    return bool(v) and all(x is not None and math.isfinite(x) for x in v)


def by_query(found):
    result = {}
    for r in sorted(found.collect(), key=lambda r: (r.query_id, r.rank)):
        result.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return result


def test_nearest_has_high_recall_and_exact_scores(spark):
    df, rows = made_up_vectors(spark)
    got = by_query(neighbours.nearest(df, F.col("vec_id") % 20 == 0, k=5))
    vectors = {i: np.array(v) for i, v in rows if i is not None and i != 30 and good(v) and any(v)}
    hits = 0
    queries = [i for i in vectors if i % 20 == 0]
    assert set(queries) <= set(got)
    for q in queries:
        unit = vectors[q] / np.linalg.norm(vectors[q])
        scores = {i: float(unit @ v / np.linalg.norm(v)) for i, v in vectors.items() if i != q}
        wanted = sorted(scores, key=lambda i: (-round(scores[i], 12), i))[:5]
        hits += len({i for i, _ in got[q]} & set(wanted))
        assert len(got[q]) == 5
        assert all(math.isclose(s, scores[i], abs_tol=1e-12) for i, s in got[q] if i != 30)
    assert hits >= 0.95 * 5 * len(queries)
    assert [i for i, _ in got[20]] == [900, 901, 902, 903, 904]


def test_largest_products_are_exact(spark):
    df, rows = made_up_vectors(spark)
    got = by_query(products.largest_products(df, F.col("vec_id") % 20 == 0, k=10))
    vectors = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if i is not None and good(v)]
    queries = [(q, v) for q, v in vectors if q % 20 == 0]
    assert {q for q, _ in queries} == set(got)
    for q, v in queries:
        scores = [(i, sum(a * b for a, b in zip(v, w))) for i, w in vectors if i != q]
        assert got[q] == sorted(scores, key=lambda p: (-p[1], p[0]))[:10]


def test_cutting_leaves_and_queries_changes_nothing(spark):
    df, _ = made_up_vectors(spark)
    asks = F.col("vec_id") % 20 == 0
    whole, cut = (by_query(neighbours.nearest(df, asks, group_rows=n)) for n in (20_000, 7))
    assert {q: [i for i, _ in found] for q, found in whole.items()} == {q: [i for i, _ in found] for q, found in cut.items()}
    assert by_query(products.largest_products(df, asks)) == by_query(products.largest_products(df, asks, query_block=9))


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [1.0])], "vec_id long, embedding array<double>")
    for search in (neighbours.nearest, products.largest_products):
        assert [i for i, _ in by_query(search(few, F.col("vec_id") == 0))[0]] in ([2, 1], [1, 2])
        assert search(few.limit(0), F.lit(True)).count() == 0
