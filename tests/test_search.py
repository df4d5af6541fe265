"""Listing search: field filters, criteria, facets and similarity top-k."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirelake.operators import search as S
from hirelake.operators import textindex as TI
from hirelake.operators.cells import build_cells, reachable_cells
from hirelake.schemas import TABLES, struct_type
from hirelake.sources.tables import read_table


def test_search_filters_wildcards_and_backslashes(spark):
    # made-up listing rows for the test
    df = spark.createDataFrame(
        [(1, "a", "Senior Engineer", "Berlin", "Acme"), (2, "b", "ENGINEERING lead", None, "Acme"),
         (3, "a", "100% remote_dev", "Paris", "B\\C"), (4, "a", None, "Rome", "Acme")],
        "id BIGINT, source STRING, title STRING, location STRING, company STRING",
    )
    def ids(out):
        return sorted(r.id for r in out.collect())

    assert ids(S.search_listings(df, query="engineer")) == [1, 2]
    assert ids(S.search_listings(df, source="a", query="engineer")) == [1]
    assert ids(S.search_listings(df, query="100%")) == [3]
    assert ids(S.search_listings(df, query="e_d")) == [2, 3]
    assert ids(S.search_listings(df, query="_dev")) == [3]
    assert ids(S.search_listings(df, company="b\\c")) == [3]
    assert ids(S.search_listings(df, location="")) == [1, 2, 3, 4]
    assert ids(S.search_listings(df, location="r")) == [1, 3, 4]


@pytest.mark.parametrize("texts", [
    {"query": "Engineer"}, {"query": "eng%eer"}, {"query": "e_g"}, {"query": "%"}, {"query": "ÉCO"}, {"query": "b\\c"},
    {"query": "data", "location": "Oslo", "company": "ac"}, {"query": "aaaa"}, {"query": "nothing like it"}, {"source": "x"},
])
def test_indexed_search_equals_a_scan(spark, text_index, texts):
    listings, index = text_index
    got = TI.search_indexed(listings, index, **texts)
    assert sorted(r.id for r in got.collect()) == sorted(r.id for r in S.search_listings(listings, **texts).collect())


@pytest.fixture(scope="module")
def text_index(spark, tmp_path_factory):
    """Made-up listings with short, null, repeated and accented texts."""
    titles = ["Data ENGINEER", "engineer", "Eng. career", "école", "ÉCOLE", "b\\c", "aaa", "aaaaa", "ab", "", None, "data entry", "e%g"]
    listings = made_up_listings(spark, [
        {"id": i, "dedup_hash": f"h{i % 20}" if i % 9 else None, "source": "xy"[i % 2], "title": titles[i % len(titles)],
         "location": ["Oslo", None, "oslo, Norway"][i % 3], "company": ["Acme", "ac"][i % 2]} for i in range(60)
    ])
    return listings, TI.build_text_index(listings, str(tmp_path_factory.mktemp("index") / "postings"))


def test_criteria_bounds_and_filters(spark, sf01):
    listings = read_table(spark, sf01, "listings")
    crit = S.Criteria(min_salary=60000, max_salary=120000, filters=[{"key": "remote", "operator": "eq", "value": True}])
    got = S.filter_by_criteria(listings, crit)
    want = listings.where(
        ((F.col("salary_max") >= 60000) | (F.col("salary_min") >= 60000)) & (F.col("salary_min") <= 120000)
        & F.col("remote")
    )
    assert got.count() == want.count() > 0


def test_facet_value_counts_equal_plain_counts(spark, sf01):
    listings = read_table(spark, sf01, "listings")
    facets = S.facet_counts(listings, read_table(spark, sf01, "filter_definitions"), read_table(spark, sf01, "filter_options"))
    by_source = {r.value: r["count"] for r in facets.where("facet = 'source' AND level = 'value'").collect()}
    plain = {r.source: r["count"] for r in listings.groupBy("source").count().collect()}
    assert by_source == plain
    total = facets.where("facet = 'source' AND level = 'facet'").collect()[0]["count"]
    assert total == listings.count()


def test_similarity_in_batches_equals_one_broadcast(spark, sf01):
    listings = read_table(spark, sf01, "listings")
    vectors = read_table(spark, sf01, "listing_vectors")
    queries = vectors.orderBy("dedup_hash").limit(5).select(
        F.monotonically_increasing_id().alias("query_id"), "embedding"
    ).withColumn("keyword", F.when(F.col("query_id") == 0, F.lit("engineer")))
    one = S.similar_listings(listings, vectors, queries, k=10)
    batched = S.similar_listings(listings, vectors, queries, k=10, max_queries=2)
    assert one.count() == batched.count() == 50
    assert one.exceptAll(batched).count() == 0
    top = one.where("rank = 1 AND query_id <> 0").collect()
    assert all(abs(r.score - 1.0) < 1e-6 for r in top)


def made_up_listings(spark, rows):
    """Rows of chosen fields; all others are null."""
    schema = struct_type(TABLES["listings"])
    return spark.createDataFrame([tuple(r.get(n) for n in schema.fieldNames()) for r in rows], schema)


def test_facets_count_a_listing_once_per_group(spark):
    listings = made_up_listings(spark, [
        {"dedup_hash": "a", "source": "x", "skills": ["sql", "go"]},
        {"dedup_hash": "b", "source": "x", "skills": ["sql"]},
        {"dedup_hash": "c", "source": "y", "skills": None},
    ])
    definitions = spark.createDataFrame([(1, "skill", "select")], "id long, filter_key string, filter_type string")
    options = spark.createDataFrame(
        [(1, "SQL", "sql", "tools"), (1, "Go", "go", "tools")],
        "filter_definition_id long, option_label string, option_value string, group_name string",
    )
    got = {(r.facet, r.level, r.group_name, r.value): r["count"] for r in S.facet_counts(listings, definitions, options).collect()}
    assert got["skill", "facet", None, None] == 3
    assert got["skill", "group", "tools", None] == 2
    assert got["skill", "value", "tools", "sql"] == 2
    assert got["skill", "value", None, None] == 1
    assert got["source", "value", None, "x"] == 2


def test_similarity_takes_any_stored_row_that_passes(spark):
    listings = made_up_listings(spark, [
        {"dedup_hash": "a", "title": "cook"}, {"dedup_hash": "a", "title": "data clerk"}, {"dedup_hash": "a", "title": "data entry"},
        {"dedup_hash": "b", "title": "data nurse"}, {"dedup_hash": "c", "title": "cook"},
    ])
    vectors = spark.createDataFrame([("a", [1.0, 0.0, 0.0]), ("b", [1.0, 1.0, 0.0]), ("c", [1.0, 0.0, 0.0])], "dedup_hash string, embedding array<float>")
    query = spark.createDataFrame([(1, [1.0, 0.0, 0.0], "data")], "query_id long, embedding array<float>, keyword string")
    got = [(r.rank, r.dedup_hash) for r in S.similar_listings(listings, vectors, query, k=2).orderBy("rank").collect()]
    assert got == [(1, "a"), (2, "b")]
    filters = [{"key": "title", "operator": "eq", "value": "cook"}]
    query = spark.createDataFrame(
        [(1, [1.0, 0.0, 0.0], filters), (2, [1.0, 0.0, 0.0], None)],
        "query_id long, embedding array<float>, filters array<struct<key:string,operator:string,value:string>>",
    )
    got = [(r.query_id, r.dedup_hash) for r in S.similar_listings(listings, vectors, query, k=5).orderBy("query_id", "rank").collect()]
    assert got == [(1, "a"), (1, "c"), (2, "a"), (2, "c"), (2, "b")]
    longer = spark.createDataFrame([(1, [1.0])], "query_id long, embedding array<float>")
    with pytest.raises(ValueError, match="components"):
        S.similar_listings(listings, vectors, longer)


def test_cells_skip_most_listings_and_lose_none(spark):
    """Made-up vectors in 40 tight clusters, searched from within some of them."""
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(40, 8))
    rows = np.concatenate([c + rng.normal(scale=0.05, size=(50, 8)) for c in centres]).astype(np.float32)
    named = [(f"h{i:04}", v.tolist()) for i, v in enumerate(rows)]
    vectors = spark.createDataFrame(named, "dedup_hash string, embedding array<float>")
    listings = made_up_listings(spark, [{"dedup_hash": h, "title": "cook" if int(h[1:]) % 3 else "clerk"} for h, _ in named])
    queries = [(i, rows[i * 190].tolist(), "clerk" if i % 2 else None) for i in range(10)]
    df = spark.createDataFrame(queries, "query_id long, embedding array<float>, keyword string")
    got = {(r.query_id, r["rank"]): (r.dedup_hash, r.score) for r in S.similar_listings(listings, vectors, df, k=7).collect()}
    wide, unit = rows.astype(float), lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    for i, vector, keyword in queries:
        scores = unit(wide) @ unit(np.array(vector))
        order = [j for j in np.lexsort((np.arange(len(rows)), -scores)) if not keyword or j % 3 == 0][:7]
        assert [got[i, r + 1][0] for r in range(7)] == [named[j][0] for j in order]
        assert np.allclose([got[i, r + 1][1] for r in range(7)], scores[order])
    assert len(got) == 70
    cells = build_cells(vectors)
    reach = reachable_cells(df.withColumnRenamed("embedding", "q_vec"), cells, first=28)
    assert reach.where("near or best >= 0.98").count() < reach.count() / 4


def test_cross_posted_jobs(spark):
    listings = made_up_listings(spark, [
        {"dedup_hash": "a", "source": "x", "title": " Data  Clerk", "company": "ACME", "location": "Oslo, Norway"},
        {"dedup_hash": "b", "source": "y", "title": "data clerk", "company": "acme\u00a0", "location": "oslo"},
        {"dedup_hash": "c", "source": "x", "title": "data clerk", "company": "acme", "location": "Bergen"},
        {"dedup_hash": "d", "source": "y", "title": "data clerk", "company": " ", "location": "oslo"},
    ])
    rows = S.cross_posted_jobs(listings).collect()
    assert [(r.title, r.company, r.city, r.sources, r.dedup_hashes) for r in rows] == [("data clerk", "acme", "oslo", ["x", "y"], ["a", "b"])]
