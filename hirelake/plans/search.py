"""Search, export and table jobs over the stored listings.  Each takes
``(spark, root)``; export jobs write under a fresh folder of the session's
shared folder and return what they read back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.operators import merge as MG
from hirelake.operators import ranking as R
from hirelake.operators import search as S
from hirelake.operators import textindex as TI
from hirelake.session import new_run_dir
from hirelake.sources import exports as EX
from hirelake.sources.tables import load_written, read_table, write_table

# Parameters of the registered searches.
DEFAULT_QUERY = "engineer"
DEFAULT_CRITERIA = S.Criteria(keyword="engineer", min_salary=50000, max_salary=-1, days=60)
EXPORT_DATE = dt.date(2024, 5, 1)


def _listings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listings")


def search_listings(spark: SparkSession, root: str, source: str | None = None, query: str | None = DEFAULT_QUERY,
                    location: str | None = None, company: str | None = None, index: str | None = None) -> DataFrame:
    """Listings that pass all filters given; with the folder of an index made by
    :func:`index_listings`, only those that can match are read."""
    if index:
        return TI.search_indexed(_listings(spark, root), index, source, query, location, company)
    return S.search_listings(_listings(spark, root), source, query, location, company)


def index_listings(spark: SparkSession, root: str) -> str:
    """Index the listings' texts for repeated searches; returns the index folder."""
    return TI.build_text_index(_listings(spark, root), f"{new_run_dir(spark, 'index_listings')}/postings")


def page_listings(spark: SparkSession, root: str, offset: int = 0, limit: int = 100) -> DataFrame:
    return S.page_listings(_listings(spark, root), offset, limit)


def filter_by_criteria(spark: SparkSession, root: str, criteria: S.Criteria | None = None) -> DataFrame:
    return S.filter_by_criteria(_listings(spark, root), criteria or DEFAULT_CRITERIA)


def facet_counts(spark: SparkSession, root: str, criteria: S.Criteria | None = None) -> DataFrame:
    """Facets of the listings that match ``criteria``, by default those for engineers."""
    criteria = criteria or S.Criteria(keyword="engineer")
    return S.facet_counts(
        _listings(spark, root), read_table(spark, root, "filter_definitions"),
        read_table(spark, root, "filter_options"), criteria,
    )


def rank_listings(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` active listings that match each configured search term best."""
    active = _listings(spark, root).where("is_active is null or is_active")
    text = F.concat(F.coalesce("title", F.lit("")), F.lit(" "), F.coalesce("description", F.lit("")))
    terms = read_table(spark, root, "spider_configs").select(F.explode("search_queries").alias("term"))
    words = R.query_words(terms)
    return R.rank_by_relevance(active.select("dedup_hash", text.alias("text")), words, k, new_run_dir(spark, "rank_listings"))


def cross_posted_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Openings advertised on more than one site, with the listings they link."""
    return S.cross_posted_jobs(_listings(spark, root))


def audit_listing_constraints(spark: SparkSession, root: str) -> DataFrame:
    return MG.audit_listing_constraints(
        _listings(spark, root), read_table(spark, root, "filter_definitions"), read_table(spark, root, "filter_options")
    )


def export_listings_json(spark: SparkSession, root: str, source: str | None = None) -> DataFrame:
    path = EX.export_json(_listings(spark, root), f"{new_run_dir(spark, 'export_listings_json')}/listings", source)
    return EX.read_json_export(spark, path)


def export_listings_csv(spark: SparkSession, root: str, source: str | None = None,
                        as_of: dt.date | None = None) -> DataFrame:
    path = EX.export_csv(_listings(spark, root), new_run_dir(spark, "export_listings_csv"), source, as_of or EXPORT_DATE)
    return EX.read_csv_export(spark, path)


def export_search_csv(spark: SparkSession, root: str, source: str | None = None, query: str | None = DEFAULT_QUERY,
                      location: str | None = None, company: str | None = None,
                      as_of: dt.date | None = None) -> DataFrame:
    matches = S.search_listings(_listings(spark, root), source, query, location, company)
    path = EX.export_csv(matches, new_run_dir(spark, "export_search_csv"), None, as_of or EXPORT_DATE)
    return EX.read_csv_export(spark, path)


def export_new_listings(spark: SparkSession, root: str, source: str | None = None, as_of: dt.datetime = S.DEFAULT_AS_OF,
                        location: str | None = None) -> DataFrame:
    """Export the active listings not exported before as CSV and mark them.  A later
    call with the same ``location`` goes on from the marks of the last one."""
    return EX.export_new(_listings(spark, root), location or new_run_dir(spark, "export_new_listings"), as_of, source)


def table_io(spark: SparkSession, root: str) -> DataFrame:
    """Store listings (by source), runs and events (by date) and read the
    listings back."""
    out = new_run_dir(spark, "table_io")
    path = write_table(_listings(spark, root), out, "listings")
    write_table(read_table(spark, root, "crawl_runs"), out, "crawl_runs")
    write_table(read_table(spark, root, "crawl_events"), out, "crawl_events")
    return load_written(spark, path, "listings")





# DuckDB statements of some of the jobs above, over the stored tables
# registered as views under their names; tests compare the jobs with them.
SEARCH_LISTINGS_SQL = """
SELECT * FROM listings WHERE title ILIKE '%engineer%'
"""

AUDIT_LISTING_CONSTRAINTS_SQL = """
SELECT 'listings' AS table_name, 'not_null:' || c AS rule, id AS row_id
FROM (
  SELECT id, 'title' AS c FROM listings WHERE title IS NULL
  UNION ALL SELECT id, 'company' FROM listings WHERE company IS NULL
  UNION ALL SELECT id, 'url' FROM listings WHERE url IS NULL
  UNION ALL SELECT id, 'source' FROM listings WHERE source IS NULL
  UNION ALL SELECT id, 'dedup_hash' FROM listings WHERE dedup_hash IS NULL)
UNION ALL
SELECT 'listings', 'unique:dedup_hash', id FROM listings
WHERE dedup_hash IN (SELECT dedup_hash FROM listings WHERE dedup_hash IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'filter_options', 'fk:filter_definition_id', o.id FROM filter_options o
WHERE o.filter_definition_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM filter_definitions d WHERE d.id = o.filter_definition_id)
UNION ALL
SELECT 'filter_options', 'unique:option', o.id FROM filter_options o
WHERE (o.filter_definition_id, o.option_value) IN (
  SELECT (filter_definition_id, option_value) FROM filter_options GROUP BY 1 HAVING count(*) > 1)
"""

PAGE_LISTINGS_SQL = """
SELECT *, row_number() OVER (ORDER BY scraped_at DESC NULLS FIRST, dedup_hash, id) AS rank
FROM listings QUALIFY rank <= 100
"""

FILTER_BY_CRITERIA_SQL = """
SELECT * FROM listings
WHERE (coalesce(contains(lower(title), 'engineer'), false) OR coalesce(contains(lower(description), 'engineer'), false))
  AND (coalesce(salary_max >= 50000, false) OR coalesce(salary_min >= 50000, false))
  AND coalesce(posted_at >= TIMESTAMPTZ '2024-05-01 00:00:00+00' - INTERVAL 60 DAY, false)
"""

EXPORT_LISTINGS_JSON_SQL = """
SELECT * FROM listings
"""

EXPORT_LISTINGS_CSV_SQL = """
SELECT id, source, title, company, location, url, posted_at, salary_raw FROM listings
"""

EXPORT_SEARCH_CSV_SQL = """
SELECT id, source, title, company, location, url, posted_at, salary_raw FROM listings WHERE title ILIKE '%engineer%'
"""
