"""Whole ingest jobs: captures to items to stored listings, and the API
source's extraction jobs.  Each takes ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.operators import api as A
from hirelake.operators import dedup as D
from hirelake.operators import extract as X
from hirelake.operators import items as IT
from hirelake.operators import pipeline as P
from hirelake.plans.extract import merged_html_cards
from hirelake.plans.items import STAGED_ITEMS_CTE
from hirelake.session import new_run_dir, written
from hirelake.sources.captures import read_captures
from hirelake.sources.tables import read_table, table_path


def _captures(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "captures")


def explode_api_results(spark: SparkSession, root: str) -> DataFrame:
    return A.explode_api_results(_captures(spark, root))


def next_pages(spark: SparkSession, root: str) -> DataFrame:
    return A.next_pages(_captures(spark, root))


def unwrap_api_details(spark: SparkSession, root: str) -> DataFrame:
    return A.unwrap_api_details(_captures(spark, root)).drop("fetched_at", "spider")


def extract_jsonld(spark: SparkSession, root: str) -> DataFrame:
    return A.extract_jsonld(_captures(spark, root)).select("capture_id", "url", "jsonld", "valid")


def flatten_jobposting(spark: SparkSession, root: str) -> DataFrame:
    return A.flatten_jobposting(A.extract_jsonld(_captures(spark, root))).drop("run_id", "url")


def merged_api_rows(captures: DataFrame) -> DataFrame:
    details = A.unwrap_api_details(captures)
    postings = A.flatten_jobposting(A.extract_jsonld(captures))
    return A.merge_api_postings(details, postings)


def merge_api_postings(spark: SparkSession, root: str) -> DataFrame:
    return merged_api_rows(_captures(spark, root)).select(*A.MERGED_COLUMNS)


def all_items(captures: DataFrame, by_job_id: bool = True) -> DataFrame:
    """Items of all four sources in the common schema, one for each detail page
    of a card that has several.  ``by_job_id`` says how cards find their pages."""
    html = IT.html_items(merged_html_cards(captures, by_job_id))
    return IT.union_sources(html, A.api_items(merged_api_rows(captures), 1000))


def to_items(spark: SparkSession, root: str) -> DataFrame:
    """Items of the captures, cards joined to the detail pages of their exact link."""
    return all_items(_captures(spark, root), by_job_id=False).select(
        "seq", "spider", "source", "external_id", "title", "company", "url", "location", "salary",
        "description", "posted_at", "job_type", "remote", "experience_level", "scraped_at",
    )


def union_sources(spark: SparkSession, root: str) -> DataFrame:
    """Items of the captured sources, cards joined to details by job id,
    together with the stored item table."""
    items = IT.union_sources(all_items(_captures(spark, root)), read_table(spark, root, "job_items"))
    return items.select("seq", "spider", "source", "external_id", "title", "url", "location", "job_type", "posted_at")


def ingest_items(spark: SparkSession, items: DataFrame, listings: DataFrame, seen: DataFrame, out: str) -> DataFrame:
    """Default stages, stored-state dedup, enrichment and upsert.

    Rejected items are written to ``out/rejects`` with their reasons, the
    merged listings to ``out/listings`` and the next dedup state (old pairs
    plus the newly stored ones) to ``out/seen_hashes``.  Returns the stored
    listings.  Inputs are never overwritten, so a rerun gives the same table.
    """
    tagged = written(P.ingest(items), f"{out}/tagged")
    tagged.where(~F.col("accepted")).select(
        "seq", "spider", "source", "external_id", "title", "url", "reject_reason", "missing"
    ).write.parquet(f"{out}/rejects")
    fresh = D.drop_seen(tagged.where("accepted"), seen)
    incoming = written(P.to_listings(P.enrich(fresh)), f"{out}/incoming")
    P.upsert_listings(listings, incoming).write.parquet(f"{out}/listings")
    new_pairs = incoming.select("spider", "dedup_hash", F.col("scraped_at").alias("seen_at"))
    seen.select("spider", "dedup_hash", "seen_at").unionByName(new_pairs).groupBy("spider", "dedup_hash").agg(
        F.min("seen_at").alias("seen_at")
    ).write.parquet(f"{out}/seen_hashes")
    return spark.read.parquet(f"{out}/listings")


def _state(spark: SparkSession, root: str):
    return read_table(spark, root, "listings"), read_table(spark, root, "seen_hashes")


def ingest_html_captures(spark: SparkSession, root: str) -> DataFrame:
    """Captured pages of the three HTML sites to stored listings."""
    captures = read_captures(spark, table_path(root, "captures"), collapse_copies=False)
    items = IT.html_items(merged_html_cards(captures), keep=("detail_capture_id",))
    listings, seen = _state(spark, root)
    return ingest_items(spark, items, listings, seen, new_run_dir(spark, "ingest_html_captures"))


def ingest_api_captures(spark: SparkSession, root: str) -> DataFrame:
    """API search, detail and posting captures to stored listings."""
    captures = read_captures(spark, table_path(root, "captures"), collapse_copies=False)
    items = A.api_items(merged_api_rows(captures), seq_scale=1)
    listings, seen = _state(spark, root)
    return ingest_items(spark, items, listings, seen, new_run_dir(spark, "ingest_api_captures"))


def stage_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Outcome counts of the ingest stages: validation and dedup over the item
    table, inserts and updates of its upsert, render requests and failures."""
    items = read_table(spark, root, "job_items")
    tagged = P.ingest(items)
    item_counts = tagged.select(
        F.when(F.col("accepted"), F.lit("deduplication")).when(
            F.col("reject_reason") == "duplicate", F.lit("deduplication")
        ).otherwise(F.lit("validation")).alias("stage"),
        F.coalesce(
            F.when(F.col("accepted"), F.lit("new")), F.col("reject_reason")
        ).alias("outcome"),
    )
    stored = read_table(spark, root, "listings").select("dedup_hash").distinct()
    incoming = tagged.where("accepted").select("dedup_hash").distinct()
    upserts = incoming.join(stored.withColumn("known", F.lit(True)), "dedup_hash", "left").select(
        F.lit("upsert").alias("stage"),
        F.when(F.col("known"), F.lit("updated")).otherwise(F.lit("inserted")).alias("outcome"),
    )
    rendered = X.unwrap_rendered(
        _captures(spark, root).where(F.col("kind") == "rendered").dropDuplicates(["capture_id"])
    )
    failed = (F.col("status") != 200) | ~F.col("has_html")
    renders = rendered.select(F.lit("render").alias("stage"), F.lit("render_requests").alias("outcome")).unionByName(
        rendered.where(failed).select(F.lit("render").alias("stage"), F.lit("render_failures").alias("outcome"))
    )
    return item_counts.unionByName(upserts).unionByName(renders).groupBy("stage", "outcome").agg(
        F.count(F.lit(1)).alias("count")
    )


# DuckDB statements of some of the jobs above, over the stored tables
# registered as views under their names; tests compare the jobs with them.

EXPLODE_API_RESULTS_SQL = """
WITH c AS (SELECT DISTINCT capture_id, run_id, body FROM captures
           WHERE source = 'jobleads' AND kind = 'api_search' AND status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'),
l AS (SELECT capture_id, run_id,
        CASE WHEN json_type(body, '$.jobs') = 'ARRAY' AND json_array_length(body, '$.jobs') > 0 THEN json_extract(body, '$.jobs')
             WHEN json_type(body, '$.resultList') = 'ARRAY' THEN json_extract(body, '$.resultList') END AS hits FROM c),
h AS (SELECT capture_id, run_id, unnest(range(json_array_length(hits)::bigint)) AS position, hits FROM l WHERE hits IS NOT NULL),
x AS (SELECT capture_id, run_id, position, json_extract(hits, '$[' || position || ']') AS hit FROM h),
i AS (SELECT capture_id, run_id, position::int AS position,
        coalesce(nullif(hit ->> '$.id', ''), nullif(hit ->> '$.jobId', '')) AS job_id FROM x)
SELECT capture_id, position, run_id, job_id,
       'https://www.jobleads.com/api/v3/job/detailsForAppNew/en_US/' || job_id || '?language=en' AS detail_url
FROM i WHERE job_id IS NOT NULL
"""

NEXT_PAGES_SQL = """
WITH c AS (SELECT DISTINCT capture_id, run_id, body, meta FROM captures
           WHERE source = 'jobleads' AND kind = 'api_search' AND status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'),
l AS (SELECT *,
        CASE WHEN json_type(body, '$.jobs') = 'ARRAY' AND json_array_length(body, '$.jobs') > 0 THEN json_array_length(body, '$.jobs')
             WHEN json_type(body, '$.resultList') = 'ARRAY' THEN json_array_length(body, '$.resultList') END AS n FROM c)
SELECT capture_id, run_id, meta ->> '$.query' AS query, meta ->> '$.country' AS country,
       (coalesce(try_cast(meta ->> '$.start_index' AS INT), 0) + 25)::int AS next_start_index,
       coalesce(try_cast(body ->> '$.initialSearchId' AS BIGINT), try_cast(meta ->> '$.initial_search_id' AS BIGINT), 0) AS initial_search_id,
       coalesce(try_cast(body ->> '$.refinedSearchId' AS BIGINT), try_cast(meta ->> '$.refined_search_id' AS BIGINT), 0) AS refined_search_id
FROM l WHERE n = 25
"""

UNWRAP_API_DETAILS_SQL = """
WITH c AS (SELECT DISTINCT capture_id, run_id, url, body, meta FROM captures
           WHERE source = 'jobleads' AND kind = 'api_detail' AND status = 200 AND json_valid(body)
             AND json_type(body, '$.payload.content') = 'OBJECT'
             AND json_extract(body, '$.payload.content')::varchar <> '{}'),
d AS (SELECT *, json_extract(body, '$.payload.content') AS ct FROM c),
u AS (SELECT *, CASE WHEN ct ->> '$.canonicalUrl' IS NULL THEN NULL
                     WHEN starts_with(ct ->> '$.canonicalUrl', 'http') THEN ct ->> '$.canonicalUrl'
                     ELSE 'https://www.jobleads.com' || (ct ->> '$.canonicalUrl') END AS canonical_url FROM d)
SELECT capture_id, run_id, meta ->> '$.job_id' AS job_id, 'jobleads' AS source, canonical_url,
       coalesce(canonical_url, url) AS url, ct ->> '$.title' AS title, ct ->> '$.company' AS company,
       ct ->> '$.jobTitle' AS job_title, ct ->> '$.companyName' AS company_name
FROM u
"""

EXTRACT_JSONLD_SQL = r"""
WITH c AS (SELECT DISTINCT capture_id, url, body FROM captures WHERE kind = 'posting' AND status = 200),
s AS (SELECT capture_id, url,
        regexp_extract(body, '<script(?:\s[^>]*?)?\s(?:type="application/ld\+json"[^>]*?\sid="jobPostingLdjson"|id="jobPostingLdjson"[^>]*?\stype="application/ld\+json")[^>]*>(.*?)</script>', 1, 's') AS raw,
        regexp_matches(body, '<script(?:\s[^>]*?)?\s(?:type="application/ld\+json"[^>]*?\sid="jobPostingLdjson"|id="jobPostingLdjson"[^>]*?\stype="application/ld\+json")[^>]*>', 's') AS found
      FROM c)
SELECT capture_id, url, CASE WHEN found THEN nullif(trim(raw, E' \t\n\r'), '') END AS jsonld,
       coalesce(json_valid(CASE WHEN found THEN nullif(trim(raw, E' \t\n\r'), '') END), false) AS valid
FROM s
"""

FLATTEN_JOBPOSTING_SQL = r"""
WITH x AS (
WITH c AS (SELECT DISTINCT capture_id, url, body FROM captures WHERE kind = 'posting' AND status = 200),
s AS (SELECT capture_id, url,
        regexp_extract(body, '<script(?:\s[^>]*?)?\s(?:type="application/ld\+json"[^>]*?\sid="jobPostingLdjson"|id="jobPostingLdjson"[^>]*?\stype="application/ld\+json")[^>]*>(.*?)</script>', 1, 's') AS raw,
        regexp_matches(body, '<script(?:\s[^>]*?)?\s(?:type="application/ld\+json"[^>]*?\sid="jobPostingLdjson"|id="jobPostingLdjson"[^>]*?\stype="application/ld\+json")[^>]*>', 's') AS found
      FROM c)
SELECT capture_id, url, CASE WHEN found THEN nullif(trim(raw, E' \t\n\r'), '') END AS jsonld,
       coalesce(json_valid(CASE WHEN found THEN nullif(trim(raw, E' \t\n\r'), '') END), false) AS valid
FROM s
),
v AS (SELECT capture_id, url, jsonld::JSON AS j FROM x WHERE valid),
o AS (SELECT *, json_type(j) = 'OBJECT' AND NOT ((json_type(j, '$.identifier') IS NOT NULL AND json_type(j, '$.identifier') <> 'NULL' AND json_type(j, '$.identifier') <> 'OBJECT' AND NOT coalesce(json_extract_string(j, '$.identifier') IN ('', '0', '0.0', 'false', '[]'), false)) OR (json_type(j, '$.hiringOrganization') IS NOT NULL AND json_type(j, '$.hiringOrganization') <> 'NULL' AND json_type(j, '$.hiringOrganization') <> 'OBJECT' AND NOT coalesce(json_extract_string(j, '$.hiringOrganization') IN ('', '0', '0.0', 'false', '[]'), false)) OR (json_type(j, '$.jobLocation') IS NOT NULL AND json_type(j, '$.jobLocation') <> 'NULL' AND json_type(j, '$.jobLocation') <> 'OBJECT' AND NOT coalesce(json_extract_string(j, '$.jobLocation') IN ('', '0', '0.0', 'false', '[]'), false)) OR (json_type(j, '$.jobLocation.address') IS NOT NULL AND json_type(j, '$.jobLocation.address') <> 'NULL' AND json_type(j, '$.jobLocation.address') <> 'OBJECT' AND NOT coalesce(json_extract_string(j, '$.jobLocation.address') IN ('', '0', '0.0', 'false', '[]'), false)) OR (json_type(j, '$.baseSalary') IS NOT NULL AND json_type(j, '$.baseSalary') <> 'NULL' AND json_type(j, '$.baseSalary') <> 'OBJECT' AND NOT coalesce(json_extract_string(j, '$.baseSalary') IN ('', '0', '0.0', 'false', '[]'), false)) OR (json_type(j, '$.baseSalary.value') IS NOT NULL AND json_type(j, '$.baseSalary.value') <> 'NULL' AND json_type(j, '$.baseSalary.value') <> 'OBJECT' AND NOT coalesce(json_extract_string(j, '$.baseSalary.value') IN ('', '0', '0.0', 'false', '[]'), false))) AS ok FROM v)
SELECT capture_id, ok AS overlay_ok,
  CASE WHEN ok THEN try_cast(json_extract_string(j, '$.identifier.value') AS VARCHAR) END AS external_id,
  CASE WHEN ok THEN try_cast(json_extract_string(j, '$.title') AS VARCHAR) END AS title,
  CASE WHEN ok THEN try_cast(json_extract_string(j, '$.hiringOrganization.name') AS VARCHAR) END AS company,
  CASE WHEN ok THEN try_cast(json_extract_string(j, '$.employmentType') AS VARCHAR) END AS employment_type,
  CASE WHEN ok THEN try_cast(json_extract_string(j, '$.datePosted') AS VARCHAR) END AS date_posted,
  CASE WHEN ok THEN try_cast(json_extract_string(j, '$.validThrough') AS VARCHAR) END AS valid_through,
  CASE WHEN ok THEN try_cast(json_extract_string(j, '$.jobLocation.address.addressLocality') AS VARCHAR) END AS city,
  CASE WHEN ok THEN try_cast(json_extract_string(j, '$.jobLocation.address.addressRegion') AS VARCHAR) END AS region,
  CASE WHEN ok THEN try_cast(json_extract_string(j, '$.jobLocation.address.addressCountry') AS VARCHAR) END AS country,
  CASE WHEN ok THEN try_cast(json_extract_string(j, '$.salaryCurrency') AS VARCHAR) END AS salary_currency,
  CASE WHEN ok THEN try_cast(json_extract_string(j, '$.baseSalary.value.minValue') AS DOUBLE) END AS salary_min,
  CASE WHEN ok THEN try_cast(json_extract_string(j, '$.baseSalary.value.maxValue') AS DOUBLE) END AS salary_max,
  CASE WHEN ok THEN try_cast(json_extract_string(j, '$.baseSalary.value.unitText') AS VARCHAR) END AS salary_unit,
  CASE WHEN ok THEN try_cast(json_extract_string(j, '$.description') AS VARCHAR) END AS description
FROM o
"""

MERGE_API_POSTINGS_SQL = r"""
WITH d AS (
WITH c AS (SELECT DISTINCT capture_id, run_id, url, body, meta FROM captures
           WHERE source = 'jobleads' AND kind = 'api_detail' AND status = 200 AND json_valid(body)
             AND json_type(body, '$.payload.content') = 'OBJECT'
             AND json_extract(body, '$.payload.content')::varchar <> '{}'),
d AS (SELECT *, json_extract(body, '$.payload.content') AS ct FROM c),
u AS (SELECT *, CASE WHEN ct ->> '$.canonicalUrl' IS NULL THEN NULL
                     WHEN starts_with(ct ->> '$.canonicalUrl', 'http') THEN ct ->> '$.canonicalUrl'
                     ELSE 'https://www.jobleads.com' || (ct ->> '$.canonicalUrl') END AS canonical_url FROM d)
SELECT capture_id, run_id, meta ->> '$.job_id' AS job_id, 'jobleads' AS source, canonical_url,
       coalesce(canonical_url, url) AS url, ct ->> '$.title' AS title, ct ->> '$.company' AS company,
       ct ->> '$.jobTitle' AS job_title, ct ->> '$.companyName' AS company_name
FROM u
),
x AS (
WITH c AS (SELECT DISTINCT capture_id, url, body FROM captures WHERE kind = 'posting' AND status = 200),
s AS (SELECT capture_id, url,
        regexp_extract(body, '<script(?:\s[^>]*?)?\s(?:type="application/ld\+json"[^>]*?\sid="jobPostingLdjson"|id="jobPostingLdjson"[^>]*?\stype="application/ld\+json")[^>]*>(.*?)</script>', 1, 's') AS raw,
        regexp_matches(body, '<script(?:\s[^>]*?)?\s(?:type="application/ld\+json"[^>]*?\sid="jobPostingLdjson"|id="jobPostingLdjson"[^>]*?\stype="application/ld\+json")[^>]*>', 's') AS found
      FROM c)
SELECT capture_id, url, CASE WHEN found THEN nullif(trim(raw, E' \t\n\r'), '') END AS jsonld,
       coalesce(json_valid(CASE WHEN found THEN nullif(trim(raw, E' \t\n\r'), '') END), false) AS valid
FROM s
),
v AS (SELECT capture_id, url, jsonld::JSON AS j FROM x WHERE valid),
o AS (SELECT *, json_type(j) = 'OBJECT' AND NOT ((json_type(j, '$.identifier') IS NOT NULL AND json_type(j, '$.identifier') <> 'NULL' AND json_type(j, '$.identifier') <> 'OBJECT' AND NOT coalesce(json_extract_string(j, '$.identifier') IN ('', '0', '0.0', 'false', '[]'), false)) OR (json_type(j, '$.hiringOrganization') IS NOT NULL AND json_type(j, '$.hiringOrganization') <> 'NULL' AND json_type(j, '$.hiringOrganization') <> 'OBJECT' AND NOT coalesce(json_extract_string(j, '$.hiringOrganization') IN ('', '0', '0.0', 'false', '[]'), false)) OR (json_type(j, '$.jobLocation') IS NOT NULL AND json_type(j, '$.jobLocation') <> 'NULL' AND json_type(j, '$.jobLocation') <> 'OBJECT' AND NOT coalesce(json_extract_string(j, '$.jobLocation') IN ('', '0', '0.0', 'false', '[]'), false)) OR (json_type(j, '$.jobLocation.address') IS NOT NULL AND json_type(j, '$.jobLocation.address') <> 'NULL' AND json_type(j, '$.jobLocation.address') <> 'OBJECT' AND NOT coalesce(json_extract_string(j, '$.jobLocation.address') IN ('', '0', '0.0', 'false', '[]'), false)) OR (json_type(j, '$.baseSalary') IS NOT NULL AND json_type(j, '$.baseSalary') <> 'NULL' AND json_type(j, '$.baseSalary') <> 'OBJECT' AND NOT coalesce(json_extract_string(j, '$.baseSalary') IN ('', '0', '0.0', 'false', '[]'), false)) OR (json_type(j, '$.baseSalary.value') IS NOT NULL AND json_type(j, '$.baseSalary.value') <> 'NULL' AND json_type(j, '$.baseSalary.value') <> 'OBJECT' AND NOT coalesce(json_extract_string(j, '$.baseSalary.value') IN ('', '0', '0.0', 'false', '[]'), false))) AS ok FROM v)
, f AS (SELECT capture_id, url AS p_url, ok AS overlay_ok,
  CASE WHEN ok THEN try_cast(json_extract_string(j, '$.identifier.value') AS VARCHAR) END AS external_id,
  CASE WHEN ok THEN try_cast(json_extract_string(j, '$.title') AS VARCHAR) END AS title,
  CASE WHEN ok THEN try_cast(json_extract_string(j, '$.hiringOrganization.name') AS VARCHAR) END AS company,
  CASE WHEN ok THEN try_cast(json_extract_string(j, '$.employmentType') AS VARCHAR) END AS employment_type,
  CASE WHEN ok THEN try_cast(json_extract_string(j, '$.datePosted') AS VARCHAR) END AS date_posted,
  CASE WHEN ok THEN try_cast(json_extract_string(j, '$.validThrough') AS VARCHAR) END AS valid_through,
  CASE WHEN ok THEN try_cast(json_extract_string(j, '$.jobLocation.address.addressLocality') AS VARCHAR) END AS city,
  CASE WHEN ok THEN try_cast(json_extract_string(j, '$.jobLocation.address.addressRegion') AS VARCHAR) END AS region,
  CASE WHEN ok THEN try_cast(json_extract_string(j, '$.jobLocation.address.addressCountry') AS VARCHAR) END AS country,
  CASE WHEN ok THEN try_cast(json_extract_string(j, '$.salaryCurrency') AS VARCHAR) END AS salary_currency,
  CASE WHEN ok THEN try_cast(json_extract_string(j, '$.baseSalary.value.minValue') AS DOUBLE) END AS salary_min,
  CASE WHEN ok THEN try_cast(json_extract_string(j, '$.baseSalary.value.maxValue') AS DOUBLE) END AS salary_max,
  CASE WHEN ok THEN try_cast(json_extract_string(j, '$.baseSalary.value.unitText') AS VARCHAR) END AS salary_unit,
  CASE WHEN ok THEN try_cast(json_extract_string(j, '$.description') AS VARCHAR) END AS description
FROM o
),
pr AS (SELECT f.*, c.run_id AS p_run_id FROM f JOIN (SELECT DISTINCT capture_id, run_id FROM captures) c USING (capture_id)),
p1 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY p_run_id, p_url ORDER BY capture_id) AS rn FROM pr) WHERE rn = 1),
m AS (SELECT d.*, p1.overlay_ok AS p_ok, p1.external_id AS p_external_id, p1.title AS p_title, p1.company AS p_company,
        p1.employment_type, p1.date_posted, p1.description AS p_description, p1.city AS p_city, p1.region AS p_region,
        p1.country AS p_country, p1.salary_min AS p_salary_min, p1.salary_max AS p_salary_max,
        p1.salary_currency AS p_salary_currency, p1.salary_unit AS p_salary_unit
      FROM d LEFT JOIN p1 ON p1.p_run_id = d.run_id AND p1.p_url = d.canonical_url),
ov0 AS (SELECT *, canonical_url IS NOT NULL AND coalesce(p_ok, false) AS ov FROM m),
r AS (SELECT capture_id, run_id, source, canonical_url, url, job_title, company_name,
        CASE WHEN ov THEN p_external_id ELSE job_id END AS external_id,
        CASE WHEN ov THEN p_title ELSE title END AS title,
        CASE WHEN ov THEN p_company ELSE company END AS company,
        CASE WHEN ov THEN employment_type END AS job_type,
        CASE WHEN ov THEN date_posted END AS posted_at,
        CASE WHEN ov THEN p_description END AS description,
        CASE WHEN ov THEN p_city END AS city, CASE WHEN ov THEN p_region END AS region,
        CASE WHEN ov THEN p_country END AS country,
        CASE WHEN ov THEN p_salary_min END AS salary_min, CASE WHEN ov THEN p_salary_max END AS salary_max,
        CASE WHEN ov THEN p_salary_currency END AS salary_currency, CASE WHEN ov THEN p_salary_unit END AS salary_unit
      FROM ov0)
SELECT capture_id, run_id, source, external_id, url,
  CASE WHEN canonical_url IS NULL THEN title ELSE coalesce(nullif(title, ''), nullif(job_title, ''), 'Unknown Title') END AS title,
  CASE WHEN canonical_url IS NULL THEN company ELSE coalesce(nullif(company, ''), nullif(company_name, ''), 'Unknown Company') END AS company,
  job_type, posted_at, description, city, region, country, salary_min, salary_max, salary_currency, salary_unit
FROM r
"""


# DuckDB statement of the stage outcome counts, over the stored tables
# registered as views under their names; tests compare the job with it.
STAGE_OUTCOMES_SQL = "WITH " + STAGED_ITEMS_CTE + ",\n" + r"""
item_outcomes AS (
  SELECT CASE WHEN accepted OR reject_reason = 'duplicate' THEN 'deduplication' ELSE 'validation' END AS stage,
         CASE WHEN accepted THEN 'new' ELSE reject_reason END AS outcome
  FROM staged),
incoming AS (SELECT DISTINCT dedup_hash FROM staged WHERE accepted),
stored AS (SELECT DISTINCT dedup_hash FROM listings),
upserts AS (
  SELECT 'upsert' AS stage, CASE WHEN s.dedup_hash IS NOT NULL THEN 'updated' ELSE 'inserted' END AS outcome
  FROM incoming i LEFT JOIN stored s ON s.dedup_hash = i.dedup_hash),
rc AS (SELECT DISTINCT capture_id, status, body FROM captures WHERE kind = 'rendered'),
rj AS (
  SELECT *, CASE WHEN json_valid(body) THEN body ELSE '{}' END AS b,
    coalesce(json_valid(body), false) AND starts_with(regexp_replace(body, '^[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ''), '{') AS is_obj
  FROM rc),
rendered AS (
  SELECT status,
    coalesce((is_obj AND json_type(b, '$.results[0].html') = 'VARCHAR') OR (is_obj AND json_type(b, '$.html') = 'VARCHAR'), false) AS has_html
  FROM rj),
renders AS (
  SELECT 'render' AS stage, 'render_requests' AS outcome FROM rendered
  UNION ALL
  SELECT 'render', 'render_failures' FROM rendered WHERE status <> 200 OR NOT has_html)
SELECT stage, outcome, count(*) AS count
FROM (SELECT * FROM item_outcomes UNION ALL SELECT * FROM upserts UNION ALL SELECT * FROM renders)
GROUP BY stage, outcome
"""
