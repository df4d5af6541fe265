"""Jobs over the item table: validation, dedup, enrichment and listings.

Each job takes ``(spark, root)``, where ``root`` is the table folder, and
returns a DataFrame.  Jobs whose output must be stored write it under a fresh
folder in the session's shared checkpoint folder and return the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake.functions import enrich as E
from hirelake.operators import dedup as D
from hirelake.operators import history as H
from hirelake.operators import pipeline as P
from hirelake.operators import upkeep as U
from hirelake.operators import validate as V
from hirelake.schemas import LISTING_COLUMNS
from hirelake.session import new_run_dir, written
from hirelake.sources.tables import load_written, read_table, write_table


def _items(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "job_items")


def _hashed(spark: SparkSession, root: str) -> DataFrame:
    return V.with_dedup_hash(_items(spark, root))


def require_fields(spark: SparkSession, root: str) -> DataFrame:
    return V.require_fields(_items(spark, root)).select("seq", "ok", "missing")


def trim_strings(spark: SparkSession, root: str) -> DataFrame:
    cols = ["seq", "title", "company", "url", "location", "salary", "description", "external_id"]
    return V.trim_strings(_items(spark, root).select(*cols))


def check_url(spark: SparkSession, root: str) -> DataFrame:
    return V.check_url(_items(spark, root)).select("seq", "url_ok")


def fill_external_id(spark: SparkSession, root: str) -> DataFrame:
    return V.fill_external_id(_items(spark, root)).select("seq", "external_id")


def with_dedup_hash(spark: SparkSession, root: str) -> DataFrame:
    return _hashed(spark, root).select("seq", "dedup_hash")


def fill_fallbacks(spark: SparkSession, root: str) -> DataFrame:
    rules = {
        "title_filled": (["title"], "Unknown Title"),
        "company_filled": (["company"], "Unknown Company"),
    }
    return V.fill_fallbacks(_items(spark, root), rules).select("seq", "title_filled", "company_filled")


def dedup_first(spark: SparkSession, root: str) -> DataFrame:
    return D.dedup_first(_hashed(spark, root))


def dedup_with_ttl(spark: SparkSession, root: str, ttl_days: int = D.DEFAULT_TTL_DAYS) -> DataFrame:
    return D.dedup_with_ttl(_hashed(spark, root), ttl_days)


def drop_seen(spark: SparkSession, root: str) -> DataFrame:
    seen = read_table(spark, root, "seen_hashes")
    return D.drop_seen(_hashed(spark, root), seen).select("seq", "spider", "dedup_hash")


def parse_locations(spark: SparkSession, root: str) -> DataFrame:
    items = _items(spark, root)
    loc = F.coalesce(F.col("location_parsed"), E.parse_location("location")).alias("p")
    return items.select("seq", loc).select("seq", "p.raw", "p.city", "p.state", "p.country")


def normalize_salaries(spark: SparkSession, root: str) -> DataFrame:
    items = _items(spark, root)
    sal = F.coalesce(F.col("salary_normalized"), E.normalize_salary("salary")).alias("s")
    return items.select("seq", sal).select("seq", "s.raw", "s.min", "s.max", "s.currency", "s.period")


def tag_skills(spark: SparkSession, root: str) -> DataFrame:
    return _items(spark, root).select("seq", E.tag_skills("description").alias("skills"))


def normalize_job_types(spark: SparkSession, root: str) -> DataFrame:
    items = _items(spark, root)
    return items.select("seq", E.normalize_job_type("job_type", source="source").alias("job_type"))


def normalize_seniority(spark: SparkSession, root: str) -> DataFrame:
    items = _items(spark, root)
    return items.select("seq", E.normalize_seniority("experience_level").alias("experience_level"))


def flag_remote(spark: SparkSession, root: str) -> DataFrame:
    return _items(spark, root).select("seq", E.flag_remote("description").alias("remote"))


def tagged_items(spark: SparkSession, root: str) -> DataFrame:
    """Every job_items row with its outcome of the default stages."""
    return P.ingest(_items(spark, root))


INGEST_COLUMNS = ["seq", "accepted", "reject_reason", "missing", "dedup_hash", "external_id", "title", "url"]


def ingest_job_items(spark: SparkSession, root: str) -> DataFrame:
    """Default stages over job_items.  Accepted rows (enriched) are written as
    an item log and rejected rows to a quarantine folder, with reasons; the
    result lists every input row once."""
    out = new_run_dir(spark, "ingest_job_items")
    tagged = written(tagged_items(spark, root), f"{out}/tagged")
    P.enrich(tagged.where("accepted")).drop("missing", "url_ok", "valid", "is_first").write.parquet(
        f"{out}/item_log"
    )
    tagged.where(~F.col("accepted")).select(
        "seq", "spider", "source", "external_id", "title", "url", "reject_reason", "missing"
    ).write.parquet(f"{out}/rejects")
    return tagged.select(*INGEST_COLUMNS)


def accepted_listings(spark: SparkSession, root: str, with_duplicates: bool = False) -> DataFrame:
    return P.to_listings(P.valid_enriched(_items(spark, root), with_duplicates))


def to_listings(spark: SparkSession, root: str) -> DataFrame:
    return accepted_listings(spark, root).drop("spider")


def newest_engineer_listings(spark: SparkSession, root: str, limit: int = 100) -> DataFrame:
    """The newest distinct valid listings whose title mentions engineer.

    Enrichment changes neither the title nor the sort keys, so the top
    ``limit`` accepted rows are taken first (a per-partition top-k) and only
    those are enriched: the skill scan never runs over the whole history."""
    order = [F.col("scraped_at").desc(), F.col("dedup_hash")]
    accepted = P.ingest(_items(spark, root)).where("accepted").where(F.lower("title").contains("engineer"))
    top = accepted.orderBy(*order).limit(limit)
    # The rank window sits between the top-k and the enrichment, which keeps
    # the enrichment projection above the top-k in the physical plan.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    listings = P.to_listings(P.enrich(ranked), keep=["rank"])
    return listings.select(
        F.col("rank").cast("int"), "dedup_hash", "title", "location_city", "location_state",
        "location_country", "salary_min", "salary_max", "skills", "scraped_at",
    )


def upsert_listings(spark: SparkSession, root: str) -> DataFrame:
    """Merge the accepted job_items batch into stored listings, written to a
    new location (never over the input)."""
    incoming = accepted_listings(spark, root)
    merged = P.upsert_listings(read_table(spark, root, "listings"), incoming)
    out = new_run_dir(spark, "upsert_listings")
    merged.write.parquet(f"{out}/listings")
    return spark.read.parquet(f"{out}/listings")


def refresh_listings_from_log(spark: SparkSession, root: str) -> DataFrame:
    """Current listings rebuilt from the whole accepted item log."""
    return P.collapse_batch(accepted_listings(spark, root, with_duplicates=True))


def listing_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each posting in the item log, where the stored listing
    keeps only the latest."""
    versions = H.posting_versions(tagged_items(spark, root).where("valid"))
    return written(versions, f"{new_run_dir(spark, 'listing_history')}/versions")


def accepted_items(spark: SparkSession, root: str) -> DataFrame:
    """Accepted job_items rows with what their texts say about skills and pay."""
    return P.valid_enriched(_items(spark, root)).select("seq", "dedup_hash", "scraped_at", "skills", "salary_normalized")


def skill_market_report(spark: SparkSession, root: str) -> DataFrame:
    """Monthly demand and typical yearly pay of each skill."""
    out = new_run_dir(spark, "skill_market_report")
    return written(H.skill_demand(written(accepted_items(spark, root), f"{out}/items")), f"{out}/report")


def update_seen_state(spark: SparkSession, root: str) -> DataFrame:
    """Next dedup state, written as a new seen_hashes version."""
    state = P.update_seen_state(read_table(spark, root, "seen_hashes"), read_table(spark, root, "listings"))
    out = new_run_dir(spark, "update_seen_state")
    state.write.parquet(f"{out}/seen_hashes")
    return spark.read.parquet(f"{out}/seen_hashes")


def refresh_derived_columns(spark: SparkSession, root: str) -> DataFrame:
    """The next listings table, with skills, place and pay read again from current texts."""
    refreshed = U.refresh_derived(read_table(spark, root, "listings"))
    return load_written(spark, write_table(refreshed, new_run_dir(spark, "refresh_derived_columns"), "listings"), "listings")


LOST_COLUMNS = [
    "dedup_hash", "seen_at", "restored", "source", "external_id", "title", "company", "location", "url", "scraped_at", "created_at",
]


def restore_lost_listings(spark: SparkSession, root: str) -> DataFrame:
    """Postings marked as seen but never stored, which deduplication would block for good.

    Those still in the item log join the next listings table.  The others leave the
    next seen_hashes table, so that a later crawl can store them."""
    listings, seen = read_table(spark, root, "listings"), read_table(spark, root, "seen_hashes")
    out = new_run_dir(spark, "restore_lost_listings")
    lost = written(U.lost_postings(seen, listings, accepted_listings(spark, root, with_duplicates=True)), f"{out}/lost")
    write_table(listings.unionByName(lost.where("restored").select(*LISTING_COLUMNS)), out, "listings")
    write_table(seen.join(lost.where("not restored"), "dedup_hash", "left_anti").select(*seen.columns), out, "seen_hashes")
    return lost.select(*LOST_COLUMNS)


# DuckDB statements of some of the jobs above, over the stored tables
# registered as views under their names; tests compare the jobs with them.
REQUIRE_FIELDS_SQL = """
SELECT seq, len(m) = 0 AS ok, m AS missing
FROM (
  SELECT seq, list_filter([
    CASE WHEN title IS NULL OR title = '' THEN 'title' END,
    CASE WHEN company IS NULL OR company = '' THEN 'company' END,
    CASE WHEN url IS NULL OR url = '' THEN 'url' END,
    CASE WHEN source IS NULL OR source = '' THEN 'source' END], lambda x: x IS NOT NULL) AS m
  FROM job_items)
"""

CHECK_URL_SQL = r"""
SELECT seq,
       coalesce(starts_with(regexp_replace(url,
         '^[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+',
         ''), 'http'), false) AS url_ok
FROM job_items
"""

WITH_DEDUP_HASH_SQL = """
SELECT seq, md5(source || ':' || CASE WHEN external_id IS NULL OR external_id = '' THEN url ELSE external_id END)
  AS dedup_hash
FROM job_items
"""

FILL_FALLBACKS_SQL = """
SELECT seq, coalesce(nullif(title, ''), 'Unknown Title') AS title_filled,
       coalesce(nullif(company, ''), 'Unknown Company') AS company_filled
FROM job_items
"""

FLAG_REMOTE_SQL = """
SELECT seq, coalesce(contains(lower(description), 'remote'), false) AS remote FROM job_items
"""

NORMALIZE_SENIORITY_SQL = """
SELECT seq, CASE
  WHEN experience_level IS NULL OR experience_level = '' THEN NULL
  WHEN contains(lower(experience_level), 'entry') OR contains(lower(experience_level), 'associate') THEN 'entry'
  WHEN contains(lower(experience_level), 'mid') THEN 'mid'
  WHEN contains(lower(experience_level), 'senior') OR contains(lower(experience_level), 'lead') THEN 'senior'
  WHEN contains(lower(experience_level), 'director') OR contains(lower(experience_level), 'executive') THEN 'executive'
  ELSE experience_level END AS experience_level
FROM job_items
"""

_HASHED_ITEMS = """
WITH h AS (
  SELECT seq, spider, scraped_at,
         md5(source || ':' || CASE WHEN external_id IS NULL OR external_id = '' THEN url ELSE external_id END)
           AS dedup_hash
  FROM job_items)
"""

DEDUP_FIRST_SQL = _HASHED_ITEMS + """
SELECT seq, spider, dedup_hash, scraped_at FROM (
  SELECT *, row_number() OVER (PARTITION BY spider, dedup_hash ORDER BY scraped_at, seq) AS rn
  FROM h WHERE dedup_hash IS NOT NULL) WHERE rn = 1
UNION ALL
SELECT seq, spider, dedup_hash, scraped_at FROM h WHERE dedup_hash IS NULL
"""

DROP_SEEN_SQL = _HASHED_ITEMS + """
SELECT seq, spider, dedup_hash FROM h
WHERE NOT EXISTS (SELECT 1 FROM seen_hashes s WHERE s.spider = h.spider AND s.dedup_hash = h.dedup_hash)
"""


# Shared pieces of the statements below: the default stages over job_items,
# enrichment of accepted (or all valid) rows, and the listing projection.

STAGED_ITEMS_CTE = r"""
staged0 AS (
  SELECT seq, posted_at, remote, scraped_at, location_parsed, salary_normalized,
    list_filter([CASE WHEN title IS NULL OR title = '' THEN 'title' END,
                 CASE WHEN company IS NULL OR company = '' THEN 'company' END,
                 CASE WHEN url IS NULL OR url = '' THEN 'url' END,
                 CASE WHEN source IS NULL OR source = '' THEN 'source' END], lambda x: x IS NOT NULL) AS missing,
    regexp_replace(spider, '^[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS spider, regexp_replace(source, '^[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS source, regexp_replace(external_id, '^[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS external_id, regexp_replace(title, '^[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS title, regexp_replace(company, '^[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS company, regexp_replace(url, '^[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS url, regexp_replace(location, '^[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS location, regexp_replace(salary, '^[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS salary, regexp_replace(description, '^[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS description, regexp_replace(job_type, '^[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS job_type, regexp_replace(experience_level, '^[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS experience_level
  FROM job_items),
staged1 AS (
  SELECT * REPLACE (CASE WHEN external_id IS NULL OR external_id = '' THEN substr(md5(url), 1, 16) ELSE external_id END AS external_id),
    coalesce(starts_with(url, 'http'), false) AS url_ok
  FROM staged0),
staged2 AS (SELECT *, md5(source || ':' || external_id) AS dedup_hash, len(missing) = 0 AND url_ok AS valid FROM staged1),
staged AS (
  SELECT *, CASE WHEN len(missing) > 0 THEN 'missing_fields' WHEN NOT url_ok THEN 'invalid_url' WHEN NOT is_first THEN 'duplicate' END AS reject_reason,
    len(missing) = 0 AND url_ok AND is_first AS accepted
  FROM (SELECT *, valid AND row_number() OVER (PARTITION BY valid, spider, dedup_hash ORDER BY scraped_at, seq) = 1 AS is_first FROM staged2))
"""

_ENRICHED_ACCEPTED = r"""
enriched AS (
  SELECT *, coalesce(location_parsed, CASE WHEN location IS NOT NULL AND location <> '' THEN struct_pack(raw := location, city := regexp_replace(string_split(location, ',')[1], '^[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), state := CASE WHEN len(string_split(location, ',')) >= 2 THEN regexp_replace(string_split(location, ',')[2], '^[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END, country := CASE WHEN len(string_split(location, ',')) >= 3 THEN regexp_replace(string_split(location, ',')[3], '^[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') ELSE 'United States' END) END) AS lp, coalesce(salary_normalized, CASE WHEN salary IS NOT NULL AND salary <> '' THEN struct_pack(raw := salary, min := CASE WHEN (CASE WHEN contains(lower(replace(replace(salary, '$', ''), ',', '')), 'hour') OR contains(lower(replace(replace(salary, '$', ''), ',', '')), '/hr') THEN 'hour' WHEN contains(lower(replace(replace(salary, '$', ''), ',', '')), 'month') OR contains(lower(replace(replace(salary, '$', ''), ',', '')), '/mo') THEN 'month' ELSE 'year' END = 'hour' AND try_cast(regexp_extract_all(lower(replace(replace(salary, '$', ''), ',', '')), '(\d+(?:\.\d+)?)', 1)[1] AS DOUBLE) IS NOT NULL AND try_cast(regexp_extract_all(lower(replace(replace(salary, '$', ''), ',', '')), '(\d+(?:\.\d+)?)', 1)[1] AS DOUBLE) <> 0) THEN (try_cast(regexp_extract_all(lower(replace(replace(salary, '$', ''), ',', '')), '(\d+(?:\.\d+)?)', 1)[1] AS DOUBLE) * 40) * 52 ELSE try_cast(regexp_extract_all(lower(replace(replace(salary, '$', ''), ',', '')), '(\d+(?:\.\d+)?)', 1)[1] AS DOUBLE) END, max := CASE WHEN (CASE WHEN contains(lower(replace(replace(salary, '$', ''), ',', '')), 'hour') OR contains(lower(replace(replace(salary, '$', ''), ',', '')), '/hr') THEN 'hour' WHEN contains(lower(replace(replace(salary, '$', ''), ',', '')), 'month') OR contains(lower(replace(replace(salary, '$', ''), ',', '')), '/mo') THEN 'month' ELSE 'year' END = 'hour' AND try_cast(regexp_extract_all(lower(replace(replace(salary, '$', ''), ',', '')), '(\d+(?:\.\d+)?)', 1)[1] AS DOUBLE) IS NOT NULL AND try_cast(regexp_extract_all(lower(replace(replace(salary, '$', ''), ',', '')), '(\d+(?:\.\d+)?)', 1)[1] AS DOUBLE) <> 0) THEN (try_cast(coalesce(regexp_extract_all(lower(replace(replace(salary, '$', ''), ',', '')), '(\d+(?:\.\d+)?)', 1)[2], regexp_extract_all(lower(replace(replace(salary, '$', ''), ',', '')), '(\d+(?:\.\d+)?)', 1)[1]) AS DOUBLE) * 40) * 52 ELSE try_cast(coalesce(regexp_extract_all(lower(replace(replace(salary, '$', ''), ',', '')), '(\d+(?:\.\d+)?)', 1)[2], regexp_extract_all(lower(replace(replace(salary, '$', ''), ',', '')), '(\d+(?:\.\d+)?)', 1)[1]) AS DOUBLE) END, currency := 'USD', period := CASE WHEN (CASE WHEN contains(lower(replace(replace(salary, '$', ''), ',', '')), 'hour') OR contains(lower(replace(replace(salary, '$', ''), ',', '')), '/hr') THEN 'hour' WHEN contains(lower(replace(replace(salary, '$', ''), ',', '')), 'month') OR contains(lower(replace(replace(salary, '$', ''), ',', '')), '/mo') THEN 'month' ELSE 'year' END = 'hour' AND try_cast(regexp_extract_all(lower(replace(replace(salary, '$', ''), ',', '')), '(\d+(?:\.\d+)?)', 1)[1] AS DOUBLE) IS NOT NULL AND try_cast(regexp_extract_all(lower(replace(replace(salary, '$', ''), ',', '')), '(\d+(?:\.\d+)?)', 1)[1] AS DOUBLE) <> 0) THEN 'year' ELSE CASE WHEN contains(lower(replace(replace(salary, '$', ''), ',', '')), 'hour') OR contains(lower(replace(replace(salary, '$', ''), ',', '')), '/hr') THEN 'hour' WHEN contains(lower(replace(replace(salary, '$', ''), ',', '')), 'month') OR contains(lower(replace(replace(salary, '$', ''), ',', '')), '/mo') THEN 'month' ELSE 'year' END END) END) AS sn,
    CASE WHEN description IS NOT NULL AND description <> '' THEN list_filter([CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])python(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'python' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])javascript(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'javascript' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])java(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'java' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])c\+\+[\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}]') THEN 'c++' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])c\#[\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}]') THEN 'c#' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])ruby(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'ruby' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])php(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'php' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])go(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'go' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])rust(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'rust' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])react(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'react' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])angular(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'angular' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])vue(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'vue' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])node\.js(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'node.js' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])django(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'django' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])flask(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'flask' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])spring(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'spring' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])aws(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'aws' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])azure(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'azure' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])gcp(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'gcp' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])docker(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'docker' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])kubernetes(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'kubernetes' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])terraform(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'terraform' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])sql(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'sql' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])postgresql(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'postgresql' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])mysql(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'mysql' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])mongodb(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'mongodb' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])redis(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'redis' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])elasticsearch(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'elasticsearch' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])machine\ learning(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'machine learning' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])deep\ learning(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'deep learning' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])tensorflow(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'tensorflow' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])pytorch(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'pytorch' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])git(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'git' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])ci/cd(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'ci/cd' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])agile(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'agile' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])scrum(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'scrum' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])rest\ api(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'rest api' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])graphql(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'graphql' END], lambda x: x IS NOT NULL) END AS skills
  FROM staged WHERE accepted)
"""

_ENRICHED_VALID = r"""
enriched AS (
  SELECT *, coalesce(location_parsed, CASE WHEN location IS NOT NULL AND location <> '' THEN struct_pack(raw := location, city := regexp_replace(string_split(location, ',')[1], '^[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), state := CASE WHEN len(string_split(location, ',')) >= 2 THEN regexp_replace(string_split(location, ',')[2], '^[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END, country := CASE WHEN len(string_split(location, ',')) >= 3 THEN regexp_replace(string_split(location, ',')[3], '^[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') ELSE 'United States' END) END) AS lp, coalesce(salary_normalized, CASE WHEN salary IS NOT NULL AND salary <> '' THEN struct_pack(raw := salary, min := CASE WHEN (CASE WHEN contains(lower(replace(replace(salary, '$', ''), ',', '')), 'hour') OR contains(lower(replace(replace(salary, '$', ''), ',', '')), '/hr') THEN 'hour' WHEN contains(lower(replace(replace(salary, '$', ''), ',', '')), 'month') OR contains(lower(replace(replace(salary, '$', ''), ',', '')), '/mo') THEN 'month' ELSE 'year' END = 'hour' AND try_cast(regexp_extract_all(lower(replace(replace(salary, '$', ''), ',', '')), '(\d+(?:\.\d+)?)', 1)[1] AS DOUBLE) IS NOT NULL AND try_cast(regexp_extract_all(lower(replace(replace(salary, '$', ''), ',', '')), '(\d+(?:\.\d+)?)', 1)[1] AS DOUBLE) <> 0) THEN (try_cast(regexp_extract_all(lower(replace(replace(salary, '$', ''), ',', '')), '(\d+(?:\.\d+)?)', 1)[1] AS DOUBLE) * 40) * 52 ELSE try_cast(regexp_extract_all(lower(replace(replace(salary, '$', ''), ',', '')), '(\d+(?:\.\d+)?)', 1)[1] AS DOUBLE) END, max := CASE WHEN (CASE WHEN contains(lower(replace(replace(salary, '$', ''), ',', '')), 'hour') OR contains(lower(replace(replace(salary, '$', ''), ',', '')), '/hr') THEN 'hour' WHEN contains(lower(replace(replace(salary, '$', ''), ',', '')), 'month') OR contains(lower(replace(replace(salary, '$', ''), ',', '')), '/mo') THEN 'month' ELSE 'year' END = 'hour' AND try_cast(regexp_extract_all(lower(replace(replace(salary, '$', ''), ',', '')), '(\d+(?:\.\d+)?)', 1)[1] AS DOUBLE) IS NOT NULL AND try_cast(regexp_extract_all(lower(replace(replace(salary, '$', ''), ',', '')), '(\d+(?:\.\d+)?)', 1)[1] AS DOUBLE) <> 0) THEN (try_cast(coalesce(regexp_extract_all(lower(replace(replace(salary, '$', ''), ',', '')), '(\d+(?:\.\d+)?)', 1)[2], regexp_extract_all(lower(replace(replace(salary, '$', ''), ',', '')), '(\d+(?:\.\d+)?)', 1)[1]) AS DOUBLE) * 40) * 52 ELSE try_cast(coalesce(regexp_extract_all(lower(replace(replace(salary, '$', ''), ',', '')), '(\d+(?:\.\d+)?)', 1)[2], regexp_extract_all(lower(replace(replace(salary, '$', ''), ',', '')), '(\d+(?:\.\d+)?)', 1)[1]) AS DOUBLE) END, currency := 'USD', period := CASE WHEN (CASE WHEN contains(lower(replace(replace(salary, '$', ''), ',', '')), 'hour') OR contains(lower(replace(replace(salary, '$', ''), ',', '')), '/hr') THEN 'hour' WHEN contains(lower(replace(replace(salary, '$', ''), ',', '')), 'month') OR contains(lower(replace(replace(salary, '$', ''), ',', '')), '/mo') THEN 'month' ELSE 'year' END = 'hour' AND try_cast(regexp_extract_all(lower(replace(replace(salary, '$', ''), ',', '')), '(\d+(?:\.\d+)?)', 1)[1] AS DOUBLE) IS NOT NULL AND try_cast(regexp_extract_all(lower(replace(replace(salary, '$', ''), ',', '')), '(\d+(?:\.\d+)?)', 1)[1] AS DOUBLE) <> 0) THEN 'year' ELSE CASE WHEN contains(lower(replace(replace(salary, '$', ''), ',', '')), 'hour') OR contains(lower(replace(replace(salary, '$', ''), ',', '')), '/hr') THEN 'hour' WHEN contains(lower(replace(replace(salary, '$', ''), ',', '')), 'month') OR contains(lower(replace(replace(salary, '$', ''), ',', '')), '/mo') THEN 'month' ELSE 'year' END END) END) AS sn,
    CASE WHEN description IS NOT NULL AND description <> '' THEN list_filter([CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])python(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'python' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])javascript(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'javascript' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])java(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'java' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])c\+\+[\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}]') THEN 'c++' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])c\#[\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}]') THEN 'c#' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])ruby(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'ruby' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])php(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'php' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])go(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'go' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])rust(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'rust' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])react(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'react' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])angular(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'angular' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])vue(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'vue' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])node\.js(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'node.js' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])django(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'django' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])flask(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'flask' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])spring(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'spring' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])aws(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'aws' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])azure(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'azure' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])gcp(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'gcp' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])docker(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'docker' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])kubernetes(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'kubernetes' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])terraform(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'terraform' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])sql(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'sql' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])postgresql(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'postgresql' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])mysql(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'mysql' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])mongodb(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'mongodb' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])redis(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'redis' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])elasticsearch(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'elasticsearch' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])machine\ learning(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'machine learning' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])deep\ learning(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'deep learning' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])tensorflow(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'tensorflow' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])pytorch(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'pytorch' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])git(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'git' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])ci/cd(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'ci/cd' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])agile(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'agile' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])scrum(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'scrum' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])rest\ api(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'rest api' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])graphql(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'graphql' END], lambda x: x IS NOT NULL) END AS skills
  FROM staged WHERE valid)
"""

_LISTING_ROWS = """
listing AS (
  SELECT seq, spider, ('0x' || substr(dedup_hash, 1, 15))::BIGINT AS id, source, external_id, title, company, location,
    lp.city AS location_city, lp.state AS location_state, lp.country AS location_country, salary AS salary_raw,
    sn.min AS salary_min, sn.max AS salary_max, sn.currency AS salary_currency, description, url, posted_at, job_type,
    coalesce(remote, false) AS remote, experience_level, scraped_at, dedup_hash, coalesce(skills, []::VARCHAR[]) AS skills,
    true AS is_active, false AS is_exported, NULL::TIMESTAMPTZ AS exported_at, scraped_at AS created_at
  FROM enriched)
"""

INGEST_JOB_ITEMS_SQL = "WITH " + STAGED_ITEMS_CTE + """
SELECT seq, accepted, reject_reason, missing, dedup_hash, external_id, title, url FROM staged
"""

TO_LISTINGS_SQL = "WITH " + STAGED_ITEMS_CTE + ",\n" + _ENRICHED_ACCEPTED + ",\n" + _LISTING_ROWS + """
SELECT seq, id, source, external_id, title, company, location, location_city, location_state, location_country, salary_raw, salary_min, salary_max, salary_currency, description, url, posted_at, job_type, remote, experience_level, scraped_at, dedup_hash, skills, is_active, is_exported, exported_at, created_at FROM listing
"""

NEWEST_ENGINEER_LISTINGS_SQL = "WITH " + STAGED_ITEMS_CTE + ",\n" + _ENRICHED_ACCEPTED + ",\n" + _LISTING_ROWS + """
SELECT (row_number() OVER (ORDER BY scraped_at DESC, dedup_hash))::INT AS rank, dedup_hash, title, location_city, location_state, location_country, salary_min, salary_max, skills, scraped_at FROM listing WHERE contains(lower(title), 'engineer') ORDER BY scraped_at DESC, dedup_hash LIMIT 100
"""

UPSERT_LISTINGS_SQL = "WITH " + STAGED_ITEMS_CTE + ",\n" + _ENRICHED_ACCEPTED + ",\n" + _LISTING_ROWS + """
,
n AS (SELECT dedup_hash, arg_max_null(title, (scraped_at, seq)) AS title, arg_max_null(company, (scraped_at, seq)) AS company, arg_max_null(location, (scraped_at, seq)) AS location, arg_max_null(salary_raw, (scraped_at, seq)) AS salary_raw, arg_max_null(description, (scraped_at, seq)) AS description, arg_max_null(scraped_at, (scraped_at, seq)) AS scraped_at, arg_min_null(id, (scraped_at, seq)) AS id, arg_min_null(source, (scraped_at, seq)) AS source, arg_min_null(external_id, (scraped_at, seq)) AS external_id, arg_min_null(location_city, (scraped_at, seq)) AS location_city, arg_min_null(location_state, (scraped_at, seq)) AS location_state, arg_min_null(location_country, (scraped_at, seq)) AS location_country, arg_min_null(salary_min, (scraped_at, seq)) AS salary_min, arg_min_null(salary_max, (scraped_at, seq)) AS salary_max, arg_min_null(salary_currency, (scraped_at, seq)) AS salary_currency, arg_min_null(url, (scraped_at, seq)) AS url, arg_min_null(posted_at, (scraped_at, seq)) AS posted_at, arg_min_null(job_type, (scraped_at, seq)) AS job_type, arg_min_null(remote, (scraped_at, seq)) AS remote, arg_min_null(experience_level, (scraped_at, seq)) AS experience_level, arg_min_null(skills, (scraped_at, seq)) AS skills, arg_min_null(is_active, (scraped_at, seq)) AS is_active, arg_min_null(is_exported, (scraped_at, seq)) AS is_exported, arg_min_null(exported_at, (scraped_at, seq)) AS exported_at, arg_min_null(created_at, (scraped_at, seq)) AS created_at FROM listing GROUP BY dedup_hash),
o AS (SELECT dedup_hash, arg_min_null(id, (created_at, id)) AS id, arg_min_null(source, (created_at, id)) AS source, arg_min_null(external_id, (created_at, id)) AS external_id, arg_min_null(title, (created_at, id)) AS title, arg_min_null(company, (created_at, id)) AS company, arg_min_null(location, (created_at, id)) AS location, arg_min_null(location_city, (created_at, id)) AS location_city, arg_min_null(location_state, (created_at, id)) AS location_state, arg_min_null(location_country, (created_at, id)) AS location_country, arg_min_null(salary_raw, (created_at, id)) AS salary_raw, arg_min_null(salary_min, (created_at, id)) AS salary_min, arg_min_null(salary_max, (created_at, id)) AS salary_max, arg_min_null(salary_currency, (created_at, id)) AS salary_currency, arg_min_null(description, (created_at, id)) AS description, arg_min_null(url, (created_at, id)) AS url, arg_min_null(posted_at, (created_at, id)) AS posted_at, arg_min_null(job_type, (created_at, id)) AS job_type, arg_min_null(remote, (created_at, id)) AS remote, arg_min_null(experience_level, (created_at, id)) AS experience_level, arg_min_null(scraped_at, (created_at, id)) AS scraped_at, arg_min_null(skills, (created_at, id)) AS skills, arg_min_null(is_active, (created_at, id)) AS is_active, arg_min_null(is_exported, (created_at, id)) AS is_exported, arg_min_null(exported_at, (created_at, id)) AS exported_at, arg_min_null(created_at, (created_at, id)) AS created_at FROM listings GROUP BY dedup_hash)
SELECT CASE WHEN o.dedup_hash IS NOT NULL THEN o.id ELSE n.id END AS id, CASE WHEN o.dedup_hash IS NOT NULL THEN o.source ELSE n.source END AS source, CASE WHEN o.dedup_hash IS NOT NULL THEN o.external_id ELSE n.external_id END AS external_id, CASE WHEN n.dedup_hash IS NOT NULL THEN n.title ELSE o.title END AS title, CASE WHEN n.dedup_hash IS NOT NULL THEN n.company ELSE o.company END AS company, CASE WHEN n.dedup_hash IS NOT NULL THEN n.location ELSE o.location END AS location, CASE WHEN o.dedup_hash IS NOT NULL THEN o.location_city ELSE n.location_city END AS location_city, CASE WHEN o.dedup_hash IS NOT NULL THEN o.location_state ELSE n.location_state END AS location_state, CASE WHEN o.dedup_hash IS NOT NULL THEN o.location_country ELSE n.location_country END AS location_country, CASE WHEN n.dedup_hash IS NOT NULL THEN n.salary_raw ELSE o.salary_raw END AS salary_raw, CASE WHEN o.dedup_hash IS NOT NULL THEN o.salary_min ELSE n.salary_min END AS salary_min, CASE WHEN o.dedup_hash IS NOT NULL THEN o.salary_max ELSE n.salary_max END AS salary_max, CASE WHEN o.dedup_hash IS NOT NULL THEN o.salary_currency ELSE n.salary_currency END AS salary_currency, CASE WHEN n.dedup_hash IS NOT NULL THEN n.description ELSE o.description END AS description, CASE WHEN o.dedup_hash IS NOT NULL THEN o.url ELSE n.url END AS url, CASE WHEN o.dedup_hash IS NOT NULL THEN o.posted_at ELSE n.posted_at END AS posted_at, CASE WHEN o.dedup_hash IS NOT NULL THEN o.job_type ELSE n.job_type END AS job_type, CASE WHEN o.dedup_hash IS NOT NULL THEN o.remote ELSE n.remote END AS remote, CASE WHEN o.dedup_hash IS NOT NULL THEN o.experience_level ELSE n.experience_level END AS experience_level, CASE WHEN n.dedup_hash IS NOT NULL THEN n.scraped_at ELSE o.scraped_at END AS scraped_at, coalesce(o.dedup_hash, n.dedup_hash) AS dedup_hash, CASE WHEN o.dedup_hash IS NOT NULL THEN o.skills ELSE n.skills END AS skills, CASE WHEN o.dedup_hash IS NOT NULL THEN o.is_active ELSE n.is_active END AS is_active, CASE WHEN o.dedup_hash IS NOT NULL THEN o.is_exported ELSE n.is_exported END AS is_exported, CASE WHEN o.dedup_hash IS NOT NULL THEN o.exported_at ELSE n.exported_at END AS exported_at, CASE WHEN o.dedup_hash IS NOT NULL THEN o.created_at ELSE n.created_at END AS created_at FROM o FULL OUTER JOIN n ON o.dedup_hash = n.dedup_hash
"""

REFRESH_LISTINGS_FROM_LOG_SQL = "WITH " + STAGED_ITEMS_CTE + ",\n" + _ENRICHED_VALID + ",\n" + _LISTING_ROWS + """
SELECT id, source, external_id, title, company, location, location_city, location_state, location_country, salary_raw, salary_min, salary_max, salary_currency, description, url, posted_at, job_type, remote, experience_level, scraped_at, dedup_hash, skills, is_active, is_exported, exported_at, created_at FROM (SELECT dedup_hash, arg_max_null(title, (scraped_at, seq)) AS title, arg_max_null(company, (scraped_at, seq)) AS company, arg_max_null(location, (scraped_at, seq)) AS location, arg_max_null(salary_raw, (scraped_at, seq)) AS salary_raw, arg_max_null(description, (scraped_at, seq)) AS description, arg_max_null(scraped_at, (scraped_at, seq)) AS scraped_at, arg_min_null(id, (scraped_at, seq)) AS id, arg_min_null(source, (scraped_at, seq)) AS source, arg_min_null(external_id, (scraped_at, seq)) AS external_id, arg_min_null(location_city, (scraped_at, seq)) AS location_city, arg_min_null(location_state, (scraped_at, seq)) AS location_state, arg_min_null(location_country, (scraped_at, seq)) AS location_country, arg_min_null(salary_min, (scraped_at, seq)) AS salary_min, arg_min_null(salary_max, (scraped_at, seq)) AS salary_max, arg_min_null(salary_currency, (scraped_at, seq)) AS salary_currency, arg_min_null(url, (scraped_at, seq)) AS url, arg_min_null(posted_at, (scraped_at, seq)) AS posted_at, arg_min_null(job_type, (scraped_at, seq)) AS job_type, arg_min_null(remote, (scraped_at, seq)) AS remote, arg_min_null(experience_level, (scraped_at, seq)) AS experience_level, arg_min_null(skills, (scraped_at, seq)) AS skills, arg_min_null(is_active, (scraped_at, seq)) AS is_active, arg_min_null(is_exported, (scraped_at, seq)) AS is_exported, arg_min_null(exported_at, (scraped_at, seq)) AS exported_at, arg_min_null(created_at, (scraped_at, seq)) AS created_at FROM listing GROUP BY dedup_hash)
"""

TRIM_STRINGS_SQL = r"""
SELECT seq, regexp_replace(title, '^[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS title, regexp_replace(company, '^[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS company, regexp_replace(url, '^[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS url, regexp_replace(location, '^[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS location, regexp_replace(salary, '^[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS salary, regexp_replace(description, '^[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS description, regexp_replace(external_id, '^[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS external_id FROM job_items
"""

FILL_EXTERNAL_ID_SQL = r"""
SELECT seq, CASE WHEN regexp_replace(external_id, '^[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') IS NULL OR regexp_replace(external_id, '^[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = '' THEN substr(md5(regexp_replace(url, '^[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), 1, 16) ELSE regexp_replace(external_id, '^[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END AS external_id FROM job_items
"""

PARSE_LOCATIONS_SQL = r"""
SELECT seq, p.raw, p.city, p.state, p.country FROM (SELECT seq, coalesce(location_parsed, CASE WHEN location IS NOT NULL AND location <> '' THEN struct_pack(raw := location, city := regexp_replace(string_split(location, ',')[1], '^[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), state := CASE WHEN len(string_split(location, ',')) >= 2 THEN regexp_replace(string_split(location, ',')[2], '^[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END, country := CASE WHEN len(string_split(location, ',')) >= 3 THEN regexp_replace(string_split(location, ',')[3], '^[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') ELSE 'United States' END) END) AS p FROM job_items)
"""

NORMALIZE_SALARIES_SQL = r"""
SELECT seq, s.raw, s.min, s.max, s.currency, s.period FROM (SELECT seq, coalesce(salary_normalized, CASE WHEN salary IS NOT NULL AND salary <> '' THEN struct_pack(raw := salary, min := CASE WHEN (CASE WHEN contains(lower(replace(replace(salary, '$', ''), ',', '')), 'hour') OR contains(lower(replace(replace(salary, '$', ''), ',', '')), '/hr') THEN 'hour' WHEN contains(lower(replace(replace(salary, '$', ''), ',', '')), 'month') OR contains(lower(replace(replace(salary, '$', ''), ',', '')), '/mo') THEN 'month' ELSE 'year' END = 'hour' AND try_cast(regexp_extract_all(lower(replace(replace(salary, '$', ''), ',', '')), '(\d+(?:\.\d+)?)', 1)[1] AS DOUBLE) IS NOT NULL AND try_cast(regexp_extract_all(lower(replace(replace(salary, '$', ''), ',', '')), '(\d+(?:\.\d+)?)', 1)[1] AS DOUBLE) <> 0) THEN (try_cast(regexp_extract_all(lower(replace(replace(salary, '$', ''), ',', '')), '(\d+(?:\.\d+)?)', 1)[1] AS DOUBLE) * 40) * 52 ELSE try_cast(regexp_extract_all(lower(replace(replace(salary, '$', ''), ',', '')), '(\d+(?:\.\d+)?)', 1)[1] AS DOUBLE) END, max := CASE WHEN (CASE WHEN contains(lower(replace(replace(salary, '$', ''), ',', '')), 'hour') OR contains(lower(replace(replace(salary, '$', ''), ',', '')), '/hr') THEN 'hour' WHEN contains(lower(replace(replace(salary, '$', ''), ',', '')), 'month') OR contains(lower(replace(replace(salary, '$', ''), ',', '')), '/mo') THEN 'month' ELSE 'year' END = 'hour' AND try_cast(regexp_extract_all(lower(replace(replace(salary, '$', ''), ',', '')), '(\d+(?:\.\d+)?)', 1)[1] AS DOUBLE) IS NOT NULL AND try_cast(regexp_extract_all(lower(replace(replace(salary, '$', ''), ',', '')), '(\d+(?:\.\d+)?)', 1)[1] AS DOUBLE) <> 0) THEN (try_cast(coalesce(regexp_extract_all(lower(replace(replace(salary, '$', ''), ',', '')), '(\d+(?:\.\d+)?)', 1)[2], regexp_extract_all(lower(replace(replace(salary, '$', ''), ',', '')), '(\d+(?:\.\d+)?)', 1)[1]) AS DOUBLE) * 40) * 52 ELSE try_cast(coalesce(regexp_extract_all(lower(replace(replace(salary, '$', ''), ',', '')), '(\d+(?:\.\d+)?)', 1)[2], regexp_extract_all(lower(replace(replace(salary, '$', ''), ',', '')), '(\d+(?:\.\d+)?)', 1)[1]) AS DOUBLE) END, currency := 'USD', period := CASE WHEN (CASE WHEN contains(lower(replace(replace(salary, '$', ''), ',', '')), 'hour') OR contains(lower(replace(replace(salary, '$', ''), ',', '')), '/hr') THEN 'hour' WHEN contains(lower(replace(replace(salary, '$', ''), ',', '')), 'month') OR contains(lower(replace(replace(salary, '$', ''), ',', '')), '/mo') THEN 'month' ELSE 'year' END = 'hour' AND try_cast(regexp_extract_all(lower(replace(replace(salary, '$', ''), ',', '')), '(\d+(?:\.\d+)?)', 1)[1] AS DOUBLE) IS NOT NULL AND try_cast(regexp_extract_all(lower(replace(replace(salary, '$', ''), ',', '')), '(\d+(?:\.\d+)?)', 1)[1] AS DOUBLE) <> 0) THEN 'year' ELSE CASE WHEN contains(lower(replace(replace(salary, '$', ''), ',', '')), 'hour') OR contains(lower(replace(replace(salary, '$', ''), ',', '')), '/hr') THEN 'hour' WHEN contains(lower(replace(replace(salary, '$', ''), ',', '')), 'month') OR contains(lower(replace(replace(salary, '$', ''), ',', '')), '/mo') THEN 'month' ELSE 'year' END END) END) AS s FROM job_items)
"""

TAG_SKILLS_SQL = r"""
SELECT seq, CASE WHEN description IS NOT NULL AND description <> '' THEN list_filter([CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])python(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'python' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])javascript(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'javascript' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])java(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'java' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])c\+\+[\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}]') THEN 'c++' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])c\#[\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}]') THEN 'c#' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])ruby(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'ruby' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])php(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'php' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])go(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'go' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])rust(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'rust' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])react(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'react' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])angular(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'angular' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])vue(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'vue' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])node\.js(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'node.js' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])django(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'django' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])flask(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'flask' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])spring(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'spring' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])aws(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'aws' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])azure(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'azure' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])gcp(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'gcp' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])docker(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'docker' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])kubernetes(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'kubernetes' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])terraform(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'terraform' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])sql(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'sql' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])postgresql(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'postgresql' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])mysql(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'mysql' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])mongodb(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'mongodb' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])redis(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'redis' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])elasticsearch(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'elasticsearch' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])machine\ learning(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'machine learning' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])deep\ learning(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'deep learning' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])tensorflow(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'tensorflow' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])pytorch(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'pytorch' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])git(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'git' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])ci/cd(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'ci/cd' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])agile(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'agile' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])scrum(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'scrum' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])rest\ api(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'rest api' END, CASE WHEN regexp_matches(lower(description), '(?s)(?:^|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])graphql(?:$|[^\pL\p{Nl}\p{Nd}\pM\p{Pc}\x{200C}\x{200D}])') THEN 'graphql' END], lambda x: x IS NOT NULL) END AS skills FROM job_items
"""

NORMALIZE_JOB_TYPES_SQL = r"""
SELECT seq, CASE WHEN job_type IS NULL OR job_type = '' THEN NULL WHEN source = 'linkedin' THEN CASE WHEN contains(lower(job_type), 'full') THEN 'full-time' WHEN contains(lower(job_type), 'part') THEN 'part-time' WHEN contains(lower(job_type), 'contract') THEN 'contract' WHEN contains(lower(job_type), 'intern') THEN 'internship' WHEN contains(lower(job_type), 'temporary') THEN 'temporary' ELSE job_type END WHEN source = 'indeed' THEN CASE WHEN contains(lower(job_type), 'full') THEN 'full-time' WHEN contains(lower(job_type), 'part') THEN 'part-time' WHEN contains(lower(job_type), 'contract') THEN 'contract' ELSE job_type END ELSE job_type END AS job_type FROM job_items
"""

UPDATE_SEEN_STATE_SQL = r"""
SELECT spider, dedup_hash, min(seen_at) AS seen_at FROM (SELECT spider, dedup_hash, seen_at FROM seen_hashes UNION ALL SELECT source, dedup_hash, created_at FROM listings) GROUP BY spider, dedup_hash
"""
