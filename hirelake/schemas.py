"""Fixed schemas of the stored tables (Spark DDL)."""

from __future__ import annotations

from pyspark.sql import types as T

LOCATION_STRUCT = "STRUCT<raw: STRING, city: STRING, state: STRING, country: STRING>"
SALARY_STRUCT = "STRUCT<raw: STRING, min: DOUBLE, max: DOUBLE, currency: STRING, period: STRING>"

ITEMS = (
    "seq BIGINT, spider STRING, source STRING, external_id STRING, title STRING, company STRING, "
    "url STRING, location STRING, salary STRING, description STRING, posted_at TIMESTAMP, "
    "job_type STRING, remote BOOLEAN, experience_level STRING, scraped_at TIMESTAMP, "
    f"location_parsed {LOCATION_STRUCT}, salary_normalized {SALARY_STRUCT}"
)

LISTINGS = (
    "id BIGINT, source STRING, external_id STRING, title STRING, company STRING, location STRING, "
    "location_city STRING, location_state STRING, location_country STRING, salary_raw STRING, "
    "salary_min DOUBLE, salary_max DOUBLE, salary_currency STRING, description STRING, url STRING, "
    "posted_at TIMESTAMP, job_type STRING, remote BOOLEAN, experience_level STRING, "
    "scraped_at TIMESTAMP, dedup_hash STRING, skills ARRAY<STRING>, is_active BOOLEAN, "
    "is_exported BOOLEAN, exported_at TIMESTAMP, created_at TIMESTAMP"
)

CAPTURES_STORED = (
    "capture_id BIGINT, run_id BIGINT, spider STRING, source STRING, kind STRING, "
    "request_url STRING, url STRING, status INT, body STRING, fetched_at TIMESTAMP, meta STRING"
)

CAPTURES = (
    "capture_id BIGINT, run_id BIGINT, spider STRING, source STRING, kind STRING, "
    "request_url STRING, url STRING, status INT, body STRING, fetched_at TIMESTAMP, "
    "meta MAP<STRING, STRING>"
)

CRAWL_EVENTS = (
    "event_id BIGINT, ts TIMESTAMP, run_id BIGINT, spider STRING, kind STRING, label STRING, "
    "request_id BIGINT, value DOUBLE"
)

CRAWL_RUNS = (
    "id BIGINT, spider_name STRING, status STRING, duration_seconds DECIMAL(10,2), "
    "items_scraped INT, items_dropped INT, success_rate DECIMAL(5,2), error_count INT, "
    "errors STRING, metadata_json STRING, completed_at TIMESTAMP, created_at TIMESTAMP"
)

SEEN_HASHES = "spider STRING, dedup_hash STRING, seen_at TIMESTAMP"

REQUEST_LOG = "line_id BIGINT, received_at TIMESTAMP, line STRING"

SPIDER_CONFIGS = (
    "spider_id STRING, is_active BOOLEAN, cron_schedule STRING, search_queries ARRAY<STRING>, "
    "locations ARRAY<STRING>, max_pages INT, concurrent_requests INT, download_delay DECIMAL(4,2), "
    "use_crawl4ai BOOLEAN, filters STRING, updated_at TIMESTAMP"
)

FILTER_DEFINITIONS = (
    "id BIGINT, spider_id STRING, filter_key STRING, display_name STRING, filter_type STRING, "
    "is_nested BOOLEAN, default_value STRING, is_required BOOLEAN, description STRING, "
    "created_at TIMESTAMP"
)

FILTER_OPTIONS = (
    "id BIGINT, filter_definition_id BIGINT, option_label STRING, option_value STRING, "
    "group_name STRING, metadata STRING, created_at TIMESTAMP"
)

CRAWL_ALERTS = (
    "id BIGINT, spider_name STRING, severity STRING, message STRING, metadata STRING, "
    "resolved BOOLEAN, created_at TIMESTAMP"
)

LISTING_VECTORS = "dedup_hash STRING, embedding ARRAY<FLOAT>"

# Stored tables by name, as laid out in a table folder.
TABLES = {
    "captures": CAPTURES_STORED,
    "crawl_events": CRAWL_EVENTS,
    "crawl_runs": CRAWL_RUNS,
    "job_items": ITEMS,
    "listings": LISTINGS,
    "seen_hashes": SEEN_HASHES,
    "request_log": REQUEST_LOG,
    "spider_configs": SPIDER_CONFIGS,
    "filter_definitions": FILTER_DEFINITIONS,
    "filter_options": FILTER_OPTIONS,
    "crawl_alerts": CRAWL_ALERTS,
    "listing_vectors": LISTING_VECTORS,
}



def ddl_columns(ddl: str) -> list[str]:
    """Top-level column names of a DDL string, in order."""
    names, depth, start = [], 0, 0
    for i, ch in enumerate(ddl + ","):
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        elif ch == "," and depth == 0:
            names.append(ddl[start:i].strip().split()[0])
            start = i + 1
    return names


LISTING_COLUMNS = ddl_columns(LISTINGS)
ITEM_COLUMNS = ddl_columns(ITEMS)


def struct_type(ddl: str) -> T.StructType:
    return T.StructType.fromDDL(ddl)
