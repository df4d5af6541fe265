"""Extraction jobs over the captures table.  Each takes ``(spark, root)``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions import enrich as E
from hirelake.operators import coverage as CO
from hirelake.operators import extract as X
from hirelake.operators import upkeep as U
from hirelake.operators.monitor import DEFAULT_AS_OF
from hirelake.session import cut_lineage, new_run_dir, written
from hirelake.sources.captures import read_captures
from hirelake.sources.tables import load_written, read_table, table_path, write_table


def _captures(spark: SparkSession, root: str) -> DataFrame:
    """Captures as stored; copies are collapsed after extraction."""
    return read_table(spark, root, "captures")


def read_captures_job(spark: SparkSession, root: str) -> DataFrame:
    """Captures with the fixed schema, one row per capture_id, meta parsed."""
    return read_captures(spark, table_path(root, "captures"))


def unwrap_rendered(spark: SparkSession, root: str) -> DataFrame:
    rendered = _captures(spark, root).where(F.col("kind") == "rendered").dropDuplicates(["capture_id"])
    return X.unwrap_rendered(rendered).select("capture_id", "url", "status", "html")


def _card_columns(df: DataFrame, extra: list[str]) -> DataFrame:
    return df.select(
        "capture_id", "position", "run_id", "url", "external_id", "title", "company", "location", *extra
    )


def linkedin_cards(spark: SparkSession, root: str) -> DataFrame:
    return _card_columns(X.linkedin_cards(_captures(spark, root)), [])


def indeed_cards(spark: SparkSession, root: str) -> DataFrame:
    return _card_columns(X.indeed_cards(_captures(spark, root)), ["salary", "description"])


def glassdoor_cards(spark: SparkSession, root: str) -> DataFrame:
    return _card_columns(X.glassdoor_cards(_captures(spark, root)), ["salary"])


def linkedin_details(spark: SparkSession, root: str) -> DataFrame:
    return X.linkedin_details(_captures(spark, root)).drop("run_id", "request_url")


def indeed_details(spark: SparkSession, root: str) -> DataFrame:
    return X.indeed_details(_captures(spark, root)).drop("run_id", "request_url")


def glassdoor_details(spark: SparkSession, root: str) -> DataFrame:
    return X.glassdoor_details(_captures(spark, root)).drop("run_id", "request_url")


HTML_ROLES = ["linkedin:cards", "linkedin:detail", "glassdoor:cards", "glassdoor:detail", "indeed:cards"]


def merged_from_parsed(parsed: DataFrame, by_job_id: bool = True) -> DataFrame:
    """Cards of all three HTML sites from parsed pages (``parse_roles``), with
    details merged: LinkedIn and Glassdoor cards give a row for each of their
    detail pages, found by job id or else by the exact link; Indeed cards pass
    alone, with a null ``detail_capture_id``."""
    def followed(source: str) -> DataFrame:
        cards, details = X.cards_of(parsed, source), X.details_of(parsed, source)
        return X.merge_card_details_by_id(cards, details, source) if by_job_id else X.merge_card_details(cards, details)

    ind = X.merge_card_details(X.cards_of(parsed, "indeed"), None, follow=False)
    return followed("linkedin").unionByName(followed("glassdoor"), allowMissingColumns=True).unionByName(
        ind, allowMissingColumns=True
    )


def merged_html_cards(captures: DataFrame, by_job_id: bool = True) -> DataFrame:
    """Cards of all three HTML sites with details merged.  All pages are
    parsed in one pass over one scan of the captures; the parsed rows
    (fields, not page bodies) are checkpointed to the shared folder, so the
    five consumers read them instead of each scanning and parsing again."""
    return merged_from_parsed(cut_lineage(X.parse_roles(captures, HTML_ROLES)), by_job_id)


def merge_card_details(spark: SparkSession, root: str) -> DataFrame:
    parsed = cut_lineage(X.parse_roles(
        _captures(spark, root), ["linkedin:cards", "linkedin:detail", "glassdoor:cards", "glassdoor:detail"]
    ))
    li = X.merge_card_details(X.cards_of(parsed, "linkedin"), X.details_of(parsed, "linkedin"), follow=True)
    gd = X.merge_card_details(X.cards_of(parsed, "glassdoor"), X.details_of(parsed, "glassdoor"), follow=True)
    return li.unionByName(gd).select(*X.CARD_DETAIL_COLUMNS)


def merge_card_details_by_id(spark: SparkSession, root: str) -> DataFrame:
    """LinkedIn and Glassdoor cards with the detail pages of the same run and job id."""
    parsed = cut_lineage(X.parse_roles(
        _captures(spark, root), ["linkedin:cards", "linkedin:detail", "glassdoor:cards", "glassdoor:detail"]
    ))
    parts = [
        X.merge_card_details_by_id(X.cards_of(parsed, s), X.details_of(parsed, s), s).withColumn("source", F.lit(s))
        for s in ("linkedin", "glassdoor")
    ]
    columns = [*X.CARD_DETAIL_COLUMNS[:4], "source", "job_id", *X.CARD_DETAIL_COLUMNS[4:]]
    return parts[0].select(*columns).unionByName(parts[1].select(*columns))


def resolve_links(spark: SparkSession, root: str) -> DataFrame:
    """Card links of the three sites, resolved and with their job ids."""
    caps = _captures(spark, root)
    profiles = {"linkedin": X.LINKEDIN_CARDS, "indeed": X.INDEED_CARDS, "glassdoor": X.GLASSDOOR_CARDS}
    parts = []
    for source, profile in profiles.items():
        kinds = ["search", "rendered"] if source == "linkedin" else ["search"]
        pages = X.html_pages(caps, source, kinds)
        link_only = {"card": profile["card"], "fields": {"href": (profile["link"], "attr:href")}}
        raw = X.run_profile(pages, link_only, ["capture_id", "source", "url"]).dropDuplicates(["capture_id", "position"])
        parts.append(raw.select(
            "capture_id", "position", "source", F.col("url").alias("page_url"), F.col("fields")["href"].alias("href")
        ))
    links = parts[0].unionByName(parts[1]).unionByName(parts[2]).where(
        F.col("href").isNotNull() & (F.col("href") != "")
    )
    return X.resolve_links(links).select("capture_id", "position", "url", "external_id")


def resolve_posted_at(spark: SparkSession, root: str) -> DataFrame:
    """Relative posting text of LinkedIn detail pages against their fetch time."""
    caps = _captures(spark, root)
    pages = X.html_pages(caps, "linkedin", ["detail"])
    profile = {"fields": {"text": (".posted-time-ago__text", "first_text")}}
    raw = X.run_profile(pages, profile, ["capture_id", "fetched_at"]).dropDuplicates(["capture_id"])
    return raw.select(
        "capture_id", E.resolve_posted_at(F.col("fields")["text"], F.col("fetched_at")).alias("posted_at")
    )


def explode_cards(spark: SparkSession, root: str) -> DataFrame:
    """Search pages of the three HTML sites split into cards by each site's profile."""
    caps = _captures(spark, root)
    li = X.explode_cards(caps, "linkedin", X.LINKEDIN_CARDS, ["search", "rendered"])
    ind = X.explode_cards(caps, "indeed", X.INDEED_CARDS, ["search"])
    gd = X.explode_cards(caps, "glassdoor", X.GLASSDOOR_CARDS, ["search"])
    return li.unionByName(ind).unionByName(gd)


def recrawl_missing_details(spark: SparkSession, root: str) -> DataFrame:
    """Jobs that search pages showed but whose own page was never captured usably,
    for the next crawl to fetch."""
    caps = _captures(spark, root)
    missing = CO.missing_details(CO.job_sightings(caps), CO.detail_attempts(caps))
    return written(missing, f"{new_run_dir(spark, 'recrawl_missing_details')}/jobs")


def search_yield(spark: SparkSession, root: str) -> DataFrame:
    """What every search brought, and what only it brought, for tuning the
    configured terms and locations."""
    caps = _captures(spark, root)
    return CO.search_yield(caps, CO.job_sightings(caps))


def close_dead_listings(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The next listings table, each listing active or not by the newest sign of its posting."""
    caps = _captures(spark, root)
    checked = U.close_dead(read_table(spark, root, "listings"), CO.detail_attempts(caps), U.posting_ends(caps), as_of)
    return load_written(spark, write_table(checked, new_run_dir(spark, "close_dead_listings"), "listings"), "listings")


# A site described only by a profile (here the markup of one of the captured
# job boards): cards, detail fields, whether details are followed, id pattern.
CUSTOM_SITE = {
    "source": "glassdoor",
    "kinds": ["search"],
    "cards": {
        "card": "li",
        "link": "a",
        "base": "https://www.glassdoor.com",
        "fields": {"title": (".jobTitle", "first_text"), "company": (".employerName", "first_text")},
    },
    "detail": {"fields": {"description": (".jobDescriptionContent", "all_joined"), "job_type": (".jobType", "first_text")}},
    "follow": True,
    "id_pattern": r"jobListingId=(\d+)",
}


def extract_custom(spark: SparkSession, root: str) -> DataFrame:
    return X.extract_custom(_captures(spark, root), CUSTOM_SITE)


# DuckDB statements of some of the jobs above, over the stored tables
# registered as views under their names; tests compare the jobs with them.

UNWRAP_RENDERED_SQL = r"""
WITH c AS (SELECT DISTINCT capture_id, url, status, body FROM captures WHERE kind = 'rendered'),
j AS (
  SELECT *, CASE WHEN json_valid(body) THEN body ELSE '{}' END AS b,
    coalesce(json_valid(body), false) AND starts_with(regexp_replace(body, '^[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ''), '{') AS is_obj
  FROM c)
SELECT capture_id, url, CASE WHEN status <> 200 THEN 500 ELSE 200 END AS status,
  coalesce(CASE WHEN is_obj AND json_type(b, '$.results[0].html') = 'VARCHAR' THEN b ->> '$.results[0].html' END,
           CASE WHEN is_obj AND json_type(b, '$.html') = 'VARCHAR' THEN b ->> '$.html' END,
           body) AS html
FROM j
"""
