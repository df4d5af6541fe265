"""Extraction from captured pages: render envelopes, cards of each site,
detail pages, the card-detail merge and link resolution.  Pages are small
hand-written HTML made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from hirelake.functions.enrich import resolve_posted_at
from hirelake.operators import extract as X
from hirelake.operators.html import extract_page
from hirelake.schemas import TABLES

FETCHED = dt.datetime(2024, 4, 10, 12, 0, 0)


def captures(spark, rows):
    full = []
    for i, r in enumerate(rows):
        base = {
            "capture_id": i + 1, "run_id": 7, "spider": r.get("source", "linkedin"), "source": "linkedin",
            "kind": "search", "request_url": "https://www.linkedin.example/jobs/search/?keywords=x",
            "url": "https://www.linkedin.example/jobs/search/?keywords=x", "status": 200, "body": "",
            "fetched_at": FETCHED, "meta": "{}",
        }
        base.update(r)
        full.append(base)
    return spark.createDataFrame(full, TABLES["captures"])


LINKEDIN_CARD = """
<div class="base-card">
  <a class="base-card__full-link" href="/jobs/view/88017"></a>
  <h3 class="base-search-card__title">Warehouse Planner</h3>
  <h4 class="base-search-card__subtitle"><a href="/company/x">Nordhafen Logistik</a></h4>
  <span class="job-search-card__location">Bremen, Germany</span>
</div>
"""


def test_linkedin_card(spark):
    page = f"<html><body><ul>{LINKEDIN_CARD}<li><div class='base-card'><h3>No link</h3></div></li>{LINKEDIN_CARD.replace('88017', 'slug-77')}</ul></body></html>"
    rows = X.linkedin_cards(captures(spark, [{"body": page}])).orderBy("position").collect()
    assert [(r.position, r.external_id, r.title, r.company, r.location) for r in rows] == [
        (0, "88017", "Warehouse Planner", "Nordhafen Logistik", "Bremen, Germany"),
        (2, None, "Warehouse Planner", "Nordhafen Logistik", "Bremen, Germany"),
    ]
    assert rows[0].url == "https://www.linkedin.example/jobs/view/88017"


def test_replayed_capture_counts_once(spark):
    page = f"<ul>{LINKEDIN_CARD}</ul>"
    df = captures(spark, [{"body": page}, {"body": page}]).withColumn("capture_id", F.lit(5).cast("bigint"))
    assert X.linkedin_cards(df).count() == 1


def test_rendered_envelopes(spark):
    html = f"<ul>{LINKEDIN_CARD}</ul>"
    bodies = [
        json.dumps({"results": [{"html": html}]}),
        json.dumps({"html": html}),
        html,
        json.dumps({"results": []}),
    ]
    df = captures(spark, [{"kind": "rendered", "body": b} for b in bodies] + [{"kind": "rendered", "body": html, "status": 404}])
    unwrapped = X.unwrap_rendered(df).orderBy("capture_id").collect()
    assert [r.html == html for r in unwrapped[:3]] == [True, True, True]
    assert unwrapped[3].html == bodies[3]
    assert unwrapped[4].status == 500
    assert X.linkedin_cards(df).count() == 3


def test_linkedin_detail_without_body_tag(spark):
    page = (
        "<html><div class='description__text'>You will plan night shifts <p>ignored child</p> partly remote</div>"
        "<span class='salary'>EUR 52,000 a year</span><span class='posted-time-ago__text'> 3 weeks ago </span>"
        "<ul><li class='description__job-criteria-item'><h3 class='description__job-criteria-subheader'>"
        "Employment type</h3><span class='description__job-criteria-text'> Full-time </span></li>"
        "<li class='description__job-criteria-item'><h3 class='description__job-criteria-subheader'>"
        "Seniority level</h3><span class='description__job-criteria-text'>Mid-Senior level</span></li></ul></html>"
    )
    row = X.linkedin_details(captures(spark, [{"kind": "detail", "body": page}])).collect()[0]
    assert "plan night shifts" in row.description
    assert "ignored child" not in row.description
    assert row.salary == "EUR 52,000 a year"
    assert row.posted_at == FETCHED - dt.timedelta(weeks=3)
    assert (row.job_type, row.experience_level, row.remote) == ("full-time", "mid", True)


def test_indeed_detail_labelled_job_type(spark):
    page = (
        "<div id='jobDescriptionText'><p> First  part </p><ul><li>Second</li><li> </li></ul></div>"
        "<div><div>Job Type</div><div>Part-time</div></div>"
    )
    df = captures(spark, [{"source": "indeed", "kind": "detail", "body": page}])
    row = X.indeed_details(df).collect()[0]
    assert row.description == "First  part Second"
    assert row.job_type == "part-time"
    assert row.remote is False


def test_glassdoor_cards_resolve_against_fixed_origin(spark):
    page = (
        "<ul><li class='react-job-listing'><a class='jobLink' href='/partner/jobListing.htm?jobListingId=99'></a>"
        "<div class='jobHeader'><span class='employerName'> Acme &amp; Co </span></div>"
        "<div class='jobTitle'>Data Engineer</div><span class='location'>Berlin</span>"
        "<span class='salaryEstimate'> $90K </span></li></ul>"
    )
    df = captures(spark, [{"source": "glassdoor", "url": "https://www.glassdoor.example/Job/x.htm", "body": page}])
    row = X.glassdoor_cards(df).collect()[0]
    assert row.url == "https://www.glassdoor.com/partner/jobListing.htm?jobListingId=99"
    assert (row.external_id, row.company, row.title, row.salary) == ("99", "Acme & Co", "Data Engineer", " $90K ")


def test_merge_card_details_detail_overwrites(spark):
    cards = spark.createDataFrame(
        [(1, 0, 7, "http://a/1", "1", "T", "C", "L", "snippet"), (1, 1, 7, "http://a/2", "2", "T2", "C", "L", "s2"),
         (2, 0, 7, "http://a/1", "1", "T-late", "C", "L", "s3")],
        "capture_id BIGINT, position INT, run_id BIGINT, url STRING, external_id STRING, title STRING, "
        "company STRING, location STRING, description STRING",
    )
    details = spark.createDataFrame(
        [(10, 7, "http://x", "http://a/1", "", None, False)],
        "capture_id BIGINT, run_id BIGINT, url STRING, request_url STRING, description STRING, job_type STRING, remote BOOLEAN",
    )
    followed = X.merge_card_details(cards, details, follow=True).collect()
    assert len(followed) == 1
    assert (followed[0].capture_id, followed[0].title, followed[0].description, followed[0].detail_capture_id) == (1, "T", "", 10)
    alone = X.merge_card_details(cards, details, follow=False)
    assert sorted((r.capture_id, r.position) for r in alone.collect()) == [(1, 0), (1, 1)]


def test_resolve_links(spark):
    links = spark.createDataFrame(
        [(1, 0, "linkedin", "https://l.example/jobs/search?q=1", "/jobs/view/55?trk=x"),
         (1, 1, "indeed", "https://i.example/jobs?q=1", "/rc/clk?jk=ab12&from=x"),
         (1, 2, "glassdoor", "https://g.example/Job/x", "/p?jobListingId=7"),
         (1, 3, "linkedin", "https://l.example/a/b", "../view/slug-9")],
        "capture_id BIGINT, position INT, source STRING, page_url STRING, href STRING",
    )
    got = [(r.url, r.external_id) for r in X.resolve_links(links).orderBy("position").collect()]
    assert got == [
        ("https://l.example/jobs/view/55?trk=x", "55"),
        ("https://i.example/rc/clk?jk=ab12&from=x", "ab12"),
        ("https://www.glassdoor.com/p?jobListingId=7", "7"),
        ("https://l.example/view/slug-9", None),
    ]


def test_messy_html_is_parsed(spark):
    page = (
        "<ul><li class='c'><a href='/1'>One &amp; only</a><p>unclosed<li class='c'><a href='/2'>Two</a>"
        "<script>var x = '</p>';</script><!-- <li class='c'> --></ul>"
    )
    rows = extract_page(page, "https://s.example/", {"card": "li.c", "link": "a", "fields": {"t": ("a", "first_text")}})
    assert [(p, v["t"], v["link"]) for p, v in rows] == [
        (0, "One & only", "https://s.example/1"), (1, "Two", "https://s.example/2")
    ]


def test_indeed_card_salary_and_snippet(spark):
    page = (
        "<div class='job_seen_beacon'><h2 class='jobTitle'><a href='/rc/clk?jk=ab12cd&amp;from=serp'>"
        "<span> Data Engineer </span></a></h2><span class='companyName'>Acme</span>"
        "<div class='companyLocation'>Remote</div><div class='salary-snippet'> $50 - $60 an hour </div>"
        "<div class='job-snippet'>Build <b>pipelines</b> fast</div></div>"
        "<div class='job_seen_beacon'><h2 class='jobTitle'><span>No link</span></h2></div>"
    )
    df = captures(spark, [{"source": "indeed", "url": "https://www.indeed.example/jobs?q=x", "body": page}])
    rows = X.indeed_cards(df).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.position, r.external_id, r.title, r.company, r.location) == (0, "ab12cd", "Data Engineer", "Acme", "Remote")
    assert r.url == "https://www.indeed.example/rc/clk?jk=ab12cd&from=serp"
    assert r.salary == " $50 - $60 an hour "
    # Direct text nodes ("Build ", " fast") joined by one space, ends trimmed.
    assert r.description == "Build   fast"


def test_details_join_cards_by_job_id(spark):
    cards = spark.createDataFrame(
        [(1, 0, 7, "https://a.example/jobs/view/17/?trk=x", "card"), (1, 1, 7, "https://a.example/jobs/view/clerk-(m/w)-17", "later"),
         (1, 2, 7, "https://a.example/jobs/view/none", "no id"), (2, 0, 8, "https://a.example/jobs/view/17", "other run")],
        "capture_id long, position int, run_id long, url string, title string",
    )
    details = spark.createDataFrame(
        [(5, 7, "https://b.example/view/17", ""), (6, 7, "https://b.example/jobs/view/x-17?y=1", "text"), (9, None, "https://b.example/view/17", "z")],
        "capture_id long, run_id long, request_url string, description string",
    )
    rows = X.merge_card_details_by_id(cards, details, "linkedin").orderBy("detail_capture_id").collect()
    assert [(r.title, r.job_id, r.detail_capture_id, r.description) for r in rows] == [("card", "17", 5, ""), ("card", "17", 6, "text")]


def test_far_relative_dates_are_null(spark):
    texts = ["1 day ago", "99999999999999 days ago", "9999999999999999999999 days ago", "900000 weeks ago"]
    df = spark.createDataFrame([(t, FETCHED) for t in texts], "t string, at timestamp")
    got = [r.x for r in df.select(resolve_posted_at("t", "at").alias("x")).collect()]
    assert got == [FETCHED - dt.timedelta(days=1), None, None, None]


def test_followed_cards_reach_the_listings(spark, tmp_path):
    """A LinkedIn card and two detail pages of it, one Indeed-free ingest."""
    from hirelake.plans import ingest

    detail = "<html><div class='description__text'>Plans {} with SQL</div></html>"
    rows = captures(spark, [
        {"body": f"<ul>{LINKEDIN_CARD}</ul>"},
        {"kind": "detail", "request_url": "https://www.linkedin.example/jobs/view/88017?x=1", "body": detail.format("first")},
        {"kind": "detail", "request_url": "https://www.linkedin.example/jobs/view/planner-88017", "body": detail.format("second")},
    ])
    root = str(tmp_path)
    rows.write.parquet(f"{root}/captures.parquet")
    for name in ("listings", "seen_hashes"):
        spark.createDataFrame([], TABLES[name]).write.parquet(f"{root}/{name}.parquet")
    found = ingest.ingest_html_captures(spark, root).collect()
    assert [(r.source, r.external_id, r.title, r.description.split()[1], r.skills) for r in found] == [
        ("linkedin", "88017", "Warehouse Planner", "first", ["sql"])
    ]


def test_custom_site_follows_details(spark):
    """A made-up site whose detail links differ from the cards' in host and order."""
    site = {
        "source": "boats", "follow": True, "id_pattern": r"job=(\d+)",
        "cards": {"card": "li", "link": "a", "fields": {"title": ("a", "first_text"), "pay": ("b", "first_text")}},
        "detail": {"fields": {"pay": ("i", "first_text"), "about": ("p", "first_text")}},
    }
    page = "<ul><li><a href='/x?job=4'> Deckhand </a><b>10</b></li><li><a href='/x?job=5'>Cook</a></li></ul>"
    detail = {"source": "boats", "kind": "detail", "request_url": "https://m.boats.example/?a=1&job=4"}
    rows = X.extract_custom(captures(spark, [
        {"source": "boats", "body": page}, {**detail, "body": "<i>12</i><p>At sea</p>"}, {**detail, "body": "<i>13</i>"},
    ]), site).collect()
    assert [(r.title, r.external_id, r.pay, r.about, r.detail_capture_id) for r in rows] == [("Deckhand", "4", "12", "At sea", 2)]
