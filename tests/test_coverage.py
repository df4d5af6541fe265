"""Missing details and search yield against plain Python over the extracted cards."""

from __future__ import annotations

import json
import re
from collections import defaultdict

import pytest

from hirelake.plans import extract, ingest
from hirelake.sources.tables import read_table

RETRY = {408, 429, 500, 502, 503, 504, 522, 524}


def job_id(source, link):
    if source == "linkedin":
        found = re.search(r"^[^?#]*/view/[^?#]*?([0-9]+)/?(?:[?#]|$)", link or "")
    else:
        found = re.search(r"jobListingId=([0-9]+)", link or "") if source == "glassdoor" else None
    return found.group(1) if found else None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def crawl(request, spark, data_dir):
    """Captures by id, and all results as (source, job id, url, fetched_at, capture_id, position)."""
    root = f"{data_dir}/{request.param}"
    pages = {r.capture_id: r for r in read_table(spark, root, "captures").drop("body").collect()}
    results = []
    for source in ("linkedin", "indeed", "glassdoor"):
        for r in getattr(extract, f"{source}_cards")(spark, root).collect():
            found = r.external_id if source == "indeed" else job_id(source, r.url)
            results.append((source, found, r.url, pages[r.capture_id].fetched_at, r.capture_id, r.position))
    for r in ingest.explode_api_results(spark, root).collect():
        results.append(("jobleads", r.job_id, r.detail_url, pages[r.capture_id].fetched_at, r.capture_id, r.position))
    return root, pages, results


def test_missing_details(spark, crawl):
    root, pages, results = crawl
    kept = {r.capture_id for r in ingest.unwrap_api_details(spark, root).collect()}
    seen, tried = defaultdict(list), defaultdict(list)
    for source, job, url, *at in results:
        if job is not None:
            seen[source, job].append((*at, url))
    for p in pages.values():
        job = job_id(p.source, p.request_url) if p.kind == "detail" else json.loads(p.meta).get("job_id") if p.kind == "api_detail" else None
        if job is not None:
            tried[p.source, job].append((p.fetched_at, p.capture_id, p.status, p.status == 200 and (p.kind == "detail" or p.capture_id in kept)))
    expected = []
    for key, found in seen.items():
        attempts = sorted(tried[key])
        if not any(a[3] for a in attempts):
            status = attempts[-1][2] if attempts else None
            expected.append((*key, max(found)[3], min(found)[0], max(found)[0], len(found), len(attempts), status, status is None or status in RETRY))
    got = extract.recrawl_missing_details(spark, root).collect()
    assert sorted(map(tuple, got)) == sorted(expected) != []


def test_search_yield(spark, crawl):
    root, pages, results = crawl
    searches = {}
    for p in pages.values():
        if p.kind in ("search", "rendered", "api_search"):
            meta = json.loads(p.meta)
            place = meta.get("location") if meta.get("location") is not None else meta.get("country")
            searches[p.capture_id] = (p.source, meta.get("query"), place)
    rows = {s: [0, 0, 0, set(), 0] for s in searches.values()}
    for capture, search in searches.items():
        rows[search][0] += 1
        rows[search][1] += pages[capture].status != 200
    first = {}
    for source, job, _, *at in results:
        search = searches[at[1]]
        rows[search][2] += 1
        if job is not None:
            rows[search][3].add(job)
            first[source, job] = min(first.get((source, job), (at, search)), (at, search), key=lambda x: x[0])
    for _, search in first.values():
        rows[search][4] += 1
    expected = [(*s, pages_, failed, n, len(jobs), new) for s, (pages_, failed, n, jobs, new) in rows.items()]
    got = extract.search_yield(spark, root).collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
