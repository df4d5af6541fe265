"""Posting versions, skill demand and incremental exports against plain Python."""

from __future__ import annotations

import datetime as dt
import statistics
from collections import defaultdict

import pytest

from hirelake.operators import history as H
from hirelake.plans import items, search
from hirelake.sources import exports as EX
from hirelake.sources.tables import read_table


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_versions_equal_plain_python(spark, data_dir, tables):
    root = f"{data_dir}/{tables}"
    valid = items.tagged_items(spark, root).where("valid").select("dedup_hash", "scraped_at", "seq", *H.VERSIONED).collect()
    expected, last = [], {}
    for row in sorted(valid, key=lambda r: (r.dedup_hash, r.scraped_at, r.seq)):
        state = tuple(row[c] for c in H.VERSIONED)
        known = last.get(row.dedup_hash)
        if known and known[2:7] == list(state):
            known[9] += 1
            continue
        if known:
            known[8] = row.scraped_at
        last[row.dedup_hash] = [row.dedup_hash, known[1] + 1 if known else 1, *state, row.scraped_at, None, 1]
        expected.append(last[row.dedup_hash])
    got = [list(r) for r in items.listing_history(spark, root).collect()]
    assert sorted(got, key=lambda r: r[:2]) == expected
    assert sum(r[9] for r in got) == len(valid)
    current = {r.dedup_hash: [r.title, r.company, r.location, r.salary_raw, r.description]
               for r in items.refresh_listings_from_log(spark, root).collect()}
    assert {r[0]: r[2:7] for r in got if r[8] is None} == current


def test_a_value_that_returns_is_a_new_version(spark):
    """Made-up sightings; the third day repeats the first day's title."""
    rows = [("h", dt.datetime(2024, 3, day, hour), day * 100 + hour, title)
            for day, hour, title in [(1, 1, "a"), (1, 2, None), (1, 3, ""), (2, 1, ""), (3, 1, "a"), (3, 2, "a"), (9, 1, "a")]]
    df = spark.createDataFrame(rows, "dedup_hash string, scraped_at timestamp, seq long, title string")
    df = df.selectExpr("*", *[f"cast(null as string) as {c}" for c in H.VERSIONED[1:]])
    got = [(r.version, r.title, r.sightings) for r in H.posting_versions(df).orderBy("version").collect()]
    assert got == [(1, "a", 1), (2, None, 1), (3, "", 2), (4, "a", 3)]


def test_skill_report_equals_plain_python(spark, sf01):
    first = {}
    for r in items.accepted_items(spark, sf01).collect():
        first[r.dedup_hash] = min(first.get(r.dedup_hash, r), r, key=lambda x: (x.scraped_at, x.seq))
    months, pays = defaultdict(int), defaultdict(list)
    for r in first.values():
        month = r.scraped_at.date().replace(day=1)
        months[month] += 1
        s = r.salary_normalized
        paid = s is not None and s.period == "year" and s.currency == "USD"
        for skill in set(r.skills or []):
            pays[month, skill].append(s.min if paid else None)
    got = {(r.month, r.skill): (r.postings, r.share, r.paid_postings, r.median_pay)
           for r in items.skill_market_report(spark, sf01).collect()}
    expected = {}
    for key, found in pays.items():
        paid = [p for p in found if p is not None]
        expected[key] = (len(found), len(found) / months[key[0]], len(paid), statistics.median(paid) if paid else None)
    assert got == expected and any(v[2] % 2 == 0 and v[2] for v in got.values())


def test_exports_hold_only_new_listings(spark, data_dir, scratch):
    listings = read_table(spark, f"{data_dir}/odd", "listings")
    before = listings.collect()
    due = [r for r in before if r.is_active is not False and r.is_exported is not True]
    as_of = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    after = search.export_new_listings(spark, f"{data_dir}/odd", location=scratch)
    exported = EX.read_csv_export(spark, f"{scratch}/exports/run=0/jobs_export_20240501")
    assert sorted(r.id for r in exported.collect()) == sorted(r.id for r in due) != []
    marked = lambda r: {**r.asDict(), "is_exported": True, "exported_at": dt.datetime(2024, 5, 1)} if r in due else r.asDict()
    assert sorted(map(str, (r.asDict() for r in after.collect()))) == sorted(str(marked(r)) for r in before)

    again = EX.export_new(listings, scratch, dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc))
    assert EX.read_csv_export(spark, f"{scratch}/exports/run=1/jobs_export_20240601").count() == 0
    assert again.exceptAll(after).count() == 0 and again.count() == len(before)

    for source in sorted({r.source for r in before}):  # one site after the other gives the same table
        by_site = EX.export_new(listings, f"{scratch}/by_site", as_of, source)
    assert by_site.exceptAll(after).count() == 0 and by_site.count() == len(before)
