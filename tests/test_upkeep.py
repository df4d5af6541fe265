"""Upkeep of stored listings and alerts, schedules, pace and ranking, against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from hirelake.operators import monitor as M
from hirelake.operators import schedule as S
from hirelake.plans import ingest, items, monitor, search
from hirelake.schemas import CRAWL_ALERTS, CRAWL_EVENTS, CRAWL_RUNS, LISTINGS, SPIDER_CONFIGS
from hirelake.sources.tables import read_table

UTC = dt.timezone.utc
SINCE, AS_OF = dt.datetime(2024, 4, 1), dt.datetime(2024, 5, 1)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def rows(df):
    return [tuple(r) for r in df.collect()]


def same(got, expected):
    return Counter(map(repr, got)) == Counter(map(repr, expected))


def link_id(listing):
    patterns = {"linkedin": r"^[^?#]*/view/[^?#]*?([0-9]+)/?(?:[?#]|$)", "glassdoor": r"jobListingId=([0-9]+)"}
    if listing.source == "jobleads":
        return listing.external_id
    found = re.search(patterns[listing.source], listing.url) if listing.source in patterns else None
    return found.group(1) if found else None


def test_lost_listings_are_found(spark, root):
    stored = {r.dedup_hash for r in read_table(spark, root, "listings").collect()}
    logged = {r.dedup_hash: r for r in items.refresh_listings_from_log(spark, root).collect()}
    first = {}
    for r in read_table(spark, root, "seen_hashes").collect():
        if r.dedup_hash not in stored:
            first[r.dedup_hash] = min(first.get(r.dedup_hash, r.seen_at), r.seen_at)
    expected = [
        (h, at, h in logged, *[logged[h][c] if h in logged else None for c in items.LOST_COLUMNS[3:]]) for h, at in first.items()
    ]
    assert same(rows(items.restore_lost_listings(spark, root)), expected)


def test_alerts_are_stored_once_and_resolved(spark, root):
    merged = monitor.track_alerts(spark, root)
    alerts = M.current_alerts(read_table(spark, root, "crawl_events"), M.DEFAULT_AS_OF)
    assert same(rows(M.track_alerts(merged, alerts)), rows(merged))
    stored = rows(read_table(spark, root, "crawl_alerts"))
    assert merged.count() == len(stored) + alerts.count()
    assert not Counter(map(repr, stored)) - Counter(map(repr, rows(merged)))


def test_open_alert_is_resolved_when_probes_succeed(spark):
    def probe(n, second, value):
        return (n, AS_OF + dt.timedelta(seconds=second - 600), None, "s", "probe", "scraper", None, value)

    down = [probe(1, 0, 0.0), probe(2, 60, 0.0)]
    none = spark.createDataFrame([], CRAWL_ALERTS)
    opened = M.track_alerts(none, M.current_alerts(spark.createDataFrame(down, CRAWL_EVENTS), M.DEFAULT_AS_OF)).collect()
    assert [(r.message, r.resolved, json.loads(r.metadata)) for r in opened] == [(M.DOWNTIME_MESSAGE, False, {"label": None})]
    up = spark.createDataFrame([*down, probe(3, 120, 1.0)], CRAWL_EVENTS)
    closed = M.track_alerts(spark.createDataFrame(opened, CRAWL_ALERTS), M.current_alerts(up, M.DEFAULT_AS_OF)).collect()
    assert [(r.id, r.resolved) for r in closed] == [(opened[0].id, True)]


def cron_set(field, low, high):
    found = set()
    for part in field.split(","):
        span, _, step = part.partition("/")
        start, _, end = span.partition("-")
        first = low if start == "*" else int(start)
        last = int(end) if end else high if start == "*" or step else first
        found |= set(range(first, last + 1, int(step or 1)))
    return found


def cron_times(schedule, since, until):
    fields = schedule.split()
    minute, hour, day, month, weekday = (cron_set(f, *b) for f, b in zip(fields, S.CRON_FIELDS.values()))
    at = since
    while at < until:
        days = at.day in day, bool({at.isoweekday(), at.isoweekday() % 7} & weekday)
        if at.minute in minute and at.hour in hour and at.month in month and (any if "*" not in (fields[2], fields[4]) else all)(days):
            yield at
        at += dt.timedelta(minutes=1)


def expected_crawls(configs, runs):
    for c in configs:
        times = list(cron_times(c.cron_schedule, SINCE, AS_OF + dt.timedelta(days=62)))
        for at, after in zip(times, times[1:]):
            if at < AS_OF:
                found = sorted((r.created_at, r.id, r.status) for r in runs if r.spider_name == c.spider_id and at <= r.created_at < after)
                began, run, status = found[0] if found else (None, None, None)
                yield c.spider_id, at, run, status, (began - at).total_seconds() if found else None, not found


def test_missed_crawls(spark, root):
    configs = read_table(spark, root, "spider_configs").where("is_active").collect()
    expected = list(expected_crawls(configs, read_table(spark, root, "crawl_runs").collect()))
    assert same(rows(monitor.missed_crawls(spark, root)), expected) and expected


def test_cron_schedules(spark):
    schedules = ["*/20 1-5/2 * * *", "0 0 1,15 * 1", "5 4 * * 7", "0 12 * 4-6 5-7", "10/25 3 31 * *"]
    invalid = ["60 * * * *", "* * * *", "*/0 * * * *", "5-1 * * * *", "a * * * *", "0 0 30 2 *", "1, * * * *", ""]
    configs = spark.createDataFrame(
        [{"spider_id": str(i), "is_active": True, "cron_schedule": s} for i, s in enumerate(schedules + invalid)], SPIDER_CONFIGS
    )
    began = [(1, "0", SINCE + dt.timedelta(minutes=62, seconds=3)), (2, "0", SINCE + dt.timedelta(minutes=61)), (3, "1", AS_OF), (4, None, AS_OF), (5, "2", SINCE)]
    runs = spark.createDataFrame([{"id": i, "spider_name": s, "status": "completed", "created_at": at} for i, s, at in began], CRAWL_RUNS)
    got = rows(S.missed_crawls(configs, runs, SINCE.replace(tzinfo=UTC), AS_OF.replace(tzinfo=UTC)))
    assert same(got, expected_crawls(configs.collect()[: len(schedules)], runs.collect()))


def test_blocking_by_pace(spark, root):
    events = set(rows(read_table(spark, root, "crawl_events").where("kind in ('request', 'response')")))
    sent, first, pace, found = defaultdict(list), {}, {}, defaultdict(lambda: [0, 0, 0])
    for event, at, run, spider, kind, _, request, _ in sorted(events, key=lambda e: (e[1], e[0])):
        if kind == "request":
            sent[spider].append((at, event))
            if run is not None and request is not None:
                first.setdefault((run, request), (spider, event))
    for spider, requests in sent.items():
        for at, event in requests:
            pace[event] = sum(at - dt.timedelta(seconds=60) < other <= at for other, _ in requests)
            found[spider, pace[event]][0] += 1
    for _, _, run, _, kind, label, request, _ in events:
        if kind == "response" and (run, request) in first:
            spider, event = first[run, request]
            found[spider, pace[event]][1] += 1
            found[spider, pace[event]][2] += label in ("403", "429")
    expected = [(*key, n, answers, blocked, blocked / answers if answers else None) for key, (n, answers, blocked) in found.items()]
    assert same(rows(monitor.blocking_by_pace(spark, root)), expected)


def test_pace_tasks_stay_small(spark, monkeypatch):
    """A task's share of the events doesn't grow with the table, with or without run ids."""
    monkeypatch.setattr(S, "TASK_EVENTS", 500)
    for n in (2_000, 20_000):
        events = spark.range(n).selectExpr(
            "id as event_id", "timestamp_seconds(id) as ts", "if(id % 2 = 0, 1L, null) as run_id", "'s' as spider",
            "'request' as kind", "string(null) as label", "id as request_id", "0D as value",
        )
        assert S.answered_requests(events).groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 1_000
        assert [tuple(r) for r in S.blocking_by_pace(events).where("pace = 60").collect()] == [("s", 60, n - 59, 0, 0, None)]


def words_of(text):
    kept = (c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " " for c in text)
    return "".join(kept).lower().split()


def test_ranked_listings(spark, root):
    active = read_table(spark, root, "listings").where("is_active is null or is_active").collect()
    texts = [(r.dedup_hash, Counter(words_of(f"{r.title or ''} {r.description or ''}"))) for r in active]
    mean = sum(sum(words.values()) for _, words in texts) / len(texts)
    holders = Counter(word for _, words in texts for word in words)
    terms = {q.lower().strip() for r in read_table(spark, root, "spider_configs").collect() for q in r.search_queries if q is not None}
    got = defaultdict(list)
    for r in search.rank_listings(spark, root, k=50).orderBy("query", "rank").collect():
        got[r.query].append((r.dedup_hash, r.score))
    for term in terms:
        scored = []
        for key, words in texts:
            parts = [
                math.log(1 + (len(texts) - holders[w] + 0.5) / (holders[w] + 0.5)) * words[w] * 2.2
                / (words[w] + 1.2 * (0.25 + 0.75 * sum(words.values()) / mean)) for w in sorted(set(words_of(term))) if words[w]
            ]
            scored += [(-round(sum(parts), 6), key)] if parts else []
        best = sorted(scored)[:50]
        assert [key for key, _ in got[term]] == [key for _, key in best]
        assert [score for _, score in got[term]] == pytest.approx([-score for score, _ in best], abs=2e-6)
