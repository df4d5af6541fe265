"""Monitoring edge cases: the seven-day health window, latest runs,
histogram monotonicity and alert hold times."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from hirelake.operators import monitor as M
from hirelake.schemas import TABLES

AS_OF = dt.datetime(2024, 5, 1)


def runs(spark, rows):
    full = []
    for i, r in enumerate(rows):
        base = {"id": i + 1, "spider_name": "s", "status": "completed", "duration_seconds": Decimal("10.00"),
                "items_scraped": 5, "items_dropped": 0, "success_rate": None, "error_count": 0, "errors": "[]",
                "metadata_json": "{}", "completed_at": AS_OF - dt.timedelta(days=1), "created_at": AS_OF - dt.timedelta(days=1)}
        base.update(r)
        full.append(base)
    return spark.createDataFrame(full, TABLES["crawl_runs"])


def events(spark, rows):
    full = [
        {"event_id": i + 1, "ts": ts, "run_id": 1, "spider": sp, "kind": kind, "label": label, "request_id": None, "value": value}
        for i, (ts, sp, kind, label, value) in enumerate(rows)
    ]
    return spark.createDataFrame(full, TABLES["crawl_events"])


def test_health_window_excludes_running_and_boundary(spark):
    df = runs(spark, [
        {}, {"status": "running", "completed_at": None},
        {"completed_at": AS_OF - dt.timedelta(days=7)},
        {"status": "failed", "items_scraped": None, "completed_at": AS_OF + dt.timedelta(days=3)},
    ])
    row = M.health_summary(df, AS_OF.replace(tzinfo=dt.timezone.utc)).collect()[0]
    assert (row.total_runs, row.successful_runs, row.failed_runs, row.total_items_scraped) == (2, 1, 1, 5)
    assert row.avg_items_scraped == 5.0


def test_latest_run_only_among_twenty_newest(spark):
    base = AS_OF - dt.timedelta(days=30)
    rows = [{"spider_name": "old", "created_at": base}] + [
        {"spider_name": "busy", "created_at": base + dt.timedelta(hours=i + 1)} for i in range(20)
    ]
    cfg = spark.createDataFrame(
        [(s, True, "x", ["a", "b"], [], 1, 1, None, False, None, AS_OF) for s in ("old", "busy", "idle")],
        TABLES["spider_configs"],
    )
    got = {r.spider_id: (r.query_count, r.last_run_id) for r in M.latest_run_per_spider(cfg, runs(spark, rows)).collect()}
    assert got == {"old": (2, None), "busy": (2, 21), "idle": (2, None)}


def test_histogram_buckets_never_decrease(spark, sf01):
    from hirelake.sources.tables import read_table

    hist = M.duration_histograms(read_table(spark, sf01, "crawl_events")).collect()
    series = {}
    for r in hist:
        series.setdefault((r.metric, r.spider), []).append((r.le, r.bucket_count, r["count"]))
    for points in series.values():
        points.sort()
        counts = [c for _, c, _ in points]
        assert counts == sorted(counts)
        assert points[-1][0] == float("inf") and points[-1][1] == points[-1][2]


def test_error_alert_needs_three_consecutive_firing_windows(spark):
    t0 = dt.datetime(2024, 4, 1, 10, 0)
    # 40 errors in one minute keep the 5-minute rate above 0.1/s for 5 windows
    burst = [(t0 + dt.timedelta(seconds=i), "s", "error", "Timeout", None) for i in range(40)]
    rates = M.event_rates(events(spark, burst))
    alerts = M.error_rate_alerts(rates).collect()
    assert len(alerts) == 1
    assert alerts[0].started_at == t0 + dt.timedelta(minutes=1) + dt.timedelta(minutes=2)
    # 31 errors give a rate just above 0.1 as well; 30 do not fire at all
    assert M.error_rate_alerts(M.event_rates(events(spark, burst[:30]))).count() == 0


def test_downtime_needs_the_hold_and_ignores_gaps(spark):
    t0 = dt.datetime(2024, 4, 1, 10, 0)
    probes = [
        (t0, "s", "probe", "up", 0.0), (t0 + dt.timedelta(seconds=30), "s", "probe", "up", 0.0),
        (t0 + dt.timedelta(seconds=90), "s", "probe", "up", 1.0),
        (t0 + dt.timedelta(minutes=5), "s", "probe", "up", 0.0), (t0 + dt.timedelta(minutes=20), "s", "probe", "up", 0.0),
    ]
    got = [(r.first_down, r.last_down, r.probes) for r in M.downtime_alerts(events(spark, probes)).collect()]
    assert got == [(t0 + dt.timedelta(minutes=5), t0 + dt.timedelta(minutes=20), 2)]


def _quantile(points, q):
    """Plain-Python reading of one cumulative histogram series."""
    points = sorted(points)
    total = points[-1][1]
    rank = q * total
    prev_le, prev_count = None, 0
    finite = [le for le, _ in points if le != float("inf")]
    for le, count in points:
        if count >= rank:
            if le == float("inf"):
                return max(finite)
            if count == prev_count:
                return le
            lower = prev_le if prev_le is not None else min(0.0, le)
            return lower + (le - lower) * (rank - prev_count) / (count - prev_count)
        prev_le, prev_count = le, count
    return None


def test_latency_quantiles_match_plain_reading(spark, sf01):
    from hirelake.sources.tables import read_table

    events = read_table(spark, sf01, "crawl_events")
    hist = M.duration_histograms(events).collect()
    series = {}
    for r in hist:
        series.setdefault((r.metric, r.spider), []).append((r.le, r.bucket_count))
    got = {(r.metric, r.spider, r.quantile): r.value for r in M.latency_quantiles(events).collect()}
    assert len(got) == 3 * len(series)
    for (metric, spider), points in series.items():
        for q in (0.5, 0.95, 0.99):
            want = _quantile(points, q)
            assert abs(got[(metric, spider, q)] - want) < 1e-9, (metric, spider, q)


def test_jobs_keep_rows_with_null_keys(spark, data_dir):
    """The odd tables hold events without run id or label."""
    from hirelake.plans import monitor, streams

    root = f"{data_dir}/odd"
    assert monitor.requests_in_flight(spark, root).where("in_flight is null").count() == 0
    batch, stream = monitor.event_rates(spark, root), streams.stream_event_rates(spark, root).select(*monitor.event_rates(spark, root).columns)
    assert batch.where("label is null").count() > 0
    assert batch.exceptAll(stream).count() == 0 and stream.exceptAll(batch).count() == 0


def test_throughput_adds_up_to_the_counters(spark, sf01):
    from hirelake.plans import monitor

    hours = monitor.spider_throughput(spark, sf01)
    events = spark.read.parquet(f"{sf01}/crawl_events.parquet").dropDuplicates(["event_id"])
    totals = hours.groupBy().sum("items", "drops", "errors").first()
    wanted = [events.where(k).count() for k in ("kind = 'item'", "kind = 'drop'", "kind in ('error', 'download_error')")]
    assert list(totals) == wanted
    assert hours.groupBy("spider", "hour_start").count().where("count > 1").count() == 0
