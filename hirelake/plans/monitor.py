"""Crawl-health jobs over crawl_events, crawl_runs, crawl_alerts and the
spider configs.  Each takes ``(spark, root)`` and returns a DataFrame."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession


from hirelake.operators import monitor as M
from hirelake.operators import schedule as S
from hirelake.session import new_run_dir, written
from hirelake.sources.tables import load_written, read_table, write_table

SCHEDULE_SINCE = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "crawl_events")


def build_runs(spark: SparkSession, root: str) -> DataFrame:
    return M.build_runs(_events(spark, root))


def health_summary(spark: SparkSession, root: str, as_of: dt.datetime | None = None, days: int = 7) -> DataFrame:
    return M.health_summary(read_table(spark, root, "crawl_runs"), as_of, days)


def crawl_health_report(spark: SparkSession, root: str, as_of: dt.datetime | None = None,
                        days: int = 7) -> DataFrame:
    """Events to run rows (replacing stored rows of the same id), written as
    the runs table; then the seven-day summary, written beside it."""
    runs = M.merge_runs(read_table(spark, root, "crawl_runs"), M.build_runs(_events(spark, root)))
    out = new_run_dir(spark, "crawl_health_report")
    path = write_table(runs, out, "crawl_runs")
    summary = M.health_summary(load_written(spark, path, "crawl_runs"), as_of, days)
    summary.write.parquet(f"{out}/health_summary")
    return spark.read.parquet(f"{out}/health_summary")


def event_counters(spark: SparkSession, root: str) -> DataFrame:
    return M.event_counters(_events(spark, root))


def request_latencies(spark: SparkSession, root: str) -> DataFrame:
    return M.request_latencies(_events(spark, root))


def duration_histograms(spark: SparkSession, root: str) -> DataFrame:
    return M.duration_histograms(_events(spark, root))


def spider_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Hourly items, drops and errors per spider, for planning crawl schedules."""
    return M.spider_throughput(_events(spark, root))


def latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """p50, p95 and p99 response latency and item processing time per spider."""
    return M.latency_quantiles(_events(spark, root))


def active_spiders(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    return M.active_spiders(_events(spark, root), as_of)


def requests_in_flight(spark: SparkSession, root: str) -> DataFrame:
    return M.requests_in_flight(_events(spark, root))


def recent_runs(spark: SparkSession, root: str, limit: int = 50) -> DataFrame:
    return M.recent_runs(read_table(spark, root, "crawl_runs"), limit)


def open_alerts(spark: SparkSession, root: str, limit: int = 100) -> DataFrame:
    return M.open_alerts(read_table(spark, root, "crawl_alerts"), limit)


def latest_run_per_spider(spark: SparkSession, root: str, lookback: int | None = 20) -> DataFrame:
    return M.latest_run_per_spider(
        read_table(spark, root, "spider_configs"), read_table(spark, root, "crawl_runs"), lookback
    )


def event_rates(spark: SparkSession, root: str) -> DataFrame:
    return M.event_rates(_events(spark, root))


def error_rate_alerts(spark: SparkSession, root: str, threshold: float = 0.1) -> DataFrame:
    """Warnings from the error-rate series, written to an alerts folder."""
    alerts = M.error_rate_alerts(M.event_rates(_events(spark, root)), threshold)
    out = new_run_dir(spark, "error_rate_alerts")
    alerts.write.parquet(f"{out}/alerts")
    return spark.read.parquet(f"{out}/alerts")


def downtime_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Critical alerts from liveness probes, written to an alerts folder."""
    alerts = M.downtime_alerts(_events(spark, root))
    out = new_run_dir(spark, "downtime_alerts")
    alerts.write.parquet(f"{out}/alerts")
    return spark.read.parquet(f"{out}/alerts")


def track_alerts(spark: SparkSession, root: str, as_of: dt.datetime = M.DEFAULT_AS_OF) -> DataFrame:
    """The next crawl_alerts table: new alerts are added once, and those whose cause
    has ended are resolved."""
    alerts = written(M.current_alerts(_events(spark, root), as_of), f"{new_run_dir(spark, 'track_alerts')}/current")
    merged = M.track_alerts(read_table(spark, root, "crawl_alerts"), alerts)
    return load_written(spark, write_table(merged, new_run_dir(spark, "track_alerts"), "crawl_alerts"), "crawl_alerts")


def missed_crawls(spark: SparkSession, root: str, since: dt.datetime = SCHEDULE_SINCE,
                  as_of: dt.datetime = M.DEFAULT_AS_OF) -> DataFrame:
    """Scheduled crawls that never started, began late or failed."""
    return S.missed_crawls(read_table(spark, root, "spider_configs"), read_table(spark, root, "crawl_runs"), since, as_of)


def blocking_by_pace(spark: SparkSession, root: str) -> DataFrame:
    """How often sites block each spider at each request pace, for choosing download
    delays and concurrency."""
    return S.blocking_by_pace(_events(spark, root))


# DuckDB statements of some of the jobs above, over the stored tables
# registered as views under their names; tests compare the jobs with them.
EVENT_COUNTERS_SQL = """
WITH e AS (SELECT DISTINCT * FROM crawl_events)
SELECT spider, kind, label, count(*) AS count FROM e
WHERE kind IN ('item', 'drop', 'request', 'response', 'error', 'download_error')
GROUP BY spider, kind, label
"""

HEALTH_SUMMARY_SQL = """
SELECT spider_name,
       count(*) AS total_runs,
       count(*) FILTER (WHERE status = 'completed') AS successful_runs,
       count(*) FILTER (WHERE status = 'failed') AS failed_runs,
       round(avg(success_rate)::DOUBLE, 2) AS avg_success_rate,
       round(avg(duration_seconds)::DOUBLE, 2) AS avg_duration,
       round(avg(items_scraped)::DOUBLE, 0) AS avg_items_scraped,
       max(created_at) AS last_run_at,
       sum(items_scraped)::BIGINT AS total_items_scraped
FROM crawl_runs
WHERE completed_at IS NOT NULL AND completed_at > TIMESTAMPTZ '2024-04-24 00:00:00+00' AND status <> 'running'
GROUP BY spider_name
"""

RECENT_RUNS_SQL = """
SELECT row_number() OVER (ORDER BY created_at DESC, id DESC)::INTEGER AS rank,
       id, spider_name, status, created_at, completed_at
FROM crawl_runs ORDER BY created_at DESC, id DESC LIMIT 50
"""

OPEN_ALERTS_SQL = """
SELECT row_number() OVER (ORDER BY created_at DESC, id DESC)::INTEGER AS rank,
       id, spider_name, severity, message, created_at
FROM crawl_alerts WHERE resolved = false ORDER BY created_at DESC, id DESC LIMIT 100
"""

REQUEST_LATENCIES_SQL = """
WITH e AS (SELECT DISTINCT * FROM crawl_events),
r AS (SELECT run_id, request_id, min(ts) AS t FROM e
      WHERE kind = 'request' AND request_id IS NOT NULL GROUP BY run_id, request_id)
SELECT s.event_id, s.run_id, s.request_id, s.spider, s.label AS status,
       (epoch_us(s.ts) - epoch_us(r.t)) / 1e6 AS latency_seconds
FROM e s JOIN r ON s.run_id = r.run_id AND s.request_id = r.request_id
WHERE s.kind = 'response'
"""

BUILD_RUNS_SQL = """
WITH e AS (SELECT DISTINCT * FROM crawl_events),
o AS (SELECT run_id, min(ts) AS created_at FROM e WHERE kind='opened' AND run_id IS NOT NULL GROUP BY run_id),
os AS (SELECT o.run_id, o.created_at, min(e.spider) AS spider_name FROM o JOIN e ON e.run_id=o.run_id AND e.kind='opened' AND e.ts=o.created_at GROUP BY ALL),
c AS (SELECT run_id, max(ts) AS completed_at FROM e WHERE kind='closed' GROUP BY run_id),
cv AS (SELECT c.run_id, c.completed_at, min(e.value) AS v FROM c JOIN e ON e.run_id=c.run_id AND e.kind='closed' AND e.ts=c.completed_at GROUP BY ALL),
cnt AS (SELECT run_id, count(*) FILTER (WHERE kind='item') AS it, count(*) FILTER (WHERE kind='drop') AS dr,
        count(*) FILTER (WHERE kind IN ('error','download_error')) AS er FROM e GROUP BY run_id)
SELECT os.run_id AS id, spider_name,
  CASE WHEN cv.run_id IS NULL THEN 'running' WHEN cv.v = 0 THEN 'completed' ELSE 'failed' END AS status,
  CASE WHEN cv.run_id IS NOT NULL THEN round((epoch_us(completed_at) - epoch_us(created_at)) / 1e6, 2) END AS duration_seconds,
  CASE WHEN cv.run_id IS NOT NULL THEN coalesce(it,0) END AS items_scraped,
  CASE WHEN cv.run_id IS NOT NULL THEN coalesce(dr,0) END AS items_dropped,
  CASE WHEN cv.run_id IS NOT NULL AND coalesce(it,0)+coalesce(dr,0) > 0 THEN round(100.0 * it / (it + dr), 2) END AS success_rate,
  CASE WHEN cv.run_id IS NOT NULL THEN coalesce(er,0) END AS error_count,
  completed_at, created_at
FROM os LEFT JOIN cv USING (run_id) LEFT JOIN cnt USING (run_id)
"""

EVENT_RATES_SQL = """
WITH e AS (SELECT DISTINCT * FROM crawl_events),
s AS (SELECT 'items' AS metric, spider, label, ts FROM e WHERE kind='item'
      UNION ALL SELECT 'errors', spider, label, ts FROM e WHERE kind IN ('error','download_error')),
w AS (SELECT metric, spider, label, to_timestamp((floor(epoch(ts)/60) - k) * 60) AS window_start FROM s, range(0,5) t(k))
SELECT metric, spider, label, window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS count, count(*)/300.0 AS rate
FROM w GROUP BY ALL
"""

DURATION_HISTOGRAMS_SQL = """
WITH e AS (SELECT DISTINCT * FROM crawl_events),
req AS (SELECT request_id, spider, min(ts) AS ts FROM e WHERE kind='request' GROUP BY ALL),
obs AS (
  SELECT 'response_latency_seconds' AS metric, r.spider, epoch_us(r.ts)/1e6 - epoch_us(q.ts)/1e6 AS v
  FROM e r JOIN req q ON r.request_id = q.request_id AND r.spider=q.spider WHERE r.kind='response'
  UNION ALL SELECT 'item_processing_seconds', spider, value FROM e WHERE kind='item' AND value IS NOT NULL),
b AS (SELECT 'response_latency_seconds' AS metric, unnest([0.1,0.25,0.5,1,2.5,5,10,30,'inf'::double]) AS le
      UNION ALL SELECT 'item_processing_seconds', unnest([0.001,0.005,0.01,0.05,0.1,0.5,1,'inf'::double]))
SELECT o.metric, o.spider, b.le, count(*) FILTER (WHERE o.v <= b.le) AS bucket_count, count(*) AS count, sum(o.v) AS sum
FROM obs o JOIN b ON o.metric=b.metric GROUP BY ALL
"""

REQUESTS_IN_FLIGHT_SQL = """
WITH e AS (SELECT DISTINCT * FROM crawl_events),
x AS (SELECT *, CASE kind WHEN 'request' THEN 1 WHEN 'response' THEN -1 ELSE 0 END AS d,
  sum(CASE WHEN kind='closed' THEN 1 ELSE 0 END) OVER (PARTITION BY spider, run_id ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS epoch
  FROM e)
SELECT event_id, spider, run_id, ts,
  (sum(d) OVER (PARTITION BY spider, run_id, epoch ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING))::BIGINT AS in_flight
FROM x WHERE kind IN ('request','response','closed')
"""

LATEST_RUN_PER_SPIDER_SQL = """
WITH r AS (SELECT * FROM crawl_runs ORDER BY created_at DESC, id DESC LIMIT 20),
ranked AS (SELECT *, row_number() OVER (PARTITION BY spider_name ORDER BY created_at DESC, id DESC) AS rn FROM r)
SELECT c.spider_id, len(c.search_queries) AS query_count, r.id AS last_run_id, r.status AS last_status, r.created_at AS last_run_at
FROM spider_configs c LEFT JOIN ranked r ON r.spider_name = c.spider_id AND r.rn = 1
"""

ACTIVE_SPIDERS_SQL = """
WITH e AS (SELECT DISTINCT * FROM crawl_events WHERE kind IN ('opened','closed') AND ts <= TIMESTAMPTZ '2024-05-01 00:00:00+00'),
l AS (SELECT spider, kind, row_number() OVER (PARTITION BY spider ORDER BY ts DESC, CASE kind WHEN 'closed' THEN 0 ELSE 1 END) AS rn FROM e)
SELECT TIMESTAMPTZ '2024-05-01 00:00:00+00' AS as_of, coalesce(sum(CASE WHEN kind='opened' THEN 1 ELSE 0 END), 0)::BIGINT AS active FROM l WHERE rn=1
"""

ERROR_RATE_ALERTS_SQL = """
WITH e AS (SELECT DISTINCT * FROM crawl_events),
s AS (SELECT spider, label, ts FROM e WHERE kind IN ('error','download_error')),
w AS (SELECT spider, label, to_timestamp((floor(epoch(ts)/60) - k) * 60) AS window_start FROM s, range(0,5) t(k)),
r AS (SELECT spider, label, window_start + INTERVAL 5 MINUTE AS window_end, count(*)/300.0 AS rate FROM w GROUP BY ALL),
f AS (SELECT * FROM r WHERE rate > 0.1),
g AS (SELECT *, epoch(window_end) - 60 * row_number() OVER (PARTITION BY spider, label ORDER BY window_end) AS island FROM f)
SELECT spider, label, min(window_end) + INTERVAL 2 MINUTE AS started_at, max(window_end) AS last_at, max(rate) AS peak_rate, 'warning' AS severity
FROM g GROUP BY spider, label, island HAVING count(*) >= 3
"""

DOWNTIME_ALERTS_SQL = """
WITH p AS (SELECT DISTINCT * FROM crawl_events WHERE kind = 'probe'),
u AS (SELECT *, sum(CASE WHEN value = 0 THEN 0 ELSE 1 END) OVER (PARTITION BY spider ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS ups FROM p),
s AS (SELECT spider, min(ts) AS first_down, max(ts) AS last_down, count(*) AS probes FROM u WHERE value = 0 GROUP BY spider, ups)
SELECT spider, first_down, last_down, first_down + INTERVAL 1 MINUTE AS started_at, probes, 'critical' AS severity
FROM s WHERE last_down - first_down >= INTERVAL 1 MINUTE
"""

CRAWL_HEALTH_REPORT_SQL = """
WITH e AS (SELECT DISTINCT * FROM crawl_events),
o AS (SELECT run_id, min(ts) AS created_at FROM e WHERE kind='opened' AND run_id IS NOT NULL GROUP BY run_id),
os AS (SELECT o.run_id, o.created_at, min(e.spider) AS spider_name FROM o JOIN e ON e.run_id=o.run_id AND e.kind='opened' AND e.ts=o.created_at GROUP BY ALL),
c AS (SELECT run_id, max(ts) AS completed_at FROM e WHERE kind='closed' GROUP BY run_id),
cv AS (SELECT c.run_id, c.completed_at, min(e.value) AS v FROM c JOIN e ON e.run_id=c.run_id AND e.kind='closed' AND e.ts=c.completed_at GROUP BY ALL),
cnt AS (SELECT run_id, count(*) FILTER (WHERE kind='item') AS it, count(*) FILTER (WHERE kind='drop') AS dr,
        count(*) FILTER (WHERE kind IN ('error','download_error')) AS er FROM e GROUP BY run_id),
derived AS (SELECT os.run_id AS id, spider_name,
  CASE WHEN cv.run_id IS NULL THEN 'running' WHEN cv.v = 0 THEN 'completed' ELSE 'failed' END AS status,
  CASE WHEN cv.run_id IS NOT NULL THEN round((epoch_us(completed_at) - epoch_us(created_at)) / 1e6, 2) END AS duration_seconds,
  CASE WHEN cv.run_id IS NOT NULL THEN coalesce(it,0) END AS items_scraped,
  CASE WHEN cv.run_id IS NOT NULL THEN coalesce(dr,0) END AS items_dropped,
  CASE WHEN cv.run_id IS NOT NULL AND coalesce(it,0)+coalesce(dr,0) > 0 THEN round(100.0 * it / (it + dr), 2) END AS success_rate,
  CASE WHEN cv.run_id IS NOT NULL THEN coalesce(er,0) END AS error_count,
  completed_at, created_at
FROM os LEFT JOIN cv USING (run_id) LEFT JOIN cnt USING (run_id)),
runs AS (
  SELECT id, spider_name, status, duration_seconds, items_scraped, success_rate, completed_at, created_at FROM derived
  UNION ALL
  SELECT id, spider_name, status, duration_seconds, items_scraped, success_rate, completed_at, created_at FROM crawl_runs
  WHERE id NOT IN (SELECT id FROM derived))
SELECT spider_name, count(*) AS total_runs, count(*) FILTER (WHERE status = 'completed') AS successful_runs,
  count(*) FILTER (WHERE status = 'failed') AS failed_runs, round(avg(success_rate::double), 2) AS avg_success_rate,
  round(avg(duration_seconds::double), 2) AS avg_duration, round(avg(items_scraped::double), 0) AS avg_items_scraped,
  max(created_at) AS last_run_at, sum(items_scraped)::bigint AS total_items_scraped
FROM runs
WHERE status <> 'running' AND completed_at IS NOT NULL AND completed_at > TIMESTAMPTZ '2024-05-01 00:00:00+00' - INTERVAL 7 DAY
GROUP BY spider_name
"""
