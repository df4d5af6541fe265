"""Crawl health from the crawl-signal table: run rows, counters, latencies,
histograms, in-flight gauges, rates and alerts.

Signals are replayed at times (same ``event_id``, same row), so every job
starts from :func:`distinct_events`.  Hot runs and spiders are expected, so
grouping is done with hash aggregates that combine map-side, and windows are
keyed by run and hour, by series, or by per-day summaries, never by spider
over bulk rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COUNTER_KINDS = ["item", "drop", "request", "response", "error", "download_error"]
ERROR_KINDS = ["error", "download_error"]

# Histogram upper bounds in seconds (+Inf is added).
RESPONSE_BOUNDS = [0.1, 0.25, 0.5, 1.0, 2.5, 5.0, 10.0, 30.0]
ITEM_BOUNDS = [0.001, 0.005, 0.01, 0.05, 0.1, 0.5, 1.0]

DEFAULT_AS_OF = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event_id.  Replayed events are identical rows, so whole
    rows are collapsed: grouping on every column runs as a hash aggregate,
    where keeping the first of each column per event_id would need a sort
    aggregate over the whole event table."""
    return events.dropDuplicates()


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Exact difference in seconds, as a decimal."""
    later = F.col(later) if isinstance(later, str) else later
    earlier = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("decimal(20,0)") / F.lit(1_000_000)


def build_runs(events: DataFrame) -> DataFrame:
    """One run row per run_id with an opened event, from its signals."""
    ev = distinct_events(events).where(F.col("run_id").isNotNull())
    opened = F.col("kind") == "opened"
    closed = F.col("kind") == "closed"
    # Counts over every signal: a hash aggregate.  The ordered picks (first
    # opener, last closer) need struct orderings, so they run only over the
    # opened and closed signals, two or so per run.
    counts = ev.groupBy("run_id").agg(
        F.count_if(F.col("kind") == "item").alias("n_items"),
        F.count_if(F.col("kind") == "drop").alias("n_drops"),
        F.count_if(F.col("kind").isin(*ERROR_KINDS)).alias("n_errors"),
    )
    bounds = ev.where(opened | closed).groupBy("run_id").agg(
        F.min(F.when(opened, F.col("ts"))).alias("created_at"),
        F.min_by(F.col("spider"), F.when(opened, F.struct("ts", "event_id"))).alias("spider_name"),
        F.max(F.when(closed, F.col("ts"))).alias("completed_at"),
        F.max_by(F.col("value"), F.when(closed, F.struct("ts", "event_id"))).alias("exit_code"),
    ).where(F.col("created_at").isNotNull())
    runs = bounds.join(counts, "run_id", "left").fillna(0, ["n_items", "n_drops", "n_errors"])
    done = F.col("completed_at").isNotNull()
    scraped_plus_dropped = F.col("n_items") + F.col("n_drops")
    rate = F.round(
        F.col("n_items").cast("decimal(20,0)") * F.lit(100) / scraped_plus_dropped.cast("decimal(20,0)"), 2
    )
    return runs.select(
        F.col("run_id").alias("id"),
        "spider_name",
        F.when(~done, F.lit("running"))
        .when(F.col("exit_code") == 0, F.lit("completed"))
        .otherwise(F.lit("failed"))
        .alias("status"),
        F.when(done, F.round(seconds_between("completed_at", "created_at"), 2)).cast("decimal(10,2)").alias(
            "duration_seconds"
        ),
        F.when(done, F.col("n_items")).cast("int").alias("items_scraped"),
        F.when(done, F.col("n_drops")).cast("int").alias("items_dropped"),
        F.when(done & (scraped_plus_dropped > 0), rate).cast("decimal(5,2)").alias("success_rate"),
        F.when(done, F.col("n_errors")).cast("int").alias("error_count"),
        "completed_at",
        "created_at",
    )


def health_summary(runs: DataFrame, as_of: dt.datetime | None = None, days: int = 7) -> DataFrame:
    """Per spider run health over runs completed strictly after
    ``as_of - days`` (no upper bound); running rows are excluded."""
    as_of = as_of or DEFAULT_AS_OF
    since = as_of - dt.timedelta(days=days)
    recent = runs.where(
        F.col("completed_at").isNotNull()
        & (F.col("completed_at") > F.lit(since))
        & (F.col("status") != "running")
    )
    return recent.groupBy("spider_name").agg(
        F.count(F.lit(1)).alias("total_runs"),
        F.count_if(F.col("status") == "completed").alias("successful_runs"),
        F.count_if(F.col("status") == "failed").alias("failed_runs"),
        F.round(F.avg("success_rate"), 2).cast("double").alias("avg_success_rate"),
        F.round(F.avg("duration_seconds"), 2).cast("double").alias("avg_duration"),
        F.round(F.avg("items_scraped"), 0).cast("double").alias("avg_items_scraped"),
        F.max("created_at").alias("last_run_at"),
        F.sum("items_scraped").cast("bigint").alias("total_items_scraped"),
    )


def merge_runs(stored: DataFrame, derived: DataFrame) -> DataFrame:
    """Stored run rows, with those rebuilt from signals replaced."""
    keep = stored.join(derived.select("id"), "id", "left_anti")
    return keep.unionByName(derived, allowMissingColumns=True)


def event_counters(events: DataFrame) -> DataFrame:
    """Counter totals per (spider, kind, label)."""
    ev = distinct_events(events).where(F.col("kind").isin(*COUNTER_KINDS))
    return ev.groupBy("spider", "kind", "label").agg(F.count(F.lit(1)).alias("count"))


def request_latencies(events: DataFrame) -> DataFrame:
    """Each response paired with its (earliest) request on (run_id, request_id)."""
    ev = distinct_events(events)
    requests = (
        ev.where((F.col("kind") == "request") & F.col("request_id").isNotNull())
        .groupBy("run_id", "request_id")
        .agg(F.min("ts").alias("requested_at"))
    )
    responses = ev.where(F.col("kind") == "response").select(
        "event_id", "run_id", "request_id", "spider", F.col("label").alias("status"), "ts"
    )
    paired = responses.join(requests, ["run_id", "request_id"], "inner")
    return paired.select(
        "event_id", "run_id", "request_id", "spider", "status",
        ((F.unix_micros("ts") - F.unix_micros("requested_at")) / F.lit(1e6)).alias("latency_seconds"),
    )


def _histogram(obs: DataFrame, metric: str, bounds: list[float]) -> DataFrame:
    les = [*bounds, float("inf")]
    aggs = [F.count_if(F.col("x") <= F.lit(b)).alias(f"b{i}") for i, b in enumerate(les)]
    per_spider = obs.where(F.col("x").isNotNull()).groupBy("spider").agg(
        F.count("x").alias("count"), F.sum("x").alias("sum"), *aggs
    )
    stacked = F.explode(
        F.array(*[F.struct(F.lit(b).cast("double").alias("le"), F.col(f"b{i}").alias("bucket_count"))
                  for i, b in enumerate(les)])
    ).alias("bucket")
    return per_spider.select(F.lit(metric).alias("metric"), "spider", "count", "sum", stacked).select(
        "metric", "spider", "bucket.le", "bucket.bucket_count", "count", "sum"
    )


def duration_histograms(events: DataFrame) -> DataFrame:
    """Cumulative histograms of response latency and item processing time."""
    latency = request_latencies(events).select("spider", F.col("latency_seconds").alias("x"))
    items = distinct_events(events).where(F.col("kind") == "item").select("spider", F.col("value").alias("x"))
    return _histogram(latency, "response_latency_seconds", RESPONSE_BOUNDS).unionByName(
        _histogram(items, "item_processing_seconds", ITEM_BOUNDS)
    )


DEFAULT_QUANTILES = [0.5, 0.95, 0.99]


def histogram_quantiles(hist: DataFrame, quantiles: list[float] | None = None) -> DataFrame:
    """Quantiles per ``(metric, spider)`` read from cumulative histogram rows
    (``le``, ``bucket_count``, ``count``), interpolated linearly inside the
    bucket that holds the rank ``q * count``; the first bucket starts at 0
    (or at its bound when that is not positive), and a rank in the ``+Inf``
    bucket gives the largest finite bound.  The input has a handful of rows
    per series, so the per-series window is small whatever the event volume.
    """
    qs = F.array(*[F.lit(float(q)) for q in (quantiles or DEFAULT_QUANTILES)])
    w = Window.partitionBy("metric", "spider").orderBy("le")
    buckets = hist.withColumns(
        {
            "prev_le": F.lag("le").over(w),
            "prev_count": F.coalesce(F.lag("bucket_count").over(w), F.lit(0)),
            "top_finite": F.max(F.when(F.col("le") < F.lit(float("inf")), F.col("le"))).over(
                Window.partitionBy("metric", "spider")
            ),
        }
    ).where(F.col("count") > 0)
    ranked = buckets.select("*", F.explode(qs).alias("quantile")).withColumn(
        "rank", F.col("quantile") * F.col("count")
    )
    holding = ranked.where(F.col("bucket_count") >= F.col("rank"))
    first = holding.groupBy("metric", "spider", "quantile").agg(
        F.min_by(F.struct("le", "prev_le", "prev_count", "bucket_count", "rank", "top_finite"), F.col("le")).alias("b")
    )
    lower = F.coalesce(F.col("b.prev_le"), F.least(F.lit(0.0), F.col("b.le")))
    width = F.col("b.bucket_count") - F.col("b.prev_count")
    inside = lower + (F.col("b.le") - lower) * (F.col("b.rank") - F.col("b.prev_count")) / width
    value = (
        F.when(F.col("b.le") == F.lit(float("inf")), F.col("b.top_finite"))
        .when(width == 0, F.col("b.le"))
        .otherwise(inside)
    )
    return first.select("metric", "spider", "quantile", value.alias("value"))


def latency_quantiles(events: DataFrame, quantiles: list[float] | None = None) -> DataFrame:
    """p50, p95 and p99 of response latency and item processing time per
    spider, read from the cumulative histograms."""
    return histogram_quantiles(duration_histograms(events), quantiles)


def active_spiders(events: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Spiders whose latest opened/closed event at ``as_of`` is an open."""
    as_of = as_of or DEFAULT_AS_OF
    ev = events.where(F.col("kind").isin("opened", "closed") & (F.col("ts") <= F.lit(as_of)))
    is_closed = (F.col("kind") == "closed").cast("int")
    latest = ev.groupBy("spider").agg(F.max(F.struct(F.col("ts"), is_closed.alias("closed"))).alias("last"))
    total = latest.agg(F.coalesce(F.sum(1 - F.col("last.closed")), F.lit(0)).cast("bigint").alias("active"))
    return total.select(F.lit(as_of).cast("timestamp").alias("as_of"), "active")


def requests_in_flight(events: DataFrame) -> DataFrame:
    """Requests in flight per (spider, run_id) after each request, response or
    closed event: +1, -1, reset to 0.

    A run can hold a large share of all signals, so the running sum is done
    in hour chunks: a window per (run, hour) and a carry per chunk computed
    over the small chunk summary.
    """
    ev = distinct_events(events).where(F.col("kind").isin("request", "response", "closed")).select(
        "event_id", "spider", "run_id", "ts", "kind",
        F.when(F.col("kind") == "request", 1).when(F.col("kind") == "response", -1).otherwise(0).alias("d"),
        (F.col("kind") == "closed").cast("int").alias("reset"),
        F.date_trunc("hour", "ts").alias("chunk"),
    )
    key = ["spider", "run_id", "chunk"]
    w = Window.partitionBy(*key).orderBy("ts", "event_id")
    ev = ev.withColumn("resets", F.sum("reset").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    seg = Window.partitionBy(*key, "resets").orderBy("ts", "event_id").rowsBetween(Window.unboundedPreceding, 0)
    ev = ev.withColumn("local", F.sum("d").over(seg))
    # Per chunk: total change, whether it resets, and the change after its last reset.
    chunks = ev.groupBy(*key).agg(
        F.sum("d").alias("total"),
        F.max("resets").alias("n_resets"),
        F.max_by("local", F.struct("ts", "event_id")).alias("tail"),
    )
    cw = Window.partitionBy("spider", "run_id").orderBy("chunk")
    chunks = chunks.withColumn("contrib", F.when(F.col("n_resets") > 0, F.col("tail")).otherwise(F.col("total")))
    chunks = chunks.withColumn(
        "grp", F.sum((F.col("n_resets") > 0).cast("int")).over(cw.rowsBetween(Window.unboundedPreceding, 0))
    )
    gw = Window.partitionBy("spider", "run_id", "grp").orderBy("chunk").rowsBetween(Window.unboundedPreceding, 0)
    chunks = chunks.withColumn("carry_out", F.sum("contrib").over(gw))
    chunks = chunks.withColumn("carry_in", F.coalesce(F.lag("carry_out").over(cw), F.lit(0))).select(
        *key, "carry_in"
    )
    # Null-safe: signals without a run id form a series of their own per spider.
    carried = chunks.select(*[F.col(k).alias(f"_{k}") for k in key], "carry_in")
    same = [ev[k].eqNullSafe(carried[f"_{k}"]) for k in key]
    out = ev.join(carried, same[0] & same[1] & same[2], "left")
    level = F.when(F.col("resets") == 0, F.col("carry_in")).otherwise(F.lit(0)) + F.col("local")
    return out.select("event_id", "spider", "run_id", "ts", level.cast("bigint").alias("in_flight"))


def recent_runs(runs: DataFrame, limit: int = 50) -> DataFrame:
    order = [F.col("created_at").desc(), F.col("id").desc()]
    top = runs.orderBy(*order).limit(limit)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "id", "spider_name", "status", "created_at", "completed_at"
    )


def open_alerts(alerts: DataFrame, limit: int = 100) -> DataFrame:
    order = [F.col("created_at").desc(), F.col("id").desc()]
    top = alerts.where(F.col("resolved") == F.lit(False)).orderBy(*order).limit(limit)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "id", "spider_name", "severity", "message", "created_at"
    )


def latest_run_per_spider(configs: DataFrame, runs: DataFrame, lookback: int | None = 20) -> DataFrame:
    """Each config with its newest run among the ``lookback`` newest runs
    overall (all runs when ``lookback`` is None), and its query count."""
    pool = runs
    if lookback is not None:
        pool = runs.orderBy(F.col("created_at").desc(), F.col("id").desc()).limit(lookback)
    newest = pool.groupBy("spider_name").agg(
        F.max_by(F.struct("id", "status", "created_at"), F.struct("created_at", "id")).alias("r")
    )
    joined = configs.join(newest, configs.spider_id == newest.spider_name, "left")
    return joined.select(
        "spider_id",
        F.size("search_queries").cast("int").alias("query_count"),
        F.col("r.id").alias("last_run_id"),
        F.col("r.status").alias("last_status"),
        F.col("r.created_at").alias("last_run_at"),
    )


def spider_throughput(events: DataFrame) -> DataFrame:
    """Items, drops and errors per spider and clock hour; hours without any
    give no row."""
    ev = distinct_events(events).where(F.col("kind").isin("item", "drop", *ERROR_KINDS))
    return ev.groupBy("spider", F.date_trunc("hour", "ts").alias("hour_start")).agg(
        F.count_if(F.col("kind") == "item").alias("items"),
        F.count_if(F.col("kind") == "drop").alias("drops"),
        F.count_if(F.col("kind").isin(*ERROR_KINDS)).alias("errors"),
    )


def event_rates(events: DataFrame, window: str = "5 minutes", slide: str = "1 minute",
                window_seconds: int = 300) -> DataFrame:
    """Items per second by (spider, source) and errors per second by
    (spider, type), over sliding windows aligned to the epoch."""
    ev = distinct_events(events)
    return rates_of(ev, window, slide, window_seconds)


def rates_of(ev: DataFrame, window: str, slide: str, window_seconds: int) -> DataFrame:
    series = ev.where(F.col("kind").isin("item", *ERROR_KINDS)).select(
        F.when(F.col("kind") == "item", F.lit("items")).otherwise(F.lit("errors")).alias("metric"),
        "spider", "label", "ts",
    )
    counted = series.groupBy("metric", "spider", "label", F.window("ts", window, slide).alias("w")).agg(
        F.count(F.lit(1)).alias("count")
    )
    return counted.select(
        "metric", "spider", "label",
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "count", (F.col("count") / F.lit(float(window_seconds))).alias("rate"),
    )


def _islands(df: DataFrame, keys: list[str], t: str, step_seconds: int) -> DataFrame:
    """Label runs of evaluations exactly one step apart per key."""
    w = Window.partitionBy(*keys).orderBy(t)
    return df.withColumn(
        "island", F.unix_seconds(F.col(t)) - F.row_number().over(w) * F.lit(step_seconds)
    )


def error_rate_alerts(rates: DataFrame, threshold: float = 0.1, hold_seconds: int = 120,
                      slide_seconds: int = 60) -> DataFrame:
    """Warnings for error series above ``threshold`` for at least the hold
    time: a run of consecutive firing evaluations spanning ``hold``."""
    firing = rates.where((F.col("metric") == "errors") & (F.col("rate") > F.lit(threshold))).select(
        "spider", "label", "window_end", "rate"
    )
    runs = _islands(firing, ["spider", "label"], "window_end", slide_seconds).groupBy(
        "spider", "label", "island"
    ).agg(
        F.min("window_end").alias("first_at"), F.max("window_end").alias("last_at"),
        F.max("rate").alias("peak_rate"), F.count(F.lit(1)).alias("n"),
    )
    needed = hold_seconds // slide_seconds + 1
    return runs.where(F.col("n") >= needed).select(
        "spider", "label",
        (F.col("first_at") + F.make_dt_interval(secs=F.lit(hold_seconds))).alias("started_at"),
        "last_at", "peak_rate", F.lit("warning").alias("severity"),
    )


def down_streaks(events: DataFrame, hold_seconds: int = 60) -> DataFrame:
    """Runs of consecutive down probes spanning at least the hold time, and whether
    a probe that found the spider up has ``ended`` them.  Probes are liveness samples,
    bounded by time and spider count rather than by crawl volume, so they are
    windowed per spider."""
    probes = distinct_events(events).where(F.col("kind") == "probe").select("spider", "ts", "event_id", "value")
    spider = Window.partitionBy("spider")
    before = spider.orderBy("ts", "event_id").rowsBetween(Window.unboundedPreceding, 0)
    down = F.col("value") == 0
    probes = probes.withColumn("ups", F.sum(F.when(down, 0).otherwise(1)).over(before))
    probes = probes.withColumn("ended", F.col("ups") < F.max("ups").over(spider))
    streaks = probes.where(down).groupBy("spider", "ups", "ended").agg(
        F.min("ts").alias("first_down"), F.max("ts").alias("last_down"), F.count(F.lit(1)).alias("probes")
    )
    long_enough = (F.unix_micros("last_down") - F.unix_micros("first_down")) >= F.lit(hold_seconds * 1_000_000)
    return streaks.where(long_enough).select(
        "spider", "first_down", "last_down",
        (F.col("first_down") + F.make_dt_interval(secs=F.lit(hold_seconds))).alias("started_at"),
        "probes", F.lit("critical").alias("severity"), "ended",
    )


def downtime_alerts(events: DataFrame, hold_seconds: int = 60) -> DataFrame:
    """Critical alerts for runs of consecutive down probes spanning at least the hold time."""
    return down_streaks(events, hold_seconds).drop("ended")


ERROR_RATE_MESSAGE = "High scraping error rate detected"
DOWNTIME_MESSAGE = "Scraper instance is down"


def current_alerts(events: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Error-rate and downtime alerts as known at ``as_of``, in the columns of stored
    alerts (with ``label`` for the error type), and whether their cause has ended."""
    known = events.where(F.col("ts") < F.lit(as_of))
    rates = event_rates(known).where(F.col("window_end") <= F.lit(as_of))
    errors = error_rate_alerts(rates).select(
        F.col("spider").alias("spider_name"), "severity", F.lit(ERROR_RATE_MESSAGE).alias("message"), "label",
        (F.col("last_at") < F.lit(as_of)).alias("resolved"), F.col("started_at").alias("created_at"),
    )
    down = down_streaks(known).select(
        F.col("spider").alias("spider_name"), "severity", F.lit(DOWNTIME_MESSAGE).alias("message"),
        F.lit(None).cast("string").alias("label"), F.col("ended").alias("resolved"), F.col("started_at").alias("created_at"),
    )
    return errors.unionByName(down)


def track_alerts(stored: DataFrame, alerts: DataFrame) -> DataFrame:
    """The next table of alerts: stored rows, resolved or reopened as ``alerts`` say,
    and each alert not stored yet under a new id.

    An alert is stored already if spider, message, start and error type are equal.
    Stored rows that match no alert stay as they are."""
    label = F.get_json_object("metadata", "$.label")
    same = ["spider_name", "message", "created_at", "label"]
    old, new = stored.withColumn("label", label).alias("old"), alerts.alias("new")
    equal = F.lit(True)
    for c in same:
        equal = equal & F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))
    kept = old.join(new, equal, "left").select(
        *[F.coalesce("new.resolved", "old.resolved").alias(c) if c == "resolved" else F.col(f"old.{c}") for c in stored.columns]
    )
    highest = stored.agg(F.max("id")).first()[0] or 0
    added = new.join(old, equal, "left_anti").withColumns({
        "id": F.monotonically_increasing_id() + F.lit(highest + 1),
        "metadata": F.to_json(F.struct("label"), {"ignoreNullFields": "false"}),
    })
    return kept.unionByName(added.select(*stored.columns))
