"""Crawls against their schedule, and blocking against the pace of requests."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.operators.monitor import distinct_events

# The five fields of a cron schedule with their lowest and highest values.
CRON_FIELDS = {"minute": (0, 59), "hour": (0, 23), "day": (1, 31), "month": (1, 12), "weekday": (0, 7)}
CRON_PART = r"^(\*|\d{1,4})(?:-(\d{1,4}))?(?:/(\d{1,4}))?$"
# February 29 comes back after eight years at the latest.
LONGEST_GAP_YEARS = 8

BLOCKED_LABELS = ["403", "429"]
PACE_SECONDS = 60
CHUNK_SECONDS = 600
TASK_EVENTS = 250_000


def _cron_values(field: Column, low: int, high: int) -> Column:
    """The values a cron field allows, or null if it is invalid.  ``n/step`` runs
    from ``n`` to the highest value."""

    def values(part: Column) -> Column:
        first, last, step = (F.regexp_extract(part, CRON_PART, i) for i in (1, 2, 3))
        start = F.when(first == "*", low).otherwise(first.try_cast("int"))
        end = F.when(last != "", last.try_cast("int")).when((first == "*") | (step != ""), high).otherwise(start)
        by = F.when(step != "", step.try_cast("int")).otherwise(1)
        valid = part.rlike(CRON_PART) & ~((first == "*") & (last != "")) & (start >= low) & (start <= end) & (end <= high) & (by > 0)
        return F.when(valid, F.sequence(start, end, by))

    # Flattening an array that holds a null gives null.
    return F.flatten(F.transform(F.split(field, ","), values))


def scheduled_times(configs: DataFrame, since: dt.datetime, as_of: dt.datetime) -> DataFrame:
    """``spider_id, scheduled_at`` for every minute from ``since`` to ``as_of`` that a
    spider's ``cron_schedule`` names, in UTC, and at least one later time for each.

    If both day fields are restricted (not ``*``), either suffices.  Invalid
    schedules give no rows."""
    fields = F.split(F.trim("cron_schedule"), r"\s+")
    parsed = configs.where(F.size(fields) == len(CRON_FIELDS)).select(
        "spider_id", (F.get(fields, 2) != "*").alias("by_day"), (F.get(fields, 4) != "*").alias("by_weekday"),
        *[_cron_values(F.get(fields, i), *bounds).alias(name) for i, (name, bounds) in enumerate(CRON_FIELDS.items())],
    ).dropna()

    def named(day: Column) -> Column:
        weekday = F.dayofweek(day) - 1
        on_day = F.array_contains("day", F.dayofmonth(day))
        on_weekday = F.array_contains("weekday", weekday) | ((weekday == 0) & F.array_contains("weekday", F.lit(7)))
        either = F.when(F.col("by_day") & F.col("by_weekday"), on_day | on_weekday).otherwise(on_day & on_weekday)
        return F.array_contains("month", F.month(day)) & either

    first, last = F.lit(since.date()), F.lit(as_of.date())
    days = F.filter(F.sequence(first, F.add_months(last, 12 * LONGEST_GAP_YEARS)), named)
    later = F.slice(F.filter("days", lambda day: day > last), 1, 1)
    kept = F.concat(F.filter("days", lambda day: day <= last), later)
    times = parsed.withColumn("days", days).select("spider_id", "hour", "minute", F.explode(kept).alias("day"))
    times = times.select("spider_id", "day", "minute", F.explode(F.array_distinct("hour")).alias("hour"))
    times = times.select("spider_id", "day", "hour", F.explode(F.array_distinct("minute")).alias("minute"))
    at = F.timestamp_seconds(F.unix_date("day").cast("bigint") * 86400 + F.col("hour") * 3600 + F.col("minute") * 60)
    return times.select("spider_id", at.alias("scheduled_at")).where(F.col("scheduled_at") >= F.lit(since))


def missed_crawls(configs: DataFrame, runs: DataFrame, since: dt.datetime, as_of: dt.datetime) -> DataFrame:
    """Every scheduled crawl of the active spiders with the first run that began before
    the next one was due, and its delay; ``missed`` if there was none.

    Schedules count in minutes, so the first run of each minute is enough.  That
    bounds a spider's rows by time, however many runs it had."""
    due = scheduled_times(configs.where("is_active"), since, as_of)
    run = F.struct("created_at", "id", "status")
    first = runs.where(F.col("created_at") >= F.lit(since)).groupBy(
        F.col("spider_name").alias("spider_id"), F.date_trunc("minute", "created_at").alias("at")
    ).agg(F.min(run).alias("run"))
    both = due.withColumn("at", F.col("scheduled_at")).unionByName(first, allowMissingColumns=True)
    before = Window.partitionBy("spider_id").orderBy("at", F.col("scheduled_at").asc_nulls_last())
    slots = both.withColumn("scheduled_at", F.last("scheduled_at", ignorenulls=True).over(before))
    crawls = slots.where(F.col("scheduled_at") < F.lit(as_of)).groupBy("spider_id", "scheduled_at").agg(F.min("run").alias("run"))
    delay = (F.unix_micros("run.created_at") - F.unix_micros("scheduled_at")) / F.lit(1e6)
    return crawls.select(
        "spider_id", "scheduled_at", F.col("run.id").alias("run_id"), F.col("run.status").alias("status"),
        delay.alias("delay_seconds"), F.col("run").isNull().alias("missed"),
    )


def answered_requests(events: DataFrame) -> DataFrame:
    """``spider, ts, responses, blocked`` for each request event.

    A response counts for the first request of its run and request id.  Each task
    gets about ``TASK_EVENTS`` events however many there are, so its memory doesn't
    follow the table.  Events without these ids match nothing and go by event id."""
    request = F.col("kind") == "request"
    known = F.col("run_id").isNotNull() & F.col("request_id").isNotNull()
    signals = events.where(F.col("kind").isin("request", "response")).select(
        "event_id", "ts", "spider", request.alias("request"), (~request & F.col("label").isin(BLOCKED_LABELS)).alias("blocked"),
        F.when(known, F.col("run_id")).alias("run_id"), F.when(known, F.col("request_id")).otherwise(F.col("event_id")).alias("request_id"),
    )
    tasks = math.ceil(events.count() / TASK_EVENTS) or 1
    dealt = distinct_events(signals.repartition(tasks, "run_id", "request_id"))
    in_order = Window.partitionBy("run_id", "request_id").orderBy(F.desc("request"), "ts", "event_id")
    every = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first = F.row_number().over(in_order) == 1
    return dealt.select(
        "spider", "ts", "request", F.when(first, F.count_if(~F.col("request")).over(every)).alias("responses"),
        F.when(first, F.count_if("blocked").over(every)).alias("blocked"),
    ).where("request").drop("request")


def blocking_by_pace(events: DataFrame) -> DataFrame:
    """How often sites blocked each spider (403 or 429) at each pace: the number of its
    requests in the minute up to and including a request.

    Requests are first counted by instant.  A spider's history is cut into chunks of
    ten minutes, each with the minute before it, so no spider is one task."""
    counts = ["requests", "responses", "blocked"]
    instants = answered_requests(events).withColumn("requests", F.lit(1)).groupBy("spider", "ts").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts]
    )
    chunk = F.floor(F.unix_seconds("ts") / CHUNK_SECONDS)
    next_chunk = F.floor((F.unix_seconds("ts") + PACE_SECONDS) / CHUNK_SECONDS)
    spread = instants.withColumn("own", chunk).withColumn("chunk", F.explode(F.array_distinct(F.array(chunk, next_chunk))))
    minute = Window.partitionBy("spider", "chunk").orderBy(F.unix_micros("ts")).rangeBetween(1 - PACE_SECONDS * 1_000_000, 0)
    paced = spread.withColumn("pace", F.sum("requests").over(minute)).where(F.col("chunk") == F.col("own"))
    return paced.groupBy("spider", "pace").agg(*[F.sum(c).alias(c) for c in counts]).withColumn(
        "blocked_share", F.when(F.col("responses") > 0, F.col("blocked") / F.col("responses"))
    )
