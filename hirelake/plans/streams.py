"""Streaming jobs over the stored tables read as file streams.  Each takes
``(spark, root)``, drains what has arrived (``availableNow``) into sinks
under a fresh folder of the shared checkpoint folder, and returns the sink's
current rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelake.session import new_run_dir
from hirelake.sources.tables import read_table, table_path
from hirelake.streaming import jobs as SJ
from hirelake.streaming.alerts import AlertStream
from hirelake.streaming.listings import current_listings, stream_listings


def stream_dedup(spark: SparkSession, root: str) -> DataFrame:
    out = new_run_dir(spark, "stream_dedup")
    items = SJ.read_stream(spark, table_path(root, "job_items"), "job_items")
    SJ.stream_dedup(items, f"{out}/sink", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/sink").select("spider", "dedup_hash", "seq")


def _events_stream(spark: SparkSession, root: str) -> DataFrame:
    events = SJ.read_stream(spark, table_path(root, "crawl_events"), "crawl_events")
    return events


def stream_event_rates(spark: SparkSession, root: str) -> DataFrame:
    out = new_run_dir(spark, "stream_event_rates")
    SJ.stream_event_rates(_events_stream(spark, root), f"{out}/rates", f"{out}/checkpoint")
    return SJ.latest_rates(spark, f"{out}/rates")


def stream_error_alerts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Error-rate and downtime alerts, appended to ``out/alerts`` while the events
    stream in.  The result adds those that windows still open raise.  With the
    same ``out`` a later call resumes."""
    alerts = AlertStream(spark, out or new_run_dir(spark, "stream_error_alerts"))
    alerts.run(_events_stream(spark, root))
    return alerts.current()


def stream_ingest_captures(spark: SparkSession, root: str, out: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Captures streamed into the listings, which are current after each batch.
    With the same ``out`` a later call resumes."""
    out = out or new_run_dir(spark, "stream_ingest_captures")
    captures = SJ.read_stream(spark, table_path(root, "captures"), "captures", max_files_per_trigger)
    stream_listings(captures, read_table(spark, root, "listings"), read_table(spark, root, "seen_hashes"), out)
    return current_listings(spark, out)
