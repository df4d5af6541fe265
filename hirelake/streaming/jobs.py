"""Structured Streaming forms of dedup, rates, alerts and ingest.

Every query is checkpointed under the caller's folder and writes its sink
idempotently: append-only file sinks (exactly once through the checkpoint)
or ``foreachBatch`` writers that overwrite the partition of their own
``batch_id``, so a replayed micro-batch changes nothing.  ``trigger`` is
``availableNow`` by default, which drains what has arrived and stops; pass
``processingTime`` for a continuously running job.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hirelake import schemas
from hirelake.operators import monitor as M


def triggered(writer, processing_time: str | None):
    return writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)


def finish(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
        if query.exception():
            raise query.exception()
    return query


def read_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table read as a file stream with its fixed schema."""
    reader = spark.readStream.schema(schemas.TABLES[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_as_stream_path(spark, path))


def _as_stream_path(spark: SparkSession, path: str) -> str:
    """File streams watch folders; a single stored file is watched through a
    one-file glob of its own name.  The check goes through the session's
    Hadoop file system, so it holds for any shared storage."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.isFile(hpath):
        head, name = path.rstrip("/").rsplit("/", 1)
        return f"{head}/{name[:-1]}[{name[-1]}]"
    return path


def stream_dedup(items: DataFrame, sink: str, checkpoint: str, ttl_days: int = 30,
                 processing_time: str | None = None, wait: bool = True) -> StreamingQuery:
    """Duplicate suppression by ``(spider, dedup_hash)`` with state kept for
    ``ttl_days`` of event time past the watermark; rows behind it may drop."""
    from hirelake.operators.validate import dedup_hash

    keyed = items.withColumn("dedup_hash", dedup_hash()).select("spider", "dedup_hash", "seq", "scraped_at")
    deduped = keyed.withWatermark("scraped_at", f"{ttl_days} days").dropDuplicatesWithinWatermark(
        ["spider", "dedup_hash"]
    )
    writer = deduped.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    return finish(triggered(writer, processing_time).outputMode("append").start(), wait)


def stream_event_rates(events: DataFrame, sink: str, checkpoint: str, watermark: str = "10 minutes",
                       window: str = "5 minutes", slide: str = "1 minute", window_seconds: int = 300,
                       processing_time: str | None = None, wait: bool = True,
                       on_settled: Callable[[int, dt.datetime | None], None] | None = None) -> StreamingQuery:
    """Windowed item and error rates.  Windows that no later event can change
    are appended once to ``sink/final``; :func:`latest_rates` adds those still open.

    ``on_settled`` is called after each batch with its id and the time up to
    which windows are final."""
    spark = events.sparkSession
    ev = events.withWatermark("ts", watermark).dropDuplicatesWithinWatermark(["event_id"])
    rates = M.rates_of(ev, window, slide, window_seconds)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/updates/batch_id={batch_id}")
        settled_until = settle_windows(spark, sink, batch_id, watermark)
        if on_settled:
            on_settled(batch_id, settled_until)

    writer = rates.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    return finish(triggered(writer, processing_time).start(), wait)


def settle_windows(spark: SparkSession, sink: str, batch_id: int, watermark: str) -> dt.datetime | None:
    """Split the windows that were open before a batch, as the batch updates them,
    into final ones and those still open.  Returns the last end of a final window.

    The newest window starts no later than the newest event, so a window that ends
    ``watermark`` before that start lies behind the stream's watermark."""
    key = ["metric", "spider", "label", "window_start"]
    windows = spark.read.parquet(f"{sink}/updates/batch_id={batch_id}").withColumn("age", F.lit(0))
    if batch_id:
        windows = windows.unionByName(
            spark.read.parquet(f"{sink}/open/batch_id={batch_id - 1}").withColumn("age", F.lit(1))
        )
    rest = [c for c in windows.columns if c not in (*key, "age")]
    # A grouping treats null labels as equal, unlike a join.
    current = windows.groupBy(*key).agg(F.min_by(F.struct(*rest), "age").alias("w")).select(*key, "w.*")
    newest = windows.agg((F.max("window_start") - F.expr(f"interval {watermark}")).alias("t")).first().t
    final = F.coalesce(F.col("window_end") <= F.lit(newest).cast("timestamp"), F.lit(False))
    current.where(final).write.mode("overwrite").parquet(f"{sink}/final/batch_id={batch_id}")
    current.where(~final).write.mode("overwrite").parquet(f"{sink}/open/batch_id={batch_id}")
    return newest


def last_generation(spark: SparkSession, path: str) -> DataFrame:
    """The rows under the highest ``batch_id`` of a table that each batch writes whole."""
    generations = spark.read.parquet(path)
    last = generations.agg(F.max("batch_id")).first()[0]
    return generations.where(F.col("batch_id") == last).drop("batch_id")


def final_rates(spark: SparkSession, sink: str) -> DataFrame:
    """The windows of a rates sink that no later event can change."""
    return spark.read.parquet(f"{sink}/final").drop("batch_id")


def latest_rates(spark: SparkSession, sink: str) -> DataFrame:
    """All windows of a rates sink, those still open with their counts so far."""
    return final_rates(spark, sink).unionByName(last_generation(spark, f"{sink}/open"))


ITEM_LOG_TABLES = ("pages", "api_details", "api_postings")


def write_item_log(batch: DataFrame, log: str, batch_id: int) -> None:
    """Extract one micro-batch of captures into an item log partitioned by batch:
    parsed HTML pages, API detail rows and JSON-LD postings.

    A replayed batch overwrites its own ``batch_id`` folders.  Copies are collapsed
    on the extracted rows, so page bodies are never shuffled."""
    from hirelake.operators import api as A
    from hirelake.operators import extract as X
    from hirelake.plans.extract import HTML_ROLES

    extracted = (
        X.parse_roles(batch, HTML_ROLES), A.unwrap_api_details(batch), A.flatten_jobposting(A.extract_jsonld(batch))
    )
    for name, rows in zip(ITEM_LOG_TABLES, extracted):
        rows.write.mode("overwrite").parquet(f"{log}/{name}/batch_id={batch_id}")


def read_item_log(
    spark: SparkSession, log: str, narrow: Callable[[DataFrame], DataFrame] = lambda table: table
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The item log as ``(pages, api_details, api_postings)``, one row per
    extracted key whatever batches repeated it.  ``narrow`` picks rows first, so
    that only these are compared."""
    keys = (["capture_id", "position"], ["capture_id"], ["capture_id"])
    pages, details, postings = (
        narrow(spark.read.parquet(f"{log}/{name}").drop("batch_id")).dropDuplicates(key)
        for name, key in zip(ITEM_LOG_TABLES, keys)
    )
    return pages, details, postings
