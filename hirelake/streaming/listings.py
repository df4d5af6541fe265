"""The whole ingest as a stream: the listings are current after each micro-batch.

Each batch of captures is extracted once, into an item log.  Pages of one posting
can arrive in different batches, but always belong to one crawl run, so only the
runs that a batch touches are merged again, and only listings that their items
can change are computed anew.

Everything lies under one folder.  Each batch writes its own ``batch_id=N``
folders from those of the batches before it, so a restart resumes and a replayed
batch changes nothing:

- ``item_log``: extracted pages, API details and postings
- ``runs``: the crawl runs that the batch touched
- ``items``: all items of these runs
- ``merges``: each merge's tagged items, and its rejects with their reasons
- ``listings`` and ``seen_hashes``: merge-on-read tables, to which a batch adds the
  rows of the hashes it changed
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hirelake.operators import api as A
from hirelake.operators import items as IT
from hirelake.operators import pipeline as P
from hirelake.plans.extract import merged_from_parsed
from hirelake.plans.ingest import ingest_items
from hirelake.sources import merged
from hirelake.streaming import jobs as SJ


def _replace(df: DataFrame, path: str) -> DataFrame:
    """Write a batch's own folder, over what an attempt cut short may have left."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _matching(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows of ``df`` whose columns equal a row of ``keys``, nulls alike."""
    renamed = keys.select(*[F.col(c).alias(f"_{c}") for c in keys.columns])
    same = F.lit(True)
    for c in keys.columns:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return df.join(renamed, same, "left_semi")


def _with_hash(items: DataFrame) -> DataFrame:
    """Items as they are, with the ``dedup_hash`` that the ingest stages give them."""
    staged = items.withColumn("raw", F.struct(*items.columns))
    for stage in (P.stage_require, P.stage_trim, P.stage_url, P.stage_external_id, P.stage_hash):
        staged = stage(staged)
    return staged.select("raw.*", "dedup_hash")


def merge_batch(spark: SparkSession, listings: DataFrame, seen: DataFrame, out: str, batch_id: int) -> None:
    """Bring the listings up to date with batch ``batch_id`` of the item log.

    ``listings`` and ``seen`` are the tables as they were before the stream began."""
    arrived = [spark.read.parquet(f"{out}/item_log/{t}/batch_id={batch_id}").select("run_id") for t in SJ.ITEM_LOG_TABLES]
    runs = _replace(arrived[0].union(arrived[1]).union(arrived[2]).distinct(), f"{out}/runs/batch_id={batch_id}")
    pages, details, postings = SJ.read_item_log(spark, f"{out}/item_log", lambda table: _matching(table, runs))
    html = IT.html_items(merged_from_parsed(pages), keep=("run_id", "detail_capture_id")).withColumn("from_api", F.lit(False))
    api = A.api_items(A.merge_api_postings(details, postings), 1, keep=("run_id",)).withColumn("from_api", F.lit(True))
    _replace(_with_hash(html.unionByName(api, allowMissingColumns=True)), f"{out}/items/batch_id={batch_id}")

    versions = spark.read.parquet(f"{out}/items")
    newest = spark.read.parquet(f"{out}/runs").groupBy("run_id").agg(F.max("batch_id").alias("batch_id"))
    hashes = _replace(
        _matching(versions, runs).select("dedup_hash").distinct(), f"{out}/changed_hashes/batch_id={batch_id}"
    )
    due = _matching(_matching(versions, newest), hashes).drop("batch_id", "run_id", "dedup_hash")
    merge = f"{out}/merges/batch_id={batch_id}/{uuid.uuid4().hex[:12]}"
    after_html = ingest_items(
        spark, due.where("not from_api").drop("from_api"), listings.join(hashes, "dedup_hash", "left_semi"),
        seen.join(hashes, "dedup_hash", "left_semi"), f"{merge}/html",
    )
    changed = ingest_items(
        spark, due.where("from_api").drop("from_api", "detail_capture_id"), after_html, spark.read.parquet(f"{merge}/html/seen_hashes"), f"{merge}/api"
    )
    merged.write_changes(changed, hashes, f"{out}/listings", batch_id)
    merged.write_changes(spark.read.parquet(f"{merge}/api/seen_hashes"), hashes, f"{out}/seen_hashes", batch_id)
    for table in ("listings", "seen_hashes"):
        merged.compact(spark, f"{out}/{table}", batch_id)


def stream_listings(captures: DataFrame, listings: DataFrame, seen: DataFrame, out: str,
                    processing_time: str | None = None, wait: bool = True) -> StreamingQuery:
    """Extract, validate, deduplicate, enrich and store arriving captures.

    Call it again with the same ``out``, ``listings`` and ``seen`` to resume."""
    spark = captures.sparkSession
    merged.start(P.first_listing_per_hash(listings), f"{out}/listings")
    merged.start(seen.select("spider", "dedup_hash", "seen_at"), f"{out}/seen_hashes")

    def write(batch: DataFrame, batch_id: int) -> None:
        SJ.write_item_log(batch, f"{out}/item_log", batch_id)
        merge_batch(spark, listings, seen, out, batch_id)

    writer = captures.writeStream.option("checkpointLocation", f"{out}/checkpoint").foreachBatch(write)
    return SJ.finish(SJ.triggered(writer, processing_time).start(), wait)


def current_listings(spark: SparkSession, out: str) -> DataFrame:
    """The listings after the last finished batch of :func:`stream_listings`."""
    return merged.read_merged(spark, f"{out}/listings")
