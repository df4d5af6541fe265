"""Balanced shards by longest-processing-time scheduling.

Rows with equal texts form a group that stays together.  Groups, largest
first, go to the shard with the least bytes so far, found through a heap.
Groups below a share of the whole are first bundled by hash, so the schedule
has a bounded number of entries whatever the number of groups."""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.storage import number_within, stored

BUNDLES = 65_536


def schedule(sizes: list[int], shards: int) -> list[int]:
    """A shard for each size, longest first to the least-loaded shard.  Ties
    go to the earlier entry and to the lower shard number."""
    loads = [(0, shard) for shard in range(shards)]
    places = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        load, shard = loads[0]
        places[i] = shard
        heapq.heapreplace(loads, (load + sizes[i], shard))
    return places


def shard_by_size(
    df: DataFrame, shards: int = 8, id_column: str = "doc_id", text: str = "text", bundles: int = BUNDLES
) -> DataFrame:
    """Put every row of ``df`` into a shard so that the shards' sizes are near equal.

    A row's ``size`` is the UTF-8 length of its text plus 1.  Returns
    ``doc_id, size, text_crc32, law, shard, slot, grown_shard``; slots are
    gapless from 0 within a shard, ``law`` is ``bytes`` and ``grown_shard``
    null.  A null text counts and groups as an empty one.  Repeated ids and
    rows keep a row each; an empty table gives an empty result.  The schedule
    on the driver has at most ``2 * bundles`` entries: groups larger than the
    total over ``bundles``, and the bundles of all others."""
    body = F.coalesce(F.col(text), F.lit(""))
    rows = stored(
        df.select(
            F.col(id_column).alias("doc_id"),
            (F.octet_length(body) + F.lit(1)).cast("long").alias("size"),
            F.crc32(body.cast("binary")).alias("text_crc32"),
            F.xxhash64(body).alias("text_hash"),
        ),
        "text_sizes",
    )
    total = rows.agg(F.sum("size")).first()[0] or 0
    same = ["text_hash", "text_crc32", "size"]
    groups = stored(rows.groupBy(*same).agg((F.count("*") * F.col("size")).alias("bytes")), "text_groups")
    bundle = F.pmod("text_hash", F.lit(bundles)).cast("int")
    large = groups.where(F.col("bytes") > total // bundles).select(*same, "bytes").collect()
    small = (
        groups.where(F.col("bytes") <= total // bundles)
        .groupBy(bundle.alias("bundle")).agg(F.sum("bytes").alias("bytes")).collect()
    )
    places = schedule([r.bytes for r in (*large, *small)], shards)
    spark = df.sparkSession
    large_plan = spark.createDataFrame(
        [(r.text_hash, r.text_crc32, r.size, s) for r, s in zip(large, places)],
        "text_hash long, text_crc32 long, size long, large_shard int",
    )
    small_plan = spark.createDataFrame(
        [(r.bundle, s) for r, s in zip(small, places[len(large) :])], "bundle int, small_shard int"
    )
    placed = (
        rows.withColumn("bundle", bundle)
        .join(F.broadcast(large_plan), same, "left")
        .join(F.broadcast(small_plan), "bundle", "left")
        .select("doc_id", "size", "text_crc32", F.coalesce("large_shard", "small_shard").alias("shard"))
    )
    return number_within(placed, "shard", "shards").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("position").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )
