"""Ranking listings by how well their texts match search terms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.text import strip
from hirelake.session import maybe_broadcast, written

WORD = r"([\p{L}\p{M}\p{Nd}]+)"
# Okapi BM25: how fast repeats of a word stop counting, and how much length matters.
SATURATION = 1.2
LENGTH_WEIGHT = 0.75


def query_words(terms: DataFrame) -> DataFrame:
    """``query, word``: the different words of each different ``term``, lower-cased."""
    queries = terms.where("term is not null").select(strip(F.lower("term")).alias("query")).distinct()
    words = F.explode(F.regexp_extract_all("query", F.lit(WORD), 1))
    return queries.select("query", words.alias("word")).distinct()


def rank_by_relevance(documents: DataFrame, words: DataFrame, k: int, scratch: str) -> DataFrame:
    """The ``k`` documents (``dedup_hash, text``) that match each query best:
    ``query, rank, dedup_hash, score``, by BM25 over all documents.

    Rows with equal hashes are separate documents; equal scores are ranked by hash.
    Only occurrences of query words leave the scan, and they are written under
    ``scratch``, as word frequencies and scores both need them."""
    count = F.regexp_count("text", F.lit(WORD))
    totals = documents.agg(F.count("*").alias("n"), F.avg(count).alias("length")).first()
    occurrences = documents.select(F.monotonically_increasing_id().alias("doc"), "dedup_hash", "text").select(
        "doc", "dedup_hash", F.regexp_extract_all("text", F.lit(WORD), 1).alias("words")
    ).select("doc", "dedup_hash", F.size("words").alias("length"), F.explode("words").alias("word"))
    wanted = maybe_broadcast(words.select("word").distinct())
    hits = written(
        occurrences.withColumn("word", F.lower("word")).join(wanted, "word", "left_semi")
        .groupBy("doc", "dedup_hash", "length", "word").agg(F.count("*").alias("times")),
        f"{scratch}/hits",
    )
    weighted = words.join(hits.groupBy("word").agg(F.count("*").alias("holders")), "word")
    part = _weight(totals.n) * _frequency(totals.length or 1.0)
    scores = hits.join(maybe_broadcast(weighted), "word").groupBy("query", "doc", "dedup_hash").agg(
        F.round(F.sum(part), 6).alias("score")
    )
    best = Window.partitionBy("query").orderBy(F.desc("score"), "dedup_hash")
    return scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query", "rank", "dedup_hash", "score"
    )


def _weight(documents: int) -> Column:
    return F.log(1 + (F.lit(documents) - F.col("holders") + 0.5) / (F.col("holders") + 0.5))


def _frequency(mean_length: float) -> Column:
    length = (1 - LENGTH_WEIGHT) + LENGTH_WEIGHT * F.col("length") / F.lit(mean_length)
    return F.col("times") * (SATURATION + 1) / (F.col("times") + SATURATION * length)
