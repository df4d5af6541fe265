"""Posting lists of three-letter sequences for substring search.

A listing can only match ``%engineer%`` if its text holds ``eng``, ``ngi`` and so
on.  The index lists the listings that hold each sequence, so a search reads a
few posting lists and then checks the listings on all of them, instead of every
listing.  Postings are flat rows, laid out by field and by hash of the sequence
and sorted within files: a search opens few files, and a sequence that a third
of all listings hold is still spread over many rows and never gathered."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.operators.search import search_listings

FIELDS = ("title", "location", "company")
LETTERS = 3
BUCKETS = 64


def _bucket(gram):
    return F.pmod(F.xxhash64(gram), F.lit(BUCKETS)).cast("int")


def _grams(text):
    """The different three-letter sequences of a lower-cased text."""
    lowered = F.lower(text)
    places = F.sequence(F.lit(1), F.char_length(lowered) - LETTERS + 1)
    grams = F.array_distinct(F.transform(places, lambda i: F.substring(lowered, i, LETTERS)))
    return F.when(F.char_length(lowered) >= LETTERS, grams)


def build_text_index(listings: DataFrame, path: str, key: str = "dedup_hash") -> str:
    """Write the posting lists of ``listings`` to the new folder ``path``."""
    fields = F.array(*[F.struct(F.lit(f).alias("field"), _grams(F.col(f)).alias("grams")) for f in FIELDS])
    postings = (
        listings.select(F.col(key).alias("key"), F.explode(fields).alias("f"))
        .select("key", "f.field", F.explode("f.grams").alias("gram")).distinct()
        .withColumn("bucket", _bucket(F.col("gram")))
    )
    postings.sortWithinPartitions("field", "bucket", "gram").write.partitionBy("field", "bucket").parquet(path)
    return path


def needed_grams(spark: SparkSession, text: str) -> dict[str, int]:
    """The sequences, with their buckets, that every match of ``%text%`` holds:
    those of its parts between the wildcards ``%`` and ``_``."""
    parts = [p for p in re.split("[%_]", text) if p]
    rows = spark.createDataFrame([(p,) for p in parts], "part string").select(F.explode(_grams(F.col("part"))).alias("gram"))
    return {r.gram: r.bucket for r in rows.distinct().withColumn("bucket", _bucket(F.col("gram"))).collect()}


def search_indexed(listings: DataFrame, index: str, source: str | None = None, query: str | None = None,
                   location: str | None = None, company: str | None = None, key: str = "dedup_hash") -> DataFrame:
    """The same rows as :func:`search_listings`, found through the index of the same
    listings.  A text without three letters in a row can't be looked up, so only
    the other filters narrow the search then."""
    spark = listings.sparkSession
    found = listings
    for field, text in zip(FIELDS, (query, location, company)):
        grams = needed_grams(spark, text) if text else {}
        if not grams:
            continue
        postings = spark.read.parquet(index).where(
            (F.col("field") == field) & F.col("bucket").isin(*set(grams.values())) & F.col("gram").isin(*grams)
        )
        holding = postings.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") == len(grams)).select("key")
        found = found.join(holding, F.col(key).eqNullSafe(holding["key"]), "left_semi")
    return search_listings(found, source, query, location, company)
