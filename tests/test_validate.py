"""Validation stages: required fields, trimming, URL check, id fallback,
dedup hash and fallbacks, with the original project's own cases."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import functions as F
from hirelake.operators import validate as V

ITEM_DDL = (
    "seq BIGINT, spider STRING, source STRING, external_id STRING, title STRING, company STRING, "
    "url STRING, location STRING, salary STRING, description STRING, scraped_at TIMESTAMP"
)


def items(spark, rows):
    full = []
    for i, r in enumerate(rows):
        base = {
            "seq": i + 1, "spider": "test", "source": "test", "external_id": None,
            "title": "Software Engineer", "company": "Tech Corp", "url": "http://example.com/job/1",
            "location": None, "salary": None, "description": None, "scraped_at": None,
        }
        base.update(r)
        full.append(base)
    return spark.createDataFrame(full, ITEM_DDL).withColumn(
        "scraped_at", F.coalesce("scraped_at", F.lit("2024-03-01 00:00:00").cast("timestamp"))
    )


def test_url_check_is_case_sensitive_after_trimming(spark):
    df = items(spark, [{"url": "httpfoo"}, {"url": "HTTP://x"}, {"url": "  http://a"}, {"url": None}])
    got = [r.url_ok for r in V.check_url(df).orderBy("seq").collect()]
    assert got == [True, False, True, False]


def test_trim_strips_unicode_white_space(spark):
    df = items(spark, [{"title": "\t Data Engineer\n　", "company": "\x1cAcme\x1f"}])
    row = V.trim_strings(df).collect()[0]
    assert row.title == "Data Engineer"
    assert row.company == "Acme"
    assert row.seq == 1


def test_required_fields_list_in_order(spark):
    df = items(spark, [{"title": "", "company": None, "url": "", "source": None}])
    row = V.require_fields(df).collect()[0]
    assert row.missing == ["title", "company", "url", "source"]
    assert not row.ok


def test_dedup_hash_falls_back_to_url(spark):
    df = items(spark, [{"external_id": "42"}, {"external_id": ""}])
    got = [r.dedup_hash for r in V.with_dedup_hash(df).orderBy("seq").collect()]
    assert got[0] == hashlib.md5(b"test:42").hexdigest()
    assert got[1] == hashlib.md5(b"test:http://example.com/job/1").hexdigest()


def test_fill_fallbacks_skips_empty_values(spark):
    df = spark.createDataFrame(
        [("", "Lead", None), (None, None, ""), ("A", "B", "C")], "title STRING, jobTitle STRING, company STRING"
    )
    out = V.fill_fallbacks(
        df, {"t": (["title", "jobTitle"], "Unknown Title"), "c": (["company"], "Unknown Company")}
    ).collect()
    assert [(r.t, r.c) for r in out] == [("Lead", "Unknown Company"), ("Unknown Title", "Unknown Company"), ("A", "C")]
