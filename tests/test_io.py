"""Table storage and exports: layouts, pruning and exact read-back."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from hirelake.sources import exports as EX
from hirelake.sources.tables import load_written, read_table, write_table


def test_listings_round_trip_partitioned_by_source(spark, sf01, scratch):
    listings = read_table(spark, sf01, "listings")
    path = write_table(listings, scratch, "listings")
    assert any(name.startswith("source=") for name in os.listdir(path))
    back = load_written(spark, path, "listings")
    assert back.schema == listings.schema
    assert back.exceptAll(listings).count() == 0 and listings.exceptAll(back).count() == 0
    one = back.where(F.col("source") == "indeed")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "source" in plan
    assert one.select("source").distinct().collect() == [("indeed",)]


def test_scan_prunes_columns_and_pushes_filters(spark, sf01):
    df = read_table(spark, sf01, "listings").where(F.col("source") == "linkedin").select("id", "title")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(source), EqualTo(source,linkedin)]" in plan
    assert "ReadSchema: struct<id:bigint,source:string,title:string>" in plan


def test_csv_export_keeps_nulls_and_empty_strings_apart(spark, scratch):
    # made-up rows for the test
    rows = spark.createDataFrame(
        [(1, "s", "A \"quoted\", title", None, "", "http://x", dt.datetime(2024, 4, 1, 12), "$5"),
         (2, "t", "line\nbreak", "C", "  padded  ", "http://y", None, None)],
        "id BIGINT, source STRING, title STRING, company STRING, location STRING, url STRING, "
        "posted_at TIMESTAMP, salary_raw STRING",
    )
    path = EX.export_csv(rows, scratch, as_of=dt.date(2024, 5, 1))
    assert path.endswith("jobs_export_20240501")
    text = "".join(open(os.path.join(path, f), newline="").read() for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    assert text.startswith("id,source,title,company,location,url,posted_at,salary_raw\r\n")
    back = EX.read_csv_export(spark, path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))
    only_s = EX.read_csv_export(spark, EX.export_csv(rows, f"{scratch}/one", "s", as_of=dt.date(2024, 5, 1)))
    assert [r.id for r in only_s.collect()] == [1]


def test_json_export_writes_nulls(spark, sf01, scratch):
    listings = read_table(spark, sf01, "listings")
    path = EX.export_json(listings, f"{scratch}/json", "glassdoor")
    first = next(open(os.path.join(path, f)).readline() for f in sorted(os.listdir(path)) if f.endswith(".json"))
    assert '"exported_at":null' in first or '"exported_at":"' in first
    back = EX.read_json_export(spark, path)
    want = listings.where(F.col("source") == "glassdoor")
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
