"""Enrichment expressions: locations, salaries, skills, job types,
seniority, relative posting dates and the remote flag."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hirelake.functions import enrich as E


def one(spark, expr, value, typ="string"):
    return spark.createDataFrame([(value,)], f"v {typ}").select(expr(F.col("v")).alias("o")).collect()[0].o


@pytest.mark.parametrize(
    "text, expected",
    [
        ("New York, NY, USA", ("New York", "NY", "USA")),
        ("Remote", ("Remote", None, "United States")),
        ("London, UK", ("London", "UK", "United States")),
        ("a,,c,d", ("a", "", "c")),
    ],
)
def test_parse_location(spark, text, expected):
    out = one(spark, E.parse_location, text)
    assert (out.city, out.state, out.country) == expected
    assert out.raw == text


def test_parse_location_of_nothing(spark):
    assert one(spark, E.parse_location, "") is None
    assert one(spark, E.parse_location, None) is None


@pytest.mark.parametrize(
    "text, lo, hi, period",
    [
        ("$100,000 - $120,000 a year", 100000.0, 120000.0, "year"),
        ("$50 - $60 an hour", 104000.0, 124800.0, "year"),
        ("$100k", 100.0, 100.0, "year"),
        ("$5,000/mo", 5000.0, 5000.0, "month"),
        ("$50,000 + 401k", 50000.0, 401.0, "year"),
        ("$0 - $20/hr", 0.0, 20.0, "hour"),
        ("€50.000", 50.0, 50.0, "year"),
        ("Competitive", None, None, "year"),
    ],
)
def test_normalize_salary(spark, text, lo, hi, period):
    out = one(spark, E.normalize_salary, text)
    assert (out["min"], out["max"], out.period, out.currency) == (lo, hi, period, "USD")


def test_empty_salary_is_null(spark):
    assert one(spark, E.normalize_salary, "") is None


@pytest.mark.parametrize(
    "text, expected",
    [
        ("We need Python and React experts using AWS.", ["python", "react", "aws"]),
        ("C++ dev", []),
        ("C++17", ["c++"]),
        ("JavaScript, MySQL", ["javascript", "mysql"]),
        ("Go, go!", ["go"]),
        ("gopher ego", []),
        ("égo", []),
        ("machine learning with CI/CD and node.js", ["node.js", "machine learning", "ci/cd"]),
    ],
)
def test_tag_skills(spark, text, expected):
    assert one(spark, E.tag_skills, text) == expected


def test_tag_skills_of_nothing(spark):
    assert one(spark, E.tag_skills, None) is None


def test_job_types_differ_by_source(spark):
    df = spark.createDataFrame(
        [("Internship", "linkedin"), ("Internship", "indeed"), ("Full-time", "glassdoor"),
         ("Part-time", "indeed"), ("Temporary", "linkedin"), ("", "linkedin")],
        "t STRING, s STRING",
    )
    got = [r.o for r in df.select(E.normalize_job_type("t", source="s").alias("o")).collect()]
    assert got == ["internship", "Internship", "Full-time", "part-time", "temporary", None]


@pytest.mark.parametrize(
    "text, expected",
    [("Mid-Senior level", "mid"), ("Associate Director", "entry"), ("Senior", "senior"),
     ("Executive", "executive"), ("Internship", "Internship"), ("", None)],
)
def test_normalize_seniority(spark, text, expected):
    assert one(spark, E.normalize_seniority, text) == expected


def test_resolve_posted_at(spark):
    anchor = dt.datetime(2024, 4, 1, 12, 0, 0)
    df = spark.createDataFrame(
        [("2 months ago",), ("30+ days ago",), ("1 year ago",), ("3 hours ago",), (None,)], "t STRING"
    ).withColumn("a", F.lit(anchor))
    got = [r.o for r in df.select(E.resolve_posted_at("t", "a").alias("o")).collect()]
    assert got == [anchor - dt.timedelta(days=60), None, None, anchor - dt.timedelta(hours=3), None]


def test_flag_remote(spark):
    df = spark.createDataFrame([("not remote",), ("On site",), (None,), ("REMOTE ok",)], "t STRING")
    assert [r.o for r in df.select(E.flag_remote("t").alias("o")).collect()] == [True, False, False, True]


def test_enrichment_runs_without_python(spark):
    df = spark.createDataFrame([("a, b", "$1", "python")], "l STRING, s STRING, d STRING").select(
        E.parse_location("l"), E.normalize_salary("s"), E.tag_skills("d")
    )
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_tag_skills_matches_one_search_per_term(spark):
    import random
    import re

    terms = E.SKILL_TERMS + ["c", "rest", "learning", "js", "ci"]
    pieces = ["c++", "c#", "c", "rest api", "rest", "node.js", "js", "ci/cd", "machine learning", "learning",
              "java", "javascript", "go", "ago", "é", "_", "-", ".", "/", " ", "\n", "17", "sql", "mysql"]
    rng = random.Random(7)
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 12))) for _ in range(400)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i INT, t STRING")
    got = {r.i: r.o for r in df.select("i", E.tag_skills("t", terms).alias("o")).collect()}
    for i, text in enumerate(texts):
        low = text.lower()
        want = [t for t in terms if re.search(r"\b" + re.escape(t) + r"\b", low)]
        assert got[i] == want, text
