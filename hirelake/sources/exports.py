"""Listing exports: JSON Lines with every column, and the eight-column CSV.

Both are written in parallel as a folder of part files; nothing passes
through the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake import schemas
from hirelake.sources.merged import finished_parts

CSV_COLUMNS = ["id", "source", "title", "company", "location", "url", "posted_at", "salary_raw"]
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "lineSep": "\r\n",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
}


# Read-side stand-in for bare empty fields (nulls); never found in text.
_NULL_MARKER = "\u0000null\u0000"


def _of_source(listings: DataFrame, source: str | None) -> DataFrame:
    return listings.where(F.col("source") == F.lit(source)) if source else listings


def export_json(listings: DataFrame, path: str, source: str | None = None) -> str:
    """All columns of the (optionally one-source) listings as JSON Lines,
    nulls written explicitly, timestamps ISO 8601 UTC."""
    _of_source(listings, source).write.json(
        path, ignoreNullFields=False, timestampFormat=TIMESTAMP_FORMAT
    )
    return path


def read_json_export(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.LISTINGS).option("timestampFormat", TIMESTAMP_FORMAT).json(path)


def export_folder(as_of: dt.date | dt.datetime) -> str:
    return f"jobs_export_{as_of:%Y%m%d}"


def export_csv(listings: DataFrame, location: str, source: str | None = None,
               as_of: dt.date | dt.datetime | None = None, mode: str = "errorifexists") -> str:
    """Header plus the eight columns, standard CSV quoting with doubled
    quotes, CRLF line ends, in ``jobs_export_YYYYMMDD``.  Nulls are bare
    empty fields and empty strings are written quoted (``""``), so reading
    the file back gives the same values."""
    as_of = as_of or dt.datetime.now(dt.timezone.utc)
    path = f"{location.rstrip('/')}/{export_folder(as_of)}"
    _of_source(listings, source).select(*CSV_COLUMNS).write.mode(mode).options(**CSV_OPTIONS).csv(path)
    return path


def read_csv_export(spark: SparkSession, path: str) -> DataFrame:
    ddl = "id BIGINT, source STRING, title STRING, company STRING, location STRING, url STRING, posted_at TIMESTAMP, salary_raw STRING"
    # The parser turns a bare empty field into nullValue and a quoted one
    # into emptyValue; a marker that no text holds keeps the two apart.
    opts = {k: v for k, v in CSV_OPTIONS.items() if k != "lineSep"}
    opts.update(nullValue=_NULL_MARKER, emptyValue="", multiLine="true")
    return spark.read.schema(ddl).options(**opts).csv(path)


def export_new(listings: DataFrame, location: str, as_of: dt.datetime, source: str | None = None) -> DataFrame:
    """Export the active listings that no earlier run under ``location`` exported,
    and mark them; returns the listings with their marks.

    ``listings`` is the table before the first run.  Run N leaves the CSV in
    ``exports/run=N`` and the marked table in ``listings/run=N``, written last: a run
    counts once its table is complete, so after a crash the same rows are exported
    again under the same number, and marks and files always agree.  A null
    ``is_active`` counts as true and a null ``is_exported`` as false."""
    spark = listings.sparkSession
    done = finished_parts(spark, f"{location}/listings", "run")
    run = done[-1] + 1 if done else 0
    current = spark.read.schema(listings.schema).parquet(f"{location}/listings/run={done[-1]}") if done else listings
    due = F.coalesce("is_active", F.lit(True)) & ~F.coalesce("is_exported", F.lit(False))
    if source:
        due = due & F.coalesce(F.col("source") == source, F.lit(False))
    export_csv(current.where(due), f"{location}/exports/run={run}", as_of=as_of, mode="overwrite")
    marked = current.withColumns({
        "exported_at": F.when(due, F.lit(as_of)).otherwise(F.col("exported_at")),
        "is_exported": F.when(due, True).otherwise(F.col("is_exported")),
    })
    marked.write.mode("overwrite").parquet(f"{location}/listings/run={run}")
    return spark.read.schema(listings.schema).parquet(f"{location}/listings/run={run}")
