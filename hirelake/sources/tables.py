"""Scan and store the typed tables.

Tables live as Parquet under a table folder, one ``<name>.parquet`` path
each.  Reads use the fixed schemas of :mod:`hirelake.schemas` (no
inference), so column pruning and filter push-down reach the scan.
Writes lay listings out by ``source`` and runs and events by date, so
readers filtering on those prune whole folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake import schemas

# Partition column (derived when needed) per table for stored layouts.
LAYOUT = {
    "listings": ("source", None),
    "crawl_runs": ("created_date", "created_at"),
    "crawl_events": ("event_date", "ts"),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Load one stored table with its fixed schema."""
    reader = spark.read
    if name in schemas.TABLES:
        reader = reader.schema(schemas.TABLES[name])
    return reader.parquet(table_path(root, name))


def write_table(df: DataFrame, location: str, name: str, mode: str = "errorifexists") -> str:
    """Store a table under ``location`` with its layout; returns the path."""
    path = f"{location.rstrip('/')}/{name}"
    part_col, from_col = LAYOUT.get(name, (None, None))
    writer_df = df
    if part_col and from_col:
        writer_df = df.withColumn(part_col, F.to_date(F.col(from_col)))
    writer = writer_df.write.mode(mode)
    if part_col:
        writer = writer.partitionBy(part_col)
    writer.parquet(path)
    return path


def load_written(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read back a table stored by :func:`write_table`, in its own column order."""
    part_col, from_col = LAYOUT.get(name, (None, None))
    if name in schemas.TABLES:
        ddl = schemas.TABLES[name]
        if part_col and from_col:
            ddl = f"{ddl}, {part_col} DATE"
        df = spark.read.schema(ddl).parquet(path)
        return df.select(*schemas.ddl_columns(schemas.TABLES[name]))
    return spark.read.parquet(path)
