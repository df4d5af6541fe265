"""Helpers shared by the corpus operators: Arrow passes over rows, stored
intermediate tables, and gapless numbering without a global sort."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hirelake.session import new_run_dir, ship_package


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    This cuts the lineage, survives lost executors, and gives the planner the
    true size of the table."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(
    df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """``mapInArrow`` with this package at hand in the Python workers."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def slices(batches: Iterator[pa.RecordBatch], rows: int, max_bytes: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into pieces of at most ``rows`` rows and about
    ``max_bytes`` bytes, so that the memory of a pass doesn't follow the
    length of the texts."""
    for batch in batches:
        start, step = 0, rows
        if batch.num_rows:
            step = max(1, min(rows, int(batch.num_rows * max_bytes / max(batch.nbytes, 1))))
        while start < batch.num_rows:
            yield batch.slice(start, step)
            start += step


def number_within(df: DataFrame, group: str, name: str) -> DataFrame:
    """Add ``position``: gapless from 0 within each value of the integer
    column ``group``, in no promised order.

    Rows are counted where they lie and the counts of earlier partitions are
    added, so neither a sort nor a task per group is needed.  ``df`` must not
    have columns named ``part``, ``place``, ``before`` or ``position``."""
    fields = df.schema

    def count(batches):
        part, seen = TaskContext.get().partitionId(), {}
        for batch in batches:
            groups = batch.column(fields.fieldNames().index(group)).to_numpy(zero_copy_only=False)
            order = np.argsort(groups, kind="stable")
            values, starts, counts = np.unique(groups[order], return_index=True, return_counts=True)
            base = np.array([seen.get(int(v), 0) for v in values], dtype=np.int64)
            place = np.empty(len(groups), dtype=np.int64)
            place[order] = np.arange(len(groups)) + np.repeat(base - starts, counts)
            for value, n in zip(values.tolist(), counts.tolist()):
                seen[value] = seen.get(value, 0) + n
            columns = [*batch.columns, pa.array(np.full(len(groups), part, dtype=np.int64)), pa.array(place)]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "part", "place"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    placed = stored(map_batches(df, count, f"{columns}, part bigint, place bigint"), name)
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy(group, "part")
        .agg(F.count("*").alias("rows"))
        .select(group, "part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
    )
    return (
        placed.join(stored(offsets, f"{name}_offsets"), [group, "part"])
        .withColumn("position", F.col("before") + F.col("place"))
        .drop("part", "place", "before")
    )
