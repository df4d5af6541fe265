"""Merge-on-read tables: each batch writes only the rows of the keys it changed.

Under the table's folder lie

- ``base/through=N``: the whole table after batch N (-1: as it was at first)
- ``keys/batch_id=N``: the keys that batch N changed
- ``changes/batch_id=N``: all rows of these keys after batch N, none for a key
  that was removed

A reader takes a key's rows from the last batch that changed it, else from the
base.  :func:`compact` folds the changes into a new base once they have grown to
a set share of it, so that over time a row is rewritten a bounded number of
times.  Folders are only replaced by the batch that they belong to, so writing a
batch again changes nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def finished_parts(spark: SparkSession, path: str, name: str) -> list[int]:
    """The numbers ``N`` of the folders ``path/name=N`` that were written whole."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{path}/{name}=*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(int(f.getPath().getParent().getName().split("=")[1]) for f in found or [])


def start(rows: DataFrame, path: str) -> None:
    """Store the table as it was before the first batch, unless that is done."""
    if not finished_parts(rows.sparkSession, f"{path}/base", "through"):
        rows.write.mode("overwrite").parquet(f"{path}/base/through=-1")


def write_changes(rows: DataFrame, keys: DataFrame, path: str, batch_id: int) -> None:
    """Let ``rows`` replace all rows of ``keys``, a table with the key column alone."""
    keys.write.mode("overwrite").parquet(f"{path}/keys/batch_id={batch_id}")
    rows.write.mode("overwrite").parquet(f"{path}/changes/batch_id={batch_id}")


def _since(spark: SparkSession, path: str, through: int, last: int | None) -> list[int]:
    batches = finished_parts(spark, f"{path}/changes", "batch_id")
    return [b for b in batches if b > through and (last is None or b <= last)]


def read_merged(spark: SparkSession, path: str, last: int | None = None) -> DataFrame:
    """The table after batch ``last``, or after the last batch written."""
    bases = finished_parts(spark, f"{path}/base", "through")
    return _merged(spark, path, max(b for b in bases if last is None or b <= last), last)


def _merged(spark: SparkSession, path: str, through: int, last: int | None) -> DataFrame:
    """The base of batch ``through`` with the changes up to batch ``last``."""
    base = spark.read.parquet(f"{path}/base/through={through}")
    batches = _since(spark, path, through, last)
    if not batches:
        return base

    def of_batches(name: str) -> DataFrame:
        folders = [f"{path}/{name}/batch_id={b}" for b in batches]
        return spark.read.option("basePath", f"{path}/{name}").parquet(*folders)

    keys = of_batches("keys")
    key = keys.columns[0]
    newest = keys.groupBy(key).agg(F.max("batch_id").alias("batch_id"))
    current = of_batches("changes").join(newest, [key, "batch_id"], "left_semi").select(*base.columns)
    return base.join(newest, key, "left_anti").select(*base.columns).unionByName(current)


def compact(spark: SparkSession, path: str, batch_id: int, share: float = 0.5) -> bool:
    """After batch ``batch_id``: write a new base if the changes since the last one
    have more rows than ``share`` of it.  Row counts come from the file footers."""
    through = max(b for b in finished_parts(spark, f"{path}/base", "through") if b < batch_id)
    changed = sum(
        spark.read.parquet(f"{path}/changes/batch_id={b}").count() for b in _since(spark, path, through, batch_id)
    )
    if changed <= share * spark.read.parquet(f"{path}/base/through={through}").count():
        return False
    _merged(spark, path, through, batch_id).write.mode("overwrite").parquet(f"{path}/base/through={batch_id}")
    return True
