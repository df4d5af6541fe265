"""Session settings and shared storage locations.

Every job in the library runs on a caller-supplied ``SparkSession``.  Jobs
that must persist intermediate results (streaming checkpoints, written
tables, lineage cuts) put them under the cluster's shared checkpoint folder,
read from the session setting ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: UTC timestamps everywhere, AQE for runtime
# re-planning (partition coalescing and skew-join splitting).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "hirelake", **conf) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session settings."""
    location = spark.conf.get("spark.checkpoint.dir", None)
    if not location:
        location = spark.sparkContext.getCheckpointDir()
    if not location:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(location)
    return location.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the reliable checkpoint folder and drop its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` on shared storage and read it back, for results
    that several outputs need."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_enough_to_broadcast(df: DataFrame, max_rows: int = 200_000) -> bool:
    """Check that a dimension side is bounded before broadcasting it."""
    return df.limit(max_rows + 1).count() <= max_rows


def maybe_broadcast(df: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """Broadcast ``df`` only when its row count is under ``max_rows``.

    Above the bound the plain DataFrame is returned and the join falls back
    to a shuffle join (which AQE may still convert at runtime).
    """
    from pyspark.sql import functions as F

    return F.broadcast(df) if small_enough_to_broadcast(df, max_rows) else df


def spread_for_parsing(df: DataFrame) -> DataFrame:
    """Spread rows over as many partitions as ``spark.hirelake.parsePartitions``
    says before CPU-heavy work on each.

    It is off by default: large inputs have enough partitions, and this would
    shuffle whole page bodies.  Set it for small tables stored in one file."""
    partitions = df.sparkSession.conf.get("spark.hirelake.parsePartitions", None)
    return df.repartition(int(partitions)) if partitions else df


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of a local
    session.

    Python stages (page parsing, link resolution) run library code in
    Python workers.  On a cluster the package is shipped with the
    application (``spark-submit --py-files hirelake.zip``) or installed on
    the executors, so nothing is done here.  In local mode a zip of the
    package is added once per application with ``addPyFile``.
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED or not sc.master.startswith("local"):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="hirelake-pyfiles-")
    archive = os.path.join(out_dir, "hirelake.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
