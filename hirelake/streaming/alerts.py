"""Error-rate and downtime alerts raised while crawl events stream in.

Two queries run over the events.  One counts errors in sliding windows, one
follows liveness probes.  A batch looks only at what it settles, windows or
probes that no later event can change, and at the streaks still open: at most one
for each series, kept in a table that every batch writes anew.  A streak that
has held long enough gives one alert, in the batch that finds it.  Nothing is
read again, however long the history grows, and a replayed batch writes the same
rows to the same folders.

Under the caller's folder, ``rates`` and ``probes`` hold what the two queries
keep, and ``alerts`` the alerts of both."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake.streaming import jobs as SJ

ALERT_COLUMNS = ["kind", "spider", "label", "started_at", "severity"]
STREAK = "spider string, label string, first_at timestamp, last_at timestamp, n bigint, alerted boolean, open boolean"


def _seconds(n: int) -> Column:
    return F.make_dt_interval(secs=F.lit(n))


def rate_streaks(known: DataFrame, windows: DataFrame, threshold: float, slide_seconds: int) -> DataFrame:
    """Runs of error windows above ``threshold`` that follow each other step by
    step, those of ``known`` continued."""
    firing = windows.where((F.col("metric") == "errors") & (F.col("rate") > F.lit(threshold))).select(
        "spider", "label", F.col("window_end").alias("first_at"), F.col("window_end").alias("last_at"),
        F.lit(1).cast("bigint").alias("n"), F.lit(False).alias("alerted"),
    )
    series = Window.partitionBy("spider", "label").orderBy("first_at")
    gap = F.col("first_at") > F.lag("last_at").over(series) + _seconds(slide_seconds)
    rows = known.drop("open").unionByName(firing).withColumn("gap", F.coalesce(gap, F.lit(True)).cast("int"))
    return rows.withColumn("run", F.sum("gap").over(series)).groupBy("spider", "label", "run").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), F.sum("n").alias("n"),
        F.bool_or("alerted").alias("alerted"),
    )


def probe_streaks(known: DataFrame, probes: DataFrame) -> DataFrame:
    """Runs of down probes of a spider with no other probe between them, those of
    ``known`` continued; ``open`` if the last probe is part of the run."""
    down = F.coalesce(F.col("value") == 0, F.lit(False))
    new = probes.select(
        "spider", F.col("ts").alias("first_at"), F.col("ts").alias("last_at"), F.lit(1).cast("bigint").alias("n"),
        F.lit(False).alias("alerted"), "event_id", down.alias("down"),
    )
    before = known.drop("open", "label").withColumns({"event_id": F.lit(None).cast("bigint"), "down": F.lit(True)})
    order = Window.partitionBy("spider").orderBy("first_at", "event_id").rowsBetween(Window.unboundedPreceding, 0)
    ups = F.count_if(~F.col("down"))
    rows = before.unionByName(new).withColumns({"ups": ups.over(order), "all_ups": ups.over(Window.partitionBy("spider"))})
    return rows.where("down").groupBy("spider", "ups", "all_ups").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), F.sum("n").alias("n"),
        F.bool_or("alerted").alias("alerted"),
    ).withColumns({"label": F.lit(None).cast("string"), "open": F.col("ups") == F.col("all_ups")})


def _alerts(streaks: DataFrame, kind: str, severity: str, hold_seconds: int) -> DataFrame:
    """An alert for each streak that has held long enough and has none yet."""
    return streaks.where(_held(hold_seconds) & ~F.col("alerted")).select(
        F.lit(kind).alias("kind"), "spider", "label", (F.col("first_at") + _seconds(hold_seconds)).alias("started_at"),
        F.lit(severity).alias("severity"),
    )


def _held(hold_seconds: int) -> Column:
    return F.unix_micros("last_at") - F.unix_micros("first_at") >= hold_seconds * 1_000_000


def _keep(streaks: DataFrame, path: str, batch_id: int, hold_seconds: int) -> None:
    """Store the streaks that later rows can continue."""
    alerted = F.col("alerted") | _held(hold_seconds)
    kept = streaks.where("open").withColumn("alerted", alerted)
    kept.select("spider", "label", "first_at", "last_at", "n", "alerted", "open").write.mode("overwrite").parquet(
        f"{path}/batch_id={batch_id}"
    )


def _known(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """The streaks left open by batch ``batch_id``; none before the first one."""
    if batch_id < 0:
        return spark.createDataFrame([], STREAK)
    return spark.read.schema(STREAK).parquet(f"{path}/batch_id={batch_id}")


class AlertStream:
    """Alerts over crawl events under the folder ``out``; with the same folder, a
    later run resumes."""

    def __init__(self, spark: SparkSession, out: str, threshold: float = 0.1, rate_hold: int = 120,
                 slide_seconds: int = 60, down_hold: int = 60, watermark: str = "10 minutes"):
        self.spark, self.out, self.threshold, self.watermark = spark, out, threshold, watermark
        self.rate_hold, self.slide_seconds, self.down_hold = rate_hold, slide_seconds, down_hold

    def run(self, events: DataFrame, processing_time: str | None = None, wait: bool = True) -> None:
        """Start both queries, or drain what has arrived."""
        SJ.stream_event_rates(
            events, f"{self.out}/rates", f"{self.out}/checkpoints/rates", self.watermark,
            processing_time=processing_time, wait=wait, on_settled=self._settle_rates,
        )
        probes = events.where(F.col("kind") == "probe").withWatermark("ts", self.watermark)
        probes = probes.dropDuplicatesWithinWatermark(["event_id"]).select("event_id", "spider", "ts", "value")
        writer = probes.writeStream.option("checkpointLocation", f"{self.out}/checkpoints/probes")
        SJ.finish(SJ.triggered(writer.foreachBatch(self._settle_probes), processing_time).start(), wait)

    def _append(self, alerts: DataFrame, source: str, batch_id: int) -> None:
        alerts.write.mode("overwrite").parquet(f"{self.out}/alerts/source={source}/batch_id={batch_id}")

    def _settle_rates(self, batch_id: int, settled_until) -> None:
        path = f"{self.out}/rates/streaks"
        windows = self.spark.read.parquet(f"{self.out}/rates/final/batch_id={batch_id}")
        streaks = rate_streaks(_known(self.spark, path, batch_id - 1), windows, self.threshold, self.slide_seconds)
        next_window = F.col("last_at") + _seconds(self.slide_seconds)
        streaks = streaks.withColumn("open", F.coalesce(next_window > F.lit(settled_until).cast("timestamp"), F.lit(True)))
        self._append(_alerts(streaks, "error_rate", "warning", self.rate_hold), "rates", batch_id)
        _keep(streaks, path, batch_id, self.rate_hold)

    def _settle_probes(self, batch: DataFrame, batch_id: int) -> None:
        """Probes wait until later ones can no longer come before them."""
        pending, path = f"{self.out}/probes/pending", f"{self.out}/probes/streaks"
        batch.write.mode("overwrite").parquet(f"{self.out}/probes/arrived/batch_id={batch_id}")
        probes = self.spark.read.parquet(f"{self.out}/probes/arrived/batch_id={batch_id}")
        if batch_id:
            probes = probes.unionByName(self.spark.read.parquet(f"{pending}/batch_id={batch_id - 1}"))
        until = probes.agg((F.max("ts") - F.expr(f"interval {self.watermark}")).alias("t")).first().t
        settled = F.coalesce(F.col("ts") < F.lit(until).cast("timestamp"), F.lit(False))
        probes.where(~settled).write.mode("overwrite").parquet(f"{pending}/batch_id={batch_id}")
        streaks = probe_streaks(_known(self.spark, path, batch_id - 1), probes.where(settled))
        self._append(_alerts(streaks, "downtime", "critical", self.down_hold), "probes", batch_id)
        _keep(streaks, path, batch_id, self.down_hold)

    def raised(self) -> DataFrame:
        """The alerts appended so far."""
        return self.spark.read.parquet(f"{self.out}/alerts").select(*ALERT_COLUMNS)

    def current(self) -> DataFrame:
        """The alerts appended so far and those that open windows and waiting
        probes give, should nothing more arrive."""
        known = SJ.last_generation(self.spark, f"{self.out}/rates/streaks")
        windows = SJ.last_generation(self.spark, f"{self.out}/rates/open")
        rates = rate_streaks(known, windows, self.threshold, self.slide_seconds)
        known = SJ.last_generation(self.spark, f"{self.out}/probes/streaks")
        probes = probe_streaks(known, SJ.last_generation(self.spark, f"{self.out}/probes/pending"))
        return (
            self.raised().unionByName(_alerts(rates, "error_rate", "warning", self.rate_hold))
            .unionByName(_alerts(probes, "downtime", "critical", self.down_hold))
        )
