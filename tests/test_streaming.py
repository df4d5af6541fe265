"""Streaming forms against their batch forms: several micro-batches, a
restart from the checkpoint halfway, and a replayed run that must change
nothing.  Input is the stored events and items, cut by time into files so
that no row is late."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil
import time

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.testing import assertDataFrameEqual
from hirelake.operators import monitor as M
from hirelake.operators.validate import with_dedup_hash
from hirelake.plans import ingest
from hirelake.schemas import TABLES
from hirelake.sources.tables import read_table
from hirelake.streaming import jobs as SJ
from hirelake.streaming.alerts import ALERT_COLUMNS, AlertStream, probe_streaks, rate_streaks

KEY = ["metric", "spider", "label", "window_start"]


def _split_by_time(df, ts, path, parts=4):
    """Write ``df`` as ``parts`` folders of rows in time order; returns the
    folders in order."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(ts, df.columns[0])))
    out = []
    for i in range(1, parts + 1):
        folder = f"{path}/part{i}"
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(folder)
        out.append(folder)
    return out


_FED = [0]


def _feed(folders, inbox):
    """Copy pre-written part files into the watched folder with strictly
    increasing modification times, the order a file stream reads them in."""
    for f in folders:
        for name in glob.glob(f"{f}/*.parquet"):
            target = f"{inbox}/{f.rsplit('/', 1)[1]}-{name.rsplit('/', 1)[1]}"
            shutil.copy(name, target)
            _FED[0] += 1
            stamp = time.time() - 3600 + _FED[0]
            os.utime(target, (stamp, stamp))


def test_stream_rates_equal_batch_across_restart(spark, sf01, scratch):
    events = read_table(spark, sf01, "crawl_events")
    parts = _split_by_time(events, "ts", f"{scratch}/parts")
    inbox = f"{scratch}/inbox"
    os.makedirs(inbox)
    sink, ckpt = f"{scratch}/rates", f"{scratch}/ckpt"

    def run():
        stream = SJ.read_stream(spark, inbox, "crawl_events", max_files_per_trigger=1)
        SJ.stream_event_rates(stream, sink, ckpt)

    _feed(parts[:2], inbox)
    run()
    _feed(parts[2:], inbox)
    run()
    run()
    streamed = SJ.latest_rates(spark, sink)
    batch = M.event_rates(events)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch.select(*streamed.columns)).count() == 0


def test_null_labels_keep_their_windows(spark, scratch):
    """Made-up events without a label, in two batches that share a window."""
    start = dt.datetime(2024, 3, 1, 12)
    rows = [{"event_id": i, "kind": "item", "spider": "s", "label": None, "ts": start + dt.timedelta(minutes=m)}
            for i, m in enumerate([0, 1, 2, 3, 40])]
    inbox = f"{scratch}/inbox"
    os.makedirs(inbox)
    for i, part in enumerate((rows[:2], rows[2:])):
        names = TABLES["crawl_events"]
        spark.createDataFrame(part, "event_id long, kind string, spider string, label string, ts timestamp").createOrReplaceTempView("made_up")
        typed = spark.createDataFrame([], names).unionByName(spark.table("made_up"), allowMissingColumns=True)
        typed.coalesce(1).write.parquet(f"{scratch}/events/part{i}")
        _feed([f"{scratch}/events/part{i}"], inbox)
        SJ.stream_event_rates(SJ.read_stream(spark, inbox, "crawl_events"), f"{scratch}/rates", f"{scratch}/ckpt")
    events = spark.read.parquet(f"{scratch}/events/*")
    assertDataFrameEqual(SJ.latest_rates(spark, f"{scratch}/rates"), M.event_rates(events))
    final = SJ.final_rates(spark, f"{scratch}/rates")
    assert {r.window_start for r in final.collect()} == {start + dt.timedelta(minutes=m) for m in range(-4, 4)}


def _batch_alerts(events):
    errors = M.error_rate_alerts(M.event_rates(events)).withColumn("kind", F.lit("error_rate"))
    down = M.downtime_alerts(events).withColumns({"kind": F.lit("downtime"), "label": F.lit(None).cast("string")})
    return errors.select(*ALERT_COLUMNS).unionByName(down.select(*ALERT_COLUMNS))


def test_alerts_are_appended_in_the_stream_and_equal_batch(spark, sf01, scratch):
    events = read_table(spark, sf01, "crawl_events")
    inbox = f"{scratch}/inbox"
    os.makedirs(inbox)
    alerts = AlertStream(spark, f"{scratch}/out")
    raised = []
    for part in _split_by_time(events, "ts", f"{scratch}/parts", parts=3):
        _feed([part], inbox)
        alerts.run(SJ.read_stream(spark, inbox, "crawl_events"))
        raised.append(alerts.raised().count())
    assert 0 < raised[0] < raised[1] < raised[2]
    assertDataFrameEqual(alerts.current(), _batch_alerts(events))
    arrived = spark.read.parquet(f"{scratch}/out/probes/arrived")
    last = arrived.agg(F.max("batch_id")).first()[0]
    rows = arrived.where(F.col("batch_id") == last).drop("batch_id")
    alerts._settle_probes(spark.createDataFrame(rows.collect(), rows.schema), last)  # replayed
    assertDataFrameEqual(alerts.current(), _batch_alerts(events))


def test_streaks_go_on_in_later_batches(spark):
    """Made-up probes and error windows, cut in the middle of each streak."""
    at = lambda minute: dt.datetime(2024, 3, 1, 12) + dt.timedelta(minutes=minute)
    probe = lambda rows: spark.createDataFrame(
        [(i, "s", at(i), v) for i, v in rows], "event_id long, spider string, ts timestamp, value double"
    )
    none = spark.createDataFrame([], "spider string, label string, first_at timestamp, last_at timestamp, n long, alerted boolean, open boolean")
    first = probe_streaks(none, probe([(0, 0.0), (1, 1.0), (2, 0.0), (3, 0.0)]))
    assert sorted((r.first_at, r.n, r.open) for r in first.collect()) == [(at(0), 1, False), (at(2), 2, True)]
    then = probe_streaks(first.where("open").select(*none.columns), probe([(4, 0.0), (5, None), (6, 0.0)]))
    assert sorted((r.first_at, r.n, r.open) for r in then.collect()) == [(at(2), 3, False), (at(6), 1, True)]

    window = lambda rows: spark.createDataFrame(
        [("errors", "s", None, at(i), rate) for i, rate in rows],
        "metric string, spider string, label string, window_end timestamp, rate double",
    )
    first = rate_streaks(none, window([(0, 0.2), (1, 0.2), (2, 0.1), (3, 0.5)]), 0.1, 60).withColumn("open", F.col("n") == 1)
    assert sorted((r.first_at, r.n) for r in first.collect()) == [(at(0), 2), (at(3), 1)]
    then = rate_streaks(first.where("open").select(*none.columns), window([(4, 0.2), (6, 0.2)]), 0.1, 60)
    assert sorted((r.first_at, r.last_at, r.n) for r in then.collect()) == [(at(3), at(4), 2), (at(6), at(6), 1)]
