"""Merge-on-read tables against a dictionary, over random changes."""

from __future__ import annotations

import random

from hirelake.sources import merged


def test_reads_equal_plain_updates(spark, scratch):
    rng, path = random.Random(4), f"{scratch}/table"
    rows = {k: [(k, f"v{k}")] for k in range(20)}
    schema = "key long, value string"
    frame = lambda found: spark.createDataFrame([r for rows in found.values() for r in rows], schema)
    merged.start(frame(rows), path)
    merged.start(frame({}), path)  # a restart leaves the first state as it is
    history, bases = {-1: dict(rows)}, 0
    for batch in range(6):
        keys = rng.sample(range(30), 5)
        changes = {k: [(k, f"{batch}-{i}") for i in range(rng.choice([0, 1, 2]))] for k in keys}
        for _ in range(2):  # a replayed batch changes nothing
            merged.write_changes(
                frame(changes), spark.createDataFrame([(k,) for k in changes], "key long"), path, batch
            )
            bases += merged.compact(spark, path, batch)
        rows |= changes
        history[batch] = dict(rows)
        assert sorted(map(tuple, merged.read_merged(spark, path).collect())) == sorted(r for v in rows.values() for r in v)
    assert 0 < bases < 12
    for batch, state in history.items():
        assert sorted(map(tuple, merged.read_merged(spark, path, batch).collect())) == sorted(
            r for v in state.values() for r in v
        )
