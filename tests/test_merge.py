"""Keyed changes in all three modes, with repeated keys; made-up rows."""

from __future__ import annotations

import pytest

from hirelake.operators.merge import apply_changes, audit_not_null


@pytest.mark.parametrize("mode, expected, rejected", [
    ("upsert", {"a": (5, None), "b": (2, "y"), "new": (9, None)}, [("a", "repeated_key")]),
    ("patch", {"a": (5, "x"), "b": (2, "y")}, [("a", "repeated_key"), ("new", "unknown_key")]),
    ("insert_missing", {"a": (1, "x"), "b": (2, "y"), "new": (9, None)}, [("a", "repeated_key")]),
])
def test_one_change_per_key_counts(spark, mode, expected, rejected):
    table = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y")], "id string, pages int, name string")
    changes = spark.createDataFrame(
        [("a", {"pages": "4"}, 1), ("a", {"pages": "5"}, 2), ("new", {"pages": "9", "other": "z"}, 1)],
        "id string, values map<string,string>, at int",
    )
    got, refused = apply_changes(table, changes, "id", mode, order="at")
    assert {r.id: (r.pages, r.name) for r in got.collect()} == expected
    assert got.count() == len(expected)
    assert sorted((r.id, r.reason) for r in refused.collect()) == rejected


def test_nulls_are_listed_once_each(spark):
    table = spark.createDataFrame([(1, None, None), (2, "x", None), (3, "x", "y")], "id int, a string, b string")
    got = sorted((r.rule, r.row_id) for r in audit_not_null(table, "t", ["a", "b"]).collect())
    assert got == [("not_null:a", 1), ("not_null:b", 1), ("not_null:b", 2)]
