"""Keyed change application and constraint audits for tables stored as
plain files (no MERGE, no enforced keys)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def apply_changes(table: DataFrame, changes: DataFrame, key: str, mode: str = "upsert", order: str | None = None):
    """Apply ``changes`` (``key`` plus ``values: map<string,string>`` of field
    to new value) to ``table``.

    ``upsert``: a changed key gets the full new row (fields not named are
    null), new keys are added.  ``patch``: only named fields change, unknown
    field names are ignored, changes to unknown keys are rejected.
    ``insert_missing``: only keys not in the table are added.  Of several
    changes for one key the last by the column ``order`` counts, ties and no
    ``order`` settled by the values' JSON text; the others are rejected.  Returns
    ``(table, rejected)``; ``rejected`` lists changes with a ``reason``.
    """
    fields = [c for c in table.columns if c != key]
    types = dict(table.dtypes)

    def value_of(name: str):
        raw = F.col("values")[name]
        typ = types[name]
        if typ.startswith("array"):
            return F.when(raw.isNotNull(), F.from_json(raw, typ))
        return raw.try_cast(typ)

    if mode not in ("upsert", "patch", "insert_missing"):
        raise ValueError(f"unknown mode {mode}")
    last = [F.col(order).desc()] if order else []
    text = F.to_json(F.map_from_entries(F.array_sort(F.map_entries("values"))))
    ranked = changes.withColumn("_place", F.row_number().over(Window.partitionBy(key).orderBy(*last, text)))
    latest = ranked.where("_place = 1").select(key, "values")
    repeated = ranked.where("_place > 1").select(key, F.lit("repeated_key").alias("reason"))
    new_rows = latest.select(key, *[value_of(f).alias(f) for f in fields])
    known = table.select(key)
    if mode == "upsert":
        kept = table.join(new_rows.select(key), key, "left_anti")
        return kept.unionByName(new_rows), repeated
    if mode == "insert_missing":
        added = new_rows.join(known, key, "left_anti")
        return table.unionByName(added), repeated
    rejected = latest.join(known, key, "left_anti").select(key, F.lit("unknown_key").alias("reason"))
    patches = latest.join(known, key, "left_semi").alias("c")
    joined = table.alias("t").join(patches, key, "left")
    cols = [F.col(key)]
    for f in fields:
        named = F.coalesce(F.map_contains_key(F.col("c.values"), F.lit(f)), F.lit(False))
        cols.append(F.when(named, value_of(f)).otherwise(F.col(f"t.{f}")).alias(f))
    return joined.select(*cols), rejected.unionByName(repeated)


def audit_not_null(table: DataFrame, name: str, columns: list[str], row_id: str = "id") -> DataFrame:
    """One row per null in ``columns``, found in one pass."""
    broken = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in columns]))
    return table.select(F.lit(name).alias("table_name"), F.explode(broken).alias("rule"), F.col(row_id).alias("row_id"))


def audit_unique(table: DataFrame, name: str, keys: list[str], rule: str, row_id: str = "id") -> DataFrame:
    """Rows whose key occurs more than once (found by a partial aggregate,
    then a semi-join back)."""
    repeated = table.groupBy(*keys).count().where(F.col("count") > 1).drop("count")
    return table.join(repeated, keys, "left_semi").select(
        F.lit(name).alias("table_name"), F.lit(rule).alias("rule"), F.col(row_id).alias("row_id")
    )


def audit_foreign_key(child: DataFrame, name: str, column: str, parent: DataFrame, parent_key: str,
                      row_id: str = "id") -> DataFrame:
    """Child rows whose reference has no parent row (their removal is the
    cascade delete)."""
    orphans = child.join(parent.select(F.col(parent_key).alias(column)), column, "left_anti")
    return orphans.where(F.col(column).isNotNull()).select(
        F.lit(name).alias("table_name"), F.lit(f"fk:{column}").alias("rule"), F.col(row_id).alias("row_id")
    )


def audit_listing_constraints(listings: DataFrame, definitions: DataFrame, options: DataFrame) -> DataFrame:
    """Violations of the listing and filter-option rules, one row each."""
    return (
        audit_not_null(listings, "listings", ["title", "company", "url", "source", "dedup_hash"])
        .unionByName(audit_unique(listings.where(F.col("dedup_hash").isNotNull()), "listings", ["dedup_hash"], "unique:dedup_hash"))
        .unionByName(audit_foreign_key(options, "filter_options", "filter_definition_id", definitions, "id"))
        .unionByName(audit_unique(options, "filter_options", ["filter_definition_id", "option_value"], "unique:option"))
    )
