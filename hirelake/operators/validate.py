"""Item validation stages: required fields, trimming, URL check, id fallback
and the dedup hash.  Each is a ``DataFrame -> DataFrame`` transform made of
native expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelake.functions.text import col_of, first_nonempty, strip

REQUIRED_FIELDS = ["title", "company", "url", "source"]

REASON_MISSING = "missing_fields"
REASON_INVALID_URL = "invalid_url"
REASON_DUPLICATE = "duplicate"


def missing_fields(fields: list[str] | None = None) -> Column:
    """Names of the required fields that are null or exactly '', in order."""
    fields = fields or REQUIRED_FIELDS
    return F.array_compact(
        F.array(*[F.when(F.col(f).isNull() | (F.col(f) == ""), F.lit(f)) for f in fields])
    )


def require_fields(items: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Add ``missing`` (failed required fields) and ``ok`` (none failed)."""
    return items.withColumn("missing", missing_fields(fields)).withColumn(
        "ok", F.size("missing") == 0
    )


def trim_strings(items: DataFrame) -> DataFrame:
    """Strip leading and trailing Unicode white space from every top-level
    string column; other columns are unchanged."""
    return items.select(
        *[
            strip(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in items.schema.fields
        ]
    )


def url_ok(url: Column | str = "url") -> Column:
    """The URL starts with 'http' exactly (case-sensitive); null fails."""
    return F.coalesce(col_of(url).startswith("http"), F.lit(False))


def check_url(items: DataFrame) -> DataFrame:
    """Add ``url_ok`` on the trimmed URL."""
    return items.withColumn("url_ok", url_ok(strip(F.col("url"))))


def filled_external_id(external_id: Column | str = "external_id", url: Column | str = "url") -> Column:
    """The id when non-empty, else the first 16 hex digits of md5(url)."""
    ext = col_of(external_id)
    return F.when(ext.isNotNull() & (ext != ""), ext).otherwise(
        F.substring(F.md5(col_of(url)), 1, 16)
    )


def fill_external_id(items: DataFrame) -> DataFrame:
    """Replace empty ids (after trimming) with a hash of the trimmed URL."""
    return items.withColumn(
        "external_id", filled_external_id(strip(F.col("external_id")), strip(F.col("url")))
    )


def dedup_hash(source: Column | str = "source", external_id: Column | str = "external_id",
               url: Column | str = "url") -> Column:
    """md5 of ``source:external_id``; the URL stands in for an empty id."""
    ext = col_of(external_id)
    key = F.when(ext.isNotNull() & (ext != ""), ext).otherwise(col_of(url))
    return F.md5(F.concat(col_of(source), F.lit(":"), key))


def with_dedup_hash(items: DataFrame) -> DataFrame:
    return items.withColumn("dedup_hash", dedup_hash())


def fill_fallbacks(df: DataFrame, rules: dict[str, tuple[list[str], str]]) -> DataFrame:
    """For each output column, the first non-empty of the listed columns,
    else the constant default.  ``rules`` maps output name to
    ``([columns...], default)``."""
    return df.withColumns(
        {name: first_nonempty(*cols, default=default) for name, (cols, default) in rules.items()}
    )
