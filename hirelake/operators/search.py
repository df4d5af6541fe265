"""Listing search: field filters, newest-first paging, criteria, facets
and filtered vector similarity."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.operators.cells import build_cells, reachable_cells
from hirelake.session import maybe_broadcast, new_run_dir, small_enough_to_broadcast, written

DEFAULT_AS_OF = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


def _like_pattern(text: str) -> str:
    # User % and _ stay wildcards; a backslash is literal.
    return "%" + text.replace("\\", "\\\\") + "%"


def search_listings(listings: DataFrame, source: str | None = None, query: str | None = None,
                    location: str | None = None, company: str | None = None) -> DataFrame:
    """AND of the optional filters: source equality, and case-insensitive
    ``LIKE %text%`` on title, location and company.  '' or None means no
    filter; null column values never match an active filter."""
    cond = F.lit(True)
    if source:
        cond = cond & (F.col("source") == F.lit(source))
    for col, text in (("title", query), ("location", location), ("company", company)):
        if text:
            cond = cond & F.coalesce(F.col(col).ilike(_like_pattern(text)), F.lit(False))
    return listings.where(cond)


def page_listings(listings: DataFrame, offset: int = 0, limit: int = 100) -> DataFrame:
    """Newest ``scraped_at`` first (nulls first), ties by dedup_hash then id;
    rows ``offset+1 .. offset+limit`` with their 1-based rank.  Planned as a
    top-k (``TakeOrderedAndProject``), never a full sort."""
    order = [F.col("scraped_at").desc_nulls_first(), F.col("dedup_hash").asc(), F.col("id").asc()]
    top = listings.orderBy(*order).offset(offset).limit(limit)
    return top.withColumn("rank", (F.row_number().over(Window.orderBy(*order)) + F.lit(offset)).cast("bigint"))


@dataclass
class Criteria:
    """Search criteria; ``None`` (or -1 for salary bounds) means open."""

    keyword: str | None = None
    city: str | None = None
    country: str | None = None
    min_salary: float | None = None
    max_salary: float | None = None
    days: int | None = None
    as_of: dt.datetime | None = None
    filters: list[dict] = field(default_factory=list)


def criteria_predicate(keyword: Column, city: Column, country: Column, min_salary: Column,
                       max_salary: Column, since: Column) -> Column:
    """The criteria as one predicate over listing columns; each argument may
    be a literal or a column (one query's criteria per row)."""
    kw = F.lower(keyword)
    kw_ok = (
        keyword.isNull()
        | F.coalesce(F.lower(F.col("title")).contains(kw), F.lit(False))
        | F.coalesce(F.lower(F.col("description")).contains(kw), F.lit(False))
    )
    city_ok = city.isNull() | F.coalesce(F.lower(F.col("location_city")) == F.lower(city), F.lit(False))
    country_ok = country.isNull() | F.coalesce(F.col("location_country") == country, F.lit(False))
    open_min = min_salary.isNull() | (min_salary == -1)
    min_ok = (
        open_min
        | F.coalesce(F.col("salary_max") >= min_salary, F.lit(False))
        | F.coalesce(F.col("salary_min") >= min_salary, F.lit(False))
    )
    open_max = max_salary.isNull() | (max_salary == -1)
    max_ok = open_max | F.coalesce(F.col("salary_min") <= max_salary, F.lit(False))
    days_ok = since.isNull() | F.coalesce(F.col("posted_at") >= since, F.lit(False))
    return kw_ok & city_ok & country_ok & min_ok & max_ok & days_ok


def _lit(value, typ: str) -> Column:
    return F.lit(value).cast(typ)


def filter_by_criteria(listings: DataFrame, criteria: Criteria) -> DataFrame:
    """Listings passing every active criterion; ``filters`` are
    ``{key, operator: eq|gte, value}`` on listing columns."""
    as_of = criteria.as_of or DEFAULT_AS_OF
    since = _lit(as_of - dt.timedelta(days=criteria.days), "timestamp") if criteria.days is not None else _lit(None, "timestamp")
    cond = criteria_predicate(
        _lit(criteria.keyword or None, "string"), _lit(criteria.city or None, "string"),
        _lit(criteria.country or None, "string"), _lit(criteria.min_salary, "double"),
        _lit(criteria.max_salary, "double"), since,
    )
    types = dict(listings.dtypes)
    for f in criteria.filters:
        key, op, value = f["key"], f.get("operator", "eq"), f["value"]
        typed = F.lit(value).cast(types[key])
        test = F.col(key) >= typed if op == "gte" else F.col(key) == typed
        cond = cond & F.coalesce(test, F.lit(False))
    return listings.where(cond)


def cross_posted_jobs(listings: DataFrame) -> DataFrame:
    """Openings that at least two sources advertise: equal title, company and city
    (the location before its first comma), whatever their case and white space.

    Lists the sources and hashes, the earliest ``created_at`` and the latest
    ``scraped_at``.  Listings that lack one of the three are left out."""
    def plain(c: Column) -> Column:
        return F.nullif(F.lower(F.trim(F.regexp_replace(c, r"(?U)\s+", " "))), F.lit(""))

    keys = {
        "title": plain(F.col("title")), "company": plain(F.col("company")),
        "city": plain(F.substring_index("location", ",", 1)),
    }
    rows = listings.select(*[c.alias(k) for k, c in keys.items()], "source", "dedup_hash", "created_at", "scraped_at")
    openings = rows.where(" and ".join(f"{k} is not null" for k in keys)).groupBy(*keys).agg(
        F.sort_array(F.collect_set("source")).alias("sources"),
        F.sort_array(F.collect_set("dedup_hash")).alias("dedup_hashes"),
        F.min("created_at").alias("first_seen"), F.max("scraped_at").alias("last_seen"),
    )
    return openings.where(F.size("sources") >= 2)


# Facets counted by default: facet name -> listing column (skills are exploded).
DEFAULT_FACETS = {
    "source": "source",
    "job_type": "job_type",
    "experience_level": "experience_level",
    "country": "location_country",
    "remote": "remote",
    "skill": "skills",
}


def option_catalogue(definitions: DataFrame, options: DataFrame) -> DataFrame:
    """Select options in long form, matchable by value or label (lower-cased)."""
    opts = options.join(
        definitions.where(F.col("filter_type") == "select").select(
            F.col("id").alias("filter_definition_id"), "filter_key"
        ),
        "filter_definition_id",
    )
    by_value = opts.select("filter_key", F.lower("option_value").alias("match"), "group_name")
    by_label = opts.select("filter_key", F.lower("option_label").alias("match"), "group_name")
    return by_value.unionByName(by_label).groupBy("filter_key", "match").agg(
        F.min("group_name").alias("group_name")
    )


def facet_counts(listings: DataFrame, definitions: DataFrame, options: DataFrame,
                 criteria: Criteria | None = None, facets: dict[str, str] | None = None) -> DataFrame:
    """Counts per facet value of the listings that pass the criteria, with a
    subtotal per option group (options of the facet's select filter matched
    by value or label) and a total per facet.  A listing counts once per value,
    group and facet.  ``level`` is ``value``, ``group`` or ``facet``."""
    facets = facets or DEFAULT_FACETS
    rows = filter_by_criteria(listings, criteria) if criteria else listings
    types = dict(rows.dtypes)
    values = [
        F.struct(F.lit(name).alias("facet"), (
            F.when(F.size(col) > 0, F.array_distinct(col)).otherwise(F.array(F.lit(None).cast("string")))
            if types[col].startswith("array") else F.array(F.col(col).cast("string"))
        ).alias("values"))
        for name, col in facets.items()
    ]
    # A listing's first value of a facet stands for the listing in the facet's total.
    long = rows.select(F.monotonically_increasing_id().alias("row"), F.explode(F.array(*values)).alias("f")).select(
        "row", "f.facet", F.posexplode("f.values").alias("place", "value")
    )
    cat = maybe_broadcast(option_catalogue(definitions, options))
    tagged = long.join(
        cat, (long.facet == cat.filter_key) & (F.lower(long.value) == cat.match), "left"
    ).select("row", "facet", "group_name", "value", "place")
    by_value = tagged.groupBy("facet", "group_name", "value").agg(
        F.count(F.lit(1)).alias("count"), F.count_if(F.col("place") == 0).alias("firsts")
    )
    by_group = tagged.where(F.col("group_name").isNotNull()).groupBy("facet", "group_name", "row").agg(F.lit(1).alias("one"))
    none = F.lit(None).cast("string")
    return (
        by_value.select("facet", "group_name", "value", F.lit("value").alias("level"), "count")
        .unionByName(by_group.groupBy("facet", "group_name").count()
                     .select("facet", "group_name", none.alias("value"), F.lit("group").alias("level"), "count"))
        .unionByName(by_value.groupBy("facet").agg(F.sum("firsts").alias("count"))
                     .select("facet", none.alias("group_name"), none.alias("value"), F.lit("facet").alias("level"), "count"))
    )


def _dot(a: Column, b: Column, dim: int) -> Column:
    # Unrolled so the score stays in generated code (no lambda).
    total = F.lit(0.0)
    for i in range(dim):
        term = F.get(a, i).cast("double") * F.get(b, i).cast("double")
        total = total + term
    return total


def _passes(key: str, kind: str, condition: Column) -> Column:
    """Whether a listing's column ``key`` meets a ``key, operator, value`` struct."""
    value = condition["value"].try_cast(kind)
    test = F.when(condition["operator"] == "gte", F.col(key) >= value).otherwise(F.col(key) == value)
    return F.coalesce(test, F.lit(False))


def similar_listings(listings: DataFrame, vectors: DataFrame, queries: DataFrame, k: int = 100,
                     max_queries: int = 10_000) -> DataFrame:
    """Top-k listings by cosine similarity per query vector, among listings
    with a vector that pass the query's criteria.

    ``queries`` has ``query_id, embedding`` and optional criteria columns
    (``keyword, city, country, min_salary, max_salary, since``, and ``filters``, an
    array of ``key, operator, value`` structs on listing columns).  Listings are
    grouped in cells of similar vectors.  The cells nearest to a query give it k
    first results; of the others, only cells that can hold a better one are
    scored, so the result is exact.  Query sets of more than ``max_queries`` are
    broadcast in disjoint batches.  The ``row_number() <= k`` filter plans as a
    ``WindowGroupLimit``, so each partition ships at most k rows per query
    before the final ranking.  All vectors must have one length; others raise
    an error.  A hash counts if any of its stored rows passes the criteria.
    """
    sizes = vectors.select(F.size("embedding").alias("n")).union(queries.select(F.size("embedding")))
    shortest, dim = sizes.where("n >= 0").agg(F.min("n"), F.max("n")).first()
    if shortest != dim:
        raise ValueError(f"vectors have between {shortest} and {dim} components; all must have as many")
    dim = dim or 0
    crit_types = {"keyword": "string", "city": "string", "country": "string",
                  "min_salary": "double", "max_salary": "double", "since": "timestamp"}
    q = queries
    for name, typ in crit_types.items():
        if name not in q.columns:
            q = q.withColumn(name, F.lit(None).cast(typ))
    if "filters" not in q.columns:
        q = q.withColumn("filters", F.lit(None).cast("array<struct<key:string,operator:string,value:string>>"))
    filtered = [row.key for row in q.select(F.explode("filters.key").alias("key")).distinct().collect()]
    q = q.select(
        "query_id", F.col("embedding").alias("q_vec"), F.col("filters").alias("q_filters"),
        F.sqrt(_dot(F.col("embedding"), F.col("embedding"), dim)).alias("q_norm"),
        *[F.col(n).cast(t).alias(f"q_{n}") for n, t in crit_types.items()],
    ).where(F.col("q_norm") > 0)
    searched = ["dedup_hash", "title", "description", "location_city", "location_country", "salary_min", "salary_max", "posted_at"]
    stored = listings.select(*dict.fromkeys([*searched, *filtered])).dropDuplicates()
    copies = stored.groupBy("dedup_hash").count().agg(F.max("count")).first()[0] or 1
    norm = F.sqrt(_dot(F.col("embedding"), F.col("embedding"), dim))
    cells = build_cells(vectors.where(norm > 0))
    cand = stored.join(cells.members.withColumn("l_norm", norm), "dedup_hash", "inner")
    run = new_run_dir(listings.sparkSession, "similar_listings")
    q = written(q, f"{run}/queries")
    if small_enough_to_broadcast(q, max_queries):
        batches = [q]
    else:
        # Too many queries to broadcast at once: score disjoint query batches
        # of bounded size, one broadcast each, and union the exact results.
        n = -(-q.count() // max_queries)
        batches = [q.where(F.pmod(F.xxhash64("query_id"), F.lit(n)) == i) for i in range(n)]
    pred = criteria_predicate(
        F.col("q_keyword"), F.col("q_city"), F.col("q_country"), F.col("q_min_salary"),
        F.col("q_max_salary"), F.col("q_since"),
    )
    types = dict(stored.dtypes)
    for key in filtered:
        pred = pred & F.coalesce(F.forall("q_filters", lambda f: (f["key"] != key) | _passes(key, types[key], f)), F.lit(True))
    w = Window.partitionBy("query_id").orderBy(F.col("score").desc(), F.col("dedup_hash").asc())
    out = None

    def best_of(batch: DataFrame, opened: DataFrame) -> DataFrame:
        """The first k of each query among the members of its ``opened`` cells."""
        pairs = cand.join(opened.select("query_id", "cell"), "cell").join(F.broadcast(batch), "query_id").where(pred).select(
            "query_id", "dedup_hash",
            (_dot(F.col("embedding"), F.col("q_vec"), dim) / (F.col("l_norm") * F.col("q_norm"))).alias("score"),
        )
        # A hash stored in several rows takes several places before they are collapsed.
        top = pairs.withColumn("place", F.row_number().over(w)).where(F.col("place") <= k * copies).drop("place")
        ranked = top.dropDuplicates().withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
        return ranked.select("query_id", F.col("rank").cast("int"), "dedup_hash", "score")

    for i, batch in enumerate(batches):
        reach = written(reachable_cells(batch, cells, first=4 * k), f"{run}/reach/{i}")
        kth = best_of(batch, reach.where("near")).where(F.col("rank") == k).select("query_id", F.col("score").alias("kth"))
        opened = written(
            reach.join(kth, "query_id", "left").where("near or kth is null or best >= kth").select("query_id", "cell"),
            f"{run}/opened/{i}",
        )
        part = best_of(batch, opened)
        out = part if out is None else out.unionByName(part)
    return out
