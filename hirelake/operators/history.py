"""What the item log tells over time: every version of a posting, and the demand
and pay of skills by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.operators.dedup import first_arrivals

VERSIONED = ["title", "company", "location", "salary", "description"]


def _runs(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Merge neighbours, in order of ``at`` within ``keys``, that have equal ``state``s."""
    order = Window.partitionBy(*keys).orderBy("at")
    new = F.when(F.row_number().over(order) == 1, True).otherwise(~F.col("state").eqNullSafe(F.lag("state").over(order)))
    runs = rows.withColumn("new", new.cast("int")).withColumn("run", F.sum("new").over(order))
    return runs.groupBy(*keys, "run").agg(
        F.min("at").alias("at"), F.min_by("state", "at").alias("state"), F.sum("sightings").alias("sightings")
    )


def posting_versions(items: DataFrame) -> DataFrame:
    """Every version of each posting in ``items``, with the time it held.

    Sightings of a ``dedup_hash`` are ordered by ``(scraped_at, seq)``.  A version
    starts where title, company, location, salary or description differs from the
    sighting before; null differs from ''.  It holds until the next one starts.

    Equal sightings are first merged day by day, so a posting seen very often
    reaches its last task as one row for each day and change."""
    rows = items.select(
        "dedup_hash", F.to_date("scraped_at").alias("day"), F.struct("scraped_at", "seq").alias("at"),
        F.struct(*VERSIONED).alias("state"), F.lit(1).cast("bigint").alias("sightings"),
    )
    versions = _runs(_runs(rows, ["dedup_hash", "day"]).drop("run", "day"), ["dedup_hash"])
    next_start = F.lead("at").over(Window.partitionBy("dedup_hash").orderBy("run"))
    return versions.select(
        "dedup_hash", F.col("run").cast("int").alias("version"), "state.*", F.col("at.scraped_at").alias("valid_from"),
        next_start["scraped_at"].alias("valid_to"), "sightings",
    )


def exact_median(values: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``keys, n, median`` over the non-null ``value``s of each group; the mean of the
    middle two for an even number.

    Equal values are counted first and only the counts are put in order, so no
    group's rows are gathered in one task."""
    counts = values.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count("*").alias("count"))
    group = Window.partitionBy(*keys)
    upto = F.sum("count").over(group.orderBy(value).rowsBetween(Window.unboundedPreceding, 0))
    ranked = counts.withColumns({"upto": upto, "n": F.sum("count").over(group)})

    def holds(rank: Column) -> Column:
        return (F.col("upto") - F.col("count") < rank) & (rank <= F.col("upto"))

    low, high = F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1
    return ranked.groupBy(*keys).agg(
        F.max("n").alias("n"),
        ((F.max(F.when(holds(low), F.col(value))) + F.max(F.when(holds(high), F.col(value)))) / 2).alias("median"),
    )


def skill_demand(items: DataFrame) -> DataFrame:
    """Postings and typical yearly pay in US dollars for each skill and month, from
    accepted, enriched items.

    A posting that several spiders found counts once, in the month it was first
    scraped.  ``share`` is of all postings of the month."""
    first = first_arrivals(items, ["dedup_hash"]).select("seq")
    salary = F.col("salary_normalized")
    pay = F.when((salary["period"] == "year") & (salary["currency"] == "USD"), salary["min"])
    postings = items.join(first, "seq", "left_semi").select(
        F.trunc("scraped_at", "month").alias("month"), F.array_distinct("skills").alias("skills"), pay.alias("pay")
    )
    months = postings.groupBy("month").agg(F.count("*").alias("all_postings"))
    tagged = postings.select("month", F.explode("skills").alias("skill"), "pay")
    counts = tagged.groupBy("month", "skill").agg(F.count("*").alias("postings"))
    return counts.join(months, "month").join(exact_median(tagged, ["month", "skill"], "pay"), ["month", "skill"], "left").select(
        "month", "skill", "postings", (F.col("postings") / F.col("all_postings")).alias("share"),
        F.coalesce("n", F.lit(0)).alias("paid_postings"), F.col("median").alias("median_pay"),
    )
