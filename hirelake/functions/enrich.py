"""Native column expressions for listing enrichment.

Locations, salaries, skills, job types, seniority, relative posting dates
and the remote flag are derived with built-in Spark expressions only, so
they stay inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelake.functions.text import col_of, strip

# Skill vocabulary, in output order.  Each term is matched literally between
# two word boundaries in the lower-cased description.
SKILL_TERMS = [
    "python", "javascript", "java", "c++", "c#", "ruby", "php", "go", "rust",
    "react", "angular", "vue", "node.js", "django", "flask", "spring",
    "aws", "azure", "gcp", "docker", "kubernetes", "terraform",
    "sql", "postgresql", "mysql", "mongodb", "redis", "elasticsearch",
    "machine learning", "deep learning", "tensorflow", "pytorch",
    "git", "ci/cd", "agile", "scrum", "rest api", "graphql",
]

# Job-type rules: first substring (of the lower-cased text) that matches wins.
JOB_TYPE_RULES = [
    ("full", "full-time"),
    ("part", "part-time"),
    ("contract", "contract"),
    ("intern", "internship"),
    ("temporary", "temporary"),
]
# How many of the rules each site applies; other sources apply none.
JOB_TYPE_RULES_PER_SOURCE = {"linkedin": 5, "indeed": 3, "glassdoor": 0}

# Seniority rules, in order: any listed substring maps to the level.
SENIORITY_RULES = [
    (("entry", "associate"), "entry"),
    (("mid",), "mid"),
    (("senior", "lead"), "senior"),
    (("director", "executive"), "executive"),
]

DEFAULT_COUNTRY = "United States"
SALARY_CURRENCY = "USD"
HOURS_PER_WEEK = 40
WEEKS_PER_YEAR = 52

# Relative posting time: "<n> <unit>[s] ago" with ASCII digits.
RELATIVE_DATE_PATTERN = r"(\d+)\s+(minute|hour|day|week|month)s?\s+ago"
# Length of each relative-date unit in seconds (a month is 30 days).
UNIT_SECONDS = {"minute": 60, "hour": 3600, "day": 86400, "week": 7 * 86400, "month": 30 * 86400}


def parse_location(c: Column | str) -> Column:
    """Free-text location to ``{raw, city, state, country}``.

    Comma-separated parts are trimmed and assigned by position; with fewer
    than three parts the country is the default.  Null or '' gives null.
    """
    c = col_of(c)
    parts = F.split(c, ",")
    n = F.size(parts)
    city = strip(F.get(parts, 0))
    state = F.when(n >= 2, strip(F.get(parts, 1)))
    country = F.when(n >= 3, strip(F.get(parts, 2))).otherwise(F.lit(DEFAULT_COUNTRY))
    parsed = F.struct(
        c.alias("raw"), city.alias("city"), state.alias("state"), country.alias("country")
    )
    return F.when(c.isNotNull() & (c != ""), parsed)


def normalize_salary(c: Column | str) -> Column:
    """Free-text salary to ``{raw, min, max, currency, period}``.

    ``$`` and ``,`` are removed and the text lower-cased; the period is hour,
    month or year by keyword; the first two ASCII numbers are the bounds
    (one number fills both); hourly pay with a non-zero minimum becomes
    ``(x * 40) * 52`` per year.  Null or '' gives null.
    """
    c = col_of(c)
    text = F.lower(F.translate(c, "$,", ""))
    period = (
        F.when(text.contains("hour") | text.contains("/hr"), F.lit("hour"))
        .when(text.contains("month") | text.contains("/mo"), F.lit("month"))
        .otherwise(F.lit("year"))
    )
    nums = F.regexp_extract_all(text, F.lit(r"(\d+(?:\.\d+)?)"), 1)
    lo = F.get(nums, 0).try_cast("double")
    hi = F.coalesce(F.get(nums, 1), F.get(nums, 0)).try_cast("double")
    annualise = (period == "hour") & lo.isNotNull() & (lo != 0)
    factor_lo = (lo * HOURS_PER_WEEK) * WEEKS_PER_YEAR
    factor_hi = (hi * HOURS_PER_WEEK) * WEEKS_PER_YEAR
    parsed = F.struct(
        c.alias("raw"),
        F.when(annualise, factor_lo).otherwise(lo).alias("min"),
        F.when(annualise, factor_hi).otherwise(hi).alias("max"),
        F.lit(SALARY_CURRENCY).alias("currency"),
        F.when(annualise, F.lit("year")).otherwise(period).alias("period"),
    )
    return F.when(c.isNotNull() & (c != ""), parsed)


def _skill_pattern(term: str) -> str:
    return r"(?U)\b" + re.escape(term) + r"\b"


def _is_word(ch: str) -> bool:
    return ch.isalnum() or ch == "_"


def _shadowed(terms: list[str]) -> set[str]:
    """Terms that can match at the same start as a longer term (a prefix
    followed, inside the longer term, by a word boundary).  One alternation
    reports only one term per start, so these are tested on their own."""
    out = set()
    for a in terms:
        for b in terms:
            if b != a and b.startswith(a) and _is_word(a[-1]) != _is_word(b[len(a)]):
                out.add(a)
    return out


def tag_skills(c: Column | str, terms: list[str] | None = None) -> Column:
    """Vocabulary terms found as whole words, in vocabulary order.

    One regex scan per text: a zero-width lookahead at every word boundary
    captures the term that starts there (longest first), so overlapping and
    adjacent terms are all found, as with one whole-word search per term.
    The found terms are then read out in vocabulary order.  Null or '' gives
    null; no match gives ``[]``.
    """
    terms = list(terms or SKILL_TERMS)
    c = col_of(c)
    low = F.lower(c)
    shadowed = _shadowed(terms)
    scanned = sorted((t for t in terms if t not in shadowed), key=len, reverse=True)
    alternation = "|".join(re.escape(t) for t in scanned)
    found = F.regexp_extract_all(low, F.lit(rf"(?U)\b(?=({alternation})\b)"), 1)
    if shadowed:
        alone = F.array_compact(F.array(*[F.when(low.rlike(_skill_pattern(t)), F.lit(t)) for t in sorted(shadowed)]))
        found = F.concat(found, alone)
    # array_intersect keeps the order of its first argument, the vocabulary.
    vocabulary = F.array(*[F.lit(t) for t in terms])
    return F.when(c.isNotNull() & (c != ""), F.array_intersect(vocabulary, found))


def normalize_job_type(c: Column | str, source: Column | str | None = None,
                       n_rules: int | None = None) -> Column:
    """Map raw job-type text by the ordered substring rules of its source.

    Either a fixed number of rules (``n_rules``) or a ``source`` column picks
    the rule set.  Unmatched text is kept as given; null or '' gives null.
    """
    c = col_of(c)
    low = F.lower(c)

    def chain(k: int) -> Column:
        out = c
        for needle, label in reversed(JOB_TYPE_RULES[:k]):
            out = F.when(low.contains(needle), F.lit(label)).otherwise(out)
        return out

    if n_rules is not None:
        mapped = chain(n_rules)
    else:
        src = col_of(source)
        mapped = c
        for name, k in JOB_TYPE_RULES_PER_SOURCE.items():
            mapped = F.when(src == name, chain(k)).otherwise(mapped)
    return F.when(c.isNotNull() & (c != ""), mapped)


def normalize_seniority(c: Column | str) -> Column:
    """Map seniority text to entry, mid, senior or executive; else unchanged."""
    c = col_of(c)
    low = F.lower(c)
    out = c
    for needles, label in reversed(SENIORITY_RULES):
        cond = None
        for n in needles:
            cond = low.contains(n) if cond is None else (cond | low.contains(n))
        out = F.when(cond, F.lit(label)).otherwise(out)
    return F.when(c.isNotNull() & (c != ""), out)


FIRST_MICROS = -62_135_596_800_000_000


def resolve_posted_at(text: Column | str, anchor: Column | str) -> Column:
    """'2 days ago' relative to ``anchor``; anything else gives null."""
    low = F.lower(col_of(text))
    n = F.regexp_extract(low, RELATIVE_DATE_PATTERN, 1)
    unit = F.regexp_extract(low, RELATIVE_DATE_PATTERN, 2)
    unit_seconds = F.lit(None).cast("long")
    for name, secs in UNIT_SECONDS.items():
        unit_seconds = F.when(unit == name, F.lit(secs)).otherwise(unit_seconds)
    count = n.try_cast("long")
    offset_micros = F.try_multiply(count, unit_seconds * F.lit(1_000_000))
    shifted = F.try_subtract(F.unix_micros(col_of(anchor)), offset_micros)
    # Before the year 1 there is no timestamp; larger numbers give null.
    return F.when((n != "") & (shifted >= F.lit(FIRST_MICROS)), F.timestamp_micros(shifted))


def flag_remote(c: Column | str) -> Column:
    """True when the lower-cased text contains 'remote'; null text gives false."""
    return F.coalesce(F.lower(col_of(c)).contains("remote"), F.lit(False))


def listing_id(dedup_hash: Column | str) -> Column:
    """Listing id: the first 15 hex digits of the dedup hash as a number."""
    return F.conv(F.substring(col_of(dedup_hash), 1, 15), 16, 10).cast("bigint")
