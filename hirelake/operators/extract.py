"""Record extraction from the captures table: render envelopes, search-page
cards and detail pages of the HTML sites, and the card-detail merge.

Only the page parse runs in Python (one ``mapInArrow`` pass per page, see
:mod:`hirelake.operators.html`); selection, cleaning, id patterns, rules and
joins are native.  Replayed captures (same ``capture_id``, same row) are
collapsed on the small extracted rows rather than on the page bodies, so the
bodies are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelake.functions import enrich as E
from hirelake.functions.text import strip
from hirelake.operators.html import arrow_extractor
from hirelake.session import ship_package, spread_for_parsing

# Site profiles: card and link selectors, link base, and fields with their
# extraction modes (see hirelake.operators.html).
LINKEDIN_CARDS = {
    "card": ".base-card",
    "link": "a.base-card__full-link",
    "fields": {
        "title": (".base-search-card__title", "first_text"),
        "company": (".base-search-card__subtitle a", "first_text"),
        "location": (".job-search-card__location", "first_text"),
    },
}
INDEED_CARDS = {
    "card": ".job_seen_beacon",
    "link": "h2.jobTitle a",
    "fields": {
        "title": ("h2.jobTitle span", "first_text"),
        "company": (".companyName", "first_text"),
        "location": (".companyLocation", "first_text"),
        "salary": (".salary-snippet", "first_text"),
        "description": (".job-snippet", "direct_joined"),
    },
}
GLASSDOOR_CARDS = {
    "card": ".react-job-listing",
    "link": "a.jobLink",
    "base": "https://www.glassdoor.com",
    "fields": {
        "title": (".jobTitle", "first_text"),
        "company": (".jobHeader .employerName", "first_text"),
        "location": (".location", "first_text"),
        "salary": (".salaryEstimate", "first_text"),
    },
}
_CRITERIA = ".description__job-criteria-item|.description__job-criteria-subheader|.description__job-criteria-text"
LINKEDIN_DETAIL = {
    "fields": {
        "description": (".description__text", "direct_joined"),
        "salary": (".salary", "first_text"),
        "job_type": (_CRITERIA, "criterion:Employment type"),
        "experience_level": (_CRITERIA, "criterion:Seniority level"),
        "posted_text": (".posted-time-ago__text", "first_text"),
    }
}
INDEED_DETAIL = {
    "fields": {
        "description": ("#jobDescriptionText", "all_joined"),
        "job_type": ("div", "after_label:Job Type"),
    }
}
GLASSDOOR_DETAIL = {
    "fields": {
        "description": (".jobDescriptionContent", "all_joined"),
        "job_type": (".jobType", "first_text"),
    }
}

# Job id pattern per site, matched case-sensitively on the raw link.
LINK_ID_PATTERNS = {
    "linkedin": r"/view/(\d+)",
    "indeed": r"jk=([a-f0-9]+)",
    "glassdoor": r"jobListingId=(\d+)",
}
# Sites whose links resolve against a fixed origin rather than the page URL.
LINK_BASES = {"glassdoor": "https://www.glassdoor.com"}

PAGE_COLUMNS = ["capture_id", "run_id", "spider", "source", "url", "request_url", "fetched_at"]


def _unwrapped(body: Column) -> tuple[Column, Column]:
    """``(html, has_html)`` of a render envelope: ``results[0].html``, else
    ``html``, else the body itself."""
    v = F.try_parse_json(body)
    is_object = v.isNotNull() & strip(body).startswith("{")

    def string_at(path: str) -> Column:
        node = F.try_variant_get(v, path, "variant")
        return F.when(is_object & (F.schema_of_variant(node) == "STRING"), F.try_variant_get(v, path, "string"))

    first = string_at("$.results[0].html")
    top = string_at("$.html")
    return F.coalesce(first, top, body), first.isNotNull() | top.isNotNull()


def unwrap_rendered(captures: DataFrame) -> DataFrame:
    """HTML out of render envelopes: ``results[0].html``, else ``html``, else
    the body; non-200 replies become status 500.  Adds ``html`` and
    ``has_html`` (whether an envelope held HTML)."""
    html, has_html = _unwrapped(F.col("body"))
    return captures.withColumns(
        {
            "html": html,
            "has_html": has_html,
            "status": F.when(F.col("status") != 200, F.lit(500)).otherwise(F.lit(200)),
        }
    )


# Page roles: which captures each site profile reads.  Search pages (and, for
# LinkedIn, rendered search pages) give cards; detail pages give details.
ROLE_KINDS = {
    "linkedin:cards": ("linkedin", ["search", "rendered"]),
    "indeed:cards": ("indeed", ["search"]),
    "glassdoor:cards": ("glassdoor", ["search"]),
    "linkedin:detail": ("linkedin", ["detail"]),
    "indeed:detail": ("indeed", ["detail"]),
    "glassdoor:detail": ("glassdoor", ["detail"]),
}


def role_pages(captures: DataFrame, roles: dict[str, tuple[str, list[str]]]) -> DataFrame:
    """Pages of the wanted roles from one scan of the captures: ``role``,
    ``html`` (render envelopes unwrapped) and the page context; only pages
    whose (unwrapped) status is 200."""
    role = F.lit(None).cast("string")
    for name, (source, kinds) in roles.items():
        role = F.when((F.col("source") == source) & F.col("kind").isin(*kinds), F.lit(name)).otherwise(role)
    picked = captures.withColumn("role", role).where(F.col("role").isNotNull())
    rendered = F.col("kind") == "rendered"
    unwrapped_html, _ = _unwrapped(F.col("body"))
    status = F.when(rendered & (F.col("status") != 200), F.lit(500)).when(rendered, F.lit(200)).otherwise(F.col("status"))
    pages = picked.withColumns(
        {"html": F.when(rendered, unwrapped_html).otherwise(F.col("body")), "status": status}
    ).where(F.col("status") == 200)
    return pages.select("role", *PAGE_COLUMNS, "html")


def html_pages(captures: DataFrame, source: str, kinds: list[str]) -> DataFrame:
    """Pages of one site and kinds with status 200, as ``html`` plus context;
    rendered captures are unwrapped first."""
    return role_pages(captures, {"page": (source, kinds)}).drop("role")


def run_profile(pages: DataFrame, profile: dict, passthrough: list[str], url_col: str | None = "url") -> DataFrame:
    """Parse each page once under a profile: ``passthrough..., position, fields``."""
    schema = T.StructType(
        [pages.schema[c] for c in passthrough]
        + [T.StructField("position", T.IntegerType()), T.StructField("fields", T.MapType(T.StringType(), T.StringType()))]
    )
    cols = list(dict.fromkeys([*passthrough, "html", *([url_col] if url_col else [])]))
    ship_package(pages.sparkSession)
    return spread_for_parsing(pages.select(*cols)).mapInArrow(
        arrow_extractor(profile, "html", url_col, passthrough), schema
    )


def _text(name: str) -> Column:
    return F.coalesce(strip(F.col("fields")[name]), F.lit(""))


def link_id(source: str, href: Column) -> Column:
    return F.nullif(F.regexp_extract(href, LINK_ID_PATTERNS[source], 1), F.lit(""))


ROLE_PROFILES = {
    "linkedin:cards": LINKEDIN_CARDS, "indeed:cards": INDEED_CARDS, "glassdoor:cards": GLASSDOOR_CARDS,
    "linkedin:detail": LINKEDIN_DETAIL, "indeed:detail": INDEED_DETAIL, "glassdoor:detail": GLASSDOOR_DETAIL,
}


def parse_roles(captures: DataFrame, roles: list[str]) -> DataFrame:
    """Every page of the wanted roles parsed once, in one scan and one
    Python pass, each with its role's profile: ``role, page context,
    page_remote, position, fields``.  Replayed captures collapse on the
    extracted rows (the shuffle carries fields, never page bodies), so
    consumers of several roles share this one exchange."""
    pages = role_pages(captures, {r: ROLE_KINDS[r] for r in roles}).withColumn(
        "page_remote", F.when(F.col("role") == "linkedin:detail", F.lower(F.col("html")).contains("remote"))
    )
    passthrough = ["role", *PAGE_COLUMNS, "page_remote"]
    schema = T.StructType(
        [pages.schema[c] for c in passthrough]
        + [T.StructField("position", T.IntegerType()), T.StructField("fields", T.MapType(T.StringType(), T.StringType()))]
    )
    ship_package(pages.sparkSession)
    profiles = {r: ROLE_PROFILES[r] for r in roles}
    parsed = spread_for_parsing(pages).mapInArrow(
        arrow_extractor(profiles, "html", "url", passthrough, profile_col="role"), schema
    )
    return parsed.dropDuplicates(["capture_id", "position"])


def cards_of(parsed: DataFrame, source: str) -> DataFrame:
    """One row per card with a link from parsed search pages of ``source``:
    ``capture_id, position, run_id, url, external_id, title, company,
    location`` (+ ``salary``, ``description`` when the site has them) and
    the page context."""
    fields = ROLE_PROFILES[f"{source}:cards"]["fields"]
    raw = parsed.where(F.col("role") == f"{source}:cards")
    href = F.col("fields")["href"]
    return raw.where(href.isNotNull() & (href != "")).select(
        "capture_id", "position", "run_id", "spider", "source", "fetched_at",
        F.col("fields")["link"].alias("url"),
        link_id(source, href).alias("external_id"),
        _text("title").alias("title"), _text("company").alias("company"), _text("location").alias("location"),
        *([F.col("fields")["salary"].alias("salary")] if "salary" in fields else []),
        *([F.col("fields")["description"].alias("description")] if "description" in fields else []),
    )


def details_of(parsed: DataFrame, source: str) -> DataFrame:
    """Detail fields of parsed detail pages of ``source``."""
    raw = parsed.where(F.col("role") == f"{source}:detail")
    f = F.col("fields")
    description = F.coalesce(f["description"], F.lit(""))
    keys = ["capture_id", "run_id", "url", "request_url", description.alias("description")]
    remote = F.lower(description).contains("remote")
    if source == "linkedin":
        return raw.select(
            *keys,
            f["salary"].alias("salary"),
            E.normalize_job_type(strip(f["job_type"]), n_rules=E.JOB_TYPE_RULES_PER_SOURCE["linkedin"]).alias("job_type"),
            E.normalize_seniority(strip(f["experience_level"])).alias("experience_level"),
            E.resolve_posted_at(strip(f["posted_text"]), F.col("fetched_at")).alias("posted_at"),
            (F.col("page_remote") | remote).alias("remote"),
        )
    if source == "indeed":
        job_type = E.normalize_job_type(f["job_type"], n_rules=E.JOB_TYPE_RULES_PER_SOURCE["indeed"])
    else:
        job_type = F.nullif(strip(f["job_type"]), F.lit(""))
    return raw.select(*keys, job_type.alias("job_type"), remote.alias("remote"))


def linkedin_cards(captures: DataFrame) -> DataFrame:
    return cards_of(parse_roles(captures, ["linkedin:cards"]), "linkedin")


def indeed_cards(captures: DataFrame) -> DataFrame:
    return cards_of(parse_roles(captures, ["indeed:cards"]), "indeed")


def glassdoor_cards(captures: DataFrame) -> DataFrame:
    return cards_of(parse_roles(captures, ["glassdoor:cards"]), "glassdoor")


def linkedin_details(captures: DataFrame) -> DataFrame:
    """Description, salary, job type, seniority, posting time and remote
    flag of LinkedIn detail pages (remote: the whole page or the
    description mentions it)."""
    return details_of(parse_roles(captures, ["linkedin:detail"]), "linkedin")


def indeed_details(captures: DataFrame) -> DataFrame:
    return details_of(parse_roles(captures, ["indeed:detail"]), "indeed")


def glassdoor_details(captures: DataFrame) -> DataFrame:
    return details_of(parse_roles(captures, ["glassdoor:detail"]), "glassdoor")


CARD_DETAIL_COLUMNS = [
    "capture_id", "position", "detail_capture_id", "run_id", "url", "external_id", "title", "company",
    "location", "salary", "description", "job_type", "experience_level", "posted_at", "remote",
]
_TYPES = {
    "salary": "string", "description": "string", "job_type": "string", "experience_level": "string",
    "posted_at": "timestamp", "remote": "boolean",
}


def merge_card_details(cards: DataFrame, details: DataFrame | None, follow: bool = True) -> DataFrame:
    """Cards joined to detail pages on ``(run_id, url = request_url)``; the
    first card per ``(run_id, url)`` is kept.  Fields the detail side defines
    replace the card's, nulls and '' included; with ``follow`` false cards
    pass alone.  Page context (spider, source, fetched_at) rides along."""
    card_cols = [c for c in cards.columns if c not in ("run_id", "url")]
    kept = cards.groupBy("run_id", "url").agg(
        F.min_by(F.struct(*card_cols), F.struct("capture_id", "position")).alias("c")
    ).select("run_id", "url", *[F.col(f"c.{c}").alias(c) for c in card_cols])
    for name, typ in _TYPES.items():
        if name not in kept.columns:
            kept = kept.withColumn(name, F.lit(None).cast(typ))
    if not follow:
        return kept.withColumn("detail_capture_id", F.lit(None).cast("bigint"))
    detail_fields = [c for c in details.columns if c in _TYPES]
    d = details.select(
        F.col("capture_id").alias("detail_capture_id"), F.col("run_id").alias("d_run_id"),
        F.col("request_url").alias("d_url"), *[F.col(c).alias(f"d_{c}") for c in detail_fields],
    )
    joined = kept.join(d, (kept.run_id == d.d_run_id) & (kept.url == d.d_url), "inner")
    for c in detail_fields:
        joined = joined.withColumn(c, F.col(f"d_{c}"))
    return joined.drop("d_run_id", "d_url", *[f"d_{c}" for c in detail_fields])


# The site's job id in a card's link or a detail page's request.
JOB_ID_PATTERNS = {
    "linkedin": r"^[^?#]*/view/[^?#]*?([0-9]+)/?(?:[?#]|$)",
    "glassdoor": r"jobListingId=([0-9]+)",
}


def job_id(source: str, link: str) -> Column:
    """The job id in the column ``link`` of a site's links; null if it has none."""
    return F.nullif(F.regexp_extract(link, JOB_ID_PATTERNS[source], 1), F.lit(""))


def merge_card_details_by_id(cards: DataFrame, details: DataFrame, source: str) -> DataFrame:
    """Cards joined to the detail pages of the same run and job id, one row per
    detail page.

    Links to one posting differ in host, slug and tracking parts, so the id is
    taken from both.  The first card per ``(run_id, job_id)`` is kept.  Fields
    the detail side defines replace the card's, nulls and '' included."""
    keyed = cards.withColumn("job_id", job_id(source, "url")).where(F.col("job_id").isNotNull() & F.col("run_id").isNotNull())
    rest = [c for c in keyed.columns if c not in ("run_id", "job_id")]
    kept = keyed.groupBy("run_id", "job_id").agg(
        F.min_by(F.struct(*rest), F.struct("capture_id", "position")).alias("c")
    ).select("run_id", "job_id", "c.*")
    fields = [c for c in details.columns if c in _TYPES]
    pages = details.select(
        "run_id", job_id(source, "request_url").alias("job_id"), F.col("capture_id").alias("detail_capture_id"), *fields
    )
    joined = kept.drop(*fields).join(pages, ["run_id", "job_id"])
    missing = {n: F.lit(None).cast(t) for n, t in _TYPES.items() if n not in joined.columns}
    return joined.withColumns(missing) if missing else joined


def resolve_links(links: DataFrame) -> DataFrame:
    """``href`` resolved against ``page_url`` (a fixed origin for some sites)
    and the site's job id taken from the raw link."""
    from pyspark.sql.functions import pandas_udf

    ship_package(links.sparkSession)

    @pandas_udf("string")
    def join_url(base, href):
        from urllib.parse import urljoin

        import pandas as pd

        return pd.Series([urljoin(b or "", h) if h else None for b, h in zip(base, href)], dtype=object)

    base = F.coalesce(
        *[F.when(F.col("source") == s, F.lit(b)) for s, b in LINK_BASES.items()], F.col("page_url")
    )
    ext = F.lit(None).cast("string")
    for s in LINK_ID_PATTERNS:
        ext = F.when(F.col("source") == s, link_id(s, F.col("href"))).otherwise(ext)
    return links.withColumns({"url": join_url(base, F.col("href")), "external_id": ext})


def explode_cards(captures: DataFrame, source: str, profile: dict, kinds: list[str] | None = None) -> DataFrame:
    """Any site's search pages split into cards by a profile: one row per
    card element with its position and the raw extracted fields."""
    pages = html_pages(captures, source, kinds or ["search", "rendered"])
    return run_profile(pages, profile, ["capture_id", "run_id", "source", "url"]).dropDuplicates(
        ["capture_id", "position"]
    )


def extract_custom(captures: DataFrame, site: dict) -> DataFrame:
    """Cards and details of a user's own site, given as a profile:
    ``{"source", "cards": <card profile>, "detail": <page profile>,
    "follow": bool, "id_pattern": regex}``.

    Card fields are trimmed text.  When details are followed, a card and its
    first captured detail page share the run and the job id that ``id_pattern``
    finds in their links (without an id, the link itself).  Each job's first card
    counts, detail fields overwrite card fields, and cards without a page are left out."""
    def job_id(link: Column | str) -> Column:
        return F.nullif(F.regexp_extract(link, site.get("id_pattern", r"$^"), 1), F.lit(""))

    source = site["source"]
    cards_raw = explode_cards(captures, source, site["cards"], site.get("kinds"))
    href = F.col("fields")["href"]
    cards = cards_raw.where(href.isNotNull() & (href != "")).select(
        "capture_id", "position", "run_id", F.col("fields")["link"].alias("url"), job_id(href).alias("external_id"),
        *[strip(F.col("fields")[f]).alias(f) for f in site["cards"].get("fields", {})],
    )
    if not site.get("follow") or "detail" not in site:
        return cards
    detail_fields = list(site["detail"].get("fields", {}))
    pages = run_profile(html_pages(captures, source, ["detail"]), site["detail"], ["capture_id", "run_id", "request_url"])
    found = F.struct(F.col("capture_id").alias("detail_capture_id"), *[F.col("fields")[f].alias(f) for f in detail_fields])
    details = pages.groupBy("run_id", F.coalesce(job_id("request_url"), "request_url").alias("job")).agg(
        F.min_by(found, "capture_id").alias("d")
    )
    rest = [c for c in cards.columns if c != "run_id"]
    kept = cards.groupBy("run_id", F.coalesce("external_id", "url").alias("job")).agg(
        F.min_by(F.struct(*rest), F.struct("capture_id", "position")).alias("c")
    )
    return kept.join(details, ["run_id", "job"]).select(
        "run_id", *[f"c.{c}" for c in rest if c not in detail_fields], "d.*"
    )
