"""Native column expressions for text cleaning.

All helpers return ``Column`` expressions that run inside Spark's generated
code; none of them needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.strip() sees it: the Unicode White_Space
# characters plus the file, group, record and unit separators U+001C-U+001F.
_WS = r"[\s\x{1c}-\x{1f}]"
_STRIP_PATTERN = rf"(?U)\A{_WS}+|{_WS}+\z"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.regexp_replace(col_of(c), _STRIP_PATTERN, "")


def is_blank_or_null(c: Column | str) -> Column:
    """True for null or the empty string (white space counts as present)."""
    c = col_of(c)
    return c.isNull() | (c == F.lit(""))


def nonempty(c: Column | str) -> Column:
    """The value, or null when it is null or ''."""
    c = col_of(c)
    return F.when(c != F.lit(""), c)


def first_nonempty(*cols: Column | str, default: str | None = None) -> Column:
    """First value that is neither null nor '', else ``default``."""
    parts = [nonempty(c) for c in cols]
    if default is not None:
        parts.append(F.lit(default))
    return F.coalesce(*parts)


def quote_json(c: Column | str) -> Column:
    """JSON text of a string value: ``"..."`` with escapes; null gives ``null``."""
    c = col_of(c)
    wrapped = F.to_json(F.array(c))
    return F.when(c.isNull(), F.lit("null")).otherwise(
        F.regexp_extract(wrapped, r"(?s)^\[(.*)\]$", 1)
    )


def percent_encode(c: Column | str) -> Column:
    """Percent-encode like Python's ``urllib.parse.quote(s, safe='/')``.

    ``url_encode`` is form encoding (space as ``+``, ``/`` and ``~`` escaped,
    ``*`` kept), so its output is corrected afterwards.  A literal ``+`` is
    encoded as ``%2B`` by ``url_encode``, so every ``+`` left is a space.
    """
    e = F.url_encode(col_of(c))
    e = F.replace(e, F.lit("+"), F.lit("%20"))
    e = F.replace(e, F.lit("%2F"), F.lit("/"))
    e = F.replace(e, F.lit("%7E"), F.lit("~"))
    return F.replace(e, F.lit("*"), F.lit("%2A"))
