"""Text helpers built from Spark column expressions (no Python in the hot path)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware patterns: `(?U)` makes \s and \d follow Unicode classes, as
# Python's `str.strip` and `re` do for text scraped from web pages.
WS_EDGES = r"(?U)^\s+|\s+$"
NON_DIGITS = r"(?U)\D"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space, tabs, newlines and no-break spaces."""
    return F.regexp_replace(col_(c), WS_EDGES, "")


def lstrip(c: Column | str) -> Column:
    return F.regexp_replace(col_(c), r"(?U)^\s+", "")


def digits(c: Column | str) -> Column:
    """The decimal digits of a text, in order; null stays null."""
    return F.regexp_replace(col_(c), NON_DIGITS, "")


def blank_to_null(c: Column | str) -> Column:
    """'' becomes null, so that `coalesce` picks the first non-empty value."""
    return F.nullif(col_(c), F.lit(""))


def first_nonempty(*cols: Column | str) -> Column:
    return F.coalesce(*[blank_to_null(c) for c in cols])


def extract(c: Column | str, pattern: str, group: int = 0) -> Column:
    """First match of `pattern` (or of one group), null when nothing matches."""
    return blank_to_null(F.regexp_extract(col_(c), pattern, group))


def contains_any_lower(c: Column | str, words: list[str]) -> Column:
    lowered = F.lower(F.coalesce(col_(c), F.lit("")))
    out = F.lit(False)
    for w in words:
        out = out | F.contains(lowered, F.lit(w))
    return out
