"""URL expressions: query parameters, form encoding and canonical crawl URLs.

All of them are Spark higher-order and string functions, so URL handling stays
inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import blank_to_null, col_

QUERY = r"^[^?#]*\?([^#]*)"
BEFORE_QUERY = r"^([^?#]*)"
FRAGMENT = r"^[^#]*#(.*)$"
# the state segment and the area code of a category path, and a `state=` parameter
CATEGORY_SEGMENT = r"/categories/([^/]+)/"
CATEGORY_AREA = r"/categories/[^/]+/([0-9A-Za-z]+)"
STATE_PARAM = r"[?&]state=([^&]+)"


def form_decode(c: Column) -> Column:
    """Form decoding ('+' is a space, %XX escapes); malformed escapes keep the raw text."""
    return F.coalesce(F.try_url_decode(c), c)


def form_encode(c: Column) -> Column:
    """Form encoding with letters, digits and '_.-~' kept and a space written '+'."""
    return F.replace(F.replace(F.url_encode(c), F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~"))


def query_of(url: Column | str) -> Column:
    return F.regexp_extract(col_(url), QUERY, 1)


def query_pairs(url: Column | str, keep_blank: bool) -> Column:
    """Array of struct(k, v) of the URL's query, decoded, in order.

    Like form parsing: empty pieces are skipped; without `keep_blank` pieces
    whose raw value is empty (or that lack '=') are skipped too.
    """
    pieces = F.filter(F.split(query_of(url), "&"), lambda p: p != "")
    if not keep_blank:
        pieces = F.filter(pieces, lambda p: (F.instr(p, "=") > 0) & (F.instr(p, "=") < F.length(p)))
    return F.transform(
        pieces,
        lambda p: F.struct(
            form_decode(F.substring_index(p, "=", 1)).alias("k"),
            F.when(F.instr(p, "=") > 0, form_decode(F.substring(p, F.instr(p, "=") + 1, 1 << 30)))
            .otherwise(F.lit(""))
            .alias("v"),
        ),
    )


def first_value(pairs: Column, name: str) -> Column:
    """First value of `name` among decoded (k, v) pairs, null when absent or blank."""
    hits = F.filter(pairs, lambda kv: kv["k"] == F.lit(name))
    return blank_to_null(F.try_element_at(hits, F.lit(1))["v"])


def raw_param(url: Column | str, name: str) -> Column:
    """Raw (undecoded) text of the first non-blank query parameter `name`, else ''.

    One regular expression over the whole URL: the lazy prefix stops at the
    first `name=` that starts a parameter of the query and has a value.
    """
    return F.regexp_extract(col_(url), r"^[^?#]*\?(?:[^#]*?&)?" + re.escape(name) + r"=([^&#]+)", 1)


def decoded_param(raw: Column | str) -> Column:
    """Form-decoded value of a raw parameter text, null when it is ''.

    Meant for a column computed by `raw_param` in an earlier projection, so
    that the regular expression runs once per row.
    """
    r = col_(raw)
    return F.when(r != "", form_decode(r))


def query_param(url: Column | str, name: str) -> Column:
    """First non-blank, form-decoded value of query parameter `name`, else null.

    One regular expression: an occurrence with a blank value does not match
    `[^&]+`, so the search moves on to the next occurrence by itself.
    """
    pattern = r"(?:^|&)" + name + r"=([^&]+)"
    return blank_to_null(form_decode(F.regexp_extract(query_of(url), pattern, 1)))


def state_from_url(url: Column | str) -> Column:
    """State text of a listing URL: the category path segment, else `state=`; never decoded."""
    u = F.coalesce(col_(url), F.lit(""))
    return F.coalesce(
        blank_to_null(F.regexp_extract(u, CATEGORY_SEGMENT, 1)),
        blank_to_null(F.regexp_extract(u, STATE_PARAM, 1)),
        F.lit(""),
    )


def category_area_hint(url: Column | str) -> Column:
    """Letters and digits after '/categories/<state>/', else null."""
    return blank_to_null(F.regexp_extract(F.coalesce(col_(url), F.lit("")), CATEGORY_AREA, 1))


def canonical_crawl_url(url: Column | str) -> Column:
    """Category URL in newest-first form: `sort=newest`, a blank `sortcode` added if absent.

    Parameters keep their first position and last value and blank values are
    kept; the query is rebuilt form-encoded; the fragment is kept.
    """
    u = col_(url)
    pairs = query_pairs(u, keep_blank=True)
    keys = F.array_distinct(F.transform(pairs, lambda kv: kv["k"]))
    merged = F.transform(
        keys,
        lambda k: F.struct(
            k.alias("k"),
            F.element_at(F.filter(pairs, lambda kv: kv["k"] == k), -1)["v"].alias("v"),
        ),
    )
    newest = F.struct(F.lit("sort").alias("k"), F.lit("newest").alias("v"))
    with_sort = F.when(
        F.array_contains(keys, F.lit("sort")),
        F.transform(merged, lambda kv: F.when(kv["k"] == "sort", newest).otherwise(kv)),
    ).otherwise(F.concat(merged, F.array(newest)))
    with_code = F.when(F.array_contains(keys, F.lit("sortcode")), with_sort).otherwise(
        F.concat(with_sort, F.array(F.struct(F.lit("sortcode").alias("k"), F.lit("").alias("v"))))
    )
    query = F.array_join(
        F.transform(with_code, lambda kv: F.concat(form_encode(kv["k"]), F.lit("="), form_encode(kv["v"]))), "&"
    )
    fragment = F.regexp_extract(u, FRAGMENT, 1)
    return F.concat(
        F.regexp_extract(u, BEFORE_QUERY, 1),
        F.lit("?"),
        query,
        F.when(fragment != "", F.concat(F.lit("#"), fragment)).otherwise(F.lit("")),
    )
