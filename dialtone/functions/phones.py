"""Phone number expressions: canonical display form and key parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_, digits, lstrip, strip

# The category site's phone pattern: an optional +1, a three-digit area code
# in optional parentheses, then 3 and 4 digits with optional separators.
CATEGORY_PHONE = r"(?U)(?<!\d)(?:\+1[\s.-]?)?\(?\d{3}\)?[\s.-]?\d{3}[\s.-]?\d{4}(?!\d)"
# International search results: optional plus, 1-3 digit dialling code, rest.
GLOBAL_SPLIT = r"(?U)^\+?(\d{1,3})[\s-]*(.+)$"


def national_digits(c: Column | str) -> Column:
    """Digits with the leading 1 of an 11-digit number dropped."""
    d = digits(c)
    return F.when((F.length(d) == 11) & d.startswith("1"), F.substring(d, 2, 10)).otherwise(d)


def format_ten(d: Column) -> Column:
    return F.concat(
        F.lit("("), F.substring(d, 1, 3), F.lit(") "), F.substring(d, 4, 3), F.lit("-"), F.substring(d, 7, 4)
    )


def canonical_phone(c: Column | str) -> Column:
    """'(AAA) BBB-CCCC' for North American numbers, else the stripped text."""
    d = national_digits(c)
    return F.when(F.length(d) == 10, format_ten(d)).otherwise(strip(c))


def has_ten_digits(c: Column | str) -> Column:
    return F.length(digits(c)) == 10


def split_phone(c: Column | str) -> tuple[Column, Column, Column]:
    """(country_code, area_code, local_number) from the last ten digits."""
    return split_digits(digits(F.coalesce(col_(c), F.lit(""))))


def split_digits(d: Column) -> tuple[Column, Column, Column]:
    """`split_phone` over a phone's digits, computed once in an earlier projection."""
    n = F.length(d)
    national = F.when(n >= 10, F.substring(d, -10, 10))
    country = F.when(n == 0, F.lit("")).when(n > 10, F.substring(d, F.lit(1), n - 10)).otherwise(F.lit("1"))
    area = F.coalesce(F.substring(national, 1, 3), F.lit(""))
    local = F.coalesce(F.substring(national, 4, 7), F.lit(""))
    return country, area, local


def split_global_phone(c: Column | str) -> tuple[Column, Column]:
    """(country_code, local_part) of an international number, letters kept."""
    s = strip(c)
    return split_global_stripped(s, digits(s))


def split_global_stripped(s: Column, d: Column) -> tuple[Column, Column]:
    """`split_global_phone` over the stripped phone `s` and its digits `d`."""
    matched = F.regexp_like(s, F.lit(GLOBAL_SPLIT))
    cc = (
        F.when(matched, F.regexp_extract(s, GLOBAL_SPLIT, 1))
        .when(F.length(d) >= 4, F.substring(d, 1, 3))
        .otherwise(F.lit(""))
    )
    local = (
        F.when(matched, strip(F.regexp_extract(s, GLOBAL_SPLIT, 2)))
        .when(F.length(d) >= 4, lstrip(F.substring(s, 4, 1 << 30)))
        .otherwise(s)
    )
    return cc, local
