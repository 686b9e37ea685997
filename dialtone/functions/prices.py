"""Price expressions: listing-price detection, reserved words and decimal parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_, contains_any_lower

# A dollar amount as the category site prints it: $ then 1-3 digits, thousands
# groups and optional cents.
CATEGORY_PRICE = r"(?U)\$\s?\d{1,3}(?:,\d{3})*(?:\.\d{2})?"
# Words that mark a listing as not for sale.
RESERVED_WORDS = ["contact us", "reserved", "sold"]


def is_reserved(c: Column | str) -> Column:
    return contains_any_lower(c, RESERVED_WORDS)


def is_available_price(c: Column | str) -> Column:
    """A stripped price that is non-empty, shows a dollar amount and is not reserved.

    Tested on the raw text: a dollar amount starts with '$' and ends with a
    digit, and the reserved words have no outer spaces, so stripping the
    ends changes neither test, and a text with a dollar amount is non-empty.
    """
    p = F.coalesce(col_(c), F.lit(""))
    return F.regexp_like(p, F.lit(CATEGORY_PRICE)) & ~is_reserved(p)


def parse_price(c: Column | str) -> Column:
    """Decimal(16,2) from free price text, truncated (not rounded) to cents.

    Keeps the digits and the first dot; '$10 - $20' therefore reads as 1020.00.
    Empty text, a lone dot or more than 14 integer digits give null.
    """
    return price_from_kept(price_digits(c))


def price_digits(c: Column | str) -> Column:
    """The decimal digits and dots of a price text (the input of `price_from_kept`)."""
    return F.regexp_replace(col_(c), r"(?U)[^\d.]", "")


def price_from_kept(kept: Column) -> Column:
    """Decimal(16,2) from the digits and dots of a price text; see `parse_price`."""
    whole = F.substring_index(kept, ".", 1)
    has_dot = F.instr(kept, ".") > 0
    frac_all = F.when(has_dot, F.regexp_replace(F.substring(kept, F.instr(kept, ".") + 1, 1 << 30), r"\.", "")).otherwise(F.lit(""))
    frac = F.substring(frac_all, 1, 2)
    text = F.concat(F.when(whole == "", F.lit("0")).otherwise(whole), F.lit("."), F.rpad(frac, 2, "0"))
    usable = (F.length(whole) + F.length(frac_all) > 0) & (F.length(whole) <= 14)
    return F.when(usable, text.try_cast("decimal(16,2)"))
