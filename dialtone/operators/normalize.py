"""Cleaning and normalization of raw listing rows into catalog rows.

Every step is a column expression plus, for states, one broadcast join against
the fixed state dimension, so normalizing never shuffles the listing table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.phones import (
    canonical_phone,
    format_ten,
    national_digits,
    split_digits,
    split_global_phone,
    split_global_stripped,
    split_phone,
)
from ..functions.prices import is_available_price, parse_price, price_digits, price_from_kept
from ..functions.states import enrich_states, small_side
from ..functions.text import blank_to_null, digits, first_nonempty, strip
from ..functions.urls import (
    CATEGORY_AREA,
    CATEGORY_SEGMENT,
    STATE_PARAM,
    decoded_param,
    form_decode,
    raw_param,
    state_from_url,
)

SEARCH_SOURCE = "tn_search"
CATEGORY_SOURCE = "cat_market"

CATALOG_ROW = [
    "seq", "country_code", "area_code", "local_number", "country", "state_code", "state_name",
    "price_str", "price", "source_url", "source", "type", "updated_at",
]


def is_search_row(source: Column | str = "source") -> Column:
    src = F.col(source) if isinstance(source, str) else source
    return F.lower(F.coalesce(src, F.lit(""))) == SEARCH_SOURCE


def canonicalize_phones(listings: DataFrame) -> DataFrame:
    """One row per distinct raw phone text with its canonical display form."""
    return (
        listings.where(F.col("phone").isNotNull())
        .select("phone")
        .distinct()
        .select("phone", canonical_phone("phone").alias("canonical"))
    )


def filter_available(listings: DataFrame) -> DataFrame:
    """Rows really on sale: ten digits and a stated, unreserved dollar price."""
    price_text = strip(F.coalesce(F.col("price"), F.lit("")))
    return listings.where(
        (F.length(digits(F.coalesce(F.col("phone"), F.lit("")))) == 10) & is_available_price("price")
    ).select("seq", format_ten(national_digits("phone")).alias("phone"), price_text.alias("price"))


def parse_prices(listings: DataFrame) -> DataFrame:
    """Distinct price texts and their truncated decimal value."""
    return (
        listings.where(F.col("price").isNotNull())
        .select(F.col("price").alias("price_text"))
        .distinct()
        .select("price_text", parse_price("price_text").alias("price"))
    )


def split_phones(listings: DataFrame) -> DataFrame:
    cc, area, local = split_phone("phone")
    return (
        listings.where(F.col("phone").isNotNull())
        .select("phone")
        .distinct()
        .select("phone", cc.alias("country_code"), area.alias("area_code"), local.alias("local_number"))
    )


def split_global_phones(listings: DataFrame) -> DataFrame:
    cc, local = split_global_phone("phone")
    return (
        listings.where(F.col("phone").isNotNull() & (F.lower(F.col("type")) == "global"))
        .select("phone")
        .distinct()
        .select("phone", cc.alias("country_code"), local.alias("local_part"))
    )


def infer_state_from_url(listings: DataFrame) -> DataFrame:
    return (
        listings.where(F.col("source_url").isNotNull())
        .select("source_url")
        .distinct()
        .select("source_url", state_from_url("source_url").alias("state"))
    )


def event_time(as_of: datetime) -> Column:
    """First timestamp among updated_at, crawled_at, created_at, logged_at, else `as_of`."""
    return F.coalesce("updated_at", "crawled_at", "created_at", "logged_at", F.lit(as_of))


def resolve_event_time(listings: DataFrame, as_of: datetime) -> DataFrame:
    return listings.select("seq", event_time(as_of).alias("event_time"))


def _row_parts(df: DataFrame) -> DataFrame:
    """Add the per-row texts that later steps read several times.

    Each regular expression over the URL, phone and price runs once here;
    the next projections only combine these columns.  The optimizer keeps
    this projection separate because its columns are used more than once.
    """
    url = F.coalesce(F.col("source_url"), F.lit(""))
    phone = F.coalesce(F.col("phone"), F.lit(""))
    return df.select(
        "*",
        is_search_row().alias("_search"),
        raw_param(url, "type").alias("_q_type"),
        raw_param(url, "country").alias("_q_country"),
        raw_param(url, "npa").alias("_q_npa"),
        F.regexp_extract(url, CATEGORY_SEGMENT, 1).alias("_path_state"),
        F.regexp_extract(url, STATE_PARAM, 1).alias("_param_state"),
        F.regexp_extract(url, CATEGORY_AREA, 1).alias("_path_area"),
        digits(phone).alias("_digits"),
        strip(phone).alias("_stripped"),
        price_digits(F.col("price")).alias("_price_kept"),
    )


def _decoded(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        decoded_param("_q_type").alias("_u_type"),
        decoded_param("_q_country").alias("_u_country"),
        decoded_param("_q_npa").alias("_u_npa"),
    )


def source_fields(df: DataFrame, decode_state: bool = False) -> DataFrame:
    """Add resolved `r_source`, `r_type`, `r_country`, `r_state`, `r_area_hint`.

    Search-site rows prefer what their URL says; category rows use their own
    columns and take the area code from the category path.  Null and ''
    both count as missing.  Also adds the helper columns of `_row_parts`
    (named with a leading underscore).

    A state read from the URL is kept as written ('New%20York' stays so and
    matches no state) unless `decode_state` is set, which percent-decodes it
    ('+' kept) so that it can match a state name.
    """
    parts = _decoded(_row_parts(df))
    search = F.col("_search")
    s_type = F.lower(F.coalesce(F.col("_u_type"), blank_to_null(F.col("type")), F.lit("local")))
    d = F.col("_digits")
    before_ten = F.when(F.length(d) > 10, F.substring(d, F.lit(1), F.length(d) - 10))
    s_hint = F.when(s_type == "global", F.coalesce(blank_to_null(F.col("npa")), before_ten, F.col("_u_country"))).otherwise(
        F.coalesce(F.col("_u_npa"), blank_to_null(F.col("npa")))
    )
    state_url = F.coalesce(blank_to_null(F.col("_path_state")), blank_to_null(F.col("_param_state")))
    if decode_state:
        state_url = form_decode(F.replace(state_url, F.lit("+"), F.lit("%2B")))
    return parts.select(
        "*",
        F.when(search, F.lit(SEARCH_SOURCE)).otherwise(F.coalesce("source", F.lit(CATEGORY_SOURCE))).alias("r_source"),
        F.when(search, s_type).otherwise(first_nonempty(F.col("type"), F.lit("local"))).alias("r_type"),
        F.when(search, F.coalesce(F.col("_u_country"), blank_to_null(F.col("country")), F.lit("USA")))
        .otherwise(first_nonempty(F.col("country"), F.lit("USA"))).alias("r_country"),
        F.when(search, F.coalesce(blank_to_null(F.col("state")), state_url))
        .otherwise(F.coalesce(blank_to_null(F.col("region")), state_url)).alias("r_state"),
        F.when(search, s_hint).otherwise(blank_to_null(F.col("_path_area"))).alias("r_area_hint"),
    )


def resolve_source_fields(listings: DataFrame) -> DataFrame:
    return source_fields(listings).select(
        "seq",
        F.col("r_source").alias("source"),
        F.col("r_type").alias("type"),
        F.col("r_country").alias("country"),
        F.col("r_state").alias("state"),
        F.col("r_area_hint").alias("area_hint"),
    )


def normalize_listings(listings: DataFrame, states: DataFrame, as_of: datetime, decode_state: bool = False,
                       keep: list[str] | None = None) -> DataFrame:
    """Raw listing rows to the catalog's row shape (plus `seq` and the raw columns named in `keep`).

    Rows without a phone, area code or local number are dropped.  For global
    search rows the international split replaces the North American one where
    it gives a value; a non-empty area hint from the row or URL replaces the
    parsed area code, so two phones can share a key.
    """
    base = listings.where(F.col("phone").isNotNull() & (F.col("phone") != ""))
    r = source_fields(base, decode_state)
    cc, area, local = split_digits(F.col("_digits"))
    gcc, glocal = split_global_stripped(F.col("_stripped"), F.col("_digits"))
    is_global = F.col("_search") & (F.col("r_type") == "global")
    key = F.struct(
        F.when(is_global & (gcc != ""), gcc).otherwise(cc).alias("_cc"),
        F.when(F.coalesce(F.col("r_area_hint"), F.lit("")) != "", F.col("r_area_hint")).otherwise(area).alias("_area"),
        F.when(is_global & (glocal != ""), glocal).otherwise(local).alias("_local"),
    )
    # Rows whose key is incomplete are dropped by emitting no key for them.
    # Done as a generator rather than a filter so that the optimizer cannot
    # push the test below the projection and compute every URL and phone
    # expression twice (which also pushes the stage's generated code past the
    # JVM's method size limit).
    complete = F.filter(F.array(key), lambda k: (k["_area"] != "") & (k["_local"] != ""))
    r = r.select("*", F.inline(complete))
    r = enrich_states(r, "r_state", states)
    return r.select(
        "seq",
        F.when(F.col("_cc") == "", F.lit("1")).otherwise(F.col("_cc")).alias("country_code"),
        F.col("_area").alias("area_code"),
        F.col("_local").alias("local_number"),
        first_nonempty(F.col("r_country"), F.lit("USA")).alias("country"),
        "state_code",
        "state_name",
        F.col("price").alias("price_str"),
        price_from_kept(F.col("_price_kept")).alias("price"),
        "source_url",
        F.col("r_source").alias("source"),
        first_nonempty(F.col("r_type"), F.lit("local")).alias("type"),
        event_time(as_of).alias("updated_at"),
        *(keep or []),
    )


def enrich_state_inputs(listings: DataFrame, states: DataFrame) -> DataFrame:
    """Distinct raw state or region texts and the state they resolve to."""
    inputs = (
        listings.select(F.col("state").alias("state_input"))
        .union(listings.select(F.col("region").alias("state_input")))
        .where(F.col("state_input").isNotNull())
        .distinct()
    )
    return enrich_states(inputs, "state_input", states).select("state_input", "state_code", "state_name")


def filter_valid_state_codes(legacy: DataFrame, states: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, rejects): legacy rows whose state is a known two-letter code, and the rest.

    Only codes count, not names.  Both halves are broadcast joins against the
    fixed dimension.
    """
    codes = small_side(states).select(F.col("state_code").alias("_code"))
    keyed = legacy.withColumn("_code", F.upper(strip(F.col("state"))))
    valid = keyed.join(codes, "_code", "left_semi").select("number", F.col("_code").alias("state_code"))
    rejects = keyed.join(codes, "_code", "left_anti").drop("_code")
    return valid, rejects
