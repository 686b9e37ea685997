"""Extraction jobs over a table of fetched pages.

Each job selects only the page columns it needs, parses every page once in a
`mapInArrow` task (no per-row Python UDF, and columns that are only passed on
are never turned into Python objects) and returns per-page arrays; everything after the parse (tier filtering, deduplication, numbering,
exploding, joins) is JVM-side.  The HTML column is dropped right after the
parse, so no shuffle ever moves page bodies except where a job's output
contains them.
"""

from __future__ import annotations

from typing import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from ..functions.phones import canonical_phone, format_ten, national_digits
from ..functions.prices import CATEGORY_PRICE, RESERVED_WORDS
from ..functions.text import digits, strip
from .pagescan import part_values, scan_page

PAIR = ArrayType(StructType([StructField("phone", StringType()), StructField("price", StringType())]))
RESULT = ArrayType(StructType([StructField("number", StringType()), StructField("price", StringType())]))
LINKS = ArrayType(
    StructType([
        StructField("pos", IntegerType()),
        StructField("state", StringType()),
        StructField("code", StringType()),
        StructField("url", StringType()),
        StructField("beside", BooleanType()),
    ])
)
PART_FIELDS: dict[str, list[StructField]] = {
    "cards": [StructField("cards", PAIR)],
    "blocks": [StructField("blocks", PAIR)],
    "generic": [StructField("generic", PAIR)],
    "listing": [StructField("tier", IntegerType()), StructField("tier_rows", PAIR)],
    "promo": [StructField("removed", IntegerType()), StructField("text", StringType())],
    "search": [StructField("results", RESULT)],
    "next_url": [StructField("next_url", StringType())],
    "has_next": [StructField("has_next", BooleanType())],
    "links": [StructField("links", LINKS)],
}


def _nonempty(c: str):
    return F.col(c).isNotNull() & (F.col(c) != "")


def category_pages(pages: DataFrame) -> DataFrame:
    return pages.where((F.col("source") == "cat_market") & _nonempty("html"))


def search_pages(pages: DataFrame) -> DataFrame:
    return pages.where((F.col("source") == "tn_search") & _nonempty("html"))


def page_parts(pages: DataFrame, parts: list[str], carry: list[str] | None = None) -> DataFrame:
    """Parse each page once and return `snap_id`, the `carry` columns and the requested parts.

    `pages` needs `snap_id`, `source`, `url` and `html`.  `carry` columns
    pass through unchanged.
    """
    carried = ["snap_id", *(c for c in carry or [] if c != "snap_id")]
    src = pages.withColumn("snap_id", F.col("snap_id").cast("long")).select(*dict.fromkeys([*carried, "source", "url", "html"]))
    part_fields = StructType([f for p in parts for f in PART_FIELDS[p]])
    schema = StructType([*(src.schema[c] for c in carried), *part_fields])
    names, part_types = schema.names, to_arrow_schema(part_fields).types

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for page in zip(batch["source"], batch["url"], batch["html"]):
                found = scan_page(*(v.as_py() for v in page), parts)
                rows.append([v for p in parts for v in part_values(p, found[p])])
            made = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(part_types)]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in carried), *made], names)

    parsed = src.mapInArrow(run, schema)
    for c in [c for c in ("cards", "blocks", "generic", "tier_rows") if c in names]:
        parsed = parsed.withColumn(c, F.array_distinct(F.transform(
            c, lambda r: F.struct(canonical_phone(r["phone"]).alias("phone"), r["price"].alias("price")))))
    return parsed.withColumn("links", category_targets(F.col("links"))) if "links" in names else parsed


def category_targets(links: Column) -> Column:
    """The links to /categories/<state>/<area code>, with state and code read from their paths."""
    def parsed(link: Column) -> Column:
        path = F.regexp_extract(link["url"], "^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?([^?#]*)", 1)
        steps = F.filter(F.split(path, "/"), lambda x: x != "")
        state = F.get(steps, F.lit(1))
        decoded = F.coalesce(F.try_url_decode(F.replace(state, F.lit("+"), F.lit("%2B"))), state)
        return F.struct(link["pos"].alias("pos"), F.when(F.get(steps, F.lit(0)) == "categories", decoded).alias("state"),
                        F.get(steps, F.lit(2)).alias("code"), link["url"].alias("url"), link["beside"].alias("beside"))

    return F.filter(F.transform(links, parsed), lambda x: x["state"].isNotNull() & x["code"].rlike("^[0-9]+$"))


def _explode(df: DataFrame, array_col: str, keep: list[str], fields: list[str]) -> DataFrame:
    exploded = df.select(*keep, F.posexplode(array_col).alias("pos", "_r"))
    return exploded.select(*keep, F.col("pos").cast("int").alias("pos"), *[F.col(f"_r.{f}").alias(f) for f in fields])


def strip_promo_sections(pages: DataFrame) -> DataFrame:
    """Per category page: how many promotional sections were removed and the remaining visible text."""
    parsed = page_parts(category_pages(pages), ["promo"], carry=["url"])
    return parsed.select("snap_id", "url", F.col("removed").alias("removed_sections"), F.col("text").alias("remaining_text"))


def extract_product_cards(pages: DataFrame) -> DataFrame:
    return _explode(page_parts(category_pages(pages), ["cards"]), "cards", ["snap_id"], ["phone", "price"])


def extract_text_blocks(pages: DataFrame) -> DataFrame:
    return _explode(page_parts(category_pages(pages), ["blocks"]), "blocks", ["snap_id"], ["phone", "price"])


def extract_generic_blocks(pages: DataFrame) -> DataFrame:
    return _explode(page_parts(category_pages(pages), ["generic"]), "generic", ["snap_id"], ["phone", "price"])


def available_rows(rows):
    """Keep rows on sale (ten digits, a dollar price, nothing reserved), canonical and distinct.

    Runs on the per-page array with higher-order functions, so the order of
    first appearance is kept without a shuffle.
    """
    def keep(r):
        price = strip(F.coalesce(r["price"], F.lit("")))
        lowered = F.lower(price)
        ok = (F.length(digits(r["phone"])) == 10) & (F.length(price) > 0) & F.regexp_like(price, F.lit(CATEGORY_PRICE))
        for w in RESERVED_WORDS:
            ok = ok & ~F.contains(lowered, F.lit(w))
        return ok

    kept = F.filter(rows, keep)
    canon = F.transform(
        kept,
        lambda r: F.struct(format_ten(national_digits(r["phone"])).alias("phone"), strip(r["price"]).alias("price")),
    )
    return F.array_distinct(canon)


def listings_per_page(pages: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Per category page: the chosen tier and its available (phone, price) rows as an array."""
    parsed = page_parts(category_pages(pages), ["listing"], carry=carry)
    return parsed.withColumn("rows", F.coalesce(available_rows(F.col("tier_rows")), F.array().cast(PAIR))).drop("tier_rows")


def extract_listings(pages: DataFrame) -> DataFrame:
    per_page = listings_per_page(pages)
    return _explode(per_page, "rows", ["snap_id", "tier"], ["phone", "price"]).select(
        "snap_id", "pos", "phone", "price", "tier"
    )


def results_per_page(pages: DataFrame, carry: list[str] | None = None) -> DataFrame:
    parsed = page_parts(search_pages(pages), ["search"], carry=carry)
    return parsed.withColumn("results", F.coalesce("results", F.array().cast(RESULT)))


def extract_search_results(pages: DataFrame) -> DataFrame:
    return _explode(results_per_page(pages), "results", ["snap_id"], ["number", "price"])


def annotate_listings(pages: DataFrame) -> DataFrame:
    """Search results stamped with their page's URL, page number and seed from `meta`."""
    with_seed = pages.select(
        "snap_id", "source", "url", "html", "page_no",
        *[F.col("meta").getItem(k).alias(k) for k in ("state", "npa", "country", "type")],
    )
    per_page = results_per_page(with_seed, carry=["url", "page_no", "state", "npa", "country", "type"])
    keep = ["snap_id", "url", "page_no", "state", "npa", "country", "type"]
    out = _explode(per_page, "results", keep, ["number", "price"])
    return out.select("snap_id", "pos", "number", "price", "url", "page_no", "state", "npa", "country", "type")


def extract_next_links(pages: DataFrame) -> DataFrame:
    usable = category_pages(pages).where(_nonempty("url"))
    return page_parts(usable, ["next_url"], carry=["url"]).select("snap_id", "url", "next_url")


def flag_pages_with_more(pages: DataFrame) -> DataFrame:
    return page_parts(search_pages(pages), ["has_next"]).select("snap_id", F.coalesce("has_next", F.lit(False)).alias("has_next"))


def may_link_categories(html: Column) -> Column:
    """False only for pages that cannot hold an href containing '/categories/'.

    After entity decoding an href can contain that text only if the markup
    holds it literally or spells some of it with a character reference
    ('&#...;' or '&sol;'), so pages with none of the three are skipped
    without being parsed.
    """
    return F.contains(html, F.lit("/categories/")) | F.contains(html, F.lit("&#")) | F.contains(html, F.lit("&sol;"))


def category_links_per_page(pages: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Per page that links to category pages: its (pos, state, code, url) links."""
    usable = pages.where(_nonempty("html") & _nonempty("url") & may_link_categories(F.col("html")))
    return page_parts(usable, ["links"], carry=carry)


def extract_category_links(pages: DataFrame) -> DataFrame:
    parsed = category_links_per_page(pages)
    exploded = parsed.select("snap_id", F.explode("links").alias("l"))
    return exploded.select("snap_id", F.col("l.pos").alias("pos"), F.col("l.state").alias("state"),
                           F.col("l.code").alias("code"), F.col("l.url").alias("url"))


def parsed_pages(pages: DataFrame, carry: list[str], links: bool = False) -> DataFrame:
    """All that a crawl reads from its pages, in one parse of each, keyed by snap_id.

    `rows` has a category page's available listings, `results` a search
    page's results, and `next_url`, if `links` is asked for, the link to the
    next page.  `empty` marks pages with a URL and HTML that yielded nothing.
    `html` and the `carry` columns pass through.
    """
    parts = ["listing", "search", *(["next_url"] if links else [])]
    parsed = page_parts(pages, parts, carry=["source", "url", "fetched_at", "html", *carry])
    parsed = parsed.withColumn("rows", F.coalesce(available_rows(F.col("tier_rows")), F.array().cast(PAIR)))
    parsed = parsed.withColumn("results", F.coalesce("results", F.array().cast(RESULT))).drop("tier_rows")
    found = F.when(F.col("source") == "cat_market", F.size("rows")).when(F.col("source") == "tn_search", F.size("results"))
    return parsed.withColumn("empty", F.coalesce(found == 0, F.lit(False)) & _nonempty("url") & _nonempty("html"))


def offers_per_page(pages: DataFrame, carry: list[str]) -> DataFrame:
    """Per page of either site with URL and HTML: the (phone, price) rows that it lists, as `offers`."""
    usable = pages.where(F.col("source").isin("cat_market", "tn_search") & _nonempty("url") & _nonempty("html"))
    parsed = page_parts(usable, ["listing", "search"], carry=carry)
    results = F.transform("results", lambda r: F.struct(r["number"].alias("phone"), r["price"].alias("price")))
    return parsed.select("snap_id", *carry, F.coalesce(available_rows(F.col("tier_rows")), results, F.array().cast(PAIR)).alias("offers"))


def quarantine(parsed: DataFrame) -> DataFrame:
    """Of parsed pages, those that yielded nothing, one entry per (source, url) with the newest page's HTML.

    Only empty pages reach the shuffle, an aggregation that Spark combines
    partially per task.
    """
    newest = F.struct("fetched_at", "snap_id")
    g = parsed.where("empty").groupBy("source", "url").agg(
        F.max_by(F.struct("html", "fetched_at"), newest).alias("n"),
        F.min("fetched_at").alias("created_at"),
    )
    return g.select(
        "source", "url", "n.html", F.lit("no_numbers_extracted").alias("reason"), "created_at",
        F.col("n.fetched_at").alias("updated_at"),
    )


def quarantine_empty_pages(pages: DataFrame) -> DataFrame:
    """Pages that yielded nothing, one entry per (source, url)."""
    return quarantine(parsed_pages(pages.where(_nonempty("html") & _nonempty("url")), []))
