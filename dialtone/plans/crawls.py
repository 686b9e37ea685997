"""Listing stores and the crawl flows that feed them from fetched pages.

A store is the fold of its observations in order.  Each crawl starts from the
store built over the stored listing rows and continues the fold with the
listings extracted from fetched pages, ordered by (fetched_at, snap_id, pos).
Stored rows and page rows share one orderable `ord` struct, so the same
skew-tolerant merges serve both.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators import extract as X
from ..operators.merge import archive_pages, keep_last_price_change, keep_last_write
from ..session import materialized

SEARCH = "tn_search"
CATEGORY = "cat_market"


def _nonempty(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) != "")


def stored_order(seq: Column) -> Column:
    """Order of a stored listing row: before every fetched page, then by seq."""
    return F.struct(
        F.lit(0).alias("phase"), F.lit(None).cast("timestamp").alias("t"), seq.cast("bigint").alias("id"),
        F.lit(0).alias("pos"),
    )


def page_order() -> Column:
    """Order of a row extracted from a page: after stored rows, by (fetched_at, snap_id, pos)."""
    return F.struct(F.lit(1).alias("phase"), F.col("fetched_at").alias("t"), F.col("snap_id").alias("id"), F.col("pos").alias("pos"))


# ---- stores over the stored listing rows -------------------------------------------

def stored_category_rows(listings: DataFrame) -> DataFrame:
    return listings.where((F.col("source") == CATEGORY) & _nonempty("phone")).select(
        "phone", "price", "source_url", "crawled_at", "seq"
    )


def merge_replace_on_price_change(listings: DataFrame) -> DataFrame:
    """Category store: new phones inserted; a phone's row replaced only when its price text changes."""
    return keep_last_price_change(stored_category_rows(listings), "phone", "seq").select("phone", "price", "source_url", "crawled_at", "seq")


PATCHED = ["price", "source_url", "type", "npa", "country", "page", "crawled_at"]


def merge_patch_on_price_change(listings: DataFrame) -> DataFrame:
    """Toll-free and global store: the feed's seven columns patched when the price changes."""
    obs = listings.where(
        (F.lower(F.col("source")) == SEARCH) & F.lower(F.col("type")).isin("tollfree", "global") & _nonempty("phone")
    ).select("phone", *PATCHED, "seq")
    return keep_last_price_change(obs, "phone", "seq").select("phone", *PATCHED, "seq")


def stored_local_rows(listings: DataFrame) -> DataFrame:
    return listings.where(
        (F.lower(F.col("source")) == SEARCH) & F.col("source_url").contains("type=local") & _nonempty("phone")
    ).select("phone", "price", "source_url", "source", "crawled_at", "seq")


def merge_last_write(listings: DataFrame) -> DataFrame:
    """Local search store: the latest observation of each phone always wins."""
    return keep_last_write(stored_local_rows(listings), "phone", "seq").select("phone", "price", "source_url", "source", "crawled_at", "seq")


# ---- crawl flows ------------------------------------------------------------------

@dataclass
class CrawlOutputs:
    """Everything one crawl produces; each frame is written as its own table version.

    `parsed` has what was read from the pages, in one parse, for further reports on them.
    """

    store: DataFrame
    archive: DataFrame
    quarantine: DataFrame
    parsed: DataFrame


SEED_KEYS = ["state", "npa", "country"]


def parse_once(pages: DataFrame, links: bool = False) -> DataFrame:
    """The stored result of parsing each page once; only pages that yielded nothing keep their HTML in it."""
    seeds = [F.col("meta").getItem(k).alias(f"meta_{k}") for k in SEED_KEYS]
    found = X.parsed_pages(pages.select("snap_id", "source", "url", "html", "page_no", "fetched_at", *seeds),
                           ["page_no", *(f"meta_{k}" for k in SEED_KEYS)], links)
    return materialized(found.withColumn("html", F.when(F.col("empty"), F.col("html"))))


def archived_category_pages(pages: DataFrame) -> DataFrame:
    """The fetch of each category page address that the archive keeps: the newest one.

    Newest means greatest (fetched_at, snap_id) among fetches with a URL and
    HTML.  Only (url, fetched_at, snap_id) is aggregated; the chosen fetches
    are then taken from `pages` by a semi-join on snap_id.
    """
    cat = pages.where((F.col("source") == CATEGORY) & _nonempty("url") & _nonempty("html"))
    newest = cat.groupBy("url").agg(F.max_by("snap_id", F.struct("fetched_at", "snap_id")).alias("snap_id"))
    return cat.join(newest.select("snap_id"), "snap_id", "left_semi")


def category_observations(parsed: DataFrame) -> DataFrame:
    """The listings of parsed category pages, in the layout of the category store."""
    rows = parsed.where(F.col("source") == CATEGORY).select("snap_id", "url", "fetched_at", F.posexplode("rows").alias("pos", "r"))
    return rows.select(
        F.col("r.phone").alias("phone"), F.col("r.price").alias("price"), F.col("url").alias("source_url"),
        F.col("fetched_at").alias("crawled_at"), page_order().alias("ord"),
    )


def category_crawl(listings: DataFrame, pages: DataFrame, links: bool = False) -> CrawlOutputs:
    """Fetched category pages update the category store by the replace-on-price-change rule.

    Stored rows and page rows are folded together, which gives what folding the pages into the stored rows' store would.
    """
    start = stored_category_rows(listings).select(
        "phone", "price", "source_url", "crawled_at", stored_order(F.col("seq")).alias("ord")
    )
    cat_pages = pages.where(F.col("source") == CATEGORY)
    parsed = parse_once(cat_pages, links)
    obs = start.unionByName(category_observations(parsed))
    store = keep_last_price_change(obs, "phone", "ord").select("phone", "price", "source_url", "crawled_at")
    return CrawlOutputs(store, archive_pages(cat_pages), X.quarantine(parsed), parsed)


def next_links(parsed: DataFrame) -> DataFrame:
    """Per category page address, the link to the next page in its newest fetch."""
    usable = parsed.where((F.col("source") == CATEGORY) & _nonempty("url"))
    return usable.groupBy("url").agg(F.max_by("next_url", F.struct("fetched_at", "snap_id")).alias("next_url"))


def search_observations(parsed: DataFrame) -> DataFrame:
    """Non-empty results of parsed search pages with their page's URL, time, page number and seed."""
    carry = ["url", "page_no", "fetched_at", *(f"meta_{k}" for k in SEED_KEYS)]
    rows = parsed.where(F.col("source") == SEARCH).select(*carry, "snap_id", F.posexplode("results").alias("pos", "r"))
    return rows.where(_nonempty("r.number")).select(
        *carry, "snap_id", "pos", F.col("r.number").alias("phone"), F.col("r.price").alias("price"),
        page_order().alias("ord"),
    )


def local_pages(pages: DataFrame) -> DataFrame:
    return pages.where((F.col("source") == SEARCH) & F.col("url").contains("type=local"))


def local_search_crawl(listings: DataFrame, pages: DataFrame) -> CrawlOutputs:
    """Fetched local search pages overwrite the local store: the last observation wins."""
    start = stored_local_rows(listings).select(
        "phone", "price", "source_url", "source", "crawled_at", stored_order(F.col("seq")).alias("ord")
    )
    fetched = local_pages(pages)
    parsed = parse_once(fetched)
    obs = local_rows(parsed)
    store = keep_last_write(start.unionByName(obs), "phone", "ord").select(
        "phone", "price", "source_url", "source", "crawled_at"
    )
    return CrawlOutputs(store, archive_pages(fetched), X.quarantine(parsed), parsed)


def local_rows(parsed: DataFrame) -> DataFrame:
    """Results of parsed local search pages, in the layout of the local store."""
    return search_observations(parsed).select(
        "phone", "price", F.col("url").alias("source_url"), F.lit(SEARCH).alias("source"),
        F.col("fetched_at").alias("crawled_at"), "ord",
    )


def feed_pages(pages: DataFrame, feed: str) -> DataFrame:
    return pages.where((F.col("source") == SEARCH) & (F.col("meta").getItem("type") == feed))


def patched_feed_crawl(listings: DataFrame, pages: DataFrame, feed: str) -> CrawlOutputs:
    """Fetched toll-free or global pages patch their store on price changes."""
    start = merge_patch_on_price_change(listings).where(F.lower(F.col("type")) == feed).select(
        "phone", *PATCHED, stored_order(F.col("seq")).alias("ord")
    )
    fetched = feed_pages(pages, feed)
    parsed = parse_once(fetched)
    obs = patch_rows(parsed, feed)
    store = keep_last_price_change(start.unionByName(obs), "phone", "ord").select("phone", *PATCHED)
    return CrawlOutputs(store, archive_pages(fetched), X.quarantine(parsed), parsed)


def patch_rows(parsed: DataFrame, feed: str) -> DataFrame:
    """Results of parsed toll-free or global pages, in the layout of their store."""
    return search_observations(parsed).select(
        "phone", "price", F.col("url").alias("source_url"), F.lit(feed).alias("type"),
        (F.col("meta_npa") if feed == "tollfree" else F.lit(None).cast("string")).alias("npa"),
        (F.col("meta_country") if feed == "global" else F.lit(None).cast("string")).alias("country"),
        F.col("page_no").alias("page"), F.col("fetched_at").alias("crawled_at"), "ord",
    )


LEGACY_PATCHED = ["price", "state", "npa", "page", "source_url", "updated_at"]


def legacy_search_crawl(legacy: DataFrame, pages: DataFrame) -> CrawlOutputs:
    """Fetched local pages patch the legacy store keyed by number, keeping its creation time."""
    start = legacy.select(
        F.col("number").alias("phone"), *LEGACY_PATCHED, "created_at",
        stored_order(F.lit(0)).alias("ord"),
    )
    fetched = local_pages(pages)
    parsed = parse_once(fetched)
    obs = search_observations(parsed).select(
        "phone", "price", F.col("meta_state").alias("state"), F.col("meta_npa").alias("npa"),
        F.col("page_no").alias("page"), F.col("url").alias("source_url"),
        F.col("fetched_at").alias("updated_at"), F.col("fetched_at").alias("created_at"), "ord",
    )
    allobs = start.unionByName(obs)
    kept = keep_last_price_change(allobs, "phone", "ord").select("phone", *LEGACY_PATCHED)
    first = allobs.groupBy("phone").agg(F.min_by("created_at", "ord").alias("created_at"))
    store = kept.join(first, "phone").select(
        F.col("phone").alias("number"), "price", "state", "npa", "page", "source_url", "created_at", "updated_at"
    )
    return CrawlOutputs(store, archive_pages(fetched), X.quarantine(parsed), parsed)


def frontier_coverage(frontier: DataFrame, pages: DataFrame, history: DataFrame) -> DataFrame:
    """Per category frontier URL: whether the archive holds it, its newest fetch, how many
    listings that fetch gave, and its last recorded crawl.

    `frontier` has (task, url) rows; only category ones are reported.  The
    archive side parses only the newest fetch of each page address; both
    lookups are left joins on the URL, so every frontier entry stays.
    """
    urls = frontier.where(F.col("task") == "category_crawl").select("url").distinct()
    newest = X.listings_per_page(archived_category_pages(pages), carry=["url", "fetched_at"]).select(
        "url", "fetched_at", F.size("rows").cast("bigint").alias("listings")
    )
    last = history.where(F.col("task") == "category_crawl").groupBy(F.col("crawl_key").alias("url")).agg(
        F.max("last_crawled").alias("last_crawled")
    )
    j = urls.join(newest, "url", "left").join(last, "url", "left")
    return j.select("url", F.col("fetched_at").isNotNull().alias("archived"), "fetched_at", "listings", "last_crawled")
