"""Runnable jobs: each takes a session and a folder of stored tables and returns a DataFrame.

These are the entry points a scheduler or a notebook calls.  They read the
tables they need with explicit schemas and wire the operators together; the
returned DataFrame is lazy, so the caller decides whether to write, count or
show it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import AS_OF_DEFAULT
from ..operators import extract as X
from ..operators import frontier as FR
from ..operators import merge as M
from ..operators import normalize as N
from ..operators import reports as R
from ..operators import sequences as SQ
from ..session import as_of_timestamp, configure, materialized
from ..sources import scans as S
from ..sources import sinks as SK
from ..sources import snapshots as SN
from ..sources.tables import read_table
from . import crawls as C
from . import sync as Y

AS_OF = as_of_timestamp(AS_OF_DEFAULT)


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, base, name)


# ---- scans -----------------------------------------------------------------

def scan_recent_listings(spark: SparkSession, base: str) -> DataFrame:
    """Raw listing rows crawled in the five days before as_of (the sync's input)."""
    return S.scan_recent_listings(_t(spark, base, "number_listings"), AS_OF)


def scan_recent_legacy_listings(spark: SparkSession, base: str) -> DataFrame:
    """Legacy writer rows created in the five days before as_of."""
    return S.scan_recent_legacy(_t(spark, base, "legacy_numbers"), AS_OF)


def scan_listing_tables(spark: SparkSession, base: str) -> DataFrame:
    """Recent rows of both listing tables, each windowed on its own time column."""
    tables = {"number_listings": _t(spark, base, "number_listings"), "legacy_numbers": _t(spark, base, "legacy_numbers")}
    cols = [
        "table_name", "seq", "phone", "number", "price", "source_url", "source", "type", "npa", "country",
        "state", "region", "page", "crawled_at", "created_at", "updated_at", "logged_at",
    ]
    return S.scan_listing_tables(tables, AS_OF).select(*cols)


def union_listing_feeds(spark: SparkSession, base: str) -> DataFrame:
    """Listing rows and legacy rows in one layout, tagged by feed, nothing dropped."""
    return S.union_listing_feeds(_t(spark, base, "number_listings"), _t(spark, base, "legacy_numbers"))


# ---- normalization -----------------------------------------------------------

def canonicalize_phones(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct raw phone text with its '(AAA) BBB-CCCC' display form."""
    return N.canonicalize_phones(_t(spark, base, "number_listings"))


def filter_available(spark: SparkSession, base: str) -> DataFrame:
    """Listing rows really for sale: ten digits and a dollar price not reserved or sold."""
    return N.filter_available(_t(spark, base, "number_listings"))


def parse_prices(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct price text with its decimal amount, cut to cents."""
    return N.parse_prices(_t(spark, base, "number_listings"))


def split_phones(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct phone split into country code, area code and local number."""
    return N.split_phones(_t(spark, base, "number_listings"))


def split_global_phones(spark: SparkSession, base: str) -> DataFrame:
    """International search numbers split into dialling code and local part."""
    return N.split_global_phones(_t(spark, base, "number_listings"))


def resolve_source_fields(spark: SparkSession, base: str) -> DataFrame:
    """Per listing row: source, type, country, raw state and area-code hint."""
    return N.resolve_source_fields(_t(spark, base, "number_listings"))


def infer_state_from_url(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct listing URL with the raw state its path or query names."""
    return N.infer_state_from_url(_t(spark, base, "number_listings"))


def resolve_event_time(spark: SparkSession, base: str) -> DataFrame:
    """Per listing row: the timestamp that decides which observation is newest."""
    return N.resolve_event_time(_t(spark, base, "number_listings"), AS_OF)


def normalize_listings(spark: SparkSession, base: str) -> DataFrame:
    """Raw listing rows as catalog rows (rows without a full key are dropped)."""
    listings = _t(spark, base, "number_listings")
    return N.normalize_listings(listings, _t(spark, base, "state_dim"), AS_OF)


def enrich_states(spark: SparkSession, base: str) -> DataFrame:
    """Each raw state or region text with the known state it names, if any."""
    return N.enrich_state_inputs(_t(spark, base, "number_listings"), _t(spark, base, "state_dim"))


def filter_valid_state_codes(spark: SparkSession, base: str) -> DataFrame:
    """Legacy rows whose state is a known two-letter code, with that code."""
    valid, _rejects = N.filter_valid_state_codes(_t(spark, base, "legacy_numbers"), _t(spark, base, "state_dim"))
    return valid


# ---- catalog sync ------------------------------------------------------------

def _stages(spark: SparkSession, base: str) -> Y.SyncStages:
    return Y.sync_stages(
        _t(spark, base, "number_listings"), _t(spark, base, "phone_catalog"), _t(spark, base, "state_dim"), AS_OF
    )


def latest_per_number(spark: SparkSession, base: str) -> DataFrame:
    """The sync batch: the newest normalized row per catalog key in the window."""
    return _stages(spark, base).deduplicated


def lookup_existing(spark: SparkSession, base: str) -> DataFrame:
    """Catalog rows whose key occurs in the normalized sync window."""
    st = _stages(spark, base)
    return M.lookup_existing(_t(spark, base, "phone_catalog"), st.valid)


def classify_changes(spark: SparkSession, base: str) -> DataFrame:
    """Per key of the sync batch: insert, update or skip against the catalog."""
    return _stages(spark, base).classified.select(*M.CATALOG_KEY, "action")


def merge_catalog(spark: SparkSession, base: str) -> DataFrame:
    """The next catalog: the classified batch upserted by key, nothing deleted."""
    return Y.next_catalog(_stages(spark, base), AS_OF)


def sync_catalog(spark: SparkSession, base: str) -> DataFrame:
    """The whole sync from raw listings to the next catalog."""
    return merge_catalog(spark, base)


def summarize_merge(spark: SparkSession, base: str) -> DataFrame:
    """One row of sync counts: read, valid, deduplicated, inserted, updated, skipped."""
    return Y.summarize_merge(_stages(spark, base))


def catalog_price_changes(spark: SparkSession, base: str) -> DataFrame:
    """Audit of one sync: the catalog keys whose price it changes, old and new."""
    return Y.price_changes(_stages(spark, base))


def stale_catalog_rows(spark: SparkSession, base: str) -> DataFrame:
    """Catalog numbers that no listing of the last five days mentions, and how old they are."""
    return Y.stale_catalog_rows(_stages(spark, base), _t(spark, base, "phone_catalog"), AS_OF)


def sync_all_feeds(spark: SparkSession, base: str) -> DataFrame:
    """The sync over listing rows and legacy rows together."""
    catalog = _t(spark, base, "phone_catalog")
    st = Y.all_feed_stages(
        _t(spark, base, "number_listings"), _t(spark, base, "legacy_numbers"), catalog, _t(spark, base, "state_dim"), AS_OF
    )
    return Y.next_catalog(st, AS_OF)


# ---- page extraction -----------------------------------------------------------

def strip_promo_sections(spark: SparkSession, base: str) -> DataFrame:
    """Category pages with their promotional 'new numbers' sections removed."""
    return X.strip_promo_sections(_t(spark, base, "page_snapshots"))


def extract_product_cards(spark: SparkSession, base: str) -> DataFrame:
    """(phone, price) of the unreserved product cards of category pages."""
    return X.extract_product_cards(_t(spark, base, "page_snapshots"))


def extract_text_blocks(spark: SparkSession, base: str) -> DataFrame:
    """First phone and price of each unreserved text block of category pages."""
    return X.extract_text_blocks(_t(spark, base, "page_snapshots"))


def extract_generic_blocks(spark: SparkSession, base: str) -> DataFrame:
    """First phone and price of every text block of category pages."""
    return X.extract_generic_blocks(_t(spark, base, "page_snapshots"))


def extract_listings(spark: SparkSession, base: str) -> DataFrame:
    """Available listings of each category page from its first productive tier."""
    return X.extract_listings(_t(spark, base, "page_snapshots"))


def extract_search_results(spark: SparkSession, base: str) -> DataFrame:
    """(number, price) results of search pages as the page shows them."""
    return X.extract_search_results(_t(spark, base, "page_snapshots"))


def annotate_listings(spark: SparkSession, base: str) -> DataFrame:
    """Search results stamped with their page's URL, page number and seed."""
    return X.annotate_listings(_t(spark, base, "page_snapshots"))


def extract_next_links(spark: SparkSession, base: str) -> DataFrame:
    """Each category page's link to its next page."""
    return X.extract_next_links(_t(spark, base, "page_snapshots"))


def flag_pages_with_more(spark: SparkSession, base: str) -> DataFrame:
    """Whether each search page has a usable control to further results."""
    return X.flag_pages_with_more(_t(spark, base, "page_snapshots"))


def extract_category_links(spark: SparkSession, base: str) -> DataFrame:
    """(state, code, URL) category links found on fetched pages."""
    return X.extract_category_links(_t(spark, base, "page_snapshots"))


def quarantine_empty_pages(spark: SparkSession, base: str) -> DataFrame:
    """Page addresses with a fetch that yielded nothing, newest such fetch kept."""
    return X.quarantine_empty_pages(_t(spark, base, "page_snapshots"))


def archive_pages(spark: SparkSession, base: str) -> DataFrame:
    """The newest fetch per page address, with the first time it was archived."""
    return M.archive_pages(_t(spark, base, "page_snapshots"))


def record_crawl_history(spark: SparkSession, base: str) -> DataFrame:
    """Crawl history updated with the fetch outcomes that count as crawled."""
    return M.record_crawl_history(_t(spark, base, "crawl_log"), _t(spark, base, "fetch_runs"))


# ---- listing stores and crawls -----------------------------------------------------

def listing_price_runs(spark: SparkSession, base: str) -> DataFrame:
    """Each phone's runs of equal price in seq order, over every listing row with a phone."""
    listings = _t(spark, base, "number_listings")
    obs = listings.where(F.col("phone").isNotNull() & (F.col("phone") != "")).select(
        "seq", "phone", "price", "crawled_at"
    ).dropDuplicates(["seq"])
    # the observations are read by several steps of the run detection
    return SQ.price_runs(materialized(obs))


def merge_replace_on_price_change(spark: SparkSession, base: str) -> DataFrame:
    """Category listing store: a phone's row replaced only on a price change."""
    return C.merge_replace_on_price_change(_t(spark, base, "number_listings"))


def merge_patch_on_price_change(spark: SparkSession, base: str) -> DataFrame:
    """Toll-free and global store: the feed's columns patched on a price change."""
    return C.merge_patch_on_price_change(_t(spark, base, "number_listings"))


def merge_last_write(spark: SparkSession, base: str) -> DataFrame:
    """Local search store: the newest observation of each phone wins."""
    return C.merge_last_write(_t(spark, base, "number_listings"))


def category_crawl(spark: SparkSession, base: str) -> DataFrame:
    """The category store after the fetched category pages are applied to it."""
    return C.category_crawl(_t(spark, base, "number_listings"), _t(spark, base, "page_snapshots")).store


def local_search_crawl(spark: SparkSession, base: str) -> DataFrame:
    """The local search store after the fetched local pages are applied to it."""
    return C.local_search_crawl(_t(spark, base, "number_listings"), _t(spark, base, "page_snapshots")).store


def tollfree_search_crawl(spark: SparkSession, base: str) -> DataFrame:
    """The toll-free store after the fetched toll-free pages are applied to it."""
    return C.patched_feed_crawl(_t(spark, base, "number_listings"), _t(spark, base, "page_snapshots"), "tollfree").store


def global_search_crawl(spark: SparkSession, base: str) -> DataFrame:
    """The global store after the fetched international pages are applied to it."""
    return C.patched_feed_crawl(_t(spark, base, "number_listings"), _t(spark, base, "page_snapshots"), "global").store


def legacy_search_crawl(spark: SparkSession, base: str) -> DataFrame:
    """The legacy store, keyed by number, after the fetched local pages are applied."""
    return C.legacy_search_crawl(_t(spark, base, "legacy_numbers"), _t(spark, base, "page_snapshots")).store


# ---- page chains ---------------------------------------------------------------------

def walk_page_chains(spark: SparkSession, base: str) -> DataFrame:
    """Each category start page's chain of next pages, numbered from 1."""
    edges = X.extract_next_links(C.archived_category_pages(_t(spark, base, "page_snapshots")))
    return FR.walk_page_chains(edges.select("url", "next_url"))


def distinct_listings(spark: SparkSession, base: str) -> DataFrame:
    """The distinct (phone, price) listings over each category chain.

    One parse of each archived page gives both its next link and its listings.
    """
    snaps = C.archived_category_pages(_t(spark, base, "page_snapshots"))
    parsed = X.page_parts(snaps, ["next_url", "listing"], carry=["url"])
    pages = materialized(parsed.select("url", "next_url", X.available_rows(F.col("tier_rows")).alias("rows")))
    chains = FR.walk_page_chains(pages.select("url", "next_url"))
    listed = chains.join(pages.select("url", F.explode("rows").alias("r")), "url")
    return listed.select("start_url", "r.phone", "r.price").distinct()


# ---- frontier --------------------------------------------------------------------------

def canonicalize_frontier_urls(spark: SparkSession, base: str) -> DataFrame:
    """Category crawl keys with their canonical newest-first URL."""
    return FR.canonicalize_frontier_urls(_t(spark, base, "crawl_log"))


def build_search_frontier(spark: SparkSession, base: str) -> DataFrame:
    """Search URLs for the local seeds, toll-free prefixes and countries."""
    return SN.build_search_frontier(_t(spark, base, "lookup_snapshots"))


def build_keyword_frontier(spark: SparkSession, base: str) -> DataFrame:
    """Keyword search URLs per (keyword, state), unknown states flagged."""
    return FR.build_keyword_frontier(_t(spark, base, "legacy_numbers"), _t(spark, base, "state_dim"))


def recover_seeds_from_urls(spark: SparkSession, base: str) -> DataFrame:
    """The (state, area code) seed of each fetched page, read from its URL."""
    return FR.recover_seeds_from_urls(_t(spark, base, "page_snapshots"))


def due_frontier(spark: SparkSession, base: str) -> DataFrame:
    """Frontier URLs with their last crawl and whether they are due again."""
    frontier = FR.frontier_urls(_t(spark, base, "lookup_snapshots"))
    return FR.due_frontier(frontier, _t(spark, base, "crawl_log"), AS_OF)


def frontier_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Category frontier entries that are never fetched, fetched but empty, or yielding listings."""
    frontier = FR.frontier_urls(_t(spark, base, "lookup_snapshots"))
    return C.frontier_coverage(frontier, _t(spark, base, "page_snapshots"), _t(spark, base, "crawl_log"))


def _search_yield(pages: DataFrame) -> DataFrame:
    tn = pages.where((F.col("source") == "tn_search") & F.col("url").isNotNull() & (F.col("url") != ""))
    parsed = X.page_parts(tn, ["search"], carry=["url", "page_no", "fetched_at"])
    return parsed.select("snap_id", "url", "page_no", "fetched_at",
                         F.coalesce(F.size("results"), F.lit(0)).cast("bigint").alias("n"))


def apply_listing_budget(spark: SparkSession, base: str) -> DataFrame:
    """Local search pages kept per seed until the result budget is reached."""
    return FR.apply_listing_budget(_search_yield(C.local_pages(_t(spark, base, "page_snapshots"))), 30)


def summarize_seed_yield(spark: SparkSession, base: str) -> DataFrame:
    """Per search seed: pages fetched, results and empty pages."""
    return R.summarize_seed_yield(_search_yield(_t(spark, base, "page_snapshots")))


def cap_pages_per_seed(spark: SparkSession, base: str) -> DataFrame:
    """Toll-free and global result pages up to the page cap per seed."""
    return FR.cap_pages_per_seed(_t(spark, base, "page_snapshots"), 3)


def limit_crawl_scope(spark: SparkSession, base: str) -> DataFrame:
    """The first entries of the newest region index, for a bounded crawl."""
    return SN.limit_crawl_scope(_t(spark, base, "lookup_snapshots"), 50)


# ---- lookup documents ------------------------------------------------------------------

def ingest_seed_json(spark: SparkSession, base: str) -> DataFrame:
    """Validated (state, area code) items of every stored seed list."""
    seeds, _corrupt = SN.ingest_seed_json(_t(spark, base, "lookup_snapshots"))
    return seeds


def audit_lookup_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """Which stored lookup documents are corrupt, and what each one gained or lost."""
    return SN.audit_lookup_snapshots(_t(spark, base, "lookup_snapshots"))


def ingest_npa_payloads(spark: SparkSession, base: str) -> DataFrame:
    """Distinct valid (state, area code) pairs of stored area-code payloads."""
    return SN.ingest_npa_payloads(_t(spark, base, "lookup_snapshots"))


def flatten_region_index(spark: SparkSession, base: str) -> DataFrame:
    """One canonical category URL per area-code entry of stored region indexes."""
    return SN.flatten_region_index(_t(spark, base, "lookup_snapshots")).select("snapshot_id", "state", "pos", "code", "url")


def latest_fresh_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Per lookup dataset: the newest snapshot, its age and whether it is fresh."""
    return SN.latest_fresh_snapshot(_t(spark, base, "lookup_snapshots"), AS_OF)


def seed_refresh(spark: SparkSession, base: str) -> DataFrame:
    """The local search seeds: the cached list while fresh, else the newest payload."""
    return SN.seed_refresh(_t(spark, base, "lookup_snapshots"), AS_OF)


def export_json_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """The newest valid document per dataset with its dated and latest file names."""
    return SN.export_json_snapshot(_t(spark, base, "lookup_snapshots"))


# ---- region index ----------------------------------------------------------------------

def _links(spark: SparkSession, base: str) -> DataFrame:
    parsed = X.category_links_per_page(_t(spark, base, "page_snapshots"), carry=["url", "fetched_at"])
    return parsed.select(
        "snap_id", F.col("url").alias("page_url"), "fetched_at", F.explode("links").alias("l")
    ).select("snap_id", "page_url", "fetched_at", "l.pos", "l.state", "l.code", "l.url", "l.beside")


def build_region_index(spark: SparkSession, base: str) -> DataFrame:
    """Per state: its area codes and category URLs in numeric order."""
    return R.build_region_index(_links(spark, base))


def build_area_code_index(spark: SparkSession, base: str) -> DataFrame:
    """Per area code: the state and category URL that carry it."""
    return R.build_area_code_index(_links(spark, base))


def summarize_index(spark: SparkSession, base: str) -> DataFrame:
    """Per page with category links: how many states and area codes it links to."""
    return R.summarize_index(_links(spark, base))


def region_index_refresh(spark: SparkSession, base: str) -> DataFrame:
    """The region index rebuilt from the newest index page.

    Index pages link to categories from a side column; only when no page does
    is every page with category links one.
    """
    links = materialized(_links(spark, base))
    newest = links.agg(F.max_by("snap_id", F.struct("beside", "fetched_at", "snap_id")).alias("snap_id")).where(
        F.col("snap_id").isNotNull()
    )
    return R.build_region_index(links.join(F.broadcast(newest), "snap_id", "left_semi"))


# ---- reports -----------------------------------------------------------------------------

def count_listings_by_state(spark: SparkSession, base: str) -> DataFrame:
    """Legacy listings per state, with the total and the number of states."""
    return R.count_listings_by_state(_t(spark, base, "legacy_numbers"))


def top_states(spark: SparkSession, base: str) -> DataFrame:
    """The ten states with most legacy listings, and how many states remain."""
    return R.top_states(_t(spark, base, "legacy_numbers"))


def summarize_crawl_runs(spark: SparkSession, base: str) -> DataFrame:
    """Per crawl run: outcomes by status, numbers captured and elapsed time."""
    return R.summarize_crawl_runs(_t(spark, base, "fetch_runs"))


def sample_listings_per_page(spark: SparkSession, base: str) -> DataFrame:
    """The first three listings of each category page, for inspection."""
    return R.sample_listings_per_page(X.extract_listings(_t(spark, base, "page_snapshots")))


def catalog_coverage_by_state(spark: SparkSession, base: str) -> DataFrame:
    """How much of the next catalog each state, source and type hold, and how much of it is fresh."""
    return R.catalog_coverage(sync_catalog(spark, base), AS_OF)


def publish_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Per catalog row: whether it fits the relational table, else the first wide column."""
    return SK.publish_catalog(_t(spark, base, "phone_catalog"))
