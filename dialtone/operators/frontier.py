"""Crawl frontiers: canonical URLs, search URLs, freshness, page chains and budgets."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.states import enrich_states
from ..session import checkpoint_root
from ..functions.urls import canonical_crawl_url, form_encode
from ..sources.snapshots import SEARCH_BASE, build_search_frontier, flatten_region_index, newest_per_dataset

# keywords of the keyword search feed
DEFAULT_KEYWORDS = ["car", "pizza shop", "Café+1"]
FRESHNESS = timedelta(hours=24)


def canonicalize_frontier_urls(history: DataFrame, task: str = "category_crawl") -> DataFrame:
    """Distinct category crawl keys and their canonical newest-first URL."""
    keys = history.where(F.col("task") == task).select(F.col("crawl_key").alias("url")).distinct()
    return keys.select("url", canonical_crawl_url(F.col("url")).alias("canonical_url"))


def build_keyword_frontier(legacy: DataFrame, states: DataFrame, keywords: list[str] | None = None) -> DataFrame:
    """One form-encoded keyword search URL per (keyword, state); unknown states are flagged, not fatal.

    The keyword list is a parameter; it is attached to each distinct state by
    exploding an array literal, so no join is involved.
    """
    kw = F.array(*[F.lit(k) for k in (keywords or DEFAULT_KEYWORDS)])
    inputs = legacy.where(F.col("state").isNotNull()).select(F.col("state").alias("state_input")).distinct()
    pairs = inputs.select(F.explode(kw).alias("keyword"), "state_input")
    resolved = enrich_states(pairs, "state_input", states)
    known = F.col("state_code") != ""
    url = F.concat(
        F.lit(SEARCH_BASE + "?type=local&search="), form_encode(F.col("keyword")),
        F.lit("&state="), form_encode(F.col("state_code")),
        F.lit("&moreResults=true&sort="), form_encode(F.lit("price+")), F.lit("&limit=24"),
    )
    return resolved.select("keyword", "state_input", "state_code", known.alias("known"),
                           F.when(known, url).alias("url"))


def recover_seeds_from_urls(pages: DataFrame) -> DataFrame:
    """(state, npa) read from each page URL's `state=` and `npa=` text; pages lacking either are dropped."""
    u = F.coalesce(F.col("url"), F.lit(""))
    st = F.regexp_extract(u, r"state=([^&#]*)", 1)
    npa = F.regexp_extract(u, r"npa=([^&#]*)", 1)
    return pages.select("snap_id", st.alias("state"), npa.alias("npa")).where((F.col("state") != "") & (F.col("npa") != ""))


def frontier_urls(snapshots: DataFrame) -> DataFrame:
    """(task, url) of the category frontier (newest region index) and the local search frontier."""
    newest_index = newest_per_dataset(snapshots.where(F.col("dataset") == "region_index")).select("snapshot_id")
    category = flatten_region_index(snapshots.join(F.broadcast(newest_index), "snapshot_id", "left_semi")).select(
        F.lit("category_crawl").alias("task"), "url"
    )
    local = build_search_frontier(snapshots).where(F.col("feed") == "local").select(F.lit("local_search").alias("task"), "url")
    return category.unionByName(local).distinct()


def due_frontier(frontier: DataFrame, history: DataFrame, as_of: datetime) -> DataFrame:
    """Frontier URLs with their last crawl and whether they are due (never, or over 24 h ago)."""
    last = history.groupBy("task", F.col("crawl_key").alias("url")).agg(F.max("last_crawled").alias("last_crawled"))
    j = frontier.join(last, ["task", "url"], "left")
    due = F.col("last_crawled").isNull() | (F.col("last_crawled") < F.lit(as_of - FRESHNESS))
    return j.select("task", "url", "last_crawled", due.alias("due"))


def walk_page_chains(archive_edges: DataFrame, max_rounds: int = 40) -> DataFrame:
    """Number the pages of each chain of next links, from every start URL.

    `archive_edges` has one row per archived URL: (url, next_url).  Start URLs
    are archived URLs without a `page=` parameter.  A chain stops at a page
    without a next link, at a link back into the chain, or at a link to a URL
    that is not archived.

    List ranking by pointer doubling: after round r, `jumps` leads from each
    page to the one 2^r links ahead, and `found` holds the first 2^r pages of
    every chain, a row each with its start and number.  A round adds the
    pages that its jumps lead to, so chains of any length need about
    log2(length) rounds, and no row grows with its chain.  A path that comes
    back to a page of its own only revisits pages from there on; the least number of
    a page counts, and a round that finds no new page is the last.  Each
    round's tables are checkpointed to the shared checkpoint folder;
    exceeding `max_rounds` (2^40 pages) fails loudly.
    """
    checkpoint_root(archive_edges.sparkSession)
    edges = archive_edges.select("url", "next_url").checkpoint()
    jumps = edges.join(edges.select(F.col("url").alias("next_url")), "next_url", "left_semi").select("url", F.col("next_url").alias("to")).checkpoint()
    found = edges.where(~F.col("url").rlike(r"[?&]page=")).select(
        F.col("url").alias("start_url"), "url", F.lit(1).cast("long").alias("number")).checkpoint()
    n = found.count()
    for r in range(max_rounds):
        ahead = found.join(jumps, "url").select("start_url", F.col("to").alias("url"), (F.col("number") + (1 << r)).alias("number"))
        found = found.unionByName(ahead).groupBy("start_url", "url").agg(F.min("number").alias("number")).checkpoint()
        before, n = n, found.count()
        if n == before:
            return found.select("start_url", F.col("number").cast("int").alias("page_number"), "url")
        jumps = jumps.join(jumps.select(F.col("url").alias("to"), F.col("to").alias("_far")), "to").select("url", F.col("_far").alias("to")).checkpoint()
    raise RuntimeError(f"page chains longer than 2^{max_rounds} pages")


def apply_listing_budget(per_page: DataFrame, max_numbers: int | None = 30) -> DataFrame:
    """Keep whole pages per seed while the results before them stay under `max_numbers`.

    `per_page` has snap_id, url (the seed), page_no, fetched_at and n.  The
    page that crosses the budget is kept.  0 or None means no limit.
    """
    w = Window.partitionBy("url").orderBy("page_no", "fetched_at", "snap_id").rowsBetween(Window.unboundedPreceding, 0)
    ran = per_page.withColumn("running", F.sum("n").over(w))
    if max_numbers:
        ran = ran.where(F.col("running") - F.col("n") < max_numbers)
    return ran.select("snap_id", "url", F.col("n").cast("bigint").alias("n"), F.col("running").cast("bigint").alias("running"))


def cap_pages_per_seed(pages: DataFrame, max_pages: int = 3, feeds: tuple[str, ...] = ("tollfree", "global")) -> DataFrame:
    """Result pages of toll-free and global seeds up to `max_pages` (page 1 always kept)."""
    cap = max(max_pages, 1)
    return pages.where(
        (F.col("source") == "tn_search") & F.col("meta").getItem("type").isin(*feeds) & (F.col("page_no") <= cap)
    ).select("snap_id", "url", "page_no")
