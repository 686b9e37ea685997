"""Aggregate reports: region indexes, listing counts, crawl runs and seed yield.

All are grouped aggregations that Spark combines partially per task; the only
global orderings are over already-aggregated rows (one per state).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN_STATE = "Unknown"


def first_links(links: DataFrame) -> DataFrame:
    """The first link per (state, code) in (snap_id, pos) order, with that order kept as `o`."""
    o = F.struct("snap_id", "pos")
    return links.groupBy("state", "code").agg(F.min_by("url", o).alias("url"), F.min(o).alias("o"))


def build_region_index(links: DataFrame) -> DataFrame:
    """Per state, its {code, url} entries sorted by code as a number, and their count.

    Each group is one state's area codes (a few dozen at most), so collecting
    it into an array is bounded by the numbering plan, not by the data size.
    """
    firsts = first_links(links)
    g = firsts.groupBy("state").agg(F.collect_list(F.struct("code", "url")).alias("entries"))
    def as_num(e):
        return e["code"].try_cast("decimal(38,0)")

    ordered = F.array_sort(
        "entries",
        lambda a, b: F.when(as_num(a) < as_num(b), -1).when(as_num(a) > as_num(b), 1)
        .when(a["code"] < b["code"], -1).when(a["code"] > b["code"], 1).otherwise(0),
    )
    return g.select("state", ordered.alias("area_codes"), F.size(ordered).cast("int").alias("total_area_codes"))


def build_area_code_index(links: DataFrame) -> DataFrame:
    """Per code, the state and URL of the (state, code) pair that comes last in link order."""
    firsts = first_links(links)
    g = firsts.groupBy("code").agg(F.max_by(F.struct("state", "url"), "o").alias("w"))
    return g.select("code", "w.state", "w.url")


def summarize_index(links: DataFrame) -> DataFrame:
    """Per index page: distinct states and distinct codes it links to."""
    return links.groupBy("snap_id", "page_url").agg(
        F.count_distinct("state").alias("total_regions"), F.count_distinct("code").alias("total_area_codes")
    ).select("snap_id", F.col("page_url").alias("url"), "total_regions", "total_area_codes")


def state_counts(legacy: DataFrame) -> DataFrame:
    state = F.when(F.coalesce(F.col("state"), F.lit("")) == "", F.lit(UNKNOWN_STATE)).otherwise(F.col("state"))
    return legacy.groupBy(state.alias("state")).agg(
        F.count(F.lit(1)).alias("listings"), F.min("created_at").alias("first_seen")
    )


def count_listings_by_state(legacy: DataFrame) -> DataFrame:
    """Listings per state ('Unknown' for missing), with the overall total and the number of states."""
    counts = state_counts(legacy)
    everything = Window.partitionBy()
    return counts.select(
        "state", "listings",
        F.sum("listings").over(everything).cast("bigint").alias("total_listings"),
        F.count(F.lit(1)).over(everything).cast("bigint").alias("n_states"),
    )


def top_states(legacy: DataFrame, k: int = 10) -> DataFrame:
    """The `k` states with most listings (ties: seen first, then name) and how many states remain."""
    counts = state_counts(legacy)
    everything = Window.partitionBy()
    ranked = counts.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("listings").desc(), "first_seen", "state")).cast("int")
    ).withColumn("n_states", F.count(F.lit(1)).over(everything))
    return ranked.where(F.col("rank") <= k).select(
        "rank", "state", "listings", F.greatest(F.col("n_states") - k, F.lit(0)).cast("bigint").alias("remaining_states")
    )


def summarize_crawl_runs(outcomes: DataFrame) -> DataFrame:
    """Per run: URLs processed, succeeded, failed, skipped as recent, numbers captured, elapsed seconds."""
    end = F.coalesce("finished_at", "started_at")
    g = outcomes.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("processed"),
        F.count_if(F.col("status") == "success").alias("succeeded"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.count_if(F.col("status") == "skipped_recent").alias("skipped_recent"),
        F.sum(F.coalesce(F.col("numbers"), F.lit(0))).alias("numbers"),
        F.min("started_at").alias("t0"),
        F.max(end).alias("t1"),
    )
    elapsed = (F.unix_micros("t1") - F.unix_micros("t0")) / F.lit(1_000_000.0)
    return g.select(
        "run_id",
        *[F.col(c).cast("bigint").alias(c) for c in ("processed", "succeeded", "failed", "skipped_recent", "numbers")],
        elapsed.cast("double").alias("elapsed_seconds"),
    )


def summarize_seed_yield(per_page: DataFrame) -> DataFrame:
    """Per seed URL: pages fetched, results they gave and pages with none."""
    return per_page.groupBy("url").agg(
        F.count(F.lit(1)).cast("bigint").alias("pages"),
        F.sum("n").cast("bigint").alias("listings"),
        F.count_if(F.col("n") == 0).cast("bigint").alias("empty_pages"),
    )


def sample_listings_per_page(listings: DataFrame, n: int = 3) -> DataFrame:
    """The first `n` listings of each page in document order."""
    return listings.where(F.col("pos") < n).select("snap_id", "pos", "phone", "price")


def catalog_coverage(catalog: DataFrame, as_of, days: int = 5) -> DataFrame:
    """Per (state_code, source, type) of the catalog: numbers, how many were updated in the
    `days` before `as_of`, and that share.  Unknown states are grouped under ''.
    """
    lo = F.lit(as_of) - F.expr(f"INTERVAL {int(days)} DAYS")
    recent = (F.col("updated_at") >= lo) & (F.col("updated_at") < F.lit(as_of))
    g = catalog.groupBy("state_code", "source", "type").agg(
        F.count(F.lit(1)).alias("numbers"), F.count_if(recent).alias("refreshed")
    )
    return g.select("state_code", "source", "type", "numbers", "refreshed",
                    F.round(F.col("refreshed") / F.col("numbers"), 6).alias("refreshed_share"))
