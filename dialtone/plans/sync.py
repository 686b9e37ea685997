"""The catalog sync: window, normalize, deduplicate, classify and upsert.

The whole sync is one lazy plan.  Its only wide operations are the ranked
deduplication per catalog key (partially evaluated before its shuffle) and the
joins of the deduplicated batch with the catalog on that key.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ..operators.merge import join_with_catalog, latest_per_number, upsert_joined
from ..operators.normalize import normalize_listings
from ..sources.scans import in_window, scan_recent_listings, union_listing_feeds


@dataclass
class SyncStages:
    """Intermediate frames of one sync, kept lazy."""

    read: DataFrame
    valid: DataFrame
    deduplicated: DataFrame
    joined: DataFrame

    @property
    def classified(self) -> DataFrame:
        """Batch keys with their action and the catalog's row."""
        return self.joined.where(F.col("_in_batch"))


class SyncCounts:
    """Counts of one sync, gathered as metrics of the plan while it runs.

    Attached with `DataFrame.observe`, so the counts (rows read, valid,
    deduplicated, inserted, updated, skipped) come with the pass that writes
    the next catalog, or runs it into the `noop` sink for a dry run, at no
    extra pass over the data.  Read `values()` after that action.
    """

    def __init__(self) -> None:
        self.read, self.valid, self.keys = Observation("sync_read"), Observation("sync_valid"), Observation("sync_keys")

    def values(self) -> dict[str, int]:
        out = {**self.read.get, **self.valid.get, **self.keys.get}
        return {k: int(v or 0) for k, v in out.items()}


def stages_from(read: DataFrame, catalog: DataFrame, states: DataFrame, as_of: datetime, counts: SyncCounts | None,
                pick: Callable[[DataFrame], DataFrame] = latest_per_number, keep: list[str] | None = None) -> SyncStages:
    """The sync over the raw listings `read`; `pick` takes one row per key, and may use the raw columns in `keep`."""
    if counts is not None:
        read = read.observe(counts.read, F.count(F.lit(1)).alias("rows_read"))
    valid = normalize_listings(read, states, as_of, keep=keep)
    if counts is not None:
        valid = valid.observe(counts.valid, F.count(F.lit(1)).alias("rows_valid"))
    dedup = pick(valid)
    joined = join_with_catalog(dedup, catalog)
    if counts is not None:
        joined = joined.observe(
            counts.keys,
            F.count_if(F.col("_in_batch")).alias("rows_deduplicated"),
            F.count_if(F.col("action") == "insert").alias("inserted"),
            F.count_if(F.col("action") == "update").alias("updated"),
            F.count_if(F.col("action") == "skip").alias("skipped"),
        )
    return SyncStages(read, valid, dedup, joined)


def sync_stages(listings: DataFrame, catalog: DataFrame, states: DataFrame, as_of: datetime, days: int = 5,
                counts: SyncCounts | None = None) -> SyncStages:
    """The sync over raw listings: rows crawled in the `days` before `as_of`."""
    return stages_from(scan_recent_listings(listings, as_of, days), catalog, states, as_of, counts)


def all_feed_stages(listings: DataFrame, legacy: DataFrame, catalog: DataFrame, states: DataFrame,
                    as_of: datetime, days: int = 5, counts: SyncCounts | None = None) -> SyncStages:
    """As `sync_stages`, over the listing table and the legacy writer's rows together.

    Listing rows are windowed on `crawled_at`, legacy rows on `created_at`.
    """
    feeds = union_listing_feeds(listings, legacy)
    read = feeds.where(
        ((F.col("feed") == "listing") & in_window("crawled_at", as_of, days))
        | ((F.col("feed") == "legacy") & in_window("created_at", as_of, days))
    )
    return stages_from(read, catalog, states, as_of, counts)


def next_catalog(stages: SyncStages, as_of: datetime, apply_updates: bool = True) -> DataFrame:
    """The catalog after the sync: the batch upserted by key, nothing deleted."""
    return upsert_joined(stages.joined, as_of, apply_updates)


def summarize_merge(stages: SyncStages) -> DataFrame:
    """One row of counts: rows read, valid, deduplicated, inserted, updated, skipped.

    The stages are tagged and unioned, then counted in one global aggregate
    that Spark evaluates partially per task.
    """
    tagged = (
        stages.read.select(F.lit("read").alias("m"))
        .unionByName(stages.valid.select(F.lit("valid").alias("m")))
        .unionByName(stages.deduplicated.select(F.lit("dedup").alias("m")))
        .unionByName(stages.classified.select(F.col("action").alias("m")))
    )

    def n(tag: str):
        return F.count_if(F.col("m") == tag).cast("bigint")

    return tagged.agg(
        n("read").alias("rows_read"),
        n("valid").alias("rows_valid"),
        n("dedup").alias("rows_deduplicated"),
        n("insert").alias("inserted"),
        n("update").alias("updated"),
        n("skip").alias("skipped"),
    )


def price_changes(stages: SyncStages) -> DataFrame:
    """Keys whose catalog price a sync changes: old and new price text and amount.

    Read from the classified batch, which already carries the catalog's
    compared columns next to the batch row, so no further join is needed.
    Only 'update' keys qualify; a change of another column alone is not
    listed.
    """
    c = stages.classified
    changed = ~F.col("price_str").eqNullSafe(F.col("c_price_str")) | ~F.col("price").eqNullSafe(F.col("c_price"))
    return c.where((F.col("action") == "update") & changed).select(
        "area_code", "local_number",
        F.col("c_price_str").alias("old_price_str"), F.col("price_str").alias("new_price_str"),
        F.col("c_price").alias("old_price"), F.col("price").alias("new_price"),
        F.col("updated_at").alias("observed_at"),
    )


def stale_catalog_rows(stages: SyncStages, catalog: DataFrame, as_of: datetime) -> DataFrame:
    """Catalog rows whose key no listing of the sync window carries, with their age in whole days.

    The catalog never deletes a number, so these are the numbers that have
    left the market or stopped being crawled.  A left anti-join on the key
    against the window's valid rows.
    """
    seen = stages.valid.select("area_code", "local_number")
    stale = catalog.join(seen, ["area_code", "local_number"], "left_anti")
    age = F.floor((F.unix_micros(F.lit(as_of)) - F.unix_micros(F.col("updated_at"))) / 86_400_000_000).cast("bigint")
    return stale.select("catalog_id", "area_code", "local_number", "source", "updated_at", age.alias("age_days"))
