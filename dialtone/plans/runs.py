"""Runs: the jobs together with the tables they write, as a scheduler calls them.

`dialtone.plans.jobs` returns lazy DataFrames; a run reads the stored tables,
builds those plans and writes each output as a new version folder under an
output root (`<root>/<table>/v=<time>-<id>`), never over its own input.  The
next run reads the newest complete version.  Every function returns the
written paths and, where the job reports counts, the counts.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import AS_OF_DEFAULT
from ..operators import appraisal as A
from ..operators import extract as X
from ..operators import frontier as FR
from ..operators import merge as M
from ..operators import normalize as N
from ..operators import reports as R
from ..session import as_of_timestamp, configure, materialized
from ..sources import sinks as SK
from ..sources import snapshots as SN
from ..sources.relational import upsert_catalog
from ..sources.scans import scan_recent_listings
from ..sources.tables import CATALOG, read_table
from . import crawls as C
from . import cycles as CY
from . import sync as Y
from .upkeep import repair_catalog

AS_OF = as_of_timestamp(AS_OF_DEFAULT)


def _read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return read_table(spark, tables, name)


def _write(outputs: dict[str, DataFrame], root: str) -> dict[str, str]:
    return {name: SK.write_table_version(df, os.path.join(root, name)) for name, df in outputs.items()}


def current_catalog(spark: SparkSession, tables: str, catalog_root: str) -> DataFrame:
    """The newest catalog version written under `catalog_root`, else the stored `phone_catalog`."""
    newest = SK.latest_version(spark, catalog_root)
    return spark.read.schema(CATALOG).parquet(newest) if newest else read_table(spark, tables, "phone_catalog")


def run_catalog_sync(spark: SparkSession, tables: str, catalog_root: str, as_of: datetime = AS_OF, days: int = 5,
                     dry_run: bool = False, all_feeds: bool = False, apply_updates: bool = True) -> dict:
    """Sync the catalog: five days of raw listings normalized, deduplicated, classified and upserted.

    Writes the next catalog as a new version under `catalog_root` (a dry run
    writes nothing) and returns the counts: rows read, valid, deduplicated,
    inserted, updated and skipped, gathered during that one pass.
    """
    configure(spark)
    catalog = current_catalog(spark, tables, catalog_root)
    nxt, counts = _sync_plan(spark, tables, catalog, as_of, days, all_feeds, apply_updates)
    if dry_run:
        nxt.write.format("noop").mode("overwrite").save()
        path = None
    else:
        path = SK.write_table_version(nxt, catalog_root)
    return {**counts.values(), "path": path}


def _sync_plan(spark: SparkSession, tables: str, catalog: DataFrame, as_of: datetime, days: int, all_feeds: bool,
               apply_updates: bool) -> tuple[DataFrame, Y.SyncCounts]:
    listings, states = _read(spark, tables, "number_listings"), read_table(spark, tables, "state_dim")
    counts = Y.SyncCounts()
    if all_feeds:
        legacy = read_table(spark, tables, "legacy_numbers")
        stages = Y.all_feed_stages(listings, legacy, catalog, states, as_of, days, counts)
    else:
        stages = Y.sync_stages(listings, catalog, states, as_of, days, counts)
    return Y.next_catalog(stages, as_of, apply_updates), counts


def run_catalog_repair(spark: SparkSession, tables: str, out_root: str) -> dict[str, str]:
    """The synced catalog with one row per real number and states filled in, as a new version."""
    return _write({"repaired_catalog": repair_catalog(spark, tables)}, out_root)


def run_bucketed_catalog_sync(spark: SparkSession, tables: str, table: str, buckets: int | None = None,
                              as_of: datetime = AS_OF, days: int = 5, all_feeds: bool = False,
                              apply_updates: bool = True) -> dict:
    """The sync against a catalog kept as bucketed tables in the session's table catalog.

    Each version is a table `<table>__v<time>` bucketed and sorted by
    (area_code, local_number) into `buckets` buckets, so the next sync joins
    it without shuffling the catalog: only the five-day batch is shuffled
    into the catalog's buckets.  The first sync starts from the stored
    `phone_catalog`.  `buckets` defaults to `spark.sql.shuffle.partitions`;
    with fewer buckets than shuffle partitions Spark would re-shuffle the
    catalog to match the batch.  Returns the counts and the new table's name.
    """
    configure(spark)
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    db, _, base = table.rpartition(".")
    prefix = f"{db}." if db else ""
    listed = spark.catalog.listTables(db) if db else spark.catalog.listTables()
    versions = sorted(t.name for t in listed if t.name.startswith(f"{base}__v"))
    catalog = spark.table(prefix + versions[-1]) if versions else read_table(spark, tables, "phone_catalog")
    nxt, counts = _sync_plan(spark, tables, catalog, as_of, days, all_feeds, apply_updates)
    name = f"{prefix}{base}__v{datetime.now(timezone.utc).strftime('%Y%m%d%H%M%S%f')}"
    nxt.write.bucketBy(buckets, "area_code", "local_number").sortBy("area_code", "local_number").saveAsTable(name)
    return {**counts.values(), "table": name}


def run_filter_valid_state_codes(spark: SparkSession, tables: str, out_root: str) -> dict[str, str]:
    """Legacy rows with a known state code, and the rejects with their raw state."""
    configure(spark)
    valid, rejects = N.filter_valid_state_codes(read_table(spark, tables, "legacy_numbers"),
                                                read_table(spark, tables, "state_dim"))
    return _write({"valid_state_rows": valid, "state_rejects": rejects}, out_root)


def _history(spark: SparkSession, tables: str, task: str) -> DataFrame:
    log = read_table(spark, tables, "crawl_log")
    runs = read_table(spark, tables, "fetch_runs").where(F.col("task") == task)
    return M.record_crawl_history(log, runs)


def run_category_crawl(spark: SparkSession, tables: str, out_root: str, as_of: datetime = AS_OF) -> dict[str, str]:
    """The category crawl over fetched pages.

    Writes the frontier URLs with their due flag, the page archive, the
    quarantine of empty pages, the page chains, the updated crawl history,
    the per-run report and the category listing store.
    """
    configure(spark)
    pages, snaps = _read(spark, tables, "page_snapshots"), read_table(spark, tables, "lookup_snapshots")
    out = C.category_crawl(_read(spark, tables, "number_listings"), pages, links=True)
    frontier = FR.frontier_urls(snaps).where(F.col("task") == "category_crawl")
    runs = read_table(spark, tables, "fetch_runs").where(F.col("task") == "category_crawl")
    return _write({
        "category_frontier": FR.due_frontier(frontier, read_table(spark, tables, "crawl_log"), as_of),
        "category_archive": out.archive,
        "category_quarantine": out.quarantine,
        "category_chains": FR.walk_page_chains(C.next_links(out.parsed)),
        "crawl_history": _history(spark, tables, "category_crawl"),
        "category_runs": R.summarize_crawl_runs(runs),
        "category_store": out.store,
    }, out_root)


def run_search_crawl(spark: SparkSession, tables: str, out_root: str, feed: str, as_of: datetime = AS_OF,
                     max_numbers: int = 30, max_pages: int = 3) -> dict[str, str]:
    """One search-site crawl: `feed` is 'local', 'tollfree', 'global' or 'legacy'.

    All write the feed's archive, quarantine and store.  The local crawl also
    writes its seeds, frontier with due flags, the budgeted pages and the
    crawl history; toll-free and global write their frontier and the pages
    kept by the per-seed page cap; the legacy crawl writes its state reports.
    """
    configure(spark)
    pages, snaps = _read(spark, tables, "page_snapshots"), read_table(spark, tables, "lookup_snapshots")
    listings = _read(spark, tables, "number_listings")
    outputs: dict[str, DataFrame] = {}
    if feed == "local":
        out = C.local_search_crawl(listings, pages)
        frontier = FR.frontier_urls(snaps).where(F.col("task") == "local_search")
        per_page = out.parsed.where(F.col("url") != "").select(
            "snap_id", "url", "page_no", "fetched_at", F.size("results").cast("bigint").alias("n"))
        outputs.update({
            "local_seeds": SN.seed_refresh(snaps, as_of),
            "local_frontier": FR.due_frontier(frontier, read_table(spark, tables, "crawl_log"), as_of),
            "local_budget": FR.apply_listing_budget(per_page, max_numbers),
            "crawl_history": _history(spark, tables, "local_search"),
        })
    elif feed in ("tollfree", "global"):
        out = C.patched_feed_crawl(listings, pages, feed)
        outputs.update({
            f"{feed}_frontier": SN.build_search_frontier(snaps).where(F.col("feed") == feed),
            f"{feed}_pages": FR.cap_pages_per_seed(pages, max_pages, (feed,)),
        })
    elif feed == "legacy":
        out = C.legacy_search_crawl(read_table(spark, tables, "legacy_numbers"), pages)
        outputs.update({
            "legacy_counts_by_state": R.count_listings_by_state(out.store),
            "legacy_top_states": R.top_states(out.store),
        })
    else:
        raise ValueError(f"unknown search feed {feed!r}")
    outputs.update({f"{feed}_archive": out.archive, f"{feed}_quarantine": out.quarantine, f"{feed}_store": out.store})
    return _write(outputs, out_root)


def run_seed_refresh(spark: SparkSession, tables: str, out_root: str, as_of: datetime = AS_OF) -> dict[str, str]:
    """Choose the local seeds; when they come from a payload, store them as a new seed-list snapshot.

    The new snapshot's body is `{"combinations": [...], "timestamp", "total_count"}`,
    built by one aggregation over the chosen seeds (bounded by the area codes
    of the numbering plan).  Snapshots that earlier runs stored under
    `out_root` count as well, so seeds are reused while they are fresh.  Seed
    lists whose body is not valid JSON are reported as `corrupt_seed_snapshots`.
    """
    configure(spark)
    snaps, stored = read_table(spark, tables, "lookup_snapshots"), f"{out_root.rstrip('/')}/seed_snapshots"
    if SK.latest_version(spark, stored):
        snaps = snaps.unionByName(spark.read.parquet(stored).select(*snaps.columns))
    seeds = SN.seed_refresh(snaps, as_of)
    from_payload = seeds.where(F.col("origin") == "payload")
    body = from_payload.agg(
        F.to_json(F.struct(
            F.collect_list(F.struct("state", "npa")).alias("combinations"),
            F.lit(as_of.isoformat()).alias("timestamp"),
            F.count(F.lit(1)).alias("total_count"),
        )).alias("body"),
        F.count(F.lit(1)).alias("n"),
    ).where(F.col("n") > 0)
    last = snaps.agg(F.coalesce(F.max("snapshot_id"), F.lit(0)).alias("last"))
    snapshot = body.join(F.broadcast(last)).select(
        (F.col("last") + 1).alias("snapshot_id"), F.lit("npa_list").alias("dataset"),
        F.lit(as_of).alias("taken_at"), "body",
    )
    return _write({"seeds": seeds, "seed_snapshots": snapshot, "corrupt_seed_snapshots": SN.ingest_seed_json(snaps)[1]}, out_root)


def run_region_index_refresh(spark: SparkSession, tables: str, out_root: str) -> dict[str, str]:
    """Rebuild the region index from the newest index page and export it as dated and latest JSON.

    Also writes the reverse index and the per-page summary as tables.  The
    JSON document is `{regions: {state: {name, area_codes, total_area_codes}},
    area_codes: {code: {code, state, url}}, summary}`, named with the page's
    fetch time.
    """
    configure(spark)
    pages = _read(spark, tables, "page_snapshots")
    parsed = X.category_links_per_page(pages, carry=["url", "fetched_at"])
    links = materialized(parsed.select(
        "snap_id", F.col("url").alias("page_url"), "fetched_at", F.explode("links").alias("l")
    ).select("snap_id", "page_url", "fetched_at", "l.pos", "l.state", "l.code", "l.url", "l.beside"))
    newest = links.agg(F.max_by(F.struct("snap_id", "fetched_at"), F.struct("beside", "fetched_at", "snap_id")).alias("n"))
    newest = newest.select("n.snap_id", "n.fetched_at").where(F.col("snap_id").isNotNull())
    page_links = links.join(F.broadcast(newest.select("snap_id")), "snap_id", "left_semi")
    index = R.build_region_index(page_links)
    reverse = R.build_area_code_index(page_links)
    # One document per refresh, made by one global aggregation over the
    # index rows, the reverse-index rows and the page row (tagged by `kind`);
    # its size is bounded by the links of one page.
    null_s = F.lit(None).cast("string")
    tagged = (
        index.select(F.lit("r").alias("kind"), "state", "area_codes", "total_area_codes",
                     null_s.alias("code"), null_s.alias("url"), F.lit(None).cast("bigint").alias("snap_id"),
                     F.lit(None).cast("timestamp").alias("fetched_at"))
        .unionByName(reverse.select(F.lit("c").alias("kind"), "state", "code", "url"), allowMissingColumns=True)
        .unionByName(newest.select(F.lit("p").alias("kind"), "snap_id", "fetched_at"), allowMissingColumns=True)
    )
    kind = F.col("kind")
    doc = tagged.agg(
        F.map_from_entries(F.collect_list(F.when(kind == "r", F.struct(
            "state", F.struct(F.col("state").alias("name"), "area_codes", "total_area_codes"))))).alias("regions"),
        F.map_from_entries(F.collect_list(F.when(kind == "c", F.struct(
            "code", F.struct("code", "state", "url"))))).alias("area_codes"),
        F.count_if(kind == "r").alias("total_regions"),
        F.count_if(kind == "c").alias("total_area_codes"),
        F.max("snap_id").alias("snap_id"),
        F.max("fetched_at").alias("fetched_at"),
    ).where(F.col("snap_id").isNotNull()).select(
        F.concat(F.lit("region_index_"), F.date_format("fetched_at", "yyyyMMdd_HHmmss"), F.lit(".json")).alias("file_name"),
        F.lit("region_index_latest.json").alias("latest_name"),
        F.to_json(F.struct("regions", "area_codes", F.struct("total_regions", "total_area_codes").alias("summary")))
        .alias("body"),
    )
    written = _write({"region_index": index, "area_code_index": reverse, "index_summary": R.summarize_index(links)},
                     out_root)
    json_folder = os.path.join(out_root, "region_index_json")
    SN.write_json_snapshots(doc, json_folder)
    return {**written, "region_index_json": json_folder}


def run_export_json_snapshot(spark: SparkSession, tables: str, folder: str) -> str:
    """Write the newest valid seed, payload and index documents under dated and latest names."""
    configure(spark)
    SN.write_json_snapshots(SN.export_json_snapshot(read_table(spark, tables, "lookup_snapshots")), folder)
    return folder


def run_catalog_upsert(spark: SparkSession, tables: str, url: str, table: str, rejects_root: str, connect: Callable[[], object],
                       properties: dict[str, str] | None = None, as_of: datetime = AS_OF, days: int = 5, dry_run: bool = False) -> dict:
    """Sync recent listings into the relational catalog by its unique key; see `relational.upsert_catalog`."""
    configure(spark)
    states = read_table(spark, tables, "state_dim")
    recent = scan_recent_listings(_read(spark, tables, "number_listings"), as_of, days)
    batch = M.latest_per_number(N.normalize_listings(recent, states, as_of))
    return upsert_catalog(batch, as_of, connect, url, table, rejects_root, properties, dry_run)


def run_publish_catalog(spark: SparkSession, tables: str, catalog_root: str, url: str, table: str,
                        rejects_root: str, properties: dict[str, str] | None = None) -> str:
    """Publish the newest catalog to a relational table; rows wider than its columns go to rejects."""
    configure(spark)
    return SK.write_catalog_jdbc(current_catalog(spark, tables, catalog_root), url, table, rejects_root, properties)


def run_crawl_and_sync(spark: SparkSession, tables: str, out_root: str, as_of: datetime = AS_OF, days: int = 5) -> dict:
    """One cycle: write the archive, quarantine and store of all four crawls, then the catalog they lead to.

    Returns the paths and the sync's counts.  The sync reads the stores as
    written, so no page is parsed for it again.
    """
    configure(spark)
    crawls = CY.all_crawls(_read(spark, tables, "number_listings"), _read(spark, tables, "page_snapshots"))
    written = _write({f"{feed}_{part}": getattr(out, part) for feed, out in crawls.items()
                      for part in ("archive", "quarantine", "store")}, out_root)
    stores = {feed: spark.read.parquet(written[f"{feed}_store"]) for feed in crawls}
    counts, catalog_root = Y.SyncCounts(), os.path.join(out_root, "catalog")
    stages = CY.store_sync_stages(stores, current_catalog(spark, tables, catalog_root), read_table(spark, tables, "state_dim"),
                                  as_of, days, counts)
    written["catalog"] = SK.write_table_version(Y.next_catalog(stages, as_of), catalog_root)
    return {**written, **counts.values()}


def run_appraisal(spark: SparkSession, tables: str, out_root: str) -> dict:
    """Learn what numbers cost, and write the model, the appraisals and the error on held-out numbers."""
    configure(spark)
    catalog = current_catalog(spark, tables, os.path.join(out_root, "catalog"))
    model_path = SK.write_table_version(A.learn(catalog), os.path.join(out_root, "price_model"))
    model = spark.read.parquet(model_path)
    written = _write({"appraisals": A.appraise(catalog, model)}, out_root)
    return {"price_model": model_path, **written, **A.held_out_error(catalog, model).first().asDict()}
