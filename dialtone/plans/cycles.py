"""Jobs that span several steps of the marketplace: daily crawl plans, and crawls together with the sync they feed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import AS_OF_DEFAULT
from ..operators.merge import CATALOG_KEY, first_per_key
from ..session import as_of_timestamp, configure
from ..sources import snapshots as SN
from ..sources.scans import scan_recent_listings
from ..sources.tables import SCHEMAS, read_table
from . import crawls as C
from . import sync as Y

AS_OF = as_of_timestamp(AS_OF_DEFAULT)
FIRST_PLAN = as_of_timestamp("2026-10-08 00:00:00")


# ---- crawls and the sync they feed -----------------------------------------------

def all_crawls(listings: DataFrame, pages: DataFrame) -> dict[str, C.CrawlOutputs]:
    """The outputs of the four crawls by feed."""
    return {
        "category": C.category_crawl(listings, pages),
        "local": C.local_search_crawl(listings, pages),
        "tollfree": C.patched_feed_crawl(listings, pages, "tollfree"),
        "global": C.patched_feed_crawl(listings, pages, "global"),
    }


def stores_as_listings(stores: dict[str, DataFrame]) -> DataFrame:
    """The rows of the listing stores in the layout of raw listings; what a store lacks is null."""
    schema = SCHEMAS["number_listings"]
    parts = []
    for feed, store in stores.items():
        tagged = store.withColumn("source", F.lit(C.CATEGORY if feed == "category" else C.SEARCH))
        parts.append(tagged.select(*[
            (F.col(f.name) if f.name in tagged.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema]))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows


def newest_listing(rows: DataFrame) -> DataFrame:
    """One row per catalog key: the newest, then the smaller phone text, then the smaller URL."""
    return first_per_key(rows, CATALOG_KEY, [F.col("updated_at").desc(), F.col("phone"), F.col("source_url"), F.col("price_str")])


def store_sync_stages(stores: dict[str, DataFrame], catalog: DataFrame, states: DataFrame, as_of: datetime, days: int = 5,
                      counts: Y.SyncCounts | None = None) -> Y.SyncStages:
    """A catalog sync whose raw listings are the rows of the stores."""
    read = scan_recent_listings(stores_as_listings(stores), as_of, days)
    return Y.stages_from(read, catalog, states, as_of, counts, pick=newest_listing, keep=["phone"])


def crawl_and_sync(spark: SparkSession, folder: str) -> DataFrame:
    """The next catalog after the fetched pages of all four crawls updated the stores, and the stores the catalog."""
    configure(spark)
    crawls = all_crawls(read_table(spark, folder, "number_listings"), read_table(spark, folder, "page_snapshots"))
    stages = store_sync_stages({feed: out.store for feed, out in crawls.items()}, read_table(spark, folder, "phone_catalog"),
                               read_table(spark, folder, "state_dim"), AS_OF)
    return Y.next_catalog(stages, AS_OF)


# ---- daily plans of the local search ------------------------------------------------

def _day_after(at: Column) -> Column:
    return at + F.make_dt_interval(F.lit(1))


def _next_midnight(at: Column) -> Column:
    """`at` if it is midnight, else the midnight after it."""
    day = F.date_trunc("day", at)
    return F.when(day == at, at).otherwise(_day_after(day))


def seed_choices(snapshots: DataFrame, first: datetime, last: datetime) -> DataFrame:
    """Per daily run: the stored document its seeds come from (dataset, snapshot_id), origin and seeds_taken_at.

    A run takes the newest seed list while it is fresh.  Otherwise it takes the
    newest payload and saves its seeds, which are the newest list from then on
    until a later one is stored.  So each run depends on the ones before; they
    are folded in order over one small row per run.
    """
    usable = SN.payload_pairs(snapshots).select("snapshot_id").distinct().withColumn("pairs", F.lit(True))
    docs = snapshots.where(F.col("dataset").isin("npa_list", "npa_payload") & (F.col("taken_at") <= F.lit(last)))
    docs = docs.join(usable, "snapshot_id", "left").select(
        "dataset", F.greatest(F.lit(first), _next_midnight(F.col("taken_at"))).alias("run_at"),
        F.struct("taken_at", "snapshot_id", F.when(F.col("dataset") == "npa_list", SN.has_items(F.col("body"))).otherwise(
            F.col("pairs").isNotNull()).alias("usable")).alias("doc"))
    of = lambda name: F.max(F.when(F.col("dataset") == name, F.col("doc")))
    days = snapshots.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last), F.make_dt_interval(F.lit(1)))).alias("run_at"))
    so_far = Window.orderBy("run_at")
    runs = days.join(docs.groupBy("run_at").agg(of("npa_list").alias("list"), of("npa_payload").alias("payload")), "run_at", "left").select(
        "run_at", F.max("list").over(so_far).alias("list"), F.max("payload").over(so_far).alias("payload"))

    choice = "struct<run_at: timestamp, origin: string, dataset: string, snapshot_id: bigint, seeds_taken_at: timestamp>"
    start = F.struct(F.lit(None).cast("timestamp").alias("saved_at"), F.lit(None).cast("bigint").alias("saved_from"),
                     F.array().cast(f"array<{choice}>").alias("choices"))

    def one_run(s: Column, run: Column) -> Column:
        stored, payload = run["list"], run["payload"]
        saved = F.coalesce(s["saved_at"] >= stored["taken_at"], s["saved_at"].isNotNull())
        taken = F.when(saved, s["saved_at"]).otherwise(stored["taken_at"])
        age = F.floor((F.unix_micros(run["run_at"]) - F.unix_micros(taken)) / 1_000_000)
        fresh = F.coalesce((age <= int(SN.FRESH_FOR.total_seconds())) & (saved | stored["usable"]), F.lit(False))
        refresh = ~fresh & F.coalesce(payload["usable"], F.lit(False))

        def pick(origin: str, dataset: str, number: Column, at: Column) -> Column:
            return F.struct(run["run_at"], F.lit(origin), F.lit(dataset), number, at).cast(choice)

        chosen = F.when(fresh & saved, pick("cache", "npa_payload", s["saved_from"], s["saved_at"])).when(
            fresh, pick("cache", "npa_list", stored["snapshot_id"], stored["taken_at"])).when(
            refresh, pick("payload", "npa_payload", payload["snapshot_id"], payload["taken_at"]))
        return F.struct(
            F.when(refresh, run["run_at"]).otherwise(s["saved_at"]).alias("saved_at"),
            F.when(refresh, payload["snapshot_id"]).otherwise(s["saved_from"]).alias("saved_from"),
            F.array_append(s["choices"], chosen).alias("choices"))

    ordered = runs.agg(F.array_sort(F.collect_list(F.struct("run_at", "list", "payload"))).alias("runs"))
    return ordered.select(F.inline(F.filter(F.aggregate("runs", start, one_run)["choices"], lambda c: c.isNotNull())))


def local_crawl_plans(snapshots: DataFrame, history: DataFrame, first: datetime, last: datetime) -> DataFrame:
    """Per daily run and seed: the local search URL, where the seed came from, and whether the search is due.

    A search is due unless it was crawled in the 24 hours up to the run.
    """
    lists, _ = SN.ingest_seed_json(snapshots)
    seeds = lists.select("snapshot_id", "state", "npa", F.lit("npa_list").alias("dataset")).unionByName(
        SN.payload_pairs(snapshots).select("snapshot_id", "state", "npa", F.lit("npa_payload").alias("dataset"))).distinct()
    planned = seeds.join(seed_choices(snapshots, first, last), ["dataset", "snapshot_id"]).select(
        "run_at", "state", "npa", SN.local_search_url(F.col("state"), F.col("npa")).alias("url"), "origin", "seeds_taken_at")
    crawled = F.col("last_crawled")
    runs_after = F.array(_next_midnight(crawled), F.date_trunc("day", _day_after(crawled)))  # two runs if crawled at midnight
    recent = history.where(F.col("task") == "local_search").select(
        F.col("crawl_key").alias("url"), F.explode(runs_after).alias("run_at")).distinct().withColumn("recent", F.lit(True))
    return planned.join(recent, ["url", "run_at"], "left").select(
        "run_at", "state", "npa", "url", "origin", "seeds_taken_at", F.col("recent").isNull().alias("due"))


def plan_local_crawls(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's local search crawl: its seeds, their URLs and which of them are due."""
    configure(spark)
    return local_crawl_plans(read_table(spark, folder, "lookup_snapshots"), read_table(spark, folder, "crawl_log"), FIRST_PLAN, AS_OF)
