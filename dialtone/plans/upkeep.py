"""Jobs that keep crawls and the catalog in order.

They repair the catalog and tell which of its numbers are still offered, notice
sites whose pages stopped yielding listings, plan how often to fetch each page,
propose seeds that are missing, and estimate how long numbers take to sell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.prices import is_available_price
from ..functions.states import enrich_states
from ..functions.text import digits, strip
from ..operators import extract as X
from ..operators import merge as M
from ..operators import normalize as N
from ..session import materialized
from . import jobs
from .market import AS_OF, _table, fetch_changes, keypad_digits

PLAN_DAYS = 92
WEEK = 7


def _catalog_number() -> Column:
    """A catalog row's real number; international numbers repeat their country code as area code."""
    area = F.when(F.lower("type") == "global", "").otherwise(F.coalesce("area_code", F.lit("")))
    return digits(keypad_digits(F.concat(F.coalesce("country_code", F.lit("")), area, F.coalesce("local_number", F.lit("")))))


def repaired(catalog: DataFrame, area_codes: DataFrame, states: DataFrame) -> DataFrame:
    """One row per real phone number, which several catalog keys may hold, with unknown states filled in.

    A number keeps its oldest row's key and takes all else from the row
    updated last.  `area_codes` (code, state) tells the states of area codes.
    """
    key = ["country_code", "area_code", "local_number"]
    newest = ["country", "state_code", "state_name", "price_str", "price", "source_url", "source", "type", "updated_at"]
    numbers = catalog.withColumn("number", _catalog_number()).groupBy("number").agg(
        F.min_by(F.struct("catalog_id", *key, "created_at"), F.struct("created_at", *key)).alias("old"),
        F.min_by(F.struct(*newest), F.struct(-F.unix_micros("updated_at"), *key)).alias("new"),
        F.count(F.lit(1)).alias("merged")).select("number", "old.*", "new.*", "merged")
    known = enrich_states(area_codes.select(F.col("code").alias("area_code"), "state"), "state", states, "area_")
    filled = numbers.join(known.drop("state"), "area_code", "left")
    unknown = (F.coalesce("state_code", F.lit("")) == "") & (F.lower(F.coalesce("type", F.lit(""))) != "global")
    for c in ("state_name", "state_code"):  # the code last, as it decides for both
        filled = filled.withColumn(c, F.when(unknown, F.coalesce(f"area_{c}", F.lit(""))).otherwise(F.col(c)))
    return filled.select("number", "catalog_id", *key, "country", "state_code", "state_name", "price_str", "price", "source_url",
                         "source", "type", "updated_at", "created_at", "merged")


def repair_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The next catalog with one row per real number, and states by area code where they were unknown."""
    return repaired(jobs.sync_catalog(spark, folder), jobs.build_area_code_index(spark, folder), _table(spark, folder, "state_dim"))


def availability(catalog: DataFrame, pages: DataFrame) -> DataFrame:
    """Per catalog row: whether a current page offers its number, only older fetches did, or none, and when last.

    Fetches of one page share source, url and page_no; the newest is current.
    """
    fetches = pages.where((F.coalesce("url", F.lit("")) != "") & (F.coalesce("html", F.lit("")) != ""))
    current = fetches.groupBy("source", "url", "page_no").agg(F.max(F.struct("fetched_at", "snap_id")).alias("newest")).select(
        "newest.snap_id", F.lit(True).alias("current"))
    offers = X.offers_per_page(fetches, ["fetched_at"]).join(current, "snap_id", "left").select(
        "fetched_at", "current", F.explode("offers").alias("o")).where(is_available_price("o.price"))
    held = digits(keypad_digits(F.col("o.phone")))
    national = (F.length(held) == 10) & ~strip("o.phone").startswith("+")
    offered = offers.groupBy(F.when(national, F.concat(F.lit("1"), held)).otherwise(held).alias("number")).agg(
        F.max("fetched_at").alias("last_offered"), F.max("current").alias("current"))
    found = catalog.select("catalog_id", _catalog_number().alias("number")).join(offered, "number", "left")
    status = F.when(F.col("current"), "offered").when(F.col("last_offered").isNotNull(), "delisted").otherwise("unseen")
    return found.select("catalog_id", status.alias("status"), "last_offered")


def check_catalog_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the sites still offer each catalog number."""
    return availability(_table(spark, folder, "phone_catalog"), _table(spark, folder, "page_snapshots"))


def recrawl_plan(pages: DataFrame, days: int = PLAN_DAYS) -> DataFrame:
    """Per category page: how often to fetch it in the next `days`, spending as many fetches as in the last.

    Fetches go by the square root of a page's changes plus one, which keeps
    the average number of unseen changes lowest.
    """
    usable = X.category_pages(pages).where(F.coalesce("url", F.lit("")) != "")
    fetched = usable.groupBy("url").agg(F.count(F.lit(1)).alias("fetches"), F.max("fetched_at").alias("last"))
    changed = fetch_changes(pages).groupBy("url").agg(F.count(F.lit(1)).alias("changes"))
    counts = materialized(fetched.join(changed, "url", "left").withColumn("changes", F.coalesce("changes", F.lit(0)).cast("long")))
    share = F.sqrt(F.col("changes") + 1)
    whole = counts.agg(F.sum("fetches").alias("budget"), F.sum(share).alias("shares"))
    planned = counts.crossJoin(F.broadcast(whole)).withColumn("planned_fetches", F.col("budget") * share / F.col("shares"))
    interval = F.lit(float(days)) / F.col("planned_fetches")
    due = F.timestamp_micros((F.unix_micros("last") + F.col("interval_days") * 86_400_000_000).cast("long"))
    return planned.withColumn("interval_days", interval).select(
        "url", "fetches", "changes", "planned_fetches", "interval_days", F.to_date(due).alias("next_fetch"))


def plan_recrawls(spark: SparkSession, folder: str) -> DataFrame:
    """How often to fetch each category page, by how much its listings change."""
    return recrawl_plan(_table(spark, folder, "page_snapshots"))


def missing_seeds(rows: DataFrame, seeds: DataFrame) -> DataFrame:
    """Area codes of normalized local listings that no seed has, with the state most of their numbers name."""
    local = rows.where((F.lower("type") == "local") & F.col("area_code").rlike(r"\A[0-9]{3}\z"))
    numbers = local.groupBy("area_code", "local_number").agg(F.collect_set(F.nullif("state_code", F.lit(""))).alias("states"))
    # the empty state counts every number once
    counts = numbers.select("area_code", F.explode(F.array_append("states", F.lit(""))).alias("state")).groupBy(
        "area_code", "state").agg(F.count(F.lit(1)).alias("n"))
    order = F.when(F.col("state") != "", F.struct(-F.col("n"), "state"))
    found = counts.groupBy(F.col("area_code").alias("npa")).agg(
        F.min_by("state", order).alias("state"), F.max(F.when(F.col("state") == "", F.col("n"))).alias("numbers"))
    return found.join(seeds.select("npa").distinct(), "npa", "left_anti")


def discover_seeds(spark: SparkSession, folder: str) -> DataFrame:
    """Search seeds for area codes that listings show but the saved seeds lack."""
    rows = N.normalize_listings(_table(spark, folder, "number_listings"), _table(spark, folder, "state_dim"), AS_OF)
    return missing_seeds(rows, jobs.seed_refresh(spark, folder))


def empty_page_surprise(pages: DataFrame) -> DataFrame:
    """Per crawl and day: pages, those without listings, and how far these exceed what the week before lets expect.

    `surprise` is that excess in standard deviations; it and the expected
    share are null after a week without pages.
    """
    kind = F.when(F.col("source") == "cat_market", "category").otherwise(F.coalesce(F.col("meta")["type"], F.lit("")))
    dated = pages.withColumn("crawl", kind).withColumn("day", F.unix_date(F.to_date("fetched_at")))
    daily = X.offers_per_page(dated, ["crawl", "day"]).groupBy("crawl", "day").agg(
        F.count(F.lit(1)).alias("pages"), F.count_if(F.size("offers") == 0).alias("empty_pages"))
    week = Window.partitionBy("crawl").orderBy("day").rangeBetween(-WEEK, -1)
    seen = daily.withColumn("p", F.sum("pages").over(week)).withColumn("e", F.sum("empty_pages").over(week))
    p, e, n = F.col("p"), F.col("e"), F.col("pages")
    surprise = (F.col("empty_pages") * (p + 2) - n * (e + 1)) / F.sqrt(n * (e + 1) * (p - e + 1))
    return seen.select("crawl", F.date_from_unix_date("day").alias("day"), "pages", "empty_pages",
                       ((e + 1) / (p + 2)).alias("expected_share"), surprise.alias("surprise"))


def detect_extraction_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's share of pages without listings against the week before, to notice changed sites."""
    return empty_page_surprise(_table(spark, folder, "page_snapshots"))


def time_to_sale(rows: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate, per state and type of normalized `rows`, of the share of numbers unsold after some days.

    A number is on the market from its first row to the first that says
    'sold', or to its last row, after which nothing is known of it.
    """
    order = F.struct("updated_at", "seq")
    lives = rows.groupBy(*M.CATALOG_KEY).agg(
        F.min_by(F.struct("state_code", "type"), order).alias("group"), F.min(order).alias("first"), F.max("updated_at").alias("last"),
        F.min(F.when(F.lower("price_str").contains("sold"), order)).alias("sale"))
    lives = lives.where("sale is null or sale > first")
    passed = F.unix_micros(F.coalesce("sale.updated_at", "last")) - F.unix_micros("first.updated_at")
    ends = lives.groupBy("group.state_code", "group.type", F.floor(passed / 86_400_000_000).cast("int").alias("days")).agg(
        F.count(F.lit(1)).alias("ended"), F.count("sale").alias("sold"))
    group = Window.partitionBy("state_code", "type")
    at_risk = ends.withColumn("at_risk", F.sum("ended").over(group.orderBy(F.desc("days"))))
    left = F.product(1 - F.col("sold") / F.col("at_risk")).over(group.orderBy("days"))
    return at_risk.withColumn("unsold_share", left).where("sold > 0").select(
        "state_code", "type", "days", "at_risk", "sold", "unsold_share")


def estimate_time_to_sale(spark: SparkSession, folder: str) -> DataFrame:
    """How long numbers stay on the market before they are sold, by state and type."""
    return time_to_sale(N.normalize_listings(_table(spark, folder, "number_listings"), _table(spark, folder, "state_dim"), AS_OF))
