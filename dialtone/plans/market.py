"""Market jobs over all stored listings and fetched pages: tracing, searching, comparing and price history.

Each takes a session and a folder of stored tables, like the jobs in
`jobs.py`.  Rows are reduced to one per key (and period) before anything is
joined or expanded, so a number with very many listings stays cheap.
"""

from __future__ import annotations

import unicodedata
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import AS_OF_DEFAULT
from ..functions.phones import format_ten, national_digits
from ..functions.prices import is_available_price, parse_price
from ..functions.text import strip
from ..operators import appraisal as A
from ..operators import extract as X
from ..operators import merge as M
from ..operators import normalize as N
from ..session import as_of_timestamp, configure, materialized
from ..sources import scans as S
from ..sources.sinks import CATALOG_EXPORT, width_check
from ..sources.tables import read_table
from . import sync as Y

AS_OF = as_of_timestamp(AS_OF_DEFAULT)
FIRST_SYNC = as_of_timestamp("2026-10-02 00:00:00")
SYNC_DAYS = 5

KEYPAD = {"ABC": "2", "DEF": "3", "GHI": "4", "JKL": "5", "MNO": "6", "PQRS": "7", "TUV": "8", "WXYZ": "9"}
KEYWORDS = ["car", "cab", "law", "taxi", "cash", "move", "roof", "help"]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(configure(spark), folder, name)


def trace_rows(listings: DataFrame, catalog: DataFrame, states: DataFrame, as_of: datetime) -> DataFrame:
    """Per distinct seq of `listings`: what a sync at `as_of` did with the row, its key and the key's winner."""
    stages = Y.sync_stages(listings, catalog, states, as_of)
    winners = stages.classified.select(*M.CATALOG_KEY, F.col("seq").alias("winner_seq"), "action")
    keyed = stages.valid.select("seq", *M.CATALOG_KEY).join(winners, M.CATALOG_KEY)
    found = F.struct(*M.CATALOG_KEY, "winner_seq", "action")
    seen = listings.select(
        "seq", F.coalesce(S.in_window("crawled_at", as_of, SYNC_DAYS), F.lit(False)).alias("inside"),
        (F.coalesce("phone", F.lit("")) != "").alias("has_phone"))
    # one aggregation brings a row's copies and its trace together
    both = seen.unionByName(keyed.select("seq", found.alias("found")), allowMissingColumns=True)
    rows = both.groupBy("seq").agg(
        F.max("inside").alias("inside"), F.max("has_phone").alias("has_phone"), F.max("found").alias("found"))
    outcome = (
        F.when(~F.col("inside"), "outside_window").when(~F.col("has_phone"), "no_phone")
        .when(F.col("found").isNull(), "no_number").when(F.col("found.winner_seq") != F.col("seq"), "superseded")
        .otherwise(F.col("found.action")))
    return rows.select("seq", outcome.alias("outcome"), "found.area_code", "found.local_number", "found.winner_seq")


def trace_sync_rows(spark: SparkSession, folder: str) -> DataFrame:
    """What the catalog sync did with every raw listing, to trace a missing or outdated number."""
    return trace_rows(*(_table(spark, folder, t) for t in ("number_listings", "phone_catalog", "state_dim")), AS_OF)


@cache
def other_digits() -> str:
    """Every decimal digit beyond ASCII."""
    return "".join(c for c in map(chr, range(128, 0x20000)) if unicodedata.category(c) == "Nd")


def keypad_digits(text: Column) -> Column:
    """`text` with letters A-Z, in either case, as telephone keypad digits, and digits of any script as 0-9."""
    letters = "".join(KEYPAD)
    keys = "".join(key * len(group) for group, key in KEYPAD.items())
    values = "".join(str(unicodedata.digit(c)) for c in other_digits())
    return F.translate(text, letters + letters.lower() + other_digits(), keys * 2 + values)


def newest_listings(listings: DataFrame, as_of: datetime) -> DataFrame:
    """The newest listing of every ten-digit number, letters read as keypad digits."""
    rows = listings.select(
        national_digits(keypad_digits(F.col("phone"))).alias("number"), "price", "source_url", "seq",
        N.event_time(as_of).alias("seen_at")).where(F.length("number") == 10)
    return M.first_per_key(rows, ["number"], [F.col("seen_at").desc(), F.col("seq").asc()])


def vanity_numbers(listings: DataFrame, keywords: list[str], as_of: datetime) -> DataFrame:
    """Numbers on sale by their newest listing that spell a keyword within their last seven digits."""
    newest = newest_listings(listings, as_of)
    words = F.array(*[F.struct(F.lit(w).alias("keyword"), keypad_digits(F.lit(w)).alias("keys")) for w in keywords])
    spelled = newest.where(is_available_price("price")).select("*", F.inline(words))
    position = F.expr("locate(keys, substring(number, 4, 7))")
    return spelled.withColumn("position", position).where("position > 0").select(
        "keyword", "number", "position", strip(F.col("price")).alias("price"), "source_url")


def search_vanity_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers on sale that spell one of the buyers' keywords."""
    return vanity_numbers(_table(spark, folder, "number_listings"), KEYWORDS, AS_OF)


def number_blocks(listings: DataFrame, as_of: datetime) -> DataFrame:
    """Unbroken runs of two or more consecutive numbers on sale within an area code.

    A number less its rank among its area code's is the same along a run.  An area code has ten million numbers at most,
    so ordering them is bounded, however many listings they have.
    """
    on_sale = newest_listings(listings, as_of).where(is_available_price("price")).select(
        "number", F.left("number", F.lit(3)).alias("area"), F.substring("number", 4, 7).cast("int").alias("local"),
        F.coalesce(parse_price("price"), F.lit(0).cast("decimal(16,2)")).alias("amount"))
    rank = F.row_number().over(Window.partitionBy("area").orderBy("local"))
    runs = on_sale.withColumn("run", F.col("local") - rank).groupBy("area", "run").agg(
        F.min("number").alias("first_number"), F.max("number").alias("last_number"), F.count(F.lit(1)).alias("numbers"),
        F.sum("amount").alias("total_price"))
    return runs.where("numbers > 1").drop("area", "run")


def find_number_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Blocks of consecutive numbers that a business can buy together."""
    return number_blocks(_table(spark, folder, "number_listings"), AS_OF)


def close_alternatives(listings: DataFrame, as_of: datetime) -> DataFrame:
    """For numbers that are sold or reserved, those on sale that differ in one of the last seven digits.

    Two such numbers are equal once that digit is blanked out.  Each number
    has seven blanked forms and each form at most ten numbers, so an equi-join
    finds all pairs without comparing numbers with each other.
    """
    newest = newest_listings(listings, as_of)
    blanked = F.explode(F.transform(F.sequence(F.lit(1), F.lit(7)), lambda i: F.struct(
        i.alias("position"), F.concat(F.substring("number", F.lit(1), i + 2), F.lit("_"), F.substring("number", i + 4, F.lit(7))).alias("form"))))
    gone = F.lower("price").contains("sold") | F.lower("price").contains("reserved")
    wanted = newest.where(gone).select("number", blanked.alias("b")).select("number", "b.*")
    offered = newest.where(is_available_price("price") & ~gone).select(
        F.col("number").alias("alternative"), parse_price("price").alias("price"), "source_url", blanked.alias("b"))
    offered = offered.select("alternative", "price", "source_url", "b.form")
    return wanted.join(offered, "form").select("number", "alternative", F.col("position").cast("int").alias("position"), "price", "source_url")


def suggest_alternatives(spark: SparkSession, folder: str) -> DataFrame:
    """The closest numbers still on sale for each number that is gone."""
    return close_alternatives(_table(spark, folder, "number_listings"), AS_OF)


def offers_by_source(feeds: DataFrame, as_of: datetime) -> DataFrame:
    """Numbers that two or more sources offer at present: how many, the price range and the cheapest offer."""
    source = F.when(N.is_search_row(), N.SEARCH_SOURCE).otherwise(F.coalesce("source", F.lit(N.CATEGORY_SOURCE)))
    rows = feeds.select(
        national_digits("phone").alias("digits"), source.alias("source"), "price", "source_url", "seq", "phone",
        N.event_time(as_of).alias("seen_at")).where(F.length("digits") == 10)
    newest = M.first_per_key(rows, ["digits", "source"], [
        F.col("seen_at").desc(), F.col("seq").asc_nulls_last(), F.col("phone").asc(), F.col("source_url").asc()])
    offers = newest.where(is_available_price("price")).withColumn("amount", parse_price("price")).where("amount is not null")
    best = offers.groupBy("digits").agg(
        F.count(F.lit(1)).cast("int").alias("sources"), F.min("amount").alias("lowest_price"),
        F.max("amount").alias("highest_price"), F.min(F.struct("amount", "source", "source_url")).alias("best"))
    return best.where("sources >= 2").select(
        format_ten(F.col("digits")).alias("number"), "sources", "lowest_price", "highest_price",
        F.col("best.source").alias("cheapest_source"), "best.source_url")


def compare_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Where each number that several sources offer is cheapest."""
    feeds = S.union_listing_feeds(_table(spark, folder, "number_listings"), _table(spark, folder, "legacy_numbers"))
    return offers_by_source(feeds, AS_OF)


def weekly_prices(rows: DataFrame) -> DataFrame:
    """Per week, state and type of normalized `rows`: how many priced numbers, their median price and the week before's."""
    weekly = rows.select(
        F.date_trunc("week", "updated_at").alias("week_start"), *M.CATALOG_KEY, "state_code", "type", "price", "updated_at", "seq")
    newest = M.first_per_key(weekly, ["week_start", *M.CATALOG_KEY], [F.col("updated_at").desc(), F.col("seq").asc()])
    medians = newest.where("price is not null").groupBy("week_start", "state_code", "type").agg(
        F.count(F.lit(1)).alias("numbers"), F.median("price").cast("double").alias("median_price"))
    before = F.lag(F.struct("week_start", "median_price")).over(Window.partitionBy("state_code", "type").orderBy("week_start"))
    is_last_week = F.col("before.week_start") == F.col("week_start") - F.expr("interval 7 days")
    return medians.withColumn("before", before).select(
        "week_start", "state_code", "type", "numbers", "median_price",
        F.when(is_last_week, F.col("before.median_price")).alias("previous_median"))


def weekly_market_prices(spark: SparkSession, folder: str) -> DataFrame:
    """How many priced numbers each week had, by state and type, and how their median price moved."""
    return weekly_prices(N.normalize_listings(_table(spark, folder, "number_listings"), _table(spark, folder, "state_dim"), AS_OF))


def fetch_changes(pages: DataFrame) -> DataFrame:
    """Numbers added, removed or repriced between successive fetches of each category page.

    Both fetches' listings are spread to one row per phone and side, so a
    grouped aggregation finds the differences, however long the pages are.
    """
    fetches = X.listings_per_page(pages.where(F.coalesce("url", F.lit("")) != ""), carry=["url", "fetched_at"])
    order = Window.partitionBy("url").orderBy("fetched_at", "snap_id")
    pairs = fetches.select(
        "snap_id", "url", "rows", F.lag(F.struct("snap_id", "rows")).over(order).alias("old")).where("old is not null")

    def side(rows: Column, new: bool) -> Column:
        return F.transform(rows, lambda r, i: F.struct(F.lit(new).alias("new"), r["phone"].alias("phone"), i.alias("pos"), r["price"].alias("price")))

    listed = pairs.select("snap_id", F.col("old.snap_id").alias("previous_snap_id"), "url",
                          F.inline(F.concat(side(F.col("rows"), True), side(F.col("old.rows"), False))))
    first = lambda which: F.min(F.when(which, F.struct("pos", "price")))
    phones = listed.groupBy("snap_id", "previous_snap_id", "url", "phone").agg(
        first(F.col("new")).alias("n"), first(~F.col("new")).alias("o"))
    change = F.when(F.col("o").isNull(), "added").when(F.col("n").isNull(), "removed").when(
        F.col("n.price") != F.col("o.price"), "repriced")
    return phones.select("snap_id", "previous_snap_id", "url", "phone", change.alias("change"),
                         F.col("o.price").alias("old_price"), F.col("n.price").alias("new_price")).where("change is not null")


def diff_page_fetches(spark: SparkSession, folder: str) -> DataFrame:
    """What changed between successive fetches of each category page."""
    return fetch_changes(_table(spark, folder, "page_snapshots"))


def catalog_versions(listings: DataFrame, states: DataFrame, first: datetime, last: datetime) -> DataFrame:
    """Every version of every catalog row that daily syncs from `first` to `last` write into an empty catalog.

    A key's best row of each crawl day is found first; a day counts in the
    five syncs after it.  So a row wins the syncs from the day after it, or
    from when the last better row of the days before is out of the window, up
    to the next better row's day.  These syncs follow each other, and rows win
    in the order of their days: no row is copied per sync.
    A sync that finds the row as the one before left it writes nothing, so a
    version starts where the compared columns differ from the last winner's.

    Rows are spread by key and day before they are sorted, so that what a task
    sorts depends on the shuffle's partitions and not on the size of files.
    """
    days = lambda n: F.expr(f"interval {n} days")
    crawled = listings.where((F.col("crawled_at") >= F.lit(first) - days(SYNC_DAYS)) & (F.col("crawled_at") < F.lit(last)))
    rows = N.normalize_listings(crawled, states, last, keep=["crawled_at"]).withColumn("day", F.date_trunc("day", "crawled_at"))
    rows = rows.drop("crawled_at").repartition(*M.CATALOG_KEY, "day")
    daily = M.first_per_key(rows, [*M.CATALOG_KEY, "day"], [F.col("updated_at").desc(), F.col("seq").asc()])

    by_key = Window.partitionBy(*M.CATALOG_KEY).orderBy("day")
    worth = F.struct("updated_at", F.bitwise_not("seq").alias("early"))  # the greater, the better
    near = F.struct("day", worth.alias("worth"))
    ranked = daily.select("*", worth.alias("worth"), *[
        f(near, n).over(by_key).alias(f"{name}{n}") for n in range(1, SYNC_DAYS) for name, f in (("before", F.lag), ("after", F.lead))])
    starts, ends = [F.lit(first), F.col("day") + days(1)], [F.lit(last), F.col("day") + days(SYNC_DAYS)]
    for n in range(1, SYNC_DAYS):
        before, after = F.col(f"before{n}"), F.col(f"after{n}")
        starts.append(F.when(before["worth"] >= F.col("worth"), before["day"] + days(SYNC_DAYS + 1)))
        ends.append(F.when(after["worth"] > F.col("worth"), after["day"]))
    winners = ranked.select(*CATALOG_EXPORT, "day", F.greatest(*starts).alias("valid_from"), F.least(*ends).alias("until")).where(
        "valid_from <= until")
    compared = F.struct(*M.STRICT_COMPARED, *M.LOOSE_COMPARED)
    written = winners.withColumn("same", F.lag(compared).over(by_key).eqNullSafe(compared)).where("not same")
    return written.select(*CATALOG_EXPORT, "valid_from", F.lead("valid_from").over(by_key).alias("valid_to"))


def catalog_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every past version of the catalog's rows, from replaying its daily syncs."""
    return catalog_versions(_table(spark, folder, "number_listings"), _table(spark, folder, "state_dim"), FIRST_SYNC, AS_OF)


def upserted_table(target: DataFrame, batch: DataFrame, as_of: datetime) -> tuple[DataFrame, DataFrame]:
    """(table, rejects): the relational catalog after a batch is merged by key, and the batch rows too wide for it."""
    checked = width_check(batch)
    fits = checked.where("accepted").drop("accepted", "reject_column")
    kept = width_check(target).where("accepted").select(*target.columns)
    return M.merge_catalog(kept, fits, as_of), checked.where("not accepted").drop("accepted")


def upsert_catalog_table(spark: SparkSession, folder: str) -> DataFrame:
    """The relational catalog table after a sync merged its rows by the table's unique key."""
    catalog = _table(spark, folder, "phone_catalog")
    batch = Y.sync_stages(_table(spark, folder, "number_listings"), catalog, _table(spark, folder, "state_dim"), AS_OF).deduplicated
    return upserted_table(catalog, batch, AS_OF)[0].select(*CATALOG_EXPORT, "created_at")


def appraise_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """What each catalog number is worth by the prices of others, and its price relative to that."""
    catalog = _table(spark, folder, "phone_catalog")
    return A.appraise(catalog, materialized(A.learn(catalog)))
