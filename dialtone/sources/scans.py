"""Windowed scans of the listing tables and the union of every listing feed.

Window bounds are literals, so Catalyst pushes them into the Parquet scan as
`PushedFilters` and row groups outside the window are skipped.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import LISTINGS

LANDING_DATE = "crawl_date"
LANDING_FILE_ROWS = 5_000_000

TIME_PROBE_ORDER = ["created_at", "updated_at", "crawled_at", "logged_at"]


def in_window(column: str, as_of: datetime, days: int):
    """Half-open [as_of - days, as_of); null fails."""
    lo = as_of - timedelta(days=days)
    return (F.col(column) >= F.lit(lo)) & (F.col(column) < F.lit(as_of))


def scan_recent_listings(listings: DataFrame, as_of: datetime, days: int = 5) -> DataFrame:
    """Listing rows crawled in the `days` before `as_of`, repeats kept.

    Of a table that `land_listings` wrote, only the window's date partitions are read.
    """
    kept = listings.where(in_window("crawled_at", as_of, days))
    if LANDING_DATE in listings.columns:
        first, last = ((as_of - timedelta(days=d)).date() for d in (days, 0))
        kept = kept.where(F.col(LANDING_DATE).between(F.lit(first), F.lit(last))).drop(LANDING_DATE)
    return kept


def land_listings(listings: DataFrame, path: str) -> None:
    """Append raw listing rows to the landing table at `path`, partitioned by the UTC date of their crawl.

    Rows without a crawl time go to the partition of null dates.  A date is
    spread over several files by seq, since one day, or most of a first load,
    may hold a large share of all rows.
    """
    dated = listings.withColumn(LANDING_DATE, F.to_date("crawled_at"))
    spread = F.floor(F.col("seq") / LANDING_FILE_ROWS)
    dated.repartition(LANDING_DATE, spread).write.partitionBy(LANDING_DATE).mode("append").parquet(path)


def scan_recent_legacy(legacy: DataFrame, as_of: datetime, days: int = 5) -> DataFrame:
    """Legacy rows created in the `days` before `as_of`."""
    return legacy.where(in_window("created_at", as_of, days))


def probe_time_column(df: DataFrame) -> str | None:
    """The first of created_at, updated_at, crawled_at, logged_at holding a value in some row.

    Each candidate is probed with `where(not null).limit(1)`: Spark scans
    partitions incrementally and stops at the first hit, so on a table where
    the column is filled the probe reads one split rather than the table.
    """
    for c in (c for c in TIME_PROBE_ORDER if c in df.columns):
        if df.where(F.col(c).isNotNull()).limit(1).count() > 0:
            return c
    return None


def scan_listing_tables(tables: dict[str, DataFrame], as_of: datetime, days: int = 5,
                        known: dict[str, str] | None = None) -> DataFrame:
    """Recent rows of every listing table, each filtered on its own time column.

    `known` names the time column of tables whose layout is known; others are
    probed.  A table with no usable time column is read whole.  The result is
    the union by column name, plus `table_name`.
    """
    known = known or {"number_listings": "crawled_at"}
    parts = []
    for name, df in tables.items():
        column = known.get(name) or probe_time_column(df)
        kept = df.where(in_window(column, as_of, days)) if column else df
        parts.append(kept.withColumn("table_name", F.lit(name)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def union_listing_feeds(listings: DataFrame, legacy: DataFrame) -> DataFrame:
    """Every listing row (feed 'listing') and every legacy row (feed 'legacy') in one schema.

    Legacy rows are renamed into the shared layout: `number` becomes `phone`,
    they come from the search site's local feed, and fields they lack are null.
    """
    fields = {f.name: f.dataType for f in LISTINGS.fields}
    left = listings.select(F.lit("listing").alias("feed"), *[F.col(c) for c in fields])
    right = legacy.select(
        F.lit("legacy").alias("feed"),
        F.lit(None).cast("bigint").alias("seq"),
        F.col("number").alias("phone"),
        "price",
        "source_url",
        F.lit("tn_search").alias("source"),
        F.lit("local").alias("type"),
        "npa",
        F.lit(None).cast("string").alias("country"),
        "state",
        F.lit(None).cast("string").alias("region"),
        "page",
        F.lit(None).cast("timestamp").alias("crawled_at"),
        "created_at",
        "updated_at",
        F.lit(None).cast("timestamp").alias("logged_at"),
    )
    return left.unionByName(right)
