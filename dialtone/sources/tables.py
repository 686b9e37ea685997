"""Explicit schemas of the stored tables and readers that apply them.

Reading with a declared schema keeps jobs independent of what a writer happened
to put in a file footer and lets Spark prune columns and push filters into the
Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

S = StringType()
L = LongType()
I = IntegerType()
T = TimestampType()
PRICE = DecimalType(16, 2)
META = MapType(StringType(), StringType())


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


LISTINGS = _schema(
    ("seq", L), ("phone", S), ("price", S), ("source_url", S), ("source", S), ("type", S),
    ("npa", S), ("country", S), ("state", S), ("region", S), ("page", I),
    ("crawled_at", T), ("created_at", T), ("updated_at", T), ("logged_at", T),
)

LEGACY = _schema(
    ("number", S), ("price", S), ("state", S), ("npa", S), ("page", I), ("source_url", S),
    ("created_at", T), ("updated_at", T),
)

PAGES = _schema(
    ("snap_id", L), ("source", S), ("url", S), ("html", S), ("page_no", I), ("meta", META),
    ("fetched_at", T), ("created_at", T), ("updated_at", T),
)

CRAWL_LOG = _schema(
    ("entry_id", L), ("task", S), ("crawl_key", S), ("last_crawled", T), ("meta", META),
    ("recorded_at", T),
)

FETCH_RUNS = _schema(
    ("outcome_id", L), ("run_id", S), ("task", S), ("url", S), ("status", S), ("numbers", L),
    ("started_at", T), ("finished_at", T), ("seq", L),
)

CATALOG = _schema(
    ("catalog_id", L), ("country_code", S), ("area_code", S), ("local_number", S), ("country", S),
    ("state_code", S), ("state_name", S), ("price_str", S), ("price", PRICE), ("source_url", S),
    ("source", S), ("type", S), ("updated_at", T), ("created_at", T),
)

STATES = _schema(("state_code", S), ("state_name", S))

SNAPSHOTS = _schema(("snapshot_id", L), ("dataset", S), ("taken_at", T), ("body", S))

SCHEMAS: dict[str, StructType] = {
    "number_listings": LISTINGS,
    "legacy_numbers": LEGACY,
    "page_snapshots": PAGES,
    "crawl_log": CRAWL_LOG,
    "fetch_runs": FETCH_RUNS,
    "phone_catalog": CATALOG,
    "state_dim": STATES,
    "lookup_snapshots": SNAPSHOTS,
}

CATALOG_COLUMNS = [f.name for f in CATALOG.fields]
# the twelve columns a sync writes (all but the serial id and creation time)
CATALOG_WRITTEN = [c for c in CATALOG_COLUMNS if c not in ("catalog_id", "created_at")]


def table_path(base: str, name: str) -> str:
    """Location of table `name` under a folder of Parquet tables."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))
