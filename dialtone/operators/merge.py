"""Keyed merges: deduplication, change classification and store upserts.

The stores are rebuilt from their observations rather than updated in place:
each merge is a plan over (current rows, incoming rows) that yields the next
version, which a caller writes to a new folder.

Skew: one toll-free number can carry a large share of all observations.  The
merges therefore reduce each key with aggregations or ranked windows that
Spark evaluates partially before the shuffle (`WindowGroupLimit`, partial
hash aggregation), so a hot key never sends all its rows to one task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CATALOG_KEY = ["area_code", "local_number"]
CATALOG_OUT = [
    "catalog_id", "country_code", "area_code", "local_number", "country", "state_code", "state_name",
    "price_str", "price", "source_url", "source", "type", "updated_at", "created_at",
]
# compared by value; null differs from '' (and equals null)
STRICT_COMPARED = ["country_code", "country", "price_str", "price", "source_url", "source"]
# compared with null taken as ''
LOOSE_COMPARED = ["state_code", "state_name", "type"]
TAKEN_ON_UPDATE = STRICT_COMPARED + LOOSE_COMPARED + ["updated_at"]


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The first row per key under `order`.

    `row_number() == 1` plans as a partial `WindowGroupLimit` before the
    shuffle and a final one after it, so each task forwards at most one row
    per key.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_per_number(rows: DataFrame) -> DataFrame:
    """One row per (area_code, local_number): greatest updated_at, then lower seq.

    A null `seq` (rows of the legacy feed) sorts after every number; between
    such rows the smaller URL and then the smaller price text win.
    """
    order = [F.col("updated_at").desc(), F.col("seq").asc_nulls_last(), F.col("source_url").asc(), F.col("price_str").asc()]
    return first_per_key(rows, CATALOG_KEY, order)


def lookup_existing(catalog: DataFrame, batch: DataFrame) -> DataFrame:
    """Catalog rows whose key occurs in the batch, each once (a semi-join)."""
    return catalog.join(batch.select(*CATALOG_KEY), CATALOG_KEY, "left_semi").select(*catalog.columns)


def _differs(b: Column, c: Column, loose: bool) -> Column:
    if loose:
        return F.coalesce(b, F.lit("")) != F.coalesce(c, F.lit(""))
    return ~b.eqNullSafe(c)


def join_with_catalog(batch: DataFrame, catalog: DataFrame) -> DataFrame:
    """The deduplicated batch and the catalog side by side, one row per key of either.

    One full outer join on the catalog key serves both the classification
    (rows with `_in_batch`) and the next catalog, so the catalog is shuffled
    once per sync.  Catalog columns are prefixed `c_`; `action` is insert,
    update or skip for batch keys and null for catalog keys the batch lacks.
    """
    cat = catalog.select(
        *[F.col(c).alias(f"c_{c}") for c in CATALOG_OUT],
        F.lit(True).alias("c_present"),
    )
    b = batch.withColumn("_in_batch", F.lit(True))
    cond = (b["area_code"] == cat["c_area_code"]) & (b["local_number"] == cat["c_local_number"])
    j = b.join(cat, cond, "full_outer")
    changed = F.lit(False)
    for c in STRICT_COMPARED:
        changed = changed | _differs(F.col(c), F.col(f"c_{c}"), loose=False)
    for c in LOOSE_COMPARED:
        changed = changed | _differs(F.col(c), F.col(f"c_{c}"), loose=True)
    action = (
        F.when(F.col("_in_batch").isNull(), F.lit(None).cast("string"))
        .when(F.col("c_present").isNull(), "insert")
        .when(changed, "update")
        .otherwise("skip")
    )
    return j.withColumn("action", action)


def classify_against(batch: DataFrame, catalog: DataFrame) -> DataFrame:
    """Deduplicated batch rows with `action` insert, update or skip, plus the catalog's row (`c_` columns)."""
    return join_with_catalog(batch, catalog).where(F.col("_in_batch"))


def classify_changes(batch: DataFrame, catalog: DataFrame) -> DataFrame:
    return classify_against(batch, catalog).select(*CATALOG_KEY, "action")


def upsert_joined(joined: DataFrame, as_of: datetime, apply_updates: bool = True) -> DataFrame:
    """Next catalog from `join_with_catalog`: upsert the batch by key, deleting nothing.

    New keys take the batch row (no id yet, created at `as_of`); updated keys
    keep id, key and creation time and take the ten written columns; skipped
    keys and keys absent from the batch stay as they are.
    """
    insert = F.col("action") == "insert"
    take = insert | ((F.col("action") == "update") & F.lit(apply_updates))
    cols = []
    for c in CATALOG_OUT:
        if c in CATALOG_KEY:
            cols.append(F.coalesce(F.col(f"c_{c}"), F.col(c)).alias(c))
        elif c == "catalog_id":
            cols.append(F.when(insert, F.lit(None).cast("bigint")).otherwise(F.col("c_catalog_id")).alias(c))
        elif c == "created_at":
            cols.append(F.when(insert, F.lit(as_of)).otherwise(F.col("c_created_at")).alias(c))
        else:
            cols.append(F.when(take, F.col(c)).otherwise(F.col(f"c_{c}")).alias(c))
    return joined.select(*cols)


def merge_catalog(catalog: DataFrame, batch: DataFrame, as_of: datetime, apply_updates: bool = True) -> DataFrame:
    """Next catalog after upserting a deduplicated batch (one full outer join)."""
    return upsert_joined(join_with_catalog(batch, catalog), as_of, apply_updates)


def keep_last_price_change(obs: DataFrame, key: str, order: str, price: str = "price") -> DataFrame:
    """Fold "insert new, replace on a price change" over ordered observations.

    Applying observations in `order` to an empty store keyed by `key`, where
    a row replaces the stored one only when its price differs (null-safe),
    leaves per key the first row of the final run of equal prices.  That row
    is found without ordering all of a key's rows in one task:

    1. per (key, price) the last position of that price (partial aggregation);
    2. per key the last price P and the last position S of any other price;
    3. the kept row is the earliest row with price P after S.

    `order` may be any orderable column (a number or a struct).  Returns
    `obs`'s columns for the kept row of each key.
    """
    by_price = obs.groupBy(key, price).agg(F.max(order).alias("_last"))
    w = Window.partitionBy(key).orderBy(F.col("_last").desc())
    top2 = by_price.withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") <= 2)
    bounds = top2.groupBy(key).agg(
        F.max(F.when(F.col("_rk") == 1, F.struct(F.col(price).alias("p")))).alias("_final"),
        F.max(F.when(F.col("_rk") == 2, F.col("_last"))).alias("_before"),
    ).select(F.col(key).alias("_k"), F.col("_final.p").alias("_p"), "_before")
    cand = obs.join(
        bounds, (obs[key] == bounds["_k"]) & obs[price].eqNullSafe(bounds["_p"]), "inner"
    ).where(F.col("_before").isNull() | (F.col(order) > F.col("_before")))
    cand = cand.drop("_k", "_p", "_before")
    return first_per_key(cand, [key], [F.col(order).asc()])


def keep_last_write(obs: DataFrame, key: str, order: str) -> DataFrame:
    """Last-write-wins per key: the row with the greatest `order`."""
    return first_per_key(obs, [key], [F.col(order).desc()])


def archive_pages(pages: DataFrame) -> DataFrame:
    """Latest HTML and metadata per (source, url), with the first creation time kept.

    One aggregation: `max_by` over (fetched_at, snap_id) picks the newest
    fetch and `min` keeps the earliest creation; both combine partially.
    """
    usable = pages.where(
        F.col("url").isNotNull() & (F.col("url") != "") & F.col("html").isNotNull() & (F.col("html") != "")
    )
    newest = F.struct("fetched_at", "snap_id")
    g = usable.groupBy("source", "url").agg(
        F.max_by(F.struct("html", "page_no", "meta", "fetched_at"), newest).alias("n"),
        F.min("created_at").alias("created_at"),
    )
    return g.select(
        "source", "url", "n.html", "n.page_no", "n.meta", "n.fetched_at", "created_at",
        F.col("n.fetched_at").alias("updated_at"),
    )


def crawled_when() -> dict[str, Column]:
    """Per task, when a fetch outcome counts as a crawl."""
    return {
        # a category fetch counts when it finished, even with no numbers
        "category_crawl": F.col("status") == "success",
        # a local search counts only when it captured numbers
        "local_search": (F.col("status") == "success") & (F.col("numbers") > 0),
    }


def record_crawl_history(history: DataFrame, outcomes: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """Crawl history updated with the fetch outcomes that count as crawled.

    `rules` maps a task to the condition under which its outcome counts;
    tasks without a rule record nothing.
    """
    rules = rules or crawled_when()
    counted = F.lit(False)
    for task, cond in rules.items():
        counted = counted | ((F.col("task") == task) & cond)
    marks = outcomes.where(counted).select(
        "task",
        F.col("url").alias("crawl_key"),
        F.coalesce("finished_at", "started_at").alias("t"),
        F.create_map(
            F.lit("numbers"), F.col("numbers").cast("string"), F.lit("run"), F.col("run_id")
        ).alias("meta"),
        F.lit(1).alias("_from_fetch"),
        F.col("outcome_id").alias("_id"),
    )
    old = history.select(
        "task", "crawl_key", F.col("last_crawled").alias("t"), "meta",
        F.lit(0).alias("_from_fetch"), F.col("entry_id").alias("_id"),
    )
    g = old.unionByName(marks).groupBy("task", "crawl_key").agg(
        F.max_by("meta", F.struct("t", "_from_fetch", "_id")).alias("meta"),
        F.max("t").alias("last_crawled"),
        F.min("t").alias("created_at"),
    )
    return g.select("task", "crawl_key", "last_crawled", "meta", "created_at", F.col("last_crawled").alias("updated_at"))
