"""The catalog in a relational database, kept by one merge statement per sync.

Spark writes the batch to a staging table over JDBC; the database then merges
it by the catalog table's unique key (area_code, local_number) in a single
statement.  A Spark task that runs twice may leave staged rows twice, and a run
may be repeated after a failure: the statement takes each staged row once, and
leaves rows alone that already say the same, so neither changes the outcome.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextlib import closing
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.merge import CATALOG_KEY, LOOSE_COMPARED, STRICT_COMPARED, classify_changes
from .sinks import CATALOG_EXPORT, width_check, write_table_version

WRITTEN = [*CATALOG_EXPORT, "created_at"]
COUNTS = ["inserted", "updated", "skipped"]


def _differs(old: str, new: str) -> str:
    """SQL for whether a staged row changes the stored one; in state and type columns null counts as an empty text."""
    return " OR ".join([f"{old}.{c} IS DISTINCT FROM {new}.{c}" for c in STRICT_COMPARED]
                       + [f"coalesce({old}.{c}, '') <> coalesce({new}.{c}, '')" for c in LOOSE_COMPARED])


def count_statement(table: str, staging: str) -> str:
    """How many staged rows the merge would insert, update and skip."""
    match = " AND ".join(f"t.{c} = s.{c}" for c in CATALOG_KEY)
    return f"""
        SELECT count(*) - count(t.area_code),
               count(CASE WHEN t.area_code IS NOT NULL AND ({_differs("t", "s")}) THEN 1 END),
               count(CASE WHEN t.area_code IS NOT NULL AND NOT ({_differs("t", "s")}) THEN 1 END)
        FROM (SELECT DISTINCT {", ".join(WRITTEN)} FROM {staging}) s LEFT JOIN {table} t ON {match}"""


def merge_statement(table: str, staging: str) -> str:
    """Insert staged rows with a new key, and overwrite all but key and creation time of those that differ."""
    columns = ", ".join(WRITTEN)
    taken = ", ".join(f"{c} = excluded.{c}" for c in CATALOG_EXPORT if c not in CATALOG_KEY)
    return f"""
        INSERT INTO {table} AS t ({columns}) SELECT DISTINCT {columns} FROM {staging}
        ON CONFLICT ({", ".join(CATALOG_KEY)}) DO UPDATE SET {taken} WHERE {_differs("t", "excluded")}"""


def merge_staged(cursor, table: str, staging: str) -> dict[str, int]:
    """Merge the staged rows, and return how many were inserted, updated and skipped."""
    cursor.execute(count_statement(table, staging))
    counts = dict(zip(COUNTS, map(int, cursor.fetchone()), strict=True))
    cursor.execute(merge_statement(table, staging))
    return counts


def staged_rows(batch: DataFrame, as_of: datetime) -> tuple[DataFrame, DataFrame]:
    """(rows to stage, rejects): a sync's deduplicated rows that fit the table, and those too wide for it."""
    checked = width_check(batch)
    fits = checked.where("accepted").select(*CATALOG_EXPORT, F.lit(as_of).alias("created_at"))
    return fits, checked.where("not accepted").drop("accepted")


def upsert_catalog(batch: DataFrame, as_of: datetime, connect: Callable[[], object], url: str, table: str, rejects_root: str,
                   properties: dict[str, str] | None = None, dry_run: bool = False) -> dict:
    """Merge a sync's deduplicated rows into the relational catalog; returns the counts and the path of the rejects.

    `connect` opens a DB-API connection to the database that `url` names for
    Spark; `table` must be unique on (area_code, local_number).  A dry run
    only reads: Spark compares the batch with the table.
    """
    rows, rejects = staged_rows(batch, as_of)
    properties = properties or {}
    if dry_run:
        target = batch.sparkSession.read.jdbc(url, table, properties=properties)
        return dry_counts(rows, target)
    path = write_table_version(rejects, rejects_root)
    staging = f"{table}_staging_{uuid.uuid4().hex[:12]}"
    rows.write.option("batchsize", 1000).jdbc(url, staging, mode="errorifexists", properties=properties)
    with closing(connect()) as db:
        cursor = db.cursor()
        counts = merge_staged(cursor, table, staging)
        cursor.execute(f"DROP TABLE {staging}")
        db.commit()
    return {**counts, "rejects": path}


def dry_counts(rows: DataFrame, target: DataFrame) -> dict[str, int]:
    """What merging `rows` into `target` would do, without writing."""
    target = target.select(*[F.col(c) if c in target.columns else F.lit(None).alias(c) for c in ["catalog_id", *WRITTEN]])
    found = classify_changes(rows, target).groupBy("action").count().collect()
    by_action = {r.action: r["count"] for r in found}
    return dict(zip(COUNTS, (by_action.get(a, 0) for a in ("insert", "update", "skip")), strict=True))
