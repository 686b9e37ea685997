"""Command line: run one job with its writes.

    python -m dialtone sync --tables DIR --out DIR [--as-of TIME] [--days N] [--dry-run] [--all-feeds]
    python -m dialtone sync --tables DIR --out DIR --table DB.NAME     (bucketed catalog tables)
    python -m dialtone crawl --feed category|local|tollfree|global|legacy --tables DIR --out DIR
    python -m dialtone seeds|region-index|state-codes --tables DIR --out DIR
    python -m dialtone cycle|appraise|repair|export-json --tables DIR --out DIR
    python -m dialtone stream --job pages|catalog|prices|attempts --tables DIR --out DIR [--follow]

Uses the active Spark configuration (spark-submit settings, including
`spark.checkpoint.dir`); prints the written paths and counts as JSON.
"""

from __future__ import annotations

import argparse
import json
import os
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from .plans import runs
from .session import as_of_timestamp
from .streaming.jobs import run_stream


def main(argv: list[str] | None = None) -> dict:
    parser = argparse.ArgumentParser(prog="dialtone")
    parser.add_argument("command", choices=["sync", "crawl", "seeds", "region-index", "state-codes", "export-json",
                                            "cycle", "appraise", "repair", "stream"])
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    parser.add_argument("--out", required=True, help="output root for new table versions")
    parser.add_argument("--feed", default="category")
    parser.add_argument("--dry-run", action="store_true")
    parser.add_argument("--all-feeds", action="store_true")
    parser.add_argument("--table", help="keep catalog versions as bucketed tables with this name")
    parser.add_argument("--as-of", help="time of the run, 'YYYY-MM-DD HH:MM:SS' in UTC; now if left out")
    parser.add_argument("--days", type=int, default=5, help="how many days of listings a sync looks back")
    parser.add_argument("--job", default="pages", help="which stream to run: pages, catalog, prices or attempts")
    parser.add_argument("--follow", action="store_true", help="let the stream wait for new files instead of stopping")
    args = parser.parse_args(argv)
    as_of = as_of_timestamp(args.as_of) if args.as_of else datetime.now(timezone.utc)
    spark = (
        SparkSession.builder.appName(f"dialtone-{args.command}")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
    if args.command == "sync" and args.table:
        result = runs.run_bucketed_catalog_sync(spark, args.tables, args.table, as_of=as_of, days=args.days, all_feeds=args.all_feeds)
    elif args.command == "sync":
        result = runs.run_catalog_sync(spark, args.tables, os.path.join(args.out, "catalog"),
                                       as_of=as_of, days=args.days, dry_run=args.dry_run, all_feeds=args.all_feeds)
    elif args.command == "crawl":
        if args.feed == "category":
            result = runs.run_category_crawl(spark, args.tables, args.out, as_of)
        else:
            result = runs.run_search_crawl(spark, args.tables, args.out, args.feed, as_of)
    elif args.command == "cycle":
        result = runs.run_crawl_and_sync(spark, args.tables, args.out, as_of, args.days)
    elif args.command == "appraise":
        result = runs.run_appraisal(spark, args.tables, args.out)
    elif args.command == "repair":
        result = runs.run_catalog_repair(spark, args.tables, args.out)
    elif args.command == "stream":
        result = {"folder": run_stream(spark, args.tables, args.out, args.job, as_of, once=not args.follow)}
    elif args.command == "seeds":
        result = runs.run_seed_refresh(spark, args.tables, args.out, as_of)
    elif args.command == "region-index":
        result = runs.run_region_index_refresh(spark, args.tables, args.out)
    elif args.command == "state-codes":
        result = runs.run_filter_valid_state_codes(spark, args.tables, args.out)
    else:
        result = {"folder": runs.run_export_json_snapshot(spark, args.tables, os.path.join(args.out, "json"))}
    print(json.dumps(result, default=str))
    return result


if __name__ == "__main__":
    main()
