"""Runs write what their jobs compute, as new versions, and a dry run writes nothing."""

import json
import os
import tempfile

import pytest

from dialtone.plans import jobs, runs
from dialtone.sources.tables import CATALOG


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_crawl_runs_write_their_stores(spark, base):
    out = tempfile.mkdtemp(prefix="dialtone-run-")
    cat = runs.run_category_crawl(spark, base, out)
    assert same(spark.read.parquet(cat["category_store"]), jobs.category_crawl(spark, base))
    assert set(cat) >= {"category_frontier", "category_archive", "category_quarantine", "category_chains",
                        "crawl_history", "category_runs"}
    for feed, job in [("local", jobs.local_search_crawl), ("tollfree", jobs.tollfree_search_crawl),
                      ("global", jobs.global_search_crawl), ("legacy", jobs.legacy_search_crawl)]:
        paths = runs.run_search_crawl(spark, base, out, feed)
        assert same(spark.read.parquet(paths[f"{feed}_store"]), job(spark, base)), feed


def test_side_outputs(spark, base):
    out = tempfile.mkdtemp(prefix="dialtone-run-")
    paths = runs.run_filter_valid_state_codes(spark, base, out)
    valid = spark.read.parquet(paths["valid_state_rows"])
    rejects = spark.read.parquet(paths["state_rejects"])
    legacy_rows = spark.read.parquet(os.path.join(base, "legacy_numbers.parquet")).count()
    assert valid.count() + rejects.count() == legacy_rows
    seeds = runs.run_seed_refresh(spark, base, out)
    assert same(spark.read.parquet(seeds["seeds"]), jobs.seed_refresh(spark, base))
    index = runs.run_region_index_refresh(spark, base, out)
    names = os.listdir(index["region_index_json"])
    assert "region_index_latest.json" in names
    with open(os.path.join(index["region_index_json"], "region_index_latest.json"), encoding="utf-8") as fh:
        doc = json.load(fh)
    states = {r.state: r.total_area_codes for r in jobs.region_index_refresh(spark, base).collect()}
    assert {k: v["total_area_codes"] for k, v in doc["regions"].items()} == states
    folder = runs.run_export_json_snapshot(spark, base, os.path.join(out, "json"))
    exported = {r.file_name for r in jobs.export_json_snapshot(spark, base).collect()}
    assert exported <= set(os.listdir(folder))


def test_bucketed_catalog_sync_shuffles_only_the_batch(spark, base):
    location = tempfile.mkdtemp(prefix="dialtone-run-")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS dialtone_runs LOCATION '{location}'")
    first = runs.run_bucketed_catalog_sync(spark, base, "dialtone_runs.catalog")
    assert same(spark.table(first["table"]).select(*CATALOG.fieldNames()), jobs.sync_catalog(spark, base))
    second = runs.run_bucketed_catalog_sync(spark, base, "dialtone_runs.catalog")
    assert second["inserted"] == 0 and second["updated"] == 0 and second["table"] != first["table"]
    nxt, _ = runs._sync_plan(spark, base, spark.table(second["table"]), runs.AS_OF, 5, False, True)
    plan = nxt._jdf.queryExecution().executedPlan().toString()
    # the batch is shuffled into the catalog's buckets; the bucketed catalog is read in place
    assert plan.count("Exchange hashpartitioning") == 1


def test_command_line_dry_run(spark, base):
    from dialtone.__main__ import main

    out = tempfile.mkdtemp(prefix="dialtone-run-")
    result = main(["sync", "--tables", base, "--out", out, "--dry-run"])
    assert result["path"] is None and result["rows_read"] >= result["rows_valid"] >= result["rows_deduplicated"]
    assert result["inserted"] + result["updated"] + result["skipped"] == result["rows_deduplicated"]


def test_refreshed_seeds_are_reused(spark, base, tmp_path):
    """Without a stored seed list the first run takes a payload; the second one finds what the first stored."""
    tables, out = str(tmp_path / "tables"), str(tmp_path / "out")
    snaps = spark.read.parquet(f"{base}/lookup_snapshots.parquet")
    snaps.where("dataset <> 'npa_list'").write.parquet(f"{tables}/lookup_snapshots.parquet")
    first = runs.run_seed_refresh(spark, tables, out)
    second = runs.run_seed_refresh(spark, tables, out)
    seeds = [spark.read.parquet(run["seeds"]) for run in (first, second)]
    assert {r.origin for r in seeds[0].select("origin").distinct().collect()} == {"payload"}
    assert "payload" not in {r.origin for r in seeds[1].select("origin").distinct().collect()}
    assert sorted(map(tuple, seeds[0].select("state", "npa").collect())) == sorted(map(tuple, seeds[1].select("state", "npa").collect()))
    assert spark.read.parquet(first["seed_snapshots"]).first().snapshot_id == snaps.where("dataset <> 'npa_list'").agg({"snapshot_id": "max"}).first()[0] + 1
