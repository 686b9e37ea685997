"""Daily crawl plans, crawls with their sync, and appraisals, on small made-up tables."""

import math
import os
from collections import Counter
from datetime import datetime, timedelta, timezone
from decimal import Decimal

from dialtone.operators import appraisal
from dialtone.plans import cycles, runs
from dialtone.sources.tables import SCHEMAS, read_table


def at(month, day, hour=0):
    return datetime(2026, month, day, hour, tzinfo=timezone.utc)


def table(spark, name, rows):
    """Rows given as dicts, absent columns null."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema)


def test_daily_plans_reuse_saved_seeds_for_seven_days(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    documents = [
        {"snapshot_id": 1, "dataset": "npa_list", "taken_at": at(10, 5, 12), "body": '{"FL": ["305", "305"]}'},
        {"snapshot_id": 2, "dataset": "npa_payload", "taken_at": at(10, 6), "body": '{"data": [{"state": "tx", "npa": "214"}, {"state": "TX"}]}'},
        {"snapshot_id": 3, "dataset": "npa_list", "taken_at": at(10, 20, 1), "body": "[]"},
        {"snapshot_id": 4, "dataset": "npa_payload", "taken_at": at(10, 22, 1), "body": "{"},
    ]
    texas = cycles.SN.SEARCH_BASE + "?type=local&state=TX&npa=214" + cycles.SN.SEARCH_TAIL
    crawls = [{"task": "local_search", "crawl_key": texas, "last_crawled": t} for t in (at(10, 13), at(10, 15, 12), at(10, 15, 13))]
    crawls.append({"task": "category_crawl", "crawl_key": texas, "last_crawled": at(10, 17)})
    plans = cycles.local_crawl_plans(
        table(spark, "lookup_snapshots", documents), table(spark, "crawl_log", crawls), at(10, 12), at(10, 24)).collect()
    day = lambda t: t.astimezone(timezone.utc).day
    got = sorted((day(p.run_at), p.state, p.npa, p.origin, day(p.seeds_taken_at), p.due) for p in plans)
    # the empty list of the 20th is newer than the saved one, so the run of the 21st reads the payload again
    assert got == [
        (12, "FL", "305", "cache", 5, True), (13, "TX", "214", "payload", 6, False),
        *[(d, "TX", "214", "cache", 13, d not in (14, 16)) for d in range(14, 21)],
        (21, "TX", "214", "payload", 6, True), *[(d, "TX", "214", "cache", 21, True) for d in (22, 23, 24)]]
    assert {p.url for p in plans if p.state == "TX"} == {texas}


def test_stores_feed_the_sync(spark):
    seen = datetime(2026, 12, 30, tzinfo=timezone.utc)
    category = spark.createDataFrame(
        [("(305) 200-0001", "$5", "https://c.example/b", seen), ("305-200-0002", "$6", "https://c.example/c", seen - timedelta(days=9))],
        "phone string, price string, source_url string, crawled_at timestamp")
    local = spark.createDataFrame(
        [("305-200-0001", "$7", "https://s.example/a?type=local", "TN_Search", seen)],
        "phone string, price string, source_url string, source string, crawled_at timestamp")
    stages = cycles.store_sync_stages({"category": category, "local": local}, table(spark, "phone_catalog", []),
                                      table(spark, "state_dim", [{"state_code": "FL", "state_name": "Florida"}]), cycles.AS_OF)
    rows = cycles.Y.next_catalog(stages, cycles.AS_OF).collect()
    # the tie goes to the phone text that sorts first; the other number was seen before the window
    assert [(r.area_code, r.local_number, r.price_str, r.source) for r in rows] == [("305", "2000001", "$5", "cat_market")]


def test_cycle_writes_the_catalog_that_the_job_returns(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "sf0.001")
    written = runs.run_crawl_and_sync(spark, tables, str(tmp_path))
    got, want = spark.read.parquet(written["catalog"]), cycles.crawl_and_sync(spark, tables)
    assert got.columns == want.columns
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))
    assert written["rows_deduplicated"] == written["inserted"] + written["updated"] + written["skipped"] > 0


def test_appraisals_beat_the_median(spark, data_root, tmp_path):
    report = runs.run_appraisal(spark, os.path.join(data_root, "sf0.01"), str(tmp_path))
    print(report)
    assert report["numbers"] > 0 and report["error"] <= 1.05 * report["median_error"]
    assert spark.read.parquet(report["appraisals"]).count() == read_table(spark, os.path.join(data_root, "sf0.01"), "phone_catalog").count()


def test_appraisals_ignore_held_out_prices(spark):
    kinds = [("local", 100), ("tollfree", 10_000)]
    numbers = [{"catalog_id": i, "country_code": "1", "area_code": "305", "local_number": f"{2000000 + 7 * i}", "country": "USA",
                "type": kinds[i % 2][0], "source": "cat_market", "price": Decimal(kinds[i % 2][1] + i % 5)} for i in range(600)]
    numbers += [{"catalog_id": 1000, "price": None}, {"catalog_id": 1001, "local_number": "7", "price": Decimal(0)}]
    catalog = table(spark, "phone_catalog", numbers)
    model = appraisal.learn(catalog)
    got = {r.catalog_id: r for r in appraisal.appraise(catalog, model).collect()}
    assert len(got) == len(numbers) and all(r.appraisal > 0 and math.isfinite(r.appraisal) for r in got.values())
    assert got[1000].ratio is None and got[1001].ratio == 0
    changed = table(spark, "phone_catalog", [
        {**n, "price": Decimal(1)} if (n.get("local_number") or "").endswith("7") else n for n in numbers])
    again = {r.catalog_id: r.appraisal for r in appraisal.appraise(changed, appraisal.learn(changed)).collect()}
    assert again == {i: r.appraisal for i, r in got.items()}
    error = appraisal.held_out_error(catalog, model).first()
    assert error.numbers > 50 and error.error < 0.5 * error.median_error
    assert {r.appraisal for r in appraisal.appraise(catalog, model.limit(0)).collect()} == {1.0}
