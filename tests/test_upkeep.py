"""Upkeep jobs over small made-up tables with worked-out results."""

import random
from datetime import date
from decimal import Decimal

import pytest
from test_market import at, page, rows, table

from dialtone.plans import runs, upkeep

FLORIDA = [{"state_code": "FL", "state_name": "Florida"}]


def entry(catalog_id, area, local, created, updated, **more):
    return {"catalog_id": catalog_id, "country_code": "1", "area_code": area, "local_number": local, "country": "USA", "state_code": "",
            "state_name": "", "price_str": f"${catalog_id}", "price": Decimal(catalog_id), "source_url": "u", "source": "s", "type": "local",
            "created_at": at(created), "updated_at": at(updated), **more}


def test_repair_joins_keys_of_one_number(spark):
    catalog = table(spark, "phone_catalog", [
        entry(1, "305", "555CARS", 2, 3), entry(2, "3055", "55-2277", 1, 2), entry(3, "44", "20 1", 1, 1, country_code="44", type="Global"),
        entry(4, "999", "1", 1, 1), entry(5, "305", "7", 1, 1, state_code="NY", state_name="New York")])
    codes = spark.createDataFrame([("305", "florida", "u")], "code string, state string, url string")
    got = upkeep.repaired(catalog, codes, table(spark, "state_dim", FLORIDA))
    assert rows(got.select("number", "catalog_id", "area_code", "state_code", "state_name", "price_str", "merged")) == [
        ("13055552277", 2, "3055", "", "", "$1", 2), ("13057", 5, "305", "NY", "New York", "$5", 1),
        ("19991", 4, "999", "", "", "$4", 1), ("44201", 3, "44", "", "", "$3", 1)]


def test_repaired_catalog_is_written(spark, odd, tmp_path):
    path = runs.run_catalog_repair(spark, odd, str(tmp_path))["repaired_catalog"]
    written = spark.read.parquet(path)
    assert written.count() == written.select("number").distinct().count() > 0


def test_availability(spark):
    pages = table(spark, "page_snapshots", [
        page(1, 1, "<div>305-555-0101 $1</div><div>305-555-0102 $3</div>"), page(2, 2, "<div>305-555-0101 $1</div>"),
        {**page(3, 9, "<div>305-555-0103 $1</div>"), "url": ""}])
    catalog = table(spark, "phone_catalog", [entry(i, "305", f"555010{i}", 1, 1) for i in (1, 2, 3)])
    assert [(i, s, t and t.hour) for i, s, t in rows(upkeep.availability(catalog, pages))] == [
        (1, "offered", 2), (2, "delisted", 1), (3, "unseen", None)]


def test_recrawls_spend_the_same_fetches(spark):
    a, b = "<div>305-555-0101 $1</div>", "<div>305-555-0101 $2</div>"
    fetches = [page(1, 1, a), page(2, 2, b), page(3, 3, a), page(4, 4, b), page(5, 1, a, "https://c.example/b"), page(6, 2, a, "https://c.example/b")]
    got = upkeep.recrawl_plan(table(spark, "page_snapshots", fetches)).orderBy("url").collect()
    assert [(r.fetches, r.changes, r.planned_fetches, r.interval_days) for r in got] == [
        (4, 3, pytest.approx(4), pytest.approx(23)), (2, 0, pytest.approx(2), pytest.approx(46))]
    assert [r.next_fetch for r in got] == [date(2026, 12, 24), date(2027, 1, 16)]


def test_missing_seeds(spark):
    listed = [("305", "1", "FL", "Local"), ("305", "1", "NY", "local"), ("305", "2", "FL", "local"), ("305", "2", "FL", "local"),
              ("306", "1", "", "local"), ("307", "1", "FL", "local"), ("308", "1", "FL", "global"), ("30", "1", "FL", "local")]
    df = spark.createDataFrame(listed, "area_code string, local_number string, state_code string, type string")
    seeds = spark.createDataFrame([("XX", "307")], "state string, npa string")
    assert rows(upkeep.missing_seeds(df, seeds)) == [("305", "FL", 2), ("306", None, 1)]


def test_extraction_breaks(spark):
    full, none = "<div>305-555-0101 $1</div>", "<p>nothing</p>"
    fetched = [(1, full), (1, none), (1, full), (8, none), (8, none), (16, full)]
    pages = [{**page(i, 1, html), "fetched_at": at(day)} for i, (day, html) in enumerate(fetched)]
    got = upkeep.empty_page_surprise(table(spark, "page_snapshots", pages)).orderBy("day").collect()
    assert [(r.crawl, r.day.day, r.pages, r.empty_pages, r.expected_share) for r in got] == [
        ("category", 1, 3, 1, None), ("category", 8, 2, 2, 0.4), ("category", 16, 1, 0, None)]
    assert got[1].surprise == pytest.approx((2 * 5 - 2 * 2) / (2 * 2 * 3) ** 0.5) and got[0].surprise is None


def test_time_to_sale_equals_a_plain_estimate(spark):
    rng = random.Random(3)
    listed, lives = [], []
    for n in range(60):
        days = sorted(rng.sample(range(1, 29), 4))
        sold = rng.choice([None, None, 0, 1, 2, 3])
        for i, day in enumerate(days):
            listed += [(len(listed), "305", str(n), "FL", "local", "SOLD" if i == sold else "$5", at(day, i))] * 2
        if sold != 0:
            lives.append((days[sold or 3] - days[0], sold is not None))
    df = spark.createDataFrame(listed, "seq long, area_code string, local_number string, state_code string, type string, price_str string, "
                                       "updated_at timestamp")
    want, share = [], 1.0
    for d in sorted({d for d, sold in lives if sold}):
        at_risk, sold = sum(x >= d for x, _ in lives), lives.count((d, True))
        share *= 1 - sold / at_risk
        want.append(("FL", "local", d, at_risk, sold, pytest.approx(share)))
    assert [tuple(r) for r in upkeep.time_to_sale(df).orderBy("days").collect()] == want
