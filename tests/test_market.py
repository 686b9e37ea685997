"""Market jobs against expected rows over small made-up tables, and replayed syncs against a plain walk."""

import os
import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql import DataFrame

from dialtone.plans import jobs, market
from dialtone.sources.scans import union_listing_feeds
from dialtone.sources.tables import SCHEMAS, read_table

AS_OF = jobs.AS_OF


def at(day, hour=0, month=12):
    return datetime(2026, month, day, hour, tzinfo=timezone.utc)


def table(spark, name, rows):
    """Rows given as dicts, absent columns null."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def listing(seq, phone, price, day=30, **more):
    return {"seq": seq, "phone": phone, "price": price, "source_url": f"https://c.example/{seq}", "source": "cat_market",
            "crawled_at": at(day), "updated_at": at(day), **more}


def test_trace_names_every_outcome(spark):
    raw = [listing(1, "305-200-0001", "$5", 29), listing(2, "(305) 200-0001", "$6"), listing(2, "(305) 200-0001", "$6"),
           listing(3, "305-200-0002", "$6", 1), listing(4, None, "$6"), listing(5, "12", "$6"), listing(6, "", None, crawled_at=None)]
    got = market.trace_rows(table(spark, "number_listings", raw), table(spark, "phone_catalog", []),
                            table(spark, "state_dim", [{"state_code": "FL", "state_name": "Florida"}]), AS_OF)
    assert rows(got) == [
        (1, "superseded", "305", "2000001", 2), (2, "insert", "305", "2000001", 2), (3, "outside_window", None, None, None),
        (4, "no_phone", None, None, None), (5, "no_number", None, None, None), (6, "outside_window", None, None, None)]


def test_trace_agrees_with_the_merge_summary(spark, odd):
    counts = {r.outcome: r["count"] for r in market.trace_sync_rows(spark, odd).groupBy("outcome").count().collect()}
    summary = jobs.summarize_merge(spark, odd).first()
    assert (counts["insert"], counts["update"], counts["skip"]) == (summary.inserted, summary.updated, summary.skipped)


def test_vanity_numbers(spark):
    raw = [listing(1, "(888) 200-CARS", " $5 "), listing(2, "1-888-227-2277", "$7"), listing(3, "305 200 0227", "sold", 30),
           listing(4, "305 200 0227", "$9", 29), listing(5, "+44 20 CARS", "$9"), listing(6, "٣٠٥-200-2270", "$3"), listing(7, None, "$3")]
    got = market.vanity_numbers(table(spark, "number_listings", raw), ["car"], AS_OF)
    assert rows(got) == [("car", "3052002270", 4, "$3", "https://c.example/6"), ("car", "8882002277", 4, "$5", "https://c.example/1"),
                         ("car", "8882272277", 1, "$7", "https://c.example/2")]


def test_blocks_and_alternatives_equal_brute_force(spark):
    rng = random.Random(4)
    numbers = sorted({f"{rng.choice(['305', '306'])}{rng.choice(['999999', '200000', '200001'])}{d}" for d in range(10) for _ in range(4)} | {"3060000000"})
    price = {n: rng.choice(["$5", "$7.50", "SOLD", "Reserved $5", "call"]) for n in numbers}
    raw = [listing(i, n, "$1", 20) for i, n in enumerate(numbers)] + [listing(100 + i, f"1-{n}", p) for i, (n, p) in enumerate(price.items())]
    raw += [raw[-1], listing(900, None, "$1"), listing(901, "12", "$1")]
    listings = table(spark, "number_listings", raw)
    on_sale = [n for n in numbers if price[n].startswith("$")]

    blocks = []
    for n in on_sale:
        if blocks and blocks[-1][-1][:3] == n[:3] and int(n) == int(blocks[-1][-1]) + 1:
            blocks[-1].append(n)
        else:
            blocks.append([n])
    expected = [(b[0], b[-1], len(b), sum(Decimal(price[n][1:]) for n in b)) for b in blocks if len(b) > 1]
    assert rows(market.number_blocks(listings, AS_OF)) == sorted(expected, key=repr) and len(expected) > 1

    pairs = []
    for gone in (n for n in numbers if "sold" in price[n].lower() or "reserved" in price[n].lower()):
        for n in on_sale:
            differ = [i for i in range(10) if gone[i] != n[i]]
            if len(differ) == 1 and differ[0] > 2:
                pairs.append((gone, n, differ[0] - 2, Decimal(price[n][1:]).quantize(Decimal("0.01"))))
    got = market.close_alternatives(listings, AS_OF)
    assert [r[:4] for r in rows(got)] == sorted(pairs, key=repr) and pairs


def test_offers_of_several_sources(spark):
    raw = [listing(1, "305-200-0001", "$5"), listing(2, "3052000001", "$4", source="TN_Search"),
           listing(3, "305-200-0002", "$5"), listing(4, "305-200-0002", "$4", 28, source="tn_search"),
           listing(5, "305-200-0002", "sold", 29, source="tn_search")]
    old = [{"number": "305-200-0003", "price": "$2", "source_url": "u", "created_at": at(1), "updated_at": at(1)}]
    feeds = union_listing_feeds(table(spark, "number_listings", raw), table(spark, "legacy_numbers", old))
    assert rows(market.offers_by_source(feeds, AS_OF)) == [
        ("(305) 200-0001", 2, Decimal("4.00"), Decimal("5.00"), "tn_search", "https://c.example/2")]


def test_weekly_prices(spark):
    # 7 and 14 December 2026 are Mondays
    raw = [(1, "305", "a", "FL", "local", Decimal("1.00"), at(7)), (2, "305", "b", "FL", "local", Decimal("2.00"), at(13, 23)),
           (3, "305", "a", "FL", "local", Decimal("9.00"), at(8)), (4, "305", "a", "FL", "local", Decimal("4.00"), at(14)),
           (5, "305", "c", "FL", "local", None, at(14)), (6, "305", "c", "FL", "local", Decimal("6.00"), at(28))]
    df = spark.createDataFrame(raw, "seq long, area_code string, local_number string, state_code string, type string, "
                                    "price decimal(16,2), updated_at timestamp")
    got = [(r.week_start.day, r.numbers, r.median_price, r.previous_median) for r in market.weekly_prices(df).orderBy("week_start").collect()]
    assert got == [(7, 2, 5.5, None), (14, 1, 4.0, 5.5), (28, 1, 6.0, None)]


def page(snap_id, hour, html, url="https://c.example/a"):
    return {"snap_id": snap_id, "source": "cat_market", "url": url, "html": html, "meta": {}, "fetched_at": at(1, hour), "created_at": at(1, hour)}


ONE, TWO = "<div>305-555-0101 $1</div>", "<div>305-555-0101 $2</div><div>305-555-0102 $3</div>"


def test_changes_between_fetches(spark):
    pages = table(spark, "page_snapshots", [page(1, 1, ONE), page(2, 2, TWO), page(3, 3, "<p>none</p>"), page(4, 1, ONE, "other")])
    a, b = "(305) 555-0101", "(305) 555-0102"
    assert [(r[0], r[1], *r[3:]) for r in rows(market.fetch_changes(pages))] == [
        (2, 1, a, "repriced", "$1", "$2"), (2, 1, b, "added", None, "$3"),
        (3, 2, a, "removed", "$2", None), (3, 2, b, "removed", "$3", None)]


def test_catalog_versions_equal_replayed_syncs(spark, data_root):
    """Each sync is run over its own window, and its batch applied to a plain dictionary."""
    from dialtone.operators.merge import CATALOG_KEY, LOOSE_COMPARED, STRICT_COMPARED
    from dialtone.plans.sync import sync_stages

    base = os.path.join(data_root, "sf0.001")
    listings, states = read_table(spark, base, "number_listings"), read_table(spark, base, "state_dim")
    first, last = AS_OF - timedelta(days=6), AS_OF
    held, want = {}, set()
    for n in range(7):
        t = first + timedelta(days=n)
        for r in sync_stages(listings, table(spark, "phone_catalog", []), states, t).deduplicated.collect():
            key, value = tuple(r[c] for c in CATALOG_KEY), tuple(r[c] for c in STRICT_COMPARED + LOOSE_COMPARED)
            if held.get(key) != value:
                held[key] = value
                want.add((*key, r.price_str, r.updated_at, t.replace(tzinfo=None)))
    got = market.catalog_versions(listings, states, first, last).select(*CATALOG_KEY, "price_str", "updated_at", "valid_from").collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_catalog_versions_sort_no_rows_before_they_are_spread(spark, sf001, capsys):
    market.catalog_history(spark, sf001).explain()
    steps = [line.strip(" +-:") for line in capsys.readouterr().out.splitlines()]
    first_shuffle = max(i for i, step in enumerate(steps) if step.startswith("Exchange hashpartitioning"))
    # what a task holds would depend on the size of files, and copies per sync would multiply it
    assert not [step for step in steps[first_shuffle:] if step.startswith(("Sort ", "WindowGroupLimit"))]
    assert not [step for step in steps[:first_shuffle] if step.startswith("Generate")]


def test_upsert_keeps_wide_rows_out_and_repeats_safely(spark):
    row = {"country_code": "1", "area_code": "305", "country": "USA", "state_code": "FL", "state_name": "Florida", "source_url": "u",
           "source": "s", "type": "local", "updated_at": at(1), "created_at": at(1)}
    target = table(spark, "phone_catalog", [{**row, "local_number": "1", "price_str": "$1"}, {**row, "local_number": "2", "price_str": "x" * 51}])
    batch = table(spark, "phone_catalog", [{**row, "local_number": "1", "price_str": "y" * 51}, {**row, "local_number": "3", "price_str": "$3"}])
    once, rejects = market.upserted_table(target, batch, AS_OF)
    again, _ = market.upserted_table(once, batch, AS_OF)
    assert rows(once.select("local_number", "price_str")) == [("1", "$1"), ("3", "$3")]
    assert rows(again) == rows(once) and [r.local_number for r in rejects.collect()] == ["1"]
