"""Keyed merges against brute-force folds, and properties of the catalog sync."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dialtone.operators.merge import keep_last_price_change, keep_last_write
from dialtone.plans import jobs
from dialtone.plans.sync import next_catalog, summarize_merge, sync_stages
from dialtone.sources.tables import read_table

PRICES = st.sampled_from(["$1", "$2", "$3", None, ""])
OBS = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), PRICES), min_size=1, max_size=25)


def fold_replace(rows):
    """Apply observations in seq order to an empty store: insert new, replace on a price change."""
    store = {}
    for seq, (phone, price) in enumerate(rows):
        if phone not in store or store[phone][0] != price:
            store[phone] = (price, seq)
    return {(p, v[0], v[1]) for p, v in store.items()}


@settings(max_examples=25, deadline=None)
@given(OBS)
def test_replace_on_change_equals_fold(spark, rows):
    df = spark.createDataFrame([(p, pr, i) for i, (p, pr) in enumerate(rows)], "phone string, price string, seq long")
    # exact re-deliveries share their seq and change nothing
    df = df.unionByName(df.limit(3))
    got = {tuple(r) for r in keep_last_price_change(df, "phone", "seq").select("phone", "price", "seq").collect()}
    assert got == fold_replace(rows)


@settings(max_examples=10, deadline=None)
@given(OBS)
def test_last_write_equals_fold(spark, rows):
    df = spark.createDataFrame([(p, pr, i) for i, (p, pr) in enumerate(rows)], "phone string, price string, seq long")
    want = {}
    for seq, (phone, price) in enumerate(rows):
        want[phone] = (phone, price, seq)
    got = {tuple(r) for r in keep_last_write(df, "phone", "seq").select("phone", "price", "seq").collect()}
    assert got == set(want.values())


def test_result_does_not_depend_on_partitioning(spark):
    rows = [("h", "$1" if i % 7 else "$2", i) for i in range(500)] + [("x", None, 3), ("x", None, 9)]
    df = spark.createDataFrame(rows, "phone string, price string, seq long")
    a = {tuple(r) for r in keep_last_price_change(df.repartition(1), "phone", "seq").collect()}
    b = {tuple(r) for r in keep_last_price_change(df.repartition(13, "seq"), "phone", "seq").collect()}
    assert a == b == {("h", "$1", 498), ("x", None, 3)}


def test_sync_counts_and_replay(spark, sf001):
    listings = read_table(spark, sf001, "number_listings")
    catalog = read_table(spark, sf001, "phone_catalog")
    states = read_table(spark, sf001, "state_dim")
    stages = sync_stages(listings, catalog, states, jobs.AS_OF)
    counts = summarize_merge(stages).first()
    assert counts.inserted + counts.updated + counts.skipped == counts.rows_deduplicated
    nxt = next_catalog(stages, jobs.AS_OF)
    # materialize the next version so the replay reads it as its input
    nxt = spark.createDataFrame(nxt.collect(), nxt.schema)
    assert nxt.count() == nxt.select("area_code", "local_number").distinct().count()
    assert nxt.count() == catalog.count() + counts.inserted
    again = sync_stages(listings, nxt, states, jobs.AS_OF)
    actions = {r[0]: r[1] for r in again.classified.groupBy("action").count().collect()}
    assert set(actions) == {"skip"}
    replayed = next_catalog(again, jobs.AS_OF)
    assert replayed.exceptAll(nxt).count() == 0 and nxt.exceptAll(replayed).count() == 0


def test_empty_window_leaves_catalog(spark, sf001):
    listings = read_table(spark, sf001, "number_listings").where(F.lit(False))
    catalog = read_table(spark, sf001, "phone_catalog")
    stages = sync_stages(listings, catalog, read_table(spark, sf001, "state_dim"), jobs.AS_OF)
    out = next_catalog(stages, jobs.AS_OF)
    assert out.exceptAll(catalog).count() == 0 and catalog.exceptAll(out).count() == 0
