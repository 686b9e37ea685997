"""Plan checks: filters reach the scan, the state dimension is broadcast, and
per-row normalization stays JVM-side with each regular expression run once."""


from dialtone.plans import jobs


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_window_filter_reaches_the_scan(spark, sf001):
    plan = _physical(jobs.scan_recent_listings(spark, sf001))
    assert "PushedFilters: [IsNotNull(crawled_at), GreaterThanOrEqual(crawled_at" in plan


def test_sync_reads_only_needed_columns(spark, sf001):
    plan = _physical(jobs.classify_changes(spark, sf001))
    # the listing scan never reads the column that no step uses
    scans = [line for line in plan.splitlines() if "number_listings" in line and "ReadSchema" in line]
    assert scans and all("page:" not in line for line in scans)


def test_states_are_broadcast(spark, sf001):
    plan = _physical(jobs.normalize_listings(spark, sf001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_normalization_has_no_python_stage(spark, sf001):
    plan = _physical(jobs.normalize_listings(spark, sf001))
    assert "EvalPython" not in plan and "MapInPandas" not in plan


def test_each_url_parameter_is_extracted_once(spark, sf001):
    plan = _optimized(jobs.normalize_listings(spark, sf001))
    for name in ("type", "country", "npa"):
        assert plan.count(f"{name}=([^&#]+)") == 1, name


def test_a_sync_reads_only_its_window_of_the_landing_table(spark, sf001, tmp_path):
    from dialtone.sources.scans import land_listings, scan_recent_listings

    path, listings = str(tmp_path / "landing"), spark.read.parquet(f"{sf001}/number_listings.parquet")
    land_listings(listings.where("seq % 2 = 0"), path)
    land_listings(listings.where("seq % 2 = 1"), path)
    landed = spark.read.parquet(path)
    recent, expected = scan_recent_listings(landed, jobs.AS_OF), scan_recent_listings(listings, jobs.AS_OF)
    assert landed.count() == listings.count() and recent.columns == listings.columns
    assert recent.exceptAll(expected).count() == expected.exceptAll(recent).count() == 0
    assert "PartitionFilters: [isnotnull(crawl_date" in _physical(recent)
