"""Column expressions on small hand-made rows, odd ones included."""

from decimal import Decimal

from pyspark.sql import functions as F

from dialtone.functions.phones import canonical_phone, split_global_phone, split_phone
from dialtone.functions.prices import parse_price
from dialtone.functions.urls import canonical_crawl_url, form_encode, query_param, state_from_url


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_parse_prices(spark):
    cases = {
        "$1,234": Decimal("1234.00"), "399.995": Decimal("399.99"), "$9.9/mo": Decimal("9.90"),
        "$1.2.3": Decimal("1.23"), "1.234,56": Decimal("1.23"), "$10 - $20": Decimal("1020.00"),
        "-$5": Decimal("5.00"), "$.5": Decimal("0.50"), "Call.": None, "Contact us": None,
        "100000000000000": None, "": None, ".": None, None: None, "12,34 €": Decimal("1234.00"),
    }
    got = one_col(spark, list(cases), parse_price)
    assert got == list(cases.values())


def test_canonical_phone(spark):
    cases = {
        "305.555.0101": "(305) 555-0101", "+1 305-555-0101": "(305) 555-0101", "+44 2079460123": "+44 2079460123",
        "(305) 555-CARS": "(305) 555-CARS", "  13055550101 ": "(305) 555-0101", " 555\t": "555",
    }
    got = one_col(spark, list(cases), canonical_phone)
    assert got == list(cases.values())
    # idempotent
    assert one_col(spark, got, canonical_phone) == got


def test_split_phone(spark):
    df = spark.createDataFrame([(v,) for v in ["+1 305-555-0101", "13055550101", "+44 2079460123", "(305) 555-CARS", "none"]], "x string")
    rows = [tuple(r) for r in df.select(*split_phone(F.col("x"))).collect()]
    assert rows == [("1", "305", "5550101"), ("1", "305", "5550101"), ("44", "207", "9460123"), ("1", "", ""), ("", "", "")]


def test_split_global_phone(spark):
    df = spark.createDataFrame([(v,) for v in ["+44 2079460123", "+442079460123", "+44 2079460-CAR", "ab 12", "abc 1234"]], "x string")
    rows = [tuple(r) for r in df.select(*split_global_phone(F.col("x"))).collect()]
    assert rows == [("44", "2079460123"), ("442", "079460123"), ("44", "2079460-CAR"), ("", "ab 12"), ("123", "1234")]


def test_canonical_crawl_url(spark):
    cases = {
        "https://x.example/categories/A/1?sort=price&x=1&x=2#top": "https://x.example/categories/A/1?sort=newest&x=2&sortcode=#top",
        "https://x.example/categories/New%20York/212": "https://x.example/categories/New%20York/212?sort=newest&sortcode=",
        "https://x.example/c?sortcode=&a=b+c&page=2": "https://x.example/c?sortcode=&a=b+c&page=2&sort=newest",
    }
    got = one_col(spark, list(cases), canonical_crawl_url)
    assert got == list(cases.values())
    assert one_col(spark, got, canonical_crawl_url) == got


def test_query_param_and_state(spark):
    url = "https://s.example/search?type=&type=Global&country=U%20K&state=ny"
    assert one_col(spark, [url], lambda c: query_param(c, "type")) == ["Global"]
    assert one_col(spark, [url], lambda c: query_param(c, "country")) == ["U K"]
    assert one_col(spark, [url], lambda c: query_param(c, "npa")) == [None]
    assert one_col(spark, ["https://c.example/categories/New%20York/212", url, ""], state_from_url) == ["New%20York", "ny", ""]


def test_form_encode(spark):
    assert one_col(spark, ["a b+*~", "Café+1", "price+"], form_encode) == ["a+b%2B%2A~", "Caf%C3%A9%2B1", "price%2B"]


def test_decode_state_option(spark):
    from datetime import datetime, timezone

    from dialtone.operators.normalize import normalize_listings
    from dialtone.sources.tables import LISTINGS

    # made-up listing rows: a category URL with an encoded state and no region column
    url = "https://c.example/categories/New%20York/212"
    rows = [(1, "212-555-0100", "$5", url, "cat_market", None, None, None, None, None, 1, None, None, None, None)]
    df = spark.createDataFrame(rows, LISTINGS)
    states = spark.createDataFrame([("NY", "New York")], "state_code string, state_name string")
    as_of = datetime(2027, 1, 1, tzinfo=timezone.utc)
    kept = normalize_listings(df, states, as_of).select("state_code").first()[0]
    decoded = normalize_listings(df, states, as_of, decode_state=True).select("state_code", "area_code").first()
    assert kept == "" and tuple(decoded) == ("NY", "212")
