"""Extraction from small hand-written pages (made up for the tests), malformed markup included."""

import gc
from datetime import datetime

import pytest

from dialtone.operators import extract as X
from dialtone.operators.markup import parse
from dialtone.operators.extract import extract_category_links
from dialtone.sources.tables import PAGES

CARDS = """<html><body>
<aside><h3>New Numbers</h3><ul class="ProductList"><li><div class="ProductImage">
<div class="ProductDetails"><a>(999) 111-2222</a></div><div class="ProductPriceRating"><em>$5</em></div></div></li></ul></aside>
<ul class="ProductList">
<li><div class="ProductImage"><div class="ProductDetails"><a>305.200.0001</a></div>
  <div class="ProductPriceRating"><em>$1,234.50</em></div></div></li>
<li><div class="ProductImage"><div class="ProductDetails"><a>305.200.0002</a></div>
  <div class="ProductPriceRating"><em>SOLD</em></div></div></li>
<li><div class="ProductImage"><div class="ProductDetails"><a>+1 305 200 0003</a></div>
  <div class="ProductPriceRating"><em>Call</em></div></div></li>
<li><div class="ProductImage"><div class="ProductDetails"><a>305.200.0001</a></div>
  <div class="ProductPriceRating"><em>$1,234.50</em></div></div></li>
</ul></body></html>"""

BLOCKS = """<html><head><script>var t='</p>'; var s='305-555-9999 $1';</script></head><body>
<div class="row"><p>781.200.0001 $40</div>
<div class="row"><p>508.200.0000 Call.</div>
<div class="row"><p>773.200.0001 Reserved</div>
<div class="row"><p>+1 575-200-0001 $1234</div>
</body></html>"""

ONLY_SOLD = "<div>305-555-0101 $99 SOLD</div>"


def pages_df(spark, rows):
    full = [(i, src, url, html, 1, {}, datetime(2026, 12, 1), datetime(2026, 12, 1), None) for i, (src, url, html) in enumerate(rows)]
    return spark.createDataFrame(full, PAGES)


def test_listing_tiers(spark):
    df = pages_df(spark, [
        ("cat_market", "https://c.example/categories/Florida/305", CARDS),
        ("cat_market", "https://c.example/categories/Florida/305?page=2", BLOCKS),
        ("cat_market", "https://c.example/categories/Florida/305?page=3", ONLY_SOLD),
        ("cat_market", "https://c.example/categories/Florida/305?page=4", ""),
        ("cat_market", "https://c.example/categories/Florida/305?page=5", None),
    ])
    got = sorted(tuple(r) for r in X.extract_listings(df).collect())
    assert got == [
        (0, 0, "(305) 200-0001", "$1,234.50", 1),
        (1, 0, "(781) 200-0001", "$40", 2),
        (1, 1, "(575) 200-0001", "$123", 2),
        (2, 0, "(305) 555-0101", "$99", 3),
    ]
    cards = sorted(tuple(r) for r in X.extract_product_cards(df).collect())
    # without promo stripping the promotional card counts; 'Call' is not reserved at card level
    assert cards == [
        (0, 0, "(999) 111-2222", "$5"),
        (0, 1, "(305) 200-0001", "$1,234.50"),
        (0, 2, "(305) 200-0003", "Call"),
    ]


def test_category_links(spark):
    html = """<aside><a href="/categories/New%20York/212">NY</a><a href="/categories/Texas/abc">x</a></aside>
    <div class="sidebar"><aside><a href="https://c.example/categories/Ohio/216?x=1">OH</a></aside></div>
    <a href="/categories/Utah/801">ignored when the sidebar gives links</a>"""
    page = spark.createDataFrame([(1, "cat_market", "https://c.example/", html)], "snap_id long, source string, url string, html string")
    got = sorted(tuple(r)[1:] for r in extract_category_links(page).collect())
    assert got == [
        (0, "New York", "212", "https://c.example/categories/New%20York/212"),
        (2, "Ohio", "216", "https://c.example/categories/Ohio/216?x=1"),
        (3, "Ohio", "216", "https://c.example/categories/Ohio/216?x=1"),
    ]


def test_unclosed_and_deep_markup():
    html = "<ul>" + "<li><div>" * 3000 + "305 200 0001 $5"
    doc = parse(html)
    assert doc.text(doc.root) == "305 200 0001 $5"
    assert len(doc.elements) > 3000


def test_strip_promo_sections(spark):
    # made-up page: one promotional aside, one promo marked only in a comment, one real listing
    html = """<body><aside><h3>NEW   numbers</h3><p>999-111-2222 $5</p></aside>
    <div class="promo"><!-- new numbers block --><p>888-111-2222 $6</p></div>
    <script>var s = "no new numbersx here";</script>
    <ul><li>305-200-0001 $40</li></ul></body>"""
    df = pages_df(spark, [("cat_market", "https://c.example/categories/Florida/305", html)])
    (row,) = X.strip_promo_sections(df).collect()
    assert row.removed_sections == 2
    assert "999-111-2222" not in row.remaining_text and "888-111-2222" not in row.remaining_text
    assert "305-200-0001 $40" in row.remaining_text
    (listing,) = X.extract_listings(df).collect()
    assert (listing.phone, listing.price, listing.tier) == ("(305) 200-0001", "$40", 2)


def test_unusual_markup_never_ends_a_page():
    rows = "<div>305-555-0101 $1</div>{}<div>305-555-0102 $2</div>"
    for odd in ("<![x[ y ]]>", "<![CDATA[ x ]]>", "<!x>", "<!>", "<!-->", "<?php x ?>", "<", "< 5", "</>", "<![if IE]>x<![endif]>", "<!DOCTYPE [<!x>]>"):
        doc = parse(rows.format(odd))
        text = doc.text(doc.root)
        assert "305-555-0101" in text and "305-555-0102" in text, odd


def test_plain_tags_are_read_without_the_lenient_parser(monkeypatch):
    from html.parser import HTMLParser

    html = '<div class="a" id="b"><p>1 &lt; 2<p>x<br></div><my-tag>y</my-tag>'
    tree = lambda h: [(e.tag, e.attrs, e.es, e.ee, e.ts, e.te) for e in parse(h).elements]
    texts = lambda h: [t.data for t in parse(h).texts]
    lenient = html.replace('"', "'").replace("<my-tag>", "<my-tag >").replace("<br>", "<br >").replace("<p>", "<P>")
    assert tree(html) == tree(lenient) and texts(html) == texts(lenient) == ["1 < 2", "x", "y"]

    def unexpected(self, i):
        raise AssertionError("a plain tag took the slow way")

    monkeypatch.setattr(HTMLParser, "parse_starttag", unexpected)
    monkeypatch.setattr(HTMLParser, "parse_endtag", unexpected)
    assert len(tree(html)) == 6


def test_a_page_is_freed_without_a_search_for_cycles():
    gc.collect()
    doc = parse("<!-- c --><ul><li>a<li class='b'>b</ul><script>x</script><br/>")
    assert len(doc.elements) == 6
    del doc
    assert gc.collect() == 0


def test_ranges_of_open_and_repeated_markup():
    # made-up markup: an end tag without a start, items and cells left open, an attribute given twice
    doc = parse('</b><table><tr><td id="1" id="2">a<td>b<tr><td>c</table><p>d<ul><li>e<li disabled>f')
    spans = [(e.tag, doc.text(e)) for e in doc.elements[1:]]
    assert spans == [("table", "a b c"), ("tr", "a b"), ("td", "a"), ("td", "b"), ("tr", "c"), ("td", "c"),
                     ("p", "d"), ("ul", "e f"), ("li", "e"), ("li", "f")]
    assert doc.elements[3].attrs == {"id": "1"} and doc.elements[-1].attrs == {"disabled": ""}
    doc.remove(doc.elements[2])
    assert doc.text(doc.root) == "c d e f" and [e.tag for e in doc.descendants(doc.elements[1]) if e.tag] == ["tr", "td"]


def test_columns_that_pages_carry_pass_through(spark):
    """Nulls, whole numbers beside nulls, times and text come out of the parse as they went in."""
    at = datetime(1900, 1, 1, 0, 0, 0, 123456)
    rows = [(1, "cat_market", None, None, None, 2**53 + 1, at), (2, None, "u", "<p>x</p>", "", None, None),
            (3, "cat_market", "u", "<a href='/categories/Ohio/216'>305-200-0001</a><li>305-200-0001", "é", 3, at), (3, "tn_search", "", "", None, None, at)]
    pages = spark.createDataFrame(rows, "snap_id int, source string, url string, html string, note string, size long, at timestamp").coalesce(1)
    carry = ["at", "html", "size", "source", "note", "url"]
    parsed = X.page_parts(pages, ["listing", "search", "next_url", "has_next", "links"], carry)
    assert dict(parsed.dtypes)["snap_id"] == "bigint"
    assert parsed.select(*pages.columns).collect() == pages.collect()
    found = [(r.tier, r.tier_rows, r.results, r.next_url, r.has_next, r.links and [tuple(x) for x in r.links]) for r in parsed.collect()]
    links = [(0, "Ohio", "216", "/categories/Ohio/216", False)]
    assert found == [(None,) * 6, (*(None,) * 5, []), (2, [("(305) 200-0001", "")], None, None, None, links), (None,) * 6]
