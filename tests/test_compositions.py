"""Jobs built on the page extractions, against plain-Python versions of their rules.

The extraction jobs themselves are checked by the example tests in
`test_pages.py`; here their collected output is the input of small Python
folds and groupings that restate what the composed jobs must return.
"""

import os
from collections import Counter, defaultdict
from datetime import timezone

import pytest
from dialtone.plans import jobs
from dialtone.sources.tables import read_table

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def ctx(request, spark, data_root):
    base = os.path.join(data_root, request.param)
    pages = {r.snap_id: r.asDict() for r in read_table(spark, base, "page_snapshots").collect()}
    listings = defaultdict(list)
    for r in jobs.extract_listings(spark, base).collect():
        listings[r.snap_id].append((r.pos, r.phone, r.price))
    results = defaultdict(list)
    for r in jobs.extract_search_results(spark, base).collect():
        results[r.snap_id].append((r.pos, r.number, r.price))
    links = defaultdict(list)
    for r in jobs.extract_category_links(spark, base).collect():
        links[r.snap_id].append((r.pos, r.state, r.code, r.url))
    for d in (listings, results, links):
        for v in d.values():
            v.sort()
    nexts = {r.snap_id: r.next_url for r in jobs.extract_next_links(spark, base).collect()}
    return {"base": base, "pages": pages, "listings": listings, "results": results, "links": links, "nexts": nexts}


def nonempty(s):
    return s is not None and s != ""


def page_key(p):
    return (p["fetched_at"], p["snap_id"])


def test_annotate_listings(spark, ctx):
    want = set()
    for sid, rs in ctx["results"].items():
        p = ctx["pages"][sid]
        meta = p["meta"] or {}
        for pos, number, price in rs:
            want.add((sid, pos, number, price, p["url"], p["page_no"],
                      meta.get("state"), meta.get("npa"), meta.get("country"), meta.get("type")))
    got = {tuple(r) for r in jobs.annotate_listings(spark, ctx["base"]).collect()}
    assert got == want


def test_sample_listings_per_page(spark, ctx):
    want = {(sid, pos, ph, pr) for sid, rs in ctx["listings"].items() for pos, ph, pr in rs if pos < 3}
    got = {tuple(r) for r in jobs.sample_listings_per_page(spark, ctx["base"]).collect()}
    assert got == want


def test_summarize_seed_yield(spark, ctx):
    agg = defaultdict(lambda: [0, 0, 0])
    for sid, p in ctx["pages"].items():
        if p["source"] == "tn_search" and nonempty(p["url"]):
            n = len(ctx["results"].get(sid, []))
            a = agg[p["url"]]
            a[0] += 1
            a[1] += n
            a[2] += n == 0
    want = {(u, *v) for u, v in agg.items()}
    got = {tuple(r) for r in jobs.summarize_seed_yield(spark, ctx["base"]).collect()}
    assert got == want


def test_apply_listing_budget(spark, ctx):
    seeds = defaultdict(list)
    for sid, p in ctx["pages"].items():
        if p["source"] == "tn_search" and p["url"] and "type=local" in p["url"]:
            seeds[p["url"]].append((p["page_no"], p["fetched_at"], sid))
    want = set()
    for url, ps in seeds.items():
        total = 0
        for page_no, _t, sid in sorted(ps, key=lambda x: (x[0] is not None, x[0], x[1], x[2])):
            if total >= 30:
                break
            n = len(ctx["results"].get(sid, []))
            total += n
            want.add((sid, url, n, total))
    got = {tuple(r) for r in jobs.apply_listing_budget(spark, ctx["base"]).collect()}
    assert got == want


def test_quarantine_empty_pages(spark, ctx):
    groups = defaultdict(list)
    for sid, p in ctx["pages"].items():
        if not (nonempty(p["url"]) and nonempty(p["html"])):
            continue
        if p["source"] == "cat_market":
            n = len(ctx["listings"].get(sid, []))
        elif p["source"] == "tn_search":
            n = len(ctx["results"].get(sid, []))
        else:
            continue
        if n == 0:
            groups[(p["source"], p["url"])].append(p)
    want = set()
    for (source, url), ps in groups.items():
        top = max(ps, key=page_key)
        want.add((source, url, top["html"], "no_numbers_extracted", min(x["fetched_at"] for x in ps), top["fetched_at"]))
    got = {tuple(r) for r in jobs.quarantine_empty_pages(spark, ctx["base"]).collect()}
    assert got == want


def _first_links(ctx, only=None):
    """First link per (state, code) over pages in (snap_id, pos) order, with its order key."""
    first = {}
    for sid in sorted(ctx["links"]):
        if only is not None and sid != only:
            continue
        for pos, state, code, url in ctx["links"][sid]:
            first.setdefault((state, code), (sid, pos, url))
    return first


def _region_index(first):
    per_state = defaultdict(list)
    for (state, code), (_sid, _pos, url) in first.items():
        per_state[state].append((int(code), code, url))
    return {state: [(c, u) for _, c, u in sorted(v)] for state, v in per_state.items()}


def _index_rows(df):
    return {r.state: ([(x.code, x.url) for x in r.area_codes], r.total_area_codes) for r in df.collect()}


def test_build_region_index(spark, ctx):
    idx = _region_index(_first_links(ctx))
    assert _index_rows(jobs.build_region_index(spark, ctx["base"])) == {s: (v, len(v)) for s, v in idx.items()}


def test_build_area_code_index(spark, ctx):
    best = {}
    for (state, code), (sid, pos, url) in _first_links(ctx).items():
        if code not in best or (sid, pos) > best[code][0]:
            best[code] = ((sid, pos), state, url)
    want = {(code, state, url) for code, (_k, state, url) in best.items()}
    assert {tuple(r) for r in jobs.build_area_code_index(spark, ctx["base"]).collect()} == want


def test_summarize_index(spark, ctx):
    want = {(sid, ctx["pages"][sid]["url"], len({l[1] for l in ls}), len({l[2] for l in ls}))
            for sid, ls in ctx["links"].items() if ls}
    assert {tuple(r) for r in jobs.summarize_index(spark, ctx["base"]).collect()} == want


def _archive(ctx):
    """Newest category page per url (non-empty url and html)."""
    arch = {}
    for p in ctx["pages"].values():
        if p["source"] == "cat_market" and nonempty(p["url"]) and nonempty(p["html"]):
            if p["url"] not in arch or page_key(p) > page_key(arch[p["url"]]):
                arch[p["url"]] = p
    return arch


def _chains(ctx):
    arch = _archive(ctx)
    out = {}
    for url in arch:
        if "?page=" in url or "&page=" in url:
            continue
        chain, cur = [url], url
        while True:
            nxt = ctx["nexts"].get(arch[cur]["snap_id"])
            if nxt is None or nxt in chain or nxt not in arch:
                break
            chain.append(nxt)
            cur = nxt
        out[url] = chain
    return arch, out


def test_walk_page_chains(spark, ctx):
    _arch, chains = _chains(ctx)
    want = {(s, i + 1, u) for s, chain in chains.items() for i, u in enumerate(chain)}
    assert {tuple(r) for r in jobs.walk_page_chains(spark, ctx["base"]).collect()} == want


def test_distinct_listings(spark, ctx):
    arch, chains = _chains(ctx)
    want = set()
    for s, chain in chains.items():
        for u in chain:
            for _pos, ph, pr in ctx["listings"].get(arch[u]["snap_id"], []):
                want.add((s, ph, pr))
    got = [tuple(r) for r in jobs.distinct_listings(spark, ctx["base"]).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def _fold(start, observations, replace_on_change=True):
    """Apply observations in order to a store keyed by phone."""
    store = dict(start)
    for phone, row in observations:
        if not replace_on_change or phone not in store or store[phone]["price"] != row["price"]:
            store[phone] = row
    return store


def _page_obs(ctx, pages, rows_of, make):
    out = []
    for p in sorted(pages, key=page_key):
        for pos, a, b in rows_of.get(p["snap_id"], []):
            out.append(make(p, a, b))
    return out


def _ts(t):
    return None if t is None else t.astimezone(timezone.utc).replace(tzinfo=None)


def test_category_crawl(spark, ctx):
    start = {r.phone: r.asDict() for r in jobs.merge_replace_on_price_change(spark, ctx["base"]).collect()}
    start = {k: {"price": v["price"], "source_url": v["source_url"], "crawled_at": v["crawled_at"]} for k, v in start.items()}
    pages = [p for p in ctx["pages"].values() if p["source"] == "cat_market"]
    obs = _page_obs(ctx, pages, ctx["listings"],
                    lambda p, ph, pr: (ph, {"price": pr, "source_url": p["url"], "crawled_at": p["fetched_at"]}))
    store = _fold(start, obs)
    want = {(k, v["price"], v["source_url"], _ts(v["crawled_at"])) for k, v in store.items()}
    got = {(r.phone, r.price, r.source_url, _ts(r.crawled_at)) for r in jobs.category_crawl(spark, ctx["base"]).collect()}
    assert got == want


def test_local_search_crawl(spark, ctx):
    start = {r.phone: {"price": r.price, "source_url": r.source_url, "source": r.source, "crawled_at": r.crawled_at}
             for r in jobs.merge_last_write(spark, ctx["base"]).collect()}
    pages = [p for p in ctx["pages"].values() if p["source"] == "tn_search" and p["url"] and "type=local" in p["url"]]
    obs = [o for o in _page_obs(ctx, pages, ctx["results"], lambda p, num, pr: (
        num, {"price": pr, "source_url": p["url"], "source": "tn_search", "crawled_at": p["fetched_at"]})) if o[0]]
    store = _fold(start, obs, replace_on_change=False)
    want = {(k, v["price"], v["source_url"], v["source"], _ts(v["crawled_at"])) for k, v in store.items()}
    got = {(r.phone, r.price, r.source_url, r.source, _ts(r.crawled_at))
           for r in jobs.local_search_crawl(spark, ctx["base"]).collect()}
    assert got == want


@pytest.mark.parametrize("feed", ["tollfree", "global"])
def test_patched_feed_crawl(spark, ctx, feed):
    cols = ["price", "source_url", "type", "npa", "country", "page", "crawled_at"]
    start = {r.phone: {c: r[c] for c in cols} for r in jobs.merge_patch_on_price_change(spark, ctx["base"]).collect()
             if (r.type or "").lower() == feed}
    pages = [p for p in ctx["pages"].values() if p["source"] == "tn_search" and (p["meta"] or {}).get("type") == feed]

    def make(p, num, pr):
        meta = p["meta"] or {}
        return (num, {"price": pr, "source_url": p["url"], "type": feed,
                      "npa": meta.get("npa") if feed == "tollfree" else None,
                      "country": meta.get("country") if feed == "global" else None,
                      "page": p["page_no"], "crawled_at": p["fetched_at"]})

    obs = [o for o in _page_obs(ctx, pages, ctx["results"], make) if o[0]]
    store = _fold(start, obs)
    want = {(k, *[_ts(v[c]) if c == "crawled_at" else v[c] for c in cols]) for k, v in store.items()}
    fn = jobs.tollfree_search_crawl if feed == "tollfree" else jobs.global_search_crawl
    got = {(r.phone, *[_ts(r[c]) if c == "crawled_at" else r[c] for c in cols]) for r in fn(spark, ctx["base"]).collect()}
    assert got == want


def test_legacy_search_crawl(spark, ctx):
    cols = ["price", "state", "npa", "page", "source_url", "created_at", "updated_at"]
    start = {r.number: {c: r[c] for c in cols} for r in read_table(spark, ctx["base"], "legacy_numbers").collect()}
    pages = [p for p in ctx["pages"].values() if p["source"] == "tn_search" and p["url"] and "type=local" in p["url"]]
    store = dict(start)
    for p in sorted(pages, key=page_key):
        meta = p["meta"] or {}
        for _pos, num, pr in ctx["results"].get(p["snap_id"], []):
            if not num:
                continue
            new = {"price": pr, "state": meta.get("state"), "npa": meta.get("npa"), "page": p["page_no"],
                   "source_url": p["url"], "updated_at": p["fetched_at"]}
            if num not in store:
                store[num] = {**new, "created_at": p["fetched_at"]}
            elif store[num]["price"] != pr:
                store[num] = {**new, "created_at": store[num]["created_at"]}
    want = {(k, *[_ts(v[c]) if c.endswith("_at") else v[c] for c in cols]) for k, v in store.items()}
    got = {(r.number, *[_ts(r[c]) if c.endswith("_at") else r[c] for c in cols])
           for r in jobs.legacy_search_crawl(spark, ctx["base"]).collect()}
    assert got == want


def test_extracted_rows_are_numbered_from_zero(ctx):
    # listings and results number their kept rows; category links keep their place among all
    # gathered links, so links that fail the path rule leave gaps
    for d in (ctx["listings"], ctx["results"]):
        for rs in d.values():
            assert [r[0] for r in rs] == list(range(len(rs)))
    for rs in ctx["links"].values():
        assert len({r[0] for r in rs}) == len(rs)
    assert Counter(len(rs) for rs in ctx["listings"].values())


def test_frontier_coverage(spark, ctx):
    urls = {r.url for r in jobs.due_frontier(spark, ctx["base"]).collect() if r.task == "category_crawl"}
    arch = _archive(ctx)
    last = {}
    for r in read_table(spark, ctx["base"], "crawl_log").collect():
        if r.task == "category_crawl":
            last[r.crawl_key] = max(last.get(r.crawl_key, r.last_crawled), r.last_crawled)
    want = set()
    for u in urls:
        p = arch.get(u)
        n = len(ctx["listings"].get(p["snap_id"], [])) if p else None
        want.add((u, p is not None, _ts(p["fetched_at"]) if p else None, n, _ts(last.get(u))))
    got = {(r.url, r.archived, _ts(r.fetched_at), r.listings, _ts(r.last_crawled))
           for r in jobs.frontier_coverage(spark, ctx["base"]).collect()}
    assert got == want
