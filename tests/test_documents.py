"""Lookup-document and frontier jobs against plain-Python versions of their rules.

The Python versions below are written from the rules, with the standard
library's JSON and URL functions, and run on the collected (small) tables.
"""

import json
import os
from collections import Counter
from datetime import datetime, timedelta, timezone
from urllib.parse import parse_qsl, quote_plus, urljoin

import pytest

from dialtone.plans import jobs
from dialtone.sources.tables import read_table

AS_OF = datetime(2027, 1, 1, tzinfo=timezone.utc)
SEARCH = "https://tn-search.example/search"
TAIL = "&moreResults=true&sort=price%2B&limit=24"
FOLDERS = ["sf0.01", "odd"]


def utc(t):
    return t if t.tzinfo else t.replace(tzinfo=timezone.utc)


def rows(spark, base, name):
    return [r.asDict() for r in read_table(spark, base, name).collect()]


def canonical(url: str) -> str:
    head, _, frag = url.partition("#")
    prefix, _, query = head.partition("?")
    params: dict = {}
    for k, v in parse_qsl(query, keep_blank_values=True):
        params[k] = v  # a repeated key keeps its first place and takes its last value
    params["sort"] = "newest"
    params.setdefault("sortcode", "")
    q = "&".join(f"{quote_plus(k)}={quote_plus(v)}" for k, v in params.items())
    return prefix + "?" + q + (("#" + frag) if frag else "")


def newest(snaps, dataset, valid_only=False):
    cand = [s for s in snaps if s["dataset"] == dataset and (not valid_only or _loads(s["body"]) is not None)]
    return max(cand, key=lambda s: (utc(s["taken_at"]), s["snapshot_id"]), default=None)


def _loads(body):
    try:
        return json.loads(body)
    except (TypeError, ValueError):
        return None


def _text(v):
    if isinstance(v, bool) or v is None or isinstance(v, (list, dict)):
        return None if not isinstance(v, bool) else str(v).lower()
    return str(v)


def seed_items(body):
    doc = _loads(body)
    if doc is None:
        return None
    if isinstance(doc, dict) and "combinations" in doc:
        items = doc["combinations"] if isinstance(doc["combinations"], list) else []
    elif isinstance(doc, dict):
        items = []
        for k, v in doc.items():
            if k == "data":
                continue
            for npa in (v if isinstance(v, list) else [v]):
                items.append([k, npa])
    elif isinstance(doc, list):
        items = doc
    else:
        items = []
    out = []
    for it in items:
        if isinstance(it, dict):
            st = _text(it.get("state")) or _text(it.get("stateCode"))
            npa = _text(it.get("npa")) or _text(it.get("areaCode"))
        elif isinstance(it, list) and len(it) == 2:
            st, npa = _text(it[0]), _text(it[1])
        else:
            continue
        if st and npa and len(npa) == 3:
            out.append((st.upper(), npa))
    return out


def payload_pairs(body):
    doc = _loads(body)
    if not isinstance(doc, dict) or not isinstance(doc.get("data"), list):
        return set()
    out = set()
    for it in doc["data"]:
        if isinstance(it, dict):
            st, npa = _text(it.get("state")), _text(it.get("npa"))
            if st and npa and len(npa) == 3:
                out.add((st.upper(), npa))
    return out


def flattened(body):
    doc = json.loads(body)
    out = []
    for state, info in doc["regions"].items():
        for pos, e in enumerate(info.get("area_codes") or []):
            code, url = _text(e.get("code")), e.get("url")
            if code and url:
                out.append((state, pos, code, canonical(url)))
    return out


@pytest.fixture(scope="module", params=FOLDERS)
def base(request, data_root):
    return os.path.join(data_root, request.param)


def test_canonicalize_frontier_urls(spark, base):
    keys = {r["crawl_key"] for r in rows(spark, base, "crawl_log") if r["task"] == "category_crawl"}
    got = {(r.url, r.canonical_url) for r in jobs.canonicalize_frontier_urls(spark, base).collect()}
    assert got == {(k, canonical(k)) for k in keys}


def test_flatten_region_index(spark, base):
    want = Counter()
    for s in rows(spark, base, "lookup_snapshots"):
        if s["dataset"] == "region_index":
            want.update((s["snapshot_id"], *t) for t in flattened(s["body"]))
    got = Counter(tuple(r) for r in jobs.flatten_region_index(spark, base).collect())
    assert got == want


def test_limit_crawl_scope(spark, base):
    snap = newest(rows(spark, base, "lookup_snapshots"), "region_index")
    want = [(i + 1, st, code, url) for i, (st, _pos, code, url) in enumerate(flattened(snap["body"])[:50])]
    got = sorted(tuple(r) for r in jobs.limit_crawl_scope(spark, base).collect())
    assert got == want


def test_ingest_seed_json(spark, base):
    want = Counter()
    for s in rows(spark, base, "lookup_snapshots"):
        if s["dataset"] == "npa_list":
            want.update((s["snapshot_id"], st, npa) for st, npa in (seed_items(s["body"]) or []))
    got = Counter(tuple(r) for r in jobs.ingest_seed_json(spark, base).collect())
    assert got == want


def test_build_search_frontier(spark, base):
    snap = newest(rows(spark, base, "lookup_snapshots"), "npa_list")
    want = Counter(
        ("local", st, npa, None, f"{SEARCH}?type=local&state={st}&npa={npa}{TAIL}")
        for st, npa in (seed_items(snap["body"]) or [])
    )
    want.update(("tollfree", None, p, None, f"{SEARCH}?type=tollfree&npa={p}{TAIL}")
                for p in ["800", "888", "877", "866", "855", "844", "833"])
    want.update([("global", None, None, "UK", f"{SEARCH}?type=global&country=UK{TAIL}")])
    got = Counter(tuple(r) for r in jobs.build_search_frontier(spark, base).collect())
    assert got == want


def test_seed_refresh(spark, base):
    snaps = rows(spark, base, "lookup_snapshots")
    seeds = newest(snaps, "npa_list")
    age = AS_OF - utc(seeds["taken_at"])
    items = seed_items(seeds["body"])
    if age <= timedelta(days=7) and items:
        want = Counter((st, npa, "cache") for st, npa in items)
    else:
        payload = newest(snaps, "npa_payload")
        want = Counter((st, npa, "payload") for st, npa in payload_pairs(payload["body"]))
    got = Counter(tuple(r) for r in jobs.seed_refresh(spark, base).collect())
    assert got == want


def test_due_frontier(spark, base):
    snaps = rows(spark, base, "lookup_snapshots")
    index = newest(snaps, "region_index")
    frontier = {("category_crawl", url) for _s, _p, _c, url in flattened(index["body"])}
    seeds = newest(snaps, "npa_list")
    frontier |= {("local_search", f"{SEARCH}?type=local&state={st}&npa={npa}{TAIL}")
                 for st, npa in (seed_items(seeds["body"]) or [])}
    last: dict = {}
    for r in rows(spark, base, "crawl_log"):
        k = (r["task"], r["crawl_key"])
        t = utc(r["last_crawled"])
        last[k] = max(last.get(k, t), t)
    want = set()
    for task, url in frontier:
        lc = last.get((task, url))
        want.add((task, url, lc, lc is None or lc < AS_OF - timedelta(hours=24)))
    got = {(r.task, r.url, utc(r.last_crawled) if r.last_crawled else None, r.due)
           for r in jobs.due_frontier(spark, base).collect()}
    assert got == want


def test_export_json_snapshot(spark, base):
    snaps = rows(spark, base, "lookup_snapshots")
    want = {}
    for ds in {s["dataset"] for s in snaps}:
        s = newest(snaps, ds, valid_only=True)
        if s is not None:
            stamp = utc(s["taken_at"]).strftime("%Y%m%d_%H%M%S")
            want[ds] = (s["snapshot_id"], f"{ds}_{stamp}.json", f"{ds}_latest.json", json.loads(s["body"]))
    got = {r.dataset: (r.snapshot_id, r.file_name, r.latest_name, json.loads(r.body))
           for r in jobs.export_json_snapshot(spark, base).collect()}
    assert got == want


def test_build_keyword_frontier(spark, base):
    dim = rows(spark, base, "state_dim")
    by_code = {d["state_code"].upper(): d["state_code"] for d in dim}
    by_name = {" ".join(d["state_name"].lower().split()): d["state_code"] for d in dim}
    states = {r["state"] for r in rows(spark, base, "legacy_numbers") if r["state"] is not None}
    want = set()
    for kw in ["car", "pizza shop", "Café+1"]:
        for s in states:
            t = s.strip()
            code = by_code.get(t.upper()) or by_name.get(" ".join(t.lower().split())) or "" if t else ""
            url = None
            if code:
                q = [("type", "local"), ("search", kw), ("state", code), ("moreResults", "true"),
                     ("sort", "price+"), ("limit", "24")]
                url = f"{SEARCH}?" + "&".join(f"{k}={quote_plus(v)}" for k, v in q)
            want.add((kw, s, code, bool(code), url))
    got = {tuple(r) for r in jobs.build_keyword_frontier(spark, base).collect()}
    assert got == want


def test_urljoin_agrees_for_relative_links():
    # the page scanner resolves links with the standard library, as the rules ask (RFC 3986)
    assert urljoin("https://a.example/categories/X/1?page=2", "?page=3") == "https://a.example/categories/X/1?page=3"


def pairs_of(snapshot):
    """The (state, area code) pairs of one document, by the rules of its dataset."""
    body = _loads(snapshot["body"])
    if snapshot["dataset"] == "region_index":
        regions = (body or {}).get("regions") or {}
        return {(state, e["code"]) for state, r in regions.items() for e in r["area_codes"] if e.get("code") and e.get("url")}
    if snapshot["dataset"] == "npa_payload":
        items = [(x.get("state"), x.get("npa")) for x in (body or {}).get("data") or [] if isinstance(x, dict)]
    elif isinstance(body, dict) and "combinations" in body:
        items = [_pair(x) for x in body["combinations"] or []]
    elif isinstance(body, dict):
        items = [(k, n) for k, v in body.items() if k != "data" for n in (v if isinstance(v, list) else [v])]
    else:
        items = [_pair(x) for x in body or []]
    texts = [(_text(a), _text(b)) for a, b in items]
    return {(a.upper(), b) for a, b in texts if a and b and len(b) == 3}


def _pair(item):
    if isinstance(item, dict):
        return item.get("state") or item.get("stateCode"), item.get("npa") or item.get("areaCode")
    return tuple(item) if isinstance(item, list) and len(item) == 2 else (None, None)


def audited(snapshots):
    out, last = set(), {}
    for s in sorted(snapshots, key=lambda s: (utc(s["taken_at"]), s["snapshot_id"])):
        pairs, (previous, old) = pairs_of(s), last.get(s["dataset"], (None, None))
        change = (None, None) if previous is None else (len(pairs - old), len(old - pairs))
        out.add((s["snapshot_id"], s["dataset"], _loads(s["body"]) is not None, len(pairs), previous, *change))
        if pairs:
            last[s["dataset"]] = s["snapshot_id"], pairs
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_audit_of_snapshots(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    assert {tuple(r) for r in jobs.audit_lookup_snapshots(spark, base).collect()} == audited(rows(spark, base, "lookup_snapshots"))
