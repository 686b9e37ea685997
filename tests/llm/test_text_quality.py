import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from dialtone.llm import bilinear_lm, imatch, main_text, mixture, robust_outliers, rule_ensemble
from dialtone.llm.common import text_session
from dialtone.llm.host_reputation import judge_urls

SCHEMA = "doc_id long, text string, lang string, source string, size string, kept string"
# made-up texts with repeats, odd white space and symbols
TEXTS = ["a b c d e f a b c d e g", "x x x x x x x x", "one\ntwo\none\n \ntwo three", None, "", "  \t ", "#a $b & c|d <e> 100% *",
         "p q r s t p q r s t p q r s t", "short", "Élan vital À la carte 漢字 word\x0bword\x0cword", "k l m n o z k l m n o"] + [
         " ".join(f"w{i * j % 97}" for i in range(30)) for j in range(1, 12)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "en", "de"][i % 3], [None, "s1", "s2", "s2"][i % 4], "extra", None) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + [rows[0][:1] + rows[0][1:]], SCHEMA)


def words(text):
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def test_quality_counts_equal_brute_force(docs):
    for r in robust_outliers.judge(docs).collect():
        text, w = TEXTS[r.doc_id] or "", words(TEXTS[r.doc_id])
        seen = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
        covered = {k for i in range(len(w) - 4) if seen[tuple(w[i:i + 5])] > 1 for k in range(i, i + 5)}
        lines = [x for x in text.split("\n") if words(x)]
        failed = len(w) < 10 or 100 * len(covered) > 20 * len(w)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (
            len(w), sum(map(len, w)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed)
        assert not (r.base_failed and r.kept)
    assert robust_outliers.keep_sound(docs).columns == docs.columns
    assert robust_outliers.judge(docs.limit(0)).count() == 0


def test_an_outlier_is_rejected_and_its_group_kept(spark):
    plain = [(i, " ".join(f"word{i * k % 89}" for k in range(60)), "en", "a") for i in range(1, 80)]
    noisy = (0, " ".join(f"w{k}&&&***" for k in range(60)), "en", "a")
    judged = {r.doc_id: r.kept for r in robust_outliers.judge(spark.createDataFrame([*plain, noisy], "doc_id long, text string, lang string, source string")).collect()}
    assert not judged.pop(0) and all(judged.values())


def test_junk_in_small_sources_is_an_outlier(spark):
    # made-up texts; junk ones are full of symbols, and alone in their source or with one or two others
    rng = np.random.default_rng(7)
    text = lambda junk: " ".join(("#$%&" if junk and k % 2 else "") + "abcdefghij"[:rng.integers(2, 9)] + str(k) for k in range(60))
    rows = [(i, text(False), "en", f"s{i % 4}") for i in range(400)]
    rows += [(1000 + i, text(i % 3 == 0), "en", f"small{i // 3}") for i in range(30)] + [(2000 + i, text(True), "en", f"one{i}") for i in range(10)]
    got = {r.doc_id: r.kept for r in robust_outliers.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert not any(got[i] for i in got if i >= 2000 or i >= 1000 and (i - 1000) % 3 == 0)
    assert np.mean([got[i] for i in got if i < 1000 or i < 2000 and (i - 1000) % 3]) > 0.98


def fingerprint_by_hand(text, known):
    """The hashes of a text's lexicon terms and of all its terms, with the xxhash library."""
    signed = lambda h: h - (h >> 63 << 64)
    hashed = lambda value, size, seed=42: xxhash.xxh64_intdigest((value % (1 << 8 * size)).to_bytes(size, "little"), seed)
    some, every = [0] * len(imatch.LEVELS), [0] * len(imatch.LEVELS)
    for word in set(words((text or "").lower())):
        term = xxhash.xxh64_intdigest(word.encode(), 42)
        for i, level in enumerate(imatch.LEVELS):
            bits = hashed(i // 6, 4, hashed(term, 8)) >> 10 * (i % 6)
            if bits % (1 << level) == 0:
                every[i] ^= hashed(term, 8)
                some[i] ^= hashed(term, 8) if signed(term) in known else 0
    return [signed(h) for h in some], [signed(h) for h in every]


def test_fingerprints_equal_those_by_hand(docs):
    held = Counter(w for r in docs.collect() for w in set(words((r.text or "").lower())))
    known = {r.term for r in imatch.lexicon(docs).collect()}
    n = docs.count()
    in_band = [w for w, k in held.items() if max(2, imatch.LEAST_SHARE * n) <= k <= max(2, imatch.MOST_SHARE * n)]
    assert known == {h - (h >> 63 << 64) for h in (xxhash.xxh64_intdigest(w.encode(), 42) for w in in_band)}
    rows = imatch.fingerprints(docs, ["text"], imatch.lexicon(docs)).collect()
    assert len(rows) == n and {r.size for r in rows} == {"extra"}
    for r in rows:
        some, every = fingerprint_by_hand(TEXTS[r.doc_id], known)
        assert r.text.some == some and (r.text.every == every if any(every) else len(r.text.every) == 1)
    by_id = {r.doc_id: r.text for r in rows}
    assert by_id[3] == by_id[4] != by_id[0]  # null and empty texts are equal
    assert imatch.fingerprints(docs.limit(0), ["text"], imatch.lexicon(docs.limit(0))).count() == 0


def test_mixture_meets_targets(spark):
    rows = [(i, " ".join("w" * (1 + i % 9)), ["a", "b", None, "c"][i % 17 % 4]) for i in range(600)] + [(900, None, "a"), (901, "x y", "d")]
    planned = mixture.mixed_words(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    size = Counter()
    for _, t, s in rows:
        size[s] += len(words(t))
    order = sorted((s for s in size if s), key=str) + [None]
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    left, target, open_ = 1.5 * sum(size.values()), {}, set(order)
    while any(left * weight[s] / sum(weight[o] for o in open_) > 2 * size[s] for s in open_):
        for s in [s for s in open_ if left * weight[s] / sum(weight[o] for o in open_) > 2 * size[s]]:
            target[s] = 2 * size[s]
        open_ -= set(target)
        left = 1.5 * sum(size.values()) - sum(target.values())
    target |= {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
    source, taken = {i: s for i, _, s in rows}, Counter()
    for r in planned:
        taken[source[r.doc_id]] += r.taken
        assert r.source_size == size[source[r.doc_id]] and abs(r.target - target[source[r.doc_id]]) < 1e-6 and r.taken <= 2 * r.size
    assert all(abs(taken[s] - target[s]) <= 2 for s in order)


def test_mixture_passes_over_documents_larger_than_the_room(spark):
    # made-up sources, each with one document larger than its target leaves room for
    rows = [(s * 10_000 + i, "w " * (9000 if i == 0 else 3), f"s{s}") for s in range(6) for i in range(3000)]
    got = mixture.mixed_words(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    taken, target = Counter(), {}
    for r in got:
        taken[r.doc_id // 10_000] += r.taken
        target[r.doc_id // 10_000] = r.target
    assert all(target[s] - 3 <= taken[s] <= target[s] for s in target), (taken, target)


def test_quotas_are_split_exactly(spark):
    quotas = {1: 70, 2: 9, 3: 0, 4: 1}
    got = mixture.split_quotas(spark.createDataFrame(list(quotas.items()), "g_source long, blocks long"), levels=3).collect()
    assert {s: sum(r.blocks for r in got if r.g_source == s) for s in quotas} == quotas
    assert {sum(r.blocks for r in got if r.shard == k) for k in range(8)} == {10}


def test_language_model_counts_and_normalisation(docs):
    got = bilinear_lm.score(docs).collect()
    train = Counter()
    for r in [r for r in got if not r.held_out]:
        train.update([*(w.encode().lower() for w in words(TEXTS[r.doc_id])), b"\n"])
    n, v = sum(train.values()), len(train)
    assert len(got) == len(TEXTS) + 1
    for r in got:
        tokens = [*(w.encode().lower() for w in words(TEXTS[r.doc_id])), b"\n"]
        base = sum(np.log10((train[t] + 0.1) / (n + 0.1 * (v + 1))) for t in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(t in train for t in tokens), n)
        assert abs(r.base_score - base) < 1e-6 and np.isfinite(r.score) and r.score < 0
    model = bilinear_lm.Model.start(np.arange(bilinear_lm.CLASSES))
    every = np.arange(bilinear_lm.CLASSES)
    before = np.tile([5, 3, 0], (len(every), 1))
    assert abs(np.exp(model.log_probabilities(before, every)).sum() - 1) < 1e-3


def test_language_model_probabilities_cost_less_than_every_score():
    rng, n = np.random.default_rng(1), 20_000
    before, word = rng.integers(0, bilinear_lm.CLASSES, (n, 3)), rng.integers(0, bilinear_lm.CLASSES, n)

    def by_every_score(model):
        out = np.empty(n, np.float32)
        for s in range(0, n, 4096):
            rows = slice(s, s + 4096)
            scores = sum(model.ahead[k][before[rows, k]] for k in range(3)) @ model.out.T + model.bias
            own = np.minimum(scores[np.arange(len(scores)), word[rows]], 60)
            out[rows] = own - np.log(np.exp(np.clip(scores, -60, 60)).sum(axis=1))
        return out

    def seconds(f, *args):
        start = time.thread_time()
        f(*args)
        return time.thread_time() - start

    for size in (1, 8, 40):  # the last has vectors as large as training lets them grow
        model = bilinear_lm.Model.start(np.arange(bilinear_lm.CLASSES))
        for a in (model.ahead, model.out):
            np.clip(a * size, -bilinear_lm.LARGEST, bilinear_lm.LARGEST, out=a)
        assert np.allclose(model.log_probabilities(before, word), by_every_score(model), atol=1e-3)
        if size == 1:
            fast, slow = (min(seconds(f, *args) for _ in range(5)) for f, args in (
                (model.log_probabilities, (before, word)), (by_every_score, (model,))))
            assert fast < 0.6 * slow


def test_rules_learn_what_labels_mark(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    rules = rule_ensemble.learn(docs, labels.where("doc_id % 4 <> 2"))
    held = rule_ensemble.score(docs, rules).select("row.doc_id", "predicted").join(labels.where("doc_id % 4 = 2 and quality is not null"), "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in held]) > 0.95
    assert 0 < len(rules.weighed) < 200
    assert rule_ensemble.fit(np.zeros((0, 8)), np.zeros(0)).weighed == []


def test_all_documents_are_kept_without_labels(spark, docs, tmp_path):
    for name, rows in (("none", []), ("others", [(10_000, 1), (10_001, 0), (1, None)])):
        spark.createDataFrame(rows, "doc_id long, quality int").write.parquet(f"{tmp_path}/{name}/labels.parquet")
        assert corpus_pipeline.classify(spark, docs, f"{tmp_path}/{name}").count() == docs.count()


def test_url_rules_and_reputation(spark):
    rules = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "bad.org", "/x/")]
    urls = ["http://A.Example.NET/en/1?q", "https://example.net/fr/", "http://net", "x", None, "http://bad.org/x/1#f", "http://notbad.org/x/1", "http://spam.org/1"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)] + [(100 + i, "http://spam.org/" + str(i)) for i in range(40)]
                                  + [(200 + i, f"http://h{i % 9}.org/") for i in range(90)], "page_id long, url string")
    outcomes = spark.createDataFrame([(100 + i, 0) for i in range(40)] + [(200 + i, 1) for i in range(90)], "page_id long, good int")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, outcomes, rules).collect()}
    assert [got[i] for i in range(8)] == [
        ("a.example.net", "/en/1", "example.net/en/", "allow"), ("example.net", "/fr/", "net/", "block"), ("net", "", None, "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("bad.org", "/x/1", "bad.org/x/", "block"), ("notbad.org", "/x/1", None, "allow"),
        ("spam.org", "/1", None, "block")]
    assert judge_urls(pages, outcomes.limit(0), rules).count() == pages.count()


PAGE = """<title>T</title><nav><a href=/>Home</a></nav><div id="cookie-notice">We use cookies.</div><aside>Side</aside>
<article><h1>A &amp; B</h1><p>First  line<br>goes on.<p>Yes.<script>var a="</p>";</script></p><form>Name <input></form>
<section class="comments"><p>Great post, thanks a lot for it all!</p></section></article><footer>&copy; 1</footer>"""


def test_main_text_leaves_out_the_rest():
    assert main_text.extract(PAGE) == "A & B\nFirst line goes on.\nYes."
    for odd in ("", "<", "<!--", "<p", "<script>", "</p>" * 50, "<div>" * 3000 + "x", "<a title='it's'>x</a>"):
        assert isinstance(main_text.extract(odd), str)


def test_main_text_inside_a_marked_body_or_a_form_around_the_page():
    article = "A & B\nFirst line goes on.\nYes."
    assert main_text.extract(f'<html class="no-sidebar"><body class="no-sidebar" id="menu">{PAGE}</body></html>') == article
    assert main_text.extract(f'<body><form id="page" method="post">{PAGE.replace("<form>Name <input></form>", "")}</form></body>') == article
    plain = "<p>" + "This page has no article tag, but whole sentences. " * 6 + "</p>"
    assert main_text.extract(f"<body><form>{plain}</form></body>") == main_text.extract(f"<body>{plain}</body>") != ""


SENTENCES = [f"Paragraph {i} of the article, which says something in a whole sentence." for i in range(5)]


@pytest.mark.parametrize("around", [
    '<div class="site has-sidebar">{}</div>', '<div class="menu-closed wrapper">{}</div>', '<article class="post comments-open">{}</article>',
    '<article class="category-social-science">{}</article>', '<article title="the hidden truth">{}</article>',
    '<main class="content no-sidebar">{}</main>', '<div class="sidebar-layout"><div class="widget">{}</div></div>'])
def test_names_around_an_article_do_not_hide_it(around):
    rest = '<nav><a href="/a">Home</a></nav><div class="comments"><p>A reader says that this is a long comment, in two parts. Here.</p></div>'
    body = "<h1>The heading</h1>" + "".join(f"<p>{s}</p>" for s in SENTENCES)
    assert main_text.extract(around.format(body + rest)) == "\n".join(["The heading", *SENTENCES])


def test_long_and_broken_pages_take_time_in_proportion():
    unsure = "".join(f"<div><div>{'some words here ' * (i % 7)}{'.' * (i % 2)}</div></div>" for i in range(8000))
    for page in (unsure, "<a " * 8000, "<div>x" * 8000, "<b>x</i>" * 8000, "<p>x<span>" * 8000):
        start = time.process_time()
        main_text.extract(page)
        assert time.process_time() - start < 3  # a second or less on an idle machine


def test_minimum_cut_equals_brute_force():
    rng = np.random.default_rng(3)
    for _ in range(60):
        n = int(rng.integers(1, 8))
        terminal = rng.normal(0, 1, n).tolist()
        edges = {(i, j): float(rng.random()) for i in range(n) for j in range(i + 1, n) if rng.random() < 0.6}

        def cost(side, terminal=terminal, edges=edges):
            wrong = sum(abs(t) for t, s in zip(terminal, side, strict=True) if (t > 0) != bool(s))
            return wrong + sum(c for (a, b), c in edges.items() if side[a] != side[b])

        best = min(cost([k >> i & 1 for i in range(n)]) for k in range(1 << n))
        assert abs(cost(main_text.minimum_cut(terminal, edges)) - best) < 1e-6


def test_language_model_without_texts_to_learn_from(spark):
    text_session(spark)
    assert bilinear_lm.score(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    held_out = [i for i in range(100) if zlib.crc32(str(i).encode()) % 10 == 0][:3]
    rows = bilinear_lm.score(spark.createDataFrame([(i, "some words") for i in held_out], "doc_id long, text string")).collect()
    assert [(r.held_out, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in rows] == [(True, 3, 0, 0, 0.0)] * 3
    assert all(r.score < 0 for r in rows)


def test_language_model_learns_from_every_word(spark):
    # made-up texts of 15 words, 16 with the end; each place has 12 words of its own, and each word tells the next
    ids = sorted(range(6000), key=lambda i: (zlib.crc32(str(i).encode()), i))
    line = lambda i: " ".join(f"w{place}x{(i + place) % 12}" for place in range(15)).encode()
    # the first fit sees only texts without any of these words
    texts = [(i, bytearray(b"other text" if n < bilinear_lm.FIRST_FIT_DOCS else line(i))) for n, i in enumerate(ids)]
    texts = spark.createDataFrame(texts, "doc_id long, text binary").coalesce(1)
    text_session(spark)  # the size of batches matters to the fit
    known, held = bilinear_lm._known_words(bilinear_lm.word_counts(texts))
    model = bilinear_lm.train(texts, known, held)
    _, classes, first = bilinear_lm._class_rows([line(i) for i in range(12)], known)
    p = model.log_probabilities(bilinear_lm._contexts(classes, first), classes).reshape(12, 16).mean(axis=0)
    # at every place after the first, words are likelier than by chance
    assert p[1:-1].min() > -np.log(bilinear_lm.CLASSES)
