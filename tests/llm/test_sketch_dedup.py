import random
from itertools import combinations

import numpy as np
import pytest

from dialtone.llm import sketch_dedup as sd


def brute_force(rows, size, percent):
    """component_id per doc_id from all pairs of shingle sets."""
    sets = {}
    for doc_id, text in rows:
        w = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets[doc_id] = {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    for a, b in combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * len(sets[a] | sets[b]):
            x, y = sorted((find(a), find(b)))
            root[y] = x
    return {d: find(d) for d in sets}, {d: len(s) for d, s in sets.items()}


def made_up_copies(seed):
    """Invented texts: copies of one text with words changed, chains of ever more changes, and unrelated ones."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([3, 20, 80, 200]))]
        texts.append(base)
        for _ in range(18):
            copy = list(base)
            for _ in range(rng.randrange(0, max(2, len(base) // 9))):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(copy)
        chain = list(base)
        for _ in range(5):
            chain = chain[len(base) // 20:] + [rng.choice(vocabulary) for _ in range(len(base) // 20)]
            texts.append(chain)
    texts = [" ".join(t) for t in texts] + ["", None, " \n ", "one", "ONE", "one two", "One  Two", "É é", "é é"]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("size", [2, 5])
def test_groups_equal_brute_force(spark, size):
    rows = made_up_copies(size)
    docs = spark.createDataFrame([(i, t, "a", True) for i, t in rows], "doc_id long, text string, u string, kept boolean")
    got = {r.doc_id: r for r in sd.near_duplicates(docs, size=size).collect()}
    component, n = brute_force(rows, size, 80)
    assert {d: r.component_id for d, r in got.items()} == component
    assert {d: r.n_shingles for d, r in got.items()} == n
    assert all(r.kept == (d == r.component_id) for d, r in got.items())
    left = sd.drop_near_duplicates(docs, size=size)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == set(component.values())


def test_sketch_agrees_as_often_as_sets_are_alike():
    rng = np.random.default_rng(1)
    alike = []
    for _ in range(40):
        items = np.unique(rng.integers(0, 1 << 63, 300, dtype=np.uint64))
        a, b = items[:260], items[40:]
        alike.append((sd.sketch(a) == sd.sketch(b)).mean())
    assert abs(np.mean(alike) - 220 / 300) < 0.02
    assert (sd.sketch(items[:1]) == sd.sketch(items[:1])).all()


def test_repeated_and_missing_ids(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (2, "a b c d"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id, r.kept) for r in sd.near_duplicates(docs, size=2).collect())
    assert got == [(0, None, True), (1, 1, True), (1, 1, True), (2, 1, False), (3, 3, True)]
    assert sorted(str(r.doc_id) for r in sd.drop_near_duplicates(docs, size=2).collect()) == ["1", "3", "None"]
    assert sd.near_duplicates(docs.limit(0)).count() == 0


def test_texts_that_share_an_id_are_judged_apart(spark):
    near = " ".join(f"w{i}" for i in range(40))
    rows = [(1, near, 0), (5, near + " end", 1), (5, "a text of its own that nothing else is like", 2), (7, near, 3), (7, "", 4), (7, "", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, least long")
    left = sorted((r.doc_id, r.text) for r in sd.drop_near_duplicates(docs).collect())
    assert left == [(1, near), (5, "a text of its own that nothing else is like"), (7, "")]


def test_texts_of_one_template_do_not_all_meet(spark):
    """Made-up letters: three quarters are a template, so no two reach 80 percent, but for a few close pairs."""
    rng = random.Random(4)
    template = [f"t{i}" for i in range(130)]
    texts = [template + [f"w{rng.randrange(5000)}" for _ in range(21)] for _ in range(300)]
    texts += [[*t[:-3], "x", "y", "z"] for t in texts[:20]]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    sets = sd.shingle_sets(spark.createDataFrame(rows, "doc_id long, text string"), 2)
    keys = [r.set_key for r in sets.collect()]
    stars = spark.createDataFrame([(k, keys[0]) for k in keys[1:]], "u long, v long")
    none = spark.createDataFrame([], "node long, root long")
    met = {frozenset(r) for r in sd._still_open(stars, none, sets, 80).collect()}
    assert {frozenset((keys[i], keys[300 + i])) for i in range(1, 20)} <= met
    assert len(met) < 3 * len(keys)
    got = {r.doc_id: r.component_id for r in sd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), size=2).collect()}
    assert got == brute_force(rows, 2, 80)[0]
