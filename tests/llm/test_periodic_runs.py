import random

from dialtone.llm import periodic_runs as pr


def runs_by_comparing(words):
    """Every period in turn: stretches in which words that far apart are equal."""
    found = {}
    for p in range(1, len(words) // 3 + 1):
        start = 0
        while start + p < len(words):
            end = start
            while end + p < len(words) and words[end] == words[end + p]:
                end += 1
            if end + p - start >= max(24, 3 * p):
                found.setdefault((start, end + p), p)
            start = end + 1
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


def some_words(rng):
    out = []
    for _ in range(rng.randint(0, 5)):
        unit = [b"%d" % rng.randrange(rng.choice([1, 2, 3, 50])) for _ in range(rng.randint(1, 12))]
        out += (unit * 70)[: rng.randint(1, 70)]
    return out


def test_runs_equal_those_found_by_comparing():
    rng, found = random.Random(0), 0
    for _ in range(300):
        documents = [some_words(rng) for _ in range(rng.randint(0, 6))]
        expected = [runs_by_comparing(ws) for ws in documents]
        assert pr.find_runs(documents) == expected
        found += sum(map(len, expected))
    assert found > 500


def test_words_with_very_many_runs():
    a, b = [b"a"], [b"a", b"b"]
    while len(b) < 1500:  # each is the two before it joined: full of runs that overlap
        a, b = b, b + a
    assert pr.find_runs([b, b]) == [runs_by_comparing(b)] * 2


def test_long_documents():
    assert pr.find_runs([[b"a"] * 200_000, [b"%d" % (i % 977) for i in range(200_000)]]) == [[(0, 200_000, 1)], [(0, 200_000, 977)]]


def test_collapse_odd_rows(spark):
    refrain = "one two three " * 9
    rows = [(1, refrain + "end", "x"), (1, refrain + "end", "y"), (None, "a\tb\n" * 12, None), (3, None, "z"), (4, "", None), (5, " \n ", None),
            (6, "é " * 23, None), (7, "é " * 24, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, runs string")
    got = sorted(((r.doc_id, [tuple(x) for x in r.runs], r.text) for r in pr.collapse(docs).collect()), key=repr)
    assert got == sorted([
        (1, [(0, 27, 3)], "one two three end"), (1, [(0, 27, 3)], "one two three end"), (None, [(0, 24, 2)], "a b"), (3, [], ""), (4, [], ""),
        (5, [], ""), (6, [], " ".join("é" * 23)), (7, [(0, 24, 1)], "é")], key=repr)
    assert pr.collapse(docs.limit(0)).count() == 0
