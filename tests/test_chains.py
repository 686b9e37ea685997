"""Page chains on made-up link graphs against a step-by-step walk."""

import random

from dialtone.operators.frontier import walk_page_chains


def walk(edges: dict) -> set:
    out = set()
    for start in edges:
        if "page=" in start:
            continue
        chain, cur = [start], start
        while edges.get(cur) in edges and edges[cur] not in chain:
            cur = edges[cur]
            chain.append(cur)
        out |= {(start, i + 1, u) for i, u in enumerate(chain)}
    return out


def run(spark, edges: dict) -> set:
    df = spark.createDataFrame(list(edges.items()), "url string, next_url string")
    return {tuple(r) for r in walk_page_chains(df).collect()}


def test_long_chain_cycle_tail_and_merges(spark):
    edges = {"s": "s?page=2"}
    for i in range(2, 130):  # a chain of 130 pages
        edges[f"s?page={i}"] = f"s?page={i + 1}"
    edges["s?page=130"] = None
    edges.update({"a": "b", "b": "c", "c": "a"})  # a cycle A, B, C, A
    edges.update({"t": "x?page=1", "x?page=1": "x?page=2", "x?page=2": "x?page=1"})  # a tail into a loop
    edges.update({"m": "s?page=120", "n": "missing", "o": "o"})  # a merge, a link out of the archive, a self link
    got = run(spark, edges)
    assert got == walk(edges)
    assert ("a", 3, "c") in got and ("s", 130, "s?page=130") in got and ("o", 1, "o") in got


def test_random_graphs(spark):
    rng = random.Random(7)
    for _ in range(3):
        names = [f"p{i}" + ("?page=2" if rng.random() < 0.3 else "") for i in range(60)]
        edges = {u: rng.choice(names + [None, "gone"]) for u in names}
        assert run(spark, edges) == walk(edges)


def test_a_chain_of_many_pages(spark):
    n = 20_000
    pages = spark.range(n).selectExpr("if(id = 0, 's', concat('s?page=', id)) AS url", "concat('s?page=', id + 1) AS next_url")
    got = walk_page_chains(pages)
    assert got.count() == n and got.selectExpr("count_if(url = concat('s?page=', page_number - 1))").first()[0] == n - 1
