"""PageRank and connected components against plain Python on small graphs."""

from __future__ import annotations

import numpy as np

from parlex.operators.graph import connected_components, pagerank


def _numpy_pagerank(nodes, edges, d=0.85, tol=1e-12):
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for s, t, x in edges:
        w[idx[s], idx[t]] += x
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    while True:
        dangling = r[out == 0].sum()
        share = np.divide(r, out, out=np.zeros(n), where=out > 0)
        new = (1 - d) / n + d * dangling / n + d * (share @ w)
        if np.abs(new - r).sum() < tol:
            return {k: new[i] for k, i in idx.items()}
        r = new


def test_pagerank_matches_power_iteration(spark):
    edges = [("a", "b", 2.0), ("b", "c", 1.0), ("c", "a", 1.0), ("a", "c", 1.0), ("b", "d", 3.0), ("e", "a", 1.0)]
    nodes = ["a", "b", "c", "d", "e", "f"]
    e = spark.createDataFrame(edges, "src string, dst string, weight double")
    v = spark.createDataFrame([(x,) for x in nodes], "node string")
    want = _numpy_pagerank(nodes, edges)
    for piece_size in (1_000_000, 1):
        got = {r.node: r.score for r in pagerank(spark, e, v, piece_size=piece_size).collect()}
        assert abs(sum(got.values()) - 1.0) < 1e-9
        assert all(abs(got[k] - want[k]) < 1e-8 for k in nodes)


def test_components_match_union_find(spark):
    pairs = [("a", "b"), ("b", "c"), ("d", "e"), ("f", "f"), ("g", "c"), ("h", "i"), ("i", "j"), ("j", "h")]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    want = {x: min(y for y in parent if find(y) == find(x)) for x in parent}
    got = {
        r.node: r.component
        for r in connected_components(spark, spark.createDataFrame(pairs, "a string, b string")).collect()
    }
    assert got == want


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(2000).selectExpr("lpad(id, 5, '0') AS a", "lpad(id + 1, 5, '0') AS b")
    found = connected_components(spark, chain)
    assert [(r.component, r["count"]) for r in found.groupBy("component").count().collect()] == [("00000", 2001)]
