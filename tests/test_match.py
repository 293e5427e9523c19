"""Pattern operators against plain Python on a small built graph with a
self loop, a two-cycle, a node under two labels and nodes without edges."""

from collections import Counter, defaultdict

import pytest

from weftgraph.graph import Graph
from weftgraph.operators.match import degree, distinct_neighbors, match_chain, neighbors, triplets, undirected

EDGES = {
    "FOUGHT": [("House", "stark", "Battle", "ford"), ("House", "stark", "Battle", "keep"),
               ("House", "tully", "Battle", "ford"), ("House", "stark", "House", "stark")],
    "IS_IN": [("Battle", "ford", "Location", "river"), ("Battle", "keep", "Location", "north"),
              ("Location", "river", "Region", "riverlands")],
    "ALLY": [("House", "stark", "House", "tully"), ("House", "tully", "House", "stark"),
             ("Person", "stark", "House", "tully")],
}


@pytest.fixture(scope="module")
def g(spark):
    schema = "src_label string, src string, dst_label string, dst string"
    edges = {t: spark.createDataFrame(rows, schema) for t, rows in EDGES.items()}
    nodes = {"House": spark.createDataFrame([("stark",), ("tully",), ("bolton",)], "name string")}
    return Graph(nodes, edges)


def flat():
    return [(sl, s, t, dl, d) for t, rows in EDGES.items() for sl, s, dl, d in rows]


def test_triplets_filter_by_labels_and_types(g):
    got = sorted(tuple(r) for r in triplets(g, "House", ["FOUGHT", "ALLY"], "House", with_props=False)
                 .select("src", "type", "dst").collect())
    want = sorted((s, t, d) for sl, s, t, dl, d in flat() if sl == "House" and dl == "House"
                  and t in ("FOUGHT", "ALLY"))
    assert got == want


@pytest.mark.parametrize("direction", ["out", "in", "both"])
def test_neighbors(spark, g, direction):
    anchors = spark.createDataFrame([("stark",), ("nobody",)], "n string")
    got = sorted(tuple(r) for r in neighbors(g, anchors, direction, label="House").collect())
    want = []
    for sl, s, t, dl, d in flat():
        if direction in ("out", "both") and sl == "House" and s == "stark":
            want.append(("stark", "out", t, dl, d))
        if direction in ("in", "both") and dl == "House" and d == "stark":
            want.append(("stark", "in", t, sl, s))
    assert got == sorted(want)


def test_match_chain_two_hops(g):
    got = sorted(tuple(r) for r in match_chain(
        g, [("House", ["FOUGHT"], "Battle"), ("Battle", ["IS_IN"], "Location")], ["h", "b", "l"]).collect())
    want = sorted((s, t1, d, t2, d2) for sl, s, t1, dl, d in flat() if sl == "House" and dl == "Battle"
                  and t1 == "FOUGHT"
                  for sl2, s2, t2, dl2, d2 in flat() if sl2 == "Battle" and s2 == d and dl2 == "Location")
    assert got == want and len(got) == 3


def test_undirected_lists_self_loops_once(g):
    rows = [tuple(r) for r in undirected(g).collect()]
    want = [(sl, s, t, dl, d, "forward") for sl, s, t, dl, d in flat()]
    want += [(dl, d, t, sl, s, "backward") for sl, s, t, dl, d in flat() if (sl, s) != (dl, d)]
    assert sorted(rows) == sorted(want)


@pytest.mark.parametrize("direction", ["out", "in"])
def test_degree_and_distinct_neighbors(g, direction):
    count, others = Counter(), defaultdict(set)
    for sl, s, t, dl, d in flat():
        key, other = ((sl, s), d) if direction == "out" else ((dl, d), s)
        count[key] += 1
        others[key].add(other)
    got = {(r["label"], r["name"]): r["degree"] for r in degree(g, None, direction).collect()}
    assert got == dict(count)
    got = {(r["label"], r["name"]): r["neighbors"] for r in distinct_neighbors(g, None, direction).collect()}
    assert got == {k: len(v) for k, v in others.items()}


def test_match_chain_keeps_labels_apart_and_uses_an_edge_once(g):
    got = sorted(tuple(r) for r in match_chain(g, [(None, ["ALLY", "FOUGHT"], None)] * 2, ["a", "b", "c"]).collect())
    edges = [e for e in flat() if e[2] in ("ALLY", "FOUGHT")]
    want = sorted((e[1], e[2], e[4], f[2], f[4]) for e in edges for f in edges if e != f and e[3:] == f[:2])
    assert got == want
