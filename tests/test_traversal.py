"""Traversals and ordered operators against plain Python on small graphs
with cycles, self loops, diamonds, hubs and disconnected parts."""

import random
from collections import defaultdict, deque
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from weftgraph.operators.ordered import global_rank, link_next, ordered_values, running_count


def brute_reverse_reach(edges, max_hops):
    into = defaultdict(set)
    for s, d in edges:
        into[d].add(s)
    out = {}
    for root in {d for _, d in edges}:
        seen, frontier = {}, {root}
        for hop in range(1, max_hops + 1):
            nxt = set()
            for node in frontier:
                for s in into[node]:
                    if s not in seen:
                        seen[s] = hop
                        nxt.add(s)
            frontier = nxt
        for node, hop in seen.items():
            out[(root, node)] = hop
    return out


def brute_shortest(adj_pairs, source, max_hops):
    adj = defaultdict(set)
    for a, b in adj_pairs:
        adj[a].add(b)
    best = {source: [source]}
    queue = deque([source])
    while queue:
        node = queue.popleft()
        if len(best[node]) - 1 >= max_hops:
            continue
        for nxt in adj[node]:
            path = best[node] + [nxt]
            if nxt not in best:
                best[nxt] = path
                queue.append(nxt)
            elif len(path) == len(best[nxt]) and path < best[nxt]:
                best[nxt] = path
    # repeat relaxation until stable so every node keeps its smallest shortest path
    changed = True
    while changed:
        changed = False
        for node, path in list(best.items()):
            for nxt in adj[node]:
                cand = path + [nxt]
                if nxt in best and len(cand) == len(best[nxt]) and cand < best[nxt]:
                    best[nxt] = cand
                    changed = True
    return best


FIXED = [("a", "b"), ("b", "c"), ("c", "a"), ("d", "d"), ("e", "b"), ("f", "e"), ("g", "f"),
         ("h", "g"), ("x", "y"), ("x", "z"), ("y", "w"), ("z", "w")]


def random_edges(seed, nodes=25, edges=60):
    rnd = random.Random(seed)
    names = [f"n{i:02d}" for i in range(nodes)]
    hub = names[0]
    pairs = {(rnd.choice(names), rnd.choice(names)) for _ in range(edges)}
    pairs |= {(n, hub) for n in names[1:10]}
    return sorted(pairs)


def test_link_next_stitches_slices(spark):
    rnd = random.Random(7)
    rows = [(f"t{rnd.randint(0, 3)}", seq, f"s{seq % 5}") for seq in rnd.sample(range(1000), 300)]
    rows += rows[:20]  # made-up redelivered copies
    df = spark.createDataFrame(rows, "g string, seq bigint, v string")
    got = {(r["g"], r["seq"]): (r["next"]["seq"] if r["next"] else None)
           for r in link_next(df, ["g"], "seq", ["v"], slice_width=13).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        seqs = sorted({r[1] for r in rows if r[0] == g})
        for a, b in zip(seqs, seqs[1:] + [None]):
            want[(g, a)] = b
    assert got == want


def test_ordered_values_and_ranks(spark):
    rows = [("a", 5, "x"), ("a", 1, "y"), ("a", 3, "z"), ("b", 2, "q"), ("a", 3, "z")]
    df = spark.createDataFrame(rows, "g string, seq bigint, v string")
    got = {r["g"]: list(r["vs"]) for r in ordered_values(df, ["g"], "seq", "v", slice_width=2).collect()}
    assert got == {"a": ["y", "z", "x"], "b": ["q"]}
    ranked = global_rank(spark.range(100).repartition(7), [F.col("id").desc()]).collect()
    assert sorted((r["id"], r["rank"]) for r in ranked) == [(i, 100 - i) for i in range(100)]
    counted = running_count(spark.range(50).withColumn("g", F.col("id") % 3), ["g"], [F.col("id").asc()], "n")
    assert all(r["n"] == r["id"] // 3 + 1 for r in counted.collect())
