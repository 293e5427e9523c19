"""Cycles and layers against a plain search."""

import random

from pyspark.sql import functions as F

from weftgraph.operators import waves
from weftgraph.operators.waves import cycles
from weftgraph.plans.telemetry import restart_order


def plain_order(nodes, edges):
    """wave and cycle per node, from every node's reach."""
    out = {n: set() for n in nodes}
    for a, b in edges:
        out[a].add(b)
    reach = {}
    for n in nodes:
        seen, todo = set(), [n]
        while todo:
            for m in out[todo.pop()] - seen:
                seen.add(m)
                todo.append(m)
        reach[n] = seen
    group = {n: frozenset({n} | {m for m in reach[n] if n in reach[m]}) for n in nodes}
    wave = {}
    for n in sorted(nodes, key=lambda n: len(reach[n] | {n})):
        if group[n] not in wave:
            wave[group[n]] = 1 + max((wave[group[m]] for x in group[n] for m in out[x] if m not in group[n]), default=0)
    return {n: (wave[group[n]], min(group[n]) if len(group[n]) > 1 else None) for n in nodes}


def ordered(spark, nodes, edges):
    names = spark.createDataFrame([(n,) for n in nodes], "name string")
    found = restart_order(names, spark.createDataFrame(edges, "src string, dst string")).collect()
    assert len(found) == len(nodes)
    return {r["service"]: (r["wave"], r["cycle"]) for r in found}


def test_random_graphs_a_deep_chain_and_a_large_cycle(spark):
    """Separate graphs side by side in one table."""
    names, links = [], []
    for seed, nodes, edges in [(1, 30, 25), (2, 40, 60), (3, 60, 75), (4, 12, 60), (5, 50, 50)]:
        draw = random.Random(seed)
        some = [f"{seed}-{i}" for i in range(nodes)]
        pairs = [(draw.choice(some), draw.choice(some)) for _ in range(edges)]
        names += some
        links += pairs + pairs[:5]
    deep = [f"{draw.random()}" for _ in range(900)]
    links += list(zip(deep, deep[1:])) + [(deep[-1], deep[500])]
    assert ordered(spark, names + deep, links) == plain_order(names + deep, links)


def test_no_edges_and_no_services(spark):
    assert ordered(spark, ["a", "b"], []) == {"a": (1, None), "b": (1, None)}
    assert ordered(spark, ["a"], [("a", "a")]) == {"a": (1, None)}
    assert ordered(spark, [], []) == {}
    assert cycles(spark.range(0).select(F.lit("").alias("src"), F.lit("").alias("dst"))).isEmpty()


def test_rounds_together_write_few_rows_per_link(spark, monkeypatch):
    """Long winding ways, on which news of the least node travels slowly."""
    draw, written, one_round = random.Random(7), [], waves._round

    def counted(df, open_):
        rows, n = one_round(df, open_)
        written.append(rows.count())
        return rows, n

    monkeypatch.setattr(waves, "_round", counted)
    links = [(f"s{i}", f"s{max(0, i - draw.randint(1, 4))}") for i in range(1, 400)]
    links += [(f"s{i}", f"s{i + draw.randint(1, 4)}") for i in range(0, 390, 3)]
    assert cycles(spark.createDataFrame(links, "src string, dst string")).count() > 100
    assert sum(written) < 8 * len(links)
