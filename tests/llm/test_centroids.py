import math
from hashlib import sha256

import numpy as np
import pytest
from weftgraph.llm import centroids


def squared(a, b) -> int:
    return sum((int(x) - int(y)) ** 2 for x, y in zip(a, b))


def expected(rows: list, clusters: int, rounds: int, scale: int, width: int, seed: int) -> dict:
    kept = {i: [math.floor(scale * x) for x in v] for i, v in rows
            if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)}
    chosen = sorted(kept, key=lambda i: sha256(f"{seed}:{i}".encode()).hexdigest())[:clusters]
    centres = [kept[i] for i in chosen]
    def assign():
        return {i: min((squared(v, c), n) for n, c in enumerate(centres)) for i, v in kept.items()}
    for _ in range(rounds):
        owner = assign()
        for n in range(len(centres)):
            own = [kept[i] for i, (_, c) in owner.items() if c == n]
            if own:
                centres[n] = [sum(column) // len(own) for column in zip(*own)]
    owner = assign()
    inertia = {n: sum(d for d, c in owner.values() if c == n) for n in range(len(centres))}
    digest = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return {i: (c, d, inertia[c], sum(inertia.values()), digest[c]) for i, (d, c) in owner.items()}


def result(df) -> dict:
    rows = df.collect()
    assert len(rows) == len({r["vec_id"] for r in rows})
    return {r["vec_id"]: tuple(r)[1:] for r in rows}


@pytest.mark.parametrize("size", [50, 2 ** 28, 2 ** 40])
def test_nearest_equals_all_distances(size):
    draw = np.random.default_rng(8)
    points = draw.integers(-size, size, (300, 5)) // np.array([1, 1, 1, 40, 40])
    centres = np.vstack([points[:20], points[:5], draw.integers(-size, size, (15, 5))])
    number, distance = centroids.nearest(points, centres)
    best = [min((squared(p, c), n) for n, c in enumerate(centres)) for p in points]
    assert number.tolist() == [n for _, n in best]
    assert distance.tolist() == [min(d, 2 ** 63 - 1) for d, _ in best]


def test_clusters_equal_plain_rounds(spark):
    draw = np.random.default_rng(2)
    rows = [(i, v) for i, v in enumerate((draw.normal(size=(250, 4)) + draw.integers(0, 3, (250, 1))).tolist())]
    rows += [(i, rows[0][1]) for i in range(250, 330)]
    rows += [(400, None), (401, [1.0]), (402, [1.0, None, 1.0, 1.0]), (403, [1.0, float("nan"), 0.0, 0.0]), (404, []),
             (405, [float("-inf")] * 4), (406, [1.0] * 5)]
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id long, embedding array<double>, cluster int, id string")
    for rounds in (0, 1, 10):
        got = result(centroids.clustered(df.repartition(4), 6, rounds, 1024, 4, 3))
        assert got == expected(rows, 6, rounds, 1024, 4, 3)


def test_few_large_and_no_vectors(spark):
    rows = [(1, [1e12, 0.0]), (2, [-1e12, 5.0]), (3, [1e12, 1.0])]
    make = lambda some: spark.createDataFrame(some, "vec_id long, embedding array<double>")
    got = result(centroids.clustered(make(rows), 2, 3, 1024, 2, 3))
    assert {i: r[0] for i, r in got.items()} == {i: r[0] for i, r in expected(rows, 2, 3, 1024, 2, 3).items()}
    assert len(result(centroids.clustered(make(rows), 8, 3, 1024, 2, 3))) == 3
    assert centroids.clustered(make([]), 8, 3, 1024, 2, 3).isEmpty()
    repeated = centroids.clustered(make(rows[:1] * 3 + [(None, [0.0, 0.0])]), 2, 3, 1024, 2, 3).collect()
    assert sorted(r["vec_id"] or 0 for r in repeated) == [0, 1, 1, 1]
