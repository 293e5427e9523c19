import numpy as np
from pyspark.sql import functions as F
from weftgraph.llm import top_products
from weftgraph.llm.vectors import integers


def brute(queries: dict, items: list, k: int) -> dict:
    found = {}
    for query, vector in queries.items():
        scores = [(-sum(a * b for a, b in zip(vector, v)), i) for i, v in items if i != query]
        found |= {(query, rank): (i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return found


def searched(spark, rows: list, k: int, every: int = 5) -> dict:
    items = spark.createDataFrame(rows, "id long, vector array<long>").repartition(3)
    got = top_products.top_products(items.where(F.col("id") % every == 0), items, k).collect()
    found = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in got}
    assert len(found) == len(got)
    return found


def check(spark, rows: list, k: int) -> None:
    assert searched(spark, rows, k) == brute({i: v for i, v in rows if i % 5 == 0}, rows, k)


def test_products_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(top_products, "CELL_NUMBERS", 8 * 40)
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(6, 8)) * 40
    near = centres[draw.integers(0, 6, 400)] + draw.normal(size=(400, 8))
    sized = draw.normal(size=(200, 8)) * draw.lognormal(2, 2, (200, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(np.floor(np.vstack([near, sized])).astype(int))]
    check(spark, rows, 7)


def test_ties_zero_and_short_vectors(spark, monkeypatch):
    monkeypatch.setattr(top_products, "CELL_NUMBERS", 3 * 10)
    rows = [(i, [3, 4, 0]) for i in range(60)] + [(i, [0, 0, 0]) for i in range(60, 80)]
    rows += [(i, [-1, i % 3]) for i in range(80, 100)] + [(100, []), (101, [5])]
    check(spark, rows, 4)


def test_large_components_stay_exact(spark):
    big = 2 ** 31
    check(spark, [(i, [big + i, big - 3 * i, 1]) for i in range(12)], 3)


def test_few_and_no_items(spark):
    assert searched(spark, [(0, [1]), (1, [2])], 20) == {(0, 1): (1, 2)}
    assert searched(spark, [(0, [1])], 20) == {}
    assert searched(spark, [(1, [1])], 20) == {}
    assert searched(spark, [], 20) == {}


def test_unusable_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.5], 1), (1, [None, 1.0], 1), (2, [float("nan"), 1.0], 1), (3, [float("inf"), 1.0], 1),
            (4, None, 1), (5, [-0.01, 1e30], 1), (None, [1.0, 1.0], 1)]
    vectors = integers(spark.createDataFrame(rows, "vec_id long, embedding array<float>, id int"), 64, "vec_id", "embedding")
    assert {r["id"]: r["vector"] for r in vectors.collect()} == {0: [64, 32], 5: [-1, 2**63 - 1], None: [64, 64]}
    found = top_products.top_products(vectors.where("id = 0"), vectors, 3).collect()
    assert [tuple(r) for r in found] == [(0, 1, 5, 2**63 - 1)]
