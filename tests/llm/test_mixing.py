import math
from collections import Counter, defaultdict

from odd_rows import ROWS, odd_documents
from pyspark.sql import functions as F
from weftgraph.llm import mixing

SIZES = {"large": 3000, "middle": 300, "small": 60}


def corpus(spark):
    rows = [(i, name) for i, name in enumerate(n for n, size in SIZES.items() for _ in range(size))]
    return spark.createDataFrame(rows, "doc_id bigint, source string")


def evenness(weights):
    total = sum(weights)
    return -sum(w / total * math.log(w / total) for w in weights) / math.log(len(weights))


def test_weights_meet_the_target_entropy(spark):
    plan = mixing.mixing_plan(corpus(spark), F.lit(10), evenness=0.7, most_passes=100).collect()
    weights = Counter(r["source"] for r in plan)
    assert abs(evenness(weights.values()) - 0.7) < 0.02
    assert weights["large"] == 3000
    passes = defaultdict(Counter)
    for r in plan:
        passes[r["source"]][r["epoch"]] += 1
        assert 0 <= r["position"] < 1
    for source, epochs in passes.items():
        assert all(epochs[e] == SIZES[source] for e in range(max(epochs)))
    first_half = Counter(r["source"] for r in plan if r["position"] < 0.5)
    assert all(abs(first_half[s] / weights[s] - 0.5) < 0.12 for s in SIZES)


def test_limit_on_repetition_wins(spark):
    weights = Counter(r["source"] for r in mixing.mixing_plan(corpus(spark), F.lit(10), 0.99, most_passes=3).collect())
    assert 2.8 <= weights["small"] / SIZES["small"] <= 3.05


def test_repeated_documents_are_far_apart(spark):
    docs = corpus(spark).withColumn("text", F.col("doc_id").cast("string"))
    mixed = mixing.mix(docs, F.lit(10), evenness=0.9, most_passes=4)
    order = [r["doc_id"] for r in mixed.collect()]
    places = defaultdict(list)
    for at, doc_id in enumerate(order):
        places[doc_id].append(at)
    gaps = [b - a for p in places.values() for a, b in zip(p, p[1:])]
    assert len(gaps) > 100 and min(gaps) > 20 and sum(gaps) / len(gaps) > len(order) / 10
    assert places.keys() == set(range(sum(SIZES.values())))


def test_odd_rows(spark):
    docs = odd_documents(spark, "tokens", "block")
    plan = mixing.mixing_plan(docs, mixing.word_count())
    assert plan.where("epoch = 0").count() == len(ROWS)
    mixed = mixing.mix(docs, mixing.word_count())
    assert mixed.columns == docs.columns
    assert {r["doc_id"] for r in mixed.collect()} == {r[0] for r in ROWS}
    assert mixing.mix(docs.limit(0), mixing.word_count()).isEmpty()
