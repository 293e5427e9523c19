from collections import Counter

import corpus_pipeline
from pyspark.sql import functions as F


def test_every_stage_takes_effect(spark, sf01):
    uneven = F.when(F.col("doc_id") % 20 == 0, "small").otherwise("large")
    docs = spark.read.parquet(f"{sf01}/documents.parquet").withColumn("source", uneven)
    columns, texts = docs.columns, {r["doc_id"]: r["text"] for r in docs.collect()}
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf01).cache()
        seen[name] = [(r["doc_id"], r["text"]) for r in docs.collect()]
        assert docs.columns == columns + ["shard"] * (name == "sharding")
    assert len(texts) > len(seen["quality"]) > len(seen["near_duplicates"]) > 0.3 * len(texts)
    cut = {i: t for i, t in seen["decontamination"] if t != texts[i]}
    assert cut and all(len(t) < len(texts[i]) for i, t in cut.items())
    reads = Counter(i for i, _ in seen["mixing"])
    assert reads.keys() == {i for i, _ in seen["decontamination"]} and max(reads.values()) > 1
    beside = sum(a == b for (a, _), (b, _) in zip(seen["mixing"], seen["mixing"][1:]))
    assert beside < 0.05 * len(seen["mixing"])
    assert docs.where("shard not between 0 and 23 or n_chars <> length(text)").isEmpty()
    assert docs.select("shard").distinct().count() > 12


def test_run_and_empty_tables(spark, sf001):
    result = corpus_pipeline.run(spark, sf001)
    assert result.count() > 0 and result.columns[-1] == "shard"
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), sf001).isEmpty()
