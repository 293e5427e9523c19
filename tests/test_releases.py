"""A new model version goes into service unless it predicts fewer held-out rows rightly."""

from pyspark.sql import functions as F

from weftgraph.ml import classifier
from weftgraph.plans import scoring


def test_a_worse_version_is_rolled_back(spark, tmp_path):
    registry = str(tmp_path / "models")
    rows = spark.createDataFrame([([float(10 * (i % 3)), 1.0, float(i % 5), 0.0], i % 3) for i in range(90)],
                                 "features array<double>, label bigint")
    wrong = rows.withColumn("label", (F.col("label") + 1) % 3)
    for version, data in (("first", rows), ("worse", wrong), ("equal", rows)):
        classifier.save_model(classifier.train(data), registry, version)

    worse = {r["model_version"]: r for r in classifier.release_better(registry, "first", "worse", rows).collect()}
    assert (worse["first"]["correct"], worse["worse"]["correct"]) == (90, 0)
    assert worse["first"]["serving"] and not worse["worse"]["serving"]
    assert classifier.serving_version(spark, registry) == "first"

    classifier.release_better(registry, "first", "equal", rows)
    assert classifier.serving_version(spark, registry) == "equal"
    requests = rows.limit(3).withColumn("request_id", F.monotonically_increasing_id())
    assert {r["model_version"] for r in scoring.score_serving(registry, requests).collect()} == {"equal"}

    nothing = classifier.release_better(registry, "first", "equal", rows.where("false")).collect()
    assert [(r["test_rows"], r["accuracy"]) for r in nothing] == [(0, None)] * 2
