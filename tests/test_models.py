"""Classifier split, training, saving and scoring on built rows: three well
separated classes, with odd rows (short vectors, nulls, NaN, repeated ids)
that must be dropped."""

import random
import tempfile

from pyspark.sql import functions as F

from weftgraph.ml import classifier
from weftgraph.plans.scoring import score_versions

CENTRES = {0: [5.0, 3.4, 1.5, 0.2], 1: [5.9, 2.8, 4.3, 1.3], 2: [6.6, 3.0, 5.6, 2.1]}


def built_rows(spark, n=600, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        label = i % 3
        rows.append((i, [c + rnd.gauss(0, 0.15) for c in CENTRES[label]], label))
    rows += [(n + 1, [1.0, 2.0, 3.0], 0), (n + 2, None, 1), (n + 3, [1.0, float("nan"), 1.0, 1.0], 2),
             (n + 4, [1.0, 1.0, 1.0, 1.0], None), (5, rows[5][1], rows[5][2])]
    return spark.createDataFrame(rows, "row_id bigint, features array<double>, label bigint") \
        .withColumn("collected_at", F.current_timestamp())


def test_usable_rows_drop_odd_rows_and_copies(spark):
    assert classifier.usable_rows(built_rows(spark)).count() == 600


def test_split_does_not_depend_on_partitioning(spark):
    rows = classifier.usable_rows(built_rows(spark))
    a = {r["row_id"]: r["side"] for r in classifier.with_side(rows.repartition(1)).collect()}
    b = {r["row_id"]: r["side"] for r in classifier.with_side(rows.repartition(7, "row_id")).collect()}
    assert a == b
    share = sum(1 for s in a.values() if s == "test") / len(a)
    assert 0.12 < share < 0.28


def test_held_out_accuracy_and_exact_reload(spark):
    sided = classifier.with_side(classifier.usable_rows(built_rows(spark)))
    model = classifier.train(sided.where("side = 'train'"))
    test_rows = sided.where("side = 'test'")
    acc = classifier.accuracy_table(classifier.score(model, test_rows)).first()
    assert acc["accuracy"] >= 0.95
    root = tempfile.mkdtemp(prefix="models-test-")
    classifier.save_model(model, root, "v1")
    before = {r["row_id"]: (r["prediction"], r["confidence"])
              for r in classifier.score(model, test_rows).collect()}
    after = {r["row_id"]: (r["prediction"], r["confidence"])
             for r in classifier.score(classifier.load_model(root, "v1"), test_rows).collect()}
    assert before == after


def test_rollback_scores_as_before_later_versions(spark):
    sided = classifier.with_side(classifier.usable_rows(built_rows(spark))).where("side = 'train'")
    requests = classifier.usable_rows(built_rows(spark, seed=11)).select(
        F.col("row_id").alias("request_id"), "features")
    root = tempfile.mkdtemp(prefix="versions-test-")
    classifier.save_model(classifier.train(sided.where("row_id < 300")), root, "v1")
    first = sorted(score_versions(root, ["v1"], requests).collect())
    classifier.save_model(classifier.train(sided), root, "v2")
    both = score_versions(root, ["v1", "v2"], requests)
    assert sorted(both.where("model_version = 'v1'").collect()) == first
    assert both.count() == 2 * requests.count()


def test_run_history_lists_every_run_newest_first(spark):
    registry = tempfile.mkdtemp(prefix="runs-test-")
    rows = built_rows(spark)
    first = classifier.retrain(rows, registry).first()
    second = classifier.retrain(rows, registry).first()
    history = classifier.run_history(spark, registry).collect()
    assert [r["model_version"] for r in history] == sorted(
        [first["model_version"], second["model_version"]], reverse=True)
    assert len({r["model_version"] for r in history}) == 2
    for r in history:
        assert r["train_rows"] + r["test_rows"] == 600
        assert r["accuracy"] >= 0.95
