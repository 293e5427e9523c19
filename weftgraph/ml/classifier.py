"""Three-class classifier: split, train, evaluate, save, load and score.

Training is MLlib's multinomial logistic regression with an L2 penalty of
``|w|^2 / (2n)`` on raw (unscaled) features, which is the penalty of the
common ``C = 1`` default. Models are stored as MLlib model folders under a
version name and loaded back for scoring, so a reloaded model scores exactly
as the one that was trained.

The holdout split hashes the seed and the row id, so a row's side never
depends on partitioning or on which other rows are present.
"""

from __future__ import annotations

import time
from datetime import datetime, timezone

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weftgraph.functions.text import round_to
from weftgraph.session import fresh_dir, path_exists, work_dir
from weftgraph.sources.tables import read_table

CLASS_NAMES = ["setosa", "versicolor", "virginica"]
N_FEATURES = 4
SEED = 42
TEST_BUCKETS = 5  # one fifth held out
SAVE_ATTEMPTS = 5


# ---------------------------------------------------------------- data preparation

def usable_rows(rows: DataFrame, n_features: int = N_FEATURES) -> DataFrame:
    """One row per ``row_id`` with a label and exactly ``n_features`` finite values."""
    ok = (F.col("label").isNotNull() & F.col("features").isNotNull()
          & (F.size("features") == n_features)
          & ~F.exists("features", lambda v: v.isNull() | F.isnan(v)))
    return rows.where(ok).dropDuplicates(["row_id"])


def split_side(key: Column, seed: int = SEED, buckets: int = TEST_BUCKETS) -> Column:
    """'test' when the first 8 hex digits of md5('<seed>:<key>') are divisible
    by ``buckets``, else 'train'."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    value = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return F.when(F.pmod(value, F.lit(buckets)) == 0, F.lit("test")).otherwise(F.lit("train"))


def with_side(rows: DataFrame, seed: int = SEED) -> DataFrame:
    return rows.withColumn("side", split_side(F.col("row_id"), seed))


# ---------------------------------------------------------------- training

def train(train_rows: DataFrame, max_iter: int = 1000, tol: float = 1e-12) -> LogisticRegressionModel:
    """Fit the multinomial model with penalty |w|^2/(2n) on raw features."""
    n = train_rows.count()
    if n == 0:
        raise ValueError("no training rows")
    data = train_rows.select(array_to_vector("features").alias("x"), F.col("label").cast("double").alias("y"))
    lr = LogisticRegression(featuresCol="x", labelCol="y", family="multinomial", regParam=1.0 / n,
                            elasticNetParam=0.0, standardization=False, fitIntercept=True,
                            maxIter=max_iter, tol=tol)
    return lr.fit(data)


def coefficient_table(spark: SparkSession, model: LogisticRegressionModel) -> DataFrame:
    """One row per class: intercept (shifted to sum to zero) and coefficients."""
    matrix = model.coefficientMatrix.toArray()
    intercepts = list(model.interceptVector.toArray())
    mean = sum(intercepts) / len(intercepts)
    rows = [(k, float(intercepts[k] - mean), [float(v) for v in matrix[k]]) for k in range(len(intercepts))]
    return spark.createDataFrame(rows, "class bigint, intercept double, coefficients array<double>")


def save_model(model: LogisticRegressionModel, root: str, version: str) -> str:
    path = f"{root.rstrip('/')}/{version}"
    model.save(path)
    return path


def load_model(root: str, version: str) -> LogisticRegressionModel:
    return LogisticRegressionModel.load(f"{root.rstrip('/')}/{version}")


# ---------------------------------------------------------------- scoring

def score(model: LogisticRegressionModel, df: DataFrame, features: str = "features",
          names: list[str] = CLASS_NAMES) -> DataFrame:
    """Add ``prediction`` (class name of the most probable class, lowest index
    on ties) and ``confidence`` (its probability to 2 places)."""
    data = df.withColumn("_x", array_to_vector(features))
    scored = model.setFeaturesCol("_x").setProbabilityCol("_p").setPredictionCol("_k") \
        .setRawPredictionCol("_raw").transform(data)
    probs = vector_to_array("_p")
    best = F.array_max(probs)
    index = F.array_position(probs, best) - 1
    label_names = F.array(*[F.lit(n) for n in names])
    return (scored.withColumn("class", index.cast("bigint"))
            .withColumn("prediction", F.element_at(label_names, (index + 1).cast("int")))
            .withColumn("confidence", round_to(best, 2))
            .drop("_x", "_p", "_k", "_raw"))


def accuracy_table(scored: DataFrame) -> DataFrame:
    """``test_rows, correct, accuracy`` (accuracy to 4 places, null when empty)."""
    agg = scored.agg(F.count("*").alias("test_rows"),
                     F.coalesce(F.sum((F.col("class") == F.col("label")).cast("int")), F.lit(0))
                     .cast("bigint").alias("correct"))
    return agg.withColumn("accuracy", F.when(F.col("test_rows") > 0,
                                             round_to(F.col("correct") / F.col("test_rows"), 4)))


# ---------------------------------------------------------------- runs

def version_now() -> str:
    return datetime.now(timezone.utc).strftime("%Y%m%d-%H%M%S")


def retrain(rows: DataFrame, registry: str) -> DataFrame:
    """One training run: split, fit, evaluate, save under the run's UTC start
    time as version and append the run to ``<registry>/runs``. Returns the
    run row."""
    spark = rows.sparkSession
    version = version_now()
    sided = with_side(usable_rows(rows))
    train_rows, test_rows = sided.where("side = 'train'"), sided.where("side = 'test'")
    model = train(train_rows)
    for attempt in range(SAVE_ATTEMPTS):
        try:
            save_model(model, registry, version)
            break
        except Exception:
            # Another run of the same second took the version name: move on to
            # the next second. Any other failure is raised.
            if attempt == SAVE_ATTEMPTS - 1 or not path_exists(spark, f"{registry.rstrip('/')}/{version}"):
                raise
            time.sleep(1.0)
            version = version_now()
    reloaded = load_model(registry, version)
    acc = accuracy_table(score(reloaded, test_rows))
    run = (acc.select(F.lit(version).alias("model_version"),
                      F.lit(train_rows.count()).cast("bigint").alias("train_rows"),
                      "test_rows", "accuracy"))
    run.coalesce(1).write.mode("append").parquet(f"{registry.rstrip('/')}/runs")
    return spark.read.parquet(f"{registry.rstrip('/')}/runs").where(F.col("model_version") == version)


def run_history(spark: SparkSession, registry: str) -> DataFrame:
    """Every run logged in ``<registry>/runs``, newest first. Versions are UTC
    start times written as ``YYYYmmdd-HHMMSS``, so their text order is their
    time order."""
    return (spark.read.parquet(f"{registry.rstrip('/')}/runs")
            .select("model_version", "train_rows", "test_rows", "accuracy")
            .orderBy(F.col("model_version").desc()))


# ---------------------------------------------------------------- releases

_RELEASE = "model_version string, decided_at timestamp"


def serving_version(spark: SparkSession, registry: str) -> str:
    """The version that scoring jobs should load: the latest one released."""
    releases = spark.read.schema(_RELEASE).parquet(f"{registry.rstrip('/')}/releases")
    return releases.agg(F.max_by("model_version", "decided_at")).first()[0]


def release_better(registry: str, serving: str, candidate: str, test_rows: DataFrame) -> DataFrame:
    """Compare two saved versions on the same held-out rows and release the
    candidate, or the serving version again if it predicts more rows rightly.

    The decision is recorded in the registry. Returns one row per version:
    ``model_version, test_rows, correct, accuracy, serving``.
    """
    spark = test_rows.sparkSession
    results = {version: accuracy_table(score(load_model(registry, version), test_rows)).first()
               for version in (serving, candidate)}
    chosen = serving if results[serving]["correct"] > results[candidate]["correct"] else candidate
    (spark.createDataFrame([(chosen, datetime.now(timezone.utc))], _RELEASE).coalesce(1)
     .write.mode("append").parquet(f"{registry.rstrip('/')}/releases"))
    return spark.createDataFrame([(version, *row, version == chosen) for version, row in results.items()],
                                 "model_version string, test_rows bigint, correct bigint, accuracy double, serving boolean")


# ---------------------------------------------------------------- jobs over a tables folder

def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "training_rows")


def _trained(spark: SparkSession, tables_dir: str, where: Column | None = None) -> tuple[str, str]:
    """Train on the train side (optionally narrowed) and save; return
    (registry, version)."""
    sided = with_side(usable_rows(_rows(spark, tables_dir)))
    train_rows = sided.where("side = 'train'")
    if where is not None:
        train_rows = train_rows.where(where)
    registry = fresh_dir(spark, "models")
    save_model(train(train_rows), registry, "model")
    return registry, "model"


def saved_model(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    """(registry, version) of the model for the current training rows.

    Models are saved under a digest of the rows they were fitted on, so one is
    fitted only when these rows have no complete model yet.
    """
    train_rows = with_side(usable_rows(_rows(spark, tables_dir))).where("side = 'train'")
    count, digest = train_rows.agg(F.count("*"), F.bit_xor(F.xxhash64("row_id", "features", "label"))).first()
    registry, version = work_dir(spark) + "/models/by-rows", f"{count}-{(digest or 0) % 2**64:016x}"
    if not path_exists(spark, f"{registry}/{version}/data/_SUCCESS"):
        train(train_rows).write().overwrite().save(f"{registry}/{version}")
    return registry, version


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Side of every usable labelled row."""
    return with_side(usable_rows(_rows(spark, tables_dir))).select("row_id", "side")


def classifier_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit, save and reload the classifier; return its coefficients."""
    registry, version = _trained(spark, tables_dir)
    return coefficient_table(spark, load_model(registry, version))


def classifier_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy of the saved classifier."""
    registry, version = saved_model(spark, tables_dir)
    test_rows = with_side(usable_rows(_rows(spark, tables_dir))).where("side = 'test'")
    return accuracy_table(score(load_model(registry, version), test_rows))


def classifier_retrain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One logged retraining run."""
    return retrain(_rows(spark, tables_dir), work_dir(spark) + "/models/classifier")


def model_run_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retrain once on the tables, then list every run the registry has logged,
    newest first, so a team can see how accuracy moved across retrainings."""
    registry = work_dir(spark) + "/models/classifier"
    retrain(_rows(spark, tables_dir), registry)
    return run_history(spark, registry)
