"""Scoring jobs: validated requests scored by saved classifier versions.

Requests are validated first (see ``requests.validate_requests``); rejected
ones never reach a model. Models are loaded from their saved folders, never
refit at scoring time, so choosing an earlier version is a rollback.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weftgraph.ml import classifier
from weftgraph.operators.ordered import running_count
from weftgraph.plans.requests import validate_requests
from weftgraph.sources.tables import read_table

def accepted_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    checked = validate_requests(read_table(spark, tables_dir, "predict_requests"))
    return checked.where("accepted")


def score_version(model_root: str, version: str, requests: DataFrame) -> DataFrame:
    """Score accepted requests with one saved version, tagged with its name."""
    model = classifier.load_model(model_root, version)
    return (classifier.score(model, requests)
            .select("request_id", F.lit(version).alias("model_version"), "prediction", "confidence"))


def classifier_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every valid request with the saved classifier."""
    registry, version = classifier.saved_model(spark, tables_dir)
    return score_version(registry, version, accepted_requests(spark, tables_dir)).drop("model_version")


def score_serving(model_root: str, requests: DataFrame) -> DataFrame:
    """Score accepted requests with the version in service."""
    return score_version(model_root, classifier.serving_version(requests.sparkSession, model_root), requests)


def score_versions(model_root: str, versions: list[str], requests: DataFrame) -> DataFrame:
    """Score accepted requests with each named version, loaded from its own
    folder: one row per (request, version). Scoring with an earlier version
    is a rollback and gives the rows it gave before later versions existed."""
    scored = [score_version(model_root, v, requests) for v in versions]
    out = scored[0]
    for df in scored[1:]:
        out = out.unionByName(df)
    return out


def replica_request_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count of served requests per replica, attached to each request."""
    accepted = accepted_requests(spark, tables_dir).select("request_id", "replica", "received_at")
    counted = running_count(accepted, ["replica"], [F.col("received_at").asc(), F.col("request_id").asc()],
                            "request_count")
    return counted.select("request_id", "replica", "request_count")
