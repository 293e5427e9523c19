"""Streaming jobs over a tables folder: each table is followed as a landing
folder, processed to the end of what is available, and the job returns the
resulting sink table. On a cluster the same pipelines run with a
processing-time trigger instead and never stop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weftgraph.graph import GraphStore
from weftgraph.ml import classifier
from weftgraph.plans import telemetry
from weftgraph.session import fresh_dir
from weftgraph.sources.tables import ERROR_LOGS, TASK_EVENTS, read_table
from weftgraph.streaming import pipelines as P
from weftgraph.streaming.sources import file_stream


def stream_request_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated scoring requests, written by the streaming validator."""
    base = fresh_dir(spark, "streams/request_validation")
    P.finish(P.request_validation_stream(file_stream(spark, tables_dir, "predict_requests"),
                                         base + "/out", base + "/checkpoint"))
    return (spark.read.schema(P.VALIDATION_SCHEMA).parquet(base + "/out")
            .select("request_id", "accepted", "features", "reason"))


def stream_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions written by the streaming scorer with a saved model."""
    registry, version = classifier.saved_model(spark, tables_dir)
    model = classifier.load_model(registry, version)
    base = fresh_dir(spark, "streams/scoring")
    P.finish(P.scoring_stream(file_stream(spark, tables_dir, "predict_requests"), model,
                              base + "/out", base + "/checkpoint"))
    return (P.read_status(spark, base + "/out", "accepted", P.SCORING_SCHEMA)
            .select("request_id", "prediction", "confidence"))


def stream_text_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text chain results written by the streaming text job."""
    base = fresh_dir(spark, "streams/text_inference")
    P.finish(P.text_inference_stream(file_stream(spark, tables_dir, "text_requests"),
                                     base + "/out", base + "/checkpoint"))
    return (P.read_status(spark, base + "/out", "accepted", P.TEXT_SCHEMA)
            .select("request_id", "cleaned", "features", "prediction"))


def stream_task_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current task states kept by the streaming upsert job."""
    base = fresh_dir(spark, "streams/task_state")
    P.finish(P.task_state_stream(file_stream(spark, tables_dir, "task_events"), base + "/state",
                                 base + "/checkpoint"))
    return P.current_task_state(spark, base + "/state")


def stream_service_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Service metrics kept current from the event and error streams."""
    base = fresh_dir(spark, "streams/service_metrics")
    store = GraphStore(spark, base + "/graphs")
    none_yet = [spark.createDataFrame([], schema) for schema in (TASK_EVENTS, ERROR_LOGS)]
    telemetry.store_telemetry_graph(store, *none_yet, read_table(spark, tables_dir, "service_deps"))
    P.finish(P.telemetry_stream(file_stream(spark, tables_dir, "task_events"), file_stream(spark, tables_dir, "error_logs"),
                                store.root, base + "/checkpoint"))
    return (store.read("telemetry").nodes["Service"]
            .select(F.col("name").alias("service"), "error_count", "restart_count", "avg_uptime"))


def current_links(spark: SparkSession, out: str) -> DataFrame:
    """Links written so far by a trace-chain stream."""
    return spark.read.schema(P.LINK_SCHEMA).parquet(out)
