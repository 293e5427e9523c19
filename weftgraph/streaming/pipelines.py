"""Always-on versions of the batch jobs, as Structured Streaming queries.

Every query checkpoints its progress and state, so a stopped query resumes
where it left off. Sinks are either Spark's file sink (exactly-once through
its commit log) or tables updated from ``foreachBatch`` in such a way that a
batch replayed after a failure changes nothing.

* request validation, scoring and the text chain deduplicate retried
  requests on ``request_id`` in the state store and write one file sink with
  a ``status`` partition (accepted/quarantined);
* task state is a table with one row per task, of which a micro-batch rewrites
  the buckets it touches;
* trace chains keep each trace's errors in session windows until the
  watermark closes them, then emit the links;
* task events and errors are merged into the stored telemetry graph, whose
  Service table holds the current metrics.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from weftgraph.graph import GraphStore
from weftgraph.ml import classifier
from weftgraph.operators.ordered import latest_per_key
from weftgraph.plans import requests, telemetry
from weftgraph.sources.keyed import KeyedTable
from weftgraph.sources.tables import TASK_EVENTS

AVAILABLE_NOW = {"availableNow": True}


def _status(accepted) -> F.Column:
    return F.when(accepted, F.lit("accepted")).otherwise(F.lit("quarantined"))


def _file_sink(df: DataFrame, out: str, checkpoint: str, trigger: dict, partition: str | None = "status"):
    writer = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if partition:
        writer = writer.partitionBy(partition)
    return writer.trigger(**trigger).start(out)


def finish(query: StreamingQuery) -> None:
    """Wait for a bounded (available-now) query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# ---------------------------------------------------------------- requests

def request_validation_stream(source: DataFrame, out: str, checkpoint: str,
                              trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Validate arriving scoring requests; one row per request_id."""
    checked = requests.validate_requests(source).withColumn("status", _status(F.col("accepted")))
    return _file_sink(checked.select("request_id", "accepted", "features", "reason", "body", "status"),
                      out, checkpoint, trigger)


def scoring_stream(source: DataFrame, model: LogisticRegressionModel, out: str, checkpoint: str,
                   trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Score arriving valid requests with a loaded model; quarantine the rest."""
    checked = requests.validate_requests(source)
    placeholder = F.array(*[F.lit(0.0)] * classifier.N_FEATURES)
    ready = checked.withColumn("model_input", F.when(F.col("accepted"), F.col("features")).otherwise(placeholder))
    scored = classifier.score(model, ready, features="model_input")
    out_df = scored.select(
        "request_id", "accepted",
        F.when(F.col("accepted"), F.col("prediction")).alias("prediction"),
        F.when(F.col("accepted"), F.col("confidence")).alias("confidence"),
        "reason", "body", _status(F.col("accepted")).alias("status"))
    return _file_sink(out_df, out, checkpoint, trigger)


def text_inference_stream(source: DataFrame, out: str, checkpoint: str,
                          trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Run the text chain over arriving text requests."""
    chained = requests.text_chain(source).withColumn("status", _status(F.col("is_object")))
    return _file_sink(chained.select("request_id", "cleaned", "features", "prediction", "body", "status"),
                      out, checkpoint, trigger)


# What the request streams write; stated for reading, as a sink without rows has no files to tell.
VALIDATION_SCHEMA = "request_id bigint, accepted boolean, features array<double>, reason string, body string, status string"
SCORING_SCHEMA = ("request_id bigint, accepted boolean, prediction string, confidence double, reason string, "
                  "body string, status string")
TEXT_SCHEMA = "request_id bigint, cleaned string, features array<double>, prediction string, body string, status string"


def read_status(spark: SparkSession, out: str, status: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(out).where(F.col("status") == status)


# ---------------------------------------------------------------- task state

def task_state_table(spark: SparkSession, root: str) -> KeyedTable:
    """The table that holds the latest event of every task."""
    fields = ["task_id", "seq", *telemetry.TASK_STATE_COLS]
    return KeyedTable(spark, root, ["task_id"], "seq", StructType([TASK_EVENTS[f] for f in fields]))


def task_state_stream(source: DataFrame, root: str, checkpoint: str,
                      trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Keep the latest event of every task in the table at ``root``.

    A lower ``seq`` arriving late never wins. The table is the only state, so a
    micro-batch costs what it touches, and one that is repeated after a restart
    changes nothing.
    """
    def upsert(batch: DataFrame, batch_id: int) -> None:
        latest = latest_per_key(batch, ["task_id"], "seq", telemetry.TASK_STATE_COLS).persist()
        task_state_table(batch.sparkSession, root).upsert(latest)
        latest.unpersist()

    return (source.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(upsert).trigger(**trigger).start())


def current_task_state(spark: SparkSession, root: str) -> DataFrame:
    """The state of every task now."""
    return task_state_table(spark, root).read().select(
        "task_id", "service", "event", "ts",
        F.coalesce("reason", F.lit("")).alias("reason"),
        F.coalesce("exit_code", F.lit(0).cast("bigint")).alias("exit_code"))


# ---------------------------------------------------------------- trace chains

LINK_SCHEMA = "trace_id string, from_seq bigint, from_service string, to_seq bigint, to_service string"


def chain_links(errors: DataFrame, gap_minutes: int) -> DataFrame:
    """Links between consecutive errors of each trace in (ts, seq) order.

    A session of a trace ends, and leaves the state, once event time passes its
    newest error by the gap. A busy trace may never pause that long, so sessions
    are cut into spans of four gaps. An error that may be followed in the next
    span is entered there too, and a link is made in the span of its later error.
    """
    gap = F.expr(f"INTERVAL {gap_minutes} MINUTES")

    def span(ts: Column) -> Column:
        return F.floor(F.unix_timestamp(ts) / (4 * gap_minutes * 60))

    entered = F.array_distinct(F.array(span(F.col("ts")), span(F.col("ts") + gap)))
    sessions = (errors.withColumn("span", F.explode(entered))
                .groupBy("trace_id", "span", F.session_window("ts", f"{gap_minutes} minutes"))
                .agg(F.sort_array(F.collect_list(F.struct("ts", "seq", "service"))).alias("chain")))
    pairs = F.zip_with("chain", F.slice("chain", F.lit(2), F.size("chain")),
                       lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    own = F.filter(pairs, lambda p: span(p["b"]["ts"]) == F.col("span"))
    return (sessions.select("trace_id", F.explode(own).alias("link"))
            .select("trace_id", F.col("link.a.seq").alias("from_seq"), F.col("link.a.service").alias("from_service"),
                    F.col("link.b.seq").alias("to_seq"), F.col("link.b.service").alias("to_service")))


def trace_chain_stream(source: DataFrame, out: str, checkpoint: str, delay: str = "1 hour",
                       gap_minutes: int = 30, trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Link each error to the previous error of its trace in event time.

    Errors without a trace id are dropped before they reach the watermark
    (the filter is pushed into the scan), so only traced errors move event
    time forward; a bounded replay is closed by a late error of a trace of
    its own, which yields no link. Copies, and errors older than the
    watermark, are left out before errors are linked, so written links are final.
    """
    errors = (source.withWatermark("ts", delay)
              .where(F.col("trace_id").isNotNull())
              .select("trace_id", "seq", "ts", "service")
              .dropDuplicates())
    return _file_sink(chain_links(errors, gap_minutes), out, checkpoint, trigger, partition=None)


# ---------------------------------------------------------------- telemetry graph

def telemetry_stream(events: DataFrame, errors: DataFrame, store_root: str, checkpoint: str,
                     trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Merge task events and errors into the stored telemetry graph as they arrive.

    The Service table of the graph is the metrics table: after each micro-batch
    it holds the errors, restarts and uptime of all services so far. Both
    sources form one query, so the graph has one writer. Records that the
    graph already holds change nothing, so a batch repeated after a restart is
    not counted twice.
    """
    arriving = events.select(F.struct("*").alias("event")).unionByName(
        errors.select(F.struct("*").alias("error")), allowMissingColumns=True)

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        telemetry.merge_arrivals(GraphStore(batch.sparkSession, store_root),
                                 batch.where("event is not null").select("event.*"),
                                 batch.where("error is not null").select("error.*"))
        batch.unpersist()

    return (arriving.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(merge).trigger(**trigger).start())
