"""Declared schemas of the raw input tables and a reader that never infers.

Each table is one Parquet dataset named ``<name>.parquet`` under a tables
folder. Reading with the declared schema keeps types stable across files and
lets Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _TS, _D = T.StringType(), T.LongType(), T.TimestampType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Battle reports as a headed CSV gives them: every field text but the number.
CONTESTS = _schema(
    ("name", _S), ("year", _S), ("battle_number", _L),
    ("attacker_king", _S), ("defender_king", _S),
    ("attacker_1", _S), ("attacker_2", _S), ("attacker_3", _S), ("attacker_4", _S),
    ("defender_1", _S), ("defender_2", _S), ("defender_3", _S), ("defender_4", _S),
    ("attacker_outcome", _S), ("battle_type", _S), ("major_death", _S), ("major_capture", _S),
    ("attacker_size", _S), ("defender_size", _S),
    ("attacker_commander", _S), ("defender_commander", _S),
    ("summer", _S), ("location", _S), ("region", _S), ("note", _S),
)

TASK_EVENTS = _schema(
    ("seq", _L), ("ts", _TS), ("service", _S), ("task_id", _S), ("event", _S),
    ("cluster", _S), ("cpu", _L), ("memory", _L), ("dependencies", T.ArrayType(_S)),
    ("reason", _S), ("exit_code", _L),
)

ERROR_LOGS = _schema(
    ("seq", _L), ("ts", _TS), ("service", _S), ("level", _S), ("message", _S), ("trace_id", _S),
)

SERVICE_DEPS = _schema(("service", _S), ("depends_on", T.ArrayType(_S)))

KB_DOCS = _schema(
    ("doc_id", _S), ("title", _S), ("content", _S), ("type", _S),
    ("tags", T.ArrayType(_S)), ("updated_at", _TS), ("seq", _L),
)

QUESTIONS = _schema(("question_id", _L), ("asked_at", _TS), ("channel", _S), ("question", _S))

TRAINING_ROWS = _schema(
    ("row_id", _L), ("features", T.ArrayType(_D)), ("label", _L), ("collected_at", _TS),
)

PREDICT_REQUESTS = _schema(
    ("request_id", _L), ("received_at", _TS), ("replica", _S), ("body", _S),
)

TEXT_REQUESTS = _schema(("request_id", _L), ("received_at", _TS), ("body", _S))

SCHEMAS: dict[str, T.StructType] = {
    "contests": CONTESTS,
    "task_events": TASK_EVENTS,
    "error_logs": ERROR_LOGS,
    "service_deps": SERVICE_DEPS,
    "kb_docs": KB_DOCS,
    "questions": QUESTIONS,
    "training_rows": TRAINING_ROWS,
    "predict_requests": PREDICT_REQUESTS,
    "text_requests": TEXT_REQUESTS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
