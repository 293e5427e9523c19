"""Streaming sources: Parquet files arriving in a landing folder.

A table folder written by a batch job is itself a valid landing folder, so
the same reader replays a stored table as a stream or follows a folder that
upstream jobs keep adding files to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weftgraph.sources.tables import SCHEMAS


def file_stream(spark: SparkSession, folder: str, table: str, pattern: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``folder`` that match ``pattern`` (by
    default ``<table>.parquet``) with the declared schema of ``table``."""
    reader = (spark.readStream.schema(SCHEMAS[table])
              .option("pathGlobFilter", pattern or f"{table}.parquet"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
