"""Readers for the raw file shapes graph jobs start from: headed CSV and JSON.

``read_csv_table`` handles the quirks of hand-kept CSV exports (bare CR line
ends, quoted commas, doubled quotes). ``read_json_lines`` is the scalable
route for record files; ``read_json_array`` keeps the order of a small file
holding one top-level JSON array, as exported by many tools.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weftgraph.session import checkpoint_dir


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType,
                   casts: dict[str, T.DataType] | None = None, line_end: str | None = None) -> DataFrame:
    """Read a headed CSV with a declared all-text schema, then cast columns.

    An empty field is null. ``escape='"'`` makes a doubled quote inside a
    quoted field one quote; ``multiLine`` lets quoted notes span lines, so a
    file is read by one task: spread large tables over many files. Line ends
    are detected per file unless ``line_end`` names them.
    Casts never fail the job: text that does not parse becomes null.
    """
    reader = (spark.read.schema(schema)
              .option("header", True)
              .option("escape", '"')
              .option("multiLine", True)
              .option("mode", "PERMISSIVE"))
    if line_end is not None:
        reader = reader.option("lineSep", line_end)
    df = reader.csv(path)
    for column, dtype in (casts or {}).items():
        df = df.withColumn(column, F.expr(f"try_cast(`{column}` AS {dtype.simpleString()})"))
    return df


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON Lines records with a declared schema; missing keys are null."""
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)


def read_numbered_json_lines(spark: SparkSession, path: str, schema: T.StructType,
                             order_col: str = "seq") -> DataFrame:
    """JSON Lines records with their place over all files, in name order, from 1.

    Files are read in splits, in parallel. Spark's increasing ids are
    consecutive within a split, so a record's place is its distance from the
    first id of its split plus the records in earlier splits. The records are
    checkpointed first, so both are counted from one reading, and so are the
    counts, one row per split, so each use of the result reads the records once.
    """
    checkpoint_dir(spark)
    split = ["_file", "_start"]
    rows = (read_json_lines(spark, path, schema)
            .select("*", F.col("_metadata.file_path").alias("_file"),
                    F.col("_metadata.file_block_start").alias("_start"))
            .withColumn("_id", F.monotonically_increasing_id()).checkpoint())
    earlier = Window.orderBy(*split).rowsBetween(Window.unboundedPreceding, -1)  # one row per split
    splits = (rows.groupBy(*split).agg(F.min("_id").alias("_first"), F.count("*").alias("_rows"))
              .withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))).checkpoint())
    return (rows.join(F.broadcast(splits), split)
            .select(*[c for c in schema.fieldNames() if c != order_col],
                    (F.col("_before") + F.col("_id") - F.col("_first") + 1).alias(order_col)))


def read_json_array(spark: SparkSession, path: str, schema: T.StructType,
                    order_col: str = "seq") -> DataFrame:
    """Read files that each hold one top-level JSON array of records.

    Each file is one task (a whole-file read), so this suits exported samples
    and small reference files; ``order_col`` numbers the records in file order.
    """
    raw = spark.read.text(path, wholetext=True)
    parsed = raw.select(
        F.posexplode(F.from_json("value", T.ArrayType(schema))).alias(order_col, "rec"))
    return parsed.select(order_col, "rec.*").select(*schema.fieldNames(), order_col)
