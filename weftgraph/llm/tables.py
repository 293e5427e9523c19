"""Reading the text tables and cutting lineage, shared by the jobs here."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weftgraph.session import checkpoint_dir


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def settle(df: DataFrame) -> DataFrame:
    """The same rows read back from the shared checkpoint folder.

    Work before this point is neither repeated by later jobs nor lost with an
    executor.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, even inside a
    branch that most rows skip."""
    return F.get(F.transform(F.array(value), body), F.lit(0))
