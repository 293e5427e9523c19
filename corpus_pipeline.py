"""From raw documents to sharded training text.

Five stages, each reading what the one before wrote: quality rules, near
duplicates, benchmark passages, source mix and shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weftgraph.llm.decontamination import remove_leaks
from weftgraph.llm.mixing import mix
from weftgraph.llm.quality import keep_good
from weftgraph.llm.sharding import with_shard
from weftgraph.llm.simhash import drop_near_duplicates
from weftgraph.llm.tables import read_table
from weftgraph.llm.token_counts import default_vocabulary, read_vocabulary, with_token_counts
from weftgraph.session import fresh_dir

SHARDS = 24


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules. Null and empty texts do not; copies
    and repeated rows are judged alike."""
    return keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies. Rows that
    repeat its id stay, and so do rows without an id."""
    return drop_near_duplicates(docs, shingle=3, most_bits=3)


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages, and with their new lengths. A
    document of which nothing is left goes; null texts stay as they are."""
    cut = remove_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the source mix reads them, in reading order. Sources
    are weighed by tokens; a null source is one of its own, rows without an id
    are read once, and rows that repeat an id stay together."""
    counted = with_token_counts(docs, read_vocabulary(default_vocabulary()))
    return mix(counted, F.col("n_tokens")).select(docs.columns)


def sharded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the shard each belongs to, in the order they come. Equal
    ids share a shard, and so do rows without an id."""
    return with_shard(docs, SHARDS)


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("decontamination", clean_documents),
    ("mixing", mixed_documents),
    ("sharding", sharded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables. What each stage
    keeps is written below the session's shared folder."""
    folder = fresh_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
