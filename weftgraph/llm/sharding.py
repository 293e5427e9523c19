"""Stable sharding by jump consistent hashing, as column expressions.

A row's shard follows from its key and the number of shards alone, so there is
no ring or assignment table to keep. When a shard is appended, each row either
stays or moves to the new shard.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weftgraph.llm.tables import let, read_table, text_or_empty

# Constants of the published jump consistent hash: the multiplier of its
# 64-bit generator, and the 31 high bits that each draw uses.
MULTIPLIER = Decimal(2862933555777941757)
WORD = Decimal(2**64)
LOW_BITS = Decimal(2**33)
DRAWS = float(2**31)

_STATE = "struct<key: decimal(20,0), bucket: bigint, jump: bigint>"


def jump_shard(key: Column, shards: int) -> Column:
    """Shard (0 to ``shards - 1``) of a 64-bit key.

    Jumps are few (about the logarithm of ``shards``), so a short fold settles
    nearly every key, and only keys it leaves open go through the full one.
    Decimals hold the unsigned 64-bit products, which would overflow a long.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")

    def step(state: Column, _) -> Column:
        def jumped(key: Column) -> Column:
            draw = F.call_function("div", key, F.lit(LOW_BITS)) + F.lit(1)
            target = F.floor((state["jump"] + 1) * (F.lit(DRAWS) / draw.cast("double")))
            return F.struct(key, state["jump"], target).cast(_STATE)

        drawn = ((state["key"] * F.lit(MULTIPLIER) + F.lit(Decimal(1))) % F.lit(WORD)).cast("decimal(20,0)")
        return F.when(state["jump"] >= shards, state).otherwise(let(drawn, jumped))

    unsigned = key.cast("decimal(20,0)") + F.when(key < 0, F.lit(WORD)).otherwise(F.lit(Decimal(0)))
    start = F.struct(unsigned, F.lit(-1), F.lit(0)).cast(_STATE)
    usual = min(shards, 8 + 2 * math.ceil(math.log(shards + 1)))
    folded = F.aggregate(F.sequence(F.lit(1), F.lit(usual)), start, step)
    return let(folded, lambda s: F.when(s["jump"] >= shards, s["bucket"]).otherwise(
        F.aggregate(F.sequence(F.lit(1), F.lit(shards)), s, step)["bucket"])).cast("int")


def with_shard(docs: DataFrame, shards: int, id_col: str = "doc_id", into: str = "shard") -> DataFrame:
    """``docs`` with the shard of each row; an existing column of that name is
    replaced. Equal ids share a shard; null ids share one too."""
    return docs.withColumn(into, jump_shard(F.xxhash64(F.col(id_col)), shards))


def shard_manifest(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
                   slices: int = 1024) -> DataFrame:
    """One row per document: its shard, its slot there and its checks.

    Columns: the id, ``size`` (UTF-8 bytes of the text plus 8), ``text_crc32``,
    ``law`` (always ``key``), ``shard``, ``slot`` (0, 1, ... within the shard)
    and ``grown_shard`` (the shard once one more is appended). A null text
    counts as empty. Repeated rows get slots of their own; an empty table gives
    no rows; other columns of ``docs`` are not read.

    Slots are numbered per slice of a shard and shifted by the rows in earlier
    slices, so no task holds a whole shard. Only ids are read to count slices.
    """
    placed = with_shard(docs.select(F.col(id_col), text_or_empty(text_col).alias("__text")), shards, id_col)
    placed = placed.withColumn("__slice", F.pmod(F.xxhash64(F.lit("slice"), F.col(id_col)), F.lit(slices)))
    before = Window.partitionBy("shard").orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("shard", "__slice").agg(F.count("*").alias("__rows"))
               .select("shard", "__slice", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__offset")))
    text = F.col("__text").cast("binary")
    rows = placed.select(id_col, (F.octet_length("__text") + F.lit(8)).cast("long").alias("size"),
                         F.crc32(text).alias("text_crc32"), "shard", "__slice")
    within = Window.partitionBy("shard", "__slice").orderBy(id_col, "text_crc32", "size")
    return (rows.withColumn("__row", F.row_number().over(within)).join(offsets, ["shard", "__slice"])
            .select(id_col, "size", "text_crc32", F.lit("key").alias("law"), "shard",
                    (F.col("__offset") + F.col("__row") - 1).cast("long").alias("slot"),
                    jump_shard(F.xxhash64(F.col(id_col)), shards + 1).alias("grown_shard")))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards."""
    return shard_manifest(read_table(spark, tables_dir, "documents"), shards=24)
