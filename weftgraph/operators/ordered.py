"""Order-dependent operators: latest row per key and next row within a group.

A DataFrame has no input order, so every operator here takes an explicit
order column. Neither one gathers a whole group into one task: latest-per-key
is a partial (map-side) aggregation, and next-in-group works in bounded
slices of the order column, so a hot group (one trace holding a large share
of all rows) is spread over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weftgraph.session import checkpoint_dir

# Width of one slice of the order column in ``link_next``. A window task holds
# at most this many rows of one group; the stitching step sees one row per
# non-empty slice.
DEFAULT_SLICE = 1 << 20


def latest_per_key(df: DataFrame, keys: list[str], order: str, cols: list[str]) -> DataFrame:
    """One row per key with ``cols`` taken from its row of highest ``order``.

    Rows sharing an order value within a key must be copies. ``max_by`` over a
    struct is an ordinary aggregate, so it combines map-side before the
    shuffle and a hot key costs one partial row per task.
    """
    fields = [c for c in dict.fromkeys([order, *cols]) if c not in keys]
    picked = F.max_by(F.struct(*[F.col(c) for c in fields]), F.col(order)).alias("_last")
    return df.groupBy(*keys).agg(picked).select(*keys, "_last.*")


def earliest_per_key(df: DataFrame, keys: list[str], order: str, cols: list[str]) -> DataFrame:
    """One row per key with ``cols`` taken from its row of lowest ``order``."""
    fields = [c for c in dict.fromkeys([order, *cols]) if c not in keys]
    picked = F.min_by(F.struct(*[F.col(c) for c in fields]), F.col(order)).alias("_first")
    return df.groupBy(*keys).agg(picked).select(*keys, "_first.*")


def link_next(df: DataFrame, group: list[str], order: str | list[str], payload: list[str],
              slice_width: int = DEFAULT_SLICE) -> DataFrame:
    """Pair every row with the next row of its group in ``order``.

    ``order`` is one column or a list of columns (compared left to right);
    the first must be integral. Returns ``group``, the order columns,
    ``payload`` and a struct ``next`` holding the following row's order
    columns and payload (null for the last row). Rows equal in all order
    columns are treated as copies of one record.

    The group is cut into slices of ``slice_width`` values of the first order
    column; a window finds the successor inside each slice, and the last row
    of a slice is joined to the first row of the next non-empty slice of its
    group, so no task holds more than one slice of a hot group.
    """
    keys = [order] if isinstance(order, str) else list(order)
    fields = [*keys, *[p for p in payload if p not in keys]]
    rec = F.struct(*[F.col(c) for c in fields])
    sliced = df.select(*group, *fields).withColumn("_slice", F.floor(F.col(keys[0]) / F.lit(slice_width)))
    inner = Window.partitionBy(*group, "_slice").orderBy(*keys)
    same = reduce(lambda a, b: a & b, [F.col(f"next.{k}") == F.col(k) for k in keys])
    paired = (sliced.withColumn("next", F.lead(rec).over(inner))
              .where(F.col("next").isNull() | ~same))
    first = F.min(F.struct(*[F.col(c) for c in fields])).alias("_first")
    firsts = sliced.groupBy(*group, "_slice").agg(first)
    follow = (firsts.withColumn("_follow", F.lead("_first").over(Window.partitionBy(*group).orderBy("_slice")))
              .select(*group, "_slice", "_follow"))
    tails = (paired.where(F.col("next").isNull())
             .join(follow, [*group, "_slice"], "left")
             .withColumn("next", F.col("_follow")).drop("_follow"))
    inside = paired.where(F.col("next").isNotNull())
    return inside.unionByName(tails).drop("_slice")


def ordered_values(df: DataFrame, group: list[str], order: str, value: str,
                   slice_width: int = DEFAULT_SLICE) -> DataFrame:
    """Per group, ``value`` of every distinct record in ``order``, as an array.

    Copies (same order and value) are dropped before anything is collected.
    Sorting happens per slice in parallel; the final step concatenates the
    sorted slices in slice order.
    """
    sliced = df.select(*group, order, value).distinct().withColumn("_slice", F.floor(F.col(order) / F.lit(slice_width)))
    parts = (sliced.groupBy(*group, "_slice")
             .agg(F.sort_array(F.collect_list(F.struct(order, value))).alias("_part")))
    whole = (parts.groupBy(*group)
             .agg(F.sort_array(F.collect_list(F.struct("_slice", "_part"))).alias("_parts")))
    return whole.select(*group, F.transform(F.flatten(F.transform("_parts", lambda p: p["_part"])),
                                            lambda r: r[value]).alias(value + "s"))


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Number rows 1..n in a total order without gathering them in one task.

    The rows are range-partitioned and sorted, each row gets its position
    within its sorted partition, and a table of per-partition counts (one
    row per partition, so its size is bounded by the partition count) turns
    those into global positions. The sorted rows are checkpointed so both
    passes see the same partitions.
    """
    checkpoint_dir(df.sparkSession)
    sorted_rows = (df.orderBy(*order)
                   .withColumn("_pos", F.monotonically_increasing_id())
                   .withColumn("_part", F.spark_partition_id())
                   .checkpoint(eager=True))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sorted_rows.groupBy("_part")
               .agg(F.count("*").alias("_n"), F.min("_pos").alias("_first"))
               .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))))
    ranked = sorted_rows.join(F.broadcast(offsets.select("_part", "_first", "_before")), "_part")
    return ranked.withColumn(name, (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("bigint")) \
        .drop("_part", "_pos", "_first", "_before")


def running_count(df: DataFrame, partition: list[str], order: list[Column],
                  name: str = "running_count") -> DataFrame:
    """1-based position of each row within its partition in the given order.

    Built on ``global_rank`` over (partition, order), so a partition holding
    a large share of the rows is still numbered by many tasks.
    """
    ranked = global_rank(df, [*[F.col(p).asc() for p in partition], *order], "_g")
    starts = ranked.groupBy(*partition).agg(F.min("_g").alias("_start"))
    return (ranked.join(starts, partition)
            .withColumn(name, (F.col("_g") - F.col("_start") + 1).cast("bigint"))
            .drop("_g", "_start"))
