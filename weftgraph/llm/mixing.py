"""Mixing sources by temperature.

Source token shares are raised to an exponent below one and normalised, which
lifts small sources. The exponent is bisected until the mix is as even as
asked for, or as far as the limit on repetition lets it. The weights become an
order of documents: each source is read in passes over shuffled blocks, and the
last pass stops when the source's budget is spent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weftgraph.llm.tables import read_table, settle, text_or_empty

BLOCKS = 1024  # per source
_HALVINGS_PER_PASS, _PASSES = 5, 6


def _statistics(sources: DataFrame, exponents: list[float]) -> dict[float, tuple[float, float]]:
    """(entropy as a share of its maximum, most passes over a source) of the mix
    at each exponent, from one pass over the table of sources.

    The budget is the least that reads every source once in full.
    """
    share = F.col("share")
    one = sources.withColumn("e", F.explode(F.array(*[F.lit(float(e)) for e in exponents])))
    rows = one.groupBy("e").agg(
        F.sum(F.pow(share, "e")).alias("z"), F.sum(F.pow(share, "e") * F.log(share)).alias("y"),
        F.count("*").alias("n"), F.max(F.pow(share, F.col("e") - 1)).alias("most"),
        F.min(F.pow(share, F.col("e") - 1)).alias("least")).withColumns({
            "even": F.when(F.col("n") > 1, (F.log("z") - F.col("e") * F.col("y") / F.col("z")) / F.log("n")).otherwise(1.0),
            "passes": F.col("most") / F.col("least")})
    return {r["e"]: (r["even"], r["passes"]) for r in rows.collect()}


def fit_exponent(sources: DataFrame, evenness: float, most_passes: float) -> float:
    """The largest exponent in [0, 1] whose mix has at least ``evenness`` of the
    greatest entropy, raised as needed to read no source over ``most_passes``
    times. Both measures are monotonic, so each is found by bisection; a pass
    over the sources halves the interval several times."""
    def bisect(fits) -> tuple[float, float]:
        low, high = 0.0, 1.0
        for _ in range(_PASSES):
            steps = 2 ** _HALVINGS_PER_PASS
            grid = [low + (high - low) * k / steps for k in range(steps + 1)]
            values = _statistics(sources, grid)
            first_bad = next((k for k, e in enumerate(grid) if e in values and not fits(*values[e])), None)
            if first_bad is None:
                return high, high
            if first_bad == 0:
                return low, low
            low, high = grid[first_bad - 1], grid[first_bad]
        return low, high

    even_enough, _ = bisect(lambda even, passes: even >= evenness - 1e-12)
    _, few_passes = bisect(lambda even, passes: passes > most_passes + 1e-12)
    too_many_at_zero = _statistics(sources, [0.0]).get(0.0, (1.0, 1.0))[1] > most_passes + 1e-12
    return max(even_enough, few_passes) if too_many_at_zero else even_enough


def mixing_plan(docs: DataFrame, tokens: Column, evenness: float = 0.9, most_passes: float = 4.0,
                id_col: str = "doc_id", source_col: str = "source", seed: int = 0) -> DataFrame:
    """One row per document and pass in which it is read.

    Columns: the id, the source, ``epoch`` (0, 1, ...) and ``position`` in
    [0, 1): reading in this order keeps the target weights at every point.

    The budget is the least that reads every source once in full, so every
    document comes at least once. A null source is a source of its own, sources
    without tokens are read once, documents without tokens go with their block,
    and rows that repeat an id stay together. Documents fall into blocks by a
    hash of their id, so no source is sorted or summed in one task.
    """
    rows = settle(docs.select(id_col, source_col, F.coalesce(tokens, F.lit(0)).cast("long").alias("tokens"),
                              F.xxhash64(F.lit(seed), F.col(id_col)).alias("draw"))
                  .withColumn("block", F.pmod(F.xxhash64("draw"), F.lit(BLOCKS)).cast("int")))
    blocks = settle(rows.groupBy(source_col, "block").agg(F.sum("tokens").alias("tokens")))
    totals = blocks.groupBy(source_col).agg(F.sum("tokens").alias("total"))
    counted = totals.where("total > 0")
    everything = counted.agg(F.sum("total")).first()[0] or 1
    shares = settle(counted.withColumn("share", F.col("total") / F.lit(float(everything))))
    exponent = fit_exponent(shares, evenness, most_passes)
    gain = F.pow("share", F.lit(exponent - 1))
    least = shares.agg(F.min(gain)).first()[0] or 1.0
    passes = totals.join(shares.select(F.col(source_col).alias("__s"), "share"),
                         F.col(source_col).eqNullSafe(F.col("__s")), "left").select(
        F.col(source_col).alias("__source"), "total",
        F.greatest(F.lit(1.0), F.coalesce(gain / F.lit(least), F.lit(1.0))).alias("passes"))

    # Each pass visits the blocks of a source in an order of its own.
    epochs = (passes.withColumn("epoch", F.explode(F.sequence(F.lit(0), (F.ceil("passes") - 1).cast("int"))))
              .withColumn("budget", F.round(F.least(F.lit(1.0), F.col("passes") - F.col("epoch")) * F.col("total"))
                          .cast("long")))
    order = Window.partitionBy("__source", "epoch").orderBy(F.xxhash64(F.lit(seed), "epoch", "block"))
    visits = (blocks.withColumnRenamed("tokens", "in_block")
              .join(epochs, F.col(source_col).eqNullSafe(F.col("__source")))
              .withColumn("before", F.coalesce(F.sum("in_block").over(order.rowsBetween(Window.unboundedPreceding, -1)),
                                               F.lit(0)))
              .withColumn("room", F.col("budget") - F.col("before"))
              .where((F.col("epoch") == 0) | (F.col("room") > 0))
              .select(F.col("__source"), F.col("block").alias("__block"), "epoch", "before", "in_block", "room",
                      "total", "passes"))
    visits = settle(visits)

    # Where a budget ends inside a block, its documents are taken in drawn order.
    within = Window.partitionBy(source_col, "block", "epoch").orderBy("draw").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    same = F.col(source_col).eqNullSafe(F.col("__source")) & (F.col("block") == F.col("__block"))
    cut = (F.col("room") < F.col("in_block")) & (F.col("epoch") > 0)
    partial = (rows.join(visits.where(cut), same).withColumn("spent", F.sum("tokens").over(within))
               .where(F.col("spent") <= F.col("room")))
    taken = rows.join(visits.where(~cut), same).unionByName(partial.drop("spent"))
    inside = (F.col("draw") / F.lit(2.0**64) + 0.5) * F.col("in_block")
    position = (F.col("epoch") + F.when(F.col("total") > 0, (F.col("before") + inside) / F.col("total"))
                .otherwise(F.col("draw") / F.lit(2.0**64) + 0.5)) / F.col("passes")
    return taken.select(id_col, source_col, "epoch", F.least(position, F.lit(1 - 2.0**-53)).alias("position"))


def mix(docs: DataFrame, tokens: Column, evenness: float = 0.9, most_passes: float = 4.0, id_col: str = "doc_id",
        source_col: str = "source", seed: int = 0) -> DataFrame:
    """``docs`` in reading order, each row as often as the mix reads it.

    The order holds over the partitions of the result and the files written from
    it, so repeated documents are far apart. Rows with a null id are read once,
    at a random place; rows that repeat an id stay together.
    """
    plan = mixing_plan(docs.where(F.col(id_col).isNotNull()), tokens, evenness, most_passes, id_col, source_col, seed)
    places = plan.groupBy(id_col).agg(F.collect_set("position").alias("__places"))
    anywhere = F.array(F.rand(seed))
    return (docs.join(places, id_col, "left")
            .withColumn("__place", F.explode(F.coalesce("__places", anywhere)))
            .orderBy("__place").select(docs.columns))


def word_count(text_col: str = "text") -> Column:
    """Words between white space, the token measure of the jobs here."""
    return F.regexp_count(text_or_empty(text_col), F.lit("[^ \\t-\\r]+"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading order of all documents."""
    return mixing_plan(read_table(spark, tables_dir, "documents"), word_count())
