"""Exact top-k inner products by buckets of vectors of similar length.

Items are ranked by length and cut into buckets of bounded size. The longest
ones give every query a first k-th best score, its threshold. Divided by the
query's length and the longest item of a bucket, the threshold becomes the
least cosine that an item of that bucket needs. Above 1, the bucket is skipped.
When it is high, few items have fitting values in the query's largest
coordinates, and only those are multiplied out; when it is low, all items that
are long enough are. Queries and buckets meet in cells of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weftgraph.llm.tables import read_table, settle
from weftgraph.llm.vectors import EXACT, integers, matrix
from weftgraph.operators.ordered import global_rank

CELL_NUMBERS = 1 << 18  # components of the items, and of the queries, of one cell
COORDINATES_FROM = 0.9  # least cosine from which coordinates prune more than they cost
FOCUS = 3  # coordinates looked at per query
_STEPS = 256  # known lengths along the ranking of all items
_QUERIES_AT_ONCE = 256
_SLACK = 1e-9  # keeps rounding from pruning an item that belongs in the result


def products(queries: np.ndarray, items: np.ndarray, exact: bool) -> np.ndarray:
    """Inner products of all rows; those beyond a long become its limit."""
    if exact:
        return (queries.astype(np.float64) @ items.astype(np.float64).T).astype(np.int64)
    limits = np.iinfo(np.int64)
    whole = queries.astype(object) @ items.astype(object).T
    return np.clip(whole, limits.min, limits.max).astype(np.int64)


def by_coordinates(query: np.ndarray, cosine: float, units: np.ndarray, order: np.ndarray,
                   columns: np.ndarray) -> np.ndarray:
    """Rows of ``units`` that can have ``cosine`` or more with the unit vector
    ``query``, judged by its largest coordinates. ``columns`` are the sorted
    columns of ``units`` and ``order`` the rows in that order."""
    focus = np.argsort(-np.abs(query))[:FOCUS]
    value = query[focus]
    spread = np.sqrt(np.maximum((1 - cosine ** 2) * (1 - value ** 2), 0)) + _SLACK
    low = np.where(-value >= cosine, -1 - _SLACK, value * cosine - spread)
    high = np.where(value >= cosine, 1 + _SLACK, value * cosine + spread)
    first = [np.searchsorted(columns[:, f], x) for f, x in zip(focus, low)]
    last = [np.searchsorted(columns[:, f], x, side="right") for f, x in zip(focus, high)]
    narrow = int(np.argmin(np.subtract(last, first)))
    rows = order[first[narrow]:last[narrow], focus[narrow]]
    near = units[np.ix_(rows, focus)]
    return rows[((near >= low) & (near <= high)).all(axis=1)]


def best_of_cell(queries: tuple, items: tuple, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(query id, item id, score) of up to ``k`` items for each query that
    reach its threshold. ``queries`` are ids, vectors and thresholds (least
    long: none yet), ``items`` ids and vectors."""
    (ids, vectors, least), (names, rows) = queries, items
    length = np.linalg.norm(vectors.astype(np.float64), axis=1)
    longs = np.linalg.norm(rows.astype(np.float64), axis=1)
    exact = length.max() * longs.max() < EXACT / 2
    open_ended = least == np.iinfo(np.int64).min
    reach = length * longs.max()
    cosine = np.where(reach > 0, least / np.where(reach > 0, reach, 1), np.where(least > 0, np.inf, 0))
    cosine[open_ended] = -np.inf

    def kept(at: np.ndarray, among: np.ndarray, scores: np.ndarray):
        """The best ``k`` of scores (queries ``at`` by items ``among``), ties to smaller ids."""
        own = ids[at][:, None] == names[among]
        bar = least[at]
        if open_ended[at].any() and len(among) > k:
            others = np.where(own, np.iinfo(np.int64).min, scores)
            bar = np.maximum(bar, np.partition(others, -k, axis=1)[:, -k])
        row, column = np.nonzero((scores >= bar[:, None]) & ~own)
        score, name = scores[row, column], names[among][column]
        sort = np.lexsort((name, -1 - score, row))  # -1 - score turns the order round without overflow
        row, score, name = row[sort], score[sort], name[sort]
        top = np.arange(len(row)) - np.searchsorted(row, row) < k
        return ids[at][row[top]], name[top], score[top]

    by_length = np.flatnonzero(cosine < COORDINATES_FROM)
    by_length = by_length[np.argsort(-cosine[by_length], kind="stable")]  # alike thresholds share a block
    for start in range(0, len(by_length), _QUERIES_AT_ONCE):
        at = by_length[start:start + _QUERIES_AT_ONCE]
        among = np.flatnonzero(longs >= cosine[at].min() * longs.max() * (1 - _SLACK))
        yield kept(at, among, products(vectors[at], rows[among], exact))
    by_coordinate = np.flatnonzero((cosine >= COORDINATES_FROM) & (cosine <= 1 + _SLACK))
    if len(by_coordinate):
        units = rows / np.where(longs > 0, longs, 1)[:, None]
        order = np.argsort(units, axis=0)
        columns = np.take_along_axis(units, order, axis=0)
        for q in by_coordinate:
            among = by_coordinates(vectors[q] / length[q], min(cosine[q], 1.0), units, order, columns)
            yield kept(np.array([q]), among, products(vectors[[q]], rows[among], exact))


def top_products(queries: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """(``query_id``, ``rank``, ``vec_id``, ``score``): the ``k`` items with the
    highest inner product for each query, fewer if there are no more.

    Both tables have a long ``id`` and a ``vector`` of longs; missing last
    components count as 0. Ties go to the smaller id. Items with the query's
    own id are left out, and so are rows without an id. A query id that is
    repeated counts once, with its smallest vector; repeated items count each.
    """
    items = items.where("id is not null")
    width, = items.agg(F.max(F.size("vector"))).first()
    asked = settle(queries.where("id is not null").groupBy("id").agg(F.min("vector").alias("vector")))
    n_queries, widest = asked.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = max(width or 0, widest or 0, 1)
    cell = max(k + 1, CELL_NUMBERS // width)

    def length(vector: str):
        return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))

    blocks = -(-n_queries // cell) or 1
    asked = (asked.withColumn("length", length("vector"))
             .withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")))
    ranked = settle(global_rank(items.select("id", "vector", length("vector").alias("length")),
                                [F.col("length").desc(), F.col("id")])
                    .withColumn("bucket", F.floor((F.col("rank") - 1) / cell).cast("int")))
    n_items = ranked.count()
    buckets = -(-n_items // cell)
    step = -(-buckets // _STEPS) or 1  # buckets between two known lengths
    longest = [r["longest"] for r in ranked.where(F.col("bucket") % step == 0).groupBy("bucket")
               .agg(F.max("length").alias("longest")).orderBy("bucket").collect()]

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            cell_queries = left["id"].to_numpy(), matrix(left["vector"], width), left["least"].to_numpy()
            found = list(best_of_cell(cell_queries, (right["item"].to_numpy(), matrix(right["row"], width)), k))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.empty(0, dtype=np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    def met(some_queries: DataFrame, some_items: DataFrame) -> DataFrame:
        spread = some_items.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        return (some_queries.select("bucket", "block", "id", "vector", "least").groupBy("bucket", "block")
                .cogroup(spread.select("bucket", "block", F.col("id").alias("item"), F.col("vector").alias("row"))
                         .groupBy("bucket", "block"))
                .applyInArrow(search, "query_id long, vec_id long, score long"))

    none = F.lit(np.iinfo(np.int64).min)
    first = settle(met(asked.withColumn("bucket", F.lit(0)).withColumn("least", none), ranked.where("bucket = 0")))
    found = first
    if buckets > 1:
        bars = first.groupBy(F.col("query_id").alias("id")).agg(F.count("*").alias("n"), F.min("score").alias("bar"))
        known = (asked.join(bars, "id", "left")
                 .withColumn("least", F.when(F.col("n") >= k, F.col("bar")).otherwise(none)))
        reached = F.size(F.filter(F.lit(longest), lambda x: x * F.col("length") * (1 + _SLACK) >= F.col("least")))
        last = F.least(reached * step, F.lit(buckets)) - 1
        rest = (known.withColumn("last", last).where("last >= 1")
                .withColumn("bucket", F.explode(F.sequence(F.lit(1), F.col("last")))))
        found = first.unionByName(met(rest, ranked.where("bucket > 0")))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def closest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 embeddings with the highest product for every twentieth one."""
    vectors = integers(read_table(spark, tables_dir, "embeddings"), 64, "vec_id", "embedding")
    return top_products(vectors.where("id % 20 = 0"), vectors, k=20)
