"""Nearest neighbours of a set of query vectors, exact, without a join."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERIES_AT_ONCE = 4096  # what the driver and every task hold
_ITEMS_AT_ONCE = 2048


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _closest(numbers: np.ndarray, queries: np.ndarray, k: int):
    """Arrow rows (id, vector) -> the ``k`` best of a partition for each query."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.full((len(queries), k), -np.inf)
        ids = np.full((len(queries), k), None, dtype=object)
        for batch in batches:
            for start in range(0, batch.num_rows, _ITEMS_AT_ONCE):
                part = batch.slice(start, _ITEMS_AT_ONCE)
                items = part.column(1).flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)
                names = np.array(part.column(0).to_pylist(), dtype=object)
                close = queries @ _unit(items).T
                if len(names) > k:
                    top = np.argpartition(-close, k - 1, axis=1)[:, :k]
                    close, names = np.take_along_axis(close, top, axis=1), names[top]
                else:
                    names = np.broadcast_to(names, close.shape)
                both, both_ids = np.hstack([best, close]), np.hstack([ids, names])
                top = np.argsort(-both, axis=1, kind="stable")[:, :k]
                best, ids = np.take_along_axis(both, top, axis=1), np.take_along_axis(both_ids, top, axis=1)
        found = best > -np.inf
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(numbers, found.sum(axis=1))), pa.array(ids[found].tolist(), type=pa.string()),
             pa.array(best[found])], ["number", "item", "similarity"])

    return run


def nearest(queries: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """The ``k`` items most similar to each query by cosine:
    ``(number, rank, item, similarity)``.

    ``queries`` has a distinct ``number`` and a ``vector``, and must return the
    same rows whenever it is read; ``items`` has a text ``item``, each once, and
    a ``vector``. No vector is null or all zero. Queries go out in blocks of
    bounded size. Every task keeps the best of its items for each query of the
    block, so what is shuffled depends on the queries and not on the items.
    """
    blocks = 1 + queries.count() // QUERIES_AT_ONCE
    found = []
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("number"), F.lit(blocks)) == block).select("number", "vector").collect()
        if rows or not found:
            vectors = _unit(np.array([r["vector"] for r in rows])) if rows else np.empty((0, 1))
            search = _closest(np.array([r["number"] for r in rows], dtype=np.int64), vectors, k)
            found.append(items.select("item", "vector").where(F.lit(bool(rows)))
                         .mapInArrow(search, "number long, item string, similarity double"))
    order = Window.partitionBy("number").orderBy(F.col("similarity").desc(), "item")
    return (reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("number", "rank", "item", "similarity"))
