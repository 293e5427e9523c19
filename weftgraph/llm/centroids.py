"""Centroid clustering in exact integer arithmetic.

Centroids are sorted by the mean of their components. The search for a
vector's nearest centroid starts at the vector's own mean and goes outward to
the side whose mean is closer. The difference in means alone gives a least
distance, which ends the search once it is beyond the best found; together
with the difference in deviations it rejects single centroids. What is left is
settled by the integer distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weftgraph.llm.tables import read_table, settle
from weftgraph.llm.vectors import integers, matrix

LONG_MAX = np.iinfo(np.int64).max
_SLACK = 1e-9  # keeps rounding from rejecting a centroid as near as the best
_AT_ONCE = 4096


def _mean_and_deviation(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both scaled by the root of the width, so that differences are distances."""
    rows = rows.astype(np.float64)
    mean = rows.mean(axis=1, keepdims=True)
    return mean[:, 0] * np.sqrt(rows.shape[1]), np.linalg.norm(rows - mean, axis=1)


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of every point, the smaller one on ties,
    and the squared distance (the largest long if beyond it)."""
    widest = max(np.abs(points.astype(np.float64)).max(), np.abs(centroids.astype(np.float64)).max())
    if 4 * widest ** 2 * points.shape[1] >= 2.0 ** 62:  # squares would overflow a long
        points, centroids = points.astype(object), centroids.astype(object)
    mean, deviation = _mean_and_deviation(points)
    means, deviations = _mean_and_deviation(centroids)
    order = np.argsort(means, kind="stable")
    ranked = np.r_[-np.inf, means[order], np.inf]  # a guard on either side is never nearer
    below = np.searchsorted(means[order], mean)
    above = below + 1
    number = np.full(len(points), len(centroids))
    best = np.full(len(points), 2 ** 200 if points.dtype == object else LONG_MAX, dtype=points.dtype)  # none yet
    open_ = np.arange(len(points))
    for _ in range(len(centroids)):
        down, up = mean[open_] - ranked[below[open_]], ranked[above[open_]] - mean[open_]
        gap = np.minimum(down, up)
        limit = best[open_].astype(np.float64) * (1 + _SLACK) + _SLACK * (1 + mean[open_] ** 2 + deviation[open_] ** 2)
        near = gap ** 2 <= limit
        open_, gap, down, up, limit = open_[near], gap[near], down[near], up[near], limit[near]
        if not len(open_):
            break
        lower = down <= up
        candidate = order[np.where(lower, below[open_], above[open_]) - 1]
        below[open_[lower]] -= 1
        above[open_[~lower]] += 1
        left = gap ** 2 + (deviation[open_] - deviations[candidate]) ** 2 <= limit
        at, candidate = open_[left], candidate[left]
        distance = ((points[at] - centroids[candidate]) ** 2).sum(axis=1)
        better = (distance < best[at]) | (distance == best[at]) & (candidate < number[at])
        best[at[better]], number[at[better]] = distance[better], candidate[better]
    return number, np.minimum(best, LONG_MAX).astype(np.int64)


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, _AT_ONCE):
            some = batch.slice(start, _AT_ONCE)
            yield some.column(0), matrix(some.column(1), width)


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids moved to the floored mean of their vectors; those without
    vectors stay. Every task sends one sum per centroid."""
    count, width = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((count, width + 1), dtype=object)  # the last column counts vectors
        for _, points in _blocks(batches, width):
            number, _ = nearest(points, centroids)
            if np.abs(points.astype(np.float64)).max() * _AT_ONCE >= 2.0 ** 62:
                points = points.astype(object)
            for c in np.unique(number):
                sums[c, :-1] += points[number == c].sum(axis=0)
                sums[c, -1] += int((number == c).sum())
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(count), pa.int32()),
             pa.array([[Decimal(int(x)) for x in row] for row in sums], pa.list_(pa.decimal128(38, 0)))], ["cluster", "sums"])

    total = np.zeros((count, width + 1), dtype=object)
    parts = vectors.select("id", "vector").mapInArrow(add, "cluster int, sums array<decimal(38,0)>")
    for cluster, at, x in (parts.select("cluster", F.posexplode("sums")).groupBy("cluster", "pos").agg(F.sum("col"))
                           .collect()):
        total[cluster, at] = int(x)
    return np.array([[x // row[-1] for x in row[:-1]] if row[-1] else old.tolist()
                     for row, old in zip(total, centroids)], dtype=np.int64)


def cluster(vectors: DataFrame, starts: list[list[int]], rounds: int) -> tuple[DataFrame, np.ndarray]:
    """(``id``, ``cluster``, ``distance``) of every row, and the centroids.

    ``vectors`` has an ``id`` and a ``vector`` of longs, all as wide as the
    ``starts`` (at least one). Each round assigns all vectors and moves the
    centroids; the result is a last assignment. Repeated rows count each.
    """
    centroids = np.array(starts, dtype=np.int64)
    width = centroids.shape[1]
    for _ in range(rounds):
        before, centroids = centroids, moved(vectors, centroids)
        if (before == centroids).all():
            break

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, points in _blocks(batches, width):
            number, distance = nearest(points, centroids)
            yield pa.RecordBatch.from_arrays([ids, pa.array(number.astype(np.int32)), pa.array(distance)],
                                             ["id", "cluster", "distance"])

    kind = vectors.schema["id"].dataType.simpleString()
    return vectors.select("id", "vector").mapInArrow(assign, f"id {kind}, cluster int, distance long"), centroids


def clustered(embeddings: DataFrame, clusters: int, rounds: int, scale: int, width: int, seed: int,
              id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per usable vector: id, ``cluster``, ``distance`` (squared),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and
    over all) and ``centroid_sha256`` (of the centroid's components).

    Usable are vectors of exactly ``width`` components, none null or not
    finite; a component x counts as floor(``scale`` * x). The first centroids
    are the vectors whose ``seed:id`` has the smallest SHA-256, all if there are
    fewer than ``clusters``. Repeated rows count each; a null id is kept; an
    empty table gives no rows. Sums beyond a long become its limit.
    """
    vectors = settle(integers(embeddings, scale, id_col, vector_col).where(F.size("vector") == width))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    starts = [r["vector"] for r in vectors.orderBy(drawn, "vector").limit(clusters).collect()]
    facts = []
    if starts:
        found, centroids = cluster(vectors, starts, rounds)
        found = settle(found)
        sums = {r["cluster"]: int(r["total"]) for r in found.groupBy("cluster")
                .agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
        whole = min(sum(sums.values()), int(LONG_MAX))
        facts = [(c, min(total, int(LONG_MAX)), whole, sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
                 for c, total in sums.items()]
    else:
        found = vectors.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"))
    known = embeddings.sparkSession.createDataFrame(
        facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(known), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings of 64 components in eight clusters, after ten rounds."""
    return clustered(read_table(spark, tables_dir, "embeddings"), clusters=8, rounds=10, scale=1024, width=64, seed=3)
