"""Embeddings as integer vectors, shared by the jobs that compare them exactly."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXACT = 2.0 ** 53  # integers below this are exact as doubles


def finite(vector: str) -> Column:
    """Whether a vector is there and has no null, infinite or NaN component."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))),
                      F.lit(False))


def integers(vectors: DataFrame, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """(``id``, ``vector``) of the finite vectors, each component x turned into
    floor(scale * x). Components outside the range of a long become its limit."""
    return (vectors.where(finite(vector_col))
            .select(F.col(id_col).alias("id"),
                    F.transform(vector_col, lambda x: F.floor(x.cast("double") * F.lit(float(scale)))).alias("vector")))


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of lists as a matrix of longs, missing last components being 0."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width), dtype=np.int64)
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out
