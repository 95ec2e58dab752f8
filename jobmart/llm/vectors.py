"""Vector columns: which rows count, and their way into numpy matrices."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def clean_vectors(rows: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """(id, vector in double precision): one row per id, the smallest of its vectors.

    Rows with a null id or a vector that is null, empty, zero or holds null or non-finite
    components are left out.
    """
    v = F.col(vector)
    finite = F.forall(v, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    kept = rows.where(F.col(vec_id).isNotNull() & v.isNotNull() & finite & F.exists(v, lambda x: x != 0))
    one = kept.groupBy(F.col(vec_id).alias("id")).agg(F.min(v).alias("vector"))
    return one.select("id", F.col("vector").cast("array<double>").alias("vector"))


def vector_matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a group whose vectors have equal length."""
    flat = rows["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return rows["id"].to_numpy(), flat.reshape(rows.num_rows, -1)


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; the largest component is taken out first, against overflow."""
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))
