"""Exact nearest neighbours by cosine, as a block matrix join.

Queries and candidates are dealt into blocks, and every pair of blocks meets in one task.
There the vectors are coded as int8, whose tile of products gives every cosine up to an
error that the lengths of the coding residuals bound. Only candidates that this bound
leaves in the running are computed in double precision. Heaps merge each query's best of
all blocks. Products of int8 codes are whole numbers below 2^24 for up to 1,040
dimensions, so a float32 matrix product holds them exactly; longer vectors are summed in
slices.
"""

from __future__ import annotations

import heapq
import math
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .vectors import clean_vectors, unit_rows, vector_matrix

cloudpickle.register_pickle_by_value(sys.modules[__name__])

EXACT_DIMS = 1040
FOUND = "query_id long, vec_id long, score double"


def int8_codes(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes, scales and residual lengths: unit = codes * scale + residual."""
    scale = np.maximum(np.abs(unit).max(axis=1), 1e-30) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(unit - codes * scale[:, None], axis=1)


def code_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of int8 rows."""
    slices = range(0, a.shape[1], EXACT_DIMS)
    tiles = [a[:, i:i + EXACT_DIMS].astype(np.float32) @ b[:, i:i + EXACT_DIMS].astype(np.float32).T for i in slices]
    return tiles[0] if len(tiles) == 1 else np.sum(tiles, axis=0, dtype=np.float64)


def _smallest_ids_of_copies(ids: np.ndarray, vectors: np.ndarray, most: int) -> np.ndarray:
    """Rows to keep so that at most ``most`` of any equal vectors stay, those of smallest id.

    Equal vectors are equally near to any query, so others can't be among its best.
    """
    keys = np.ascontiguousarray(vectors).view(np.dtype((np.void, vectors.itemsize * vectors.shape[1]))).ravel()
    _, group = np.unique(keys, return_inverse=True)
    order = np.lexsort((ids, group))
    first = np.r_[True, np.diff(group[order]) != 0]
    place = np.arange(len(order)) - np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))
    return order[place < most]


def best_in_block(q_ids, q_vecs, c_ids, c_vecs, k: int, rows_at_once: int = 128):
    """(query_id, vec_id, score) of each query's k best candidates in the block; ties to smaller ids."""
    keep = _smallest_ids_of_copies(c_ids, c_vecs, k + 1)
    c_ids, c_unit, q_unit = c_ids[keep], unit_rows(c_vecs[keep]), unit_rows(q_vecs)
    c_codes, c_scale, c_rest = int8_codes(c_unit)
    q_codes, q_scale, q_rest = int8_codes(q_unit)
    found = []
    for at in range(0, len(q_ids), rows_at_once):
        part = slice(at, at + rows_at_once)
        near = code_products(q_codes[part], c_codes) * q_scale[part, None] * c_scale
        error = q_rest[part, None] + (1 + q_rest[part, None]) * c_rest + 1e-6
        own = q_ids[part, None] == c_ids
        low = np.where(own, -np.inf, near - error)
        n = min(k, low.shape[1])
        bar = np.partition(low, -n, axis=1)[:, -n]
        alive = (near + error >= bar[:, None]) & ~own
        for i, row in enumerate(alive):
            left = np.flatnonzero(row)
            scores = (c_unit[left] * q_unit[at + i]).sum(axis=1)
            best = np.lexsort((c_ids[left], -scores))[:k]
            found += [(q_ids[at + i], c_ids[left[b]], scores[b]) for b in best]
    return found


def nearest(queries: DataFrame, candidates: DataFrame, k: int = 5, vec_id: str = "vec_id",
            vector: str = "embedding", block_rows: int = 32_768) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k candidates of largest cosine.

    A candidate with the query's own id is left out. Vectors that are null, empty, zero or
    hold null or non-finite components take no part, nor do null ids; of rows with equal id
    the smallest vector counts. Vectors of another length than the query's are no candidates.
    An empty side gives an empty result. A task holds one block of each side.
    """
    spark = queries.sparkSession
    q, c = clean_vectors(queries, vec_id, vector), clean_vectors(candidates, vec_id, vector)
    sizes = spark.range(1).select(q.agg(F.count(F.lit(1))).scalar().alias("q"), c.agg(F.count(F.lit(1))).scalar().alias("c")).first()
    spread = spark.sparkContext.defaultParallelism
    q_blocks = max(1, math.ceil(sizes["q"] / block_rows))
    c_blocks = max(math.ceil(sizes["c"] / block_rows), min(spread, math.ceil(sizes["c"] / 1024)), 1)

    def blocks(side, own, n_own, other, n_other):
        dealt = side.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n_own)))
        return dealt.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))).withColumn("dims", F.size("vector"))

    both = blocks(q, "q_block", q_blocks, "c_block", c_blocks).withColumn("is_query", F.lit(True)).unionByName(
        blocks(c, "c_block", c_blocks, "q_block", q_blocks).withColumn("is_query", F.lit(False)))

    def tile(rows: pa.Table) -> pa.Table:
        q_rows, c_rows = rows.filter(rows["is_query"]), rows.filter(pc.invert(rows["is_query"]))
        found = best_in_block(*vector_matrix(q_rows), *vector_matrix(c_rows), k) if q_rows.num_rows and c_rows.num_rows else []
        columns = list(zip(*found)) or [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    def merge(rows: pa.Table) -> pa.Table:
        heaps: dict = {}
        for query, vec, score in zip(*(rows[x].to_pylist() for x in ("query_id", "vec_id", "score"))):
            heap = heaps.setdefault(query, [])
            (heapq.heappush if len(heap) < k else heapq.heappushpop)(heap, (score, -vec))
        best = [(query, rank, -vec, score) for query, heap in heaps.items()
                for rank, (score, vec) in enumerate(sorted(heap, reverse=True), 1)]
        columns = list(zip(*best)) or [[]] * 4
        kinds = {"query_id": pa.int64(), "rank": pa.int32(), "vec_id": pa.int64(), "score": pa.float64()}
        return pa.table({name: pa.array(values, kind) for (name, kind), values in zip(kinds.items(), columns)})

    found = both.groupBy("q_block", "c_block", "dims").applyInArrow(tile, FOUND)
    queries_at_once = max(1, math.ceil(sizes["q"] / 256))
    return found.groupBy(F.pmod(F.xxhash64("query_id"), F.lit(queries_at_once)).alias("bucket")).applyInArrow(
        merge, "query_id long, rank int, vec_id long, score double")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth stored one."""
    rows = read_table(spark, base_dir, "embeddings", ["vec_id", "embedding"])
    return nearest(rows.where(F.col("vec_id") % 50 == 0), rows)
