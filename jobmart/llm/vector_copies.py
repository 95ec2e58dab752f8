"""Near-duplicate vectors by a forest of random-projection trees.

Every tree splits the vectors again and again along random directions. Vectors near a split
go to both sides, and several trees make up for pairs that a split still parts. The first
thresholds are medians of a bounded sample of all vectors; leaves that are still large are
split further, each by medians of a bounded sample of its own, until they are small or too
dense to split. Every vector is dropped down all trees. Within a leaf all cosines are
computed. A pair that meets in several leaves counts in the first of them only, so link
counts add up without a list of pairs. Vectors with equal components are represented by one
of them and weigh as many.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import new_run_dir
from ..sources.tables import read_table
from .components import local_components
from .near_copies import in_tiles
from .vectors import clean_vectors, unit_rows, vector_matrix

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TREES = 6
LEAF_ROWS = 1024
SAMPLE_ROWS = 50_000
LEAST_SAMPLE_LEAF = 24
# Leaves over this size are split again, by this many levels at a time and a sample of about so many rows.
LARGE_LEAF = 4 * LEAF_ROWS
MORE_LEVELS = 3
LEAF_SAMPLE = 1000
# The chance that all trees part two vectors whose cosine just reaches the threshold.
MISSED = 0.003

# A leaf's code: vector length from bit 40, tree from bit 32, bit 31 set if it can't be split further,
# and below that its node; the root is 1 and the halves of node n are 2n and 2n + 1.
FINAL = 1 << 31


def direction(dims: int, tree: int, level: int) -> np.ndarray:
    """The unit vector along which all nodes of a level are split."""
    return unit_rows(np.random.default_rng([tree, level]).normal(size=(1, dims)))[0]


def spill_width(depth: int, dims: int, threshold: float) -> float:
    """How far from a split vectors go to both sides, so that a forest of that depth misses few links."""
    # The typical distance of two linked vectors along a random direction, and their chance to be parted there.
    apart = math.sqrt(2 * (1 - threshold) / dims)
    allowed = 1 - (1 - MISSED ** (1 / TREES)) ** (1 / max(depth, 1))
    gaps = np.linspace(0, 6, 601)
    beyond = np.array([math.exp(-c * c / 2) * math.sqrt(2 / math.pi) - c * math.erfc(c / math.sqrt(2)) for c in gaps])
    parted = math.sqrt((1 - threshold) / math.pi) * beyond
    return apart * gaps[np.argmax(parted <= allowed)] / 2


def fit_splits(unit: np.ndarray, directions: list[np.ndarray]) -> np.ndarray:
    """Medians that halve a sample level by level, in the order of the nodes."""
    node, thresholds = np.ones(len(unit), np.int64), np.zeros((1 << len(directions)) - 1)
    for way in directions:
        along = unit @ way
        for n in np.unique(node):
            thresholds[n - 1] = np.median(along[node == n])
        node = node * 2 + (along > thresholds[node - 1])
    return thresholds


def descend(unit: np.ndarray, directions: list[np.ndarray], thresholds: np.ndarray, spill: float) -> tuple[np.ndarray, np.ndarray]:
    """(row, node) for every node that a row reaches; each row has its own thresholds."""
    row, node = np.arange(len(unit)), np.ones(len(unit), np.int64)
    for way in directions:
        beyond = (unit @ way)[row] - thresholds[row, node - 1]
        left, right = beyond <= spill, beyond > -spill
        row, node = np.r_[row[left], row[right]], np.r_[node[left] * 2, node[right] * 2 + 1]
    return row, node


@dataclass(frozen=True)
class Forest:
    """Trees over vectors of one length: thresholds of their first levels and the width of the overlap."""

    dims: int
    spill: float
    thresholds: list[np.ndarray]

    def directions(self, tree: int, level: int, count: int) -> list[np.ndarray]:
        return [direction(self.dims, tree, level + i) for i in range(count)]

    def leaves(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf code) for every leaf that a row reaches."""
        rows, codes = [], []
        for tree, splits in enumerate(self.thresholds):
            ways = self.directions(tree, 0, int(math.log2(len(splits) + 1)))
            row, node = descend(unit, ways, np.broadcast_to(splits, (len(unit), len(splits))), self.spill)
            rows.append(row)
            codes.append(node + ((tree + (self.dims << 8)) << 32))
        return np.concatenate(rows), np.concatenate(codes)


def grow_forest(sample: np.ndarray, rows: int, threshold: float) -> Forest:
    """Trees with leaves of about LEAF_ROWS vectors, as far as the sample can tell thresholds."""
    wanted = max(0, math.ceil(math.log2(max(rows, 1) / LEAF_ROWS)))
    depth = min(wanted, int(math.log2(max(len(sample) / LEAST_SAMPLE_LEAF, 1))))
    dims = sample.shape[1]
    return Forest(dims, spill_width(wanted, dims, threshold),
                  [fit_splits(sample, [direction(dims, tree, level) for level in range(depth)]) for tree in range(TREES)])


def _place(code: int) -> tuple[int, int, int]:
    """(vector length, tree, level) of a leaf."""
    return code >> 40, code >> 32 & 255, (code & FINAL - 1).bit_length() - 1


def split_large_leaves(placed: DataFrame, forests: dict[int, Forest], path: str) -> DataFrame:
    """``placed`` with the leaves of more than LARGE_LEAF vectors split until none is left that can be.

    Leaves whose vectors lie too close together to be parted stay whole.
    """

    def fit(rows: pa.Table) -> pa.Table:
        code = rows["leaf"][0].as_py()
        dims, tree, level = _place(code)
        unit, ways = unit_rows(vector_matrix(rows)[1]), forests[dims].directions(tree, level, MORE_LEVELS)
        splits = fit_splits(unit, ways)
        _, node = descend(unit, ways, np.broadcast_to(splits, (len(unit), len(splits))), forests[dims].spill)
        useful = np.bincount(node).max() <= len(unit) / 2 and level + MORE_LEVELS < 31
        return pa.table({"leaf": [code], "splits": pa.array([splits if useful else []], pa.list_(pa.float64()))})

    def drop_further(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            code, several = table["leaf"].to_numpy(), pc.list_value_length(table["splits"]).to_numpy() > 0
            places, kind = np.unique([_place(int(c)) for c in code], axis=0, return_inverse=True)
            for k, (dims, tree, level) in enumerate(places.tolist()):
                part = table.filter(pa.array((kind.ravel() == k) & several))
                if part.num_rows:
                    ids, matrix = vector_matrix(part)
                    splits = part["splits"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
                    row, node = descend(unit_rows(matrix), forests[dims].directions(tree, level, MORE_LEVELS), splits, forests[dims].spill)
                    old = part["leaf"].to_numpy()[row]
                    below = ((old & FINAL - 1) << MORE_LEVELS) + node - (1 << MORE_LEVELS)
                    yield pa.RecordBatch.from_pydict({"id": ids[row], "old": old, "new": (old >> 32 << 32) + below})
            whole = table.filter(pa.array(~several))
            yield pa.RecordBatch.from_pydict({"id": whole["id"].to_numpy(), "old": whole["leaf"].to_numpy(), "new": whole["leaf"].to_numpy() | FINAL})

    spark, step = placed.sparkSession, 0
    while True:
        posted = placed.select("id", "vector", F.explode("leaves").alias("leaf")).where(F.col("leaf").bitwiseAND(FINAL) == 0)
        large = posted.groupBy("leaf").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > LARGE_LEAF)
        if large.isEmpty():
            return placed
        step += 1
        posted = posted.join(large, "leaf")
        chosen = F.pmod(F.xxhash64("id", "leaf"), F.col("size")) < LEAF_SAMPLE
        posted.where(chosen).select("id", "leaf", "vector").groupBy("leaf").applyInArrow(
            fit, "leaf long, splits array<double>").write.parquet(f"{path}/splits-{step}")
        splits = spark.read.parquet(f"{path}/splits-{step}")
        moved = posted.join(splits, "leaf").select("id", "vector", "leaf", "splits").mapInArrow(drop_further, "id long, old long, new long")
        moves = moved.groupBy("id").agg(F.collect_set("old").alias("left"), F.collect_list("new").alias("entered"))
        leaves = F.when(F.col("left").isNull(), F.col("leaves")).otherwise(F.concat(F.array_except("leaves", "left"), "entered"))
        placed.join(moves, "id", "left").withColumn("leaves", leaves).drop("left", "entered").write.parquet(f"{path}/placed-{step}")
        placed = spark.read.parquet(f"{path}/placed-{step}")


def _leaf_links(threshold: float):
    def links(rows: pa.Table) -> pa.Table:
        ids, matrix = vector_matrix(rows)
        side, weight, code = rows["side"].to_numpy(), rows["weight"].to_numpy(), rows["leaf"][0].as_py()
        unit = unit_rows(matrix)
        leaves = rows["leaves"].combine_chunks()
        owner, all_codes = np.repeat(np.arange(len(ids)), np.diff(leaves.offsets.to_numpy())), leaves.flatten().to_numpy()
        earlier = all_codes < code
        codes, column = np.unique(all_codes[earlier], return_inverse=True)
        met = np.zeros((len(ids), len(codes)), np.float32)
        met[owner[earlier], column] = 1
        near = unit @ unit.T >= threshold
        np.fill_diagonal(near, False)
        if rows["low"][0].as_py() != rows["high"][0].as_py():
            near &= side[:, None] != side
        label = local_components(len(ids), *np.nonzero(near))
        count = (near & (met @ met.T == 0)) @ weight
        out = np.flatnonzero((count > 0) | (label != np.arange(len(ids))))
        return pa.table({"id": ids[out], "links": count[out].astype(np.int64), "low_id": ids[label[out]]})

    return links


def vector_copies(rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", threshold: float = 0.9) -> DataFrame:
    """(vec_id, n_links, component_id, kept) per distinct id.

    Two vectors are linked if their cosine, in double precision, reaches ``threshold``.
    ``n_links`` counts the vectors linked directly and ``component_id`` is the smallest id
    reachable over links, the own one included. Vectors that are null, empty, zero or hold
    null or non-finite components link with nothing, nor do vectors of different lengths. Of
    rows with equal id the smallest vector counts; null ids are left out. An empty table gives
    an empty result. The trees are fitted on at most SAMPLE_ROWS vectors, and about LEAF_SAMPLE of
    each leaf that is split again, and index all.
    """
    spark = rows.sparkSession
    path = new_run_dir(spark, "vectors")
    clean = clean_vectors(rows, vec_id, vector).withColumn("dims", F.size("vector"))
    clean.write.parquet(f"{path}/all")
    clean = spark.read.parquet(f"{path}/all")
    same = clean.groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("weight"), F.first("dims").alias("dims"))
    same.write.parquet(f"{path}/distinct")
    distinct = spark.read.parquet(f"{path}/distinct")

    forests = {}
    for size in distinct.groupBy("dims").count().collect():
        sample = distinct.where(F.col("dims") == size["dims"]).select("id", "vector").orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS)
        forests[size["dims"]] = grow_forest(unit_rows(vector_matrix(sample.toArrow())[1]), size["count"], threshold)

    def drop_down(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch["dims"].to_numpy()
            for n in np.unique(dims):
                part = pa.Table.from_batches([batch]).filter(pa.array(dims == n))
                unit = unit_rows(vector_matrix(part)[1])
                row, code = forests[n].leaves(unit)
                order = np.lexsort((code, row))
                ends = np.searchsorted(row[order], np.arange(part.num_rows + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(code[order]))
                yield from part.append_column("leaves", lists).to_batches()

    placed = distinct.mapInArrow(drop_down, "vector array<double>, id long, weight long, dims int, leaves array<long>")
    placed.write.parquet(f"{path}/placed")
    placed = split_large_leaves(spark.read.parquet(f"{path}/placed"), forests, path).withColumn("leaf", F.explode("leaves"))
    sizes = placed.groupBy("leaf").agg(F.count(F.lit(1)).alias("size"))
    tiles = in_tiles(placed.join(sizes, "leaf"), "leaf", F.col("size"), "id", LARGE_LEAF)
    tiles.groupBy("leaf", "low", "high").applyInArrow(
        _leaf_links(threshold), "id long, links long, low_id long").write.parquet(f"{path}/links")
    links = spark.read.parquet(f"{path}/links")

    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    found = connected_components(links.select(F.col("id").alias("a"), F.col("low_id").alias("b")))
    groups = distinct.join(counts, "id", "left").join(found.withColumnRenamed("node", "id"), "id", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    copies = clean.join(groups, "vector").select("id", "n_links", "component_id")
    every = rows.where(F.col(vec_id).isNotNull()).select(F.col(vec_id).alias("id")).distinct()
    component = F.coalesce("component_id", "id")
    return every.join(copies, "id", "left").select(
        F.col("id").alias(vec_id), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (F.col("id") == component).alias("kept"))


def embedding_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near copies among all stored embeddings."""
    return vector_copies(read_table(spark, base_dir, "embeddings", ["vec_id", "embedding"]))
