"""Joins that spare the shuffle: rows without a match stay where they are, and hot keys are broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 24
HOT_KEYS = 10_000
LEAST_HOT = 1_000


def marked(rows: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """``rows`` with ``maybe``: false only if their key is surely not among ``keys``.

    The keys are hashed into SLOTS bits, whose size (2 MB, broadcast) doesn't depend on their
    number. Beyond a few million keys more and more rows are marked in vain, which costs a later
    join time but changes no result.
    """
    slot = F.pmod(F.xxhash64(*on), F.lit(SLOTS))
    words = keys.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("bits"))
    placed = rows.withColumn("slot", slot).withColumn("word", F.shiftright("slot", 6))
    hit = F.getbit("bits", (F.col("slot") % 64).cast("int")) == 1
    return placed.join(F.broadcast(words), "word", "left").withColumn("maybe", F.coalesce(hit, F.lit(False))).drop("slot", "word", "bits")


def attach(rows: DataFrame, values: DataFrame, on: list[str], held: str) -> DataFrame:
    """Inner join of ``rows`` with the one row of ``values`` per key, whatever share of the rows a key has.

    ``held`` is a column of ``values`` with the number of ``rows`` of each key. Keys with more
    than a HOT_KEYS-th of all rows, of which there are at most HOT_KEYS, are broadcast. ``rows``
    should be stored, as they are read twice.
    """
    limit = max(rows.count() // HOT_KEYS, LEAST_HOT)
    hot = F.broadcast(values.where(F.col(held) > limit))
    rest = rows.join(F.broadcast(hot.select(on)), on, "left_anti")
    return rows.join(hot, on).unionByName(rest.join(values.where(F.col(held) <= limit), on))
