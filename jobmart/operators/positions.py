"""Positions in a sorted table, without sending it through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored


def with_positions(rows: DataFrame, order: str) -> DataFrame:
    """``rows`` with ``position``, from 1 without gaps, by ``order``, whose values must differ.

    Rows are sorted by range over all tasks; the rows of each task are then counted, and only
    these counts are summed in one place.
    """
    dealt = stored(rows.repartitionByRange(order).sortWithinPartitions(order).withColumns(
        {"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}), "positions")
    parts = dealt.groupBy("_part").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")
    shifts = parts.select("_part", (before - F.col("_first") + 1).alias("_shift"))
    return dealt.join(F.broadcast(shifts), "_part").withColumn("position", F.col("_row") + F.col("_shift")).drop(
        "_part", "_row", "_shift")
