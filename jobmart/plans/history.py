"""History of postings: one row per version, with the time span in which it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import new_run_dir
from ..sinks.lake import Lake
from .ingest import _feed, unify_messages

HISTORY_TABLE = "posting_history"
TRACKED = ["job_title", "salary", "job_level", "work_model", "experience_years"]


def posting_versions(unified: DataFrame) -> DataFrame:
    """A version opens with a job's first message and with each that changes a tracked column.

    Only the tracked columns are shuffled; both windows use the same partitioning.
    """
    by_time = Window.partitionBy("job_id").orderBy("msg_time", "source", "partition", "offset")
    rows = unified.select("job_id", "msg_time", "source", "partition", "offset", F.struct(*TRACKED).alias("now"))
    rows = rows.withColumn("before", F.lag("now").over(by_time))
    opened = rows.where(F.col("before").isNull() | ~F.col("now").eqNullSafe(F.col("before")))
    return opened.select("job_id", F.row_number().over(by_time).cast("int").alias("version"),
                         *[F.col(f"now.{c}").alias(c) for c in TRACKED], F.col("msg_time").alias("valid_from"),
                         F.lead("msg_time").over(by_time).alias("valid_to"))


def posting_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Versions of every posting in the feed, written as a table."""
    lake = Lake(spark, new_run_dir(spark, "history"))
    lake.append(HISTORY_TABLE, posting_versions(unify_messages(_feed(spark, base_dir))[0]))
    return lake.read(HISTORY_TABLE)
