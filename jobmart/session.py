"""Spark session settings and the shared folder that written tables live in."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job here is designed for: adaptive execution re-plans joins and
# shuffle partition counts from runtime sizes, and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "jobmart",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def limit_batches(spark: SparkSession) -> None:
    """Hand rows to Python tasks about 4 MB at a time from now on, unless the session sets a size of its own.

    Spark's 64 MB or 10,000 rows of long texts are held several times over, by the executor and by each Python worker.
    """
    size = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(size, None) is None:
        spark.conf.set(size, "4m")


@contextmanager
def small_files(spark: SparkSession) -> Iterator[None]:
    """Jobs that run inside read small files by the hundred in a task, unless the session sets a cost of its own for opening one.

    Spark counts a file as 4 MB at least, which makes starting tasks dearer than reading a few KB in each file.
    """
    cost = "spark.sql.files.openCostInBytes"
    if spark.conf.get(cost, None) is not None:
        yield
        return
    spark.conf.set(cost, "256k")
    try:
        yield
    finally:
        spark.conf.unset(cost)


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by driver and executors, as named by ``spark.checkpoint.dir``.

    On a cluster this setting names a distributed file system folder and must be set. In
    a local session a private folder is created when it is unset, and registered as the
    checkpoint folder, so that ``DataFrame.checkpoint`` works as well.
    """
    conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that driver and executors share")
    local = tempfile.mkdtemp(prefix="jobmart-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/jobmart/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a fresh folder and read back, so later steps don't compute it again."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
