"""A folder of Parquet tables written by the jobs (staging appends, the star schema,
collections, reject tables). Paths are plain folders so any file system works."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ..session import stored


@dataclass(frozen=True)
class Lake:
    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.parquet(self.path(name)).schema
            return True
        except AnalysisException:
            return False

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def read_or_empty(self, name: str, schema: StructType) -> DataFrame:
        try:  # a known schema needs no look into the files
            return self.spark.read.schema(schema).parquet(self.path(name))
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def append(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        """Append; the commit protocol makes each append all-or-nothing."""
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        """Overwrite a table with ``df``, which may read the same table.

        When the table exists, the new content is stored elsewhere first, so the
        overwrite never reads the files it deletes.
        """
        frozen = stored(df, name) if self.exists(name) else df
        writer = frozen.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))

    def replace_partitions(self, name: str, df: DataFrame, partition_by: list[str]) -> None:
        """Overwrite only the partitions that ``df`` has rows of; it may read the same table.

        New files are staged and take the old ones' place when all are written, so a job that
        fails leaves the table as it was.
        """
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(self.path(name))

    def create_empty(self, name: str, schema: StructType) -> None:
        """An empty table that keeps its schema."""
        self.spark.createDataFrame([], schema).write.mode("overwrite").parquet(self.path(name))

    def count(self, name: str) -> int | None:
        return self.read(name).count() if self.exists(name) else None
