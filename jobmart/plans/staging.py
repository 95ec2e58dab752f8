"""The unified staging table: stored rows from earlier loads plus appended loads."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, StringType, StructField, StructType,
                               TimestampType)

from ..operators.unify import UNIFIED_COLUMNS
from ..sinks.lake import Lake

STAGING_TABLE = "unified_jobs"

STAGING_SCHEMA = StructType(
    [StructField(c, DoubleType() if c == "experience_years"
                 else ArrayType(StringType()) if c == "skills" else StringType())
     for c in UNIFIED_COLUMNS]
    + [StructField("created_at", TimestampType()), StructField("updated_at", TimestampType())])


@dataclass(frozen=True)
class Staging:
    """Staging = optional read-only base tables + this lake's append-only table."""

    lake: Lake
    base_paths: tuple[str, ...] = ()

    @property
    def spark(self) -> SparkSession:
        return self.lake.spark

    def read(self) -> DataFrame:
        parts = [self.spark.read.parquet(p).select(*STAGING_SCHEMA.names) for p in self.base_paths]
        if self.lake.exists(STAGING_TABLE):
            parts.append(self.lake.read(STAGING_TABLE).select(*STAGING_SCHEMA.names))
        if not parts:
            return self.spark.createDataFrame([], STAGING_SCHEMA)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def read_base(self) -> DataFrame | None:
        """The stored rows from earlier loads only (None when there are none)."""
        parts = [self.spark.read.parquet(p).select(*STAGING_SCHEMA.names) for p in self.base_paths]
        if not parts:
            return None
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def job_ids(self) -> DataFrame:
        return self.read().select("job_id")

    def append(self, rows: DataFrame) -> None:
        """Append unified rows, stamping the load time."""
        now = F.current_timestamp()
        out = rows.select(*UNIFIED_COLUMNS).withColumn("created_at", now) \
            .withColumn("updated_at", now)
        self.lake.append(STAGING_TABLE, out)
