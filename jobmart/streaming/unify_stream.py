"""Continuous unification of both board topics into staging.

Each micro-batch is parsed, de-duplicated and anti-joined against staging before
it is appended, so a replayed batch (after a failure between the write and the
offset commit) appends nothing twice, a job seen again in a later batch is not
appended again, and restarts from the checkpoint lose nothing. Write errors
propagate and fail the batch. The checkpoint folder lives in a generation folder
so that a reset starts the next run from the earliest offset without deleting
anything.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.unify import anti_join_existing
from ..plans.ingest import REJECT_TABLE, dedupe_unified, unify_messages
from ..plans.staging import STAGING_SCHEMA, STAGING_TABLE, Staging
from ..session import new_run_dir, stored
from ..sinks.lake import Lake
from ..sources.feed import parse_messages, read_feed_stream
from ..sources.tables import table_path

TRIGGER_INTERVAL = "10 seconds"
GENERATION_TABLE = "_stream_generation"


def checkpoint_path(lake: Lake, name: str = "unify") -> str:
    if lake.exists(GENERATION_TABLE):
        gen = lake.read(GENERATION_TABLE).agg(F.max_by("generation", "at")).first()[0]
    else:
        gen = "g0"
    return lake.path(f"_checkpoints/{name}/{gen}")


def retire_checkpoint(lake: Lake) -> None:
    """Make the next stream run start from the earliest offset (a new checkpoint)."""
    gen = f"g{uuid.uuid4().hex[:12]}"
    lake.spark.range(1).select(F.lit(gen).alias("generation"), F.current_timestamp().alias("at")) \
        .write.mode("append").parquet(lake.path(GENERATION_TABLE))


def make_batch_writer(staging: Staging, lake: Lake, level_rule):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Parsing costs the most, so it is kept rather than the messages; only rejected ones are stored with their text.
        parsed = parse_messages(batch)
        parsed = parsed.withColumn("value", F.when(F.col("url").isNull(), F.col("value"))).persist()
        try:
            unified, rejected = unify_messages(parsed, level_rule)
            seen = lake.read_or_empty(REJECT_TABLE, rejected.schema).select("topic", "partition", "offset")
            lake.append(REJECT_TABLE, rejected.join(seen, ["topic", "partition", "offset"], "left_anti"))
            fresh = anti_join_existing(dedupe_unified(unified), staging.job_ids())
            staging.append(fresh.checkpoint(eager=True))
        finally:
            parsed.unpersist()
    return write_batch


def start_unify_stream(spark: SparkSession, feed_path: str, staging: Staging, lake: Lake, *,
                       level_rule=None, available_now: bool = False,
                       interval: str = TRIGGER_INTERVAL, fmt: str = "parquet",
                       options: dict[str, str] | None = None,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream; ``level_rule=None`` keeps board A levels raw (the streaming
    default), ``available_now`` drains what is there at start and stops."""
    stream = read_feed_stream(spark, feed_path, fmt=fmt, options=options,
                              max_files_per_trigger=max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(make_batch_writer(staging, lake, level_rule)) \
        .option("checkpointLocation", checkpoint_path(lake)).queryName(f"unify_{uuid.uuid4().hex[:8]}")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def live_source_counts(spark: SparkSession, staging: Staging, lake: Lake,
                       available_now: bool = True) -> StreamingQuery:
    """Posting count per source, updated per micro-batch from the staging appends
    (each job is appended once, so counting rows counts jobs); stored staging rows
    are counted once as the starting point."""
    base = staging.read_base()
    if base is not None:
        base = stored(base.groupBy("source").agg(F.count_distinct("job_id").alias("job_count")), "base-counts")
    appended = spark.readStream.schema(STAGING_SCHEMA).parquet(lake.path(STAGING_TABLE))
    counts = appended.groupBy("source").agg(F.count(F.lit(1)).alias("job_count"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        total = batch
        if base is not None:
            total = base.unionByName(batch).groupBy("source").agg(F.sum("job_count").cast("long").alias("job_count"))
        lake.replace("live_source_counts", total)

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish) \
        .option("checkpointLocation", checkpoint_path(lake, "live_counts"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


# ---- entry points over the stored tables -------------------------------------------------

def _setup(spark, base_dir, name):
    lake = Lake(spark, new_run_dir(spark, name))
    lake.create_empty(STAGING_TABLE, STAGING_SCHEMA)
    return lake, Staging(lake, (table_path(base_dir, "staged_jobs"),))


def unify_drain_once(spark, base_dir):
    """Drain both topics once (board A levels by the first rule set) and stop."""
    lake, staging = _setup(spark, base_dir, "unify-drain")
    q = start_unify_stream(spark, table_path(base_dir, "job_feed"), staging, lake,
                           level_rule="v1", available_now=True)
    q.awaitTermination()
    return lake.read(STAGING_TABLE).select(*STAGING_SCHEMA.names[:17])


def unify_stream(spark, base_dir):
    """Continuous run every 10 seconds until the feed is consumed, then a restart
    from the checkpoint (which must append nothing more)."""
    lake, staging = _setup(spark, base_dir, "unify-stream")
    feed = table_path(base_dir, "job_feed")
    for _ in range(2):
        q = start_unify_stream(spark, feed, staging, lake)
        q.processAllAvailable()
        q.stop()
    return lake.read(STAGING_TABLE).select(*STAGING_SCHEMA.names[:17])


def live_source_counts_report(spark, base_dir):
    lake, staging = _setup(spark, base_dir, "live-counts")
    q = start_unify_stream(spark, table_path(base_dir, "job_feed"), staging, lake, available_now=True)
    q.awaitTermination()
    live_source_counts(spark, staging, lake).awaitTermination()
    return lake.read("live_source_counts")
