"""Evaluation-request de-duplication over the request stream, as a result cache
with a one-hour time to live: a request is processed when no processed request
with the same content key lies in the hour before it (event time).

State per key is the time of the last processed request; it expires by an
event-time timeout one hour later. Requests may arrive up to ten minutes out of
order (the watermark delay); Spark drops those that come later than that, so a
batch step after the stream looks for them among the stored requests.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from ..session import new_run_dir
from ..sinks.lake import Lake
from ..sources.feed import stream_files
from ..sources.tables import table_path

TTL_SECONDS = 3600
TTL_MICROS = TTL_SECONDS * 1_000_000
LATENESS = "10 minutes"
PREFIX_CHARS = 500
RESULT = "request_id long, cache_key string, received_at timestamp"

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def cache_key(resume: Column, jd: Column) -> Column:
    """md5 hex of the first 500 characters of both texts joined by '||'."""
    return F.md5(F.concat(F.substring(resume, 1, PREFIX_CHARS), F.lit("||"), F.substring(jd, 1, PREFIX_CHARS)))


def _first_per_ttl(key, frames, state):
    last = state.get[0] if state.exists else None
    if state.hasTimedOut:
        state.remove()
        return
    # Only ids and times of a key's requests are held, as they must be put in order.
    parts = [(f["request_id"].to_numpy(), f["received_at"].to_numpy("datetime64[us]").astype("int64")) for f in frames]
    ids, times = (np.concatenate(column) for column in zip(*parts))
    order, keep, at = np.lexsort((ids, times)), [], 0
    ids, times = ids[order], times[order]
    last = None if last is None else last * 1000
    while at < len(times):
        if last is not None and times[at] - last < TTL_MICROS:
            at = max(at + 1, np.searchsorted(times, last + TTL_MICROS))
            continue
        keep.append(at)
        last = int(times[at])
    state.update((last // 1000,))
    state.setTimeoutTimestamp(max(last // 1000 + TTL_SECONDS * 1000, state.getCurrentWatermarkMs() + 1))
    yield pd.DataFrame({"request_id": ids[keep], "cache_key": key[0], "received_at": times[keep].astype("datetime64[us]")})


def _keyed(requests: DataFrame) -> DataFrame:
    return requests.select("request_id", "received_at",
                           cache_key(F.col("resume_text"), F.col("jd_text")).alias("cache_key"))


def processed_requests(requests: DataFrame) -> DataFrame:
    """Streaming (or batch) frame of requests -> the requests to process."""
    return _keyed(requests).withWatermark("received_at", LATENESS).groupBy("cache_key").applyInPandasWithState(
        _first_per_ttl, RESULT, "last long", "append", GroupStateTimeout.EventTimeTimeout)


def _first_of_late(frame: pd.DataFrame) -> pd.DataFrame:
    frame = frame.sort_values(["received_at", "request_id"], ignore_index=True)
    times = frame["received_at"].to_numpy("datetime64[us]").astype("int64")
    keep, at = [], 0
    while at < len(times):
        keep.append(at)
        at = int(np.searchsorted(times, times[at] + TTL_MICROS))
    return frame.iloc[keep]


def late_requests(requests: DataFrame, processed: DataFrame) -> DataFrame:
    """Requests to process that are missing in ``processed``, as they came too late for the stream.

    No processed request of their key lies in the hour before them. Requests without a time
    have no place in that order and don't count.
    """
    done = processed.select(F.lit(None).cast("long").alias("request_id"), "received_at", "cache_key", F.col("received_at").alias("done"))
    rows = _keyed(requests).where("received_at is not null").withColumn("done", F.lit(None).cast("timestamp")).unionByName(done)
    before = Window.partitionBy("cache_key").orderBy("received_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    age = F.unix_micros("received_at") - F.unix_micros(F.last("done", ignorenulls=True).over(before))
    missing = rows.withColumn("age", age).where("done is null").where(F.col("age").isNull() | (F.col("age") >= TTL_MICROS))
    return missing.select("request_id", "cache_key", "received_at").groupBy("cache_key").applyInPandas(_first_of_late, RESULT)


def process_stream(stream: DataFrame, stored: DataFrame, lake: Lake) -> DataFrame:
    """Run ``stream`` to its end, then add what came too late; ``stored`` holds the same requests."""
    q = processed_requests(stream).writeStream.format("parquet").option("path", lake.path("processed")) \
        .option("checkpointLocation", lake.path("_checkpoints/requests")).trigger(availableNow=True).start()
    q.awaitTermination()
    # A table of its own, as the stream's lists its files itself.
    lake.append("processed_late", late_requests(stored, lake.read("processed")))
    return lake.read("processed").unionByName(lake.read("processed_late"))


def eval_stream_dedupe(spark, base_dir):
    path = table_path(base_dir, "eval_requests")
    stored = spark.read.parquet(path)
    return process_stream(stream_files(spark, path, stored.schema), stored, Lake(spark, new_run_dir(spark, "request-dedupe")))
