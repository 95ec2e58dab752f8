"""Streams over message logs that grow between runs. All messages are made up for the tests."""

import datetime as dt
import json

import pytest
from jobmart.plans.staging import STAGING_SCHEMA, STAGING_TABLE, Staging
from jobmart.session import new_run_dir
from jobmart.sinks.lake import Lake
from jobmart.sources.feed import FEED_SCHEMA
from jobmart.streaming.unify_stream import live_source_counts, start_unify_stream

DAY = dt.datetime(2025, 3, 1)


def messages(spark, *values, start=0, topic="board_a"):
    rows = [(topic, 0, start + i, DAY, v if isinstance(v, str) else json.dumps(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1)


@pytest.fixture
def stream(spark):
    lake = Lake(spark, new_run_dir(spark, "test-stream"))
    lake.create_empty(STAGING_TABLE, STAGING_SCHEMA)
    feed = new_run_dir(spark, "test-feed")

    def send(frame):
        frame.write.mode("append").parquet(feed)

    def drain():
        start_unify_stream(spark, feed, Staging(lake), lake, available_now=True, max_files_per_trigger=1).awaitTermination()
        return sorted((r["url"], r["source"], r["job_level"]) for r in lake.read(STAGING_TABLE).collect())
    return lake, send, drain


def test_live_counts_follow_staging(spark, stream):
    lake, send, drain = stream

    def counts():
        live_source_counts(spark, Staging(lake), lake).awaitTermination()
        return {r["source"]: r["job_count"] for r in lake.read("live_source_counts").collect()}
    send(messages(spark, {"url": "a"}, {"url": "a"}, {"url": "b"}))
    drain()
    assert counts() == {"board_a": 2}
    send(messages(spark, {"url": "b"}, {"url": "c"}, topic="board_b"))
    drain()
    assert counts() == {"board_a": 2, "board_b": 1}
