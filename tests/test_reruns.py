"""Rerunning, forcing and resetting loads."""

from pyspark.sql import functions as F

from jobmart.functions.encoders import HashingEncoder
from jobmart.plans import retrieval
from jobmart.session import new_run_dir
from jobmart.sinks.lake import Lake
from jobmart.streaming.unify_stream import checkpoint_path, retire_checkpoint


def test_every_reset_moves_to_a_new_checkpoint(spark):
    lake = Lake(spark, new_run_dir(spark, "test-reset"))
    seen = {checkpoint_path(lake)}
    for n in range(10):
        retire_checkpoint(lake)
        seen.add(checkpoint_path(lake))
        assert len(seen) == n + 2


def test_low_rated_courses_do_not_displace_eligible_ones(spark):
    courses = [(i, "spark sql", "1.0") for i in range(20)] + [(100 + i, "spark sql basics and more", "4.8") for i in range(3)]
    docs = spark.createDataFrame(courses, "course_id long, content string, rating string")
    skills = spark.createDataFrame([("spark sql",)], "skill_name string")
    found = retrieval.course_lookup(skills, docs, 3, HashingEncoder(), 4.0).select(F.col("course_id")).collect()
    assert sorted(r[0] for r in found) == [100, 101, 102]
