"""Two loads of made-up postings into the star, checked against rows written out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from jobmart.plans import warehouse
from jobmart.session import new_run_dir
from jobmart.sinks.lake import Lake

ROWS = ("job_id string, source string, url string, company_name string, company_industry string, company_size string, company_url string, "
        "job_title string, salary string, job_level string, experience_years double, skills array<string>, location_city string, work_model string")
FIRST, SECOND, THIRD = dt.date(2025, 1, 1), dt.date(2025, 1, 2), dt.date(2025, 1, 3)


def rows(spark, *jobs):
    return spark.createDataFrame([(j, "board_a", f"u{j}", company, industry, None, None, title, None, None, None, skills, city, None)
                                  for j, company, industry, title, skills, city in jobs], ROWS)


def contents(star):
    fact = {r["job_id"]: (r["date_id"], r["job_title"], r["company_name"]) for r in star.fact.join(star.company, "company_id", "left").collect()}
    pairs = sorted(map(tuple, star.bridge.join(star.skill, "skill_id").select("job_id", "skill_name").collect()))
    companies = sorted((r["company_name"], r["company_industry"]) for r in star.company.collect())
    return fact, pairs, companies


def test_loads_add_and_overwrite_what_they_should(spark):
    lake = Lake(spark, new_run_dir(spark, "test-loads"))
    warehouse.load_warehouse(lake, rows(spark, ("1", "A", "x", "t1", ["s", None, "s"], "c"), ("2", "B", "y", "t2", None, None)), FIRST)
    warehouse.load_warehouse(lake, rows(spark, ("3", "A", "late", "t3", ["r"], "c")), SECOND)
    untouched = {r["f"] for r in lake.read(warehouse.FACT).where(F.col("date_id") == SECOND).select(F.input_file_name().alias("f")).collect()}
    third = rows(spark, ("1", "C", "z", None, ["s", "q"], "d"), ("4", None, None, "t4", ["q"], "d"))
    for _ in range(2):  # a repeated load changes nothing
        fact, pairs, companies = contents(warehouse.load_warehouse(lake, third, THIRD))
        assert fact == {"1": (FIRST, None, "A"), "2": (FIRST, "t2", "B"), "3": (SECOND, "t3", "A"), "4": (THIRD, "t4", None)}
        assert pairs == [("1", "q"), ("1", "s"), ("3", "r"), ("4", "q")] and companies == [("A", "x"), ("B", "y"), ("C", "z")]
    assert untouched == {r["f"] for r in lake.read(warehouse.FACT).where(F.col("date_id") == SECOND).select(F.input_file_name().alias("f")).collect()}


def test_key_collisions_fail_and_leave_the_star(spark, monkeypatch):
    lake = Lake(spark, new_run_dir(spark, "test-collision"))
    first = contents(warehouse.load_warehouse(lake, rows(spark, ("1", "A", "x", "t1", ["s"], "c")), FIRST))
    monkeypatch.setattr(warehouse, "name_key", lambda name: F.when(name.isNotNull(), F.length(name).cast("long")))
    with pytest.raises(Exception, match="key collision: B . C"):
        warehouse.load_warehouse(lake, rows(spark, ("2", "B", "x", "t", [], "c"), ("3", "C", "x", "t", [], "c")), SECOND)
    assert contents(warehouse.read_star(lake)) == first
    members = spark.createDataFrame([(1, "A")], "skill_id long, skill_name string")
    with pytest.raises(Exception, match="key collision: B . A"):
        warehouse.new_members(members, members.withColumn("skill_name", F.lit("B"))).collect()
