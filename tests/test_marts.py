"""Dashboard filters, members without postings, reports, samples and the outbox, on made-up postings."""

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from jobmart.plans import marts, profiling, quality, warehouse
from jobmart.plans.marts import Filters
from jobmart.session import new_run_dir
from jobmart.sinks.lake import Lake
from tests.test_warehouse import FIRST, rows


@pytest.fixture(scope="module")
def star(spark):
    """Three postings of A, two of B, one of C, and a company, a city and a skill without any."""
    lake = Lake(spark, new_run_dir(spark, "test-marts"))
    jobs = [(str(i), company, "x", title, ["s"], "c") for i, (company, title) in enumerate(
        [("A", "t1"), ("A", "t2"), ("A", None), ("B", "t1"), ("B", "t1"), ("C", "t2")])]
    warehouse.load_warehouse(lake, rows(spark, *jobs), FIRST)
    for table, key, name in ((warehouse.DIM_COMPANY, "company_id", "company_name"), (warehouse.DIM_LOCATION, "location_id", "city_name"),
                             (warehouse.DIM_SKILL, "skill_id", "skill_name")):
        known = lake.read(table)
        lake.append(table, known.limit(1).withColumns({name: F.lit("unused"), key: F.lit(-1).cast("long")}).select(*known.columns))
    return warehouse.read_star(lake)


def found(frame):
    return [(r[0], r["job_count"]) for r in frame.collect()]


def test_members_without_postings(star):
    assert found(marts.top_companies(star, Filters())) == [("A", 3), ("B", 2), ("C", 1), ("unused", 0)]
    assert found(marts.top_companies(star, Filters(), keep_zero=False)) == [("A", 3), ("B", 2), ("C", 1)]
    assert found(marts.top_locations(star, Filters())) == [("c", 6), ("unused", 0)]
    assert found(marts.top_skills(star, Filters())) == [("s", 6)]
    assert found(marts.export_skills(star).orderBy("skill_name")) == [("s", 6), ("unused", 0)]
    assert found(marts.top_companies(star, Filters(levels=("Not Specified",)))) == [("A", 3), ("B", 2), ("C", 1), ("unused", 0)]
    assert found(marts.top_companies(star, Filters(levels=("Junior",)))) == []


def test_title_filter_and_ties_at_the_limit(star):
    assert found(marts.top_companies(star, Filters(titles=("t1",)))) == [("B", 2), ("A", 1)]
    assert found(marts.top_companies(star, Filters(titles=("t2",)), limit=1)) == [("A", 1)]
    assert found(marts.top_titles(star, Filters(titles=("t2", "t3")))) == [("t2", 2)]
    assert found(marts.jobs_by_source(star, Filters(titles=("t1",)))) == [("board_a", 6)]


def test_verification_report_is_one_json_document(spark, star):
    staging = spark.createDataFrame([], "job_id string, source string, url string, skills array<string>, company_name string, location_city string")
    path = new_run_dir(spark, "test-report")
    rows_of = {(r["section"], r["item"]): r["value"] for r in quality.write_report(quality.verification_report(spark, staging, star), path).collect()}
    lines = [line for f in glob.glob(os.path.join(path.removeprefix("file:"), "*.json")) for line in open(f, encoding="utf-8")]
    assert len(lines) == 1
    report = json.loads(lines[0])
    assert report["summary"] == rows_of["status", "status"] == "PARTIAL"
    assert {(s, i): v for s, items in report["metrics"].items() for i, v in items.items()} == rows_of


def test_sample_depends_on_the_seed_only(spark):
    numbers = spark.range(1000)
    first, again, other = ({r["id"] for r in profiling.sample_rows(d, 50, seed, "id").collect()}
                           for d, seed in ((numbers, 1), (numbers.repartition(7), 1), (numbers, 2)))
    assert first == again != other and len(other) == 50
