"""Skill statistics, job moves, exports and approximate search on made-up rows."""

import csv
import glob

import numpy as np
from jobmart.plans import labour, marts


def test_skills_are_named_once_per_row(spark):
    terms = spark.createDataFrame([(2, "hard_skill", "React", "React2"), (1, "hard_skill", "react ", "ReactJS"), (3, "soft_skill", "sql", "x")],
                                  "term_id long, kind string, term string, name string")
    jobs = spark.createDataFrame([(1, [" REACT", "react", None, "", "SQL", "ê"]), (2, None), (3, ["ê", "reactjs"])], "id long, skills array<string>")
    found = labour.named_skills(jobs, "id", "skills", terms)
    assert sorted(map(tuple, found.collect())) == [(1, "ReactJS"), (1, "sql"), (1, "ê"), (3, "reactjs"), (3, "ê")]


def test_moves_between_jobs(spark):
    cv = "03/2020 - 01/2021 | B | x | s\n01/2020 - 02/2020 | A | y | s\n 03/2020 - nay | C | z | s\n13/2020 - nay | D | z | s\n05/2021 - nay |  | z | s\nA | B"
    found = labour.career_moves(spark.createDataFrame([(cv,), (cv.replace("01/2020 -", "02/2020 -"),), ("",), ("01/2020 | A | x",)], "resume_text string"))
    assert sorted(map(tuple, found.collect())) == [("A", "B", 2, 1.5), ("B", "C", 2, 0.0)]


def test_supply_without_resumes(spark):
    asked = spark.createDataFrame([(1, "a"), (2, "a"), (2, "b")], "job_id long, skill_name string")
    found = labour.skill_supply_demand(asked, asked.limit(0)).collect()
    assert sorted(map(tuple, found)) == [("a", 2, 0, 100.0, 0.0, 100.0), ("b", 1, 0, 50.0, 0.0, 50.0)]


def test_export_is_readable_csv(spark, tmp_path):
    data = [(1, ' say "hi", \\"', None), (2, "", "line\nbreak"), (3, "tiếng Việt ", "x")]
    rows = marts.export(spark.createDataFrame(data, "id long, a string, b string").coalesce(1), str(tmp_path / "out"))
    assert sorted(map(tuple, rows.collect())) == data
    with open(glob.glob(str(tmp_path / "out" / "*.csv"))[0], encoding="utf-8", newline="") as file:
        assert list(csv.reader(file)) == [["id", "a", "b"]] + [[str(i), a or "", b or ""] for i, a, b in data]
