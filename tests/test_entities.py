"""Entities and scores of made-up CVs and postings, written out by hand."""

import datetime as dt

from jobmart.plans import contrast, entities
from tests.traffic import moved_bytes

TERMS = [(1, "hard_skill", "SQL", "SQL"), (2, "hard_skill", "SQL Server ", "SQL Server"), (3, "hard_skill", "C++", "C++"), (4, "hard_skill", "React.js", "ReactJS"),
         (5, "hard_skill", "react", "ReactJS"), (6, "soft_skill", "Làm việc nhóm", "Teamwork"), (7, "education", "Thạc sĩ", "Master"), (8, "education", "Cao đẳng", "College"),
         (9, "certification", "IELTS", "IELTS"), (10, "level", "Senior", "Senior"), (11, "hard_skill", "sql", "Other"), (12, "hard_skill", "Java", "Java"), (13, "hard_skill", " ", "Blank")]
CV = """Email: made.up@mail.example
Kỹ năng: REACT.JS, react / sql  server; C++, JavaScript
Kỹ năng mềm: Làm việc nhóm
01/2020 - 12/2020 | Dev | Example A | SQL
07/2020 – 06/2021 | Dev | Example B | react; java
13/2020 - nay | not a job | x | C++
01/2025 - nay | Lead | Example C
Học vấn: Cao đẳng, Thạc sĩ"""
POSTING = """ Senior Developer
Requirements: SQL; Java, C++
ƯU TIÊN: react, sql; IELTS
Kinh nghiệm: 4 - 5 years
Trình độ: Cao đẳng"""
WHEN = dt.datetime(2025, 3, 10)


def extracted(spark, texts):
    rows = spark.createDataFrame([(i, WHEN, t) for i, t in enumerate(texts)], "record_id long, written_at timestamp, text string")
    return entities.extract_entities(rows, spark.createDataFrame(TERMS, "term_id long, kind string, term string, name string"))


def test_entities_of_a_cv_and_a_posting(spark):
    cv, job, empty, none = extracted(spark, [CV, POSTING, "", None]).orderBy("record_id").collect()
    assert cv["hard_skills"] == ["ReactJS", "SQL Server", "C++", "SQL", "Java"] and cv["practised_skills"] == ["SQL", "ReactJS", "Java"]
    assert cv["soft_skills"] == ["Teamwork"] and cv["education"] == "Master" and cv["level"] is None
    assert [(j["position"], j["company"], j["stop"] - j["start"] + 1) for j in cv["work_experiences"]] == [
        ("Dev", "Example A", 12), ("Dev", "Example B", 12), ("Lead", "Example C", 3)]
    assert cv["years_of_experience"] == 1.8  # 18 months of two overlapping jobs and 3 of the last
    assert (job["hard_skills"], job["preferred_skills"], job["level"], job["education"], job["years_of_experience"]) == (
        ["SQL", "Java", "C++"], ["ReactJS"], "Senior", "College", 4.0)
    for row in (empty, none):
        assert not row["hard_skills"] and not row["work_experiences"] and row["education"] is row["years_of_experience"] is None


def test_contrast_pairs_score_apart(spark):
    postings = [(f"j{i}", f"Role {i}", "text", None, skills) for i, skills in enumerate(
        [["SQL", "java "], ["C++"], ["React.js", None, "react.js"], ["JAVA", "C++"], None, [" "]])]
    rows = spark.createDataFrame(postings, "job_id string, job_title string, job_description string, experience_years double, skills array<string>")
    pairs = {r["job_id"]: r for r in contrast.contrast_pairs(rows, size=10).collect()}
    assert sorted(pairs) == ["j0", "j1", "j2", "j3"] and all(r["shared_skills"] == 0 for r in pairs.values())
    assert pairs["j3"]["negative_job_id"] == "j2" and pairs["j0"]["negative_job_id"] in ("j1", "j2")
    texts = [pairs["j3"][c] for c in ("jd_text", "positive_resume", "negative_resume")]
    found = extracted(spark, texts).cache()
    job, fits, fails = (found.where(f"record_id = {i}").selectExpr("1 as pair", "*") for i in range(3))
    scores = [entities.score_pairs(cv, job, ["pair"]).first()["total_score"] for cv in (fits, fails)]
    assert scores[0] == 100 and scores[1] <= 40
    assert contrast.contrast_pairs(rows, size=2).count() == 2
    alone = contrast.contrast_pairs(rows.where("job_id = 'j0'")).first()
    assert alone["positive_resume"] and alone["negative_resume"] is None


def test_contrast_pairs_leave_texts_in_place(tmp_path):
    """Descriptions of 4,000 made-up postings take 8 MB; only those of the chosen ones are moved."""
    job = """
from jobmart.plans.contrast import contrast_pairs
text = F.concat(*[F.sha2(F.concat("id", F.lit(f"-{i}")), 256) for i in range(32)])
rows = spark.range(4000).select(F.concat(F.lit("j"), "id").alias("job_id"), F.lit("Role").alias("job_title"), text.alias("job_description"),
    F.lit(2.0).alias("experience_years"), F.array(F.concat(F.lit("s"), F.col("id") % 9), F.concat(F.lit("t"), F.col("id") % 7)).alias("skills"))
assert len(contrast_pairs(rows, size=20).collect()) == 20
"""
    assert moved_bytes(job, str(tmp_path)) < 1_000_000
