"""Documents, rendered results and course lookups, written out by hand. All postings, courses and CVs are made up for the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from jobmart.functions.encoders import HashingEncoder
from jobmart.plans import retrieval, search
from jobmart.session import new_run_dir
from jobmart.sinks.lake import Lake

POSTING = "source string, url string, job_title string, company_name string, location_city string, skills array<string>, job_description string"
ONLINE = "course_id long, title string, organization string, skills string, ratings string, difficulty string, course_type string, course_url string"
FACULTY = "course_id long, course_name string, department string, major string, hard_skills string"


def test_posting_documents_of_both_boards(spark):
    rows = [("board_b", "u1", "Dev", "", "Huế", ["SQL", None, "Go"], "text"), ("board_b", None, None, None, None, None, None),
            ("board_a", "u2", "Clerk", "C", "Huế", [" Excel ", None, ""], None), ("board_a", "u3", "", "C", None, [], "x")]
    staged = spark.createDataFrame(rows, POSTING)
    b = {r["url"]: r for r in retrieval.posting_documents(staged).collect()}
    assert set(b) == {"u1", "#"} and b["#"]["doc_id"] == hashlib.sha256(b"#").hexdigest()
    assert b["u1"]["content"] == "Job Title: Dev\nCompany: Unknown Company\nRequired Skills: SQL, Go\nLocation: Huế\nDescription: text"
    assert (b["u1"]["skills"], b["u1"]["skills_count"], b["u1"]["platform"], b["#"]["skills_count"]) == ("SQL, Go", 2, "board_b", 0)
    a = {r["url"]: r for r in retrieval.board_a_documents(staged).collect()}
    assert a["u2"]["content"] == "Job Title: Clerk\nCompany: C\nRequired Skills: [' Excel ', None, '']\nLocation: Unknown Location\nDescription: "
    assert (a["u2"]["skills"], a["u2"]["skills_count"], a["u3"]["title"]) == ("Excel", 1, "Unknown Position")
    assert a["u3"]["content"].split("\n")[2] == "Required Skills: "


@pytest.fixture
def courses(spark):
    online = [(1, "SQL basics", "Org", "sql", "4.7", None, None, "c1"), (2, "SQL more", None, "sql", "3.9", "Hard", "Degree", "c2"),
              (3, " ", "Org", "sql", "5", None, None, "c3"), (4, "Painting", "Org", "art", None, None, None, "c4"), (5, "x", "Org", None, "5", None, None, "c5")]
    faculty = [(1, "SQL", "IT", "Data", "sql"), (2, None, "IT", "Data", "sql"), (3, "Art", None, None, None)]
    return (retrieval.online_course_documents(spark.createDataFrame(online, ONLINE)),
            retrieval.faculty_course_documents(spark.createDataFrame(faculty, FACULTY)))


def test_course_documents(courses):
    online, faculty = ({r["course_id"]: r.asDict() for r in c.collect()} for c in courses)
    assert set(online) == {1, 2, 4} and set(faculty) == {1, 3}
    assert online[1] == {"course_id": 1, "content": "SQL basics. Skills covered: sql", "title": "SQL basics", "organization": "Org", "skills": "sql",
                         "rating": "4.7", "difficulty": "Unknown", "course_type": "Course", "url": "c1"}
    assert (online[4]["rating"], online[2]["organization"], online[2]["course_type"]) == ("0", "", "Degree")
    assert faculty[1]["content"] == "SQL. Khoa: IT. Ngành: Data. Kỹ năng: sql" and faculty[3]["content"] == "Art. Khoa: . Ngành: . Kỹ năng: "


def test_collections_replace_documents_by_key(spark):
    lake = Lake(spark, new_run_dir(spark, "test-collection"))
    for rows in ([("a", 1), ("b", 1)], [("b", 2), ("c", 2)]):
        retrieval.store_collection(lake, "notes", spark.createDataFrame(rows, "doc_id string, version int"), "doc_id")
    assert sorted(map(tuple, lake.read("notes").collect())) == [("a", 1), ("b", 2), ("c", 2)]
    retrieval.drop_collection(lake, "notes")
    assert lake.read("notes").columns == ["doc_id", "version"] and lake.count("notes") == 0


def test_query_text_of_a_cv(spark):
    rows = [(1, "likes data", ["SQL", None, "Go"], ["calm"]), (2, "", None, ["calm"]), (3, None, [None], [])]
    found = {r["resume_id"]: (r["query_text"], r["fallback"]) for r in retrieval.query_text(spark.createDataFrame(
        rows, "resume_id long, profile_summary string, hard_skills array<string>, soft_skills array<string>")).collect()}
    assert found == {1: ("Skills: SQL, Go\nSoft Skills: calm\nProfile: likes data", False), 2: ("Soft Skills: calm", False),
                     3: ('{"resume_id":3,"hard_skills":[null],"soft_skills":[]}', True)}


def test_rendered_match_reads_back(spark):
    rows = [(1, 1, "Dev", "u", "c" * 300, 66.25, 50.0, 57.75, list("abcdef"), list("wxyz")), (1, 2, "Ops", "v", "short", 10.0, 0.0, 6.0, [], [])]
    ranked = spark.createDataFrame(rows, "resume_id long, rank int, title string, url string, content string, vector_match double, skill_match double, "
                                         "hybrid_score double, matched_skills array<string>, missing_skills array<string>")
    texts = retrieval.render_match(ranked)
    found = {r["rank"]: r["text"] for r in texts.collect()}
    assert found[1] == ("🎯 Hybrid Score: 57.8% (Vector: 66.2%, Skills: 50.0%)\nTitle: Dev\nSource: u\n✓ Matched Skills: a, b, c, d, e\n"
                        "✗ Missing Skills: w, x, y\nContent Sample: " + "c" * 200 + "...")
    assert found[2] == "🎯 Hybrid Score: 6.0% (Vector: 10.0%, Skills: 0.0%)\nTitle: Ops\nSource: v\nContent Sample: short..."
    assert sorted(map(tuple, retrieval.parse_match(texts).collect())) == [(1, 1, 57.8, 66.2, 50.0), (1, 2, 6.0, 10.0, 0.0)]


def test_search_result_shows_metadata_and_score(spark):
    row = spark.range(1).select(F.lit(" text\n").alias("content"), *[F.lit(f"<{c}>").alias(c) for c in search.SHOWN])
    shown = "\n".join(f"[{c.upper().replace('_', ' ')}]: <{c}>" for c in search.SHOWN)
    assert row.select(search.render_result(F.lit(0.123456))).first()[0] == f"text\n\n{shown}\n[SCORE]: 0.1235"


def test_hashed_texts(spark):
    rows = spark.createDataFrame([(1, "SQL và C++"), (2, "c++, VÀ sql!"), (3, None), (4, "sql sql")], "id long, content string")
    found = {r["id"]: r["embedding"] for r in HashingEncoder(64).encode(rows, "content").collect()}
    assert found[1] == found[2] and set(found[3]) == {0.0} and max(found[4]) == 1.0
    assert sum(x * x for x in found[1]) == pytest.approx(1) and all(len(v) == 64 for v in found.values())
