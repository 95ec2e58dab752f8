"""First loads from small files written by the tests; all records are made up."""

import pytest
from pyspark.sql import functions as F

from jobmart.functions.replies import first_object
from jobmart.operators.positions import with_positions
from jobmart.operators.skills import SPACES, TRIM
from jobmart.plans import imports
from jobmart.session import new_run_dir, small_files
from jobmart.sinks.lake import Lake


@pytest.fixture
def lake(spark):
    return Lake(spark, new_run_dir(spark, "test-imports"))


def put(folder, files):
    folder.mkdir()
    for name, text in files.items():
        (folder / name).write_bytes(text.encode())
    return str(folder)


def test_crawl_files_of_both_layouts(spark, lake, tmp_path):
    documents = put(tmp_path / "a", {
        "1.json": '{"metadata": {"jobs": 2}, "jobs": [{"url": "a1", "job_title": "x [\\"]"},\n {"url": "a2", "tags_skill": ["s", null]}]}',
        "2 b.json": '\n[{"url": "a1", "salary": {"from": 1}}, {}]', "3.json": '{"metadata": 1}', "4.json": "[]", "5.json": "broken ["})
    lines = put(tmp_path / "b", {"1.jsonl": '{"url": "b1", "normalized_exp_years": 2}\n\n \n{"url": "b1"\n[1]\n', "2.jsonl": '{"job_title": "no url"}\nnull'})
    found = imports.import_crawl_files(spark, documents, lines, lake).select(
        "topic", "url", "job_title", "tags_skill", "salary", "normalized_exp_years").collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, [
        ("board_a", "a1", 'x ["]', None, None, None), ("board_a", "a2", None, ["s", None], None, None),
        ("board_a", "a1", None, None, '{"from":1}', None), ("board_a", None, None, None, None, None),
        ("board_b", "b1", None, None, None, 2.0), ("board_b", None, "no url", None, None, None)]))
    rejects = lake.read(imports.IMPORT_REJECTS).select(F.regexp_extract("file", "[^/]+$", 0), "line", "reason").collect()
    assert sorted(map(repr, map(tuple, rejects))) == sorted(map(repr, [
        ("3.json", None, "no list of records"), ("5.json", None, "no list of records"), ("1.jsonl", '{"url": "b1"', "not_json"),
        ("1.jsonl", "[1]", "not_object"), ("2.jsonl", "null", "not_object")]))


def test_crawl_files_are_parsed_once(spark, lake, tmp_path):
    documents = put(tmp_path / "a", {"1.json": '[null, {"url": "a1"}, {"url": "a1"}, 7]', "2.json": '{"jobs": []}', "3.json": " ", "4.json": '{"jobs": null}'})
    lines = put(tmp_path / "b", {"1.jsonl": '{"url": null}\n{"url": "b1"}x'})
    found = imports.import_crawl_files(spark, documents, lines, lake)
    rejects = lake.read(imports.IMPORT_REJECTS).select(F.regexp_extract("file", "[^/]+$", 0), "line", "reason").collect()
    assert sorted(map(repr, map(tuple, found.select("topic", "url").collect()))) == sorted(map(repr, [
        ("board_a", "a1"), ("board_a", "a1"), ("board_b", None)]))
    assert sorted(map(repr, map(tuple, rejects))) == sorted(map(repr, [
        ("1.json", None, "null_value"), ("1.json", "7", "not_object"), ("3.json", None, "no list of records"), ("4.json", None, "no list of records"),
        ("1.jsonl", '{"url": "b1"}x', "not_json")]))
    assert not [f for f in found.inputFiles() if f.endswith((".json", ".jsonl"))]


def test_both_ways_to_trim_agree(spark):
    texts = [(f"{c}a{c}b{c}{c}",) for c in map(chr, [*range(0xD800), *range(0xE000, 0x10000)])] + [("",), (" \n",), (None,)]
    trimmed = spark.createDataFrame(texts, "text string").select(F.regexp_replace("text", TRIM, "").alias("x"), F.btrim("text", F.lit(SPACES)).alias("y"))
    assert trimmed.where("not x <=> y").count() == 0 < trimmed.where("x = ''").count()


def test_documents_with_broken_characters(spark, lake, tmp_path):
    documents, lines = put(tmp_path / "a", {}), put(tmp_path / "b", {"1.jsonl": ""})
    # Made up for the test: a lone byte of a space is no space, within a record it becomes U+FFFD.
    (tmp_path / "a" / "1.json").write_bytes(b'\xa0[{"url": "a"}]')
    (tmp_path / "a" / "2.json").write_bytes(b'\xc2\xa0[{"url": "b\xa0"}]')
    assert [r["url"] for r in imports.import_crawl_files(spark, documents, lines, lake).collect()] == ["b\ufffd"]


def test_courses_with_different_headers(spark, lake, tmp_path):
    online = put(tmp_path / "online", {
        "1.csv": 'Title,Organization,Skills,Ratings,Difficulty,Type,course_url\n"A, ""b""\nc", Org ,s1,4.7,,Course,u1\nx\n,Org,s,1,2,3,u2\nT,O,s,,,,',
        "2.csv": 'course_url,Skills,Title,Organization\nu3,"s\\",T3,\nu4,  ,T4,O\nu5,s,T5,O,more\nu3,"s\\",T3,\n'})
    faculty = put(tmp_path / "faculty", {"1.csv": "Tên môn học,Khoa,Ngành,Hard skills\nM,K,N,h\nM,K,,\n"})
    found = imports.import_courses(spark, online, faculty, lake).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, [
        ("online", 'A, "b"\nc', "Org", None, "s1", "u1", "4.7", "", "Course"), ("online", "T3", "", None, "s\\", "u3", "0", "Unknown", "Course"),
        ("online", "T3", "", None, "s\\", "u3", "0", "Unknown", "Course"), ("faculty", "M", "K", "N", "h", None, None, None, None)]))
    assert sorted(r["line"] for r in lake.read(imports.IMPORT_REJECTS).collect()) == ["u5,s,T5,O,more", "x"]


def test_text_files_are_cleaned(spark, lake, tmp_path):
    files = put(tmp_path / "texts", {"7.txt": "  a \r\n\n\t b　\n", "8.txt": " \n ", "9.txt": "", "10.txt": "a\nb"})
    assert sorted(map(tuple, imports.import_postings(spark, files, lake).collect())) == [(7, "a\nb", 2), (10, "a\nb", 2)]
    assert lake.count(imports.IMPORT_REJECTS) >= 1


def test_text_files_are_opened_once(spark, lake, tmp_path):
    files = put(tmp_path / "texts", {"1.txt": "a\n\nb", "2.txt": "a\n\nb", "3.txt": "\n \t\n"})
    found = imports.import_postings(spark, files, lake)
    assert not [f for f in found.inputFiles() if f.endswith(".txt")]
    assert sorted(map(tuple, found.collect())) == [(1, "a\nb", 2), (2, "a\nb", 2)]
    assert [(r["file"][-5:], r["line"], r["reason"]) for r in lake.read(imports.IMPORT_REJECTS).collect()] == [("3.txt", None, "no text")]


def test_settings_for_small_files_end_with_the_read(spark):
    cost = "spark.sql.files.openCostInBytes"
    with small_files(spark):
        assert spark.conf.get(cost) == "256k"
    assert spark.conf.get(cost, None) is None
    spark.conf.set(cost, "1m")
    try:
        with small_files(spark):
            assert spark.conf.get(cost) == "1m"
        assert spark.conf.get(cost) == "1m"
    finally:
        spark.conf.unset(cost)


def test_queue_keeps_the_first_seen_order(spark, tmp_path):
    lists = put(tmp_path / "lists", {"0.txt": " u3 \n\nu1\nu3\n", "1.txt": "u2\r\n u1\nu0\nu4", "2.txt": "\n"})
    crawled = spark.createDataFrame([("u1", True), ("u0", False)], "url string, success boolean")
    queue = imports.crawl_queue(spark, lists, crawled, str(tmp_path / "queue"))
    assert sorted(map(tuple, queue.collect()), key=lambda r: r[1]) == [("u3", 1), ("u2", 2), ("u0", 3), ("u4", 4)]
    assert [r["value"] for r in spark.read.text(str(tmp_path / "queue")).collect()] == ["u3", "u2", "u0", "u4"]


def test_positions_over_many_tasks(spark):
    rows = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("key"), "id").repartition(9)
    assert with_positions(rows, "key").where("position <> key + 1").count() == 0
    assert with_positions(rows.limit(0), "key").count() == 0


@pytest.mark.parametrize("text, expected", [
    ('a {b} {"x": "}{\\"", "y": {"z": [1]}} {"c": 1}', '{"x": "}{\\"", "y": {"z": [1]}}'), ('{"x": {"y": 1}', '{"y": 1}'),
    ('{"x": NaN} {}', "{}"), ("{" * 5000, None), ("none", None), (None, None)])
def test_first_json_object(text, expected):
    assert first_object(text) == expected


def test_replies_fill_the_fields(spark):
    replies = [(1, 'Sure! {"job_level": "Senior", "experience_years": 3, "skills": ["a", null, "a"]} Bye {', ["b"]),
               (2, '{"job_level": "Senior"', ["b", None]), (3, "{}", ["b"]), (4, None, None)]
    found = imports.read_replies(spark.createDataFrame(replies, "posting_id long, reply string, required_skills array<string>"))
    assert sorted(map(tuple, found.collect())) == [(1, True, "Senior", 3.0, ["a", None, "a"]), (2, False, None, 0.0, ["b", None]),
                                                   (3, True, None, None, None), (4, False, None, 0.0, None)]
