"""Expected rows written out by hand; all postings, pages and questions here are made up for the tests."""

import datetime as dt
import os
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from jobmart.operators.skills import posting_skills, skill_match
from jobmart.plans import enrichment, history, quality, retrieval, search, trends, warehouse
from jobmart.plans.staging import STAGING_SCHEMA, STAGING_TABLE, Staging
from jobmart.session import new_run_dir
from jobmart.sinks.lake import Lake
from jobmart.sources.feed import FEED_SCHEMA, parse_messages, split_rejects
from jobmart.streaming.request_dedupe import process_stream, processed_requests

DAY = dt.datetime(2025, 3, 1)


def hours(n):
    return DAY + dt.timedelta(hours=n)


def test_only_exact_json_objects_are_parsed(spark):
    values = ['{"url": "u0"} trailing', "{'url': 'u1'}", '{"url": "u2", "url": "u3"}', '{"a": 1, "a": 2}', '{"url": "u5"}]',
              '{"url": "u6"}, {}', ' {"url": "u7", "salary": [1, "\\u1ea3"]} ', "5", '{"url": NaN}']
    feed = spark.createDataFrame([("board_a", 0, i, DAY, v) for i, v in enumerate(values)], FEED_SCHEMA)
    kept, rejected = split_rejects(parse_messages(feed))
    assert {r["offset"]: (r["url"], r["salary"]) for r in kept.collect()} == {2: ("u3", None), 6: ("u7", '[1,"ả"]')}
    assert {r["offset"]: r["reason"] for r in rejected.collect()} == {
        0: "not_json", 1: "not_json", 3: "missing_url", 4: "not_json", 5: "not_json", 7: "not_object", 8: "not_json"}


def test_level_fix_replaces_the_rows(spark, sf001):
    lake = Lake(spark, new_run_dir(spark, "test-levels"))
    rows = warehouse.staged_rows(spark, sf001).select(*STAGING_SCHEMA.names)
    lake.append(STAGING_TABLE, rows)
    fixed = warehouse.fix_staging_levels(Staging(lake))
    assert fixed.count() == rows.count()
    assert fixed.drop("job_level").exceptAll(rows.drop("job_level")).count() == 0
    assert fixed.where("job_level is null").count() == 0


def test_missing_dimension_rows_are_reported(spark, sf001):
    staging = warehouse.staged_rows(spark, sf001)
    lake = Lake(spark, new_run_dir(spark, "test-star"))
    star = warehouse.write_star(lake, warehouse.build_star(staging))
    gone = star.company.orderBy("company_id").first()["company_id"]
    lake.replace(warehouse.DIM_COMPANY, star.company.where(F.col("company_id") != gone))
    found = {r["rule"]: r["violations"] for r in quality.constraint_violations(staging, warehouse.read_star(lake)).collect()}
    assert found["fact_company_fk"] == star.fact.where(F.col("company_id") == gone).count() > 0


def test_versions_of_a_posting(spark):
    rows = [("j", hours(h), "board_a", 0, h, title, None, None, None, None) for h, title in
            [(3, "b"), (1, "a"), (2, "a"), (4, "a"), (5, None), (6, None)]]
    unified = spark.createDataFrame(rows, "job_id string, msg_time timestamp, source string, partition int, offset long, "
                                          "job_title string, salary string, job_level string, work_model string, experience_years double")
    found = [tuple(r) for r in history.posting_versions(unified).select("version", "job_title", "valid_from", "valid_to").orderBy("version").collect()]
    assert found == [(1, "a", hours(1), hours(3)), (2, "b", hours(3), hours(4)), (3, "a", hours(4), hours(5)), (4, None, hours(5), None)]


@pytest.mark.parametrize("text,expected", [
    ("15 - 25 triệu", ("VND", 20e6)), ("Tới 40 TRIỆU", ("VND", 40e6)), ("1,000 - 2.500 USD", ("USD", 1750.0)),
    ("Upto $3000", ("USD", 3000.0)), ("12,5 triệu", ("VND", 12.5e6)), ("1,234.56 usd", ("USD", 1234.56)),
    ("10 tri\u00ea\u0323u", ("VND", 10e6)), ("10 trie\u0302\u0323u", ("VND", 10e6)), ("Thoả thuận", None), ("20 triệu (800 USD)", None), ("triệu", None), ("100", None), (None, None)])
def test_stated_salary(spark, text, expected):
    found = spark.createDataFrame([(text,)], "s string").select(trends.stated_salary(F.col("s"))).first()[0]
    assert (found and tuple(found)) == expected


def test_median_salary_per_skill(spark):
    rows = [("10 triệu", ["a", "a", None]), ("20 triệu", ["a"]), ("100 USD", ["a", "b"]), (None, ["b"]), ("5 triệu", None)]
    found = trends.skill_salaries(spark.createDataFrame(rows, "salary string, skills array<string>")).collect()
    assert sorted(map(tuple, found)) == [("a", "USD", 1, 100.0), ("a", "VND", 2, 15e6), ("b", "USD", 1, 100.0)]


def test_text_search(spark):
    documents = spark.createDataFrame([("d1", "spark developer"), ("d2", "Java developer"), ("d3", "java java DEVELOPER"), ("d4", "developer")],
                                      "doc_id string, content string")
    questions = spark.createDataFrame([(1, "Java, developer?"), (2, "developer"), (3, "cobol"), (4, "spark java")], "question_id long, question string")
    found = [tuple(r) for r in search.search_texts(questions, documents, block_rows=2).orderBy("question_id", "rank").collect()]
    spark_weight, java_weight = np.log(4) ** 2, np.log(2) ** 2
    length = np.sqrt(spark_weight + java_weight)
    assert found == [(1, 1, "d2", 1.0), (1, 2, "d3", 1.0), (4, 1, "d1", round(np.sqrt(spark_weight) / length, 6)),
                     (4, 2, "d2", round(np.sqrt(java_weight) / length, 6)), (4, 3, "d3", round(np.sqrt(java_weight) / length, 6))]


def test_text_search_equals_scoring_all(spark):
    """Made-up texts of 1 to 60 words, some of them frequent: leaving out common words loses no result."""
    draw = np.random.default_rng(5)
    texts = [" ".join(f"w{int(x)}" for x in draw.zipf(1.3, draw.integers(1, 60)) % 400) for _ in range(700)]
    documents, questions = [(f"d{i}", t) for i, t in enumerate(texts[:600])], [(i, t) for i, t in enumerate(texts[600:])]
    held = [(d, set(t.split())) for d, t in documents]
    counts = Counter(w for _, words in held for w in words)
    square = {w: np.log(len(held) / n) ** 2 for w, n in counts.items()}
    length = {d: np.sqrt(sum(square[w] for w in words)) for d, words in held}
    expected = []
    for i, text in questions:
        asked = set(text.split()) & square.keys()
        own = np.sqrt(sum(square[w] for w in asked))
        scores = [(-round(sum(square[w] for w in asked & words) / (own * length[d]), 6), d) for d, words in held if asked & words]
        expected += [(i, rank, d, -score) for rank, (score, d) in enumerate(sorted(scores)[:3], 1)]
    found = search.search_texts(spark.createDataFrame(questions, "question_id long, question string"),
                                spark.createDataFrame(documents, "doc_id string, content string"), block_rows=250, question_rows=60)
    assert [tuple(r) for r in found.orderBy("question_id", "rank").collect()] == expected


def test_text_search_looks_up_rare_words_first(monkeypatch):
    """Of 2,000 made-up documents with a common word, only the five with the rare one are looked at."""
    words = [np.array([1, 2, 10 + i]) if i < 5 else np.array([2, 10 + i]) for i in range(2000)]
    block = search._Block(pd.DataFrame({"id": [f"d{i:04}" for i in range(2000)], "words": words, "length": 7.0}))
    shared, looked = block._shared, []
    monkeypatch.setattr(block, "_shared", lambda w, ends, squares: looked.append((ends - block.start[w]).sum()) or shared(w, ends, squares))
    rows, scores = block.best(np.array([1, 2]), np.array([30.0, 0.5]), np.sqrt(30.5), 3)
    assert list(block.ids[rows]) == ["d0000", "d0001", "d0002"] and sum(looked) == 5
    assert scores == pytest.approx([np.sqrt(30.5) / 7] * 3, abs=1e-6)


def test_blank_skill_lists_miss_everything(spark):
    rows = spark.createDataFrame([(1, ["  "]), (2, []), (3, None), (4, ["SQL", None])], "i int, cv array<string>")
    found = rows.select("i", skill_match(F.col("cv"), posting_skills(F.lit("sql, java"))).alias("m")).orderBy("i").collect()
    assert [r["m"]["missing_skills"] for r in found] == [["sql", "java"], [], [], ["java"]]
    assert [r["m"]["match_pct"] for r in found] == [0, 0, 0, 50]


def test_skills_to_learn(spark):
    missing = spark.createDataFrame([(1, (["b", "a", "a"],)), (1, (["b"],)), (2, ([],))],
                                    "resume_id long, sm struct<missing_skills:array<string>>")
    online = spark.createDataFrame([(1, "A, b", "4.5"), (2, "a", "4.9"), (3, "a", "Not rated"), (4, "b", "1.0")],
                                   "course_id long, skills string, ratings string")
    faculty = spark.createDataFrame([(9, "b"), (8, " B ")], "course_id long, hard_skills string")
    found = retrieval.skills_to_learn(missing, online, faculty).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(1, 1, "b", 2, 1, 8), (1, 2, "a", 1, 2, None)]


PAGE = """<title>t</title><nav><a href="">x</a><a>y</a><a href="/n">z</a></nav><article><h1>Dev</h1>
<div class="salary-note">no</div><div class="company">Acme</div><a href="/j" class="tag-cloud">c</a><a class="tag" href="/k">Jira</a>
<section><h2>Mô tả công việc</h2></section><section><h2>Yêu cầu ứng viên</h2><p>R</p></section></article>"""


def test_enrichment_rules(spark):
    postings = spark.createDataFrame([
        (1, "u", DAY, "old", ["x"]), (2, "u", hours(1), "Senior Dev 2 - 3 năm", ["react.JS ", None, "", "React", "Cobol"]),
        (3, "v", DAY, "Tester 24/7", ["4,5 yrs", "SQL"]), (4, "w", DAY, None, None)],
        "posting_id long, url string, crawled_at timestamp, job_title string, required_skills array<string>")
    terms = spark.createDataFrame([(1, "hard_skill", "React.js", "ReactJS"), (2, "hard_skill", "react", "ReactJS"), (3, "hard_skill", "REACT", "Other")],
                                  "term_id long, kind string, term string, name string")
    lake = Lake(spark, new_run_dir(spark, "test-enrichment"))
    found = {r["url"]: (r["normalized_exp_years"], r["normalized_skills"]) for r in enrichment.enrich_new(postings, terms, lake).collect()}
    assert found == {"u": (2.0, ["ReactJS", "Cobol"]), "v": (4.5, ["SQL"]), "w": (None, [])}
    assert enrichment.enrich_new(postings, terms, lake).count() == 3


def test_requests_are_processed_once_an_hour(spark):
    path = new_run_dir(spark, "test-requests")
    minutes = [0, 30, 59, 61, 100, 122]
    rows = [(i, DAY + dt.timedelta(minutes=m), "cv", "jd") for i, m in enumerate(minutes)] + [(9, hours(1), "cv", "other")]
    requests = spark.createDataFrame(rows, "request_id long, received_at timestamp, resume_text string, jd_text string")
    requests.write.parquet(f"{path}/in")
    stream = processed_requests(spark.readStream.schema(requests.schema).parquet(f"{path}/in"))
    stream.writeStream.format("parquet").option("path", f"{path}/out").option("checkpointLocation", f"{path}/state").trigger(
        availableNow=True).start().awaitTermination()
    assert sorted(r["request_id"] for r in spark.read.parquet(f"{path}/out").collect()) == [0, 3, 5, 9]


def test_requests_behind_the_watermark_are_processed(spark):
    path = new_run_dir(spark, "test-late-requests")
    # One file a batch; the last holds requests that come hours late.
    files = [[(1, 600, "a")], [(2, 630, "b")], [(3, 660, "c")], [(4, 690, "d")],
             [(5, 60, "e"), (6, 90, "e"), (7, 120, "e"), (8, 540, "a"), (9, 659, "a")]]
    for rows in files:
        spark.createDataFrame([(i, DAY + dt.timedelta(minutes=m), "cv", jd) for i, m, jd in rows],
                              "request_id long, received_at timestamp, resume_text string, jd_text string").coalesce(1).write.mode("append").parquet(f"{path}/in")
    stored = spark.read.parquet(f"{path}/in")
    stream = spark.readStream.schema(stored.schema).option("maxFilesPerTrigger", "1").parquet(f"{path}/in")
    lake = Lake(spark, f"{path}/out")
    assert sorted(r["request_id"] for r in process_stream(stream, stored, lake).collect()) == [1, 2, 3, 4, 5, 7, 8]
    assert sorted(r["request_id"] for r in lake.read("processed").collect()) == [1, 2, 3, 4]
