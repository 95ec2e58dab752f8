"""Edge rules on small frames built here (all rows are made up for the tests)."""

import datetime as dt
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobmart.functions.cities import clean_city
from jobmart.functions.levels import level_label_v1, level_label_v3
from jobmart.operators.unify import dedupe_by_key
from jobmart.plans import ir
from jobmart.sources.feed import parse_messages, split_rejects

T0 = dt.datetime(2025, 1, 1)


def feed(spark, rows):
    return spark.createDataFrame(
        [(t, 0, i, T0, v) for i, (t, v) in enumerate(rows)],
        "topic string, partition int, offset bigint, msg_time timestamp, value string")


def test_parse_and_reject_reasons(spark):
    df = feed(spark, [
        ("board_a", '{"url": "u1", "salary": 123, "tags_skill": "x"}'),
        ("board_b", '{"url": "u2", "normalized_exp_years": "3.5", "required_skills": ["a", null]}'),
        ("board_a", None), ("board_a", ""), ("board_a", "{trunc"), ("board_b", "[]"),
        ("board_b", '{"title": "no url"}')])
    kept, rejected = split_rejects(parse_messages(df))
    k = {r["url"]: r for r in kept.collect()}
    assert k["u1"]["salary"] == "123" and k["u1"]["tags_skill"] is None
    assert k["u2"]["normalized_exp_years"] is None and k["u2"]["required_skills"] == ["a", None]
    reasons = sorted(r["reason"] for r in rejected.collect())
    assert reasons == ["missing_url", "not_json", "not_json", "not_object", "null_value"]


def test_dedupe_keeps_earliest_message(spark):
    df = spark.createDataFrame([("k", "board_a", 0, 5, "late"), ("k", "board_a", 0, 1, "early"),
                                ("j", "board_b", 0, 2, "only")],
                               "job_id string, source string, partition int, offset bigint, v string")
    got = {r["job_id"]: r["v"] for r in dedupe_by_key(df).collect()}
    assert got == {"k": "early", "j": "only"}


@pytest.mark.parametrize("level,title,v1,v3", [
    ("International Sales", None, "Fresher", "Intern"),
    ("Senior Staff", None, "Junior", "Senior"),
    (None, "Trưởng nhóm kỹ thuật", "Leader", "Lead"),
    ("", None, "Not Specified", "Junior"),
    ("Director", "x", "Leader", "Manager"),
])
def test_level_rule_order_and_misfires(spark, level, title, v1, v3):
    row = spark.createDataFrame([(level, title)], "l string, t string").select(
        level_label_v1("l", "t").alias("a"), level_label_v3("l", "t").alias("b")).first()
    assert (row["a"], row["b"]) == (v1, v3)


@pytest.mark.parametrize("raw,city", [("TP. Hồ Chí Minh (mới)", "Hồ Chí Minh"), ("  HANOI ", "Hà Nội"),
                                      ("tp.hcm", "Hồ Chí Minh"), ("vũng tàu", "Vũng tàu"), ("", "")])
def test_city_clean(spark, raw, city):
    assert spark.createDataFrame([(raw,)], "c string").select(clean_city(F.col("c"))).first()[0] == city


def test_ir_metrics_edges(spark):
    runs = spark.createDataFrame([(1, ["x", "gt here", "gt again"], "gt"), (2, None, "gt"), (3, ["a", "b", "c", "gt"], "gt")],
                                 "question_id long, contexts array<string>, ground_truth string")
    m = {r["k"]: r for r in ir.metrics(runs).collect()}
    assert m[1]["mrr"] == pytest.approx((1 / 2 + 0 + 1 / 4) / 3)
    assert m[3]["precision"] == pytest.approx((2 / 3) / 3)
    assert m[5]["hits"] == 2 and m[3]["hits"] == 1
    assert m[3]["ndcg"] == pytest.approx((1 / np.log2(3) + 1 / np.log2(4)) / 3)
    empty = ir.metrics(runs.limit(0)).collect()
    assert len(empty) == 3 and all(r["mrr"] == 0 and r["hit_rate"] == 0 for r in empty)
