"""Recommendation evaluation over golden pairs: a pair succeeds when its fitting CV
scores above 70 and its unfitting CV below 70; a side that was not scored counts
as 0 and fails the pair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_run_dir
from ..sources.tables import read_table

PASS_MARK = 70


def scored(pairs: DataFrame) -> DataFrame:
    pos, neg = F.col("positive_score"), F.col("negative_score")
    success = pos.isNotNull() & neg.isNotNull() & (pos > PASS_MARK) & (neg < PASS_MARK)
    return pairs.select("pair_id", "job_title",
                        F.coalesce(pos, F.lit(0.0)).alias("pos_score"),
                        F.coalesce(neg, F.lit(0.0)).alias("neg_score"),
                        success.alias("success"))


def first_per_title(pairs: DataFrame) -> DataFrame:
    """Cache by title: the first pair (smallest pair_id) of each title and how many
    later pairs were skipped."""
    return pairs.groupBy("job_title").agg(F.min("pair_id").alias("pair_id"),
                                          (F.count(F.lit(1)) - 1).alias("skipped"))


def evaluated(pairs: DataFrame) -> DataFrame:
    firsts = first_per_title(pairs).select("pair_id")
    return scored(pairs.join(firsts, "pair_id", "left_semi"))


def accuracy(s: DataFrame) -> DataFrame:
    return s.agg(F.count_if("success").alias("passed"), F.count(F.lit(1)).alias("total")).select(
        "passed", "total",
        F.when(F.col("total") > 0, F.col("passed") * 100.0 / F.col("total")).alias("accuracy_pct"))


def score_stats(s: DataFrame) -> DataFrame:
    one = s.agg(*[f(c).alias(f"{n}_{c}") for c in ("pos_score", "neg_score")
                  for n, f in (("avg", F.avg), ("min", F.min), ("max", F.max))])
    sides = F.array(*[F.struct(F.lit(side).alias("side"), F.col(f"avg_{c}").alias("avg_score"),
                               F.col(f"min_{c}").alias("min_score"), F.col(f"max_{c}").alias("max_score"))
                      for side, c in (("positive", "pos_score"), ("negative", "neg_score"))])
    return one.select(F.explode(sides).alias("s")).select("s.*")


def quadrants(s: DataFrame) -> DataFrame:
    return s.groupBy((F.col("pos_score") > PASS_MARK).alias("pos_high"),
                     (F.col("neg_score") < PASS_MARK).alias("neg_low")).agg(F.count(F.lit(1)).alias("n"))


def write_report(s: DataFrame, path: str) -> None:
    """Summary document (accuracy, score statistics, quadrants: a few rows each)
    and the per-pair details, written in parallel."""
    spark = s.sparkSession
    doc = spark.range(1).select(
        accuracy(s).select(F.struct("*")).scalar().alias("accuracy"),
        score_stats(s).agg(F.collect_list(F.struct("*"))).scalar().alias("score_stats"),
        quadrants(s).agg(F.collect_list(F.struct("*"))).scalar().alias("quadrants"))
    doc.coalesce(1).write.mode("overwrite").json(f"{path}/summary")
    s.write.mode("overwrite").json(f"{path}/details")


# ---- entry points over the stored tables -------------------------------------------------

def _pairs(spark, base_dir):
    return read_table(spark, base_dir, "golden_pairs",
                      ["pair_id", "job_title", "positive_score", "negative_score"])


def recommendation_eval(spark, base_dir):
    s = evaluated(_pairs(spark, base_dir)).checkpoint(eager=True)
    write_report(s, f"{new_run_dir(spark, 'recommendation-eval')}/report")
    return s


def pair_success(spark, base_dir):
    return scored(_pairs(spark, base_dir)).drop("job_title")


def pair_accuracy(spark, base_dir):
    return accuracy(scored(_pairs(spark, base_dir)))


def pair_score_stats(spark, base_dir):
    return score_stats(scored(_pairs(spark, base_dir)))


def score_quadrant(spark, base_dir):
    return quadrants(scored(_pairs(spark, base_dir)))


def eval_cache_skip(spark, base_dir):
    return first_per_title(_pairs(spark, base_dir))


# Oracle SQL (DuckDB) over golden_pairs.
_SCORED_SQL = """
SELECT pair_id, job_title, coalesce(positive_score, 0.0) AS pos_score, coalesce(negative_score, 0.0) AS neg_score,
       coalesce(positive_score IS NOT NULL AND negative_score IS NOT NULL
                AND positive_score > 70 AND negative_score < 70, false) AS success
FROM golden_pairs"""
PAIR_SUCCESS_SQL = f"SELECT pair_id, pos_score, neg_score, success FROM ({_SCORED_SQL})"
PAIR_ACCURACY_SQL = f"""
SELECT count(*) FILTER (WHERE success)::BIGINT AS passed, count(*)::BIGINT AS total,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE success) / count(*) END AS accuracy_pct
FROM ({_SCORED_SQL})"""
PAIR_SCORE_STATS_SQL = f"""
SELECT 'positive' AS side, avg(pos_score) AS avg_score, min(pos_score) AS min_score, max(pos_score) AS max_score
FROM ({_SCORED_SQL})
UNION ALL
SELECT 'negative', avg(neg_score), min(neg_score), max(neg_score) FROM ({_SCORED_SQL})"""
SCORE_QUADRANT_SQL = f"""
SELECT pos_score > 70 AS pos_high, neg_score < 70 AS neg_low, count(*)::BIGINT AS n
FROM ({_SCORED_SQL}) GROUP BY 1, 2"""
EVAL_CACHE_SKIP_SQL = """
SELECT job_title, min(pair_id) AS pair_id, (count(*) - 1)::BIGINT AS skipped FROM golden_pairs GROUP BY job_title"""
RECOMMENDATION_EVAL_SQL = f"""
SELECT * FROM ({_SCORED_SQL}) WHERE pair_id IN (SELECT min(pair_id) FROM golden_pairs GROUP BY job_title)"""
