"""Retrieval evaluation: MRR, precision, recall, NDCG and hit rate at k over
ranked contexts, where a context is relevant when it contains the ground truth.

Per record the relevance flags are one array; all metrics for all k are computed
in a single global aggregate (which also yields a row when there are no records),
then spread to one row per k.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import new_run_dir
from ..sources.tables import read_table

KS = (1, 3, 5)
MRR_GOOD = 0.6
HIT_GOOD, HIT_FAIR = 0.8, 0.7


def relevance(contexts: Column | None = None, truth: Column | None = None) -> Column:
    contexts = F.col("contexts") if contexts is None else contexts
    truth = F.col("ground_truth") if truth is None else truth
    ctx = F.coalesce(contexts, F.array().cast("array<string>"))
    return F.transform(ctx, lambda c: F.coalesce(c.contains(truth), F.lit(False)))


def per_record(runs: DataFrame, ks=KS) -> DataFrame:
    """One row per record with reciprocal rank and, per k, precision/recall/ndcg."""
    rel = relevance()
    first = F.array_position(rel, True)
    cols = [F.col("question_id"), F.when(first > 0, 1.0 / first).otherwise(0.0).alias("rr")]
    for k in ks:
        head = F.slice(rel, 1, k) if k > 0 else F.array().cast("array<boolean>")
        hits = F.size(F.filter(head, lambda x: x))
        gain = F.aggregate(F.transform(head, lambda x, i: F.when(x, 1.0 / F.log2(i + 2)).otherwise(0.0)),
                           F.lit(0.0), lambda a, b: a + b)
        cols += [(hits / k if k > 0 else F.lit(0.0)).cast("double").alias(f"p{k}"),
                 F.when(hits > 0, 1).otherwise(0).alias(f"r{k}"),
                 gain.alias(f"n{k}")]
    return runs.select(*cols)


def metrics(runs: DataFrame, ks=KS) -> DataFrame:
    """k, mrr, precision, recall, ndcg, hits, total, hit_rate; one row per k."""
    rec = per_record(runs, ks)
    aggs = [F.count(F.lit(1)).alias("total"), F.coalesce(F.avg("rr"), F.lit(0.0)).alias("mrr")]
    for k in ks:
        aggs += [F.coalesce(F.avg(f"p{k}"), F.lit(0.0)).alias(f"p{k}"),
                 F.coalesce(F.avg(f"r{k}"), F.lit(0.0)).alias(f"r{k}"),
                 F.coalesce(F.avg(f"n{k}"), F.lit(0.0)).alias(f"n{k}"),
                 F.coalesce(F.sum(f"r{k}"), F.lit(0)).cast("long").alias(f"h{k}")]
    one = rec.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(k).alias("k"), F.col(f"p{k}").alias("precision"),
                              F.col(f"r{k}").cast("double").alias("recall"), F.col(f"n{k}").alias("ndcg"),
                              F.col(f"h{k}").alias("hits")) for k in ks])
    return one.select("mrr", "total", F.explode(rows).alias("m")).select(
        F.col("m.k").cast("int").alias("k"), "mrr", "m.precision", "m.recall", "m.ndcg", "m.hits", "total",
        F.when(F.col("total") > 0, F.col("m.hits") / F.col("total")).otherwise(0.0).alias("hit_rate"))


def grades(m: DataFrame, at: int = 5) -> DataFrame:
    row = m.where(F.col("k") == at)
    hr = F.col("hit_rate")
    return row.select("mrr", hr.alias(f"hit_rate_at_{at}"),
                      F.when(F.col("mrr") >= MRR_GOOD, "good").otherwise("needs_improvement").alias("mrr_grade"),
                      F.when(hr >= HIT_GOOD, "good").when(hr >= HIT_FAIR, "fair")
                      .otherwise("needs_improvement").alias("hit_grade"))


def write_report(runs: DataFrame, m: DataFrame, path: str) -> None:
    """Report folder: ``summary`` = one JSON document with the metrics per k (a
    handful of rows) and the grades; ``details`` = per-record values, written by
    every task in parallel."""
    spark = m.sparkSession
    doc = spark.range(1).select(
        m.agg(F.collect_list(F.struct("*"))).scalar().alias("metrics"),
        grades(m).select(F.struct("*")).scalar().alias("summary"))
    doc.coalesce(1).write.mode("overwrite").json(f"{path}/summary")
    per_record(runs).write.mode("overwrite").json(f"{path}/details")


# ---- entry points over the stored tables -------------------------------------------------

def _runs(spark, base_dir):
    return read_table(spark, base_dir, "retrieval_runs", ["question_id", "contexts", "ground_truth"])


def retrieval_eval(spark, base_dir):
    runs = _runs(spark, base_dir)
    m = metrics(runs).checkpoint(eager=True)
    write_report(runs, m, f"{new_run_dir(spark, 'retrieval-eval')}/report")
    return m


def ir_mrr(spark, base_dir):
    return metrics(_runs(spark, base_dir), (1,)).select("mrr", F.col("total").alias("n"))


def ir_precision_at_k(spark, base_dir):
    return metrics(_runs(spark, base_dir)).select("k", "precision")


def ir_recall_at_k(spark, base_dir):
    return metrics(_runs(spark, base_dir)).select("k", "recall")


def ir_ndcg_at_k(spark, base_dir):
    return metrics(_runs(spark, base_dir)).select("k", "ndcg")


def ir_hit_rate(spark, base_dir):
    return metrics(_runs(spark, base_dir)).select("k", "hits", "total", "hit_rate")


def ir_grade(spark, base_dir):
    return grades(metrics(_runs(spark, base_dir)))


# Oracle SQL (DuckDB) over retrieval_runs: per-record flags, then one row per k.
_REL_SQL = ("list_transform(coalesce(contexts, []::VARCHAR[]), "
            "lambda c: coalesce(contains(c, ground_truth), false))")
_RECORDS_SQL = f"""
WITH rec AS (SELECT question_id, {_REL_SQL} AS rel FROM retrieval_runs),
scored AS (
  SELECT question_id, rel,
         CASE WHEN list_position(rel, true) IS NULL THEN 0.0 ELSE 1.0 / list_position(rel, true) END AS rr
  FROM rec),
per_k AS (
  SELECT k, rr,
         len(list_filter(rel[1:k], lambda x: x)) / k AS p,
         CASE WHEN len(list_filter(rel[1:k], lambda x: x)) > 0 THEN 1 ELSE 0 END AS r,
         coalesce(list_sum(list_transform(rel[1:k], lambda x, i: CASE WHEN x THEN 1.0 / log2(i + 1) ELSE 0.0 END)), 0.0) AS n
  FROM scored, (SELECT unnest([1, 3, 5]) AS k))
"""
IR_METRICS_SQL = _RECORDS_SQL + """
SELECT ks.k::INT AS k, coalesce((SELECT avg(rr) FROM scored), 0.0) AS mrr,
       coalesce(avg(p), 0.0) AS precision, coalesce(avg(r), 0.0)::DOUBLE AS recall,
       coalesce(avg(n), 0.0) AS ndcg, coalesce(sum(r), 0)::BIGINT AS hits,
       (SELECT count(*) FROM scored)::BIGINT AS total,
       CASE WHEN (SELECT count(*) FROM scored) > 0 THEN coalesce(sum(r), 0) / (SELECT count(*) FROM scored)
            ELSE 0.0 END AS hit_rate
FROM (SELECT unnest([1, 3, 5]) AS k) ks LEFT JOIN per_k USING (k) GROUP BY ks.k"""

IR_MRR_SQL = _RECORDS_SQL + "SELECT coalesce(avg(rr), 0.0) AS mrr, count(*)::BIGINT AS n FROM scored"
IR_PRECISION_SQL = f"SELECT k, precision FROM ({IR_METRICS_SQL})"
IR_RECALL_SQL = f"SELECT k, recall FROM ({IR_METRICS_SQL})"
IR_NDCG_SQL = f"SELECT k, ndcg FROM ({IR_METRICS_SQL})"
IR_HIT_RATE_SQL = f"SELECT k, hits, total, hit_rate FROM ({IR_METRICS_SQL})"
IR_GRADE_SQL = f"""
SELECT mrr, hit_rate AS hit_rate_at_5,
       CASE WHEN mrr >= 0.6 THEN 'good' ELSE 'needs_improvement' END AS mrr_grade,
       CASE WHEN hit_rate >= 0.8 THEN 'good' WHEN hit_rate >= 0.7 THEN 'fair' ELSE 'needs_improvement' END AS hit_grade
FROM ({IR_METRICS_SQL}) WHERE k = 5"""
