"""Market trends over staged postings: what skills pay and how demand for them moves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.levels import contains_any
from ..functions.words import composed
from ..sources.tables import read_table
from .warehouse import skill_elements

# A point or comma before exactly three digits separates thousands, otherwise decimals.
AMOUNT = r"\d+(?:[.,]\d{3}(?!\d))*(?:[.,]\d+)?"
THOUSANDS = r"[.,](?=\d{3}(?!\d))"
MILLION = ["triệu"]


def stated_salary(salary: Column) -> Column:
    """struct(currency, amount) of a salary text, null if it states none.

    The amount is the middle of the smallest and largest one named; dong are given in millions.
    """
    text = F.lower(composed(salary))
    amounts = F.transform(F.regexp_extract_all(text, F.lit(AMOUNT), F.lit(0)), lambda a: F.replace(
        F.regexp_replace(a, THOUSANDS, ""), F.lit(","), F.lit(".")).cast("double"))
    dong, dollars = contains_any(text, MILLION), contains_any(text, ["usd", "$"])
    middle = (F.array_min(amounts) + F.array_max(amounts)) / 2
    return F.when((dong != dollars) & (F.size(amounts) > 0), F.struct(
        F.when(dong, "VND").otherwise("USD").alias("currency"), F.when(dong, middle * 1e6).otherwise(middle).alias("amount")))


def skill_salaries(postings: DataFrame) -> DataFrame:
    """Postings with a stated salary and its median, per skill and currency."""
    paid = postings.select("skills", stated_salary(F.col("salary")).alias("s")).where("s is not null")
    return paid.select(F.explode(skill_elements(F.col("skills"))).alias("skill_name"), "s.*").groupBy(
        "skill_name", "currency").agg(F.count(F.lit(1)).alias("job_count"), F.median("amount").alias("median_salary"))


def monthly_demand(postings: DataFrame) -> DataFrame:
    """Postings per skill and month, from the first month of any posting to the last, without gaps.

    A skill's months are gathered in one small map, from which the missing ones are filled.
    """
    dated = postings.where("created_at is not null").select(F.trunc("created_at", "month").alias("month"), "skills")
    totals = dated.groupBy("month").agg(F.count(F.lit(1)).alias("total"))
    span = dated.agg(F.struct(F.min("month").alias("first"), F.max("month").alias("last")))
    counts = dated.select("month", F.explode(skill_elements(F.col("skills"))).alias("skill_name")).groupBy(
        "skill_name", "month").agg(F.count(F.lit(1)).alias("n"))
    skills = counts.groupBy("skill_name").agg(F.map_from_entries(F.collect_list(F.struct("month", "n"))).alias("by_month"))
    grid = skills.withColumn("span", span.scalar()).select("skill_name", "by_month", "span.first", F.explode(
        F.expr("sequence(span.first, span.last, interval 1 month)")).alias("month"))

    def jobs(month: Column) -> Column:
        return F.coalesce(F.try_element_at("by_month", month), F.lit(0))

    change = F.when(F.col("month") > F.col("first"), jobs(F.col("month")) - jobs(F.add_months("month", -1)))
    return grid.join(totals, "month", "left").select(
        "skill_name", "month", jobs(F.col("month")).alias("job_count"), change.alias("change"),
        F.coalesce(jobs(F.col("month")) * 100.0 / F.col("total"), F.lit(0.0)).alias("share"))


def salary_by_skill(spark: SparkSession, base_dir: str) -> DataFrame:
    return skill_salaries(read_table(spark, base_dir, "staged_jobs", ["salary", "skills"]))


def skill_demand_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_demand(read_table(spark, base_dir, "staged_jobs", ["created_at", "skills"]))


SKILL_DEMAND_BY_MONTH_SQL = """
WITH dated AS (SELECT job_id, date_trunc('month', created_at)::DATE AS month, skills
               FROM staged_jobs WHERE created_at IS NOT NULL),
pairs AS (SELECT DISTINCT job_id, month, s FROM (SELECT job_id, month, unnest(skills) AS s FROM dated) WHERE s IS NOT NULL),
months AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM dated),
grid AS (SELECT s, m.month, (SELECT count(*) FROM dated d WHERE d.month = m.month) AS total
         FROM (SELECT DISTINCT s FROM pairs), months m),
counted AS (SELECT g.s, g.month, any_value(g.total) AS total, count(p.job_id) AS n
            FROM grid g LEFT JOIN pairs p ON p.s = g.s AND p.month = g.month GROUP BY g.s, g.month)
SELECT s AS skill_name, month, n AS job_count, n - lag(n) OVER (PARTITION BY s ORDER BY month) AS change,
       CASE WHEN total = 0 THEN 0.0 ELSE 100.0 * n / total END AS share
FROM counted"""
