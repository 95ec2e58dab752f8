"""The labour market seen from both sides: skills asked for and offered, skills asked for together, and moves between jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.words import composed
from ..operators.skills import TRIM, clean
from ..sources.tables import read_table
from .entities import work_experiences


def named_skills(rows: DataFrame, key: str, skills: str, terms: DataFrame) -> DataFrame:
    """(key, skill_name), each name once per row; a spelling that ``terms`` doesn't hold names itself.

    Spellings are compared in lower case and composed Unicode without outer spaces; of several
    entries for one the first entered counts.
    """
    names = terms.where("kind = 'hard_skill'").groupBy(clean(composed("term")).alias("spelling")).agg(F.min_by("name", "term_id").alias("name"))
    listed = rows.select(key, F.explode(skills).alias("skill")).select(key, clean(composed("skill")).alias("spelling")).where("spelling <> ''")
    return listed.join(names, "spelling", "left").select(key, F.coalesce("name", "spelling").alias("skill_name")).distinct()


def skill_supply_demand(postings: DataFrame, resumes: DataFrame) -> DataFrame:
    """How many postings ask for each skill and how many CVs offer it, from (id, skill_name) rows of both."""
    sides = postings.select("skill_name", F.lit(1).alias("asks")).unionByName(resumes.select("skill_name", F.lit(0).alias("asks")))
    counts = sides.groupBy("skill_name").agg(F.count_if(F.col("asks") == 1).alias("postings"), F.count_if(F.col("asks") == 0).alias("resumes"))
    totals = [side.agg(F.count_distinct(side.columns[0])).scalar() for side in (postings, resumes)]
    shares = {name: F.when(total > 0, F.col(c) * 100.0 / total).otherwise(0.0)
              for name, c, total in zip(("demand_share", "supply_share"), ("postings", "resumes"), totals)}
    return counts.withColumns(shares).withColumn("gap", F.col("demand_share") - F.col("supply_share"))


def skill_pairs(postings: DataFrame) -> DataFrame:
    """Skills that postings list together, from (job_id, skill_name) rows, with how much oftener than by chance."""
    listed = postings.groupBy("job_id").agg(F.array_sort(F.collect_list("skill_name")).alias("names"))
    firsts = listed.select("names", F.posexplode("names").alias("at", "skill_a"))
    pairs = firsts.select("skill_a", F.explode(F.slice("names", F.col("at") + 2, F.greatest(F.size("names"), F.lit(1)))).alias("skill_b"))
    counts = pairs.groupBy("skill_a", "skill_b").agg(F.count(F.lit(1)).alias("job_count"))
    single = postings.groupBy("skill_name").agg(F.count(F.lit(1)).alias("n"))
    rows = counts.join(single.select(F.col("skill_name").alias("skill_a"), F.col("n").alias("n_a")), "skill_a") \
        .join(single.select(F.col("skill_name").alias("skill_b"), F.col("n").alias("n_b")), "skill_b")
    everyone = listed.agg(F.count(F.lit(1))).scalar()
    return rows.select("skill_a", "skill_b", "job_count", (F.col("job_count") * 100.0 / F.col("n_a")).alias("share_a"),
                       (F.col("job_count") * 100.0 / F.col("n_b")).alias("share_b"),
                       (F.col("job_count") * everyone.cast("double") / (F.col("n_a") * F.col("n_b"))).alias("lift"))


def career_moves(resumes: DataFrame) -> DataFrame:
    """(from_title, to_title, moves, median_months): how often and how soon one job follows another in ``resume_text``."""
    lines = F.transform(F.split(composed("resume_text"), "\n"), lambda x: F.regexp_replace(x, TRIM, ""))
    held = F.filter(work_experiences(lines, F.current_timestamp()), lambda j: F.coalesce(j["position"], F.lit("")) != "")
    order = F.array_sort(F.transform(held, lambda j, i: F.struct(j["start"].alias("start"), i.alias("at"), j["position"].alias("title"))))
    jobs = resumes.select(order.alias("jobs"))
    steps = F.zip_with(F.slice("jobs", F.lit(1), F.greatest(F.size("jobs") - 1, F.lit(0))), F.slice("jobs", F.lit(2), F.size("jobs")), lambda a, b: F.struct(
        a["title"].alias("from_title"), b["title"].alias("to_title"), (b["start"] - a["start"]).alias("months")))
    moves = jobs.where("size(jobs) > 1").select(F.explode(steps).alias("m")).select("m.*")
    return moves.groupBy("from_title", "to_title").agg(F.count(F.lit(1)).alias("moves"), F.median("months").alias("median_months"))


# ---- entry points over the stored tables -------------------------------------------------

def _posting_skills(spark: SparkSession, base_dir: str) -> DataFrame:
    return named_skills(read_table(spark, base_dir, "staged_jobs", ["job_id", "skills"]), "job_id", "skills", read_table(spark, base_dir, "skill_terms"))


def supply_and_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Skill shortages: all staged postings against all resumes."""
    resumes = read_table(spark, base_dir, "resumes", ["resume_id", "hard_skills"])
    offered = named_skills(resumes, "resume_id", "hard_skills", read_table(spark, base_dir, "skill_terms"))
    return skill_supply_demand(_posting_skills(spark, base_dir), offered)


def skills_asked_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of skills over all staged postings."""
    return skill_pairs(_posting_skills(spark, base_dir))


def moves_between_jobs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Moves between jobs over the CVs of all applications."""
    return career_moves(read_table(spark, base_dir, "applications", ["resume_text"]))


# Reference SQL (DuckDB).
_TRIMMED = "regexp_replace({0}, '^\\s+|\\s+$', '', 'g')"
_SPELLING = f"lower(nfc_normalize({_TRIMMED}))"
_NAMED_SQL = f"""
terms AS (SELECT {_SPELLING.format('term')} AS spelling, arg_min(name, term_id) AS name FROM skill_terms WHERE kind = 'hard_skill' GROUP BY 1),
asked AS (SELECT DISTINCT job_id AS id, coalesce(name, s) AS skill_name FROM (
  SELECT job_id, {_SPELLING.format('s')} AS s FROM (SELECT job_id, unnest(skills) AS s FROM staged_jobs)) LEFT JOIN terms ON s = spelling WHERE s <> ''),
offered AS (SELECT DISTINCT resume_id AS id, coalesce(name, s) AS skill_name FROM (
  SELECT resume_id, {_SPELLING.format('s')} AS s FROM (SELECT resume_id, unnest(hard_skills) AS s FROM resumes)) LEFT JOIN terms ON s = spelling WHERE s <> '')"""

SKILL_SUPPLY_DEMAND_SQL = f"""
WITH {_NAMED_SQL},
counts AS (SELECT skill_name, sum(a)::BIGINT AS postings, sum(b)::BIGINT AS resumes FROM (
  SELECT skill_name, 1 AS a, 0 AS b FROM asked UNION ALL SELECT skill_name, 0, 1 FROM offered) GROUP BY 1)
SELECT skill_name, postings, resumes, d AS demand_share, s AS supply_share, d - s AS gap FROM (
  SELECT *, 100.0 * postings / (SELECT count(DISTINCT id) FROM asked) AS d, 100.0 * resumes / (SELECT count(DISTINCT id) FROM offered) AS s FROM counts)"""

SKILL_PAIRS_SQL = f"""
WITH {_NAMED_SQL}, single AS (SELECT skill_name, count(*) AS n FROM asked GROUP BY 1)
SELECT a.skill_name AS skill_a, b.skill_name AS skill_b, count(*)::BIGINT AS job_count, 100.0 * count(*) / any_value(sa.n) AS share_a,
       100.0 * count(*) / any_value(sb.n) AS share_b,
       count(*) * (SELECT count(DISTINCT id) FROM asked)::DOUBLE / (any_value(sa.n) * any_value(sb.n)) AS lift
FROM asked a JOIN asked b ON a.id = b.id AND a.skill_name < b.skill_name
JOIN single sa ON sa.skill_name = a.skill_name JOIN single sb ON sb.skill_name = b.skill_name GROUP BY 1, 2"""

CAREER_MOVES_SQL = f"""
WITH lines AS (
  SELECT application_id, generate_subscripts(l, 1) AS place, unnest(l) AS line
  FROM (SELECT application_id, string_split(nfc_normalize(resume_text), chr(10)) AS l FROM applications)),
jobs AS (
  SELECT application_id, place, {_TRIMMED.format("split_part(line, '|', 2)")} AS title,
         regexp_extract(line, '^\\s*(\\d\\d)/(\\d\\d\\d\\d)', 1) AS m, regexp_extract(line, '^\\s*(\\d\\d)/(\\d\\d\\d\\d)', 2) AS y
  FROM lines WHERE line LIKE '%|%'),
placed AS (
  SELECT application_id, place, title, y::INT * 12 + m::INT AS month FROM jobs WHERE m BETWEEN '01' AND '12' AND title <> ''),
steps AS (
  SELECT title AS from_title, lead(title) OVER w AS to_title, lead(month) OVER w - month AS months
  FROM placed WINDOW w AS (PARTITION BY application_id ORDER BY month, place))
SELECT from_title, to_title, count(*)::BIGINT AS moves, median(months)::DOUBLE AS median_months FROM steps WHERE to_title IS NOT NULL GROUP BY 1, 2"""
