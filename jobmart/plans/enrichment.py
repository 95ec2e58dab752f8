"""Enrichment of crawled board B postings by rules: years of experience from patterns, level
from the keyword rules, skill names from a dictionary of spellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.levels import level_label_v2
from ..functions.words import composed
from ..operators.skills import clean
from ..session import new_run_dir
from ..sinks.lake import Lake
from ..sources.tables import read_table

ENRICHED_TABLE = "enriched_postings"
# "3+ years", "2 - 3 năm", "4,5 yrs": of a range the lower bound counts.
NUMBER = r"\d+(?:[.,]\d+)?"
YEARS = rf"(?i)(?<![\d.,])({NUMBER})\s*\+?\s*(?:(?:-|–|to|đến)\s*{NUMBER}\s*\+?\s*)?(?:years?|yrs?|năm)(?!\p{{L}})"


def years_of_experience(text: Column) -> Column:
    """The first number of years that a text states, else null."""
    found = F.regexp_extract(text, YEARS, 1)
    return F.when(found != "", F.replace(found, F.lit(","), F.lit(".")).cast("double"))


def enrich(postings: DataFrame, terms: DataFrame, done: DataFrame | None = None) -> DataFrame:
    """(url, normalized_level, normalized_exp_years, normalized_skills), one row per url.

    The latest crawl of a url counts; urls in ``done`` are skipped. Years are read from the
    title, else from the listed skills. Skills are looked up in ``terms`` whatever their case,
    Unicode form and outer spaces (of several names for a spelling the first entered counts);
    unknown ones keep their own spelling, statements of years are left out, and each name
    stands once, in the order listed.
    """
    latest = postings.groupBy("url").agg(F.max_by(
        F.struct("job_title", "required_skills"), F.struct("crawled_at", "posting_id")).alias("p")).select("url", "p.*")
    if done is not None:
        latest = latest.join(done.select("url"), "url", "left_anti")
    latest = latest.withColumn("job_title", composed("job_title"))
    names = terms.where("kind = 'hard_skill'").groupBy(clean(composed("term")).alias("spelling")).agg(
        F.min_by("name", "term_id").alias("name"))
    listed = latest.select("url", F.posexplode("required_skills").alias("at", "skill")).withColumn("skill", composed("skill"))
    listed = listed.withColumn("spelling", clean(F.col("skill"))).where("spelling <> ''")
    years = years_of_experience(F.col("skill"))
    known = listed.join(names, "spelling", "left").withColumn("years", F.when(F.col("name").isNull(), years))
    name = F.when(F.col("years").isNull(), F.struct("at", F.coalesce("name", F.trim("skill")).alias("name")))
    skills = known.groupBy("url").agg(F.array_distinct(F.transform(
        F.array_sort(F.collect_list(name)), lambda s: s["name"])).alias("skills"), F.min_by("years", F.when(
            F.col("years").isNotNull(), F.col("at"))).alias("listed_years"))
    rows = latest.join(skills, "url", "left").withColumn(
        "normalized_exp_years", F.coalesce(years_of_experience(F.col("job_title")), "listed_years"))
    return rows.select("url", level_label_v2(F.lit(None).cast("string"), "job_title", "normalized_exp_years").alias("normalized_level"),
                       "normalized_exp_years", F.coalesce("skills", F.array().cast("array<string>")).alias("normalized_skills"))


def enrich_new(postings: DataFrame, terms: DataFrame, lake: Lake) -> DataFrame:
    """Enrich the postings that the table in ``lake`` doesn't hold yet and append them to it."""
    done = lake.read(ENRICHED_TABLE) if lake.exists(ENRICHED_TABLE) else None
    lake.append(ENRICHED_TABLE, enrich(postings, terms, done))
    return lake.read(ENRICHED_TABLE)


def enrich_board_b(spark: SparkSession, base_dir: str) -> DataFrame:
    """All crawled board B postings, enriched."""
    return enrich_new(read_table(spark, base_dir, "raw_postings"), read_table(spark, base_dir, "skill_terms"),
                      Lake(spark, new_run_dir(spark, "enrichment")))
