"""A golden set for testing recommendations: sampled postings, each with a CV that fits and one that doesn't.

The CVs are written from the postings' own skills. The one that doesn't fit is that of another posting
with as few skills in common as can be found among all postings, mostly none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.words import all_composed
from ..operators.skills import clean
from ..session import new_run_dir, stored
from ..sources.tables import read_table

SAMPLE_SIZE = 100
DEFAULT_YEARS = 3


def cv_text(title: Column, skills: Column, years: Column) -> Column:
    """A CV in the layout in which applicants write theirs."""
    listed, years = F.array_join(skills, ", "), F.greatest(F.lit(1), F.coalesce(F.ceil(years), F.lit(DEFAULT_YEARS)))
    return F.concat(F.lit("Skills: "), listed, F.lit("\nExperience: "), years.cast("string"), F.lit(" years\n01/"),
                    (F.lit(2025) - years).cast("string"), F.lit(" - 12/2024 | "), F.coalesce(title, F.lit("Specialist")),
                    F.lit(" | Example Company | "), listed)


def with_spellings(postings: DataFrame) -> DataFrame:
    """``postings`` that name skills, with ``spelled``: place and compared form of each skill."""
    places = F.transform(all_composed("skills"), lambda skill, at: F.struct(at.alias("at"), clean(skill).alias("spelling")))
    return postings.withColumn("spelled", F.filter(places, lambda s: s["spelling"] != "")).where(F.size("spelled") > 0)


def contrast_pairs(postings: DataFrame, size: int = SAMPLE_SIZE, seed: int = 1) -> DataFrame:
    """(job_id, job_title, jd_text, positive_resume, negative_resume, negative_job_id, shared_skills).

    ``size`` postings are drawn by a seeded hash among those with skills. Every other posting is
    compared with all of them at once, and of each drawn posting's candidates with the fewest
    common skills one is picked by hash. Skills are compared whatever their case, Unicode form
    and outer spaces. Only ids and skills are compared; texts are read for the chosen postings alone.
    """
    known = stored(with_spellings(postings.select("job_id", "skills")).groupBy("job_id").agg(
        F.array_distinct(F.array_sort(F.flatten(F.collect_list("spelled")))["spelling"]).alias("skills")), "posting-skills")
    drawn = known.orderBy(F.xxhash64("job_id", F.lit(seed)), "job_id").limit(size).checkpoint()

    # Numbers are aggregated in place, while a least row of several columns would have all pairs sorted.
    # So the least hash is found first, and then the posting that it belongs to.
    draw, shared = F.xxhash64("job_id", "drawn"), F.size(F.array_intersect("skills", "asked"))
    asked = drawn.select(F.col("job_id").alias("drawn"), F.col("skills").alias("asked"))
    fewest = known.join(F.broadcast(asked), F.col("job_id") != F.col("drawn")).groupBy(
        "drawn", shared.alias("shared_skills")).agg(F.min(draw).alias("draw"))
    fewest = fewest.groupBy("drawn").agg(F.min(F.struct("shared_skills", "draw")).alias("far")).select("drawn", "far.*")
    farthest = known.join(F.broadcast(fewest.join(asked, "drawn")), (F.col("job_id") != F.col("drawn")) & (draw == F.col("draw")))
    picked = farthest.where(shared == F.col("shared_skills")).groupBy("drawn", "shared_skills").agg(
        F.min("job_id").alias("negative_job_id")).checkpoint()

    chosen = drawn.select("job_id").union(picked.select("negative_job_id")).distinct()
    texts = with_spellings(postings.join(F.broadcast(chosen), "job_id")).groupBy("job_id").agg(
        F.first(F.struct("job_title", "job_description", F.col("experience_years").alias("years"))).alias("text")).select("job_id", "text.*")
    chosen = known.join(F.broadcast(texts), "job_id").withColumn("resume", cv_text(F.col("job_title"), F.col("skills"), F.col("years"))).checkpoint()
    other = chosen.select(F.col("job_id").alias("negative_job_id"), F.col("resume").alias("negative_resume"))
    pairs = chosen.join(drawn.select("job_id"), "job_id").join(picked.withColumnRenamed("drawn", "job_id"), "job_id", "left").join(
        other, "negative_job_id", "left")
    return pairs.select("job_id", "job_title", F.concat_ws("\n", "job_title", "job_description", F.concat(
        F.lit("Requirements: "), F.array_join("skills", ", "))).alias("jd_text"), F.col("resume").alias("positive_resume"),
                        "negative_resume", "negative_job_id", "shared_skills")


def golden_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """The golden set of the staged postings; it is written as JSON lines, too."""
    postings = read_table(spark, base_dir, "staged_jobs", ["job_id", "job_title", "job_description", "experience_years", "skills"])
    pairs = contrast_pairs(postings).checkpoint()
    pairs.write.json(f"{new_run_dir(spark, 'golden-set')}/pairs")
    return pairs
