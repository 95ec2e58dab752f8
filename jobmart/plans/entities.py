"""Structured entities from the free text of CVs and postings, and a score of one against the other.

Names of skills, degrees, certificates and levels are found by a dictionary of spellings; jobs held
are lines ``period | position | company | skills``; years of experience are stated numbers, or else
the months that the jobs cover.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.terms import term_columns
from ..functions.words import composed
from ..operators.skills import TRIM
from ..sources.tables import read_table
from .enrichment import years_of_experience
from .evaluation import PARTS, recommendation_of

KINDS = ["hard_skill", "soft_skill", "education", "certification", "level"]
# A line of a posting with these first words lists what is welcome but not required.
PREFERRED = r"(?iu)^(ưu tiên|preferred|nice to have)"
JOB_LINE = r"^(\d{2})/(\d{4})(?!\d)(?:\s*[-–]\s*(\d{2})/(\d{4})\s*)?[^|]*\|"
DEGREES = ["College", "Bachelor", "Master", "Doctor"]
# Shares of a category's points from which it is a strength, and below which a weakness.
STRONG, WEAK = 0.7, 0.4


def _months(month: Column, year: Column) -> Column:
    return F.when(month.try_cast("int").between(1, 12), year.try_cast("int") * 12 + month.try_cast("int") - 1)


def work_experiences(lines: Column, until: Column) -> Column:
    """Jobs held, in the order of the text; ``start`` and ``stop`` count months from year 0.

    A job without an end lasts until the month of ``until``. Lines without a valid start are no jobs.
    """
    def job(line: Column) -> Column:
        piece = F.transform(F.split(line, r"\|"), lambda p: F.regexp_replace(p, TRIM, ""))
        part = [F.regexp_extract(line, JOB_LINE, i) for i in range(1, 5)]
        now = F.year(until) * 12 + F.month(until) - 1
        return F.struct(_months(part[0], part[1]).alias("start"), F.coalesce(_months(part[2], part[3]), now).alias("stop"), F.get(piece, F.lit(1)).alias("position"),
                        F.get(piece, F.lit(2)).alias("company"), F.coalesce(F.get(piece, F.lit(3)), F.lit("")).alias("skills"))

    jobs = F.transform(F.filter(lines, lambda x: x.rlike(JOB_LINE)), job)
    return F.filter(jobs, lambda j: j["start"].isNotNull())


def months_covered(jobs: Column) -> Column:
    """Months in which at least one job was held; months of overlapping jobs count once."""
    spans = F.array_sort(F.transform(jobs, lambda j: F.struct(j["start"], (j["stop"] + 1).alias("stop"))))
    none = F.struct(F.lit(0).alias("end"), F.lit(0).alias("months"))
    return F.aggregate(spans, none, lambda done, s: F.struct(
        F.greatest(done["end"], s["stop"]).alias("end"),
        (done["months"] + F.greatest(F.lit(0), s["stop"] - F.greatest(done["end"], s["start"]))).alias("months")), lambda done: done["months"])


def extract_entities(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """``texts`` with their entities in place of ``text``; ``written_at`` ends jobs that still last.

    ``hard_skills`` are those outside lines of preferred skills, each name once in order of its first
    place; ``education`` is the highest degree named. ``years_of_experience`` is the number stated, else what the jobs cover, else null.
    A null or empty text has no entities.
    """
    find = term_columns(terms, KINDS)
    lines = F.transform(F.split(composed(F.coalesce("text", F.lit(""))), "\n"), lambda x: F.regexp_replace(x, TRIM, ""))
    rows = texts.withColumn("_lines", lines)
    wanted, rest = F.filter("_lines", lambda x: x.rlike(PREFERRED)), F.filter("_lines", lambda x: ~x.rlike(PREFERRED))
    rows = rows.withColumns({"_found": find(F.array_join(rest, "\n")), "_preferred": find(F.array_join(wanted, "\n")),
                             "_jobs": work_experiences(F.col("_lines"), F.col("written_at"))})
    rows = rows.withColumn("_practised", find(F.array_join(F.col("_jobs.skills"), "\n")))
    plain = F.array_join(F.filter(rest, lambda x: ~x.rlike(JOB_LINE)), "\n")
    months = months_covered(F.col("_jobs"))
    degree = F.array_max(F.transform("_found.education", lambda e: F.array_position(F.array(*map(F.lit, DEGREES)), e)))
    hard = F.array_distinct("_found.hard_skill")
    return rows.select(
        *[c for c in texts.columns if c != "text"], hard.alias("hard_skills"),
        F.array_except("_preferred.hard_skill", hard).alias("preferred_skills"), F.array_distinct("_practised.hard_skill").alias("practised_skills"),
        F.array_distinct("_found.soft_skill").alias("soft_skills"), F.array_distinct("_found.certification").alias("certifications"),
        F.when(degree > 0, F.element_at(F.array(*map(F.lit, DEGREES)), degree.cast("int"))).alias("education"), F.get("_found.level", F.lit(0)).alias("level"),
        F.col("_jobs").alias("work_experiences"), F.coalesce(years_of_experience(plain), F.when(months > 0, F.round(months / 12, 1))).alias("years_of_experience"))


def _share(part: Column, whole: Column) -> Column:
    """Share of the asked names that are there; all, if none is asked for."""
    return F.when(F.size(whole) == 0, 1.0).otherwise(F.size(F.array_intersect(whole, part)) / F.size(whole))


def score_pairs(cvs: DataFrame, postings: DataFrame, keys: list[str]) -> DataFrame:
    """Six scores, their total and the reasons for every CV and posting with the same ``keys``.

    Each category earns its share of the points in ``PARTS``: hard and soft skills by the share of
    those asked for; work experience by the share practised in a job; years and degree by how near
    they come to what is asked; extras by the share of certificates and preferred skills.
    What a posting doesn't ask for earns full points. The columns are those of stored evaluations.
    """
    cv, job = cvs.select(*keys, F.struct("*").alias("cv")), postings.select(*keys, F.struct("*").alias("job"))
    degrees = F.array(*map(F.lit, DEGREES))

    def near(have: Column, asked: Column) -> Column:
        return F.when(F.coalesce(asked, F.lit(0)) <= 0, 1.0).otherwise(F.least(F.lit(1.0), F.coalesce(have, F.lit(0)) / asked))

    def rank(side: str) -> Column:
        return F.coalesce(F.array_position(degrees, F.col(f"{side}.education")), F.lit(0))

    shares = {
        "hard_skills_score": _share(F.col("cv.hard_skills"), F.col("job.hard_skills")),
        "soft_skills_score": _share(F.col("cv.soft_skills"), F.col("job.soft_skills")),
        "work_experience_score": _share(F.col("cv.practised_skills"), F.col("job.hard_skills")),
        "years_of_experience_score": near(F.col("cv.years_of_experience"), F.col("job.years_of_experience")),
        "education_score": near(rank("cv"), rank("job")),
        "extras_score": _share(F.concat("cv.certifications", "cv.hard_skills"), F.concat("job.certifications", "job.preferred_skills")),
    }
    rows = cv.join(job, keys).withColumns({f"_{c}": share for c, share in shares.items()})
    rows = rows.withColumns({c: F.round(F.col(f"_{c}") * top).cast("double") for c, top in PARTS})
    total = sum((F.col(c) for c, _ in PARTS), F.lit(0)).cast("int")
    rated = F.array(*[F.struct(F.initcap(F.lit(c[:-6].replace("_", " "))).alias("category"), F.col(f"_{c}").alias("share"),
                               F.format_string(f"%.0f of {top} points", F.col(c)).alias("details")) for c, top in PARTS])

    def named(keep) -> Column:
        return F.transform(F.filter(rated, lambda r: keep(r["share"])), lambda r: F.struct(r["category"], r["details"]))

    def gaps(asked: str, importance: str) -> Column:
        return F.transform(F.array_except(asked, "cv.hard_skills"), lambda s: F.struct(s.alias("skill_name"), F.lit(importance).alias("importance")))

    missing = F.concat(gaps("job.hard_skills", "critical"), gaps("job.preferred_skills", "nice-to-have"))
    scored = rows.select(*keys, total.alias("total_score"), *[c for c, _ in PARTS], named(lambda s: s >= STRONG).alias("strengths"),
                         named(lambda s: s < WEAK).alias("weaknesses"), missing.alias("missing_hard_skills"), recommendation_of(total).alias("recommendation"))
    return scored.withColumn("summary", F.format_string(
        "Scores %d of 100 points; %d categories are strong, %d are weak, and %d skills are missing.", "total_score",
        F.size("strengths"), F.size("weaknesses"), F.size("missing_hard_skills")))


# ---- entry points over the stored tables -------------------------------------------------

def _texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """CV and posting text of every application and every evaluation request."""
    applications = read_table(spark, base_dir, "applications").select(
        F.lit("application").alias("origin"), F.col("application_id").alias("record_id"), F.col("submitted_at").alias("written_at"), "resume_text", "jd_text")
    return applications.unionByName(read_table(spark, base_dir, "eval_requests").select(
        F.lit("request").alias("origin"), F.col("request_id").alias("record_id"), F.col("received_at").alias("written_at"), "resume_text", "jd_text"))


def _entities(spark: SparkSession, base_dir: str) -> DataFrame:
    sides = F.array(F.struct(F.lit("resume").alias("side"), F.col("resume_text").alias("text")),
                    F.struct(F.lit("posting").alias("side"), F.col("jd_text").alias("text")))
    texts = _texts(spark, base_dir).select("origin", "record_id", "written_at", F.explode(sides).alias("s")).select("origin", "record_id", "written_at", "s.*")
    return extract_entities(texts, read_table(spark, base_dir, "skill_terms"))


def entities_of_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entities of all CV and posting texts, one row per text."""
    return _entities(spark, base_dir)


def scores_of_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every CV text scored against the posting text that came with it."""
    found = _entities(spark, base_dir)
    return score_pairs(found.where("side = 'resume'"), found.where("side = 'posting'"), ["origin", "record_id"])
