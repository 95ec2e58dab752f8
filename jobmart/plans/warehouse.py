"""Star schema over staging: company, location, skill and date dimensions, the
posting fact and the posting-skill bridge.

Dimension keys are 64-bit hashes of the natural key, so the fact's foreign keys
are computed by projection instead of joins with the dimensions, keys never change
across loads (insert-ignore is automatic), and rerunning a load changes nothing.
A collision of two names on one key is detected when a dimension is written.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

from ..functions.levels import level_label_v3
from ..session import new_run_dir, stored
from ..sinks.lake import Lake
from ..sources.tables import read_table
from .staging import STAGING_SCHEMA, STAGING_TABLE, Staging

DEFAULT_LOAD_DATE = dt.date(2026, 1, 1)
SECOND_LOAD_DATE = dt.date(2026, 1, 2)

DIM_COMPANY = "dim_company"
DIM_LOCATION = "dim_location"
DIM_DATE = "dim_date"
DIM_SKILL = "dim_skill"
FACT = "fact_job_postings"
BRIDGE = "fact_job_skills"

SCHEMAS = {
    DIM_COMPANY: StructType([StructField("company_id", LongType()), StructField("company_name", StringType()),
                             StructField("company_industry", StringType()), StructField("company_size", StringType()),
                             StructField("company_url", StringType())]),
    DIM_LOCATION: StructType([StructField("location_id", LongType()), StructField("city_name", StringType())]),
    DIM_DATE: StructType([StructField("date_id", DateType()), StructField("day", IntegerType()),
                          StructField("month", IntegerType()), StructField("quarter", IntegerType()),
                          StructField("year", IntegerType()), StructField("day_of_week", IntegerType())]),
    DIM_SKILL: StructType([StructField("skill_id", LongType()), StructField("skill_name", StringType())]),
    FACT: StructType([StructField("job_id", StringType()), StructField("company_id", LongType()),
                      StructField("location_id", LongType()), StructField("date_id", DateType()),
                      StructField("job_title", StringType()), StructField("job_level", StringType()),
                      StructField("work_model", StringType()), StructField("salary_raw", StringType()),
                      StructField("experience_years", DoubleType()), StructField("source", StringType()),
                      StructField("url", StringType()), StructField("created_at", TimestampType()),
                      StructField("updated_at", TimestampType())]),
    BRIDGE: StructType([StructField("job_id", StringType()), StructField("skill_id", LongType())]),
}
FACT_COLUMNS = ["job_id", "company_id", "location_id", "date_id", "job_title", "job_level",
                "work_model", "salary_raw", "experience_years", "source", "url"]
# Attributes a later load overwrites on an existing job (even with null).
UPSERT_COLUMNS = ["job_title", "salary_raw", "job_level", "work_model", "experience_years"]
# Clearing order: referencing tables before referenced ones.
RESET_ORDER = [BRIDGE, FACT, DIM_COMPANY, DIM_LOCATION, DIM_DATE, DIM_SKILL]


def name_key(name: Column) -> Column:
    """Dimension key of a natural key; equal exactly when the names are equal."""
    return F.when(name.isNotNull(), F.xxhash64(name))


def skill_elements(skills: Column) -> Column:
    """Distinct non-null elements of a skills array (empty for null)."""
    return F.array_distinct(F.filter(F.coalesce(skills, F.array().cast("array<string>")),
                                     lambda s: s.isNotNull()))


@dataclass(frozen=True)
class Star:
    fact: DataFrame
    bridge: DataFrame
    company: DataFrame
    location: DataFrame
    skill: DataFrame
    date: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {FACT: self.fact, BRIDGE: self.bridge, DIM_COMPANY: self.company,
                DIM_LOCATION: self.location, DIM_SKILL: self.skill, DIM_DATE: self.date}


def _one_name(name: str) -> Column:
    """The name of a key's group; two names on one key fail the job that reads this."""
    low, high = F.min(name), F.max(name)
    return F.when(low == high, low).otherwise(F.raise_error(F.concat(F.lit("key collision: "), low, F.lit(" | "), high)))


def company_members(rows: DataFrame) -> DataFrame:
    """One row per company name; attributes taken together from its smallest job_id."""
    named = rows.where(F.col("company_name").isNotNull())
    return named.groupBy(name_key(F.col("company_name")).alias("company_id")).agg(
        _one_name("company_name").alias("company_name"),
        F.min_by(F.struct("company_industry", "company_size", "company_url"), F.col("job_id")).alias("a")
    ).select("company_id", "company_name", "a.company_industry", "a.company_size", "a.company_url")


def location_members(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("location_city").isNotNull()).groupBy(name_key(F.col("location_city")).alias("location_id")).agg(
        _one_name("location_city").alias("city_name"))


def skill_members(rows: DataFrame) -> DataFrame:
    names = rows.select(F.explode(skill_elements(F.col("skills"))).alias("skill_name"))
    return names.groupBy(name_key(F.col("skill_name")).alias("skill_id")).agg(_one_name("skill_name").alias("skill_name"))


def date_row(spark: SparkSession, load_date: dt.date) -> DataFrame:
    d = F.lit(load_date)
    return spark.range(1).select(
        d.alias("date_id"), F.dayofmonth(d).alias("day"), F.month(d).alias("month"),
        F.quarter(d).alias("quarter"), F.year(d).alias("year"),
        ((F.dayofweek(d) + 5) % 7 + 1).alias("day_of_week"))


def fact_rows(rows: DataFrame, load_date: dt.date) -> DataFrame:
    """Unified rows -> fact rows; foreign keys by projection."""
    created = F.col("created_at") if "created_at" in rows.columns else F.current_timestamp()
    updated = F.col("updated_at") if "updated_at" in rows.columns else F.current_timestamp()
    return rows.select(
        "job_id", name_key(F.col("company_name")).alias("company_id"),
        name_key(F.col("location_city")).alias("location_id"),
        F.lit(load_date).alias("date_id"), "job_title", "job_level", "work_model",
        F.col("salary").alias("salary_raw"), "experience_years", "source", "url",
        created.alias("created_at"), updated.alias("updated_at"))


def bridge_rows(rows: DataFrame) -> DataFrame:
    """(job_id, skill_id) pairs; rows are unique per job_id, so per-row distinct suffices."""
    return rows.select("job_id", F.explode(skill_elements(F.col("skills"))).alias("skill_name")) \
        .select("job_id", name_key(F.col("skill_name")).alias("skill_id"))


def new_members(existing: DataFrame, candidates: DataFrame) -> DataFrame:
    """Candidates whose key, the first column, ``existing`` lacks. A key known under another name (the second column) fails the job."""
    key, name = candidates.columns[:2]
    known = existing.select(key, F.col(name).alias("_known"))
    clash = F.raise_error(F.concat(F.lit("key collision: "), F.col(name).cast("string"), F.lit(" | "), F.col("_known").cast("string")))
    fresh = F.when(F.col("_known").isNull(), True).when(F.col("_known") == F.col(name), False).otherwise(clash.cast("boolean"))
    return candidates.join(known, key, "left").where(fresh).drop("_known")


def _add_members(existing: DataFrame | None, candidates: DataFrame) -> DataFrame:
    return candidates if existing is None else existing.unionByName(new_members(existing, candidates))


def upsert_fact(old: DataFrame, new: DataFrame) -> DataFrame:
    """Insert new jobs; for existing ones overwrite exactly the five attributes."""
    o, n = old.alias("o"), new.alias("n")
    joined = o.join(n, F.col("o.job_id") == F.col("n.job_id"), "full_outer")
    in_new = F.col("n.job_id").isNotNull()
    in_old = F.col("o.job_id").isNotNull()
    cols = []
    for c in SCHEMAS[FACT].names:
        if c == "job_id":
            cols.append(F.coalesce(F.col("o.job_id"), F.col("n.job_id")).alias(c))
        elif c in UPSERT_COLUMNS:
            cols.append(F.when(in_new, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c))
        else:
            cols.append(F.when(in_old, F.col(f"o.{c}")).otherwise(F.col(f"n.{c}")).alias(c))
    return joined.select(*cols)


def build_star(rows: DataFrame, load_date: dt.date = DEFAULT_LOAD_DATE,
               existing: Star | None = None) -> Star:
    """Star for one load of unified rows (unique per job_id) on top of ``existing``."""
    spark = rows.sparkSession
    company = _add_members(existing.company if existing else None, company_members(rows))
    location = _add_members(existing.location if existing else None, location_members(rows))
    skill = _add_members(existing.skill if existing else None, skill_members(rows))
    date = _add_members(existing.date if existing else None, date_row(spark, load_date))
    new_fact = fact_rows(rows, load_date)
    fact = upsert_fact(existing.fact, new_fact) if existing else new_fact
    new_pairs = bridge_rows(rows)
    if existing:
        bridge = existing.bridge.unionByName(
            new_pairs.join(existing.bridge, ["job_id", "skill_id"], "left_anti"))
    else:
        bridge = new_pairs
    return Star(fact, bridge, company, location, skill, date)


def read_star(lake: Lake) -> Star | None:
    if not lake.exists(FACT):
        return None
    t = {name: lake.read_or_empty(name, SCHEMAS[name]) for name in SCHEMAS}
    return Star(t[FACT], t[BRIDGE], t[DIM_COMPANY], t[DIM_LOCATION], t[DIM_SKILL], t[DIM_DATE])


DIMENSIONS = [DIM_COMPANY, DIM_LOCATION, DIM_SKILL, DIM_DATE]


def _together(spark: SparkSession, *writes: Callable[[], None]) -> None:
    """Run writes that don't depend on each other side by side, as one alone seldom fills the cluster."""
    with ThreadPoolExecutor(len(writes)) as pool:
        for done in [pool.submit(inheritable_thread_target(spark)(write)) for write in writes]:
            done.result()


def write_star(lake: Lake, star: Star) -> Star:
    """Write the first load: every table once, dimensions before the fact, which is partitioned by date_id.

    Two names that share a key fail the job that writes their dimension.
    """
    _together(lake.spark, *[partial(lake.append, name, star.tables()[name]) for name in DIMENSIONS])
    _together(lake.spark, partial(lake.append, FACT, star.fact, partition_by=["date_id"]), partial(lake.append, BRIDGE, star.bridge))
    return read_star(lake)


def load_warehouse(lake: Lake, rows: DataFrame, load_date: dt.date = DEFAULT_LOAD_DATE) -> Star:
    """One idempotent load of unified rows (unique per job_id) into the star stored in ``lake``.

    New members, postings and pairs are appended. Of the fact only the partitions with postings
    that this load changes are rewritten. Each write is all or nothing, and a load that fails
    between two of them leaves a readable star and can be run again.
    """
    old, rows = read_star(lake), stored(rows, "load-rows")
    star = build_star(rows, load_date)
    if old is None:
        return write_star(lake, star)
    _together(lake.spark, *[partial(lake.append, name, new_members(old.tables()[name], star.tables()[name])) for name in DIMENSIONS])
    added_pairs = star.bridge.join(old.bridge, ["job_id", "skill_id"], "left_anti")
    known = old.fact.select("job_id", "date_id").join(rows.select("job_id"), "job_id", "left_semi")
    dates = {r["date_id"] for r in known.select("date_id").distinct().collect()} | {load_date}
    fact = upsert_fact(old.fact.where(F.col("date_id").isin(*dates)), star.fact)
    _together(lake.spark, partial(lake.replace_partitions, FACT, fact, ["date_id"]), partial(lake.append, BRIDGE, added_pairs))
    return read_star(lake)


def rewrite_levels(df: DataFrame) -> DataFrame:
    """Replace job_level by the seven-class label of (job_level, job_title)."""
    return df.withColumn("job_level", level_label_v3("job_level", "job_title"))


def fix_staging_levels(staging: Staging) -> DataFrame:
    """Rewrite the levels of a staging table in place; the other columns stay."""
    if staging.base_paths:
        raise ValueError("staging rows in read-only tables can't be rewritten")
    staging.lake.replace(STAGING_TABLE, rewrite_levels(staging.read()))
    return staging.read()


def reset_warehouse(lake: Lake, include_staging: bool = True) -> DataFrame:
    """Empty every star table (and staging), keeping schemas; report rows after."""
    names = list(RESET_ORDER) + ([STAGING_TABLE] if include_staging else [])
    schemas = {**SCHEMAS, STAGING_TABLE: STAGING_SCHEMA}
    for name in names:
        schema = lake.read(name).schema if lake.exists(name) else schemas[name]
        lake.create_empty(name, schema)
    counts = [(name, lake.read(name).count()) for name in names]
    return lake.spark.createDataFrame(counts, "table_name string, rows_after bigint")


# ---- entry points over the stored tables -------------------------------------------------

def staged_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "staged_jobs")


def star_of_staging(spark: SparkSession, base_dir: str,
                    load_date: dt.date = DEFAULT_LOAD_DATE) -> Star:
    """The star of the stored staging table as a plan (not written)."""
    return build_star(staged_rows(spark, base_dir), load_date)


def warehouse_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load staging into a fresh star and return the written fact."""
    lake = Lake(spark, new_run_dir(spark, "warehouse"))
    star = load_warehouse(lake, staged_rows(spark, base_dir))
    return star.fact.select(*FACT_COLUMNS)


def dim_company_build(spark: SparkSession, base_dir: str) -> DataFrame:
    return company_members(staged_rows(spark, base_dir))


def dim_location_build(spark: SparkSession, base_dir: str) -> DataFrame:
    return location_members(staged_rows(spark, base_dir))


def dim_skill_build(spark: SparkSession, base_dir: str) -> DataFrame:
    return skill_members(read_table(spark, base_dir, "staged_jobs", ["skills"]))


def _second_load(spark: SparkSession, base_dir: str) -> tuple[Star, Star]:
    from .ingest import _feed, dedupe_unified, unify_messages
    first = star_of_staging(spark, base_dir)
    unified, _ = unify_messages(_feed(spark, base_dir))
    second = build_star(stored(dedupe_unified(unified), "load-rows"), SECOND_LOAD_DATE, first)
    return first, second


def fact_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact after loading staging, then the unified feed postings one day later."""
    from .ingest import _feed, dedupe_unified, unify_messages
    lake = Lake(spark, new_run_dir(spark, "fact-upsert"))
    write_star(lake, star_of_staging(spark, base_dir))
    unified, _ = unify_messages(_feed(spark, base_dir))
    star = load_warehouse(lake, dedupe_unified(unified), SECOND_LOAD_DATE)
    return star.fact.select(*FACT_COLUMNS)


def bridge_insert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posting-skill pairs after both loads, with skill names."""
    _, second = _second_load(spark, base_dir)
    return second.bridge.join(second.skill, "skill_id").select("job_id", "skill_name")


def level_fix_staging(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rewrite the level column of a staging table that holds the stored rows."""
    lake = Lake(spark, new_run_dir(spark, "level-fix-staging"))
    lake.append(STAGING_TABLE, staged_rows(spark, base_dir).select(*STAGING_SCHEMA.names))
    return fix_staging_levels(Staging(lake)).select("job_id", "job_level")


def level_fix_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rewrite the fact's level column with the seven-class rules."""
    lake = Lake(spark, new_run_dir(spark, "level-fix-fact"))
    star = write_star(lake, star_of_staging(spark, base_dir))
    lake.replace(FACT, rewrite_levels(star.fact), partition_by=["date_id"])
    return lake.read(FACT).select("job_id", "job_level")


def reset_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load a star, then clear it and staging; one row per cleared table."""
    lake = Lake(spark, new_run_dir(spark, "reset"))
    staging = Staging(lake, ())
    lake.append(STAGING_TABLE, staged_rows(spark, base_dir).select(*STAGING_SCHEMA.names))
    write_star(lake, build_star(staging.read()))
    from ..streaming.unify_stream import retire_checkpoint
    from .retrieval import drop_collection
    retire_checkpoint(lake)
    drop_collection(lake)
    return reset_warehouse(lake, include_staging=True)


# Oracle SQL (DuckDB): the star of staging as common table expressions. Postings
# are staging rows; the company row of a name comes from its smallest job_id.
STAR_SQL = """
WITH fact AS (
  SELECT job_id, company_name, location_city AS city_name, job_title, job_level, work_model,
         salary AS salary_raw, experience_years, source, url, created_at
  FROM staged_jobs),
pairs AS (
  SELECT DISTINCT job_id, s AS skill_name
  FROM (SELECT job_id, unnest(skills) AS s FROM staged_jobs) WHERE s IS NOT NULL),
company_dim AS (
  SELECT company_name, a.i AS company_industry, a.s AS company_size, a.u AS company_url
  FROM (SELECT company_name,
               arg_min({'i': company_industry, 's': company_size, 'u': company_url}, job_id) AS a
        FROM staged_jobs WHERE company_name IS NOT NULL GROUP BY company_name)),
city_dim AS (SELECT DISTINCT city_name FROM fact WHERE city_name IS NOT NULL),
skill_dim AS (SELECT DISTINCT skill_name FROM pairs)
"""

WAREHOUSE_LOAD_SQL = STAR_SQL + """
SELECT job_id, DATE '2026-01-01' AS date_id, job_title, job_level, work_model, salary_raw,
       experience_years, source, url
FROM fact"""
