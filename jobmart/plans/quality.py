"""Post-load verification of staging and the star: table counts, key coverage,
declared-constraint violations, top lists and an overall status, as one report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir
from ..sinks.lake import Lake
from .staging import STAGING_TABLE
from .warehouse import (STAR_SQL, BRIDGE, DIM_COMPANY, DIM_DATE, DIM_LOCATION, DIM_SKILL, FACT, Star,
                        build_star, staged_rows, write_star)

COUNTED_TABLES = [STAGING_TABLE, DIM_COMPANY, DIM_LOCATION, DIM_DATE, DIM_SKILL, FACT, BRIDGE]
STATUS_TABLES = [STAGING_TABLE, FACT, DIM_COMPANY, DIM_SKILL, BRIDGE]


def _tables(staging: DataFrame | None, star: Star | None) -> dict[str, DataFrame | None]:
    t: dict[str, DataFrame | None] = {STAGING_TABLE: staging}
    t.update(star.tables() if star else {})
    return t


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_counts(spark: SparkSession, tables: dict[str, DataFrame | None]) -> DataFrame:
    """Row count per table (null for a missing table), computed in one job."""
    parts = []
    for name in COUNTED_TABLES:
        df = tables.get(name)
        if df is None:
            parts.append(spark.range(1).select(F.lit(name).alias("table_name"),
                                               F.lit(None).cast("long").alias("row_count")))
        else:
            parts.append(df.agg(F.count(F.lit(1)).alias("row_count"))
                         .select(F.lit(name).alias("table_name"), "row_count"))
    return _union(parts)


def fk_coverage(star: Star) -> DataFrame:
    fact = star.fact
    with_skills = star.bridge.join(fact.select("job_id"), "job_id", "left_semi") \
        .agg(F.count_distinct("job_id")).scalar()
    base = fact.agg(F.count(F.lit(1)).alias("total_jobs"),
                    F.count("company_id").alias("with_company"),
                    F.count("location_id").alias("with_location")) \
        .withColumn("with_skills", with_skills)

    def pct(c):
        return F.when(F.col("total_jobs") > 0, F.col(c) * 100.0 / F.col("total_jobs"))
    return base.select("total_jobs", "with_company", "with_location", "with_skills",
                       pct("with_company").alias("company_pct"),
                       pct("with_location").alias("location_pct"),
                       pct("with_skills").alias("skills_pct"))


def constraint_violations(staging: DataFrame, star: Star) -> DataFrame:
    """Violations per declared rule of staging and the star (0 when satisfied)."""
    s = staging.agg(
        (F.count(F.lit(1)) - F.count("job_id")).alias("job_id_null"),
        (F.count("job_id") - F.count_distinct("job_id")).alias("job_id_dup"),
        (F.count(F.lit(1)) - F.count("url")).alias("url_null"),
        (F.count("url") - F.count_distinct("url")).alias("url_dup"),
        (F.count(F.lit(1)) - F.count("source")).alias("source_null"))
    staging_rules = s.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("rule"), F.col(c).cast("long").alias("violations"))
        for c in ["job_id_null", "job_id_dup", "url_null", "url_dup", "source_null"]])).alias("r")) \
        .select("r.*")

    def counted(rule: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(rule).alias("rule"), "violations")
    fact = star.fact
    others = [
        counted("company_name_null", star.company.where(F.col("company_name").isNull())),
        counted("fact_company_fk", fact.where(F.col("company_id").isNotNull())
                .join(star.company.select("company_id"), "company_id", "left_anti")),
        counted("fact_location_fk", fact.where(F.col("location_id").isNotNull())
                .join(star.location.select("location_id"), "location_id", "left_anti")),
        counted("bridge_job_fk", star.bridge.join(fact.select("job_id"), "job_id", "left_anti")),
    ]
    return _union([staging_rules] + others)


def _ranked(df: DataFrame, list_name: str, n: int) -> DataFrame:
    top = df.orderBy(F.col("job_count").desc(), F.col("name").asc()).limit(n)
    from pyspark.sql.window import Window
    w = Window.orderBy(F.col("job_count").desc(), F.col("name").asc())  # over n rows only
    return top.select(F.lit(list_name).alias("list"), F.row_number().over(w).cast("int").alias("rank"),
                      "name", "job_count")


def top_lists(star: Star) -> DataFrame:
    fact = star.fact
    companies = fact.join(star.company, "company_id").groupBy(F.col("company_name").alias("name")) \
        .agg(F.count(F.lit(1)).alias("job_count"))
    locations = fact.join(star.location, "location_id").groupBy(F.col("city_name").alias("name")) \
        .agg(F.count(F.lit(1)).alias("job_count"))
    skills = star.bridge.join(fact.select("job_id"), "job_id").join(star.skill, "skill_id") \
        .groupBy(F.col("skill_name").alias("name")).agg(F.count(F.lit(1)).alias("job_count"))
    return _union([_ranked(companies, "companies", 5), _ranked(locations, "locations", 5),
                   _ranked(skills, "skills", 10)])


def load_status(spark: SparkSession, tables: dict[str, DataFrame | None]) -> DataFrame:
    present = [tables[n].limit(1).select(F.lit(n).alias("t")) for n in STATUS_TABLES
               if tables.get(n) is not None]
    n = len(STATUS_TABLES)
    if present:
        filled = _union(present).agg(F.count_distinct("t").alias("filled"))
    else:
        filled = spark.range(1).select(F.lit(0).alias("filled"))
    empty = (F.lit(n) - F.col("filled")).cast("int")
    return filled.select(F.when(empty == 0, "SUCCESS").otherwise("PARTIAL").alias("status"),
                         F.lit(n).cast("int").alias("tables_checked"), empty.alias("empty_tables"))


def sample(tables: dict[str, DataFrame | None], spark: SparkSession, name: str, n: int,
           key: str, columns: list[str]) -> DataFrame:
    df = tables.get(name)
    if df is None:
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in columns))
    return df.orderBy(key).limit(n).select(*columns)


def verification_report(spark: SparkSession, staging: DataFrame, star: Star) -> DataFrame:
    """section, item, value (as text) for counts, coverage, constraints and status."""
    tables = _tables(staging, star)
    counts = table_counts(spark, tables).select(
        F.lit("counts").alias("section"), F.col("table_name").alias("item"),
        F.col("row_count").cast("string").alias("value"))
    cov = fk_coverage(star)
    cov_items = []
    for c in cov.columns:
        v = F.format_string("%.2f", F.col(c)) if c.endswith("_pct") else F.col(c).cast("string")
        cov_items.append(F.struct(F.lit(c).alias("item"), v.alias("value")))
    coverage = cov.select(F.explode(F.array(*cov_items)).alias("r")).select(
        F.lit("coverage").alias("section"), "r.item", "r.value")
    constraints = constraint_violations(staging, star).select(
        F.lit("constraints").alias("section"), F.col("rule").alias("item"),
        F.col("violations").cast("string").alias("value"))
    status = load_status(spark, tables).select(F.lit("status").alias("section"),
                                                F.lit("status").alias("item"), F.col("status").alias("value"))
    return _union([counts, coverage, constraints, status])


def write_report(report: DataFrame, path: str) -> DataFrame:
    """One JSON document: metrics per section, a summary and the detail rows."""
    frozen = report.checkpoint(eager=True)
    doc = frozen.groupBy("section").agg(F.map_from_entries(F.collect_list(F.struct("item", "value"))).alias("m")) \
        .agg(F.map_from_entries(F.collect_list(F.struct("section", "m"))).alias("metrics"))
    doc = doc.select("metrics", F.col("metrics")["status"]["status"].alias("summary"))
    doc.coalesce(1).write.mode("overwrite").json(path)
    return frozen


# ---- entry points over the stored tables -------------------------------------------------

def _loaded(spark, base_dir):
    """Staging and the star as a load has written it."""
    staging = staged_rows(spark, base_dir)
    return staging, write_star(Lake(spark, new_run_dir(spark, "verified-star")), build_star(staging))


def dq_table_counts(spark, base_dir):
    staging, star = _loaded(spark, base_dir)
    return table_counts(spark, _tables(staging, star))


def dq_fk_coverage(spark, base_dir):
    return fk_coverage(_loaded(spark, base_dir)[1])


def dq_constraints(spark, base_dir):
    staging, star = _loaded(spark, base_dir)
    return constraint_violations(staging, star)


def dq_top_lists(spark, base_dir):
    return top_lists(_loaded(spark, base_dir)[1])


def dq_load_status(spark, base_dir):
    staging, star = _loaded(spark, base_dir)
    return load_status(spark, _tables(staging, star))


def verify_warehouse(spark, base_dir):
    staging, star = _loaded(spark, base_dir)
    report = verification_report(spark, staging, star)
    return write_report(report, f"{new_run_dir(spark, 'verify')}/report")


def dq_sample(spark, base_dir):
    staging, star = _loaded(spark, base_dir)
    return sample(_tables(staging, star), spark, STAGING_TABLE, 5, "job_id",
                  ["job_id", "source", "url", "company_name"])


# Oracle SQL (DuckDB) of the verification queries over the star of staging.

DQ_TABLE_COUNTS_SQL = STAR_SQL + """
SELECT 'unified_jobs' AS table_name, (SELECT count(*) FROM staged_jobs)::BIGINT AS row_count
UNION ALL SELECT 'dim_company', (SELECT count(*) FROM company_dim)
UNION ALL SELECT 'dim_location', (SELECT count(*) FROM city_dim)
UNION ALL SELECT 'dim_date', 1
UNION ALL SELECT 'dim_skill', (SELECT count(*) FROM skill_dim)
UNION ALL SELECT 'fact_job_postings', (SELECT count(*) FROM fact)
UNION ALL SELECT 'fact_job_skills', (SELECT count(*) FROM pairs)"""

DQ_FK_COVERAGE_SQL = STAR_SQL + """
SELECT count(*)::BIGINT AS total_jobs, count(company_name)::BIGINT AS with_company,
       count(city_name)::BIGINT AS with_location,
       (SELECT count(DISTINCT job_id) FROM pairs)::BIGINT AS with_skills,
       100.0 * count(company_name) / count(*) AS company_pct,
       100.0 * count(city_name) / count(*) AS location_pct,
       100.0 * (SELECT count(DISTINCT job_id) FROM pairs) / count(*) AS skills_pct
FROM fact"""

DQ_CONSTRAINTS_SQL = """
SELECT 'job_id_null' AS rule, (count(*) - count(job_id))::BIGINT AS violations FROM staged_jobs
UNION ALL SELECT 'job_id_dup', count(job_id) - count(DISTINCT job_id) FROM staged_jobs
UNION ALL SELECT 'url_null', count(*) - count(url) FROM staged_jobs
UNION ALL SELECT 'url_dup', count(url) - count(DISTINCT url) FROM staged_jobs
UNION ALL SELECT 'source_null', count(*) - count(source) FROM staged_jobs
UNION ALL SELECT 'company_name_null', 0
UNION ALL SELECT 'fact_company_fk', 0
UNION ALL SELECT 'fact_location_fk', 0
UNION ALL SELECT 'bridge_job_fk', 0"""

DQ_TOP_LISTS_SQL = STAR_SQL + """
SELECT 'companies' AS list, (row_number() OVER (ORDER BY job_count DESC, name))::INT AS rank, name, job_count
FROM (SELECT company_name AS name, count(*)::BIGINT AS job_count FROM fact WHERE company_name IS NOT NULL
      GROUP BY 1 ORDER BY job_count DESC, name LIMIT 5)
UNION ALL
SELECT 'locations', (row_number() OVER (ORDER BY job_count DESC, name))::INT, name, job_count
FROM (SELECT city_name AS name, count(*)::BIGINT AS job_count FROM fact WHERE city_name IS NOT NULL
      GROUP BY 1 ORDER BY job_count DESC, name LIMIT 5)
UNION ALL
SELECT 'skills', (row_number() OVER (ORDER BY job_count DESC, name))::INT, name, job_count
FROM (SELECT skill_name AS name, count(*)::BIGINT AS job_count FROM pairs
      GROUP BY 1 ORDER BY job_count DESC, name LIMIT 10)"""

DQ_LOAD_STATUS_SQL = STAR_SQL + """
SELECT CASE WHEN e = 0 THEN 'SUCCESS' ELSE 'PARTIAL' END AS status, 5 AS tables_checked, e::INT AS empty_tables
FROM (SELECT (CASE WHEN (SELECT count(*) FROM staged_jobs) = 0 THEN 1 ELSE 0 END)
           + (CASE WHEN (SELECT count(*) FROM fact) = 0 THEN 1 ELSE 0 END)
           + (CASE WHEN (SELECT count(*) FROM company_dim) = 0 THEN 1 ELSE 0 END)
           + (CASE WHEN (SELECT count(*) FROM skill_dim) = 0 THEN 1 ELSE 0 END)
           + (CASE WHEN (SELECT count(*) FROM pairs) = 0 THEN 1 ELSE 0 END) AS e)"""

DQ_SAMPLE_SQL = """
SELECT job_id, source, url, company_name FROM staged_jobs ORDER BY job_id LIMIT 5"""
