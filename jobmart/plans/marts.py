"""Dashboard aggregates and exports over the star schema.

Every aggregate takes the same filters (sources, locations, skills, titles,
levels; an empty list means no filter) and orders by count descending with the
group label ascending as the tie-break. Location and skill filters are semi-joins
against the dimension rows named in the filter, which are bounded by the length
of the filter list and therefore safe to broadcast; a posting is never counted
twice because a semi-join does not fan out.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.levels import NOT_SPECIFIED
from ..session import new_run_dir, stored
from .warehouse import STAR_SQL, Star, star_of_staging


@dataclass(frozen=True)
class Filters:
    sources: tuple[str, ...] = ()
    locations: tuple[str, ...] = ()
    skills: tuple[str, ...] = ()
    titles: tuple[str, ...] = ()
    levels: tuple[str, ...] = ()

    def without(self, *names: str) -> "Filters":
        return replace(self, **{n: () for n in names})

    def level_admits_null(self) -> bool:
        return not self.levels or NOT_SPECIFIED in self.levels


def level_label(col=None):
    return F.coalesce(F.col("job_level") if col is None else col, F.lit(NOT_SPECIFIED))


def jobs_with_skills(star: Star, skills: tuple[str, ...]) -> DataFrame:
    """Bridge rows (job_id, skill_id) of the named skills."""
    named = star.skill.where(F.col("skill_name").isin(list(skills))).select("skill_id")
    return star.bridge.join(F.broadcast(named), "skill_id", "left_semi")


def filtered_fact(star: Star, f: Filters) -> DataFrame:
    """Fact rows passing every set filter, each posting once."""
    fact = star.fact
    if f.sources:
        fact = fact.where(F.col("source").isin(list(f.sources)))
    if f.titles:
        fact = fact.where(F.col("job_title").isin(list(f.titles)))
    if f.levels:
        fact = fact.where(level_label().isin(list(f.levels)))
    if f.locations:
        named = star.location.where(F.col("city_name").isin(list(f.locations))).select("location_id")
        fact = fact.join(F.broadcast(named), "location_id", "left_semi")
    if f.skills:
        fact = fact.join(jobs_with_skills(star, f.skills).select("job_id"), "job_id", "left_semi")
    return fact


def _top(df: DataFrame, label: str, limit: int | None, count_col: str = "job_count") -> DataFrame:
    ordered = df.orderBy(F.col(count_col).desc(), F.col(label).asc())
    return ordered.limit(limit) if limit else ordered


def _keep_zero_members(f: Filters, member_filter_on_dim: str | None = None) -> bool:
    """Whether members without any posting survive the filters (as 0).

    A member without postings meets every filter with null posting values: only
    a level filter naming 'Not Specified' (or a filter on the member itself) passes.
    """
    blocking = [f.sources, f.skills, f.titles]
    if member_filter_on_dim != "locations":
        blocking.append(f.locations)
    return not any(blocking) and f.level_admits_null()


def _with_zero(counted: DataFrame, dim: DataFrame, fact: DataFrame, key: str) -> DataFrame:
    never = dim.join(fact.select(key).where(F.col(key).isNotNull()), key, "left_anti") \
        .withColumn("job_count", F.lit(0).cast("long"))
    return counted.unionByName(never)


def top_companies(star: Star, f: Filters, limit: int = 10, keep_zero: bool = True) -> DataFrame:
    counts = filtered_fact(star, f).where(F.col("company_id").isNotNull()) \
        .groupBy("company_id").agg(F.count(F.lit(1)).alias("job_count"))
    out = star.company.join(counts, "company_id")
    if keep_zero and _keep_zero_members(f):
        out = _with_zero(out, star.company, star.fact, "company_id")
    out = out.select("company_name", "company_industry", "company_size", "job_count")
    return _top(out, "company_name", limit)


def top_locations(star: Star, f: Filters, limit: int = 10, keep_zero: bool = True) -> DataFrame:
    counts = filtered_fact(star, f).where(F.col("location_id").isNotNull()) \
        .groupBy("location_id").agg(F.count(F.lit(1)).alias("job_count"))
    out = star.location.join(counts, "location_id")
    if keep_zero and _keep_zero_members(f, "locations"):
        dim = star.location
        if f.locations:
            dim = dim.where(F.col("city_name").isin(list(f.locations)))
        out = _with_zero(out, dim, star.fact, "location_id")
    return _top(out.select("city_name", "job_count"), "city_name", limit)


def skill_counts(star: Star, fact: DataFrame) -> DataFrame:
    """(skill_id, job_count) over the given fact rows; bridge pairs are unique."""
    pairs = star.bridge if fact is star.fact else star.bridge.join(fact.select("job_id"), "job_id", "left_semi")
    return pairs.groupBy("skill_id").agg(F.count(F.lit(1)).alias("job_count"))


def top_skills(star: Star, f: Filters, limit: int | None = 20) -> DataFrame:
    fact = star.fact if f == Filters() else filtered_fact(star, f)
    out = star.skill.join(skill_counts(star, fact), "skill_id").select("skill_name", "job_count")
    return _top(out, "skill_name", limit)


def top_titles(star: Star, f: Filters, limit: int = 15) -> DataFrame:
    fact = filtered_fact(star, f).where(F.col("job_title").isNotNull() & (F.col("job_title") != ""))
    out = fact.groupBy("job_title").agg(F.count(F.lit(1)).alias("job_count"))
    return _top(out, "job_title", limit)


def jobs_by_source(star: Star, f: Filters) -> DataFrame:
    """Per source; the title and level filters are accepted but not applied."""
    fact = filtered_fact(star, f.without("titles", "levels"))
    return _top(fact.groupBy("source").agg(F.count(F.lit(1)).alias("job_count")), "source", None)


def jobs_by_level(star: Star, f: Filters) -> DataFrame:
    """Grouped by the raw level, labelled with nulls shown as 'Not Specified'."""
    out = filtered_fact(star, f).groupBy("job_level").agg(F.count(F.lit(1)).alias("job_count")) \
        .select(level_label().alias("job_level"), "job_count")
    return _top(out, "job_level", None)


def level_options(star: Star, f: Filters) -> DataFrame:
    """Per null-coalesced label; with a skill filter every (posting, listed skill)
    pair counts, so a posting listing two of the skills counts twice."""
    fact = filtered_fact(star, f.without("skills"))
    if f.skills:
        fact = fact.join(jobs_with_skills(star, f.skills).select("job_id"), "job_id")
    out = fact.groupBy(level_label().alias("job_level")).agg(F.count(F.lit(1)).alias("job_count"))
    return _top(out, "job_level", None)


def jobs_by_work_model(star: Star, f: Filters) -> DataFrame:
    fact = filtered_fact(star, f).where(F.col("work_model").isNotNull())
    return _top(fact.groupBy("work_model").agg(F.count(F.lit(1)).alias("job_count")), "work_model", None)


def industry_breakdown(star: Star, f: Filters, limit: int = 15) -> DataFrame:
    fact = filtered_fact(star, f).where(F.col("company_id").isNotNull())
    industries = star.company.where(F.col("company_industry").isNotNull()) \
        .select("company_id", "company_industry")
    out = fact.join(industries, "company_id").groupBy("company_industry").agg(
        F.count_distinct("company_id").alias("company_count"),
        F.count(F.lit(1)).alias("job_count"))
    return _top(out, "company_industry", limit)


def source_share(star: Star) -> DataFrame:
    counts = star.fact.groupBy("source").agg(F.count(F.lit(1)).alias("job_count"))
    total = F.sum("job_count").over(Window.partitionBy())  # over a handful of sources
    out = counts.select("source", "job_count", (F.col("job_count") * 100.0 / total).alias("share_pct"))
    return _top(out, "source", None)


def overview(star: Star, f: Filters, with_sources: bool = True) -> DataFrame:
    """One row of headline numbers; scalar subqueries, merged by the optimizer."""
    fact = filtered_fact(star, f)
    one = F.count(F.lit(1))
    cols = [fact.agg(one).scalar().alias("total_jobs"),
            star.company.agg(one).scalar().alias("total_companies"),
            star.skill.agg(one).scalar().alias("total_skills"),
            star.location.agg(one).scalar().alias("total_locations")]
    if with_sources:
        cols.append(fact.agg(F.count_distinct("source")).scalar().alias("total_sources"))
    return star.fact.sparkSession.range(1).select(*cols)


def export_jobs(star: Star) -> DataFrame:
    out = star.fact.join(star.company.select("company_id", "company_name"), "company_id", "left") \
        .join(star.location, "location_id", "left")
    return out.select("job_id", "job_title", "company_name", "city_name", "job_level", "work_model",
                      "salary_raw", "experience_years", "source", "url", "created_at") \
        .orderBy(F.col("created_at").desc_nulls_last(), F.col("job_id"))


def company_counts(star: Star, companies: DataFrame | None = None) -> DataFrame:
    companies = star.company if companies is None else companies
    fact = star.fact.where(F.col("company_id").isNotNull())
    if companies is not star.company:
        fact = fact.join(F.broadcast(companies.select("company_id")), "company_id", "left_semi")
    counts = fact.groupBy("company_id").agg(F.count(F.lit(1)).alias("job_count"))
    return companies.join(counts, "company_id", "left").withColumn(
        "job_count", F.coalesce(F.col("job_count"), F.lit(0).cast("long")))


def export_companies(star: Star) -> DataFrame:
    return company_counts(star).select("company_name", "company_industry", "company_size", "job_count")


def export_skills(star: Star) -> DataFrame:
    counts = skill_counts(star, star.fact)
    return star.skill.join(counts, "skill_id", "left").select(
        "skill_name", F.coalesce(F.col("job_count"), F.lit(0).cast("long")).alias("job_count"))


def recent_jobs(star: Star, n: int = 100) -> DataFrame:
    """Newest n postings; the top n is taken from the fact before any join."""
    order = [F.col("created_at").desc_nulls_last(), F.col("job_id").asc()]
    top = star.fact.orderBy(*order).limit(n)
    out = top.join(star.company.select("company_id", "company_name"), "company_id", "left") \
        .join(star.location, "location_id", "left")
    return out.select("job_id", "job_title", "company_name", "city_name", "source", "created_at") \
        .orderBy(*order)


def companies_page(star: Star, n: int = 100) -> DataFrame:
    """First n companies by name with posting counts (only their postings are counted)."""
    first = star.company.orderBy("company_name").limit(n)
    return company_counts(star, first).select("company_name", "job_count").orderBy("company_name")


def skills_page(star: Star, n: int = 100) -> DataFrame:
    return _top(export_skills(star), "skill_name", n)


def write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)


# ---- entry points over the stored tables (dashboard presets) -----------------------------

def _star(spark: SparkSession, base_dir: str) -> Star:
    return star_of_staging(spark, base_dir)


def source_share_report(spark, base_dir):
    return source_share(_star(spark, base_dir))


def jobs_by_level_report(spark, base_dir):
    return jobs_by_level(_star(spark, base_dir), Filters(sources=("board_a",)))


def level_options_report(spark, base_dir):
    return level_options(_star(spark, base_dir), Filters(skills=("SQL", "Python", "Java")))


def jobs_by_work_model_report(spark, base_dir):
    f = Filters(locations=("Hà Nội", "Ha Noi", "Hồ Chí Minh", "Ho Chi Minh"))
    return jobs_by_work_model(_star(spark, base_dir), f)


def skills_trend_report(spark, base_dir):
    return top_skills(_star(spark, base_dir), Filters(), limit=30)


def industry_breakdown_report(spark, base_dir):
    return industry_breakdown(_star(spark, base_dir), Filters(skills=("AWS", "Docker")), limit=15)


def export(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV; it is computed once and stored, and returned from there."""
    rows = stored(df, "export")
    write_csv(rows, path)
    return rows


def _export(spark, df: DataFrame, name: str) -> DataFrame:
    return export(df, f"{new_run_dir(spark, 'export')}/{name}")


def export_jobs_report(spark, base_dir):
    return _export(spark, export_jobs(_star(spark, base_dir)), "jobs")


def export_companies_report(spark, base_dir):
    return _export(spark, export_companies(_star(spark, base_dir)), "companies")


def export_skills_report(spark, base_dir):
    return _export(spark, export_skills(_star(spark, base_dir)), "skills")


def recent_jobs_report(spark, base_dir):
    return recent_jobs(_star(spark, base_dir))


def overview_app_report(spark, base_dir):
    return overview(_star(spark, base_dir), Filters(sources=("board_a", "board_b")))


def overview_api_report(spark, base_dir):
    """The service ignores the skills filter it accepts."""
    f = Filters(sources=("board_b",), skills=("SQL",))
    return overview(_star(spark, base_dir), f.without("skills"), with_sources=False)


def top_companies_app_report(spark, base_dir):
    return top_companies(_star(spark, base_dir), Filters(sources=("board_a",)), limit=10)


def top_companies_api_report(spark, base_dir):
    f = Filters(levels=("Not Specified", "Junior"))
    return top_companies(_star(spark, base_dir), f, limit=15, keep_zero=False) \
        .select("company_name", "job_count")


def top_locations_app_report(spark, base_dir):
    return top_locations(_star(spark, base_dir), Filters(skills=("Python", "Java")), limit=10)


def top_locations_api_report(spark, base_dir):
    """The service has no location filter and drops zero counts."""
    f = Filters(sources=("board_a", "board_b"))
    return top_locations(_star(spark, base_dir), f.without("locations"), limit=10, keep_zero=False)


def top_skills_app_report(spark, base_dir):
    return top_skills(_star(spark, base_dir), Filters(locations=("Hà Nội", "Ha Noi")), limit=20)


def top_skills_api_report(spark, base_dir):
    return top_skills(_star(spark, base_dir), Filters(sources=("board_b",)), limit=20)


def top_titles_report(spark, base_dir):
    return top_titles(_star(spark, base_dir), Filters(sources=("board_a", "board_b")), limit=15)


def jobs_by_source_report(spark, base_dir):
    f = Filters(locations=("Hồ Chí Minh", "Ho Chi Minh"), titles=("Data Engineer",), levels=("Senior",))
    return jobs_by_source(_star(spark, base_dir), f)


def companies_page_report(spark, base_dir):
    return companies_page(_star(spark, base_dir))


def skills_page_report(spark, base_dir):
    return skills_page(_star(spark, base_dir))


# Oracle SQL (DuckDB) of the dashboard presets above, over the star of staging.

SOURCE_SHARE_SQL = STAR_SQL + """
SELECT source, count(*)::BIGINT AS job_count, 100.0 * count(*) / sum(count(*)) OVER () AS share_pct
FROM fact GROUP BY source"""

JOBS_BY_LEVEL_SQL = STAR_SQL + """
SELECT coalesce(lvl, 'Not Specified') AS job_level, c AS job_count
FROM (SELECT job_level AS lvl, count(*)::BIGINT AS c FROM fact WHERE source IN ('board_a') GROUP BY job_level)"""

LEVEL_OPTIONS_SQL = STAR_SQL + """
SELECT coalesce(f.job_level, 'Not Specified') AS job_level, count(*)::BIGINT AS job_count
FROM fact f JOIN pairs p ON p.job_id = f.job_id
WHERE p.skill_name IN ('SQL', 'Python', 'Java') GROUP BY 1"""

JOBS_BY_WORK_MODEL_SQL = STAR_SQL + """
SELECT work_model, count(*)::BIGINT AS job_count FROM fact
WHERE city_name IN ('Hà Nội', 'Ha Noi', 'Hồ Chí Minh', 'Ho Chi Minh') AND work_model IS NOT NULL
GROUP BY work_model"""

SKILLS_TREND_SQL = STAR_SQL + """
SELECT skill_name, count(*)::BIGINT AS job_count FROM pairs GROUP BY 1
ORDER BY job_count DESC, skill_name LIMIT 30"""

INDUSTRY_BREAKDOWN_SQL = STAR_SQL + """
SELECT c.company_industry, count(DISTINCT f.company_name)::BIGINT AS company_count,
       count(*)::BIGINT AS job_count
FROM fact f JOIN company_dim c ON c.company_name = f.company_name
WHERE c.company_industry IS NOT NULL
  AND f.job_id IN (SELECT job_id FROM pairs WHERE skill_name IN ('AWS', 'Docker'))
GROUP BY 1 ORDER BY job_count DESC, c.company_industry LIMIT 15"""

EXPORT_JOBS_SQL = STAR_SQL + """
SELECT job_id, job_title, company_name, city_name, job_level, work_model, salary_raw,
       experience_years, source, url, created_at FROM fact"""

EXPORT_COMPANIES_SQL = STAR_SQL + """
SELECT c.company_name, c.company_industry, c.company_size, count(f.job_id)::BIGINT AS job_count
FROM company_dim c LEFT JOIN fact f ON f.company_name = c.company_name GROUP BY ALL"""

EXPORT_SKILLS_SQL = STAR_SQL + """
SELECT s.skill_name, count(p.job_id)::BIGINT AS job_count
FROM skill_dim s LEFT JOIN pairs p ON p.skill_name = s.skill_name GROUP BY 1"""

RECENT_JOBS_SQL = STAR_SQL + """
SELECT job_id, job_title, company_name, city_name, source, created_at FROM fact
ORDER BY created_at DESC NULLS LAST, job_id LIMIT 100"""

OVERVIEW_APP_SQL = STAR_SQL + """
SELECT (SELECT count(*) FROM fact WHERE source IN ('board_a', 'board_b'))::BIGINT AS total_jobs,
       (SELECT count(*) FROM company_dim)::BIGINT AS total_companies,
       (SELECT count(*) FROM skill_dim)::BIGINT AS total_skills,
       (SELECT count(*) FROM city_dim)::BIGINT AS total_locations,
       (SELECT count(DISTINCT source) FROM fact WHERE source IN ('board_a', 'board_b'))::BIGINT AS total_sources"""

OVERVIEW_API_SQL = STAR_SQL + """
SELECT (SELECT count(*) FROM fact WHERE source IN ('board_b'))::BIGINT AS total_jobs,
       (SELECT count(*) FROM company_dim)::BIGINT AS total_companies,
       (SELECT count(*) FROM skill_dim)::BIGINT AS total_skills,
       (SELECT count(*) FROM city_dim)::BIGINT AS total_locations"""

TOP_COMPANIES_APP_SQL = STAR_SQL + """
SELECT c.company_name, c.company_industry, c.company_size, count(*)::BIGINT AS job_count
FROM fact f JOIN company_dim c ON c.company_name = f.company_name
WHERE f.source IN ('board_a') GROUP BY ALL ORDER BY job_count DESC, c.company_name LIMIT 10"""

TOP_COMPANIES_API_SQL = STAR_SQL + """
SELECT company_name, count(*)::BIGINT AS job_count FROM fact
WHERE company_name IS NOT NULL AND coalesce(job_level, 'Not Specified') IN ('Not Specified', 'Junior')
GROUP BY 1 ORDER BY job_count DESC, company_name LIMIT 15"""

TOP_LOCATIONS_APP_SQL = STAR_SQL + """
SELECT city_name, count(DISTINCT job_id)::BIGINT AS job_count FROM fact
WHERE city_name IS NOT NULL AND job_id IN (SELECT job_id FROM pairs WHERE skill_name IN ('Python', 'Java'))
GROUP BY 1 ORDER BY job_count DESC, city_name LIMIT 10"""

TOP_LOCATIONS_API_SQL = STAR_SQL + """
SELECT city_name, count(*)::BIGINT AS job_count FROM fact
WHERE city_name IS NOT NULL AND source IN ('board_a', 'board_b')
GROUP BY 1 ORDER BY job_count DESC, city_name LIMIT 10"""

TOP_SKILLS_APP_SQL = STAR_SQL + """
SELECT p.skill_name, count(*)::BIGINT AS job_count FROM pairs p JOIN fact f ON f.job_id = p.job_id
WHERE f.city_name IN ('Hà Nội', 'Ha Noi') GROUP BY 1 ORDER BY job_count DESC, p.skill_name LIMIT 20"""

TOP_SKILLS_API_SQL = STAR_SQL + """
SELECT p.skill_name, count(*)::BIGINT AS job_count FROM pairs p JOIN fact f ON f.job_id = p.job_id
WHERE f.source IN ('board_b') GROUP BY 1 ORDER BY job_count DESC, p.skill_name LIMIT 20"""

TOP_TITLES_SQL = STAR_SQL + """
SELECT job_title, count(*)::BIGINT AS job_count FROM fact
WHERE source IN ('board_a', 'board_b') AND job_title IS NOT NULL AND job_title <> ''
GROUP BY 1 ORDER BY job_count DESC, job_title LIMIT 15"""

JOBS_BY_SOURCE_SQL = STAR_SQL + """
SELECT source, count(*)::BIGINT AS job_count FROM fact
WHERE city_name IN ('Hồ Chí Minh', 'Ho Chi Minh') GROUP BY 1"""

COMPANIES_PAGE_SQL = STAR_SQL + """
SELECT c.company_name, count(f.job_id)::BIGINT AS job_count
FROM (SELECT company_name FROM company_dim ORDER BY company_name LIMIT 100) c
LEFT JOIN fact f ON f.company_name = c.company_name GROUP BY 1"""

SKILLS_PAGE_SQL = STAR_SQL + """
SELECT skill_name, count(*)::BIGINT AS job_count FROM pairs GROUP BY 1
ORDER BY job_count DESC, skill_name LIMIT 100"""
