"""Profiling of staging: level labels by the three rule sets, city clean-up and
roll-up, raw value frequencies and a seeded sample of descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.cities import clean_city
from ..functions.levels import level_label_v1, level_label_v2, level_label_v3
from ..sources.tables import read_table

# Separators of multi-city texts.
CITY_SEPARATORS = r"[,&-]"


def level_labels(staging: DataFrame, version: str) -> DataFrame:
    if version == "v1":
        label = level_label_v1("job_level", "job_title")
    elif version == "v2":
        label = level_label_v2("job_level", "job_title", "experience_years")
    else:
        label = level_label_v3("job_level", "job_title")
    return staging.select("job_id", label.alias("level_label"))


def city_merge(staging: DataFrame) -> DataFrame:
    raw = staging.where(F.col("location_city").isNotNull()).select(
        F.col("location_city").alias("raw_city")).distinct()
    return raw.select("raw_city", clean_city(F.col("raw_city")).alias("city"))


def city_rollup(staging: DataFrame, limit: int = 10) -> DataFrame:
    """Cleaned cities by posting count; a multi-city text counts fully for each part.

    Counting per raw text first means the split and clean-up run once per distinct
    text, not once per posting.
    """
    per_text = staging.where(F.col("location_city").isNotNull()).groupBy("location_city") \
        .agg(F.count(F.lit(1)).alias("n"))
    parts = per_text.select(F.explode(F.split("location_city", CITY_SEPARATORS)).alias("part"), "n")
    out = parts.select(clean_city(F.col("part")).alias("city"), "n").groupBy("city") \
        .agg(F.sum("n").alias("job_count")).where(F.length("city") > 2)
    return out.orderBy(F.col("job_count").desc(), F.col("city").asc()).limit(limit)


def value_counts(df: DataFrame, column: str, include_null: bool = True) -> DataFrame:
    src = df if include_null else df.where(F.col(column).isNotNull())
    return src.groupBy(column).agg(F.count(F.lit(1)).alias("n"))


def sample_rows(df: DataFrame, n: int, seed: int, key: str) -> DataFrame:
    """n rows chosen uniformly by a seeded hash of the key; same seed, same sample."""
    return df.orderBy(F.xxhash64(F.col(key), F.lit(seed)), F.col(key)).limit(n)


def description_candidates(staging: DataFrame) -> DataFrame:
    def filled(c):
        return F.col(c).isNotNull() & (F.trim(F.col(c)) != "")
    return staging.where(filled("job_title") & filled("job_description")) \
        .select("job_id", "job_title", "job_description")


# ---- entry points over the stored tables -------------------------------------------------

def _staged(spark, base_dir, cols=None):
    return read_table(spark, base_dir, "staged_jobs", cols)


def level_rules_v1(spark, base_dir):
    return level_labels(_staged(spark, base_dir, ["job_id", "job_level", "job_title"]), "v1")


def level_rules_v2(spark, base_dir):
    return level_labels(_staged(spark, base_dir, ["job_id", "job_level", "job_title", "experience_years"]), "v2")


def level_rules_v3(spark, base_dir):
    return level_labels(_staged(spark, base_dir, ["job_id", "job_level", "job_title"]), "v3")


def city_merge_report(spark, base_dir):
    return city_merge(_staged(spark, base_dir, ["location_city"]))


def city_rollup_report(spark, base_dir):
    return city_rollup(_staged(spark, base_dir, ["location_city"]))


def level_value_counts(spark, base_dir):
    return value_counts(_staged(spark, base_dir, ["job_level"]), "job_level")


def sample_descriptions(spark, base_dir):
    return sample_rows(description_candidates(_staged(spark, base_dir)), 100, 42, "job_id")


def _contains_any_sql(text: str, fragments: list[str]) -> str:
    return "(" + " OR ".join(f"contains({text}, '{f}')" for f in fragments) + ")"


def _case_sql(rules: list[tuple[str, str]], default: str) -> str:
    return "CASE " + " ".join(f"WHEN {cond} THEN '{lab}'" for lab, cond in rules) + f" ELSE {default} END"


def _level_sql(version: str) -> str:
    from ..functions import levels as L
    if version == "v1":
        lvl, ttl = "lower(coalesce(job_level, ''))", "lower(coalesce(job_title, ''))"
        rules = [(lab, _contains_any_sql(lvl, fr)) for lab, fr in L.V1_LEVEL_RULES]
        rules += [(lab, _contains_any_sql(ttl, fr)) for lab, fr in L.V1_TITLE_RULES]
        return _case_sql(rules, "'Not Specified'")
    if version == "v2":
        lvl = "(CASE WHEN job_level IS NULL OR trim(job_level) = '' THEN 'unknown' ELSE lower(job_level) END)"
        ttl = "lower(coalesce(job_title, ''))"
        rules = [(lab, _contains_any_sql(lvl, fr)) for lab, fr in L.V2_LEVEL_RULES]
        rules += [(lab, _contains_any_sql(ttl, fr)) for lab, fr in L.V2_TITLE_RULES]
        rules += [(lab, f"experience_years < {b}") for b, lab in L.V2_YEAR_BANDS]
        rules += [(L.V2_YEAR_TOP, "experience_years IS NOT NULL")]
        return _case_sql(rules, "'Not Specified'")
    lvl, ttl = "lower(coalesce(job_level, ''))", "lower(job_title)"
    rules = [(lab, f"({_contains_any_sql(lvl, lf)} OR {_contains_any_sql(ttl, tf)})")
             for lab, lf, tf in L.V3_RULES]
    return _case_sql(rules, f"'{L.V3_DEFAULT}'")


# Oracle SQL (DuckDB, tables as views under their names): the same rules written
# as SQL CASE expressions from the same rule lists.
LEVEL_RULES_V1_SQL = f"SELECT job_id, {_level_sql('v1')} AS level_label FROM staged_jobs"
LEVEL_RULES_V2_SQL = f"SELECT job_id, {_level_sql('v2')} AS level_label FROM staged_jobs"
LEVEL_RULES_V3_SQL = f"SELECT job_id, {_level_sql('v3')} AS level_label FROM staged_jobs"

CITY_CLEAN_SQL = """
CASE
  WHEN contains(n, 'hà nội') OR contains(n, 'ha noi') OR contains(n, 'hanoi') THEN 'Hà Nội'
  WHEN contains(n, 'hồ chí minh') OR contains(n, 'ho chi minh') OR contains(n, 'hcm') OR contains(n, 'saigon') THEN 'Hồ Chí Minh'
  WHEN contains(n, 'đà nẵng') OR contains(n, 'da nang') THEN 'Đà Nẵng'
  WHEN contains(n, 'bắc ninh') OR contains(n, 'bac ninh') THEN 'Bắc Ninh'
  WHEN contains(n, 'hải phòng') OR contains(n, 'hai phong') THEN 'Hải Phòng'
  WHEN contains(n, 'cần thơ') OR contains(n, 'can tho') THEN 'Cần Thơ'
  ELSE upper(substring(n, 1, 1)) || substring(n, 2)
END"""
_CITY_N_SQL = ("regexp_replace(regexp_replace(trim(lower({x})), '\\s*\\(mới\\)$', '', 'i'), "
               "'^tp\\.?\\s*', '', 'i')")

CITY_MERGE_SQL = f"""
SELECT raw_city, {CITY_CLEAN_SQL} AS city FROM (
  SELECT raw_city, {_CITY_N_SQL.format(x='raw_city')} AS n
  FROM (SELECT DISTINCT location_city AS raw_city FROM staged_jobs WHERE location_city IS NOT NULL))"""

CITY_ROLLUP_SQL = f"""
WITH per_text AS (SELECT location_city, count(*) AS c FROM staged_jobs
                  WHERE location_city IS NOT NULL GROUP BY location_city),
parts AS (SELECT unnest(regexp_split_to_array(location_city, '[,&-]')) AS part, c FROM per_text),
cleaned AS (SELECT {CITY_CLEAN_SQL} AS city, c FROM (SELECT {_CITY_N_SQL.format(x='part')} AS n, c FROM parts))
SELECT city, sum(c)::BIGINT AS job_count FROM cleaned WHERE length(city) > 2
GROUP BY city ORDER BY job_count DESC, city ASC LIMIT 10"""

VALUE_COUNTS_SQL = "SELECT job_level, count(*)::BIGINT AS n FROM staged_jobs GROUP BY job_level"
