"""Map parsed board messages onto the unified staging columns, de-duplicate by
job key and drop jobs that staging already holds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.cities import city_from_address
from ..functions.levels import level_label_v1
from ..sources.feed import BOARD_A, BOARD_B

UNIFIED_COLUMNS = [
    "job_id", "source", "url", "company_name", "company_industry", "company_size",
    "company_url", "job_title", "job_description", "job_requirements", "job_benefits",
    "salary", "job_level", "experience_years", "skills", "location_city", "work_model",
]
MESSAGE_COLUMNS = ["partition", "offset", "msg_time"]


def job_key(url: Column) -> Column:
    """Lowercase hex SHA-256 of the url's UTF-8 bytes; null url gives null."""
    return F.sha2(url, 256)


def map_board_a(parsed: DataFrame, level_rule=level_label_v1) -> DataFrame:
    """Board A messages with a url -> unified columns (+ message coordinates).

    ``level_rule(level, title)`` normalises the level; ``None`` keeps the raw text,
    as the streaming path does.
    """
    level = F.col("job_level") if level_rule is None else level_rule("job_level", "job_title")
    return parsed.where((F.col("topic") == BOARD_A) & F.col("url").isNotNull()).select(
        job_key(F.col("url")).alias("job_id"),
        F.lit(BOARD_A).alias("source"),
        "url", "company_name", "company_industry",
        F.col("company_scale").alias("company_size"),
        "company_url", "job_title", "job_description", "job_requirements", "job_benefits",
        "salary",
        level.alias("job_level"),
        F.lit(None).cast("double").alias("experience_years"),
        F.col("tags_skill").alias("skills"),
        F.col("province").alias("location_city"),
        F.col("job_type").alias("work_model"),
        *MESSAGE_COLUMNS)


def map_board_b(parsed: DataFrame) -> DataFrame:
    """Board B messages with a url -> unified columns (+ message coordinates)."""
    return parsed.where((F.col("topic") == BOARD_B) & F.col("url").isNotNull()).select(
        job_key(F.col("url")).alias("job_id"),
        F.lit(BOARD_B).alias("source"),
        "url", "company_name", "company_industry", "company_size", "company_url",
        "job_title", "job_description",
        F.col("your_skills_experience").alias("job_requirements"),
        F.concat_ws("\n", F.col("employment_benefits")).alias("job_benefits"),
        F.lit("N/A").alias("salary"),
        F.col("normalized_level").alias("job_level"),
        F.col("normalized_exp_years").cast("double").alias("experience_years"),
        F.coalesce(F.col("normalized_skills"), F.col("required_skills")).alias("skills"),
        city_from_address(F.col("address")).alias("location_city"),
        "work_model",
        *MESSAGE_COLUMNS)


def union_present(frames: list[DataFrame | None]) -> DataFrame:
    """Union by name of the frames that are present (a missing board is skipped)."""
    present = [f for f in frames if f is not None]
    if not present:
        raise ValueError("no source frame is present")
    return reduce(lambda a, b: a.unionByName(b), present)


def dedupe_by_key(rows: DataFrame, key: str = "job_id",
                  order: tuple[str, ...] = ("source", "partition", "offset"),
                  columns: list[str] | None = None) -> DataFrame:
    """One row per key: the row with the smallest ``order`` (earliest message).

    An aggregate rather than a window: partial aggregation collapses repeats on
    the map side before the shuffle, and the survivor is deterministic.
    """
    columns = columns or [c for c in rows.columns if c != key]
    keep = [c for c in columns if c != key]
    picked = rows.groupBy(key).agg(
        F.min_by(F.struct(*keep), F.struct(*order)).alias("_row"))
    return picked.select(key, *[F.col(f"_row.{c}").alias(c) for c in keep])


def anti_join_existing(rows: DataFrame, existing_keys: DataFrame, key: str = "job_id") -> DataFrame:
    """Rows whose key is not in ``existing_keys``."""
    return rows.join(existing_keys.select(key), key, "left_anti")
