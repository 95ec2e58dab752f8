"""First loads from files: crawled postings, course catalogues, uploaded posting texts, the crawl
queue and the replies of an enrichment model. Rejected records are kept in tables of the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.replies import first_json_object
from ..operators.positions import with_positions
from ..operators.skills import TRIM
from ..session import stored
from ..sinks.lake import Lake
from ..sources.feed import BOARD_A, BOARD_B, PARSED_COLUMNS, parse_messages, reject_reason
from ..sources.files import read_csv_files, read_json_documents, read_lines, read_text_documents, read_url_list

IMPORT_REJECTS = "import_rejects"
RAW_COLUMNS = [c for c in PARSED_COLUMNS if c not in ("partition", "offset")]
# What an online course has where its file lacks the column.
ONLINE_DEFAULTS = {"Ratings": "0", "Difficulty": "Unknown", "Type": "Course"}
REPLY = "job_level string, experience_years double, skills array<string>"


def _reject(lake: Lake, rows: DataFrame) -> None:
    lake.append(IMPORT_REJECTS, rows.select("file", *[c if c in rows.columns else F.lit(None).cast("string").alias(c)
                                                      for c in ("line", "reason")]))


def import_crawl_files(spark: SparkSession, documents: str, lines: str, lake: Lake) -> DataFrame:
    """Raw records of both boards from the crawlers' files, one row per record, repeated ones kept.

    ``documents`` holds board A's JSON documents, ``lines`` board B's JSON lines. Blank lines are
    skipped; anything else that isn't a JSON object is rejected.
    """
    listed = read_lines(spark, lines).where(F.trim("line") != "").select("file", F.col("line").alias("value"), F.lit(None).cast("string").alias("reason"))
    both = read_json_documents(spark, documents).withColumn("topic", F.lit(BOARD_A)).unionByName(listed.withColumn("topic", F.lit(BOARD_B)))
    parsed = parse_messages(both).withColumn("reason", F.coalesce("reason", reject_reason()))
    unusable = F.coalesce(F.col("reason") != "missing_url", F.lit(False))
    # Parsing costs the most, so rejects and records come from one stored pass over the files.
    read = stored(parsed.select("file", F.when(unusable, F.col("value")).alias("line"), F.when(unusable, F.col("reason")).alias("reason"),
                                *RAW_COLUMNS), "crawled")
    _reject(lake, read.where("reason is not null"))
    return read.where("reason is null").select(*RAW_COLUMNS)


def import_courses(spark: SparkSession, online: str, faculty: str, lake: Lake) -> DataFrame:
    """Both course catalogues as one table, from CSV files whose columns are found by name.

    Courses without a title, skills or (online) a url are left out.
    """
    def text(frame: DataFrame, name: str, default: str = ""):
        return F.coalesce(F.col(f"`{name}`"), F.lit("")) if name in frame.columns else F.lit(default)

    def trimmed(frame: DataFrame, name: str):
        return F.regexp_replace(text(frame, name), TRIM, "")

    none = F.lit(None).cast("string")
    courses = []
    for kind, path in (("online", online), ("faculty", faculty)):
        frames, rejected = read_csv_files(spark, path)
        _reject(lake, rejected)
        for f in frames:
            if kind == "online":
                rest = {"title": trimmed(f, "Title"), "organization": trimmed(f, "Organization"), "major": none, "skills": text(f, "Skills"),
                        "url": trimmed(f, "course_url"), "rating": text(f, "Ratings", ONLINE_DEFAULTS["Ratings"]),
                        "difficulty": text(f, "Difficulty", ONLINE_DEFAULTS["Difficulty"]), "course_type": text(f, "Type", ONLINE_DEFAULTS["Type"])}
            else:
                rest = {"title": trimmed(f, "Tên môn học"), "organization": trimmed(f, "Khoa"), "major": trimmed(f, "Ngành"),
                        "skills": text(f, "Hard skills"), "url": none, "rating": none, "difficulty": none, "course_type": none}
            courses.append(f.select(F.lit(kind).alias("catalogue"), *[c.alias(name) for name, c in rest.items()]))
    result = spark.createDataFrame([], "catalogue string, title string, organization string, major string, skills string, "
                                       "url string, rating string, difficulty string, course_type string")
    for frame in courses:
        result = result.unionByName(frame)
    return result.where((F.col("title") != "") & (F.regexp_replace("skills", TRIM, "") != "") & F.coalesce(F.col("url") != "", F.lit(True)))


def import_postings(spark: SparkSession, path: str, lake: Lake, id_pattern: str = r"(\d+)[^/]*$") -> DataFrame:
    """(pair_id, jd_text, line_count) per uploaded text file; its path holds the id, as ``id_pattern`` says."""
    texts, empty = read_text_documents(spark, path)
    _reject(lake, empty)
    return texts.select(F.regexp_extract("file", id_pattern, 1).cast("long").alias("pair_id"),
                        F.col("text").alias("jd_text"), F.col("line_count").cast("int").alias("line_count"))


def crawl_queue(spark: SparkSession, lists: str, crawled: DataFrame, path: str) -> DataFrame:
    """(url, position): urls of the ``lists`` that ``crawled`` (url, success) doesn't hold as a success.

    Urls keep the order in which they stand first; the queue is also written to ``path``, one url per line.
    """
    done = crawled.where("success").select("url")
    queue = stored(with_positions(read_url_list(spark, lists).join(done, "url", "left_anti"), "place").select("url", "position"), "queue")
    queue.repartitionByRange("position").sortWithinPartitions("position").select("url").write.text(path)
    return queue


def read_replies(replies: DataFrame) -> DataFrame:
    """(posting_id, parsed, normalized_level, normalized_exp_years, normalized_skills) from a model's ``reply``
    per posting; a reply without a JSON object leaves level and years unknown and ``required_skills`` as they are."""
    read = replies.withColumn("object", first_json_object("reply"))
    read = read.withColumn("read", F.from_json("object", REPLY)).withColumn("parsed", F.col("object").isNotNull())
    return read.select("posting_id", "parsed", F.col("read.job_level").alias("normalized_level"),
                       F.when(F.col("parsed"), F.col("read.experience_years")).otherwise(0.0).alias("normalized_exp_years"),
                       F.when(F.col("parsed"), F.col("read.skills")).otherwise(F.col("required_skills")).alias("normalized_skills"))
