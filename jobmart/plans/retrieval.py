"""Retrieval: posting and course collections, vector top-k per CV, skill overlap,
hybrid ranking, course lookup for missing skills, and the display texts.

Collections are tables of (document, metadata, embedding). Searches are joins of
a query set with a collection through ``exact_topk``, so a
batch of CVs is answered in one distributed job.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from pyspark.sql.window import Window

from ..functions.encoders import HashingEncoder, TextEncoder
from ..operators.skills import posting_skills, skill_match
from ..operators.topk import COSINE, L2, approx_topk, exact_topk
from ..session import new_run_dir
from ..sinks.lake import Lake
from ..sources.tables import read_table

POSTINGS = "postings"
ONLINE_COURSES = "online_courses"
FACULTY_COURSES = "faculty_courses"
COLLECTION_TABLES = {POSTINGS: "posting_collection", ONLINE_COURSES: "online_course_collection",
                     FACULTY_COURSES: "faculty_course_collection"}
# Hybrid ranking: weights of vector and skill match, over-fetch factor, minimum skill match.
VECTOR_WEIGHT, SKILL_WEIGHT = 0.6, 0.4
OVERFETCH = 2
MIN_SKILL_MATCH = 10.0
MIN_RATING = 4.0
# Courses are stored in files of at most this many rows.
WRITE_BATCH = 100

# Pandas UDF bodies below run in Python workers; ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _or(c: Column, default: str) -> Column:
    """Value, or the default when it is null or ''."""
    return F.when(c.isNull() | (c == ""), F.lit(default)).otherwise(c)


def _blank_to_empty(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def _filled(c: Column) -> Column:
    return c.isNotNull() & (F.trim(c) != "")


# ---- documents --------------------------------------------------------------------------

def posting_documents(staged: DataFrame, platform: str = "board_b") -> DataFrame:
    """Board B staging rows -> posting documents (content + metadata)."""
    elems = F.filter(F.coalesce(F.col("skills"), F.array().cast("array<string>")), lambda s: s.isNotNull())
    title = _or(F.col("job_title"), "Unknown Position")
    company = _or(F.col("company_name"), "Unknown Company")
    location = _or(F.col("location_city"), "Unknown Location")
    skills = F.array_join(elems, ", ")
    content = F.concat(F.lit("Job Title: "), title, F.lit("\nCompany: "), company,
                       F.lit("\nRequired Skills: "), skills, F.lit("\nLocation: "), location,
                       F.lit("\nDescription: "), _blank_to_empty(F.col("job_description")))
    return staged.where(F.col("source") == platform).select(
        F.sha2(_or(F.col("url"), "#"), 256).alias("doc_id"), _or(F.col("url"), "#").alias("url"),
        title.alias("title"), company.alias("company"), location.alias("location"),
        F.lit(platform).alias("platform"), skills.alias("skills"),
        F.size(elems).cast("int").alias("skills_count"), content.alias("content"))


def board_a_documents(staged: DataFrame) -> DataFrame:
    """Board A staging rows -> posting documents with board A conventions: no
    location field, skills shown as the raw list in bracket form."""
    raw = F.col("skills")
    elems = F.filter(F.transform(F.filter(F.coalesce(raw, F.array().cast("array<string>")),
                                          lambda s: s.isNotNull()),
                                 lambda s: F.regexp_replace(s, r"(?U)^\s+|\s+$", "")),
                     lambda s: s != "")
    bracket = F.when(raw.isNull() | (F.size(raw) == 0), F.lit("")).otherwise(F.concat(
        F.lit("["), F.array_join(F.transform(raw, lambda s: F.when(s.isNull(), F.lit("None"))
                                             .otherwise(F.concat(F.lit("'"), s, F.lit("'")))), ", "),
        F.lit("]")))
    title = _or(F.col("job_title"), "Unknown Position")
    company = _or(F.col("company_name"), "Unknown Company")
    content = F.concat(F.lit("Job Title: "), title, F.lit("\nCompany: "), company,
                       F.lit("\nRequired Skills: "), bracket, F.lit("\nLocation: Unknown Location"),
                       F.lit("\nDescription: "), _blank_to_empty(F.col("job_description")))
    return staged.where(F.col("source") == "board_a").select(
        "url", title.alias("title"), company.alias("company"), F.lit("Unknown Location").alias("location"),
        F.lit("board_a").alias("platform"), F.array_join(elems, ", ").alias("skills"),
        F.size(elems).cast("int").alias("skills_count"), content.alias("content"))


def online_course_documents(courses: DataFrame) -> DataFrame:
    keep = _filled(F.col("title")) & _filled(F.col("skills")) & _filled(F.col("course_url"))
    return courses.where(keep).select(
        "course_id", F.concat(F.col("title"), F.lit(". Skills covered: "), F.col("skills")).alias("content"),
        _blank_to_empty(F.col("title")).alias("title"),
        _blank_to_empty(F.col("organization")).alias("organization"),
        _blank_to_empty(F.col("skills")).alias("skills"),
        _or(F.col("ratings"), "0").alias("rating"),
        _or(F.col("difficulty"), "Unknown").alias("difficulty"),
        _or(F.col("course_type"), "Course").alias("course_type"),
        _blank_to_empty(F.col("course_url")).alias("url"))


def faculty_course_documents(courses: DataFrame) -> DataFrame:
    e = {c: _blank_to_empty(F.col(c)) for c in ("course_name", "department", "major", "hard_skills")}
    content = F.concat(e["course_name"], F.lit(". Khoa: "), e["department"], F.lit(". Ngành: "),
                       e["major"], F.lit(". Kỹ năng: "), e["hard_skills"])
    return courses.where(_filled(F.col("course_name"))).select(
        "course_id", content.alias("content"), *[v.alias(k) for k, v in e.items()])


def rating_value(ratings: Column) -> Column:
    """The rating as a number when it is a plain decimal (dot separator), else null."""
    t = F.trim(ratings)
    return F.when(t.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)$"), t.try_cast("double"))


def rating_filter(courses: DataFrame, min_rating: float = MIN_RATING) -> DataFrame:
    """Drop only courses whose rating parses below the minimum; unparsable ones stay."""
    v = rating_value(F.col("ratings"))
    return courses.where(v.isNull() | (v >= min_rating))


def store_collection(lake: Lake, name: str, docs: DataFrame, key: str, file_rows: int = 0) -> DataFrame:
    """Write documents into a collection; re-ingesting a key replaces its document.

    ``file_rows`` limits the rows of a file; 0 leaves it to the writer.
    """
    table = COLLECTION_TABLES.get(name, name)
    if lake.exists(table):
        kept = lake.read(table).join(docs.select(key), key, "left_anti")
        lake.replace(table, kept.unionByName(docs))
    else:
        docs.write.option("maxRecordsPerFile", file_rows).mode("overwrite").parquet(lake.path(table))
    return lake.read(table)


def drop_collection(lake: Lake, name: str = POSTINGS) -> None:
    """Empty a collection (keeping its schema) if it exists."""
    table = COLLECTION_TABLES.get(name, name)
    if lake.exists(table):
        lake.create_empty(table, lake.read(table).schema)


# ---- searches ---------------------------------------------------------------------------

def nearest_postings(resumes: DataFrame, postings: DataFrame, k: int, metric: str = COSINE) -> DataFrame:
    return exact_topk(resumes, postings, k, query_key="resume_id", doc_key="doc_id", metric=metric)


def match_candidates(resumes: DataFrame, postings: DataFrame, k: int) -> DataFrame:
    """Each resume's k nearest postings with skill overlap (matched, missing, pct)."""
    near = nearest_postings(resumes, postings, k)
    cand = near.join(resumes.select("resume_id", "hard_skills"), "resume_id") \
        .join(postings.select("doc_id", "title", "url", "content", "skills"), "doc_id")
    sm = skill_match(F.col("hard_skills"), posting_skills(F.col("skills")))
    return cand.withColumn("sm", sm)


def hybrid_rank(resumes: DataFrame, postings: DataFrame, k: int = 5,
                min_skill_match: float = MIN_SKILL_MATCH) -> DataFrame:
    """Two-stage ranking: the 2k nearest, drop weak skill matches (when the CV lists
    skills), score 0.6 vector + 0.4 skill, keep the best k per resume."""
    cand = match_candidates(resumes, postings, OVERFETCH * k)
    vector_match = 100.0 / (1.0 + F.col("distance"))
    skill = F.col("sm.match_pct")
    has_skills = F.coalesce(F.size("hard_skills") > 0, F.lit(False))
    if min_skill_match > 0:
        cand = cand.where(~has_skills | (skill >= min_skill_match))
    scored = cand.select("resume_id", "doc_id", "title", "url", "content", F.col("rank").alias("cand_rank"),
                         vector_match.alias("vector_match"), skill.alias("skill_match"),
                         (VECTOR_WEIGHT * vector_match + SKILL_WEIGHT * skill).alias("hybrid_score"),
                         "sm.matched_skills", "sm.missing_skills")
    w = Window.partitionBy("resume_id").orderBy(F.col("hybrid_score").desc(), F.col("cand_rank"))
    return scored.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


@F.pandas_udf(StringType())
def one_decimal(x: pd.Series) -> pd.Series:
    """Format with one decimal, rounding half to even on the exact binary value."""
    return x.map(lambda v: None if pd.isna(v) else f"{v:.1f}")


def render_match(ranked: DataFrame) -> DataFrame:
    matched = F.slice(F.col("matched_skills"), 1, 5)
    missing = F.slice(F.col("missing_skills"), 1, 3)
    text = F.concat(
        F.lit("🎯 Hybrid Score: "), one_decimal("hybrid_score"), F.lit("% (Vector: "), one_decimal("vector_match"),
        F.lit("%, Skills: "), one_decimal("skill_match"), F.lit("%)\nTitle: "), F.col("title"),
        F.lit("\nSource: "), F.col("url"), F.lit("\n"),
        F.when(F.size(matched) > 0, F.concat(F.lit("✓ Matched Skills: "), F.array_join(matched, ", "), F.lit("\n")))
        .otherwise(F.lit("")),
        F.when(F.size(missing) > 0, F.concat(F.lit("✗ Missing Skills: "), F.array_join(missing, ", "), F.lit("\n")))
        .otherwise(F.lit("")),
        F.lit("Content Sample: "), F.substring(F.col("content"), 1, 200), F.lit("..."))
    return ranked.select("resume_id", "rank", text.alias("text"))


def parse_match(rendered: DataFrame) -> DataFrame:
    def num(label: str) -> Column:
        got = F.regexp_extract(F.col("text"), label + r"(\d+(?:\.\d+)?)%", 1)
        return F.when(got != "", got.try_cast("double"))
    return rendered.select("resume_id", "rank", num("Hybrid Score: ").alias("hybrid"),
                           num("Vector: ").alias("vector"), num("Skills: ").alias("skills"))


def query_text(resumes: DataFrame) -> DataFrame:
    """Retrieval query of each CV: skills, soft skills, profile lines; else the whole CV as JSON."""
    def joined(c: str) -> Column:
        return F.array_join(F.filter(F.coalesce(F.col(c), F.array().cast("array<string>")),
                                     lambda s: s.isNotNull()), ", ")

    def has(c: str) -> Column:
        return F.size(F.filter(F.coalesce(F.col(c), F.array().cast("array<string>")), lambda s: s.isNotNull())) > 0
    profile = F.col("profile_summary")
    has_profile = profile.isNotNull() & (profile != "")
    lines = F.concat_ws("\n",
                        F.when(has("hard_skills"), F.concat(F.lit("Skills: "), joined("hard_skills"))),
                        F.when(has("soft_skills"), F.concat(F.lit("Soft Skills: "), joined("soft_skills"))),
                        F.when(has_profile, F.concat(F.lit("Profile: "), profile)))
    empty = ~has("hard_skills") & ~has("soft_skills") & ~has_profile
    whole = F.to_json(F.struct(*[c for c in resumes.columns if c != "embedding"]))
    return resumes.select("resume_id", F.when(empty, whole).otherwise(lines).alias("query_text"),
                          empty.alias("fallback"))


def resource_line(catalogue: str) -> Column:
    if catalogue == "online":
        return F.concat(F.lit("[Online] "), _blank_to_empty(F.col("title")), F.lit(" - "),
                        _blank_to_empty(F.col("organization")), F.lit(" ("),
                        _blank_to_empty(F.col("course_url")), F.lit(")"))
    return F.concat(F.lit("[Faculty] "), _blank_to_empty(F.col("course_name")), F.lit(" - "),
                    _blank_to_empty(F.col("department")), F.lit(" (Ngành: "),
                    _blank_to_empty(F.col("major")), F.lit(")"))


def course_lookup(skills: DataFrame, courses: DataFrame, k: int, encoder: TextEncoder,
                  min_rating: float | None = None) -> DataFrame:
    """For each skill name, the k best courses by text similarity (relevance = 1 -
    cosine distance) among those that ``min_rating`` leaves."""
    q = encoder.encode(skills.select("skill_name").where(F.col("skill_name").isNotNull()).distinct(),
                       "skill_name")
    if min_rating is not None:
        courses = rating_filter(courses.withColumn("ratings", F.col("rating")), min_rating).drop("ratings")
    near = exact_topk(q, encoder.encode(courses, "content"), k, query_key="skill_name", doc_key="course_id")
    return near.join(courses, "course_id").withColumn("relevance", 1.0 - F.col("distance"))


def gap_courses(results: DataFrame, online_docs: DataFrame, faculty_docs: DataFrame,
                encoder: TextEncoder, per_catalogue: int = 2) -> DataFrame:
    """Each evaluation gap with up to two online (rated >= 4.0) and two faculty
    courses as resource lines; gaps without any keep their original list."""
    gaps = results.select("eval_id", F.posexplode("missing_hard_skills").alias("g0", "g")).select(
        "eval_id", (F.col("g0") + 1).cast("int").alias("gap_pos"), F.col("g.skill_name").alias("skill_name"),
        F.col("g.learning_resources").alias("learning_resources"))
    online = course_lookup(gaps, online_docs, per_catalogue, encoder, MIN_RATING).select(
        "skill_name", F.lit(0).alias("src"), "rank",
        F.concat(F.lit("[Online] "), F.col("title"), F.lit(" - "), F.col("organization"), F.lit(" ("),
                 F.col("url"), F.lit(")")).alias("line"))
    faculty = course_lookup(gaps, faculty_docs, per_catalogue, encoder).select(
        "skill_name", F.lit(1).alias("src"), "rank",
        F.concat(F.lit("[Faculty] "), F.col("course_name"), F.lit(" - "), F.col("department"),
                 F.lit(" (Ngành: "), F.col("major"), F.lit(")")).alias("line"))
    lines = online.unionByName(faculty).groupBy("skill_name").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("src", "rank", "line"))), lambda s: s["line"]).alias("found"))
    return gaps.join(lines, "skill_name", "left").select(
        "eval_id", "gap_pos", "skill_name",
        F.when(F.size(F.coalesce(F.col("found"), F.array())) > 0, F.col("found"))
        .otherwise(F.col("learning_resources")).alias("learning_resources"))


def skills_to_learn(candidates: DataFrame, online: DataFrame, faculty: DataFrame) -> DataFrame:
    """Each resume's missing skills, those that most of its postings ask for first, with courses.

    The online course is the best rated one that teaches the skill (courses without a numeric
    rating last), the faculty course the one with the smallest id; null without any.
    """
    missing = candidates.select("resume_id", F.explode(F.array_distinct("sm.missing_skills")).alias("skill"))
    wanted = missing.groupBy("resume_id", "skill").agg(F.count(F.lit(1)).alias("postings"))
    first = Window.partitionBy("resume_id").orderBy(F.col("postings").desc(), "skill")
    rating = rating_value(F.col("ratings"))
    best = rating_filter(online).select(
        F.struct(rating.isNull().alias("unrated"), (-rating).alias("order"), "course_id").alias("c"),
        F.explode(F.array_distinct(posting_skills(F.col("skills")))).alias("skill")).groupBy("skill").agg(
        F.min("c")["course_id"].alias("online_course_id"))
    taught = faculty.select("course_id", F.explode(posting_skills(F.col("hard_skills"))).alias("skill")).groupBy(
        "skill").agg(F.min("course_id").alias("faculty_course_id"))
    return wanted.withColumn("rank", F.row_number().over(first).cast("int")).join(best, "skill", "left").join(
        taught, "skill", "left").select("resume_id", "rank", "skill", "postings", "online_course_id", "faculty_course_id")


# ---- entry points over the stored tables -------------------------------------------------

def _resumes(spark, base_dir):
    return read_table(spark, base_dir, "resumes")


def _vectors(spark, base_dir):
    return read_table(spark, base_dir, "job_vectors")


def vector_topk_cosine(spark, base_dir):
    return nearest_postings(_resumes(spark, base_dir).select("resume_id", "embedding"),
                            _vectors(spark, base_dir).select("doc_id", "embedding"), 3)


def vector_topk_l2(spark, base_dir):
    return nearest_postings(_resumes(spark, base_dir).select("resume_id", "embedding"),
                            _vectors(spark, base_dir).select("doc_id", "embedding"), 3, metric=L2)


def approx_vector_topk(spark, base_dir):
    """About the three nearest postings of every resume, from the lists nearest to it."""
    return approx_topk(_resumes(spark, base_dir).select("resume_id", "embedding"),
                       _vectors(spark, base_dir).select("doc_id", "embedding"), 3, query_key="resume_id", doc_key="doc_id")


def filtered_vector_search(spark, base_dir):
    docs = _vectors(spark, base_dir).where(F.col("platform") == "board_b")
    near = nearest_postings(_resumes(spark, base_dir).select("resume_id", "embedding"),
                            docs.select("doc_id", "embedding"), 3)
    return near.join(docs.select("doc_id", "title", "platform"), "doc_id").select(
        "resume_id", "rank", "doc_id", "title", "platform", "distance")


def skill_match_report(spark, base_dir):
    cand = match_candidates(_resumes(spark, base_dir), _vectors(spark, base_dir), 10)
    return cand.select("resume_id", "doc_id", F.col("sm.match_pct").alias("match_pct"),
                       F.col("sm.matched_skills").alias("matched_skills"),
                       F.col("sm.missing_skills").alias("missing_skills"))


def learning_path(spark, base_dir):
    """What each resume should learn for its ten nearest postings, and where."""
    return skills_to_learn(match_candidates(_resumes(spark, base_dir), _vectors(spark, base_dir), 10),
                           read_table(spark, base_dir, "courses_online"), read_table(spark, base_dir, "courses_faculty"))


def match_resume_jobs(spark, base_dir):
    return hybrid_rank(_resumes(spark, base_dir), _vectors(spark, base_dir)).select(
        "resume_id", "rank", "doc_id", "title", "vector_match", "skill_match", "hybrid_score",
        "matched_skills", "missing_skills")


def render_match_report(spark, base_dir):
    return render_match(hybrid_rank(_resumes(spark, base_dir), _vectors(spark, base_dir)))


def parse_match_report(spark, base_dir):
    return parse_match(render_match_report(spark, base_dir))


def cv_query_text(spark, base_dir):
    return query_text(_resumes(spark, base_dir))


def index_postings(spark, base_dir, encoder: TextEncoder | None = None):
    """Board B staging -> posting collection with embeddings (replaces by url)."""
    encoder = encoder or HashingEncoder(dim=32)
    lake = Lake(spark, new_run_dir(spark, "index-postings"))
    docs = encoder.encode(posting_documents(read_table(spark, base_dir, "staged_jobs")), "content")
    return store_collection(lake, POSTINGS, docs, "url")


def index_board_a(spark, base_dir):
    lake = Lake(spark, new_run_dir(spark, "index-board-a"))
    return store_collection(lake, POSTINGS, board_a_documents(read_table(spark, base_dir, "staged_jobs")), "url")


def index_courses(spark, base_dir, encoder: TextEncoder | None = None):
    encoder = encoder or HashingEncoder()
    lake = Lake(spark, new_run_dir(spark, "index-courses"))
    docs = encoder.encode(online_course_documents(read_table(spark, base_dir, "courses_online")), "content")
    return store_collection(lake, ONLINE_COURSES, docs, "course_id", WRITE_BATCH)


def index_faculty_courses(spark, base_dir):
    lake = Lake(spark, new_run_dir(spark, "index-faculty"))
    docs = faculty_course_documents(read_table(spark, base_dir, "courses_faculty"))
    return store_collection(lake, FACULTY_COURSES, docs, "course_id", WRITE_BATCH)


def course_rating_filter(spark, base_dir):
    courses = read_table(spark, base_dir, "courses_online")
    return rating_filter(courses).select("course_id", "title", "ratings",
                                         rating_value(F.col("ratings")).alias("rating_value"))


def render_resource(spark, base_dir):
    online = read_table(spark, base_dir, "courses_online").select(
        F.lit("online").alias("catalogue"), "course_id", resource_line("online").alias("resource"))
    faculty = read_table(spark, base_dir, "courses_faculty").select(
        F.lit("faculty").alias("catalogue"), "course_id", resource_line("faculty").alias("resource"))
    return online.unionByName(faculty)


def kb_stats(spark, base_dir):
    def counted(name, df):
        return df.agg(F.count(F.lit(1)).alias("documents")).select(F.lit(name).alias("collection"), "documents")
    postings = counted(POSTINGS, _vectors(spark, base_dir))
    online = counted(ONLINE_COURSES, online_course_documents(read_table(spark, base_dir, "courses_online")))
    faculty = counted(FACULTY_COURSES, read_table(spark, base_dir, "courses_faculty")
                      .where(_filled(F.col("course_name"))))
    return postings.unionByName(online).unionByName(faculty)


def embed_corpus(spark, base_dir, encoder: TextEncoder | None = None):
    """Posting and course texts encoded with the configured encoder."""
    encoder = encoder or HashingEncoder()
    staged = read_table(spark, base_dir, "staged_jobs")
    texts = posting_documents(staged, "board_b").select(F.lit("posting").alias("kind"), F.col("doc_id").alias("id"), "content") \
        .unionByName(board_a_documents(staged).select(F.lit("posting").alias("kind"), F.sha2("url", 256).alias("id"), "content")) \
        .unionByName(online_course_documents(read_table(spark, base_dir, "courses_online"))
                     .select(F.lit("online_course").alias("kind"), F.col("course_id").cast("string").alias("id"), "content")) \
        .unionByName(faculty_course_documents(read_table(spark, base_dir, "courses_faculty"))
                     .select(F.lit("faculty_course").alias("kind"), F.col("course_id").cast("string").alias("id"), "content"))
    return encoder.encode(texts, "content").select("kind", "id", "embedding")


def _missing_skills(spark, base_dir):
    return read_table(spark, base_dir, "match_results", ["missing_hard_skills"]).select(
        F.explode("missing_hard_skills").alias("g")).select(F.col("g.skill_name").alias("skill_name"))


def course_lookup_online(spark, base_dir):
    docs = online_course_documents(read_table(spark, base_dir, "courses_online"))
    hits = course_lookup(_missing_skills(spark, base_dir), docs, 3, HashingEncoder(), MIN_RATING)
    return hits.select("skill_name", "rank", "course_id", "title", "organization", "url", "rating", "relevance")


def course_lookup_faculty(spark, base_dir):
    docs = faculty_course_documents(read_table(spark, base_dir, "courses_faculty"))
    hits = course_lookup(_missing_skills(spark, base_dir), docs, 3, HashingEncoder())
    return hits.select("skill_name", "rank", "course_id", "course_name", "department", "major", "relevance")


def course_gap_lookup(spark, base_dir):
    results = read_table(spark, base_dir, "match_results", ["eval_id", "missing_hard_skills"])
    online = online_course_documents(read_table(spark, base_dir, "courses_online"))
    faculty = faculty_course_documents(read_table(spark, base_dir, "courses_faculty"))
    return gap_courses(results, online, faculty, HashingEncoder())


# Oracle SQL (DuckDB): brute-force distances over every (resume, document) pair.
_COS_SQL = "1 - list_cosine_similarity(r.embedding::DOUBLE[], d.embedding::DOUBLE[])"
_L2_SQL = ("list_sum(list_transform(list_zip(r.embedding::DOUBLE[], d.embedding::DOUBLE[]), "
           "lambda p: (p[1] - p[2]) * (p[1] - p[2])))")


def _topk_sql(dist: str, k: int, where: str = "") -> str:
    return f"""
SELECT resume_id, rank::INT AS rank, doc_id, distance FROM (
  SELECT r.resume_id, d.doc_id, {dist} AS distance,
         row_number() OVER (PARTITION BY r.resume_id ORDER BY {dist}, d.doc_id) AS rank
  FROM resumes r, job_vectors d {where}) WHERE rank <= {k}"""


VECTOR_TOPK_COSINE_SQL = _topk_sql(_COS_SQL, 3)
VECTOR_TOPK_L2_SQL = _topk_sql(_L2_SQL, 3)
FILTERED_VECTOR_SEARCH_SQL = f"""
SELECT t.resume_id, t.rank, t.doc_id, v.title, v.platform, t.distance
FROM ({_topk_sql(_COS_SQL, 3, "WHERE d.platform = 'board_b'")}) t JOIN job_vectors v ON v.doc_id = t.doc_id"""

_CANDIDATES_SQL = f"""
WITH near AS ({_topk_sql(_COS_SQL, 10)}),
cand AS (
  SELECT n.resume_id, n.doc_id, n.rank, n.distance, v.title,
         list_filter(list_transform(coalesce(list_filter(r.hard_skills, lambda s: s IS NOT NULL), []),
                                    lambda s: lower(trim(s))), lambda s: s <> '') AS cv,
         list_filter(list_transform(string_split(v.skills, ','), lambda s: lower(trim(s))),
                     lambda s: s <> '') AS jd,
         r.hard_skills, coalesce(len(r.hard_skills), 0) = 0 AS unlisted
  FROM near n JOIN resumes r ON r.resume_id = n.resume_id JOIN job_vectors v ON v.doc_id = n.doc_id),
matched AS (
  SELECT *, list_filter(jd, lambda j: len(list_filter(cv, lambda c: contains(c, j) OR contains(j, c))) > 0) AS m,
            list_filter(jd, lambda j: len(list_filter(cv, lambda c: contains(c, j) OR contains(j, c))) = 0) AS x
  FROM cand),
scored AS (
  SELECT resume_id, doc_id, rank, distance, title, hard_skills,
         CASE WHEN unlisted OR len(jd) = 0 THEN 0.0 ELSE 100.0 * len(m) / len(jd) END AS match_pct,
         CASE WHEN unlisted OR len(jd) = 0 THEN []::VARCHAR[] ELSE m END AS matched_skills,
         CASE WHEN unlisted OR len(jd) = 0 THEN []::VARCHAR[] ELSE x END AS missing_skills
  FROM matched)
"""
SKILL_MATCH_SQL = _CANDIDATES_SQL + "SELECT resume_id, doc_id, match_pct, matched_skills, missing_skills FROM scored"
MATCH_RESUME_JOBS_SQL = _CANDIDATES_SQL + """
SELECT resume_id, rnk::INT AS rank, doc_id, title, vector_match, skill_match, hybrid_score, matched_skills, missing_skills
FROM (SELECT resume_id, doc_id, title, 100.0 / (1 + distance) AS vector_match, match_pct AS skill_match,
             0.6 * (100.0 / (1 + distance)) + 0.4 * match_pct AS hybrid_score, matched_skills, missing_skills,
             row_number() OVER (PARTITION BY resume_id ORDER BY 0.6 * (100.0 / (1 + distance)) + 0.4 * match_pct DESC,
                                rank) AS rnk
      FROM scored WHERE NOT (coalesce(len(hard_skills), 0) > 0 AND match_pct < 10))
WHERE rnk <= 5"""

COURSE_RATING_FILTER_SQL = """
SELECT course_id, title, ratings, v AS rating_value FROM (
  SELECT *, CASE WHEN regexp_full_match(trim(ratings), '[+-]?(\\d+\\.?\\d*|\\.\\d+)') THEN TRY_CAST(trim(ratings) AS DOUBLE) END AS v
  FROM courses_online) WHERE v IS NULL OR v >= 4.0"""

RENDER_RESOURCE_SQL = """
SELECT 'online' AS catalogue, course_id,
       '[Online] ' || coalesce(title, '') || ' - ' || coalesce(organization, '') || ' (' || coalesce(course_url, '') || ')' AS resource
FROM courses_online
UNION ALL
SELECT 'faculty', course_id,
       '[Faculty] ' || coalesce(course_name, '') || ' - ' || coalesce(department, '') || ' (Ngành: ' || coalesce(major, '') || ')'
FROM courses_faculty"""

KB_STATS_SQL = """
SELECT 'postings' AS collection, count(*)::BIGINT AS documents FROM job_vectors
UNION ALL SELECT 'online_courses', count(*) FROM courses_online
  WHERE trim(coalesce(title, '')) <> '' AND trim(coalesce(skills, '')) <> '' AND trim(coalesce(course_url, '')) <> ''
UNION ALL SELECT 'faculty_courses', count(*) FROM courses_faculty WHERE trim(coalesce(course_name, '')) <> ''"""
