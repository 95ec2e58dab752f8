"""First loads from files: JSON documents, JSON lines, CSV catalogues, url lists and text files.

Readers give one row per record and say where it came from. What can't be read goes to a second
frame with the reason, so that a load loses nothing silently.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.skills import SPACES, TRIM
from ..session import small_files, stored

# As crawlers write them: quotes doubled, line breaks kept inside quotes.
CSV_FORMAT = {"escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
BROKEN, FILE = "_broken_line", "_file"


def whole_files(spark: SparkSession, path: str) -> DataFrame:
    """(file, text): every file below ``path`` as one row."""
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    return files.select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("text"))


def read_json_documents(spark: SparkSession, path: str, list_key: str = "jobs") -> DataFrame:
    """(file, value, reason) of JSON documents that are a list of records or hold one under ``list_key``.

    ``value`` is a record's JSON text; a document's other keys are ignored. A document without such
    a list is one row with a reason and no value. A document is read by one task, so a crawler
    should write many files of moderate size.
    """
    files = whole_files(spark, path)
    body = F.btrim(F.make_valid_utf8("text"), F.lit(SPACES))
    bare = F.from_json(body, "array<string>")
    keyed = F.from_json(body, f"struct<`{list_key}`: array<string>>")[list_key]
    read = files.select("file", F.when(body.startswith("["), bare).otherwise(keyed).alias("records"))
    read = read.withColumn("reason", F.when(F.col("records").isNull(), F.lit("no list of records")))
    # An empty list gives a row without a place and has nothing to reject.
    return read.select("file", "reason", F.posexplode_outer("records").alias("place", "value")).where(
        "place is not null or reason is not null").select("file", "value", "reason")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file, block, row, line) of all text files below ``path``; the first three put lines in the order of the files."""
    lines = spark.read.text(path, recursiveFileLookup=True)
    return lines.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                        F.monotonically_increasing_id().alias("row"), F.col("value").alias("line"))


def read_url_list(spark: SparkSession, path: str) -> DataFrame:
    """(url, place): every url in the files once, trimmed, with a sortable place where it stands first."""
    urls = read_lines(spark, path).withColumn("url", F.regexp_replace("line", TRIM, "")).where("url <> ''")
    return urls.groupBy("url").agg(F.min(F.struct("file", "block", "row")).alias("place"))


def read_csv_files(spark: SparkSession, path: str) -> tuple[list[DataFrame], DataFrame]:
    """(one frame per header, rejected lines) of all CSV files below ``path``.

    Files may differ in their columns and the order of these. Those with the same header are read
    together, so there are as many reads as layouts. Columns are named as in the header and all
    strings; an empty field is null. Lines with a wrong number of fields are rejected.
    """
    lines = read_lines(spark, path)
    heads = lines.groupBy("file").agg(F.min_by("line", F.struct("block", "row")).alias("head"))
    layouts = heads.groupBy("head").agg(F.collect_list("file").alias("files")).collect()
    frames, rejects = [], spark.createDataFrame([], "file string, line string, reason string")
    for layout in layouts:
        files = [unquote(f) for f in layout["files"]]
        names = spark.read.csv(files[0], header=True, **CSV_FORMAT).columns
        schema = ", ".join(f"`{n.strip()}` string" for n in [*names, BROKEN])
        rows = spark.read.schema(schema).csv(files, header=True, columnNameOfCorruptRecord=BROKEN, **CSV_FORMAT)
        # Only a read of all columns tells broken lines, so its result is stored.
        rows = stored(rows.select("*", F.col("_metadata.file_path").alias(FILE)), "csv")
        frames.append(rows.where(F.col(BROKEN).isNull()).drop(BROKEN, FILE))
        rejects = rejects.unionByName(rows.where(F.col(BROKEN).isNotNull()).select(
            F.col(FILE).alias("file"), F.col(BROKEN).alias("line"), F.lit("wrong number of fields").alias("reason")))
    return frames, rejects


def read_text_documents(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(file, text, line_count) per file with any text, and the files without.

    Lines are trimmed, blank ones dropped and the rest joined by line feeds again. The result is
    stored, so that the many small files are opened once.
    """
    lines = F.filter(F.transform(F.split("text", "\n"), lambda x: F.regexp_replace(x, TRIM, "")), lambda x: x != "")
    files = whole_files(spark, path).select("file", lines.alias("lines"))
    with small_files(spark):
        texts = stored(files.select("file", F.array_join("lines", "\n").alias("text"), F.size("lines").alias("line_count")), "texts")
    return texts.where("line_count > 0"), texts.where("line_count = 0").select("file", F.lit("no text").alias("reason"))
