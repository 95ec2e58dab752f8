"""The two job-board topics: reading them and parsing their JSON messages.

A feed row is one message: ``topic, partition, offset, msg_time, value`` where
``value`` is one posting as JSON text. On a cluster the topics come from Kafka
(``format="kafka"``); stored message logs with the same columns are read from
Parquet, as a bounded table or as a file stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DataType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

BOARD_A = "board_a"
BOARD_B = "board_b"

# Fixed field set of a board A posting, in the crawler's order.
BOARD_A_STRING_FIELDS = [
    "url", "job_title", "company_name", "company_url", "company_industry", "company_scale",
    "company_address", "job_description", "job_requirements", "job_benefits", "salary",
    "job_level", "job_type", "quantity", "deadline", "crawled_at", "job_location_detail",
    "province",
]
BOARD_A_ARRAY_FIELDS = ["tags_skill", "tags_role"]

# Fixed field set of a board B posting (the last three are enrichment output).
BOARD_B_STRING_FIELDS = [
    "url", "job_title", "company_name", "company_url", "company_industry", "company_size",
    "address", "job_description", "your_skills_experience", "work_model", "working_days",
    "time_posted_raw", "country", "normalized_level",
]
BOARD_B_ARRAY_FIELDS = ["employment_benefits", "required_skills", "normalized_skills"]
BOARD_B_DOUBLE_FIELDS = ["normalized_exp_years"]

BOARD_A_SCHEMA = StructType(
    [StructField(f, StringType()) for f in BOARD_A_STRING_FIELDS]
    + [StructField(f, ArrayType(StringType())) for f in BOARD_A_ARRAY_FIELDS])
BOARD_B_SCHEMA = StructType(
    [StructField(f, StringType()) for f in BOARD_B_STRING_FIELDS]
    + [StructField(f, ArrayType(StringType())) for f in BOARD_B_ARRAY_FIELDS]
    + [StructField(f, DoubleType()) for f in BOARD_B_DOUBLE_FIELDS])

FEED_SCHEMA = StructType([
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("msg_time", TimestampType()),
    StructField("value", StringType()),
])

COORDINATES = ["topic", "partition", "offset"]
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _before_mark(value: Column, mark: str, element: DataType) -> Column:
    """The array of a JSON value and ``mark``; of another size if the text isn't exactly one value."""
    return F.from_json(F.concat(F.lit("["), value, F.lit(f",{mark}]")), ArrayType(element), STRICT_JSON)


def _union_fields() -> list[tuple[str, object]]:
    seen: dict[str, object] = {}
    for schema in (BOARD_A_SCHEMA, BOARD_B_SCHEMA):
        for field in schema.fields:
            seen.setdefault(field.name, field.dataType)
    return list(seen.items())


PARSED_FIELDS = _union_fields()


def from_kafka(df: DataFrame) -> DataFrame:
    """Normalise a Kafka source frame to the feed columns."""
    return df.select(
        F.col("topic"), F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("long").alias("offset"),
        F.col("timestamp").alias("msg_time"),
        F.col("value").cast("string").alias("value"))


def read_feed(spark: SparkSession, path: str | None = None, *, fmt: str = "parquet",
              options: dict[str, str] | None = None) -> DataFrame:
    """Bounded read of both topics from earliest to latest.

    ``fmt="kafka"`` reads the broker (``options`` carry ``kafka.bootstrap.servers``
    and ``subscribe``); otherwise ``path`` is a stored message log.
    """
    if fmt == "kafka":
        reader = spark.read.format("kafka").option("startingOffsets", "earliest") \
            .option("endingOffsets", "latest")
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return from_kafka(reader.load())
    return spark.read.format(fmt).options(**(options or {})).load(path).select(*FEED_SCHEMA.names)


def read_feed_stream(spark: SparkSession, path: str | None = None, *, fmt: str = "parquet",
                     options: dict[str, str] | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Unbounded read of both topics from the earliest message."""
    if fmt == "kafka":
        reader = spark.readStream.format("kafka").option("startingOffsets", "earliest")
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return from_kafka(reader.load())
    return stream_files(spark, path, FEED_SCHEMA, fmt=fmt, options=options,
                        max_files_per_trigger=max_files_per_trigger).select(*FEED_SCHEMA.names)


def stream_files(spark: SparkSession, path: str, schema: StructType, *, fmt: str = "parquet",
                 options: dict[str, str] | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """File stream over a table folder; a single file is streamed from its folder with a file-name filter."""
    reader = spark.readStream.schema(schema).format(fmt).options(**(options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(place) and files.getFileStatus(place).isFile():
        return reader.option("pathGlobFilter", place.getName()).load(place.getParent().toString())
    return reader.load(path)


def parse_messages(feed: DataFrame) -> DataFrame:
    """Parse every message by the fixed field set of its topic.

    Keeps the message columns and adds one column per field of either board; a
    field the message's board lacks is null. Keys outside the field set are
    ignored, a wrong-typed array or number field gives null, a string field holding
    another JSON value gets that value's JSON text, and a value that is not a JSON
    object gives all fields null. Only the topic's own schema is parsed per row.
    """
    a = F.when(F.col("topic") == BOARD_A, _before_mark(F.col("value"), "{}", BOARD_A_SCHEMA))
    b = F.when(F.col("topic") == BOARD_B, _before_mark(F.col("value"), "{}", BOARD_B_SCHEMA))
    staged = feed.select("*", a.alias("_a"), b.alias("_b")).withColumns(
        {c: F.when(F.size(c) == 2, F.get(c, F.lit(0))) for c in ("_a", "_b")})
    a_names = set(BOARD_A_SCHEMA.names)
    b_names = set(BOARD_B_SCHEMA.names)
    cols: list[Column] = []
    for name, _ in PARSED_FIELDS:
        if name in a_names and name in b_names:
            cols.append(F.coalesce(F.col(f"_a.{name}"), F.col(f"_b.{name}")).alias(name))
        elif name in a_names:
            cols.append(F.col(f"_a.{name}").alias(name))
        else:
            cols.append(F.col(f"_b.{name}").alias(name))
    return staged.select(*feed.columns, *cols)


PARSED_COLUMNS = [
    "topic", "partition", "offset", "url", "job_title", "company_name", "company_scale",
    "company_size", "province", "address", "job_level", "normalized_level",
    "normalized_exp_years", "tags_skill", "required_skills", "normalized_skills",
    "employment_benefits", "job_benefits", "salary",
]


def reject_reason(value: Column | None = None, url: Column | None = None) -> Column:
    """Why a parsed message cannot become a staging row, or null when it can.

    The JSON validity test runs only for messages whose url is missing.
    """
    value = F.col("value") if value is None else value
    url = F.col("url") if url is None else url
    return (F.when(url.isNotNull(), F.lit(None).cast("string"))
            .when(value.isNull(), F.lit("null_value"))
            .when(F.coalesce(F.size(_before_mark(value, "0", StringType())), F.lit(0)) != 2, F.lit("not_json"))
            .when(~value.rlike(r"^[ \t\r\n]*\{"), F.lit("not_object"))
            .otherwise(F.lit("missing_url")))


def split_rejects(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept messages, rejected messages with a reason); together exactly the input."""
    kept = parsed.where(F.col("url").isNotNull())
    rejected = parsed.where(F.col("url").isNull()).select(
        "topic", "partition", "offset", "msg_time", "value",
        reject_reason().alias("reason"))
    return kept, rejected
