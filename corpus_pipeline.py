"""From raw documents to training sequences, stage by stage.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which is written to the
shared folder and read again as the next stage's docs. All but the last return the rows of
``docs`` that stay, with the columns as they came, whatever their names. Labels are read from the
tables in ``sf_dir``. Null texts count as empty, and an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.llm import quality, toxicity
from jobmart.llm.compression import score_column
from jobmart.llm.near_copies import near_copies_by_row, with_row_ids
from jobmart.llm.packing import pack_documents
from jobmart.llm.selective_joins import marked
from jobmart.session import new_run_dir, stored
from jobmart.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays under the threshold; all stay if no labels tell what is toxic."""
    model = toxicity.train_toxicity(docs, read_table(spark, sf_dir, "labels", ["doc_id", "toxic"]))
    return docs.where(score_column(model, F.col("text")) < toxicity.THRESHOLD)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score reaches the threshold; all stay if no labels tell good from bad."""
    model = quality.train_quality(docs, read_table(spark, sf_dir, "labels", ["doc_id", "quality"]))
    return docs.where(score_column(model, F.col("text")) >= quality.THRESHOLD)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies; rows are told apart even if they share a doc_id or have none.

    Null, empty and blank texts are nobody's copies and stay.
    """
    rows = with_row_ids(docs)
    copies = stored(near_copies_by_row(rows.select("row_id", "row.doc_id", "row.text")).where(~F.col("kept")).select("row_id"), "copies")
    # Rows that are surely no copies stay where they are.
    rows = marked(rows, copies, ["row_id"])
    kept = rows.where("maybe").join(copies, "row_id", "left_anti").unionByName(rows.where("not maybe"))
    return kept.select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's tokens in the training sequences."""
    return pack_documents(docs)


STAGES = [("toxicity", drop_toxic), ("quality", drop_poor), ("near copies", drop_copies), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents; returns the packing."""
    folder = new_run_dir(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
