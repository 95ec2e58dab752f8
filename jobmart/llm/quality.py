"""Text quality by compression: good text is shorter under a dictionary of good text.

Dictionaries are trained on pieces of documents labelled good and bad. Every piece of a
text is compressed under both; the difference of the sizes, divided by the length, is
calibrated to a score together with its extreme over the pieces and the compression ratio,
which tells repeated text.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .compression import Logistic, held_out, labelled_sample, score_column, sizer

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PIECE_BYTES = 512
DICTIONARY_BYTES = 32_768
THRESHOLD = 0.3


def pieces(text: str) -> list[bytes]:
    data = text.encode("utf-8", "replace")
    return [data[i:i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)] or [b""]


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    calibration: Logistic

    def measurer(self):
        return measurer(self.good, self.bad)


def measurer(good: bytes, bad: bytes):
    """Function from a text to its normalised size differences and compression ratio."""
    as_good, as_bad = sizer(good, level=3), sizer(bad, level=3)

    def measure(text: str) -> tuple[float, float, float]:
        parts = pieces(text)
        length = np.array([len(p) + 20 for p in parts])
        g = np.array([len(as_good.compress(p)) for p in parts])
        b = np.array([len(as_bad.compress(p)) for p in parts])
        return (b - g).sum() / length.sum(), ((b - g) / length).min(), g.sum() / length.sum()

    return measure


def _dictionary(texts: list[str]) -> bytes:
    parts = [p for t in texts for p in pieces(t)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, parts).as_bytes()
    except zstandard.ZstdError:  # too few pieces to train on: their text itself serves
        return b" " * 8 + b"".join(parts)[-DICTIONARY_BYTES:]


def train_quality(documents: DataFrame, labels: DataFrame, rows_per_class: int = 2_000) -> QualityModel:
    """Learn from at most ``rows_per_class`` documents of either label (``quality`` 0 or 1).

    Two thirds of them make the dictionaries and the rest the calibration. Without
    documents of both labels in either part every text gets the score 1.
    """
    sample = labelled_sample(documents, labels, "quality", rows_per_class)
    fitted = np.arange(len(sample)) % 3 == 2
    y = sample["label"].to_numpy(dtype=float)
    if len(set(y[fitted])) < 2 or len(set(y[~fitted])) < 2:
        return QualityModel(b" " * 8, b" " * 8, Logistic(np.zeros(3), np.ones(3), np.array([0.0, 0.0, 0.0, 30.0])))
    good, bad = (_dictionary(list(sample["text"][~fitted & (y == k)])) for k in (1, 0))
    measure = measurer(good, bad)
    sizes = np.array([measure(t) for t in sample["text"][fitted]])
    return QualityModel(good, bad, Logistic.fit(sizes, y[fitted], sample["weight"].to_numpy()[fitted]))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``documents`` with ``score``, higher for better texts. Whole texts count; null is empty.

    Rows are scored one by one, so repeated rows get equal scores and no rows give none.
    """
    return documents.withColumn("score", score_column(model, F.col("text")))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every stored document; a fifth of the labels is held out."""
    documents = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    out = held_out(F.col("doc_id"), 5, 0)
    labels = read_table(spark, base_dir, "labels", ["doc_id", "quality"]).where(~out)
    scored = score_quality(documents, train_quality(documents, labels))
    return scored.select("doc_id", out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
