"""Toxic text by compression distance.

Two dictionaries are built from labelled documents: words that mark toxic ones and words
that mark ordinary ones. A text becomes a stream of 16-byte codes, one for each whole word,
cut into windows. A code without a match costs its full length, so a window is shorter under
the toxic dictionary exactly if it holds toxic words, and words that only begin like them
don't count. The differences of all windows are calibrated to a score.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .compression import Logistic, held_out, labelled_sample, score_column, sizer
from .near_copies import run_hashes

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WINDOW_WORDS = 32
THRESHOLD = 0.7
# Letters, digits and bytes of characters beyond ASCII make up words.
_IN_WORD = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])


def word_codes(text: str) -> np.ndarray:
    """A 64-bit code for every whole word, upper and lower case alike."""
    data = np.frombuffer(text.lower().encode("utf-8", "replace") + b" ", np.uint8)
    return run_hashes(data, _IN_WORD[data])


def _wide(codes: np.ndarray) -> bytes:
    second = (codes ^ (codes >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    return np.stack([codes, second], axis=1).tobytes()


def marking_words(own: list[np.ndarray], other: list[np.ndarray], least_ratio: float = 4.0) -> np.ndarray:
    """Words far more frequent in ``own`` than in ``other`` documents, the surest last.

    The ratio of document shares must reach ``least_ratio`` after moving both counts by two
    standard errors against the word.
    """
    def counts(documents):
        return np.unique(np.concatenate([np.unique(c) for c in documents] or [np.zeros(0, np.uint64)]), return_counts=True)

    words, n = counts(own)
    others, m = counts(other)
    if not len(words):
        return words
    at = np.minimum(np.searchsorted(others, words), max(len(others) - 1, 0))
    met = np.where(others[at] == words, m[at], 0) if len(others) else np.zeros(len(words))
    low, high = (n - 1.3 * np.sqrt(n)) / len(own), (met + 1.3 * np.sqrt(met) + 1) / (len(other) + 1)
    ratio = low / high
    order = np.argsort(ratio, kind="stable")
    return words[order[ratio[order] >= least_ratio]]


@dataclass(frozen=True)
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    calibration: Logistic

    def measurer(self):
        return measurer(self.toxic, self.ordinary)


def measurer(toxic: bytes, ordinary: bytes):
    """Function from a text to the largest, summed (as a logarithm) and mean difference of its windows in bytes."""
    width = WINDOW_WORDS * 16
    # The compressor must reach back over the longer dictionary from the end of a window.
    reach = max(13, (max(len(toxic), len(ordinary)) + width).bit_length())
    settings = dict(strategy=zstandard.STRATEGY_FAST, min_match=7, window_log=reach, hash_log=reach, chain_log=8,
                    search_log=1, target_length=1)
    as_toxic, as_ordinary = sizer(toxic, **settings), sizer(ordinary, **settings)

    def measure(text: str) -> tuple[float, float, float]:
        stream = _wide(word_codes(text))
        windows = [stream[i:i + width] for i in range(0, len(stream), width)] or [b""]
        gains = [len(as_ordinary.compress(w)) - len(as_toxic.compress(w)) for w in windows]
        return max(gains), math.log1p(max(sum(gains), 0)), sum(gains) / len(gains)

    return measure


def train_toxicity(documents: DataFrame, labels: DataFrame, rows_per_class: int = 4_000) -> ToxicityModel:
    """Learn from at most ``rows_per_class`` documents of either label (``toxic`` 0 or 1).

    Without documents of both labels every text gets the score 0.
    """
    sample = labelled_sample(documents, labels, "toxic", rows_per_class)
    y = sample["label"].to_numpy(dtype=float)
    if len(set(y)) < 2:
        return ToxicityModel(bytes(16), bytes(16), Logistic(np.zeros(3), np.ones(3), np.array([0.0, 0.0, 0.0, -30.0])))
    codes = [word_codes(t) for t in sample["text"]]
    toxic, ordinary = ([c for c, label in zip(codes, y) if label == k] for k in (1, 0))
    filler = np.zeros(1, np.uint64)
    dictionaries = [_wide(np.r_[filler, marking_words(a, b)]) for a, b in ((toxic, ordinary), (ordinary, toxic))]
    measure = measurer(*dictionaries)
    sizes = np.array([measure(t) for t in sample["text"]], dtype=float)
    return ToxicityModel(*dictionaries, Logistic.fit(sizes, y, sample["weight"].to_numpy()))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``documents`` with ``score``, higher for likelier toxic texts. Whole texts count; null is empty.

    Rows are scored one by one, so repeated rows get equal scores and no rows give none.
    """
    return documents.withColumn("score", score_column(model, F.col("text")))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every stored document; a third of the labels is held out."""
    documents = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    out = held_out(F.col("doc_id"), 3, 1)
    labels = read_table(spark, base_dir, "labels", ["doc_id", "toxic"]).where(~out)
    scored = score_toxicity(documents, train_toxicity(documents, labels))
    return scored.select("doc_id", out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
