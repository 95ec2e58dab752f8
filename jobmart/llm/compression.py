"""Shared parts of the classifiers that compare compressed sizes under two dictionaries."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import limit_batches

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows_per_class: int) -> pd.DataFrame:
    """(text, label, weight) of at most ``rows_per_class`` documents of either label.

    The rows are those of smallest hash, so the sample is the same in every run. Weights
    restore the classes' shares among all labelled rows. Null labels and texts don't count.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
    known = known.groupBy("doc_id").agg(F.max(label).alias("label"))
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    picked = [known.where(F.col("label") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class) for c in (0, 1)]
    picked = F.broadcast(picked[0].unionByName(picked[1]))  # at most 2 * rows_per_class rows
    rows = documents.where(F.col("text").isNotNull()).select("doc_id", "text").join(picked, "doc_id")
    sample = rows.toPandas().sort_values("doc_id", key=lambda s: pd.util.hash_array(s.to_numpy()), ignore_index=True)
    weight = {c: n / min(n, rows_per_class) for c, n in counts.items()}
    return sample[["text", "label"]].assign(weight=sample["label"].map(weight).astype(float))


@dataclass(frozen=True)
class Logistic:
    """Calibration of sizes to a score between 0 and 1."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray  # the last is the constant

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-3, steps: int = 30) -> Logistic:
        mean, scale = x.mean(axis=0), np.maximum(x.std(axis=0), 1e-9)
        x = np.c_[(x - mean) / scale, np.ones(len(x))]
        w = np.zeros(x.shape[1])
        for _ in range(steps):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            slope = x.T @ (weight * (y - p)) - ridge * weight.sum() * w
            bend = (x * (weight * p * (1 - p))[:, None]).T @ x + ridge * weight.sum() * np.eye(len(w))
            w = w + np.linalg.solve(bend, slope)
        return cls(mean, scale, w)

    def score(self, x: np.ndarray) -> np.ndarray:
        z = np.c_[(x - self.mean) / self.scale, np.ones(len(x))] @ self.weights
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def sizer(dictionary: bytes, **settings) -> zstandard.ZstdCompressor:
    """Compressor with a dictionary and no header bytes that say nothing about the text."""
    kind = zstandard.DICT_TYPE_AUTO if dictionary[:4] == b"\x37\xa4\x30\xec" else zstandard.DICT_TYPE_RAWCONTENT
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=kind)
    common = dict(write_content_size=False, write_checksum=False, write_dict_id=False,
                  format=zstandard.FORMAT_ZSTD1_MAGICLESS)
    if "level" in settings:
        params = zstandard.ZstdCompressionParameters.from_level(settings.pop("level"), **settings, **common)
    else:
        params = zstandard.ZstdCompressionParameters(**settings, **common)
    content.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=content, compression_params=params)


def score_column(model, text: Column) -> Column:
    """Score of each text; ``model`` has ``measurer()``, made once per task, and ``calibration``."""
    limit_batches(SparkSession.active())

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        measure = model.measurer()
        for texts in batches:
            sizes = np.array([measure(t) for t in texts], dtype=float)
            yield pd.Series(model.calibration.score(sizes) if len(texts) else [], dtype=float)

    return score(F.coalesce(text, F.lit("")))


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document belongs to the part that no label is learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))
