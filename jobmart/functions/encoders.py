"""Text encoders: text column -> fixed-width ``array<float>`` vector column.

``HashingEncoder`` is the built-in default and runs in the JVM as Spark ML
feature transformers: lower-cased word tokens (``RegexTokenizer``) are hashed
into ``dim`` buckets (``HashingTF``, stateless, so queries and documents share one
space without fitting) and the count vector is L2-normalised (``Normalizer``), so
cosine similarity reflects shared words. ``PandasEncoder`` plugs any batch model
(for example an ONNX sentence encoder) in through an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import sys
import uuid
from dataclasses import dataclass
from typing import Callable, Protocol

import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.feature import HashingTF, Normalizer, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN_SPLIT = r"[^\p{L}\p{N}#+]+"

# Pandas UDF bodies run in Python workers; ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class TextEncoder(Protocol):
    dim: int

    def encode(self, df: DataFrame, text_col: str, out_col: str = "embedding") -> DataFrame: ...


@dataclass(frozen=True)
class HashingEncoder:
    dim: int = 256

    def encode(self, df: DataFrame, text_col: str, out_col: str = "embedding") -> DataFrame:
        tag = uuid.uuid4().hex[:8]
        text, tok, tf, nrm = (f"_{n}_{tag}" for n in ("text", "tok", "tf", "nrm"))
        staged = df.withColumn(text, F.coalesce(F.col(text_col), F.lit("")))
        staged = RegexTokenizer(inputCol=text, outputCol=tok, pattern=TOKEN_SPLIT, gaps=True,
                                toLowercase=True).transform(staged)
        staged = HashingTF(inputCol=tok, outputCol=tf, numFeatures=self.dim).transform(staged)
        staged = Normalizer(inputCol=tf, outputCol=nrm, p=2.0).transform(staged)
        return staged.withColumn(out_col, vector_to_array(F.col(nrm), "float32")).drop(text, tok, tf, nrm)


@dataclass(frozen=True)
class PandasEncoder:
    """Wrap ``fn(list[str]) -> list[list[float]]`` (a batch model call)."""

    fn: Callable[[list[str]], list[list[float]]]
    dim: int

    def encode(self, df: DataFrame, text_col: str, out_col: str = "embedding") -> DataFrame:
        fn = self.fn

        @F.pandas_udf("array<float>")
        def run(texts: pd.Series) -> pd.Series:
            return pd.Series(fn(texts.fillna("").tolist()))
        return df.withColumn(out_col, run(F.col(text_col)))
