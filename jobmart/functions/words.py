"""Words and spellings in composed Unicode form, which Spark has no function for."""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORD = re.compile(r"[^\W_]+")


@F.pandas_udf(StringType())
def composed(texts: pd.Series) -> pd.Series:
    """Composed form of each text; null stays null."""
    return texts.map(lambda t: None if t is None else unicodedata.normalize("NFC", t))


@F.pandas_udf(ArrayType(StringType()))
def all_composed(lists: pd.Series) -> pd.Series:
    """Composed form of each text in each list; nulls stay null."""
    return lists.map(lambda ts: None if ts is None else [None if t is None else unicodedata.normalize("NFC", t) for t in ts])


@F.pandas_udf(ArrayType(StringType()))
def distinct_words(texts: pd.Series) -> pd.Series:
    """Distinct runs of letters and digits in lower case; null has none."""
    return texts.map(lambda t: sorted(set(WORD.findall(unicodedata.normalize("NFC", t or "").lower()))))
