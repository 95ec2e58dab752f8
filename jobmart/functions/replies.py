"""JSON inside other text, as language models reply."""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _refuse(constant: str) -> None:
    raise ValueError(constant)


def first_object(text: str | None) -> str | None:
    """The text of the first complete, valid JSON object in ``text``; braces inside its strings don't end it."""
    decoder = json.JSONDecoder(parse_constant=_refuse)
    at = (text or "").find("{")
    while at >= 0:
        try:
            return text[at:decoder.raw_decode(text, at)[1]]
        except (ValueError, RecursionError):
            at = text.find("{", at + 1)
    return None


@F.pandas_udf(StringType())
def first_json_object(texts: pd.Series) -> pd.Series:
    """The first JSON object in each text, else null."""
    return texts.map(first_object)
