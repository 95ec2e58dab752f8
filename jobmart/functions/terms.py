"""Find the spellings of a dictionary in texts, all in one pass."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MOST_TERMS = 200_000


def spelling(text: str) -> str:
    """How spellings are compared: composed Unicode, lower case, single spaces."""
    return " ".join(unicodedata.normalize("NFC", text).lower().split())


class TermFinder:
    """An automaton over all spellings; a text is read once, however many there are."""

    def __init__(self, names: dict[str, tuple[str, str]]):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for term, (kind, name) in names.items():
            self.automaton.add_word(term, (len(term), kind, name))
        if names:
            self.automaton.make_automaton()

    def find(self, text: str) -> list[tuple[str, str]]:
        """(kind, name) of each place, from left to right. Of spellings that overlap the first counts,
        and of those with one start the longest; a spelling inside a longer word is none."""
        if not len(self.automaton):
            return []
        text = spelling(text)
        places = []
        for last, (length, kind, name) in self.automaton.iter(text):
            start = last - length + 1
            before, after = text[start - 1:start], text[last + 1:last + 2]
            if not (before.isalnum() and text[start].isalnum() or after.isalnum() and text[last].isalnum()):
                places.append((start, -length, kind, name))
        found, end = [], 0
        for start, length, kind, name in sorted(places):
            if start >= end:
                found.append((kind, name))
                end = start - length
        return found


def term_columns(terms: DataFrame, kinds: list[str]) -> Callable[[Column], Column]:
    """A function from a text column to a struct with the names found of each kind, repeats included.

    ``terms`` (term_id, kind, term, name) is reference data that every task holds; more than
    MOST_TERMS entries are refused. Of several entries for a spelling the first entered counts.
    """
    rows = terms.where(F.col("kind").isin(kinds)).select("term_id", "kind", "term", "name").limit(MOST_TERMS + 1).collect()
    if len(rows) > MOST_TERMS:
        raise ValueError(f"a dictionary may hold {MOST_TERMS} terms at most")
    names: dict[str, tuple[str, str]] = {}
    for row in sorted(rows, key=lambda r: r["term_id"]):
        if key := spelling(row["term"]):
            names.setdefault(key, (row["kind"], row["name"]))
    finder: list[TermFinder] = []

    @F.pandas_udf(", ".join(f"{k} array<string>" for k in kinds))
    def find(texts: pd.Series) -> pd.DataFrame:
        if not finder:
            finder.append(TermFinder(names))
        found = [finder[0].find(t or "") for t in texts]
        return pd.DataFrame({k: [[name for kind, name in row if kind == k] for row in found] for k in kinds})

    return find
