"""Find licence texts inside documents, with DataFrame functions only.

A template is a licence sentence with a key phrase that must stand in it. The index
holds, for each template, its rarest words and their places in the template. Rarity is
counted over the scanned documents themselves. A document's rare licence words are
looked up, each gives the place where the template would have to start, and at that
place the key phrase is verified and the share of matching rare words is the score.
Everything after the frequency count happens inside a row: no shuffle, no skew.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

# Words are runs of a-z, 0-9 and characters beyond ASCII; this is what stands between them.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """``phrase`` starts at word ``at`` of ``text``; base templates are plain phrases."""

    label: str
    text: str
    phrase: str
    base: bool = False

    @property
    def words(self) -> list[str]:
        return self.text.split()

    @property
    def at(self) -> int:
        n = len(self.phrase.split())
        return next(i for i in range(len(self.words)) if self.words[i:i + n] == self.phrase.split())


TEMPLATES = (
    Template("mit", "mit license", "mit license", base=True),
    Template("apache", "apache license", "apache license", base=True),
    Template("gpl", "general public license", "general public license", base=True),
    Template("cc", "licensed under cc by", "under cc by"),
    Template("cc", "licensed under a creative commons attribution license", "creative commons attribution"),
    Template("mit", "permission is hereby granted free of charge", "permission is hereby granted"),
    Template("bsd", "redistribution and use in source and binary forms", "redistribution and use"),
    Template("mpl", "subject to the terms of the mozilla public license", "mozilla public license"),
    Template("mit", "the above copyright notice and this permission notice shall be included in all copies", "this permission notice shall be included"),
    Template("apache", "you may not use this file except in compliance with the license", "this file except in compliance"),
    Template("gpl", "this program is free software you can redistribute it and or modify it", "free software you can redistribute it"),
    Template("lgpl", "under the terms of the gnu lesser general public license", "lesser general public license"),
    Template("agpl", "under the terms of the gnu affero general public license", "affero general public license"),
    Template("bsd", "neither the name of the copyright holder nor the names of its contributors", "nor the names of its contributors"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose", "and or distribute this software for any purpose"),
    Template("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    Template("zlib", "altered source versions must be plainly marked as such", "altered source versions must be plainly marked"),
    Template("boost", "distributed under the boost software license version 1 0", "boost software license"),
    Template("epl", "made available under the terms of the eclipse public license", "eclipse public license"),
    Template("cc0", "dedicated to the public domain under creative commons cc0 1 0 universal", "cc0 1 0 universal"),
)


def split_words(text: Column) -> Column:
    """Words of a text in lower case; null has none."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS), "")


def word_rarity(text: DataFrame, templates) -> dict[str, float]:
    """Inverse document frequency of every template word, over all rows of the one column ``text``.

    A document counts for a word if the word stands in it as a whole. At most one count per
    template word leaves the executors; the empty word counts all documents.
    """
    vocabulary = sorted({w for t in templates for w in t.words})
    known = F.array_intersect(split_words(F.col(text.columns[0])), F.array(*map(F.lit, vocabulary)))
    counts = text.select(F.explode(F.array_append(known, "")).alias("word")).groupBy("word").count()
    found = {r["word"]: r["count"] for r in counts.collect()}
    return {w: math.log((found.get("", 0) + 1) / (found.get(w, 0) + 1)) + 1e-2 for w in vocabulary}


def _rare_places(template: Template, rarity: dict[str, float], most: int) -> list[tuple[str, int]]:
    """(word, place in the template): the key phrase's rarest word first, then the rarest of all."""
    places = sorted(enumerate(template.words), key=lambda p: (-rarity[p[1]], p[0]))
    n = len(template.phrase.split())
    key = next(p for p in places if template.at <= p[0] < template.at + n)
    return [(w, i) for i, w in [key, *(p for p in places if p != key)][:most]]


def _starts(template: Template, places: list[tuple[str, int]]) -> Column:
    """Word places at which the template starts and its key phrase stands in full."""
    anchor, offset = places[0]
    phrase = template.phrase.split()

    def verified(i: Column) -> Column:
        first = i - F.lit(offset - template.at)
        stands = F.slice("words", F.greatest(first, F.lit(0)) + 1, len(phrase)) == F.array(*map(F.lit, phrase))
        return (F.get("words", i) == anchor) & (first >= 0) & stands

    return F.transform(F.filter("spots", verified), lambda i: i - F.lit(offset))


def _share(starts: str, places: list[tuple[str, int]], rarity: dict[str, float]) -> Column:
    """Largest rarity-weighted share of the rare words in place at one of the starts; 0 without a start."""
    total = sum(rarity[w] for w, _ in places)

    def at(start: Column) -> Column:
        hits = [F.when((start + i >= 0) & (F.get("words", start + F.lit(i)) == w), F.lit(rarity[w] / total))
                .otherwise(0.0) for w, i in places]
        return sum(hits, F.lit(0.0))

    return F.coalesce(F.array_max(F.transform(starts, at)), F.lit(0.0))


def scan_licenses(documents: DataFrame, templates=TEMPLATES, rare_words: int = 4) -> DataFrame:
    """(doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score) per row.

    ``n_base`` counts the places of base phrases, ``first_word`` and ``last_word`` are the
    smallest and largest of their starts (words count from 0; null without a place).
    ``score`` is the largest rarity-weighted share of a template's rare words that stand in
    place, 0 without a match. A null or empty text has no words and no labels. Repeated rows
    give repeated results; an empty table gives an empty one.
    """
    words = documents.select("doc_id", split_words(F.col("text")).alias("words"))
    rarity = word_rarity(documents.select("text"), templates)
    index = [_rare_places(t, rarity, rare_words) for t in templates]
    anchors = sorted({places[0][0] for places in index})
    spots = F.filter(F.transform("words", lambda w, i: F.when(w.isin(*anchors), i)), lambda i: i.isNotNull())
    rows = words.select("doc_id", "words", spots.alias("spots"))

    found = [_starts(t, places).alias(f"t{k}") for k, (t, places) in enumerate(zip(templates, index))]
    rows = rows.select("doc_id", "words", *found)

    def label_text(which):
        named = [F.when(F.size(f"t{k}") > 0, F.lit(templates[k].label)) for k in which]
        return F.array_join(F.array_sort(F.array_distinct(F.array_compact(F.array(*named)))), ",")

    base = [k for k, t in enumerate(templates) if t.base]
    places = F.concat(*[F.col(f"t{k}") for k in base])
    return rows.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), F.size(places).cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"), F.array_max(places).cast("long").alias("last_word"),
        label_text(base).alias("base_labels"), label_text(range(len(templates))).alias("labels"),
        F.least(F.greatest(*[_share(f"t{k}", places, rarity) for k, places in enumerate(index)]), F.lit(1.0)).alias("score"))


def scan_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence places and labels of every stored document."""
    return scan_licenses(read_table(spark, base_dir, "documents", ["doc_id", "text"]))
