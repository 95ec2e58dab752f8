"""Free-text search over stored postings by shared words, rarer words counting more.

Questions and documents meet in blocks, as in vector search: a task holds the word lists of
one block of documents and returns each question's best there, never all pairs. Rare words are
looked up first; common ones only where they can still change the result, which stays exact.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.words import distinct_words
from ..operators.skills import TRIM
from ..session import stored
from ..sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

NOTHING_FOUND = "Không tìm thấy JD phù hợp."
SHOWN = ["title", "company", "location", "platform", "skills", "skills_count", "url"]


# Scores are rounded to this many decimals; what could still tie after rounding is kept.
DECIMALS = 6
SLACK = 2 * 10.0 ** -DECIMALS
# Share of a question's squared length that its commonest words may hold to be looked up last.
COMMON_SHARE = 0.1


def _spans(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the spans that start at ``first``, one span after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + sizes, sizes)


class _Block:
    """Documents of one block, the shortest first, with the words of each and the holders of each word."""

    def __init__(self, documents: pd.DataFrame):
        documents = documents.sort_values(["length", "id"])
        self.ids, self.length = documents["id"].to_numpy(dtype=object), documents["length"].to_numpy()
        self.by_id = np.argsort(np.argsort(self.ids))
        self.sizes = documents["words"].map(len).to_numpy()
        self.first = np.cumsum(self.sizes) - self.sizes
        self.known, self.words = np.unique(np.concatenate(documents["words"].to_numpy()), return_inverse=True)
        self.pairs = np.sort(self.words * len(self.ids) + np.repeat(np.arange(len(self.ids)), self.sizes))
        self.holders = self.pairs % len(self.ids)
        self.start = np.searchsorted(self.pairs, np.arange(len(self.known) + 1) * len(self.ids))
        self.asked = np.zeros(len(self.known))

    def _shared(self, words: np.ndarray, ends: np.ndarray, squares: np.ndarray) -> np.ndarray:
        """Squared weights that each document shares, by the holders of each word up to ``ends``."""
        first = self.start[words]
        holders = [self.holders[a:b] for a, b in zip(first.tolist(), ends.tolist())]
        return np.bincount(np.concatenate([self.holders[:0], *holders]), np.repeat(squares, ends - first), len(self.ids))

    def best(self, words: np.ndarray, squares: np.ndarray, length: float, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and scores of the k best documents for words from the rarest on.

        The holders of the rarer words come first and give a score that k documents reach. The
        common words left over have few squared weights to share, so by themselves they reach it in
        short documents only, and are looked up there. What may reach it is then scored in full.
        """
        at = np.minimum(np.searchsorted(self.known, words), len(self.known) - 1)
        here = self.known[at] == words
        at, squares = at[here], squares[here]
        rest = squares.sum() - np.cumsum(squares)
        rare = min(np.searchsorted(-rest, -COMMON_SHARE * length ** 2) + 1, len(at))
        shared = self._shared(at[:rare], self.start[at[:rare] + 1], squares[:rare])
        found = np.flatnonzero(shared > 0)
        least = shared[found] / self.length[found]
        reached = max(0.0, np.partition(least, len(least) - k)[len(least) - k] - SLACK * length) if len(least) >= k else 0.0
        left = squares[rare:].sum()
        if left and left >= reached ** 2:  # a document's length is at least the root of what it shares
            short = np.searchsorted(self.length, left / reached, side="right") if reached else len(self.ids)
            shared += self._shared(at[rare:], np.searchsorted(self.pairs, at[rare:] * len(self.ids) + short), squares[rare:])
            found = np.flatnonzero(shared > 0)
        found = found[shared[found] + left >= reached * self.length[found]]

        self.asked[at] = squares
        sizes = self.sizes[found]
        shared = np.bincount(np.repeat(np.arange(len(found)), sizes), self.asked[self.words[_spans(self.first[found], sizes)]], len(found))
        self.asked[at] = 0
        score = np.round(shared / (self.length[found] * length), DECIMALS)
        best = np.lexsort((self.by_id[found], -score))[:k]
        best = best[score[best] > 0]
        return found[best], score[best]


def _best_in_block(k: int):
    def search(questions: pd.DataFrame, documents: pd.DataFrame) -> pd.DataFrame:
        if questions.empty or documents.empty:
            return pd.DataFrame({"question_id": [], "doc_id": pd.Series([], dtype=object), "score": []})
        block = _Block(documents)
        found = [block.best(w, s, n, k) for w, s, n in zip(questions["words"], questions["squares"], questions["length"])]
        return pd.DataFrame({"question_id": np.repeat(questions["id"].to_numpy(), [len(rows) for rows, _ in found]),
                             "doc_id": pd.Series(block.ids[np.concatenate([rows for rows, _ in found])], dtype=object),
                             "score": np.concatenate([score for _, score in found])})

    return search


def _hashed_words(text: str) -> Column:
    return F.transform(distinct_words(text), lambda word: F.xxhash64(word)).alias("words")


def search_texts(questions: DataFrame, documents: DataFrame, k: int = 3, block_rows: int = 25_000,
                 question_rows: int = 50_000) -> DataFrame:
    """(question_id, rank, doc_id, score) of the k best documents (doc_id, content) per question.

    A word in n of N documents weighs ln(N/n), so one that all hold counts nothing. The score
    is the cosine of the two weighted word sets, rounded to six decimals; ties go to the
    smaller doc_id. Questions that share no weighted word with any document have no rows.
    """
    words = stored(documents.select(F.col("doc_id").alias("id"), _hashed_words("content")), "document-words")
    total, asked = words.count(), questions.count()
    weights = words.select(F.explode("words").alias("word")).groupBy("word").agg(
        F.pow(F.log(total / F.count(F.lit(1))), 2).alias("square")).where("square > 0")
    d_blocks, q_blocks = max(1, math.ceil(total / block_rows)), max(1, math.ceil(asked / question_rows))

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """One row per text with its weighted words, the rarest first, for each block of the other side."""
        weighed = rows.select("id", F.explode("words").alias("word")).join(weights, "word").groupBy("id").agg(
            F.sort_array(F.collect_list(F.struct("square", "word")), asc=False).alias("w"), F.sqrt(F.sum("square")).alias("length"))
        return weighed.select("id", "length", F.col("w.word").alias("words"), F.col("w.square").alias("squares"),
                              F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias(own),
                              F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    q = dealt(questions.select(F.col("question_id").alias("id"), _hashed_words("question")),
              "qb", q_blocks, "db", d_blocks)
    d = dealt(words, "db", d_blocks, "qb", q_blocks).drop("squares")
    found = q.groupBy("qb", "db").cogroup(d.groupBy("qb", "db")).applyInPandas(
        _best_in_block(k), "question_id long, doc_id string, score double")
    best = Window.partitionBy("question_id").orderBy(F.col("score").desc(), "doc_id")
    return found.withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= k).select(
        "question_id", "rank", "doc_id", "score")


def render_result(score: Column) -> Column:
    """A posting's text, followed by its metadata and score."""
    lines = [F.concat(F.lit(f"[{c.upper().replace('_', ' ')}]: "), F.col(c).cast("string")) for c in SHOWN]
    lines.append(F.concat(F.lit("[SCORE]: "), score.cast("decimal(10,4)").cast("string")))
    return F.concat_ws("\n", F.regexp_replace("content", TRIM, ""), F.lit(""), *lines)


def search_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three best postings per stored question, rendered; one row says so if there are none."""
    questions = read_table(spark, base_dir, "retrieval_runs", ["question_id", "question"])
    postings = read_table(spark, base_dir, "job_vectors", ["doc_id", "content", *SHOWN])
    found = search_texts(questions, postings).join(postings, "doc_id").select(
        "question_id", "rank", "doc_id", "score", render_result(F.col("score")).alias("rendered"))
    return questions.select("question_id").join(found, "question_id", "left").select(
        "question_id", F.coalesce("rank", F.lit(0)).alias("rank"), "doc_id", "score",
        F.coalesce("rendered", F.lit(NOTHING_FOUND)).alias("rendered"))
