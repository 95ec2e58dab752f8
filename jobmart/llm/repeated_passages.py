"""Cut passages that an earlier document already holds, found in a compacted de Bruijn graph of words.

A window of WINDOW consecutive words is an edge of the graph, which leads from the window's first
words to its last ones. To list every edge of a corpus would take several times its size, so:

1. Every window picks an anchor, the run of ANCHOR words in it with the least hash. Neighbouring
   windows mostly pick the same one, and form a path of up to WINDOW - ANCHOR + 1 edges. Equal
   windows pick equal anchors in all documents.
2. Paths are joined by their whole word sequence. Where all documents with an anchor continue
   alike, no path branches, and one row with its smallest document stands for all of its edges.
3. Only where paths with one anchor differ (at the ends of a copied passage or around a changed
   word) are their edges compared one by one, once per different path, read at the place where
   its smallest document holds it.
4. The places of repeated edges are brought back to all documents with the path, and the words
   that they cover are cut.

Sequences are compared by 128-bit hashes.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stored
from ..sources.tables import read_table
from .near_copies import mix, run_hashes
from .selective_joins import attach, marked

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WINDOW = 50
ANCHOR = 16
BLOCK_BYTES = 1 << 22
BLOCK_WORDS = 1 << 16
ROW = ["doc_id", "text_hash"]
PATH = ["path_a", "path_b"]
_SPACE = re.compile(rb"[\t-\r ]")
_IN_WORD = np.array([not _SPACE.match(bytes([b])) for b in range(256)])
# Odd multipliers of the two sequence hashes.
_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of every word; words stand between ASCII white space."""
    data, at, found = text.encode("utf-8", "replace") + b" ", 0, []
    while at < len(data):
        space = _SPACE.search(data, min(at + BLOCK_BYTES, len(data) - 1))
        block = np.frombuffer(data[at:space.end()], np.uint8)
        found.append(run_hashes(block, _IN_WORD[block]))
        at = space.end()
    return np.concatenate(found)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(count - 1, base, np.uint64)])


class SequenceHash:
    """Hashes of many stretches of one word sequence, from sums over its beginnings."""

    def __init__(self, base: int, longest: int):
        self.powers = _powers(base, longest)
        self.inverse = _powers(pow(base, -1, 2 ** 64), longest)

    def read(self, words: np.ndarray) -> None:
        self.sums = np.r_[np.uint64(0), np.cumsum(words * self.powers[:len(words)])]

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix((self.sums[stop] - self.sums[start]) * self.inverse[start] + (stop - start).astype(np.uint64))


def _read_paths(window: int, anchor: int):
    """Paths of each text: start, number of windows, hash of the anchor and of all words."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = (SequenceHash(base, BLOCK_WORDS + window) for base in _BASES)
        for batch in batches:
            rows, parts = [], []
            for row, text in enumerate(batch["text"]):
                words = word_hashes(text.as_py())
                for at in range(0, len(words) - window + 1, BLOCK_WORDS):
                    block = words[at:at + BLOCK_WORDS + window - 1]
                    first.read(block)
                    second.read(block)
                    start = np.arange(len(block) - anchor + 1)
                    anchors = first.of(start, start + anchor)
                    choice = np.lib.stride_tricks.sliding_window_view(anchors, window - anchor + 1).argmin(axis=1)
                    choice += np.arange(len(choice))
                    ends = np.r_[np.flatnonzero(np.diff(choice)) + 1, len(choice)]
                    starts = np.r_[0, ends[:-1]]
                    rows.append(np.full(len(starts), row))
                    parts.append((at + starts, ends - starts, anchors[choice[starts]],
                                  first.of(starts, ends + window - 1), second.of(starts, ends + window - 1)))
            if parts:
                start, count, *hashes = map(np.concatenate, zip(*parts))
                owner = pa.array(np.concatenate(rows))
                yield pa.record_batch([batch["doc_id"].take(owner), batch["text_hash"].take(owner), pa.array(start),
                                       pa.array(count, pa.int32()), *[pa.array(h.view(np.int64)) for h in hashes]],
                                      names=[*ROW, "start", "windows", "anchor", *PATH])

    return read


def _read_windows(window: int):
    """The windows of the paths that ``asked`` names in each text, with their place in the path."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = [_powers(base, window) for base in _BASES]
        for batch in batches:
            for doc_id, text, asked in zip(batch["doc_id"], batch["text"], batch["asked"]):
                words, paths = word_hashes(text.as_py()), asked.values
                start, count = paths.field("start").to_numpy(), paths.field("windows").to_numpy()
                owner = np.repeat(np.arange(len(count)), count)
                place = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
                for at in range(0, len(owner), BLOCK_WORDS):
                    own, within = owner[at:at + BLOCK_WORDS], place[at:at + BLOCK_WORDS]
                    held = words[(start[own] + within)[:, None] + np.arange(window)]
                    taken = pa.array(own)
                    yield pa.record_batch([pa.array(np.full(len(own), doc_id.as_py())), *[paths.field(c).take(taken) for c in PATH],
                                           pa.array(within, pa.int32()), *[pa.array(mix(held @ p).view(np.int64)) for p in powers]],
                                          names=["doc_id", *PATH, "place", "window_a", "window_b"])

    return read


def repeated_windows(texts: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """(doc_id, text_hash, found): paths of each text with their repeated windows.

    ``found`` holds ``start`` and ``places``, whose bit i is set if a document of smaller doc_id also
    has the window that starts at word start + i. ``texts`` has the columns of ROW and text, no nulls.
    """
    paths = stored(texts.mapInArrow(_read_paths(window, anchor), "doc_id long, text_hash int, start long, windows int, "
                                    "anchor long, path_a long, path_b long"), "paths")
    known = stored(paths.groupBy("anchor", *PATH).agg(
        F.min(F.struct(*ROW, "start", "windows")).alias("source"), F.max("doc_id").alias("last"), F.count(F.lit(1)).alias("held")), "paths")
    anchors = known.groupBy("anchor").agg(F.min("source.doc_id").alias("low"), F.max("last").alias("high"), F.count(F.lit(1)).alias("ways"))

    branches = attach(known.select("anchor", "source", *PATH), anchors.where("ways > 1 and low < high"), ["anchor"], "ways")
    asked = stored(branches.groupBy("source.doc_id", "source.text_hash").agg(
        F.collect_list(F.struct("source.start", "source.windows", *PATH)).alias("asked")), "branches")
    sources = marked(texts, asked, ROW).where("maybe").drop("maybe").join(asked, ROW)
    windows = stored(sources.mapInArrow(_read_windows(window), "doc_id long, path_a long, path_b long, place int, "
                                        "window_a long, window_b long"), "windows")
    earliest = windows.groupBy("window_a", "window_b").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count(F.lit(1)).alias("times")).where("low < high")
    places = attach(windows, earliest, ["window_a", "window_b"], "times").where("doc_id > low").groupBy(*PATH).agg(
        F.bit_or(F.expr("shiftleft(1L, place)")).alias("places"))

    settled = known.join(places, PATH, "left").where("places is not null or last > source.doc_id").select(
        *PATH, "held", "places", F.col("source.doc_id").alias("low"))
    every = F.expr("shiftleft(1L, windows) - 1")
    found = attach(paths.drop("anchor"), stored(settled, "settled"), PATH, "held").withColumn(
        "places", F.when(F.col("doc_id") > F.col("low"), every).otherwise(F.col("places"))).where("places is not null")
    return found.groupBy(*ROW).agg(F.collect_list(F.struct("start", "places")).alias("found"))


def _cut(window: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, sizes, cuts = [], [], []
            for text, found in zip(batch["text"], batch["found"]):
                words = (text.as_py() or "").encode("utf-8", "replace").split()
                sizes.append(len(words))
                if found.is_valid:
                    start, places = (found.values.field(c).to_numpy() for c in ("start", "places"))
                    path, place = np.nonzero(places[:, None] >> np.arange(window) & 1)
                    edges = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, start[path] + place, 1)
                    np.add.at(edges, start[path] + place + window, -1)
                    words = [w for w, covered in zip(words, np.cumsum(edges).tolist()) if not covered]
                cuts.append(sizes[-1] - len(words))
                texts.append(b" ".join(words).decode())
            yield pa.record_batch([batch["doc_id"], pa.array(texts, pa.string()), pa.array(sizes, pa.int64()),
                                   pa.array(cuts, pa.int64())], names=["doc_id", "text", "n_words", "n_removed"])

    return read


def cut_repeats(documents: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """(doc_id, text, n_words, n_removed) per row, ``text`` being the words that stay, with one space between.

    A word goes if a run of ``window`` words around it also stands in a document with a smaller
    doc_id; runs are those of the whole input, so a passage stays in the first document that holds
    it, even if it repeats there. Rows that share a doc_id are no earlier documents of each other. A null doc_id is
    neither earlier nor later than others, so such a text stays whole. A null text is empty; an
    empty table gives an empty result. ``window`` may exceed ``anchor`` by 62 words at most.
    """
    if not 0 < anchor <= window <= anchor + 62:
        raise ValueError("window must be at least anchor and at most anchor + 62 words")
    texts = documents.select("doc_id", F.hash("text").alias("text_hash"), "text")
    found = stored(repeated_windows(texts.where("doc_id is not null and text is not null"), window, anchor), "repeats")
    rows = marked(texts, found, ROW)
    whole = rows.where("not maybe").withColumn("found", F.lit(None).cast(found.schema["found"].dataType))
    touched = rows.where("maybe").join(found, ROW, "left")
    return whole.unionByName(touched).select("doc_id", "text", "found").mapInArrow(
        _cut(window), "doc_id long, text string, n_words long, n_removed long")


def distinct_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stored documents without passages of 50 words that an earlier one holds."""
    kept = cut_repeats(read_table(spark, base_dir, "documents", ["doc_id", "text"]))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
