"""Byte-pair encoding and decoding of whole texts.

A text is split into words by the vocabulary's pattern. Each distinct word is encoded once
while a task remembers it: it starts as single bytes, and the adjacent pair of lowest rank is
joined until no pair has a rank. Decoding looks ids up in a literal array and joins the
pieces with DataFrame functions. Nothing is shuffled.
"""

from __future__ import annotations

import base64
import os
import sys
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The published split pattern.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KNOWN_WORDS = 500_000
BATCH_TEXTS = 64
# Stands between pieces in a literal; pieces have a character per byte, so none holds it.
BREAK = "\u0100"


def load_ranks(rank_file: str) -> dict[bytes, int]:
    """Pieces of a rank file with their ranks, which are also their ids."""
    with open(rank_file, "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}


def encode_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one word; of pairs with equal rank the first is joined first."""
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    # A piece is known by its start; ``after`` and ``before`` name the neighbours' starts.
    after, before = list(range(1, size + 1)), list(range(-1, size))
    pairs = [(ranks[word[i:i + 2]], i, i + 1, i + 2) for i in range(size - 1) if word[i:i + 2] in ranks]
    heapify(pairs)
    while pairs:
        _, start, middle, end = heappop(pairs)
        if after[start] != middle or after[middle] != end:
            continue  # one of the two has been joined to another piece since
        after[start], after[middle], before[end] = end, -1, start
        around = [(before[start], start, end)] if start else []
        if end < size:
            around.append((start, end, after[end]))
        for a, b, c in around:
            if (rank := ranks.get(word[a:c])) is not None:
                heappush(pairs, (rank, a, b, c))
    found, at = [], 0
    while at < size:
        found.append(ranks[word[at:after[at]]])
        at = after[at]
    return found


def encode_texts(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """(doc_id, tokens) per row. A null or empty text has no tokens; repeated rows repeat."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        split, known = regex.compile(SPLIT_PATTERN).findall, {}
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_TEXTS):
                part, texts = batch.slice(at, BATCH_TEXTS), []
                for text in part["text"]:
                    words = split(text.as_py() or "")
                    if len(known) > KNOWN_WORDS:
                        known.clear()
                    for word in set(words).difference(known):
                        known[word] = np.array(encode_word(word.encode(), ranks), np.int32).tobytes()
                    texts.append(b"".join([known[word] for word in words]))
                ends = np.cumsum([0, *(len(t) // 4 for t in texts)]).astype(np.int32)
                tokens = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(texts), np.int32)))
                yield pa.record_batch([part["doc_id"], tokens], names=["doc_id", "tokens"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, tokens array<int>")


def decode_tokens(tokens: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that the tokens stand for."""
    pieces = [""] * (max(ranks.values()) + 1)
    for piece, rank in ranks.items():
        pieces[rank] = piece.decode("latin-1")
    literal = F.split(F.lit(BREAK.join(pieces)), BREAK)
    return F.encode(F.array_join(F.transform(tokens, lambda t: F.get(literal, t)), ""), "ISO-8859-1")


def encoded_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts and digests of every stored document, encoded and decoded again."""
    ranks = load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    tokens = encode_texts(read_table(spark, base_dir, "documents", ["doc_id", "text"]), ranks)
    ids = F.array_join(F.col("tokens").cast("array<string>"), " ")
    return tokens.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"),
                         F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
                         F.sha2(decode_tokens(F.col("tokens"), ranks), 256).alias("decoded_sha256"))
