"""Pack tokenized documents into as few fixed-length training sequences as possible.

Only the number of pieces of each length matters for the plan, and there are at most as
many lengths as tokens in a sequence, so the plan is made on that histogram:

1. Dominance reduction after Martello and Toth: a piece that nothing fits beside, one whose
   exact complement exists, or one that has room for just one more piece (then the longest
   that fits) gets its sequence fixed, as no other choice can be better.
2. What remains is packed best fit, longest pieces first, equal ones together.

Pieces are then numbered within their length and look up their place in the plan.
"""

from __future__ import annotations

import os
import struct
import sys
import zlib
from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator
from types import ModuleType

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import limit_batches, new_run_dir
from ..sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEQUENCE_TOKENS = 4096
END_ID = 1
KNOWN_WORDS = 500_000
BUCKETS = 64
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class _KnownWords(dict):
    """Little-endian unsigned 32-bit ids of words, found when a word is first looked up.

    At most KNOWN_WORDS are remembered, in two halves. When the newer half is full, it replaces the
    older one, so words that come up again and again stay known and rare ones are forgotten.
    """

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word) or self._encoded(word)
        if len(self) >= KNOWN_WORDS // 2:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def _encoded(self, word: str) -> bytes:
        # A full stop or comma after a letter is a token of its own.
        # The letter must stay one in lower case: that of a dotted capital I ends with a mark, which joins the stop.
        if word[-1:] in (".", ",") and word[-2:-1].isalpha() and word[-2:-1].lower()[-1:].isalpha():
            return self[word[:-1]] + self[word[-1]]
        found = self.tokenizer.encode(word, add_special_tokens=False).ids
        return struct.pack(f"<{len(found)}I", *found)


class WordEncoder:
    """Token ids of texts, encoding every distinct word once while it is remembered.

    The tokenizer drops white space and joins nothing across it, so a text's ids are those
    of its words in order.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.known = _KnownWords(self.tokenizer)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        # The tokenizer lowers all letters; doing so for A-Z beforehand leaves fewer distinct words.
        return [b"".join(map(self.known.__getitem__, t.encode("utf-8", "replace").lower().decode().replace("\n", " ").split(" "))) for t in texts]


def process_encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder of this worker process, which keeps the words it knows from one task to the next.

    Every task gets copies of this library's modules, so the encoder is kept in a module of its own.
    """
    shelf = sys.modules.setdefault("jobmart_word_encoders", ModuleType("jobmart_word_encoders"))
    if not hasattr(shelf, tokenizer_file):
        setattr(shelf, tokenizer_file, WordEncoder(tokenizer_file))
    return getattr(shelf, tokenizer_file)


def token_pieces(documents: DataFrame, tokenizer_file: str | None = None, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): documents' ids and an end id, cut after every ``size``.

    A null text is empty and has the end id alone. ``tokenizer_file`` defaults to the word
    tokenizer in the folder TOKENIZER_DIR.
    """
    limit_batches(documents.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = process_encoder(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        end, width = np.array([END_ID], "<u4").tobytes(), size * 4
        for batch in batches:
            for at in range(0, batch.num_rows, 128):
                part = batch.slice(at, 128)
                rows = []
                for doc_id, ids in zip(part["doc_id"].to_pylist(), encoder.encode([t or "" for t in part["text"].to_pylist()])):
                    ids += end
                    rows += [(doc_id, k, k * size, len(ids[i:i + width]) // 4, zlib.crc32(ids[i:i + width]))
                             for k, i in enumerate(range(0, len(ids), width))]
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                      names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select("doc_id", "text").mapInArrow(cut, PIECES)


class _Lengths:
    """How many pieces of each length are left, with the lengths in order."""

    def __init__(self, counts: dict[int, int]):
        self.count = {length: n for length, n in counts.items() if n}
        self.order = sorted(self.count)

    def take(self, copies: dict[int, int], times: int) -> None:
        for length, n in copies.items():
            self.count[length] -= n * times
            if not self.count[length]:
                del self.count[length]
                self.order.pop(bisect_left(self.order, length))

    def smallest_beside(self, length: int, n: int) -> list[int]:
        """The n smallest pieces when one of ``length`` is taken."""
        found = []
        for other in self.order[:n + 1]:
            found += [other] * min(n, self.count[other] - (other == length))
        return found[:n]

    def longest_beside(self, length: int, room: int) -> int | None:
        """The longest piece up to ``room`` when one of ``length`` is taken."""
        at = bisect_right(self.order, room) - 1
        if at >= 0 and self.order[at] == length and self.count[length] == 1:
            at -= 1
        return self.order[at] if at >= 0 else None


def dominating_set(left: _Lengths, length: int, size: int) -> dict[int, int] | None:
    """The best companions of a piece, if no other choice can beat them."""
    room = size - length
    beside = left.longest_beside(length, room)
    if beside is None:
        return {length: 1}
    two = left.smallest_beside(length, 2)
    if beside == room or len(two) < 2 or sum(two) > room:
        return {length: 2} if beside == length else {length: 1, beside: 1}
    return None


def plan_sequences(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[int, dict[int, int]]]:
    """(number of equal sequences, copies of each length in one of them), holding all pieces."""
    left, plan, changed = _Lengths(counts), [], True
    while changed:
        changed = False
        for length in reversed(left.order.copy()):
            while length in left.count and (best := dominating_set(left, length, size)):
                times = min(left.count[x] // n for x, n in best.items())
                left.take(best, times)
                plan.append((times, best))
                changed = True

    open_room: dict[int, list] = defaultdict(list)  # room left -> (how many, copies of each length)
    rooms: list[int] = []

    def keep(room: int, times: int, copies: dict[int, int]) -> None:
        if times:
            if not open_room[room]:
                insort(rooms, room)
            open_room[room].append((times, copies))

    for length in reversed(left.order):
        n = left.count[length]
        while n:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                room, times, copies = size, n, {}
            else:
                room = rooms[at]
                times, copies = open_room[room].pop()
                if not open_room[room]:
                    rooms.pop(at)
            each = min(room // length, n)
            full = min(times, n // each)
            keep(room - each * length, full, copies | {length: each})
            if copies:
                keep(room, times - full, copies)
            n -= full * each
    return plan + [x for room in rooms for x in open_room[room]]


def _places(plan: list[tuple[int, dict[int, int]]]) -> dict[int, tuple[np.ndarray, ...]]:
    """For each length, by number within the length: first number, first sequence, copies, offset."""
    places, met, sequence = defaultdict(list), Counter(), 0
    for times, copies in plan:
        offset = 0
        for length, n in copies.items():
            places[length].append((met[length], sequence, n, offset))
            met[length] += times * n
            offset += n * length
        sequence += times
    return {length: tuple(np.array(rows, np.int64).T) for length, rows in places.items()}


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with sequence_id and offset. ``pieces`` must read stored rows, as it is read twice.

    Pieces that fill a sequence are one each and aren't shuffled; their numbers are negative. To
    number the others of a length without gathering them in one task, they are dealt into
    buckets, whose sizes (at most ``size`` times BUCKETS numbers) give each bucket's first number.
    """
    full = pieces.where(F.col("length") == size).withColumns({
        "sequence_id": F.lit(-1).cast("long") - F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
    dealt = pieces.where(F.col("length") < size).withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(BUCKETS)))
    sizes = dealt.groupBy("length", "bucket").count().toPandas().sort_values(["length", "bucket"])
    places = _places(plan_sequences(sizes.groupby("length")["count"].sum().to_dict(), size))
    first = {k: v for k, v in zip(zip(sizes["length"], sizes["bucket"]),
                                  sizes.groupby("length")["count"].cumsum() - sizes["count"])}
    within = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "ids_crc32")

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            length = frame["length"].to_numpy()
            number = frame.pop("number").to_numpy() - 1 + np.array([first[k] for k in zip(length, frame.pop("bucket"))], np.int64)
            sequence, offset = np.zeros_like(number), np.zeros_like(number)
            for value in np.unique(length):
                rows = np.flatnonzero(length == value)
                start, base, copies, at = places[value]
                i = np.searchsorted(start, number[rows], side="right") - 1
                k = number[rows] - start[i]
                sequence[rows], offset[rows] = base[i] + k // copies[i], at[i] + k % copies[i] * value
            yield frame.assign(sequence_id=sequence, offset=offset)

    packed = dealt.withColumn("number", F.row_number().over(within)).mapInPandas(
        place, PIECES + ", sequence_id long, offset long")
    return packed.unionByName(full)


def pack_documents(documents: DataFrame, tokenizer_file: str | None = None, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every piece of every document with its sequence and place there.

    Rows with equal doc_id are packed one by one; an empty table gives an empty result. The
    pieces are stored in the shared folder first, so texts are tokenized once.
    """
    spark = documents.sparkSession
    path = new_run_dir(spark, "pieces")
    token_pieces(documents, tokenizer_file, size).write.parquet(path)
    return pack_pieces(spark.read.parquet(path), size)


def packed_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stored documents packed into sequences of 4,096 tokens."""
    return pack_documents(read_table(spark, base_dir, "documents", ["doc_id", "text"]))
