"""Format conversations as token trees: turns that conversations share are stored once.

Conversations are sorted by their turns, so those with equal first turns stand together,
a depth-first walk of the prefix tree. Each task walks its part of the order with a stack
of open turns and appends only the turns that differ from the conversation before. The
tokens go into sequences of bounded length; a new sequence repeats the open turns it needs,
so a first turn that very many conversations share is split over tasks and sequences.

Every turn (node) carries its token interval, its parent and the position of its first
token. A token attends to its own node up to itself and to the intervals of all ancestors;
neighbouring intervals are one, so a long conversation has as many as it has branches before it.

Template: ``<|turn|>role<|text|>text<|end|>``. Control strings inside roles and texts get a
backslash after their first character (and one more if there are some already), which
``unescape`` takes out again.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# Also strings that other chat templates give a meaning.
CONTROL = re.compile(r"([<\[])(\\*)(\|(?:turn|text|end)\|>|/?s>|/?INST\])")
ESCAPED = re.compile(r"([<\[])\\(\\*)(\|(?:turn|text|end)\|>|/?s>|/?INST\])")
# Published split pattern of the byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SEQUENCES = ("sequence_id long, tokens array<int>, positions array<int>, "
             "nodes array<struct<start int, end int, parent int, attends array<struct<start int, end int>>>>, "
             "loss array<struct<start int, end int>>, conversations array<struct<conv_id long, node int>>")
READ_BACK = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
             "formatted_chars long")


def escape(text: str) -> str:
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def load_encoding(rank_file: str):
    """Byte-level encoding of a rank file, with the template's marks as tokens of their own."""
    import tiktoken

    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    first = max(ranks.values()) + 1
    return tiktoken.Encoding("chat", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={TURN: first, TEXT: first + 1, END: first + 2})


def _joined(spans: list[tuple[int, int]], start: int, end: int) -> list[tuple[int, int]]:
    """``spans`` with one more at the end; a span that starts where the last one ends prolongs it."""
    if spans and spans[-1][1] == start:
        return [*spans[:-1], (spans[-1][0], end)]
    return [*spans, (start, end)]


class _Sequence:
    """Tokens of one prefix tree under construction."""

    def __init__(self, encoding):
        self.encoding = encoding
        self.tokens, self.positions, self.nodes, self.loss, self.conversations = [], [], [], [], []

    def add(self, parent: int, role: str, text: str) -> int:
        mark = self.encoding._special_tokens
        start = len(self.tokens)
        self.tokens += [mark[TURN], *self.encoding.encode_ordinary(escape(role)), mark[TEXT]]
        text_start = len(self.tokens)
        self.tokens += self.encoding.encode_ordinary(escape(text))
        if role == "assistant":
            self.loss.append((text_start, len(self.tokens)))
        self.tokens.append(mark[END])
        up = self.nodes[parent] if parent >= 0 else None
        attends = _joined(up[3], up[0], up[1]) if up else []
        first = sum(end - begin for begin, end in attends)
        self.positions += range(first, first + len(self.tokens) - start)
        self.nodes.append((start, len(self.tokens), parent, attends))
        return len(self.nodes) - 1


def format_conversations(conversations: DataFrame, rank_file: str | None = None, max_tokens: int = 16_384,
                         max_conversations: int = 4_096) -> DataFrame:
    """Sequences of the prefix trees of ``conversations`` (conv_id, turn, role, text).

    Rows of a conversation are ordered by turn, null first, ties by role and text; a repeated
    row is a repeated turn. Null roles and texts count as empty. Null conv_ids form one
    conversation. A sequence ends after the conversation that takes it past ``max_tokens``.
    ``rank_file`` defaults to the byte-level ranks in the folder TOKENIZER_DIR. An empty table
    gives an empty result.
    """
    turn = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    whole = whole.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns"))
    parts = int(conversations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    in_order = whole.repartitionByRange(parts, "turns", "conv_id").sortWithinPartitions("turns", "conv_id")

    def walk(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        encoding = load_encoding(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
        number = TaskContext.get().partitionId() << 33
        sequence, path = _Sequence(encoding), []  # path: (turn, node) of the conversation before

        def row() -> pd.DataFrame:
            s = sequence
            return pd.DataFrame([(number, s.tokens, s.positions, s.nodes, s.loss, s.conversations)],
                                columns=["sequence_id", "tokens", "positions", "nodes", "loss", "conversations"])

        for frame in frames:
            for conv_id, turns in zip(frame["conv_id"].astype(object), frame["turns"]):
                turns = [(t["role"], t["text"]) for t in turns]
                if len(sequence.tokens) > max_tokens or len(sequence.conversations) >= max_conversations:
                    yield row()
                    number += 1
                    sequence, path = _Sequence(encoding), []
                shared = 0
                while shared < min(len(path), len(turns)) and path[shared][0] == turns[shared]:
                    shared += 1
                del path[shared:]
                for role, text in turns[shared:]:
                    path.append(((role, text), sequence.add(path[-1][1] if path else -1, role, text)))
                sequence.conversations.append((None if pd.isna(conv_id) else int(conv_id), path[-1][1]))
        if sequence.conversations:
            yield row()

    return in_order.mapInPandas(walk, SEQUENCES)


def read_back(sequences: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Digests of every conversation, from the tokens that its last turn may attend to."""

    def digest(encoding, tokens, nodes, loss, leaf) -> tuple:
        spans = [(s["start"], s["end"]) for s in nodes[leaf]["attends"]] + [(nodes[leaf]["start"], nodes[leaf]["end"])]
        formatted = "".join(encoding.decode(tokens[a:b]) for a, b in spans)
        turns = [[unescape(x) for x in turn.removesuffix(END).split(TEXT)] for turn in formatted.split(TURN)[1:]]
        learned = "".join(unescape(encoding.decode(tokens[a:b])) for s, e in spans for a, b in loss if s <= a and b <= e)
        told = "".join(f"{role}\n{text}\n" for role, text in turns)
        return (len(turns), hashlib.sha256(told.encode()).hexdigest(), len(learned),
                hashlib.sha256(learned.encode()).hexdigest(), len(formatted))

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = load_encoding(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
        for frame in frames:
            for s in frame.itertuples():
                tokens, loss = list(s.tokens), [(x["start"], x["end"]) for x in s.loss]
                of = {leaf: digest(encoding, tokens, s.nodes, loss, leaf) for leaf in {c["node"] for c in s.conversations}}
                out = pd.DataFrame([(c["conv_id"], *of[c["node"]]) for c in s.conversations],
                                   columns=[c.split()[0] for c in READ_BACK.split(", ")])
                yield out.astype({"conv_id": "Int64"})

    return sequences.mapInPandas(read, READ_BACK)
