"""Near-duplicate documents by word shingles, with MinHash postings and exact confirmation.

1. Every text is reduced to its set of hashed shingles, a fingerprint of the whole set and a
   signature of minimum hashes. Documents with equal sets are represented by one of them.
2. Inverted join: documents are posted under their signature's coordinate-value pairs. Two
   documents that share at least ``matches`` of them also share one of the rarest
   ``coordinates - matches + 1`` of either, so only those are posted, which skips the long
   lists that common passages make. Within a list collisions are counted.
3. Documents that collide often enough form candidate groups. Their texts are read again and
   the links confirmed on the full sets.

Lists and groups beyond ``block_rows`` documents are compared block by block, each pair of
blocks in a task of its own. Tasks return one link per document, never all pairs.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import limit_batches, stored
from ..sources.tables import read_table
from .components import with_links
from .selective_joins import marked

cloudpickle.register_pickle_by_value(sys.modules[__name__])

COORDINATES = 24
MATCHES = 10
SKETCHES = "row_id long, doc_id long, n_shingles long, print_a long, print_b long, keys array<long>"
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers over their whole range."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_hashes(data: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every run of the bytes marked ``inside``; the last byte must stand outside."""
    starts = np.flatnonzero(inside & ~np.r_[False, inside[:-1]])
    if not len(starts):
        return np.zeros(0, np.uint64)
    place = np.arange(len(data)) - np.repeat(np.r_[0, starts], np.diff(np.r_[0, starts, len(data)]))
    values = np.where(inside, data.astype(np.uint64) + np.uint64(1), np.uint64(0)) * mix(place.astype(np.uint64) + np.uint64(1))
    return mix(np.add.reduceat(values, starts))


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of every word; words stand between ASCII white space, A-Z count as a-z."""
    data = np.frombuffer(text.encode("utf-8", "replace").lower() + b" ", np.uint8)
    return run_hashes(data, ~_SPACE[data])


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles; a shorter text is one shingle."""
    hashes = word_hashes(text or "")
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    total = np.full(len(hashes) - width + 1, width, np.uint64)
    for i in range(width):
        total = mix(total + hashes[i:len(hashes) - width + 1 + i])
    return np.unique(total)


def sketch(documents: DataFrame, words: int) -> DataFrame:
    """Set size, fingerprint of the set and signature keys (coordinate in the lowest five bits)."""
    limit_batches(documents.sparkSession)
    factors = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row_id, doc_id, text in zip(batch["row_id"].to_pylist(), batch["doc_id"].to_pylist(), batch["text"]):
                own = shingle_set(text.as_py(), words)
                if len(own):
                    least = mix(own[:, None] * factors).min(axis=0)
                    keys = ((least >> np.uint64(24) << np.uint64(5)) | np.arange(COORDINATES, dtype=np.uint64)).astype(np.int64)
                    prints = [int(np.add.reduce(mix(own + np.uint64(s))).astype(np.int64)) for s in (1, 2)]
                else:
                    keys, prints = [], [0, 0]
                rows.append((row_id, doc_id, len(own), *prints, keys))
            kinds = (*[pa.int64()] * 5, pa.list_(pa.int64()))
            yield pa.record_batch([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * 6, kinds)],
                                  names=["row_id", "doc_id", "n_shingles", "print_a", "print_b", "keys"])

    return documents.select("row_id", "doc_id", "text").mapInArrow(read, SKETCHES)


def in_tiles(rows: DataFrame, group: str, size: Column, row_id: str, block_rows: int) -> DataFrame:
    """Deal every group into pairs of blocks (low, high); ``side`` is the row's own block."""
    blocks = F.ceil(size / block_rows).cast("int")
    dealt = rows.withColumn("blocks", blocks).withColumn("side", F.pmod(F.xxhash64(row_id), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return dealt.withColumns({"low": F.least("side", "other"), "high": F.greatest("side", "other")}).drop("other", "blocks")


def _posted(sketches: DataFrame) -> DataFrame:
    """(key, size, row_id, keys): each document under its rarest shared keys."""
    one = sketches.select("row_id", F.explode("keys").alias("key"))
    shared = one.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    rare = one.join(shared, "key").groupBy("row_id").agg(F.array_sort(F.collect_list(F.struct("size", "key"))).alias("lists"))
    # Keys of no other document are the rarest and use up places without being posted.
    room = F.size("lists") - F.lit(MATCHES - 1)
    rare = rare.where(room > 0).withColumn("keys", F.col("lists.key"))
    return rare.select("row_id", "keys", F.explode(F.slice("lists", F.lit(1), room)).alias("list")).select(
        "row_id", "keys", "list.key", "list.size")


def _count_collisions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between documents of one list; rows arrive in order of their tile."""

    def links(table: pa.Table) -> pa.RecordBatch:
        n = table.num_rows
        doc, side = table["row_id"].to_numpy(), table["side"].to_numpy()
        tile = np.stack([table[c].to_numpy() for c in ("key", "low", "high")])
        across = tile[1] != tile[2]
        keys = table["keys"].combine_chunks()
        flat, owner = keys.flatten().to_numpy(), np.repeat(np.arange(n), np.diff(keys.offsets.to_numpy()))
        signature = -np.arange(1, n * COORDINATES + 1).reshape(n, COORDINATES)  # unshared keys equal nothing
        signature[owner, flat & 31] = flat
        label, found, waiting, gap, rows = np.arange(n), [np.zeros((2, 0), np.int64)], 0, 1, np.arange(n)
        while len(rows := rows[rows + gap < n]):
            rows = rows[(tile[:, rows] == tile[:, rows + gap]).all(axis=0)]
            # Rows that are linked already needn't be compared.
            pair = rows[(~across[rows] | (side[rows] != side[rows + gap])) & (label[rows] != label[rows + gap])]
            for at in range(0, len(pair), 4_096):
                part = pair[at:at + 4_096]
                hit = part[(signature[part] == signature[part + gap]).sum(axis=1) >= MATCHES]
                if len(hit):
                    found.append(np.stack([hit, hit + gap]))
                    waiting += len(hit)
            if waiting > n:
                label, found, waiting = with_links(label, *np.concatenate(found, axis=1)), found[:1], 0
            gap += 1
        label = with_links(label, *np.concatenate(found, axis=1))
        child = np.flatnonzero(label != np.arange(n))
        pairs = np.unique(np.stack([doc[child], doc[label[child]]]), axis=1)
        return pa.record_batch([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])

    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        last = [table[c][-1].as_py() for c in ("key", "low", "high")] if table.num_rows else None
        same = np.all([table[c].to_numpy() == v for c, v in zip(("key", "low", "high"), last or ())], axis=0) if last else []
        cut = table.num_rows - int(np.sum(same))
        if cut:
            yield links(table.slice(0, cut))
        rest = table.slice(cut)
    if rest is not None and rest.num_rows:
        yield links(rest)


def _confirm(similarity: int):
    def links(rows: pa.Table) -> pa.Table:
        doc, side = rows["row_id"].to_numpy(), rows["side"].to_numpy()
        sets = [np.frombuffer(s.as_py(), np.uint64) for s in rows["shingles"]]
        sizes = np.array([len(s) for s in sets])
        _, column = np.unique(np.concatenate(sets), return_inverse=True)
        order = np.argsort(column, kind="stable")
        column, owner = column[order], np.repeat(np.arange(len(sets)), sizes)[order]
        common = np.zeros((len(sets), len(sets)), np.float32)
        product = np.empty_like(common)
        for first in range(0, column[-1] + 1, 1024):
            a, b = np.searchsorted(column, [first, first + 1024])
            held = np.zeros((len(sets), min(1024, column[-1] + 1 - first)), np.float32)
            held[owner[a:b], column[a:b] - first] = 1
            common += np.matmul(held, held.T, out=product)
        across = rows["low"][0].as_py() != rows["high"][0].as_py()
        label = np.arange(len(sets))
        for at in range(0, len(sets), 128):  # some rows at a time: a large group's links take many times the memory of its rows
            part = slice(at, at + 128)
            near = np.triu(100 * common[part] >= similarity * (sizes[part, None] + sizes - common[part]), at + 1)
            if across:
                near &= side[part, None] != side
            a, b = np.nonzero(near)
            label = with_links(label, a + at, b)
        child = np.flatnonzero(label != np.arange(len(sets)))
        return pa.table({"a": doc[child], "b": doc[label[child]]})

    return links


def with_row_ids(documents: DataFrame) -> DataFrame:
    """(row_id, row): ``documents`` as structs under a key of each row's own, stored so that every later read agrees on it."""
    return stored(documents.select(F.monotonically_increasing_id().alias("row_id"), F.struct("*").alias("row")), "rows")


def near_copies(documents: DataFrame, words: int = 5, similarity: int = 80, block_rows: int = 1024) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) per document.

    Documents are linked if 100 * common shingles >= ``similarity`` * all their shingles.
    ``component_id`` is the smallest doc_id reachable over links, the own one included, and
    ``kept`` marks one row of each component, which has that doc_id. Null, empty and blank texts
    have no shingles and link with nothing. Rows are compared by their texts alone, so rows that
    repeat a doc_id or have none are told apart; a component without any doc_id has a null
    ``component_id``. An empty table gives an empty result. ``similarity``
    must be 80 or more, else an error is raised: the collision threshold finds such links all but
    surely (an expected loss of about 1 in 50,000 at exactly 80), and would miss weaker ones.
    """
    rows = with_row_ids(documents.select("doc_id", "text")).select("row_id", "row.*")
    return near_copies_by_row(rows, words, similarity, block_rows).drop("row_id")


def near_copies_by_row(rows: DataFrame, words: int = 5, similarity: int = 80, block_rows: int = 1024) -> DataFrame:
    """``near_copies`` of stored rows (row_id, doc_id, text), with their ``row_id``."""
    if not 80 <= similarity <= 100:
        raise ValueError("similarity must lie between 80 and 100")
    sketches = stored(sketch(rows, words), "sketches")
    known = sketches.where("n_shingles > 0")
    same = known.groupBy("print_a", "print_b", "n_shingles").agg(F.min("row_id").alias("first"))
    by_print = ["print_a", "print_b", "n_shingles"]
    firsts = known.join(same.withColumnRenamed("first", "row_id"), [*by_print, "row_id"])

    posted = _posted(firsts.select("row_id", "keys"))
    tiles = in_tiles(posted, "key", F.col("size"), "row_id", block_rows)
    tile = ["key", "low", "high"]
    candidates = connected_components(
        tiles.repartition(*tile).sortWithinPartitions(*tile).select("row_id", "side", *tile, "keys")
        .mapInArrow(_count_collisions, "a long, b long"))

    groups = candidates.unionByName(candidates.select(F.col("component").alias("node"), "component").distinct())
    sizes = candidates.groupBy("component").agg((F.count(F.lit(1)) + 1).alias("size"))
    groups = stored(groups.join(sizes, "component").withColumnRenamed("node", "row_id"), "groups")

    @F.pandas_udf("binary")
    def shingles(texts):
        return texts.map(lambda t: shingle_set(t, words).tobytes())

    # Only texts that may be in a group are shuffled.
    texts = marked(rows.select("row_id", "text"), groups, ["row_id"]).where("maybe").drop("maybe")
    texts = texts.join(groups, "row_id").withColumn("shingles", shingles("text")).drop("text")
    confirmed = in_tiles(texts, "component", F.col("size"), "row_id", block_rows).groupBy("component", "low", "high").applyInArrow(
        _confirm(similarity), "a long, b long")

    copies = known.join(same, by_print).where("row_id <> first").select(F.col("row_id").alias("a"), F.col("first").alias("b"))
    found = connected_components(confirmed.unionByName(copies))
    members = found.unionByName(found.select(F.col("component").alias("node"), "component").distinct()).withColumnRenamed("node", "row_id")
    # Of each component the row of smallest doc_id is kept; rows without one come last.
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_id")
    kept = sketches.select("row_id", "doc_id").join(members, "row_id").groupBy("component").agg(F.min(rank).alias("kept"))
    members = members.join(kept, "component").select("row_id", F.col("kept.doc_id").alias("component_id"), F.col("kept.row_id").alias("kept_row"))
    return sketches.join(members, "row_id", "left").select(
        "row_id", "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("row_id") == F.col("kept_row"), F.lit(True)).alias("kept"))


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near copies among all stored documents, on shingles of four words."""
    return near_copies(read_table(spark, base_dir, "documents", ["doc_id", "text"]), words=4)
