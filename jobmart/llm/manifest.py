"""Merkle manifest of a table: one digest for the whole, and a proof for every row.

The rows of a source are the leaves of a tree of its own, in order of their ids; the roots of
these trees are the leaves of the tree that gives the manifest's root. A parent is the digest of
up to ARITY consecutive nodes. Each level is one self-join: the row in slot zero of every run
computes where its siblings stand, finds them by an equijoin and emits the parent. Proofs are
handed down from the root, so that a row carries its siblings of all levels but is joined once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored

ARITY = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
NO_PATH = "cast(array() as array<struct<left: string, right: string>>)"


def record_digest(*fields: Column) -> Column:
    """Digest of a record; lengths keep fields apart, and a null differs from every text."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` with their place ``at`` within ``tree`` and the tree's size ``n``.

    Rows are sorted by range over all tasks, so a tree may span many of them. ``order`` must
    tell the rows of a tree apart.
    """
    dealt = stored(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumns(
        {"part": F.spark_partition_id(), "row": F.monotonically_increasing_id()}), "sorted")
    parts = dealt.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("part")) - F.col("rows")
    parts = parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("n"))
    return dealt.join(parts, ["tree", "part"]).withColumn("at", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def _runs(nodes: DataFrame) -> DataFrame:
    """(tree, parent, n, digests): every run of siblings, gathered by its row in slot zero."""
    siblings = F.sequence("at", F.least(F.col("at") + ARITY - 1, F.col("n") - 1))
    asked = nodes.where(F.col("at") % ARITY == 0).select(
        "tree", "n", F.floor(F.col("at") / ARITY).alias("parent"), F.explode(siblings).alias("at"))
    found = asked.join(nodes.select("tree", "at", "digest"), ["tree", "at"])
    return found.groupBy("tree", "parent", "n").agg(
        F.array_sort(F.collect_list(F.struct("at", "digest")))["digest"].alias("digests"))


def grow(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The runs of each level, and the top of each tree with its level, for ``nodes``
    (tree, at, n, digest). Every level is stored, and holds a sixteenth of the one below."""
    nodes = nodes.select("tree", "at", "n", "digest")
    largest = nodes.agg(F.max("n")).first()[0] or 0
    levels, tops = [], nodes.where("n = 1").withColumn("level", F.lit(0))
    while largest > 1:
        levels.append(stored(_runs(nodes.where("n > 1")), "runs"))
        nodes = levels[-1].select("tree", F.col("parent").alias("at"), F.ceil(F.col("n") / ARITY).alias("n"),
                                  F.sha2(F.array_join("digests", ""), 256).alias("digest"))
        tops = tops.unionByName(nodes.where("n = 1").withColumn("level", F.lit(len(levels))))
        largest = -(-largest // ARITY)
    return levels, tops.drop("at", "n")


def with_paths(nodes: DataFrame, levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """``nodes`` with ``path``, their siblings to the left and right on every level upwards.

    ``above`` (tree, level, path and columns to hand down) says what lies over each tree's top.
    """
    def beside(held: DataFrame) -> DataFrame:
        slot = (F.col("at") % ARITY).cast("int")
        own = F.array(F.struct(F.array_join(F.slice("digests", F.lit(1), slot), "").alias("left"),
                               F.array_join(F.slice("digests", slot + 2, F.lit(ARITY)), "").alias("right")))
        return held.withColumn("path", F.concat(F.when(F.col("digests").isNull(), F.expr(NO_PATH)).otherwise(own), "path"))

    def tops(level: int) -> DataFrame:
        return above.where(F.col("level") == level).drop("level").withColumn("parent", F.lit(0).cast("long"))

    held = None
    for level in reversed(range(len(levels))):
        over = tops(level + 1)
        if held is not None:
            places = F.sequence(F.col("parent") * ARITY, F.col("parent") * ARITY + F.size("digests") - 1)
            over = beside(held.withColumn("at", F.explode(places))).drop("parent", "digests").withColumnRenamed(
                "at", "parent").unionByName(over)
        held = levels[level].drop("n").join(over, ["tree", "parent"])
    lone = tops(0).withColumn("digests", F.lit(None).cast("array<string>"))
    held = lone if held is None else held.unionByName(lone)
    placed = nodes.withColumn("parent", F.floor(F.col("at") / ARITY)).join(held, ["tree", "parent"])
    return beside(placed).drop("parent", "digests")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its siblings give."""
    return F.aggregate(path, leaf, lambda below, beside: F.sha2(F.concat(beside["left"], below, beside["right"]), 256))


def build_manifest(rows: DataFrame, changed: Column | None = None) -> DataFrame:
    """(doc_id, source, leaf, subroot, root, proof_sha256, folded_root, verified) per row.

    ``changed`` is the digest to verify in place of a row's own where it isn't null; ``verified``
    says whether it still leads to the root. Rows without a source form the first tree. Rows
    that repeat an id are leaves of their own, ordered by digest, and null ids come first. An
    empty table gives an empty result; columns beside FIELDS are ignored.
    """
    changed = F.lit(None).cast("string") if changed is None else changed
    leaves = stored(rows.select("doc_id", "source", record_digest(*map(F.col, FIELDS)).alias("digest"), changed.alias("changed"),
                                F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"),
                                F.monotonically_increasing_id().alias("copy")), "leaves")
    leaves = stored(numbered(leaves, "doc_id", "digest", "copy"), "leaves")
    levels, subroots = grow(leaves)

    sources = stored(numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "level", "digest"), "name"), "subroots")
    upper, top = grow(sources)
    top = top.select("tree", "level", F.col("digest").alias("root"), F.expr(NO_PATH).alias("path"))
    above = with_paths(sources.withColumnRenamed("level", "height"), upper, top).select(
        F.col("name").alias("tree"), F.col("height").alias("level"), F.col("digest").alias("subroot"), "root", "path")

    proved = with_paths(leaves, levels, above)
    proof = F.array_join(F.transform("path", lambda beside: F.concat(beside["left"], beside["right"])), "")
    return proved.select(
        "doc_id", "source", F.col("digest").alias("leaf"), "subroot", "root", F.sha2(proof, 256).alias("proof_sha256"),
        folded(F.coalesce("changed", "digest"), F.col("path")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
