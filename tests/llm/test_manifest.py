"""Manifests of small built tables against a plain tree in Python. All rows are made up."""

import hashlib

from pyspark.sql import functions as F

from jobmart.llm.manifest import FIELDS, build_manifest, record_digest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string, at long"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def tree(nodes):
    """Root and, per node, the siblings on each level."""
    proofs, at = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            start = place // 16 * 16
            proofs[i] += "".join(nodes[j] for j in range(start, min(start + 16, len(nodes))) if j != place)
            at[i] = place // 16
        nodes = [digest("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0], proofs


def expected(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r))) for s in sources}
    built = {s: tree([leaf_of(r) for r in trees[s]]) for s in sources}
    root, upper = tree([built[s][0] for s in sources])
    return sorted((repr(r[0]), leaf_of(r), built[s][0], root, digest(proof + above))
                  for s, above in zip(sources, upper) for r, proof in zip(trees[s], built[s][1]))


def test_manifest_equals_a_plain_tree(spark):
    rows = [(i, "big", "vi", i, f"văn bản {i}", "x", 0) for i in range(300)]
    rows += [(1000 + i, f"s{i % 17}", None, None, None if i % 5 else "", "x", 0) for i in range(60)]
    rows += [(5000, "lone", "en", 1, "a" * 200_000, "x", 0), (5001, None, "en", 1, "x", "x", 0), (5002, "", "en", 1, "x", "x", 0),
             (None, "big", None, None, None, "x", 0), (7, "big", "vi", 7, "văn bản 7", "x", 0)]
    changed = F.when(F.col("doc_id") == 3, record_digest(*[F.lit("?") if c == "text" else F.col(c) for c in FIELDS]))
    found = build_manifest(spark.createDataFrame(rows, SCHEMA).repartition(5), changed).collect()
    assert sorted((repr(r["doc_id"]), r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) for r in found) == expected(rows)
    assert [r["doc_id"] for r in found if not r["verified"]] == [3]


def test_manifest_of_few_rows(spark):
    one = [(1, None, None, None, None, "x", 0)]
    row = build_manifest(spark.createDataFrame(one, SCHEMA)).first()
    assert row["root"] == row["subroot"] == row["leaf"] == row["folded_root"] == leaf_of(one[0]) and row["proof_sha256"] == digest("")
    assert build_manifest(spark.createDataFrame([], SCHEMA)).count() == 0
