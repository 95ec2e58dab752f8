"""Employers against a plain union of pairs; the companies are made up for the tests."""

import os
import unicodedata
from collections import Counter

import pytest

from jobmart.plans import employers


def plain_identity(rows):
    """Merge pairs that share a name or url until nothing changes."""
    pairs = Counter(rows)
    keys = {}
    for name, url in pairs:
        words = " ".join(unicodedata.normalize("NFC", name or "").split()).lower()
        own = {("n", words)} if words else set()
        if url and url.strip():
            own.add(("u", url))
        if own:
            keys[name, url] = own
    groups = []
    for pair, own in keys.items():
        touching = [g for g in groups if g[0] & own]
        groups = [g for g in groups if not g[0] & own]
        groups.append((own.union(*[g[0] for g in touching]), [pair] + [p for g in touching for p in g[1]]))
    found = set()
    for _, members in groups:
        names = Counter()
        for name, url in members:
            if name and name.strip():
                names[name] += pairs[name, url]
        employer = min(names, key=lambda n: (-names[n], n)) if names else None
        total = sum(pairs[p] for p in members)
        found |= {(*p, employer, pairs[p], total) for p in members}
    return found


def check(frame):
    found = [tuple(r) for r in employers.company_identity(frame).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain_identity([tuple(r) for r in frame.select("company_name", "company_url").collect()])
    return found


def test_long_chains_and_blank_values(spark):
    chain = [(f"c{i // 2}", f"u{(i + 1) // 2}") for i in range(60)]
    odd = [("Café  X", None), (" café x", "p"), ("CAFÉ X", "p"), ("b", " "), ("a", ""), (None, "q"), (" ", "q"), (None, None), ("", " "), (None, "Q")]
    found = check(spark.createDataFrame(chain + odd + odd[:1], "company_name string, company_url string"))
    assert {r[2] for r in found if r[0] and r[0].startswith("c") and r[0] != "c"} == {"c0"}
    assert (None, "q", None, 1, 2) in found and ("CAFÉ X", "p", "Café  X", 1, 4) in found


def test_without_postings(spark):
    assert employers.company_identity(spark.createDataFrame([], "company_name string, company_url string")).count() == 0


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_stored_postings(spark, data_dir, scale):
    path = os.path.join(data_dir, scale) if scale != "odd" or os.path.isdir(os.path.join(data_dir, scale)) else pytest.skip("no odd rows")
    check(spark.read.parquet(os.path.join(path, "staged_jobs.parquet")))
