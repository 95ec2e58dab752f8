"""Repeated passages of small made-up texts against a search of all windows."""

import random

import pytest

from jobmart.llm.repeated_passages import cut_repeats

SCHEMA = "doc_id long, text string, found string, start long"


def expected(rows, window):
    first, result = {}, []
    texts = [(i, (t or "").encode().split()) for i, t in rows]
    for i, words in texts:
        for at in range(len(words) - window + 1 if i is not None else 0):
            key = tuple(words[at:at + window])
            first[key] = min(first.get(key, i), i)
    for i, words in texts:
        gone = set()
        for at in range(len(words) - window + 1 if i is not None else 0):
            if first[tuple(words[at:at + window])] < i:
                gone.update(range(at, at + window))
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
        result.append((repr(i), len(words), len(gone), kept.decode()))
    return sorted(result)


def made_up_texts():
    rng = random.Random(7)
    passages = [[f"p{k}w{rng.randrange(300)}" for _ in range(n)] for k, n in enumerate((40, 49, 50, 51, 90, 200, 200))]
    rows = []
    for i in range(150):
        words = []
        for _ in range(rng.randrange(5)):
            words += [f"w{rng.randrange(50)}" for _ in range(rng.randrange(60))]
            part = list(rng.choice(passages))
            if rng.random() < 0.4:
                part[rng.randrange(len(part))] = "changed"
            words += part[rng.randrange(20) if rng.random() < 0.3 else 0:]
        rows.append((i, rng.choice([" ", "\n", " \t"]).join(words)))
    same = " ".join(passages[5] + passages[5])
    rows += [(200 + i, same) for i in range(40)]  # many exact copies that hold a passage twice
    rows += [(3, rows[60][1]), (3, rows[3][1]), (None, same), (300, None), (301, ""), (302, "\n "), (303, "a " * 500), (304, "a " * 90)]
    rows += [(400, "x\x1cy　z  " * 60), (401, "x\x1cy　z  " * 55)]
    return rows


@pytest.mark.parametrize("window, anchor", [(50, 16), (50, 50), (20, 5)])
def test_cut_equals_a_search_of_all_windows(spark, window, anchor):
    rows = made_up_texts()
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], SCHEMA).repartition(7)
    found = cut_repeats(docs, window, anchor).collect()
    assert sorted((repr(r["doc_id"]), r["n_words"], r["n_removed"], r["text"]) for r in found) == expected(rows, window)


def test_very_long_text_keeps_its_first_copy(spark):
    rng = random.Random(2)
    long = " ".join(str(rng.random()) for _ in range(300_000))  # made-up words, over several blocks
    docs = spark.createDataFrame([(2, long, "x", 0), (1, long + " end", "x", 0)], SCHEMA)
    found = {r["doc_id"]: r for r in cut_repeats(docs).select("doc_id", "n_words", "n_removed").collect()}
    assert (found[1]["n_removed"], found[2]["n_removed"], found[2]["n_words"]) == (0, 300_000, 300_000)


def test_empty_table_and_wrong_sizes(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert cut_repeats(empty).count() == 0
    with pytest.raises(ValueError):
        cut_repeats(empty, 100, 20)
