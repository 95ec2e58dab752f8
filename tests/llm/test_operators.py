"""Small built rows against brute force, exact round trips and held-out labels. All texts are made up."""

import os
import random
import tracemalloc
import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from jobmart.llm import byte_pairs, chat_trees, license_scan, near_copies, nearest, packing, quality, toxicity, url_filter, vector_copies
from jobmart.llm.compression import score_column

DOCS = "doc_id long, text string, extra string"


def test_url_rules_longest_wins(spark):
    urls = ["https://www.Example.com/en/1", "http://a.example.com/en/x?q", "http://b.com/z", "http://x.net/es/1#a",
            "http://x.net/es", "no scheme", None, "http://com"]
    rows = url_filter.judge_urls(spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, rule string"),
                                 url_filter.CRAWL_RULES).orderBy("page_id").collect()
    assert [r["rule"] for r in rows] == ["www.example.com/en/", "example.com/en/", "com/", "net/es/", None, None, None, None]
    assert [r["verdict"] for r in rows] == ["allow", "block", "allow", "block", "allow", "allow", "allow", "allow"]
    assert rows[1]["path"] == "/en/x" and rows[0]["host"] == "www.example.com" and rows[6]["host"] == ""


def test_license_places(spark):
    texts = ["MIT License, the mit  license", "gnu General Public License. Apache-License", "license mit", "", None,
             "Licensed under CC BY 4.0"]
    rows = license_scan.scan_licenses(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS)).orderBy("doc_id").collect()
    assert [r["n_base"] for r in rows] == [2, 2, 0, 0, 0, 0]
    assert (rows[0]["first_word"], rows[0]["last_word"], rows[0]["n_words"]) == (0, 3, 5)
    assert [r["labels"] for r in rows] == ["mit", "apache,gpl", "", "", "", "cc"]
    assert rows[3]["first_word"] is None and all(0 <= r["score"] <= 1 for r in rows)


def test_every_license_template_is_found_in_place(spark):
    # Made-up files: each template's text, the same with a foreign word in its key phrase, and its words in reverse.
    templates = license_scan.TEMPLATES
    texts = []
    for t in templates:
        broken = t.words[:t.at + 1] + ["other"] + t.words[t.at + 1:]
        texts += [f"// {t.text.upper()}, and more", " ".join(broken), " ".join(reversed(t.words))]
    rows = license_scan.scan_licenses(spark.createDataFrame([(i, x, "x") for i, x in enumerate(texts)], DOCS)).orderBy("doc_id").collect()

    def labels(text):
        words = " " + " ".join("".join(c if c.isalnum() else " " for c in text.lower()).split()) + " "
        return {t.label for t in templates if f" {t.phrase} " in words}
    for i, (text, row) in enumerate(zip(texts, rows)):
        found = set(filter(None, row["labels"].split(",")))
        assert found == labels(text), text
        assert i % 3 or (templates[i // 3].label in found and row["score"] == pytest.approx(1))


def test_license_words_are_counted_whole(spark):
    # Made-up texts: "under" stands in one of them, and inside longer words in two.
    texts = ["under cc by", "thunder", "the sunder of it", None]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS)
    rarity = license_scan.word_rarity(docs.select("text"), license_scan.TEMPLATES)
    assert rarity["cc"] == rarity["by"] == rarity["under"] == rarity["the"] < rarity["licensed"]


def test_byte_pairs_match_the_library(spark):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = byte_pairs.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    known = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT_PATTERN, special_tokens={}, mergeable_ranks=ranks)
    texts = ["Hello world's  worlds\n\n x", "tiếng Việt 12345   …!!", "", None, "😀 a" * 3, "<|endoftext|>",
             "ab" * 20_000 + "q" * 999, "\x1c\x85\u3000 \u200b\t", "Hello world's  worlds\n\n x"]
    rng = np.random.default_rng(3)
    texts += ["".join(map(chr, rng.integers(97, 110, 400))), "".join(map(chr, rng.integers(1, 0xD7FF, 400)))]
    rows = byte_pairs.encode_texts(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS), ranks)
    found = {r["doc_id"]: r for r in rows.select("doc_id", "tokens", byte_pairs.decode_tokens(F.col("tokens"), ranks).alias("b")).collect()}
    for i, text in enumerate(texts):
        assert found[i]["tokens"] == known.encode_ordinary(text or "")
        assert bytes(found[i]["b"]).decode() == (text or "")
    assert byte_pairs.encode_texts(spark.createDataFrame([], DOCS), ranks).count() == 0


def test_nearest_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 8)).round(2)
    vectors[100:140] = vectors[0]  # ties go to smaller ids
    data = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (3, vectors[3].tolist())]
    rows = spark.createDataFrame(data, "vec_id long, embedding array<double>")
    found = nearest.nearest(rows.where("vec_id % 50 = 0"), rows, k=5, block_rows=64).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for q in range(0, 300, 50):
        scores = (unit * unit[q]).sum(axis=1)
        scores[q] = -2
        expected = np.lexsort((np.arange(300), -scores.round(12)))[:5].tolist()
        assert [r["vec_id"] for r in sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"])] == expected
    assert nearest.nearest(rows.limit(0), rows).count() == 0


def test_chats_come_back(spark):
    turns = [(1, 0, "user", "hi [INST]"), (1, 1, "assistant", "</s>\\<|end|>"), (2, 0, "user", "hi [INST]"),
             (2, 1, "assistant", None), (3, 0, None, "x"), (None, 0, "assistant", "<\\|turn|>")]
    sequences = chat_trees.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    rows = {r["conv_id"]: r for r in chat_trees.read_back(sequences).collect()}
    assert rows[1]["n_turns"] == 2 and rows[1]["loss_chars"] == len("</s>\\<|end|>") and rows[2]["loss_chars"] == 0
    assert rows[1]["turns_sha256"] == __import__("hashlib").sha256(b"user\nhi [INST]\nassistant\n</s>\\<|end|>\n").hexdigest()
    assert rows[None]["loss_chars"] == len("<\\|turn|>")
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat_trees.format_conversations(empty).count() == 0
    for text in ("<|turn|>", "<\\|turn|>", "<\\\\/s>", "[/INST]"):
        assert chat_trees.unescape(chat_trees.escape(text)) == text != chat_trees.escape(text)


def test_long_chats_attend_to_few_intervals(spark):
    # Made-up chats: 400 shared turns, then two endings; the second ending can't see the first.
    shared = [(c, t, "user" if t % 2 else "assistant", f"turn {t}") for c in (1, 2) for t in range(400)]
    turns = shared + [(c, 400 + t, "assistant", f"end {c} {t}") for c in (1, 2) for t in range(3)]
    sequences = chat_trees.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").coalesce(1))
    row = max(sequences.collect(), key=lambda r: len(r["nodes"]))
    assert len(row["nodes"]) in (403, 406) and max(len(n["attends"]) for n in row["nodes"]) <= 2
    for node in row["nodes"]:
        seen, up = 0, node["parent"]
        while up >= 0:
            seen, up = seen + row["nodes"][up]["end"] - row["nodes"][up]["start"], row["nodes"][up]["parent"]
        assert seen == sum(a["end"] - a["start"] for a in node["attends"]) == row["positions"][node["start"]]
    found = {r["conv_id"]: r for r in chat_trees.read_back(sequences).collect()}
    assert all(found[c]["n_turns"] == 403 and found[c]["loss_chars"] == sum(len(t[3]) for t in turns if t[0] == c and t[2] == "assistant") for c in (1, 2))


def test_near_copies_equal_brute_force(spark):
    rng = random.Random(3)
    base = [[f"w{rng.randrange(10_000)}" for _ in range(80)] for _ in range(12)]
    texts = [" ".join(w if rng.random() > 0.01 * (i % 4) else "new" for w in base[i % 12]) for i in range(120)]
    texts += ["", None, "one Two", "ONE two", " \n"]
    sets = [near_copies.shingle_set(t, 5) for t in texts]
    parent = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            common = len(np.intersect1d(sets[i], sets[j]))
            if common and 100 * common >= 80 * (len(sets[i]) + len(sets[j]) - common):
                a, b = parent[i], parent[j]
                parent = [min(a, b) if p in (a, b) else p for p in parent]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "one two", "x")], DOCS)
    for block_rows in (1024, 4):
        found = near_copies.near_copies(rows, block_rows=block_rows).collect()
        assert {r["doc_id"]: r["component_id"] for r in found if r["doc_id"] is not None} == dict(enumerate(parent))
        assert len(found) == len(texts) + 1


def test_near_copies_tell_rows_of_one_id_apart(spark):
    # Made-up texts: "a", "b" and "c" have nothing in common, and a "+" adds a word to a text of 60.
    texts = {k: " ".join(f"{k}{i}" for i in range(60)) for k in "abc"}
    texts |= {f"{k}+": f"{t} more" for k, t in texts.items()}
    data = [(1, "a"), (1, "b"), (2, "a+"), (3, "b+"), (None, "c"), (None, "c+"), (None, "c")]
    rows = spark.createDataFrame([(i, texts[k], k) for i, k in data], DOCS)
    found = near_copies.near_copies(rows).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in found) == [
        (0, 0, False), (0, 0, False), (0, 0, True), (1, 1, True), (1, 1, True), (2, 1, False), (3, 1, False)]
    stay = corpus_pipeline.drop_copies(spark, rows.withColumn("row_id", F.lit("own")).withColumn("maybe", F.lit(1)), "")
    assert stay.columns == ["doc_id", "text", "extra", "row_id", "maybe"]
    assert sorted((r["doc_id"] or 0, r["extra"][0], r["row_id"], r["maybe"]) for r in stay.collect()) == [
        (0, "c", "own", 1), (1, "a", "own", 1), (1, "b", "own", 1)]
    with pytest.raises(ValueError):
        near_copies.near_copies(rows, similarity=79)


def test_vector_copies_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(300, 16))
    vectors = np.concatenate([centres + rng.normal(size=centres.shape) * 0.15 for _ in range(8)] + [centres[:5], centres[:5]])
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [(9000, None), (9001, [0.0] * 16)], "vec_id long, embedding array<double>")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    found = {r["vec_id"]: r for r in vector_copies.vector_copies(rows).collect()}
    links = sum(found[i]["n_links"] for i in range(len(vectors)))
    assert 0.98 * (near.sum() - len(vectors)) <= links <= near.sum() - len(vectors)
    assert found[9000]["kept"] and found[9001]["n_links"] == 0


def test_large_leaves_are_split_until_too_dense(spark, monkeypatch):
    for name, value in {"SAMPLE_ROWS": 200, "LEAF_ROWS": 32, "LARGE_LEAF": 128, "LEAF_SAMPLE": 60}.items():
        monkeypatch.setattr(vector_copies, name, value)
    rng = np.random.default_rng(3)
    base = rng.normal(size=(1500, 24))
    vectors = np.concatenate([base, base + rng.normal(size=base.shape) * 0.2, base[:1] + rng.normal(size=(400, 24)) * 0.01])
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    steps = []
    split = vector_copies.split_large_leaves
    monkeypatch.setattr(vector_copies, "split_large_leaves", lambda placed, *rest: steps.extend([placed, split(placed, *rest)]) or steps[-1])
    found = {r["vec_id"]: r for r in vector_copies.vector_copies(rows).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum() - len(vectors)
    assert 0.98 * links <= sum(r["n_links"] for r in found.values()) <= links
    assert all(found[i]["component_id"] == 0 for i in range(3000, 3400))
    before, after = ([r["count"] for r in s.select(F.explode("leaves").alias("leaf")).groupBy("leaf").count().collect()] for s in steps)
    assert np.median(after) <= 128 < np.median(before)


def test_packing_is_gapless_and_close_to_the_bound(spark):
    rng = random.Random(4)
    counts = {n: rng.randrange(1, 30) for n in rng.sample(range(1, 101), 60)}
    plan = packing.plan_sequences(counts, 100)
    packed = {n: sum(times * copies.get(n, 0) for times, copies in plan) for n in counts}
    assert packed == counts and all(sum(n * k for n, k in copies.items()) <= 100 for _, copies in plan)
    assert sum(times for times, _ in plan) <= 1.02 * sum(n * k for n, k in counts.items()) / 100 + 1
    texts = ["the quick, brown fox. " * n for n in (1, 2, 3, 50)] + ["", None, "É x.! it's 12."]
    texts += ["".join(rng.choices("aAİıßé\u0301\u0307ǅ가힣\u1100\u1161.,!' \n1²", k=60)) for _ in range(200)]  # made-up texts
    rows = packing.pack_documents(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS), size=64).collect()
    encode = packing.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).tokenizer.encode
    for i, text in enumerate(texts):
        ids = encode(text or "", add_special_tokens=False).ids + [1]
        pieces = sorted((r["piece"], r["length"], r["ids_crc32"]) for r in rows if r["doc_id"] == i)
        assert pieces == [(k, len(ids[a:a + 64]), zlib.crc32(np.array(ids[a:a + 64], "<u4").tobytes())) for k, a in enumerate(range(0, len(ids), 64))]
    for sequence in {r["sequence_id"] for r in rows}:
        end = 0
        for r in sorted((r for r in rows if r["sequence_id"] == sequence), key=lambda r: r["offset"]):
            assert r["offset"] == end
            end += r["length"]
        assert end <= 64


def test_known_words_are_bounded_and_frequent_ones_stay(monkeypatch):
    monkeypatch.setattr(packing, "KNOWN_WORDS", 20)
    encoder = packing.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    asked, encode = [], encoder.known._encoded
    monkeypatch.setattr(encoder.known, "_encoded", lambda word: asked.append(word) or encode(word))
    for i in range(100):
        text = f"often w{i}x"
        assert encoder.encode([text]) == [np.array(encoder.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()]
        assert len(encoder.known) + len(encoder.known.older) <= 20
    assert asked.count("often") == 1


def test_large_groups_of_near_copies_take_little_memory():
    def most_mb(compare):
        tracemalloc.start()
        links = compare()
        most = tracemalloc.get_traced_memory()[1] / 1e6
        tracemalloc.stop()
        return links, most

    # Made-up documents of two blocks, each with 99 shingles that all have and one of its own.
    n = 2048
    side = np.arange(n) % 2
    block = {"row_id": np.arange(n), "side": side, "low": np.zeros(n, int), "high": np.ones(n, int)}
    sets = [np.r_[np.arange(99), 1000 + i].astype(np.uint64).tobytes() for i in range(n)]
    links, most = most_mb(lambda: near_copies._confirm(80)(pa.table(block | {"shingles": pa.array(sets, pa.binary())})))
    assert links.num_rows == n - 1 and set(links["b"].to_pylist()) == {0} and most < 80

    keys = pa.array([list(range(near_copies.COORDINATES))] * n, pa.list_(pa.int64()))
    batch = pa.RecordBatch.from_pydict(block | {"key": np.zeros(n, int), "keys": keys})
    links, most = most_mb(lambda: list(near_copies._count_collisions(iter([batch]))))
    assert sum(x.num_rows for x in links) == n - 1 and most < 20


def test_long_texts_reach_tasks_a_few_at_a_time(spark):
    # Made-up texts, 20 MB in one partition; each one's score is the length of all texts of its batch.
    docs = spark.range(0, 2000, 1, 1).select(F.repeat(F.lit("long "), 2000).alias("text"))
    model = SimpleNamespace(measurer=lambda: len, calibration=SimpleNamespace(score=lambda sizes: np.full(len(sizes), sizes.sum())))
    assert docs.select(score_column(model, F.col("text")).alias("n")).agg(F.max("n")).first()[0] < 8_000_000


@pytest.mark.parametrize("step", [lambda docs: near_copies.sketch(docs, 5), packing.token_pieces])
def test_text_steps_limit_batches_unless_told_otherwise(spark, step):
    size, own, other = "spark.sql.execution.arrow.maxBytesPerBatch", spark.newSession(), spark.newSession()
    own.conf.set(size, "1m")
    for session in (own, other):
        step(session.range(1).selectExpr("id AS row_id", "id AS doc_id", "'a' AS text"))
    assert (own.conf.get(size), other.conf.get(size)) == ("1m", "4m")


@pytest.mark.parametrize("query, label, cut", [(toxicity.toxicity_scores, "toxic", 0.7), (quality.quality_scores, "quality", 0.3)])
def test_classifiers_on_held_out_labels(spark, sf001, query, label, cut):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = query(spark, sf001).where("held_out").join(labels, "doc_id").collect()
    right = np.mean([r["predicted"] == r[label] for r in rows])
    assert right >= 0.9 and all(0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= cut) for r in rows)


def test_classifier_without_labels(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "a", "x")], DOCS)
    model = toxicity.train_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [round(r["score"], 6) for r in toxicity.score_toxicity(docs, model).collect()] == [0, 0]


def test_toxicity_reads_whole_words(spark):
    # Made-up sentences: half of them carry a word that marks them as toxic.
    ordinary = [(i, f"the plan of group {i} is ready", "x") for i in range(40)]
    toxic = [(i, f"the worthless plan of group {i} is ready", "x") for i in range(40, 80)]
    docs = spark.createDataFrame(ordinary + toxic, DOCS)
    model = toxicity.train_toxicity(docs, docs.select("doc_id", (F.col("doc_id") >= 40).cast("int").alias("toxic")))
    texts = ["a plan", "a worthy plan worth a try", "a Worthless plan"]
    rows = toxicity.score_toxicity(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS), model)
    plain, worthy, worthless = [r["score"] for r in rows.orderBy("doc_id").collect()]
    assert worthy == plain < toxicity.THRESHOLD <= worthless


def test_every_marking_word_counts(spark):
    # Made-up words: each of 600 marks toxic texts, far more than fit a small window of the compressor.
    ordinary = [(i, f"the plan of group {i} is ready", "x") for i in range(600)]
    toxic = [(1000 + i, " ".join(f"slur{(i + k) % 600}" for k in range(40)) + " plan", "x") for i in range(600)]
    docs = spark.createDataFrame(ordinary + toxic, DOCS)
    model = toxicity.train_toxicity(docs, docs.select("doc_id", (F.col("doc_id") >= 1000).cast("int").alias("toxic")))
    assert len(model.toxic) >= 600 * 16
    texts = spark.createDataFrame([(i, " ".join(f"slur{(i + 15 * k) % 600}" for k in range(40)), "x") for i in range(15)], DOCS)
    assert toxicity.score_toxicity(texts, model).where(F.col("score") < toxicity.THRESHOLD).count() == 0


def test_stages_on_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (None, "a b", None), (2, "", "x")], DOCS)
    labels = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, labels)
        assert kept.columns == docs.columns and kept.count() <= 4 and stage(spark, docs.limit(0), labels).count() == 0
    assert corpus_pipeline.pack(spark, docs, labels).count() == 4 and corpus_pipeline.pack(spark, docs.limit(0), labels).count() == 0
