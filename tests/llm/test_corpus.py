"""Corpus operators against brute force and round trips.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pointshape.llm import fingerprints, licenses, likelihood, near_copies, neighbours, packing, quality, repeats, tokenize_bytes, urls
from pointshape.llm.shared import stored

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def some_words(seed: int, n: int) -> list[str]:
    return [f"w{x}" for x in np.random.default_rng(seed).integers(0, 5000, n)]


PASSAGE = some_words(1, 120)
CHANGED = [*PASSAGE[:60], "new", *PASSAGE[61:]]
TEXTS = [
    (1, " ".join(PASSAGE)),
    (2, " ".join(PASSAGE)),
    (3, " ".join(CHANGED)),
    (4, " ".join(some_words(2, 40) + PASSAGE[:70] + some_words(3, 40))),
    (5, ""),
    (6, None),
    (7, " \n\t "),
    (8, "one two"),
    (9, "One  two"),
    (10, "é ü 日本 it's <|endoftext|>  x\n"),
    (11, "spam " * 3000),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(TEXTS, "doc_id long, text string").withColumn("key", F.lit("clash")).repartition(3)


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def test_near_copies_match_all_pairs(docs):
    sets = {}
    for key, text in TEXTS:
        words = WORD.findall((text or "").lower())
        sets[key] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {key: key for key in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = by_id(near_copies.near_copies(docs))
    assert {k: (r.n_shingles, r.component_id, r.kept) for k, r in found.items()} == {
        k: (len(sets[k]), root[k], k == root[k]) for k in sets
    }


def test_crowds_of_different_copies_are_linked_through_their_originals(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "_NODE", 20)
    monkeypatch.setattr(near_copies, "_DEPTH", 2)

    def copies(original: list[str], first: int, n: int) -> list[tuple[int, list[str]]]:
        """Texts that share three quarters with the original, but less with each other."""
        found = []
        for key in range(first, first + n):
            text = list(original)
            for place in np.random.default_rng(key).choice(40, 5, replace=False):
                text[place * 5] = f"new{key}"
            found.append((key, text))
        return found

    original = some_words(7, 200)
    second = copies(original, 100, 300)
    rows = [*second, (900, original), *copies(second[50][1], 1000, 60), (2000, some_words(8, 200))]
    found = near_copies.near_copies(spark.createDataFrame([(k, " ".join(x)) for k, x in rows], "doc_id long, text string"))
    assert {k: r.component_id for k, r in by_id(found).items()} == {k: 2000 if k == 2000 else 100 for k, _ in rows}


@pytest.mark.parametrize("crowd", [2000, 1])
def test_repeats_match_a_list_of_all_windows(docs, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "_CROWD", crowd)
    words = {key: WORD.findall(text or "") for key, text in TEXTS}
    first = {}
    for key in sorted(words):
        for i in range(len(words[key]) - 49):
            first.setdefault(tuple(words[key][i : i + 50]), key)
    found = by_id(repeats.remove_repeats(docs))
    for key, own in words.items():
        gone = {i + k for i in range(len(own) - 49) if first[tuple(own[i : i + 50])] < key for k in range(50)}
        assert found[key].n_removed == len(gone)
        assert found[key].kept_text == " ".join(x for i, x in enumerate(own) if i not in gone)


def test_tokens_match_the_tokenizers_library_and_decode_to_the_text(docs):
    path = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(path, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    ranks = tokenize_bytes.read_ranks(os.path.join(path, "byte_bpe_50k.tiktoken"))
    for row in tokenize_bytes.decode(tokenize_bytes.encode(docs, ranks), ranks).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded.decode() == (row.text or "")
    tokenizer.encode_special_tokens = False  # the library's default
    pieces = packing.pack(docs, packing.read_tokenizer()).toPandas().sort_values(["doc_id", "start"])
    for key, text in TEXTS:
        ids = np.frombuffer(b"".join(pieces[pieces.doc_id == key].ids), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    pieces = pieces.sort_values(["sequence_id", "offset"])
    placed = pieces.groupby("sequence_id").length
    assert placed.sum().max() <= 1024
    assert (placed.cumsum() - pieces.length == pieces.offset).all()


def test_links_that_are_stars_are_not_linked_again(spark, monkeypatch):
    written = []
    monkeypatch.setattr(near_copies, "stored", lambda df, name: written.append(name) or stored(df, name))
    links = lambda *rows: spark.createDataFrame(rows, "doc long, root long")
    found = near_copies.connected(links((5, 1), (5, 1), (7, 1), (9, 8), (3, 3)))
    assert sorted(map(tuple, found.collect())) == [(5, 1), (7, 1), (9, 8)]
    assert written == ["links"]
    found = near_copies.connected(links((5, 1), (5, 2), (7, 5), (9, 8), (8, 9), (7, 10), (11, 10)))
    assert sorted(map(tuple, found.collect())) == [(2, 1), (5, 1), (7, 1), (9, 8), (10, 1), (11, 1)]


def test_large_nodes_branch_without_a_join(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "_NODE", 20)
    written = []
    monkeypatch.setattr(near_copies, "stored", lambda df, name: written.append((name, df)) or stored(df, name))
    common = some_words(1, 30)
    rows = [(i, " ".join(common + some_words(i + 2, 60))) for i in range(60)]
    found = near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.where("component_id = doc_id and kept").count() == 60
    plans = [df._jdf.queryExecution().executedPlan().toString() for name, df in written if name == "nodes"]
    levels = [plan for plan in plans if "MapInArrow" in plan]
    assert len(levels) > 1 and not any("Exchange" in plan or "Join" in plan for plan in levels)


def test_only_wanted_texts_are_cut_into_shingles(spark):
    rows = [(i, " ".join(some_words(i, 20))) for i in range(200)]
    table = spark.createDataFrame(rows, "doc long, text string")
    found = near_copies.shingle_sets(table, table.where("doc % 50 = 3").select("doc"))
    assert {r.doc: len(r.shingles) for r in found.collect()} == {k: 16 * 8 for k in (3, 53, 103, 153)}


def test_base_likelihood_is_exact_and_scores_are_probabilities(docs):
    tokens = {key: [*WORD.findall((text or "").lower()), "\n"] for key, text in TEXTS}
    seen = Counter(x for key in tokens if key != 3 for x in tokens[key])
    total, scale = sum(seen.values()), sum(seen.values()) + len(seen) + 1
    for key, row in by_id(likelihood.text_likelihood(docs, F.col("doc_id") != 3)).items():
        assert (row.n_tokens, row.train_tokens) == (len(tokens[key]), total)
        assert row.n_known == sum(x in seen for x in tokens[key])
        assert row.base_score == pytest.approx(sum(math.log10((seen[x] + 1) / scale) for x in tokens[key]))
        assert row.score < 0


def test_likelihood_prefers_the_word_order_of_the_corpus(spark):
    seen = some_words(5, 400)
    rows = [(1, " ".join(seen)), (2, " ".join(some_words(6, 400))), (10, " ".join(seen[:99])), (11, " ".join(seen[98::-1]))]
    found = by_id(likelihood.text_likelihood(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 10))
    assert found[10].base_score == pytest.approx(found[11].base_score)
    assert found[10].score > found[11].score + 50 and found[10].score > found[10].base_score


def test_pairs_of_rare_words_count_as_much_as_those_of_frequent_words(spark, monkeypatch):
    seen = some_words(5, 400)
    rows = [(1, " ".join(seen)), (2, "the " * 400), (10, " ".join(seen[:99]))]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    scores = []
    for frequent in (1 << 20, 50):
        monkeypatch.setattr(likelihood, "_FREQUENT", frequent)
        scores.append({k: r.score for k, r in by_id(likelihood.text_likelihood(table, F.col("doc_id") < 10)).items()})
    assert scores[0] == pytest.approx(scores[1])


def test_likelihood_mixes_contexts_of_two_words_however_texts_are_partitioned(spark):
    rows = [(i, f"n{i} " + "a b c . x b d . " * 9) for i in range(60)]
    rows += [(100, "a b c . x b d . " * 9), (101, "a b d . x b c . " * 9)]  # the same pairs of neighbours
    table = spark.createDataFrame(rows, "doc_id long, text string")
    one, many = (by_id(likelihood.text_likelihood(table.repartition(n), F.col("doc_id") < 100)) for n in (1, 5))
    assert one[100].score > one[101].score + 5
    assert {k: r.score for k, r in one.items()} == pytest.approx({k: r.score for k, r in many.items()}, rel=1e-3)


def test_a_few_large_counters_do_not_widen_the_others():
    counts = np.arange(1 << 16) % 200
    counts[[5, 70, 65535]] = 256, 70_000, 1 << 40
    data = likelihood._packed(3, counts)["counts"][0].as_py()
    assert len(data) < 1.01 * len(counts) and (likelihood._unpacked(3, data) == counts).all()


def test_hashes_are_found_at_their_places():
    items = np.sort(np.random.default_rng(3).integers(0, 1 << 63, 5000, dtype=np.uint64) * np.uint64(2))
    for some in (items, np.zeros(1, np.uint64)):
        ids = np.concatenate([some, some + np.uint64(1), np.array([2**64 - 1], np.uint64)])
        at, there = likelihood.Places(some).find(ids)
        assert (at == np.searchsorted(some, ids)).all() and there.tolist() == [True] * len(some) + [False] * (len(some) + 1)


def test_likelihood_without_training_texts(spark):
    rows = [(1, "a b"), (1, None), (None, "a")]
    found = likelihood.text_likelihood(spark.createDataFrame(rows, "doc_id long, text string"), F.lit(None).cast("boolean")).collect()
    assert sorted(row.n_tokens for row in found) == [1, 2, 3] and all(row.n_known == 0 and row.score < 0 for row in found)


def test_nearest_vectors_match_brute_force(spark):
    points = np.random.default_rng(4).normal(size=(3000, 6)).round(1)
    points[1000:1100] = points[7]  # many copies
    rows = [(i, x.tolist()) for i, x in enumerate(points)]
    odd = [(9001, None), (9002, [0.0] * 6), (9003, [float("nan")] * 6), (9004, [None] * 6)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest(vectors, vectors.where("vec_id % 500 = 0"), k=5).toPandas()
    for query in range(0, 3000, 500):
        scores = (points * points[query]).sum(axis=1)
        scores[query] = -np.inf
        best = np.sort(scores)[::-1][:5]
        own = found[found.query_id == query].sort_values("rank")
        assert np.allclose(own.score, best) and query not in set(own.vec_id)


def test_ties_between_many_different_vectors_go_to_the_smaller_key(spark):
    points = (np.random.default_rng(9).permutation(np.arange(1, 4096))[:, None] >> np.arange(12) & 1).astype(float)
    vectors = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(points)], "vec_id long, embedding array<double>")
    found = neighbours.nearest(vectors, vectors.where("vec_id % 500 = 0"), k=5).toPandas().sort_values("rank")
    for query in range(0, 4095, 500):
        scores = points @ points[query]
        scores[query] = -1
        assert found[found.query_id == query].vec_id.tolist() == np.lexsort((np.arange(len(points)), -scores))[:5].tolist()


def test_quality_is_learned_from_labels(spark):
    good = [(i, "\n".join(" ".join(some_words(i * 9 + k, 12)) + "." for k in range(5)), 1) for i in range(60)]
    bad = [(i, "\n".join("BUY!! " * 12 for _ in range(5)), 0) for i in range(60, 120)]
    table = spark.createDataFrame(good + bad + [(200, None, 1), (201, "", None)], "doc_id long, text string, quality int")
    model = quality.learn(table.select("doc_id", "text"), table.select("doc_id", "quality"))
    for row in quality.score(table, model).where("doc_id < 200").collect():
        assert (row.score >= quality.THRESHOLD) == (row.quality == 1)


def test_licences_are_found_in_lines_and_passages(spark):
    rows = [(1, "Some text.\nReleased under the MIT License.\nMore."), (2, "Nothing here"), (3, None), (4, "")]
    found = licenses.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.unit, r.position, r.license) for r in found] == [(1, "line", 2, "MIT")]


def test_licences_are_found_whatever_punctuation_surrounds_them(spark):
    notices = [
        ("/* Released under the MIT License. */", "MIT"),
        ("<!-- Licensed under the Apache License, Version 2.0. -->", "Apache-2.0"),
        ("Licensed under CC-BY 4.0.", "CC-BY-4.0"),
    ]
    found = licenses.scan(spark.createDataFrame([(i, x) for i, (x, _) in enumerate(notices)], "doc_id long, text string"))
    assert {k: (r.license, r.dice) for k, r in by_id(found).items()} == {i: (x, 1.0) for i, (_, x) in enumerate(notices)}


def test_fingerprints_follow_edits(docs):
    found = by_id(fingerprints.follow_edits(docs))
    texts = [(key, text or "") for key, text in TEXTS]
    for (key, text), (_, after) in zip(texts, texts[1:] + texts[:1]):
        quarter = len(text) // 4
        edited = text[: len(text) - quarter] + after[:quarter]
        assert found[key].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert found[1].fingerprint == found[2].fingerprint and found[1].near_next == 1


def test_longest_url_rule_decides(spark):
    cases = [
        ("http://a.EXAMPLE.com/en/1", "example.com/en/", "block"),
        ("http://www.example.com/en/1?x", "www.example.com/en/", "allow"),
        ("http://example.com", None, "allow"),
        ("https://x.net/fr/2#top", "net/fr/", "block"),
        (None, None, "allow"),
        ("no address", None, "allow"),
    ]
    pages = spark.createDataFrame([(i, url) for i, (url, _, _) in enumerate(cases)], "page_id long, url string")
    found = {r.page_id: (r.rule, r.verdict) for r in urls.judge(pages).collect()}
    assert found == {i: (rule, verdict) for i, (_, rule, verdict) in enumerate(cases)}


def test_long_runs_of_white_space_and_special_strings(spark):
    """The tokenizers library takes such runs too, though not the two million below."""
    spaces = " \t\n\u3000\xa0" * 1200
    texts = [spaces, f"a{spaces}b", f"a{spaces} b", f"{spaces}<|endoftext|>{spaces}x", "<|endoftext|>", f"日本{spaces}é", "日本語" * 3000, "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    path = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(path, "byte_bpe_50k.json"))
    pieces = packing.pack(docs, packing.read_tokenizer()).toPandas().sort_values(["doc_id", "start"])
    for key, text in enumerate(texts):
        ids = np.frombuffer(b"".join(pieces[pieces.doc_id == key].ids), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    ranks = tokenize_bytes.read_ranks(os.path.join(path, "byte_bpe_50k.tiktoken"))
    tokenizer.encode_special_tokens = True
    for row in tokenize_bytes.decode(tokenize_bytes.encode(docs, ranks), ranks).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == tokenizer.encode(row.text or "", add_special_tokens=False).ids
    long = spark.range(1).select(F.concat(F.lit("x"), F.repeat(F.lit(" "), 2_000_000), F.lit("y")).alias("text"))
    row = tokenize_bytes.decode(tokenize_bytes.encode(long, ranks), ranks).first()
    assert row.decoded.decode() == row.text


@pytest.mark.parametrize("partitions", ["1", "8"])
def test_every_text_is_followed_once(spark, monkeypatch, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        for n in (1, 3):
            texts = [f"{letter} " * 40 for letter in "abc"[:n]]
            found = by_id(fingerprints.follow_edits(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
            for i, text in enumerate(texts):
                assert found[i].edited_sha256 == hashlib.sha256((text[:60] + texts[(i + 1) % n][:20]).encode()).hexdigest()
                assert found[i].near_next == (n == 1)
        same = spark.createDataFrame([(1, "a b"), (1, "a b"), (1, None)], "doc_id long, text string")
        assert fingerprints.follow_edits(same).where("near_next IS NOT NULL").count() == 3
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_quality_without_usable_labels(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None), (3, "")], "doc_id long, text string")
    for labels in ([], [(2, 1), (3, 0)], [(9, 1)]):
        model = quality.learn(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
        assert all(0 <= row.score <= 1 for row in quality.score(docs, model).collect())
