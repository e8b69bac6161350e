"""The set similarity join against all pairs.  All texts are made up for the tests."""

from __future__ import annotations

import re

import numpy as np
import pytest

from pointshape.llm import similar_sets

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def some_texts() -> list[tuple[int, str | None]]:
    """A crowd of copies with up to a tenth of their words changed, copies of these, and odd texts."""
    random = np.random.default_rng(5)
    original = [f"w{x}" for x in random.integers(0, 3000, 150)]
    texts = [(1, None), (2, ""), (3, "\t\n"), (4, "One two"), (5, "one  TWO"), (6, "one"), (7, "a b c d e f g h i j k l"), (8, "A b c d e f g h i j k l m")]
    crowd = []
    for key in range(100, 220):
        words = list(original)
        for place in random.choice(150, int(random.integers(0, 8)), replace=False):
            words[place] = f"new{key}"
        crowd.append(words[: int(random.integers(130, 151))])
        texts.append((key, " ".join(crowd[-1])))
    for key in range(300, 330):
        words = list(crowd[key % 120])
        words[int(random.integers(0, 120))] = f"newer{key}"
        texts.append((key, " ".join(words)))
    return texts + [(key, " ".join(f"w{x}" for x in random.integers(0, 3000, 60))) for key in range(400, 420)]


def components_by_all_pairs(texts: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    sets = {}
    for key, text in texts:
        words = WORD.findall((text or "").lower())
        sets[key] = {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
    root = {key: key for key in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if root[a] < root[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    root[b], changed = root[a], True
                elif root[b] < root[a] and sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    root[a], changed = root[b], True
    return {key: (len(sets[key]), root[key]) for key in sets}


@pytest.mark.parametrize("rows", [1024, 16])
def test_components_match_all_pairs(spark, monkeypatch, rows):
    monkeypatch.setattr(similar_sets, "ROWS", rows)
    texts = some_texts()
    docs = spark.createDataFrame([(*row, 0) for row in texts], "doc_id long, text string, n_shingles int").repartition(4)
    found = {row.doc_id: (row.n_shingles, row.component_id) for row in similar_sets.similar_sets(docs).collect()}
    assert found == components_by_all_pairs(texts)


def test_repeated_and_missing_keys(spark):
    words = " ".join(f"w{i}" for i in range(40))
    rows = [(5, words), (5, words), (5, "another text with this key"), (7, words), (9, "another text with this key"), (None, words)]
    found = similar_sets.similar_sets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((row.doc_id, row.component_id) for row in found) == [(5, 5)] * 3 + [(7, 5), (9, 5)]
    assert similar_sets.similar_sets(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_linked_sets_always_share_a_part():
    random = np.random.default_rng(3)
    for size in [1, 2, 9, 10, 11, 19, 20, 57, 300, 1000]:
        for _ in range(20):
            one = np.unique(random.integers(1, 2**62, size, dtype=np.uint64))
            least = -(-len(one) * 9 // 10)
            fewer = one[np.sort(random.permutation(len(one))[:least])]
            parts, ends = similar_sets.equal_parts(np.concatenate([one, fewer]), np.array([0, len(one), len(one) + len(fewer)]))
            assert set(parts[: ends[1]].tolist()) & set(parts[ends[1] :].tolist())
