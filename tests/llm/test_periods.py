"""Periodic runs against a search through all periods.  All texts are made up for the tests."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from pointshape.llm import periods


def all_runs(words: list) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i < len(words) - period:
            stop = i
            while stop < len(words) - period and words[stop] == words[stop + period]:
                stop += 1
            length = stop - i + period
            smaller = any(words[i : i + length - p] == words[i + p : i + length] for p in range(1, period))
            if length >= max(6, 4 * period) and not smaller:
                found.append((i, length, period))
            i = max(stop, i + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def some_texts() -> list[list[str]]:
    """Random words from small vocabularies, most of them with a periodic end."""
    random = np.random.default_rng(11)
    texts = []
    for _ in range(400):
        n = int(random.integers(0, 120))
        words = [f"w{x}" for x in random.integers(0, random.choice([1, 2, 3, 50]), n)]
        if n and random.random() < 0.7:
            start = int(random.integers(0, n))
            period = int(random.integers(1, (n - start) // 3 + 2))
            words = [words[i] if i < start else words[start + (i - start) % period] for i in range(n)]
        texts.append(words)
    return texts


def test_runs_match_a_search_through_all_periods(spark):
    texts = some_texts()
    rows = [(i, " \n".join(words), "clash") for i, words in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    found = periods.with_runs(docs).withColumn("best", periods.strongest(F.col("runs"))).collect()
    assert len(found) == len(texts)
    for row in found:
        words = texts[row.doc_id]
        runs = all_runs(words)
        again = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(run) for run in row.runs] == runs
        assert row.n_words == len(words)
        assert row.collapsed == " ".join(word for i, word in enumerate(words) if i not in again)
        assert (row.best is None) == (not runs)
        if runs:
            assert tuple(row.best) == max(runs, key=lambda run: (run[1] / run[2], -run[0], -run[2]))


def test_odd_texts_have_no_runs(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, " \t\n"), (3, "one two")], "doc_id long, text string")
    found = periods.with_runs(docs).collect()
    assert [row.runs for row in found] == [[]] * 4 and [row.collapsed for row in found] == ["", "", "", "one two"]
    assert periods.with_runs(docs.where("doc_id > 9")).collect() == []


def test_a_very_long_text_collapses_to_its_period(spark):
    docs = spark.range(1).select(F.repeat(F.lit("one two three "), 200_000).alias("text"))
    row = periods.with_runs(docs).first()
    assert [tuple(run) for run in row.runs] == [(0, 600_000, 3)] and row.collapsed == "one two three"
