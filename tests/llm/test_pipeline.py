"""The corpus pipeline from documents to packed sequences.  All texts and labels are made up for the tests."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int = 150) -> str:
    words = [f"word{x}" for x in np.random.default_rng(seed).integers(0, 3000, n)]
    return ". ".join(" ".join(words[i : i + 12]) for i in range(0, n, 12)) + "."


def stored_tables(spark, docs: list[tuple], labels: list[tuple]) -> str:
    folder = tempfile.mkdtemp()
    rows = [(key, text, "en", None, None if text is None else len(text)) for key, text in docs]
    spark.createDataFrame(rows, DOCS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_bad_texts_copies_and_repeated_passages_go(spark):
    good = [(i, prose(i)) for i in range(60)]
    bad = [(i, "\n".join(["BUY NOW!!! $$$ " * 9] * 6)) for i in range(100, 140)]
    shared = " ".join(prose(999, 80).split())
    extra = [(200, prose(5)), (201, f"{prose(301)} {shared}"), (202, f"{prose(302)} {shared} {prose(303)}"), (203, None), (204, "")]
    labels = [(i, 1, 0) for i, _ in good] + [(i, 0, 0) for i, _ in bad]
    folder = stored_tables(spark, good + bad + extra, labels)
    kept, texts = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, kept, folder)
        assert after.columns == kept.columns
        kept = corpus_pipeline.stored(after, "test")
        texts[name] = {row.doc_id: row.text for row in kept.collect()}
    assert {i for i, _ in good} | {200, 201, 202} <= texts["quality"].keys() and not texts["quality"].keys() & {i for i, _ in bad}
    assert texts["quality"].keys() - texts["near copies"].keys() == {200}
    last = texts["repeated passages"]
    assert last[201] == extra[1][1] and shared not in last[202] and len(last[202].split()) == 300
    pieces = corpus_pipeline.run(spark, folder).toPandas()
    assert set(pieces.doc_id) == last.keys() and pieces.groupby("sequence_id").length.sum().max() <= 1024


@pytest.mark.parametrize("docs", [[], [(1, None), (2, ""), (2, ""), (3, "a b"), (3, "a b")]])
def test_no_documents_and_no_labels(spark, docs):
    found = corpus_pipeline.run(spark, stored_tables(spark, docs, [])).collect()
    assert {row.doc_id for row in found} == {key for key, _ in docs}
