"""Merkle trees, paths and roots against trees built node by node.  All rows are made up for the tests."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from pointshape.llm import manifest


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def root_of(nodes: list[str], fanout: int) -> str:
    while len(nodes) > 1:
        nodes = [digest(*nodes[i : i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0]


@pytest.mark.parametrize(("fanout", "levels"), [(2, 12), (2, 2), (3, 1)])
def test_every_path_leads_to_the_root(spark, fanout, levels):
    rows = [(i * 7 % 101, "en", f"text {i}") for i in range(101)] + [(1, None, None), (None, "ü", ""), (None, "ü", "x"), (5, "z", "lone")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, path string").repartition(5)
    leaves = docs.select("doc_id", "lang", manifest.record_digest("doc_id", "lang", "path").alias("leaf"))
    proofs = manifest.prove(leaves, "lang", "doc_id", shape=manifest.Shape(fanout, levels))
    found = proofs.withColumn("folded", manifest.fold(F.col("leaf"), F.col("path"))).collect()
    value = lambda x: "-" if x is None else f"{len(str(x).encode())}:{x}"
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, digest(*map(value, row))))
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    subroots = {lang: root_of([leaf for *_, leaf in sorted(groups[lang])], fanout) for lang in order}
    root = root_of([subroots[lang] for lang in order], fanout)
    assert len(found) == len(rows) and {row.leaf for row in found} == {leaf for group in groups.values() for *_, leaf in group}
    assert all((row.subroot, row.root, row.folded) == (subroots[row.lang], root, root) for row in found)


def test_an_empty_table_and_a_single_row(spark):
    one = spark.createDataFrame([(1, "a", "leaf", "old")], "doc_id long, lang string, leaf string, root string")
    assert manifest.prove(one.where("doc_id = 2"), "lang", "doc_id").collect() == []
    row = manifest.prove(one, "lang", "doc_id").first()
    assert (row.subroot, row.root, row.path) == ("leaf", "leaf", [])


def test_a_changed_row_no_longer_leads_to_the_root(spark):
    rows = spark.range(50).select(F.col("id"), F.lit("g").alias("g"), manifest.record_digest("id").alias("leaf"))
    changed = manifest.record_digest((F.col("id") + (F.col("id") == 7).cast("int")))
    proofs = manifest.prove(rows, "g", "id").where(manifest.fold(changed, F.col("path")) != F.col("root"))
    assert [row.id for row in proofs.collect()] == [7]
