"""Prepare a document table for training: quality, near copies, repeated passages, packing.

Each stage takes (spark, docs, folder), where ``folder`` holds the stored tables, and works on
all documents that the stage before has kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointshape.llm import near_copies, packing, quality, repeats
from pointshape.llm.shared import stored


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the line field finds good; it learns from the labelled ones among them."""
    model = quality.learn(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality.score(docs, model).where(F.col("score") >= quality.THRESHOLD).drop("score")


def one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each component of near copies."""
    gone = near_copies.near_copies(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages of 50 words that an earlier document has; texts that lose nothing stay as they are."""
    cut = F.col("n_removed") > 0
    found = repeats.remove_repeats(docs)
    text = F.when(cut, F.col("kept_text")).otherwise(F.col("text"))
    n_chars = F.when(cut, F.length("kept_text").cast("long")).otherwise(F.col("n_chars"))
    return found.withColumns({"text": text, "n_chars": n_chars}).select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences of 1024 tokens."""
    return packing.pack(docs, packing.read_tokenizer())


STAGES = [
    ("quality", good_documents),
    ("near copies", one_of_near_copies),
    ("repeated passages", without_repeats),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
