"""Document quality from a conditional random field over lines.

A linear chain of two states labels every line of a text good or bad, from measures of the
line itself and of its neighbours and from how labels follow each other.  Forward-backward
gives each line's probability of being good; their mean, weighted by line length, is the
document's quality, and a logistic curve fitted to document labels turns it into a score.

The chain learns from labelled documents, whose lines all take their document's label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointshape.llm.words import mix, raw_bytes, small_batches, words_of

TRAINING_DOCUMENTS = 4000  # the most labelled documents that the model learns from
THRESHOLD = 0.3
N_MEASURES = 31  # ten of the line itself, ten of each neighbour, and a constant

_KINDS = np.zeros((7, 256), bool)
_KINDS[0, 65:91] = True  # capitals
_KINDS[1, 48:58] = True  # digits
_KINDS[2, [33, 44, 46, 58, 59, 63, 39, 45]] = True  # punctuation
_KINDS[3, [*range(34, 39), *range(40, 44), 47, *range(60, 63), 64, *range(91, 97), *range(123, 127)]] = True  # symbols
_KINDS[4, [9, 10, 11, 12, 13, 32]] = True
_KINDS[5, 33] = True  # exclamation marks
_KINDS[6, 124] = True  # bars, as between the entries of menus


def line_measures(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Measures of every line that has a word, with those of its neighbours; line lengths; and the row offsets."""
    words = words_of(texts)
    _, offsets = raw_bytes(texts)
    data = words.data
    starts = np.union1d(offsets[:-1][np.diff(offsets) > 0], np.flatnonzero(data[:-1] == 10) + 1)
    first_word = np.searchsorted(words.starts, starts)
    n_words = np.diff(np.append(first_word, len(words.starts)))
    if not len(starts):
        return np.zeros((0, N_MEASURES)), np.zeros(0), np.zeros(len(offsets), int)
    size = np.diff(np.append(starts, len(data))).astype(float)
    counts = [np.add.reduceat(kind[data], starts, dtype=np.int64) for kind in _KINDS]
    row = np.searchsorted(offsets, starts, "right") - 1
    hashes = np.append(words.hashes(), np.uint64(0))
    sums = np.add.reduceat(hashes, first_word)
    stutter = np.append(hashes[1:] == hashes[:-1], False)
    line = mix(sums + mix(row.astype(np.uint64)))
    _, first, again = np.unique(line, return_index=True, return_inverse=True)
    repeated = first[again] != np.arange(len(line))
    keep = n_words > 0
    letters = np.maximum(size - counts[4], 1)
    own = np.column_stack(
        [*(np.sqrt(c / letters) for c in counts[:4]), np.sqrt(counts[5] / letters), np.sqrt(counts[6] / letters)]
        + [np.add.reduceat(stutter, first_word, dtype=np.int64) / np.maximum(n_words, 1)]
        + [np.log1p(size) / 5, np.minimum(letters / np.maximum(n_words, 1), 30) / 10, repeated]
    )[keep]
    rows = np.searchsorted(row[keep], np.arange(len(offsets)))
    before, after = np.vstack([own[:1] * 0, own[:-1]]), np.vstack([own[1:], own[:1] * 0])
    before[rows[:-1][np.diff(rows) > 0]] = 0
    after[rows[1:][np.diff(rows) > 0] - 1] = 0
    return np.hstack([own, before, after, np.ones((len(own), 1))]), size[keep], rows


@dataclass
class LineField:
    """``weights`` give a line's log odds of good, ``follow[a, b]`` the weight of label b after a; ``curve`` scores documents."""

    weights: np.ndarray
    follow: np.ndarray
    curve: np.ndarray
    share_good: float

    def messages(self, odds: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log ratios of good to bad from each line's past (itself included) and from its future, all rows in step."""
        t = np.exp(self.follow)
        counts = np.diff(rows)
        order = np.argsort(-counts, kind="stable")
        start, counts = rows[:-1][order], counts[order]
        past, future = odds.copy(), np.zeros(len(odds))
        active = [int(np.searchsorted(-counts, -step)) for step in range(1, int(counts[0]) + 1 if len(counts) else 1)]
        for step, n in enumerate(active[1:], 1):
            at = start[:n] + step
            r = np.exp(np.clip(past[at - 1], -30, 30))
            past[at] += np.log((t[0, 1] + r * t[1, 1]) / (t[0, 0] + r * t[1, 0]))
        for step, n in enumerate(active[1:], 1):
            at = start[:n] + counts[:n] - 1 - step
            r = np.exp(np.clip(future[at + 1] + odds[at + 1], -30, 30))
            future[at] = np.log((t[1, 0] + r * t[1, 1]) / (t[0, 0] + r * t[0, 1]))
        return past, future

    def line_quality(self, measures: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Each line's probability of being good, given the whole text."""
        past, future = self.messages(measures @ self.weights, rows)
        return sigmoid(past + future)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Each text's score from 0 to 1; one without words gets the share of good documents."""
        measures, size, rows = line_measures(texts)
        if not len(measures):
            return np.full(len(texts), self.share_good)
        quality = weighted_mean(self.line_quality(measures, rows), size, rows)
        return np.where(np.diff(rows) > 0, sigmoid(self.curve[0] + self.curve[1] * logit(quality)), self.share_good)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def logit(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-4, 1 - 1e-4)
    return np.log(p / (1 - p))


def weighted_mean(values: np.ndarray, weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    total = lambda x: np.diff(np.append(0, np.cumsum(x))[rows])
    return total(values * weights) / np.maximum(total(weights), 1e-9)


def fit(texts: pa.Array, good: np.ndarray, steps: int = 200, rate: float = 0.1, decay: float = 1e-3) -> LineField:
    """Fit the chain by gradient ascent (Adam) on the likelihood of the line labels, then the curve on the documents."""
    measures, size, rows = line_measures(texts)
    label = np.repeat(good.astype(float), np.diff(rows))
    inner = np.ones(len(label), bool)
    inner[rows[:-1][np.diff(rows) > 0]] = False
    second = np.flatnonzero(inner)
    n = measures.shape[1]
    model = LineField(np.zeros(n), np.zeros((2, 2)), np.array([0.0, 1.0]), float(good.mean()) if len(good) else 1.0)
    if not len(label) or good.min() == good.max():
        return LineField(np.zeros(n), model.follow, np.array([logit(np.array(model.share_good)), 0.0]), model.share_good)
    seen = np.array([[((label[second - 1] == a) & (label[second] == b)).mean() if len(second) else 0 for b in (0, 1)] for a in (0, 1)])
    at, mean, square = np.zeros(n + 4), np.zeros(n + 4), np.zeros(n + 4)
    for step in range(1, steps + 1):
        model.weights, model.follow = at[:n], at[n:].reshape(2, 2)
        odds = measures @ model.weights
        past, future = model.messages(odds, rows)
        slope = measures.T @ (label - sigmoid(past + future)) / len(label)
        ahead = (odds + future)[second]
        joint = np.array([[a * past[second - 1] + b * ahead + model.follow[a, b] for b in (0, 1)] for a in (0, 1)])
        joint = np.exp(joint - joint.max(axis=(0, 1)))
        expected = (joint / joint.sum(axis=(0, 1))).mean(axis=2) if len(second) else seen
        slope = np.append(slope, (seen - expected).ravel()) - decay * at
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        at = at + rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    model.weights, model.follow = at[:n], at[n:].reshape(2, 2)
    full = np.diff(rows) > 0
    x = logit(weighted_mean(model.line_quality(measures, rows), size, rows))[full]
    design, wanted = np.column_stack([np.ones(len(x)), x]), good[full]
    for _ in range(25):  # Newton's method
        p = sigmoid(design @ model.curve)
        bend = design.T @ (design * (p * (1 - p))[:, None]) + 0.1 * np.eye(2)
        model.curve = model.curve + np.linalg.solve(bend, design.T @ (wanted - p) - 0.1 * model.curve)
    return model


def held_out(key: Column, folds: int = 5) -> Column:
    """Whether a document is kept from the training: a fifth of all, by a checksum of the key."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds == 0, F.lit(False))


def learn(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS, key: str = "doc_id", text: str = "text") -> LineField:
    """Fit a model on at most ``most`` labelled documents outside the held-out fifth, drawn by a hash of the key."""
    labels = labels.where(F.col("quality").isNotNull() & F.col(key).isNotNull() & ~held_out(F.col(key)))
    drawn = labels.select(key, F.col("quality").alias("good")).orderBy(F.xxhash64(key), key, "good").limit(most)
    sample = docs.select(key, text).join(F.broadcast(drawn), key).select(text, "good", key).toArrow().sort_by(key)
    return fit(sample[text].combine_chunks(), sample["good"].to_numpy().astype(float))


def score(docs: DataFrame, model: LineField, text: str = "text") -> DataFrame:
    """Add ``score`` to every row, from its whole text alone.  Null, empty and blank texts get the share of good documents."""
    docs = docs.drop("score")

    def add_score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text):
            yield batch.append_column("score", pa.array(model.score(batch[text]), pa.float64()))

    return docs.mapInArrow(add_score, docs.select("*", F.lit(0.0).alias("score")).schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document and predict its quality label."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = learn(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return score(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", predicted)
