"""Score texts by how likely a model of the corpus finds them: context mixing.

The model writes a text as a row of binary decisions.  A frequent word is a path through a binary
tree, shorter for more frequent words; any other word is a path that says so, and then one path for
each of its bytes and its end.  So every text has a probability, and together they make up no more than one.

Three predictors look up how often a decision went either way, in hashed tables: for a word after no,
one and two words before it, for a byte after the last bytes, the word so far, and that with the word
before.  Their log odds are added with weights chosen by how much evidence each of them has, and a
last table refines the mixed probability.

The model learns online, like a compressor: the texts are dealt into parts, and the decisions of each part
are first predicted from the parts before it and then counted into the tables.  After each part the weights
and the refinement move to where its errors lead them.  The first part is the largest; it also tells which
words are frequent.  Parts depend on the texts alone and sums are rounded, so it does not matter how Spark
partitions them.

The tables have a fixed size, ``table_bits``: when a corpus has more contexts than that, rare contexts
share counters, and the weights learn to trust those less.

A smoothed word-frequency model serves as a base to compare with.  The counts of frequent words, whose
number is bounded, are looked up in every task; the others are joined with the table of words.
Words are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointshape.llm.shared import stored
from pointshape.llm.tokenize_bytes import positions
from pointshape.llm.words import Words, mix, small_batches, words_of

_LETTERS = 256  # bytes are counted as items 256 to 511, below all words; 0 is the end of a text
_WORDS = 512
_FREQUENT = 1 << 20  # the most words whose counts tasks look up by themselves
_BOUNDS = [0, *(1 << k for k in range(24))]  # counts that may part frequent words from the others
_PATHS = 1 << 20  # the most words that have a path of their own
_DEEPEST = 24
_PREDICTORS = 3
_BLOCK = 1 << 16  # counters that travel together
_DEALT = [9, 1, 1, 1]  # the parts' shares of the texts
_CELLS = 24
_CHUNK = 1 << 14
_STEP = np.uint64(0x9E3779B97F4A7C15)

_LEAST = 0.02  # added to counts before their odds are taken
_LEVELS = [1, 4, 32]  # sightings that make more evidence
_GATES = 8 * 4**_PREDICTORS
_PAIRS = [(i, j) for i in range(_PREDICTORS) for j in range(i, _PREDICTORS)]


def first_weights() -> np.ndarray:
    """Weights to start from: the longest context that was seen counts most."""
    weights = np.zeros((_GATES, _PREDICTORS), np.float32)
    for gate in range(_GATES):
        left = 1.0
        for i in (2, 1, 0):
            if gate >> (2 * i) & 3:
                weights[gate, i] = left * (0.8 if i else 1.0)
                left -= weights[gate, i]
    return weights.T.copy()


def tree_paths(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A path for each item, none the beginning of another: its turns, from the highest of ``_DEEPEST`` bits, and its length."""
    counts = np.maximum(counts, counts.sum() / (1 << 21))
    length = np.maximum(np.ceil(-np.log2(counts / counts.sum())), 1).astype(np.int64)
    order = np.argsort(length, kind="stable")
    size = 1 << (_DEEPEST - length[order])
    turns = np.zeros(len(counts), np.uint32)
    turns[order] = np.cumsum(size) - size
    return turns, length.astype(np.uint8)


class Places:
    """Finds hashes among sorted ones.  They are spread evenly, so their first bits tell nearly where to look."""

    def __init__(self, items: np.ndarray) -> None:
        bits = max(1, len(items).bit_length())
        self.size, self.shift = len(items), np.uint64(64 - bits)
        self.items = np.append(items, np.uint64(2**64 - 1))
        self.first = np.searchsorted(items, np.arange(1 << bits, dtype=np.uint64) << self.shift).astype(np.int32)

    def find(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each id, and whether it is there."""
        at = self.first[(ids >> self.shift).astype(np.intp)]
        later = np.flatnonzero(self.items[at] < ids)
        while len(later):
            at[later] += 1
            later = later[self.items[at[later]] < ids[later]]
        return at, (self.items[at] == ids) & (at < self.size)


@dataclass
class Trees:
    """The paths of frequent words, in the order of their hashes, then that of all others; and the paths of bytes."""

    words: Places
    word_paths: tuple[np.ndarray, np.ndarray]
    byte_paths: tuple[np.ndarray, np.ndarray]


@dataclass
class Steps:
    """Paths to take, longest first: turns, length, the contexts' hashes, what kind of step it is, and the text's row.

    The kind tells words from bytes, and how frequent the word before is: its counters are seldom shared.
    """

    turns: np.ndarray
    length: np.ndarray
    contexts: np.ndarray
    kind: np.ndarray
    row: np.ndarray

    def decisions(self, table_bits: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """The steps that take a turn, the turns, and each predictor's counters for them."""
        first = (np.arange(_PREDICTORS, dtype=np.uint32) << np.uint32(table_bits))[:, None]
        for start in range(0, len(self.turns), _CHUNK):
            length = self.length[start : start + _CHUNK]
            for k in range(int(length[0])):
                part = slice(start, start + int(np.count_nonzero(length > k)))
                turns = self.turns[part]
                node = (turns | np.uint32(1 << _DEEPEST)) >> np.uint32(_DEEPEST - k)
                slots = (self.contexts[:, part] ^ node * np.uint32(0x9E3779B1)) * np.uint32(0x85EBCA6B)
                slots >>= np.uint32(32 - table_bits)
                slots += first
                yield part, (turns >> np.uint32(_DEEPEST - 1 - k)) & np.uint32(1), slots


def _ids(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each token, with 0 for the end of each text, and the token's row."""
    n = len(words.counts)
    ids = np.zeros(len(words.starts) + n, np.uint64)
    ids[np.arange(len(words.starts)) + words.row_of_word()] = np.maximum(words.hashes(), np.uint64(_WORDS))
    return ids, np.repeat(np.arange(n), words.counts + 1)


def _before(ids: np.ndarray) -> np.ndarray:
    """The token before each token; the first one of a text follows 0."""
    return np.append(np.zeros(1, np.uint64), ids[:-1])[: len(ids)]


def steps_of(words: Words, ids: np.ndarray, row: np.ndarray, trees: Trees) -> Steps:
    """The paths that write the texts."""
    last = _before(ids)
    second = np.where(last == 0, np.uint64(0), _before(last))
    at, there = trees.words.find(ids)
    spelled = np.flatnonzero(~there)
    at[spelled] = trees.words.size
    one = mix(last + np.uint64(1))
    contexts = [np.zeros(len(ids), np.uint64), one, mix(one + second)]

    word = spelled - row[spelled]  # tokens count the ends before them, words do not
    sizes = words.ends[word] - words.starts[word]
    begin = np.cumsum(sizes + 1) - sizes - 1
    data = np.full(int(sizes.sum()) + len(sizes), 32, np.uint8)  # a space ends each word
    data[positions(begin, sizes)] = words.data[positions(words.starts[word], sizes)]
    place = np.arange(len(data)) - np.repeat(begin, sizes + 1)
    short = np.zeros(len(data), np.uint64)
    for k in (1, 2, 3):
        short[k:] += np.where(place[k:] >= k, data[:-k] + np.uint64(1), np.uint64(0)) << np.uint64(9 * k)
    powers = np.cumprod(np.append(np.uint64(1), np.full(int(sizes.max(initial=0)) + 1, _STEP)))
    running = np.append(np.uint64(0), np.cumsum(mix(data + np.uint64(1)) * powers[place]))
    so_far = mix(running[:-1] - np.repeat(running[begin], sizes + 1) + np.uint64(1))
    after = mix(so_far + np.repeat(one[spelled], sizes + 1))

    turns, length = (np.concatenate([a[at], b[data]]) for a, b in zip(trees.word_paths, trees.byte_paths))
    rarity = np.searchsorted([9, 13, 17], trees.word_paths[1], "right").astype(np.uint16)
    kind = np.append(rarity[:1], rarity[at[:-1]])[: len(at)] * np.uint16(64)
    kind = np.concatenate([kind, np.repeat(kind[spelled], sizes + 1) + np.uint16(256)])
    order = np.argsort(np.uint8(255) - length, kind="stable")
    hashes = [(np.concatenate(x) >> np.uint64(32)).astype(np.uint32)[order] for x in zip(contexts, (so_far, mix(short + np.uint64(1)), after))]
    rows = np.concatenate([row, np.repeat(row[spelled], sizes + 1)])
    return Steps(turns[order], length[order], np.stack(hashes), kind[order], rows[order])


@dataclass
class Mixer:
    """What the predictors say, weights for each state of evidence, and a table that corrects the mixed log odds."""

    table: np.ndarray
    table_bits: int
    weights: np.ndarray
    cells: np.ndarray

    def __setstate__(self, state: dict) -> None:
        """A table that NumPy allocates lies in huge pages, where random lookups are a third faster."""
        self.__dict__ |= state | {"table": state["table"].copy()}

    def mixed(self, steps: Steps, part: slice, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each predictor's log odds, the state of evidence and the mixed log odds."""
        found = self.table.take(slots, mode="wrap")  # all are in range, and this mode is the fastest
        odds, level = _odds(found), found & np.uint16(3)
        gate = (level[0] + level[1] * np.uint16(4) + level[2] * np.uint16(16) + steps.kind[part]).astype(np.intp)
        total = sum(w[gate] * x for w, x in zip(self.weights, odds))
        return odds, gate, np.clip(total, -11.5, 11.5, out=total)

    @staticmethod
    def cell(gate: np.ndarray, total: np.ndarray) -> np.ndarray:
        return gate * _CELLS + (total + np.float32(12)).astype(np.intp)

    def correction(self) -> np.ndarray:
        """Half of what each cell's outcomes add to the log odds that were expected there."""
        n, expected, ones = self.cells
        odds = lambda x: np.log((x + 10) / (n - x + 10))
        return ((odds(ones) - odds(expected)) / 2).astype(np.float32)

    def learn(self, steps: Steps) -> np.ndarray:
        """What the decisions say about the weights, slopes and curvatures, and their outcomes by cell."""
        slopes = np.zeros((_PREDICTORS + len(_PAIRS), _GATES))
        cells = np.zeros((3, _GATES * _CELLS))
        for part, turn, slots in steps.decisions(self.table_bits):
            odds, gate, total = self.mixed(steps, part, slots)
            p = 1 / (1 + np.exp(-total))
            miss, spread = turn.astype(np.float32) - p, p * (1 - p)
            for i, x in enumerate(odds):
                slopes[i] += np.bincount(gate, miss * x, _GATES)
            for k, (i, j) in enumerate(_PAIRS, _PREDICTORS):
                slopes[k] += np.bincount(gate, spread * odds[i] * odds[j], _GATES)
            cell = self.cell(gate, total)
            for i, x in enumerate((None, p, turn)):
                cells[i] += np.bincount(cell, x, cells.shape[1])
        return np.concatenate([slopes.ravel(), cells.ravel()])

    def moved(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Weights and cells after a part of the texts; what earlier parts told the cells fades."""
        slopes, cells = np.split(found, [(_PREDICTORS + len(_PAIRS)) * _GATES])
        slopes = slopes.reshape(-1, _GATES)
        curves = np.zeros((_GATES, _PREDICTORS, _PREDICTORS)) + 20 * np.eye(_PREDICTORS)
        for k, (i, j) in enumerate(_PAIRS, _PREDICTORS):
            curves[:, i, j] += slopes[k]
            if i != j:
                curves[:, j, i] = curves[:, i, j]
        step = np.linalg.solve(curves, slopes[:_PREDICTORS].T[:, :, None])[:, :, 0].T
        return np.round(self.weights + np.clip(step, -0.5, 0.5), 4).astype(np.float32), np.round(self.cells / 8 + cells.reshape(3, -1))

    def score(self, steps: Steps, n: int) -> np.ndarray:
        """The log10 probability of each of n texts."""
        cost, correction = np.zeros(len(steps.turns)), self.correction()
        for part, turn, slots in steps.decisions(self.table_bits):
            _, gate, total = self.mixed(steps, part, slots)
            total += correction[self.cell(gate, total)]
            total *= 1 - 2 * turn.astype(np.float32)
            np.exp(total, out=total)
            total += 1
            cost[part] -= np.log(total, out=total)
        return np.bincount(steps.row, cost, n) / np.log(10)


def _odds(entries: np.ndarray) -> np.ndarray:
    """The log odds that table entries stand for."""
    odds = (entries >> np.uint16(2)).astype(np.float32)
    odds *= np.float32(1 / 512)
    odds -= np.float32(16)
    return odds


def evidence(pairs: np.ndarray) -> np.ndarray:
    """Table entries for counter pairs: their log odds, and in the last two bits how much was counted."""
    zeros, ones = pairs.reshape(-1, 2).T.astype(float)
    odds = np.clip(np.log((ones + _LEAST) / (zeros + _LEAST)), -15.9, 15.9)
    return (np.round((odds + 16) * 512).astype(np.uint16) << 2) + np.searchsorted(_LEVELS, zeros + ones, "right").astype(np.uint16)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often texts have each word, the end and each byte, in all and in the first part."""
    for batch in small_batches(batches, "text", 1 << 22):
        words = words_of(batch["text"], lower=True)
        ids, row = _ids(words)
        first = batch["part"].to_numpy() == 0
        tokens = pa.table({"item": ids.view(np.int64), "first": first[row].astype(np.int64)})
        yield from tokens.group_by("item").aggregate([([], "count_all"), ("first", "sum")]).rename_columns(["item", "n", "first"]).to_batches()
        letters = pa.array(np.bincount(words.data, minlength=256))
        yield pa.record_batch([pa.array(np.arange(256) + _LETTERS), letters, letters], names=["item", "n", "first"])


def _packed(block: int, numbers: np.ndarray) -> pa.RecordBatch:
    """One row for a block of counters, or for what the mixer learns (block -1).

    Each counter has one byte; the few larger ones follow with their places and the rest of their counts.
    """
    if block >= 0:
        large = np.flatnonzero(numbers > 255)
        data = numbers.astype(np.uint8).tobytes() + large.astype("<i8").tobytes() + (numbers[large] >> 8).astype("<i8").tobytes()
    else:
        data = numbers.tobytes()
    return pa.record_batch([pa.array([block], pa.int32()), pa.array([data], pa.binary())], names=["block", "counts"])


def _unpacked(block: int, data: bytes) -> np.ndarray:
    if block < 0:
        return np.frombuffer(data)
    numbers = np.frombuffer(data, np.uint8, _BLOCK).astype(np.int64)
    places, rest = np.frombuffer(data, "<i8", offset=_BLOCK).reshape(2, -1)
    numbers[places] += rest << 8
    return numbers


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the numbers of each block as they stream in."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, data in zip(batch["block"].to_pylist(), batch["counts"].to_pylist()):
            sums[block] = sums.get(block, 0) + _unpacked(block, data)
    for block, total in sums.items():
        yield _packed(block, total)


def fit_mixer(texts: DataFrame, trees: Trees, table_bits: int) -> Mixer:
    """Learn from all texts, part by part.  ``texts`` has text and part.  The mixer has a fixed size, so it fits the driver and every task."""
    context = texts.sparkSession.sparkContext
    shared_trees = context.broadcast(trees)
    counts = np.zeros(((2 * _PREDICTORS << table_bits) // _BLOCK, _BLOCK), np.int64)
    table = np.tile(evidence(np.zeros(_BLOCK)), (len(counts), 1))  # an entry for each pair of counters
    mixer = Mixer(table.reshape(-1), table_bits, first_weights(), np.zeros((3, _GATES * _CELLS)))

    for part in range(len(_DEALT)):
        shared = context.broadcast(mixer if part else None)

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen, learned = np.zeros(counts_size, np.int32), 0
            for batch in small_batches(batches, "text"):
                words = words_of(batch["text"], lower=True)
                steps = steps_of(words, *_ids(words), shared_trees.value)
                if shared.value:
                    learned = learned + shared.value.learn(steps)
                for _, turn, slots in steps.decisions(table_bits):
                    np.add.at(seen, (slots * np.uint32(2) + turn).ravel().astype(np.intp), np.int32(1))
            for i, block in enumerate(seen.reshape(-1, _BLOCK)):
                if block.any():
                    yield _packed(i, block)
            if isinstance(learned, np.ndarray):
                yield _packed(-1, learned)

        counts_size, kind = counts.size, "block int, counts binary"
        found = texts.where(F.col("part") == part).select("text").mapInArrow(learn, kind).repartition("block").mapInArrow(_add_up, kind).toArrow()
        weights, cells = mixer.weights, mixer.cells
        for batch in found.to_batches():
            for block, data in zip(batch["block"].to_pylist(), batch["counts"]):
                if block < 0:
                    weights, cells = mixer.moved(_unpacked(block, data.as_py()))
                else:
                    counts[block] += _unpacked(block, data.as_py())
                    table[block] = evidence(counts[block])
        mixer = Mixer(table.reshape(-1), table_bits, weights, cells)
        shared.destroy()
    return mixer


def text_likelihood(docs: DataFrame, training: Column, key: str = "doc_id", text: str = "text", table_bits: int = 21) -> DataFrame:
    """Score every whole text with a model of the rows where ``training`` holds.

    Columns: the key, ``n_tokens`` (the words and one end), ``n_known`` (tokens that the training
    texts have), ``train_tokens``, ``base_score`` and ``score`` (log10 probabilities by word
    frequency and by the model), and ``bits_per_byte`` (the model's; the end counts as a byte).
    Null, empty and blank texts consist of the end.  Rows with equal keys are scored each by itself.
    Without training texts every token is unknown.  Each predictor has 2 to the ``table_bits`` counter pairs.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    spark, key_type = docs.sparkSession, docs.schema["key"].dataType.simpleString()
    dealt = F.array([F.lit(part) for part, share in enumerate(_DEALT) for _ in range(share)])
    texts = docs.where("training").select("text", dealt[F.pmod(F.xxhash64("text"), F.lit(sum(_DEALT))).cast("int")].alias("part"))
    counted = texts.mapInArrow(_count_tokens, "item long, n long, first long").groupBy("item").agg(F.sum("n").alias("n"), F.sum("first").alias("first"))
    counted = stored(counted, "vocabulary")
    is_letter = F.col("item").between(_LETTERS, _WORDS - 1)
    vocabulary = counted.where(~is_letter)
    more = [F.count_if(F.col("n") > least) for least in _BOUNDS]
    total, distinct, early, *more = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.coalesce(F.sum("first"), F.lit(0)), *more).first()
    rare = min([total // _FREQUENT] + [least for least, n in zip(_BOUNDS, more) if n <= _FREQUENT])

    def looked_up(column: str, least: int) -> tuple[Places, np.ndarray]:
        """Words counted more often than that and the end, by hash, and their counts."""
        found = vocabulary.where((F.col(column) > least) | (F.col("item") == 0)).select("item", column).toArrow()
        items, n = found["item"].to_numpy().view(np.uint64), found[column].to_numpy()
        if not len(items):
            items, n = np.zeros(1, np.uint64), np.zeros(1, np.int64)
        order = np.argsort(items)
        return Places(items[order]), n[order]

    # Words seen once are spelled: they show how often new words come up, and what these look like.
    own, own_n = looked_up("first", max(1, early // _PATHS))
    letters = np.ones(256)
    for item, n in counted.where(is_letter).select("item", "n").collect():
        letters[item - _LETTERS] += n
    letters[32] = max(1, letters.sum() / 8)
    trees = Trees(own, tree_paths(np.append(own_n, max(1, early - own_n.sum()))), tree_paths(letters))
    model = fit_mixer(texts, trees, table_bits)
    shared = spark.sparkContext.broadcast((trees, model, *looked_up("n", rare)))
    scale = float(total + distinct + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each text, and one for each of its words that are not frequent."""
        trees, model, known, known_n = shared.value
        next_row = TaskContext.get().partitionId() << 36
        for batch in small_batches(batches, "text"):
            words = words_of(batch["text"], lower=True)
            n, (ids, row) = len(batch), _ids(words)
            bits = model.score(steps_of(words, ids, row, trees), n)
            sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
            at, here = known.find(ids)
            count = known_n[at[here]]
            base = np.bincount(row[here], np.log10((count + 1) / scale), n)
            rows = next_row + np.arange(n)
            # The hash of a text's own row spreads these rows over the join.
            own = mix(rows.astype(np.uint64)).view(np.int64)
            yield pa.record_batch(
                [batch["key"], pa.array(rows), pa.array(own), pa.array(np.zeros(n, np.int64)), pa.array(words.counts + 1)]
                + [pa.array(np.bincount(row[here], count > 0, n).astype(np.int64)), pa.array(base), pa.array(bits)]
                + [pa.array(-bits / np.log10(2) / (sizes + 1))],
                names=columns,
            )
            rare = pa.table({"row": rows[row[~here]], "item": ids[~here].view(np.int64)}).group_by(["row", "item"]).aggregate([([], "count_all")])
            for part in rare.to_batches():
                none = [pa.nulls(len(part), kind) for kind in (pa.int64(), pa.int64(), *[pa.float64()] * 3)]
                yield pa.record_batch([pa.nulls(len(part), batch["key"].type), part["row"], part["item"], part["count_all"], *none], names=columns)
            next_row += n

    columns = ["key", "row", "item", "times", "n_tokens", "sure", "base", "score", "bits_per_byte"]
    kinds = [key_type, "long", "long", "long", "long", "long", "double", "double", "double"]
    parts = docs.select("key", "text").mapInArrow(score, ", ".join(f"{a} {b}" for a, b in zip(columns, kinds)))
    times = F.col("times")  # 0 in a text's own row
    return parts.join(vocabulary.select("item", "n"), "item", "left").groupBy("row").agg(
        F.max("key").alias(key),
        F.max("n_tokens").alias("n_tokens"),
        F.sum(F.coalesce("sure", F.when(F.col("n") > 0, times), F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        F.sum(F.coalesce("base", times * F.log10((F.coalesce("n", F.lit(0)) + 1) / scale))).alias("base_score"),
        F.max("score").alias("score"),
        F.max("bits_per_byte").alias("bits_per_byte"),
    ).drop("row")


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model of six sevenths of them, chosen by a checksum of the key."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = text_likelihood(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
