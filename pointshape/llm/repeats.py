"""Remove passages that an earlier document already has.

A passage is a window of so many words in a row; earlier means a smaller document key.  The
search goes in three steps:

1. Every window has an anchor, the smallest hash of the word runs inside it.  Equal windows
   have equal anchors, so only windows whose anchor occurs in several documents go on.
2. These windows are dealt out by anchor over shards.  Each shard has a compressed index of
   its texts (an FM-index over a wavelet matrix of word numbers).  Backward search streams the
   texts through it and finds the stretches that also occur in an earlier document.  The first
   document with an anchor is only searched in, since no earlier one can have its windows.
3. An anchor of very many documents would make one shard too large.  Its windows are counted
   by their own hashes instead, which spreads them and combines them before the shuffle.

Words are compared by 32-bit hashes, whole windows thus by 32 bits for each word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointshape.llm.shared import stored
from pointshape.llm.words import mix, raw_bytes, runs_of_words, small_batches, words_of

WINDOW = 50
_RUN = 20  # words that an anchor's hash covers
_CROWD = 2000  # documents from which on an anchor's windows are spread by their own hashes
_SHARD_WORDS = 1 << 19
_SPAN = 64  # windows that are searched one after the other


class WordIndex:
    """FM-index over texts of word numbers, with the smallest owner of any range of suffixes."""

    def __init__(self, codes: np.ndarray, owners: np.ndarray, depth: int):
        """``codes``: numbers from 1, texts divided by 0; ``owners``: each position's document rank; suffixes are sorted by ``depth`` words."""
        n = len(codes)
        rank, step = codes.astype(np.int64), 1
        while True:
            ahead = np.zeros(n, np.int64)
            ahead[: n - step] = rank[step:] + 1
            order = np.argsort(rank * (n + 2) + ahead, kind="stable")
            pair = (rank * (n + 2) + ahead)[order]
            rank = np.empty(n, np.int64)
            rank[order] = np.append(0, np.cumsum(pair[1:] != pair[:-1]))
            step *= 2
            if step >= depth or rank[order[-1]] == n - 1:
                break
        last = codes[order - 1]
        self.before = np.append(0, np.cumsum(np.bincount(codes)))  # symbols smaller than each
        self.levels = []
        for level in range(int(codes.max()).bit_length() - 1, -1, -1):
            bit = (last >> level) & 1 == 1
            blocks = np.packbits(np.pad(bit, (0, 64 - n % 64)), bitorder="little").view("<u8")
            counts = np.append(0, np.cumsum(np.bitwise_count(blocks), dtype=np.int64))[:-1]
            self.levels.append((level, blocks, counts, n - int(bit.sum())))
            last = np.concatenate([last[~bit], last[bit]])
        self.origin = self._descend(np.arange(len(self.before) - 1), np.zeros(len(self.before) - 1, np.int64))
        self.smallest = np.tile(owners[order].astype(np.int32), (n.bit_length(), 1))  # row k: of 2**k suffixes from each on
        for k in range(1, len(self.smallest)):
            half, row = 1 << (k - 1), self.smallest[k - 1]
            self.smallest[k, :-half] = np.minimum(row[:-half], row[half:])

    def _descend(self, code: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level, blocks, counts, zeros in self.levels:
            block = at >> 6
            ones = counts[block] + np.bitwise_count(blocks[block] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)))
            at = np.where((code >> level) & 1 == 1, zeros + ones, at - ones)
        return at

    def extend(self, code: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges after putting a word in front of what the ranges match."""
        start = self.before[code] - self.origin[code]
        low, high = self._descend(np.tile(code, 2), np.concatenate([low, high])).reshape(2, -1)
        return start + low, start + high

    def first_owner(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The smallest owner among the suffixes of each range; a large number for an empty range."""
        size = high - low
        k = np.maximum(np.frexp(size)[1] - 1, 0)
        at = np.minimum(low, self.smallest.shape[1] - 1)
        found = np.minimum(self.smallest[k, at], self.smallest[k, high - (1 << k)])
        return np.where(size > 0, found, np.iinfo(np.int32).max)


def earlier_stretches(
    codes: np.ndarray, owners: np.ndarray, asked: np.ndarray, askers: np.ndarray, window: int = WINDOW
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of at least ``window`` words of a text that an owner smaller than the asker has too.

    Question i is about text ``asked[i]`` on behalf of the document ``askers[i]``.  Returned are
    questions and the positions [start, stop) within their texts.  Texts are searched in
    overlapping spans, so that each window lies in one, and all spans in step, each from its end:
    a stretch grows to the left as long as an earlier owner has it.  The next one ends one word
    before the last window that failed.
    """
    index = WordIndex(codes, owners, window)
    edges = np.flatnonzero(codes == 0)
    begin, edges = np.append(0, edges[:-1] + 1)[asked], edges[asked]
    spans = np.maximum(-(-(edges - begin - window + 1) // _SPAN), 0)
    question = np.repeat(np.arange(len(asked)), spans)
    first = begin[question] + (np.arange(len(question)) - np.repeat(np.cumsum(spans) - spans, spans)) * _SPAN
    stop = np.minimum(first + _SPAN + window - 1, edges[question])
    at, low, high = stop.copy(), np.zeros(len(question), np.int64), np.full(len(question), len(codes))
    asker = askers[question]
    live = np.arange(len(question))
    none = np.zeros(0, np.int64)
    found, starts, stops = [none], [none], [none]
    while len(live):
        more = at[live] > first[live]
        grow = live[more]
        new_low, new_high = index.extend(codes[at[grow] - 1], low[grow], high[grow])
        good = index.first_owner(new_low, new_high) < asker[grow]
        kept = grow[good]
        low[kept], high[kept] = new_low[good], new_high[good]
        at[kept] -= 1
        ended = np.concatenate([grow[~good], live[~more]])
        full = ended[stop[ended] - at[ended] >= window]
        found.append(full)
        starts.append(at[full])
        stops.append(stop[full])
        stop[ended] = np.where(stop[ended] - at[ended] >= window, at[ended] + window - 1, stop[ended] - 1)
        at[ended], low[ended], high[ended] = stop[ended], 0, len(codes)
        live = np.concatenate([kept, ended[stop[ended] - first[ended] >= window]])
    found = question[np.concatenate(found)]
    return found, np.concatenate(starts) - begin[found], np.concatenate(stops) - begin[found]


def anchors(hashes: np.ndarray, rows: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of every window inside a row, and the word each window starts at."""
    run = min(_RUN, window)
    found, _ = runs_of_words(hashes, np.array([0, len(hashes)]), run)
    width, reach = window - run + 1, 1
    while reach * 2 <= width:
        found, reach = np.minimum(found[:-reach], found[reach:]), reach * 2
    if reach < width:
        found = np.minimum(found[: len(found) - (width - reach)], found[width - reach :])
    counts = np.maximum(np.diff(rows) - window + 1, 0)
    starts = np.repeat(rows[:-1] - np.cumsum(counts) + counts, counts) + np.arange(int(counts.sum()))
    return found[starts] if len(starts) else np.zeros(0, np.uint64), starts


def repeated_stretches(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Stretches [start, stop) of words that an earlier document has too; ``docs`` has key, version and text."""

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            words = words_of(batch["text"])
            found, starts = anchors(words.hashes(), words.rows, window)
            row = words.row_of_word()[starts]
            new = np.ones(len(found), bool)
            new[1:] = (found[1:] != found[:-1]) | (row[1:] != row[:-1])
            taken = batch.select(["key", "version"]).take(pa.array(row[new]))
            yield taken.append_column("anchor", pa.array(found[new].view(np.int64)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            words = words_of(batch["text"])
            hashes = words.hashes()
            found, starts = anchors(hashes, words.rows, window)
            row = words.row_of_word()[starts]
            new = np.ones(len(found), bool)
            new[1:] = (found[1:] != found[:-1]) | (row[1:] != row[:-1])
            firsts = np.flatnonzero(new)
            name = lambda anchor, row: mix(anchor ^ mix(row.astype(np.uint64) + np.uint64(1)))
            own = name(found[firsts], row[firsts])
            shared = {}
            for column in ("shared", "crowded", "leading"):
                lists = batch[column]
                of = np.repeat(np.arange(len(batch)), np.diff(lists.offsets.to_numpy()))
                shared[column] = np.isin(own, name(lists.flatten().to_numpy().view(np.uint64), of))
            lengths = np.diff(np.append(firsts, len(found)))
            one = np.repeat(shared["crowded"], lengths)
            at = np.flatnonzero(one)
            begin = firsts[shared["shared"]]
            text_start, size = starts[begin], lengths[shared["shared"]] + window - 1
            small = (hashes >> np.uint64(32)).astype("<u4")
            parts = [small[a : a + b].tobytes() for a, b in zip(text_start, size)]
            window_hash = runs_of_words(hashes, np.array([0, len(hashes)]), window)[0][starts[at]] if len(at) else found[:0]
            rows = np.concatenate([row[begin], row[at]])
            taken = batch.select(["key", "version"]).take(pa.array(rows))
            taken = taken.append_column("start", pa.array(np.concatenate([text_start, starts[at]]) - words.rows[rows]))
            taken = taken.append_column("name", pa.array(np.concatenate([found[begin], window_hash]).view(np.int64)))
            taken = taken.append_column("leading", pa.array(np.append(shared["leading"][shared["shared"]], np.zeros(len(at), bool))))
            yield taken.append_column("words", pa.array(parts + [None] * len(at), pa.binary()))

    def search(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("key", "ascending"), ("version", "ascending"), ("start", "ascending")])
        texts = shard["words"].combine_chunks().dictionary_encode()  # equal texts are indexed once, for their first owner
        data, offsets = raw_bytes(texts.dictionary)
        _, codes = np.unique(np.frombuffer(data.tobytes(), "<u4"), return_inverse=True)
        divided = np.insert(codes + 1, offsets[1:] // 4, 0)
        keys, text = shard["key"].to_numpy(), texts.indices.to_numpy()
        rank = np.append(0, np.cumsum(keys[1:] != keys[:-1]))
        owner = rank[np.unique(text, return_index=True)[1]]
        # One question for a text's first owner, and one for all later ones.
        asked, row, question = np.unique(text * 2 + (rank > owner[text]), return_index=True, return_inverse=True)
        unsettled = np.flatnonzero(~shard["leading"].to_numpy()[row])
        found, starts, stops = earlier_stretches(divided, np.repeat(owner, np.diff(offsets) // 4 + 1), asked[unsettled] // 2, rank[row[unsettled]], window)
        answers = pa.table({"question": unsettled[found], "from": starts, "to": stops})
        rows = shard.select(["key", "version", "start"]).append_column("question", pa.array(question))
        rows = rows.join(answers, "question", join_type="inner", use_threads=False)
        start, stop = (pc.add(rows["start"], rows[x]) for x in ("from", "to"))
        return pa.table({"key": rows["key"], "version": rows["version"], "start": start, "stop": stop})

    own = "key long, version long"
    found = stored(docs.mapInArrow(find_anchors, f"{own}, anchor long"), "anchors")
    spread = found.groupBy("anchor").agg(F.min("key").alias("low"), F.max("key").alias("high"), F.count("*").alias("n"))
    spread = spread.where(F.col("low") < F.col("high")).select("anchor", "low", (F.col("n") > _CROWD).alias("crowd"))
    kinds = {"shared": ~F.col("crowd"), "crowded": F.col("crowd"), "leading": F.col("low") == F.col("key")}
    lists = [F.collect_set(F.when(kind, F.col("anchor"))).alias(name) for name, kind in kinds.items()]
    wanted = found.join(spread, "anchor").groupBy("key", "version").agg(*lists)
    parts = stored(docs.join(wanted, ["key", "version"]).mapInArrow(cut, f"{own}, start long, name long, leading boolean, words binary"), "passages")
    texts = parts.where(F.col("words").isNotNull())
    shards = max(1, (texts.agg(F.sum(F.octet_length("words"))).first()[0] or 0) // (4 * _SHARD_WORDS))
    by_index = texts.groupBy(F.pmod(F.xxhash64("name"), F.lit(shards))).applyInArrow(search, f"{own}, start long, stop long")
    single = parts.where(F.col("words").isNull()).drop("words")
    first = single.groupBy("name").agg(F.min("key").alias("first"))
    by_hash = single.join(first, "name").where(F.col("first") < F.col("key"))
    return by_index.union(by_hash.select("key", "version", "start", F.col("start") + window))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Drop every word that lies in a window which an earlier document has too.

    All columns are kept, and ``n_words``, ``n_removed`` and ``kept_text`` (the kept words
    joined by single spaces) are added.  Windows are judged on the texts as they come in.  Null
    and short texts lose nothing, nor do rows with a null key.  Rows with equal keys are the
    same document, so they remove nothing from each other.
    """
    docs = docs.drop("n_words", "n_removed", "kept_text", "__version", "__spans")
    docs = docs.withColumn("__version", F.coalesce(F.xxhash64(F.col(text)), F.lit(0)))
    slim = docs.select(F.col(key).cast("long").alias("key"), F.col("__version").alias("version"), F.col(text).alias("text"))
    found = repeated_stretches(slim.where(F.col("key").isNotNull()), window)
    spans = found.groupBy(F.col("key").alias("__key"), F.col("version").alias("__of")).agg(
        F.collect_set(F.struct("start", "stop")).alias("__spans")
    )

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text):
            words = words_of(batch[text])
            lists = batch["__spans"]
            spans, counts = lists.flatten(), np.diff(lists.offsets.to_numpy())
            base = np.repeat(words.rows[:-1], counts)
            change = np.zeros(len(words.starts) + 1, np.int64)
            np.add.at(change, base + spans.field("start").to_numpy(), 1)
            np.add.at(change, base + spans.field("stop").to_numpy(), -1)
            gone = np.cumsum(change[:-1]) > 0
            before = np.append(0, np.cumsum(gone))
            removed = np.diff(before[words.rows])
            kept = words.column().filter(pa.array(~gone)).cast(pa.string())
            rows = pa.array((words.rows - before[words.rows]).astype(np.int32))
            kept = pc.binary_join(pa.ListArray.from_arrays(rows, kept), " ")
            out = batch.drop_columns(["__version", "__spans"])
            for name, values in (("n_words", words.counts), ("n_removed", removed), ("kept_text", kept)):
                out = out.append_column(name, pa.array(values) if isinstance(values, np.ndarray) else values)
            yield out

    none = F.array().cast("array<struct<start:long,stop:long>>")
    joined = docs.join(spans, (F.col(key).cast("long") == F.col("__key")) & (F.col("__version") == F.col("__of")), "left")
    joined = joined.select(*docs.columns, F.coalesce("__spans", none).alias("__spans"))
    shape = docs.drop("__version").select("*", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed"), F.lit("").alias("kept_text"))
    return joined.mapInArrow(keep, shape.schema)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50 words that an earlier document has, and give a digest of what is left."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
