"""Pack tokenised documents into training sequences of one length with little padding.

Every document becomes its token ids and an end id.  Whole windows are cut off first; what
remains of the documents is cut into parts of a quarter window at most, and multiway
differencing deals these parts out: each part starts as a partition of its own, and the two
most uneven partitions are merged again and again, the fullest windows of one with the
emptiest of the other.  That gives windows of nearly equal length.  If one of them is over
the capacity, the parts are dealt out again over one more window.

Parts are dealt out within a run of neighbouring documents, so no rows are shuffled and the
work for a document does not depend on the size of the table.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointshape.llm.tokenize_bytes import ByteTokenizer, packed
from pointshape.llm.words import small_batches

_GROUP = 128  # documents whose ends are dealt out together
_PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def even_windows(sizes: np.ndarray, windows: int) -> tuple[np.ndarray, int]:
    """Deal parts out over windows by Karmarkar-Karp differencing: each part's window, and the fullest window's size."""
    n = len(sizes)
    heap = [(-size, part, np.append(size, np.zeros(windows - 1, np.int64))) for part, size in enumerate(sizes.tolist())]
    heapq.heapify(heap)
    merges = []
    for turn in range(n, 2 * n - 1):
        _, one, sums = heapq.heappop(heap)
        _, other, other_sums = heap[0]
        sums = sums + other_sums[::-1]  # both are sorted, fullest first
        order = (-sums).argsort()
        sums = sums[order]
        heapq.heapreplace(heap, (int(sums[-1] - sums[0]), turn, sums))
        merges.append((one, other, order))
    window: list = [None] * (2 * n - 1)
    window[-1] = np.arange(windows)
    for turn in range(2 * n - 2, n - 1, -1):
        one, other, order = merges[turn - n]
        final = np.empty(windows, np.int64)
        final[order] = window[turn]
        window[one], window[other], window[turn] = final, final[::-1], None
    return np.array([places[0] for places in window[:n]]), int(heap[0][2][0])


def fill_windows(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, int]:
    """Each part's window and the number of windows, none of them over ``capacity``."""
    windows = -(-int(sizes.sum()) // capacity)
    while True:
        window, fullest = even_windows(sizes, windows)
        if fullest <= capacity:
            return window, windows
        windows += 1


def cut_documents(tokens: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut documents of so many tokens: each piece's document, length, and whether it fills a window alone."""
    whole, rest = tokens // capacity, tokens % capacity
    parts = -(-rest // max(1, capacity // 4))
    doc = np.repeat(np.arange(len(tokens)), whole + parts)
    first = np.cumsum(whole + parts) - (whole + parts)
    place = np.arange(len(doc)) - first[doc] - whole[doc]
    many = np.maximum(parts[doc], 1)
    share = rest[doc] // many + (place < rest[doc] % many)
    return doc, np.where(place < 0, capacity, share), place < 0


def place_pieces(tokens: np.ndarray, capacity: int) -> tuple[np.ndarray, ...]:
    """Pieces of the documents in order: document, length, sequence (from 0) and offset in it; and the number of sequences."""
    doc, length, alone = cut_documents(tokens, capacity)
    sequence = np.cumsum(alone) - 1
    used = int(alone.sum())
    group = doc // _GROUP
    loose = np.flatnonzero(~alone)
    for parts in np.split(loose, np.flatnonzero(np.diff(group[loose])) + 1) if len(loose) else []:
        window, windows = fill_windows(length[parts], capacity)
        sequence[parts] = used + window
        used += windows
    order = np.argsort(sequence, kind="stable")
    before = np.cumsum(length[order]) - length[order]
    new = np.ones(len(order), bool)
    new[1:] = np.diff(sequence[order]) > 0
    offset = np.empty(len(order), np.int64)
    offset[order] = before - before[np.flatnonzero(new)][np.cumsum(new) - 1]
    return doc, length, sequence, offset, used


def with_end_ids(ids: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Put ``end_id`` behind each text's ids."""
    ends = offsets + np.arange(len(offsets))
    out = np.full(int(ends[-1]), end_id, np.uint32)
    inside = np.ones(len(out), bool)
    inside[ends[1:] - 1] = False
    out[inside] = ids
    return out, ends


def ranks_of(tokenizer_json: str) -> dict[bytes, int]:
    """The ranks in a byte-level BPE tokenizer file, whose ids follow the order of its merges.

    Such files write bytes as letters: printable Latin-1 bytes as themselves, the others in
    order as the letters from code point 256 on.
    """
    model = json.loads(tokenizer_json)["model"]
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(sorted({*range(256)} - {*plain}))}
    letters = {token: rank for token, rank in model["vocab"].items() if all(x in byte for x in token)}
    merges = ["".join(x.split(" ") if isinstance(x, str) else x) for x in model["merges"]]
    if any(letters[a] >= letters[b] for a, b in zip(merges, merges[1:])):
        raise ValueError("the ids of this tokenizer do not follow its merges")
    wanted = {*merges, *byte}
    return {bytes(byte[x] for x in token): rank for token, rank in letters.items() if token in wanted}


def whole_tokens(tokenizer_json: str) -> dict[str, int]:
    """The strings that the tokenizer takes as one token wherever they occur in a text."""
    added = json.loads(tokenizer_json)["added_tokens"]
    if any(token["lstrip"] or token["rstrip"] or token["single_word"] for token in added):
        raise ValueError("this tokenizer's added tokens depend on what surrounds them")
    return {token["content"]: token["id"] for token in added}


def pack(
    docs: DataFrame, tokenizer_json: str, key: str = "doc_id", text: str = "text", capacity: int = 1024, end_id: int = 0
) -> DataFrame:
    """Pack every whole text; one row per piece of a document.

    Columns: the key, ``start`` (the document's ids before the piece), ``length``, ``ids``
    (packed little-endian unsigned 32-bit integers), ``doc_tokens`` (with the end id),
    ``sequence_id`` and ``offset`` (the piece's place in the sequence, without gaps from 0).
    Null and empty texts consist of the end id.  Strings like ``<|endoftext|>`` that the tokenizer
    knows as one token become that token, as is the tokenizer's default.  Rows with equal keys are packed each by itself.
    """
    docs = docs.select(key, text)
    whole = whole_tokens(tokenizer_json)
    shared = docs.sparkSession.sparkContext.broadcast(ranks_of(tokenizer_json))  # the vocabulary, a fixed size

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteTokenizer(shared.value, whole=whole)
        next_id = TaskContext.get().partitionId() << 40
        for batch in small_batches(batches, text, 1 << 24):
            ids, offsets = with_end_ids(*tokenizer.encode(batch[text]), end_id)
            tokens = np.diff(offsets)
            doc, length, sequence, offset, used = place_pieces(tokens, capacity)
            ends = np.cumsum(length)
            yield pa.record_batch(
                [batch[key].take(pa.array(doc)), pa.array(ends - length - offsets[doc]), pa.array(length), packed(ids, np.append(0, ends))]
                + [pa.array(tokens[doc]), pa.array(sequence + next_id), pa.array(offset)],
                names=[key, *(x.split()[0] for x in _PIECES.split(", "))],
            )
            next_id += used

    return docs.mapInArrow(pieces, f"`{key}` {docs.schema[key].dataType.simpleString()}, {_PIECES}")


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer file's contents; by default the byte-level one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens and give a checksum of each piece's ids."""
    pieces = pack(spark.read.parquet(f"{folder}/documents.parquet"), read_tokenizer())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
