"""Byte-level BPE encoding and decoding with a local rank file.

Texts are encoded as ordinary text: strings that look like special tokens have no special
meaning.  Null and empty texts have no tokens and decode to no bytes.

The split pattern takes a single space together with what follows it, never with what comes
before, so texts of any length are cut there safely.  Each distinct chunk of a batch is
encoded once, and memory and time stay in proportion to the length of the texts.  Very long runs
of white space, too long for the pattern's look-ahead, are cut by the pattern's rule instead: all
but the last character belong together, or all of them at the end of a text.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointshape.llm.words import SPACE, raw_bytes, small_batches

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_PART = 1 << 16  # bytes of joined chunks given to the tokenizer at once
_LONG = 4096  # white-space characters in a row that are too many for the pattern
_LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % _LONG)


def read_ranks(path: str) -> dict[bytes, int]:
    """The rank file's tokens: a line holds a token in base64 and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def positions(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the ranges that begin at ``starts`` and are ``sizes`` long, one range after another."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(int(sizes.sum()))


def printable(data: np.ndarray) -> np.ndarray:
    return (data > 32) & (data < 127)


class ByteTokenizer:
    """Encodes and decodes whole Arrow columns.

    ``whole`` gives strings that are always one token, with their ids.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, whole: Mapping[str, int] | None = None):
        self.whole = dict(whole or {})
        self.encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        by_id = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            by_id[rank] = token
        self.tokens = pa.array(by_id, pa.large_binary())
        self.sizes = np.fromiter(map(len, by_id), np.int64, len(by_id))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' token ids end to end, and the n + 1 offsets of the texts."""
        apart = self._needs_cuts(texts)
        if not apart.any():
            return self._encode_plain(texts)
        ids, offsets = self._encode_plain(pc.if_else(pa.array(apart), "", texts.cast(pa.large_string())))
        found = np.split(ids, offsets[1:-1])
        for row in np.flatnonzero(apart).tolist():
            found[row] = self._encode_cut(texts[row].as_py())
        return np.concatenate(found), np.cumsum([0, *map(len, found)])

    def _needs_cuts(self, texts: pa.Array) -> np.ndarray:
        """Texts that hold a whole token, or so many white-space or non-ASCII bytes in a row that they may be too long a run."""
        data, offsets = raw_bytes(texts)
        other = np.concatenate([[-1], np.flatnonzero(~SPACE[data] & (data < 128)), [len(data)]])
        long = np.flatnonzero(np.diff(other) > _LONG)
        first, last = (np.searchsorted(offsets, at, "right") - 1 for at in (other[long] + 1, other[long + 1] - 1))
        found = np.zeros(len(texts) + 1, np.int64)
        np.add.at(found, first, 1)
        np.add.at(found, last + 1, -1)
        apart = np.cumsum(found[:-1]) > 0
        for token in self.whole:
            apart |= pc.fill_null(pc.match_substring(texts, token), False).to_numpy(zero_copy_only=False)
        return apart

    def _encode_cut(self, text: str) -> np.ndarray:
        """Encode a text between its whole tokens and around its long runs of white space."""
        found = []
        tokens = re.compile("(" + "|".join(map(re.escape, sorted(self.whole, key=len, reverse=True))) + ")") if self.whole else None
        for i, part in enumerate(tokens.split(text) if tokens else [text]):
            if i % 2:
                found.append(np.array([self.whole[part]], np.uint32))
                continue
            start = 0
            for run in _LONG_SPACE.finditer(part):
                stop = run.end() if run.end() == len(part) else run.end() - 1
                found.append(self._encode_plain(pa.array([part[start : run.start()]]))[0])
                found.append(np.array(self.encoding._encode_single_piece(part[run.start() : stop]), np.uint32))
                start = stop
            found.append(self._encode_plain(pa.array([part[start:]]))[0])
        return np.concatenate(found)

    def _encode_plain(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = raw_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint32), offsets
        edge, good = np.zeros(len(data) + 1, bool), printable(data)
        edge[1:-2] = (data[1:-1] == 32) & good[:-2] & good[2:]
        edge[offsets] = True
        edges = np.flatnonzero(edge)
        chunks = pa.Array.from_buffers(
            pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(data)]
        ).dictionary_encode()
        ids, ends = self._encode_distinct(chunks.dictionary)
        code = chunks.indices.to_numpy()
        sizes = np.diff(ends)[code]
        text_ends = np.append(0, np.cumsum(sizes))[np.searchsorted(edges, offsets)]
        return ids[positions(ends[code], sizes)], text_ends

    def _encode_distinct(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids and offsets of chunks.  Those that start with a space and end visibly can be encoded joined."""
        data, offsets = raw_bytes(chunks)
        joined = (data[offsets[:-1]] == 32) & printable(data[offsets[1:] - 1])
        ids = []
        bounds = np.flatnonzero(np.diff(joined, prepend=~joined[0], append=~joined[-1]))
        for at, stop in zip(bounds[:-1], bounds[1:]):
            steps = range(at, stop)
            if joined[at]:
                cuts = np.searchsorted(offsets, np.arange(offsets[at], offsets[stop], _PART))
                steps = np.unique(cuts[cuts < stop]).tolist()
            for low, high in zip(steps, [*steps[1:], stop]):
                part = data[offsets[low] : offsets[high]].tobytes().decode()
                ids.append(self.encoding.encode_to_numpy(part, disallowed_special=()))
        ids = np.concatenate(ids)
        return ids, np.searchsorted(np.append(0, np.cumsum(self.sizes[ids])), offsets)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """The raw bytes of each row's ids."""
        tokens = self.tokens.take(pa.array(ids))
        ends = np.append(0, np.cumsum(self.sizes[ids]))[offsets]
        return pa.Array.from_buffers(
            pa.binary(), len(offsets) - 1, [None, pa.py_buffer(ends.astype(np.int32)), tokens.buffers()[2]]
        )


def packed(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Each row's ids as little-endian unsigned 32-bit integers."""
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer((offsets * 4).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))]
    )


def encode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add ``ids``, the token ids of every whole text as packed unsigned 32-bit integers.

    Other columns pass through; a column called ``ids`` is replaced.
    """
    docs = docs.drop("ids")
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # the vocabulary, a fixed size

    def add_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteTokenizer(shared.value, pattern)
        for batch in small_batches(batches, text, 1 << 24):
            yield batch.append_column("ids", packed(*tokenizer.encode(batch[text])))

    return docs.mapInArrow(add_ids, docs.select("*", F.lit(b"").alias("ids")).schema)


def decode(tokens: DataFrame, ranks: dict[bytes, int], ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the raw bytes that packed token ids stand for; null ids give no bytes."""
    tokens = tokens.drop("decoded")
    shared = tokens.sparkSession.sparkContext.broadcast(ranks)

    def add_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteTokenizer(shared.value)
        for batch in small_batches(batches, ids, 1 << 23):
            data, offsets = raw_bytes(batch[ids])
            yield batch.append_column("decoded", tokenizer.decode(np.frombuffer(data.tobytes(), "<u4"), offsets // 4))

    return tokens.mapInArrow(add_bytes, tokens.select("*", F.lit(b"").alias("decoded")).schema)


def token_digests(spark: SparkSession, folder: str, rank_file: str | None = None) -> DataFrame:
    """Encode and decode every document: its token count and digests of its ids and of the decoded bytes."""
    ranks = read_ranks(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    done = decode(encode(docs, ranks).drop("text"), ranks)
    return done.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
