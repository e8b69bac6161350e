"""Words and word hashes of Arrow text columns, computed on whole columns at once.

A word is a run of bytes outside space and the control characters 9 to 13.  All functions
look at the UTF-8 bytes of a column through NumPy, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_CODES[SPACE] = 0
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))
_TOGETHER = 4096  # words hashed at once, so that working arrays stay in the processor's cache
_MIX_1, _MIX_2 = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter the bits of 64-bit values (a one-to-one mapping)."""
    x = x ^ (x >> np.uint64(33))
    x = x * _MIX_1
    x ^= x >> np.uint64(33)
    x *= _MIX_2
    x ^= x >> np.uint64(33)
    return x


def raw_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes end to end, and the n + 1 offsets of its rows; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def small_batches(batches: Iterator[pa.RecordBatch], column: str, most: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``most`` bytes of text; a longer text stands alone.

    Working arrays take up to eight bytes for a byte of text, so this bounds a task's memory.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(lengths), 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
            yield batch.slice(start, stop - start)
            start = stop


@dataclass
class Words:
    """Where the words of a column lie: byte ranges [starts, ends) in data; row i has words rows[i] to rows[i + 1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.rows)

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash for each word, equal for equal words."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        edges = np.append(self.starts[::_TOGETHER], len(self.data))
        most = int(np.diff(edges).max())
        powers, back = (np.cumprod(np.append(np.uint64(1), np.full(most - 1, step))) for step in (_STEP, _STEP_BACK))
        total = (self.ends - self.starts).astype(np.uint64)
        for k, (start, stop) in enumerate(zip(edges[:-1], edges[1:])):
            part = slice(k * _TOGETHER, (k + 1) * _TOGETHER)
            first = self.starts[part] - start
            codes = _BYTE_CODES[self.data[start:stop]]
            codes *= powers[: stop - start]
            total[part] += np.add.reduceat(codes, first) * back[first]
        return mix(total)

    def column(self) -> pa.Array:
        """The words themselves as an Arrow binary column."""
        keep = np.zeros(len(self.data) + 1, np.int8)
        np.add.at(keep, self.starts, 1)
        np.add.at(keep, self.ends, -1)
        inside = np.cumsum(keep[:-1], dtype=np.int8).astype(bool)
        offsets = np.concatenate([[0], np.cumsum(self.ends - self.starts)]).astype(np.int64)
        return pa.Array.from_buffers(pa.large_binary(), len(self.starts), [None, pa.py_buffer(offsets), pa.py_buffer(self.data[inside])])

    def joined(self, kept: np.ndarray) -> pa.Array:
        """Each row's kept words, joined by single spaces."""
        before = np.append(0, np.cumsum(kept))
        words = self.column().filter(pa.array(kept, pa.bool_())).cast(pa.string())
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(before[self.rows].astype(np.int32)), words), " ")


def words_of(column: pa.Array, lower: bool = False) -> Words:
    """Find the words of every row; ``lower`` turns A to Z into a to z first."""
    data, offsets = raw_bytes(column)
    if lower:
        data = LOWER[data]
    inside = ~SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def runs_of_words(hashes: np.ndarray, rows: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every run of ``length`` words that lies within one row, and the word each starts at."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total *= _STEP
        total += hashes[k : k + n]
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    starts = np.flatnonzero(row[:n] == row[length - 1 :])
    return mix(total[starts]), starts


def shingles(words: Words, length: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's distinct runs of ``length`` words, sorted within a row, and the n + 1 row offsets.

    A row with fewer words has one shingle, its whole sequence; a row without words has none.
    """
    hashes, counts = words.hashes(), words.counts
    found, starts = runs_of_words(hashes, words.rows, length)
    row = words.row_of_word()
    owner = row[starts]
    short = np.flatnonzero((counts > 0) & (counts < length))
    if len(short):
        whole = np.zeros(len(short), np.uint64)
        for k in range(length - 1):
            there = counts[short] > k
            at = words.rows[short[there]] + k
            whole[there] = whole[there] * _STEP + hashes[at]
        found = np.concatenate([found, mix(whole + counts[short].astype(np.uint64))])
        owner = np.concatenate([owner, short])
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    found, owner = found[new], owner[new]
    return found, np.searchsorted(owner, np.arange(len(words.rows)))
