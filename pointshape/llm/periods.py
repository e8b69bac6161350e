"""Find stretches of text that repeat themselves: the same few words over and over.

A run is a stretch of words with a smallest period q, at least four periods and six words long,
that can't be made longer.  Runs are found by internal pattern matching:

1. A text is cut into blocks of 2, 4, 8, ... words.  In a run with a period of at most a block
   and more than half of it lies a block that occurs again one period before or after itself.
2. Prefix doubling sorts the suffixes and gives the range of the suffix array that holds a
   block's occurrences.  A wavelet matrix over the suffix array then answers which occurrence
   lies nearest on either side, and only blocks that occur again are asked for.
3. Occurrences within reach of their block form a progression whose step is the period.  Blocks
   of one progression are joined, and the words at both ends are compared to find the run's edges.

Words are compared by 64-bit hashes.  Memory and time stay in proportion to a text's length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointshape.llm.words import mix, small_batches, words_of

LEAST_WORDS = 6
LEAST_PERIODS = 4  # the search finds every run of at least four periods

RUNS = "array<struct<start:long,length:long,period:long>>"


class Neighbours:
    """Wavelet matrix over distinct positions: the next larger and smaller one within any range of them."""

    def __init__(self, positions: np.ndarray):
        self.levels, n = [], len(positions)
        for level in range(int(positions.max()).bit_length() - 1, -1, -1):
            bit = (positions >> level) & 1 == 1
            blocks = np.packbits(np.pad(bit, (0, 64 - n % 64)), bitorder="little").view("<u8")
            ones = np.append(0, np.cumsum(np.bitwise_count(blocks), dtype=np.int64))[:-1]
            self.levels.append((level, blocks, ones, n - int(bit.sum())))
            positions = np.concatenate([positions[~bit], positions[bit]])

    @staticmethod
    def _children(at: np.ndarray, blocks: np.ndarray, ones: np.ndarray, zeros: int) -> tuple[np.ndarray, np.ndarray]:
        """Where the first ``at`` entries of a level end among its entries with a 0, and among those with a 1."""
        block = at >> 6
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        before = ones[block] + np.bitwise_count(blocks[block] & mask)
        return at - before, zeros + before

    def smaller(self, low: np.ndarray, high: np.ndarray, than: np.ndarray) -> np.ndarray:
        """How many positions in each range are smaller than one of the positions."""
        count = np.zeros(len(low), np.int64)
        for level, *counts in self.levels:
            right = (than >> level) & 1 == 1
            (low_0, low_1), (high_0, high_1) = self._children(low, *counts), self._children(high, *counts)
            count += np.where(right, high_0 - low_0, 0)
            low, high = np.where(right, low_1, low_0), np.where(right, high_1, high_0)
        return count

    def nth(self, low: np.ndarray, high: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The n-th smallest position (from 0) of each range."""
        found = np.zeros(len(low), np.int64)
        for level, *counts in self.levels:
            (low_0, low_1), (high_0, high_1) = self._children(low, *counts), self._children(high, *counts)
            right = n >= high_0 - low_0
            n = n - np.where(right, high_0 - low_0, 0)
            found |= right.astype(np.int64) << level
            low, high = np.where(right, low_1, low_0), np.where(right, high_1, high_0)
        return found


def repeated_blocks(symbols: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes that begin with two repeated words, sorted, and the blocks among them that occur more than once.

    ``symbols`` never has a symbol in two rows.  Blocks come as columns: start, words, and the
    range [low, high) of the sorted suffixes that begin with the block.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    rank, slots, names = np.empty(n, np.int64), np.arange(n), symbols[order]
    begin = np.repeat(rows[:-1], np.diff(rows))
    size = np.repeat(np.diff(rows), np.diff(rows))
    width, kept, blocks = 1, None, []
    while True:
        new = np.ones(len(slots), bool)
        new[1:] = names[1:] != names[:-1]
        firsts = np.flatnonzero(new)
        lengths = np.diff(np.append(firsts, len(slots)))
        low, count = np.repeat(slots[firsts], lengths), np.repeat(lengths, lengths)
        at = order[slots]
        rank[at] = low
        again = count > 1
        slots, at, low, count = slots[again], at[again], low[again], count[again]
        if width > 1:
            kept = slots if kept is None else kept
            aligned = ((at - begin[at]) % width == 0) & (size[at] >= 2 * width)
            blocks.append(np.stack([at, np.full(len(at), width), low, low + count])[:, aligned])
        if not len(slots) or 4 * width > size[at].max():
            break
        after = at + width
        names = low * (n + 1) + np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        sort = np.argsort(names, kind="stable")
        order[slots], names, width = at[sort], names[sort], 2 * width
    kept = slots[:0] if kept is None else kept
    blocks = np.hstack(blocks) if blocks else np.zeros((4, 0), np.int64)
    low = np.searchsorted(kept, blocks[2])
    return order[kept], np.stack([blocks[0], blocks[1], low, low + blocks[3] - blocks[2]])


def progressions(positions: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Stretches [start, stop) whose words all recur one period later; also the period and the words of a block."""
    at, width, low, high = blocks
    if not len(at):
        return at, at, at, at
    near = Neighbours(positions)
    place = near.smaller(low, high, at)
    found = []
    for side in (1, -1):
        there = np.flatnonzero((place + side >= 0) & (place + side < high - low))
        other = near.nth(low[there], high[there], place[there] + side)
        period, wide = np.abs(other - at[there]), width[there]
        fits = (period <= wide) & ((2 * period > wide) | (wide == 2))
        start = np.minimum(other, at[there])[fits]
        found.append(np.stack([period[fits], start, start + wide[fits], wide[fits]]))
    period, start, stop, width = np.hstack(found)
    order = np.lexsort((start, period))
    period, start, stop, width = period[order], start[order], stop[order], width[order]
    new = np.ones(len(start), bool)
    new[1:] = (period[1:] != period[:-1]) | (start[1:] > stop[:-1])
    last = np.append(new[1:], True) if len(new) else new
    return start[new], stop[last], period[new], width[new]


def _recurring(symbols: np.ndarray, start: np.ndarray, step: int, period: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many words from each start on, one step after another, recur one period later; at most so many."""
    if not len(start):
        return start
    first = np.cumsum(most) - most
    turn = np.arange(int(most.sum())) - np.repeat(first, most)
    at = np.repeat(start, most) + step * turn
    later = at + np.repeat(period, most)
    inside = (at >= 0) & (later < len(symbols))
    same = inside & (symbols[np.where(inside, at, 0)] == symbols[np.where(inside, later, 0)])
    return np.minimum.reduceat(np.where(same, np.repeat(most, most), turn), first)


def runs_of(symbols: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run, by start and then period."""
    if not len(symbols):
        return (np.zeros(0, np.int64),) * 3
    start, stop, period, width = progressions(*repeated_blocks(symbols, rows))
    start = start - _recurring(symbols, start - 1, -1, period, width)
    length = stop + _recurring(symbols, stop, 1, period, width) - start + period
    long = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    found = np.unique(np.stack([start, period, length])[:, long], axis=1)
    return found[0], found[2], found[1]


def with_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``runs`` (start, length and period in words, by start and then period), ``n_words`` and ``collapsed``.

    ``collapsed`` is the text with only the first period of every run, its words joined by single
    spaces.  Other columns pass through; columns of these three names are replaced.  Null, empty
    and blank texts have no runs and collapse to an empty text.  Rows are handled each by itself.
    """
    docs = docs.drop("runs", "n_words", "collapsed")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text):
            words = words_of(batch[text])
            row = words.row_of_word()
            start, length, period = runs_of(mix(words.hashes() ^ mix(row.astype(np.uint64) + np.uint64(1))), words.rows)
            change = np.zeros(len(row) + 1, np.int64)
            np.add.at(change, start + period, 1)
            np.add.at(change, start + length, -1)
            owner = row[start]
            fields = [pa.array(start - words.rows[owner]), pa.array(length), pa.array(period)]
            runs = pa.StructArray.from_arrays(fields, ["start", "length", "period"])
            offsets = np.searchsorted(owner, np.arange(len(batch) + 1)).astype(np.int32)
            out = batch.append_column("runs", pa.ListArray.from_arrays(pa.array(offsets), runs))
            out = out.append_column("n_words", pa.array(words.counts))
            yield out.append_column("collapsed", words.joined(np.cumsum(change[:-1]) == 0))

    added = [F.lit(None).cast(RUNS).alias("runs"), F.lit(0).cast("long").alias("n_words"), F.lit("").alias("collapsed")]
    return docs.mapInArrow(search, docs.select("*", *added).schema)


def strongest(runs: Column) -> Column:
    """The run with the most periods (ties: the first, then the shorter period); null without runs."""
    none = F.lit(None).cast(RUNS.removeprefix("array<")[:-1])
    more = lambda best, run: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    return F.aggregate(runs, none, lambda best, run: F.when(more(best, run), run).otherwise(best))
