"""Stored tables whose rows replace each other, fed by micro-batches and compacted from time to time.

A table consists of parts.  A micro-batch adds a part with the current rows among its own, and
``compact`` writes a snapshot of all parts.  Readers take the newest snapshot and the parts after
it, so their work follows the current rows and not all that ever arrived.

A part's rows are written first and then its note, a tiny table.  Spark marks a written table as
successful last of all, and a part counts only once its note is marked.  A stop at any moment thus
leaves either the old state or the new one, and a repeated micro-batch is recognised by its number.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SNAPSHOT = "snapshot"
_made: set[str] = set()  # folders of rows that this process has written


@dataclass(frozen=True)
class Part:
    """The ``number``-th part of a stream, or a snapshot."""

    stream: str
    number: int
    name: str


class CurrentTable:
    """A table at ``path``; ``reduce`` keeps the current ones among any rows.

    Reducing some rows together with already reduced ones must give the same as reducing them all
    at once.  Versions may then arrive in any order.
    """

    def __init__(self, spark: SparkSession, path: str, reduce: Callable[[DataFrame], DataFrame]):
        self.spark, self.path, self.reduce = spark, path.rstrip("/"), reduce

    def _files(self, path: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _committed(self) -> list[Part]:
        """All parts ever committed, those that a snapshot has replaced included; repeated attempts count once."""
        system, pattern = self._files(f"{self.path}/notes/*/_SUCCESS")
        names = sorted(status.getPath().getParent().getName() for status in system.globStatus(pattern) or [])
        split = [(*name.rsplit("-", 2)[:2], name) for name in names]
        return list({(stream, int(number)): Part(stream, int(number), name) for stream, number, name in split}.values())

    def exists(self) -> bool:
        """Whether anything has been written to the table yet."""
        return bool(self._committed())

    def _visible(self, parts: list[Part]) -> list[Part]:
        """The newest snapshot and the parts that it doesn't hold yet."""
        snapshot = max((part for part in parts if part.stream == _SNAPSHOT), key=lambda part: part.number, default=None)
        if snapshot is None:
            return parts
        held = {row.stream: row.number for row in self.spark.read.parquet(f"{self.path}/notes/{snapshot.name}").collect()}
        return [snapshot] + [part for part in parts if part.stream != _SNAPSHOT and part.number > held.get(part.stream, -1)]

    def _rows(self, parts: list[Part]) -> DataFrame:
        if not parts:
            raise ValueError(f"nothing has been written to {self.path} yet")
        rows = self.spark.read.parquet(*(f"{self.path}/rows/{part.name}" for part in parts))
        return rows if len(parts) == 1 else self.reduce(rows)

    def rows(self) -> DataFrame:
        """The current rows."""
        return self._rows(self._visible(self._committed()))

    def notes(self) -> DataFrame | None:
        """The notes of all parts added so far, snapshots aside; None without any."""
        names = [part.name for part in self._committed() if part.stream != _SNAPSHOT]
        return self.spark.read.parquet(*(f"{self.path}/notes/{name}" for name in names)) if names else None

    def _commit(self, rows: DataFrame, stream: str, number: int, note: DataFrame) -> None:
        name = f"{stream}-{number:010d}-{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.path}/rows/{name}")
        _made.add(f"{self.path}/rows/{name}")
        note.write.parquet(f"{self.path}/notes/{name}")

    def add(self, batch: DataFrame, number: int, stream: str = "rows", note: DataFrame | None = None) -> bool:
        """Add a micro-batch; false if the stream's part of this number is there already.  A note may say what it holds."""
        if any((part.stream, part.number) == (stream, number) for part in self._committed()):
            return False
        self._commit(self.reduce(batch), stream, number, self.spark.range(1) if note is None else note)
        return True

    def next_number(self, stream: str = "rows") -> int:
        return max((part.number for part in self._committed() if part.stream == stream), default=-1) + 1

    def compact(self) -> list[str]:
        """Write a snapshot of all current rows and make it the one that is read.

        Returns the folders that no reader needs any more.  Those written by this process are
        removed; the others are left to whoever looks after the storage.  Streams may go on adding
        parts meanwhile.  A read that began before must be over before its folders go.
        """
        committed = self._committed()
        parts = self._visible(committed)
        if any(part.stream != _SNAPSHOT for part in parts):
            held = {part.stream: part.number for part in sorted(committed, key=lambda part: part.number) if part.stream != _SNAPSHOT}
            note = self.spark.createDataFrame(list(held.items()), "stream string, number long").coalesce(1)
            self._commit(self._rows(parts), _SNAPSHOT, self.next_number(_SNAPSHOT), note)
        committed = self._committed()
        left = []
        for part in set(committed) - set(self._visible(committed)):
            folder = f"{self.path}/rows/{part.name}"
            system, path = self._files(folder)
            if folder in _made:
                _made.discard(folder)
                system.delete(path, True)
            elif system.exists(path):
                left.append(folder)
        return sorted(left)


def latest_by(key: str, order: str) -> Callable[[DataFrame], DataFrame]:
    """Keep the row with the greatest ``order`` for each key; rows equal in both are copies."""

    def reduce(rows: DataFrame) -> DataFrame:
        best = rows.groupBy(key).agg(F.max_by(F.struct(*(c for c in rows.columns if c != key)), order).alias("row"))
        return best.select(*(key if c == key else F.col(f"row.{c}").alias(c) for c in rows.columns))

    return reduce
