"""Parquet result tables with atomic, idempotent writes.

Spark replays a micro-batch after a failure, so a plain append would duplicate its rows. Here each
write is a Parquet directory named after its batch and committed by a single rename, so a retry is
detected and skipped. Keyed tables use merge-on-read with an ordinary aggregation, which keeps the
cost of a write proportional to the change.

A table supports one writer at a time and requires a file system with atomic directory renames. It
stores a job's internal state; use ``PublishedTable`` for output other jobs read with plain Spark.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from signtally.sources.files import FileStore, write_parquet

Merge = Callable[[DataFrame], DataFrame]

_PART_COLUMN = "table_part"


class Batch(NamedTuple):
    """Identifies a retryable unit of work by its ``stream`` and batch ``number``."""

    stream: str
    number: int

    def __str__(self) -> str:
        return f"{self.stream}.{self.number}"


class _Part(NamedTuple):
    """A directory that covers writes ``first`` to ``last`` and was compacted ``level`` times."""

    first: int
    last: int
    level: int
    batch: str

    @classmethod
    def parse(cls, name: str) -> _Part:
        first, last, level, batch = name.removeprefix(f"{_PART_COLUMN}=").split("_", 3)
        return cls(int(first), int(last), int(level), batch)

    @property
    def name(self) -> str:
        return f"{_PART_COLUMN}={self.first:010d}_{self.last:010d}_{self.level}_{self.batch}"


def _active_parts(all_parts: list[_Part]) -> list[_Part]:
    """Return the parts that have not been superseded, oldest first."""
    active: list[_Part] = []
    for part in sorted(
        all_parts, key=lambda part: (part.first, -part.last, -part.level)
    ):
        if not active or part.first > active[-1].last:
            active.append(part)
    return active


def _write_count(all_parts: list[_Part]) -> int:
    return max((part.last + 1 for part in all_parts), default=0)


def _holds(all_parts: list[_Part], batch: Batch | None) -> bool:
    return batch is not None and any(part.batch == str(batch) for part in all_parts)


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast the columns of ``df`` to match ``schema``, filling missing ones with null."""
    target_schema = StructType.fromDDL(schema)
    missing_cols = set(target_schema.names) - set(df.columns)
    return df.withColumns(dict.fromkeys(missing_cols, F.lit(None))).to(target_schema)


def _value_columns(df: DataFrame, keys: Sequence[str]) -> list[str]:
    return [name for name in df.columns if name not in (*keys, _PART_COLUMN)]


def merge_by_upsert(*keys: str) -> Merge:
    """Return a merge function that keeps the most recently written row for each key."""

    def merge(df: DataFrame) -> DataFrame:
        version = F.substring_index(_PART_COLUMN, "_", 1).cast("bigint")
        latest_values = (
            F.max_by(name, version).alias(name) for name in _value_columns(df, keys)
        )
        return df.groupBy(*keys).agg(*latest_values)

    return merge


def merge_by_sum(*keys: str) -> Merge:
    """Return a merge function that treats writes as increments and sums them by key."""

    def merge(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in _value_columns(df, keys))
        )

    return merge


class Table:
    """A Parquet table stored as a directory of atomically written parts.

    Without ``merge``, writes are appends. With it, each write must have one row per key, and
    ``merge`` combines rows across writes into a single row per key.

    Whenever ``fan_in`` parts accumulate at the same level, they are compacted into one. This limits
    the number of files and versions per key in a long-running stream. Appends that are already
    large are not compacted. Superseded parts written by this instance are deleted after a grace
    period for readers; those from earlier runs are ignored but kept.
    """

    READER_GRACE_SECONDS = 900
    SMALL_PART_BYTES = 256 << 20

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        merge: Merge | None = None,
        partition_by: Sequence[str] = (),
        fan_in: int | None = 16,
    ):
        self._spark = spark
        self._schema = schema
        self._fields = StructType.fromDDL(schema)
        self._files = FileStore(spark, folder)
        self._merge = merge
        self._partition_by = list(partition_by)
        self._fan_in = fan_in
        self._superseded_at: dict[_Part, float] = {}
        self._listed: list[_Part] | None = None

    @contextmanager
    def listed_once(self) -> Iterator[None]:
        """Cache the directory listing for a block, during which only this instance may write."""
        self._listed = self._stored()
        try:
            yield
        finally:
            self._listed = None

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        return self._scan(_active_parts(self._stored()))

    def newest_first(self) -> Iterator[DataFrame]:
        """Yield one DataFrame per active part, newest first. Compacted writes share a part."""
        return (self._scan([part]) for part in reversed(_active_parts(self._stored())))

    def write_count(self) -> int:
        """Return the number of writes committed to the table."""
        return _write_count(self._stored())

    def holds(self, batch: Batch | None) -> bool:
        """Return whether ``batch``, which must be its stream's latest, is already committed."""
        return _holds(self._stored(), batch)

    def write(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Atomically add ``df``, skipping the write if ``batch`` is already committed."""
        all_parts = self._stored()
        if not _holds(all_parts, batch):
            while parts_to_compact := self._due_for_compaction(all_parts):
                self._rewrite(parts_to_compact, all_parts)
            version = _write_count(all_parts)
            self._commit(df, _Part(version, version, 0, str(batch or "")), all_parts)

    def replace(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Atomically overwrite the table with ``df``, which may be derived from the table."""
        all_parts = self._stored()
        if not _holds(all_parts, batch):
            self._commit(
                df, _Part(0, _write_count(all_parts), 0, str(batch or "")), all_parts
            )

    def superseded(self) -> list[str]:
        """Return the paths of superseded parts, which new readers will not open."""
        parts = self._stored()
        return sorted(
            self._files.path(part.name)
            for part in set(parts) - set(_active_parts(parts))
        )

    def _stored(self) -> list[_Part]:
        if (cached_parts := self._listed) is not None:
            return cached_parts
        return [_Part.parse(name) for name in self._files.names()]

    def _scan(self, parts: list[_Part]) -> DataFrame:
        if not parts:
            return conform_to_schema(
                self._spark.range(0).limit(0).select(), self._schema
            )
        reader = self._spark.read.schema(self._schema).option(
            "basePath", self._files.root
        )
        df = reader.parquet(*(self._files.path(part.name) for part in parts))
        if self._merge and len(parts) > 1:
            df = self._merge(df)
        return df.to(self._fields)

    def _commit(self, df: DataFrame, part: _Part, all_parts: list[_Part]) -> None:
        """Write ``df`` as ``part`` and append that part to ``all_parts`` in place."""
        if missing_cols := set(self._fields.names) - set(df.columns):
            raise ValueError(
                f"rows for {self._files.root} lack the columns {sorted(missing_cols)}"
            )
        with self._files.staged(part.name) as path:
            write_parquet(df.to(self._fields), path, self._partition_by)
        all_parts.append(part)
        self._discard_after_grace(set(all_parts) - set(_active_parts(all_parts)))

    def _due_for_compaction(self, all_parts: list[_Part]) -> list[_Part]:
        candidates = _active_parts(all_parts)[-self._fan_in :] if self._fan_in else []
        if (
            len(candidates) != self._fan_in
            or len({part.level for part in candidates}) > 1
        ):
            return []
        size = sum(self._files.size(part.name) for part in candidates)
        return (
            candidates
            if self._merge or size < len(candidates) * self.SMALL_PART_BYTES
            else []
        )

    def _rewrite(self, parts: list[_Part], all_parts: list[_Part]) -> None:
        batch = next((part.batch for part in reversed(parts) if part.batch), "")
        # Rebalance to write one file per small partition and split large ones across many files.
        df = self._scan(parts).hint("rebalance", *self._partition_by)
        self._commit(
            df,
            _Part(parts[0].first, parts[-1].last, parts[0].level + 1, batch),
            all_parts,
        )

    def _discard_after_grace(self, superseded: set[_Part]) -> None:
        now = time.monotonic()
        self._superseded_at = {
            part: self._superseded_at.get(part, now) for part in superseded
        }
        for part, superseded_at in self._superseded_at.items():
            if now - superseded_at >= self.READER_GRACE_SECONDS:
                self._files.discard(part.name)
