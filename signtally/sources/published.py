"""An append-only table that other jobs can read as a plain Parquet directory."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from signtally.sources.files import FileStore, write_parquet
from signtally.sources.tables import Batch

_COMPACTED = "part=compacted-"
_REPLACED_PARTS = "_replaces.txt"


class PublishedTable:
    """A table stored at ``folder/name``; ``spark.read.parquet(path)`` returns each row once.

    Each append is a subdirectory committed by an atomic rename. Compaction output is staged outside
    the table. The whole table is moved to a temporary path only while that output is swapped in, so
    readers may briefly find it missing but never inconsistent. An interrupted swap is completed the
    next time the table is opened. Supports one writer at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        schema: str,
        partition_by: Sequence[str],
    ):
        self._spark = spark
        self._files = FileStore(spark, folder)
        self._fields = StructType.fromDDL(schema)
        self._partition_by = partition_by
        self._name = name
        self._ready, self._aside, self._retired = (
            f"{name}-{suffix}" for suffix in ("ready", "aside", "retired")
        )
        self.path = self._files.path(name)
        self._complete_swap()
        self._files.make(name)

    def read(self) -> DataFrame:
        """Return all rows in the table."""
        return self._scan(self.path)

    def write(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Atomically append ``df``, skipping the write if ``batch`` is already committed."""
        part = f"part={batch or uuid.uuid4()}"
        if not self._holds(part):
            with self._files.staged(f"{self._name}/{part}") as path:
                write_parquet(df.to(self._fields), path, self._partition_by)

    def compact(self) -> None:
        """Compact the parts appended since the last compaction, without reading older data."""
        new_parts = [part for part in self._parts() if not part.startswith(_COMPACTED)]
        if new_parts:
            df = self._scan(*(f"{self.path}/{part}" for part in new_parts))
            with self._files.staged(self._ready) as path:
                write_parquet(
                    df.hint("rebalance", *self._partition_by), path, self._partition_by
                )
                FileStore(self._spark, path).write_text(
                    _REPLACED_PARTS, "\n".join(new_parts)
                )
            self._complete_swap()

    def retired(self) -> list[str]:
        """Return the paths of parts replaced by compaction, which are safe to delete."""
        retired_parts = self._files.names(self._retired)
        return [self._files.path(f"{self._retired}/{part}") for part in retired_parts]

    def _parts(self) -> list[str]:
        return self._files.names(self._name)

    def _holds(self, part: str) -> bool:
        parts = self._parts()
        compacted_dirs = (
            f"{self._name}/{name}" for name in parts if name.startswith(_COMPACTED)
        )
        return part in parts or any(
            part in self._replaced_by(path) for path in compacted_dirs
        )

    def _replaced_by(self, compacted_dir: str) -> list[str]:
        return self._files.read_text(f"{compacted_dir}/{_REPLACED_PARTS}").splitlines()

    def _scan(self, *paths: str) -> DataFrame:
        reader = self._spark.read.schema(self._fields).option("basePath", self.path)
        return reader.parquet(*paths).to(self._fields)

    def _complete_swap(self) -> None:
        files = self._files
        if files.exists(self._ready):
            if not files.exists(self._aside):
                files.move(self._name, self._aside)
            files.make(self._retired)
            for part in set(self._replaced_by(self._ready)) & set(
                files.names(self._aside)
            ):
                files.move(f"{self._aside}/{part}", f"{self._retired}/{part}")
            files.move(self._ready, f"{self._aside}/{_COMPACTED}{uuid.uuid4()}")
        if files.exists(self._aside):
            files.move(self._aside, self._name)
