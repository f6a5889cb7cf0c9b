"""The offset ledger, which tracks each consumer group's committed offsets."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signtally.operators.offsets import get_group_positions
from signtally.schemas import LEDGER_SCHEMA, LEDGER_KEY
from signtally.sources.tables import Table, merge_by_upsert


class Ledger(ABC):
    """Stores ``until_offset``, the next offset to read, per consumer group, topic and partition."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return all ledger rows."""

    @abstractmethod
    def upsert(self, df: DataFrame) -> int | None:
        """Atomically upsert ``df``, which must have one row per key."""

    def positions(self, group: str, topics: Sequence[str]) -> DataFrame:
        """Return a consumer group's stored offsets for the given topics."""
        return get_group_positions(self.read(), group, topics)

    def store(self, group: str, offsets_df: DataFrame) -> None:
        """Upsert a consumer group's offsets, leaving all other rows unchanged."""
        self.upsert(offsets_df.withColumn("groupid", F.lit(group)))


class FolderLedger(Ledger):
    """A ledger backed by a Parquet directory. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = Table(spark, folder, LEDGER_SCHEMA, merge_by_upsert(*LEDGER_KEY))

    @classmethod
    def copy_of(cls, df: DataFrame, folder: str) -> FolderLedger:
        """Open the ledger in ``folder``, initializing it from ``df`` if it does not exist."""
        ledger = cls(df.sparkSession, folder)
        if not ledger._table.write_count():
            ledger.upsert(df)
        return ledger

    def read(self) -> DataFrame:
        return self._table.read()

    def upsert(self, df: DataFrame) -> None:
        self._table.write(df)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire ledger with ``df``, for example to restore a backup."""
        self._table.replace(df)
