"""Message source and broker interfaces, with two Parquet-backed implementations."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signtally.functions.times import to_utc_ntz
from signtally.operators.offsets import filter_pending
from signtally.operators.routing import partition_for_key
from signtally.schemas import MESSAGES_SCHEMA, RECORDS_SCHEMA
from signtally.settings import PARTITIONS
from signtally.sources.files import FileStore
from signtally.sources.inputs import stream_files
from signtally.sources.tables import Batch, Table, conform_to_schema

SENT_MESSAGES_SCHEMA = f"{MESSAGES_SCHEMA}, sender_id bigint, seq_no bigint"


@dataclass(frozen=True)
class ProducerSettings:
    """Producer batching and acknowledgement settings for a network broker."""

    acks: str = "1"
    batch_bytes: int = 16384
    linger_ms: int = 10
    buffer_bytes: int = 33554432


class MessageSource(ABC):
    """Interface for reading topics in batch or streaming mode."""

    spark: SparkSession

    # Whether ``stream`` enforces ``cap``. If not, the consumer applies the rate limit itself.
    applies_cap = False

    @abstractmethod
    def read(self, topics: Sequence[str] | None = None) -> DataFrame:
        """Read the current messages in ``topics`` (default: all topics).

        Includes ``sender_id`` and ``seq_no`` if the producer sent them.
        """

    @abstractmethod
    def stream(
        self,
        topics: Sequence[str],
        start_offsets: DataFrame | None = None,
        cap: int | None = None,
    ) -> DataFrame:
        """Stream the topics from ``start_offsets``, or from the earliest offset if omitted."""


class Broker(MessageSource):
    """A message source that also supports publishing."""

    @abstractmethod
    def publish(
        self,
        records_df: DataFrame,
        settings: ProducerSettings = ProducerSettings(),
        batch: Batch | None = None,
    ) -> None:
        """Publish records and block until all are stored.

        Records must have ``topic`` and ``msg_value``, and may have ``msg_key``, ``partition_id``,
        ``sender_id`` and ``seq_no``.
        """


class ParquetMessageSource(MessageSource):
    """A message source backed by a Parquet file or folder, such as a broker export.

    Files are not ordered by offset, so each micro-batch reads all pending files: reading a subset
    could advance a consumer's offset past unread messages. Consumers that need smaller batches
    can split them by offset with ``streaming.intake``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._path = str(path)

    def read(self, topics: Sequence[str] | None = None) -> DataFrame:
        reader = self.spark.read.schema(SENT_MESSAGES_SCHEMA).option(
            "recursiveFileLookup", True
        )
        messages_df = reader.parquet(self._path)
        return (
            messages_df
            if topics is None
            else messages_df.filter(F.col("topic").isin(*topics))
        )

    def stream(
        self,
        topics: Sequence[str],
        start_offsets: DataFrame | None = None,
        cap: int | None = None,
    ) -> DataFrame:
        messages_df = stream_files(
            self.spark, self._path, MESSAGES_SCHEMA, max_bytes=None
        )
        subscribed_df = messages_df.filter(F.col("topic").isin(*topics))
        return (
            subscribed_df
            if start_offsets is None
            else filter_pending(subscribed_df, start_offsets)
        )


def _folder_name(topic: Column) -> Column:
    """Return the topic name, or its hash if it is empty or may be too long for a file system."""
    return F.when(F.octet_length(topic).between(1, 80), topic).otherwise(
        F.sha2(topic, 256)
    )


class FolderBroker(ParquetMessageSource, Broker):
    """A broker backed by a shared folder, for deployments and tests without Kafka.

    Publishing is atomic and idempotent per ``batch``. Each task assigns offsets from its own
    range, above all existing offsets. This avoids a shuffle but leaves large gaps between the
    ranges. Producer settings are ignored.
    """

    def __init__(self, spark: SparkSession, folder: str, partitions: int = PARTITIONS):
        super().__init__(spark, folder)
        FileStore(spark, folder).make()
        self._partitions = partitions
        # Compaction is disabled: consumers would read the rewritten files as new messages.
        schema = f"{SENT_MESSAGES_SCHEMA}, of_topic string"
        self._table = Table(
            spark, folder, schema, partition_by=["of_topic"], fan_in=None
        )

    def publish(
        self,
        records_df: DataFrame,
        settings: ProducerSettings = ProducerSettings(),
        batch: Batch | None = None,
    ) -> None:
        row_index = F.col("turn")
        requested_id = F.col("partition_id")
        partition_error = F.raise_error(
            F.concat(F.lit("there is no partition "), requested_id)
        )
        explicit_partition = F.when(
            ~requested_id.between(0, self._partitions - 1), partition_error
        ).otherwise(requested_id)
        key_partition = partition_for_key(F.col("msg_key"), self._partitions)
        # With pure round-robin, each partition gets every n-th record, so offsets can be dense.
        stride = (
            1
            if {"msg_key", "partition_id"} & set(records_df.columns)
            else self._partitions
        )
        metadata_cols = {
            "of_topic": _folder_name(F.col("topic")),
            "partition_id": F.coalesce(
                explicit_partition, key_partition, row_index % self._partitions
            ),
            "msg_offset": F.expr(f"turn DIV {stride:d}") + self._next_offset(),
            "msg_time": to_utc_ntz(F.current_timestamp()),
        }
        # Rotate the starting partition on each publish so small batches spread over all partitions.
        row_index_expr = (
            F.monotonically_increasing_id()
            + self._table.write_count() % self._partitions
        )
        indexed_df = conform_to_schema(records_df, RECORDS_SCHEMA).withColumn(
            "turn", row_index_expr
        )
        self._table.write(indexed_df.withColumns(metadata_cols), batch)

    def _next_offset(self) -> int:
        for published_df in self._table.newest_first():
            max_offset = published_df.agg(F.max("msg_offset")).first()[0]
            if max_offset is not None:
                return max_offset + 1
        return 0
