"""Writers for external systems that have no Spark connector."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing
from itertools import chain
from typing import Protocol

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Connection(Protocol):
    """An open connection, shared by all records in a partition."""

    def send(self, record_batch: pa.RecordBatch) -> None:
        """Send a batch of records."""

    def flush(self) -> None:
        """Make all sent records durable. Not called after a failed send."""

    def close(self) -> None:
        """Release the connection. Always called, even after a failure."""


class Writer(Protocol):
    """Opens connections on the executors, so it must be picklable."""

    def open(self, partition_name: str) -> Connection:
        """Open a connection for one partition. Retries use the same ``partition_name``."""


def write_partitions(df: DataFrame, writer: Writer, prefix: str) -> int:
    """Send ``df`` over one connection per non-empty partition and return the number of rows sent.

    Partition names combine ``prefix`` and the partition ID. Delivery is at-least-once; a writer can
    make it exactly-once by overwriting any earlier attempt with the same name. This requires that a
    row's partition depend only on the row itself, as after ``repartition`` by a key.
    """

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        sent_count = 0
        with closing(
            writer.open(f"{prefix}-{TaskContext.get().partitionId():05d}")
        ) as connection:
            for record_batch in chain([first_batch], batches):
                connection.send(record_batch)
                sent_count += record_batch.num_rows
            connection.flush()
        yield pa.record_batch({"sent": [sent_count]})

    return (
        df.mapInArrow(send_partition, "sent bigint").agg(F.sum("sent")).first()[0] or 0
    )


class FolderWriter:
    """Writes each partition as one Parquet file in a shared directory."""

    def __init__(self, folder: str):
        self._folder = str(folder).replace("s3a://", "s3://", 1)

    def open(self, partition_name: str) -> Connection:
        """Open a connection to the partition's file, which stays hidden until it is flushed."""
        filesystem, folder = FileSystem.from_uri(self._folder)
        filesystem.create_dir(folder)
        return _FileConnection(filesystem, folder, partition_name)


class _FileConnection:
    def __init__(self, filesystem: FileSystem, folder: str, partition_name: str):
        self._system = filesystem
        self._hidden = f"{folder}/_sending-{uuid.uuid4().hex}"
        self._target = f"{folder}/{partition_name}.parquet"
        self._file: pq.ParquetWriter | None = None

    def send(self, record_batch: pa.RecordBatch) -> None:
        if self._file is None:
            self._file = pq.ParquetWriter(
                self._hidden, record_batch.schema, self._system
            )
        self._file.write_batch(record_batch)

    def flush(self) -> None:
        self.close()
        self._system.move(self._hidden, self._target)

    def close(self) -> None:
        if self._file is not None:
            self._file.close()
