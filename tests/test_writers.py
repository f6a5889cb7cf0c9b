"""Tests for the custom writer lifecycle: open, send, flush and close."""

from __future__ import annotations

import sys
from pathlib import Path

import pytest
from pyspark import TaskContext, cloudpickle
from pyspark.errors import PythonException

from signtally.session import scoped_settings
from signtally.sources.writers import FolderWriter, write_partitions
from tests.support import collect_sorted

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class RecordingWriter:
    """A test writer that logs each connection's calls to a file named after its partition."""

    def __init__(self, folder: Path, refuses: bool = False):
        self._folder = folder
        self._refuses = refuses
        self._calls = []

    def open(self, partition_name: str) -> RecordingWriter:
        self._note = self._folder / partition_name
        return self

    def send(self, records) -> None:
        if self._refuses:
            raise ConnectionError("refused")
        self._calls.append(f"send {records.num_rows}")

    def flush(self) -> None:
        self._calls.append("flush")

    def close(self) -> None:
        self._note.write_text(", ".join([*self._calls, "close"]))


def read_call_logs(folder: Path) -> dict[str, str]:
    return {log_file.name: log_file.read_text() for log_file in folder.iterdir()}


def test_opens_one_connection_per_non_empty_partition(spark, tmp_path):
    df = spark.range(30, numPartitions=3).filter("id < 13")

    with scoped_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "6"}):
        assert write_partitions(df, RecordingWriter(tmp_path), "batch") == 13

    assert read_call_logs(tmp_path) == {
        "batch-00000": "send 6, send 4, flush, close",
        "batch-00001": "send 3, flush, close",
    }


def test_failed_connection_is_closed_without_flushing(spark, tmp_path):
    with pytest.raises(PythonException, match="refused"):
        write_partitions(
            spark.range(5, numPartitions=1),
            RecordingWriter(tmp_path, refuses=True),
            "batch",
        )

    assert read_call_logs(tmp_path) == {"batch-00000": "close"}


def test_task_retry_after_flush_does_not_write_duplicates(spark, tmp_path):
    class FailFirstAttemptWriter(FolderWriter):
        def open(self, partition_name: str):
            connection = super().open(partition_name)
            original_flush = connection.flush

            def flush_and_fail() -> None:
                original_flush()
                if TaskContext.get().attemptNumber() == 0:
                    raise ConnectionError("executor lost")

            connection.flush = flush_and_fail
            return connection

    df = spark.range(100, numPartitions=3)

    assert write_partitions(df, FailFirstAttemptWriter(tmp_path), "batch") == 100
    assert collect_sorted(spark.read.parquet(str(tmp_path))) == collect_sorted(df)
