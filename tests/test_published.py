"""Tests for plain Parquet reads of landed registrations before, during and after compaction."""

from __future__ import annotations

import itertools
from pathlib import Path

import pytest

from signtally.functions.times import DAY_SECONDS
from signtally.sources import published
from signtally.sources.files import FileStore, write_parquet
from signtally.sources.inputs import stream_topic
from signtally.sources.tables import Batch
from signtally.streaming.outputs import (
    to_registration_rows,
    land_registrations,
    registration_table,
)
from tests.support import add_file, message, messages, collect_sorted


def read_parquet_offsets(spark, path: str) -> list[int]:
    return [
        offset
        for (offset,) in collect_sorted(spark.read.parquet(path).select("msg_offset"))
    ]


def list_parquet_files(path: str) -> set[Path]:
    return set(Path(path).rglob("*.parquet"))


def append(table, batch_id: int) -> None:
    """Write a batch with offsets ``2 * batch_id`` (timestamped) and ``2 * batch_id + 1`` (null timestamp)."""
    batch_df = messages(message(2 * batch_id), message(2 * batch_id + 1, second=None))
    table.write(to_registration_rows(batch_df), Batch("stream", batch_id))


@pytest.fixture
def table(spark, tmp_path):
    populated_table = registration_table(spark, str(tmp_path))
    for batch_id in range(2):
        append(populated_table, batch_id)
    return populated_table


def test_landed_rows_appear_exactly_once_before_and_after_compaction(spark, tmp_path):
    for offset in range(17):
        add_file(
            tmp_path,
            "topic_messages",
            [message(offset, second=offset % 2 * DAY_SECONDS)],
        )

    table = land_registrations(
        stream_topic(spark, tmp_path, max_bytes=1), f"{tmp_path}/job"
    )
    assert (
        read_parquet_offsets(spark, table.path),
        len(list_parquet_files(table.path)),
    ) == (list(range(17)), 17)

    table.compact()
    table.compact()
    assert (
        read_parquet_offsets(spark, table.path),
        len(list_parquet_files(table.path)),
    ) == (list(range(17)), 2)
    assert sum(len(list_parquet_files(path)) for path in table.retired()) == 17


def test_compacted_files_are_preserved_and_replayed_batches_are_skipped(spark, table):
    table.compact()
    compacted_files = list_parquet_files(table.path)

    append(table, 1)
    append(table, 2)
    table.compact()

    assert read_parquet_offsets(spark, table.path) == list(range(6))
    assert compacted_files < list_parquet_files(table.path)


def test_failed_compaction_write_is_not_visible_to_readers(spark, table, monkeypatch):
    def write_then_fail(*args) -> None:
        write_parquet(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(published, "write_parquet", write_then_fail)
        patch.setattr(FileStore, "discard", lambda *_: None)
        table.compact()

    assert read_parquet_offsets(spark, table.path) == list(range(4))


@pytest.mark.parametrize("renames", range(6))
def test_compaction_failure_at_any_rename_causes_no_data_loss_or_duplicates(
    spark, table, tmp_path, monkeypatch, renames
):
    def move_or_fail(
        *args, original=FileStore.move, call_counter=itertools.count()
    ) -> None:
        if next(call_counter) == renames:
            raise InterruptedError
        original(*args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FileStore, "move", move_or_fail)
        table.compact()

    assert not Path(table.path).exists() or read_parquet_offsets(
        spark, table.path
    ) == list(range(4))
    assert read_parquet_offsets(
        spark, registration_table(spark, str(tmp_path)).path
    ) == list(range(4))
