"""Tests for result table writes: idempotency, failure recovery and compaction."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from signtally.sources import tables
from signtally.sources.files import FileStore, write_parquet
from signtally.sources.tables import Batch, Table, merge_by_sum, merge_by_upsert
from tests.support import make_df, collect_sorted

SCHEMA = "key string, n bigint"


def make_counts_df(*rows: tuple):
    return make_df(rows, SCHEMA)


def test_new_table_is_empty_with_declared_schema(spark, tmp_path):
    empty_df = Table(spark, f"{tmp_path}/new", SCHEMA).read()

    assert (empty_df.dtypes, empty_df.count()) == (
        [("key", "string"), ("n", "bigint")],
        0,
    )


@pytest.mark.parametrize(
    ("merge", "expected"),
    [
        (None, [(None, 1), (None, 4), ("a", None), ("a", 2), ("b", 3)]),
        (merge_by_sum("key"), [(None, 5), ("a", 2), ("b", 3)]),
        (merge_by_upsert("key"), [(None, 4), ("a", None), ("b", 3)]),
    ],
    ids=["appends", "increments", "upserts"],
)
def test_compaction_preserves_merge_results(spark, tmp_path, merge, expected):
    table = Table(spark, tmp_path, SCHEMA, merge, fan_in=2)
    table.write(make_counts_df((None, 1), ("a", 2), ("b", 3)))
    table.write(make_counts_df((None, 4), ("a", None)))
    assert collect_sorted(table.read()) == expected

    table.write(make_counts_df())

    assert collect_sorted(table.read()) == expected
    assert [len(part.inputFiles()) for part in table.newest_first()][1:] == [1]
    assert len(table.superseded()) == 2


@pytest.mark.parametrize(("merge", "merged"), [(None, 0), (merge_by_upsert("key"), 2)])
def test_keyed_tables_are_compacted_regardless_of_size(
    spark, tmp_path, monkeypatch, merge, merged
):
    monkeypatch.setattr(Table, "SMALL_PART_BYTES", 1)
    table = Table(spark, tmp_path, SCHEMA, merge, fan_in=2)

    for i in range(3):
        table.write(make_counts_df(("a", i)))

    assert len(table.superseded()) == merged


def test_replayed_batch_is_skipped_after_restart_and_compaction(spark, tmp_path):
    Table(spark, tmp_path, SCHEMA).write(make_counts_df(("a", 1)), Batch("first", 0))
    table = Table(spark, tmp_path, SCHEMA, fan_in=2)
    table.write(make_counts_df())
    table.write(make_counts_df())
    assert table.superseded()

    table.write(make_counts_df(("a", 1)), Batch("first", 0))
    table.write(make_counts_df(("a", 2)), Batch("second", 0))

    assert collect_sorted(table.read()) == [("a", 1), ("a", 2)]


def test_failed_write_commits_no_rows_and_can_be_retried(spark, tmp_path):
    table = Table(spark, tmp_path, SCHEMA)
    batch = Batch("stream", 0)
    valid_df = make_counts_df(("a", 1), ("b", 2))
    failing_col = F.when(F.col("key") == "b", F.raise_error("lost")).otherwise(
        F.col("n")
    )

    with pytest.raises(PySparkException, match="lost"):
        table.write(valid_df.repartition(2).withColumn("n", failing_col), batch)
    assert collect_sorted(table.read()) == []

    table.write(valid_df, batch)
    assert collect_sorted(table.read()) == collect_sorted(valid_df)


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    def write_then_fail(*args) -> None:
        write_parquet(*args)
        raise InterruptedError

    table = Table(spark, tmp_path, SCHEMA, partition_by=["key"], fan_in=2)
    table.write(make_counts_df(("a", 1), (None, 2)))
    table.write(make_counts_df(("a", 1)))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(tables, "write_parquet", write_then_fail)
        patch.setattr(FileStore, "discard", lambda *_: None)
        table.write(make_counts_df())

    reopened_table = Table(spark, tmp_path, SCHEMA, partition_by=["key"], fan_in=2)
    assert collect_sorted(reopened_table.read()) == [(None, 2), ("a", 1), ("a", 1)]
    reopened_table.write(make_counts_df())
    assert collect_sorted(reopened_table.read()) == [(None, 2), ("a", 1), ("a", 1)]
    assert len(reopened_table.read().inputFiles()) == 2


def test_small_writes_are_compacted_in_write_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(Table, "READER_GRACE_SECONDS", 0)
    table = Table(spark, tmp_path, SCHEMA, merge_by_upsert("key"), fan_in=3)

    for i in range(11):
        table.write(make_counts_df(("last", i), (f"of {i:02d}", i)), Batch("stream", i))

    assert collect_sorted(table.read()) == [
        ("last", 10),
        *((f"of {n:02d}", n) for n in range(11)),
    ]
    assert len(list(tmp_path.iterdir())) == 3


def test_replacing_table_from_itself_preserves_reader_snapshot(spark, tmp_path):
    table = Table(spark, tmp_path, SCHEMA)
    table.write(make_counts_df(("a", 1)))
    snapshot_df = table.read()

    table.replace(snapshot_df.withColumn("n", F.col("n") + 1))

    assert (collect_sorted(snapshot_df), collect_sorted(table.read())) == (
        [("a", 1)],
        [("a", 2)],
    )


def test_superseded_directories_from_previous_run_are_listed_but_not_deleted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(Table, "READER_GRACE_SECONDS", 0)
    Table(spark, tmp_path, SCHEMA).write(make_counts_df(("a", 1)))
    (previous_run_dir,) = tmp_path.iterdir()

    table = Table(spark, tmp_path, SCHEMA)
    table.replace(make_counts_df(("a", 2)))
    table.replace(make_counts_df(("a", 3)))

    assert list(map(Path, table.superseded())) == [previous_run_dir]
    assert collect_sorted(table.read()) == [("a", 3)]


def test_write_rejects_missing_columns(spark, tmp_path):
    with pytest.raises(ValueError, match=r"lack the columns \['n'\]"):
        Table(spark, tmp_path, SCHEMA).write(make_counts_df(("a", 1)).drop("n"))
