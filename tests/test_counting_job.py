"""Tests for the counting job: processing order, rate limiting, shutdown and failure recovery."""

from __future__ import annotations

import threading
from collections.abc import Callable
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.classic.dataframe import DataFrame

from signtally.jobs.counting import CountingJob
from signtally.operators.windows import SlidingWindow
from signtally.schemas import LEDGER_SCHEMA
from signtally.settings import GROUP, TOPIC
from signtally.sources.brokers import ParquetMessageSource
from signtally.sources.files import FileStore
from signtally.sources.inputs import table_path
from signtally.sources.jdbc import Database, SqlLedger
from signtally.sources.ledger import FolderLedger
from signtally.streaming.intake import RateLimit, run_rate_limited
from signtally.streaming.runner import Schedule
from tests.support import (
    add_file,
    time_at,
    make_df,
    registration_line,
    message,
    collect_sorted,
)


class SpyLedger(FolderLedger):
    """Ledger that calls ``before_store`` with the 1-based attempt number before each commit."""

    def __init__(self, spark, folder: str, before_store: Callable[[int], object]):
        super().__init__(spark, folder)
        self._before_store = before_store
        self._attempts = 0

    def store(self, group, positions) -> None:
        self._attempts += 1
        self._before_store(self._attempts)
        super().store(group, positions)


def fail_on_attempt(failing_attempt: int) -> Callable[[int], None]:
    def maybe_fail(attempt: int) -> None:
        if attempt == failing_attempt:
            raise ConnectionError("the ledger is down")

    return maybe_fail


@pytest.fixture
def arrive(tmp_path: Path) -> Callable[..., object]:
    return lambda *rows: add_file(tmp_path, "topic_messages", rows)


@pytest.fixture
def new_job(spark, tmp_path: Path) -> Callable[..., CountingJob]:
    """Return a factory for jobs that share only on-disk state, to simulate restarts."""

    def make_job(before_store=lambda attempt: None, **overrides) -> CountingJob:
        defaults = {
            "source": ParquetMessageSource(
                spark, table_path(tmp_path, "topic_messages")
            ),
            "ledger": SpyLedger(spark, f"{tmp_path}/ledger", before_store),
            "folder": f"{tmp_path}/job",
            "intake": None,
            "sliding": None,
            "preview_rows": 0,
        }
        return CountingJob(**{**defaults, **overrides})

    return make_job


def collect_batches(job: CountingJob) -> list[tuple]:
    """Return the job's (batch number, partition, message count, end offset) rows."""
    return collect_sorted(job.counts.batches().drop("topic"))


def test_malformed_messages_advance_offsets_but_are_not_counted(arrive, new_job):
    arrive(message(4), message(5, "broken"), message(9, None, partition=1))
    job = new_job()

    job.run()

    assert collect_sorted(job.counts.totals()) == [("PC", 1)]
    assert collect_sorted(job.counts.partition_counts()) == [
        (TOPIC, 0, 1, 0, 0, 1, 2),
        (TOPIC, 1, 0, 0, 0, 1, 1),
    ]
    assert collect_sorted(job.ledger.read()) == [
        (GROUP, TOPIC, 0, 6),
        (GROUP, TOPIC, 1, 10),
    ]


def test_job_resumes_from_and_commits_to_sql_ledger(spark, arrive, new_job):
    offsets = [("other", TOPIC, 0, 0), (GROUP, TOPIC, 0, 2), (GROUP, TOPIC, 1, 50)]
    arrive(*map(message, range(5)), message(3, partition=1))
    job = new_job(
        ledger=SqlLedger.copy_of(
            make_df(offsets, LEDGER_SCHEMA), Database.in_process(spark)
        )
    )

    job.run()

    assert collect_sorted(job.counts.totals()) == [("PC", 3)]
    assert collect_sorted(job.ledger.read()) == [
        offsets[0],
        (GROUP, TOPIC, 0, 5),
        offsets[2],
    ]


def test_each_batch_prints_latest_window_and_all_totals(
    spark, arrive, tmp_path, capsys
):
    arrive(
        message(0, registration_line("2"), second=0),
        message(1, second=100),
        message(2, second=101),
    )
    source = ParquetMessageSource(spark, table_path(tmp_path, "topic_messages"))

    CountingJob(
        source, FolderLedger(spark, f"{tmp_path}/ledger"), f"{tmp_path}/job"
    ).run()

    output_rows = [
        line.split("|")[1:-1]
        for line in capsys.readouterr().out.splitlines()
        if "|" in line
    ]
    assert [[cell.strip() for cell in row] for row in output_rows] == [
        ["window_start", "app_name", "n"],
        [str(time_at(42)), "PC", "2"],
        ["app_name", "total"],
        ["PC", "2"],
        ["APP", "1"],
    ]


@pytest.mark.parametrize("failing_attempt", [1, 2, 3])
def test_offset_commit_failure_does_not_double_count(arrive, new_job, failing_attempt):
    arrive(*map(message, range(5)))
    failed_job = new_job(fail_on_attempt(failing_attempt), intake=RateLimit(2))
    with pytest.raises(StreamingQueryException, match="the ledger is down"):
        failed_job.run()
    assert collect_sorted(failed_job.counts.totals()) == [
        ("PC", min(2 * failing_attempt, 5))
    ]
    assert sum(row[-1] for row in collect_sorted(failed_job.ledger.read())) == 2 * (
        failing_attempt - 1
    )

    job = new_job(intake=RateLimit(2))
    job.run()

    assert collect_batches(job) == [(1, 0, 2, 2), (2, 0, 2, 4), (3, 0, 1, 5)]
    assert collect_sorted(job.counts.totals()) == [("PC", 5)]
    assert collect_sorted(job.ledger.read()) == [(GROUP, TOPIC, 0, 5)]


@pytest.mark.parametrize(
    ("before", "after"),
    [
        (RateLimit(2), RateLimit(9)),
        (RateLimit(9), RateLimit(2)),
        (RateLimit(2), None),
        (None, RateLimit(2)),
    ],
    ids=["raised", "lowered", "lifted", "introduced"],
)
def test_changing_rate_limit_after_failure_does_not_double_count(
    arrive, new_job, before, after
):
    arrive(*map(message, range(5)))
    with pytest.raises(StreamingQueryException, match="the ledger is down"):
        new_job(fail_on_attempt(1), intake=before).run()

    job = new_job(intake=after)
    job.run()

    assert collect_sorted(job.counts.totals()) == [("PC", 5)]
    assert collect_sorted(job.ledger.read()) == [(GROUP, TOPIC, 0, 5)]


@pytest.mark.parametrize(
    ("after", "rest"),
    [
        (RateLimit(2), [(2, 0, 2, 4), (3, 0, 1, 5), (4, 0, 1, 6)]),
        (None, [(2, 0, 4, 6)]),
    ],
    ids=["same cap", "cap lifted"],
)
def test_shutdown_during_backlog_finishes_batch_without_data_loss(
    arrive, new_job, after, rest
):
    schedule = Schedule()
    arrive(*map(message, range(5)))
    stopped_job = new_job(lambda attempt: schedule.stop.set(), intake=RateLimit(2))
    stopped_job.run(schedule)
    assert collect_sorted(stopped_job.ledger.read()) == [(GROUP, TOPIC, 0, 2)]

    arrive(message(5))
    job = new_job(intake=after)
    job.run()

    assert collect_batches(job) == [(1, 0, 2, 2), *rest]


def test_out_of_order_files_never_advance_offsets_past_unread_messages(
    arrive, new_job, tmp_path
):
    for offsets in ([10, 11, 13], [0, 1, 2, 3], [12, 4]):
        arrive(*map(message, offsets))
    job = new_job(intake=RateLimit(3))

    job.run()

    assert collect_batches(job) == [(1, 0, 3, 3), (2, 0, 3, 11), (3, 0, 3, 14)]
    assert len(list(tmp_path.glob("job/checkpoint/commits/[0-9]*"))) == 3


@pytest.mark.parametrize("intake", [None, RateLimit(4)], ids=["no cap", "cap"])
@pytest.mark.parametrize(("position", "total"), [(0, 10), (3, 7), (None, 10), (5, 5)])
def test_restart_resumes_from_externally_modified_offsets(
    arrive, new_job, intake, position, total
):
    arrive(*map(message, range(4)))
    new_job(intake=intake).run()
    arrive(message(4), message(5))
    new_job().ledger.upsert(make_df([(GROUP, TOPIC, 0, position)], LEDGER_SCHEMA))

    job = new_job(intake=intake)
    job.run()

    assert collect_sorted(job.counts.totals()) == [("PC", total)]
    assert collect_sorted(job.ledger.read()) == [(GROUP, TOPIC, 0, 6)]


def test_failure_during_replay_does_not_count_messages_a_third_time(arrive, new_job):
    arrive(*map(message, range(4)))
    new_job().run()
    new_job().ledger.upsert(make_df([(GROUP, TOPIC, 0, 0)], LEDGER_SCHEMA))
    with pytest.raises(StreamingQueryException, match="the ledger is down"):
        new_job(fail_on_attempt(2), intake=RateLimit(2)).run()
    assert collect_sorted(new_job().ledger.read()) == [(GROUP, TOPIC, 0, 2)]

    job = new_job(intake=RateLimit(2))
    job.run()

    assert collect_batches(job) == [(1, 0, 4, 4), (2, 0, 2, 2), (3, 0, 2, 4)]
    assert collect_sorted(job.ledger.read()) == [(GROUP, TOPIC, 0, 4)]


def test_idle_job_keeps_printing_totals_as_window_counts_expire(
    arrive, new_job, monkeypatch
):
    def fake_show(df, num_rows: int) -> None:
        outputs.append([row[-2:] for row in collect_sorted(df)])
        if len(outputs) > 2 and outputs[-2:] == [[], [("PC", 1)]]:
            schedule.stop.set()

    outputs = []
    schedule = Schedule(follow=True, batch_seconds=1)
    monkeypatch.setattr(DataFrame, "show", fake_show)
    timeout_timer = threading.Timer(120, schedule.stop.set)
    arrive(message(0))
    job = new_job(sliding=SlidingWindow(6, 1, 1), by_arrival=True, preview_rows=10)

    timeout_timer.start()
    job.run(schedule)
    timeout_timer.cancel()

    assert len(outputs) > 2 and outputs[-2:] == [[], [("PC", 1)]]
    assert len(collect_batches(job)) == 1


def test_follow_mode_consumes_new_messages_until_stopped(spark, arrive, new_job):
    def publish_or_stop(attempt: int) -> None:
        if attempt == 1:
            arrive(message(1, registration_line("2")))
        else:
            schedule.stop.set()

    schedule = Schedule(follow=True, batch_seconds=0.2)
    timeout_timer = threading.Timer(120, schedule.stop.set)
    arrive(message(0))
    job = new_job(publish_or_stop, intake=RateLimit())

    timeout_timer.start()
    job.run(schedule)
    timeout_timer.cancel()

    assert collect_sorted(job.counts.totals()) == [("APP", 1), ("PC", 1)]
    assert collect_sorted(job.ledger.read()) == [(GROUP, TOPIC, 0, 2)]
    assert not spark.streams.active


@pytest.mark.parametrize(
    ("batch_seconds", "sizes"),
    [(1e-3, [8, 8, 4, 4, 2, 1]), (1e3, [8, 8, 16, 3])],
    ids=["slow", "fast"],
)
def test_batch_size_adapts_to_processing_rate(arrive, new_job, batch_seconds, sizes):
    arrive(*map(message, range(sum(sizes))))
    job = new_job(intake=RateLimit(16, adaptive=True))

    job.run(Schedule(batch_seconds=batch_seconds))

    assert [batch_size for _, _, batch_size, _ in collect_batches(job)] == sizes


@pytest.mark.parametrize("adaptive", [False, True])
def test_batch_scans_only_its_slice_of_large_backlog(spark, arrive, tmp_path, adaptive):
    def record_batch(batch_df, batch) -> None:
        scanned_row_counts.append(spark.read.parquet(*batch_df.inputFiles()).count())
        batch_offsets.append(
            [offset for (offset,) in collect_sorted(batch_df.select("msg_offset"))]
        )

    max_batch_size = 30_000
    scanned_row_counts = []
    batch_offsets = []
    offsets = list(range(0, 11 * 3 * max_batch_size, 3))
    stream = ParquetMessageSource(
        spark, arrive(*map(message, reversed(offsets)))
    ).stream([TOPIC])
    schedule = Schedule(batch_seconds=1e3)

    run_rate_limited(
        stream,
        record_batch,
        f"{tmp_path}/job",
        RateLimit(max_batch_size, adaptive),
        schedule,
        lambda: None,
    )

    assert [offset for batch in batch_offsets for offset in batch] == offsets
    assert max(map(len, batch_offsets)) == max_batch_size
    assert max(scanned_row_counts) <= 2 * max_batch_size


def test_counts_directory_is_listed_once_per_batch(arrive, new_job, monkeypatch):
    def spy_names(store: FileStore, name: str = "") -> list[str]:
        listings.append(store.root.endswith("/counts"))
        return original_names(store, name)

    original_names = FileStore.names
    listings = []
    cumulative_listings = []
    monkeypatch.setattr(FileStore, "names", spy_names)
    arrive(*map(message, range(3)))
    job = new_job(
        lambda attempt: cumulative_listings.append(sum(listings)), intake=RateLimit(1)
    )

    job.run()

    assert [n - cumulative_listings[0] for n in cumulative_listings] == [0, 1, 2]
    assert collect_batches(job) == [(1, 0, 1, 1), (2, 0, 1, 2), (3, 0, 1, 3)]


@pytest.mark.parametrize(("adaptive", "sizes"), [(False, [10]), (True, [4, 4, 2])])
def test_rate_limit_is_delegated_to_source_unless_adaptive(
    spark, arrive, new_job, adaptive, sizes
):
    class FakeRateLimitedSource(ParquetMessageSource):
        applies_cap = True

        def stream(self, topics, start=None, cap=None):
            assert cap == 8
            return super().stream(topics, start)

    source = FakeRateLimitedSource(spark, arrive(*map(message, range(10))))
    job = new_job(source=source, intake=RateLimit(8, adaptive))

    job.run(Schedule(batch_seconds=1e3))

    assert [batch_size for _, _, batch_size, _ in collect_batches(job)] == sizes


def test_processing_time_windows_ignore_event_time(arrive, new_job):
    arrive(message(0), message(1, second=None), message(2, second=-9999))
    job = new_job(sliding=SlidingWindow(), by_arrival=True)
    job.ledger.upsert(make_df([(GROUP, TOPIC, 0, 1)], LEDGER_SCHEMA))
    min_window_start = datetime.now(timezone.utc).replace(tzinfo=None) - timedelta(
        seconds=60
    )

    job.rebuild()
    job.run()

    windows = collect_sorted(job.counts.windows())
    assert [(start > min_window_start, app, n) for start, app, n in windows] == [
        (True, "PC", 2)
    ] * 10
    assert collect_sorted(job.counts.totals()) == [("PC", 3)]


def test_rebuilding_lost_counts_from_ledger_is_idempotent(arrive, new_job, tmp_path):
    arrive(message(0), message(1))
    new_job().run()
    arrive(message(2, registration_line("2")))

    for _ in range(2):
        job = new_job(folder=f"{tmp_path}/second folder")
        job.rebuild()
        job.run()

    assert collect_sorted(job.counts.totals()) == [("APP", 1), ("PC", 2)]
    assert collect_sorted(job.ledger.read()) == [(GROUP, TOPIC, 0, 3)]


def test_rebuild_does_not_rewind_committed_offsets(arrive, new_job):
    arrive(message(0), message(0, partition=1))
    job = new_job()
    job.ledger.upsert(make_df([(GROUP, TOPIC, 0, 50)], LEDGER_SCHEMA))

    job.rebuild()
    job.run()

    assert collect_sorted(job.ledger.read()) == [
        (GROUP, TOPIC, 0, 50),
        (GROUP, TOPIC, 1, 1),
    ]


@pytest.mark.parametrize(
    "change",
    [{"group": "other"}, {"topics": [TOPIC, "other"]}, {"sliding": SlidingWindow()}],
    ids=str,
)
def test_rejects_reusing_job_directory_with_different_group_topics_or_window(
    new_job, change
):
    assert collect_sorted(new_job().counts.totals()) == []

    with pytest.raises(ValueError, match="use a new folder"):
        new_job(**change).run()


def test_rejects_invalid_settings(new_job):
    with pytest.raises(ValueError, match="list of at least one name"):
        new_job(topics=TOPIC)
    with pytest.raises(ValueError, match="at least 1"):
        RateLimit(0)
    with pytest.raises(ValueError, match="must be positive"):
        Schedule(batch_seconds=0)
