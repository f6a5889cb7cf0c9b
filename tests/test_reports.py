"""Tests for periodic reports, both replayed across batches and in wall-clock time on an idle topic."""

from __future__ import annotations

import threading
from datetime import timedelta
from itertools import pairwise

from pyspark.sql.classic.dataframe import DataFrame

from signtally.operators.windows import SlidingWindow
from signtally.plans.streams import CLOCK_REPORTS_SQL, register_stream_idle
from signtally.settings import TOPIC
from signtally.sources.inputs import stream_topic
from signtally.streaming.reports import ClockReports
from signtally.streaming.runner import Schedule
from tests import awkward
from tests.support import (
    add_file,
    assert_matches_sql,
    time_at,
    delete_last_commit,
    registration_line,
    message,
    collect_sorted,
)


def test_message_is_reported_until_it_leaves_one_minute_window(spark, tmp_path):
    add_file(
        tmp_path,
        "received_messages",
        [(TOPIC, 0, 0, time_at(0), registration_line("2"))],
    )

    reports_df = register_stream_idle(spark, str(tmp_path))

    window_counts = {second: int(second <= 60) for second in range(6, 67, 6)}
    expected = [
        (time_at(second), 1, window_counts.get(second)) for second in range(3, 67, 3)
    ]
    assert (
        collect_sorted(reports_df.select("report_time", "total_app", "minute_app"))
        == expected
    )


def test_reports_are_consistent_across_batches_restarts_and_replays(spark, tmp_path):
    received = sorted(
        awkward.generate_tables()["received_messages"], key=lambda row: row[3]
    )

    for start, end in pairwise([0, 70, 71, len(received)]):
        if start:
            delete_last_commit(tmp_path / "job")
        add_file(tmp_path, "received_messages", received[start:end])
        drain = end == len(received)
        reports_df = register_stream_idle(
            spark, str(tmp_path), f"{tmp_path}/job", drain
        )

    assert_matches_sql(reports_df, tmp_path, CLOCK_REPORTS_SQL)


def test_wall_clock_reports_continue_while_topic_is_idle(spark, tmp_path, monkeypatch):
    def capture_show(reports_df, num_rows: int) -> None:
        printed_rows.extend(collect_sorted(reports_df.select("total_pc", "minute_pc")))
        if (1, 0) in printed_rows:
            schedule.stop.set()

    printed_rows = []
    schedule = Schedule(follow=True, batch_seconds=1)
    monkeypatch.setattr(DataFrame, "show", capture_show)
    add_file(tmp_path, "topic_messages", [message(0)])
    job = ClockReports(
        stream_topic(spark, tmp_path), f"{tmp_path}/job", sliding=SlidingWindow(4, 2, 1)
    )
    timeout_timer = threading.Timer(120, schedule.stop.set)

    timeout_timer.start()
    job.run(schedule)
    timeout_timer.cancel()

    stored_rows = collect_sorted(
        job.read().select("report_time", "total_pc", "minute_pc")
    )
    assert len(printed_rows) == len(stored_rows)
    assert {b[0] - a[0] for a, b in pairwise(stored_rows)} == {timedelta(seconds=1)}
    assert [row[1:] for row in stored_rows if row[2] is not None][:3] == [
        (1, 1),
        (1, 1),
        (1, 0),
    ]
