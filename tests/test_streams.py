"""Tests for streaming jobs across multiple micro-batches, with restarts and replays in between."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signtally.plans import counting, streams
from signtally.session import scoped_settings
from signtally.settings import TOPIC
from signtally.sources.inputs import stream_topic
from signtally.streaming.state import ColumnRule, PythonRule, maintain_state
from signtally.streaming.windows import OnTimeWindows
from tests import awkward
from tests.support import (
    add_file,
    assert_matches_sql,
    time_at,
    delete_last_commit,
    registration_line,
    message,
    collect_sorted,
    run_sql,
)
from tests.test_queries_match_sql import REFERENCE_SQL_BY_QUERY

ORDER_INDEPENDENT_QUERIES = [
    counting.register_stream,
    counting.stream_multi_topic_totals,
    streams.partition_sink,
    streams.stream_app_sightings,
    streams.stream_custom_state,
    streams.stream_dedup_totals,
    streams.stream_fanout,
    streams.stream_first_registrations,
    streams.stream_land_registrations,
    streams.stream_live_board,
    streams.stream_running_totals,
    streams.stream_sliding_counts,
]


def split_into_thirds(rows: list[tuple]) -> list[list[tuple]]:
    return [
        rows[len(rows) * part // 3 : len(rows) * (part + 1) // 3] for part in range(3)
    ]


@pytest.fixture
def run_in_steps(spark, tmp_path: Path) -> Callable[..., DataFrame]:
    """Run a query after each input batch, deleting the last commit between runs to simulate a crash."""

    def run(
        query, batches: list[list[tuple]], table: str = "topic_messages"
    ) -> DataFrame:
        add_file(
            tmp_path, "offset_manager", awkward.generate_tables()["offset_manager"]
        )
        for batch_index, rows in enumerate(batches):
            if batch_index:
                delete_last_commit(tmp_path / "job")
            add_file(tmp_path, table, rows)
            result_df = query(spark, str(tmp_path), f"{tmp_path}/job")
        return result_df

    return run


@pytest.fixture
def shuffled() -> list[tuple]:
    return awkward.generate_tables()["topic_messages"]


@pytest.mark.parametrize(
    "query", ORDER_INDEPENDENT_QUERIES, ids=lambda query: query.__name__
)
def test_results_are_consistent_across_batches_restarts_and_replays(
    run_in_steps, shuffled, tmp_path, query
):
    result_df = run_in_steps(query, split_into_thirds(shuffled))

    assert_matches_sql(result_df, tmp_path, REFERENCE_SQL_BY_QUERY[query])


def test_closed_windows_are_published_and_evicted_from_state(
    spark, run_in_steps, shuffled, tmp_path
):
    sorted_by_time = sorted(shuffled, key=lambda row: row[3] or datetime.min)

    published_df = run_in_steps(
        streams.stream_closed_windows, split_into_thirds(sorted_by_time)
    )

    assert_matches_sql(published_df, tmp_path, streams.CLOSED_WINDOWS_SQL)
    state_reader = spark.read.format("statestore").option(
        "path", f"{tmp_path}/job/checkpoint"
    )
    state_sizes = [
        state_reader.option("operatorId", operator_id).load().count()
        for operator_id in range(2)
    ]
    # Two minutes of panes and windows, one every six seconds, can still be open.
    assert 0 < max(state_sizes) <= 21


def test_late_message_does_not_update_closed_windows(run_in_steps):
    batches = [[message(0, second=0), message(1, second=200)], [message(2, second=0)]]

    published_df = run_in_steps(streams.stream_closed_windows, batches)

    window_starts = range(-54, 1, 6)
    assert collect_sorted(published_df) == [
        (time_at(start), time_at(start + 60), "PC", 1) for start in window_starts
    ]


def test_late_data_detection_is_consistent_within_and_across_batches(
    run_in_steps, shuffled, tmp_path
):
    sorted_by_offset = sorted(shuffled, key=lambda row: row[2])

    windows_df = run_in_steps(
        streams.stream_on_time_windows, split_into_thirds(sorted_by_offset)
    )

    assert_matches_sql(windows_df, tmp_path, streams.ON_TIME_WINDOWS_SQL)


def test_late_registrations_are_written_to_late_table_with_all_columns(
    spark, run_in_steps, tmp_path
):
    late_message = message(3, registration_line("2"), second=39, key="7")
    batches = [
        [message(0, "malformed, but it sets the clock", second=100)],
        [
            message(1, second=40),
            message(2, None),
            late_message,
            message(0, partition=1),
        ],
    ]

    run_in_steps(streams.stream_on_time_windows, batches)

    job = OnTimeWindows(stream_topic(spark, tmp_path), f"{tmp_path}/job")
    assert collect_sorted(job.late.read()) == [(*late_message, "APP")]


def test_message_with_out_of_order_offset_is_treated_as_late(
    spark, run_in_steps, tmp_path
):
    batches = [[message(5)], [message(4), message(6)], [message(7)]]

    windows_df = run_in_steps(streams.stream_on_time_windows, batches)

    job = OnTimeWindows(stream_topic(spark, tmp_path), f"{tmp_path}/job")
    assert collect_sorted(job.late.read()) == [(*message(4), "PC")]
    assert collect_sorted(windows_df.select("n_on_time", "n_late").distinct()) == [
        (3, 1)
    ]


def test_sink_replay_with_fewer_partitions_writes_no_duplicates(spark, tmp_path):
    for start_offset in range(0, 400, 100):
        add_file(
            tmp_path,
            "topic_messages",
            map(message, range(start_offset, start_offset + 100)),
        )
    streams.partition_sink(spark, str(tmp_path), f"{tmp_path}/job")
    delete_last_commit(tmp_path / "job")

    replay_settings = {
        "spark.sql.files.minPartitionNum": "2",
        "spark.sql.shuffle.partitions": "2",
    }
    with scoped_settings(spark, replay_settings):
        delivered_df = streams.partition_sink(spark, str(tmp_path), f"{tmp_path}/job")

    assert_matches_sql(delivered_df, tmp_path, streams.DELIVERIES_SQL)


def test_app_stats_preserve_extreme_timestamps_with_microsecond_precision(run_in_steps):
    def make_message(offset: int, code: str, event_time: datetime | None) -> tuple:
        return TOPIC, 0, offset, event_time, None, registration_line(code)

    earliest = datetime(1, 1, 1, microsecond=1)
    latest = datetime.max
    batches = [
        [make_message(0, "1", latest), make_message(1, "2", None)],
        [make_message(2, "1", earliest), make_message(3, "1", None)],
    ]

    stats_df = run_in_steps(streams.stream_app_sightings, batches)

    assert collect_sorted(stats_df) == [
        ("APP", 1, None, None),
        ("PC", 3, earliest, latest),
    ]


def test_deduplication_respects_key_value_boundary(run_in_steps):
    key_user_pairs = [(None, "7"), ("", "7"), ("a:", "7"), ("a", ":7"), ("a", ":7")]
    rows = [
        message(n, registration_line(user=user), key=key)
        for n, (key, user) in enumerate(key_user_pairs)
    ]

    assert collect_sorted(run_in_steps(streams.stream_dedup_totals, [rows])) == [
        ("PC", 5, 4)
    ]


def test_user_is_counted_once_across_batches_and_apps(run_in_steps):
    batches = [
        [
            message(0, registration_line("1", "7")),
            message(1, registration_line("1", "8")),
        ],
        [
            message(2, registration_line("1", "7")),
            message(3, registration_line("2", "7")),
            message(4, registration_line("2", "")),
        ],
    ]

    estimates_df = run_in_steps(streams.stream_users_approx, batches)

    assert collect_sorted(estimates_df) == [("APP", 1, 1), ("All", 4, 2), ("PC", 3, 2)]


def test_each_registration_is_counted_in_ten_wall_clock_windows(
    run_in_steps, shuffled, tmp_path
):
    windows_df = run_in_steps(
        streams.stream_wall_clock_windows, split_into_thirds(shuffled)
    )

    counts_by_app = Counter()
    for *_, app, n in collect_sorted(windows_df):
        counts_by_app[app] += n
    totals = run_sql(tmp_path, streams.TOTALS_SQL).fetchall()
    assert counts_by_app == {app: 10 * total for app, total in totals}


def batch_sizes_by_columns() -> ColumnRule:
    def update(new, previous):
        return {"sizes": F.concat_ws(" ", previous["sizes"], new["n"].cast("string"))}

    return ColumnRule("sizes string", {"n": F.count("*")}, update)


def batch_sizes_in_python() -> PythonRule:
    def update(chunk, previous):
        return (" ".join([*(previous or ()), str(len(chunk))]),)

    return PythonRule("sizes string", update)


@pytest.mark.parametrize("make_rule", [batch_sizes_by_columns, batch_sizes_in_python])
def test_state_rule_applies_each_batch_once_per_key_in_order(run_in_steps, make_rule):
    def query(spark, data_dir, folder):
        return maintain_state(
            stream_topic(spark, data_dir), ["msg_key"], make_rule(), folder
        )

    keys_by_batch = [["a", "a", None, "early"], ["a", None, None, None, "late"]]
    batches = [[message(0, key=key) for key in keys] for keys in keys_by_batch]

    state_df = run_in_steps(query, batches)

    assert collect_sorted(state_df) == [
        (None, "1 3"),
        ("a", "2 1"),
        ("early", "1"),
        ("late", "1"),
    ]
