"""Check approximate or partially specified query results against exact counts and error bounds."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from signtally.plans import sql
from signtally.plans.commits import consume_delay_quantiles
from signtally.plans.counting import stream_adaptive_intake
from signtally.plans.routing import route_messages
from signtally.plans.skew import hot_keys_approx
from signtally.plans.streams import (
    TOTALS_SQL,
    stream_users_approx,
    stream_wall_clock_windows,
)
from signtally.plans.windows import window_users_approx
from signtally.settings import GROUP, TOPIC
from tests.support import (
    add_file,
    time_at,
    registration_line,
    message,
    collect_sorted,
    run_sql,
    sample_dir,
)


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Build a dataset that far exceeds sketch capacity, with users just above and below the hot-key threshold."""
    rng, total = random.Random(5), 120_000
    users = ["hot"] * (total // 3) + ["barely hot"] * 1200 + ["barely cold"] * 599
    users += map(str, range(total - len(users)))
    rng.shuffle(users)
    rows = [
        message(
            offset,
            registration_line(rng.choice("1123"), user),
            second=rng.uniform(0, 300),
        )
        for offset, user in enumerate(users)
    ]
    folder = tmp_path_factory.mktemp("crowded")
    for part in range(4):
        add_file(folder, "topic_messages", rows[part::4])
    start_offsets = range(0, total, 500)
    commits = [
        (GROUP, TOPIC, 0, time_at(start / 100), start, start + 700)
        for start in start_offsets
    ]
    add_file(folder, "offset_commits", commits)
    return str(folder)


@pytest.fixture(params=["sample", "awkward", "empty", "crowded"])
def sketch_dir(request) -> str:
    if request.param == "sample":
        return sample_dir("sf0.01")
    return request.getfixturevalue(f"{request.param}_dir")


def test_all_hot_keys_are_detected_with_counts_within_error_bounds(spark, sketch_dir):
    signups = run_sql(
        sketch_dir, f"{sql.MESSAGES} SELECT user_id, app_id FROM signups"
    ).fetchall()
    exact = Counter(pair for row in signups for pair in zip(("user_id", "app_id"), row))

    estimated = {
        row[:2]: row[2] for row in collect_sorted(hot_keys_approx(spark, sketch_dir))
    }

    assert {key for key, n in exact.items() if 100 * n >= len(signups)} <= set(
        estimated
    )
    for key, estimate in estimated.items():
        assert 200 * exact[key] >= len(signups)
        assert abs(estimate - exact[key]) <= math.ceil(len(signups) / 400)


def test_distinct_users_per_window_are_within_error_bounds(spark, sketch_dir):
    exact_sql = f"""{sql.WINDOWED}
        SELECT window_start, app_name, count(*), count(DISTINCT user_id)
        FROM windowed WHERE user_id <> '' GROUP BY ALL ORDER BY ALL"""
    exact = run_sql(sketch_dir, exact_sql).fetchall()

    estimated = collect_sorted(window_users_approx(spark, sketch_dir))

    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    pairs = [
        (estimated_row[3], exact_row[3])
        for estimated_row, exact_row in zip(estimated, exact)
    ]
    assert all(
        estimate >= 1 and abs(estimate - expected) <= max(3, 0.15 * expected)
        for estimate, expected in pairs
    )
    assert sum(
        abs(estimate - expected) <= max(1, 0.05 * expected)
        for estimate, expected in pairs
    ) >= 0.99 * len(pairs)


def test_all_time_distinct_users_are_within_error_bounds(spark, sketch_dir):
    exact_sql = f"""{sql.MESSAGES}
        SELECT coalesce(app_name, 'All'), count(*), count(DISTINCT user_id) FROM signups
        WHERE user_id <> '' GROUP BY ROLLUP (app_name) HAVING count(*) > 0 ORDER BY ALL"""
    exact = run_sql(sketch_dir, exact_sql).fetchall()

    estimated = collect_sorted(stream_users_approx(spark, sketch_dir))

    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert abs(estimated_row[2] - exact_row[2]) <= max(2, 0.05 * exact_row[2])


def test_delay_quantiles_are_within_rank_error_bounds(spark, sketch_dir):
    exact_sql = f"""{sql.MESSAGES}, delays AS (
        SELECT m.partition_id, (epoch_us(min(batch_time)) - epoch_us(msg_time)) / 1e6 AS delay
        FROM messages m JOIN offset_commits c
          ON groupid = '{GROUP}' AND c.topic = m.topic AND c.partition_id = m.partition_id
         AND msg_offset >= from_offset AND msg_offset < until_offset
        WHERE msg_time IS NOT NULL GROUP BY m.partition_id, msg_offset, msg_time)
        SELECT partition_id, list(delay ORDER BY delay) FROM delays GROUP BY 1"""
    exact = dict(run_sql(sketch_dir, exact_sql).fetchall())

    estimated = collect_sorted(consume_delay_quantiles(spark, sketch_dir))

    assert {row[0]: row[1] for row in estimated} == {
        key: len(exact[key]) for key in exact
    }
    for partition, n, *estimates in estimated:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            lower_bound = exact[partition][
                max(1, math.floor((quantile - 0.005) * n)) - 1
            ]
            upper_bound = exact[partition][
                min(n, math.ceil((quantile + 0.005) * n) + 1) - 1
            ]
            assert lower_bound - 0.001 <= estimate <= upper_bound + 0.001


def test_each_record_follows_partition_routing_rules(spark, data_dir):
    records_sql = (
        "SELECT DISTINCT * EXCLUDE (msg_value) FROM producer_records ORDER BY ALL"
    )
    records = run_sql(data_dir, records_sql).fetchall()

    routed = collect_sorted(route_messages(spark, data_dir))

    assert [row[:3] for row in routed] == [row[:3] for row in records]
    round_robin_counts = Counter()
    partition_by_key = {}
    for (sender, _, topic, requested_partition, key), (*_, route, target) in zip(
        records, routed
    ):
        if requested_partition is not None:
            partition_exists = 0 <= requested_partition <= 9
            assert (route, target) == (
                ("explicit", requested_partition)
                if partition_exists
                else ("rejected", None)
            )
        elif key is not None:
            assert (route, target) == ("key", partition_by_key.setdefault(key, target))
            assert target in range(10)
        else:
            assert (route, target) == (
                "turn",
                (2 + round_robin_counts[sender, topic]) % 10,
            )
            round_robin_counts[sender, topic] += 1


def test_adaptive_intake_consumes_backlog_exactly_once_in_offset_order(spark, data_dir):
    backlog_sql = f"""{sql.MESSAGES}
        SELECT partition_id, list(msg_offset ORDER BY msg_offset) FROM messages
        WHERE pending GROUP BY 1"""
    backlog = dict(run_sql(data_dir, backlog_sql).fetchall())
    cap = max([300, *(math.ceil(len(offsets) / 5) for offsets in backlog.values())])

    consumed_counts = Counter()
    for _, partition, n, until_offset in collect_sorted(
        stream_adaptive_intake(spark, data_dir, cap=cap)
    ):
        consumed_counts[partition] += n
        assert 0 < n <= cap
        assert until_offset == backlog[partition][consumed_counts[partition] - 1] + 1

    assert consumed_counts == {
        partition: len(offsets) for partition, offsets in backlog.items()
    }


def test_wall_clock_windows_cover_processing_time(spark, data_dir):
    run_start = datetime.now(timezone.utc).replace(tzinfo=None)
    windows = collect_sorted(stream_wall_clock_windows(spark, data_dir))
    run_end = datetime.now(timezone.utc).replace(tzinfo=None)

    counts = defaultdict(list)
    for start, end, app, n in windows:
        assert start <= run_end and end > run_start
        assert end - start == timedelta(seconds=60) and start.second % 6 == 0
        counts[app].append(n)
    assert counts == {
        app: [total] * 10 for app, total in run_sql(data_dir, TOTALS_SQL).fetchall()
    }
