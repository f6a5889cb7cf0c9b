"""Tests for non-default window lengths and slide intervals, and for custom reduce functions."""

from __future__ import annotations

import math
import operator
import random
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from signtally.operators import reducers
from signtally.operators.batches import arrival_windows
from signtally.operators.registrations import registrations
from signtally.operators.windows import SlidingWindow, detect_surges, window_counts
from signtally.plans.windows import WINDOW_SIZES_SQL, custom_window_reduce
from signtally.session import scoped_settings
from tests.support import (
    assert_matches_sql,
    time_at,
    make_df,
    registration_line,
    message,
    messages,
    sort_rows,
    collect_sorted,
)

APP_NAMES_BY_CODE = {"1": "PC", "2": "APP", "9": "Other"}


@pytest.fixture(scope="module")
def sent() -> list[tuple[int, str, float | None]]:
    """Return sample registrations as (offset, app code, second), many on window boundaries."""
    rng = random.Random(1)
    seconds = [
        None,
        *(rng.randrange(60) * 3 - rng.choice([0, 1e-6, 1]) for _ in range(80)),
    ]
    return [(6 * i + 6, rng.choice("129"), second) for i, second in enumerate(seconds)]


def build_registrations(events: list[tuple]):
    return registrations(
        messages(
            *(message(n, registration_line(code), second) for n, code, second in events)
        )
    )


def collect_offsets_by_window(
    events: list[tuple], sliding: SlidingWindow
) -> dict[tuple, list[int]]:
    """Group offsets by (window start, window end, app name).

    Every slide interval used here divides a minute evenly, so windows align with ``time_at(0)``.
    """
    offsets_by_window = defaultdict(list)
    for offset, code, second in events:
        for start in range(-600, 600, sliding.slide):
            if second is not None and start <= second < start + sliding.length:
                offsets_by_window[
                    time_at(start),
                    time_at(start + sliding.length),
                    APP_NAMES_BY_CODE[code],
                ].append(offset)
    return offsets_by_window


@pytest.mark.parametrize(
    "sliding",
    [SlidingWindow(9, 6), SlidingWindow(6, 15), SlidingWindow(12, 12)],
    ids=str,
)
def test_counts_with_uneven_gapped_and_tumbling_windows(sent, sliding):
    expected = [
        (*key, len(offsets))
        for key, offsets in collect_offsets_by_window(sent, sliding).items()
    ]

    assert collect_sorted(
        window_counts(build_registrations(sent), sliding)
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    "sizes", [(0, 6), (60, -6), (61, 6), (60, 4), (60, 6, 4), (60, 6, 0)]
)
def test_length_and_slide_must_be_positive_multiples_of_the_batch_interval(sizes):
    with pytest.raises(ValueError, match="batch interval"):
        SlidingWindow(*sizes)


def test_reduce_windows_supports_custom_reducers(sent):
    sliding = SlidingWindow(30, 12)
    offset_col = F.col("msg_offset")

    reduced_df = reducers.reduce_windows(
        build_registrations(sent),
        ["app_name"],
        sliding,
        divisor=(offset_col, np.gcd),
        total=(offset_col, lambda left, right: left + right),
    )

    assert collect_sorted(reduced_df) == sort_rows(
        (*key, math.gcd(*offsets), sum(offsets))
        for key, offsets in collect_offsets_by_window(sent, sliding).items()
    )


@pytest.mark.parametrize(
    "rule", [max, lambda a, b: a if a > b else b], ids=["built in", "own"]
)
def test_reducer_can_be_a_plain_binary_function(spark, awkward_dir, rule):
    reduced_df = custom_window_reduce(spark, awkward_dir, max_rule=rule)

    assert_matches_sql(reduced_df, awkward_dir, WINDOW_SIZES_SQL)


def test_reduce_by_key_supports_strings_and_timestamps():
    rows = [(1, "a", time_at(5)), (1, "ccc", time_at(2)), (1, "bb", None)]
    df = make_df(rows, "k int, s string, t timestamp_ntz")
    reduce_funcs = {
        "s": lambda a, b: max(a, b, key=len),
        "t": lambda a, b: a if a < b else b,
    }

    assert collect_sorted(reducers.reduce_by_key(df, ["k"], reduce_funcs)) == [
        (1, "ccc", time_at(2))
    ]


@pytest.mark.parametrize("rule", [operator.add, lambda left, right: left + right])
def test_reduce_by_key_skips_null_values_and_keeps_null_keys(rule):
    large_value = 2**60 + 1
    rows = [
        ("a", large_value),
        ("a", None),
        ("a", 2),
        ("b", None),
        (None, 5),
        (None, 6),
    ]

    reduced_df = reducers.reduce_by_key(
        make_df(rows, "key string, n bigint"), ["key"], {"n": rule}
    )

    assert collect_sorted(reduced_df) == [
        (None, 11),
        ("a", large_value + 2),
        ("b", None),
    ]


def test_reduce_by_key_emits_each_key_once_when_task_exceeds_buffer_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(reducers, "_COMBINE_ROWS", 10)
    df = spark.range(3000, numPartitions=4).select(
        (F.col("id") % 100).alias("key"), "id"
    )

    with scoped_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        reduced_rows = collect_sorted(
            reducers.reduce_by_key(df, ["key"], {"id": lambda a, b: a + b})
        )

    assert reduced_rows == [(key, sum(range(key, 3000, 100))) for key in range(100)]


def test_both_surge_thresholds_are_configurable():
    seconds = [0, 1, 6, 7, 8, 9]
    registrations_df = build_registrations(
        [(offset, "1", second) for offset, second in enumerate(seconds)]
    )
    first_surge = (time_at(0), "PC", 2, 0)
    second_surge = (time_at(0) + timedelta(seconds=6), "PC", 4, 2)

    assert collect_sorted(
        detect_surges(registrations_df, 2, 2, SlidingWindow(6, 6))
    ) == [first_surge, second_surge]
    assert collect_sorted(
        detect_surges(registrations_df, 3, 2, SlidingWindow(6, 6))
    ) == [second_surge]
    assert collect_sorted(
        detect_surges(registrations_df, 2, 2.5, SlidingWindow(6, 6))
    ) == [first_surge]


def test_arrival_windows_drain_after_the_last_batch():
    backlog_df = messages(*(message(offset) for offset in range(5)))

    windows_df = arrival_windows(backlog_df, cap=1, sliding=SlidingWindow(12, 6))

    assert collect_sorted(windows_df) == [
        (1, "PC", 2),
        (2, "PC", 4),
        (3, "PC", 3),
        (4, "PC", 1),
    ]
