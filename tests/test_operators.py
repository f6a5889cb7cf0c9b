"""Tests for non-default operator parameters and code paths that the named queries do not exercise."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from signtally.functions.times import DAY_SECONDS
from signtally.operators import skew
from signtally.operators.forecast import forecast_latest_day
from signtally.operators.lookup import (
    broadcast_if_small,
    join_lookup,
    prefilter_by_keys,
)
from signtally.operators.mapping import map_records
from signtally.operators.registrations import registrations
from signtally.operators.routing import assign_round_robin, route_records
from signtally.operators.skew import (
    count_salted,
    count_salting_hot_keys,
    count_with_hot_key_flag,
)
from signtally.schemas import RECORDS_SCHEMA
from signtally.settings import TARGET_PARTITIONS, TOPIC
from tests.support import (
    make_df,
    registration_line,
    message,
    messages,
    sort_rows,
    collect_sorted,
)


def records(count: int, keyed: bool = False):
    rows = [
        (1, 3 * n, TOPIC, None, str(n) if keyed else None, registration_line())
        for n in range(count)
    ]
    return make_df(rows, RECORDS_SCHEMA)


def collect_targets(assigned_df) -> list[int]:
    return [row[-1] for row in collect_sorted(assigned_df)]


def test_round_robin_cycles_through_partitions_from_start_index():
    assert collect_targets(assign_round_robin(records(10), TARGET_PARTITIONS)) == [
        2,
        3,
        4,
        0,
        1,
        2,
        3,
        4,
        0,
        1,
    ]
    assert collect_targets(assign_round_robin(records(4), [70, 80, 90], start=-1)) == [
        90,
        70,
        80,
        90,
    ]


@pytest.mark.parametrize("targets", [None, []])
def test_round_robin_requires_target_partition(targets):
    with pytest.raises(ValueError, match="at least one target"):
        assign_round_robin(records(1), targets)


def test_distinct_keys_are_distributed_evenly_across_partitions():
    partition_counts = Counter(
        collect_targets(route_records(records(8000, keyed=True), partitions=4))
    )

    assert sorted(partition_counts) == [0, 1, 2, 3]
    assert all(1800 <= count <= 2200 for count in partition_counts.values())


def test_hot_key_threshold_is_inclusive():
    df = make_df([("a",)] * 7 + [("b",)] * 6 + [("c",)] * 87, "key string")

    assert collect_sorted(count_with_hot_key_flag(df, "key", 0.07)) == [
        ("a", 7, True),
        ("b", 6, False),
        ("c", 87, True),
    ]


@pytest.mark.parametrize("salts", [1, 50])
def test_salting_preserves_keys_with_underscores(salts):
    codes = ["ch_4", "4", "0_4", "ch_4"] * 25
    signups_df = registrations(
        messages(*(message(n, registration_line(code)) for n, code in enumerate(codes)))
    )

    assert collect_sorted(count_salted(signups_df, "app_id", salts)) == [
        ("0_4", 25),
        ("4", 25),
        ("ch_4", 50),
    ]


@pytest.mark.parametrize(
    ("count", "shards"),
    [
        (lambda df: count_salted(df, "app_id", 3), [("cold", 3), ("hot", 3)]),
        (
            lambda df: count_salting_hot_keys(df, "app_id", 0.5, 3),
            [("cold", 1), ("hot", 3)],
        ),
    ],
    ids=["all keys", "hot keys"],
)
def test_partial_aggregation_shards_salted_keys(monkeypatch, count, shards):
    def spy_shard_counts(*args, original=skew.shard_counts):
        partial_counts.append(original(*args))
        return partial_counts[-1]

    partial_counts = []
    codes = ["hot"] * 270 + ["cold"] * 30
    monkeypatch.setattr(skew, "shard_counts", spy_shard_counts)
    signups_df = registrations(
        messages(*(message(n, registration_line(code)) for n, code in enumerate(codes)))
    )

    assert collect_sorted(count(signups_df)) == [("cold", 30), ("hot", 270)]
    assert collect_sorted(partial_counts[0].groupBy("app_id").count()) == shards


def test_broadcasts_only_tables_within_size_limits(spark):
    assert broadcast_if_small(spark.range(3), max_rows=3).count() == 3
    assert broadcast_if_small(spark.range(4), max_rows=3) is None
    assert (
        broadcast_if_small(spark.range(3).select(F.repeat(F.lit("x"), 12 << 20)))
        is None
    )


def test_prefilter_applies_only_when_keys_are_within_row_limit():
    df = make_df([(None,), (1,), (2,)], "n bigint")
    keys_df = make_df([(None,), (2,)], "n bigint")

    assert collect_sorted(prefilter_by_keys(df, keys_df, max_rows=2)) == collect_sorted(
        keys_df
    )
    assert collect_sorted(prefilter_by_keys(df, keys_df, max_rows=1)) == collect_sorted(
        df
    )


@pytest.mark.parametrize(("max_rows", "spread_by"), [(9, None), (1, None), (1, "id")])
def test_broadcast_shuffle_and_salted_lookup_joins_return_same_rows(
    max_rows, spread_by
):
    rows = [("hot", n) for n in range(200)] + [("unknown", 200), (None, 201)]
    lookup_df = make_df([("hot", 1), ("unused", 2)], "key string, found bigint")

    joined_df = join_lookup(
        make_df(rows, "key string, id bigint"), lookup_df, ["key"], spread_by, max_rows
    )

    assert collect_sorted(joined_df) == sort_rows(
        (key, n, 1 if key == "hot" else None) for key, n in rows
    )


def test_map_records_accepts_python_filter_and_mapper():
    def predicate(chunk):
        return chunk["msg_value"].str.startswith("7")

    def mapper(chunk):
        return chunk[["msg_offset"]].assign(
            code=chunk["msg_value"].str.split("\t").str[1]
        )

    source_df = messages(
        message(0, registration_line("5")),
        message(1, None),
        message(2, registration_line(user="8")),
    )

    mapped_df = map_records(
        source_df, predicate, mapper, "msg_offset bigint, code string"
    )

    assert collect_sorted(mapped_df) == [(0, "5")]


def test_forecast_has_no_data_leakage_from_target_day():
    history = [
        message(n, second=day * DAY_SECONDS) for n, day in enumerate([0, 0, 0, 1, 4, 4])
    ]

    def forecast_peak_hour(target_day_count: int) -> tuple:
        target_day_messages = (
            message(100 + n, second=5 * DAY_SECONDS) for n in range(target_day_count)
        )
        new_app_message = message(99, registration_line("2"), second=5 * DAY_SECONDS)
        forecast_df = forecast_latest_day(
            registrations(messages(*history, *target_day_messages, new_app_message))
        )
        (row,) = collect_sorted(
            forecast_df.filter(F.col("predicted_n") + F.col("actual_n") > 0)
        )
        return row[0], *row[2:]

    assert forecast_peak_hour(1) == ("PC", 1, 2.0)
    assert forecast_peak_hour(50) == ("PC", 50, 2.0)
