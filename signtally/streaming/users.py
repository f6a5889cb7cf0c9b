"""First registrations per user and distinct user estimates over a stream of registrations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signtally.operators.registrations import filter_with_user
from signtally.sources.tables import Batch, Table
from signtally.streaming.runner import (
    PER_APP_STATE_SETTINGS,
    Schedule,
    run_stateful,
    run_stream,
)

ALL_APPS = "All"

# 2 ** 16 registers: at most 64 KB per app, and a standard error of 0.4 percent.
SKETCH_BITS = 16

_USERS_SCHEMA = (
    "user_id string, app_name string, first_time timestamp_ntz, n_messages bigint, "
    "partition_id bigint, msg_offset bigint"
)
_SKETCHES_SCHEMA = "app_name string, n bigint, users binary"


def _earliest_per_user(rows: DataFrame) -> DataFrame:
    first_time = F.col("first_time")
    sort_key = F.struct(
        first_time.isNull().alias("untimed"),
        first_time,
        "partition_id",
        "msg_offset",
        "app_name",
    )
    merged = rows.groupBy("user_id").agg(
        F.min(sort_key).alias("first"), F.sum("n_messages").alias("n_messages")
    )
    return merged.select("user_id", "first.*", "n_messages")


def maintain_first_registrations(
    signups: DataFrame, folder: str, schedule: Schedule | None = None
) -> DataFrame:
    """Maintain one row per user with their message count and first registration's app and time.

    Registrations are ordered by message time (nulls last), then partition and offset, so a late
    message can become the first. The table merges each batch's users with the stored ones, which
    avoids a second copy of all users in streaming state.
    """
    table = Table(
        signups.sparkSession, f"{folder}/users", _USERS_SCHEMA, _earliest_per_user
    )

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        table.write(_earliest_per_user(batch_df), batch)

    user_events = filter_with_user(signups).select(
        "user_id",
        "app_name",
        F.col("msg_time").alias("first_time"),
        F.lit(1).alias("n_messages"),
        "partition_id",
        "msg_offset",
    )
    run_stream(user_events, upsert_batch, folder, schedule)
    return table.read().drop("partition_id", "msg_offset")


def maintain_user_estimates(
    signups: DataFrame, folder: str, schedule: Schedule | None = None
) -> DataFrame:
    """Maintain exact message counts and estimated distinct users, per app and for ``All`` apps.

    The state is one HyperLogLog sketch per app. Their union counts a user of several apps once.
    """
    sketches = (
        filter_with_user(signups)
        .groupBy("app_name")
        .agg(
            F.count("*").alias("n"),
            F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"),
        )
    )
    table = Table(signups.sparkSession, f"{folder}/sketches", _SKETCHES_SCHEMA)
    run_stateful(sketches, table, folder, schedule, "complete", PER_APP_STATE_SETTINGS)
    estimates = (
        table.read()
        .rollup("app_name")
        .agg(
            F.sum("n").alias("n_messages"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("n_users"),
        )
    )
    return estimates.fillna({"app_name": ALL_APPS})
