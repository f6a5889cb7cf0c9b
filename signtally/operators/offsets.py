"""Compare committed consumer offsets with the messages retained by the broker.

A position (``until_offset``) is the next offset to read: all lower offsets have been consumed. A
partition with a missing or null position has not been read at all.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signtally.functions import bits
from signtally.functions.times import seconds_interval
from signtally.operators.lookup import broadcast_rows, collect_if_small, join_lookup
from signtally.operators.ordered import add_prefix_aggregates
from signtally.schemas import LEDGER_KEY, PARTITION_KEY

# Maximum number of offset bounds pushed down to a scan; more would exceed the codegen method size.
MAX_SCAN_BOUNDS = 24


def get_group_positions(
    ledger: DataFrame, group_id: str, topics: Sequence[str]
) -> DataFrame:
    """Return a consumer group's committed positions for the given topics."""
    condition = (F.col("groupid") == group_id) & F.col("topic").isin(*topics)
    return ledger.filter(condition).select(*PARTITION_KEY, "until_offset")


def _filter_by_position(
    messages: DataFrame, positions: DataFrame, condition: Column
) -> DataFrame:
    joined = join_lookup(messages, positions, PARTITION_KEY, spread_by="msg_offset")
    return joined.filter(condition).select(*messages.columns)


def filter_pending(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the unconsumed messages of a batch or streaming DataFrame.

    Offset bounds are pushed down to the scan so that it can skip consumed files and pages.
    """
    position = F.col("until_offset")
    is_pending = position.isNull() | (F.col("msg_offset") >= position)
    collected_positions = collect_if_small(positions)
    if collected_positions is None:
        return _filter_by_position(messages, positions, is_pending)
    prefiltered = messages.filter(_pending_pushdown_filter(collected_positions))
    joined = prefiltered.join(
        broadcast_rows(collected_positions, positions), PARTITION_KEY, "left"
    )
    return joined.filter(is_pending).select(*messages.columns)


def _pending_pushdown_filter(positions: pa.Table) -> Column:
    by_topic: dict[str, dict[int, int]] = defaultdict(dict)
    for row in positions.drop_null().to_pylist():
        by_topic[row["topic"]][row["partition_id"]] = row["until_offset"]
    predicate = F.lit(True)
    for topic, offsets in list(by_topic.items())[:MAX_SCAN_BOUNDS]:
        bounds = _offset_bounds_sql(offsets, max(1, MAX_SCAN_BOUNDS // len(by_topic)))
        predicate &= (F.col("topic") != topic) | F.expr(bounds)
    return predicate


def _offset_bounds_sql(offsets: Mapping[int, int], n_bounds: int) -> str:
    """Build a SQL predicate that keeps a topic's pending messages and allows Parquet data skipping.

    Partitions with similar positions share the lowest one as their bound. Partitions with no
    position, or with an outlying partition id, are not filtered.
    """
    sorted_ids = sorted(
        (pid for pid in offsets if 0 <= pid < 100 + 2 * len(offsets)), key=offsets.get
    )
    max_id = max(sorted_ids, default=-1)
    group_size = max(1, math.ceil(len(sorted_ids) / n_bounds))

    def build_in_clause(partition_ids: Sequence[int]) -> str:
        return (
            f"partition_id IN ({', '.join(map(str, partition_ids))})"
            if partition_ids
            else "false"
        )

    groups = (
        sorted_ids[start : start + group_size]
        for start in range(0, len(sorted_ids), group_size)
    )
    bound_clauses = (
        f"{build_in_clause(group)} AND msg_offset >= {offsets[group[0]]}L"
        for group in groups
    )
    no_position_clause = build_in_clause(
        [pid for pid in range(max_id) if pid not in offsets]
    )
    return " OR ".join(
        [
            f"partition_id < 0 OR partition_id > {max_id}",
            no_position_clause,
            *bound_clauses,
        ]
    )


def filter_consumed(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the messages that have already been consumed."""
    return _filter_by_position(
        messages, positions, F.col("msg_offset") < F.col("until_offset")
    )


def filter_advanced_positions(
    positions: DataFrame, start_positions: DataFrame
) -> DataFrame:
    """Return the ``positions`` that are new or have advanced past ``start_positions``."""
    previous = start_positions.withColumnRenamed("until_offset", "_start")
    has_advanced = F.col("_start").isNull() | (F.col("until_offset") > F.col("_start"))
    return (
        positions.join(previous, PARTITION_KEY, "left")
        .filter(has_advanced)
        .drop("_start")
    )


def get_offset_bounds(messages: DataFrame) -> DataFrame:
    """Return each partition's ``earliest`` offset and ``end_offset`` (highest offset plus one)."""
    return messages.groupBy(*PARTITION_KEY).agg(
        F.min("msg_offset").alias("earliest"),
        (F.max("msg_offset") + 1).alias("end_offset"),
    )


def get_max_partition_size(messages: DataFrame) -> int:
    """Return the number of messages in the largest partition."""
    return messages.groupBy(*PARTITION_KEY).count().agg(F.max("count")).first()[0] or 0


def resolve_start_offsets(positions: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each partition's start offset: the committed position, or else the earliest offset."""
    stored_offset = F.col("until_offset")
    return positions.join(get_offset_bounds(messages), PARTITION_KEY, "full").select(
        *PARTITION_KEY,
        F.coalesce(stored_offset, "earliest", F.lit(0)).alias("start_offset"),
        F.when(stored_offset.isNotNull(), "stored")
        .otherwise("earliest")
        .alias("origin"),
    )


def repair_positions(ledger: DataFrame, messages: DataFrame) -> DataFrame:
    """Report each position's ``status``, resetting null or out-of-range ones to the earliest offset."""
    stored_offset = F.col("until_offset")
    earliest = F.col("earliest")
    status = (
        F.when(earliest.isNull(), "no_messages")
        .when(stored_offset.isNull(), "unset")
        .when(stored_offset < earliest, "expired")
        .when(stored_offset > F.col("end_offset"), "ahead")
        .otherwise("ok")
    )
    repaired_offset = F.when(status.isin("ok", "no_messages"), stored_offset).otherwise(
        earliest
    )
    return join_lookup(
        ledger, get_offset_bounds(messages), PARTITION_KEY, spread_by="groupid"
    ).select(
        *LEDGER_KEY,
        stored_offset.alias("stored_offset"),
        status.alias("status"),
        repaired_offset.alias("repaired_offset"),
    )


def get_rewind_positions(messages: DataFrame, lookback_seconds: int) -> DataFrame:
    """Return the positions that replay every message in the topic's last ``lookback_seconds``.

    ``n_to_read`` counts all messages at or after each position, including interleaved older ones.
    """
    offset = F.col("msg_offset")
    cutoff_time = messages.select(
        F.max("msg_time") - seconds_interval(lookback_seconds)
    ).scalar()
    first_recent_offset = F.min(F.when(F.col("is_recent"), offset))
    positions = (
        messages.withColumn("is_recent", F.col("msg_time") >= cutoff_time)
        .groupBy(*PARTITION_KEY)
        .agg(F.coalesce(first_recent_offset, F.max(offset) + 1).alias("until_offset"))
    )
    return (
        join_lookup(messages, positions, PARTITION_KEY, spread_by="msg_offset")
        .groupBy(*PARTITION_KEY, "until_offset")
        .agg(F.count_if(offset >= F.col("until_offset")).alias("n_to_read"))
    )


def compute_consumer_lag(ledger: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the pending message count and oldest pending timestamp for every ledger row.

    Messages are never joined to consumer groups. They are aggregated into segments between adjacent
    positions, which are accumulated backwards from the end of the partition, once for all groups.
    """
    with_bounds = join_lookup(
        ledger, get_offset_bounds(messages), PARTITION_KEY, spread_by="groupid"
    )
    consumers = with_bounds.withColumn(
        "start", F.coalesce("until_offset", "earliest", F.lit(0))
    )
    start_offsets = consumers.select(*PARTITION_KEY, "start")
    segments = (
        _with_segment_start(messages, start_offsets)
        .unionByName(start_offsets, allowMissingColumns=True)
        .groupBy(*PARTITION_KEY, "start")
        .agg(F.count("msg_offset").alias("n"), F.min("msg_time").alias("oldest"))
    )
    suffix_aggregates = add_prefix_aggregates(
        segments,
        PARTITION_KEY,
        F.bitwise_not("start"),
        n_beyond=(F.sum, F.col("n")),
        oldest_beyond=(F.min, F.col("oldest")),
    )
    return consumers.join(suffix_aggregates, [*PARTITION_KEY, "start"]).select(
        *LEDGER_KEY,
        "end_offset",
        (F.col("n") + F.zeroifnull("n_beyond")).alias("n_pending"),
        F.least("oldest", "oldest_beyond").alias("oldest_pending_time"),
    )


def _with_segment_start(messages: DataFrame, start_offsets: DataFrame) -> DataFrame:
    """Assign each message the nearest ``start`` at or below its offset in the same bitmap word.

    Falls back to the word's first offset if there is none.
    """
    offset = F.col("msg_offset")
    start = F.col("start")
    boundary_bitmaps = start_offsets.groupBy(
        *PARTITION_KEY, bits.word_index(start).alias("word")
    ).agg(F.bit_or(bits.bit_mask(start)).alias("cuts"))
    with_word = messages.withColumn("word", bits.word_index(offset))
    bit_index = F.zeroifnull(
        bits.highest_set_bit(bits.bits_at_or_below(F.col("cuts"), offset))
    )
    return join_lookup(with_word, boundary_bitmaps, [*PARTITION_KEY, "word"]).select(
        *PARTITION_KEY,
        (bits.word_start(F.col("word")) + bit_index).alias("start"),
        offset,
        "msg_time",
    )
