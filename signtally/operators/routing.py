"""Assign outgoing records to target partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signtally.operators.ordered import rank_positions
from signtally.schemas import RECORD_KEY
from signtally.settings import ROUND_ROBIN_START, PARTITIONS


def partition_for_key(key: Column, partitions: int) -> Column:
    """Hash a message key to a partition, stable across senders and runs. Null keys return null."""
    return F.when(key.isNotNull(), F.pmod(F.xxhash64(key), F.lit(partitions)))


def assign_round_robin(
    records: DataFrame, targets: Sequence[int] | None, start: int = ROUND_ROBIN_START
) -> DataFrame:
    """Round-robin each sender's records over ``targets`` in ``seq_no`` order, from index ``start``.

    Retries of a record count once, and gaps in ``seq_no`` do not skip a target.
    """
    if not targets:
        raise ValueError("there must be at least one target")
    target_array = F.lit(list(targets)).cast("array<bigint>")
    target_index = F.pmod(F.col("ordinal") + start, F.lit(len(targets))).cast("int")
    ranked = rank_positions(records, ["sender_id"], "seq_no")
    return ranked.select(*RECORD_KEY, F.get(target_array, target_index).alias("target"))


def route_records(
    records: DataFrame, partitions: int = PARTITIONS, start: int = ROUND_ROBIN_START
) -> DataFrame:
    """Return each record's ``target`` partition and the routing strategy used (``route``).

    A requested partition takes precedence (``explicit``, or ``rejected`` if out of range), followed
    by the hash of the message key (``key``), then round-robin per sender and topic (``turn``).
    """
    requested_partition = F.col("partition_id")
    key = F.col("msg_key")
    route = F.col("route")
    routed = records.withColumn(
        "route",
        F.when(requested_partition.between(0, partitions - 1), "explicit")
        .when(requested_partition.isNotNull(), "rejected")
        .when(key.isNotNull(), "key")
        .otherwise("turn"),
    ).withColumn(
        "fixed",
        F.when(route == "explicit", requested_partition).when(
            route == "key", partition_for_key(key, partitions)
        ),
    )
    ranked = rank_positions(
        routed, ["sender_id", "topic", "route"], "seq_no", ["fixed"]
    )
    round_robin_partition = F.pmod(F.col("ordinal") + start, F.lit(partitions))
    target = F.when(route == "turn", round_robin_partition).otherwise(F.col("fixed"))
    return ranked.select(*RECORD_KEY, "topic", route, target.alias("target"))
