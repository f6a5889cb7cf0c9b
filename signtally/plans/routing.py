"""Queries that assign a target partition to each producer record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from signtally.operators import routing
from signtally.settings import ROUND_ROBIN_START, PARTITIONS, TARGET_PARTITIONS
from signtally.sources.inputs import read_table


def round_robin_assign(
    spark: SparkSession,
    data_dir: str,
    targets: Sequence[int] = TARGET_PARTITIONS,
    start: int = ROUND_ROBIN_START,
) -> DataFrame:
    """Assign each producer's records to the targets in round-robin order to balance the load."""
    return routing.assign_round_robin(
        read_table(spark, data_dir, "producer_records"), targets, start
    )


ROUND_ROBIN_SQL = """
SELECT sender_id, seq_no,
       (row_number() OVER (PARTITION BY sender_id ORDER BY seq_no) - 1 + 2) % 5 AS target
FROM (SELECT DISTINCT sender_id, seq_no FROM producer_records)
"""


def route_messages(
    spark: SparkSession, data_dir: str, partitions: int = PARTITIONS
) -> DataFrame:
    """Route each record to its explicit partition, falling back to key hash, then round-robin."""
    return routing.route_records(
        read_table(spark, data_dir, "producer_records"), partitions
    )
