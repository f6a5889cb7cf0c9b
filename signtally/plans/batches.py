"""Queries that simulate the counting job consuming the whole topic in rate-limited batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signtally.operators import batches
from signtally.plans import sql
from signtally.settings import MAX_MESSAGES_PER_PARTITION
from signtally.sources.inputs import read_topic


def ingest_batches(
    spark: SparkSession, data_dir: str, cap: int = MAX_MESSAGES_PER_PARTITION
) -> DataFrame:
    """Return each message's batch number, for tracing a result back to its input."""
    assigned = batches.assign_batches(read_topic(spark, data_dir), cap)
    return assigned.select("partition_id", "msg_offset", "batch_no")


MESSAGE_BATCHES_SQL = f"""{sql.BATCHED}
SELECT partition_id, msg_offset, batch_no FROM batched
"""


def batch_offset_ranges(
    spark: SparkSession, data_dir: str, cap: int = MAX_MESSAGES_PER_PARTITION
) -> DataFrame:
    """Return the offset range that each batch would commit for each partition."""
    return batches.offset_ranges(read_topic(spark, data_dir), cap).drop("topic")


OFFSET_RANGES_SQL = f"""{sql.BATCHED}
SELECT batch_no, partition_id,
       coalesce(lag(max(msg_offset) + 1) OVER (PARTITION BY partition_id ORDER BY batch_no),
                min(msg_offset)) AS from_offset,
       max(msg_offset) + 1 AS until_offset, count(*) AS n_messages
FROM batched GROUP BY batch_no, partition_id
"""


def batch_code_counts(
    spark: SparkSession, data_dir: str, cap: int = MAX_MESSAGES_PER_PARTITION
) -> DataFrame:
    """Count registrations per raw app code in each batch."""
    return batches.code_counts(read_topic(spark, data_dir), cap)


BATCH_CODES_SQL = f"""{sql.BATCHED}
SELECT batch_no, app_id, count(*) AS n FROM batched WHERE valid GROUP BY ALL
"""


def batch_preview(
    spark: SparkSession, data_dir: str, cap: int = MAX_MESSAGES_PER_PARTITION
) -> DataFrame:
    """Return each batch's ten most frequent app codes for console output."""
    return batches.top_codes(batch_code_counts(spark, data_dir, cap))


TOP_CODES_SQL = f"""
SELECT batch_no, row_number() OVER (PARTITION BY batch_no ORDER BY n DESC, app_id) AS place,
       app_id, n, count(*) OVER (PARTITION BY batch_no) > 10 AS has_more
FROM ({BATCH_CODES_SQL}) QUALIFY place <= 10
"""


def running_totals_by_batch(
    spark: SparkSession, data_dir: str, cap: int = MAX_MESSAGES_PER_PARTITION
) -> DataFrame:
    """Return the running total per app after each batch."""
    return batches.running_totals(read_topic(spark, data_dir), cap)


TOTALS_HISTORY_SQL = f"""{sql.BATCHED}, counts AS (
    SELECT batch_no, app_name, count(*) AS n FROM batched WHERE valid GROUP BY ALL
), lifetimes AS (
    SELECT app_name,
           unnest(generate_series(min(batch_no), (SELECT max(batch_no) FROM batched))) AS batch_no
    FROM counts GROUP BY app_name
)
SELECT batch_no, app_name, coalesce(counts.n, 0) AS n,
       (sum(counts.n) OVER (PARTITION BY app_name ORDER BY batch_no))::BIGINT AS total
FROM lifetimes LEFT JOIN counts USING (batch_no, app_name)
"""


def arrival_window_counts(
    spark: SparkSession, data_dir: str, cap: int = MAX_MESSAGES_PER_PARTITION
) -> DataFrame:
    """Simulate processing-time window counts when the topic is consumed as a backlog."""
    return batches.arrival_windows(read_topic(spark, data_dir), cap)


ARRIVAL_WINDOWS_SQL = f"""{sql.BATCHED}
SELECT emission, app_name, count(*) AS n
FROM (SELECT *, batch_no // 2 + unnest(range(12)) AS emission FROM batched WHERE valid)
WHERE batch_no BETWEEN 2 * emission - 19 AND 2 * emission GROUP BY ALL
"""
