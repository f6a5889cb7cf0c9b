"""Queries on the offset ranges committed by consumer groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signtally.jobs.upkeep import save_table
from signtally.operators import commits
from signtally.operators.registrations import registrations
from signtally.plans import sql
from signtally.session import new_job_folder
from signtally.settings import GROUP, TOPIC
from signtally.sources.inputs import read_table, read_topic


def _read_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "offset_commits")


def compact_commits(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compact the unbounded commit log into contiguous ranges per group and write the result."""
    merged_ranges = commits.unbroken_ranges(_read_commits(spark, data_dir))
    return save_table(merged_ranges, folder or new_job_folder(spark))


CONTIGUOUS_RANGES_SQL = """
WITH reached AS (
    SELECT *, max(until_offset) OVER (PARTITION BY groupid, topic, partition_id ORDER BY from_offset
                                      RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM (SELECT DISTINCT * FROM offset_commits WHERE from_offset < until_offset)
), numbered AS (
    SELECT *, count(*) FILTER (reach IS NULL OR reach < from_offset)
                  OVER (PARTITION BY groupid, topic, partition_id ORDER BY from_offset) AS stretch
    FROM reached
)
SELECT groupid, topic, partition_id, min(from_offset) AS from_offset,
       max(until_offset) AS until_offset, count(*) AS n_commits, max(batch_time) AS last_batch_time
FROM numbered GROUP BY groupid, topic, partition_id, stretch
"""


def commit_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batches that replayed or skipped offsets relative to the previous commit."""
    return commits.breaks(_read_commits(spark, data_dir))


COMMIT_DISCONTINUITIES_SQL = """
WITH kept AS (
    SELECT * FROM offset_commits QUALIFY row_number() OVER (
        PARTITION BY groupid, topic, partition_id, batch_time
        ORDER BY until_offset DESC, from_offset) = 1
)
SELECT groupid, topic, partition_id, batch_time,
       lag(until_offset) OVER (PARTITION BY groupid, topic, partition_id ORDER BY batch_time)
           AS expected_offset,
       from_offset, if(from_offset < expected_offset, 'replay', 'skip') AS kind,
       abs(from_offset - expected_offset) AS n_offsets
FROM kept QUALIFY from_offset <> expected_offset
"""


def replay_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the registration overcount caused by replayed batches, per consumer group."""
    topic_commits = _read_commits(spark, data_dir).filter(F.col("topic") == TOPIC)
    return commits.overcounts(topic_commits, registrations(read_topic(spark, data_dir)))


OVERCOUNTS_SQL = f"""{sql.MESSAGES}
SELECT groupid, app_name, count(*) AS n_counted,
       count(DISTINCT (s.partition_id, msg_offset)) AS n_messages,
       n_counted - n_messages AS overcount
FROM (SELECT DISTINCT * FROM offset_commits) c JOIN signups s
  ON s.topic = c.topic AND s.partition_id = c.partition_id
 AND msg_offset >= from_offset AND msg_offset < until_offset
GROUP BY groupid, app_name
"""


def consume_delay_quantiles(
    spark: SparkSession, data_dir: str, group: str = GROUP
) -> DataFrame:
    """Return a consumer group's produce-to-consume latency quantiles, in seconds."""
    group_commits = _read_commits(spark, data_dir).filter(
        (F.col("groupid") == group) & (F.col("topic") == TOPIC)
    )
    return commits.delay_quantiles(group_commits, read_topic(spark, data_dir)).drop(
        "topic"
    )
