"""Queries that run the counting job over stored messages, each with its own offset ledger.

Pass the ``folder`` of a previous run to resume from where it stopped.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signtally.jobs.counting import CountingJob
from signtally.operators.offsets import get_max_partition_size
from signtally.plans import sql
from signtally.plans.ledger import resume_messages
from signtally.session import new_job_folder
from signtally.settings import GROUP, MAX_MESSAGES_PER_PARTITION, TOPIC
from signtally.sources.brokers import ParquetMessageSource
from signtally.sources.inputs import read_table, table_path
from signtally.sources.ledger import FolderLedger
from signtally.streaming.intake import RateLimit
from signtally.streaming.runner import Schedule

# A catch-up run sizes its cap to clear the backlog in this many full batches.
CATCH_UP_BATCHES = 5

# With backpressure enabled the cap is only an upper bound, so it can be far above the default.
ADAPTIVE_CAP = 100 * MAX_MESSAGES_PER_PARTITION

_TOTALS_ONLY = {"sliding": None, "preview_rows": 0}


def _build_job(
    spark: SparkSession,
    data_dir: str,
    folder: str | None,
    resume: bool = True,
    intake: RateLimit | None = None,
    **options,
) -> CountingJob:
    folder = folder or new_job_folder(spark)
    ledger = FolderLedger(spark, f"{folder}/ledger")
    if resume:
        stored_offsets = read_table(spark, data_dir, "offset_manager")
        ledger = FolderLedger.copy_of(stored_offsets, f"{folder}/ledger")
    source = ParquetMessageSource(spark, table_path(data_dir, "topic_messages"))
    return CountingJob(source, ledger, folder, intake=intake, **options)


def register_stream(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    group: str = GROUP,
    cap: int | None = None,
    schedule: Schedule | None = None,
    topics: Sequence[str] = (TOPIC,),
) -> DataFrame:
    """Process a group's unconsumed messages and report window counts, totals and new offsets."""
    rate_limit = RateLimit(cap) if cap else None
    job = _build_job(
        spark, data_dir, folder, group=group, topics=topics, intake=rate_limit
    )
    job.run(schedule)
    return job.report() if len(topics) > 1 else job.report().drop("topic")


def _report_sql(predicate: str) -> str:
    return f"""{sql.WINDOWED}
SELECT 'window' AS section, app_name, window_start, NULL::BIGINT AS partition_id, count(*) AS n
FROM windowed WHERE {predicate} GROUP BY app_name, window_start
UNION ALL
SELECT 'total', app_name, NULL, NULL, count(*) FROM signups WHERE {predicate} GROUP BY app_name
UNION ALL
SELECT 'offset', NULL, NULL, partition_id, max(msg_offset) + 1
FROM messages WHERE {predicate} GROUP BY partition_id
"""


RESUMED_REPORT_SQL = _report_sql("pending")


def register_stream_first_start(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the counting job from the earliest offsets, as a group with no stored offsets."""
    job = _build_job(spark, data_dir, folder, resume=False)
    job.run()
    return job.report().drop("topic")


FULL_REPORT_SQL = _report_sql("true")


def register_stream_state_rebuild(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Rebuild missing count state up to the stored offsets, then stream the remaining messages."""
    job = _build_job(spark, data_dir, folder, **_TOTALS_ONLY)
    job.rebuild()
    rebuilt = job.counts.totals().withColumnRenamed("total", "n_rebuilt")
    job.run()
    joined = job.counts.totals().join(rebuilt, "app_name", "left")
    return joined.select(
        "app_name", F.zeroifnull("n_rebuilt").alias("n_rebuilt"), "total"
    )


REBUILT_TOTALS_SQL = f"""{sql.MESSAGES}
SELECT app_name, count(*) FILTER (NOT pending) AS n_rebuilt, count(*) AS total
FROM signups GROUP BY app_name
"""


def stream_multi_topic_totals(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    group: str = "signup_archive",
    topics: Sequence[str] = (TOPIC, "register_partner"),
) -> DataFrame:
    """Count registrations per topic and app, resuming each topic from the group's stored offsets."""
    job = _build_job(
        spark, data_dir, folder, group=group, topics=topics, **_TOTALS_ONLY
    )
    job.run()
    return job.counts.totals("topic")


TOPIC_TOTALS_SQL = f"""{sql.MESSAGES}
SELECT topic, app_name, count(*) AS total FROM parsed m
WHERE valid AND topic IN ('register_topic', 'register_partner') AND NOT EXISTS (
    SELECT 1 FROM offset_manager l WHERE groupid = 'signup_archive' AND l.topic = m.topic
       AND l.partition_id = m.partition_id AND until_offset > msg_offset)
GROUP BY ALL
"""


def _run_catch_up(
    spark: SparkSession, data_dir: str, folder: str | None, intake: RateLimit
) -> DataFrame:
    job = _build_job(spark, data_dir, folder, intake=intake, **_TOTALS_ONLY)
    job.run()
    return job.counts.batches().drop("topic")


def stream_capped_catch_up(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    cap: int | None = None,
) -> DataFrame:
    """Process the backlog with a fixed cap per partition and batch, and return per-batch stats.

    By default, ``cap`` is sized to clear the backlog in five batches, with the standard 300 as a floor.
    """
    if cap is None:
        max_backlog = get_max_partition_size(resume_messages(spark, data_dir))
        cap = max(MAX_MESSAGES_PER_PARTITION, math.ceil(max_backlog / CATCH_UP_BATCHES))
    return _run_catch_up(spark, data_dir, folder, RateLimit(cap))


CATCH_UP_BATCHES_SQL = f"""{sql.MESSAGES}, backlog AS (
    SELECT *, row_number() OVER (PARTITION BY partition_id ORDER BY msg_offset) AS place
    FROM messages WHERE pending
)
SELECT (place - 1) // (SELECT greatest(300, (max(place) + 4) // 5) FROM backlog) + 1 AS batch_no,
       partition_id, count(*) AS n_messages, max(msg_offset) + 1 AS until_offset
FROM backlog GROUP BY ALL
"""


def stream_adaptive_intake(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    cap: int = ADAPTIVE_CAP,
) -> DataFrame:
    """Process the backlog in batches sized to measured throughput, and return per-batch stats.

    Each batch reads at most ``cap`` messages per partition. Sizes depend on the machine and its load.
    """
    return _run_catch_up(spark, data_dir, folder, RateLimit(cap, adaptive=True))
