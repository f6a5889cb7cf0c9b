"""Sliding-window queries over the topic's whole history."""

from __future__ import annotations

import operator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signtally.jobs.upkeep import merge_pending
from signtally.operators import windows
from signtally.operators.reducers import Rule, reduce_windows
from signtally.operators.registrations import registrations
from signtally.plans import sql
from signtally.session import new_job_folder
from signtally.settings import GROUP, TOPIC
from signtally.sources.inputs import read_table, read_topic
from signtally.sources.ledger import FolderLedger


def sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registrations per app in one-minute windows that slide every six seconds."""
    return windows.window_counts(registrations(read_topic(spark, data_dir)))


WINDOW_COUNTS_SQL = f"""{sql.WINDOWED}
SELECT window_start, window_end, app_name, count(*) AS n FROM windowed GROUP BY ALL
"""


def merge_window_counts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Incrementally update stored window counts from unconsumed messages, including late ones."""
    folder = folder or new_job_folder(spark)
    ledger = FolderLedger.copy_of(
        read_table(spark, data_dir, "offset_manager"), f"{folder}/ledger"
    )
    messages_df = read_table(spark, data_dir, "topic_messages")
    return merge_pending(ledger, messages_df, GROUP, [TOPIC], f"{folder}/counts")


MERGED_WINDOWS_SQL = f"""{sql.WINDOWED}
SELECT window_start, app_name, count(*) FILTER (NOT pending) AS n_before, count(*) AS n
FROM windowed GROUP BY ALL
"""


def custom_window_reduce(
    spark: SparkSession,
    data_dir: str,
    length: int = 300,
    slide: int = 60,
    total_rule: Rule = operator.add,
    max_rule: Rule = max,
) -> DataFrame:
    """Count registrations per window and aggregate their sizes with two custom reducers."""
    size_bytes = F.octet_length("msg_value").cast("bigint")
    return reduce_windows(
        registrations(read_topic(spark, data_dir)),
        ["app_name"],
        windows.SlidingWindow(length, slide),
        n=(F.lit(1).cast("bigint"), operator.add),
        total_bytes=(size_bytes, total_rule),
        max_bytes=(size_bytes, max_rule),
    )


WINDOW_SIZES_SQL = f"""{sql.MESSAGES}
SELECT window_start, window_end, app_name, count(*) AS n,
       sum(strlen(msg_value))::BIGINT AS total_bytes, max(strlen(msg_value)) AS max_bytes
FROM {sql.windowed_subquery("signups", 300, 60)} GROUP BY ALL
"""


def peak_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each app's peak one-minute window per day, for capacity planning."""
    return windows.daily_peaks(sliding_counts(spark, data_dir))


DAILY_PEAKS_SQL = f"""
SELECT window_start::DATE AS window_date, app_name, window_start, n FROM ({WINDOW_COUNTS_SQL})
QUALIFY row_number() OVER (PARTITION BY window_date, app_name ORDER BY n DESC, window_start) = 1
"""


def surge_windows(
    spark: SparkSession, data_dir: str, min_count: int = 10, factor: float = 3
) -> DataFrame:
    """Detect minute-over-minute spikes in an app's registrations, e.g. from campaigns or bots."""
    return windows.detect_surges(
        registrations(read_topic(spark, data_dir)), min_count, factor
    )


SURGES_SQL = f"""
WITH counts AS ({WINDOW_COUNTS_SQL})
SELECT this.window_start, this.app_name, this.n, coalesce(earlier.n, 0) AS previous_n
FROM counts this LEFT JOIN counts earlier
  ON earlier.app_name = this.app_name AND earlier.window_end = this.window_start
WHERE this.n >= 10 AND this.n >= 3 * previous_n
"""


def window_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users per window and app."""
    return windows.estimate_window_users(registrations(read_topic(spark, data_dir)))
