"""Queries that profile traffic for tuning job settings and detecting anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signtally.operators import traffic
from signtally.operators.forecast import forecast_latest_day
from signtally.operators.registrations import registrations
from signtally.plans import sql
from signtally.settings import MAX_MESSAGES_PER_PARTITION
from signtally.sources.inputs import read_table, read_topic


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing offset ranges within each partition."""
    return traffic.find_offset_gaps(read_table(spark, data_dir, "topic_messages"))


GAPS_SQL = """
SELECT topic, partition_id,
       lag(msg_offset) OVER (PARTITION BY topic, partition_id ORDER BY msg_offset) + 1 AS gap_from,
       msg_offset AS gap_until, gap_until - gap_from AS n_missing
FROM topic_messages QUALIFY n_missing > 0
"""


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise event-time lateness per partition to show how long windows must stay open."""
    return traffic.lateness_summary(read_table(spark, data_dir, "topic_messages"))


LATENESS_SQL = """
WITH measured AS (
    SELECT *, max(epoch_us(msg_time)) OVER (PARTITION BY topic, partition_id ORDER BY msg_offset)
                  - epoch_us(msg_time) AS late
    FROM topic_messages WHERE msg_time IS NOT NULL
)
SELECT topic, partition_id, count(*) AS n_timed, count(*) FILTER (late > 0) AS n_out_of_order,
       count(*) FILTER (late > 6000000) AS n_over_slide,
       count(*) FILTER (late > 60000000) AS n_over_window, max(late) AS max_late_micros
FROM measured GROUP BY topic, partition_id
"""


def rate_cap_headroom(
    spark: SparkSession, data_dir: str, cap: int = MAX_MESSAGES_PER_PARTITION
) -> DataFrame:
    """Report where and by how much traffic exceeded the rate limit, to help size ``cap``."""
    return traffic.cap_overruns(read_table(spark, data_dir, "topic_messages"), cap)


CAP_OVERRUNS_SQL = """
WITH loads AS (
    SELECT topic, partition_id,
           time_bucket(INTERVAL 3 SECOND, msg_time, TIMESTAMP '1970-01-01') AS start, count(*) AS n
    FROM topic_messages WHERE msg_time IS NOT NULL GROUP BY ALL
)
SELECT topic, partition_id, first(start ORDER BY n DESC, start) AS peak_start, max(n) AS peak_n,
       count(*) FILTER (n > 300) AS intervals_over, sum(greatest(n - 300, 0))::BIGINT AS excess
FROM loads GROUP BY topic, partition_id
"""


def quiet_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages: periods longer than one window in which an app had no registrations."""
    return traffic.find_inactivity_gaps(registrations(read_topic(spark, data_dir)))


INACTIVITY_GAPS_SQL = f"""{sql.MESSAGES}
SELECT app_name, lag(msg_time) OVER (PARTITION BY app_name ORDER BY msg_time) AS quiet_from,
       msg_time AS quiet_until, epoch_us(quiet_until) - epoch_us(quiet_from) AS quiet_micros
FROM signups WHERE msg_time IS NOT NULL QUALIFY quiet_micros > 60000000
"""


def hourly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each app's hourly counts on the latest day with a daily-seasonality forecast."""
    return forecast_latest_day(registrations(read_topic(spark, data_dir)))


FORECAST_SQL = f"""{sql.MESSAGES}, dated AS (
    SELECT app_name, hour(msg_time) AS hour, msg_time::DATE AS date, max(date) OVER () AS newest
    FROM signups WHERE msg_time IS NOT NULL
), hours AS (
    SELECT *, unnest(range(24)) AS hour
    FROM (SELECT DISTINCT app_name, newest FROM dated WHERE date < newest)
)
SELECT app_name, newest + to_hours(hour) AS hour_start, count(*) FILTER (date = newest) AS actual_n,
       count(*) FILTER (date < newest) / (SELECT count(DISTINCT date) - 1 FROM dated) AS predicted_n
FROM hours LEFT JOIN dated USING (app_name, newest, hour)
GROUP BY app_name, newest, hour
"""
