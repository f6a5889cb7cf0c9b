"""Streaming jobs that process all available data in the stored tables and then stop.

Given the ``folder`` of a previous run, they process only the files added since that run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signtally.operators.registrations import registrations
from signtally.plans import sql
from signtally.schemas import MESSAGES_SCHEMA
from signtally.session import new_job_folder
from signtally.settings import TOPIC
from signtally.sources.files import FileStore
from signtally.sources.inputs import read_table, stream_table, stream_topic
from signtally.sources.writers import FolderWriter
from signtally.streaming import outputs, sightings, state, totals, users, windows
from signtally.streaming.ledger import apply_commit_stream
from signtally.streaming.reports import ClockReports


def _stream_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    return registrations(stream_topic(spark, data_dir))


def _stream_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic for jobs that rely on arrival order.

    Pending files are unordered, so they are all read in one micro-batch.
    """
    return stream_topic(spark, data_dir, max_bytes=None)


def stream_running_totals(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain a running total of registrations per app."""
    return totals.maintain_totals(
        _stream_signups(spark, data_dir), folder or new_job_folder(spark)
    )


TOTALS_SQL = f"""{sql.MESSAGES}
SELECT app_name, count(*) AS total FROM signups GROUP BY app_name
"""


def stream_dedup_totals(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain totals per app, deduplicating producer retries."""
    return totals.maintain_send_totals(
        _stream_signups(spark, data_dir), folder or new_job_folder(spark)
    )


SEND_TOTALS_SQL = f"""{sql.MESSAGES}
SELECT app_name, sum(copies)::BIGINT AS n_messages, count(*) AS n_sends
FROM (SELECT app_name, partition_id, msg_time, msg_key, msg_value, count(*) AS copies
      FROM signups GROUP BY ALL)
GROUP BY app_name
"""


def stream_live_board(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain a dashboard row per app with its latest-minute and all-time registration counts."""
    dashboard_df = totals.maintain_dashboard(
        _stream_signups(spark, data_dir), folder or new_job_folder(spark)
    )
    return dashboard_df.withColumnRenamed("n_in_window", "n_last_minute")


DASHBOARD_SQL = f"""{sql.MESSAGES}
SELECT app_name, window_end,
       count(*) FILTER (msg_time >= window_end - INTERVAL 60 SECOND) AS n_last_minute,
       count(*) AS total
FROM (SELECT *, time_bucket(INTERVAL 6 SECOND, max(msg_time) OVER (), TIMESTAMP '1970-01-01')
                    + INTERVAL 6 SECOND AS window_end
      FROM signups)
GROUP BY app_name, window_end
"""


def stream_sliding_counts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain a table of sliding-window counts, updating windows when late messages arrive."""
    return windows.maintain_revised_windows(
        _stream_signups(spark, data_dir), folder or new_job_folder(spark)
    )


def stream_closed_windows(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Emit each sliding window once, a minute after it ends, retaining only recent state."""
    signups_df = registrations(_stream_in_order(spark, data_dir))
    return windows.publish_closed_windows(signups_df, folder or new_job_folder(spark))


CLOSED_WINDOWS_SQL = f"""{sql.WINDOWED}
SELECT window_start, window_end, app_name, count(*) AS n FROM windowed
WHERE window_end + INTERVAL 60 SECOND <= (SELECT max(msg_time) FROM signups) GROUP BY ALL
"""


def stream_on_time_windows(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count on-time and late registrations per window, and store the late records separately."""
    job = windows.OnTimeWindows(
        _stream_in_order(spark, data_dir), folder or new_job_folder(spark)
    )
    job.run()
    return job.windows()


ON_TIME_WINDOWS_SQL = f"""{sql.MESSAGES}, judged AS (
    SELECT *, max(msg_time) OVER (PARTITION BY partition_id ORDER BY msg_offset)
                  > msg_time + INTERVAL 60 SECOND AS late
    FROM messages
)
SELECT window_start, app_name, count(*) FILTER (NOT late) AS n_on_time,
       count(*) FILTER (late) AS n_late
FROM {sql.windowed_subquery("judged")} WHERE valid GROUP BY ALL
"""


def stream_wall_clock_windows(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count registrations in one-minute processing-time windows that slide every six seconds."""
    return windows.maintain_processing_time_windows(
        _stream_signups(spark, data_dir), folder or new_job_folder(spark)
    )


def register_stream_idle(
    spark: SparkSession, data_dir: str, folder: str | None = None, drain: bool = True
) -> DataFrame:
    """Replay messages by arrival time, reporting totals and last-minute counts even when idle.

    With ``drain``, reports continue until the window is empty; disable it if more data is expected.
    """
    received_df = stream_table(spark, data_dir, "received_messages", max_bytes=None)
    subscribed_df = received_df.filter(F.col("topic") == TOPIC)
    job = ClockReports(subscribed_df, folder or new_job_folder(spark), "received_at")
    job.run()
    if drain:
        job.drain()
    return job.read()


CLOCK_REPORTS_SQL = """
WITH received AS (
    SELECT time_bucket(INTERVAL 3 SECOND, received_at, TIMESTAMP '1970-01-01')
               + INTERVAL 3 SECOND AS report_time,
           time_bucket(INTERVAL 6 SECOND, received_at, TIMESTAMP '1970-01-01')
               + INTERVAL 66 SECOND AS drained,
           string_split(rtrim(msg_value, chr(9)), chr(9)) AS fields,
           if(len(fields) = 3, fields[2], NULL) AS code
    FROM received_messages WHERE topic = 'register_topic'
), ticks AS (
    SELECT report_time, count(*) FILTER (code = '1') AS pc, count(*) FILTER (code = '2') AS app,
           count(*) FILTER (code NOT IN ('1', '2')) AS other, second(report_time) % 6 = 0 AS slides
    FROM (SELECT unnest(generate_series(min(report_time), max(drained), INTERVAL 3 SECOND))
              AS report_time FROM received)
    LEFT JOIN received USING (report_time) GROUP BY report_time
)
SELECT report_time, (sum(pc) OVER ever)::BIGINT AS total_pc,
       (sum(app) OVER ever)::BIGINT AS total_app, (sum(other) OVER ever)::BIGINT AS total_other,
       if(slides, sum(pc) OVER lately, NULL)::BIGINT AS minute_pc,
       if(slides, sum(app) OVER lately, NULL)::BIGINT AS minute_app,
       if(slides, sum(other) OVER lately, NULL)::BIGINT AS minute_other
FROM ticks
WINDOW ever AS (ORDER BY report_time), lately AS (ORDER BY report_time ROWS 19 PRECEDING)
"""


def stream_custom_state(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Track each raw app code's total and first/last event time with a custom state update rule."""
    codes_df = _stream_signups(spark, data_dir).select("app_id", "msg_time")
    rule = sightings.build_column_rule()
    return state.maintain_state(
        codes_df, ["app_id"], rule, folder or new_job_folder(spark)
    )


def _occurrence_stats_sql(key: str) -> str:
    return f"""{sql.MESSAGES}
SELECT {key}, count(*) AS total, min(msg_time) AS first_time, max(msg_time) AS last_time
FROM signups GROUP BY {key}
"""


CODE_OCCURRENCE_STATS_SQL = _occurrence_stats_sql("app_id")


def stream_app_sightings(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Track each app's total and first/last event time with a Python state update rule."""
    signups_df = _stream_signups(spark, data_dir)
    return sightings.run_python_rule(
        signups_df, "app_name", folder or new_job_folder(spark)
    )


APP_OCCURRENCE_STATS_SQL = _occurrence_stats_sql("app_name")


def stream_first_registrations(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain a table of registered users with the app each one first signed up on."""
    return users.maintain_first_registrations(
        _stream_signups(spark, data_dir), folder or new_job_folder(spark)
    )


FIRST_REGISTRATIONS_SQL = f"""{sql.MESSAGES}
SELECT user_id, app_name, msg_time AS first_time, count(*) OVER (PARTITION BY user_id) AS n_messages
FROM signups WHERE user_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY user_id ORDER BY msg_time NULLS LAST, partition_id, msg_offset) = 1
"""


def stream_users_approx(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain approximate distinct user counts per app and overall, using fixed-size state."""
    return users.maintain_user_estimates(
        _stream_signups(spark, data_dir), folder or new_job_folder(spark)
    )


def stream_land_registrations(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Parse the stream once into a table of labelled registrations by date for downstream jobs."""
    table = outputs.land_registrations(
        stream_topic(spark, data_dir), folder or new_job_folder(spark)
    )
    return table.read().select(
        "partition_id", "msg_offset", "msg_time", "msg_date", "app_name"
    )


LANDED_SQL = f"""{sql.MESSAGES}
SELECT partition_id, msg_offset, msg_time, msg_time::DATE AS msg_date, app_name FROM signups
"""


def stream_fanout(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write registrations by app, counts and offsets from a single read, then reconcile them."""
    job = outputs.FanOut(stream_topic(spark, data_dir), folder or new_job_folder(spark))
    job.run()
    return job.audit().drop("topic")


FAN_OUT_AUDIT_SQL = f"""{sql.MESSAGES}
SELECT partition_id, app_name, count(*) AS n_written, count(*) AS n_counted, until_offset
FROM (SELECT *, max(msg_offset) OVER (PARTITION BY partition_id) + 1 AS until_offset FROM messages)
WHERE valid GROUP BY partition_id, app_name, until_offset
"""


def partition_sink(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write registrations to a sink over shared connections and summarise them per partition."""
    folder = folder or new_job_folder(spark)
    sink_store = FileStore(spark, f"{folder}/delivered")
    sink_store.make()
    outputs.deliver_registrations(
        stream_topic(spark, data_dir), FolderWriter(sink_store.root), folder
    )
    delivered_df = spark.read.schema(MESSAGES_SCHEMA).parquet(sink_store.root)
    return delivered_df.groupBy("partition_id").agg(
        F.count("*").alias("n_written"),
        F.sum(F.octet_length("msg_value")).alias("bytes_written"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )


DELIVERIES_SQL = f"""{sql.MESSAGES}
SELECT partition_id, count(*) AS n_written, sum(strlen(msg_value))::BIGINT AS bytes_written,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM signups GROUP BY partition_id
"""


def stream_upsert_offsets(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert offset commits into a copy of the ledger, tolerating late and duplicate commits."""
    commits_df = stream_table(spark, data_dir, "offset_commits")
    stored_offsets_df = read_table(spark, data_dir, "offset_manager")
    return apply_commit_stream(
        commits_df, stored_offsets_df, folder or new_job_folder(spark)
    )
