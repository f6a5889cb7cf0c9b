"""Queries that classify the topic's messages as valid registrations or rejected records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signtally.functions import lines
from signtally.jobs.upkeep import update_daily_table, update_quarantine
from signtally.operators.mapping import map_records
from signtally.operators.registrations import (
    app_shares,
    hourly_reject_rates,
    registrations,
)
from signtally.plans import sql
from signtally.session import new_job_folder
from signtally.sources.inputs import read_table, read_topic


def label_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every well-formed message with its raw app code and app label."""
    signups_df = registrations(read_topic(spark, data_dir))
    return signups_df.select(
        "partition_id", "msg_offset", "msg_time", "app_id", "app_name"
    )


LABELS_SQL = f"""{sql.MESSAGES}
SELECT partition_id, msg_offset, msg_time, app_id, app_name FROM signups
"""


def quarantine_rejects(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Quarantine malformed messages with a rejection reason so they can be fixed and resent."""
    rejects_df = update_quarantine(
        read_topic(spark, data_dir), folder or new_job_folder(spark)
    )
    return rejects_df.drop("topic")


REJECTS_SQL = f"""{sql.MESSAGES}
SELECT partition_id, msg_offset, msg_value, if(fields = [''], 0, len(fields)) AS n_fields,
       CASE WHEN msg_value IS NULL THEN 'null_value' WHEN n_fields = 0 THEN 'empty'
            WHEN n_fields < 3 THEN 'too_few_fields' ELSE 'too_many_fields' END AS reason
FROM messages WHERE NOT valid
"""


def reject_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the malformed message rate per topic and hour; a spike suggests a faulty producer."""
    return hourly_reject_rates(read_table(spark, data_dir, "topic_messages"))


REJECT_RATES_SQL = f"""{sql.MESSAGES}
SELECT topic, date_trunc('hour', msg_time) AS hour_start, count(*) AS n_messages,
       count(*) FILTER (NOT valid) AS n_rejected, n_rejected / n_messages AS reject_rate
FROM parsed GROUP BY 1, 2
"""


def custom_record_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all three fields of each registration using a custom filter and mapper."""
    value = F.col("msg_value")
    return map_records(
        read_topic(spark, data_dir),
        keep=lines.is_registration(value),
        mapper={
            "user_id": lines.user_id(value),
            "app_id": lines.app_id(value),
            "signed_up_at": lines.parse_signup_time(value),
        },
        schema=(
            "partition_id bigint, msg_offset bigint, user_id string, app_id string, "
            "signed_up_at timestamp_ntz"
        ),
    )


REGISTRATION_FIELDS_SQL = f"""{sql.MESSAGES}
SELECT partition_id, msg_offset, user_id, app_id,
       CASE WHEN NOT starts_with(fields[3], '0000') AND regexp_full_match(fields[3],
                '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN try_cast(fields[3] AS TIMESTAMP) END AS signed_up_at
FROM signups
"""


def app_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each app's registration count over the whole topic and its share of the total."""
    return app_shares(registrations(read_topic(spark, data_dir)))


APP_SHARES_SQL = f"""{sql.MESSAGES}
SELECT app_name, count(*) AS total, count(*) / (SELECT count(*) FROM signups) AS share
FROM signups GROUP BY app_name
"""


def daily_registrations(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Update the table of registrations per day and app, with each app's running total."""
    signups_df = registrations(read_topic(spark, data_dir))
    return update_daily_table(signups_df, folder or new_job_folder(spark))


DAILY_COUNTS_SQL = f"""{sql.MESSAGES}
SELECT msg_time::DATE AS msg_date, app_name, count(*) AS n,
       (sum(n) OVER (PARTITION BY app_name ORDER BY msg_date))::BIGINT AS total_to_date
FROM signups WHERE msg_time IS NOT NULL GROUP BY 1, 2
"""
