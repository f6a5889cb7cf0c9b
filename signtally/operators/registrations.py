"""Parse and validate registration messages, and count them per app."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signtally.functions import lines
from signtally.functions.times import HOUR_SECONDS, floor_time
from signtally.schemas import MESSAGE_KEY


def msg_date() -> Column:
    """Return the message's event date as ``msg_date``."""
    return F.col("msg_time").cast("date").alias("msg_date")


def registrations(messages: DataFrame) -> DataFrame:
    """Return the valid messages of a batch or stream, with user_id, app_id and app_name added."""
    value = F.col("msg_value")
    parsers = {
        "user_id": lines.user_id,
        "app_id": lines.app_id,
        "app_name": lines.app_name,
    }
    valid = messages.filter(lines.is_registration(value))
    return valid.withColumns({name: parse(value) for name, parse in parsers.items()})


def tag_apps(messages: DataFrame) -> DataFrame:
    """Add ``app_name`` to every message, using null for malformed ones.

    Consumers need the unfiltered messages because malformed ones still advance the offsets.
    """
    value = F.col("msg_value")
    app_name = F.when(lines.is_registration(value), lines.app_name(value))
    return messages.withColumn("app_name", app_name)


def filter_with_user(signups: DataFrame) -> DataFrame:
    """Return the registrations with a non-empty ``user_id``."""
    return signups.filter(F.col("user_id") != "")


def get_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return malformed messages with their field count and rejection reason."""
    value = F.col("msg_value")
    n_fields = F.col("n_fields")
    reason = (
        F.when(value.isNull(), "null_value")
        .when(n_fields == 0, "empty")
        .when(n_fields < lines.FIELDS, "too_few_fields")
        .otherwise("too_many_fields")
    )
    return (
        messages.filter(~lines.is_registration(value))
        .select(
            *MESSAGE_KEY,
            value,
            lines.field_count(value).cast("bigint").alias("n_fields"),
        )
        .withColumn("reason", reason)
    )


def hourly_reject_rates(messages: DataFrame) -> DataFrame:
    """Compute the reject rate per topic and hour. Null timestamps are grouped under a null hour."""
    hour = floor_time(F.col("msg_time"), HOUR_SECONDS).alias("hour_start")
    return (
        messages.groupBy("topic", hour)
        .agg(
            F.count("*").alias("n_messages"),
            F.count_if(~lines.is_registration(F.col("msg_value"))).alias("n_rejected"),
        )
        .withColumn("reject_rate", F.col("n_rejected") / F.col("n_messages"))
    )


def app_shares(signups: DataFrame) -> DataFrame:
    """Return each app's registration ``total`` and its ``share`` of all registrations."""
    totals = signups.groupBy("app_name").agg(F.count("*").alias("total"))
    return totals.withColumn(
        "share", F.col("total") / totals.select(F.sum("total")).scalar()
    )


def daily_counts(signups: DataFrame) -> DataFrame:
    """Count registrations per date and app, excluding those with a null timestamp."""
    timestamped = signups.filter(F.col("msg_time").isNotNull())
    return timestamped.groupBy(msg_date(), "app_name").agg(F.count("*").alias("n"))


def with_running_total(counts: DataFrame) -> DataFrame:
    """Add each app's running total to daily counts. The window only processes one row per day."""
    cumulative_window = Window.partitionBy("app_name").orderBy("msg_date")
    return counts.withColumn("total_to_date", F.sum("n").over(cumulative_window))


def daily_offset_stats(signups: DataFrame) -> DataFrame:
    """Fingerprint a registration table by row count and offset range per date, partition and app."""
    return signups.groupBy("msg_date", "partition_id", "app_name").agg(
        F.count("*").alias("n"),
        F.min("msg_offset").alias("min_offset"),
        F.max("msg_offset").alias("max_offset"),
    )
