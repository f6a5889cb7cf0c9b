"""A seasonal baseline forecast for hourly registrations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signtally.functions.times import HOUR_SECONDS, floor_time, seconds_interval
from signtally.operators.windows import filter_timestamped
from signtally.session import checkpoint_to_shared_folder


def forecast_latest_day(signups: DataFrame) -> DataFrame:
    """Return actual and predicted registrations per app for the 24 hours of the latest date.

    The prediction is the app's mean for that hour of the day over all earlier dates with traffic,
    which is the maximum-likelihood rate of a Poisson process with daily seasonality. The latest
    date is held out and never affects the prediction. Apps with no earlier data get no forecast.
    """
    start = floor_time(F.col("msg_time"), HOUR_SECONDS).alias("start")
    counts = (
        filter_timestamped(signups)
        .groupBy("app_name", start)
        .agg(F.count("*").alias("n"))
    )
    hourly = checkpoint_to_shared_folder(
        counts.withColumns(
            {"date": F.col("start").cast("date"), "hour": F.hour("start")}
        )
    )
    latest_date, n_dates = hourly.agg(F.max("date"), F.count_distinct("date")).first()
    holdout_start = F.lit(latest_date).cast("timestamp_ntz")
    is_history = F.col("start") < holdout_start

    known_apps = hourly.filter(is_history).select("app_name").distinct()
    app_hours = known_apps.withColumn(
        "hour", F.explode(F.sequence(F.lit(0), F.lit(23)))
    )
    hour_start = (holdout_start + seconds_interval(HOUR_SECONDS) * F.col("hour")).alias(
        "hour_start"
    )
    actual = F.sum(F.when(~is_history, F.col("n")).otherwise(0))
    history_total = F.sum(F.when(is_history, F.col("n")).otherwise(0))
    return (
        app_hours.join(hourly, ["app_name", "hour"], "left")
        .groupBy("app_name", hour_start)
        .agg(
            actual.alias("actual_n"),
            (history_total / (n_dates - 1)).alias("predicted_n"),
        )
    )
