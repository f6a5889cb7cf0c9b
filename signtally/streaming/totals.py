"""All-time totals per app over a stream of registrations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signtally.functions.times import floor_time, seconds_interval
from signtally.operators.lookup import prefilter_by_keys
from signtally.operators.registrations import msg_date
from signtally.operators.windows import SlidingWindow
from signtally.schemas import PARTITION_KEY
from signtally.session import persisted
from signtally.sources.tables import Batch, Table, merge_by_sum
from signtally.streaming.runner import (
    PER_APP_STATE_SETTINGS,
    Schedule,
    run_stateful,
    run_stream,
)

_SEND_KEY = ("msg_date", "msg_time", *PARTITION_KEY, "digest", "app_name")
_SENDS_SCHEMA = (
    "topic string, partition_id bigint, msg_time timestamp_ntz, digest binary, "
    "app_name string, copies bigint, is_new boolean, msg_date date"
)
_SEND_TOTALS_SCHEMA = "app_name string, n_messages bigint, n_sends bigint"
_MAX_LISTED_DATES = 1_000

_DASHBOARD_SCHEMA = (
    "app_name string, window_end timestamp_ntz, n_in_window bigint, total bigint, "
    "slides array<struct<slide: timestamp_ntz, n: bigint>>"
)


def maintain_totals(
    signups: DataFrame, folder: str, schedule: Schedule | None = None
) -> DataFrame:
    """Write every app's ``total`` after each batch, including apps absent from that batch."""
    table = Table(
        signups.sparkSession, f"{folder}/totals", "app_name string, total bigint"
    )
    totals = signups.groupBy("app_name").agg(F.count("*").alias("total"))
    run_stateful(totals, table, folder, schedule, "complete", PER_APP_STATE_SETTINGS)
    return table.read()


def maintain_send_totals(
    signups: DataFrame, folder: str, schedule: Schedule | None = None
) -> DataFrame:
    """Maintain per-app counts of messages and of sends (messages with retries deduplicated).

    A retry has the same partition, timestamp, key and value as the original and may arrive
    arbitrarily late, so every send is retained indefinitely, with a SHA-256 digest replacing its key
    and value. Sends are stored in a date-partitioned table rather than in streaming state: a batch
    reads only the dates it contains, and executors hold no history.
    """
    spark = signups.sparkSession
    sends = Table(spark, f"{folder}/sends", _SENDS_SCHEMA, partition_by=["msg_date"])
    totals = Table(
        spark, f"{folder}/totals", _SEND_TOTALS_SCHEMA, merge_by_sum("app_name")
    )

    def deduplicate(send_records: DataFrame) -> DataFrame:
        copies = F.sum("copies").alias("copies")
        is_new = F.every("is_new").alias("is_new")
        return (
            send_records.groupBy(*_SEND_KEY)
            .agg(copies, is_new)
            .filter(F.col("copies") > 0)
        )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        if sends.write_count():
            with persisted(batch_df):
                history_overrides = {"copies": F.lit(0), "is_new": F.lit(False)}
                candidates = _get_dedup_candidates(sends.read(), batch_df).withColumns(
                    history_overrides
                )
                sends.write(deduplicate(batch_df.unionByName(candidates)), batch)
        else:
            sends.write(deduplicate(batch_df), batch)
        increments = (
            next(sends.newest_first())
            .groupBy("app_name")
            .agg(
                F.sum("copies").alias("n_messages"),
                F.count_if("is_new").alias("n_sends"),
            )
        )
        totals.write(increments, batch)

    # Prefix the key length (-1 for null) so the boundary between key and value is unambiguous.
    key_length = F.ifnull(F.octet_length("msg_key"), F.lit(-1))
    content = F.concat_ws(":", key_length, "msg_key", "msg_value")
    hashed = signups.withColumns(
        {"msg_date": msg_date(), "digest": F.unhex(F.sha2(content, 256))}
    )
    send_records = hashed.select(
        *_SEND_KEY, F.lit(1).alias("copies"), F.lit(True).alias("is_new")
    )
    run_stream(send_records, process_batch, folder, schedule)
    return totals.read()


def _get_dedup_candidates(sends: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return first occurrences in ``sends`` that ``batch_df`` may duplicate, based on timestamp."""
    date = F.col("msg_date")
    candidates = sends.filter("is_new")
    date_rows = batch_df.select(date).distinct().take(_MAX_LISTED_DATES + 1)
    if len(date_rows) <= _MAX_LISTED_DATES:
        batch_dates = [row.msg_date for row in date_rows]
        candidates = candidates.filter(
            date.isin(batch_dates) | (date.isNull() & (None in batch_dates))
        )
    return prefilter_by_keys(candidates, batch_df.select("msg_time").distinct())


def maintain_dashboard(
    signups: DataFrame,
    folder: str,
    sliding: SlidingWindow = SlidingWindow(),
    schedule: Schedule | None = None,
) -> DataFrame:
    """Maintain one row per app with its ``total`` and ``n_in_window`` up to a shared ``window_end``.

    ``window_end`` is the first slide boundary after the latest registration across all apps. The
    dashboard table also serves as the job's state: it stores a count for each slide in the window,
    plus one for everything outside it.
    """
    if sliding.length % sliding.slide:
        raise ValueError("the board's window length must be a multiple of its slide")
    table = Table(signups.sparkSession, f"{folder}/board", _DASHBOARD_SCHEMA)
    slide, n = F.col("slide"), F.col("n")

    def refresh_dashboard(batch_df: DataFrame, batch: Batch) -> None:
        stored_counts = table.read().select("app_name", F.inline("slides"))
        slide_counts = (
            batch_df.unionByName(stored_counts)
            .groupBy("app_name", slide)
            .agg(F.sum(n).alias("n"))
        )
        window_end = (
            slide_counts.filter(n > 0)
            .select(F.max(slide) + seconds_interval(sliding.slide))
            .scalar()
        )
        slide_in_window = F.when(
            slide >= F.col("window_end") - seconds_interval(sliding.length), slide
        )
        dashboard = (
            slide_counts.withColumn("window_end", window_end)
            .groupBy("app_name", "window_end", slide_in_window.alias("slide"))
            .agg(F.sum(n).alias("n"))
            .groupBy("app_name", "window_end")
            .agg(
                F.sum(F.when(slide.isNotNull(), n).otherwise(0)).alias("n_in_window"),
                F.sum(n).alias("total"),
                F.collect_list(F.struct(slide, n)).alias("slides"),
            )
        )
        table.replace(dashboard, batch)

    slide_start = floor_time(F.col("msg_time"), sliding.slide).alias("slide")
    run_stream(
        signups.select("app_name", slide_start, F.lit(1).alias("n")),
        refresh_dashboard,
        folder,
        schedule,
    )
    return table.read().drop("slides")
