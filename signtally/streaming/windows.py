"""Sliding window counts over a stream, with four strategies for handling late data."""

from __future__ import annotations

import math
import time
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signtally.functions.times import (
    epoch_seconds,
    floor_time,
    from_epoch_seconds,
    to_utc_ntz,
    seconds_interval,
)
from signtally.operators import per_app
from signtally.operators.lookup import join_lookup
from signtally.operators.registrations import tag_apps
from signtally.operators.traffic import with_lateness
from signtally.operators.windows import (
    SlidingWindow,
    unpivot_window_counts,
    filter_timestamped,
    wide_window_counts,
)
from signtally.schemas import MESSAGE_KEY, MESSAGES_SCHEMA, PARTITION_KEY
from signtally.session import persisted
from signtally.settings import PREVIEW_ROWS, WINDOW_SECONDS
from signtally.sources.tables import Batch, Table, merge_by_sum
from signtally.streaming.runner import (
    LARGE_STATE_SETTINGS,
    Schedule,
    run_stateful,
    run_stream,
)

_COUNTS_SCHEMA = f"window_start timestamp_ntz, {per_app.schema('n')}"
_LATENESS_MEASURES = ("n_on_time", "n_late")
_SECONDS_BEFORE_EPOCH = (datetime(1970, 1, 1) - datetime.min).total_seconds()


def maintain_revised_windows(
    signups: DataFrame,
    folder: str,
    sliding: SlidingWindow = SlidingWindow(),
    schedule: Schedule | None = None,
) -> DataFrame:
    """Maintain a table of window counts that accepts arbitrarily late messages.

    Each batch is aggregated per pane, and those counts are added only to the affected windows. The
    table is the job's only state: it grows with the time span, and executors need not hold it.
    """
    table = Table(
        signups.sparkSession,
        f"{folder}/windows",
        _COUNTS_SCHEMA,
        merge_by_sum("window_start"),
    )

    def update_counts(batch_df: DataFrame, batch: Batch) -> None:
        table.write(wide_window_counts(batch_df, sliding), batch)

    run_stream(signups.select("app_name", "msg_time"), update_counts, folder, schedule)
    return unpivot_window_counts(table.read(), sliding)


def publish_closed_windows(
    signups: DataFrame,
    folder: str,
    sliding: SlidingWindow = SlidingWindow(),
    watermark_delay_seconds: int = WINDOW_SECONDS,
    schedule: Schedule | None = None,
) -> DataFrame:
    """Append each window once the latest event time is ``watermark_delay_seconds`` past its end.

    The window's state is then evicted, and messages that lag by more than the delay are dropped.
    """
    # Watermarks need zoned timestamps and start at 1970, so shift times forward by whole slides.
    shift_seconds = math.ceil(_SECONDS_BEFORE_EPOCH / sliding.slide) * sliding.slide
    shifted_time = F.timestamp_seconds(
        epoch_seconds(floor_time(F.col("msg_time"), 1)) + shift_seconds
    )
    window_start = from_epoch_seconds(F.unix_seconds("window.start") - shift_seconds)
    closed_windows = (
        filter_timestamped(signups)
        .select("app_name", shifted_time.alias("clock"))
        .withWatermark("clock", f"{watermark_delay_seconds} seconds")
        .groupBy(F.window("clock", f"{sliding.pane_seconds} seconds"))
        .agg(*per_app.counts("n"))
        .groupBy(sliding.window("window"))
        .agg(*per_app.sum_aggregates("n"))
        .withColumn("window_start", window_start)
    )
    table = Table(signups.sparkSession, f"{folder}/windows", _COUNTS_SCHEMA)
    run_stateful(
        closed_windows, table, folder, schedule, "append", LARGE_STATE_SETTINGS
    )
    return unpivot_window_counts(table.read(), sliding)


class OnTimeWindows:
    """Count on-time and late registrations separately per window, and store the late ones.

    A message is late if one at a lower offset in its partition is more than
    ``allowed_lateness_seconds`` newer. Unlike a watermark, this is independent of batch boundaries
    and other partitions, as long as each partition arrives in offset order. If a higher offset was
    seen in an earlier batch, lateness cannot be computed and the message is treated as late.
    """

    def __init__(
        self,
        messages: DataFrame,
        folder: str,
        sliding: SlidingWindow = SlidingWindow(),
        allowed_lateness_seconds: int = WINDOW_SECONDS,
    ):
        spark = messages.sparkSession
        self._messages = messages
        self._folder = folder
        self._sliding = sliding
        self._allowed_seconds = allowed_lateness_seconds
        self.late = Table(
            spark, f"{folder}/late", f"{MESSAGES_SCHEMA}, app_name string"
        )
        self._windows = Table(
            spark,
            f"{folder}/windows",
            f"window_start timestamp_ntz, {per_app.schema(*_LATENESS_MEASURES)}",
            merge_by_sum("window_start"),
        )
        # One synthetic message per partition, with the maximum offset and timestamp seen so far.
        self._clocks = Table(
            spark,
            f"{folder}/clocks",
            "topic string, partition_id bigint, msg_offset bigint, msg_time timestamp_ntz",
            self._furthest,
        )

    def run(self, schedule: Schedule | None = None) -> None:
        """Consume the stream and keep ``windows`` and ``late`` up to date."""
        run_stream(self._messages, self._add, self._folder, schedule)

    def windows(self) -> DataFrame:
        """Return ``n_on_time`` and ``n_late`` per window and app."""
        return per_app.unpivot_apps(self._windows.read(), *_LATENESS_MEASURES)

    def _add(self, messages: DataFrame, batch: Batch) -> None:
        if self._clocks.holds(batch):
            return
        # Drop payloads before caching and sorting; they are joined back for late messages only.
        tagged = tag_apps(filter_timestamped(messages)).select(
            *MESSAGE_KEY, "msg_time", "app_name"
        )
        with persisted(tagged), persisted(self._summarize(tagged)) as summary:
            late_keys = summary.filter(F.col("late").isNotNull()).select("late.*")
            joined_messages = join_lookup(messages, late_keys, MESSAGE_KEY)
            self.late.write(
                joined_messages.filter(F.col("app_name").isNotNull()), batch
            )
            counts = self._sliding.roll_up(
                summary, [], *per_app.sum_aggregates(*_LATENESS_MEASURES)
            )
            self._windows.write(counts, batch)
            self._clocks.write(self._furthest(tagged), batch)

    def _summarize(self, tagged: DataFrame) -> DataFrame:
        """Count on-time registrations per pane; each late one gets a row with its key in ``late``."""
        high_water_marks = self._clocks.read()
        max_offsets = high_water_marks.select(
            *PARTITION_KEY, F.col("msg_offset").alias("reached")
        )
        with_max_offsets = join_lookup(
            tagged, max_offsets, PARTITION_KEY, spread_by="msg_offset"
        )
        is_out_of_order = F.coalesce(
            F.col("msg_offset") <= F.col("reached"), F.lit(False)
        )
        is_late = is_out_of_order | (
            F.col("lateness") > seconds_interval(self._allowed_seconds)
        )
        return (
            with_lateness(
                with_max_offsets.unionByName(high_water_marks, allowMissingColumns=True)
            )
            .filter(F.col("app_name").isNotNull())
            .withColumn("late", F.when(is_late, F.struct(*MESSAGE_KEY, "app_name")))
            .groupBy(self._sliding.pane(), "late")
            .agg(
                *per_app.counts("n_on_time", ~is_late),
                *per_app.counts("n_late", is_late),
            )
        )

    @staticmethod
    def _furthest(messages: DataFrame) -> DataFrame:
        return messages.groupBy(*PARTITION_KEY).agg(
            F.max("msg_offset").alias("msg_offset"), F.max("msg_time").alias("msg_time")
        )


def maintain_processing_time_windows(
    signups: DataFrame,
    folder: str,
    sliding: SlidingWindow = SlidingWindow(),
    schedule: Schedule | None = None,
) -> DataFrame:
    """Count registrations by processing time, so that no message can be late.

    While the job runs, the window that just ended is printed at every slide, even if no data has
    arrived. Processing time is the batch timestamp, which is preserved when a batch is replayed.
    """
    table = Table(
        signups.sparkSession,
        f"{folder}/windows",
        _COUNTS_SCHEMA,
        merge_by_sum("window_start"),
    )

    def update_counts(batch_df: DataFrame, batch: Batch) -> None:
        table.write(wide_window_counts(batch_df, sliding), batch)

    def get_last_closed_window_start() -> int:
        return int(time.time() - sliding.length) // sliding.slide * sliding.slide

    last_shown_start = get_last_closed_window_start()

    def show_closed_window() -> None:
        nonlocal last_shown_start
        if (window_start := get_last_closed_window_start()) > last_shown_start:
            last_shown_start = window_start
            window = table.read().filter(
                F.col("window_start") == from_epoch_seconds(F.lit(window_start))
            )
            unpivot_window_counts(window, sliding).show(PREVIEW_ROWS)

    timestamped = signups.select(
        "app_name", to_utc_ntz(F.current_timestamp()).alias("msg_time")
    )
    run_stream(
        timestamped, update_counts, folder, schedule, while_running=show_closed_window
    )
    return unpivot_window_counts(table.read(), sliding)
