"""Event-time sliding window aggregations.

Spark's ``window`` explodes every row into each of its windows before aggregating. This module
pre-aggregates rows into panes (time slices that never cross a window boundary) and explodes only
the panes, so the expansion scales with the time span rather than the message volume.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signtally.functions.times import (
    epoch_seconds,
    floor_time,
    from_epoch_seconds,
    seconds_interval,
)
from signtally.operators import per_app
from signtally.operators.registrations import filter_with_user
from signtally.settings import BATCH_SECONDS, SLIDE_SECONDS, WINDOW_SECONDS

# 2 ** 13 HLL registers give a standard error of 1.2 percent; low cardinalities are almost exact.
USER_SKETCH_BITS = 13


@dataclass(frozen=True)
class SlidingWindow:
    """Epoch-aligned, end-exclusive windows of ``length`` seconds, starting every ``slide`` seconds.

    Both must be multiples of the batch interval so a streaming job can emit every window on time.
    """

    length: int = WINDOW_SECONDS
    slide: int = SLIDE_SECONDS
    batch_interval: int = BATCH_SECONDS

    def __post_init__(self) -> None:
        if self.batch_interval <= 0:
            raise ValueError("the batch interval must be positive")
        for name, value in (("length", self.length), ("slide", self.slide)):
            if value <= 0 or value % self.batch_interval:
                raise ValueError(
                    f"the window {name} of {value} s is no positive multiple "
                    f"of the batch interval of {self.batch_interval} s"
                )

    @property
    def pane_seconds(self) -> int:
        """The pane duration in seconds."""
        return math.gcd(self.length, self.slide)

    def pane(self) -> Column:
        """Return the ``pane`` column, the start of the pane containing ``msg_time``."""
        return floor_time(F.col("msg_time"), self.pane_seconds).alias("pane")

    def window(self, time_col: str) -> Column:
        """Return the equivalent native Spark window expression, which supports watermarks."""
        return F.window(time_col, f"{self.length} seconds", f"{self.slide} seconds")

    def end(self) -> Column:
        """Return the ``window_end`` column, derived from ``window_start``."""
        return (F.col("window_start") + seconds_interval(self.length)).alias(
            "window_end"
        )

    def spread(self, panes: DataFrame) -> DataFrame:
        """Explode each row into the windows containing its ``pane``, keyed by ``start_second``.

        A row with a null pane is kept once, with a null start.
        """
        pane_start = F.col("_second")
        window_start = F.col("start_second")
        latest_start = pane_start - F.pmod(pane_start, F.lit(self.slide))
        earliest_start = (
            latest_start - (math.ceil(self.length / self.slide) - 1) * self.slide
        )
        window_starts = F.sequence(earliest_start, latest_start, F.lit(self.slide))
        return (
            panes.withColumn("_second", epoch_seconds(F.col("pane")))
            .withColumn("start_second", F.explode_outer(window_starts))
            .filter(window_start.isNull() | (pane_start < window_start + self.length))
            .drop("pane", "_second")
        )

    def roll_up(
        self, panes: DataFrame, keys: Sequence[str], *aggregates: Column
    ) -> DataFrame:
        """Aggregate panes to one row per ``window_start`` and key."""
        return with_window_start(
            self.spread(panes).groupBy("start_second", *keys).agg(*aggregates)
        )


def with_window_start(windows: DataFrame) -> DataFrame:
    """Replace ``start_second`` with a leading ``window_start`` timestamp column."""
    start = from_epoch_seconds(F.col("start_second")).alias("window_start")
    return windows.select(start, "*").drop("start_second")


def filter_timestamped(messages: DataFrame) -> DataFrame:
    """Drop messages with a null timestamp, which cannot be assigned to a window."""
    return messages.filter(F.col("msg_time").isNotNull())


def _pane_counts(signups: DataFrame, sliding: SlidingWindow) -> DataFrame:
    return filter_timestamped(signups).groupBy(sliding.pane()).agg(*per_app.counts("n"))


def wide_window_counts(signups: DataFrame, sliding: SlidingWindow) -> DataFrame:
    """Return one row per ``window_start``, with a count column per app."""
    return sliding.roll_up(
        _pane_counts(signups, sliding), [], *per_app.sum_aggregates("n")
    )


def unpivot_window_counts(wide_counts: DataFrame, sliding: SlidingWindow) -> DataFrame:
    """Unpivot per-app count columns into rows of window start, end, ``app_name`` and ``n``."""
    return per_app.unpivot_apps(
        wide_counts.select("window_start", sliding.end(), *per_app.columns("n")), "n"
    )


def window_counts(
    signups: DataFrame, sliding: SlidingWindow = SlidingWindow()
) -> DataFrame:
    """Count registrations (``n``) per window and app, omitting zero counts."""
    return unpivot_window_counts(wide_window_counts(signups, sliding), sliding)


def daily_peaks(counts: DataFrame) -> DataFrame:
    """Return the highest-count window per app and start date, breaking ties by earliest start."""
    date = F.col("window_start").cast("date").alias("window_date")
    return counts.groupBy(date, "app_name").agg(
        F.min_by("window_start", F.struct(-F.col("n"), "window_start")).alias(
            "window_start"
        ),
        F.max("n").alias("n"),
    )


def detect_surges(
    signups: DataFrame,
    min_count: int,
    factor: float,
    sliding: SlidingWindow = SlidingWindow(),
) -> DataFrame:
    """Find windows reaching both ``min_count`` and ``factor`` times the count one length earlier."""
    if sliding.length % sliding.slide:
        raise ValueError(
            "no window follows another unless the length is a multiple of the slide"
        )
    # Emit each pane twice: as the current count, and shifted by one window length as the baseline.
    shift = F.col("lengths_later")
    shifted_cols = {"pane": F.col("pane") + seconds_interval(sliding.length) * shift}
    for current, previous in zip(per_app.columns("n"), per_app.columns("previous_n")):
        shifted_cols[current] = F.col(current) * (1 - shift)
        shifted_cols[previous] = F.col(current) * shift
    panes = _pane_counts(signups, sliding).withColumn(
        "lengths_later", F.explode(F.lit([0, 1]))
    )
    wide_counts = sliding.roll_up(
        panes.withColumns(shifted_cols), [], *per_app.sum_aggregates("n", "previous_n")
    )
    threshold = F.greatest(F.lit(max(min_count, 1)), F.col("previous_n") * factor)
    return per_app.unpivot_apps(wide_counts, "n", "previous_n").filter(
        F.col("n") >= threshold
    )


def estimate_window_users(
    signups: DataFrame, sliding: SlidingWindow = SlidingWindow()
) -> DataFrame:
    """Count messages and estimate distinct users per window and app, using per-pane HLL sketches."""
    panes = (
        filter_with_user(filter_timestamped(signups))
        .groupBy(sliding.pane(), "app_name")
        .agg(
            F.count("*").alias("n"),
            F.hll_sketch_agg("user_id", USER_SKETCH_BITS).alias("users"),
        )
    )
    return sliding.roll_up(
        panes,
        ["app_name"],
        F.sum("n").alias("n_messages"),
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("n_users"),
    )
