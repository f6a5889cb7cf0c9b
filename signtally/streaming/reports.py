"""Periodic reports that continue while the topic is idle, so that outages are visible."""

from __future__ import annotations

import threading
import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signtally.functions.times import epoch_seconds, floor_time, from_epoch_seconds
from signtally.operators import per_app
from signtally.operators.ordered import Aggregate, add_prefix_aggregates
from signtally.operators.registrations import tag_apps
from signtally.operators.windows import SlidingWindow
from signtally.settings import PREVIEW_ROWS
from signtally.sources.tables import Batch, Table, merge_by_sum
from signtally.streaming.runner import Schedule, run_stream

_TOTALS = per_app.columns("total")
_MINUTES = per_app.columns("minute")
_ARRIVALS_SCHEMA = f"tick bigint, {per_app.schema('n')}"
_REPORTS_SCHEMA = f"tick bigint, {per_app.schema('total', 'minute')}"
_BLOCK_BITS = 12


class ClockReports:
    """At every tick of the batch interval the totals per app, and at every slide the last window.

    Ticks are numbered from the epoch, and a report covers what was received strictly before it.
    Reports begin with the first message, valid or not, and each is appended to a table once.
    ``folder`` is the job's checkpoint folder: a restart fills in the ticks that it missed.

    The clock is the real one, and reports are also printed. If ``received_at`` names a column, its
    times are replayed without waiting instead; they must not go back from one batch to the next,
    or the message counts from the first report that is still open.
    """

    def __init__(
        self,
        messages: DataFrame,
        folder: str,
        received_at: str | None = None,
        sliding: SlidingWindow = SlidingWindow(),
    ):
        self._spark = messages.sparkSession
        self._messages = messages
        self._folder = folder
        self._received_at = received_at
        self._tick_seconds = sliding.batch_interval
        self._window_ticks = sliding.length // sliding.batch_interval
        self._slide_ticks = sliding.slide // sliding.batch_interval
        self._arrivals = Table(
            self._spark, f"{folder}/arrivals", _ARRIVALS_SCHEMA, merge_by_sum("tick")
        )
        self._reports = Table(self._spark, f"{folder}/reports", _REPORTS_SCHEMA)
        self._last = self._newest_report()
        # A report must wait for any in-flight batch received before the report time.
        self._turn = threading.Lock()

    def run(self, schedule: Schedule | None = None) -> None:
        """Consume the stream and emit reports until the schedule ends."""
        tagged = tag_apps(self._messages)
        run_stream(
            tagged,
            self._receive,
            self._folder,
            schedule,
            while_running=self._follow_clock,
        )

    def drain(self) -> None:
        """Advance the replay clock through the first report with an empty window."""
        if (latest_tick := self._tick_of_arrivals(F.max)) is not None:
            final_slide = (
                latest_tick - 1 + self._window_ticks
            ) // self._slide_ticks + 1
            self._report_through(final_slide * self._slide_ticks)

    def read(self) -> DataFrame:
        """Return all reports: ``report_time``, ``total_<app>`` and nullable ``minute_<app>``."""
        return self._timed(self._reports.read())

    def _receive(self, tagged: DataFrame, batch: Batch) -> None:
        with self._turn:
            if self._received_at:
                received_seconds = epoch_seconds(
                    floor_time(F.col(self._received_at), self._tick_seconds)
                )
                received_tick = (received_seconds / self._tick_seconds).cast("bigint")
            else:
                received_tick = F.lit(self._current_tick())
            tick = F.greatest(received_tick, F.lit(self._last.get("tick"))) + 1
            counts = (
                tagged.withColumn("tick", tick)
                .groupBy("tick")
                .agg(*per_app.counts("n"))
            )
            self._arrivals.write(counts, batch)
            if (
                self._received_at
                and (latest_tick := self._tick_of_arrivals(F.max)) is not None
            ):
                self._report_through(latest_tick - 1)

    def _follow_clock(self) -> None:
        if not self._received_at:
            with self._turn:
                if self._report_through(self._current_tick()):
                    latest_reports = next(self._reports.newest_first()).orderBy(
                        F.desc("tick")
                    )
                    self._timed(latest_reports).show(PREVIEW_ROWS)

    def _report_through(self, last_tick: int) -> bool:
        """Append the missing reports through ``last_tick``; return False if there are none."""
        first_tick = (
            self._last["tick"] + 1 if self._last else self._tick_of_arrivals(F.min)
        )
        if first_tick is None or first_tick > last_tick:
            return False
        tick = F.col("tick")
        sums = {f"{name}_before": (F.sum, F.col(name)) for name in _TOTALS + _MINUTES}
        prefix_sums = add_prefix_aggregates(
            self._changes(first_tick, last_tick), [], tick, _BLOCK_BITS, **sums
        )

        def running_sum(name: str) -> Column:
            return F.zeroifnull(f"{name}_before") + F.zeroifnull(name)

        totals = {name: running_sum(name) + self._last.get(name, 0) for name in _TOTALS}
        window_counts = {
            name: F.when(tick % self._slide_ticks == 0, running_sum(name))
            for name in _MINUTES
        }
        self._reports.write(prefix_sums.withColumns(totals | window_counts))
        self._last = self._newest_report()
        return True

    def _changes(self, first_tick: int, last_tick: int) -> DataFrame:
        """Return per-tick deltas for the totals and window counts, starting from an empty window."""
        tick = F.col("tick")
        counts = [F.col(name) for name in per_app.columns("n")]
        recent_arrivals = self._arrivals.read().filter(
            tick > first_tick - self._window_ticks
        )
        increments = recent_arrivals.select(
            F.greatest(tick, F.lit(first_tick)).alias("tick"),
            *(
                F.when(tick >= first_tick, n).alias(name)
                for n, name in zip(counts, _TOTALS)
            ),
            *(n.alias(name) for n, name in zip(counts, _MINUTES)),
        )
        decrements = recent_arrivals.select(
            (tick + self._window_ticks).alias("tick"),
            *((-n).alias(name) for n, name in zip(counts, _MINUTES)),
        )
        all_ticks = self._spark.range(first_tick, last_tick + 1).toDF("tick")
        deltas = increments.unionByName(decrements, True).unionByName(all_ticks, True)
        return (
            deltas.filter(tick <= last_tick)
            .groupBy("tick")
            .agg(*per_app.sum_aggregates("total", "minute"))
        )

    def _current_tick(self) -> int:
        return int(time.time()) // self._tick_seconds

    def _tick_of_arrivals(self, agg_func: Aggregate) -> int | None:
        if not self._arrivals.write_count():
            return None
        return self._arrivals.read().agg(agg_func("tick")).first()[0]

    def _newest_report(self) -> dict[str, int]:
        latest_reports = next(self._reports.newest_first(), None)
        return (
            {}
            if latest_reports is None
            else latest_reports.orderBy(F.desc("tick")).first().asDict()
        )

    def _timed(self, reports: DataFrame) -> DataFrame:
        report_time = from_epoch_seconds(F.col("tick") * self._tick_seconds).alias(
            "report_time"
        )
        return reports.select(report_time, *_TOTALS, *_MINUTES)
