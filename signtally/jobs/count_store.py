"""Atomic storage for window counts, totals and their corresponding offsets."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signtally.functions.times import floor_time, seconds_interval
from signtally.operators import per_app
from signtally.operators.windows import SlidingWindow, with_window_start
from signtally.schemas import PARTITION_KEY
from signtally.sources.tables import Batch, Table

_SCHEMA = (
    "start_no bigint, batch_no bigint, topic string, partition_id bigint, "
    f"window_start timestamp_ntz, {per_app.schema('n')}, n_messages bigint, until_offset bigint, "
    "newest_time timestamp_ntz, section string"
)
_KEY = ("section", "start_no", "batch_no", *PARTITION_KEY, "window_start")
_PARTITION_STATS_COLUMNS = ("start_no", "n_messages", "until_offset", "newest_time")


# Cached because every batch uses the same expressions, and building them takes many JVM calls.
@cache
def _message_aggregates() -> tuple[Column, ...]:
    return (
        *per_app.counts("n"),
        F.count("*").alias("n_messages"),
        (F.max("msg_offset") + 1).alias("until_offset"),
        F.max("msg_time").alias("newest_time"),
    )


@cache
def _merge_aggregates() -> tuple[Column, ...]:
    return (
        *per_app.sum_aggregates("n"),
        F.sum("n_messages").alias("n_messages"),
        F.max("until_offset").alias("until_offset"),
        F.max("newest_time").alias("newest_time"),
    )


@cache
def _section_columns() -> dict[str, Column]:
    has_topic = F.col("topic").isNotNull()
    sections = F.when(has_topic, F.lit(["tallies", "batches"])).otherwise(
        F.lit(["windows"])
    )
    partition_stats = {
        name: F.when(has_topic, F.col(name)) for name in _PARTITION_STATS_COLUMNS
    }
    return {**partition_stats, "section": F.explode(sections)}


def _aggregate_counts(rows: DataFrame, keys: Sequence[str] = _KEY) -> DataFrame:
    return rows.groupBy(*keys).agg(*_merge_aggregates())


class Counts:
    """A snapshot of a consumer's counts, with all views as of the same batch.

    ``start_no`` is a zero-based run number, incremented each time the consumer starts a new stream
    from the offset store.
    """

    def __init__(self, snapshot: DataFrame, n_batches: int):
        self._stored = snapshot
        self._n_batches = n_batches
        self.tallies = self._section("tallies")

    def windows(self) -> DataFrame:
        """Return the registration count (``n``) per ``window_start`` and app."""
        return per_app.unpivot_apps(self.wide_windows(), "n")

    def wide_windows(self) -> DataFrame:
        """Return one row per ``window_start``, with a count column per app."""
        return self._section("windows").select("window_start", *per_app.columns("n"))

    def newest_window(
        self, sliding: SlidingWindow, now: Column | None = None
    ) -> DataFrame:
        """Return counts for the first window ending after ``now`` (default: latest event time)."""
        latest = self.tallies.agg(F.max("newest_time").alias("time"))
        as_of = F.col("time") if now is None else now
        last_closed_start = floor_time(
            as_of - seconds_interval(sliding.length), sliding.slide
        )
        window_start = latest.select(
            last_closed_start + seconds_interval(sliding.slide)
        ).scalar()
        return self.windows().filter(F.col("window_start") == window_start)

    def totals(self, *group_cols: str) -> DataFrame:
        """Return the all-time ``total`` per app, optionally by ``topic`` and ``partition_id``."""
        wide_totals = self.tallies.groupBy(*group_cols).agg(
            *per_app.sum_aggregates("n")
        )
        return per_app.unpivot_apps(wide_totals, "n").withColumnRenamed("n", "total")

    def partition_counts(self, start_no: int = 0) -> DataFrame:
        """Return one run's counts per partition: ``n_pc`` etc., ``n_invalid``, ``n_messages``."""
        app_cols = per_app.columns("n")
        invalid_count = (F.col("n_messages") - sum(map(F.col, app_cols))).alias(
            "n_invalid"
        )
        run_stats = self.tallies.filter(F.col("start_no") == start_no)
        return run_stats.select(*PARTITION_KEY, *app_cols, invalid_count, "n_messages")

    def positions(self, start_no: int = 0) -> DataFrame:
        """Return one run's highest offset + 1 per partition, including invalid messages."""
        run_stats = self.tallies.filter(F.col("start_no") == start_no)
        return run_stats.select(*PARTITION_KEY, "until_offset").dropna()

    def previous_positions(self, start_no: int) -> DataFrame:
        """Return ``positions`` as they were before the latest batch."""
        is_earlier = (F.col("start_no") == start_no) & (
            F.col("batch_no") < self._n_batches
        )
        prior_stats = _aggregate_counts(
            self._section("batches").filter(is_earlier), PARTITION_KEY
        )
        return prior_stats.select(*PARTITION_KEY, "until_offset").dropna()

    def batches(self) -> DataFrame:
        """Return the message count and end offset per batch (numbered from 1) and partition."""
        batch_stats = self._section("batches")
        return batch_stats.select(
            "batch_no", *PARTITION_KEY, "n_messages", "until_offset"
        )

    def _section(self, name: str) -> DataFrame:
        return self._stored.filter(F.col("section") == name)


class CountStore:
    """Persistent store for a consumer's running counts.

    Each batch is read once and its increments are written atomically to three sections:
    ``windows``, ``tallies`` (per partition) and ``batches`` (per partition and batch). As a result,
    counts and offsets are always consistent, messages may arrive arbitrarily late, and no state
    is held in memory between batches.

    Pass ``sliding=None`` to disable window counts.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        sliding: SlidingWindow | None = SlidingWindow(),
    ):
        self._table = Table(
            spark, folder, _SCHEMA, _aggregate_counts, partition_by=["section"]
        )
        self._sliding = sliding

    def listed_once(self) -> AbstractContextManager[None]:
        """Return a context manager that caches the batch listing across reads and writes."""
        return self._table.listed_once()

    def is_empty(self) -> bool:
        """Return True if no batch has been written."""
        return not self._table.write_count()

    def holds(self, batch: Batch | None) -> bool:
        """Return True if ``batch``, the latest in its stream, has already been written."""
        return self._table.holds(batch)

    def add(
        self, tagged: DataFrame, batch: Batch | None = None, start_no: int = 0
    ) -> None:
        """Add counts for messages labelled by ``tag_apps``. Replaying a ``batch`` is a no-op."""
        batch_no = F.when(F.col("section") == "batches", self._table.write_count() + 1)
        summary = self._summarize(tagged).withColumn("start_no", F.lit(start_no))
        increments = summary.withColumns(_section_columns())
        self._table.write(increments.withColumn("batch_no", batch_no), batch)

    def read(self) -> Counts:
        """Return a snapshot of the current counts, unaffected by later batches."""
        return Counts(self._table.read(), self._table.write_count())

    def _summarize(self, tagged: DataFrame) -> DataFrame:
        """Aggregate to one row per partition, plus one row per window with a null topic."""
        aggregates = _message_aggregates()
        # Null out the timestamp of malformed messages so only registrations fall into windows.
        tagged = tagged.withColumn(
            "msg_time", F.when(F.isnotnull("app_name"), F.col("msg_time"))
        )
        if self._sliding is None:
            return tagged.groupBy(*PARTITION_KEY).agg(
                *aggregates, F.lit(None).alias("window_start")
            )
        panes = (
            tagged.select("*", self._sliding.pane())
            .groupingSets([PARTITION_KEY, ["pane"]], *PARTITION_KEY, "pane")
            .agg(*aggregates)
            .filter(F.isnotnull("topic") | F.isnotnull("pane"))
        )
        windows = _aggregate_counts(
            self._sliding.spread(panes), [*PARTITION_KEY, "start_second"]
        )
        return with_window_start(windows)
