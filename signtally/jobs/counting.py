"""Streaming job that consumes registrations, maintains per-app counts, and commits offsets."""

from __future__ import annotations

import logging
import threading
import time
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signtally.functions.times import to_utc_ntz
from signtally.jobs.count_store import Counts, CountStore
from signtally.operators.offsets import filter_consumed
from signtally.operators.registrations import tag_apps
from signtally.operators.windows import SlidingWindow
from signtally.schemas import MESSAGE_KEY, PARTITION_KEY, POSITIONS_SCHEMA
from signtally.session import persisted
from signtally.settings import GROUP, PREVIEW_ROWS, TOPIC
from signtally.sources.brokers import MessageSource
from signtally.sources.files import FileStore
from signtally.sources.ledger import Ledger
from signtally.sources.tables import Batch, Table, conform_to_schema
from signtally.streaming.intake import RateLimit, run_rate_limited
from signtally.streaming.runner import Schedule, get_uncommitted_batch, run_stream

log = logging.getLogger(__name__)

_REPORT_SCHEMA = (
    "section string, app_name string, window_start timestamp_ntz, "
    "topic string, partition_id bigint, n bigint"
)


class _StartState(NamedTuple):
    """The run number, starting offsets and checkpoint folder of a stream."""

    number: int
    positions: DataFrame
    folder: str


@dataclass
class CountingJob:
    """Counts the registrations in ``topics`` as consumer group ``group``.

    On startup, the job loads the group's offsets from the offset store (``ledger``); partitions
    without one are read from the earliest offset. Each batch updates the stored counts, prints up
    to ``preview_rows`` rows of each result, and only then commits its offsets. In follow mode, the
    job also prints while idle.

    ``folder`` holds the stream checkpoint and the counts. A job restarted on the same folder
    resumes where the previous one stopped or failed, without double counting. The exception is an
    external offset rewind, after which replayed messages are counted again. If the folder is
    lost, ``rebuild`` restores the counts using the committed offsets.

    ``intake=None`` disables rate limiting, and ``sliding=None`` keeps totals without windows.
    Windows use event time, or the batch's processing time if ``by_arrival`` is set.
    """

    source: MessageSource
    ledger: Ledger
    folder: str
    group: str = GROUP
    topics: Sequence[str] = (TOPIC,)
    intake: RateLimit | None = RateLimit()
    sliding: SlidingWindow | None = SlidingWindow()
    by_arrival: bool = False
    preview_rows: int = PREVIEW_ROWS

    def __post_init__(self) -> None:
        if isinstance(self.topics, str) or not self.topics:
            raise ValueError("topics must be a list of at least one name")
        self._printing = threading.Lock()
        self._printed_at = time.monotonic()

    @property
    def counts(self) -> Counts:
        """A snapshot of the currently stored counts."""
        return self._store.read()

    def run(self, schedule: Schedule | None = None) -> None:
        """Consume until the schedule ends. Errors writing counts or offsets are propagated."""
        schedule = schedule or Schedule()
        start = self._resume()
        messages = self.source.stream(
            self.topics, start.positions, self.intake and self.intake.cap
        )
        tagged = tag_apps(messages).select(*MESSAGE_KEY, "msg_time", "app_name")
        on_batch = partial(self._count, start)
        on_idle = partial(self._print_if_idle, schedule)
        if self._own_intake:
            run_rate_limited(
                tagged, on_batch, start.folder, self._own_intake, schedule, on_idle
            )
        else:
            run_stream(tagged, on_batch, start.folder, schedule, while_running=on_idle)

    def rebuild(self) -> None:
        """If the count store is empty, recount the messages below the committed offsets.

        Original processing times are not recoverable, so ``by_arrival`` windows start empty.
        """
        if self._store.is_empty():
            consumed = tag_apps(
                filter_consumed(self.source.read(self.topics), self._resume().positions)
            )
            # Committed offsets are already at or past these; null them out to prevent a rewind.
            without_offsets = consumed.withColumn(
                "msg_offset", F.lit(None).cast("bigint")
            )
            self._store.add(
                self._on_clock(
                    without_offsets, arrival=F.lit(None).cast("timestamp_ntz")
                )
            )

    def report(self) -> DataFrame:
        """Return all outputs as one DataFrame with sections ``window``, ``total`` and ``offset``.

        In the ``offset`` section, ``n`` is the committed offset of each consumed partition.
        """
        counts = self.counts
        offsets = self.ledger.positions(self.group, self.topics)
        consumed = offsets.join(
            counts.tallies.dropna(subset="until_offset"), PARTITION_KEY, "semi"
        )
        sections = {
            "window": counts.windows(),
            "total": counts.totals().withColumnRenamed("total", "n"),
            "offset": consumed.withColumnRenamed("until_offset", "n"),
        }
        section_dfs = (
            df.withColumn("section", F.lit(name)) for name, df in sections.items()
        )
        return reduce(
            DataFrame.union,
            (conform_to_schema(df, _REPORT_SCHEMA) for df in section_dfs),
        )

    @cached_property
    def _store(self) -> CountStore:
        """The count store, validated because mixing topics or windows would corrupt its counts."""
        job_config = f"group {self.group!r} in {sorted(self.topics)}"
        if self.sliding:
            time_mode = "arrival" if self.by_arrival else "message time"
            job_config += (
                f", {self.sliding.length} s every {self.sliding.slide} s by {time_mode}"
            )
        stored_config = FileStore(self.source.spark, self.folder).first_note(
            "purpose", job_config
        )
        if stored_config != job_config:
            raise ValueError(
                f"{self.folder} holds the counts of {stored_config}; use a new folder"
            )
        return CountStore(self.source.spark, f"{self.folder}/counts", self.sliding)

    @property
    def _own_intake(self) -> RateLimit | None:
        """The rate limit the job must enforce, or None if unset or enforced by the source."""
        is_fixed = self.intake and not self.intake.adaptive
        return None if is_fixed and self.source.applies_cap else self.intake

    def _resume(self) -> _StartState:
        """Resume the last stream, or start a new one if the offsets or rate limit have changed."""
        store = self._store
        starts = Table(self.source.spark, f"{self.folder}/start", POSITIONS_SCHEMA)

        def get_latest_start() -> _StartState:
            start_no = starts.write_count() - 1
            folder = f"{self.folder}/restart-{start_no}" if start_no else self.folder
            return _StartState(start_no, starts.read(), folder)

        def get_or_store_rate_limit(start: _StartState) -> str:
            return FileStore(self.source.spark, start.folder).first_note(
                "pace", repr(self._own_intake)
            )

        if starts.write_count():
            last_start = get_latest_start()
            counts = store.read()
            self._store_lost_offsets(last_start, counts)
            if not self._ledger_is_at(last_start, counts.positions(last_start.number)):
                log.warning(
                    "the offsets of %s were changed from outside; obeying them",
                    self.group,
                )
            elif get_or_store_rate_limit(last_start) == repr(self._own_intake):
                return last_start
        starts.replace(self.ledger.positions(self.group, self.topics))
        get_or_store_rate_limit(start := get_latest_start())
        return start

    def _store_lost_offsets(self, start: _StartState, counts: Counts) -> None:
        """Recover a batch that wrote its counts but failed before committing its offsets."""
        was_interrupted = self._store.holds(
            get_uncommitted_batch(self.source.spark, start.folder)
        )
        if was_interrupted and self._ledger_is_at(
            start, counts.previous_positions(start.number)
        ):
            self.ledger.store(self.group, counts.positions(start.number))

    def _ledger_is_at(self, start: _StartState, end_offsets: DataFrame) -> bool:
        unchanged = start.positions.join(end_offsets, PARTITION_KEY, "anti")
        expected = unchanged.unionByName(end_offsets).withColumnRenamed(
            "until_offset", "expected"
        )
        joined = expected.join(
            self.ledger.positions(self.group, self.topics), PARTITION_KEY, "full"
        )
        return joined.filter("until_offset IS DISTINCT FROM expected").isEmpty()

    def _on_clock(self, tagged: DataFrame, arrival: Column) -> DataFrame:
        return tagged.withColumn("msg_time", arrival) if self.by_arrival else tagged

    def _count(self, start: _StartState, tagged: DataFrame, batch: Batch) -> None:
        with self._printing, self._store.listed_once():
            self._store.add(self._on_clock(tagged, _now()), batch, start.number)
            counts = self.counts
            with persisted(counts.tallies) if self.preview_rows else nullcontext():
                self._print(counts)
                self.ledger.store(self.group, counts.positions(start.number))

    def _print_if_idle(self, schedule: Schedule) -> None:
        if schedule.follow:
            with self._printing:
                if time.monotonic() - self._printed_at >= schedule.batch_seconds:
                    self._print(self.counts)

    def _print(self, counts: Counts) -> None:
        self._printed_at = time.monotonic()
        if self.preview_rows:
            if self.sliding:
                window = counts.newest_window(
                    self.sliding, _now() if self.by_arrival else None
                )
                window.show(self.preview_rows)
            counts.totals().show(self.preview_rows)


def _now() -> Column:
    return to_utc_ntz(F.current_timestamp())
