"""Per-partition rate limiting of micro-batches, for sources with no native support.

Spark's file source limits batches by whole files, which are not ordered by offset, so two streams
are chained. The first assigns incoming messages to numbered slices, once, and stages them with a
small marker file per slice. The second streams the markers with ``maxFilesPerTrigger`` and reads
the slices they reference. Spark itself handles triggers, offset logs and replay after a failure.
"""

from __future__ import annotations

import time
from collections import defaultdict
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signtally.operators.batches import with_batch_no
from signtally.settings import MAX_MESSAGES_PER_PARTITION
from signtally.sources.files import FileStore, write_parquet
from signtally.sources.inputs import NO_FILE_AGE_LIMIT_OPTIONS
from signtally.sources.tables import Batch
from signtally.streaming.runner import RunningStream, Schedule, Sink

ADAPTIVE_STEPS = 8

# Consecutive slices share a bucket (a ``shelf=`` directory) of up to this many messages per
# partition.
MESSAGES_PER_BUCKET = 1 << 15

_MARKER_WRITERS = 8


@dataclass(frozen=True)
class RateLimit:
    """Limits each batch to ``cap`` messages per partition.

    An ``adaptive`` limit starts at half the cap. It halves the batch size, down to an eighth of the
    cap, if a batch exceeds the batch interval, and doubles it if one takes under half the interval.
    """

    cap: int = MAX_MESSAGES_PER_PARTITION
    adaptive: bool = False

    def __post_init__(self) -> None:
        if self.cap < 1:
            raise ValueError("the cap must be at least 1")

    @property
    def slice_size(self) -> int:
        """The step by which a batch can grow or shrink, in messages per partition."""
        return max(1, self.cap // ADAPTIVE_STEPS) if self.adaptive else self.cap

    @property
    def max_slices(self) -> int:
        """The maximum number of slices that fit within the cap."""
        return self.cap // self.slice_size

    def next_limit(self, limit: int, num_slices: int, utilization: float) -> int:
        """The slices per batch after ``taken`` of them needed ``load`` times the batch interval."""
        if utilization > 1:
            return max(1, num_slices // 2)
        return (
            min(max(limit, 2 * num_slices), self.max_slices)
            if utilization < 0.5
            else limit
        )


def run_rate_limited(
    messages: DataFrame,
    sink: Sink,
    folder: str,
    rate_limit: RateLimit,
    schedule: Schedule,
    on_poll: Callable[[], None],
) -> None:
    """Write a stream to ``sink`` in batches of each partition's next messages, up to the cap.

    Spark fixes a stream's limit at startup, so adaptive rate limiting restarts the marker stream to
    change it. A batch that Spark has already planned keeps its size.
    """
    backlog = _Backlog(messages, f"{folder}/backlog", rate_limit.slice_size)
    limit, target_limit = 0, max(1, rate_limit.max_slices // 2)

    def process_batch(markers_df: DataFrame, batch: Batch) -> None:
        nonlocal target_limit
        start_time = time.monotonic()
        slice_ids = [
            row.value for row in markers_df.coalesce(1).take(rate_limit.max_slices)
        ]
        sink(backlog.read(slice_ids), batch)
        utilization = (time.monotonic() - start_time) / schedule.batch_seconds
        target_limit = rate_limit.next_limit(limit, len(slice_ids), utilization)
        backlog.discard_before(min(slice_ids))

    def limit_changed() -> bool:
        return target_limit != limit

    def poll() -> None:
        staging_stream.raise_failure()
        on_poll()

    with closing(
        RunningStream(messages, backlog.add, f"{folder}/intake", schedule)
    ) as staging_stream:
        if not schedule.follow:
            staging_stream.wait()
        while limit_changed() and not schedule.stop.is_set():
            limit = target_limit
            RunningStream(
                backlog.markers(limit), process_batch, folder, schedule, limit_changed
            ).wait(poll)


class _Backlog:
    """Stages incoming messages in one numbered ``arrival-`` directory per input batch.

    A slice ID consists of that directory, the slice number and the bucket. An output batch reads
    only the buckets containing its slices, so its cost does not grow with the backlog.
    """

    def __init__(self, messages: DataFrame, folder: str, slice_size: int):
        self._spark = messages.sparkSession
        self._schema = f"{messages.schema.toNullable().toDDL()}, batch_no bigint"
        self._files = FileStore(self._spark, folder)
        self._slice_size = slice_size
        self._per_shelf = max(1, MESSAGES_PER_BUCKET // slice_size)
        self._stamp = 0

    def add(self, batch_df: DataFrame, batch: Batch) -> None:
        batch_dir = f"arrival-{batch.number:010d}"
        if self._files.exists(batch_dir):
            return
        with self._files.staged(batch_dir) as path:
            sliced_df = with_batch_no(batch_df, self._slice_size)
            bucketed_df = sliced_df.selectExpr(
                "*", f"(batch_no - 1) DIV {self._per_shelf} AS shelf"
            )
            # Rebalance to write one file per small bucket and split large ones across many tasks.
            sorted_df = bucketed_df.hint("rebalance", "shelf").sortWithinPartitions(
                "batch_no"
            )
            write_parquet(sorted_df, f"{path}/messages", ["shelf"])
            buckets = FileStore(self._spark, path).names("messages")
            if last_bucket := max(
                buckets, key=lambda name: int(name.split("=")[1]), default=None
            ):
                num_slices = (
                    self._numbered(path, {last_bucket})
                    .agg(F.max("batch_no"))
                    .first()[0]
                )
                self._mark(
                    FileStore(self._spark, f"{path}/markers"), batch_dir, num_slices
                )

    def markers(self, max_files: int) -> DataFrame:
        reader = self._spark.readStream.options(
            maxFilesPerTrigger=max_files, **NO_FILE_AGE_LIMIT_OPTIONS
        )
        return reader.text(self._files.path("arrival-*/markers"))

    def read(self, slice_ids: list[str]) -> DataFrame:
        slices_by_dir = defaultdict(list)
        buckets_by_dir = defaultdict(set)
        for batch_dir, slice_number, *bucket in map(str.split, slice_ids):
            slices_by_dir[batch_dir].append(int(slice_number))
            # Batches staged by an earlier version have no buckets, so read the whole directory.
            buckets_by_dir[batch_dir].update(bucket or [""])
        dfs = (
            self._numbered(
                self._files.path(batch_dir), buckets_by_dir[batch_dir]
            ).filter(f"batch_no IN ({', '.join(map(str, slice_numbers))})")
            for batch_dir, slice_numbers in slices_by_dir.items()
        )
        return reduce(DataFrame.union, dfs).drop("batch_no")

    def discard_before(self, slice_id: str) -> None:
        """Delete earlier input batches staged by this run; Spark has already committed them."""
        for batch_dir in self._files.names():
            if batch_dir < slice_id.split()[0]:
                self._files.discard(batch_dir)

    def _mark(self, marker_store: FileStore, batch_dir: str, num_slices: int) -> None:
        # The file source orders files by modification time, so each marker needs a unique one.
        base_mtime_ms = max(self._stamp, time.time_ns() // 1_000_000)
        self._stamp = base_mtime_ms + num_slices

        def write_marker(slice_number: int) -> None:
            slice_id = f"{batch_dir} {slice_number} shelf={(slice_number - 1) // self._per_shelf}"
            marker_store.write_text(
                f"{slice_number}.txt", slice_id, base_mtime_ms + slice_number
            )

        with ThreadPoolExecutor(_MARKER_WRITERS) as pool:
            list(pool.map(write_marker, range(1, num_slices + 1)))

    def _numbered(self, path: str, buckets: set[str]) -> DataFrame:
        bucket_paths = (f"{path}/messages/{bucket}" for bucket in buckets)
        return self._spark.read.schema(self._schema).parquet(*bucket_paths)
