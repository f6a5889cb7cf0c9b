"""Start, schedule and stop streaming queries."""

from __future__ import annotations

import json
import threading
from collections.abc import Callable, Mapping
from concurrent.futures import Future
from contextlib import closing
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from signtally.session import scoped_settings
from signtally.settings import APPS, BATCH_SECONDS
from signtally.sources.files import FileStore
from signtally.sources.tables import Batch, Table

Sink = Callable[[DataFrame, Batch], object]

# Keep growing state off-heap, and checkpoint only each batch's changes.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# There is a state store per shuffle partition, and each writes files in every batch, even if empty.
PER_APP_STATE_SETTINGS = {"spark.sql.shuffle.partitions": str(len(APPS))}

# On a mounted filesystem, Spark's default checkpoint manager spawns several processes per rename.
_CHECKPOINT_MANAGER_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    )
}

_POLL_SECONDS = 0.1
_STOP_WAIT_MILLIS = 600_000

# A query copies the session config at startup, so starts are serialized across threads.
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Schedule:
    """Trigger configuration for a streaming job.

    By default, the job processes all available data and exits. With ``follow``, it triggers a batch
    every ``batch_seconds`` indefinitely. Setting ``stop`` ends either mode after the current batch.
    """

    follow: bool = False
    batch_seconds: float = BATCH_SECONDS
    stop: threading.Event = field(default_factory=threading.Event)

    def __post_init__(self) -> None:
        if self.batch_seconds <= 0:
            raise ValueError("the batch interval must be positive")

    def trigger(self) -> dict[str, object]:
        """Return the keyword arguments for ``DataStreamWriter.trigger``."""
        if self.follow:
            return {
                "processingTime": f"{round(self.batch_seconds * 1000)} milliseconds"
            }
        return {"availableNow": True}


class RunningStream:
    """A started streaming query that writes to ``sink``.

    Progress and state are stored in ``folder``/checkpoint. A batch replayed after a failure reaches
    the sink with the same ``Batch``. ``settings`` apply to this query only. Once the schedule is
    stopped or ``stop_condition`` returns true, no further batches reach the sink.
    """

    def __init__(
        self,
        stream_df: DataFrame,
        sink: Sink,
        folder: str,
        schedule: Schedule,
        stop_condition: Callable[[], bool] = lambda: False,
        mode: str = "append",
        settings: Mapping[str, str] | None = None,
    ):
        self._sink = sink
        self._is_ending = lambda: schedule.stop.is_set() or stop_condition()
        self._stream_id: Future[str] = Future()
        self._is_held = threading.Event()
        writer = (
            stream_df.writeStream.outputMode(mode)
            .foreachBatch(self._feed)
            .option("checkpointLocation", f"{folder}/checkpoint")
            .trigger(**schedule.trigger())
        )
        checkpoint_settings = (
            _CHECKPOINT_MANAGER_SETTINGS
            if FileStore(stream_df.sparkSession, folder).is_mounted
            else {}
        )
        with _START_LOCK, scoped_settings(
            stream_df.sparkSession, {**checkpoint_settings, **(settings or {})}
        ):
            self._query = writer.start()
        self._stream_id.set_result(str(self._query.id))

    def wait(self, while_running: Callable[[], None] = lambda: None) -> None:
        """Block until the query terminates, propagating any error from a batch."""
        with closing(self):
            while not self._query.awaitTermination(_POLL_SECONDS):
                if not self._is_ending():
                    while_running()
                elif (
                    self._is_held.is_set() or not self._query.status["isTriggerActive"]
                ):
                    return

    def raise_failure(self) -> None:
        """Raise the exception that terminated the query, if any."""
        if failure := self._query.exception():
            raise failure

    def close(self) -> None:
        """Stop the query immediately; an in-flight batch is replayed on restart."""
        self._query.stop()

    def _feed(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._is_ending():
            # Returning would commit the batch. Spark treats an interrupted sleep as a clean stop.
            self._is_held.set()
            batch_df.sparkSession._jvm.java.lang.Thread.sleep(_STOP_WAIT_MILLIS)
            raise TimeoutError("the stream was not stopped")
        self._sink(batch_df, Batch(self._stream_id.result(), batch_id))


def run_stream(
    stream_df: DataFrame,
    sink: Sink,
    folder: str,
    schedule: Schedule | None = None,
    mode: str = "append",
    settings: Mapping[str, str] | None = None,
    while_running: Callable[[], None] = lambda: None,
) -> None:
    """Write a stream to ``sink`` until its schedule ends; see ``RunningStream``."""
    stream = RunningStream(
        stream_df, sink, folder, schedule or Schedule(), mode=mode, settings=settings
    )
    stream.wait(while_running)


def run_stateful(
    stream_df: DataFrame,
    table: Table,
    folder: str,
    schedule: Schedule | None,
    mode: str,
    settings: Mapping[str, str],
) -> None:
    """Run a query with checkpointed state and write each batch's output to ``table``."""
    write_batch = table.replace if mode == "complete" else table.write

    def write_or_skip(batch_df: DataFrame, batch: Batch) -> None:
        if table.holds(batch):
            # Spark saves state while computing the rows, so even a replayed batch must be evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, batch)

    run_stream(stream_df, write_or_skip, folder, schedule, mode, settings)


def get_uncommitted_batch(spark: SparkSession, folder: str) -> Batch | None:
    """Return the batch that the query in ``folder`` started but did not commit, if any."""
    checkpoint = FileStore(spark, f"{folder}/checkpoint")
    latest_batch_id = max(
        map(int, filter(str.isdigit, checkpoint.names("offsets"))), default=None
    )
    if latest_batch_id is None or checkpoint.exists(f"commits/{latest_batch_id}"):
        return None
    return Batch(json.loads(checkpoint.read_text("metadata"))["id"], latest_batch_id)
