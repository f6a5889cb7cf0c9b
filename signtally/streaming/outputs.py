"""Streaming jobs that write registrations to one table, multiple tables or an external system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signtally.operators.registrations import msg_date, registrations, tag_apps
from signtally.schemas import (
    MESSAGE_KEY,
    MESSAGES_SCHEMA,
    PARTITION_KEY,
    POSITIONS_SCHEMA,
)
from signtally.session import persisted
from signtally.sources.files import FileStore
from signtally.sources.published import PublishedTable
from signtally.sources.tables import Batch, Table, merge_by_sum
from signtally.sources.writers import Writer, write_partitions
from signtally.streaming.runner import Schedule, run_stream

_LANDED_SCHEMA = (
    "topic string, partition_id bigint, msg_offset bigint, msg_time timestamp_ntz, "
    "app_id string, app_name string, msg_date date"
)


def registration_table(spark: SparkSession, folder: str) -> PublishedTable:
    """Return the table of labelled registrations in ``folder``, partitioned by ``msg_date``."""
    return PublishedTable(spark, folder, "registrations", _LANDED_SCHEMA, ["msg_date"])


def to_registration_rows(messages: DataFrame) -> DataFrame:
    """Parse messages into rows matching the schema of ``registration_table``."""
    signups = registrations(messages)
    return signups.select(*MESSAGE_KEY, "msg_time", "app_id", "app_name", msg_date())


def land_registrations(
    messages: DataFrame, folder: str, schedule: Schedule | None = None
) -> PublishedTable:
    """Parse a stream into the registration table so downstream jobs need not parse it again."""
    table = registration_table(messages.sparkSession, folder)
    run_stream(to_registration_rows(messages), table.write, folder, schedule)
    return table


def deliver_registrations(
    messages: DataFrame,
    writer: Writer,
    folder: str,
    connections: int | None = None,
    schedule: Schedule | None = None,
) -> None:
    """Send a stream's registrations to ``writer`` unchanged.

    Each batch is hash-partitioned by topic, partition and offset into ``connections`` partitions,
    so a replayed batch has the same partitions regardless of its input splits. For the same reason,
    the partition count is fixed on the job's first run. It defaults to the shuffle partition count.
    """
    spark = messages.sparkSession
    requested_partitions = str(
        connections or spark.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = int(
        FileStore(spark, folder).first_note("connections", requested_partitions)
    )
    if connections not in (None, num_partitions):
        raise ValueError(
            f"{folder} was begun with {num_partitions} connections; use a new folder"
        )

    def send_batch(batch_df: DataFrame, batch: Batch) -> None:
        write_partitions(
            batch_df.repartition(num_partitions, *MESSAGE_KEY), writer, str(batch)
        )

    run_stream(
        registrations(messages).select(*MESSAGE_KEY, "msg_value"),
        send_batch,
        folder,
        schedule,
    )


class FanOut:
    """Write three tables from one read of a stream: registrations by app, counts and offsets.

    Offsets are written last, so they are never ahead of the other two tables. Each batch is cached
    during the writes, so the stream should limit its batch size.
    """

    def __init__(self, messages: DataFrame, folder: str):
        spark = messages.sparkSession
        self._messages = messages
        self._folder = folder
        self.registrations = Table(
            spark,
            f"{folder}/registrations",
            f"{MESSAGES_SCHEMA}, app_name string",
            None,
            ["app_name"],
        )
        self.counts = Table(
            spark,
            f"{folder}/counts",
            "topic string, partition_id bigint, app_name string, n_counted bigint",
            merge_by_sum(*PARTITION_KEY, "app_name"),
        )
        self.offsets = Table(
            spark, f"{folder}/offsets", POSITIONS_SCHEMA, self._furthest
        )

    def run(self, schedule: Schedule | None = None) -> None:
        """Consume the stream and write to the output tables."""
        run_stream(tag_apps(self._messages), self._write, self._folder, schedule)

    def audit(self) -> DataFrame:
        """Join the outputs per partition and app for reconciliation; the two counts must match."""
        join_keys = [*PARTITION_KEY, "app_name"]
        written_counts = (
            self.registrations.read()
            .groupBy(*join_keys)
            .agg(F.count("*").alias("n_written"))
        )
        joined_counts = written_counts.join(self.counts.read(), join_keys, "full")
        return joined_counts.join(self.offsets.read(), PARTITION_KEY, "left")

    def _write(self, tagged: DataFrame, batch: Batch) -> None:
        is_valid = F.col("app_name").isNotNull()
        batch_stats = tagged.groupBy(*PARTITION_KEY, "app_name").agg(
            F.count("*").alias("n_counted"),
            (F.max("msg_offset") + 1).alias("until_offset"),
        )
        with persisted(tagged), persisted(batch_stats):
            self.registrations.write(tagged.filter(is_valid), batch)
            self.counts.write(batch_stats.filter(is_valid), batch)
            self.offsets.write(self._furthest(batch_stats), batch)

    @staticmethod
    def _furthest(positions: DataFrame) -> DataFrame:
        return positions.groupBy(*PARTITION_KEY).agg(
            F.max("until_offset").alias("until_offset")
        )
