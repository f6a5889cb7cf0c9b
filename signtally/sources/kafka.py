"""A broker backed by Spark's Kafka connector (the ``spark-sql-kafka-0-10`` package)."""

from __future__ import annotations

import json
import logging
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from contextlib import closing

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signtally.functions.times import to_utc_ntz
from signtally.schemas import PARTITION_KEY, RECORD_KEY, RECORDS_SCHEMA
from signtally.sources.brokers import Broker, ProducerSettings
from signtally.sources.tables import Batch, conform_to_schema

log = logging.getLogger(__name__)

# A (topic, partition ID) pair.
Partition = tuple[str, int]

# The connector's sentinel value for a partition's earliest available offset.
EARLIEST = -2

# Matches all topics except Kafka's internal ones, whose names start with two underscores.
_USER_TOPICS = "(?!__).*"


def from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka rows to messages, parsing ``sender_id`` and ``seq_no`` from any headers."""

    def parse_header(name: str) -> Column:
        header = F.get(F.filter("headers", lambda header: header["key"] == name), 0)
        return header["value"].cast("string").try_cast("bigint").alias(name)

    return kafka_df.select(
        "topic",
        F.col("partition").cast("bigint").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        to_utc_ntz(F.col("timestamp")).alias("msg_time"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        *(parse_header(name) for name in RECORD_KEY if "headers" in kafka_df.columns),
    )


def to_kafka_rows(records_df: DataFrame) -> DataFrame:
    """Convert records to the Kafka sink schema, with ``sender_id`` and ``seq_no`` as headers."""

    def build_header(name: str) -> Column:
        value = F.col(name).cast("string").cast("binary")
        return F.struct(F.lit(name).alias("key"), value.alias("value"))

    headers = F.array(*map(build_header, RECORD_KEY))
    return conform_to_schema(records_df, RECORDS_SCHEMA).select(
        "topic",
        F.col("partition_id").cast("int").alias("partition"),
        F.col("msg_key").alias("key"),
        F.col("msg_value").alias("value"),
        F.filter(headers, lambda header: header["value"].isNotNull()).alias("headers"),
    )


class KafkaBroker(Broker):
    """Reads from and publishes to a Kafka cluster.

    ``options``, such as authentication settings, are passed to the connector unchanged.

    Delivery is at-least-once, since a retried task resends its records. A stream's rate limit is
    a total across all partitions, which the connector distributes in proportion to their lag.
    """

    applies_cap = True

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self._options = {"kafka.bootstrap.servers": servers, **(options or {})}

    def read(self, topics: Sequence[str] | None = None) -> DataFrame:
        reader = self.spark.read.format("kafka").options(
            **self._options, includeHeaders="true"
        )
        if topics is None:
            reader = reader.option("subscribePattern", _USER_TOPICS)
        else:
            reader = reader.option("subscribe", ",".join(topics))
        return from_kafka_rows(reader.load())

    def stream(
        self,
        topics: Sequence[str],
        offsets_df: DataFrame | None = None,
        cap: int | None = None,
    ) -> DataFrame:
        options = self.stream_options(topics, offsets_df, cap, self.partitions(topics))
        return from_kafka_rows(self.spark.readStream.format("kafka").load(**options))

    def publish(
        self,
        records_df: DataFrame,
        settings: ProducerSettings = ProducerSettings(),
        batch: Batch | None = None,
    ) -> None:
        writer = to_kafka_rows(records_df).write.format("kafka").mode("append")
        writer.save(**self.sender_options(settings))

    def partitions(self, topics: Sequence[str]) -> list[Partition]:
        """List the topics' current partitions using the connector's Kafka admin client."""
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for key, value in self._options.items():
            if key.startswith("kafka."):
                properties.setProperty(key.removeprefix("kafka."), value)
        with closing(
            jvm.org.apache.kafka.clients.admin.AdminClient.create(properties)
        ) as admin:
            descriptions = admin.describeTopics(list(topics)).allTopicNames().get()
            partition_counts = {
                topic: descriptions[topic].partitions().size() for topic in topics
            }
        return [(topic, i) for topic in topics for i in range(partition_counts[topic])]

    def stream_options(
        self,
        topics: Sequence[str],
        offsets_df: DataFrame | None,
        cap: int | None,
        partitions: Collection[Partition] | None = None,
    ) -> dict[str, str]:
        """Build the connector options for a consumer. Spark never commits offsets to Kafka.

        The connector requires starting offsets for exactly the existing ``partitions``, which
        default to those in ``offsets_df``.
        """
        stored_offsets = (
            {} if offsets_df is None else _offsets_by_partition(offsets_df, topics)
        )
        partitions = stored_offsets if partitions is None else partitions
        if unknown := sorted(set(stored_offsets) - set(partitions)):
            log.warning(
                "ignoring the stored offsets of partitions that Kafka lacks: %s",
                unknown,
            )
        offsets: dict[str, dict[int, int]] = defaultdict(dict)
        for topic, partition_id in partitions:
            offsets[topic][partition_id] = stored_offsets.get(
                (topic, partition_id), EARLIEST
            )
        all_earliest = all(
            stored_offsets.get(key, EARLIEST) == EARLIEST for key in partitions
        )
        starting_offsets = "earliest" if all_earliest else json.dumps(offsets)
        options = {"subscribe": ",".join(topics), "startingOffsets": starting_offsets}
        if cap is not None:
            options["maxOffsetsPerTrigger"] = str(
                cap * max(len(partitions), len(topics))
            )
        return {**options, **self._options}

    def sender_options(self, settings: ProducerSettings) -> dict[str, str]:
        """Build the connector options for a producer."""
        return {
            "kafka.acks": str(settings.acks),
            "kafka.batch.size": str(settings.batch_bytes),
            "kafka.linger.ms": str(settings.linger_ms),
            "kafka.buffer.memory": str(settings.buffer_bytes),
            **self._options,
        }


def _offsets_by_partition(
    offsets_df: DataFrame, topics: Sequence[str]
) -> dict[Partition, int]:
    """Collect a group's offsets by partition, mapping null or negative ones to ``EARLIEST``."""
    offset_col = F.when(F.col("until_offset") >= 0, F.col("until_offset")).otherwise(
        EARLIEST
    )
    df = offsets_df.filter(F.col("topic").isin(*topics)).select(
        *PARTITION_KEY, offset_col
    )
    return {
        (topic, partition_id): offset
        for topic, partition_id, offset in df.toLocalIterator()
    }
