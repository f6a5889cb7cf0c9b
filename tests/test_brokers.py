"""Tests for the file-based broker and the Kafka connector's options and row conversions."""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from signtally.schemas import POSITIONS_SCHEMA, RECORDS_SCHEMA
from signtally.settings import TOPIC
from signtally.sources.brokers import FolderBroker, ProducerSettings
from signtally.sources.kafka import (
    EARLIEST,
    KafkaBroker,
    to_kafka_rows,
    from_kafka_rows,
)
from signtally.sources.tables import Batch
from tests.support import make_df, collect_sorted

SERVERS = "broker.example.com:9092"


def make_unkeyed_records(count: int, value: str = "line"):
    return make_df([(TOPIC, value)] * count, "topic string, msg_value string")


def test_offsets_are_unique_and_increase_across_publishes(spark, tmp_path):
    broker = FolderBroker(spark, tmp_path, partitions=3)
    broker.publish(make_unkeyed_records(40, "early").repartition(4))
    broker.publish(make_unkeyed_records(0))
    FolderBroker(spark, tmp_path, partitions=3).publish(
        make_unkeyed_records(30, "late").coalesce(1)
    )

    rows = collect_sorted(
        broker.read().select("partition_id", "msg_offset", "msg_value")
    )

    assert len({row[:2] for row in rows}) == len(rows) == 70
    assert rows == sorted(rows, key=lambda row: (row[0], row[2]))
    assert Counter(row[0] for row in rows if row[2] == "late") == {0: 10, 1: 10, 2: 10}


def test_small_publishes_are_distributed_across_all_partitions(spark, tmp_path):
    for _ in range(4):
        FolderBroker(spark, tmp_path, partitions=4).publish(make_unkeyed_records(1))

    assert collect_sorted(
        FolderBroker(spark, tmp_path).read().select("partition_id")
    ) == [*zip(range(4))]


def test_records_are_routed_by_explicit_partition_or_key(spark, tmp_path):
    broker = FolderBroker(spark, tmp_path)
    rows = [(1, n, TOPIC, 7 if n == 0 else None, "same key", None) for n in range(20)]

    broker.publish(make_df(rows, RECORDS_SCHEMA))

    explicit_partition, *key_partitions = (
        row[1] for row in collect_sorted(broker.read().select("seq_no", "partition_id"))
    )
    assert (explicit_partition, len(set(key_partitions))) == (7, 1)


def test_publish_to_missing_partition_fails_atomically(spark, tmp_path):
    broker = FolderBroker(spark, tmp_path)
    rows = [(1, 0, TOPIC, 0, None, "fine"), (1, 1, TOPIC, 10, None, "astray")]

    with pytest.raises(PySparkException, match="no partition 10"):
        broker.publish(make_df(rows, RECORDS_SCHEMA))

    assert broker.read().count() == 0


def test_supports_max_kafka_topic_name_length(spark, tmp_path):
    broker = FolderBroker(spark, tmp_path)
    topic = "t" * 249

    broker.publish(make_unkeyed_records(1).withColumn("topic", F.lit(topic)))

    assert broker.read([topic]).count() == 1


def test_batch_publish_is_idempotent(spark, tmp_path):
    for _ in range(2):
        FolderBroker(spark, tmp_path).publish(
            make_unkeyed_records(3), batch=Batch("uploads", 0)
        )

    assert FolderBroker(spark, tmp_path).read([TOPIC]).count() == 3
    assert FolderBroker(spark, tmp_path).read([TOPIC.upper()]).count() == 0


def test_kafka_starts_at_committed_offsets_and_falls_back_to_earliest(spark):
    broker = KafkaBroker(spark, SERVERS, {"kafka.security.protocol": "SSL"})
    offsets = [
        ("a", 0, 2**40),
        ("a", 1, None),
        ("a", 9, 5),
        ("b", 0, 0),
        ("unsubscribed", 0, 5),
    ]
    partitions = [("a", 0), ("a", 1), ("a", 2), ("b", 0)]

    options = broker.stream_options(
        ["a", "b"], make_df(offsets, POSITIONS_SCHEMA), 300, partitions
    )

    assert json.loads(options.pop("startingOffsets")) == {
        "a": {"0": 2**40, "1": EARLIEST, "2": EARLIEST},
        "b": {"0": 0},
    }
    assert options == {
        "subscribe": "a,b",
        "maxOffsetsPerTrigger": "1200",
        "kafka.bootstrap.servers": SERVERS,
        "kafka.security.protocol": "SSL",
    }


@pytest.mark.parametrize("stored", [None, [], [(TOPIC, 0, None)]], ids=str)
def test_kafka_defaults_to_earliest_offsets_and_no_rate_limit(spark, stored):
    offsets_df = None if stored is None else make_df(stored, POSITIONS_SCHEMA)

    options = KafkaBroker(spark, SERVERS).stream_options([TOPIC], offsets_df, None)

    assert options["startingOffsets"] == "earliest"
    assert "maxOffsetsPerTrigger" not in options


def test_kafka_starting_offsets_support_many_partitions(spark):
    offsets_df = make_df(
        [(TOPIC, partition, 7 * partition) for partition in range(900)],
        POSITIONS_SCHEMA,
    )

    options = KafkaBroker(spark, SERVERS).stream_options([TOPIC], offsets_df, cap=300)

    assert json.loads(options["startingOffsets"]) == {
        TOPIC: {str(n): 7 * n for n in range(900)}
    }
    assert options["maxOffsetsPerTrigger"] == str(900 * 300)


def test_producer_settings_map_to_kafka_options(spark):
    assert KafkaBroker(spark, SERVERS).sender_options(ProducerSettings()) == {
        "kafka.acks": "1",
        "kafka.batch.size": "16384",
        "kafka.linger.ms": "10",
        "kafka.buffer.memory": "33554432",
        "kafka.bootstrap.servers": SERVERS,
    }


def test_records_round_trip_through_kafka_row_format():
    rows = [
        (None, None, TOPIC, None, None, "長\t1\r\n"),
        (2**35, 0, TOPIC, 3, "", None),
    ]
    kafka_columns = {
        "key": F.col("key").cast("binary"),
        "value": F.col("value").cast("binary"),
        "offset": F.lit(0),
        "timestamp": F.lit(datetime(2025, 3, 9, 2, 30, tzinfo=timezone.utc)),
    }

    received_df = from_kafka_rows(
        to_kafka_rows(make_df(rows, RECORDS_SCHEMA)).withColumns(kafka_columns)
    )

    assert (
        collect_sorted(received_df.select(make_df([], RECORDS_SCHEMA).columns)) == rows
    )
    assert collect_sorted(received_df.select("msg_time").distinct()) == [
        (datetime(2025, 3, 9, 2, 30),)
    ]
