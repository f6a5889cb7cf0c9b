"""Jobs that publish log files, uploads and queued records to a message broker."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signtally.operators.logs import find_missing_lines, explode_upload_lines
from signtally.schemas import RECORD_KEY
from signtally.settings import TOPIC
from signtally.sources.brokers import Broker, ProducerSettings
from signtally.sources.inputs import read_log
from signtally.sources.tables import Batch, Table
from signtally.streaming.runner import Schedule, run_stream


def _to_unkeyed_messages(log_lines: DataFrame, topic: str) -> DataFrame:
    return log_lines.select(
        F.lit(topic).alias("topic"), F.col("line_text").alias("msg_value")
    )


def publish_log_folder(
    log_folder: str,
    broker: Broker,
    topic: str = TOPIC,
    settings: ProducerSettings = ProducerSettings(),
) -> None:
    """Publish every line of the folder's text files, unchanged, as an unkeyed message.

    Malformed lines are published too; validation is left to consumers.
    """
    broker.publish(
        _to_unkeyed_messages(read_log(broker.spark, log_folder), topic), settings
    )


def republish_missing(
    log_lines: DataFrame,
    broker: Broker,
    topic: str = TOPIC,
    settings: ProducerSettings = ProducerSettings(),
    archived: DataFrame | None = None,
) -> None:
    """Publish each occurrence of a log line that is missing from the topic. Reruns are no-ops.

    ``archived`` holds messages from the topic that are stored elsewhere but count as delivered.
    """
    delivered = broker.read([topic])
    if archived is not None:
        delivered = delivered.unionByName(archived, allowMissingColumns=True)
    broker.publish(
        _to_unkeyed_messages(find_missing_lines(log_lines, delivered), topic), settings
    )


def publish_uploads(
    uploads: DataFrame,
    broker: Broker,
    folder: str,
    topic: str = TOPIC,
    settings: ProducerSettings = ProducerSettings(),
    schedule: Schedule | None = None,
) -> None:
    """Publish the lines from a stream of uploaded files, deduplicating uploads by ``upload_id``.

    Upload ids are recorded in ``folder`` after their lines are published, so duplicate uploads
    are detected even after a restart.
    """
    published = Table(broker.spark, f"{folder}/published", "upload_id bigint")

    def publish_batch(batch_uploads: DataFrame, batch: Batch) -> None:
        new_uploads = batch_uploads.join(published.read(), "upload_id", "anti")
        broker.publish(
            _to_unkeyed_messages(explode_upload_lines(new_uploads), topic),
            settings,
            batch,
        )
        published.write(new_uploads.select("upload_id").distinct(), batch)

    run_stream(uploads, publish_batch, folder, schedule)


def publish_records(
    records: DataFrame,
    broker: Broker,
    installments: int = 1,
    settings: ProducerSettings = ProducerSettings(acks="all"),
) -> None:
    """Deduplicate the queued records and publish those not yet in the broker.

    Each message includes ``sender_id`` and ``seq_no``, so delivered records can be identified from
    the topics alone, and a rerun completes an interrupted delivery. The broker assigns partitions.
    Records are sent in ``installments`` chunks; an interruption loses only the current one's work.
    """
    if installments < 1:
        raise ValueError("there must be at least one installment")
    queued = records.drop("partition_id").dropDuplicates(RECORD_KEY)
    undelivered = queued.join(broker.read().select(*RECORD_KEY), RECORD_KEY, "anti")
    hash_bucket = F.pmod(F.xxhash64(*RECORD_KEY), F.lit(installments))
    for bucket_id in range(installments):
        broker.publish(undelivered.filter(hash_bucket == bucket_id), settings)
