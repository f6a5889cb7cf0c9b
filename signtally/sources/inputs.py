"""Readers for the Parquet input tables and log directories, using their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from signtally.schemas import INPUT_TABLES
from signtally.settings import TOPIC

# Split a large backlog into micro-batches of this size, so a failure reprocesses only one batch.
BYTES_PER_BATCH = 64 << 30

# By default, Spark skips files more than a week older than the latest file it has seen.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table, which is a Parquet file or a directory of Parquet files."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_topic(spark: SparkSession, data_dir: str, topic: str = TOPIC) -> DataFrame:
    """Read the stored messages for a topic."""
    return read_table(spark, data_dir, "topic_messages").filter(F.col("topic") == topic)


def read_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """Recursively read a directory's UTF-8 text files into a ``line_text`` column."""
    return (
        spark.read.option("recursiveFileLookup", True).text(log_dir).toDF("line_text")
    )


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    max_bytes: int | None = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files at or below ``path``, processing each file once.

    Partition discovery is disabled, so all columns must be in the files. With ``max_bytes=None``,
    a micro-batch includes all pending files.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    return reader.options(**NO_FILE_AGE_LIMIT_OPTIONS).parquet(path)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    max_bytes: int | None = BYTES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a stream."""
    return stream_files(
        spark, table_path(data_dir, table_name), INPUT_TABLES[table_name], max_bytes
    )


def stream_topic(
    spark: SparkSession,
    data_dir: str,
    topic: str = TOPIC,
    max_bytes: int | None = BYTES_PER_BATCH,
) -> DataFrame:
    """Read the stored messages for a topic as a stream."""
    return stream_table(spark, data_dir, "topic_messages", max_bytes).filter(
        F.col("topic") == topic
    )
