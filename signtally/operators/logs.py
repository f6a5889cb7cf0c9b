"""Parse log files, check their quality and reconcile them with published messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signtally.functions import lines

_COPIES_PER_CHUNK = 10_000


def explode_upload_lines(uploads: DataFrame) -> DataFrame:
    """Deduplicate uploads and explode each file into numbered lines."""
    files = uploads.select("upload_id", "file_name", "file_text").distinct()
    numbered_lines = F.posexplode(lines.split_lines(F.col("file_text"))).alias(
        "line_no", "line_text"
    )
    exploded = files.select("upload_id", "file_name", numbered_lines)
    return exploded.withColumn("line_no", F.col("line_no").cast("bigint") + 1)


def summarise_line_quality(log: DataFrame) -> DataFrame:
    """Return each file's valid, empty, short and long line counts and maximum line size in bytes."""
    text = F.col("line_text")
    field_count = F.col("fields")
    with_field_count = log.withColumn("fields", lines.field_count(text))
    return with_field_count.groupBy("file_id").agg(
        F.count("*").alias("n_lines"),
        F.count_if(field_count == lines.FIELDS).alias("n_valid"),
        F.count_if(field_count == 0).alias("n_empty"),
        F.count_if(field_count.between(1, lines.FIELDS - 1)).alias("n_short"),
        F.count_if(field_count > lines.FIELDS).alias("n_long"),
        F.max(F.octet_length(text)).cast("bigint").alias("max_bytes"),
    )


def find_delivery_mismatches(log: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the lines whose occurrence counts differ between the log and the unkeyed messages.

    Both sides are unioned and aggregated once, so heavily repeated lines are partially aggregated
    before the shuffle and never joined.
    """
    unkeyed = messages.filter(
        F.col("msg_key").isNull() & F.col("msg_value").isNotNull()
    )
    occurrences = log.select("line_text", F.lit(True).alias("in_log")).union(
        unkeyed.select("msg_value", F.lit(False))
    )
    counts = occurrences.groupBy("line_text").agg(
        F.count_if("in_log").alias("n_logged"),
        F.count_if(~F.col("in_log")).alias("n_published"),
    )
    n_logged = F.col("n_logged")
    n_published = F.col("n_published")
    mismatch_type = (
        F.when(n_published < n_logged, "lost")
        .when(n_logged == 0, "unlogged")
        .otherwise("duplicated")
    )
    return counts.filter(n_logged != n_published).withColumn("finding", mismatch_type)


def find_missing_lines(log: DataFrame, messages: DataFrame) -> DataFrame:
    """Return one ``line_text`` row per log occurrence that is missing from the unkeyed messages.

    Lines with many missing copies are expanded in chunks across tasks to avoid skew.
    """
    lost = find_delivery_mismatches(log, messages).filter(F.col("finding") == "lost")
    n_missing = F.col("n_logged") - F.col("n_published")
    n_remaining = F.explode(
        F.sequence(n_missing, F.lit(1), F.lit(-_COPIES_PER_CHUNK))
    ).alias("left")
    chunks = lost.select("line_text", n_remaining).repartition("line_text", "left")
    copies = F.array_repeat(
        "line_text", F.least("left", F.lit(_COPIES_PER_CHUNK)).cast("int")
    )
    return chunks.select(F.explode(copies).alias("line_text"))
