"""Shared column expressions for document rows, and filtering by keep/drop decisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_KEY = "struct<doc_id: bigint, text_hash: bigint>"


def doc_id() -> Column:
    """Return the document id cast to ``bigint``."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def clean_text(column: str = "text") -> Column:
    """Return a text column as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit(""))).alias(column)


def row_key() -> Column:
    """Return a composite ``key`` column that identifies documents despite null or duplicate ids.

    Only rows with the same id and text share a key. The key is never null.
    """
    # Use the exact declared type so that joins on the key need no cast and preserve partitioning.
    return F.struct("doc_id", F.xxhash64("text")).cast(ROW_KEY).alias("key")


def filter_kept_rows(docs_df: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Return one full row of ``docs_df`` for each row marked ``kept`` in ``decisions_df``."""
    deduplicated_df = docs_df.select(
        row_key(), F.struct("*").alias("row")
    ).dropDuplicates(["key"])
    # A semi join would be pushed below the aggregation, shuffling the texts twice.
    return deduplicated_df.join(
        decisions_df.filter("kept").select("key"), "key"
    ).select("row.*")
