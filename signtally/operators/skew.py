"""Hot key detection and salted aggregation for skewed data."""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signtally.operators.lookup import join_lookup
from signtally.schemas import MESSAGE_KEY, PARTITION_KEY
from signtally.settings import NUM_SALTS

# Merge sketches in two stages so that no single task receives one from every input split.
_SKETCH_MERGERS = 64


def count_with_hot_key_flag(df: DataFrame, key: str, hot_share: float) -> DataFrame:
    """Return the exact count ``n`` per key, with ``is_hot`` for at least ``hot_share`` of all rows.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    counts = df.groupBy(key).agg(F.count("*").alias("n"))
    threshold = counts.select(F.sum("n") * F.lit(Decimal(str(hot_share)))).scalar()
    return counts.withColumn("is_hot", F.col("n") >= threshold)


def find_heavy_hitters(df: DataFrame, fields: Sequence[str], share: float) -> DataFrame:
    """Estimate the frequent values of each string field in a single pass and fixed memory.

    A frequent-items sketch bounds the error of ``n_estimate`` to ``share / 4`` of all rows. Every
    value with a frequency of at least ``share`` is therefore reported, and none below ``share / 2``.
    """
    if not 0.0001 <= share <= 1:
        raise ValueError("share must lie between 0.0001 and 1")
    max_items_tracked = F.lit(math.ceil(20 / share))
    top_k = F.lit(math.ceil(2 / share))

    def apply_to_fields(function_name: str, size: Column) -> list[Column]:
        return [
            F.call_function(function_name, F.col(name), size).alias(name)
            for name in fields
        ]

    return (
        df.withColumn("merger", F.spark_partition_id() % _SKETCH_MERGERS)
        .groupBy("merger")
        .agg(
            F.count("*").alias("n"),
            *apply_to_fields("approx_top_k_accumulate", max_items_tracked),
        )
        # Without a grouping key, a task with no sketch to combine would fail.
        .groupBy(F.lit(True))
        .agg(
            F.sum("n").alias("n"),
            *apply_to_fields("approx_top_k_combine", max_items_tracked),
        )
        .select("n", *apply_to_fields("approx_top_k_estimate", top_k))
        .unpivot("n", list(fields), "field_name", "estimates")
        .select(
            "field_name", "n", F.inline("estimates").alias("field_value", "n_estimate")
        )
        .filter(F.col("n_estimate") >= F.col("n") * (0.75 * share))
        .drop("n")
    )


def shard_counts(
    messages: DataFrame, key: str, salts: int | Column = NUM_SALTS
) -> DataFrame:
    """Return the ``count`` per key and ``salt``, the first phase of a salted aggregation.

    The salt is a hash of the ``MESSAGE_KEY`` columns, so it is deterministic across task retries.
    It is stored in a separate column, so keys can contain arbitrary text.
    """
    salt = F.pmod(F.xxhash64(*MESSAGE_KEY), F.lit(salts)).alias("salt")
    return messages.groupBy(key, salt).count()


def count_salted(
    messages: DataFrame, key: str, salts: int | Column = NUM_SALTS
) -> DataFrame:
    """Compute the count ``n`` per key in two phases: by key and salt, then by key."""
    return (
        shard_counts(messages, key, salts).groupBy(key).agg(F.sum("count").alias("n"))
    )


def count_salting_hot_keys(
    messages: DataFrame, key: str, hot_share: float, salts: int = NUM_SALTS
) -> DataFrame:
    """Count like ``count_salted``, but salt only the hot keys detected by a sketch."""
    hot_keys = find_heavy_hitters(messages, [key], hot_share).select(
        F.col("field_value").alias(key), F.lit(salts).alias("salts")
    )
    with_salts = join_lookup(messages, hot_keys, [key], spread_by="msg_offset")
    return count_salted(with_salts, key, F.coalesce("salts", F.lit(1)))


def partition_loads(messages: DataFrame) -> DataFrame:
    """Return each partition's size relative to the topic mean, and its most frequent message key."""
    key, n = F.col("msg_key"), F.col("count")
    key_counts = messages.groupBy(*PARTITION_KEY, key).count()
    partition_stats = key_counts.groupBy(*PARTITION_KEY).agg(
        F.sum(n).alias("n_messages"),
        F.min(F.when(key.isNotNull(), F.struct(-n, key, n))).alias("top"),
    )
    topic_mean = F.avg("n_messages").over(Window.partitionBy("topic"))
    return partition_stats.select(
        *PARTITION_KEY,
        "n_messages",
        (F.col("n_messages") / topic_mean).alias("load_ratio"),
        F.col("top.msg_key").alias("top_key"),
        F.zeroifnull("top.count").alias("top_key_n"),
    )
