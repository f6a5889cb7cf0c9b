"""Topic traffic diagnostics: offset gaps, out-of-order messages, bursts and inactivity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signtally.functions import bits
from signtally.functions.times import (
    epoch_seconds,
    floor_time,
    interval_to_micros,
    seconds_interval,
)
from signtally.operators.ordered import (
    WORD_BLOCK_BITS,
    add_prefix_aggregates,
    pack_positions,
    unpack_positions,
)
from signtally.operators.windows import SlidingWindow, filter_timestamped
from signtally.schemas import MESSAGE_KEY, PARTITION_KEY
from signtally.settings import BATCH_SECONDS, MAX_MESSAGES_PER_PARTITION, WINDOW_SECONDS


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the ranges of missing offsets between each partition's first and last message."""
    bitmap = F.col("bits")
    base_offset = bits.word_start(F.col("word"))
    words = add_prefix_aggregates(
        pack_positions(messages, PARTITION_KEY, "msg_offset"),
        PARTITION_KEY,
        F.col("word"),
        WORD_BLOCK_BITS,
        last_before=(F.max, base_offset + bits.highest_set_bit(bitmap)),
    )
    lower_bits = bits.bits_below(bitmap, F.col("gap_until"))
    previous = F.when(
        lower_bits != 0, base_offset + bits.highest_set_bit(lower_bits)
    ).otherwise(F.col("last_before"))
    return (
        unpack_positions(words, bits.run_starts(bitmap), "gap_until")
        .select(*PARTITION_KEY, (previous + 1).alias("gap_from"), "gap_until")
        .withColumn("n_missing", F.col("gap_until") - F.col("gap_from"))
        .filter(F.col("n_missing") > 0)
    )


def with_lateness(messages: DataFrame) -> DataFrame:
    """Return timestamped messages with ``lateness``, their lag behind the running max event time.

    The maximum covers only lower offsets in the same partition, so an idle or delayed partition is
    not reported as late.
    """
    event_time = F.col("msg_time")
    with_max_time = add_prefix_aggregates(
        filter_timestamped(messages),
        PARTITION_KEY,
        F.col("msg_offset"),
        _newest=(F.max, event_time),
    )
    return with_max_time.withColumn(
        "lateness", F.greatest("_newest", event_time) - event_time
    ).drop("_newest")


def lateness_summary(
    messages: DataFrame, sliding: SlidingWindow = SlidingWindow()
) -> DataFrame:
    """Count late messages per partition: in total, by more than a slide and by more than a window."""
    lateness = F.col("lateness")
    lateness_df = with_lateness(messages.select(*MESSAGE_KEY, "msg_time"))
    return lateness_df.groupBy(*PARTITION_KEY).agg(
        F.count("*").alias("n_timed"),
        F.count_if(lateness > seconds_interval(0)).alias("n_out_of_order"),
        F.count_if(lateness > seconds_interval(sliding.slide)).alias("n_over_slide"),
        F.count_if(lateness > seconds_interval(sliding.length)).alias("n_over_window"),
        interval_to_micros(F.max(lateness)).alias("max_late_micros"),
    )


def cap_overruns(
    messages: DataFrame,
    cap: int = MAX_MESSAGES_PER_PARTITION,
    batch_seconds: int = BATCH_SECONDS,
) -> DataFrame:
    """Per partition, the busiest batch interval, and how often and how far the cap was passed."""
    n = F.col("count")
    interval = floor_time(F.col("msg_time"), batch_seconds).alias("start")
    interval_counts = (
        filter_timestamped(messages).groupBy(*PARTITION_KEY, interval).count()
    )
    return interval_counts.groupBy(*PARTITION_KEY).agg(
        F.min_by("start", F.struct(-n, "start")).alias("peak_start"),
        F.max(n).alias("peak_n"),
        F.count_if(n > cap).alias("intervals_over"),
        F.sum(F.greatest(n - cap, F.lit(0))).alias("excess"),
    )


def find_inactivity_gaps(
    signups: DataFrame, threshold_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Find gaps longer than ``threshold_seconds`` between an app's consecutive registrations.

    Such a gap cannot fit inside a time bucket of that length, so only each bucket's first and last
    timestamps are shuffled and compared.
    """
    bucket = floor_time(F.col("msg_time"), threshold_seconds).alias("bucket")
    spans = (
        filter_timestamped(signups)
        .groupBy("app_name", bucket)
        .agg(
            F.struct(F.min("msg_time").alias("first"), F.max("msg_time").alias("last"))
        )
        .toDF("app_name", "bucket", "span")
    )
    with_previous = add_prefix_aggregates(
        spans,
        ["app_name"],
        epoch_seconds(F.col("bucket")),
        previous=(F.max, F.col("span")),
    )
    start = F.col("previous.last")
    end = F.col("span.first")
    return with_previous.filter(
        end - start > seconds_interval(threshold_seconds)
    ).select(
        "app_name",
        start.alias("quiet_from"),
        end.alias("quiet_until"),
        interval_to_micros(end - start).alias("quiet_micros"),
    )
