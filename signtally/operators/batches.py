"""Split a backlog into the rate-limited micro-batches that the counting job would consume.

Each batch takes the next ``cap`` messages of every partition, including malformed ones, so batch
boundaries depend only on offsets and the full history can be computed at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signtally.functions import lines
from signtally.operators import per_app
from signtally.operators.lookup import join_lookup
from signtally.operators.ordered import add_prefix_aggregates, rank_positions
from signtally.operators.registrations import tag_apps
from signtally.operators.windows import SlidingWindow
from signtally.schemas import PARTITION_KEY
from signtally.settings import APPS, MAX_MESSAGES_PER_PARTITION, PREVIEW_ROWS


def _batch_no(cap: int) -> Column:
    if cap < 1:
        raise ValueError("the cap must be at least 1")
    return F.expr(f"ordinal DIV {cap:d} + 1")


def assign_batches(
    messages: DataFrame,
    cap: int = MAX_MESSAGES_PER_PARTITION,
    label_cols: Sequence[str] = (),
) -> DataFrame:
    """Return each message's key, ``label_cols``, ``ordinal`` in its partition and ``batch_no``."""
    ranked = rank_positions(messages, PARTITION_KEY, "msg_offset", label_cols)
    return ranked.withColumn("batch_no", _batch_no(cap))


def with_batch_no(
    messages: DataFrame, cap: int = MAX_MESSAGES_PER_PARTITION
) -> DataFrame:
    """Add ``batch_no`` to the full message rows. Only the offsets are sorted."""
    # A block spans at most ``cap`` offsets, so at most one batch starts in it.
    offset = F.col("msg_offset")
    block = F.shiftright(offset, cap.bit_length() - 1).alias("block")
    batch_start = F.when(F.col("ordinal") % cap == 0, offset)
    by_block = assign_batches(messages, cap).groupBy(*PARTITION_KEY, block)
    index = by_block.agg(
        F.max("batch_no").alias("batch_no"), F.max(batch_start).alias("begins")
    )
    joined = join_lookup(messages.select("*", block), index, [*PARTITION_KEY, "block"])
    in_previous_batch = F.when(offset < F.col("begins"), 1).otherwise(0)
    return joined.select(
        *messages.columns, (F.col("batch_no") - in_previous_batch).alias("batch_no")
    )


def offset_ranges(
    messages: DataFrame, cap: int = MAX_MESSAGES_PER_PARTITION
) -> DataFrame:
    """Return the offset range per batch and partition; each starts where the previous one ended."""
    # The last message of a full batch is duplicated into the next batch to mark its start offset.
    is_batch_end = (F.col("ordinal") % cap == cap - 1).cast("int")
    offset = F.col("msg_offset")
    batch_shift = F.col("ahead")
    return (
        assign_batches(messages, cap)
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), is_batch_end)))
        .groupBy((F.col("batch_no") + batch_shift).alias("batch_no"), *PARTITION_KEY)
        .agg(
            F.min(offset + batch_shift).alias("from_offset"),
            (F.max(offset) + 1).alias("until_offset"),
            F.count_if(batch_shift == 0).alias("n_messages"),
        )
        .filter(F.col("n_messages") > 0)
    )


def code_counts(
    messages: DataFrame, cap: int = MAX_MESSAGES_PER_PARTITION
) -> DataFrame:
    """Count registrations (``n``) per batch and raw app code."""
    value = F.col("msg_value")
    parsed = messages.withColumn(
        "app_id", F.when(lines.is_registration(value), lines.app_id(value))
    )
    valid = assign_batches(parsed, cap, ["app_id"]).filter(F.col("app_id").isNotNull())
    return valid.groupBy("batch_no", "app_id").agg(F.count("*").alias("n"))


def top_codes(counts: DataFrame, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return each batch's most frequent codes, ranked by ``place``; ``has_more`` flags truncation."""
    batch_window = Window.partitionBy("batch_no")
    rank = F.row_number().over(batch_window.orderBy(F.desc("n"), "app_id"))
    return (
        counts.withColumn("place", rank)
        .filter(F.col("place") <= limit + 1)
        .withColumn("has_more", F.count("*").over(batch_window) > limit)
        .filter(F.col("place") <= limit)
        .select("batch_no", F.col("place").cast("bigint"), "app_id", "n", "has_more")
    )


def _app_counts(messages: DataFrame, cap: int) -> DataFrame:
    batched = assign_batches(tag_apps(messages), cap, ["app_name"])
    return batched.groupBy("batch_no").agg(*per_app.counts("n"))


def running_totals(
    messages: DataFrame, cap: int = MAX_MESSAGES_PER_PARTITION
) -> DataFrame:
    """Return each app's new registrations and running total per batch since it first appeared."""
    # Every batch has a column for every app, so unpivoting yields a count of 0 for absent apps.
    wide = _app_counts(messages, cap).toDF("batch_no", *APPS)
    counts = wide.unpivot("batch_no", APPS, "app_name", "n")
    prefix_sums = add_prefix_aggregates(
        counts, ["app_name"], F.col("batch_no"), total=(F.sum, F.col("n"))
    )
    return prefix_sums.withColumn("total", F.zeroifnull("total") + F.col("n")).filter(
        F.col("total") > 0
    )


def arrival_windows(
    messages: DataFrame,
    cap: int = MAX_MESSAGES_PER_PARTITION,
    sliding: SlidingWindow = SlidingWindow(),
) -> DataFrame:
    """Compute sliding-window counts per app by batch (processing) time instead of event time.

    Emission ``m`` occurs ``m`` slides after the start and covers the batches in the preceding
    window length. Emissions continue after the last batch until the window is empty.
    """
    slide_batches = sliding.slide // sliding.batch_interval
    window_batches = sliding.length // sliding.batch_interval
    first_emission = F.expr(f"(batch_no + {slide_batches - 1}) DIV {slide_batches}")
    last_emission = F.expr(f"(batch_no + {window_batches - 1}) DIV {slide_batches}")
    windowed_counts = _app_counts(messages, cap).filter(first_emission <= last_emission)
    emissions = windowed_counts.withColumn(
        "emission", F.explode(F.sequence(first_emission, last_emission))
    )
    return per_app.unpivot_apps(
        emissions.groupBy("emission").agg(*per_app.sum_aggregates("n")), "n"
    )
