"""Operations on half-open offset ranges, ``[from_offset, until_offset)``.

A naive range join would compare every message in a partition with every range in that partition.
These operators avoid that cross product, regardless of how wide the ranges are or how much they
overlap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signtally.functions import bits
from signtally.operators.ordered import (
    BLOCK_BITS,
    WORD_BLOCK_BITS,
    Aggregate,
    add_prefix_aggregates,
)
from signtally.session import checkpoint_to_shared_folder

# Ranges up to this width are exploded into one row per bitmap word, giving at most 65 rows each.
_MAX_NARROW_WIDTH = bits.WORD_SIZE**2


def filter_non_empty(ranges: DataFrame) -> DataFrame:
    """Return the ranges that cover at least one offset."""
    return ranges.filter(F.col("from_offset") < F.col("until_offset"))


def merge_ranges(
    ranges: DataFrame, keys: Sequence[str], **measures: Aggregate
) -> DataFrame:
    """Merge overlapping or adjacent ranges per key, aggregating the columns in ``measures``.

    Ranges are bucketed into blocks by start offset and merged within each block in parallel. Only
    the last merged range of each block goes through the window partitioned by key alone.
    """
    start = F.col("from_offset")
    merged_start = F.when(start <= F.col("_open_until"), F.col("_open_from")).otherwise(
        start
    )
    aggregates = {"until_offset": F.max, **measures}

    def aggregate_runs(df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
        runs = df.groupBy(*group_keys, merged_start.alias("from_offset"))
        return runs.agg(
            *(aggregate(name).alias(name) for name, aggregate in aggregates.items())
        )

    block_keys = ["_block", *keys]
    bucketed = ranges.withColumn("_block", F.shiftright(start, BLOCK_BITS))
    local_runs = checkpoint_to_shared_folder(
        aggregate_runs(_with_preceding_run(bucketed, block_keys), block_keys)
    )
    last_runs = local_runs.groupBy(*block_keys).agg(
        F.max(start).alias("from_offset"), F.max("until_offset").alias("until_offset")
    )
    preceding_runs = _with_preceding_run(last_runs, keys).drop(
        "from_offset", "until_offset"
    )
    return aggregate_runs(local_runs.join(preceding_runs, block_keys), keys)


def _with_preceding_run(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``_open_from`` and ``_open_until``, the last contiguous run of earlier-starting ranges."""
    start = F.col("from_offset")
    previous_end = F.col("_open_until")
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(start)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    with_previous_end = ranges.withColumn(
        "_open_until", F.max("until_offset").over(preceding_window)
    )
    run_start = F.when(previous_end.isNull() | (start > previous_end), start)
    return with_previous_end.withColumn(
        "_open_from", F.max(run_start).over(preceding_window)
    )


def get_coverage_boundaries(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the offsets (``msg_offset``) where the number of covering ranges changes, per key.

    ``depth_change`` is the change in that number. ``cover_change`` is 1 where coverage begins, -1
    where it ends and 0 elsewhere. Endpoints of adjacent ranges cancel out, keeping the result small.
    """
    endpoints = F.stack(F.lit(2), "from_offset", F.lit(1), "until_offset", F.lit(-1))
    deltas = checkpoint_to_shared_folder(
        ranges.select(*keys, endpoints.alias("msg_offset", "step"))
        .groupBy(*keys, "msg_offset")
        .agg(F.sum("step").alias("depth_change"))
        .filter(F.col("depth_change") != 0)
    )
    with_depth = add_prefix_aggregates(
        deltas, keys, F.col("msg_offset"), depth=(F.sum, F.col("depth_change"))
    )
    depth_before = F.zeroifnull("depth")
    depth_after = depth_before + F.col("depth_change")
    cover_change = (depth_after > 0).cast("int") - (depth_before > 0).cast("int")
    return with_depth.withColumn("cover_change", cover_change).drop("depth")


def count_below(
    points: DataFrame, messages: DataFrame, keys: Sequence[str], **conditions: Column
) -> DataFrame:
    """Add a column per condition counting the matching messages below each point's ``msg_offset``."""
    offset = F.col("msg_offset")
    indexed_points = points.withColumn("word", bits.word_index(offset))
    message_masks = messages.select(
        *keys,
        bits.word_index(offset).alias("word"),
        *(
            F.when(condition, bits.bit_mask(offset)).alias(name)
            for name, condition in conditions.items()
        ),
    )
    bitmaps = (
        message_masks.unionByName(
            indexed_points.select(*keys, "word"), allowMissingColumns=True
        )
        .groupBy(*keys, "word")
        .agg(*(F.zeroifnull(F.bit_or(name)).alias(name) for name in conditions))
    )
    prefix_aggregates = {
        f"_before_{name}": (F.sum, F.bit_count(name)) for name in conditions
    }
    index = add_prefix_aggregates(
        bitmaps, keys, F.col("word"), WORD_BLOCK_BITS, **prefix_aggregates
    )
    counts = {
        name: F.zeroifnull(f"_before_{name}")
        + F.bit_count(bits.bits_below(F.col(name), offset))
        for name in conditions
    }
    return (
        indexed_points.join(index, [*keys, "word"])
        .withColumns(counts)
        .drop("word", *prefix_aggregates)
    )


def join_min_covering_value(
    messages: DataFrame, ranges: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Inner join each message to the minimum ``value_col`` of the ranges that cover it."""
    ranges = filter_non_empty(ranges).select(
        *keys, "from_offset", "until_offset", value_col
    )
    max_width = ranges.agg(F.max(F.col("until_offset") - F.col("from_offset"))).first()[
        0
    ]
    return _join_min_covering_value(
        messages, ranges, list(keys), value_col, max_width or 0
    )


def _join_min_covering_value(
    messages: DataFrame,
    ranges: DataFrame,
    keys: list[str],
    value_col: str,
    max_width: int,
) -> DataFrame:
    """Split ranges into one segment per bitmap word and equi-join messages on the word index.

    A word has at most 2080 distinct segments, and at most 64 once each offset is assigned to the
    segment with the minimum value. Wide ranges are exploded only into their first and last words;
    the interior words are resolved recursively at a 64 times coarser granularity.
    """
    word = F.col("word")
    offset = F.col("msg_offset")
    mask = F.col("mask")
    start = F.col("from_offset")
    last = F.col("until_offset") - 1
    first_word = bits.word_index(start)
    last_word = bits.word_index(last)
    is_wide = last - start >= _MAX_NARROW_WIDTH
    full_mask = F.lit(-1).cast("bigint")
    indexed_messages = messages.withColumn("word", bits.word_index(offset))

    boundary_words = F.array(first_word, last_word)
    all_words = F.sequence(first_word, last_word)
    before_start_mask = F.when(
        word == first_word, bits.bits_below(full_mask, start)
    ).otherwise(0)
    through_last_mask = F.when(
        word == last_word, bits.bits_at_or_below(full_mask, last)
    ).otherwise(full_mask)
    exploded = ranges.withColumn(
        "word", F.explode(F.when(is_wide, boundary_words).otherwise(all_words))
    )
    segments = exploded.select(
        *keys,
        word,
        through_last_mask.bitwiseXOR(before_start_mask).alias("mask"),
        value_col,
    )
    if max_width > _MAX_NARROW_WIDTH:
        words = indexed_messages.select(*keys, word.alias("msg_offset")).distinct()
        interior_ranges = ranges.filter(is_wide).withColumns(
            {"from_offset": first_word + 1, "until_offset": last_word}
        )
        covered_words = _join_min_covering_value(
            words, interior_ranges, keys, value_col, max_width // bits.WORD_SIZE
        )
        segments = segments.union(
            covered_words.select(*keys, offset, full_mask, value_col)
        )

    value_window = Window.partitionBy(word, *keys).orderBy(value_col, mask)
    assigned_mask = F.bit_or(mask).over(
        value_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    disjoint_segments = (
        segments.groupBy(*keys, word, mask)
        .agg(F.min(value_col).alias(value_col))
        .withColumn("mask", mask.bitwiseAND(F.bitwise_not(F.zeroifnull(assigned_mask))))
        .filter(mask != 0)
    )
    is_covered = mask.bitwiseAND(bits.bit_mask(offset)) != 0
    return (
        indexed_messages.join(disjoint_segments, ["word", *keys])
        .filter(is_covered)
        .drop("word", "mask")
    )
