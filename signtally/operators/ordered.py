"""Skew-resistant running aggregates and row numbers.

A window partitioned by broker partition or sender sorts that key's whole history in one task.
Here every key is split into blocks of adjacent positions. Blocks are sorted in parallel, and
only one summary row per block passes through a window over the whole key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signtally.functions import bits

# An aggregate that can also merge its own partial results: sum, min, max or preceding_value.
Aggregate = Callable[[str], Column]

# An aggregate function paired with its input column.
PrefixAggregate = tuple[Aggregate, Column]

BLOCK_BITS = 16
WORD_BLOCK_BITS = 12


def preceding_value(col_name: str) -> Column:
    """Return the preceding row's value, like ``lag``, when used with ``add_prefix_aggregates``."""
    return F.max_by(col_name, "_position")


def add_prefix_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    block_bits: int = BLOCK_BITS,
    **agg_specs: PrefixAggregate,
) -> DataFrame:
    """Add a column per aggregate, computed over the key's rows at lower positions (null if none).

    ``position`` must be a non-null ``bigint``. Each task sorts the rows of ``2 ** block_bits``
    adjacent positions at a time, so pre-aggregate if many rows can share a position.
    """

    def aggregate_preceding(input_df: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy("_position")
        preceding = window.rangeBetween(Window.unboundedPreceding, -1)
        return input_df.withColumns(
            {name: expr.over(preceding) for name, expr in agg_exprs.items()}
        )

    agg_exprs = {name: aggregate(name) for name, (aggregate, _) in agg_specs.items()}
    with_blocks = df.withColumns(
        {
            "_position": position,
            "_block": F.shiftright(position, block_bits),
            "_is_carry": F.lit(False),
            **{name: value for name, (_, value) in agg_specs.items()},
        }
    )
    # Seed each block with a carry row, just before its first position, aggregating earlier blocks.
    block_summaries = with_blocks.groupBy(*keys, "_block").agg(
        (F.shiftleft("_block", block_bits) - 1).alias("_position"),
        F.lit(True).alias("_is_carry"),
        *(expr.alias(name) for name, expr in agg_exprs.items()),
    )
    seeded = with_blocks.unionByName(
        aggregate_preceding(block_summaries, *keys), allowMissingColumns=True
    )
    aggregated = aggregate_preceding(seeded, "_block", *reversed(keys))
    return aggregated.filter(~F.col("_is_carry")).drop(
        "_position", "_block", "_is_carry"
    )


def pack_positions(df: DataFrame, keys: Sequence[str], position_col: str) -> DataFrame:
    """Pack each key's positions into a bitmap, with one row of ``bits`` per 64-bit ``word``."""
    position = F.col(position_col)
    by_word = df.groupBy(*keys, bits.word_index(position).alias("word"))
    return by_word.agg(F.bit_or(bits.bit_mask(position)).alias("bits"))


def unpack_positions(words: DataFrame, bitmask: Column, position_col: str) -> DataFrame:
    """Return one row per set bit in ``bitmask``, with its position in ``position_col``."""
    exploded = words.withColumn(
        "_slot", F.explode(F.sequence(F.lit(0), F.lit(bits.WORD_SIZE - 1)))
    )
    set_bits = exploded.filter(F.bit_get(bitmask, F.col("_slot")) == 1)
    position = bits.word_start(F.col("word")) + F.col("_slot")
    return set_bits.withColumn(position_col, position).drop("_slot")


def rank_positions(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    label_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per key and position, with its zero-based rank within the key as ``ordinal``.

    ``label_cols`` are passed through and must be identical for duplicate positions. Positions are
    shuffled as bitmap words and unpacked into rows only in the final stage.
    """
    words = pack_positions(df, [*keys, *label_cols], position_col)
    prefix_counts = add_prefix_aggregates(
        words,
        keys,
        F.col("word"),
        WORD_BLOCK_BITS,
        earlier=(F.sum, F.bit_count("bits")),
    )
    if label_cols:
        word_window = Window.partitionBy(*keys, "word")
        prefix_counts = prefix_counts.withColumn(
            "all_bits", F.bit_or("bits").over(word_window)
        )
    lower_bits = bits.bits_below(
        F.col("all_bits" if label_cols else "bits"), F.col(position_col)
    )
    ordinal = F.zeroifnull("earlier") + F.bit_count(lower_bits)
    unpacked = unpack_positions(prefix_counts, F.col("bits"), position_col)
    return unpacked.select(*keys, position_col, *label_cols, ordinal.alias("ordinal"))
