"""Bitmap expressions that pack nearby positions, such as offsets, into 64-bit ``bigint`` words.

Position ``p`` is bit ``p mod 64`` of word ``floor(p / 64)``. ``bit_or`` aggregates the words
map-side, so 64 consecutive messages are shuffled as one row, and duplicate positions count once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_SHIFT = 6
WORD_SIZE = 1 << WORD_SHIFT


def _shift_left(value: int, position: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(value).cast("bigint"), bit_index(position)
    )


def word_index(position: Column) -> Column:
    """Return the index of the word that contains ``position``."""
    return F.shiftright(position, WORD_SHIFT)


def bit_index(position: Column) -> Column:
    """Return the bit index (0 to 63) of ``position`` within its word."""
    return position.bitwiseAND(WORD_SIZE - 1).cast("int")


def word_start(word_idx: Column) -> Column:
    """Return the first position covered by the word at ``word_idx``."""
    return F.shiftleft(word_idx, WORD_SHIFT)


def bit_mask(position: Column) -> Column:
    """Return a mask with only the bit for ``position`` set."""
    return _shift_left(1, position)


def bits_below(bits: Column, position: Column) -> Column:
    """Mask ``bits`` to keep only those below the bit index of ``position``."""
    return bits.bitwiseAND(F.bitwise_not(_shift_left(-1, position)))


def bits_at_or_below(bits: Column, position: Column) -> Column:
    """Mask ``bits`` to keep only those at or below the bit index of ``position``."""
    return bits.bitwiseAND(F.bitwise_not(_shift_left(-2, position)))


def run_starts(bits: Column) -> Column:
    """Keep only the lowest bit of each run of consecutive set bits in the word."""
    return bits.bitwiseAND(F.bitwise_not(F.shiftleft(bits, 1)))


def highest_set_bit(bits: Column) -> Column:
    """Return the index of the highest set bit, or 0 if no bit is set."""
    return F.octet_length(F.bin(bits)) - 1
