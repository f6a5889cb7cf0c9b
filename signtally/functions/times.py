"""Arithmetic on UTC ``timestamp_ntz`` values, independent of the session time zone.

``date_trunc``, ``unix_micros`` and ``timestamp_diff`` interpret these values in the session time
zone, which shifts or merges hours around DST transitions. These expressions avoid that conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400


def epoch() -> Column:
    """Return the Unix epoch as a ``timestamp_ntz`` literal."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def seconds_interval(seconds: int) -> Column:
    """Return an interval literal of ``seconds`` for timestamp arithmetic and comparisons."""
    return F.expr(f"INTERVAL '{seconds:d}' SECOND")


def floor_time(timestamp: Column, step_seconds: int) -> Column:
    """Round ``timestamp`` down to a multiple of ``step_seconds`` since the epoch, preserving nulls.

    Spark allows only one such window expression per ``select`` or ``groupBy``.
    """
    bucket = F.window(F.coalesce(timestamp, epoch()), f"{step_seconds:d} seconds")
    return F.when(timestamp.isNotNull(), bucket["start"])


def interval_to_micros(interval: Column) -> Column:
    """Convert an interval to microseconds without losing precision."""
    whole_seconds = interval.cast("bigint")
    remainder_micros = (
        interval - seconds_interval(1) * whole_seconds
    ) * MICROS_PER_SECOND
    return whole_seconds * MICROS_PER_SECOND + remainder_micros.cast("bigint")


def epoch_seconds(timestamp: Column) -> Column:
    """Convert ``timestamp`` to whole seconds since the epoch."""
    return (timestamp - epoch()).cast("bigint")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert seconds since the epoch to a timestamp."""
    return epoch() + seconds_interval(1) * seconds


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the epoch to a timestamp."""
    return epoch() + F.expr("INTERVAL '0.000001' SECOND") * micros


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to a UTC ``timestamp_ntz``."""
    return from_epoch_micros(F.unix_micros(timestamp))
