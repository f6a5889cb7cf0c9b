"""Join a large input to a lookup table that is usually, but not always, small enough to broadcast."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 32 << 20
JOIN_SALTS = 64


def collect_if_small(
    lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> pa.Table | None:
    """Collect a narrow table, or return ``None`` if it exceeds the broadcast row or byte limit."""
    head = lookup.limit(max_rows + 1).toArrow()
    return (
        head
        if head.num_rows <= max_rows and head.nbytes <= MAX_BROADCAST_BYTES
        else None
    )


def broadcast_rows(rows: pa.Table, lookup: DataFrame) -> DataFrame:
    """Convert the result of ``collect_if_small(lookup)`` to a DataFrame with a broadcast hint."""
    return F.broadcast(lookup.sparkSession.createDataFrame(rows, lookup.schema))


def broadcast_if_small(
    lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame | None:
    """Eagerly evaluate a narrow table and mark it for broadcast; return ``None`` if too large."""
    rows = collect_if_small(lookup, max_rows)
    return None if rows is None else broadcast_rows(rows, lookup)


def prefilter_by_keys(
    df: DataFrame, keys: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Prefilter ``df`` with a null-safe broadcast semi-join before joining it to ``keys``.

    This is only an optimisation. If ``keys`` is too large to broadcast, ``df`` is returned as is.
    """
    broadcast_keys = broadcast_if_small(keys, max_rows)
    if broadcast_keys is None:
        return df
    return df.join(
        broadcast_keys,
        [df[name].eqNullSafe(broadcast_keys[name]) for name in keys.columns],
        "semi",
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    spread_by: str | None = None,
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left-join a batch or streaming ``df`` to a narrow ``lookup`` table.

    A lookup within ``max_rows`` and the byte limit is broadcast, so ``df`` is not shuffled. A
    larger one uses a shuffle join. If the join keys may be skewed, set ``spread_by`` to a column
    to salt on, which distributes hot keys across tasks.
    """
    broadcast_lookup = broadcast_if_small(lookup, max_rows)
    if broadcast_lookup is not None:
        return df.join(broadcast_lookup, list(join_keys), "left")
    if spread_by is None:
        return df.join(lookup, list(join_keys), "left")
    salted = df.withColumn("_salt", F.pmod(F.hash(spread_by), F.lit(JOIN_SALTS)))
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(JOIN_SALTS - 1)))
    )
    return salted.join(replicated_lookup, [*join_keys, "_salt"], "left").drop("_salt")
