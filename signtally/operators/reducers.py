"""Aggregate values by key and by window using custom reduce functions."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signtally.operators.windows import (
    SlidingWindow,
    filter_timestamped,
    with_window_start,
)

# An associative, commutative binary reduce function. NumPy ufuncs are vectorized over whole arrays.
Rule = Callable[[Any, Any], Any]

# Reducers with a native Spark aggregate, which runs entirely in the JVM.
_BUILT_IN_AGGREGATES = {
    max: F.max,
    min: F.min,
    operator.add: F.sum,
    operator.and_: F.bit_and,
    operator.or_: F.bit_or,
    operator.xor: F.bit_xor,
    np.add: F.sum,
    np.maximum: F.max,
    np.minimum: F.min,
}

_COMBINE_ROWS = 500_000


def reduce_by_key(
    df: DataFrame, keys: Sequence[str], reducers: Mapping[str, Rule]
) -> DataFrame:
    """Return one row per key, applying each reducer to its column. Nulls are skipped.

    A map-side combine runs before the shuffle, so a hot key contributes only a few rows per task.
    """
    if all(reducer in _BUILT_IN_AGGREGATES for reducer in reducers.values()):
        aggregates = (
            _BUILT_IN_AGGREGATES[reducer](name).alias(name)
            for name, reducer in reducers.items()
        )
        return df.groupBy(*keys).agg(*aggregates)

    def combine_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Reduce in bounded memory. The last key stays buffered, as it may span sorted batches."""
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= _COMBINE_ROWS:
                combined = _combine_by_key(buffer, keys, reducers)
                yield combined.slice(0, len(combined) - 1)
                buffer = [combined.slice(len(combined) - 1)]
        if buffer:
            yield _combine_by_key(buffer, keys, reducers)

    values = df.select(*keys, *reducers)
    schema = values.schema.toNullable()
    partial = values.mapInArrow(combine_partition, schema)
    return (
        partial.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(combine_partition, schema)
    )


def reduce_windows(
    messages: DataFrame,
    keys: Sequence[str],
    sliding: SlidingWindow,
    **measures: tuple[Column, Rule],
) -> DataFrame:
    """Return one row per window and key, with a column for each ``name=(value, reducer)``."""
    reducers = {name: reducer for name, (_, reducer) in measures.items()}
    input_cols = (value.alias(name) for name, (value, _) in measures.items())
    projected = filter_timestamped(messages).select(sliding.pane(), *keys, *input_cols)
    panes = reduce_by_key(projected, ["pane", *keys], reducers)
    windows = reduce_by_key(sliding.spread(panes), ["start_second", *keys], reducers)
    return with_window_start(windows).select(
        "window_start", sliding.end(), *keys, *reducers
    )


def _combine_by_key(
    batches: list[pa.RecordBatch], keys: Sequence[str], reducers: Mapping[str, Rule]
) -> pa.RecordBatch:
    """Reduce record batches to one row per key, in order of first occurrence."""
    table = pa.Table.from_batches(batches)
    numbered = table.append_column("_row", pa.array(np.arange(len(table))))
    list_aggregates = [(name, "list") for name in reducers]
    groups = numbered.group_by(keys, use_threads=False).aggregate(
        [("_row", "min"), *list_aggregates]
    )
    groups = groups.sort_by("_row_min")
    columns = [groups[key].combine_chunks() for key in keys]
    columns += [
        _reduce_pairwise(groups[f"{name}_list"].combine_chunks(), reducers[name])
        for name in reducers
    ]
    return pa.record_batch(columns, schema=table.schema)


def _reduce_pairwise(lists: pa.ListArray, reducer: Rule) -> pa.Array:
    """Tree-reduce all lists at once. Each pass combines adjacent elements, halving every list."""
    ufunc = reducer if isinstance(reducer, np.ufunc) else np.frompyfunc(reducer, 2, 1)
    items = lists.flatten()
    parent_indices = lists.value_parent_indices().filter(items.is_valid()).to_numpy()
    values = items.drop_null().to_numpy(zero_copy_only=False, writable=True)
    while True:
        positions = np.arange(len(parent_indices)) - np.searchsorted(
            parent_indices, parent_indices
        )
        right_indices = np.flatnonzero(positions % 2)
        if not len(right_indices):
            break
        values[right_indices - 1] = ufunc(
            values[right_indices - 1], values[right_indices]
        )
        parent_indices = np.delete(parent_indices, right_indices)
        values = np.delete(values, right_indices)
    take_indices = np.full(len(lists), -1)
    take_indices[parent_indices] = np.arange(len(parent_indices))
    return pa.array(values, items.type).take(
        pa.array(take_indices, mask=take_indices < 0)
    )
