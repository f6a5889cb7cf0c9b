"""Utilities for resizing a task's Arrow batches so that intermediate arrays fit in memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Convert item sizes to contiguous start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the row count.

    Requires at least one row.
    """
    is_boundary = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in columns]
    )
    return np.flatnonzero(np.concatenate([[True], is_boundary, [True]]))


def chunk_ranges(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield index ranges of similar total size, each at most ``max_size`` plus one item."""
    if len(sizes):
        offsets = sizes_to_offsets(sizes)
        total = offsets[-1] + 1
        yield from pairwise(
            find_run_boundaries(offsets[:-1] * -(-total // max_size) // total).tolist()
        )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Batches:
    """Split batches so that ``column`` holds at most ``max_bytes`` plus one value in each."""
    for batch in batches:
        for start, end in chunk_ranges(
            pc.binary_length(batch[column]).to_numpy(), max_bytes
        ):
            yield batch.slice(start, end - start)


def rebatch_by_group(batches: Batches, *keys: str) -> Batches:
    """Rebatch rows sorted by integer ``keys`` so that no group spans batches.

    Groups are buffered in memory, so their size must be bounded.
    """
    pending = None
    for batch in batches:
        combined = batch if pending is None else pa.concat_batches([pending, batch])
        if combined.num_rows:
            last_group_start = find_run_boundaries(
                *(combined[key].to_numpy() for key in keys)
            )[-2]
            if last_group_start:
                yield combined.slice(0, last_group_start)
            pending = combined.slice(last_group_start)
    if pending is not None:
        yield pending


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of an array of non-null strings."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at ``offsets`` into a binary array without copying it."""
    byte_offsets = pa.py_buffer(offsets.astype(np.int64, copy=False) * data.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(data)]
    )
