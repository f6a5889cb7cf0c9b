"""Build the suffix array of a text shard using two-stage sorting (Itoh and Tanaka, 1999)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from signtally.llm.batches import sizes_to_offsets, find_run_boundaries

_BYTE_VALUES = 256


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return all suffix offsets of non-empty ``text``, sorted by their first ``depth`` bytes.

    Suffixes are bucketed by first byte. S-type suffixes (smaller than their successor) fill the end
    of each bucket and are the only ones sorted by comparison. Each L-type suffix sorts after its
    successor, so a single left-to-right pass of induced sorting places the rest.
    """
    is_s_type = _s_type_mask(text)
    bucket_offsets = sizes_to_offsets(np.bincount(text, minlength=_BYTE_VALUES))
    suffixes = np.empty(len(text), np.int64)

    prefixes = _prefixes(text, depth)
    s_starts, s_offsets = _bucket_by_first_byte(text, np.flatnonzero(is_s_type))
    for byte in np.flatnonzero(np.diff(s_offsets)):
        starts, end = (
            s_starts[s_offsets[byte] : s_offsets[byte + 1]],
            bucket_offsets[byte + 1],
        )
        suffixes[end - len(starts) : end] = starts[_argsort_rows(prefixes[starts])]

    next_free = bucket_offsets[:-1].copy()

    def induce(successors: np.ndarray) -> None:
        starts = successors[successors > 0] - 1
        starts, offsets = _bucket_by_first_byte(text, starts[~is_s_type[starts]])
        suffixes[(next_free - offsets[:-1])[text[starts]] + np.arange(len(starts))] = (
            starts
        )
        next_free[:] += offsets[1:] - offsets[:-1]

    induce(np.array([len(text)]))
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        cursor = bucket_offsets[byte]
        # A run of identical bytes induces suffixes into the bucket currently being scanned.
        while cursor < next_free[byte]:
            pending = suffixes[cursor : next_free[byte]]
            cursor = next_free[byte]
            induce(pending)
        induce(suffixes[cursor : bucket_offsets[byte + 1]])
    return suffixes


def adjacent_common_prefixes(
    text: np.ndarray, starts: np.ndarray, depth: int
) -> np.ndarray:
    """Return the LCP length in bytes of adjacent suffixes in ``starts``, capped at ``depth``."""
    prefixes = _prefixes(text, depth)[starts]
    mismatches = prefixes[1:] != prefixes[:-1]
    first_mismatch = mismatches.argmax(axis=1)
    return np.where(
        mismatches[np.arange(len(first_mismatch)), first_mismatch],
        first_mismatch,
        depth,
    )


def _s_type_mask(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes: those whose leading run of equal bytes is followed by a larger byte."""
    bounds = find_run_boundaries(text)
    values = text[bounds[:-1]]
    return np.repeat(np.append(values[:-1] < values[1:], False), np.diff(bounds))


def _bucket_by_first_byte(
    text: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    first_bytes = text[starts]
    offsets = sizes_to_offsets(np.bincount(first_bytes, minlength=_BYTE_VALUES))
    return starts[first_bytes.argsort(kind="stable")], offsets


def _prefixes(text: np.ndarray, depth: int) -> np.ndarray:
    return sliding_window_view(np.concatenate([text, np.zeros(depth, np.uint8)]), depth)


def _argsort_rows(rows: np.ndarray) -> np.ndarray:
    keys = pa.Array.from_buffers(
        pa.binary(rows.shape[1]), len(rows), [None, pa.py_buffer(rows)]
    )
    return pc.array_sort_indices(keys).to_numpy()
