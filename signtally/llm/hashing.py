"""Sliding-window hashes and minima over an array, computed in a few vectorised passes."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

_ODD_MULTIPLIERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def rolling_reduce(
    values: np.ndarray, window_size: int, combine: Callable
) -> np.ndarray:
    """Reduce each sliding window of ``window_size`` values, doubling the covered span per pass."""
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values


def mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair of unsigned 64-bit values."""
    mixed = left * _ODD_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    mixed *= _ODD_MULTIPLIERS[1]
    return mixed
