"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981), on a histogram.

The plan describes runs of consecutive sequences with the same layout rather than individual chunks.
Its size and cost therefore depend on the capacity and the number of groups, not on the corpus size.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

GROUPS = 256
SMALL_SHARE = 1 / 5

_PIVOTS_PER_SIZE = 40
_MIN_GAIN = 1e-4


class Placement(NamedTuple):
    """A range of equal-length chunks from ``first_rank``, ``per_sequence`` in each sequence."""

    length: int
    first_rank: int
    n_pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _SequenceRun(NamedTuple):
    """A run of ``size`` consecutive sequences, each with ``room`` tokens of remaining capacity."""

    first: int
    size: int
    room: int


def plan_packing(
    counts: Mapping[int, int],
    capacity: int,
    groups: int = GROUPS,
    small_share: float = SMALL_SHARE,
) -> list[Placement]:
    """Pack ``counts[length]`` chunks of each length into few sequences of ``capacity`` tokens.

    Lengths above ``small_share`` of the capacity are rounded up within ``groups`` groups of equal
    cardinality, and a linear program selects configurations of the rounded sizes. Each slot is then
    filled with the longest chunk that leaves space for the remaining slots in its sequence, which
    recovers capacity lost to rounding. Small chunks, and the few left over from fractional
    configurations, are placed by best-fit decreasing.
    """
    layout = _Layout(capacity)
    large_counts = {
        size: n
        for size, n in counts.items()
        if small_share * capacity < size < capacity
    }
    demand = {
        size: lengths.total()
        for size, lengths in round_up_in_groups(large_counts, groups).items()
    }
    configurations = optimise_configurations(demand, capacity)
    unplaced = Counter(large_counts)
    for slots, usage in sorted(configurations, key=lambda config: -max(config[0])):
        runs, reserved = [layout.open(int(usage))], sum(slots.elements())
        for size in sorted(slots.elements(), reverse=True):
            reserved -= size
            runs = [
                subrun
                for run in runs
                for subrun in layout.substitute(run, unplaced, reserved)
            ]
        layout.shelve(*runs)
    for length in sorted(counts, reverse=True):
        layout.best_fit(length, counts[length])
    return layout.placements


def round_up_in_groups(counts: Mapping[int, int], groups: int) -> dict[int, Counter]:
    """Split chunks, longest first, into equal groups; return length counts by group maximum."""
    cardinality = -(-sum(counts.values()) // groups)
    members: dict[int, Counter] = defaultdict(Counter)
    rounded_size = free_slots = 0
    for length, n in sorted(counts.items(), reverse=True):
        while n:
            if not free_slots:
                rounded_size, free_slots = length, cardinality
            n_assigned = min(n, free_slots)
            members[rounded_size][length] += n_assigned
            n = n - n_assigned
            free_slots = free_slots - n_assigned
    return members


def optimise_configurations(
    demand: Mapping[int, int], capacity: int
) -> list[tuple[Counter, float]]:
    """Return (configuration, usage) pairs that meet ``demand`` while minimising sequence count.

    Uses the simplex method with column generation (Gilmore and Gomory, 1961). Every iteration is
    feasible, so the pivot limit can only reduce packing efficiency.
    """
    if not demand:
        return []
    sizes = np.array(sorted(demand))
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / basis.diagonal())
    # Perturb each demand slightly, since equal demands cause degenerate pivots that stall simplex.
    perturbations = np.random.default_rng(0).uniform(0, 1e-3, len(sizes))
    usage = inverse @ (np.array([demand[size] for size in sizes]) + perturbations)
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        entering = _solve_knapsack(sizes, inverse.sum(axis=0), capacity)
        nonzero = np.flatnonzero(entering)
        direction = (inverse[:, nonzero] * entering[nonzero]).sum(axis=1)
        if direction.sum() <= 1 + _MIN_GAIN:
            break
        candidates = np.flatnonzero(direction > 1e-7)
        leaving = candidates[(usage[candidates] / direction[candidates]).argmin()]
        pivot_row = inverse[leaving] / direction[leaving]
        step = usage[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot_row)
        usage -= step * direction
        basis[leaving], inverse[leaving], usage[leaving] = entering, pivot_row, step
    slots = (+Counter(dict(zip(sizes.tolist(), row))) for row in basis.tolist())
    return list(zip(slots, usage.round(1).clip(0).tolist()))


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve an unbounded knapsack and return the count of each size. ``sizes`` must be sorted."""
    # Negative capacities wrap around to the second half, where -inf marks them as infeasible.
    max_value = np.concatenate([np.zeros(capacity + 1), np.full(capacity, -np.inf)])
    for start in range(sizes[0], capacity + 1, sizes[0]):
        capacities = np.arange(start, min(start + sizes[0], capacity + 1))
        max_value[capacities] = (max_value[capacities[:, None] - sizes] + prices).max(
            axis=1, initial=0
        )
    counts = np.zeros(len(sizes), np.int64)
    remaining = capacity
    while max_value[remaining] > 0:
        best = (max_value[remaining - sizes] + prices).argmax()
        counts[best] += 1
        remaining -= sizes[best]
    return counts


class _Layout:
    """Packing state: the placements so far, and sequence runs indexed by remaining capacity."""

    def __init__(self, capacity: int) -> None:
        self.placements: list[Placement] = []
        self._capacity = capacity
        self._n_sequences = 0
        self._placed: Counter = Counter()
        self._by_room: list[list[_SequenceRun]] = [[] for _ in range(capacity + 1)]

    def open(self, n_sequences: int) -> _SequenceRun:
        self._n_sequences += n_sequences
        return _SequenceRun(
            self._n_sequences - n_sequences, n_sequences, self._capacity
        )

    def shelve(self, *runs: _SequenceRun) -> None:
        for run in runs:
            if run.size:
                self._by_room[run.room].append(run)

    def substitute(
        self, run: _SequenceRun, unplaced: Counter, reserved: int
    ) -> Iterator[_SequenceRun]:
        """Assign each sequence of ``run`` the longest chunk leaving ``reserved`` tokens free."""
        for length in range(run.room - reserved, 0, -1):
            if not run.size:
                return
            if n_assigned := min(run.size, unplaced[length]):
                unplaced[length] -= n_assigned
                filled, run = self._put(run, n_assigned, length, 1)
                yield filled
        yield run

    def best_fit(self, length: int, total: int) -> None:
        """Place chunks of ``length`` by best fit until ``total`` of them have been placed."""
        while n_unplaced := total - self._placed[length]:
            best_fit_runs = next(filter(None, self._by_room[length:]), None)
            run = (
                best_fit_runs.pop()
                if best_fit_runs
                else self.open(-(-n_unplaced // (self._capacity // length)))
            )
            per_sequence = min(run.room // length, n_unplaced)
            self.shelve(
                *self._put(
                    run, min(run.size, n_unplaced // per_sequence), length, per_sequence
                )
            )

    def _put(
        self, run: _SequenceRun, n_sequences: int, length: int, per_sequence: int
    ) -> tuple[_SequenceRun, _SequenceRun]:
        """Add chunks to the first ``n_sequences`` of ``run``; return (updated run, remainder)."""
        n_chunks = n_sequences * per_sequence
        offset = self._capacity - run.room
        rank = self._placed[length]
        self.placements.append(
            Placement(length, rank, n_chunks, run.first, per_sequence, offset)
        )
        self._placed[length] += n_chunks
        remainder = _SequenceRun(
            run.first + n_sequences, run.size - n_sequences, run.room
        )
        return (
            _SequenceRun(run.first, n_sequences, run.room - per_sequence * length),
            remainder,
        )
