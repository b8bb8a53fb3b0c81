"""Plan bin packing by linear grouping, using only a histogram of piece lengths.

Follows the scheme of Fernandez de la Vega and Lueker (1981). Sequences with the same layout are handled as
one range, so the plan's size and cost depend on the capacity and not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# A piece is large if at most this many pieces of its length fit in a sequence. Both thresholds are tried.
_LARGE_PER_SEQUENCE = (3, 2)
_TOLERANCE = 1e-9


class Placement(NamedTuple):
    """Assignment of equal-length ``pieces``, from ``first_rank`` on, to consecutive sequences, ``each`` per sequence."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    each: int
    first_offset: int


class _SequenceRange(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    count: int


def plan_packing(
    histogram: Mapping[int, int], capacity: int, n_groups: int
) -> list[Placement]:
    """Return placements for all pieces, given a histogram of piece lengths from 1 to ``capacity``.

    Treating more pieces as large packs more of them optimally, but rounding them up leaves gaps that may be too
    narrow for any small piece. The best threshold depends on the corpus, so the plan with the fewest sequences
    is selected.
    """
    plans = (
        _build_grouped_plan(histogram, capacity, n_groups, per_sequence)
        for per_sequence in _LARGE_PER_SEQUENCE
    )
    return min(plans, key=lambda plan: plan.sequences).placements


def _build_grouped_plan(
    histogram: Mapping[int, int], capacity: int, n_groups: int, large_per_sequence: int
) -> "_Plan":
    plan = _Plan(histogram, capacity)
    if capacity in histogram:
        plan.best_fit(capacity)
    large_counts = {
        length: n
        for length, n in histogram.items()
        if capacity // (large_per_sequence + 1) < length < capacity
    }
    groups = build_linear_groups(large_counts, n_groups)
    demand = {size: lengths.total() for size, lengths in groups.items()}
    for sizes, n_sequences in find_optimal_configurations(demand, capacity):
        plan.substitute([groups[size] for size in sizes], n_sequences)
    for length in sorted(histogram, reverse=True):
        plan.best_fit(length)
    return plan


def build_linear_groups(
    histogram: Mapping[int, int], n_groups: int
) -> dict[int, Counter]:
    """Partition the pieces, longest first, into equal-sized groups keyed by their maximum length.

    Groups that round up to the same size are merged.
    """
    per_group = -(-sum(histogram.values()) // n_groups)
    groups: dict[int, Counter] = {}
    size = free_slots = 0
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if not free_slots:
                size, free_slots = length, per_group
            n_assigned = min(remaining, free_slots)
            groups.setdefault(size, Counter())[length] += n_assigned
            remaining = remaining - n_assigned
            free_slots = free_slots - n_assigned
    return groups


def find_optimal_configurations(
    demand: Mapping[int, int], capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Yield each configuration's sizes and sequence count by rounding down the optimum of the LP relaxation."""
    if not demand:
        return
    sizes = np.array(sorted(demand))
    remaining = np.array([demand[size] for size in sizes])
    configurations, amounts = _solve_configuration_lp(sizes, remaining, capacity)
    for configuration, amount in zip(configurations, amounts):
        is_used = configuration > 0
        n_sequences = min(
            int(amount + 1e-3),
            int((remaining[is_used] // configuration[is_used]).min()),
        )
        if n_sequences > 0:
            remaining = remaining - n_sequences * configuration
            yield np.repeat(sizes, configuration)[::-1].tolist(), n_sequences


def _solve_configuration_lp(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the configuration LP by simplex with column generation, adding the highest-value column at each step."""
    # Choice 0 represents an empty slot.
    choices = np.append(0, sizes)
    first_indices, second_indices = np.nonzero(
        np.triu(choices[:, None] + 2 * choices <= capacity)
    )
    max_third_indices = (
        np.searchsorted(
            choices,
            capacity - choices[first_indices] - choices[second_indices],
            "right",
        )
        - 1
    )

    configurations = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / configurations.diagonal())
    # Perturb the demand: equal-sized groups create ties that could make the simplex method cycle.
    amounts = basis_inverse @ (
        demand / demand.max() + np.random.default_rng(0).uniform(0, 1e-7, len(sizes))
    )
    while True:
        duals = np.append(0, basis_inverse.sum(axis=0))
        values = (
            duals[first_indices]
            + duals[second_indices]
            + np.maximum.accumulate(duals)[max_third_indices]
        )
        best = values.argmax()
        if values[best] <= 1 + 1e-6:
            return configurations, basis_inverse @ demand
        chosen = [
            first_indices[best],
            second_indices[best],
            duals[: max_third_indices[best] + 1].argmax(),
        ]
        entering = np.bincount(chosen, minlength=len(choices))[1:]
        direction = sum(basis_inverse[:, choice - 1] for choice in chosen if choice)
        ratios = np.divide(
            amounts,
            direction,
            out=np.full(len(sizes), np.inf),
            where=direction > _TOLERANCE,
        )
        leaving = ratios.argmin()
        pivot_row = basis_inverse[leaving] / direction[leaving]
        basis_inverse -= np.outer(direction, pivot_row)
        amounts -= ratios[leaving] * direction
        configurations[leaving], basis_inverse[leaving], amounts[leaving] = (
            entering,
            pivot_row,
            ratios[leaving],
        )


class _Plan:
    """Mutable packing state that tracks the open sequences and the placements made so far."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.placements: list[Placement] = []
        self.sequences = 0
        self._histogram = histogram
        self._left = dict(histogram)
        self._capacity = capacity
        self._by_room: list[_SequenceRange] = []

    def substitute(self, slot_groups: list[Counter], n_sequences: int) -> None:
        """Open sequences for one configuration and fill each slot with actual lengths from its group."""
        seq_ranges = [self._open(n_sequences)]
        for group in slot_groups:
            pending, seq_ranges = seq_ranges, []
            while pending:
                seq_range, length = pending.pop(), max(group)
                filled, remainder = self._place(
                    seq_range, length, min(seq_range.count, group[length]), 1
                )
                group -= Counter({length: filled.count})
                seq_ranges.append(filled)
                if remainder.count:
                    pending.append(remainder)
        self._keep(*seq_ranges)

    def best_fit(self, length: int) -> None:
        """Place each remaining piece of this length in the fullest sequence that can hold it."""
        while remaining := self._left[length]:
            best_index = bisect_left(self._by_room, (length,))
            if best_index < len(self._by_room):
                seq_range = self._by_room.pop(best_index)
            else:
                seq_range = self._open(max(remaining // (self._capacity // length), 1))
            per_sequence = min(seq_range.room // length, remaining)
            self._keep(
                *self._place(
                    seq_range,
                    length,
                    min(seq_range.count, remaining // per_sequence),
                    per_sequence,
                )
            )

    def _open(self, n_sequences: int) -> _SequenceRange:
        self.sequences += n_sequences
        return _SequenceRange(self._capacity, self.sequences - n_sequences, n_sequences)

    def _place(
        self,
        seq_range: _SequenceRange,
        length: int,
        n_sequences: int,
        per_sequence: int,
    ) -> tuple[_SequenceRange, _SequenceRange]:
        """Add pieces to the first ``n_sequences`` of a range and return the updated and unchanged subranges."""
        rank = self._histogram[length] - self._left[length]
        n_pieces = n_sequences * per_sequence
        self.placements.append(
            Placement(
                length,
                rank,
                n_pieces,
                seq_range.first,
                per_sequence,
                self._capacity - seq_range.room,
            )
        )
        self._left[length] -= n_pieces
        filled = _SequenceRange(
            seq_range.room - per_sequence * length, seq_range.first, n_sequences
        )
        return filled, _SequenceRange(
            seq_range.room, seq_range.first + n_sequences, seq_range.count - n_sequences
        )

    def _keep(self, *seq_ranges: _SequenceRange) -> None:
        for seq_range in seq_ranges:
            if seq_range.room and seq_range.count:
                insort(self._by_room, seq_range)
