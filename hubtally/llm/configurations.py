"""Plan sequence packing from a length histogram using the bin-packing configuration linear program (LP).

A configuration is a multiset of lengths that fits in one sequence. The LP minimises the number of sequences:

    minimise sum(x)   such that   sum over configurations c of x[c] * copies[c, length] >= pieces[length]

It is solved with multiplicative weights and knapsack-based column generation, and the solution is then rounded. The
running time depends on the sequence capacity, not on the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np

_STEP_SIZE = 0.7
_MIN_PROFIT = 1e-3
# A configuration's initial amount and pruning threshold, as fractions of the maximum that its scarcest class allows.
_ENTRY_SHARE, _EXIT_SHARE = 1e-2, 1e-4
_PLANNED_FRACTIONS = (1.0, 0.9, 0.7)


class SequenceBatch(NamedTuple):
    """A group of identically packed sequences: the piece `lengths` in each, and the number of `sequences`."""

    lengths: tuple[int, ...]
    sequences: int


class RelaxedSolution(NamedTuple):
    """A fractional LP solution: each configuration's pieces per class (`copies`) and sequence count (`amounts`)."""

    copies: np.ndarray
    amounts: np.ndarray


def plan_sequences(
    histogram: Mapping[int, int], capacity: int, max_classes: int = 128
) -> list[SequenceBatch]:
    """Return batches that pack exactly the pieces in `histogram`, which maps lengths (1 to `capacity`) to counts.

    The LP has one constraint per length, or per class of adjacent lengths if there are more than `max_classes`.
    Rounding leaves some pieces unassigned and some sequences underfilled. Plans are built with and without repacking
    those sequences, and with and without reserving pieces to fill them. The plan with the fewest sequences is returned.
    """
    if not histogram:
        return []
    lengths, counts = np.array(sorted(histogram.items()), np.int64).T
    sizes, demands, max_lengths = _bucket_lengths(lengths, counts, max_classes)
    copies, amounts = solve_relaxation(sizes, demands, capacity)
    longest_first = np.lexsort(-copies.T)
    slots = [
        np.repeat(max_lengths, row)[::-1].tolist() for row in copies[longest_first]
    ]
    roundings = [
        np.rint(frac * amounts[longest_first]).astype(np.int64).tolist()
        for frac in _PLANNED_FRACTIONS
    ]
    plans = [
        _assign_pieces(slots, rounded, histogram, capacity) for rounded in roundings
    ]
    plans += [_repack_underfilled(plan, capacity) for plan in plans]
    return min(plans, key=lambda plan: sum(batch.sequences for batch in plan))


def solve_relaxation(
    sizes: np.ndarray,
    demands: np.ndarray,
    capacity: int,
    pricing_rounds: int = 40,
    steps_per_round: int = 100,
) -> RelaxedSolution:
    """Approximately solve the LP relaxation with multiplicative weights.

    Each class has a dual price, which rises while its demand is unmet and falls while it is oversupplied. Each
    configuration has an amount, which rises while the total price of its pieces exceeds its cost of one sequence.
    Updates use an extragradient step, without which prices and amounts would oscillate around the optimum.
    """
    copies = np.diag(capacity // sizes)
    amounts = demands / copies.diagonal()
    prices = sizes / capacity
    for _ in range(pricing_rounds):
        candidates = find_best_configurations(sizes, prices, capacity)
        candidates = candidates[candidates @ prices > 1 + _MIN_PROFIT]
        copies, inverse = np.unique(
            np.vstack([copies, candidates]), axis=0, return_inverse=True
        )
        amounts = np.bincount(inverse.ravel()[: len(amounts)], amounts, len(copies))
        max_amounts = 1 / (copies / demands).max(axis=1)
        amounts = np.where(amounts > 0, amounts, _ENTRY_SHARE * max_amounts)
        amounts, prices = _update_weights(
            copies, demands, amounts, prices, steps_per_round
        )
        is_active = amounts > _EXIT_SHARE * max_amounts
        copies = copies[is_active]
        amounts = amounts[is_active]
    return RelaxedSolution(
        copies,
        _update_weights(copies, demands, amounts, prices, 10 * steps_per_round)[0],
    )


def find_best_configurations(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value configuration containing each class, using a single unbounded knapsack table."""
    best_values = np.zeros(capacity + 1)
    last_class = np.full(capacity + 1, -1)
    for index, (size, price) in enumerate(zip(sizes.tolist(), prices.tolist())):
        while size <= capacity:
            candidate_values = best_values[:-size] + price
            improved = candidate_values > best_values[size:]
            best_values[size:][improved], last_class[size:][improved] = (
                candidate_values[improved],
                index,
            )
            size, price = 2 * size, 2 * price

    copies = np.eye(len(sizes), dtype=np.int64)
    remaining_capacity = capacity - sizes
    while len(open_rows := np.flatnonzero(last_class[remaining_capacity] >= 0)):
        selected_classes = last_class[remaining_capacity[open_rows]]
        copies[open_rows, selected_classes] += 1
        remaining_capacity[open_rows] -= sizes[selected_classes]
    return copies


def _update_weights(
    copies: np.ndarray,
    demands: np.ndarray,
    amounts: np.ndarray,
    prices: np.ndarray,
    steps: int,
) -> tuple[np.ndarray, np.ndarray]:
    rows, classes = np.nonzero(copies)
    counts = copies[rows, classes].astype(float)

    def step(
        eval_amounts: np.ndarray, eval_prices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        profit = np.bincount(rows, counts * eval_prices[classes], len(amounts)) - 1
        shortage = (
            1 - np.bincount(classes, counts * eval_amounts[rows], len(prices)) / demands
        )
        return (
            np.maximum(amounts * np.exp(_STEP_SIZE * np.minimum(profit, 1)), 1e-9),
            np.clip(prices * np.exp(_STEP_SIZE * np.maximum(shortage, -1)), 1e-9, 2),
        )

    for _ in range(steps):
        amounts, prices = step(*step(amounts, prices))
    return amounts, prices


def _bucket_lengths(
    lengths: np.ndarray, counts: np.ndarray, max_classes: int
) -> tuple[np.ndarray, ...]:
    """Split the distinct lengths evenly into classes. Return each one's mean length, piece count and maximum length."""
    starts = np.unique(np.arange(max_classes) * len(lengths) // max_classes)
    demands = np.add.reduceat(counts, starts)
    sizes = np.rint(np.add.reduceat(lengths * counts, starts) / demands).astype(
        np.int64
    )
    return sizes, demands, np.maximum.reduceat(lengths, starts)


def _assign_pieces(
    slots: list[list[int]],
    amounts: list[int],
    histogram: Mapping[int, int],
    capacity: int,
) -> list[SequenceBatch]:
    """Assign pieces to the rounded configurations, then pack the remainder by best fit."""
    unassigned = _UnassignedPieces(histogram)
    plan = []
    for slot_limits, remaining_sequences in [
        *zip(slots, amounts),
        ([], sum(histogram.values())),
    ]:
        while remaining_sequences and unassigned.lengths:
            plan.append(unassigned.take(slot_limits, remaining_sequences, capacity))
            remaining_sequences -= plan[-1].sequences
    return plan


def _repack_underfilled(
    plan: list[SequenceBatch], capacity: int
) -> list[SequenceBatch]:
    to_repack: Counter[int] = Counter()
    for lengths, sequences in plan:
        if sum(lengths) < capacity:
            to_repack.update(
                {
                    length: copies * sequences
                    for length, copies in Counter(lengths).items()
                }
            )
    return [batch for batch in plan if sum(batch.lengths) == capacity] + _assign_pieces(
        [], [], to_repack, capacity
    )


class _UnassignedPieces:
    """Tracks the pieces not yet assigned to a sequence."""

    def __init__(self, histogram: Mapping[int, int]) -> None:
        self.counts = dict(histogram)
        self.lengths = sorted(histogram)

    def take(
        self, slot_limits: Sequence[int], max_sequences: int, capacity: int
    ) -> SequenceBatch:
        """Pack up to `max_sequences` identical sequences, using best fit for the last slot and any spare capacity."""
        selected: Counter[int] = Counter()
        remaining_capacity = capacity
        for limit in slot_limits[:-1]:
            if length := self._longest(min(limit, remaining_capacity), selected):
                selected[length] += 1
                remaining_capacity -= length
        while length := self._longest(remaining_capacity, selected):
            selected[length] += 1
            remaining_capacity -= length

        sequences = min(
            max_sequences,
            *(self.counts[length] // copies for length, copies in selected.items()),
        )
        for length, copies in selected.items():
            self.counts[length] -= copies * sequences
            if not self.counts[length]:
                del self.lengths[bisect_right(self.lengths, length) - 1]
        return SequenceBatch(
            tuple(sorted(selected.elements(), reverse=True)), sequences
        )

    def _longest(self, limit: int, selected: Counter[int]) -> int | None:
        for index in reversed(range(bisect_right(self.lengths, limit))):
            if self.counts[length := self.lengths[index]] > selected[length]:
                return length
        return None
