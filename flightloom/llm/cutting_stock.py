"""Cutting-stock solver for a histogram of lengths, using Gilmore-Gomory column generation.

A *pattern* specifies how many items of each length are packed into a sequence. There is one constraint per
distinct length, so the problem size depends on sequence capacity rather than item count. The matrices
are dense: 8 MB each for a capacity of 1,024, and 64 times that for 8,192.
"""

from collections import deque
from dataclasses import dataclass

import numpy as np

# Stop once the solution is provably within this relative gap of the optimum, or within half a sequence.
OPTIMALITY_GAP = 1e-4
# Also stop if the improvement over this many rounds is within that tolerance. Every intermediate solution is feasible.
MAX_STALLED_ROUNDS = 20
PIVOTS_PER_ROUND = 40
ROUNDING_TOLERANCE = 1e-7


@dataclass(frozen=True)
class Pattern:
    """A packing pattern: the item ``lengths`` in one sequence, longest first, and how many ``sequences`` use it."""

    lengths: tuple[int, ...]
    sequences: int


def plan_patterns(histogram: dict[int, int], capacity: int) -> list[Pattern]:
    """Return packing patterns with exactly one slot per item in ``histogram``, which maps lengths to counts.

    The solution to the LP relaxation is rounded down, and the few remaining items are packed greedily.
    """
    if not histogram:
        return []
    lengths = np.array(sorted(histogram, reverse=True))
    demand = np.array([histogram[length] for length in lengths])
    patterns, amounts = solve_relaxation(lengths, demand, capacity)
    plan = []

    def add_pattern(pattern: np.ndarray, max_sequences: float) -> None:
        in_pattern = pattern > 0
        if num_sequences := int(
            min(max_sequences, (demand[in_pattern] // pattern[in_pattern]).min())
        ):
            demand[in_pattern] -= num_sequences * pattern[in_pattern]
            plan.append(
                Pattern(tuple(np.repeat(lengths, pattern).tolist()), num_sequences)
            )

    for pattern, amount in zip(patterns, amounts):
        add_pattern(pattern, amount + ROUNDING_TOLERANCE)
    while demand.any():
        add_pattern(_first_fit(lengths, demand, capacity), np.inf)
    return plan


def solve_relaxation(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns (one per row) and their fractional amounts that meet ``demand`` with the fewest sequences.

    Solves the LP relaxation by revised simplex with column generation: the basis gives a dual price for each
    length, and a knapsack subproblem finds patterns whose value exceeds their cost of one sequence.
    """
    basis = _build_greedy_basis(lengths, demand, capacity)
    lower_bound = lengths @ demand / capacity
    costs = deque([np.inf] * MAX_STALLED_ROUNDS, MAX_STALLED_ROUNDS)
    while True:
        dual_prices = basis.inverse.sum(axis=0)
        candidates = find_best_patterns(lengths, dual_prices, capacity)
        candidate_values = candidates @ dual_prices
        costs.append(basis.amounts.sum())
        lower_bound = max(lower_bound, costs[-1] / candidate_values.max())
        if min(costs[-1] - lower_bound, costs[0] - costs[-1]) <= max(
            OPTIMALITY_GAP * lower_bound, 0.5
        ):
            return basis.patterns, basis.amounts
        for _ in range(PIVOTS_PER_ROUND):
            entering = candidate_values.argmax()
            if candidate_values[entering] <= 1 + ROUNDING_TOLERANCE:
                break
            row = basis.pivot(candidates[entering])
            candidate_values -= (candidate_values[entering] - 1) * (
                candidates @ basis.inverse[row]
            )


def find_best_patterns(
    lengths: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Find the highest-value pattern containing each length (unbounded knapsack). ``lengths`` must be descending."""
    best_values = np.zeros(capacity + 1)
    best_patterns = np.zeros((capacity + 1, len(lengths)))
    for sub_capacity in range(lengths[-1], capacity + 1):
        start = np.searchsorted(-lengths, -sub_capacity)
        candidate_values = (
            dual_prices[start:] + best_values[sub_capacity - lengths[start:]]
        )
        best_idx = candidate_values.argmax()
        if candidate_values[best_idx] > 0:
            best_values[sub_capacity] = candidate_values[best_idx]
            best_patterns[sub_capacity] = best_patterns[
                sub_capacity - lengths[start + best_idx]
            ]
            best_patterns[sub_capacity, start + best_idx] += 1
    return best_patterns[capacity - lengths] + np.eye(len(lengths))


class _Basis:
    """Simplex basis with one pattern per length and amounts that meet demand. Starts with one item per sequence."""

    def __init__(self, demand: np.ndarray):
        self.patterns = np.eye(len(demand), dtype=np.int64)
        self.inverse = np.eye(len(demand))
        self.amounts = demand.astype(float)

    def pivot(self, pattern: np.ndarray) -> int:
        """Pivot ``pattern`` into the basis at its maximum feasible amount and return the leaving row's index."""
        nonzero_indices = np.flatnonzero(pattern)
        direction = self.inverse[:, nonzero_indices] @ pattern[nonzero_indices]
        direction[np.abs(direction) < ROUNDING_TOLERANCE] = 0
        positive_rows = np.flatnonzero(direction > 0)
        nonzero_rows = np.flatnonzero(direction)
        leaving = positive_rows[
            (
                (self.amounts[positive_rows] + ROUNDING_TOLERANCE)
                / direction[positive_rows]
            ).argmin()
        ]
        pivot_row = self.inverse[leaving] / direction[leaving]
        amount = self.amounts[leaving] / direction[leaving]
        self.inverse[nonzero_rows] -= np.outer(direction[nonzero_rows], pivot_row)
        self.amounts = np.maximum(self.amounts - amount * direction, 0)
        self.patterns[leaving], self.inverse[leaving], self.amounts[leaving] = (
            pattern,
            pivot_row,
            amount,
        )
        return leaving


def _first_fit(lengths: np.ndarray, available: np.ndarray, capacity: int) -> np.ndarray:
    """Build a first-fit decreasing pattern by repeatedly adding the longest available item that fits."""
    pattern = np.zeros(len(lengths), np.int64)
    while (fits := (lengths <= capacity) & (pattern < available)).any():
        longest_idx = fits.argmax()
        pattern[longest_idx] = min(
            available[longest_idx], capacity // lengths[longest_idx]
        )
        capacity -= pattern[longest_idx] * lengths[longest_idx]
    return pattern


def _build_greedy_basis(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> _Basis:
    """Build a warm-start basis from first-fit patterns over the lengths with remaining demand."""
    basis = _Basis(demand)
    has_demand = np.ones(len(lengths), bool)
    while has_demand.any():
        has_demand[
            basis.pivot(_first_fit(lengths, has_demand * capacity, capacity))
        ] = False
    return basis
