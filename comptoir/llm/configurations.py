"""Plan sequence packing from a histogram of piece lengths, so that planning cost does not grow with the corpus.

A *configuration* is a multiset of lengths that fits in one sequence. The LP relaxation assigns a fractional count
to each configuration so that all pieces are packed into the fewest sequences (Gilmore and Gomory, 1961).
It is solved approximately by multiplicative weights, with a knapsack to generate configurations, and then rounded.
"""

from __future__ import annotations

import bisect
import math
from collections import Counter
from typing import NamedTuple

import numpy as np

Configuration = tuple[int, ...]


class _PriceSchedule(NamedTuple):
    """The exponential decay rate of a length's price as it is packed, and the fraction of demand packed per step."""

    learning_rate: float
    step: float
    longest_first: bool = False


_PRICE_SCHEDULES = (
    _PriceSchedule(0.01, 1 / 2, longest_first=True),
    _PriceSchedule(5, 1 / 16),
)
# Stop trying schedules once a solution is within this relative tolerance of the lower bound.
_OPTIMALITY_TOLERANCE = 1e-3
# Initial prices are slightly superlinear in length: short pieces are easy to pack, so they are saved to fill gaps.
_LONG_PIECE_PREMIUM = 0.01
# How far a knapsack solution's price may fall below its upper bound, with and without unused capacity.
_PRICE_TOLERANCE, _GAPLESS_TOLERANCE = 2e-4, 0.03
# After this many attempts on a stale DP table, it is cheaper to recompute the whole table.
_MAX_STALE_WALKS = 50
_ROUNDING_PASSES = 3
_EPSILON = 1e-12


def plan_packing(demand: np.ndarray) -> Counter[Configuration]:
    """Return the number of sequences per configuration, where ``demand[n]`` is the number of pieces of length ``n``.

    The last index of ``demand`` is the sequence capacity. The residual demand after rounding is solved again,
    and the last few pieces are packed with best-fit decreasing.
    """
    demand, plan = demand.copy(), Counter()
    for _ in range(_ROUNDING_PASSES):
        plan += _round_solution(solve_lp_relaxation(demand), demand)
    return plan + best_fit_decreasing(demand)


def solve_lp_relaxation(demand: np.ndarray) -> Counter[Configuration]:
    """Return fractional configuration counts that cover ``demand`` exactly.

    When short pieces can fill every gap, the lengths are already the right prices and a low learning rate works
    best. Higher rates are tried if the result is not close to the lower bound given by the total token count.
    """
    lower_bound = math.ceil(demand @ np.linspace(0, 1, len(demand)))
    solutions = []
    for schedule in _PRICE_SCHEDULES:
        solutions.append(_solve_fractional_cover(demand, schedule))
        if solutions[-1].total() <= lower_bound * (1 + _OPTIMALITY_TOLERANCE):
            break
    return min(solutions, key=Counter.total)


def _solve_fractional_cover(
    demand: np.ndarray, schedule: _PriceSchedule
) -> Counter[Configuration]:
    """Cover the demand using multiplicative weights (Young, 2001), with the lengths' dual prices as the weights.

    Each step adds a small amount of the highest-priced configuration and scales down the prices of its lengths.
    This favours lengths with more of their demand remaining. A fully packed length has a price of zero.
    """
    capacity = len(demand) - 1
    lengths = np.arange(len(demand))
    remaining = demand.astype(float)
    solution = Counter()
    knapsack = _Knapsack(
        (demand > 0) * lengths * (lengths / capacity) ** _LONG_PIECE_PREMIUM
    )
    for longest in np.flatnonzero(demand)[::-1].tolist():
        required = [longest] if schedule.longest_first else []
        while knapsack.prices[longest]:
            configuration = tuple(
                sorted(required + knapsack.fill(capacity - sum(required)), reverse=True)
            )
            counts = Counter(configuration).items()
            step = min(
                min(remaining[length], max(schedule.step * demand[length], n)) / n
                for length, n in counts
            )
            solution[configuration] += step
            for length, n in counts:
                remaining[length] -= step * n
                has_demand = remaining[length] > _EPSILON * demand[length]
                knapsack.prices[length] *= has_demand * math.exp(
                    -schedule.learning_rate * step * n / demand[length]
                )
    return solution


class _Knapsack:
    """A dynamic programming solver for the unbounded knapsack problem over lengths with decreasing ``prices``.

    Stale table entries remain valid upper bounds, so only the entries along a solution's path are recomputed.
    """

    def __init__(self, prices: np.ndarray) -> None:
        self.prices = prices
        self._best = np.zeros(len(prices))
        self._renew_all(len(prices) - 1)

    def fill(self, capacity: int) -> list[int]:
        """Return lengths of near-maximum total price that fit in ``capacity``. Exact fits get a looser tolerance."""
        while True:
            for _ in range(_MAX_STALE_WALKS):
                selected, remaining = [], capacity
                while remaining and (length := self._renew(remaining)):
                    selected.append(length)
                    remaining -= length
                tolerance = _PRICE_TOLERANCE if remaining else _GAPLESS_TOLERANCE
                if self.prices[selected].sum() >= self._best[capacity] * (
                    1 - tolerance
                ):
                    return selected
            self._renew_all(capacity)

    def _renew(self, capacity: int) -> int:
        """Recompute one table entry from the smaller ones and return its first length, or 0 if none fits."""
        prices = self.prices[1 : capacity + 1]
        values = (prices + self._best[capacity - 1 :: -1]) * (prices > 0)
        best_index = int(values.argmax())
        self._best[capacity] = values[best_index]
        return best_index + 1 if values[best_index] else 0

    def _renew_all(self, max_capacity: int) -> None:
        for capacity in range(1, max_capacity + 1):
            self._renew(capacity)


def _round_solution(
    solution: Counter[Configuration], demand: np.ndarray
) -> Counter[Configuration]:
    """Round a fractional solution to integer counts and subtract the packed pieces from ``demand`` in place.

    All counts are rounded down. Exact fits with a remainder above 0.5 are then rounded up if enough pieces remain.
    """
    capacity, plan = len(demand) - 1, Counter()

    def allocate(configuration: Configuration, requested: int) -> None:
        counts = Counter(configuration)
        allocated = min(
            requested,
            *(int(demand[length]) // count for length, count in counts.items()),
        )
        plan[configuration] += allocated
        for length, count in counts.items():
            demand[length] -= allocated * count

    for configuration, amount in solution.items():
        allocate(configuration, int(amount * (1 + _EPSILON)))
    for configuration in sorted(solution, reverse=True):
        if (
            sum(configuration) == capacity
            and solution[configuration] - plan[configuration] > 0.5
        ):
            allocate(configuration, 1)
    return plan


def best_fit_decreasing(demand: np.ndarray) -> Counter[Configuration]:
    """Pack each piece, longest first, into the fullest sequence that has room for it."""
    capacity = len(demand) - 1
    sequences = []
    gaps = []
    for length in np.repeat(np.arange(len(demand)), demand)[::-1].tolist():
        gap_index = bisect.bisect_left(gaps, (length, 0))
        if gap_index == len(gaps):
            gaps.append((capacity, len(sequences)))
            sequences.append([])
        gap, sequence_index = gaps.pop(gap_index)
        sequences[sequence_index].append(length)
        if gap > length:
            bisect.insort(gaps, (gap - length, sequence_index))
    return Counter(map(tuple, sequences))
