"""Compute a bin packing plan for training sequences from the histogram of piece lengths.

Implements the linear grouping scheme of Fernandez de la Vega and Lueker, "Bin packing can be solved within
1 + epsilon in linear time" (1981). The histogram has at most one entry per possible length, and identical
sequences share one `PackingLayout`, so time and memory are independent of corpus size.
"""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np

TOLERANCE = 1e-7
# Column generation stops once the relative improvement falls below this threshold.
OPTIMALITY_GAP = 5e-4
MAX_PRICING_PASSES = 300
PRICING_CACHE_PASSES = 15


@dataclass(frozen=True)
class PackingLayout:
    """A group of ``count`` identical sequences, each holding ``lengths[n]`` pieces of length ``n``."""

    count: int
    lengths: Counter[int]

    @property
    def used(self) -> int:
        return sum(length * num_pieces for length, num_pieces in self.lengths.items())


def plan_layouts(
    histogram: Mapping[int, int], capacity: int, groups: int, small: int
) -> list[PackingLayout]:
    """Return layouts that together hold exactly the pieces in a length-to-count histogram.

    Pieces longer than ``small`` are sorted by length, split into ``groups`` groups of equal count, and rounded
    up to the maximum length in their group. A linear program (LP) selects configurations of the rounded sizes,
    which are then filled with the original lengths. Small pieces, and any left over from rounding down the LP
    solution, are packed into the remaining space by best-fit decreasing. Full-length pieces get their own sequence.
    """
    layouts = (
        [PackingLayout(histogram[capacity], Counter({capacity: 1}))]
        if histogram.get(capacity)
        else []
    )
    unassigned = Counter(
        {length: count for length, count in histogram.items() if length <= small}
    )
    queues_by_size = build_linear_groups(
        {n: count for n, count in histogram.items() if small < n < capacity}, groups
    )
    if queues_by_size:
        sizes = np.array(list(queues_by_size))
        demand = np.array(
            [sum(count for _, count in queue) for queue in queues_by_size.values()],
            float,
        )
        for configuration, count in _solve_configuration_lp(sizes, demand, capacity):
            slot_queues = [
                queues_by_size[size]
                for size in np.repeat(sizes, configuration).tolist()
            ]
            layouts.extend(_fill_configuration(slot_queues, count))
        for queue in queues_by_size.values():
            for length, count in queue:
                unassigned[length] += count
    return _best_fit_decreasing(layouts, unassigned, capacity)


def build_linear_groups(
    histogram: Mapping[int, int], groups: int
) -> dict[int, deque[tuple[int, int]]]:
    """Map each rounded size to a queue of its original (length, count) pairs, longest first."""
    per_group = -(-sum(histogram.values()) // groups)
    queues_by_size: dict[int, deque[tuple[int, int]]] = {}
    size = free_slots = 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                size, free_slots = length, per_group
            assigned = min(count, free_slots)
            queues_by_size.setdefault(size, deque()).append((length, assigned))
            count = count - assigned
            free_slots = free_slots - assigned
    return queues_by_size


def _solve_configuration_lp(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Solve the configuration LP using the simplex method with column generation, and round the solution down.

    Dual prices are smoothed toward each size's fraction of the capacity, which favors tight configurations and
    stabilizes the search. Smoothing is reduced whenever progress stalls. Every intermediate basis is feasible,
    so stopping early may use extra sequences but never drops a piece.
    """
    basis = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / (capacity // sizes))
    # Perturb the demand slightly to prevent cycling among degenerate bases.
    solution = demand * np.linspace(1, 1 + 1e-7, len(sizes)) / (capacity // sizes)
    lower_bound = (demand * sizes).sum() / capacity
    smoothing = 0.9
    column_pool = np.empty((capacity // sizes.min(), 0), int)
    for _ in range(MAX_PRICING_PASSES):
        if solution.sum() <= lower_bound * (1 + OPTIMALITY_GAP) or smoothing < 0:
            break
        prices = basis_inverse.sum(axis=0)
        previous_objective = solution.sum()
        new_columns = _solve_pricing_knapsack(
            sizes, smoothing * sizes / capacity + (1 - smoothing) * prices, capacity
        )
        column_pool = np.hstack([new_columns, column_pool])[
            :, : PRICING_CACHE_PASSES * len(sizes)
        ]
        for _ in sizes:
            column_values = np.append(prices, 0)[column_pool].sum(axis=0)
            if column_values.max() <= 1 + OPTIMALITY_GAP:
                break
            entering = column_pool[:, column_values.argmax()]
            entering = entering[entering >= 0]
            direction = basis_inverse[:, entering].sum(axis=1)
            ratios = np.where(
                direction > TOLERANCE,
                solution / np.maximum(direction, TOLERANCE),
                np.inf,
            )
            leaving = ratios.argmin()
            pivot_row = basis_inverse[leaving] / direction[leaving]
            basis_inverse -= direction[:, None] * pivot_row
            solution = np.maximum(solution - ratios[leaving] * direction, 0)
            basis_inverse[leaving], solution[leaving] = pivot_row, ratios[leaving]
            basis[leaving] = np.bincount(entering, minlength=len(sizes))
            prices = prices - (column_values.max() - 1) * pivot_row
        if solution.sum() >= previous_objective * (1 - OPTIMALITY_GAP):
            smoothing = round(smoothing - 0.1, 1)
    return [
        (configuration, int(count + 1e-3))
        for configuration, count in zip(basis, solution, strict=True)
    ]


def _solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value configuration containing each size, via an unbounded knapsack on the remaining capacity.

    Each configuration is a column of indices into ``sizes``, padded with -1.
    """
    best_value = np.zeros(capacity + 1)
    best_item = np.full(capacity + 1, -1)
    for start in range(sizes.min(), capacity + 1, sizes.min()):
        capacities = np.arange(start, min(start + sizes.min(), capacity + 1))
        remaining = capacities[:, None] - sizes
        candidate_values = np.where(
            remaining >= 0, best_value[np.maximum(remaining, 0)] + prices, 0
        )
        best_value[capacities] = np.maximum(candidate_values.max(axis=1), 0)
        best_item[capacities] = np.where(
            best_value[capacities] > 0, candidate_values.argmax(axis=1), -1
        )

    selected = [np.arange(len(sizes))]
    capacities = capacity - sizes
    while len(selected) < capacity // sizes.min():
        selected.append(best_item[capacities])
        capacities = capacities - np.append(sizes, 0)[selected[-1]]
    return np.array(selected)


def _fill_configuration(
    slot_queues: list[deque[tuple[int, int]]], count: int
) -> Iterator[PackingLayout]:
    """Fill ``count`` sequences of one configuration with original lengths popped from each slot's queue."""
    slot_runs = [_pop_lengths(queue, count) for queue in slot_queues]
    while slot_runs := [runs for runs in slot_runs if runs]:
        num_sequences = min(runs[0][1] for runs in slot_runs)
        yield PackingLayout(
            num_sequences,
            Counter(_pop_lengths(runs, num_sequences)[0][0] for runs in slot_runs),
        )


def _pop_lengths(
    queue: deque[tuple[int, int]], num_pieces: int
) -> deque[tuple[int, int]]:
    popped: deque[tuple[int, int]] = deque()
    while num_pieces and queue:
        length, count = queue.popleft()
        if count > num_pieces:
            queue.appendleft((length, count - num_pieces))
        popped.append((length, min(count, num_pieces)))
        num_pieces -= popped[-1][1]
    return popped


def _best_fit_decreasing(
    layouts: list[PackingLayout], histogram: Mapping[int, int], capacity: int
) -> list[PackingLayout]:
    """Add pieces in decreasing length order, placing each in the fullest sequence that can hold it."""
    by_free_space: list[list[PackingLayout]] = [[] for _ in range(capacity + 1)]

    def add_layout(layout: PackingLayout) -> None:
        if layout.count and layout.lengths:
            by_free_space[capacity - layout.used].append(layout)

    for layout in layouts:
        add_layout(layout)
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            free_space = next(
                (space for space in range(length, capacity) if by_free_space[space]),
                capacity,
            )
            target = (
                by_free_space[free_space].pop()
                if free_space < capacity
                else PackingLayout(count, Counter())
            )
            per_sequence = min(free_space // length, count)
            num_filled = min(target.count, count // per_sequence)
            add_layout(PackingLayout(target.count - num_filled, target.lengths))
            add_layout(
                PackingLayout(
                    num_filled, target.lengths + Counter({length: per_sequence})
                )
            )
            count -= num_filled * per_sequence
    return [layout for bucket in by_free_space for layout in bucket]
