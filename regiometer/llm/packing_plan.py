"""Plan the bin packing of sequences using only a histogram of piece lengths.

Implements the linear grouping scheme of Fernandez de la Vega and Lueker (1981). Input and output
sizes are bounded by the sequence capacity, regardless of the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-7


class Layout(NamedTuple):
    """`count` sequences with the same `(length, repeats)` contents and free capacity `room`."""

    room: int
    contents: tuple[tuple[int, int], ...]
    count: int

    def adding(self, length: int, repeats: int, count: int) -> "Layout":
        return Layout(
            self.room - length * repeats, (*self.contents, (length, repeats)), count
        )


def plan_layouts(
    histogram: Mapping[int, int], capacity: int, n_groups: int, large_fraction: float
) -> list[Layout]:
    """Return layouts with exactly one slot for each piece in `histogram`.

    Pieces longer than `large_fraction` of the capacity are sorted into `n_groups` equal-sized
    groups and rounded up to their group's maximum length. This leaves few enough sizes for a linear
    program to find the best mix of configurations. Actual lengths then replace the rounded ones.
    Small pieces, and any left over from rounding the LP solution down, are packed by best fit.
    """
    large_counts = {
        n: count
        for n, count in histogram.items()
        if large_fraction * capacity < n < capacity
    }
    queues = _build_linear_groups(large_counts, n_groups)
    sizes = np.array(list(queues), np.int64)
    demand = np.array(
        [sum(count for _, count in queue) for queue in queues.values()], float
    )

    layouts = []
    for configuration, count in _solve_configuration_lp(sizes, demand, capacity):
        open_layouts = [Layout(capacity, (), count)]
        for size in np.repeat(sizes, configuration):
            open_layouts = [
                filled
                for layout in open_layouts
                for filled in _fill_layout(layout, queues[size])
            ]
        layouts += [layout for layout in open_layouts if layout.contents]

    unassigned = Counter(
        {n: count for n, count in histogram.items() if n not in large_counts}
    )
    for queue in queues.values():
        for length, count in queue:
            unassigned[length] += count
    return _pack_best_fit(layouts, unassigned, capacity)


def _build_linear_groups(
    histogram: Mapping[int, int], n_groups: int
) -> dict[int, deque]:
    """Map each rounded size to the `(length, count)` pairs rounded up to it, longest first.

    No rounding is needed when there are at most `n_groups` distinct lengths.
    """
    if len(histogram) <= n_groups:
        return {
            length: deque([(length, count)])
            for length, count in sorted(histogram.items())
        }
    per_group = -(-sum(histogram.values()) // n_groups)
    queues: dict[int, deque] = {}
    size = free_slots = 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                size, free_slots = length, per_group
            n_assigned = min(count, free_slots)
            queues.setdefault(size, deque()).append((length, n_assigned))
            count, free_slots = count - n_assigned, free_slots - n_assigned
    return queues


def _solve_configuration_lp(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Find the configuration counts that meet demand with the fewest sequences, then round down.

    Uses the simplex method with column generation (Gilmore and Gomory, 1961).
    """
    if not len(sizes):
        return []
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / basis.diagonal())
    # Equal demands make the LP degenerate; a small perturbation prevents cycling.
    perturbed_demand = demand / demand.max() + np.random.default_rng(0).uniform(
        0, 1e-4, len(sizes)
    )
    while True:
        dual_prices = inverse.sum(axis=0)
        entering = _solve_knapsack(sizes, dual_prices, capacity)
        if dual_prices @ entering <= 1 + _TOLERANCE:
            break
        direction = inverse @ entering
        eligible = np.flatnonzero(direction > _TOLERANCE)
        leaving = eligible[
            np.argmin((inverse @ perturbed_demand)[eligible] / direction[eligible])
        ]
        pivot_row = inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot_row)
        inverse[leaving], basis[leaving] = pivot_row, entering
    counts = np.floor(inverse @ demand + _TOLERANCE)
    return [(row, int(count)) for row, count in zip(basis, counts) if count > 0]


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve the unbounded knapsack: return the count of each size that maximises total price."""
    # Indices are offset by `capacity`; lower ones represent negative, infeasible capacities.
    best_value = np.concatenate([np.full(capacity, -np.inf), np.zeros(2 * capacity)])
    step = sizes.min()
    windows = np.lib.stride_tricks.sliding_window_view(best_value, step)
    for capacity_idx in range(capacity + step, 2 * capacity + 1, step):
        candidate_values = windows[capacity_idx - sizes] + prices[:, None]
        best_value[capacity_idx : capacity_idx + step] = candidate_values.max(
            axis=0, initial=0
        )
    counts = np.zeros_like(sizes)
    capacity_idx = 2 * capacity
    while best_value[capacity_idx] > 0:
        best_item = np.argmax(best_value[capacity_idx - sizes] + prices)
        counts[best_item] += 1
        capacity_idx -= sizes[best_item]
    return counts


def _fill_layout(layout: Layout, queue: deque) -> Iterator[Layout]:
    """Assign one piece from `queue` to each of the layout's sequences, stopping if it runs out."""
    n_remaining = layout.count
    while n_remaining and queue:
        length, count = queue.popleft()
        n_assigned = min(count, n_remaining)
        if count > n_assigned:
            queue.appendleft((length, count - n_assigned))
        n_remaining -= n_assigned
        yield layout.adding(length, 1, n_assigned)
    if n_remaining:
        yield layout._replace(count=n_remaining)


def _pack_best_fit(
    layouts: list[Layout], histogram: Mapping[int, int], capacity: int
) -> list[Layout]:
    """Pack by best-fit decreasing: add pieces, longest first, to the fullest sequence they fit."""
    layouts = sorted(layouts)
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            index = bisect_left(layouts, (length,))
            layout = (
                layouts.pop(index)
                if index < len(layouts)
                else Layout(capacity, (), count)
            )
            repeats = min(layout.room // length, count)
            n_filled = min(layout.count, count // repeats)
            insort(layouts, layout.adding(length, repeats, n_filled))
            if layout.contents and layout.count > n_filled:
                insort(layouts, layout._replace(count=layout.count - n_filled))
            count -= repeats * n_filled
    return layouts
