"""Bin packing by linear grouping (Fernandez de la Vega and Lueker), on a histogram of lengths.

1. Sort the large lengths, split them into groups of equal cardinality, and round up within each group.
2. Pack the few resulting sizes by solving the configuration linear program (LP).
3. Replace the rounded sizes with the actual lengths.
4. Add the small items, and any large ones left over from LP rounding, using best-fit decreasing.

Every step operates on counts, so the running time and plan size depend on the capacity and the
number of groups, but not on the number of items.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np

TOLERANCE = 1e-9
# The simplex method stops within this relative gap of the LP optimum, or at the pivot limit.
OPTIMALITY_GAP = 1e-4
PIVOTS_PER_SIZE = 40


class Layout(NamedTuple):
    """A group of ``n_bins`` bins with identical ``content``, given as ``(length, count)`` pairs."""

    n_bins: int
    content: tuple[tuple[int, int], ...] = ()

    @property
    def used(self) -> int:
        return sum(length * count for length, count in self.content)

    def adding(self, n_bins: int, length: int, count: int) -> Layout:
        return Layout(n_bins, (*self.content, (length, count)))


def plan_bins(
    histogram: Mapping[int, int], capacity: int, small_fraction: float, n_groups: int
) -> list[Layout]:
    """Plan bin layouts for ``histogram[length]`` items of each length.

    Items up to ``small_fraction`` of the capacity are treated as small.
    """
    large_counts = {
        length: count
        for length, count in histogram.items()
        if length > small_fraction * capacity
    }
    groups = group_lengths_linearly(large_counts, n_groups)
    sizes = np.array(list(groups), np.int64)
    demands = np.array(
        [sum(count for _, count in members) for members in groups.values()], np.int64
    )

    layouts = []
    for n_bins, configuration in _round_configurations(
        *solve_configurations(sizes, demands, capacity), demands
    ):
        layouts += _assign_actual_lengths(
            n_bins, [groups[size] for size in np.repeat(sizes, configuration).tolist()]
        )

    remaining = Counter(histogram)
    for layout in layouts:
        for length, count in layout.content:
            remaining[length] -= layout.n_bins * count
    return best_fit(layouts, +remaining, capacity)


def group_lengths_linearly(
    histogram: Mapping[int, int], n_groups: int
) -> dict[int, deque[tuple[int, int]]]:
    """Map each rounded size to its ``(length, count)`` members, merging groups that round to the same size."""
    cardinality = math.ceil(sum(histogram.values()) / n_groups)
    groups: dict[int, deque[tuple[int, int]]] = {}
    free_slots = 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                members = groups.setdefault(length, deque())
                free_slots = cardinality
            n_assigned = min(count, free_slots)
            members.append((length, n_assigned))
            count = count - n_assigned
            free_slots = free_slots - n_assigned
    return groups


def solve_configurations(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise the fractional bins needed for ``demands``, returning configurations (as rows) and their bin counts.

    Uses the revised simplex method with column generation (Gilmore and Gomory). Every basis is
    feasible, so stopping early may use extra bins but never drops an item.
    """
    items_per_bin = capacity // sizes
    basis = np.diag(items_per_bin)
    inverse = np.diag(1 / items_per_bin)
    bin_counts = demands / items_per_bin
    lower_bound = sizes @ demands / capacity
    column_pool = np.zeros((1, len(sizes)))
    for _ in range(PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = inverse.sum(axis=0)
        column_values = column_pool @ dual_prices
        if column_values.max() <= 1 + OPTIMALITY_GAP:
            column_pool = _solve_knapsack(sizes, dual_prices, capacity)
            column_values = column_pool @ dual_prices
            lower_bound = max(
                lower_bound, bin_counts.sum() / max(column_values.max(), 1)
            )
        if bin_counts.sum() <= lower_bound * (1 + OPTIMALITY_GAP):
            break
        entering = column_pool[column_values.argmax()]
        nonzero = np.flatnonzero(entering)
        direction = inverse[:, nonzero] @ entering[nonzero]
        candidate_rows = np.flatnonzero(direction > 1e-7)
        leaving = candidate_rows[
            np.argmin(bin_counts[candidate_rows] / direction[candidate_rows])
        ]
        pivot_row = inverse[leaving] / direction[leaving]
        step = bin_counts[leaving] / direction[leaving]
        changed_rows = np.flatnonzero(np.abs(direction) > TOLERANCE)
        inverse[changed_rows] -= np.outer(direction[changed_rows], pivot_row)
        bin_counts = np.maximum(bin_counts - step * direction, 0)
        basis[leaving], inverse[leaving], bin_counts[leaving] = (
            entering,
            pivot_row,
            step,
        )
    return basis, bin_counts


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve an unbounded knapsack problem to find the highest-value configuration containing each size."""
    best_values = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for item in np.flatnonzero(prices > TOLERANCE):
        size = sizes[item]
        for free_space in range(size, capacity + 1, size):
            current = best_values[free_space : free_space + size]
            with_item = (
                best_values[free_space - size : free_space - size + len(current)]
                + prices[item]
            )
            last_item[free_space : free_space + size][with_item > current] = item
            np.maximum(current, with_item, out=current)
    configurations = np.eye(len(sizes))
    free_space = capacity - sizes
    while len(active := np.flatnonzero(last_item[free_space] >= 0)):
        items = last_item[free_space[active]]
        configurations[active, items] += 1
        free_space[active] -= sizes[items]
    return configurations


def _round_configurations(
    configurations: np.ndarray, bin_counts: np.ndarray, demands: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Round all bin counts down, then round up by largest fractional part while enough items remain."""
    remaining = demands.copy()
    rounded_down = [
        (int(n_bins + 1e-6), configuration)
        for n_bins, configuration in zip(bin_counts, configurations)
    ]
    fractions = bin_counts - [n_bins for n_bins, _ in rounded_down]
    rounded_up = [
        (1, configurations[index])
        for index in np.argsort(-fractions)
        if fractions[index] > 1e-6
    ]
    for target_bins, configuration in rounded_down + rounded_up:
        is_used = configuration > 0
        if n_bins := min(
            target_bins, int((remaining[is_used] // configuration[is_used]).min())
        ):
            remaining -= n_bins * configuration
            yield n_bins, configuration


def _assign_actual_lengths(
    n_bins: int, slot_groups: Iterable[deque[tuple[int, int]]]
) -> list[Layout]:
    """Fill each slot of ``n_bins`` bins by consuming actual lengths from that slot's group."""
    layouts = [Layout(n_bins)]
    for members in slot_groups:
        filled_layouts = []
        for layout in layouts:
            n_unfilled = layout.n_bins
            while n_unfilled:
                length, count = members.popleft()
                n_assigned = min(n_unfilled, count)
                if n_assigned < count:
                    members.appendleft((length, count - n_assigned))
                filled_layouts.append(layout.adding(n_assigned, length, 1))
                n_unfilled -= n_assigned
        layouts = filled_layouts
    return layouts


def best_fit(
    layouts: Iterable[Layout], histogram: Mapping[int, int], capacity: int
) -> list[Layout]:
    """Assign each item, longest first, to the fullest bin it fits in, opening a new bin if needed."""
    empty_bins = Layout(sum(histogram.values()))
    by_free_space = sorted(
        (capacity - layout.used, layout) for layout in (*layouts, empty_bins)
    )
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            free_space, layout = by_free_space.pop(
                bisect_left(by_free_space, (length,))
            )
            # The selected bin remains the best fit until it has no space for another item of this length.
            items_per_bin = min(free_space // length, count)
            n_bins = min(layout.n_bins, count // items_per_bin)
            insort(
                by_free_space,
                (
                    free_space - items_per_bin * length,
                    layout.adding(n_bins, length, items_per_bin),
                ),
            )
            if n_bins < layout.n_bins:
                insort(
                    by_free_space,
                    (free_space, layout._replace(n_bins=layout.n_bins - n_bins)),
                )
            count -= n_bins * items_per_bin
    return [layout for _, layout in by_free_space if layout.content]
