"""Plan a bin packing from a length histogram by linear grouping (de la Vega and Lueker, 1981).

Sequences with the same layout are planned together, so run time and plan size depend on the
capacity and the number of groups, not on the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-9
_OPTIMALITY_GAP = 1e-4
_PRICINGS_PER_SIZE = 20


class Layout(NamedTuple):
    """A packing pattern shared by ``sequences`` sequences.

    ``contents`` holds (length, piece count) pairs, and ``room`` is each sequence's free capacity.
    """

    room: int
    contents: tuple[tuple[int, int], ...]
    sequences: int

    def adding(self, length: int, num_pieces: int, num_sequences: int) -> Layout:
        """Return a layout for ``num_sequences`` sequences, adding ``num_pieces`` of ``length``."""
        return Layout(
            self.room - length * num_pieces,
            (*self.contents, (length, num_pieces)),
            num_sequences,
        )


def plan_packing(
    histogram: Mapping[int, int],
    capacity: int,
    num_groups: int,
    small_piece_ratio: float,
) -> list[Layout]:
    """Return layouts that hold exactly the pieces in ``histogram``, a map of length to count.

    1. Sort pieces longer than ``small_piece_ratio * capacity`` into ``num_groups`` groups of equal
       cardinality and round them up to their group's maximum. Full-length pieces skip this step.
    2. Solve a linear program for how often to use each configuration of the rounded sizes.
    3. Replace the rounded pieces with actual ones.
    4. Place small pieces, and the few left over from rounding the solution down to integers, by
       best-fit decreasing.
    """
    large_counts = {
        size: n
        for size, n in histogram.items()
        if small_piece_ratio * capacity < size < capacity
    }
    size_groups = group_lengths(large_counts, num_groups)
    demand = [sum(count for _, count in group) for group in size_groups.values()]
    layouts = []
    for configuration, num_sequences in choose_configurations(
        list(size_groups), demand, capacity
    ):
        filled = [Layout(capacity, (), num_sequences)]
        for size in configuration:
            filled = [
                extended
                for layout in filled
                for extended in _assign_group_pieces(layout, size_groups[size])
            ]
        layouts += filled

    remaining = Counter(
        {size: count for size, count in histogram.items() if size not in large_counts}
    )
    for group in size_groups.values():
        for length, count in group:
            remaining[length] += count
    return best_fit(layouts, remaining, capacity)


def group_lengths(
    histogram: Mapping[int, int], num_groups: int
) -> dict[int, deque[tuple[int, int]]]:
    """Map each rounded-up size to its (length, count) runs, merging groups of the same size."""
    cardinality = -(-sum(histogram.values()) // num_groups)
    size_groups, free_slots = {}, 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                group = size_groups.setdefault(length, deque())
                free_slots = cardinality
            num_assigned = min(count, free_slots)
            group.append((length, num_assigned))
            count = count - num_assigned
            free_slots = free_slots - num_assigned
    return size_groups


def choose_configurations(
    sizes: list[int], demand: list[int], capacity: int
) -> list[tuple[list[int], int]]:
    """Return configurations of sizes with integer usage counts that never exceed ``demand``.

    Uses the revised simplex method with knapsack-based column generation (Gilmore and Gomory,
    1961). Every basis is a feasible packing. Stops once a lower bound shows that the optimality gap
    is less than one sequence in 10,000.
    """
    if not sizes:
        return []
    sizes = np.array(sizes)
    demand = np.array(demand, float)
    basis = np.diag(capacity // sizes)
    basis_inv = np.diag(1 / basis.diagonal())
    usage = basis_inv @ demand
    for _ in range(_PRICINGS_PER_SIZE * len(sizes)):
        duals = basis_inv.sum(axis=0)
        columns = _best_configurations(sizes, duals, capacity)
        best_value = (columns @ duals).max()
        lower_bound = max(usage.sum() / max(best_value, 1), demand @ sizes / capacity)
        if usage.sum() <= lower_bound * (1 + _OPTIMALITY_GAP):
            break
        for _ in sizes:
            values = columns @ duals
            if values.max() - 1 < (best_value - 1) / 4:
                break
            column = columns[values.argmax()]
            direction = basis_inv[:, column > 0] @ column[column > 0]
            eligible = np.flatnonzero(direction > _TOLERANCE**0.5)
            leaving = eligible[
                np.argmin((usage[eligible] + _TOLERANCE) / direction[eligible])
            ]
            pivot_row = basis_inv[leaving] / direction[leaving]
            step = usage[leaving] / direction[leaving]
            basis_inv -= np.outer(direction, pivot_row)
            usage = np.maximum(usage - step * direction, 0)
            basis_inv[leaving], usage[leaving], basis[leaving] = pivot_row, step, column
            duals = duals + (1 - direction.sum()) * pivot_row

    selected, remaining = [], demand.astype(np.int64)
    for column, count in zip(basis, usage):
        num_sequences = min(
            int(count + 1e-6), int((remaining[column > 0] // column[column > 0]).min())
        )
        if num_sequences:
            selected.append((np.repeat(sizes, column).tolist(), num_sequences))
            remaining -= num_sequences * column
    return selected


def _best_configurations(
    sizes: np.ndarray, duals: np.ndarray, capacity: int
) -> np.ndarray:
    """For each size, return the item counts of the highest-value configuration containing it."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for item in np.flatnonzero(duals > _TOLERANCE):
        size = sizes[item]
        for start in range(size, capacity + 1, size):
            block = slice(start, min(start + size, capacity + 1))
            new_value = best_value[start - size : block.stop - size] + duals[item]
            improved = new_value > best_value[block]
            best_value[block][improved], last_item[block][improved] = (
                new_value[improved],
                item,
            )
    columns = np.eye(len(sizes))
    free_capacity = capacity - sizes
    while len(active_idx := np.flatnonzero(last_item[free_capacity] >= 0)):
        items = last_item[free_capacity[active_idx]]
        columns[active_idx, items] += 1
        free_capacity[active_idx] -= sizes[items]
    return columns


def _assign_group_pieces(
    layout: Layout, group: deque[tuple[int, int]]
) -> Iterator[Layout]:
    """Yield layouts that add one piece to each sequence of ``layout``, consuming ``group``."""
    remaining = layout.sequences
    while remaining:
        length, count = group.popleft()
        num_assigned = min(count, remaining)
        if num_assigned < count:
            group.appendleft((length, count - num_assigned))
        yield layout.adding(length, 1, num_assigned)
        remaining -= num_assigned


def best_fit(
    layouts: list[Layout], histogram: Mapping[int, int], capacity: int
) -> list[Layout]:
    """Place pieces by best-fit decreasing: into the fullest sequence that fits, or a new one.

    Equal-length pieces are placed in bulk, since a sequence stays the best fit until no more fit.
    """
    layouts = sorted(layouts)
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            idx = bisect_left(layouts, (length,))
            layout = (
                layouts.pop(idx) if idx < len(layouts) else Layout(capacity, (), count)
            )
            per_sequence = min(layout.room // length, count)
            num_filled = min(layout.sequences, count // per_sequence)
            insort(layouts, layout.adding(length, per_sequence, num_filled))
            if layout.contents and num_filled < layout.sequences:
                insort(
                    layouts, layout._replace(sequences=layout.sequences - num_filled)
                )
            count -= per_sequence * num_filled
    return layouts
