"""Plan how to pack pieces into sequences using only the histogram of their lengths.

The algorithm is non-negative least squares histogram packing (Krell et al., 2021). Runtime and
plan size depend on the sequence capacity, not on the number of pieces.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from operator import attrgetter

import numpy as np

LENGTH_CLASSES = 128
PATTERN_DEPTH = 4

_TOLERANCE = 1e-12
_STEPS_PER_CLASS = 20


@dataclass(frozen=True)
class Layout:
    """A layout shared by ``count`` sequences: ordered (length, copies) runs and free capacity."""

    count: int
    room: int
    runs: tuple[tuple[int, int], ...] = ()

    def extended(self, count: int, length: int, copies: int = 1) -> "Layout":
        """Return a layout for ``count`` sequences with ``copies`` pieces of ``length`` appended."""
        return Layout(
            count, self.room - length * copies, (*self.runs, (length, copies))
        )


def length_patterns(total: int, depth: int, max_part: int) -> Iterator[tuple[int, ...]]:
    """Yield all non-increasing tuples of ``depth`` integers in [0, max_part] summing to total."""
    if depth == 0:
        yield ()
        return
    for first in range(min(total, max_part), -(-total // depth) - 1, -1):
        for rest in length_patterns(total - first, depth - 1, first):
            yield first, *rest


def fit_pattern_counts(patterns: np.ndarray, demand: np.ndarray) -> np.ndarray:
    """Fit a repeat count per pattern so the slots match the demand of each length class except 0.

    This is the Lawson-Hanson active-set method. It selects no more patterns than there are classes,
    so rounding the result introduces little error.
    """
    scale = max(demand[1:].max(), 1)
    target = demand[1:] / scale
    one_hot = np.eye(len(demand))[:, 1:]
    active = np.empty(0, int)
    weights = np.empty(0)
    residual = target
    for _ in range(_STEPS_PER_CLASS * len(demand)):
        gains = np.append(0.0, residual)[patterns].sum(axis=1)
        gains[active] = 0.0
        if gains.max() <= np.sqrt(_TOLERANCE):
            break
        active = np.append(active, gains.argmax())
        weights = np.append(weights, 0.0)
        while True:
            slot_counts = one_hot[patterns[active]].sum(axis=1)
            solution = np.linalg.solve(
                slot_counts @ slot_counts.T, slot_counts @ target
            )
            if (solution >= 0).all():
                break
            negative = solution < 0
            weights += (weights[negative] / (weights - solution)[negative]).min() * (
                solution - weights
            )
            active = active[weights > _TOLERANCE]
            weights = weights[weights > _TOLERANCE]
        weights = solution
        residual = target - solution @ slot_counts
    return np.bincount(active, weights * scale, len(patterns))


class _PiecePool:
    """Counts of unassigned pieces by length."""

    def __init__(self, histogram: Mapping[int, int]):
        self.counts = {length: count for length, count in histogram.items() if count}
        self._lengths = sorted(self.counts)

    def take_longest(
        self, max_length: int, num_pieces: int
    ) -> Iterator[tuple[int, int]]:
        """Remove up to ``num_pieces`` of the longest pieces that fit, yielding (length, count)."""
        while num_pieces and (index := bisect_right(self._lengths, max_length)):
            length = self._lengths[index - 1]
            taken = min(num_pieces, self.counts[length])
            num_pieces -= taken
            self.counts[length] -= taken
            if not self.counts[length]:
                del self.counts[length], self._lengths[index - 1]
            yield length, taken


def _fill_pattern(
    slot_limits: list[int], empty_layout: Layout, pool: _PiecePool
) -> list[Layout]:
    """Fill each slot with the longest piece that fits both its limit and the remaining capacity."""
    layouts = [empty_layout]
    for limit in slot_limits:
        next_layouts = []
        for layout in layouts:
            taken = list(pool.take_longest(min(limit, layout.room), layout.count))
            next_layouts += [layout.extended(count, length) for length, count in taken]
            if unfilled := layout.count - sum(count for _, count in taken):
                next_layouts.append(replace(layout, count=unfilled))
        layouts = next_layouts
    return [layout for layout in layouts if layout.runs]


def _best_fit(
    layouts: list[Layout], residuals: Mapping[int, int], capacity: int
) -> list[Layout]:
    """Add each residual piece, longest first, to the fullest sequence it fits in."""
    by_room = attrgetter("room")
    layouts = sorted(layouts, key=by_room)
    for length, remaining in sorted(residuals.items(), reverse=True):
        while remaining:
            index = bisect_left(layouts, length, key=by_room)
            target = (
                layouts.pop(index)
                if index < len(layouts)
                else Layout(remaining, capacity)
            )
            copies = min(target.room // length, remaining)
            count = min(target.count, remaining // copies)
            remaining -= count * copies
            insort(layouts, target.extended(count, length, copies), key=by_room)
            if target.runs and count < target.count:
                insort(
                    layouts, replace(target, count=target.count - count), key=by_room
                )
    return layouts


def _pack_residuals(
    layouts: list[Layout], residuals: Mapping[int, int], capacity: int
) -> list[Layout]:
    """Pack residuals by best fit, also repacking underfilled sequences if that saves sequences."""
    repack_counts = Counter(residuals)
    for layout in filter(attrgetter("room"), layouts):
        for length, copies in layout.runs:
            repack_counts[length] += copies * layout.count
    plans = (
        _best_fit(layouts, residuals, capacity),
        _best_fit(
            [layout for layout in layouts if not layout.room], repack_counts, capacity
        ),
    )
    return min(plans, key=lambda plan: sum(layout.count for layout in plan))


def plan_sequences(
    histogram: Mapping[int, int],
    capacity: int,
    classes: int = LENGTH_CLASSES,
    depth: int = PATTERN_DEPTH,
) -> list[Layout]:
    """Return layouts with exactly one slot for each piece in the length histogram.

    Lengths are rounded into ``classes`` buckets, and a pattern is a combination of up to ``depth``
    buckets that fills a sequence. Pattern repeat counts are fitted to the histogram and rounded
    down. Slots are then filled by actual piece length, with the last slot taking the longest piece
    that still fits. Residual pieces are packed last.
    """
    if any(length is None or not 0 < length <= capacity for length in histogram):
        raise ValueError(f"every length must be from 1 to {capacity}")
    classes = min(classes, capacity)
    class_upper_bounds = (2 * np.arange(classes + 1) + 1) * capacity // (2 * classes)
    class_indices = np.searchsorted(class_upper_bounds, list(histogram))
    demand = np.bincount(class_indices, list(histogram.values()), classes + 1)
    patterns = np.array(list(length_patterns(classes, depth, classes)))
    repeats = np.floor(fit_pattern_counts(patterns, demand).round(6)).astype(np.int64)

    pool, layouts = _PiecePool(histogram), []
    for pattern, count in zip(
        patterns[repeats > 0], repeats[repeats > 0].tolist(), strict=True
    ):
        slot_limits = [
            *class_upper_bounds[pattern[pattern > 0][:-1]].tolist(),
            capacity,
        ]
        layouts += _fill_pattern(slot_limits, Layout(count, capacity), pool)
    return _pack_residuals(layouts, pool.counts, capacity)
