"""Plan for packing pieces of known lengths into sequences of a fixed capacity.

Works on the histogram of lengths, so its cost depends on the capacity and not
on the number of pieces.  Patterns of two or three lengths that fill a
sequence exactly are fitted to the histogram by non-negative least squares and
rounded down to whole repeat counts; pieces left over are packed best fit first.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np

FITS = 2


def enumerate_patterns(counts: np.ndarray) -> np.ndarray:
    """All rows (a, b, c), a >= b >= c, of present lengths that sum to the capacity; c = 0 in pairs.

    There are about capacity ** 2 / 12 at most, 350,000 for sequences of 2048 tokens.
    """
    capacity = len(counts) - 1
    present = counts > 0
    a = np.arange(capacity - 1, (capacity - 1) // 2, -1)
    pairs = np.stack([a, capacity - a, np.zeros_like(a)], 1)
    usable = present.copy()
    usable[0] = True
    found = [pairs[usable[pairs].all(1)]]
    for c in np.flatnonzero(present[: capacity // 3 + 1]):
        if c:
            b = np.arange(c, (capacity - c) // 2 + 1)
            b = b[present[b] & present[capacity - c - b]]
            found.append(np.stack([capacity - c - b, b, np.full_like(b, c)], 1))
    return np.concatenate(found)


def fit_counts(patterns: np.ndarray, counts: np.ndarray, steps: int = 300) -> np.ndarray:
    """Repeats x >= 0 of each pattern that bring the lengths used closest to ``counts`` (accelerated projected gradient).

    Errors weigh by length: a long piece left over costs a sequence, a short one fits in anywhere.
    """
    weights = np.arange(len(counts)) / len(counts)
    used = lambda x: sum(np.bincount(patterns[:, k], x, len(counts)) for k in range(3)) * weights
    back = lambda r: (r * weights)[patterns].sum(1)
    goal = counts * weights
    v = np.ones(len(patterns))
    for _ in range(20):  # the largest curvature, for the step length
        v = back(used(v))
        curvature = np.linalg.norm(v)
        v /= curvature
    x = y = np.zeros(len(patterns))
    momentum = 1.0
    for _ in range(steps):
        new = np.maximum(y - back(used(y) - goal) / (1.05 * curvature), 0)
        after = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        y = new + (momentum - 1) / after * (new - x)
        x, momentum = new, after
    return x


class _Plan:
    """Placements (length, first rank, number, first sequence, offset): piece ``rank`` of a length goes to sequence + rank - first."""

    def __init__(self, counts: np.ndarray):
        self.left, self.next, self.sequences, self.rows = counts.astype(np.int64), np.zeros(len(counts), np.int64), 0, []

    def place(self, length: int, number: int, sequence: int, offset: int) -> None:
        self.rows.append((length, int(self.next[length]), number, sequence, offset))
        self.next[length] += number
        self.left[length] -= number


def _pack_rest(plan: _Plan) -> None:
    """Best fit, longest pieces first, taking equal pieces and equally full sequences together."""
    capacity = len(plan.left) - 1
    free, sizes = defaultdict(list), []  # room left -> [(first sequence, number)]

    def keep(room: int, sequence: int, number: int) -> None:
        if room and number:
            if not free[room]:
                insort(sizes, room)
            free[room].append((sequence, number))

    for length in range(capacity, 0, -1):
        while n := int(plan.left[length]):
            at = bisect_left(sizes, length)
            if at < len(sizes):
                room = sizes[at]
                sequence, number = free[room].pop()
                if not free[room]:
                    sizes.pop(at)
            else:
                room, sequence, number = capacity, plan.sequences, -(-n // (capacity // length))
                plan.sequences += number
            each = min(room // length, n)
            filled = min(number, n // each)
            for k in range(each):
                plan.place(length, filled, sequence, capacity - room + k * length)
            keep(room - each * length, sequence, filled)
            keep(room, sequence + filled, number - filled)


def plan_sequences(counts: np.ndarray) -> np.ndarray:
    """Placement rows, as in :class:`_Plan`, for ``counts[length]`` pieces of each length up to the capacity."""
    plan, capacity = _Plan(counts), len(counts) - 1
    if full := int(plan.left[capacity]):
        plan.place(capacity, full, 0, 0)
        plan.sequences = full
    for _ in range(FITS):  # what rounding down leaves over is fitted again
        patterns = enumerate_patterns(plan.left)
        patterns = patterns[np.lexsort(patterns.T)]
        repeats = np.floor(fit_counts(patterns, plan.left)).astype(np.int64) if len(patterns) else np.zeros(0, np.int64)
        for k in np.flatnonzero(repeats):
            lengths = [int(x) for x in patterns[k] if x]
            number = min([int(repeats[k]), *(int(plan.left[x]) // lengths.count(x) for x in lengths)])
            if number:
                offset = 0
                for x in lengths:
                    plan.place(x, number, plan.sequences, offset)
                    offset += x
                plan.sequences += number
    _pack_rest(plan)
    return np.array(plan.rows, np.int64).reshape(-1, 5)
