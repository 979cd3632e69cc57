"""Plan sequence packing from a histogram of piece lengths, using non-negative least squares.

Follows Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). The cost and
the plan size depend only on the window size, not on the number of pieces.
"""

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A sequence layout, given as piece counts by length, that is used for `repeats` sequences."""

    pieces: Counter[int]
    repeats: int


def plan_sequences(
    histogram: np.ndarray, depth: int = 3, n_buckets: int = 256
) -> list[PackingPattern]:
    """Return patterns that use every piece exactly once. `histogram[n]` counts pieces of length n, up to the window.

    Lengths are rounded up to one of `n_buckets` sizes, and every combination of at most `depth` sizes that fills
    the window is enumerated. Least squares finds the repeat counts that best match the histogram. The counts
    are rounded and filled with actual pieces while available; the remaining pieces are packed greedily.
    """
    window = len(histogram) - 1
    remaining = histogram.astype(np.int64)
    n_buckets = min(n_buckets, window)
    buckets = -(-np.arange(window + 1) * n_buckets // window)
    combinations = list(_integer_partitions(n_buckets, depth, n_buckets))
    matrix = np.zeros((n_buckets, len(combinations)))
    for column, sizes in enumerate(combinations):
        np.add.at(matrix[:, column], np.array(sizes) - 1, 1)
    repeats = np.rint(
        nonnegative_least_squares(
            matrix, np.bincount(buckets, remaining, n_buckets + 1)[1:]
        )
    ).astype(np.int64)

    initial_patterns = []
    for column in np.flatnonzero(repeats):
        initial_patterns += _fill_slots(
            [np.flatnonzero(buckets == size) for size in combinations[column]],
            int(repeats[column]),
            remaining,
        )
    patterns = [
        filled
        for pattern in initial_patterns
        for filled in _fill_remaining_capacity(pattern, remaining)
    ]
    while remaining.any():
        patterns.append(
            next(
                _fill_remaining_capacity(
                    PackingPattern(Counter(), int(remaining.sum())), remaining
                )
            )
        )
    return patterns


def nonnegative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the x >= 0 that minimizes `||matrix @ x - target||`, using the Lawson-Hanson active-set method.

    The solution has no more positive entries than the matrix has rows, so rounding it introduces little error.
    """
    solution = np.zeros(matrix.shape[1])
    passive_set = np.zeros(0, int)
    tolerance = 1e-9 * max(1.0, np.abs(target).max())
    for _ in range(3 * matrix.shape[1]):
        gradient = (target - matrix[:, passive_set] @ solution[passive_set]) @ matrix
        gradient[passive_set] = 0
        if gradient.max() <= tolerance:
            break
        passive_set = np.append(passive_set, gradient.argmax())
        while True:
            columns = matrix[:, passive_set]
            current = solution[passive_set]
            optimum = np.linalg.solve(columns.T @ columns, target @ columns)
            if (optimum >= 0).all():
                solution[passive_set] = optimum
                break
            # Step toward the unconstrained optimum until the first entry reaches 0, then fix that entry at 0.
            steps = np.divide(
                current,
                current - optimum,
                out=np.full(len(passive_set), np.inf),
                where=optimum < 0,
            )
            solution[passive_set] = np.maximum(
                current + steps.min() * (optimum - current), 0
            )
            solution[passive_set[steps.argmin()]] = 0
            passive_set = np.delete(passive_set, steps.argmin())
    return solution


def _integer_partitions(
    total: int, max_parts: int, max_value: int
) -> Iterator[tuple[int, ...]]:
    """Yield the partitions of `total` into at most `max_parts` non-increasing parts, none above `max_value`."""
    if total == 0:
        yield ()
    elif max_parts > 0:
        for first in range(min(total, max_value), -(-total // max_parts) - 1, -1):
            yield from (
                (first, *rest)
                for rest in _integer_partitions(total - first, max_parts - 1, first)
            )


def _consume_pieces(
    pieces: Counter[int], max_repeats: int, remaining: np.ndarray
) -> int:
    """Subtract `pieces` from the histogram in place, up to `max_repeats` times, and return the number of repeats."""
    repeats = min(
        [
            max_repeats,
            *(int(remaining[length]) // count for length, count in pieces.items()),
        ]
    )
    for length, count in pieces.items():
        remaining[length] -= repeats * count
    return repeats


def _fill_slots(
    slots: list[np.ndarray], pending_repeats: int, remaining: np.ndarray
) -> Iterator[PackingPattern]:
    """Yield patterns for a combination, filling each slot with the longest remaining piece among its lengths."""
    while pending_repeats:
        pieces = Counter()
        for lengths in slots:
            available = [
                length
                for length in lengths.tolist()
                if remaining[length] > pieces[length]
            ]
            if not available:
                return
            pieces[available[-1]] += 1
        repeats = _consume_pieces(pieces, pending_repeats, remaining)
        pending_repeats -= repeats
        yield PackingPattern(pieces, repeats)


def _fill_remaining_capacity(
    pattern: PackingPattern, remaining: np.ndarray
) -> Iterator[PackingPattern]:
    """Greedily fill the unused capacity of a pattern's sequences, always taking the longest piece that fits."""
    pending_repeats = pattern.repeats
    while pending_repeats:
        capacity = max_length = (
            len(remaining)
            - 1
            - sum(length * count for length, count in pattern.pieces.items())
        )
        added = Counter()
        while len(
            candidate_lengths := np.flatnonzero(
                remaining[: min(capacity, max_length) + 1]
            )
        ):
            length = int(candidate_lengths[-1])
            added[length] = min(int(remaining[length]), capacity // length)
            capacity = capacity - length * added[length]
            max_length = length - 1
        repeats = _consume_pieces(added, pending_repeats, remaining)
        pending_repeats -= repeats
        yield PackingPattern(pattern.pieces + added, repeats)
