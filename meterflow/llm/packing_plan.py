"""Compute a bin-packing plan from a histogram of piece lengths.

Each step repeats one pattern as many times as the counts allow, which nearly or fully exhausts one
length. Runtime and plan size therefore depend on the capacity rather than the corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_MAX_COMPLEMENT_PIECES = 3


class PackingPattern(NamedTuple):
    """A sequence layout repeated `sequences` times. `parts` holds (length, piece count) pairs."""

    parts: tuple[tuple[int, int], ...]
    sequences: int


class _PieceInventory:
    """Remaining piece counts, with an index of the sums of up to three available lengths."""

    def __init__(self, counts: Mapping[int, int], capacity: int) -> None:
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(counts)] = list(counts.values())
        # _ways[k][total] is the number of ordered k-tuples of available lengths that sum to total.
        available = (self.counts > 0).astype(np.int64)
        self._ways = [(np.arange(capacity + 1) == 0).astype(np.int64), available]
        while len(self._ways) <= _MAX_COMPLEMENT_PIECES:
            self._ways.append(np.convolve(self._ways[-1], available)[: capacity + 1])

    def complements(self, gap: int) -> Iterator[tuple[int, ...]]:
        """Yield tuples of available lengths that sum to `gap`: shortest first, then most balanced."""
        for n_pieces in range(_MAX_COMPLEMENT_PIECES + 1):
            if self._ways[n_pieces][gap]:
                yield from self._choices(gap, n_pieces, longest=gap)

    def take(self, length: int, count: int) -> None:
        """Consume `count` pieces of `length`, removing the length from the index if exhausted."""
        self.counts[length] -= count
        if self.counts[length]:
            return
        # Apply inclusion-exclusion over the tuple positions that hold this length.
        for n_pieces in range(_MAX_COMPLEMENT_PIECES, 0, -1):
            coefficient = 1
            for occurrences in range(1, n_pieces + 1):
                coefficient = -coefficient * (n_pieces - occurrences + 1) // occurrences
                affected = self._ways[n_pieces][occurrences * length :]
                affected += (
                    coefficient * self._ways[n_pieces - occurrences][: len(affected)]
                )

    def _choices(
        self, total: int, n_pieces: int, longest: int
    ) -> Iterator[tuple[int, ...]]:
        if not n_pieces:
            yield ()
            return
        candidates = np.arange(-(-total // n_pieces), min(total, longest) + 1)
        is_viable = (self._ways[1][candidates] > 0) & (
            self._ways[n_pieces - 1][total - candidates] > 0
        )
        for first in candidates[is_viable].tolist():
            yield from (
                (first, *rest)
                for rest in self._choices(total - first, n_pieces - 1, first)
            )


def plan_patterns(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns covering exactly `counts[length]` pieces of each length from 1 to `capacity`.

    Lengths are processed in descending order. The capacity left by each piece is looked up among
    the sums of up to three available lengths. Pieces with no exact fit fall back to best-fit
    decreasing.
    """
    inventory = _PieceInventory(counts, capacity)
    patterns, unmatched_counts = [], {}
    for length in sorted(counts, reverse=True):
        while inventory.counts[length]:
            if pattern := _find_exact_pattern(inventory, length, capacity):
                patterns.append(pattern)
                for part_length, n_pieces in pattern.parts:
                    inventory.take(part_length, n_pieces * pattern.sequences)
            else:
                unmatched_counts[length] = int(inventory.counts[length])
                inventory.take(length, unmatched_counts[length])
    return patterns + best_fit_decreasing(unmatched_counts, capacity)


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign each piece, longest first, to the fullest sequence with enough free space."""
    by_free_space: list[tuple[int, PackingPattern]] = []
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            index = bisect_left(by_free_space, (length,))
            empty_entry = (capacity, PackingPattern((), remaining))
            free_space, target = (
                by_free_space.pop(index) if index < len(by_free_space) else empty_entry
            )
            pieces_per_sequence = min(free_space // length, remaining)
            n_filled = min(target.sequences, remaining // pieces_per_sequence)
            insort(
                by_free_space,
                (
                    free_space - pieces_per_sequence * length,
                    PackingPattern(
                        (*target.parts, (length, pieces_per_sequence)), n_filled
                    ),
                ),
            )
            if target.parts and n_filled < target.sequences:
                insort(
                    by_free_space,
                    (
                        free_space,
                        PackingPattern(target.parts, target.sequences - n_filled),
                    ),
                )
            remaining -= pieces_per_sequence * n_filled
    return [pattern for _, pattern in by_free_space]


def _find_exact_pattern(
    inventory: _PieceInventory, length: int, capacity: int
) -> PackingPattern | None:
    """Return the first feasible exact fit for `length`, repeated as often as possible, or None."""
    for complement in inventory.complements(capacity - length):
        parts = Counter((length, *complement))
        if n_sequences := min(
            int(inventory.counts[part_length]) // n_pieces
            for part_length, n_pieces in parts.items()
        ):
            return PackingPattern(tuple(parts.items()), n_sequences)
    return None
