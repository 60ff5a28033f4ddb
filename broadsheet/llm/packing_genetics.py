"""Single-island evolution in a grouping genetic algorithm for bin packing.

A packing is an array mapping each piece to a consecutively numbered bin. Its genes are whole
bins (Falkenauer, "A Hybrid Grouping Genetic Algorithm for Bin Packing", 1996).
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

INJECTED_BINS = 24
DISSOLVED_BINS = 12
# Relative noise applied to lengths when sorting for best fit. Each value seeds one initial packing.
ORDER_NOISES = (0.0, 0.02, 0.15, 0.6)
POPULATION = len(ORDER_NOISES)


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return the L2 lower bound on the bin count (Martello and Toth, "Knapsack Problems", 1990)."""
    counts = np.bincount(lengths, minlength=capacity + 2)
    suffix_counts = np.cumsum(counts[::-1])[::-1]
    suffix_lengths = np.cumsum((counts * np.arange(len(counts)))[::-1])[::-1]
    # A piece too long to share a bin with one of length >= `threshold` counts as a whole bin.
    threshold = np.arange(capacity // 2 + 1)
    large_cutoff = capacity - threshold + 1
    bounds = (
        suffix_counts[large_cutoff]
        - (suffix_lengths[large_cutoff] - suffix_lengths[threshold]) // capacity
    )
    return int(max(bounds.max(), suffix_counts[capacity // 2 + 1]))


@dataclass(frozen=True)
class Island:
    """Evolves a population of packings for pieces with the given `lengths`."""

    lengths: np.ndarray
    capacity: int
    chance: np.random.Generator

    def evolve(
        self, population: Sequence[np.ndarray], generations: int
    ) -> list[np.ndarray]:
        """Return the fittest packings, best first, stopping early at the bin count lower bound.

        An empty population is seeded with best-fit packings, the first in descending length order,
        so the result is never worse than best-fit decreasing.
        """
        lower_bound = bin_count_lower_bound(self.lengths, self.capacity)
        ranked = sorted(
            ((self.cost(bins), bins) for bins in population), key=lambda pair: pair[0]
        )
        for _ in range(generations):
            if ranked and ranked[0][0][0] == lower_bound:
                break
            if len(ranked) < POPULATION:
                child = self.best_fit(
                    np.full(len(self.lengths), -1), ORDER_NOISES[len(ranked)]
                )
            else:
                receiver, donor = np.sort(
                    self.chance.choice(len(ranked), 2, replace=False)
                )
                child = self.crossover(ranked[receiver][1], ranked[donor][1])
            insort(ranked, (self.cost(child), child), key=lambda pair: pair[0])
            del ranked[POPULATION:]
        return [bins for _, bins in ranked]

    def cost(self, bins: np.ndarray) -> tuple[int, float]:
        """Score by bin count, breaking ties toward uneven loads, which are nearer to freeing a bin."""
        loads = np.bincount(bins, self.lengths)
        return len(loads), -float(loads @ loads)

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Return a child in which well-filled `donor` bins replace the overlapping `receiver` bins.

        As a mutation, some underfilled bins are also removed. Displaced pieces are reinserted
        using best fit.
        """
        has_multiple_pieces = np.bincount(donor) > 1
        fill_scores = has_multiple_pieces * np.bincount(
            donor, self.lengths
        ) + self.chance.random(len(has_multiple_pieces))
        injected = np.isin(donor, np.argsort(fill_scores)[-INJECTED_BINS:])
        free_space = self.capacity - np.bincount(receiver, self.lengths)
        underfilled = np.argsort(
            free_space * self.chance.exponential(size=len(free_space))
        )[-DISSOLVED_BINS:]
        displaced = np.isin(receiver, np.concatenate([receiver[injected], underfilled]))
        child = np.where(
            injected, len(free_space) + donor, np.where(displaced, -1, receiver)
        )
        return self.best_fit(child, self.chance.choice(ORDER_NOISES))

    def best_fit(self, bins: np.ndarray, noise: float) -> np.ndarray:
        """Pack unassigned pieces (bin -1) by best-fit decreasing, with `noise` in the sort order."""
        unassigned = np.flatnonzero(bins < 0)
        is_assigned = bins >= 0
        noisy_lengths = self.lengths[unassigned] * (
            1 + noise * self.chance.standard_normal(len(unassigned))
        )
        unassigned = unassigned[np.argsort(-noisy_lengths, kind="stable")]
        loads = np.bincount(bins[is_assigned], self.lengths[is_assigned]).astype(int)
        open_ids = np.flatnonzero((0 < loads) & (loads < self.capacity))
        open_bins = sorted(
            zip((self.capacity - loads[open_ids]).tolist(), open_ids.tolist())
        )
        assignments = []
        for new_bin_id, length in enumerate(
            self.lengths[unassigned].tolist(), len(loads)
        ):
            best_index = bisect_left(open_bins, (length, 0))
            free_space, bin_id = (
                open_bins.pop(best_index)
                if best_index < len(open_bins)
                else (self.capacity, new_bin_id)
            )
            assignments.append(bin_id)
            if free_space > length:
                insort(open_bins, (free_space - length, bin_id))
        bins[unassigned] = assignments
        return (np.cumsum(np.bincount(bins) > 0) - 1)[bins]
