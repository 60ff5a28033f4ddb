"""The lower levels of the Gray-order index: a per-page tree that is searched within a task."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

FANOUT = 4
# Maximum (probe, node) pairs expanded per batch, regardless of page density.
PAIRS_AT_ONCE = 1 << 15


@dataclass(frozen=True)
class _Level:
    """Each node's key range, and the bits common to its entries but not to its parent's."""

    mask: np.ndarray
    pattern: np.ndarray
    first_key: np.ndarray
    last_key: np.ndarray


class PageTree:
    """A tree over Gray-ordered entries that stores each bit at the highest node that shares it."""

    def __init__(self, keys: np.ndarray, bits: np.ndarray):
        spans = [1]
        while spans[0] * FANOUT < len(bits):
            spans.insert(0, spans[0] * FANOUT)
        self._levels = []
        parent_shared = np.zeros(1, np.uint64)
        for span in spans:
            starts = np.arange(0, len(bits), span)
            all_ones = np.bitwise_and.reduceat(bits, starts)
            shared = ~(all_ones ^ np.bitwise_or.reduceat(bits, starts))
            mask = shared & ~parent_shared[np.arange(len(starts)) // FANOUT]
            last_keys = np.maximum.reduceat(keys, starts)
            self._levels.append(_Level(mask, all_ones & mask, keys[starts], last_keys))
            parent_shared = shared

    def search(
        self, keys: np.ndarray, bits: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (probe, entry) index pairs with equal keys and within `max_distance`.

        Hamming distance accumulates during the descent, and a node is pruned once it exceeds the
        limit. At a leaf every bit has been counted once, so the distance is exact.
        """
        zeros = np.zeros(len(bits), np.int64)
        stack = [(0, np.arange(len(bits)), zeros, zeros)]
        while stack:
            depth, probes, nodes, distances = stack.pop()
            if depth == len(self._levels):
                yield probes, nodes
                continue
            level = self._levels[depth]
            children = nodes[:, None] * FANOUT + np.arange(FANOUT)
            exists = children < len(level.mask)
            children = children * exists
            diff_bits = (bits[probes, None] & level.mask[children]) ^ level.pattern[
                children
            ]
            distances = distances[:, None] + np.bitwise_count(diff_bits)
            key = keys[probes, None]
            key_in_range = (level.first_key[children] <= key) & (
                key <= level.last_key[children]
            )
            rows, columns = np.nonzero(
                exists & key_in_range & (distances <= max_distance)
            )
            for start in range(0, len(rows), PAIRS_AT_ONCE):
                batch = (
                    rows[start : start + PAIRS_AT_ONCE],
                    columns[start : start + PAIRS_AT_ONCE],
                )
                stack.append(
                    (depth + 1, probes[batch[0]], children[batch], distances[batch])
                )


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each (`left`, `right`) pair and return each item's root, the minimum of its set."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
