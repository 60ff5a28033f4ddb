"""Block permutations that determine which fingerprint bits the Gray-order index sorts by first.

When split into d + k blocks, fingerprints within Hamming distance d match in at least k blocks.
Each fingerprint is therefore indexed once per choice of k blocks, permuted so that those blocks
come first (Manku et al., "Detecting Near-Duplicates for Web Crawling", 2007). A larger k means more
permutations but fewer false-positive candidates. Every k finds the same matches.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import combinations
from math import comb

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, posexplode

# The key and its permutation index are packed into one 64-bit value.
MAX_KEY_BITS = 32


@dataclass(frozen=True)
class BlockScheme:
    """A block layout where fingerprints within `max_distance` share at least `agreeing` blocks."""

    max_distance: int
    agreeing: int

    @classmethod
    def cheapest(cls, max_distance: int, num_pages: float) -> BlockScheme:
        """Return the scheme with the fewest page pairs to search at `num_pages` per permutation."""

        def estimate_pairs_per_page(scheme: BlockScheme) -> float:
            return comb(scheme.count, scheme.agreeing) * (
                2 + num_pages / 2**scheme.key_width / 2
            )

        return min(
            (cls(max_distance, k) for k in range(1, 65 - max_distance)),
            key=estimate_pairs_per_page,
        )

    @property
    def count(self) -> int:
        """The number of blocks."""
        return self.max_distance + self.agreeing

    @property
    def size(self) -> int:
        """The number of bits per block. Leftover low-order bits are not permuted."""
        return 64 // self.count

    @property
    def key_width(self) -> int:
        """The bit width of the key, the prefix that two entries must share to be compared."""
        return min(self.size * self.agreeing, MAX_KEY_BITS)

    @cached_property
    def turns(self) -> list[list[int]]:
        """The block order of each permutation, as offsets from the most significant bit."""
        offsets = range(0, self.count * self.size, self.size)
        prefixes = combinations(offsets, self.agreeing)
        return [
            [*prefix, *(offset for offset in offsets if offset not in prefix)]
            for prefix in prefixes
        ]

    def turned(self, fingerprints: DataFrame) -> DataFrame:
        """Return the permuted `bits` of each `fingerprint` for every permutation index `turn`."""
        shift = 64 - self.size
        block_exprs = (
            f"(((fingerprint << starts[{i}]) >>> {shift}) << {shift - i * self.size})"
            for i in range(self.count)
        )
        bits_expr = " | ".join([f"(fingerprint & {self._spare_bits}L)", *block_exprs])
        permutations = posexplode(lit(self.turns)).alias("turn", "starts")
        return fingerprints.select("fingerprint", permutations).selectExpr(
            "turn", f"{bits_expr} AS bits"
        )

    def turned_back(self, bits: np.ndarray, permutation: int) -> np.ndarray:
        """Invert `permutation` on the unsigned `bits` to recover the signed fingerprints."""
        shift = 64 - self.size
        fingerprints = bits & self._spare_bits
        for i, offset in enumerate(self.turns[permutation]):
            fingerprints |= ((bits << i * self.size) >> shift) << (shift - offset)
        return fingerprints.view(np.int64)

    @property
    def _spare_bits(self) -> int:
        return (1 << 64 % self.count) - 1
