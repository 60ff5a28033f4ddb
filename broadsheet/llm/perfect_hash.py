"""A minimal perfect hash over 32-byte digests, using about three bits per key.

Each level is a bit array with a bit set wherever exactly one remaining key hashes; colliding keys
move on to the next level. A key's slot is the number of set bits before its own (Limasset et
al., "Fast and Scalable Minimal Perfect Hashing for Massive Key Sets", 2017).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

_DIGEST_BYTES = 32
_BITS_PER_REMAINING_KEY = 2
# The multipliers of the SplitMix64 finaliser.
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def digest_words(digests: pa.Array) -> np.ndarray:
    """Convert digests to rows of four 64-bit words."""
    return np.frombuffer(b"".join(digests.to_pylist()), "<u8").reshape(
        -1, _DIGEST_BYTES // 8
    )


def _bit_positions(keys: np.ndarray, level: int, num_bits: int) -> np.ndarray:
    state = np.full(len(keys), level, np.uint64)
    for word in keys.T:
        state ^= word
        for multiplier in _MULTIPLIERS:
            state = (state ^ (state >> np.uint64(30))) * np.uint64(multiplier)
    return ((state >> np.uint64(24)) % np.uint64(num_bits)).astype(np.int64)


def build_levels(keys: np.ndarray) -> list[bytes]:
    """Build the bit arrays that map each key to a unique slot. Keys must be distinct."""
    levels = []
    while len(keys):
        num_bits = -(-_BITS_PER_REMAINING_KEY * len(keys) // 8) * 8
        positions = _bit_positions(keys, len(levels), num_bits)
        bitmap = np.bincount(positions, minlength=num_bits) == 1
        levels.append(np.packbits(bitmap).tobytes())
        keys = keys[~bitmap[positions]]
    return levels


def compute_slots(keys: np.ndarray, levels: Sequence[bytes]) -> np.ndarray:
    """Return each key's slot. Keys outside the original key set get an arbitrary slot or -1."""
    slots = np.full(len(keys), -1)
    pending = np.arange(len(keys))
    rank_offset = 0
    for level, packed in enumerate(levels):
        bitmap = np.unpackbits(np.frombuffer(packed, np.uint8)).astype(bool)
        ranks = rank_offset + np.cumsum(bitmap)
        positions = _bit_positions(keys[pending], level, len(bitmap))
        is_set = bitmap[positions]
        slots[pending[is_set]] = ranks[positions[is_set]] - 1
        pending, rank_offset = pending[~is_set], ranks[-1]
    return slots


def find_slots(
    keys: np.ndarray, levels: Sequence[bytes], stored_keys: np.ndarray
) -> np.ndarray:
    """Return each key's slot if it exactly matches `stored_keys` at that slot, otherwise -1."""
    slots = compute_slots(keys, levels)
    candidates = np.flatnonzero(slots >= 0)
    slots[
        candidates[(stored_keys[slots[candidates]] != keys[candidates]).any(axis=1)]
    ] = -1
    return slots
