"""Minimal perfect hashing: maps ``n`` known keys to slots 0 to ``n - 1`` using 3.3 bits per key.

Keys are hashed into a bit array, and each key without a collision sets its cell's bit. Colliding
keys are rehashed into a smaller array at the next level (Limasset et al., "Fast and scalable minimal
perfect hashing", 2017). A key's slot is the rank of its bit: the number of set bits before it.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tallyard.llm.words import splitmix64, tuple_hashes

CELLS_PER_KEY = 2

# Each level places about 60% of the remaining keys, so only duplicate keys can reach this limit.
_MAX_LEVELS = 128


class PerfectHash(NamedTuple):
    """The ``bits`` of all levels packed into 64-bit words, with the levels' bit offsets in ``bounds``."""

    bits: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """Build a perfect hash from distinct keys, each a row of unsigned 64-bit words."""
        levels = []
        while len(keys):
            if len(levels) == _MAX_LEVELS:
                raise ValueError("the keys of a perfect hash must be distinct")
            num_cells = -(-CELLS_PER_KEY * len(keys) // 64) * 64
            cells = _hash_to_cells(keys, len(levels), num_cells)
            levels.append(np.bincount(cells, minlength=num_cells) == 1)
            keys = keys[~levels[-1][cells]]
        bits = np.packbits(
            np.concatenate([np.zeros(0, bool), *levels]), bitorder="little"
        )
        return cls(bits.view("<u8"), np.cumsum([0, *map(len, levels)]))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot for each key. An unknown key gets either -1 or another key's slot."""
        popcounts = np.bitwise_count(self.bits).astype(np.int64)
        rank_offsets = np.cumsum(popcounts) - popcounts
        slots = np.full(len(keys), -1)
        unresolved = np.arange(len(keys))
        for level, (start, end) in enumerate(pairwise(self.bounds.tolist())):
            cells = start + _hash_to_cells(keys[unresolved], level, end - start)
            prefix_bits = self.bits[cells >> 6] << (63 - (cells & 63)).astype(np.uint64)
            hit = prefix_bits >> 63 == 1
            ranks = rank_offsets[cells >> 6] + np.bitwise_count(prefix_bits)
            slots[unresolved[hit]], unresolved = ranks[hit] - 1, unresolved[~hit]
        return slots


def _hash_to_cells(keys: np.ndarray, level: int, num_cells: int) -> np.ndarray:
    hashes = tuple_hashes(
        [splitmix64(word + np.uint64(level)) for word in keys.T], seed=level
    )
    return (splitmix64(hashes) % np.uint64(num_cells)).view(np.int64)
