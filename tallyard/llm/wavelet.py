"""Wavelet matrix (Claude, Navarro and Ordóñez, 2015): a sequence stored as searchable bit planes.

Plane 0 holds the most significant bit of every value. The values are then stably partitioned by
that bit, and the next plane holds their next bit. Rank maps a position down the planes and select
maps it back up, so the planes answer queries in no more space than the values would take.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

# Planes are built and decoded in chunks so that the index arrays fit in the CPU cache.
_CHUNK_SIZE = 1 << 16


class BitPlane:
    """A bit vector packed into 64-bit words, with vectorised rank and select."""

    def __init__(self, words: np.ndarray, size: int) -> None:
        self.words = words
        self.zeros = size - int(np.bitwise_count(words).sum())

    @cached_property
    def _ones_before(self) -> np.ndarray:
        popcounts = np.bitwise_count(self.words)
        return np.cumsum(popcounts, dtype=np.int64) - popcounts

    def bits(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (self.words.view(np.int64)[positions >> 6] >> (positions & 63)) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_index = positions >> 6
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[word_index] + np.bitwise_count(
            self.words[word_index] & low_mask
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the occurrence of ``bit`` with each zero-based rank."""
        prefix_counts = (
            self._ones_before
            if bit
            else 64 * np.arange(len(self.words)) - self._ones_before
        )
        word_index = np.searchsorted(prefix_counts, ranks, side="right") - 1
        words = self.words[word_index] if bit else ~self.words[word_index]
        remaining = ranks - prefix_counts[word_index]
        offset = np.zeros(len(ranks), np.uint64)
        for width in (32, 16, 8, 4, 2, 1):
            low_count = np.bitwise_count((words >> offset) & ((1 << width) - 1))
            in_high_half = remaining >= low_count
            remaining = remaining - low_count * in_high_half
            offset = offset + np.uint64(width) * in_high_half
        return 64 * word_index + offset.astype(np.int64)

    def down(self, bits: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Map positions with the given bits to their positions in the next plane."""
        ranks = self.rank(positions)
        return np.where(bits, self.zeros + ranks, positions - ranks)


class WaveletMatrix:
    """A sequence of ``size`` unsigned integers. ``words`` holds its concatenated bit planes."""

    def __init__(self, words: np.ndarray, size: int) -> None:
        self.words, self.size = words, size
        self._planes = [
            BitPlane(row, size) for row in words.reshape(-1, size // 64 + 1)
        ]

    @classmethod
    def of(cls, values: np.ndarray) -> WaveletMatrix:
        """Build a wavelet matrix with one plane per bit of the largest value."""
        num_planes = max(int(values.max(initial=0)).bit_length(), 1)
        planes = np.zeros((num_planes, len(values) // 64 + 1), np.uint64)
        for plane, shift in zip(planes.view(np.uint8), reversed(range(num_planes))):
            zeros, ones = [values[:0]], []
            for start in range(0, len(values), _CHUNK_SIZE):
                chunk = values[start : start + _CHUNK_SIZE]
                bits = (chunk & (1 << shift)) != 0
                packed = np.packbits(bits, bitorder="little")
                plane[start // 8 :][: len(packed)] = packed
                zeros.append(chunk.compress(~bits))
                ones.append(chunk.compress(bits))
            values = np.concatenate(zeros + ones)
        return cls(planes.ravel(), len(values))

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at the given positions."""
        values = np.zeros(len(positions), np.int64)
        for plane in self._planes:
            bits = plane.bits(positions)
            values = 2 * values + bits
            positions = plane.down(bits, positions)
        return values

    def count(self, value: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of a value in ``[start, end)``."""
        return len(self._bottom(value, start, self.size if end is None else end))

    def locate(self, value: int) -> np.ndarray:
        """Return the positions of a value in ascending order."""
        leaf_range = self._bottom(value, 0, self.size)
        positions = np.arange(leaf_range.start, leaf_range.stop)
        for shift, plane in enumerate(reversed(self._planes)):
            bit = value >> shift & 1
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def decode(self) -> np.ndarray:
        """Decode all values by inverting the partitions, which is much faster than ``access``."""
        values = np.zeros(self.size, np.min_scalar_type((1 << len(self._planes)) - 1))
        for shift, plane in enumerate(reversed(self._planes)):
            parts = [values[: plane.zeros], values[plane.zeros :] | (1 << shift)]
            bits = np.unpackbits(
                plane.words.view(np.uint8), count=self.size, bitorder="little"
            )
            values = np.empty_like(values)
            for start in range(0, self.size, _CHUNK_SIZE):
                for bit, part in enumerate(parts):
                    indices = np.flatnonzero(bits[start : start + _CHUNK_SIZE] == bit)
                    values[start:][indices], parts[bit] = (
                        part[: len(indices)],
                        part[len(indices) :],
                    )
        return values

    def _bottom(self, value: int, start: int, end: int) -> range:
        """Return the contiguous range a value's occurrences occupy after the last partition."""
        if value >> len(self._planes):
            return range(0)
        bounds = np.array([start, end])
        for plane, shift in zip(self._planes, reversed(range(len(self._planes)))):
            bounds = plane.down(value >> shift & 1, bounds)
        return range(*bounds.tolist())
