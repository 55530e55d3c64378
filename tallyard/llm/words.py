"""Utilities for splitting batches of texts into flat word arrays and hashing word sequences."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Scripts written without spaces between words, for use inside a regex character class.
UNSPACED_SCRIPTS = (
    r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}"
)


class WordBatch(NamedTuple):
    """The dictionary-encoded words of a batch of texts.

    Text ``i`` has the words ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``. Per-word operations
    run on the vocabulary, so each distinct word is processed once per batch.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, normalizer: Callable[[pa.Array], pa.Array] | None = None
    ) -> WordBatch:
        """Split on ASCII whitespace, apply ``normalizer`` and drop words that become empty."""
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        vocabulary = (
            normalizer(encoded.dictionary) if normalizer else encoded.dictionary
        )
        codes = encoded.indices.to_numpy()
        offsets = word_lists.offsets.to_numpy()
        empty_indices = np.flatnonzero(
            (pc.binary_length(vocabulary).to_numpy() == 0)[codes]
        )
        return cls(
            vocabulary,
            np.delete(codes, empty_indices),
            offsets - np.searchsorted(empty_indices, offsets),
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry."""
        hashes = map(xxh3_64_intdigest, to_utf8_bytes(self.vocabulary))
        return np.fromiter(hashes, np.uint64, len(self.vocabulary))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return self.vocabulary_hashes()[self.codes]

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` words that fits within one text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.sizes - length + 1, 0))

    def locate(self, word_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map flat word indices to text indices and positions within those texts."""
        text_indices = np.repeat(np.arange(len(self.offsets) - 1), self.sizes)[
            word_indices
        ]
        return text_indices, word_indices - self.offsets[text_indices]


def isolate_matches(texts: pa.Array, pattern: str) -> pa.Array:
    """Pad every match of the pattern with spaces so that it becomes a separate word."""
    return pc.replace_substring_regex(texts, pattern, r" \0 ")


def to_utf8_bytes(texts: pa.Array) -> np.ndarray:
    """Convert each text to a UTF-8 ``bytes`` object."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.r_[len(values) > 0, values[1:] != values[:-1]])


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort the integers, treated as unsigned.

    NumPy vectorises ``sort`` on more CPUs than ``argsort``, so each value's index is packed into
    its low bits. If value bits were dropped to make room, a final pass fixes the near-sorted order.
    """
    values, index_bits = values.astype(np.uint64, copy=False), len(values).bit_length()
    dropped_bits = max(int(values.max(initial=0)).bit_length() + index_bits - 64, 0)
    packed = values >> dropped_bits << index_bits | np.arange(
        len(values), dtype=np.uint64
    )
    packed.sort()
    order = packed.view(np.int64) & ((1 << index_bits) - 1)
    return order[np.argsort(values[order], kind="stable")] if dropped_bits else order


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers uniformly over 64 bits with the SplitMix64 finaliser, which is bijective."""
    mixed = values.astype(np.uint64) + 0x9E3779B97F4A7C15
    mixed = (mixed ^ (mixed >> 30)) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ (mixed >> 27)) * 0x94D049BB133111EB
    return mixed ^ (mixed >> 31)


def tuple_hashes(columns: Sequence[np.ndarray], seed: int = 0) -> np.ndarray:
    """Combine several hash columns into one hash per row. Column order matters."""
    multipliers = splitmix64(np.arange(len(columns)) + (seed << 32)) | 1
    combined = np.zeros(len(columns[0]), np.uint64)
    for column, multiplier in zip(columns, multipliers):
        combined += column * multiplier
    return combined


def window_hashes(
    hashes: np.ndarray, offsets: Sequence[int], seed: int = 0
) -> np.ndarray:
    """Hash the words at the given ``offsets`` from each window start. Offsets must be ascending."""
    num_windows = max(len(hashes) - offsets[-1], 0)
    return tuple_hashes(
        [hashes[offset : offset + num_windows] for offset in offsets], seed
    )
