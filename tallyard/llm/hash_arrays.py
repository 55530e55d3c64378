"""Count tables stored as sorted hash arrays, which workers memory-map and search in place.

Keys are hash-partitioned into buckets and sorted by hash within each bucket. A directory maps the
leading bits (the head) to a short range of entries, so only the following bits (the tail) are
stored. Most entries share the same small counts, so counts are dictionary-encoded per bucket.

Buckets are assigned round-robin to a bounded number of files. Each file ends with an index of its
buckets, which are all searched in one vectorized pass. As a result, neither the number of memory
maps nor the Python iterations per lookup grow with the number of buckets.
"""

from collections.abc import Sequence
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tallyard.llm.array_files import create_file, open_file
from tallyard.llm.blocks import downcast_integers
from tallyard.llm.words import splitmix64, tuple_hashes

MAX_FILES = 256

# Every file starts with this many zeros, which serve as the counts of missing keys.
_MAX_COUNTS = 8

# The directory has one slot per 8 to 16 entries. With 32-bit tails, the false positive rate is
# therefore below 4 in a billion; with 64-bit tails, the full hash is compared.
_ENTRY_BITS = 4


class _BucketLayout(NamedTuple):
    """File offsets of a bucket's four arrays, each in units of that array's element size.

    The defaults describe an empty bucket, whose directory is the zeros at the start of every file.
    """

    head_bits: int = 1
    code_bytes: int = 1
    directory: int = 0
    tails: int = 0
    codes: int = 0
    counts: int = 0


class CountsWriter:
    """Streams buckets to a new file, storing as many bits of each key as fit in ``tail_dtype``."""

    def __init__(self, folder: str, tail_dtype: type) -> None:
        self._name, self._sink = create_file(folder, "counts")
        self._tail, self._index = np.dtype(tail_dtype), {}
        self._append(np.zeros(_MAX_COUNTS, np.int64))

    def add(self, place: int, keys: np.ndarray, counts: Sequence[np.ndarray]) -> None:
        """Write distinct, ascending keys and their counts as the file's bucket number ``place``."""
        head_bits = max(len(keys).bit_length() - _ENTRY_BITS, 1)
        heads, tails = _split_keys(keys, head_bits, self._tail)
        row_hashes = tuple_hashes([splitmix64(column) for column in counts])
        distinct_hashes, codes = np.unique(row_hashes, return_inverse=True)
        row_by_code = np.zeros(len(distinct_hashes), np.int64)
        row_by_code[codes] = np.arange(len(codes))
        directory = np.r_[0, np.bincount(heads, minlength=1 << head_bits).cumsum()]
        distinct_counts = np.stack(
            [column[row_by_code].astype(np.int64) for column in counts], 1
        )
        arrays = (
            directory.astype(np.uint32),
            tails,
            (codes := downcast_integers(codes)),
            distinct_counts,
        )
        self._index[place] = _BucketLayout(
            head_bits, codes.itemsize, *map(self._append, arrays)
        )

    def close(self) -> str:
        """Write the bucket index, ending with an empty sentinel, and return the file name."""
        bucket_ids = range(max(self._index) + 2)
        self._append(
            np.ravel(
                [self._index.get(place, _BucketLayout()) for place in bucket_ids], "F"
            )
        )
        self._append(np.array([len(bucket_ids), self._tail.itemsize]))
        self._sink.close()
        return self._name

    def _append(self, array: np.ndarray) -> int:
        item_size = array[0].nbytes
        self._sink.write(bytes(-self._sink.tell() % item_size))
        offset = self._sink.tell() // item_size
        self._sink.write(array.tobytes())
        return offset


class MappedCounts:
    """A count table in a local folder, with ``buckets`` assigned round-robin to ``files``.

    ``files`` contains None in place of any file that received no entries.
    """

    def __init__(
        self, folder: str, files: Sequence[str | None], buckets: int, width: int
    ) -> None:
        self._files = files
        self._buckets = buckets
        self._width = width
        self._open = cache(lambda name: _MappedFile(f"{folder}/{name}", width))

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Look up the keys' counts, returning one row per count type and 0 for missing keys."""
        bucket_ids, file_ids = np.divmod(
            (keys % self._buckets).astype(np.uint32), len(self._files)
        )
        order = np.argsort(downcast_integers(file_ids), kind="stable")
        keys = keys.take(order)
        bucket_ids = bucket_ids.take(order).astype(np.int64)
        result = np.zeros((len(keys), self._width), np.int64)
        bounds = pairwise([0, *np.bincount(file_ids).cumsum().tolist()])
        for name, (start, end) in zip(self._files, bounds):
            if name and start < end:
                result[start:end] = self._open(name).counts(
                    bucket_ids[start:end], keys[start:end]
                )
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return result.take(inverse_order, axis=0).T


class InMemoryCounts(NamedTuple):
    """An in-memory part of a count table, with ascending ``keys`` compared on the ``mask`` bits."""

    keys: np.ndarray
    rows: np.ndarray
    mask: int = 2**64 - 1

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Look up the keys' counts, returning one row per count type and 0 for missing keys."""
        result = np.zeros((len(keys), self.rows.shape[1]), np.int64)
        if len(self.keys):
            masked_keys = keys & np.uint64(self.mask)
            positions = np.searchsorted(self.keys, masked_keys, "right") - 1
            is_present = self.keys[positions] == masked_keys
            result[is_present] = self.rows[positions[is_present]]
        return result.T


def read_bucket(folder: str, name: str, place: int, width: int) -> InMemoryCounts:
    """Read one bucket from a file on any file system, without reading the other buckets."""
    with open_file(folder, name) as source:

        def read_uints(item_size: int, offset: int, count: int = 1) -> np.ndarray:
            return np.frombuffer(
                source.read_at(item_size * count, item_size * offset), f"u{item_size}"
            )

        index_end = source.size() // 8 - 2
        num_buckets, tail_bytes = read_uints(8, index_end, 2).tolist()
        field_offsets = range(
            index_end
            - num_buckets * len(_BucketLayout())
            + min(place, num_buckets - 1),
            index_end,
            num_buckets,
        )
        layout = _BucketLayout(
            *(read_uints(8, offset).item() for offset in field_offsets)
        )
        slot_sizes = np.diff(
            read_uints(4, layout.directory, (1 << layout.head_bits) + 1)
        )
        heads = np.repeat(np.arange(len(slot_sizes), dtype=np.uint64), slot_sizes)
        tails = read_uints(tail_bytes, layout.tails, len(heads)).astype(np.uint64) << (
            64 - 8 * tail_bytes
        )
        codes = read_uints(layout.code_bytes, layout.codes, len(heads))
        distinct_counts = read_uints(
            8, layout.counts * width, (int(codes.max(initial=0)) + 1) * width
        )
    keys = heads << (64 - layout.head_bits) | tails >> layout.head_bits
    truncated_bits = max(64 - layout.head_bits - 8 * tail_bytes, 0)
    return InMemoryCounts(
        keys, distinct_counts.reshape(-1, width)[codes], 2**64 - 2**truncated_bits
    )


class _MappedFile:
    """A memory-mapped file with a view per array type. Its pages are shared between workers."""

    def __init__(self, path: str, width: int) -> None:
        data = np.asarray(np.memmap(path, np.int64, "r"))
        num_buckets, tail_bytes = data[-2:].tolist()
        self._index = _BucketLayout(
            *data[-2 - num_buckets * len(_BucketLayout()) : -2].reshape(-1, num_buckets)
        )
        self._directories = data.view(np.uint32)
        self._tails = data.view(f"u{tail_bytes}")
        self._from_each_byte = np.ndarray(data.nbytes - 3, "<u4", data, strides=1)
        self._counts = data[: len(data) // width * width].reshape(-1, width)

    def counts(self, bucket_ids: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Return one row of counts per key, using a vectorized binary search."""
        layout = _BucketLayout(
            *(field.take(bucket_ids, mode="clip") for field in self._index)
        )
        heads, tails = _split_keys(
            keys, layout.head_bits.view(np.uint64), self._tails.dtype
        )
        heads += layout.directory
        positions, end = (
            layout.tails + self._directories.take(slots) for slots in (heads, heads + 1)
        )
        has_entries, last = positions < end, end - 1
        for bit in reversed(range(int((last - positions).max()).bit_length())):
            candidates = np.minimum(positions + (1 << bit), last)
            positions += (candidates - positions) * (
                self._tails.take(candidates) <= tails
            )

        code_bytes = layout.code_bytes
        codes = (
            self._from_each_byte[(positions - layout.tails + layout.codes) * code_bytes]
            & (1 << 8 * code_bytes) - 1
        )
        is_present = has_entries & (self._tails.take(positions) == tails)
        return self._counts.take((layout.counts + codes) * is_present, axis=0)


def _split_keys(
    keys: np.ndarray, head_bits: np.ndarray | int, tail_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    heads = (keys >> (64 - head_bits)).view(np.int64)
    return heads, ((keys << head_bits) >> (64 - 8 * tail_dtype.itemsize)).astype(
        tail_dtype
    )
