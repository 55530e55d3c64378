"""Content-defined chunking fingerprints for measuring how much of one text another contains.

Boundaries come from a gear hash with normalised chunk sizes (Xia et al., "FastCDC", 2016). They
depend only on the last few bytes, so an insertion or deletion changes only the surrounding
chunks. A fingerprint is the sorted set of a text's chunks, each packed into eight bytes: a 48-bit
digest and the chunk length.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tallyard.llm.corpus import make_batch_udf, apply_text_settings, clean_text_column
from tallyard.llm.expressions import hex_digits, total
from tallyard.llm.words import to_utf8_bytes, splitmix64

# A 16-bit hash shifted by one bit per byte depends only on the last 16 bytes.
ROLLING_HASH_WINDOW = 16
GEAR_TABLE = splitmix64(np.arange(256)).astype(np.uint16)

_LENGTH_MASK = 0xFFFF


@dataclass(frozen=True)
class ChunkSizes:
    """Chunk lengths in bytes. A boundary is four times as likely after ``target`` as before it."""

    least: int = 16
    target: int = 64
    most: int = 256

    def __post_init__(self) -> None:
        if (
            not ROLLING_HASH_WINDOW
            <= self.least
            <= self.target
            <= self.most
            <= _LENGTH_MASK
        ):
            raise ValueError(
                f"chunk sizes must ascend from {ROLLING_HASH_WINDOW} to {_LENGTH_MASK}"
            )


def add_fingerprints(
    docs: DataFrame,
    *,
    text_col: str = "text",
    output_col: str = "fingerprint",
    sizes: ChunkSizes = ChunkSizes(),
) -> DataFrame:
    """Add each text's fingerprint as an array of longs, without a shuffle.

    Equal texts have equal fingerprints. A null or empty text yields an empty array.
    See :mod:`tallyard.llm` for long texts, duplicate rows, column name conflicts and empty inputs.
    """
    apply_text_settings(docs.sparkSession)

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(data, sizes) for data in to_utf8_bytes(texts)],
            pa.list_(pa.int64()),
        )

    return docs.withColumn(
        output_col,
        make_batch_udf(fingerprint_batch, "array<long>")(clean_text_column(text_col)),
    )


def containment_score(part: Column | str, whole: Column | str) -> Column:
    """Return the fraction of ``part``'s chunk bytes that also occur in ``whole``.

    An empty fingerprint scores 1 against an empty one and 0 against any other.
    """

    def total_bytes(chunks: Column | str) -> Column:
        return total(chunks, lambda chunk: chunk.bitwiseAND(_LENGTH_MASK))

    ratio = F.try_divide(total_bytes(F.array_intersect(part, whole)), total_bytes(part))
    return F.coalesce(ratio, (F.size(whole) == 0).cast("double"))


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a string with 16 hex digits per chunk."""
    return F.array_join(F.transform(fingerprint, hex_digits), "")


def find_chunk_boundaries(data: bytes, sizes: ChunkSizes) -> Iterator[int]:
    """Yield the exclusive end offset of each chunk."""
    hashes = GEAR_TABLE.take(np.frombuffer(data, np.uint8))
    window_size = 1
    while window_size < ROLLING_HASH_WINDOW:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    threshold = (1 << ROLLING_HASH_WINDOW) // sizes.target
    strict_mask = (hashes < threshold // 2).tobytes()
    loose_mask = (hashes < threshold * 2).tobytes()
    end = 0
    while end < len(data):
        end = (
            strict_mask.find(1, end + sizes.least - 1, end + sizes.target) + 1
            or loose_mask.find(1, end + sizes.target, end + sizes.most) + 1
            or min(end + sizes.most, len(data))
        )
        yield end


def _compute_fingerprint(data: bytes, sizes: ChunkSizes) -> np.ndarray:
    boundaries = [0, *find_chunk_boundaries(data, sizes)]
    digests = np.array(
        [xxh3_64_intdigest(data[start:end]) for start, end in pairwise(boundaries)],
        np.uint64,
    )
    return np.unique(digests.view(np.int64) & ~_LENGTH_MASK | np.diff(boundaries))
