"""Compressed shuffle for narrow integer rows, used when there is one row per word of the corpus.

As Spark rows, such data takes ten times the space of the text. Instead, each batch's rows for a
bucket are encoded as a single compressed block, at about five bytes per row. Spark shuffles the
blocks, and each task then reads one bucket at a time as NumPy columns.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, count, groupby, starmap
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.llm.words import stable_argsort, run_starts
from tallyard.primitives.batches import Batches, map_batches
from tallyard.session import get_shuffle_partitions

Columns = list[np.ndarray]

BLOCK_SCHEMA = "bucket long, block binary"

# Target number of rows that a task holds in memory at a time.
ROWS_PER_BUCKET = 1_000_000

# A batch is split into at most this many blocks, so that they stay large enough to compress.
# Higher bucket counts take several shuffle rounds, each narrowing the bucket range.
FAN_OUT_SETTING = "spark.tallyard.blockFanOut"
DEFAULT_FAN_OUT = 512


@dataclass(frozen=True)
class HashBuckets:
    """Hash buckets of bounded size. Callers must pre-aggregate rows by key to avoid hot keys."""

    count: int
    fan_out: int

    @classmethod
    def for_rows(cls, spark: SparkSession, rows: int) -> HashBuckets:
        """Size the buckets for a row count, with at least one bucket per shuffle partition."""
        num_buckets = max(
            math.ceil(rows / ROWS_PER_BUCKET), get_shuffle_partitions(spark)
        )
        return cls(
            num_buckets, int(spark.conf.get(FAN_OUT_SETTING, str(DEFAULT_FAN_OUT)))
        )

    @classmethod
    def for_texts(cls, texts: DataFrame, bytes_per_row: int) -> HashBuckets:
        """Size the buckets assuming one row per ``bytes_per_row`` bytes of the ``text`` column."""
        total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        return cls.for_rows(texts.sparkSession, total_bytes // bytes_per_row)

    def send(self, hashes: np.ndarray, columns: Sequence[np.ndarray]) -> pa.RecordBatch:
        """Encode rows into blocks by hash bucket. They decode as unsigned integers, unordered."""
        return _build_blocks(hashes % self.count, columns, self._widths()[0])

    def receive(
        self,
        blocks_df: DataFrame,
        reduce_fn: Callable[[int, Columns], Batches],
        schema: str,
    ) -> DataFrame:
        """Call ``reduce_fn`` with the id and columns of each non-empty bucket."""

        def reduce_buckets(task_buckets: Iterator[tuple[int, Columns]]) -> Batches:
            return chain.from_iterable(starmap(reduce_fn, task_buckets))

        return self.deal(
            blocks_df,
            reduce_buckets,
            schema,
            get_shuffle_partitions(blocks_df.sparkSession),
        )

    def deal(
        self,
        blocks_df: DataFrame,
        step: Callable[[Iterator[tuple[int, Columns]]], Batches],
        schema: str,
        num_tasks: int,
    ) -> DataFrame:
        """Assign buckets to tasks round-robin and call ``step`` with each task's buckets."""
        widths = self._widths()
        num_partitions = get_shuffle_partitions(blocks_df.sparkSession)
        for width, next_width in zip(widths, widths[1:]):

            def split_blocks(
                groups: Iterator[Columns], next_width: int = next_width
            ) -> Batches:
                return (
                    _build_blocks(columns.pop(), columns, next_width)
                    for columns in groups
                )

            blocks_df = _map_bucket_ranges(
                blocks_df, width, split_blocks, BLOCK_SCHEMA, num_partitions
            )

        def pop_bucket_id(columns: Columns) -> tuple[int, Columns]:
            return int(columns.pop()[0]), columns

        return _map_bucket_ranges(
            blocks_df,
            1,
            lambda groups: step(map(pop_bucket_id, groups)),
            schema,
            num_tasks,
        )

    def _widths(self) -> list[int]:
        """Return the number of buckets per block in each shuffle round."""
        num_rounds = next(n for n in count(1) if self.fan_out**n >= self.count)
        fan_out = next(n for n in count(1) if n**num_rounds >= self.count)
        return [fan_out**rounds_left for rounds_left in reversed(range(num_rounds))]


def _map_bucket_ranges(
    blocks_df: DataFrame,
    width: int,
    step: Callable[[Iterator[Columns]], Batches],
    schema: str,
    num_tasks: int,
) -> DataFrame:
    """Apply ``step`` to groups of roughly one bucket's size, each from a single bucket range."""

    def decode_groups(batches: Batches) -> Iterator[Columns]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for _, group in groupby(rows, itemgetter(0)):
            yield [
                np.concatenate(parts)
                for parts in zip(*(_decode_block(row[1]) for row in group))
            ]

    # Salting by partition id is retry-safe: a task's batches may change, but its rows do not.
    salt = F.spark_partition_id() % width if width > 1 else 0
    salted_df = blocks_df.select((F.col("bucket") + salt).alias("group"), "block")
    # The groups are few and equal in size, so partition them round-robin rather than by hash.
    partitioned_df = salted_df.repartitionById(
        num_tasks, (F.col("group") % num_tasks).cast("int")
    )
    return map_batches(
        partitioned_df.sortWithinPartitions("group"),
        lambda batches: step(decode_groups(batches)),
        schema,
    )


def _build_blocks(
    buckets: np.ndarray, columns: Sequence[np.ndarray], width: int
) -> pa.RecordBatch:
    group_ids = downcast_integers(buckets.astype(np.uint64) // width)
    order = stable_argsort(columns[0])
    order = order[np.argsort(group_ids[order], kind="stable")]
    starts = run_starts(group_ids[order])
    compressor = zstandard.ZstdCompressor(level=1)
    encoded_blocks = [
        _encode_block(
            [column[order[start:end]] for column in (*columns, buckets)], compressor
        )
        for start, end in zip(starts, [*starts[1:], len(order)])
    ]
    first_buckets = group_ids[order[starts]].astype(np.int64) * width
    return pa.record_batch(
        {"bucket": first_buckets, "block": pa.array(encoded_blocks, pa.binary())}
    )


def downcast_integers(values: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest dtype that holds them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def _encode_block(columns: Columns, compressor: zstandard.ZstdCompressor) -> bytes:
    """Delta-encode the first column, then compress each byte plane of each column separately."""
    first, *others = (column.astype(np.uint64) for column in columns)
    columns = [
        downcast_integers(values)
        for values in (np.diff(first, prepend=np.uint64(0)), *others)
    ]
    stream = compressor.compressobj(sum(column.nbytes for column in columns))
    parts = [bytes([len(columns), *(column.itemsize for column in columns)])]
    for column in columns:
        for plane in column.view(np.uint8).reshape(len(column), -1).T:
            parts.append(stream.compress(plane.tobytes()))
            parts.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*parts, stream.flush()])


def _decode_block(block: bytes) -> Columns:
    item_sizes = list(block[1 : 1 + block[0]])
    planes = np.frombuffer(zstandard.decompress(block[1 + block[0] :]), np.uint8)
    planes_by_column = np.split(
        planes.reshape(sum(item_sizes), -1), np.cumsum(item_sizes[:-1])
    )
    deltas, *others = (
        np.stack(p, axis=1).view(f"u{len(p)}").ravel() for p in planes_by_column
    )
    return [downcast_integers(np.cumsum(deltas, dtype=np.uint64)), *others]
