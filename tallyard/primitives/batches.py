"""Helpers for running Python functions on Arrow batches with bounded memory."""

import os
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice
from tempfile import SpooledTemporaryFile
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from tallyard.shipping import ship_package

Batches = Iterator[pa.RecordBatch]
Part = TypeVar("Part")

# Buffered task output larger than this spills to Spark's local directory.
HELD_BYTES = 16 << 20

_ROWS_PER_OUTPUT_BATCH = 10_000


def map_batches(
    df: DataFrame, step: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` with buffered output, so ``step`` can interleave reads and yields freely."""
    ship_package(df.sparkSession)
    return df.mapInArrow(lambda batches: buffer_output(step(batches)), schema)


def map_rows(
    df: DataFrame, step: Callable[[Batches], Iterator[dict]], schema: StructType
) -> DataFrame:
    """Like :func:`map_batches`, but ``step`` yields one dict per row. Missing fields are null."""
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Batches) -> Batches:
        output_rows = step(batches)
        while chunk := list(islice(output_rows, _ROWS_PER_OUTPUT_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return map_batches(df, process_batches, schema)


def make_stateful_udf(
    step: Callable[[Iterator[tuple[pa.Array, ...]]], Iterator[pa.Array]],
    returns: DataType,
) -> Callable[..., Column]:
    """Create a multi-column Arrow UDF that can keep state across the rows of a task.

    ``step`` receives the columns batch by batch and must yield one value per row, in input order.
    """

    def process_partition(
        batches: Iterator[tuple[pa.Array, ...]],
    ) -> Iterator[pa.Array]:
        return buffer_output(step(batches))

    ship_package(SparkSession.active())
    # Nondeterministic, so Spark won't push a filter below the UDF or drop the preceding sort.
    return F.arrow_udf(process_partition, returns).asNondeterministic()


def iter_rows(batches: Iterable[Sequence[pa.Array]]) -> Iterator[tuple]:
    """Yield the rows of columnar batches as tuples of Python values."""
    for columns in batches:
        yield from zip(*(column.to_pylist() for column in columns))


def group_start_mask(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return a mask of each group's first row in a batch sorted by the numeric ``keys``."""
    key_arrays = (batch[key].to_numpy() for key in keys)
    return np.r_[
        True, np.logical_or.reduce([arr[1:] != arr[:-1] for arr in key_arrays])
    ]


def rebatch_by_group(batches: Batches, keys: Sequence[str]) -> Batches:
    """Rebatch sorted rows so that no group spans two batches. Each group must fit in memory."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_group_start = np.flatnonzero(group_start_mask(combined, keys))[-1]
        pending = [combined[last_group_start:]]
        if last_group_start:
            yield combined[:last_group_start]
    yield from pending


def buffer_output(output: Iterable[Part]) -> Iterator[Part]:
    """Buffer a task's entire output, so its input is consumed before anything is yielded.

    On some kernels, a Python worker can deadlock when its socket is full in both directions.
    """
    spill_dir = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
    with SpooledTemporaryFile(HELD_BYTES, dir=spill_dir) as buffer:
        for chunk in output:
            pickle.dump(chunk, buffer, pickle.HIGHEST_PROTOCOL)
        # The worker may now be idle for a long time, so release Arrow's unused pooled memory.
        pa.default_memory_pool().release_unused()
        end_offset = buffer.tell()
        buffer.seek(0)
        while buffer.tell() < end_offset:
            yield pickle.load(buffer)
