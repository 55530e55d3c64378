"""Helpers for tasks to write, read and memory-map files of named arrays in a shared folder.

Each file is a single-row Arrow IPC file with one list column per array. Every write uses a unique
file name, which the task returns to Spark, so output from failed or speculative attempts is never
read.
"""

from collections.abc import Callable, Mapping
from functools import partial
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from tallyard.sources.files import Location
from tallyard.sources.scratch import create_scratch_folder


def resolve_output_folder(spark: SparkSession, path: str | None) -> Location:
    """Return the given folder, or a shared scratch folder scoped to the application's lifetime."""
    return Location(spark, path) if path else create_scratch_folder(spark)


def create_file(folder: str, extension: str) -> tuple[str, pa.NativeFile]:
    """Create a uniquely named file in a fully qualified folder and return its name and stream."""
    name, (filesystem, path) = f"{uuid4().hex}.{extension}", _resolve_filesystem(folder)
    filesystem.create_dir(path)
    return name, filesystem.open_output_stream(f"{path}/{name}")


def write_arrays(
    folder: str, arrays: Mapping[str, np.ndarray | pa.Array], compressed: bool = False
) -> str:
    """Write the arrays to a new file in a fully qualified folder and return the file name."""
    batch = pa.record_batch(
        {
            column: pa.LargeListArray.from_arrays([0, len(array)], array)
            for column, array in arrays.items()
        }
    )
    options = pa.ipc.IpcWriteOptions(
        compression="zstd" if compressed else None, use_threads=False
    )
    name, sink = create_file(folder, "arrow")
    with sink, pa.ipc.new_file(sink, batch.schema, options=options) as writer:
        writer.write(batch)
    return name


def open_file(folder: str, name: str) -> pa.NativeFile:
    """Open a file in a fully qualified folder for random-access reads."""
    filesystem, path = _resolve_filesystem(folder)
    return filesystem.open_input_file(f"{path}/{name}")


def read_arrays(folder: str, name: str) -> dict[str, pa.Array]:
    """Read all arrays from a file into memory."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    with open_file(folder, name) as source:
        batch = pa.ipc.open_file(source, options=options).get_batch(0)
    return {column: batch[column].values for column in batch.schema.names}


def mount(spark: SparkSession, folder: str) -> Callable[[], str]:
    """Return a function that resolves the folder's local path on a worker, for memory-mapping.

    Locally mounted file systems are read in place. Otherwise, Spark downloads one copy per node.
    """
    if folder.startswith("file:"):
        return partial(str.removeprefix, folder, "file:")
    spark.sparkContext.addFile(folder, recursive=True)
    return partial(SparkFiles.get, folder.rpartition("/")[2])


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop path for PyArrow. Hadoop paths are unescaped and use ``s3a://`` for S3."""
    return FileSystem.from_uri(quote(folder.replace("s3a://", "s3://", 1), safe=":/@"))
