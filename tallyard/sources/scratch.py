"""Staging of intermediate DataFrames in shared storage, so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tallyard.session import is_local
from tallyard.sources.files import ScratchFolder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_SCOPE: ContextVar[list[ScratchFolder]] = ContextVar("staging_scope")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to the temp directory."""
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession) -> ScratchFolder:
    """Create an empty folder in shared storage that persists until the application exits."""
    return ScratchFolder(spark, get_checkpoint_dir(spark))


def stage(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet and truncate its lineage, for reuse by several steps.

    Unlike a cache, a Parquet table survives executor loss and gives the planner accurate size
    statistics. It is read back with ``reader`` if given, otherwise with the DataFrame's own session.
    """
    spark = reader or rows.sparkSession
    folder = create_scratch_folder(spark)
    _SCOPE.get([]).append(folder)
    rows.write.mode("append").parquet(folder.uri)
    return spark.read.schema(rows.schema).parquet(folder.uri)


@contextmanager
def staging_scope() -> Iterator[list[ScratchFolder]]:
    """Track the folders staged within the block, and delete those still in the yielded list on exit."""
    folders = []
    token = _SCOPE.set(folders)
    try:
        yield folders
    finally:
        _SCOPE.reset(token)
        for folder in folders:
            folder.discard()


def releases_stages(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to clean up, on return, the staged tables that its result does not depend on."""

    @wraps(job)
    def wrapper(*args: object, **kwargs: object) -> DataFrame:
        with staging_scope() as folders:
            result = job(*args, **kwargs)
            input_folder_names = {path.split("/")[-2] for path in result.inputFiles()}
            retained = [
                folder
                for folder in folders
                if folder.uri.split("/")[-1] in input_folder_names
            ]
            folders[:] = [folder for folder in folders if folder not in retained]
        _SCOPE.get([]).extend(retained)
        return result

    return wrapper
