"""Spark session configuration and concurrent execution of independent Spark actions."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# By default, adaptive query execution does not split a skewed join whose partitioning a later
# step could reuse. With a third of all rows on one key, the split is worth the extra shuffle.
SKEW_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

# Settings that only take effect at session startup. Recording the Python call site of every
# column expression makes plans several times slower to build, and the default codegen cache
# is too small to reuse a stream's generated code across micro-batches.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    app_name: str = "tallyard", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and cluster settings come from ``spark-submit``."""
    conf = {**STARTUP_SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


def set_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    """Apply each default setting that is not already set on the session."""
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


@contextmanager
def settings(spark: SparkSession, chosen: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in chosen}
    for name, value in chosen.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def configure_session(spark: SparkSession) -> None:
    """Apply the recommended job settings without overriding any that are already set."""
    set_defaults(spark, SKEW_SETTINGS)
    if is_local(spark):
        set_defaults(
            spark, {PARTITIONS_SETTING: str(spark.sparkContext.defaultParallelism)}
        )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get(PARTITIONS_SETTING))


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a Spark action for each item in a thread pool, so that small jobs do not queue up."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
