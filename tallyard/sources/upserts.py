"""Merge-on-read tables for streaming upserts: a Parquet snapshot plus an append-only change log.

Each batch appends its changes, and reads resolve the latest version of each key. Every few batches,
a single Spark job compacts the changes into the snapshot. The snapshot has a fixed number of hash
buckets, so key lookups read, and compaction rewrites, only the affected buckets.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.primitives.keyed import apply_changes, last_per_key
from tallyard.sources import layout
from tallyard.sources.layout import TableFiles, get_partition_names, scan

# A table's bucket count is fixed when the table is created.
BUCKETS_SETTING = "spark.tallyard.upsertBuckets"
DEFAULT_BUCKETS = 8

_DELETED, _REVISION = "_deleted", "_revision"


def create(df: DataFrame, keys: Sequence[str], folder: str) -> TableFiles:
    """Write the initial snapshot, hash-bucketed by the first key."""
    num_buckets = int(df.sparkSession.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))
    files = TableFiles(
        partitioned_by=f"pmod(xxhash64({keys[0]}), {num_buckets})", sorted_by=keys
    )
    return files.rewritten(df, folder)


def is_bucketed(files: TableFiles, key: str) -> bool:
    """Return whether :func:`create` bucketed the table by this key."""
    return (files.partitioned_by or "").startswith(f"pmod(xxhash64({key}),")


def read(
    spark: SparkSession, files: TableFiles, partition_filter: Callable[[str], bool]
) -> DataFrame:
    """Return the current rows of the matching partitions, plus pending upserts from any others."""
    snapshot_df = files.read(spark, partition_filter)
    return (
        _merge_changes(snapshot_df, files.pending.read(spark), files.sorted_by)
        if files.pending
        else snapshot_df
    )


def write_changes(
    files: TableFiles, df: DataFrame, is_deleted: Column, revision: int, folder: str
) -> TableFiles:
    """Write changes, with at most one upsert or delete per key. The highest revision takes precedence."""
    spark = df.sparkSession
    pending = files.pending or TableFiles()
    columns = [field["name"] for field in files.schema["fields"]]
    new_changes = df.select(
        *columns, is_deleted.alias(_DELETED), F.lit(revision).alias(_REVISION)
    )
    if len(pending.paths) + 1 < layout.FOLD_AFTER:
        return replace(
            files, pending=pending.appended(new_changes, f"{folder}-changes")
        )

    all_changes = new_changes.unionByName(
        scan(spark, pending.locations(), new_changes.schema)
    )
    affected_buckets = get_partition_names(all_changes, files.partitioned_by)
    compacted_df = _merge_changes(
        files.read(spark, affected_buckets.__contains__), all_changes, files.sorted_by
    )
    return replace(files.without(affected_buckets), pending=None).rewritten(
        compacted_df, folder
    )


def _merge_changes(
    snapshot_df: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return apply_changes(
        snapshot_df, last_per_key(changes, keys, [_REVISION]), keys, F.col(_DELETED)
    )
