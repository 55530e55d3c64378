"""Write modes for job outputs, and the logic that writes each one to a table."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.primitives.keyed import apply_changes
from tallyard.sources import buckets, upserts
from tallyard.sources.files import Location
from tallyard.sources.layout import (
    PARTITION_COLUMN,
    DataPath,
    TableFiles,
    list_partitions,
)
from tallyard.sources.schemas import SCHEMAS, conform_to_schema

# Row group size for indexed tables; a point lookup scans about this many rows.
SEARCHED_ROWS = 100_000


@dataclass(frozen=True)
class AppendOutput:
    """Appends rows to a table, preserving its partitioning if it has any."""

    rows: DataFrame


@dataclass(frozen=True)
class InsertOutput:
    """Appends calls to a stored table, assigning new IDs in the sort order given by ``order``."""

    rows: DataFrame
    order: Sequence[str] = ("ts", "seq")


@dataclass(frozen=True)
class PartitionedOutput:
    """Writes rows partitioned by the SQL expression ``by`` and sorted by ``sort``.

    With ``replacing``, only the listed partitions and those present in ``rows`` are overwritten.
    Without it, the whole table is overwritten.
    """

    rows: DataFrame
    by: str
    sort: Sequence[str]
    replacing: Collection[str] | None = None


@dataclass(frozen=True)
class BucketedOutput:
    """Overwrites a table with a catalog table bucketed by ``key`` into ``count`` buckets."""

    rows: DataFrame
    key: str
    count: int


@dataclass(frozen=True)
class IndexedOutput:
    """Overwrites a table without repartitioning, using small row groups and a Bloom filter on ``key``."""

    rows: DataFrame
    key: str


@dataclass(frozen=True)
class UpsertOutput:
    """Upserts rows by ``keys`` and deletes those matching ``deleted``. The first key must be an integer.

    Rows must be unique per key. A table that does not exist yet is initialized from ``start``, or empty.
    """

    rows: DataFrame
    keys: Sequence[str]
    deleted: Column | bool = False
    start: DataFrame | None = None


@dataclass(frozen=True)
class SplitOutput:
    """Overwrites a stored table with the rows matching ``passes``, and table ``rest`` with the others.

    Both are written in one pass. Only ``rest`` keeps columns outside the declared schema.
    """

    rows: DataFrame
    passes: Column
    rest: str


@dataclass(frozen=True)
class TruncateOutput:
    """Truncates a table, such as an applied change feed that the next job must not reprocess."""


# A plain DataFrame overwrites its table.
Output = (
    DataFrame
    | AppendOutput
    | InsertOutput
    | PartitionedOutput
    | BucketedOutput
    | IndexedOutput
    | UpsertOutput
    | SplitOutput
    | TruncateOutput
)


def write(
    table: str, output: Output, before: TableFiles, folder: str, version: int
) -> dict[str, TableFiles]:
    """Write an output to a new folder and return the updated file layout of each affected table."""
    empty_layout = TableFiles(counted_id=before.counted_id)
    match output:
        case TruncateOutput():
            after = TableFiles()
        case SplitOutput():
            return _write_split(table, output, folder)
        case BucketedOutput(df, key, num_buckets):
            layout = buckets.create(
                _conform_if_declared(df, table), key, num_buckets, folder
            )
            after = replace(layout, counted_id=before.counted_id)
        case IndexedOutput(df, key):
            df.write.options(**_parquet_index_options(key)).parquet(folder)
            after = replace(
                empty_layout, paths=[DataPath(folder)], schema=df.schema.jsonValue()
            )
        case UpsertOutput(df, keys, is_deleted) if upserts.is_bucketed(before, keys[0]):
            after = upserts.write_changes(
                before, df, F.lit(is_deleted), version, folder
            )
        case UpsertOutput(df, keys, is_deleted, None):
            after = upserts.create(df.where(~F.lit(is_deleted)), keys, folder)
        case UpsertOutput(df, keys, is_deleted, initial_df):
            merged_df = apply_changes(initial_df, df, keys, F.lit(is_deleted))
            after = upserts.create(merged_df, keys, folder)
        case AppendOutput(df):
            after = before.appended(_conform_if_declared(df, table), folder)
        case PartitionedOutput(df, partition_expr, sort_cols, replaced_partitions):
            if (
                replaced_partitions is not None
                and before.paths
                and before.partitioned_by != partition_expr
            ):
                raise ValueError(
                    f"{table} is laid out differently and must be replaced whole"
                )
            retained = (
                empty_layout
                if replaced_partitions is None
                else before.without(replaced_partitions)
            )
            layout = replace(
                retained, partitioned_by=partition_expr, sorted_by=sort_cols
            )
            after = layout.rewritten(_conform_if_declared(df, table), folder)
        case _:
            after = empty_layout.rewritten(_conform_if_declared(output, table), folder)
    return {table: after}


def _conform_if_declared(df: DataFrame, table: str) -> DataFrame:
    return conform_to_schema(df, table) if table in SCHEMAS else df


def _parquet_index_options(key: str) -> dict[str, object]:
    return {
        "parquet.block.row.count.limit": SEARCHED_ROWS,
        f"parquet.bloom.filter.enabled#{key}": True,
        f"parquet.bloom.filter.expected.ndv#{key}": SEARCHED_ROWS,
    }


def _write_split(table: str, split: SplitOutput, folder: str) -> dict[str, TableFiles]:
    target_table = F.when(split.passes, table).otherwise(split.rest)
    split.rows.withColumn(PARTITION_COLUMN, target_table).write.partitionBy(
        PARTITION_COLUMN
    ).parquet(folder)
    partitions = list_partitions(Location(split.rows.sparkSession, folder))
    schemas = {
        table: conform_to_schema(split.rows, table).schema,
        split.rest: split.rows.schema,
    }
    return {
        name: TableFiles(
            [DataPath(entry.path) for entry in partitions if entry.partition == name],
            schema.jsonValue(),
        )
        for name, schema in schemas.items()
    }
