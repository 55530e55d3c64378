"""A table's file layout and its three operations: drop partitions, overwrite and append."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyard.session import get_shuffle_partitions
from tallyard.sources.files import Location
from tallyard.sources.schemas import create_empty_df

PARTITION_COLUMN = "part"

# Compact after this many appends to a partition, or this many change batches to a table.
FOLD_AFTER = 8


class DataPath(NamedTuple):
    """A file or folder, its partition value if any, and whether it is exempt from compaction."""

    path: str
    partition: str | None = None
    settled: bool = False


@dataclass(frozen=True)
class TableFiles:
    """A table's data paths, plus any ``pending`` row changes keyed by ``sorted_by``.

    ``counted_id`` is the ID high-water mark for the first ``counted`` paths, including deleted rows.
    If ``buckets`` is set, the first path is bucketed by that key into that many buckets.
    """

    paths: Sequence[DataPath] = ()
    schema: dict | None = None
    partitioned_by: str | None = None
    sorted_by: Sequence[str] = ()
    counted: int = 0
    counted_id: int | None = None
    pending: TableFiles | None = None
    buckets: int | None = None

    @classmethod
    def from_json(cls, data: dict) -> TableFiles:
        """Deserialize a table's manifest entry."""
        pending = data.get("pending") and cls.from_json(data["pending"])
        return cls(
            **data
            | {
                "paths": [DataPath(*entry) for entry in data["paths"]],
                "pending": pending,
            }
        )

    def locations(self, wanted: Callable[[str], bool] = lambda _: True) -> list[str]:
        """Return the paths, pruning partitions that fail the ``wanted`` predicate."""
        return [
            entry.path
            for entry in self.paths
            if entry.partition is None or wanted(entry.partition)
        ]

    def read(
        self, spark: SparkSession, wanted: Callable[[str], bool] = lambda _: True
    ) -> DataFrame:
        """Read the stored rows without applying pending changes. Requires ``schema`` to be set."""
        return scan(spark, self.locations(wanted), StructType.fromJson(self.schema))

    def without(self, partitions: Collection[str]) -> TableFiles:
        """Return the layout without the given partitions."""
        return self._keeping(lambda entry: entry.partition not in partitions)

    def rewritten(self, df: DataFrame, folder: str) -> TableFiles:
        """Overwrite the partitions present in ``df`` and return the new layout."""
        new_paths = self._write(df, folder)
        retained = self.without({entry.partition for entry in new_paths})
        return replace(
            retained, paths=[*retained.paths, *new_paths], schema=df.schema.jsonValue()
        )

    def appended(self, df: DataFrame, folder: str) -> TableFiles:
        """Append ``df`` and return the new layout. Earlier sibling appends are compacted at most once."""
        parent_prefix = folder.rpartition("/")[0] + "/"
        uncompacted = [
            entry
            for entry in self.paths
            if entry.path.startswith(parent_prefix) and not entry.settled
        ]
        append_counts = Counter(entry.partition for entry in uncompacted)
        partitions_to_compact = {
            partition
            for partition, count in append_counts.items()
            if count + 1 >= FOLD_AFTER
        }
        entries_to_compact = {
            entry for entry in uncompacted if entry.partition in partitions_to_compact
        }
        if entries_to_compact:
            paths = [entry.path for entry in entries_to_compact]
            df = df.unionByName(scan(df.sparkSession, paths, df.schema))
        new_paths = [
            p._replace(settled=p.partition in partitions_to_compact)
            for p in self._write(df, folder)
        ]
        retained = self._keeping(lambda entry: entry not in entries_to_compact)
        return replace(
            retained, paths=[*retained.paths, *new_paths], schema=df.schema.jsonValue()
        )

    def _keeping(self, predicate: Callable[[DataPath], bool]) -> TableFiles:
        counted = sum(map(predicate, self.paths[: self.counted]))
        return replace(self, paths=list(filter(predicate, self.paths)), counted=counted)

    def _write(self, df: DataFrame, folder: str) -> list[DataPath]:
        if not self.partitioned_by:
            df.write.parquet(folder)
            return [DataPath(folder)]
        # Range partitioning spreads a large partition over many tasks and writes a small one as one file.
        spark = df.sparkSession
        (
            df.withColumn(PARTITION_COLUMN, F.expr(self.partitioned_by))
            .repartitionByRange(
                get_shuffle_partitions(spark), PARTITION_COLUMN, *self.sorted_by
            )
            .sortWithinPartitions(PARTITION_COLUMN, *self.sorted_by)
            .write.partitionBy(PARTITION_COLUMN)
            .parquet(folder)
        )
        return list_partitions(Location(spark, folder))


def scan(spark: SparkSession, paths: Sequence[str], schema: StructType) -> DataFrame:
    """Read Parquet files and folders, returning an empty DataFrame if there are no paths."""
    if not paths:
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*paths)


def get_partition_names(df: DataFrame, by: str) -> set[str]:
    """Collect the distinct partition values. ``by`` must have low cardinality, like days or buckets."""
    return {row[0] for row in df.select(F.expr(by).cast("string")).distinct().collect()}


def list_partitions(folder: Location) -> list[DataPath]:
    """List the partition directories written to a folder."""
    prefix = f"{PARTITION_COLUMN}="
    names = folder.names(f"{prefix}*")
    return [
        DataPath(f"{folder.uri}/{name}", name.removeprefix(prefix)) for name in names
    ]
