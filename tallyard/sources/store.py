"""A versioned Parquet table store with schema-enforced reads and atomic commits of job outputs.

An input folder contains ``<table>.parquet``. A job writes each output to a new subfolder of its
output folder, then commits a small manifest that records the location of every table. Readers use
the latest manifest, so an interrupted job exposes no partial writes and can safely be rerun.
Unchanged tables and existing log rows are referenced rather than copied, which makes an output
folder a complete input for the next job. Files are never overwritten or deleted.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from dataclasses import asdict, replace
from datetime import datetime
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyard.primitives.keyed import filter_by_ids, union_all
from tallyard.primitives.measures import running_sum
from tallyard.primitives.ordered import OrderedGroups
from tallyard.session import configure_session, run_concurrently
from tallyard.sources import buckets, upserts
from tallyard.sources.files import Location
from tallyard.sources.inserts import build_insert_rows
from tallyard.sources.layout import DataPath, TableFiles, get_partition_names, scan
from tallyard.sources.outputs import (
    AppendOutput,
    InsertOutput,
    Output,
    PartitionedOutput,
    write,
)
from tallyard.sources.schemas import (
    DAILY_LOGS,
    FEED_SCHEMAS,
    SCHEMAS,
    STORED_TABLE_SCHEMAS,
    conform_to_schema,
    id_column,
    create_empty_df,
)
from tallyard.sources.scratch import create_scratch_folder, stage

MANIFESTS_DIR = "_manifests"


class Store:
    """A snapshot of the tables in a folder, as of the time it was opened."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        configure_session(spark)
        self.spark = spark
        self._folder = Location(spark, folder)
        self.uri = self._folder.uri

        manifest = {"version": 0, "batch_id": None, "tables": {}}
        if latest_version := self._newest_version():
            manifest = json.loads(self._manifest(latest_version).read_text())
        self.version: int = manifest["version"]
        self.batch_id: int | None = manifest["batch_id"]
        self._tables = {
            name: TableFiles.from_json(entry)
            for name, entry in manifest["tables"].items()
        }

        # A feed added to a published folder holds the next period's events, so it overrides the manifest.
        for file_name in self._folder.names("{" + ",".join(SCHEMAS) + "}.parquet"):
            name = file_name.removesuffix(".parquet")
            if name in FEED_SCHEMAS or name not in self._tables:
                self._tables[name] = TableFiles([DataPath(f"{self.uri}/{file_name}")])
        self._highest_ids: dict[str, int | None] = {}

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def read(
        self, table: str, partition_filter: Callable[[str], bool] = lambda _: True
    ) -> DataFrame:
        """Read a table, pruning the partitions whose name does not satisfy ``partition_filter``."""
        if table not in self:
            raise FileNotFoundError(f"there is no table {table} in {self.uri}")
        files = self._tables[table]
        if files.buckets:
            return union_all(*buckets.parts(self.spark, files))
        if files.schema:
            return upserts.read(self.spark, files, partition_filter)
        if paths := files.locations(partition_filter):
            return conform_to_schema(self.spark.read.parquet(*paths), table)
        return create_empty_df(self.spark, SCHEMAS[table])

    def rows_for(self, table: str, ids: DataFrame) -> DataFrame:
        """Return the rows with the given IDs, skipping buckets or row groups that cannot match."""
        (key,), files = ids.columns, self._files(table)
        if not upserts.is_bucketed(files, key):
            return filter_by_ids(self.read(table), ids)
        return filter_by_ids(
            self.read(
                table, get_partition_names(ids, files.partitioned_by).__contains__
            ),
            ids,
        )

    def parts(self, table: str) -> list[DataFrame]:
        """Return a table's Spark-bucketed and unbucketed rows separately, to be joined independently."""
        files = self._files(table)
        return buckets.parts(self.spark, files) if files.buckets else [self.read(table)]

    def create_views(self) -> None:
        """Register each table as a temporary view of the same name, for SQL and ``spark.table``."""
        for table, df in zip(self._tables, self.tables(*self._tables)):
            df.createOrReplaceTempView(table)

    def tables(self, *names: str, since: datetime = datetime.min) -> list[DataFrame]:
        """Read several tables concurrently.

        For logs partitioned by day, partitions before the date of ``since`` are pruned.
        """
        start_date = since.date().isoformat()

        def read_table(table: str) -> DataFrame:
            return self.read(
                table, lambda day: table not in DAILY_LOGS or day >= start_date
            )

        return run_concurrently(self.spark, read_table, names)

    def stream(self, feed: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a feed as a stream that picks up new files added to its folder."""
        # A stream would read a missing column as null, so validate the schema of existing files first.
        with suppress(FileNotFoundError, AnalysisException):
            self.read(feed)
        reader = self.spark.readStream.schema(FEED_SCHEMAS[feed])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        (path,) = self._files(feed).locations() or [f"{self.uri}/{feed}.parquet"]
        folder, name = path.rsplit("/", 1)
        # The file source requires a glob to read a single file or a folder that does not exist yet.
        return reader.parquet(f"{folder}/{{{name}}}")

    def partitioning(self, table: str) -> str | None:
        """Return the table's partition expression, or ``None`` if it is unpartitioned."""
        return self._files(table).partitioned_by

    def locations(self) -> set[str]:
        """Return all data paths that the tables reference, including those in upstream folders."""
        file_sets = (
            part
            for files in self._tables.values()
            for part in (files, files.pending)
            if part
        )
        return {path for part in file_sets for path in part.locations()}

    def highest_id(self, table: str) -> int:
        """Return the table's ID high-water mark, or 0 if the table is empty or does not exist.

        New rows are numbered after this ID. Only the most recently written files are scanned, and
        the value does not decrease when a partition rewrite removes rows.
        """
        if table not in self._highest_ids:
            files, key = self._files(table), id_column(table)
            unscanned_paths = files.locations()[files.counted :]
            ids = scan(self.spark, unscanned_paths, StructType([SCHEMAS[table][key]]))
            max_id = F.greatest(F.max(key), F.lit(files.counted_id))
            self._highest_ids[table] = ids.agg(max_id).first()[0]
        return self._highest_ids[table] or 0

    def with_new_ids(
        self,
        table: str,
        events: DataFrame,
        order: Sequence[str] = InsertOutput.order,
        *,
        staged: bool = True,
    ) -> DataFrame:
        """Convert events to new rows of a stored table, for jobs that need the generated IDs.

        ``staged`` must be true unless the job reads the result only once.
        """
        new_rows = build_insert_rows(table, events, self.highest_id(table), order)
        return stage(new_rows) if staged else new_rows

    def reserve_ids(self, events: DataFrame, **rows_per_event: Column) -> DataFrame:
        """Stage events with the first ID reserved for each in every table, or null if it adds no rows.

        The events are sorted by time only once, regardless of the number of target tables.
        """
        counts = {table: count.cast("int") for table, count in rows_per_event.items()}
        offsets = {
            id_column(table): running_sum(count, own_row=False)
            for table, count in counts.items()
        }
        max_ids = run_concurrently(self.spark, self.highest_id, counts)
        first_ids = {
            key: F.when(count > 0, F.col(key) + max_id + 1)
            for key, count, max_id in zip(offsets, counts.values(), max_ids)
        }
        ordered = OrderedGroups.of(events, [], InsertOutput.order)
        return stage(ordered.measured(**offsets).rows.withColumns(first_ids))

    def output(self, out_dir: str | None) -> Store:
        """Open the output store for a job that reads this one, defaulting to a scratch folder."""
        target = Store(self.spark, out_dir or create_scratch_folder(self.spark).uri)
        if target.uri == self.uri:
            raise ValueError(f"a job cannot write to its own input folder, {self.uri}")
        return target

    def publish(self, out_dir: str | None, **outputs: Output) -> Store:
        """Apply the outputs to this store's tables and commit the result to another folder."""
        target = self.output(out_dir)
        return target._commit(
            {**self._tables, **self._write_all(outputs, target)}, batch_id=None
        )

    def update(
        self,
        outputs: Mapping[str, Output],
        batch_id: int | None = None,
        others_from: Store | None = None,
    ) -> Store:
        """Apply the outputs to this store's tables and commit the result as its next version.

        ``batch_id`` records the micro-batch being committed. ``others_from`` supplies the tables
        that are not among the outputs.
        """
        other_tables = (others_from or self)._tables
        tables = {**self._tables, **other_tables, **self._write_all(outputs, self)}
        return self._commit(tables, self.batch_id if batch_id is None else batch_id)

    def _files(self, table: str) -> TableFiles:
        return self._tables.get(table, TableFiles())

    def _manifest(self, version: int) -> Location:
        return self._folder / f"{MANIFESTS_DIR}/{version:010d}.json"

    def _newest_version(self) -> int:
        """Find the latest version. Versions are contiguous, so exponential search avoids a full listing."""

        def is_missing(version: int) -> bool:
            return not self._manifest(version).exists()

        if is_missing(1):
            # Either the folder is new or its old manifests have been deleted.
            return int(
                next(self._folder.names(f"{MANIFESTS_DIR}/*.json"), "0").removesuffix(
                    ".json"
                )
            )
        upper_bound = 2
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _write(self, table: str, output: Output, folder: str) -> dict[str, TableFiles]:
        existing = self._files(table)
        if isinstance(output, InsertOutput):
            output = AppendOutput(
                build_insert_rows(
                    table, output.rows, self.highest_id(table), output.order
                )
            )
        if (
            isinstance(output, AppendOutput | PartitionedOutput)
            and table in STORED_TABLE_SCHEMAS
            and existing.paths
        ):
            existing = replace(
                existing, counted=len(existing.paths), counted_id=self.highest_id(table)
            )
        return write(table, output, existing, folder, self.version)

    def _write_all(
        self, outputs: Mapping[str, Output], target: Store
    ) -> dict[str, TableFiles]:
        attempt_id = f"{target.version + 1:010d}-{uuid4().hex[:12]}"
        write_results = run_concurrently(
            self.spark,
            lambda table: self._write(
                table, outputs[table], f"{target.uri}/{table}/{attempt_id}"
            ),
            outputs,
        )
        return {
            table: files for result in write_results for table, files in result.items()
        }

    def _commit(self, tables: Mapping[str, TableFiles], batch_id: int | None) -> Store:
        version = self.version + 1
        manifest = {
            "version": version,
            "batch_id": batch_id,
            "tables": {name: asdict(files) for name, files in tables.items()},
        }
        self._manifest(version).create_text(json.dumps(manifest))
        return Store(self.spark, self.uri)
