"""Spark bucketed tables, which avoid a shuffle in joins and aggregations on the bucket key.

Spark only reads bucketing metadata from catalog tables. The files stay in the output folder, and
each session that reads them registers an external table, so no persistent metastore is needed.

Each bucket is read by a single task. Hot keys that would exceed a bucket's size are therefore
stored in unbucketed files, as are rows appended later.
"""

from dataclasses import replace
from hashlib import sha256
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyard.primitives.slicing import get_min_slice_rows
from tallyard.sources.layout import DataPath, TableFiles

_CATALOG_LOCK = Lock()


def create(df: DataFrame, key: str, buckets: int, folder: str) -> TableFiles:
    """Write one sorted file per bucket, with hot keys (always fewer than ``buckets``) stored separately."""
    max_rows_per_key = max(get_min_slice_rows(df.sparkSession), df.count() // buckets)
    hot_keys_df = (
        df.groupBy(key).count().where(F.col("count") > max_rows_per_key).dropna()
    )
    hot_keys = [row[key] for row in hot_keys_df.collect()]
    is_hot_key = F.col(key).isin(hot_keys).eqNullSafe(True)
    output_dirs = [f"{folder}/buckets"]
    writer = df.where(~is_hot_key).repartition(buckets, key).write.format("parquet")
    writer.bucketBy(buckets, key).sortBy(key).saveAsTable(
        _name(output_dirs[0]), path=output_dirs[0]
    )
    if hot_keys:
        output_dirs.append(f"{folder}/heavy")
        df.where(is_hot_key).write.parquet(output_dirs[1])
    paths = [DataPath(path, settled=True) for path in output_dirs]
    return TableFiles(paths, df.schema.jsonValue(), sorted_by=[key], buckets=buckets)


def parts(spark: SparkSession, files: TableFiles) -> list[DataFrame]:
    """Return a DataFrame of the bucketed rows, followed by one of the unbucketed rows, if any."""
    (bucketed, *unbucketed), (key,) = files.paths, files.sorted_by
    table_name = _name(bucketed.path)
    columns_ddl = StructType.fromJson(files.schema).toNullable().toDDL()
    with _CATALOG_LOCK:
        if not spark.catalog.tableExists(table_name):
            spark.sql(
                f"""
                CREATE TABLE {table_name} ({columns_ddl}) USING parquet
                CLUSTERED BY ({key}) SORTED BY ({key}) INTO {files.buckets} BUCKETS
                LOCATION {{location}}
                """,
                location=bucketed.path,
            )
    return [
        spark.table(table_name),
        *([replace(files, paths=unbucketed).read(spark)] if unbucketed else []),
    ]


def _name(path: str) -> str:
    """Derive a catalog table name from the path. Published files are immutable, so it is never stale."""
    return f"tallyard_{sha256(path.encode()).hexdigest()[:24]}"
