"""Helpers for assigning unique keys to documents and joining results back to them."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallyard.primitives.batches import buffer_output
from tallyard.primitives.keyed import broadcast_if_small
from tallyard.session import configure_session, set_defaults
from tallyard.shipping import ship_package
from tallyard.sources.scratch import stage

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Python workers process one Arrow batch at a time, so this bounds their memory.
BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def apply_text_settings(spark: SparkSession) -> None:
    """Apply the recommended session defaults for the text operators."""
    configure_session(spark)
    set_defaults(spark, BATCH_SETTINGS)


def clean_text_column(name: str) -> Column:
    """Cast a column to string, mapping null to empty and invalid UTF-8 to U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def temp_column_name() -> str:
    """Return a temporary column name that does not collide with any input column."""
    return f"_{uuid4().hex}"


def with_derived_columns(
    docs: DataFrame, value: Column, derive_fn: Callable[[Column], Mapping[str, Column]]
) -> DataFrame:
    """Compute an expensive value once per row and add the columns derived from it."""
    temp_col = temp_column_name()
    return (
        docs.withColumn(temp_col, value)
        .withColumns(dict(derive_fn(F.col(temp_col))))
        .drop(temp_col)
    )


def make_batch_udf(
    batch_fn: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create a vectorized UDF that applies ``batch_fn`` to each Arrow batch."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return buffer_output(map(batch_fn, batches))

    ship_package(SparkSession.active())
    return F.arrow_udf(process_batches, return_type)


def stage_and_release(rows: DataFrame) -> DataFrame:
    """Stage a DataFrame and immediately clean up the shuffle files used to compute it."""
    conf = rows.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP_SETTING, None) is not None:
        return stage(rows)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return stage(rows)
    finally:
        conf.unset(_SHUFFLE_CLEANUP_SETTING)


@dataclass(frozen=True)
class Corpus:
    """Documents with a unique, non-null key that increases with their id.

    Operators work on keys and small results, and shuffle texts only to join with them.
    """

    rows: DataFrame
    key: str

    @classmethod
    def of(cls, docs: DataFrame, id_col: str) -> Corpus:
        """Use the ids as keys if they are unique integers. Otherwise stage surrogate keys once.

        Null ids sort last. Rows that share an id are ordered by a hash of their content,
        and identical rows are treated as separate documents.
        """
        apply_text_settings(docs.sparkSession)
        key_col = temp_column_name()
        ids_df = docs.select(F.col(id_col).alias("id"))
        invalid_ids_df = (
            ids_df.groupBy("id")
            .count()
            .where(F.col("id").isNull() | (F.col("count") > 1))
        )
        if (
            isinstance(ids_df.schema["id"].dataType, IntegralType)
            and invalid_ids_df.isEmpty()
        ):
            return cls(docs.withColumn(key_col, F.col(id_col).cast("long")), key_col)
        # The partition id is only a salt, to avoid skew when many rows are identical.
        content_hash = F.xxhash64(F.to_json(F.struct("*")))
        salt = F.spark_partition_id()
        sorted_df = docs.withColumn(key_col, F.struct(content_hash, salt))
        sorted_df = sorted_df.orderBy(F.col(id_col).asc_nulls_last(), key_col)
        return cls(
            stage_and_release(
                sorted_df.withColumn(key_col, F.monotonically_increasing_id())
            ),
            key_col,
        )

    def select(self, **columns: Column) -> DataFrame:
        """Select ``key`` and the given columns for every document."""
        aliased_cols = (column.alias(name) for name, column in columns.items())
        return self.rows.select(F.col(self.key).alias("key"), *aliased_cols)

    def annotated(
        self, results_df: DataFrame, derive_fn: Callable[[Column], Mapping[str, Column]]
    ) -> DataFrame:
        """Left-join results (at most one row per ``key``) and add the columns derived from them.

        ``derive_fn`` receives the result as a struct, which is null for unmatched documents.
        """
        result_col = temp_column_name()
        packed_df = results_df.select(
            F.col("key").alias(self.key), F.struct("*").alias(result_col)
        )
        joined_df = self.rows.join(packed_df, self.key, "left")
        return joined_df.withColumns(dict(derive_fn(F.col(result_col)))).drop(
            self.key, result_col
        )

    def without(self, excluded_df: DataFrame) -> DataFrame:
        """Return the documents whose ``key`` is not in ``excluded_df``, which must be staged."""
        keys_df = broadcast_if_small(excluded_df.select(F.col("key").alias(self.key)))
        return self.rows.join(keys_df, self.key, "left_anti").drop(self.key)
