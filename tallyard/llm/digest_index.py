"""A persistent index of a corpus's text digests, used to deduplicate new documents against it.

Distinct SHA-256 digests are partitioned into shards of bounded size. Each shard is a file with a
minimal perfect hash function whose slots hold the full digest and the id of the retained document.
A lookup reads a single slot and compares the stored digest to confirm membership.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from functools import lru_cache
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, BooleanType, DataType, StructField, StructType

from tallyard.llm.array_files import resolve_output_folder, read_arrays, write_arrays
from tallyard.llm.corpus import (
    apply_text_settings,
    stage_and_release,
    clean_text_column,
)
from tallyard.llm.expressions import ascii_lower
from tallyard.llm.perfect_hash import PerfectHash
from tallyard.llm.words import run_starts
from tallyard.primitives.batches import Batches, map_batches, iter_rows
from tallyard.primitives.keyed import broadcast_if_small
from tallyard.session import get_shuffle_partitions
from tallyard.sources.files import Location
from tallyard.sources.scratch import staging_scope

# Each task holds one shard in memory at a time, at about 40 bytes per digest.
DIGESTS_PER_SHARD = 1_000_000

_DIGEST_BYTES = 32
_DESCRIPTION = "index.json"
_FILES = "files.parquet"
_FILES_SCHEMA = "shard long, file string"


def normalize_text(name: str, fold_case: bool) -> Column:
    """Replace null text with an empty string and, if ``fold_case`` is set, lowercase A to Z."""
    return (
        ascii_lower(clean_text_column(name)) if fold_case else clean_text_column(name)
    )


@dataclass(frozen=True)
class DigestIndex:
    """A stored index: its location, number of ``shards``, and whether it ignores ASCII case."""

    folder: str
    shards: int
    fold_case: bool

    @classmethod
    def build(
        cls,
        history_df: DataFrame,
        folder: str | None = None,
        *,
        fold_case: bool = True,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> DigestIndex:
        """Build an index in a new folder, mapping each distinct text to its largest document id.

        Without a folder, the index only lasts for the lifetime of the application. An empty table
        produces an empty index.
        """
        return cls.of_digests(
            cls._hashed(history_df, id_col, text_col, fold_case), folder, fold_case
        )

    @classmethod
    def of_digests(
        cls, hashed_df: DataFrame, folder: str | None, fold_case: bool
    ) -> DigestIndex:
        """Like :meth:`build`, but for rows that already have ``id`` and ``digest`` columns."""
        spark = hashed_df.sparkSession
        apply_text_settings(spark)
        location = resolve_output_folder(spark, folder)
        num_partitions = get_shuffle_partitions(spark)
        index = cls(
            location.uri,
            max(-(-hashed_df.count() // DIGESTS_PER_SHARD), num_partitions),
            fold_case,
        )
        deduped_df = hashed_df.groupBy("digest").agg(F.max("id").alias("id"))
        sharded_df = deduped_df.withColumn("shard", index._shard())
        sharded_df = sharded_df.repartitionById(
            num_partitions, (F.col("shard") % num_partitions).cast("int")
        )
        files_df = map_batches(
            sharded_df.sortWithinPartitions("shard"), index._store, _FILES_SCHEMA
        )
        files_df.write.parquet(f"{location.uri}/{_FILES}")
        (location / _DESCRIPTION).create_text(json.dumps(asdict(index)))
        return index

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> DigestIndex:
        """Load an existing index from a folder."""
        location = Location(spark, folder)
        return cls(
            **json.loads((location / _DESCRIPTION).read_text())
            | {"folder": location.uri}
        )

    @staticmethod
    def digest_of(text: Column) -> Column:
        """Return the 32-byte SHA-256 digest of a text normalized by :func:`normalize_text`."""
        return F.unhex(F.sha2(text, 256))

    def updated(
        self,
        added_df: DataFrame,
        folder: str | None = None,
        *,
        removed: DataFrame | None = None,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> DigestIndex:
        """Write an updated index to a new folder without rereading previously indexed texts.

        Entries whose id is in ``removed`` or ``added_df`` are deleted, so adding a document again
        updates it. Each added text is then upserted under its largest id, replacing any existing
        entry. The shard count grows with the history. This index remains valid.
        """
        with staging_scope():
            new_df = stage_and_release(
                self._hashed(added_df, id_col, text_col, self.fold_case)
            )
            stale_ids_df = new_df.select(F.col("id").alias("gone"))
            stale_ids_df = (
                stale_ids_df
                if removed is None
                else stale_ids_df.union(removed.select(id_col))
            )
            retained_df = (
                self.entries(added_df.sparkSession, new_df.schema["id"].dataType)
                .join(
                    stale_ids_df.distinct(),
                    F.col("id").eqNullSafe(F.col("gone")),
                    "left_anti",
                )
                .join(new_df.select("digest").distinct(), "digest", "left_anti")
            )
            merged_df = stage_and_release(retained_df).unionByName(new_df)
            return self.of_digests(merged_df, folder, self.fold_case)

    def entries(self, spark: SparkSession, id_type: DataType) -> DataFrame:
        """Return the ``id`` and ``digest`` of every index entry."""
        schema = StructType(
            [StructField("id", id_type), StructField("digest", BinaryType())]
        )

        def read_entries(batches: Batches) -> Batches:
            for (file_name,) in iter_rows(batch.columns for batch in batches):
                shard = read_arrays(self.folder, file_name)
                ids = shard["locators"]
                buffer = pa.py_buffer(shard["digests"].to_numpy())
                digests = pa.Array.from_buffers(
                    pa.binary(_DIGEST_BYTES), len(ids), [None, buffer]
                )
                yield pa.record_batch([ids, digests], schema.names).cast(
                    to_arrow_schema(schema)
                )

        files_df = (
            self._files(spark)
            .repartition(get_shuffle_partitions(spark), "shard")
            .select("file")
        )
        return map_batches(files_df, read_entries, schema)

    def look_up(self, df: DataFrame) -> DataFrame:
        """Look up each staged row's ``digest``, adding ``known`` and, on a hit, its ``locator``.

        Rows also need a unique ``key`` and an ``id`` of the same type as the locators. They are
        range-partitioned by shard and key, so lookups of a hot digest are spread over many tasks.
        """
        spark = df.sparkSession
        probes_df = (
            df.withColumn("shard", self._shard())
            .join(
                broadcast_if_small(self._files(spark), F.octet_length("file")),
                "shard",
                "left",
            )
            .repartitionByRange(get_shuffle_partitions(spark), "shard", "key")
            .sortWithinPartitions("shard")
        )
        known_field = StructField("known", BooleanType())
        locator_field = StructField("locator", df.schema["id"].dataType)
        return map_batches(
            probes_df, self._probe, StructType([*df.schema, known_field, locator_field])
        )

    @classmethod
    def _hashed(
        cls, docs: DataFrame, id_col: str, text_col: str, fold_case: bool
    ) -> DataFrame:
        digest = cls.digest_of(normalize_text(text_col, fold_case))
        return docs.select(id_col, digest).toDF("id", "digest")

    def _files(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(_FILES_SCHEMA).parquet(f"{self.folder}/{_FILES}")

    def _shard(self) -> Column:
        return F.pmod(F.xxhash64("digest"), F.lit(self.shards))

    def _store(self, batches: Batches) -> Batches:
        for shard, shard_batches in groupby(
            _split_by_shard(batches), lambda batch: batch["shard"][0].as_py()
        ):
            entries = pa.concat_batches(list(shard_batches))
            digests = _digests_to_uint64(entries["digest"])
            perfect_hash = PerfectHash.of(digests)
            slot_order = np.argsort(perfect_hash.slots(digests))
            slots = {
                "digests": digests[slot_order].ravel(),
                "locators": entries["id"].take(slot_order),
            }
            file_name = write_arrays(self.folder, perfect_hash._asdict() | slots)
            yield pa.record_batch({"shard": [shard], "file": [file_name]})

    def _probe(self, batches: Batches) -> Batches:
        read_shard = lru_cache(maxsize=1)(read_arrays)
        for probes in _split_by_shard(batches):
            known = np.zeros(len(probes), bool)
            locators = pa.nulls(len(probes))
            if file_name := probes["file"][0].as_py():
                shard, digests = read_shard(self.folder, file_name), _digests_to_uint64(
                    probes["digest"]
                )
                perfect_hash = PerfectHash(
                    *(shard[field].to_numpy() for field in PerfectHash._fields)
                )
                slots = np.maximum(perfect_hash.slots(digests), 0)
                stored_digests = (
                    shard["digests"].to_numpy().reshape(-1, digests.shape[1])
                )
                known = (stored_digests[slots] == digests).all(axis=1)
                locators = shard["locators"].take(pa.array(slots, mask=~known))
            result = probes.drop_columns(["shard", "file"]).append_column(
                "known", pa.array(known)
            )
            yield result.append_column("locator", locators.cast(probes["id"].type))


def _split_by_shard(batches: Batches) -> Batches:
    for batch in batches:
        for start, end in pairwise(
            [*run_starts(batch["shard"].to_numpy()), len(batch)]
        ):
            yield batch[start:end]


def _digests_to_uint64(digests: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(digests.to_pylist()), "<u8").reshape(
        -1, _DIGEST_BYTES // 8
    )
