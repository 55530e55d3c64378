"""Sharded storage for a tokenized corpus that can be read, counted and searched without an index.

Each shard is one compressed file containing document ids, document offsets and a wavelet matrix of
the tokens. A Parquet manifest lists the shards with their offsets in the token stream. It is
written last, and only the shards it lists belong to the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallyard.llm.array_files import resolve_output_folder, read_arrays, write_arrays
from tallyard.llm.blocks import downcast_integers
from tallyard.llm.corpus import (
    apply_text_settings,
    stage_and_release,
    clean_text_column,
)
from tallyard.llm.encoding import Encoder
from tallyard.llm.wavelet import WaveletMatrix
from tallyard.primitives.batches import Batches, map_batches
from tallyard.primitives.measures import running_sum
from tallyard.primitives.ordered import OrderedGroups
from tallyard.session import get_shuffle_partitions
from tallyard.sources.files import Location

DEFAULT_SHARD_TOKENS = 1 << 22

_MANIFEST_NAME = "manifest"
_WRITTEN_SHARDS_SCHEMA = "task long, nth long, file string, n_docs long, n_tokens long"


class Shard(NamedTuple):
    """A loaded shard. Document ``i`` spans the tokens from ``offsets[i]`` to ``offsets[i + 1]``."""

    start: int
    doc_ids: pa.Array
    offsets: np.ndarray
    tokens: WaveletMatrix

    def documents(self) -> dict[str, pa.Array | np.ndarray]:
        """Return each document's ``doc_id``, corpus-wide ``start`` offset and ``n_tokens``."""
        starts = self.start + self.offsets[:-1]
        return {
            "doc_id": self.doc_ids,
            "start": starts,
            "n_tokens": np.diff(self.offsets),
        }


@dataclass(frozen=True)
class TokenShards:
    """A stored corpus with a manifest of ``file``, ``start``, ``n_tokens`` and ``n_docs``."""

    folder: str
    manifest: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> TokenShards:
        """Open a corpus written by :func:`write_token_shards`."""
        location = Location(spark, folder)
        return cls(location.uri, spark.read.parquet((location / _MANIFEST_NAME).uri))

    def read(self) -> DataFrame:
        """Read every document's ``doc_id``, ``start``, ``n_tokens`` and ``ids``."""

        def decode_shard(shard: Shard) -> dict:
            token_ids = pa.ListArray.from_arrays(
                shard.offsets, shard.tokens.decode().astype(np.int32)
            )
            return shard.documents() | {"ids": token_ids}

        return self.map(
            decode_shard, "doc_id long, start long, n_tokens long, ids array<int>"
        )

    def tokens_between(self, start: int, end: int) -> DataFrame:
        """Return the ``token`` at each ``position`` in a range, reading only overlapping shards."""

        def read_range(shard: Shard) -> dict:
            positions = np.arange(
                *np.clip(np.array([start, end]) - shard.start, 0, shard.tokens.size)
            )
            return {
                "position": shard.start + positions,
                "token": shard.tokens.access(positions),
            }

        overlaps_range = (F.col("start") < end) & (
            F.col("start") + F.col("n_tokens") > start
        )
        pruned_shards = TokenShards(self.folder, self.manifest.where(overlaps_range))
        return pruned_shards.map(read_range, "position long, token long")

    def count(self, *tokens: int) -> DataFrame:
        """Count the ``occurrences`` of each given ``token``."""
        unique_tokens = np.unique(np.array(tokens, np.int64))

        def count_tokens(shard: Shard) -> dict:
            counts = np.array(
                [shard.tokens.count(token) for token in unique_tokens.tolist()],
                np.int64,
            )
            return {"token": unique_tokens, "occurrences": counts}

        shard_counts = self.map(count_tokens, "token long, occurrences long")
        return shard_counts.groupBy("token").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def occurrences(self, token: int) -> DataFrame:
        """Find each corpus ``position`` of a token, with its ``doc_id`` and document ``offset``."""

        def locate_token(shard: Shard) -> dict:
            positions = shard.tokens.locate(token)
            doc_indices = np.searchsorted(shard.offsets, positions, side="right") - 1
            doc_ids = shard.doc_ids.take(doc_indices)
            offsets = positions - shard.offsets[doc_indices]
            return {
                "position": shard.start + positions,
                "doc_id": doc_ids,
                "offset": offsets,
            }

        return self.map(locate_token, "position long, doc_id long, offset long")

    def map(self, shard_fn: Callable[[Shard], dict], schema: str) -> DataFrame:
        """Apply ``shard_fn`` to each shard in parallel and return its columns as a DataFrame."""
        folder = self.folder
        num_partitions = get_shuffle_partitions(self.manifest.sparkSession)

        def process_partition(batches: Batches) -> Batches:
            for entry in (row for batch in batches for row in batch.to_pylist()):
                arrays = read_arrays(folder, entry["file"])
                offsets = arrays["offsets"].to_numpy()
                matrix = WaveletMatrix(arrays["planes"].to_numpy(), int(offsets[-1]))
                shard = Shard(entry["start"], arrays["doc_ids"], offsets, matrix)
                yield pa.record_batch(shard_fn(shard))

        return map_batches(
            self.manifest.repartition(num_partitions), process_partition, schema
        )


def validate_ids(docs: DataFrame, id_col: str = "doc_id") -> None:
    """Raise ``ValueError`` unless the id column has an integer type, as shards require."""
    id_type = docs.select(id_col).schema[0].dataType
    if not isinstance(id_type, IntegralType):
        raise ValueError(
            f"token shards need integer ids, but {id_col} is {id_type.simpleString()}"
        )


def write_token_shards(
    docs: DataFrame,
    encoder: Encoder,
    folder: str | None = None,
    *,
    shard_tokens: int = DEFAULT_SHARD_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> TokenShards:
    """Tokenize all texts and write them to a new folder, sorted by ascending integer id.

    Every row is written, including duplicates. Null ids sort last, and ties are broken by a hash of
    the text. A null or empty text yields only the end token. A shard is closed once it reaches
    ``shard_tokens`` tokens, and a document is never split, however long. Other columns are ignored,
    and an empty table gives an empty corpus. If ``folder`` is omitted, the corpus is temporary and
    lasts for the lifetime of the application.
    """
    validate_ids(docs, id_col)
    spark = docs.sparkSession
    apply_text_settings(spark)
    output_uri = resolve_output_folder(spark, folder).uri
    encoder_bc = spark.sparkContext.broadcast(encoder)

    def write_partition(batches: Batches) -> Batches:
        partition_id = TaskContext.get().partitionId()
        for index, (doc_ids, doc_tokens) in enumerate(
            _tokenize_into_shards(batches, encoder_bc.value, shard_tokens)
        ):
            matrix = WaveletMatrix.of(np.concatenate(doc_tokens))
            arrays = {
                "doc_ids": pa.array(doc_ids, pa.int64()),
                "offsets": np.cumsum([0, *map(len, doc_tokens)]),
                "planes": matrix.words,
            }
            file_name = write_arrays(output_uri, arrays, compressed=True)
            counts = {"n_docs": len(doc_tokens), "n_tokens": matrix.size}
            yield pa.RecordBatch.from_pylist(
                [{"task": partition_id, "nth": index, "file": file_name} | counts]
            )

    texts = docs.select(
        F.col(id_col).cast("long").alias("id"),
        clean_text_column(text_col).alias("text"),
    )
    sort_keys = F.col("id").asc_nulls_last(), F.xxhash64("text")
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    written_shards = map_batches(sorted_texts, write_partition, _WRITTEN_SHARDS_SCHEMA)
    ordered_shards = OrderedGroups.of(
        stage_and_release(written_shards), [], ["task", "nth"]
    )
    manifest = ordered_shards.measured(
        start=running_sum("n_tokens", own_row=False)
    ).rows
    manifest.drop("task", "nth").write.parquet(f"{output_uri}/{_MANIFEST_NAME}")
    return TokenShards.open(spark, output_uri)


def _tokenize_into_shards(
    batches: Batches, encoder: Encoder, shard_tokens: int
) -> Iterator[tuple[list[int | None], list[np.ndarray]]]:
    doc_ids, doc_tokens, num_tokens = [], [], 0
    for batch in batches:
        token_ids, lengths = encoder.encode(batch["text"])
        token_ids = downcast_integers(token_ids)
        offsets = [0, *np.cumsum(lengths).tolist()]
        for doc_id, (start, end) in zip(batch["id"].to_pylist(), pairwise(offsets)):
            doc_ids.append(doc_id)
            doc_tokens.append(token_ids[start:end])
            num_tokens += end - start
            if num_tokens >= shard_tokens:
                yield doc_ids, doc_tokens
                doc_ids, doc_tokens, num_tokens = [], [], 0
    if doc_tokens:
        yield doc_ids, doc_tokens
