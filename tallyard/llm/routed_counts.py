"""Distributed lookups in count tables that are too large to memory-map on one machine.

Lookup keys are shuffled to the table instead of loading the table alongside the texts. Texts are
grouped into pages, each page requests every key it needs once, and the requests are shuffled to
their hash buckets. A task loads one bucket at a time and returns the entries that exist.

Requests are range-partitioned by bucket and page, so a hot bucket is split across tasks.
A page receives at most one response per token and table.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.llm.corpus import stage_and_release
from tallyard.llm.hash_arrays import InMemoryCounts, read_bucket
from tallyard.llm.ngram_counts import CountTable
from tallyard.primitives.batches import Batches, group_start_mask, map_batches
from tallyard.session import get_shuffle_partitions

_BUCKET_KEY_COLUMNS = ("table", "bucket")
_REQUEST_SCHEMA = "table long, bucket long, page long, hash long"
_RESPONSE_SCHEMA = "page long, table long, hash long, counts array<long>"


class StoredTable(NamedTuple):
    """A count table, its fully qualified directory, and the number of counts per key."""

    counted: CountTable
    folder: str
    width: int


class Page(NamedTuple):
    """A batch of texts with their ``keys`` and the entries fetched for them from each table."""

    number: int
    keys: pa.Array
    texts: pa.Array
    tables: list[InMemoryCounts]


def stage_pages(texts: DataFrame) -> DataFrame:
    """Stage (``key``, ``text``) rows as pages, one per Arrow batch. Keys must be unique."""

    def batches_to_pages(batches: Batches) -> Batches:
        for batch in batches:
            list_columns = (
                pa.ListArray.from_arrays([0, len(batch)], column)
                for column in batch.columns
            )
            yield pa.record_batch(
                [batch["key"][:1], *list_columns], ["page", "keys", "texts"]
            )

    schema = "page long, keys array<long>, texts array<string>"
    return stage_and_release(
        map_batches(texts.select("key", "text"), batches_to_pages, schema)
    )


def fetch_entries(
    pages: DataFrame,
    tables: Sequence[StoredTable],
    get_lookup_keys: Callable[[Page], Iterator[tuple[int, np.ndarray]]],
) -> DataFrame:
    """Fetch and stage each page's entries. ``get_lookup_keys`` yields (table index, keys) pairs."""

    def build_requests(batches: Batches) -> Batches:
        for page in iter_pages(batches, tables):
            for table_index, keys in get_lookup_keys(page):
                hashes = np.unique(keys)
                buckets = hashes % tables[table_index].counted.buckets
                ones = np.ones(len(hashes), int)
                columns = [
                    ones * table_index,
                    buckets.view(int),
                    ones * page.number,
                    hashes.view(int),
                ]
                yield pa.record_batch(columns, [*_BUCKET_KEY_COLUMNS, "page", "hash"])

    def serve_requests(batches: Batches) -> Batches:
        read_bucket_cached = lru_cache(maxsize=1)(read_bucket)
        for batch in batches:
            starts = np.flatnonzero(group_start_mask(batch, _BUCKET_KEY_COLUMNS))
            for requests in (
                batch[start:end] for start, end in pairwise([*starts, len(batch)])
            ):
                count_table, folder, width = tables[requests["table"][0].as_py()]
                index_in_file, file_index = divmod(
                    requests["bucket"][0].as_py(), len(count_table.files)
                )
                if file_name := count_table.files[file_index]:
                    yield _lookup_counts(
                        requests,
                        read_bucket_cached(folder, file_name, index_in_file, width),
                    )

    requests_df = map_batches(pages, build_requests, _REQUEST_SCHEMA)
    routed_df = requests_df.repartitionByRange(
        get_shuffle_partitions(pages.sparkSession), *_BUCKET_KEY_COLUMNS, "page"
    )
    return stage_and_release(
        map_batches(
            routed_df.sortWithinPartitions(*_BUCKET_KEY_COLUMNS),
            serve_requests,
            _RESPONSE_SCHEMA,
        )
    )


def with_entries(pages: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Add an ``entries`` column containing the entries fetched for each page."""
    entries = F.collect_list(F.struct("table", "hash", "counts")).alias("entries")
    return pages.join(entries_df.groupBy("page").agg(entries), "page", "left")


def iter_pages(batches: Batches, tables: Sequence[StoredTable]) -> Iterator[Page]:
    """Yield the pages in batches produced by :func:`stage_pages` or :func:`with_entries`."""
    for batch in batches:
        for row in batch.to_struct_array():
            entries = row["entries"].values if "entries" in batch.schema.names else None
            table_counts = [
                _to_in_memory_counts(entries, index, table.width)
                for index, table in enumerate(tables)
            ]
            yield Page(
                row["page"].as_py(),
                row["keys"].values,
                row["texts"].values,
                table_counts,
            )


def _lookup_counts(requests: pa.RecordBatch, bucket: InMemoryCounts) -> pa.RecordBatch:
    rows = bucket.counts(requests["hash"].to_numpy().view(np.uint64)).T
    counts = pa.ListArray.from_arrays(
        np.arange(len(rows) + 1) * rows.shape[1], rows.ravel()
    )
    responses = requests.select(["page", "table", "hash"]).append_column(
        "counts", counts
    )
    return responses.filter(rows.any(axis=1))


def _to_in_memory_counts(
    entries: pa.StructArray | None, table_index: int, width: int
) -> InMemoryCounts:
    if entries is None:
        return InMemoryCounts(np.zeros(0, np.uint64), np.zeros((0, width), np.int64))
    table_entries = entries.filter(entries.field("table").to_numpy() == table_index)
    hashes = table_entries.field("hash").to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    rows = table_entries.field("counts").flatten().to_numpy().reshape(-1, width)
    return InMemoryCounts(hashes[order], rows[order])
