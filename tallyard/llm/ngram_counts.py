"""Word and n-gram counting for Kneser-Ney models.

Words are counted first and assigned ids. The highest-order n-grams are counted next, and each lower
order is derived from the one above: an n-gram adds 1 to its suffix's continuation count, and its
count to its prefix's context statistics. Rows are pre-aggregated before every shuffle and
partitioned by the hash of the full n-gram, so a frequent word or context never becomes a hot key.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.llm.array_files import mount
from tallyard.llm.blocks import (
    BLOCK_SCHEMA,
    ROWS_PER_BUCKET,
    HashBuckets,
    Columns,
    downcast_integers,
)
from tallyard.llm.corpus import stage_and_release
from tallyard.llm.hash_arrays import MAX_FILES, CountsWriter, MappedCounts
from tallyard.llm.words import (
    WordBatch,
    stable_argsort,
    concat_ranges,
    run_starts,
    splitmix64,
    tuple_hashes,
)
from tallyard.primitives.batches import Batches, map_batches
from tallyard.session import get_shuffle_partitions

# Below the highest order, each entry stores its count and four context statistics: the total count
# of the n-grams that extend it, and how many of those have a count of 1, 2 and 3+.
NUM_CONTEXT_STATS = 4

# The vocabulary stores two values per word: its count and its id. Unknown words have id 0.
NUM_WORD_STATS = 2
_START_ID = 1
_FIRST_WORD_ID = 2
_END_HASH = np.uint64(0)

# After map-side aggregation, a task emits at most about one word count per this many bytes of text.
# This estimate only affects the number of buckets.
_BYTES_PER_WORD_COUNT = 64

# Each reduce task emits blocks for the next lower order, plus one metadata row for its output file.
_REDUCER_OUTPUT_SCHEMA = f"{BLOCK_SCHEMA}, file string, figures array<long>"

# A reducer's output for one bucket: the keys, their counts, and blocks for the next lower order.
_ReducerOutput = tuple[np.ndarray, Columns, Iterable[pa.RecordBatch]]


class CountTable(NamedTuple):
    """Metadata for a stored count table. ``spectrum`` holds the count-of-counts for counts 1 to 4."""

    subfolder: str
    files: list[str | None]
    buckets: int
    entries: int
    total: int
    spectrum: list[int]

    def mapped(self, local_folder: str, width: int) -> MappedCounts:
        """Return a memory-mapped view of the table with ``width`` values per key."""
        return MappedCounts(local_folder, self.files, self.buckets, width)


class Tokens(NamedTuple):
    """A batch of texts as one token sequence, with each text padded by start tokens and an end token.

    ``codes`` are indices into ``hashes``, except for the start token, whose code is ``len(hashes)``.
    ``predicted`` holds the positions of all non-start tokens, and ``sizes`` their number per text.
    """

    hashes: np.ndarray
    codes: np.ndarray
    predicted: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> "Tokens":
        """Tokenize on ASCII whitespace and lowercase ASCII letters."""
        words = WordBatch.of(texts, pc.ascii_lower)
        hashes = np.append(words.vocabulary_hashes(), _END_HASH)
        sizes = words.sizes + 1
        ends = np.cumsum(sizes + order - 1)
        codes = np.full(ends[-1], len(hashes))
        predicted = concat_ranges(ends - sizes, sizes)
        codes[predicted] = np.insert(words.codes, words.offsets[1:], len(hashes) - 1)
        return cls(hashes, codes, predicted, sizes)

    def looked_up(self, vocabulary: MappedCounts) -> tuple[np.ndarray, np.ndarray]:
        """Return the training count for each word and the word id for each code."""
        counts, ids = vocabulary.counts(self.hashes)
        return counts, downcast_integers(np.append(ids, _START_ID))


def count_words(texts: DataFrame, model_dir: str) -> CountTable:
    """Count each word and the end token, assign ids, and write the vocabulary table.

    Ids are assigned by descending frequency within each bucket, so most ids in a text are small
    and compress well.
    """
    buckets = HashBuckets.for_texts(texts, _BYTES_PER_WORD_COUNT)

    def count_batch(batch: pa.RecordBatch) -> Columns:
        tokens = Tokens.of(batch["text"], 1)
        counts = np.bincount(tokens.codes)
        return [tokens.hashes[counts > 0], counts[counts > 0]]

    def map_partition(batches: Batches) -> Batches:
        for hashes, counts in _coalesce_batches(map(count_batch, batches)):
            hashes, _, sums = _sum_counts_by_key(hashes, [], [counts])
            yield buckets.send(hashes, [hashes, *sums])

    def reduce_bucket(bucket: int, columns: Columns) -> _ReducerOutput:
        hashes, _, (counts,) = _sum_counts_by_key(
            columns[0].astype(np.uint64), [], columns[1:]
        )
        ranks = np.argsort(np.argsort(counts, kind="stable")[::-1])
        return hashes, [counts, _FIRST_WORD_ID + ranks * buckets.count + bucket], ()

    blocks_df = map_batches(texts, map_partition, BLOCK_SCHEMA)
    return _write_count_table(
        blocks_df, buckets, reduce_bucket, model_dir, "words", np.uint64
    )[0]


def count_ngrams(
    texts: DataFrame, model_dir: str, words: CountTable, order: int
) -> list[CountTable]:
    """Write the adjusted counts for each order and return the tables, starting with unigrams."""
    buckets = HashBuckets.for_rows(texts.sparkSession, words.total)
    get_vocabulary_folder = mount(texts.sparkSession, f"{model_dir}/{words.subfolder}")

    def map_partition(batches: Batches) -> Batches:
        vocabulary = words.mapped(get_vocabulary_folder(), NUM_WORD_STATS)

        def extract_ngrams(batch: pa.RecordBatch) -> Columns:
            tokens = Tokens.of(batch["text"], order)
            ids = tokens.looked_up(vocabulary)[1][tokens.codes]
            return [ids[tokens.predicted - offset] for offset in reversed(range(order))]

        for ids in _coalesce_batches(map(extract_ngrams, batches)):
            keys, ids, sums = _sum_counts_by_key(
                _hash_ngrams(ids), ids, [np.ones(len(ids[0]), bool)]
            )
            yield buckets.send(keys, [*ids, *sums])

    blocks_df = map_batches(texts, map_partition, BLOCK_SCHEMA)
    tables = []
    for length in range(order, 0, -1):
        reducer = _make_ngram_reducer(buckets, length)
        table, blocks_df = _write_count_table(
            blocks_df, buckets, reducer, model_dir, f"{length}-grams", np.uint32
        )
        tables.insert(0, table)
    return tables


def _make_ngram_reducer(
    buckets: HashBuckets, length: int
) -> Callable[[int, Columns], _ReducerOutput]:
    def build_blocks(
        ids: Columns, increments: Columns, start_index: int
    ) -> pa.RecordBatch:
        """Build blocks that increment the lower order's count columns, beginning at ``start_index``."""
        keys, ids, sums = _sum_counts_by_key(_hash_ngrams(ids), ids, increments)
        counts = [np.zeros(len(keys), np.uint8)] * (1 + NUM_CONTEXT_STATS)
        counts[start_index : start_index + len(sums)] = sums
        blocks = buckets.send(keys, [*ids, *counts])
        blocks = blocks.append_column("file", pa.nulls(len(blocks), pa.string()))
        return blocks.append_column(
            "figures", pa.nulls(len(blocks), pa.list_(pa.int64()))
        )

    def emit_lower_order(ids: Columns, counts: np.ndarray) -> Batches:
        nonzero_indices = np.flatnonzero(counts)
        ids, count = [column[nonzero_indices] for column in ids], counts[
            nonzero_indices
        ]
        yield build_blocks(ids[1:], [count > 0], 0)
        yield build_blocks(ids[:-1], [count, count == 1, count == 2, count > 2], 1)

    def reduce_bucket(_: int, columns: Columns) -> _ReducerOutput:
        keys, ids, sums = _sum_counts_by_key(
            _hash_ngrams(columns[:length]), columns[:length], columns[length:]
        )
        return keys, sums, emit_lower_order(ids, sums[0]) if length > 1 else ()

    return reduce_bucket


def _write_count_table(
    blocks_df: DataFrame,
    buckets: HashBuckets,
    reducer: Callable[[int, Columns], _ReducerOutput],
    model_dir: str,
    table_name: str,
    tail_dtype: type,
) -> tuple[CountTable, DataFrame]:
    """Write a count table with one file per task, and stage the blocks emitted by the reducer."""
    subfolder = f"{table_name}-{uuid4().hex}"
    num_tasks = min(get_shuffle_partitions(blocks_df.sparkSession), MAX_FILES)

    def write_partition(task_buckets: Iterator[tuple[int, Columns]]) -> Batches:
        writer, stats = None, np.zeros(6, np.int64)
        for bucket, columns in task_buckets:
            keys, counts, lower_order_blocks = reducer(bucket, columns)
            writer = writer or CountsWriter(f"{model_dir}/{subfolder}", tail_dtype)
            writer.add(bucket // num_tasks, keys, counts)
            count_of_counts = (
                np.count_nonzero(counts[0] == count) for count in range(1, 5)
            )
            stats += [len(keys), int(counts[0].sum()), *count_of_counts]
            yield from lower_order_blocks
        if writer:
            row = {"bucket": [bucket % num_tasks], "block": pa.nulls(1, pa.binary())}
            yield pa.record_batch(row | {"file": [writer.close()], "figures": [stats]})

    output_df = stage_and_release(
        buckets.deal(blocks_df, write_partition, _REDUCER_OUTPUT_SCHEMA, num_tasks)
    )
    files = [None] * num_tasks
    table_stats = np.zeros(6, np.int64)
    for row in output_df.where(F.col("file").isNotNull()).drop("block").collect():
        files[row.bucket] = row.file
        table_stats += row.figures
    num_entries, total_count, *count_of_counts = table_stats.tolist()
    table = CountTable(
        subfolder, files, buckets.count, num_entries, total_count, count_of_counts
    )
    return table, output_df.where(F.col("file").isNull())


def _hash_ngrams(ids: Columns) -> np.ndarray:
    return tuple_hashes([splitmix64(column) for column in ids])


def _coalesce_batches(batches: Iterable[Columns]) -> Iterator[Columns]:
    """Concatenate small batches so that more rows can be pre-aggregated before the shuffle."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(len(columns[0]) for columns in buffer) >= ROWS_PER_BUCKET:
            yield [np.concatenate(chunks) for chunks in zip(*buffer)]
            buffer = []
    if buffer:
        yield [np.concatenate(chunks) for chunks in zip(*buffer)]


def _sum_counts_by_key(
    keys: np.ndarray, ids: Columns, counts: Columns
) -> tuple[np.ndarray, Columns, Columns]:
    """Return the distinct keys in ascending order, with their ids and summed counts."""
    sort_indices = stable_argsort(keys)
    group_starts = run_starts(keys[sort_indices])
    first_rows = sort_indices[group_starts]
    group_ends = np.append(group_starts, len(keys))[1:] - 1
    running_totals = (
        np.cumsum(column[sort_indices], dtype=np.int64)[group_ends] for column in counts
    )
    sums = [downcast_integers(np.diff(column, prepend=0)) for column in running_totals]
    return keys[first_rows], [column[first_rows] for column in ids], sums
