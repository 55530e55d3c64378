"""Detect benchmark text in training documents, allowing for word substitutions.

A spaced seed hashes only the words at a mask's 1 positions, so a substitution at a 0 position does
not affect it (Ma, Tromp and Li, "PatternHunter", 2002). Document seeds are joined with benchmark
seeds, and each hit is verified by comparing the surrounding words. A fixed-size bitmap filter of
the benchmark seeds removes nearly all document seeds before the join.

Many items can share a seed, for example when they use the same template. These are not compared
pairwise. Instead, both sides hash each window once per combination of ignored words, and equal
hashes are overlaps. This links documents to equivalence classes of items and avoids a cross join.
"""

from collections.abc import Collection
from dataclasses import dataclass
from itertools import combinations, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyard.llm.corpus import (
    Corpus,
    apply_text_settings,
    stage_and_release,
    clean_text_column,
)
from tallyard.llm.expressions import let, total
from tallyard.llm.spans import running_max_end
from tallyard.llm.words import (
    UNSPACED_SCRIPTS,
    WordBatch,
    isolate_matches,
    tuple_hashes,
    window_hashes,
)
from tallyard.primitives.batches import Batches, map_batches
from tallyard.primitives.keyed import broadcast_if_small, join_lookup, union_all
from tallyard.sources.scratch import releases_stages

# The filter is capped at 16 MiB. A fuller filter only passes more false positives to the join.
FILTER_BITS_PER_SEED = 1 << 10
MAX_FILTER_BITS = 1 << 27

# Maximum number of distinct passages compared with a hit. Does not affect which overlaps are found.
CROWD = 16

_SEED_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class SpacedSeeds:
    """Seed settings. An overlap is ``window`` aligned words with up to ``substitutions`` changed.

    The masks must be lossless: for any placement of the substitutions, some mask avoids them all.
    An item shorter than the window must match in full, with as many substitutions as the masks
    are lossless for at its length. An item shorter than every mask is used as a single seed.

    Short phrases occur in any long text by chance, so an item with fewer than ``least_embedded``
    words only matches an entire document.
    """

    masks: tuple[str, ...] = ("1101111", "110010111")
    window: int = 13
    substitutions: int = 2
    least_embedded: int = 5

    def __post_init__(self) -> None:
        if self.tolerance(self.window) < self.substitutions:
            raise ValueError(
                "the masks can miss an overlap with that many substitutions"
            )

    @property
    def shortest(self) -> int:
        """The length of the shortest mask, in words."""
        return min(map(len, self.masks))

    @property
    def lead(self) -> int:
        """The maximum number of words between the start of an overlap and a seed within it."""
        return self.window - self.shortest

    @property
    def allowances(self) -> list[int]:
        """The number of substitutions allowed for each overlap length up to the window size."""
        return [max(self.tolerance(length), 0) for length in range(self.window + 1)]

    @property
    def picks(self) -> list[list[int]]:
        """The positions that each mask hashes."""
        return [
            [pos for pos, bit in enumerate(mask) if bit == "1"] for mask in self.masks
        ]

    def tolerance(self, length: int) -> int:
        """Return the substitutions allowed in an overlap of this length, or -1 if no mask fits."""
        placements = [
            {start + offset for offset in offsets}
            for mask, offsets in zip(self.masks, self.picks)
            for start in range(length - len(mask) + 1)
        ]
        return next(
            num_mismatches - 1
            for num_mismatches in count()
            if num_mismatches > self.substitutions
            or not all(
                any(
                    placement.isdisjoint(mismatch_positions) for placement in placements
                )
                for mismatch_positions in combinations(range(length), num_mismatches)
            )
        )


class Overlaps(NamedTuple):
    """All matches between documents and items, linked by equivalence classes of benchmark text.

    ``hits`` has one row per document window and matching ``passage``, with ``start`` and ``end``
    word offsets. ``members`` maps each passage to every ``item_id`` that contains it.
    """

    hits: DataFrame
    members: DataFrame


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> Overlaps:
    """Find overlaps between documents and a benchmark with ``item_id`` and ``text`` columns.

    Words are lowercased and reduced to their letters and digits; words left empty are not
    counted. In scripts without spaces, each character is a word. Null texts match nothing.
    """
    apply_text_settings(docs.sparkSession)
    texts = docs.select(
        F.col(id_col).alias("key"), clean_text_column(text_col).alias("text")
    )
    hits_df, members_df = _search_overlaps(texts, benchmark, seeds)
    return Overlaps(
        hits_df.distinct().withColumnRenamed("key", id_col), members_df.distinct()
    )


@releases_stages
def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add a ``contaminated`` flag, the sorted ``overlaps`` and their word count, ``overlap_words``.

    An overlap is a contiguous run of :func:`find_overlaps` matches with one item; its end is
    exclusive. Text shared by several items is listed once, under the smallest item id.
    See :mod:`tallyard.llm` for long texts, duplicate rows, column name conflicts and empty inputs.
    """
    corpus = Corpus.of(docs, id_col)
    hits_df, members_df = _search_overlaps(
        corpus.select(text=clean_text_column(text_col)), benchmark, seeds
    )
    min_item_ids_df = stage_and_release(
        members_df.groupBy("passage").agg(F.min("item_id").alias("item_id"))
    )
    windows_df = (
        hits_df.join(broadcast_if_small(min_item_ids_df), "passage")
        .drop("passage")
        .distinct()
    )
    sorted_overlaps = F.sort_array(
        F.collect_list(F.struct("start", "end", "item_id"))
    ).alias("overlaps")
    overlaps_df = stage_and_release(
        _merge_windows(windows_df).groupBy("key").agg(sorted_overlaps)
    )

    def build_output_columns(result: Column) -> dict[str, Column]:
        def count_new_words(span: Column, prev_max_end: Column) -> Column:
            return F.greatest(
                span["end"] - F.greatest(span["start"], prev_max_end), F.lit(0)
            )

        spans = F.coalesce(result["overlaps"], F.array())
        word_count = total(F.zip_with(spans, running_max_end(spans), count_new_words))
        return {
            "contaminated": result.isNotNull(),
            "overlaps": spans,
            "overlap_words": word_count,
        }

    return corpus.annotated(
        broadcast_if_small(overlaps_df, F.size("overlaps") * 48), build_output_columns
    )


@releases_stages
def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the documents that :func:`flag_contaminated` would flag."""
    corpus = Corpus.of(docs, id_col)
    overlaps = _search_overlaps(
        corpus.select(text=clean_text_column(text_col)), benchmark, seeds
    )
    return corpus.without(stage_and_release(overlaps.hits.select("key").distinct()))


def _search_overlaps(
    texts: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> Overlaps:
    item_seeds_df = _build_benchmark_seeds(benchmark, seeds)
    join_keys = ["seed", "length"]
    passages_df = item_seeds_df.drop("item_id").distinct()
    frequent_df = (
        passages_df.groupBy(*join_keys)
        .count()
        .where(F.col("count") > CROWD)
        .select(*join_keys)
    )
    # Each frequent seed collapses to a single target row with a null passage.
    targets_df = stage_and_release(
        union_all(
            join_lookup(passages_df, frequent_df, join_keys, "left_anti"), frequent_df
        )
    )
    is_frequent = F.col("passage").isNull()
    lengths, has_frequent_seeds = targets_df.agg(
        F.collect_set("length"), F.bool_or(is_frequent)
    ).first()

    embedded_lengths = [length for length in lengths if length >= seeds.least_embedded]
    doc_seeds_df = _extract_seeds(
        texts, seeds, embedded_lengths, _build_seed_filter(targets_df)
    )
    hits_df = doc_seeds_df.join(
        broadcast_if_small(targets_df, 8 * (seeds.lead + seeds.window)), "seed"
    )
    members_df = item_seeds_df.select("passage", "item_id")
    if not has_frequent_seeds:
        return Overlaps(_verify_seed_hits(hits_df, seeds), members_df)

    hits_df = stage_and_release(hits_df)
    frequent_item_seeds_df = item_seeds_df.join(
        targets_df.where(is_frequent), join_keys, "left_semi"
    )
    frequent_overlaps = _match_frequent_seeds(
        hits_df.where(is_frequent), frequent_item_seeds_df, seeds
    )
    verified_df = _verify_seed_hits(hits_df.where(~is_frequent), seeds)
    return Overlaps(
        union_all(verified_df, frequent_overlaps.hits),
        union_all(members_df, frequent_overlaps.members),
    )


def _build_benchmark_seeds(benchmark: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Extract each item's seeds. ``passage`` identifies a seed and its context across items."""
    items_df = benchmark.select(
        F.col("item_id").alias("key"), clean_text_column("text").alias("text")
    )
    length = F.least("words", F.lit(seeds.window))
    item_seeds_df = _extract_seeds(items_df, seeds).select(
        F.col("key").alias("item_id"),
        "seed",
        F.col("context").alias("item_context"),
        length.alias("length"),
        F.xxhash64("seed", F.col("context").cast("string"), length).alias("passage"),
    )
    return stage_and_release(item_seeds_df)


def _verify_seed_hits(hits_df: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Return the windows around each hit that match the passage within the substitution limit."""
    shifted_df = hits_df.withColumn("shift", F.explode(_matching_offsets(seeds)))
    return shifted_df.select("key", "passage", *_span_bounds(seeds))


def _match_frequent_seeds(
    hits_df: DataFrame, item_seeds_df: DataFrame, seeds: SpacedSeeds
) -> Overlaps:
    """Verify frequent-seed hits by hash. Here a passage is a window with some words ignored."""
    ignore_masks = [
        [
            sum(1 << pos for pos in ignored_positions)
            for ignored_positions in combinations(range(length), max_mismatches)
        ]
        for length, max_mismatches in enumerate(seeds.allowances)
    ]

    def explode_windows(df: DataFrame, context_col: str) -> DataFrame:
        shifted_df = df.withColumn(
            "shift", F.explode(F.lit(list(range(seeds.lead + 1))))
        )
        windows_df = shifted_df.withColumn(
            "window", F.slice(context_col, F.col("shift") + 1, "length")
        )
        return windows_df.where(~F.exists("window", F.isnull))

    def hash_masked_windows(df: DataFrame) -> DataFrame:
        ignore_mask = F.explode(F.get(F.lit(ignore_masks), F.size("window")))
        unmasked_words = F.filter(
            "window", lambda _, pos: F.getbit("ignored", pos) == 0
        )
        exploded_df = df.distinct().withColumn("ignored", ignore_mask)
        return exploded_df.select(
            *df.columns, F.xxhash64("ignored", unmasked_words).alias("passage")
        )

    item_windows_df = explode_windows(item_seeds_df, "item_context").select(
        "item_id", "window"
    )
    members_df = stage_and_release(hash_masked_windows(item_windows_df).drop("window"))
    doc_windows_df = (
        explode_windows(hits_df, "context")
        .select("key", "window", *_span_bounds(seeds))
        .distinct()
    )
    matched_df = hash_masked_windows(doc_windows_df.select("window")).join(
        members_df.select("passage").distinct(), "passage"
    )
    return Overlaps(
        join_lookup(doc_windows_df, matched_df, ["window"], "inner").drop("window"),
        members_df,
    )


def _span_bounds(seeds: SpacedSeeds) -> tuple[Column, Column]:
    start = F.col("position") - seeds.lead + F.col("shift")
    return start.alias("start"), (start + F.col("length")).alias("end")


def _merge_windows(windows_df: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping windows for each document and item."""
    window_spec = Window.partitionBy("key", "item_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        windows_df.repartition("key")
        .withColumn("is_apart", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("is_apart").over(window_spec))
        .groupBy("key", "item_id", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )


def _matching_offsets(seeds: SpacedSeeds) -> Column:
    """Return the context offsets where an overlap starts. Windows past either text sum to null."""
    max_mismatches = F.get(F.lit(seeds.allowances), "length")

    def filter_offsets(mismatch_flags: Column) -> Column:
        def count_mismatches(shift: Column) -> Column:
            return total(F.slice(mismatch_flags, shift + 1, "length"))

        return F.filter(
            F.lit(list(range(seeds.lead + 1))),
            lambda shift: count_mismatches(shift) <= max_mismatches,
        )

    return let(
        F.zip_with("context", "item_context", lambda a, b: (a != b).cast("int")),
        filter_offsets,
    )


def _normalize_words(words: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM\pN]+", "")


def _extract_seeds(
    texts: DataFrame,
    seeds: SpacedSeeds,
    embedded_lengths: Collection[int] = (),
    seed_filter: Broadcast | None = None,
) -> DataFrame:
    """Extract each text's seeds, optionally filtered, with the hashes of the surrounding words.

    A text shorter than every mask is one seed, as is any n-gram with n in ``embedded_lengths``.
    """
    context_offsets = np.arange(-seeds.lead, seeds.window)
    seed_offsets = [
        *seeds.picks,
        *(range(length) for length in range(1, seeds.shortest)),
    ]
    seed_lengths = [*map(len, seeds.masks), *range(1, seeds.shortest)]

    def build_seed_columns(
        keys: pa.Array, words: WordBatch, hashes: np.ndarray, starts: np.ndarray
    ) -> dict:
        row_indices, positions = words.locate(starts)
        context_positions = positions[:, None] + context_offsets
        out_of_bounds = (context_positions < 0) | (
            context_positions >= words.sizes[row_indices, None]
        )
        context = hashes.view(np.int64).take(
            starts[:, None] + context_offsets, mode="clip"
        )
        context = pa.array(context.ravel(), mask=out_of_bounds.ravel())
        return {
            "key": keys.take(row_indices),
            "position": positions.astype(np.int32),
            "words": words.sizes[row_indices].astype(np.int32),
            "context": pa.ListArray.from_arrays(
                np.arange(len(row_indices) + 1) * len(context_offsets), context
            ),
        }

    def generate_seed_batches(batches: Batches) -> Batches:
        for batch in batches:
            words = WordBatch.of(
                isolate_matches(batch["text"], rf"[{UNSPACED_SCRIPTS}]\pM*"),
                _normalize_words,
            )
            hashes = words.hashes()
            for mask_index, (length, offsets) in enumerate(
                zip(seed_lengths, seed_offsets)
            ):
                if length >= seeds.shortest or length in embedded_lengths:
                    starts = words.window_starts(length)
                    seed_hashes = window_hashes(hashes, offsets, seed=mask_index)[
                        starts
                    ]
                else:
                    starts = words.offsets[:-1][words.sizes == length]
                    seed_hashes = tuple_hashes(
                        [hashes[starts + offset] for offset in offsets], seed=mask_index
                    )
                if seed_filter:
                    passes_filter = _passes_seed_filter(seed_filter.value, seed_hashes)
                    starts, seed_hashes = (
                        starts[passes_filter],
                        seed_hashes[passes_filter],
                    )
                for batch_start in range(0, len(starts), _SEED_BATCH_SIZE):
                    batch_slice = slice(batch_start, batch_start + _SEED_BATCH_SIZE)
                    columns = build_seed_columns(
                        batch["key"], words, hashes, starts[batch_slice]
                    )
                    yield pa.record_batch(
                        columns | {"seed": seed_hashes[batch_slice].view(np.int64)}
                    )

    key_type = texts.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, position int, words int, context array<long>, seed long"
    return map_batches(texts, generate_seed_batches, schema)


def _build_seed_filter(passages_df: DataFrame) -> Broadcast:
    """Build and broadcast a bounded-size bitmap indexed by the leading bits of each seed."""
    num_bits = min(
        FILTER_BITS_PER_SEED << passages_df.count().bit_length(), MAX_FILTER_BITS
    )
    prefix_bits = (num_bits - 1).bit_length()
    bit_indices_df = passages_df.select(
        F.shiftrightunsigned("seed", 64 - prefix_bits).alias("cell")
    )
    bitmap_words = bit_indices_df.groupBy(F.shiftright("cell", 6).alias("word"))
    bitmap_words = bitmap_words.agg(
        F.expr("bit_or(shiftleft(1L, int(cell % 64)))").alias("bits")
    ).toArrow()
    bitmap = np.zeros(num_bits // 64, np.int64)
    bitmap[bitmap_words["word"].to_numpy()] = bitmap_words["bits"].to_numpy()
    return passages_df.sparkSession.sparkContext.broadcast(bitmap.view(np.uint64))


def _passes_seed_filter(words: np.ndarray, seed_hashes: np.ndarray) -> np.ndarray:
    bit_indices = seed_hashes >> (64 - (64 * len(words) - 1).bit_length())
    return (words[(bit_indices >> 6).view(np.int64)] >> (bit_indices & 63) & 1).astype(
        bool
    )
