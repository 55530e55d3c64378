"""Exact substring deduplication at the word level, using fixed-size blocks as anchors.

Each text is split into blocks of half a window, so every window contains a complete block. The
blocks form the index, which is probed with every sliding n-gram of the same length. Full windows
on both sides of each hit are then compared by 64-bit hash, and overlapping matches are merged into
maximal repeated spans. Matching groups by hash rather than comparing pairs, and each batch
pre-aggregates its own occurrences, so a passage found in every document does not become a hot key.

A second hash selects the bucket in which a window is compared. Each window is therefore compared
with only about a million others, which keeps its false positive probability near one in ten
trillion regardless of corpus size.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.llm.blocks import BLOCK_SCHEMA, HashBuckets, Columns
from tallyard.llm.corpus import (
    WORD_PATTERN,
    Corpus,
    stage_and_release,
    clean_text_column,
    with_derived_columns,
)
from tallyard.llm.expressions import total
from tallyard.llm.words import (
    WordBatch,
    concat_ranges,
    run_starts,
    splitmix64,
    window_hashes,
)
from tallyard.primitives.batches import Batches, map_batches
from tallyard.primitives.keyed import broadcast_if_small
from tallyard.sources.scratch import releases_stages

# Rough estimate, used only to choose the number of buckets.
_BYTES_PER_WORD = 6

_PROBE, _BLOCK, _MATCHED = range(3)
_SPANS_SCHEMA = "key long, spans array<struct<start: int, end: int>>"


class _Occurrences(NamedTuple):
    """Word n-gram occurrences, as parallel arrays of document key, position, hash and role.

    ``route`` is a second hash that selects the bucket. It is only set before the shuffle.
    """

    key: np.ndarray
    position: np.ndarray
    digest: np.ndarray
    role: np.ndarray
    route: np.ndarray | None = None

    def take(self, indices: np.ndarray) -> "_Occurrences":
        return _Occurrences(*(column[indices] for column in self if column is not None))


# A matcher takes occurrences and a flag for whether they come from a single batch. It returns the
# occurrences known to match, and one representative per hash.
_Matcher = Callable[[_Occurrences, bool], tuple[_Occurrences, _Occurrences]]


def remove_repeats(
    docs: DataFrame, *, window: int = 20, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Add ``repeats`` (word spans), ``n_words``, ``n_removed`` and the deduplicated ``kept_text``.

    A word is removed if it is part of a sequence of ``window`` words that also starts earlier,
    either in a document with a smaller id or in the same document. Words are split on ASCII
    whitespace and compared exactly, and the remaining words are joined with single spaces. A null
    text has no words. Rows with a null id are ordered last, and among identical rows all but the
    first count as repeats. See :mod:`tallyard.llm` for the handling of long texts, duplicate rows,
    column name conflicts and empty tables.
    """
    if window < 1:
        raise ValueError("the window must have at least one word")
    corpus = Corpus.of(docs, id_col)
    text = clean_text_column(text_col)
    spans = _broadcast_spans_if_small(repeated_spans(corpus.select(text=text), window))
    annotated_df = corpus.annotated(
        spans, lambda row: {"repeats": F.coalesce(row["spans"], F.array())}
    )

    def build_output_columns(words: Column) -> dict[str, Column]:
        starts = F.col("repeats")["start"]
        ends = F.col("repeats")["end"]
        gap_bounds = F.concat(F.array(F.lit(0)), ends), F.concat(
            starts, F.array(F.size(words))
        )
        kept_segments = F.zip_with(
            *gap_bounds, lambda start, end: F.slice(words, start + 1, end - start)
        )
        return {
            "n_words": F.size(words).cast("long"),
            "n_removed": total("repeats", lambda span: span["end"] - span["start"]),
            "kept_text": F.array_join(F.flatten(kept_segments), " "),
        }

    return with_derived_columns(
        annotated_df,
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
        build_output_columns,
    )


@releases_stages
def repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return the maximal repeated ``spans`` for each ``key`` whose ``text`` repeats earlier text."""
    block_size = (window + 1) // 2
    buckets = HashBuckets.for_texts(texts, _BYTES_PER_WORD)

    def hash_anchors(batch: pa.RecordBatch) -> _Occurrences:
        words = WordBatch.of(batch["text"])
        occurrences = _hash_word_windows(
            batch, words, words.window_starts(block_size), block_size
        )
        occurrences.role[occurrences.position % block_size == 0] = _BLOCK
        return occurrences

    def hash_candidate_windows(batch: pa.RecordBatch) -> _Occurrences:
        words = WordBatch.of(batch["text"])
        spans = batch["spans"].flatten()
        rows = batch["spans"].value_parent_indices().to_numpy()
        span_starts = np.maximum(spans.field("start").to_numpy(), 0)
        span_ends = np.minimum(
            spans.field("end").to_numpy(), words.sizes[rows] - window + 1
        )
        starts = concat_ranges(
            words.offsets[rows] + span_starts, np.maximum(span_ends - span_starts, 0)
        )
        return _hash_word_windows(batch, words, starts, window)

    # The full-window comparison discards false positives, so 32 bits are enough within a bucket.
    anchor_hits = _find_matches(
        texts, buckets, hash_anchors, _match_anchors, digest_bits=32
    )
    candidate_spans = _build_merged_spans(
        anchor_hits, buckets, before=block_size - 1, after=1
    )
    candidate_texts = texts.join(_broadcast_spans_if_small(candidate_spans), "key")
    repeats = _find_matches(
        candidate_texts,
        buckets,
        hash_candidate_windows,
        _match_repeated_windows,
        digest_bits=64,
    )
    return _build_merged_spans(repeats, buckets, before=0, after=window)


def _broadcast_spans_if_small(spans: DataFrame) -> DataFrame:
    return broadcast_if_small(spans, F.size("spans") * 32)


def _hash_word_windows(
    batch: pa.RecordBatch, words: WordBatch, starts: np.ndarray, length: int
) -> _Occurrences:
    rows, positions = words.locate(starts)
    keys = batch["key"].to_numpy()[rows]
    hashes = words.hashes()
    digests, routes = (
        window_hashes(hashes, range(length), seed)[starts] for seed in (0, 1)
    )
    roles = np.full(len(starts), _PROBE, np.uint8)
    return _Occurrences(
        keys, positions.astype(np.int32), digests, roles, splitmix64(routes)
    )


def _match_anchors(
    found: _Occurrences, in_one_batch: bool
) -> tuple[_Occurrences, _Occurrences]:
    """Match n-grams that share a hash, provided at least one of them is a block.

    A single batch cannot tell whether another batch has such a block, so it assumes one does.
    """
    order = np.argsort(found.digest)
    starts = run_starts(found.digest[order])
    sizes = np.diff(starts, append=len(order))
    block_counts = np.diff(
        np.cumsum(found.role[order] == _BLOCK)[starts + sizes - 1], prepend=0
    )
    hit_groups = np.flatnonzero((sizes > 1) & ((block_counts > 0) | in_one_batch))
    representatives = found.take(order[starts])
    representatives.role[block_counts > 0] = _BLOCK
    return (
        found.take(order[concat_ranges(starts[hit_groups], sizes[hit_groups])]),
        representatives,
    )


def _match_repeated_windows(
    found: _Occurrences, in_one_batch: bool
) -> tuple[_Occurrences, _Occurrences]:
    """Match all but the earliest window per hash. These are repeats regardless of other batches."""
    order = np.lexsort((found.position, found.key.astype(np.int64), found.digest))
    starts = run_starts(found.digest[order])
    return found.take(np.delete(order, starts)), found.take(order[starts])


def _find_matches(
    texts: DataFrame,
    buckets: HashBuckets,
    extract_occurrences: Callable[[pa.RecordBatch], _Occurrences],
    matcher: _Matcher,
    digest_bits: int,
) -> DataFrame:
    """Match within each batch, then across batches, and bucket the matches by document key."""

    def match_within_batches(batches: Batches) -> Batches:
        for batch in batches:
            matched, representatives = matcher(extract_occurrences(batch), True)
            # Confirmed matches only pass through the shuffle, so they need no digest or specific bucket.
            matched = matched._replace(route=splitmix64(matched.key))
            matched.digest[:], matched.role[:] = 0, _MATCHED
            representatives = representatives._replace(
                digest=representatives.digest >> (64 - digest_bits)
            )
            *columns, routes = (
                np.concatenate(arrays) for arrays in zip(representatives, matched)
            )
            yield buckets.send(routes, columns)

    def match_across_batches(_: int, columns: Columns) -> Batches:
        occurrences = _Occurrences(*columns)
        is_matched = occurrences.role == _MATCHED
        prematched, (matched, _) = occurrences.take(is_matched), matcher(
            occurrences.take(~is_matched), False
        )
        key = np.r_[prematched.key, matched.key]
        position = np.r_[prematched.position, matched.position]
        yield buckets.send(splitmix64(key), [key, position])

    # Routing depends on batch contents, so sort to ensure a retried task produces the same batches.
    blocks = map_batches(
        texts.sortWithinPartitions("key"), match_within_batches, BLOCK_SCHEMA
    )
    return buckets.receive(blocks, match_across_batches, BLOCK_SCHEMA)


def _build_merged_spans(
    matches: DataFrame, buckets: HashBuckets, before: int, after: int
) -> DataFrame:
    """Expand each matched position to a span, and merge overlapping or adjacent spans per document."""

    def merge_spans(_: int, columns: Columns) -> Batches:
        order = np.lexsort(columns[::-1])
        keys = columns[0][order].astype(np.int64)
        positions = columns[1][order].astype(np.int32)
        is_span_start = np.r_[
            True, (keys[1:] != keys[:-1]) | (np.diff(positions) > before + after)
        ]
        bounds = [
            positions[is_span_start] - before,
            positions[np.roll(is_span_start, -1)] + after,
        ]
        spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
        doc_offsets = run_starts(keys[is_span_start])
        spans_per_doc = pa.ListArray.from_arrays(
            np.append(doc_offsets, len(spans)), spans
        )
        yield pa.record_batch(
            {"key": keys[is_span_start][doc_offsets], "spans": spans_per_doc}
        )

    return stage_and_release(buckets.receive(matches, merge_spans, _SPANS_SCHEMA))
