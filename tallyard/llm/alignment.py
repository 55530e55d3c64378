"""Token alignment between two tokenizers, A and B, for cross-tokenizer model distillation.

Each tokenizer yields a sorted list of token end offsets (in bytes) per text. The shorter list is
looked up in the longer one with galloping search. Shared offsets split the tokens into groups that
cover the same bytes, and the ranks of adjacent end offsets determine which tokens overlap.

A link is the pair of tokens that end a group. Corpus-wide link counts show which A token usually
corresponds to each B token. Only these counts are shuffled, never the text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallyard.llm.corpus import (
    make_batch_udf,
    apply_text_settings,
    clean_text_column,
    with_derived_columns,
)
from tallyard.llm.galloping import SortedLists, galloping_search
from tallyard.llm.tokenizer_pair import TokenizerPair, Tokens
from tallyard.llm.words import concat_ranges, run_starts
from tallyard.primitives.batches import Batches, map_batches

SIZE_COLUMNS = "n_a long, n_b long, n_groups long"
LINK_COLUMN = "links array<long>"
TOKEN_COLUMNS = """
    ids_a array<int>, ids_b array<int>,
    groups array<struct<end_a: int, end_b: int>>, overlaps array<struct<start: int, end: int>>
"""

# Batches are aligned in chunks of about this many bytes to bound memory. Texts are never split.
_MAX_BATCH_BYTES = 1 << 20

# Separator after a serialized id: within a side, after the A side, after a group, at the end.
_SEPARATORS = (",", "|", ";", "")

_SCORE_COLUMNS = ("n_links", "n_best", "count_sum")

AlignmentColumns = Mapping[str, np.ndarray | pa.Array]


class TokenizedBatch(NamedTuple):
    """One tokenizer's flattened ``ids`` for a batch. Text ``i`` starts at ``offsets[i]``."""

    ids: np.ndarray
    offsets: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, tokens: Tokens, text_slice: slice) -> TokenizedBatch:
        """Build a batch from a slice of texts. ``ends`` are byte offsets in their concatenation."""
        id_lists = tokens.ids[text_slice]
        ids = id_lists.flatten().to_numpy()
        offsets = id_lists.offsets.to_numpy().astype(np.int64)
        return cls(
            ids, offsets - offsets[0], np.cumsum(tokens.widths[ids], dtype=np.int64)
        )


class Alignment(NamedTuple):
    """Token alignment for a batch of texts.

    ``ranks`` maps each B token to the index of the A token containing its last byte. ``cuts`` holds
    the indices of the B tokens that end at the same offset as that A token, and so end a group.
    """

    a: TokenizedBatch
    b: TokenizedBatch
    ranks: np.ndarray
    cuts: np.ndarray

    @classmethod
    def of(cls, a: TokenizedBatch, b: TokenizedBatch) -> Alignment:
        """Align two batches by intersecting each text's A and B token end offsets."""
        ends = np.concatenate([a.ends, b.ends])
        b_start = len(a.ends)
        lists_a = SortedLists(a.offsets[:-1], np.diff(a.offsets))
        lists_b = SortedLists(b.offsets[:-1] + b_start, np.diff(b.offsets))
        a_is_probe = lists_a.sizes <= lists_b.sizes
        probe_lists = SortedLists(*np.where(a_is_probe, lists_a, lists_b))
        match_idx = galloping_search(
            ends, probe_lists, SortedLists(*np.where(a_is_probe, lists_b, lists_a))
        )

        probe_idx = concat_ranges(*probe_lists)
        from_a = np.repeat(a_is_probe, probe_lists.sizes)
        ranks = np.zeros(len(b.ends) + 1, np.int64)
        ranks[b.offsets] = a.offsets
        # Where A is the probe side, each A token counts toward the rank of all B tokens ending later.
        a_idx = probe_idx[from_a]
        b_idx = match_idx[from_a]
        np.maximum.at(ranks, b_idx + (ends[b_idx] == ends[a_idx]) - b_start, a_idx + 1)
        ranks[probe_idx[~from_a] - b_start] = match_idx[~from_a]
        ranks = np.maximum.accumulate(ranks[:-1])
        return cls(a, b, ranks, np.flatnonzero(a.ends[ranks] == b.ends))

    @property
    def group_offsets(self) -> np.ndarray:
        """Start offset in ``cuts`` of each text's groups, and therefore of its links."""
        return np.searchsorted(self.cuts, self.b.offsets)

    def links(self) -> AlignmentColumns:
        """Return :data:`LINK_COLUMN` per text: B id in the high 32 bits, A id in the low 32."""
        packed_pairs = (
            self.b.ids[self.cuts].astype(np.int64) << 32
            | self.a.ids[self.ranks[self.cuts]]
        )
        return {"links": pa.ListArray.from_arrays(self.group_offsets, packed_pairs)}

    def sizes(self) -> AlignmentColumns:
        """Return the :data:`SIZE_COLUMNS` for each text."""
        offsets_by_column = {
            "n_a": self.a.offsets,
            "n_b": self.b.offsets,
            "n_groups": self.group_offsets,
        }
        return {name: np.diff(offsets) for name, offsets in offsets_by_column.items()}

    def tokens(self) -> AlignmentColumns:
        """Return the :data:`TOKEN_COLUMNS` for each text."""
        sizes = np.diff(self.b.offsets)
        text_start_a, text_start_b = (
            np.repeat(side.offsets[:-1], sizes) for side in (self.a, self.b)
        )
        # An overlap starts at the previous overlap's last A token, or one later at a group boundary.
        starts = np.r_[0, self.ranks]
        starts[self.cuts + 1] += 1
        ends = self.ranks + 1 - text_start_a
        overlaps = pc.make_struct(
            starts[:-1] - text_start_a, ends, field_names=["start", "end"]
        )
        group_ends = ends[self.cuts], self.cuts + 1 - text_start_b[self.cuts]
        groups = pc.make_struct(*group_ends, field_names=["end_a", "end_b"])
        return {
            "ids_a": pa.ListArray.from_arrays(self.a.offsets, self.a.ids),
            "ids_b": pa.ListArray.from_arrays(self.b.offsets, self.b.ids),
            "groups": pa.ListArray.from_arrays(self.group_offsets, groups),
            "overlaps": pa.ListArray.from_arrays(self.b.offsets, overlaps),
        }

    def as_text(self) -> pa.Array:
        """Serialize each text's groups of token ids as ``a1,a2|b1;a3|b2,b3``."""
        num_separators = len(_SEPARATORS)
        codes_a, codes_b = (
            side.ids.astype(np.int32) * num_separators for side in (self.a, self.b)
        )
        codes_a[self.ranks[self.cuts]] += 1
        codes_b[self.cuts] += 2
        codes_b[self.b.offsets[1:][np.diff(self.b.offsets) > 0] - 1] += 1

        group_sizes = np.diff(
            np.stack([self.ranks[self.cuts], self.cuts], axis=1), axis=0, prepend=-1
        )
        is_b = np.repeat(np.tile([False, True], len(self.cuts)), group_sizes.ravel())
        codes = np.empty(len(is_b), np.int32)
        codes[np.flatnonzero(~is_b)], codes[np.flatnonzero(is_b)] = codes_a, codes_b
        id_strings = _build_id_strings(
            int(codes.max(initial=0) // num_separators).bit_length()
        ).take(codes)
        strings_per_text = pa.ListArray.from_arrays(
            self.a.offsets + self.b.offsets, id_strings
        )
        return pc.binary_join(strings_per_text, "")


def align_tokens(
    docs: DataFrame, tokenizers: TokenizerPair, *, text_col: str = "text"
) -> DataFrame:
    """Add ``ids_a``, ``ids_b``, their ``groups`` and ``links``, and each B token's ``overlaps``.

    A group is stored as its end index in both id lists, and an overlap as a range of A tokens. All
    end indices are exclusive. A text has no tokens if it is null or empty, or if either tokenizer
    cannot encode it losslessly.
    See :mod:`tallyard.llm` for long texts, duplicate rows, column name collisions and empty input.
    """
    schema_ddl = f"{TOKEN_COLUMNS}, {LINK_COLUMN}"
    return with_alignment_columns(
        docs,
        tokenizers,
        lambda alignment: {**alignment.tokens(), **alignment.links()},
        schema_ddl,
        text_col=text_col,
    )


def project_token_values(values_col: str) -> Column:
    """Project an array of per-A-token values onto the B tokens of :func:`align_tokens` output.

    The sum of each group's A values is split evenly among its B tokens, which preserves the total
    log-probability or loss weight over any span whose boundaries both tokenizers share. Returns
    null unless there is exactly one value per A token. A null value makes its whole group null.
    """

    def distribute_group_total(group: Column, group_idx: Column) -> Column:
        prev_group = F.get("groups", group_idx - 1)
        start_a, start_b = (
            F.coalesce(prev_group[field], F.lit(0)) for field in ("end_a", "end_b")
        )
        indices_a = F.sequence(start_a, group["end_a"] - 1)
        size_b = group["end_b"] - start_b
        total = F.aggregate(
            indices_a, F.lit(0.0), lambda acc, i: acc + F.get(values_col, i)
        )
        return F.array_repeat(total / size_b, size_b)

    return F.when(
        F.size(values_col) == F.size("ids_a"),
        F.flatten(F.transform("groups", distribute_group_total)),
    )


def count_links(aligned_df: DataFrame) -> DataFrame:
    """Return the ``count`` of each (``id_a``, ``id_b``) pair across the ``links`` of all texts."""

    def count_per_batch(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.RecordBatch.from_struct_array(
                pc.value_counts(batch["links"].flatten())
            )

    apply_text_settings(aligned_df.sparkSession)
    partial_counts_df = map_batches(
        aligned_df.select("links"), count_per_batch, "values long, counts long"
    )
    id_a = F.col("values") % (1 << 32)
    id_b = F.shiftright("values", 32)
    grouped = partial_counts_df.groupBy(
        id_a.cast("int").alias("id_a"), id_b.cast("int").alias("id_b")
    )
    return grouped.agg(F.sum("counts").alias("count"))


def build_vocabulary_mapping(counts_df: DataFrame) -> DataFrame:
    """Map each ``id_b`` in the :func:`count_links` output to its most frequently linked ``id_a``.

    ``links`` is the B id's total link count, and ``share`` is the fraction with the selected A id.
    Ties are broken by the smallest A id.
    """
    return counts_df.groupBy("id_b").agg(
        F.min_by("id_a", F.struct(-F.col("count"), "id_a")).alias("id_a"),
        F.sum("count").alias("links"),
        (F.max("count") / F.sum("count")).alias("share"),
    )


def score_links(aligned_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Score each text's ``links`` by frequency, using :func:`count_links` output from any corpus.

    Adds ``n_links`` (the number of links), ``n_best`` (links with the highest count for their B id,
    including ties) and ``count_sum`` (the sum of all their counts). Texts without tokens get zeros,
    and unseen pairs have a count of 0.

    The counts are broadcast. When two tokens end at the same offset, one is a suffix of the other,
    so the number of pairs is bounded by the two vocabularies' total size in bytes: about half a
    million, regardless of corpus size.
    """
    counts_table = counts_df.toArrow()
    id_a, id_b, count = (
        counts_table[name].to_numpy().astype(np.int64)
        for name in ("id_a", "id_b", "count")
    )
    max_counts = np.zeros(id_b.max(initial=0) + 1, np.int64)
    np.maximum.at(max_counts, id_b, count)
    metrics = [np.append(metric, 0) for metric in (count == max_counts[id_b], count)]
    lookup_broadcast = aligned_df.sparkSession.sparkContext.broadcast(
        (id_b << 32 | id_a, metrics)
    )

    def score_batch(links: pa.Array) -> pa.Array:
        (packed_pairs, pair_metrics), sizes = (
            lookup_broadcast.value,
            links.value_lengths().to_numpy().astype(np.int64),
        )
        pair_idx = (
            pc.index_in(links.flatten(), pa.array(packed_pairs))
            .fill_null(-1)
            .to_numpy()
        )
        offsets = np.r_[0, np.cumsum(sizes)]
        sums = (
            np.diff(np.r_[0, np.cumsum(metric[pair_idx])][offsets])
            for metric in pair_metrics
        )
        return pa.StructArray.from_arrays([sizes, *sums], _SCORE_COLUMNS)

    apply_text_settings(aligned_df.sparkSession)
    scores = make_batch_udf(
        score_batch, ", ".join(f"{name} long" for name in _SCORE_COLUMNS)
    )("links")
    return with_derived_columns(
        aligned_df,
        scores,
        lambda struct: {name: struct[name] for name in _SCORE_COLUMNS},
    )


def with_alignment_columns(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    extract_columns: Callable[[Alignment], AlignmentColumns],
    schema_ddl: str,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Add columns derived from the alignment by ``extract_columns``, without transferring tokens."""
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_type(schema))

    def to_struct_array(alignment: Alignment) -> pa.Array:
        columns = extract_columns(alignment)
        arrays = [pa.array(columns[field.name]).cast(field.type) for field in fields]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    def align_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            list(map(to_struct_array, _iter_alignments(texts, tokenizers)))
        )

    apply_text_settings(docs.sparkSession)
    alignment_col = make_batch_udf(align_batch, schema_ddl)(clean_text_column(text_col))
    return with_derived_columns(
        docs,
        alignment_col,
        lambda struct: {name: struct[name] for name in schema.names},
    )


def _iter_alignments(texts: pa.Array, tokenizers: TokenizerPair) -> Iterator[Alignment]:
    encodings = tokenizers.encode(texts)
    byte_lengths = pc.binary_length(texts).to_numpy()
    for bounds in pairwise(
        [*run_starts(np.cumsum(byte_lengths) // _MAX_BATCH_BYTES), len(texts)]
    ):
        yield Alignment.of(
            *(TokenizedBatch.of(tokens, slice(*bounds)) for tokens in encodings)
        )


@lru_cache(maxsize=2)
def _build_id_strings(bits: int) -> pa.Array:
    """Build a lookup table of every id below ``2**bits`` in decimal, once per separator."""
    return pa.array(
        [
            f"{token_id}{separator}"
            for token_id in range(1 << bits)
            for separator in _SEPARATORS
        ]
    )
