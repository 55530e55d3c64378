"""Near-duplicate detection with SimHash fingerprints and a join on deletion variants.

Two fingerprints within ``k`` bits differ by at most one bit in one of ``k // 2 + 1`` segments
(Zhang et al., "HmSearch", 2013). Fewer, longer segments are far more selective than the ``k + 1``
that exact segment matching needs. Values that differ in one bit share the variant that has a
wildcard at that bit, so an equi-join finds them.

Every step avoids hot keys. Fingerprints are deduplicated first; variants are generated from
distinct segment values, so at most two values share one; and the fingerprints of a frequent value
are verified in tiles that emit a spanning forest instead of all matching pairs.
"""

from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyard.llm.corpus import (
    Corpus,
    make_batch_udf,
    stage_and_release,
    clean_text_column,
)
from tallyard.llm.words import to_utf8_bytes, concat_ranges, run_starts
from tallyard.primitives.batches import Batches, map_batches
from tallyard.primitives.components import connected_components, compute_star_edges
from tallyard.primitives.keyed import join_lookup
from tallyard.sources.scratch import releases_stages

FINGERPRINT_BITS = 64
HASH_SEED = 42

# These limit memory use and work per task. They do not affect results.
TILE_SIZE = 512
PAIR_BATCH_SIZE = 1 << 19
SHINGLE_BATCH_SIZE = (1 << 16) - 1


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add each document's ``fingerprint`` and ``component_id``, the smallest id in its group.

    Documents are grouped transitively if their fingerprints differ in at most ``max_distance``
    bits. Null and blank texts have fingerprint 0 and are grouped like any other text.
    The component id is null only if every id in the group is null. See :mod:`tallyard.llm` for
    the handling of long texts, duplicate rows, column name collisions and empty tables.
    """
    corpus = Corpus.of(docs, id_col)
    members = _members(corpus, id_col, text_col, shingle_words, max_distance)
    return corpus.annotated(
        members, lambda row: {c: row[c] for c in ("fingerprint", "component_id")}
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest id, nulls last."""
    corpus = Corpus.of(docs, id_col)
    members = _members(corpus, id_col, text_col, shingle_words, max_distance)
    return corpus.without(members.where(~F.col("is_first")))


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash fingerprint of a text column as a long.

    A bit is set if it is set in the XXH64 of over half the shingles, counting duplicates. Only A to
    Z are lowercased, and a text with fewer than ``shingle_words`` words is a single shingle.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text, shingle_words) for text in to_utf8_bytes(texts)],
            pa.int64(),
        )

    return make_batch_udf(hash_batch, "long")(text)


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return edges between distinct ``fingerprint`` values.

    The edges give the same connected components as all pairs within ``max_distance`` bits would.
    """
    segment_bounds = [
        int(bound) for bound in np.linspace(0, FINGERPRINT_BITS, max_distance // 2 + 2)
    ]
    tiles = stage_and_release(_build_tiles(fingerprints, segment_bounds, tile_size))
    segment_values = tiles.groupBy("segment", "value").agg(
        (F.sum(F.size("members")) > 1).alias("shared")
    )
    self_pairs = segment_values.where("shared").select(
        "segment", "value", F.col("value").alias("other")
    )
    value_pairs = _find_one_bit_pairs(segment_values, segment_bounds).unionByName(
        self_pairs
    )

    left_tiles = _prevent_broadcast(tiles)
    right_tiles = left_tiles.withColumnsRenamed(
        {"value": "other", "tile": "other_tile", "members": "others"}
    )
    candidates = value_pairs.join(left_tiles, ["segment", "value"]).join(
        right_tiles, ["segment", "other"]
    )
    is_canonical = (F.col("value") != F.col("other")) | (
        F.col("tile") <= F.col("other_tile")
    )
    tile_pairs = candidates.where(is_canonical).repartition(
        "segment", "value", "tile", "other", "other_tile"
    )

    def verify_candidates(batches: Batches) -> Batches:
        for batch in batches:
            pair_counts = np.prod(
                [column.value_lengths().to_numpy() for column in batch.columns], axis=0
            )
            chunk_starts = run_starts(np.cumsum(pair_counts) // PAIR_BATCH_SIZE)
            for start, end in pairwise([*chunk_starts, len(batch)]):
                yield _find_spanning_edges(*batch[start:end].columns, max_distance)

    return map_batches(
        tile_pairs.select("members", "others"),
        verify_candidates,
        "node long, lower long",
    )


@releases_stages
def _members(
    corpus: Corpus, id_col: str, text_col: str, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprint = simhash(clean_text_column(text_col), shingle_words)
    hashed_docs = stage_and_release(
        corpus.select(id=F.col(id_col), fingerprint=fingerprint)
    )
    first_doc_aggs = [F.min("key").alias("key"), F.min_by("id", "key").alias("id")]
    fingerprints = stage_and_release(
        hashed_docs.groupBy("fingerprint").agg(*first_doc_aggs)
    )

    components = _prevent_broadcast(
        connected_components(find_hamming_edges(fingerprints, max_distance))
    )
    with_root = fingerprints.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_root = with_root.withColumn("root", F.coalesce("lower", "fingerprint"))
    first_docs = (
        with_root.groupBy("root")
        .agg(*first_doc_aggs)
        .toDF("root", "first_key", "component_id")
    )
    labels = join_lookup(
        with_root.select("fingerprint", "root"),
        _prevent_broadcast(first_docs),
        ["root"],
    )
    is_first = (F.col("key") == F.col("first_key")).alias("is_first")
    labelled_docs = join_lookup(
        hashed_docs, _prevent_broadcast(labels), ["fingerprint"]
    )
    return stage_and_release(
        labelled_docs.select("key", "fingerprint", "component_id", is_first)
    )


def _prevent_broadcast(side: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that neither side is collected to the driver and broadcast.

    Spark estimates a side's size from its compressed source file, however many rows are exploded
    from it, and so underestimates tables that grow with the corpus.
    """
    return side.hint("merge")


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(shingle_size))))
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), "<u8")):
        bits = np.unpackbits(batch.view(np.uint8), bitorder="little").reshape(
            -1, FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(batch)
    return int(
        np.packbits(2 * bit_counts > num_shingles, bitorder="little").view("<i8")[0]
    )


def _build_tiles(
    fingerprints: DataFrame, segment_bounds: list[int], tile_size: int
) -> DataFrame:
    """Group fingerprints by segment and value, salting large groups to about ``tile_size`` each."""
    segment_values = (
        F.shiftrightunsigned(
            F.shiftleft("fingerprint", FINGERPRINT_BITS - end),
            FINGERPRINT_BITS - end + start,
        )
        for start, end in pairwise(segment_bounds)
    )
    segments = F.posexplode(F.array(*segment_values)).alias("segment", "value")
    exploded = fingerprints.select("fingerprint", segments)
    hot_keys = (
        exploded.groupBy("segment", "value").count().where(F.col("count") > tile_size)
    )
    salt = F.pmod(F.xxhash64("fingerprint"), F.ceil(F.col("count") / tile_size))
    return (
        join_lookup(exploded, hot_keys, ["segment", "value"])
        .groupBy("segment", "value", F.coalesce(salt, F.lit(0)).alias("tile"))
        .agg(F.collect_list("fingerprint").alias("members"))
    )


def _find_one_bit_pairs(
    segment_values: DataFrame, segment_bounds: list[int]
) -> DataFrame:
    """Find value pairs within a segment that differ in one bit, by joining on wildcard variants."""
    width = F.get(
        F.lit([end - start for start, end in pairwise(segment_bounds)]), "segment"
    )
    wildcards = segment_values.withColumn(
        "wildcard", F.explode(F.sequence(F.lit(0), width - 1))
    )
    variants = wildcards.withColumn(
        "variant", F.expr("value & ~shiftleft(1L, wildcard)")
    )
    join_keys = ["segment", "wildcard", "variant"]
    bit_unset = variants.where(F.col("value") == F.col("variant")).select(*join_keys)
    bit_set = variants.where(F.col("value") != F.col("variant")).select(
        *join_keys, "value"
    )
    return bit_set.join(_prevent_broadcast(bit_unset), join_keys).select(
        "segment", "value", F.col("variant").alias("other")
    )


def _find_spanning_edges(
    members: pa.Array, others: pa.Array, max_distance: int
) -> pa.RecordBatch:
    """Compare each row's two lists pairwise and return a spanning forest of the matching pairs."""
    row_indices = members.value_parent_indices().to_numpy()
    pair_counts = others.value_lengths().to_numpy()[row_indices]
    left = np.repeat(members.flatten().to_numpy(), pair_counts)
    right = others.values.to_numpy()[
        concat_ranges(others.offsets.to_numpy()[row_indices], pair_counts)
    ]
    is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
    return pa.record_batch(
        list(compute_star_edges(left[is_match], right[is_match])), ["node", "lower"]
    )
