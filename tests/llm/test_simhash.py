"""Tests for SimHash fingerprints and near-duplicate groups against an all-pairs reference."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tallyard.llm import simhash
from tallyard.llm.simhash import (
    drop_near_duplicates,
    find_hamming_edges,
    near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    index_by_doc_id,
    documents,
    prose,
    split_words,
)
from tests.support import values


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_simhash(text: str | None) -> int:
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bit_counts = [sum(digest >> bit & 1 for digest in hashes) for bit in range(64)]
    return to_signed_int64(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def find_pairs_within_distance(fingerprints, distance):
    pairs = combinations(fingerprints, 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance]


def reference_components(nodes, edges) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return set(components.values())


def test_groups_match_all_pairs_reference(spark):
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, "ONE", "a b " * 40_000]
    for _ in range(15):
        words = prose(rng, 400).split()
        for _ in range(6):
            texts.append(" ".join(words))
            words[rng.randrange(400)] = "changed"
    fingerprints = [reference_simhash(text) for text in texts]
    groups = reference_components(
        fingerprints, find_pairs_within_distance(set(fingerprints), 3)
    )
    component_ids = {
        fp: min(map(fingerprints.index, group)) for group in groups for fp in group
    }
    assert sum(len(group) > 2 for group in groups) > 5

    groups_df = near_duplicate_groups(documents(spark, enumerate(texts)))
    assert index_by_doc_id(groups_df, "fingerprint", "component_id") == {
        doc_id: (fp, component_ids[fp]) for doc_id, fp in enumerate(fingerprints)
    }


@pytest.mark.parametrize(("distance", "tile_size"), [(1, 512), (3, 4), (4, 512)])
def test_hamming_edges_preserve_connected_components(spark, distance, tile_size):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(6))]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        for _ in range(900)
    )
    fingerprints = {to_signed_int64(rng.choice(centres) ^ mask) for mask in flip_masks}
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint long"
    )
    edges = find_hamming_edges(fingerprints_df, distance, tile_size).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )


def test_dense_group_yields_spanning_forest_instead_of_all_pairs(spark):
    fingerprints_df = spark.range(2048).toDF("fingerprint")
    edges = find_hamming_edges(fingerprints_df, 3).collect()
    assert len(reference_components(range(2048), edges)) == 1 and len(edges) < 20 * 2048


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    rng = random.Random(2)
    a, b, c = (prose(rng, 50) for _ in range(3))
    rows = [(5, a), (5, a), (None, a), (9, a.upper()), (5, b), (None, c), (None, c)]
    rows += [(1, None), (2, "")]
    deduplicated = values(
        drop_near_duplicates(documents(spark, rows)), "doc_id", "text"
    )
    assert sorted(deduplicated, key=str) == sorted(
        [(1, None), (5, a), (5, b), (None, c)], key=str
    )


def test_edge_search_avoids_broadcast_even_for_small_inputs(spark, capsys):
    find_hamming_edges(spark.range(100).toDF("fingerprint"), 3).explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and "Broadcast" not in plan


def test_documents_are_joined_to_groups_without_broadcast(spark, capsys, monkeypatch):
    def capture_plan_and_stage(df):
        df.explain()
        plans.append(capsys.readouterr().out)
        return original_stage(df)

    plans = []
    original_stage = simhash.stage_and_release
    monkeypatch.setattr(simhash, "stage_and_release", capture_plan_and_stage)
    deduplicated_df = drop_near_duplicates(
        documents(spark, enumerate(["a b c", "A B C", "d e f"]))
    )
    assert values(deduplicated_df, "doc_id") == [0, 2]
    assert "Join" in plans[-1] and "Broadcast" not in plans[-1]
