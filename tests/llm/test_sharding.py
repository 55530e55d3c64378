"""Tests for slot maps: load balancing, minimal data movement, hot keys and versioning."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyard.llm import jobs
from tallyard.llm.sharding import (
    SlotMap,
    assign_shards,
    find_moved_records,
    rebalance,
    record_key,
    write_shards,
)
from tests.llm.support import index_by_doc_id, documents
from tests.support import get_sample_data_dir, values


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    texts = [f"{n} " + "é" * int(rng.lognormvariate(4, 1)) for n in range(2000)]
    return documents(spark, enumerate(texts + texts[:100] + [None, ""]))


def byte_skew_ratio(docs, slot_map) -> float:
    by_shard = assign_shards(docs, slot_map, record_key()).groupBy("shard")
    shard_bytes = values(
        by_shard.agg(F.sum(record_key()["size"]).alias("bytes")), "bytes"
    )
    assert len(shard_bytes) == slot_map.shards
    return max(shard_bytes) / min(shard_bytes)


def test_rebalance_removes_byte_skew_by_moving_few_slots(docs):
    initial_map = SlotMap.initial(8)
    rebalanced_map = rebalance(initial_map, docs, record_key())
    assert (
        byte_skew_ratio(docs, initial_map) > 1.1
        and byte_skew_ratio(docs, rebalanced_map) < 1.003
    )
    assert sum(a != b for a, b in zip(initial_map.owners, rebalanced_map.owners)) < 50
    assert rebalance(rebalanced_map, docs, record_key()).owners == rebalanced_map.owners
    assigned_df = assign_shards(docs, rebalanced_map, record_key())
    assert assigned_df.select("text", "shard").distinct().count() == 2002


@pytest.mark.parametrize("shards", [7, 9])
def test_resharding_moves_little_data(docs, shards):
    old_map = rebalance(SlotMap.initial(8), docs, record_key())
    new_map = rebalance(old_map, docs, record_key(), shards=shards)
    size_sum = F.sum(record_key()["size"])
    moved_bytes = (
        find_moved_records(docs, old_map, new_map, record_key())
        .agg(size_sum)
        .first()[0]
    )
    assert (
        byte_skew_ratio(docs, new_map) < 1.003
        and moved_bytes / docs.agg(size_sum).first()[0] < 0.16
    )


def test_hot_key_is_salted_across_shards(spark, docs):
    skewed_df = docs.union(
        documents(spark, [(10_000 + n, "copy " * 50) for n in range(1500)])
    )
    slot_map = rebalance(SlotMap.initial(8), skewed_df, record_key())
    assert len(slot_map.spread) == 1 and byte_skew_ratio(skewed_df, slot_map) < 1.003


def test_assignment_matches_reference_hash_and_is_locally_optimal(spark):
    rng = random.Random(2)
    rows = [
        (n, "flood" * 9 if n % 3 == 0 else "é" * rng.randrange(70)) for n in range(600)
    ]
    docs = documents(spark, rows)
    slot_map = rebalance(SlotMap.initial(8, slots=32), docs, record_key(), tolerance=0)
    assignments = index_by_doc_id(
        assign_shards(docs, slot_map, record_key()), "virtual_slot", "shard", "spread"
    )
    slot_bytes, shard_bytes = Counter(), Counter()
    for doc_id, text in rows:
        is_hot_key = text.startswith("flood")
        seed = xxh64_intdigest(doc_id.to_bytes(8, "little"), 42) if is_hot_key else 42
        slot = xxh64_intdigest(text.encode(), seed) % 32
        assert assignments[doc_id] == (slot, slot_map.owners[slot], is_hot_key)
        slot_bytes[slot] += len(text.encode()) + 1
        shard_bytes[slot_map.owners[slot]] += len(text.encode()) + 1
    min_shard_bytes = min(shard_bytes[shard] for shard in range(8))
    assert all(
        min_shard_bytes + size >= shard_bytes[slot_map.owners[slot]]
        for slot, size in slot_bytes.items()
    )


def test_saved_versions_are_retained_and_never_overwritten(spark, docs, out_dir):
    initial_map = SlotMap.initial(4, slots=1024)
    rebalanced_map = rebalance(initial_map, docs, record_key())
    with pytest.raises(FileNotFoundError):
        SlotMap.load(spark, out_dir)
    initial_map.save(spark, out_dir)
    rebalanced_map.save(spark, out_dir)
    assert (SlotMap.load(spark, out_dir, 1), SlotMap.load(spark, out_dir)) == (
        initial_map,
        rebalanced_map,
    )
    with pytest.raises(FileExistsError):
        rebalanced_map.save(spark, out_dir)


def test_written_shards_contain_every_row_exactly_once(spark, docs, out_dir):
    slot_map = SlotMap.initial(3)
    write_shards(docs, slot_map, record_key(), out_dir)
    columns = ("doc_id", "text", "shard")
    expected = values(assign_shards(docs, slot_map, record_key()), *columns)
    assert values(spark.read.parquet(out_dir), *columns) == expected


@pytest.mark.usefixtures("tiny_slices")
def test_positions_within_a_shard_are_contiguous(spark):
    rows = jobs.shard_assignments(spark, get_sample_data_dir("sf0.001")).collect()
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard) for shard in range(8)
    ]
    assert len(rows) == 200 and all(
        slots == list(range(len(slots))) and slots for slots in slots_by_shard
    )
