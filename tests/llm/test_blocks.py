"""Test that packed rows reach their hash buckets unchanged, regardless of the shuffle count."""

import numpy as np
import pyarrow as pa
import pytest

from tallyard.llm.blocks import BLOCK_SCHEMA, ROWS_PER_BUCKET, HashBuckets
from tallyard.llm.words import stable_argsort, splitmix64
from tallyard.primitives.batches import map_batches


@pytest.mark.parametrize(("fan_out", "shuffles"), [(64, 1), (4, 3)])
def test_each_bucket_receives_all_rows_in_one_call(spark, capsys, fan_out, shuffles):
    buckets = HashBuckets(count=37, fan_out=fan_out)

    def pack_blocks(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            blocks = buckets.send(splitmix64(ids), [ids, splitmix64(ids)])
            assert len(blocks) <= fan_out
            yield blocks

    def collect_bucket_ids(bucket, columns):
        ids = columns[0].astype(np.int64)
        hashes = columns[1]
        assert np.array_equal(splitmix64(ids), hashes)
        yield pa.record_batch({"bucket": [bucket], "ids": [np.sort(ids)]})

    blocks = map_batches(spark.range(-3000, 3000), pack_blocks, BLOCK_SCHEMA)
    received = buckets.receive(
        blocks, collect_bucket_ids, "bucket long, ids array<long>"
    )
    received.explain()
    assert capsys.readouterr().out.count("Exchange") == shuffles
    ids = np.arange(-3000, 3000)
    expected = [
        (bucket, ids[splitmix64(ids) % 37 == bucket].tolist()) for bucket in range(37)
    ]
    assert sorted(received.collect()) == expected


@pytest.mark.parametrize(("texts", "count"), [(0, 8), (3, 8), (21, 11)])
def test_bucket_count_scales_with_text_bytes_and_is_at_least_partition_count(
    spark, texts, count
):
    df = spark.range(texts).selectExpr(f"repeat('é', {ROWS_PER_BUCKET}) AS text")
    assert HashBuckets.for_texts(df, bytes_per_row=4).count == count


@pytest.mark.parametrize("size", [0, 1, 5000])
@pytest.mark.parametrize(("low", "high"), [(0, 50), (0, 2**64), (2**64 - 9000, 2**64)])
def test_stable_argsort_matches_numpy(size, low, high):
    values = np.random.default_rng(size).integers(low, high, size, np.uint64)
    assert np.array_equal(stable_argsort(values), np.argsort(values, kind="stable"))
