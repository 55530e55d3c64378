"""Test source mixing: targets against iterative redistribution, and pivotal sampling guarantees."""

import math
import random
import struct
from collections import Counter, defaultdict
from functools import reduce

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyard.llm.jobs import build_cyclic_weights
from tallyard.llm.mixing import mix_sources, pivotal_sample, plan_mix
from tests.llm.support import index_by_doc_id, documents
from tests.support import values

WEIGHTS = {
    "hot": 1,
    "mid": 2,
    "small": 3,
    "tiny": 1,
    None: 2,
    "": 0.5,
    "blank": 1,
    "off": 0,
}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    counts = {"hot": 900, "mid": 300, "small": 110, "tiny": 4, None: 200, "": 90}
    counts |= {"off": 9, "unlisted": 9}
    sources = [source for source, count in counts.items() for _ in range(count)]
    non_empty_rows = [
        (doc_id, "w " * rng.randint(1, 60), None, source)
        for doc_id, source in enumerate(sources)
    ]
    return [*non_empty_rows, (-1, None, None, "blank"), (-2, " ", None, "hot")]


def reference_targets(sizes):
    capped = set()
    while True:
        remaining_budget = sum(sizes.values()) - sum(
            3 * sizes[source] for source in capped
        )
        weights = {
            source: WEIGHTS.get(source, 0) for source in sizes if source not in capped
        }
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        over_cap = {
            source for source, share in shares.items() if share > 3 * sizes[source]
        }
        if not over_cap:
            return shares | {source: 3 * sizes[source] for source in capped}
        capped |= over_cap


def test_each_source_is_within_half_a_document_of_target(spark, rows):
    plan = plan_mix(documents(spark, rows), WEIGHTS).collect()
    sizes, sampled_sizes = Counter(), Counter()
    for row in plan:
        assert row.size == len((row.text or "").split())
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * row.copies
    targets = reference_targets(sizes)
    assert targets["small"] == 3 * sizes["small"] and sampled_sizes == pytest.approx(
        targets, abs=30
    )
    for row in plan:
        rate = row.size and row.target / row.source_size
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.copies in (math.floor(rate), math.ceil(rate))


def test_mix_matches_plan_regardless_of_row_order_and_partitioning(spark, rows):
    copies = index_by_doc_id(
        plan_mix(documents(spark, rows), WEIGHTS, share=0.5), "copies"
    )
    docs = documents(spark, rows[::-1], partitions=7)
    mixed = mix_sources(docs, WEIGHTS, share=0.5)
    assert mixed.columns == docs.columns and Counter(
        values(mixed, "doc_id")
    ) == Counter(copies)
    assert (
        index_by_doc_id(plan_mix(docs, WEIGHTS, share=0.5, seed=1), "copies") != copies
    )


def test_oversized_budget_upsamples_every_source_to_its_cap(spark):
    docs = documents(
        spark, [(0, "a b", None, "hot"), (0, "a b", None, "hot"), (None, "c")]
    )
    assert values(plan_mix(docs, WEIGHTS, share=9.0), "copies") == [3, 3, 3]


def test_deep_reduction_tree_preserves_total_mass_and_inclusion_probabilities(spark):
    stratum = F.col("id") % 4
    candidates = spark.range(20_000).select(
        F.col("id").alias("key"),
        F.lit("only").alias("source"),
        F.lit(20_000).alias("peers"),
        F.when(stratum < 2, 1).otherwise(50).alias("size"),
        F.when(stratum % 2 == 0, 0.2).otherwise(0.7).alias("fraction"),
    )
    sampled = pivotal_sample(candidates, most=20_000, seed=0, fan_in=8).join(
        candidates, "key"
    )
    assert sampled.agg(F.sum("size")).first()[0] == pytest.approx(
        5000 * 51 * 0.9, abs=25
    )
    for row in sampled.groupBy("size", "fraction").count().collect():
        assert row["count"] / 5000 == pytest.approx(row.fraction, abs=0.02)


def spark_xxhash64(formats: str, *numbers: int) -> int:
    """Reproduce Spark's ``xxhash64`` for int and long arguments."""
    packed = (
        struct.pack(f"<{format_char}", number)
        for format_char, number in zip(formats, numbers)
    )
    unsigned = reduce(lambda seed, data: xxh64_intdigest(data, seed), packed, 42)
    return unsigned - (unsigned >> 63 << 64)


def test_pivotal_sample_matches_sequential_reference(spark):
    def pivotal_step(left: tuple, right: tuple) -> tuple:
        mass = left[3] + right[3]
        min_mass = max(mass - right[2], 0)
        max_mass = min(mass, left[2])
        random_draw = (spark_xxhash64("qq", left[0], right[0]) % 2**64 >> 11) / 2**53
        left_receives = random_draw * (max_mass - min_mass) < left[3] - min_mass
        receiver, donor = (left, right) if left_receives else (right, left)
        if mass < receiver[2]:
            return *receiver[:3], mass
        selected_keys.append(receiver[1])
        return *donor[:3], mass - receiver[2]

    rng, selected_keys, nodes = random.Random(2), [], defaultdict(list)
    rows = [(key, "only", 300, rng.randint(1, 50), rng.random()) for key in range(300)]
    for key, _, _, size, fraction in rows:
        entry = spark_xxhash64("qi", key, 5), key, size, size * fraction
        nodes[spark_xxhash64("iq", 5, key) % math.ceil(300 / 8)].append(entry)
    while sum(map(len, nodes.values())) > 1:
        children, nodes = nodes, defaultdict(list)
        for node, entries in children.items():
            nodes[node // 8].append(reduce(pivotal_step, sorted(entries)))
    selected_keys += [key for _, key, size, mass in nodes[0] if 2 * mass >= size]

    schema = "key long, source string, peers long, size long, fraction double"
    actual = pivotal_sample(
        spark.createDataFrame(rows, schema), most=300, seed=5, fan_in=8
    )
    assert values(actual, "key") == sorted(selected_keys)


def test_cyclic_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    docs = documents(
        spark, [(0, "", None, source) for source in ["b", None, "é", "B", "a", "b"]]
    )
    assert dict(build_cyclic_weights(docs).collect()) == {
        "B": 1,
        "a": 2,
        "b": 3,
        "é": 1,
        None: 2,
    }
