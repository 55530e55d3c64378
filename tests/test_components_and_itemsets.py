"""Test connected components and frequent itemset mining against brute-force results."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest

from tallyard.primitives import components, itemsets
from tallyard.session import settings
from tests.support import assert_same_rows, values


def test_connected_components_converge_quickly_on_long_chains_and_large_stars(
    spark, monkeypatch
):
    rng = Random(5)
    chain = rng.sample(range(1000, 1400), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((299, leaf) for leaf in range(100, 299)),
        (7, 7),
        (2, 1),
    ] * 2
    rng.shuffle(edges)

    convergence_checks = []
    original_is_stars = components._is_stars
    monkeypatch.setattr(
        components,
        "_is_stars",
        lambda df: convergence_checks.append(1) or original_is_stars(df),
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 4}):
        components_df = components.connected_components(
            spark.createDataFrame(edges, "a int, b int")
        )

    expected = (
        {2: 1}
        | dict.fromkeys(range(101, 300), 100)
        | dict.fromkeys(range(1001, 1400), 1000)
    )
    assert values(components_df) == sorted(expected.items())
    assert 1 < len(convergence_checks) <= 12


def make_basket_items_df(spark, baskets: list[list[int]]):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return spark.createDataFrame(rows, "basket int, item bigint")


def brute_force_itemsets(baskets: list[list[int]], min_support: int) -> list[tuple]:
    counts = Counter(
        (*itemset, None)[:3]
        for basket in baskets
        for size in (2, 3)
        for itemset in combinations(sorted(set(basket)), size)
    )
    return [
        (*itemset, count) for itemset, count in counts.items() if count >= min_support
    ]


@pytest.mark.parametrize("outsized_factor", [1, itemsets.OUTSIZED_FACTOR])
def test_itemsets_match_brute_force_with_many_large_baskets(
    spark, monkeypatch, outsized_factor
):
    monkeypatch.setattr(itemsets, "OUTSIZED_FACTOR", outsized_factor)
    rng = Random(2)
    baskets = [
        rng.choices(range(25), k=rng.choice((1, 2, 3, 6, 14))) for _ in range(60)
    ]
    itemsets_df = itemsets.frequent_pairs_and_triples(
        make_basket_items_df(spark, baskets), 3, tile_items=3
    )
    expected = brute_force_itemsets(baskets, 3)
    assert any(third is not None for _, _, third, _ in expected)
    assert_same_rows(itemsets_df.collect(), expected)


def test_oversized_baskets_skip_pair_enumeration(spark):
    """Oversized baskets must be probed for candidates; enumerating these would yield 800 million pairs."""
    all_items = list(range(20_000))
    baskets = [all_items] * 4 + [[item] for item in all_items] + [[1, 2, 3], [3, 4]]
    itemsets_df = itemsets.frequent_pairs_and_triples(
        make_basket_items_df(spark, baskets), 5
    )
    expected_pairs = [
        (1, 2, None, 5),
        (1, 3, None, 5),
        (2, 3, None, 5),
        (3, 4, None, 5),
    ]
    assert_same_rows(itemsets_df.collect(), [(1, 2, 3, 5), *expected_pairs])
