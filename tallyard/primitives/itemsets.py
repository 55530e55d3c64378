"""Exact frequent itemset mining of pairs and triples, for baskets of any size.

The search is level-wise, as in Apriori: only frequent items are paired, and a triple is counted
only if all its pairs are frequent. Candidates are counted directly from the join that generates
them, so only occurrences of frequent pairs are materialized. Two optimizations handle large baskets.

* Prefix filtering. A pair that occurs in n baskets must occur in one that is not among the n - 1
  largest baskets of either item. Oversized baskets among those are therefore excluded from
  candidate generation, and are only probed for candidates found in other baskets.
* Tiling. The rest of a large basket is split into tiles, which spreads its self-join across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyard.primitives.keyed import broadcast_if_small, join_lookup, union_all
from tallyard.session import get_shuffle_partitions
from tallyard.sources.scratch import releases_stages, stage

# Approximate tile size. Baskets with more items than this are treated as large.
ITEMS_PER_TILE = 64

# Probing a basket is cheaper than self-joining it only if it is this many times larger than the rest.
OUTSIZED_FACTOR = 8


@releases_stages
def frequent_pairs_and_triples(
    members: DataFrame, min_baskets: int, tile_items: int = ITEMS_PER_TILE
) -> DataFrame:
    """Return the pairs and triples that occur in at least ``min_baskets`` baskets.

    ``members`` has the columns ``basket`` and ``item``. The result has the items ``first`` <
    ``second`` < ``third`` (null for a pair) and the support count ``baskets``.
    """
    members = members.distinct()
    frequent_items = _count_frequent_itemsets(members, ["item"], min_baskets)
    members = stage(join_lookup(members, frequent_items, ["item"], "left_semi"))

    pair_generator = _PairGenerator(members, [], min_baskets, tile_items)
    pairs = stage(pair_generator.frequent())

    # Two frequent pairs in the same basket that share their first item form a candidate triple.
    extensions = pair_generator.occurrences(pairs).select(
        F.col("low").alias("first"), "basket", F.col("high").alias("item")
    )
    triples = _PairGenerator(
        stage(extensions), ["first"], min_baskets, tile_items
    ).frequent(pairs)
    return union_all(
        triples.toDF("first", "second", "third", "baskets"),
        pairs.toDF("first", "second", "baskets"),
    )


def _count_frequent_itemsets(
    occurrences: DataFrame, item_cols: Sequence[str], min_baskets: int
) -> DataFrame:
    counts = occurrences.groupBy(*item_cols).agg(F.count("*").alias("baskets"))
    return counts.where(F.col("baskets") >= min_baskets)


class _PairGenerator:
    """Generates (``low``, ``high``) item pairs within the baskets of each itemset prefix."""

    def __init__(
        self,
        members: DataFrame,
        prefix_cols: list[str],
        min_baskets: int,
        tile_items: int,
    ) -> None:
        self._members = members
        self._stem = prefix_cols
        self._min_baskets = min_baskets
        self._pair = [*prefix_cols, "low", "high"]
        basket_keys = [*prefix_cols, "basket"]
        basket_sizes = members.groupBy(*basket_keys).agg(F.count("*").alias("size"))
        large_baskets = basket_sizes.where(F.col("size") > tile_items)
        if large_baskets.isEmpty():
            self._aside = None
            self._proposed = _generate_pairs(members, members, basket_keys)
        else:
            members_with_size = join_lookup(members, large_baskets, basket_keys)
            oversized = _find_oversized_baskets(
                members_with_size, [*prefix_cols, "item"], min_baskets
            )
            self._aside = stage(oversized.select(*members.columns))
            remaining_members = members_with_size.join(
                self._aside, members.columns, "left_anti"
            )
            self._proposed = _generate_tiled_pairs(
                remaining_members, basket_keys, tile_items
            )

    def frequent(self, allowed_pairs: DataFrame | None = None) -> DataFrame:
        """Count the frequent pairs, optionally pruning candidates to the staged ``allowed_pairs``."""
        candidates = (
            self._proposed
            if allowed_pairs is None
            else _prune_candidates(self._proposed, allowed_pairs)
        )
        if self._aside is None:
            return _count_frequent_itemsets(candidates, self._pair, self._min_baskets)
        partial_counts = stage(_count_frequent_itemsets(candidates, self._pair, 1))
        probed = self._probed(partial_counts).withColumn("baskets", F.lit(1))
        totals = union_all(partial_counts, probed).groupBy(*self._pair).sum("baskets")
        return totals.toDF(*partial_counts.columns).where(
            F.col("baskets") >= self._min_baskets
        )

    def occurrences(self, pairs: DataFrame) -> DataFrame:
        """Return a row for each of the staged ``pairs`` and each ``basket`` that contains it."""
        candidates = _prune_candidates(self._proposed, pairs)
        return (
            candidates
            if self._aside is None
            else union_all(candidates, self._probed(pairs))
        )

    def _probed(self, pairs: DataFrame) -> DataFrame:
        """Return occurrences of ``pairs`` in baskets excluded as oversized for either item."""

        def probe(excluded_col: str, other_col: str) -> DataFrame:
            excluded_members = self._aside.withColumnRenamed("item", excluded_col)
            candidates = pairs.select(*self._pair).join(
                excluded_members, [*self._stem, excluded_col]
            )
            all_members = self._members.withColumnRenamed("item", other_col)
            return candidates.join(
                all_members, [*self._stem, "basket", other_col], "left_semi"
            )

        return union_all(probe("low", "high"), probe("high", "low")).distinct()


def _prune_candidates(candidates: DataFrame, pairs: DataFrame) -> DataFrame:
    join_keys = ["low", "high"]
    return candidates.join(
        broadcast_if_small(pairs.select(*join_keys)), join_keys, "left_semi"
    )


def _find_oversized_baskets(
    members_with_size: DataFrame, item_keys: list[str], min_baskets: int
) -> DataFrame:
    """Return each item's large baskets that far exceed its ``min_baskets``-th largest in size."""
    item_window = Window.partitionBy(*item_keys)
    baseline_size = F.max(
        F.when(F.col("rank") == min_baskets, F.col("size")).otherwise(0)
    )
    # Spark pushes the rank limit down into each map task, before the shuffle.
    return (
        members_with_size.where(F.col("size").isNotNull())
        .withColumn("rank", F.row_number().over(item_window.orderBy(F.desc("size"))))
        .where(F.col("rank") <= min_baskets)
        .withColumn("yardstick", baseline_size.over(item_window))
        .where(F.col("size") > F.col("yardstick") * OUTSIZED_FACTOR)
    )


def _generate_pairs(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    # A leading hash key lets the join sort on numbers instead of full basket ids. The output can
    # be far larger than the input, so the partition count is fixed rather than based on input size.
    join_keys = ["hash", *on]
    num_partitions = get_shuffle_partitions(left.sparkSession)
    left, right = (
        df.select(F.xxhash64(*on).alias("hash"), *on, F.col("item").alias(name))
        for df, name in ((left, "low"), (right, "high"))
    )
    joined = left.repartition(num_partitions, *join_keys).join(
        right.repartition(num_partitions, *join_keys), join_keys
    )
    return joined.where(F.col("low") < F.col("high")).select(*on, "low", "high")


def _generate_tiled_pairs(
    members: DataFrame, basket_keys: list[str], tile_items: int
) -> DataFrame:
    num_tiles = F.coalesce(F.ceil(F.col("size") / tile_items), F.lit(1))
    item_tile = F.pmod(F.xxhash64("item"), num_tiles)
    all_tiles = F.explode(F.sequence(F.lit(0).cast("bigint"), num_tiles - 1))
    left, right = (members.withColumn("tile", tile) for tile in (item_tile, all_tiles))
    return _generate_pairs(left, right, [*basket_keys, "tile"]).drop("tile")
