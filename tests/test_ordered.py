"""Test sliced window operations against Spark's native window functions."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyard.primitives import measures
from tallyard.primitives.ordered import (
    OrderedGroups,
    is_quartile_row,
    median,
    add_sequence_numbers,
    with_group_positions,
)
from tallyard.primitives.slicing import SLICE_COLUMN, SLICES_PER_PARTITION
from tallyard.session import get_shuffle_partitions
from tests.support import assert_same_rows, values

pytestmark = pytest.mark.usefixtures("tiny_slices")


@pytest.fixture(scope="module")
def rows(spark):
    rng = Random(3)
    keys = ("hot", "hot", "hot", None, None, 'q"\\', "é", *map(str, range(3)))
    times = (None, 1, 2, 2, 2, 9)
    data = [
        (rng.choice(keys), rng.choice(times), row_id, rng.choice((None, 4)))
        for row_id in range(300)
    ]
    data += [(f"small {row_id % 9}", 1, row_id, row_id) for row_id in range(300, 320)]
    return spark.createDataFrame(data, "key string, time int, id int, value int")


def test_measures_match_native_window_functions(rows):
    groups = OrderedGroups.of(rows, ["key"], ["time", "id"])
    assert len(groups.slicing.spans) > 1 and groups.slicing.has_cuts
    measured_groups = groups.measured(
        number=measures.row_number(),
        total=measures.running_sum("value"),
        total_before=measures.running_sum("value", own_row=False),
        least=measures.running_min("id"),
        most_before=measures.running_max("id", own_row=False),
        overall=measures.group_sum("value"),
        latest=measures.last_non_null(F.when(F.col("id") % 40 == 0, F.col("id"))),
        before=measures.previous_row("value"),
        after=measures.next_row("value"),
    ).measured_among_ties(
        in_tie=measures.row_number(), tie_total=measures.group_sum("id")
    )

    group_window = Window.partitionBy("key").orderBy("time", "id")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    tie_window = Window.partitionBy("key", "time")
    expected_df = rows.select(
        "*",
        F.row_number().over(group_window),
        F.nvl(F.sum("value").over(group_window), F.lit(0)),
        F.nvl(F.sum("value").over(preceding_window), F.lit(0)),
        F.min("id").over(group_window),
        F.max("id").over(preceding_window),
        F.sum("value").over(Window.partitionBy("key")),
        F.last(F.when(F.col("id") % 40 == 0, F.col("id")), ignorenulls=True).over(
            group_window
        ),
        F.lag(F.struct("value")).over(group_window),
        F.lead(F.struct("value")).over(group_window),
        F.row_number().over(tie_window.orderBy("id")),
        F.sum("id").over(tie_window),
    )
    assert (
        measured_groups.rows.orderBy("id").collect()
        == expected_df.orderBy("id").collect()
    )


def test_hot_key_is_spread_evenly_over_bounded_number_of_slices(spark):
    row_count = 60_000
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000).alias("key")
    same_time_df = spark.range(row_count).select(key, F.lit(0).alias("time"), "id")
    groups = OrderedGroups.of(same_time_df, ["key"], ["time", "id"])

    max_slices = SLICES_PER_PARTITION * get_shuffle_partitions(spark)
    (span,) = groups.slicing.spans
    assert len(span) <= max_slices
    slice_sizes = values(groups.sliced.groupBy("key", SLICE_COLUMN).count(), "count")
    assert max(slice_sizes) < 2 * row_count / max_slices


def test_deduplicates_and_joins_lookup_row_to_every_slice(rows):
    lookup_df = rows.select("key", F.concat("key", F.lit("!")).alias("name")).distinct()
    groups = OrderedGroups.of(rows.union(rows), ["key"], ["time", "id"])
    joined_df = groups.without_repeats().joined(lookup_df).rows
    assert_same_rows(joined_df.collect(), rows.join(lookup_df, "key", "left").collect())


def test_heavily_duplicated_row_is_deduplicated_by_aggregation(rows):
    copies = F.explode(F.array_repeat("id", F.when(F.col("id") == 7, 150).otherwise(1)))
    duplicated_df = rows.withColumn("copy", copies).drop("copy")
    groups = OrderedGroups.of(duplicated_df, ["key"], ["time", "id"])
    assert groups.slicing.has_crowded_place
    actual_df = (
        groups.without_repeats().measured(size=measures.group_sum(F.lit(1))).rows
    )
    expected_df = rows.withColumn("size", F.count("*").over(Window.partitionBy("key")))
    assert_same_rows(actual_df.collect(), expected_df.collect())


@pytest.mark.parametrize("partitions", [1, 7])
def test_sequence_numbers_are_contiguous_regardless_of_partitioning(rows, partitions):
    numbered_df = add_sequence_numbers(
        rows.repartition(partitions), "number", [-F.col("id")], after=100
    )
    assert values(numbered_df, "number", "id") == [
        (101 + i, 319 - i) for i in range(320)
    ]


def test_quantiles_are_exact_for_odd_and_even_counts(spark):
    data = [
        (size, value) for size in (1, 2, 20, 21, 22) for value in range(1, size + 1)
    ]
    ranked_groups = with_group_positions(
        spark.createDataFrame(data, "size int, value int"), ["size"], ["value"]
    )
    quartiles = [
        F.max(F.when(is_quartile_row(quartile), F.col("value"))) for quartile in (1, 3)
    ]
    assert values(
        ranked_groups.rows.groupBy("size").agg(median("value"), *quartiles)
    ) == [
        (1, 1.0, 1, 1),
        (2, 1.5, 1, 2),
        (20, 10.5, 5, 15),
        (21, 11.0, 6, 16),
        (22, 11.5, 6, 17),
    ]
