"""Detection of duplicates, outliers and frequent itemsets in the usage log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.functions.dates import seconds_between
from tallyard.operators.consumption import USAGE_COLUMNS
from tallyard.primitives.itemsets import frequent_pairs_and_triples
from tallyard.primitives.measures import last_non_null, previous_row
from tallyard.primitives.ordered import (
    OrderedGroups,
    is_quartile_row,
    with_group_positions,
)

# A quantity is an outlier if it is more than this many interquartile ranges above Q3.
OUTLIER_IQR_MULTIPLIER = 3


def find_duplicate_usage(usage: DataFrame, within_seconds: int) -> DataFrame:
    """Find usage records that duplicate an earlier record within ``within_seconds``.

    Records are matched on resource, quantity, operator and equipment.
    """
    match_keys = ["res_id", "quantity_used", "operator_id", "equipment_used"]
    sort_keys = ["date_used", "log_id"]
    with_previous = (
        OrderedGroups.of(usage, match_keys, sort_keys)
        .measured(previous=previous_row(*sort_keys))
        .rows
    )
    gap_seconds = seconds_between(F.col("previous.date_used"), F.col("date_used"))
    return with_previous.where(gap_seconds <= within_seconds).select(
        "log_id",
        F.col("previous.log_id").alias("previous_log_id"),
        "res_id",
        "date_used",
        "quantity_used",
    )


def find_usage_outliers(usage: DataFrame, min_draws: int) -> DataFrame:
    """Find high outliers by exact IQR, for resources with at least ``min_draws`` positive records.

    An outlier always sorts after both quartile rows by quantity, so a single sort is enough.
    """
    quantity = F.col("quantity_used")
    q1 = F.col("q1")
    q3 = F.col("q3")
    with_quartiles = (
        with_group_positions(
            usage.where(quantity > 0), ["res_id"], ["quantity_used", "log_id"]
        )
        .where(F.col("group_size") >= min_draws)
        .measured(
            **{
                f"q{quartile}": last_non_null(
                    F.when(is_quartile_row(quartile), quantity)
                )
                for quartile in (1, 3)
            }
        )
    )
    outliers = with_quartiles.rows.where(
        quantity > q3 + (q3 - q1) * OUTLIER_IQR_MULTIPLIER
    )
    return outliers.select(*USAGE_COLUMNS, q1, q3)


def find_frequent_kits(usage: DataFrame, min_baskets: int) -> DataFrame:
    """Find pairs and triples of resources frequently used by the same operator on the same day."""
    valid_usage = usage.where(
        (F.col("quantity_used") > 0) & (F.col("operator_id") != "")
    )
    basket = F.struct("operator_id", F.to_date("date_used").alias("day"))
    basket_items = valid_usage.select(
        basket.alias("basket"), F.col("res_id").alias("item")
    )
    return frequent_pairs_and_triples(basket_items, min_baskets).toDF(
        "res_a", "res_b", "res_c", "baskets"
    )
