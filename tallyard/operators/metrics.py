"""Per-resource metrics based on the recent usage rate.

The lookback window has no upper bound, so rows dated after ``as_of`` are included. To compute
metrics for a past date, filter the usage first.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard import rules
from tallyard.functions import stock
from tallyard.functions.amounts import or_zero
from tallyard.functions.dates import days_before
from tallyard.functions.stock import CheckTexts, Mean
from tallyard.operators.feeds import deduplicate


def with_recent_usage(
    resources: DataFrame,
    usage: DataFrame,
    as_of: datetime,
    days_back: int = rules.LOOKBACK_DAYS,
) -> DataFrame:
    """Add each resource's usage totals for the lookback window and for each half of it.

    All metrics share one aggregation; Spark prunes the aggregates that a query does not use. A
    row exactly on the midpoint counts toward both halves.
    """
    date_used = F.col("date_used")
    quantity = F.col("quantity_used")
    midpoint = days_before(as_of, days_back / 2)
    totals_df = (
        usage.where(date_used >= days_before(as_of, days_back))
        .groupBy("res_id")
        .agg(
            F.count("*").alias("usage_rows"),
            F.sum(quantity).alias("total_used"),
            F.count_if(date_used <= midpoint).alias("earlier_rows"),
            F.sum(F.when(date_used <= midpoint, quantity)).alias("earlier_used"),
            F.count_if(date_used >= midpoint).alias("recent_rows"),
            F.sum(F.when(date_used >= midpoint, quantity)).alias("recent_used"),
        )
    )
    return resources.join(totals_df, "res_id", "left")


def get_half_period_means() -> tuple[Mean, Mean]:
    """Return the mean usage for the earlier and recent halves from :func:`with_recent_usage`."""
    return Mean.of("earlier_used", "earlier_rows"), Mean.of(
        "recent_used", "recent_rows"
    )


def compute_usage_rates(
    resources: DataFrame, usage: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute the count, sum and mean of each resource's recent usage."""
    return with_recent_usage(resources, usage, as_of).select(
        "res_id",
        or_zero("usage_rows").alias("usage_rows"),
        or_zero("total_used").alias("total_used"),
        stock.usage_rate().as_double().alias("rate"),
    )


def stockout_days(resources: DataFrame, usage: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the whole days until stockout for each resource, or null if it has no recent usage."""
    days_left = stock.days_until_stockout(F.col("stock_level"), stock.usage_rate())
    return with_recent_usage(resources, usage, as_of).select(
        "res_id", "name", "stock_level", days_left.alias("days_until_stockout")
    )


def compute_reorder_quantities(
    resources: DataFrame, usage: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute the suggested reorder quantity for each resource, regardless of its stock level."""
    quantity = stock.suggested_quantity(F.col("threshold"), stock.usage_rate())
    return with_recent_usage(resources, usage, as_of).select(
        "res_id", "name", "threshold", quantity.alias("suggested_quantity")
    )


def compute_consumption_trends(
    resources: DataFrame,
    usage: DataFrame,
    as_of: datetime,
    days_back: int = rules.LOOKBACK_DAYS,
) -> DataFrame:
    """Compare each resource's mean usage between the two halves of the lookback window."""
    earlier_mean, recent_mean = get_half_period_means()
    return with_recent_usage(resources, usage, as_of, days_back).select(
        "res_id",
        earlier_mean.as_double().alias("earlier_avg"),
        recent_mean.as_double().alias("recent_avg"),
        stock.trend_label(earlier_mean, recent_mean).alias("trend"),
    )


def check_requests(requests: DataFrame, resources: DataFrame) -> DataFrame:
    """Check each usage request independently against current stock, without posting it."""
    check_columns = F.col("quantity_used"), F.col("stock_level"), F.col("threshold")
    return (
        deduplicate(requests)
        .join(resources, "res_id", "left")
        .select(
            "seq",
            "res_id",
            F.col("quantity_used").alias("quantity_needed"),
            stock.check_stock_availability(*check_columns, CheckTexts.full()).alias(
                "message"
            ),
            stock.check_stock_availability(*check_columns, CheckTexts.brief()).alias(
                "brief_message"
            ),
        )
    )
