"""Stock level reports. Every sort uses ``res_id`` as a tiebreaker for deterministic ordering."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.functions import stock
from tallyard.functions.amounts import safe_divide, to_hundredths
from tallyard.operators.metrics import get_half_period_means, with_recent_usage
from tallyard.primitives.ordered import add_sequence_numbers

# Cutoffs for the low-stock reports, the watchlist and the LOW band, as percentages of the
# threshold. A resource qualifies when its stock is below the cutoff.
LOW_STOCK_PERCENT = 80
WATCH_PERCENT = 120
LOW_BAND_PERCENT = 150

# Recommended action when fewer than the given number of days of stock remain.
URGENT_DAYS = 7
URGENT_ACTION = "ACTION REQUIRED: Urgent reorder needed!"
SOON_DAYS = 14
SOON_ACTION = "ACTION: Schedule reorder soon"

_STOCK_LEVEL_COLUMNS = ("res_id", "name", "stock_level", "threshold")


def is_below_threshold(percent: float = 100) -> Column:
    """Check whether stock is below ``percent`` of the threshold, using exact decimal arithmetic."""
    return F.col("stock_level") < F.col("threshold") * F.lit(
        Decimal(str(percent)) / 100
    )


def _compute_depletion() -> Column:
    return stock.stock_to_threshold_ratio(F.col("stock_level"), F.col("threshold"))


def _sort_by_depletion(levels: DataFrame) -> DataFrame:
    # Scale to integers, which are exact as doubles, so equal ratios produce identical values.
    scaled_amounts = map(to_hundredths, (F.col("stock_level"), F.col("threshold")))
    with_ratio = levels.withColumn("stock_ratio", safe_divide(*scaled_amounts))
    return with_ratio.orderBy(_compute_depletion().asc_nulls_last(), "res_id")


def with_supplier(
    resources: DataFrame, suppliers: DataFrame, how: str = "left"
) -> DataFrame:
    """Add ``supplier_name`` and ``supplier_contact``."""
    supplier_details = suppliers.select(
        "supplier_id",
        F.col("name").alias("supplier_name"),
        F.col("contact").alias("supplier_contact"),
    )
    return resources.join(supplier_details, "supplier_id", how)


def low_stock_report(
    resources: DataFrame,
    suppliers: DataFrame,
    usage: DataFrame,
    as_of: datetime,
    percent: float = LOW_STOCK_PERCENT,
) -> DataFrame:
    """Return low-stock resources with their days until stockout, trend, supplier and action.

    ``position`` ranks the rows from most to least depleted; the output is not sorted by it.
    """
    sort_keys = [_compute_depletion().isNull(), _compute_depletion(), "res_id"]
    low_stock = add_sequence_numbers(
        resources.where(is_below_threshold(percent)), "position", sort_keys
    )
    return with_outlook(low_stock, suppliers, usage, as_of)


def with_outlook(
    ranked: DataFrame, suppliers: DataFrame, usage: DataFrame, as_of: datetime
) -> DataFrame:
    """Build the low-stock report columns for resources that already have a ``position``."""
    days_left = stock.days_until_stockout(F.col("stock_level"), stock.usage_rate())
    action = F.when(days_left < URGENT_DAYS, URGENT_ACTION).when(
        days_left < SOON_DAYS, SOON_ACTION
    )
    return with_recent_usage(with_supplier(ranked, suppliers), usage, as_of).select(
        "position",
        "res_id",
        "name",
        "category",
        "stock_level",
        "threshold",
        "supplier_name",
        days_left.alias("days_until_stockout"),
        stock.trend_class(*get_half_period_means()).alias("trend"),
        stock.trend_percent(*get_half_period_means()).alias("trend_pct"),
        action.alias("action"),
    )


def low_stock_brief(
    resources: DataFrame, percent: float = LOW_STOCK_PERCENT
) -> DataFrame:
    """Return low-stock resources sorted by ascending stock level."""
    return (
        resources.where(is_below_threshold(percent))
        .select(*_STOCK_LEVEL_COLUMNS)
        .orderBy("stock_level", "res_id")
    )


def stock_headroom(resources: DataFrame) -> DataFrame:
    """Rank all resources by ascending headroom (stock level minus threshold)."""
    headroom = F.col("stock_level") - F.col("threshold")
    levels = resources.select(*_STOCK_LEVEL_COLUMNS, headroom.alias("headroom"))
    return add_sequence_numbers(levels, "position", ["headroom", "res_id"]).orderBy(
        "position"
    )


def stock_status(resources: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Return every resource with its stock band and its supplier, if any."""
    band = F.when(is_below_threshold(), "BELOW THRESHOLD").when(
        is_below_threshold(LOW_BAND_PERCENT), "LOW"
    )
    return (
        with_supplier(resources, suppliers)
        .select(
            "res_id",
            "name",
            "category",
            "stock_level",
            "threshold",
            band.otherwise("OK").alias("stock_status"),
            "supplier_name",
        )
        .orderBy("res_id")
    )


def reorder_watchlist(resources: DataFrame) -> DataFrame:
    """Return resources that are below or close to their threshold."""
    status = F.when(is_below_threshold(), "NEEDS REORDER").otherwise("OK")
    watchlist = resources.where(is_below_threshold(WATCH_PERCENT)).select(
        *_STOCK_LEVEL_COLUMNS, status.alias("status")
    )
    return _sort_by_depletion(watchlist)


def low_stock_suppliers(resources: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Return below-threshold resources that have a supplier, with the supplier's contact."""
    low_stock = with_supplier(resources.where(is_below_threshold()), suppliers, "inner")
    return _sort_by_depletion(
        low_stock.select(*_STOCK_LEVEL_COLUMNS, "supplier_name", "supplier_contact")
    )
