"""Inventory formulas for days of cover, order quantities, usage trends and availability checks.

A usage rate is the mean quantity per usage record, not per day. It is passed as a :class:`Mean`
so that each formula needs only a single, exact division.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyard import rules
from tallyard.functions.amounts import (
    TOTAL,
    or_zero,
    safe_divide,
    divide_rounded,
    shortest,
    divide_truncated,
)
from tallyard.functions.text import message

# Usage changes within this percentage, in either direction, are classified as stable.
STABLE_TREND_PERCENT = 10


class Mean(NamedTuple):
    """A mean represented as a sum and a row count. An empty group is represented as 0/1."""

    total: Column
    rows: Column

    @classmethod
    def of(cls, sum_col: str, count_col: str) -> "Mean":
        """Build a mean from sum and count columns, which may be null or 0 for empty groups."""
        return cls(or_zero(sum_col), F.greatest(count_col, F.lit(1)))

    def as_double(self) -> Column:
        """Return the mean as a double, for display."""
        return safe_divide(self.total, self.rows)


def usage_rate() -> Mean:
    """Return the usage rate from the ``total_used`` and ``usage_rows`` columns."""
    return Mean.of("total_used", "usage_rows")


def days_until_stockout(stock: Column, rate: Mean) -> Column:
    """Return the whole days of stock remaining, or null unless the rate is positive."""
    return divide_truncated(stock * rate.rows, rate.total)


def suggested_quantity(
    threshold: Column, rate: Mean, lead_days: Column | int = rules.LEAD_DAYS
) -> Column:
    """Return whole units for the cover period plus lead time, at least twice the threshold."""
    cover_quantity = divide_rounded(
        rate.total * (rules.COVER_DAYS + lead_days), rate.rows
    )
    return F.greatest(
        cover_quantity, F.round(threshold * rules.THRESHOLD_MULTIPLE)
    ).cast("bigint")


def reorder_quantity(
    threshold: Column, rate: Mean, lead_days: Column | int = rules.LEAD_DAYS
) -> Column:
    """Return the suggested quantity if positive, otherwise twice the threshold (unrounded)."""
    suggested = suggested_quantity(threshold, rate, lead_days)
    fallback = threshold * rules.THRESHOLD_MULTIPLE
    return F.when(suggested > 0, suggested).otherwise(fallback).cast(TOTAL)


def is_valid_order_quantity(quantity: Column) -> Column:
    """Return whether the quantity is within the allowed range for a purchase order."""
    return quantity.between(rules.MIN_ORDER_QUANTITY, rules.MAX_ORDER_QUANTITY)


def _relative_change(baseline: Mean, recent: Mean) -> tuple[Column, Column]:
    denominator = baseline.total * recent.rows
    return (recent.total * baseline.rows - denominator) * 100, denominator


def trend_percent(baseline: Mean, recent: Mean) -> Column:
    """Return the percent change between two means to one decimal; null without baseline usage."""
    return divide_rounded(*_relative_change(baseline, recent), decimals=1).cast(
        "decimal(24,1)"
    )


def trend_class(baseline: Mean, recent: Mean) -> Column:
    """Classify the trend between two means, using the unrounded change."""
    numerator, denominator = _relative_change(baseline, recent)
    return (
        F.when(baseline.total <= 0, "INSUFFICIENT_DATA")
        .when(numerator > denominator * STABLE_TREND_PERCENT, "INCREASING")
        .when(numerator < denominator * -STABLE_TREND_PERCENT, "DECREASING")
        .otherwise("STABLE")
    )


def trend_label(baseline: Mean, recent: Mean) -> Column:
    """Format the trend class with its percent change, e.g. ``DECREASING (-12.5%)``."""
    percent = F.concat(
        F.lit("("), shortest(trend_percent(baseline, recent)), F.lit("%)")
    )
    return F.concat_ws(" ", trend_class(baseline, recent), percent)


def stock_to_threshold_ratio(stock: Column, threshold: Column) -> Column:
    """Return stock / threshold with enough precision to sort distinct ratios correctly."""
    return F.try_divide(stock.cast("decimal(24,10)"), threshold)


def crosses_below_threshold(
    old_stock: Column, old_threshold: Column, new_stock: Column, new_threshold: Column
) -> Column:
    """Return whether stock went from at or above its threshold to below it."""
    return (old_stock >= old_threshold) & (new_stock < new_threshold)


class CheckTexts(NamedTuple):
    """Messages for the four possible outcomes of a stock availability check."""

    unknown: str
    short: Column
    low: str
    enough: Column

    @classmethod
    def brief(cls) -> "CheckTexts":
        """Return the short messages. Requires a ``stock_level`` column."""
        return cls(
            unknown="ERROR: RESOURCE NOT FOUND",
            short=message("INSUFFICIENT_STOCK: Only ", shortest(F.col("stock_level"))),
            low="WARNING: Stock will drop below threshold",
            enough=F.lit("SUFFICIENT_STOCK"),
        )

    @classmethod
    def full(cls) -> "CheckTexts":
        """Return the detailed messages. Requires ``stock_level`` and ``name`` columns."""
        stock = shortest(F.col("stock_level"))
        return cls(
            unknown="ERROR: Resource not found",
            short=message(
                "INSUFFICIENT_STOCK: Only ", stock, " available for ", F.col("name")
            ),
            low="WARNING: Stock will drop below threshold after this usage",
            enough=message("SUFFICIENT_STOCK: ", stock, " available"),
        )


def check_stock_availability(
    requested: Column, stock: Column, threshold: Column, messages: CheckTexts
) -> Column:
    """Return the status message for a requested quantity. Null stock means an unknown resource."""
    return (
        F.when(stock.isNull(), messages.unknown)
        .when(requested > stock, messages.short)
        .when(stock - requested < threshold, messages.low)
        .otherwise(messages.enough)
    )
