"""Column expressions for the purchase order table."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyard import rules
from tallyard.functions.dates import days_between


def is_active(status_col: str = "status") -> Column:
    """Return whether the order is still awaiting delivery."""
    return F.col(status_col).isin(*rules.ACTIVE_STATUSES)


def has_lead_time() -> Column:
    """Return whether the order was delivered on or after its order date."""
    return (F.col("status") == rules.DELIVERED) & (
        F.col("actual_delivery") >= F.col("order_date")
    )


def lead_days() -> Column:
    """Return the lead time in days from order to delivery."""
    return days_between(F.col("order_date"), F.col("actual_delivery"))


def was_late() -> Column:
    """Return whether the order was delivered after its due date, or null if unknown."""
    is_late = F.to_date("actual_delivery") > F.to_date("expected_delivery")
    return F.when(F.col("status") == rules.DELIVERED, is_late)
