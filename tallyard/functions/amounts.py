"""Exact decimal arithmetic for quantities and prices.

Means are represented as a sum and a count, and divided last to avoid rounding errors. Otherwise, a
stock of 20 at a mean usage of 20/3 would last two days instead of three.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

AMOUNT_TYPE = DecimalType(10, 2)
TOTAL = DecimalType(20, 2)
MONEY_TYPE = DecimalType(38, 4)


def or_zero(value: Column | str) -> Column:
    """Replace null with 0, using a tinyint literal to avoid widening the value's type."""
    return F.coalesce(value, F.expr("0Y"))


def total(quantity: Column | str) -> Column:
    """Aggregate function: return the exact sum of a quantity, or 0 if there are no values."""
    return or_zero(F.sum(quantity)).cast(TOTAL)


def sum_money(value: Column | str) -> Column:
    """Aggregate function: return the exact sum of quantity * price values, or 0 if none."""
    return or_zero(F.sum(value)).cast(MONEY_TYPE)


def divide_truncated(dividend: Column, divisor: Column) -> Column:
    """Divide exactly and truncate toward zero. Return null unless the divisor is positive."""
    return F.call_function("div", dividend, F.when(divisor > 0, divisor))


def divide_rounded(dividend: Column, divisor: Column, decimals: int = 0) -> Column:
    """Divide exactly and round half away from zero. Return null unless the divisor is positive."""
    # Rounding depends only on the first dropped digit, so it is safe to truncate after it.
    scaled_quotient = divide_truncated(
        dividend * F.lit(Decimal(10 ** (decimals + 1))), divisor
    )
    return F.round(scaled_quotient * F.lit(Decimal(1).scaleb(-decimals - 1)), decimals)


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Return the quotient as a double, or null if the divisor is 0."""
    return F.try_divide(dividend.cast("double"), divisor.cast("double"))


def to_hundredths(amount: Column) -> Column:
    """Convert an amount to an integer number of hundredths."""
    return (amount * 100).cast("bigint")


def from_hundredths(hundredths: Column) -> Column:
    """Convert hundredths back to a decimal amount. Inverse of :func:`to_hundredths`."""
    return (hundredths * F.lit(Decimal("0.01"))).cast(TOTAL)


def shortest(amount: Column) -> Column:
    """Format a decimal without leading or trailing zeros, e.g. 40, 2.5, .5, -.5 or 0."""
    return F.regexp_replace(
        amount.cast("string"), r"\.0+$|(?<=\.\d)0$|\b0(?=\.\d*[1-9])", ""
    )
