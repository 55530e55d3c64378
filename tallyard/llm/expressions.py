"""Column expression helpers for arrays, strings and hashes that Spark SQL does not provide."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``body`` references it inside lambdas."""
    return F.get(F.transform(F.array(value), lambda x: body(x)), 0)


def total(
    items: Column | str, value: Callable[[Column], Column] = lambda x: x
) -> Column:
    """Sum an integer ``value`` over an array's elements. Return null if any value is null."""
    return F.aggregate(items, F.lit(0).cast("long"), lambda acc, x: acc + value(x))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of a non-negative integer array by recursive doubling."""

    def scan_step(acc: Column, step: Column) -> Column:
        def get_preceding(index: Column) -> Column:
            return F.coalesce(F.get(acc, index - F.pow(2, step).cast("int")), F.lit(0))

        return F.transform(acc, lambda x, index: combine(x, get_preceding(index)))

    def scan(items: Column) -> Column:
        steps = F.sequence(F.lit(0), F.log2(F.size(items) + 1).cast("int"))
        return F.aggregate(steps, items, scan_step)

    return let(values, scan)


def binary_search(entries: Column, field: str, target: Column) -> Column:
    """Return the struct whose ``field`` equals ``target``, or null if there is none.

    The array must be sorted by ``field``. This avoids the linear scan of a Spark map lookup.
    """

    def search(value: Column) -> Column:
        def advance(index: Column, bit: Column) -> Column:
            candidate = index + F.call_function("shiftleft", F.lit(1), bit)
            return F.when(
                F.get(entries, candidate)[field] <= value, candidate
            ).otherwise(index)

        def get_match(index: Column) -> Column:
            return F.when(F.get(entries, index)[field] == value, F.get(entries, index))

        bits = F.sequence(F.log2(F.size(entries) + 1).cast("int"), F.lit(0))
        return F.aggregate(bits, F.lit(0), advance, get_match)

    return let(target, search)


def hex_digits(value: Column | str) -> Column:
    """Format a 64-bit value as 16 lowercase hex digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)
