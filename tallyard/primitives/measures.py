"""Window functions that can be computed per slice and then combined across slices."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from tallyard.functions.amounts import or_zero


class WindowMeasure(NamedTuple):
    """A window function decomposed into four steps.

    ``local`` computes the value within one slice, given that slice's window. ``summary`` aggregates
    a slice, given each row's sort key. ``carry`` derives a slice's carry-over value from the
    summaries of its group. ``combine`` merges the local value with the carry-over, which is null
    if the group has only one slice.
    """

    local: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _running_frame(window: WindowSpec, own_row: bool) -> WindowSpec:
    return window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow if own_row else -1
    )


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _null_safe_add(local: Column, carry: Column) -> Column:
    return or_zero(local) + or_zero(carry)


def _running_measure(
    agg_func: Callable, combine: Callable, value: Column | str, own_row: bool
) -> WindowMeasure:
    return WindowMeasure(
        local=lambda window: agg_func(value).over(_running_frame(window, own_row)),
        summary=lambda _: agg_func(value),
        carry=lambda summary, slices_window: agg_func(summary).over(
            _running_frame(slices_window, own_row=False)
        ),
        combine=combine,
    )


def running_sum(value: Column | str, own_row: bool = True) -> WindowMeasure:
    """Compute the running sum within each group, or 0 if there are no values to sum."""
    return _running_measure(F.sum, _null_safe_add, value, own_row)


def running_min(value: Column | str, own_row: bool = True) -> WindowMeasure:
    """Compute the running minimum within each group."""
    return _running_measure(F.min, F.least, value, own_row)


def running_max(value: Column | str, own_row: bool = True) -> WindowMeasure:
    """Compute the running maximum within each group."""
    return _running_measure(F.max, F.greatest, value, own_row)


def row_number() -> WindowMeasure:
    """Compute the 1-based row number within each group."""
    return running_sum(F.lit(1))._replace(
        local=lambda window: F.row_number().over(window).cast("bigint")
    )


def group_sum(value: Column | str) -> WindowMeasure:
    """Compute the sum over all rows of each group."""
    return WindowMeasure(
        local=lambda window: F.sum(value).over(_unbounded_frame(window)),
        summary=lambda _: or_zero(F.sum(value)),
        carry=lambda summary, slices_window: F.sum(summary).over(
            _unbounded_frame(slices_window)
        )
        - summary,
        combine=_null_safe_add,
    )


def last_non_null(value: Column) -> WindowMeasure:
    """Forward-fill the last non-null value. Over a union of two tables, this is an as-of join."""
    return WindowMeasure(
        local=lambda window: F.last(value, ignorenulls=True).over(
            _running_frame(window, own_row=True)
        ),
        summary=lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        carry=lambda summary, slices_window: F.last(summary, True).over(
            _running_frame(slices_window, own_row=False)
        ),
        combine=F.coalesce,
    )


def _adjacent_row_measure(
    offset_func: Callable, boundary_agg: Callable, columns: tuple[Column | str, ...]
) -> WindowMeasure:
    row_struct = F.struct(*columns)
    return WindowMeasure(
        local=lambda window: offset_func(row_struct).over(window),
        summary=lambda sort_key: boundary_agg(row_struct, sort_key),
        carry=lambda summary, slices_window: offset_func(summary).over(slices_window),
        combine=F.coalesce,
    )


def previous_row(*columns: Column | str) -> WindowMeasure:
    """Get the previous row's ``columns`` as a struct, or null for the first row of a group."""
    return _adjacent_row_measure(F.lag, F.max_by, columns)


def next_row(*columns: Column | str) -> WindowMeasure:
    """Get the next row's ``columns`` as a struct, or null for the last row of a group."""
    return _adjacent_row_measure(F.lead, F.min_by, columns)
