"""Compute point-in-time usage over each request's lookback window.

A range join would pair every request for a hot resource with all its usage rows. Instead,
requests and usage deltas are sorted into one timeline. Each usage row is added to a running total
when it occurs and subtracted when it leaves the window, so the total at a request is its usage.
Only deltas between a resource's first and last request are sorted; earlier usage is
pre-aggregated into a single opening total.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.functions.amounts import from_hundredths, to_hundredths
from tallyard.functions.dates import days, days_before, timestamp_literal
from tallyard.functions.text import build_struct
from tallyard.primitives.keyed import join_lookup, union_all
from tallyard.primitives.measures import running_sum
from tallyard.primitives.ordered import OrderedGroups
from tallyard.rules import LOOKBACK_DAYS
from tallyard.sources.scratch import stage

_BEFORE_ALL_FEEDS = -1
_AFTER_ALL_FEEDS = 2**31 - 1


def place(feed: Column | int = 0) -> Column:
    """Return the sort key that orders requests by ``ts``, then feed rank, then ``seq``."""
    return _build_sort_key(F.col("ts"), feed, F.col("seq"))


def with_usage_at_request_time(
    requests: DataFrame,
    usage: DataFrame,
    open_ended: Column | bool = False,
    ties: Sequence[str] = ("seq",),
) -> OrderedGroups:
    """Add ``total_used`` and ``usage_rows`` to requests, ordered by ``ts`` and ``ties`` per resource.

    The window ends at the request time, inclusive, unless the request is ``open_ended``. Usage rows
    may have optional :func:`place` sort keys: ``valid_from`` for when the row entered the log and
    ``valid_to`` for when it was corrected or deleted. A request without a ``place`` sorts last
    within its timestamp.
    """
    min_ts, max_ts = (
        ts or datetime.max for ts in requests.agg(F.min("ts"), F.max("ts")).first()
    )
    date_used = F.col("date_used")
    in_range = date_used >= days_before(min_ts, LOOKBACK_DAYS)
    if open_ended is False:
        in_range &= date_used <= timestamp_literal(max_ts)
    expiry = _build_sort_key(date_used + days(LOOKBACK_DAYS), _AFTER_ALL_FEEDS)
    usage_intervals = usage.where(in_range).select(
        "res_id",
        "date_used",
        to_hundredths(F.col("quantity_used")).alias("_drawn"),
        _get_column_or_default(
            usage, "valid_from", _build_sort_key(timestamp_literal(datetime.min), 0)
        ).alias("valid_from"),
        F.least(_get_column_or_default(usage, "valid_to", expiry), expiry).alias(
            "valid_to"
        ),
    )

    # Pack the remaining request columns into one struct to keep the many delta rows narrow.
    sort_key = _get_column_or_default(
        requests, "place", _build_sort_key(F.col("ts"), _AFTER_ALL_FEEDS)
    )
    payload_columns = [
        name for name in requests.columns if name not in ("res_id", "place", *ties)
    ]
    request_events = requests.select(
        "res_id",
        *ties,
        sort_key.alias("place"),
        F.lit(0).alias("_phase"),
        F.lit(open_ended).alias("_open"),
        F.struct(*payload_columns).alias("_call"),
    )
    timeline = union_all(
        request_events, stage(_build_window_deltas(usage_intervals, request_events))
    )

    # Keep separate running totals for each window mode in use (bounded or open-ended).
    window_modes = [open_ended] if isinstance(open_ended, bool) else [False, True]
    metrics = ("_drawn", "_draws")
    is_open = F.col("_open")
    running_totals = {
        f"{name}_{mode}": running_sum(F.when(is_open == mode, F.col(name)))
        for name in metrics
        for mode in window_modes
    }
    used_hundredths, usage_rows = (
        F.coalesce(
            *(F.when(is_open == mode, F.col(f"{name}_{mode}")) for mode in window_modes)
        )
        for name in metrics
    )
    unpacked = {name: F.col("_call")[name] for name in payload_columns}
    return (
        OrderedGroups.of(timeline, ["res_id"], ["place", "_phase", *ties])
        .measured(**running_totals)
        .where(F.col("_phase") == 0)
        .with_columns(
            **unpacked
            | {"total_used": from_hundredths(used_hundredths), "usage_rows": usage_rows}
        )
    )


def _build_window_deltas(draws: DataFrame, requests: DataFrame) -> DataFrame:
    """Build running total deltas. On tied keys, additions precede requests and removals follow."""
    request_ranges = requests.groupBy("res_id", "_open").agg(
        F.min("place.ts").alias("_first"), F.max("place.ts").alias("_last")
    )
    range_start = _build_sort_key(F.col("_first"), _BEFORE_ALL_FEEDS)
    range_end = _build_sort_key(F.col("_last"), _AFTER_ALL_FEEDS)
    usage_key = F.when(
        ~F.col("_open"), _build_sort_key(F.col("date_used"), _BEFORE_ALL_FEEDS)
    )
    entry_key = F.greatest("valid_from", usage_key)
    exit_key = F.col("valid_to")
    weight = F.col("_weight")
    entry_delta = build_struct(
        place=F.greatest(entry_key, range_start), _weight=F.lit(1)
    )
    deltas = F.inline(
        F.array(entry_delta, build_struct(place=exit_key, _weight=F.lit(-1)))
    )
    # Hint a sort-merge join to avoid a broadcast: the ranges grow with the number of resources,
    # but Spark underestimates their size because they are much narrower than the requests.
    return (
        join_lookup(draws, request_ranges.hint("merge"), ["res_id"], "inner")
        .where((entry_key < exit_key) & (range_start <= exit_key))
        .select("res_id", "_open", "_last", "_drawn", deltas)
        .where(F.col("place") < range_end)
        .groupBy("res_id", "_open", "place", (-weight).alias("_phase"))
        .agg(
            F.sum(weight * F.col("_drawn")).alias("_drawn"),
            F.sum(weight).alias("_draws"),
        )
    )


def _build_sort_key(ts: Column, feed: Column | int, seq: Column | int = 0) -> Column:
    return build_struct(ts=ts, feed=F.lit(feed), seq=F.lit(seq).cast("bigint"))


def _get_column_or_default(df: DataFrame, column: str, default: Column) -> Column:
    return F.coalesce(column, default) if column in df.columns else default
