"""Replay usage with automatic reordering, where each delivery allows a new order to be triggered.

Deliveries affect which draws (usage requests) are accepted, and accepted draws determine the next
order size, so each resource is modeled as a state machine. Spark sorts the draws, and each is
annotated with the number of earlier draws that have expired from its lookback window. The state
therefore stores no draws, only the transitions between accepting and rejecting. The next transition
is found from the draws' running sum, and all draws before it are posted at once. Several state
machines with different parameters can share one scan of the draws.

Large resources are split into slices. A slice is posted from its totals if all of its draws have
the same outcome and no order is created or delivered. The other slices are replayed one per pass,
so the number of passes scales with the order cycles rather than the number of draws. Amounts are
represented internally as integer hundredths.
"""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import asdict, dataclass, field
from datetime import datetime
from itertools import accumulate, groupby, pairwise
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyard import rules
from tallyard.functions.amounts import (
    AMOUNT_TYPE,
    TOTAL,
    from_hundredths,
    or_zero,
    to_hundredths,
)
from tallyard.functions.dates import (
    SECONDS_PER_DAY,
    days,
    timestamp_literal,
    seconds_between,
)
from tallyard.functions.text import build_struct
from tallyard.primitives.batches import Batches, group_start_mask, map_rows
from tallyard.primitives.keyed import union_all
from tallyard.primitives.measures import running_sum
from tallyard.primitives.ordered import OrderedGroups
from tallyard.primitives.slicing import SLICE_COLUMN
from tallyard.sources.scratch import stage

_DAY_MICROSECONDS = SECONDS_PER_DAY * 10**6
_LOOKBACK_MICROSECONDS = rules.LOOKBACK_DAYS * _DAY_MICROSECONDS
_MAX_ORDER_HUNDREDTHS = int(rules.MAX_ORDER_QUANTITY * 100)
_EPOCH = datetime(1970, 1, 1)
_ORDER_AMOUNT_TYPES = {
    "stock_after": TOTAL,
    "quantity": AMOUNT_TYPE,
    "refused_quantity": TOTAL,
}
_TOTAL_AMOUNT_COLUMNS = ("accepted", "refused", "delivered", "closing_stock")
_EXPIRED_COLUMNS = ("lapsed_draws", "lapsed")
_USAGE_COLUMNS = ("time", "log_id", "quantity", *_EXPIRED_COLUMNS)

# Each row holds an order, a rejected draw, a resource's totals or the state to resume from.
_RESULT_SCHEMA = """
    res_id bigint, trial int,
    raised struct<cycle: bigint, log_id: bigint, order_date: timestamp_ntz, stock_after: bigint,
                  quantity: bigint, refused_quantity: bigint>,
    totals struct<orders: bigint, accepted_draws: bigint, refused_draws: bigint, accepted: bigint,
                  refused: bigint, delivered: bigint, closing_stock: bigint>,
    refused_id bigint, state string, resume_at int
"""


class ReplayResult(NamedTuple):
    """The ``orders`` created by a replay, and the ``totals`` for each resource."""

    orders: DataFrame
    totals: DataFrame


class ResumedReplayResult(NamedTuple):
    """Each account's previous and new ``orders``, and the ``log_id`` of each rejected draw."""

    orders: DataFrame
    refusals: DataFrame


def replay_usage(resources: DataFrame, usage: DataFrame) -> ReplayResult:
    """Replay all positive draws of known resources, starting from their stock with no open orders.

    A draw that exceeds the stock is rejected in full. Any draw that leaves stock below the
    threshold triggers an order unless one is already open. The order is delivered after the lead
    time, even if no draw follows. Its ``order_id`` is the ``log_id`` of the triggering draw, so it
    is deterministic across runs.
    """
    opening_stock = to_hundredths(F.col("stock_level"))
    initial_state = _serialize_single_account(
        stock=opening_stock, threshold=to_hundredths(F.col("threshold"))
    )
    results = _run_replay(
        resources.select("res_id", initial_state.alias("state")), usage
    )
    totals = results.where(F.col("totals").isNotNull()).select("res_id", "totals.*")
    totals = resources.select("res_id", opening_stock.alias("stock")).join(
        totals, "res_id", "left"
    )
    totals = totals.withColumn(
        "closing_stock", F.coalesce("closing_stock", "stock")
    ).drop("stock")
    return ReplayResult(
        _extract_orders(results), _convert_totals_to_decimal(totals.fillna(0))
    )


def replay_trials(trials: DataFrame, usage: DataFrame) -> DataFrame:
    """Add replay totals to a small number of trials per resource, sorting the draws only once.

    Each ``trial`` has its own opening ``stock_level``, ``threshold``, ``lead_days`` and
    ``smallest_lot``. Trials for resources with no positive draws are dropped.
    """
    account = build_struct(
        trial=F.col("trial"),
        lead_days=F.col("lead_days"),
        stock=to_hundredths(F.col("stock_level")),
        **{name: to_hundredths(F.col(name)) for name in ("threshold", "smallest_lot")},
    )
    states = trials.groupBy("res_id").agg(
        F.to_json(F.collect_list(account)).alias("state")
    )
    completed = _run_replay(states, usage).where(F.col("totals").isNotNull())
    totals = _convert_totals_to_decimal(completed.select("res_id", "trial", "totals.*"))
    # Force a sort-merge join: the totals compress so well that Spark would broadcast too many rows.
    return trials.join(totals.hint("merge"), ["res_id", "trial"])


def resume_replay(
    accounts: DataFrame, settled: DataFrame, usage: DataFrame
) -> ResumedReplayResult:
    """Resume a replay as if ``usage`` had followed the earlier draws in a single run.

    Each account has a ``threshold``, an inventory ``position`` (stock plus quantity on order) and
    its ``last_order``, if any. That order is returned again with its updated values.
    ``settled`` holds the previously accepted draws that can fall in a new order's lookback window.
    """
    last_order = F.col("last_order")
    resumed_order = build_struct(
        cycle=last_order["cycle"],
        log_id=last_order["order_id"],
        order_date=(
            seconds_between(timestamp_literal(_EPOCH), last_order["order_date"]) * 10**6
        ).cast("bigint"),
        **{name: to_hundredths(last_order[name]) for name in _ORDER_AMOUNT_TYPES},
    )
    # Roll back the settled draws and the last order, because the state machine posts them again.
    stock = (
        F.col("position")
        + or_zero("settled_quantity")
        - or_zero(last_order["quantity"])
    )
    state = _serialize_single_account(
        stock=to_hundredths(stock),
        threshold=to_hundredths(F.col("threshold")),
        cycle=or_zero(last_order["cycle"]),
        order=F.when(last_order.isNotNull(), resumed_order),
        settled=or_zero("settled"),
        lists_refusals=F.lit(True),
    )
    aggregations = F.count("*").alias("settled"), F.sum("quantity_used").alias(
        "settled_quantity"
    )
    enriched_accounts = accounts.join(
        settled.groupBy("res_id").agg(*aggregations), "res_id", "left"
    )
    results = _run_replay(
        enriched_accounts.select("res_id", state.alias("state")),
        usage.unionByName(settled),
    )
    rejected_ids = results.select(F.col("refused_id").alias("log_id")).dropna()
    return ResumedReplayResult(_extract_orders(results), rejected_ids)


def _serialize_single_account(**fields: Column) -> Column:
    """Build the ``state`` (a JSON array of accounts) for a resource with a single account."""
    return F.to_json(F.array(build_struct(**fields, lists_orders=F.lit(True))))


def _convert_totals_to_decimal(totals: DataFrame) -> DataFrame:
    return totals.withColumns(
        {name: from_hundredths(F.col(name)) for name in _TOTAL_AMOUNT_COLUMNS}
    )


def _run_replay(states: DataFrame, usage: DataFrame) -> DataFrame:
    quantity = to_hundredths(F.col("quantity_used")).alias("quantity")
    draws = (
        usage.where(F.col("quantity_used") > 0)
        .select("res_id", "log_id", quantity, F.col("date_used").alias("time"))
        .dropna(subset=["res_id", "time"])
    )
    unsliced = union_all(draws, states).withColumns(
        {
            SLICE_COLUMN: F.lit(0),
            **dict.fromkeys(_EXPIRED_COLUMNS, F.lit(0).cast("bigint")),
        }
    )
    events = _build_window_events(draws)
    if not events.slicing.has_cuts:
        return _replay(unsliced, {})
    is_sliced = events.slicing.in_cut_group()
    sliced_groups = (
        _with_expired_totals(events.where(is_sliced))
        .joined(states.where(is_sliced), "inner")
        .with_columns(state=F.when(F.col("is_first"), F.col("state")))
    )
    return _replay_in_passes(
        unsliced.where(~is_sliced), stage(sliced_groups.sliced.select(unsliced.columns))
    )


def _extract_orders(results: DataFrame) -> DataFrame:
    orders = results.where(F.col("raised").isNotNull()).select("res_id", "raised.*")
    return orders.select(
        F.col("log_id").alias("order_id"),
        "res_id",
        "cycle",
        "log_id",
        "order_date",
        (F.col("order_date") + days(rules.LEAD_DAYS)).alias("delivery_date"),
        *(
            from_hundredths(F.col(name)).cast(dtype).alias(name)
            for name, dtype in _ORDER_AMOUNT_TYPES.items()
        ),
    )


class _SliceTotals(NamedTuple):
    """Aggregates over the draws in one slice."""

    number: int
    draws: int
    asked: int
    smallest: int
    last_time: int


class _UsageChunk(NamedTuple):
    """Consecutive draws of one slice in columnar form. ``asked`` is their running sum, from 0."""

    res_id: int
    number: int
    state: str
    asked: list[int]
    time: list[int]
    log_id: list[int]
    quantity: list[int]
    lapsed_draws: list[int]
    lapsed: list[int]


@dataclass
class _AccountState:
    """The mutable state of one resource during a replay.

    Each entry in ``turns`` records a transition: the four counters at the start of a run of
    accepted or rejected draws, and whether that run is accepted. The first ``settled`` draws were
    evaluated by an earlier replay and never trigger an order.
    """

    stock: int
    threshold: int
    trial: int = 0
    lead_days: int = rules.LEAD_DAYS
    smallest_lot: int = 0
    settled: int = 0
    lists_orders: bool = False
    lists_refusals: bool = False
    draws: int = 0
    asked: int = 0
    accepted_draws: int = 0
    accepted: int = 0
    delivered: int = 0
    cycle: int = 0
    order: dict | None = None
    turns: list = field(default_factory=lambda: [[0, 0, 0, 0, True]])

    def is_due(self, time: int) -> bool:
        """Return whether an open order is due for delivery at or before ``time``."""
        return bool(self.order) and self._arrival() <= time

    def receive(self) -> list[dict]:
        """Receive the open order into stock, and emit it as a result if ``lists_orders`` is set."""
        order, self.order = self.order, None
        self.stock += order["quantity"]
        self.delivered += order["quantity"]
        return [{"raised": order}] if self.lists_orders else []

    def judge(self, draws: _UsageChunk) -> list[dict]:
        """Evaluate the draws run by run, and return closed orders and rejections where enabled."""
        results, start = [], 0
        while start < len(draws.time):
            if self.is_due(draws.time[start]):
                results += self.receive()
            is_accepted = draws.quantity[start] <= self.stock
            end = self._run_end(draws, start, is_accepted)
            self._book(end - start, draws.asked[end] - draws.asked[start], is_accepted)
            if self.lists_refusals and not is_accepted:
                results += (
                    {"refused_id": log_id} for log_id in draws.log_id[start:end]
                )
            self._order_after(draws, end - 1)
            start = end
        return results

    def is_quiet(self, slice_totals: _SliceTotals) -> bool:
        """Return whether totals suffice to post a slice: one outcome, no orders or deliveries."""
        is_accepted = slice_totals.asked <= self.stock
        needs_rows = not is_accepted and (
            self.lists_refusals or slice_totals.smallest <= self.stock
        )
        closing_stock = self.stock - slice_totals.asked * is_accepted
        return not (
            needs_rows
            or self.is_due(slice_totals.last_time)
            or self._wants_order(closing_stock)
        )

    def pass_over(self, slice_totals: _SliceTotals) -> None:
        """Post a slice from its totals. The slice must satisfy :meth:`is_quiet`."""
        self._book(
            slice_totals.draws, slice_totals.asked, slice_totals.asked <= self.stock
        )

    def totals(self) -> tuple[int, ...]:
        """Return the totals for the entire replay."""
        draw_counts = self.accepted_draws, self.draws - self.accepted_draws
        amounts = self.accepted, self.asked - self.accepted, self.delivered, self.stock
        return self.cycle, *draw_counts, *amounts

    def _arrival(self) -> int:
        return self.order["order_date"] + self.lead_days * _DAY_MICROSECONDS

    def _run_end(self, draws: _UsageChunk, start: int, is_accepted: bool) -> int:
        """Return the exclusive end index of the run that begins at ``start``.

        A run ends before a delivery or a draw with the opposite outcome, or after a draw that may
        trigger an order.
        """
        stock, prefix_sums = self.stock, draws.asked
        if self._wants_order(stock):
            return start + 1
        limit = (
            bisect_left(draws.time, self._arrival(), start)
            if self.order
            else len(draws.time)
        )
        if not is_accepted:
            quantities = draws.quantity
            return next(
                (index for index in range(start, limit) if quantities[index] <= stock),
                limit,
            )
        max_prefix_sum = prefix_sums[start] + stock
        end = bisect_right(prefix_sums, max_prefix_sum, start, limit + 1) - 1
        if self._wants_order(max_prefix_sum - prefix_sums[end]):
            return bisect_right(prefix_sums, max_prefix_sum - self.threshold, start)
        return end

    def _order_after(self, draws: _UsageChunk, index: int) -> None:
        """Prune transitions before this draw's lookback window, and reorder if stock is low."""
        lapsed_draws = draws.lapsed_draws[index]
        if len(self.turns) > 1 and self.turns[len(self.turns) // 2][0] <= lapsed_draws:
            del self.turns[: len(self.turns) // 2]
        if self.draws > self.settled and self._wants_order(self.stock):
            order_quantity = self._order_size(lapsed_draws, draws.lapsed[index])
            if order_quantity <= _MAX_ORDER_HUNDREDTHS:
                self.cycle += 1
                self.order = {
                    "cycle": self.cycle,
                    "log_id": draws.log_id[index],
                    "order_date": draws.time[index],
                    "stock_after": self.stock,
                    "quantity": order_quantity,
                    "refused_quantity": 0,
                }

    def _book(self, draws: int, quantity: int, is_accepted: bool) -> None:
        if is_accepted != self.turns[-1][-1]:
            self.turns.append(
                [
                    self.draws,
                    self.asked,
                    self.accepted_draws,
                    self.accepted,
                    is_accepted,
                ]
            )
        self.draws += draws
        self.asked += quantity
        if is_accepted:
            self.accepted_draws += draws
            self.accepted += quantity
            self.stock -= quantity
        elif self.order:
            self.order["refused_quantity"] += quantity

    def _wants_order(self, stock: int) -> bool:
        # Stock below a non-positive threshold has served no draws, so no order can be sized.
        can_order = (
            0 < self.threshold * rules.THRESHOLD_MULTIPLE <= _MAX_ORDER_HUNDREDTHS
        )
        return stock < self.threshold and not self.order and can_order

    def _order_size(self, lapsed_draws: int, lapsed: int) -> int:
        transition = self.turns[
            bisect_right(self.turns, lapsed_draws, key=itemgetter(0)) - 1
        ]
        draws, requested, accepted_draws, accepted, is_accepted = transition
        window_count = (
            self.accepted_draws - accepted_draws - is_accepted * (lapsed_draws - draws)
        )
        window_usage = self.accepted - accepted - is_accepted * (lapsed - requested)
        min_quantity = self.threshold * rules.THRESHOLD_MULTIPLE
        target_quantity = max(
            window_usage * (rules.COVER_DAYS + self.lead_days) // max(window_count, 1),
            min_quantity,
        )
        return max(
            (target_quantity + 50) // 100 * 100 or min_quantity, self.smallest_lot
        )


def _build_window_events(draws: DataFrame) -> OrderedGroups:
    """Emit two events per draw: entering the lookback window, and leaving it (``lapses`` is 1)."""
    event_times = F.array("time", F.col("time") + days(rules.LOOKBACK_DAYS))
    exploded = draws.select("res_id", "log_id", "quantity", F.posexplode(event_times))
    events = exploded.withColumnsRenamed({"pos": "lapses", "col": "time"})
    return OrderedGroups.of(events, ["res_id"], ["time", "lapses", "log_id"])


def _with_expired_totals(events: OrderedGroups) -> OrderedGroups:
    """Return the ordered draws, each with the count and sum of draws before its lookback window."""
    expiry_flag = F.col("lapses")
    quantity = F.col("quantity")
    with_running_totals = events.measured(
        draws=running_sum(1 - expiry_flag),
        lapsed_draws=running_sum(expiry_flag),
        lapsed=running_sum(expiry_flag * quantity),
    )
    return with_running_totals.where(expiry_flag == 0).with_columns(
        is_first=F.col("draws") == 1
    )


def _accumulate_expired_usage(chunks: Iterable[_UsageChunk]) -> Iterator[_UsageChunk]:
    """Compute :func:`_with_expired_totals` for an unsliced resource, buffering only one window."""
    evicted_count, times, prefix_sums = 0, [], [0]
    for chunk in chunks:
        times += chunk.time
        prefix_sums[-1:] = accumulate(chunk.quantity, initial=prefix_sums[-1])
        expired_counts = [
            bisect_left(times, time - _LOOKBACK_MICROSECONDS) for time in chunk.time
        ]
        yield chunk._replace(
            lapsed_draws=[evicted_count + n for n in expired_counts],
            lapsed=[prefix_sums[n] for n in expired_counts],
        )
        evicted_count += expired_counts[-1]
        del times[: expired_counts[-1]], prefix_sums[: expired_counts[-1]]


def _replay_in_passes(whole: DataFrame, sliced: DataFrame) -> DataFrame:
    """Replay unsliced resources in the first pass, and sliced resources one slice per pass.

    Only per-slice values are collected to the driver, bounded by the number of shuffle partitions.
    """
    aggregations = F.count("*"), F.sum("quantity"), F.min("quantity"), F.max("time")
    totals = sliced.groupBy("res_id", SLICE_COLUMN).agg(*aggregations).toArrow()
    first_slice_ids, following = [], {}
    for _, rows in groupby(sorted(zip(*map(_numbers, totals.columns))), itemgetter(0)):
        slices = [_SliceTotals(*row[1:]) for row in rows]
        first_slice_ids.append(slices[0].number)
        following.update(
            zip((slice_totals.number for slice_totals in slices), slices[1:])
        )

    def filter_slices(slice_ids: list[int]) -> DataFrame:
        return sliced.where(
            f"{SLICE_COLUMN} IN ({', '.join(map(str, slice_ids))})"
            if slice_ids
            else "false"
        )

    results = []
    pending = union_all(whole, filter_slices(first_slice_ids))
    while True:
        results.append(_replay(pending, following))
        paused = (
            results[-1]
            .select("res_id", "state", F.col("resume_at").alias(SLICE_COLUMN))
            .dropna()
        )
        if not (
            slice_ids := [
                row[SLICE_COLUMN] for row in paused.select(SLICE_COLUMN).collect()
            ]
        ):
            return union_all(*results)
        pending = union_all(filter_slices(slice_ids), paused)


def _replay(draws: DataFrame, following: Mapping[int, _SliceTotals]) -> DataFrame:
    """Replay one slice per resource from the ``state`` on its first row, and stage the result."""

    def replay_partition(batches: Batches) -> Iterator[dict]:
        slices = groupby(
            _iter_usage_chunks(batches), attrgetter("res_id", "number", "state")
        )
        for (res_id, slice_id, state), chunks in slices:
            accounts = [_AccountState(**fields) for fields in json.loads(state)]
            for chunk in chunks if slice_id else _accumulate_expired_usage(chunks):
                for account in accounts:
                    for result in account.judge(chunk):
                        yield {"res_id": res_id, **result}

            next_slice = following.get(slice_id)
            while next_slice and all(
                account.is_quiet(next_slice) for account in accounts
            ):
                for account in accounts:
                    account.pass_over(next_slice)
                next_slice = following.get(next_slice.number)
            if next_slice:
                state = json.dumps(list(map(asdict, accounts)))
                yield {"res_id": res_id, "state": state, "resume_at": next_slice.number}
                continue
            for account in accounts:
                if account.order:
                    yield from (
                        {"res_id": res_id, **result} for result in account.receive()
                    )
                yield {
                    "res_id": res_id,
                    "trial": account.trial,
                    "totals": account.totals(),
                }

    sorted_draws = (
        draws.repartition("res_id")
        .sortWithinPartitions("res_id", "time", "log_id")
        .select("res_id", SLICE_COLUMN, "state", *_USAGE_COLUMNS)
    )
    return stage(
        map_rows(sorted_draws, replay_partition, StructType.fromDDL(_RESULT_SCHEMA))
    )


def _iter_usage_chunks(batches: Batches) -> Iterator[_UsageChunk]:
    """Yield sorted draws in one chunk per batch and resource, skipping resources with no state.

    The state is on the resource's first draw, or on a preceding row with a null time.
    """
    initial_states = []
    for batch in batches:
        state_rows = batch.select(["res_id", "state"]).drop_null()
        initial_states = [
            *initial_states[-1:],
            *zip(_numbers(state_rows["res_id"]), state_rows["state"].to_pylist()),
        ]
        states, draws = dict(initial_states), batch.filter(batch["time"].is_valid())
        if not len(draws):
            continue
        starts = np.flatnonzero(group_start_mask(draws, ["res_id"]))
        keys = (_numbers(draws[name].take(starts)) for name in ("res_id", SLICE_COLUMN))
        columns = {name: _numbers(draws[name]) for name in _USAGE_COLUMNS}
        for res_id, slice_id, (start, end) in zip(
            *keys, pairwise([*starts.tolist(), len(draws)])
        ):
            if res_id in states:
                chunk_columns = {
                    name: values[start:end] for name, values in columns.items()
                }
                prefix_sums = list(accumulate(chunk_columns["quantity"], initial=0))
                yield _UsageChunk(
                    res_id, slice_id, states[res_id], prefix_sums, **chunk_columns
                )


def _numbers(column: pa.Array | pa.ChunkedArray) -> list[int]:
    """Convert an Arrow column to a list of integers, with timestamps as microseconds."""
    int_values = column.cast(pa.int64())
    return (
        int_values.to_pylist()
        if int_values.null_count
        else int_values.to_numpy().tolist()
    )
