"""Running balances where an entry is applied only if the balance is sufficient.

A rejected entry leaves the balance unchanged, so each outcome depends on all earlier ones and
cannot be computed with a window function. Entries are sorted by Spark and streamed through Arrow
batches, where a cumulative sum handles each account up to its first rejection. Only later entries
need a loop, which skips any block whose lowest required balance exceeds the current balance.

Large accounts are split into slices that are replayed in parallel. Each slice's opening balance is
found iteratively: replaying from an estimate also gives the error that estimate can tolerate before
an outcome changes. Chaining the replays improves the estimates, and only slices whose replay is no
longer valid are rerun. Every pass resolves at least one more slice per account, so the result is
always exact. An account that is depleted once takes about three passes.
"""

import json
from collections import ChainMap
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tallyard.functions.amounts import from_hundredths, or_zero, to_hundredths
from tallyard.primitives.batches import make_stateful_udf
from tallyard.primitives.ordered import OrderedGroups
from tallyard.primitives.slicing import SLICE_COLUMN

# Temporary columns. Amounts are stored in hundredths.
_FIRST = "_first"
_OPENING = "_opening"
_CHANGE = "_change"
_NEEDS = "_needs"
_BEFORE = "_before"
_NO_MIN_BALANCE = -(2**63)

# Number of entries or child blocks in each block of the segment tree.
_FAN_OUT = 32


def post_entries(
    accounts: OrderedGroups, opening: Column, change: Column, needs: Column
) -> DataFrame:
    """Post each account's entries in order, starting from its ``opening`` balance.

    An entry's ``change`` is applied if the balance is at least ``needs``. A null ``change`` is
    treated as zero, and a null ``needs`` means no minimum. Adds ``stock_before`` and
    ``stock_after``, which are null for accounts without an opening balance.
    """
    entries = accounts.sliced.withColumns(
        {
            _FIRST: F.row_number().over(accounts.window) == 1,
            _OPENING: to_hundredths(opening),
            _CHANGE: or_zero(to_hundredths(change)),
            _NEEDS: to_hundredths(needs),
        }
    ).sortWithinPartitions(*accounts.slicing.partition_by, *accounts.order)
    if accounts.slicing.has_cuts:
        large_account_entries = entries.where(
            accounts.slicing.in_cut_group() & opening.isNotNull()
        )
        entries = _override_opening_balances(
            entries,
            _resolve_slice_opening_balances(
                large_account_entries, accounts.slicing.spans
            ),
        )
    balance_after = F.col(_BEFORE) + F.when(_is_rejected(), 0).otherwise(F.col(_CHANGE))
    return _replay(entries).select(
        *accounts.rows.columns,
        F.when(opening.isNotNull(), from_hundredths(F.col(_BEFORE))).alias(
            "stock_before"
        ),
        F.when(opening.isNotNull(), from_hundredths(balance_after)).alias(
            "stock_after"
        ),
    )


def _is_rejected() -> Column:
    return F.col(_BEFORE) < F.col(_NEEDS)


def compute_balances_before(
    first: np.ndarray,
    opening: np.ndarray,
    change: np.ndarray,
    needs: np.ndarray,
    carried_balance: int,
) -> np.ndarray:
    """Return the balance before each entry.

    An account that continues from the previous batch starts from ``carried_balance``.
    """
    starts = np.flatnonzero(np.r_[True, first[1:]])
    ends = np.append(starts[1:], len(first))
    openings = np.where(first[starts], opening[starts], carried_balance)

    def compute_running_balances(deltas: np.ndarray) -> np.ndarray:
        prefix_sums = np.cumsum(deltas) - deltas
        return prefix_sums + np.repeat(openings - prefix_sums[starts], ends - starts)

    balances = compute_running_balances(change)
    rejections = np.append(np.flatnonzero(balances < needs), len(first))
    if len(rejections) == 1:
        return balances
    first_rejections = rejections[np.searchsorted(rejections, starts)]
    settler = _SequentialSettler(change, needs)
    for start, end in zip(
        first_rejections[first_rejections < ends].tolist(),
        ends[first_rejections < ends].tolist(),
    ):
        settler.settle(start, end, int(balances[start]))
    return compute_running_balances(settler.moves)


class _SequentialSettler:
    """Settles entries sequentially and records each applied change in ``moves``.

    A segment tree stores the lowest required balance of each block. A block is visited only if the
    balance covers one of its entries, so the cost scales with accepted rather than rejected entries.
    """

    def __init__(self, change: np.ndarray, needs: np.ndarray) -> None:
        self._change = change
        self._least = [needs]
        self.moves = change.copy()
        while len(needs) > _FAN_OUT:
            needs = np.minimum.reduceat(needs, np.arange(0, len(needs), _FAN_OUT))
            self._least.append(needs)

    def settle(self, start: int, end: int, balance: int) -> None:
        """Settle the entries in ``[start, end)``, which must belong to one account."""
        self.moves[start:end] = 0
        self._descend(len(self._least) - 1, start, end, balance)

    def _descend(self, level: int, start: int, end: int, balance: int) -> int:
        if end - start <= _FAN_OUT:
            return self._one_by_one(start, end, balance)
        block_size = _FAN_OUT**level
        block_minimums = self._least[level][
            start // block_size : -(-end // block_size)
        ].tolist()
        for block_start, min_required in zip(
            range(start - start % block_size, end, block_size), block_minimums
        ):
            if min_required <= balance:
                bounds = max(start, block_start), min(end, block_start + block_size)
                balance = self._descend(level - 1, *bounds, balance)
        return balance

    def _one_by_one(self, start: int, end: int, balance: int) -> int:
        deltas = self._change[start:end].tolist()
        for index, required_balance in enumerate(self._least[0][start:end].tolist()):
            if required_balance <= balance:
                balance += deltas[index]
            else:
                deltas[index] = 0
        self.moves[start:end] = deltas
        return balance


def _replay(entries: DataFrame) -> DataFrame:
    """Add the balance before each sorted entry. Only four columns are sent to the Python worker."""

    def compute_batch_balances(
        batches: Iterator[tuple[pa.Array, ...]],
    ) -> Iterator[pa.Array]:
        carried_balance = 0
        for batch in batches:
            first, opening, change, needs = (
                column.to_numpy(zero_copy_only=False) for column in batch
            )
            balances = compute_balances_before(
                first, opening, change, needs, carried_balance
            )
            carried_balance = balances[-1] + change[-1] * (balances[-1] >= needs[-1])
            yield pa.array(balances)

    balance_udf = make_stateful_udf(compute_batch_balances, LongType())
    needs = F.coalesce(_NEEDS, F.lit(_NO_MIN_BALANCE))
    return entries.withColumn(
        _BEFORE, balance_udf(_FIRST, or_zero(_OPENING), _CHANGE, needs)
    )


def _override_opening_balances(
    entries: DataFrame, openings: Mapping[int, int]
) -> DataFrame:
    """Replace the account's opening balance with a per-slice one for the slices in ``openings``."""
    openings_by_slice = [
        openings.get(slice_id) for slice_id in range(max(openings, default=0) + 1)
    ]
    override = F.get(
        F.from_json(F.lit(json.dumps(openings_by_slice)), "array<bigint>"),
        F.col(SLICE_COLUMN),
    )
    return entries.withColumn(_OPENING, F.coalesce(override, _OPENING))


class _SliceReplay(NamedTuple):
    """Summary of one slice replayed from an estimated opening balance."""

    opening: int
    net_change: int
    least_margin: int | None
    least_shortfall: int | None
    refused_demand: float

    def holds_for(self, opening: int) -> bool:
        """Return whether the same entries would be accepted when starting from ``opening``."""
        if opening < self.opening:
            return (
                self.least_margin is None or self.opening - opening <= self.least_margin
            )
        return (
            self.least_shortfall is None
            or opening - self.opening < self.least_shortfall
        )

    def closing_from(self, opening: int) -> int:
        """Return the closing balance for ``opening``: exact if the replay is valid, else estimated.

        The estimate assumes that a deficit is offset by additional rejections, and that a surplus
        is consumed by previously rejected entries.
        """
        if self.holds_for(opening):
            return opening + self.net_change
        if opening < self.opening:
            return self.opening - self.least_margin + self.net_change
        return max(self.opening, opening - int(self.refused_demand)) + self.net_change


def _try_slices(entries: DataFrame) -> dict[int, _SliceReplay]:
    """Replay the entries and collect one summary per slice.

    The number of rows collected is bounded by the shuffle partition count.
    """
    margin = F.col(_BEFORE) - F.col(_NEEDS)
    summaries = (
        _replay(entries)
        .groupBy(SLICE_COLUMN)
        .agg(
            F.max(_OPENING),
            F.sum(F.when(_is_rejected(), 0).otherwise(F.col(_CHANGE))),
            F.min(F.when(~_is_rejected(), margin)),
            F.min(F.when(_is_rejected(), -margin)),
            F.sum(F.when(_is_rejected(), -F.col(_CHANGE)).otherwise(0).cast("double")),
        )
    )
    return {slice_id: _SliceReplay(*stats) for slice_id, *stats in summaries.collect()}


class _OpeningBalanceSearch:
    """Iterative search for the opening balance of each slice of one large account."""

    def __init__(self, replays: Mapping[int, _SliceReplay], span: range) -> None:
        self._trials = replays
        self._numbers = [slice_id for slice_id in span if slice_id in replays]
        self._settled_below = span.start
        self._reach = 4 * len(span)
        self.openings: dict[int, int] = {}

    def next_guesses(self) -> dict[int, int]:
        """Update ``openings`` from the replays and return the estimates to replay next.

        The result is empty once all replays are valid. The lookahead shrinks while estimates keep
        failing, which keeps the total work across passes proportional to the size of the account.
        """
        invalid_slices = []
        for slice_id, next_slice_id in pairwise(self._numbers):
            replay = self._trials[slice_id]
            opening = self.openings.get(slice_id, replay.opening)
            self.openings[next_slice_id] = replay.closing_from(opening)
            if not replay.holds_for(opening):
                invalid_slices.append(slice_id)
        if invalid_slices:
            self._reach = max(
                1, self._reach // 2, 2 * (invalid_slices[0] - self._settled_below)
            )
            self._settled_below = invalid_slices[0]
        return {
            slice_id: self.openings[slice_id]
            for slice_id in invalid_slices[: self._reach]
        }


def _resolve_slice_opening_balances(
    entries: DataFrame, spans: Sequence[range]
) -> dict[int, int]:
    """Return the exact opening balance of every slice except the first of each account."""
    cached = entries.select(SLICE_COLUMN, _FIRST, _OPENING, _CHANGE, _NEEDS).persist()
    entries = cached.coalesce(sum(map(len, spans)))
    try:
        replays = _try_slices(entries)
        searches = [_OpeningBalanceSearch(replays, span) for span in spans]
        while estimates := dict(
            ChainMap(*(search.next_guesses() for search in searches))
        ):
            retry_entries = entries.where(
                f"{SLICE_COLUMN} IN ({', '.join(map(str, estimates))})"
            )
            replays.update(
                _try_slices(_override_opening_balances(retry_entries, estimates))
            )
        return dict(ChainMap(*(search.openings for search in searches)))
    finally:
        cached.unpersist()
