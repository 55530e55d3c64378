"""Capacitated lot sizing for resources that share a supplier's weekly capacity.

Without the capacity constraint, each resource could be solved independently by dynamic programming.
Lagrangian relaxation preserves that decomposition: each week's capacity gets a multiplier, which
increases while the week is over capacity (Trigeiro, Thomas and McClain, 1989). At several of these
iterations a feasible plan is built greedily, largest gain first, and the best plan is kept.
Finally, a pairwise local search finds improvements that require changing two resources at once.

This code runs within a single task on complete pools, where a pool is a group of resources that
share a capacity. Quantities and prices are integer hundredths, so order values are integer
ten-thousandths. Doubles represent these exactly, so all constraint checks are exact.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

PRICE_STEPS = 21
STEPS_PER_FIT = 2
PAIRWISE_SEARCH_ROUNDS = 12

# Caps the memory used by the dynamic program, which is O(weeks^3) per resource.
_MAX_CELLS_PER_CHUNK = 1 << 18


@dataclass(frozen=True)
class CostRates:
    """Weekly holding cost and shortage cost per unit, as fractions of the unit price."""

    holding: float = 0.005
    shortage: float = 2.0

    def __post_init__(self) -> None:
        if min(self.holding, self.shortage) < 0:
            raise ValueError("no rate may be negative")


class Requirements(NamedTuple):
    """Solver inputs, with one row per resource and, for weekly arrays, one column per order week.

    ``lacking`` is the net requirement: the shortfall, without new orders, in the week such an order
    would arrive. ``in_time`` indicates whether that arrival week is within the planning horizon.
    """

    pool: np.ndarray
    lacking: np.ndarray
    in_time: np.ndarray
    price: np.ndarray
    order_cost: np.ndarray
    smallest_lot: np.ndarray

    def take(self, rows: np.ndarray | slice) -> Requirements:
        """Return the requirements for the selected rows."""
        return Requirements(*(column[rows] for column in self))

    def costs(self, orders: np.ndarray, rates: CostRates) -> np.ndarray:
        """Return each resource's order-dependent costs: holding, shortage and ordering."""
        surplus = np.cumsum(orders - self.lacking, axis=1)
        lost_demand = np.maximum.accumulate(np.maximum(-surplus, 0), axis=1)
        unit_weeks_held = ((surplus + lost_demand) * self.in_time).sum(axis=1)
        variable_cost = self.price[:, 0] * (
            rates.holding * unit_weeks_held + rates.shortage * lost_demand[:, -1]
        )
        return variable_cost + self.order_cost[:, 0] * np.count_nonzero(orders, axis=1)

    def spare(self, orders: np.ndarray, capacity: np.ndarray) -> np.ndarray:
        """Return the remaining capacity per pool and week; negative if capacity is exceeded."""
        remaining = capacity.copy()
        np.subtract.at(remaining, self.pool, orders * self.price)
        return remaining


def plan_fixed_lot_orders(
    needs: Requirements, capacity: np.ndarray, lot_sizes: np.ndarray
) -> np.ndarray:
    """For each resource in turn, order a fixed lot whenever stock is short and capacity allows."""
    orders = np.zeros_like(needs.lacking)
    slack = capacity.tolist()
    columns = (needs.pool, needs.lacking, lot_sizes, lot_sizes * needs.price[:, 0])
    for row, (pool, weekly_demand, lot_size, lot_value) in enumerate(
        zip(*(column.tolist() for column in columns))
    ):
        stock = 0
        for week, demand in enumerate(weekly_demand):
            if stock < demand and lot_value <= slack[pool][week]:
                slack[pool][week] -= lot_value
                orders[row, week], stock = lot_size, stock + lot_size
            stock = max(stock - demand, 0)
    return orders


def optimize_orders(
    needs: Requirements, capacity: np.ndarray, baseline: np.ndarray, rates: CostRates
) -> np.ndarray:
    """Return feasible orders that cost no more than the ``baseline`` orders in any pool."""
    independent_orders, over_capacity = _solve_independently(needs, capacity, rates)
    best = _select_cheaper_plan(
        needs,
        rates,
        baseline,
        np.where(over_capacity[:, None], baseline, independent_orders),
    )
    if over_capacity.any():
        best[over_capacity] = _solve_lagrangian_relaxation(
            needs.take(over_capacity), capacity, baseline[over_capacity], rates
        )
    return best


def improve_orders_pairwise(
    needs: Requirements, capacity: np.ndarray, orders: np.ndarray, rates: CostRates
) -> np.ndarray:
    """Improve feasible orders by pairwise local search in the capacity-constrained pools."""
    orders = orders.copy()
    over_capacity = _solve_independently(needs, capacity, rates)[1]
    if over_capacity.any():
        constrained_needs = needs.take(over_capacity)
        constrained_orders = orders[over_capacity]
        for round_index in range(PAIRWISE_SEARCH_ROUNDS):
            constrained_orders = _reoptimize_pairs(
                constrained_needs, capacity, constrained_orders, rates, round_index
            )
        orders[over_capacity] = _reoptimize_within_capacity(
            constrained_needs,
            capacity,
            constrained_orders,
            rates,
            np.zeros_like(capacity),
        )
    return orders


def _solve_independently(
    needs: Requirements, capacity: np.ndarray, rates: CostRates
) -> tuple[np.ndarray, np.ndarray]:
    """Return each resource's standalone orders and whether its pool is then over capacity."""
    max_lots = np.floor(capacity[needs.pool] / needs.price)
    orders = _solve_subproblems(needs, rates, 0 * needs.lacking, max_lots)
    return orders, (needs.spare(orders, capacity) < 0).any(axis=1)[needs.pool]


def _solve_lagrangian_relaxation(
    needs: Requirements, capacity: np.ndarray, baseline: np.ndarray, rates: CostRates
) -> np.ndarray:
    zeros = multipliers = prev_direction = np.zeros_like(capacity)
    max_lots = np.floor(capacity[needs.pool] / needs.price)
    step_size = zeros + rates.shortage / 16
    best = _reoptimize_within_capacity(needs, capacity, baseline, rates, zeros)
    for step in range(PRICE_STEPS):
        if step % STEPS_PER_FIT == 0:
            # Build a feasible plan, then reoptimize with zero multipliers to use leftover capacity.
            feasible = _reoptimize_within_capacity(
                needs, capacity, 0 * baseline, rates, multipliers
            )
            best = _select_cheaper_plan(
                needs,
                rates,
                best,
                _reoptimize_within_capacity(needs, capacity, feasible, rates, zeros),
            )
        relaxed = _solve_subproblems(needs, rates, multipliers[needs.pool], max_lots)
        direction = np.sign(-needs.spare(relaxed, capacity))
        # Use only the subgradient's sign, since discrete lots make its magnitude jump.
        # Halve the step size when the direction reverses.
        step_size = step_size * np.select(
            [direction * prev_direction < 0, direction * prev_direction > 0],
            [0.5, 1.5],
            1,
        )
        updated = np.clip(multipliers + direction * step_size, 0, rates.shortage)
        multipliers, prev_direction = updated, np.sign(updated - multipliers)
    return best


def _reoptimize_pairs(
    needs: Requirements,
    capacity: np.ndarray,
    orders: np.ndarray,
    rates: CostRates,
    number: int,
) -> np.ndarray:
    """Pair up each pool's resources according to the round ``number`` and reoptimize each pair.

    Each pair gets the capacity its orders use plus an equal share of the slack, so pairs cannot
    conflict. Each resource in a pair is solved first under three reservations for its partner:
    nothing, the partner's orders in all weeks but one, and half of each of the partner's orders.
    """
    pool_sizes = np.bincount(needs.pool, minlength=len(capacity))
    rows = np.arange(len(orders))
    pool_offsets = (np.cumsum(pool_sizes) - pool_sizes)[needs.pool]
    partners = pool_offsets + (number - (rows - pool_offsets)) % pool_sizes[needs.pool]
    pair_rows = rows[rows < partners], partners[rows < partners]
    pools = needs.pool[pair_rows[0]]
    slack_share = needs.spare(orders, capacity)[pools] // (pool_sizes[pools, None] // 2)
    pair_capacity = slack_share + sum(
        orders[indices] * needs.price[indices] for indices in pair_rows
    )
    orders, weeks = orders.copy(), np.arange(orders.shape[1])
    for first_rows, second_rows in (pair_rows, pair_rows[::-1]):
        first = needs.take(first_rows)
        second = needs.take(second_rows)
        for reserved_fraction in (0, weeks != number % len(weeks), 0.5):
            reserved = np.floor(orders[second_rows] * reserved_fraction) * second.price
            first_orders = _solve_subproblems(
                first,
                rates,
                0 * pair_capacity,
                (pair_capacity - reserved) // first.price,
            )
            second_orders = _solve_subproblems(
                second,
                rates,
                0 * pair_capacity,
                (pair_capacity - first_orders * first.price) // second.price,
            )
            current_cost = first.costs(orders[first_rows], rates) + second.costs(
                orders[second_rows], rates
            )
            improved = (
                first.costs(first_orders, rates) + second.costs(second_orders, rates)
                < current_cost
            )
            orders[first_rows[improved]], orders[second_rows[improved]] = (
                first_orders[improved],
                second_orders[improved],
            )
    return orders


def _reoptimize_within_capacity(
    needs: Requirements,
    capacity: np.ndarray,
    orders: np.ndarray,
    rates: CostRates,
    multipliers: np.ndarray,
) -> np.ndarray:
    """Reoptimize each resource's orders within the capacity left by the other resources.

    Candidate plans are computed together and accepted in descending order of gain. Resources whose
    candidate no longer fits are retried in the next pass.
    """
    orders, slack, pending_rows = (
        orders.copy(),
        needs.spare(orders, capacity),
        np.arange(len(orders)),
    )
    while len(pending_rows):
        pending = needs.take(pending_rows)
        current_orders = orders[pending_rows]
        max_lots = current_orders + np.floor(slack[pending.pool] / pending.price)
        candidates = _solve_subproblems(
            pending, rates, multipliers[pending.pool], max_lots
        )
        extra_capacity = (candidates - current_orders) * pending.price
        savings = pending.costs(current_orders, rates) - pending.costs(
            candidates, rates
        )
        gains = savings - (extra_capacity * multipliers[pending.pool]).sum(axis=1)
        rejected = []
        for index in np.argsort(-gains, kind="stable")[: np.count_nonzero(gains > 0)]:
            if (extra_capacity[index] <= slack[pending.pool[index]]).all():
                slack[pending.pool[index]] -= extra_capacity[index]
                orders[pending_rows[index]] = candidates[index]
            else:
                rejected.append(index)
        pending_rows = pending_rows[rejected]
    return orders


def _select_cheaper_plan(
    needs: Requirements, rates: CostRates, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    pool_savings = np.bincount(
        needs.pool, needs.costs(first, rates) - needs.costs(second, rates)
    )
    return np.where(pool_savings[needs.pool, None] > 0, second, first)


def _solve_subproblems(
    needs: Requirements, rates: CostRates, multipliers: np.ndarray, max_lots: np.ndarray
) -> np.ndarray:
    """Solve each resource's subproblem, given weekly capacity multipliers and maximum lot sizes."""
    orders = np.zeros_like(needs.lacking)
    eligible_rows = np.flatnonzero(
        needs.lacking.any(axis=1) & (max_lots >= needs.smallest_lot).any(axis=1)
    )
    chunk_size = max(_MAX_CELLS_PER_CHUNK // orders.shape[1] ** 3, 1)
    for start in range(0, len(eligible_rows), chunk_size):
        rows = eligible_rows[start : start + chunk_size]
        orders[rows] = _solve_wagner_whitin(
            needs.take(rows), rates, multipliers[rows], max_lots[rows]
        )
    return orders


def _solve_wagner_whitin(
    needs: Requirements, rates: CostRates, multipliers: np.ndarray, most: np.ndarray
) -> np.ndarray:
    """Run the Wagner-Whitin recursion, extended to track stock left over by lot size limits.

    For each future week, keep the cheapest plan that covers demand through that week. In each week,
    any plan may order its shortfall through any future week, subject to the minimum lot size and
    the weekly maximum in ``most``.
    """
    num_resources, num_weeks = needs.lacking.shape
    stock, accrued_cost = np.zeros((2, num_resources, num_weeks + 1))
    plans = np.zeros((num_resources, num_weeks + 1, num_weeks))
    rows = np.arange(num_resources)[:, None]
    setup_cost = (needs.order_cost / needs.price)[:, None]
    min_lot = needs.smallest_lot[:, None]
    for week in range(num_weeks):
        cum_demand = np.cumsum(needs.lacking[:, None, week:], axis=2)
        horizons = np.arange(num_weeks - week)
        lots = np.minimum(
            np.maximum(cum_demand - stock[:, :, None], min_lot),
            most[:, week, None, None],
        )
        # The first candidate for each horizon keeps its current plan and places no order.
        lots = np.concatenate([0 * cum_demand, lots * (lots >= min_lot)], axis=1)
        predecessors = np.vstack([horizons + 1, np.indices(lots.shape[1:])[0, :-1]])
        available = stock[:, predecessors] + lots
        candidate_cost = (
            accrued_cost[:, predecessors]
            + setup_cost * (lots > 0)
            + lots * multipliers[:, week, None, None]
        )

        consumed = np.where(
            needs.in_time[:, None, None, week:], cum_demand[:, None], np.inf
        )
        ending_stock = np.maximum(available[..., None] - consumed, 0)
        unit_weeks_held = np.einsum("rcaw,aw->rca", ending_stock, np.tri(len(horizons)))
        projected_cost = (
            candidate_cost
            + rates.holding * unit_weeks_held
            + rates.shortage * np.maximum(cum_demand - available, 0)
        )
        best = projected_cost.argmin(axis=1)

        plans = plans[rows, predecessors[best, horizons]]
        plans[:, :, week] = lots[rows, best, horizons]
        net_stock = available[rows, best, horizons] - needs.lacking[:, week, None]
        stock = np.maximum(net_stock, 0)
        holding_cost = rates.holding * stock * needs.in_time[:, week, None]
        accrued_cost = (
            candidate_cost[rows, best, horizons]
            + holding_cost
            + rates.shortage * (stock - net_stock)
        )
    return plans[:, 0]
