"""Compare repeated automatic reordering with a sequential reference implementation."""

import math
from datetime import datetime, timedelta
from decimal import Decimal
from fractions import Fraction
from operator import itemgetter
from random import Random

import pytest

from tallyard.operators import reorder_loop
from tallyard.plans.purchasing.orders import repeat_reorder_loop
from tallyard.primitives.slicing import MIN_SLICE_ROWS_SETTING
from tallyard.session import settings
from tallyard.sources.store import Store
from tests.support import read_rows, values
from tests.worked.tables import draws, rows

START = datetime(2025, 1, 1)
WEEK = timedelta(days=7)
LOOKBACK = timedelta(days=30)


def simulate_reference_loop(
    resource: dict,
    usage: list[dict],
    lead_days: int = 7,
    min_order_qty: Decimal | int = 0,
) -> tuple[list[tuple], tuple]:
    """Replay usage for one resource and return its expected orders and totals."""
    res_id, stock, threshold = (
        resource[key] for key in ("res_id", "stock_level", "threshold")
    )
    orders = []
    accepted = []
    rejected = []
    order = None
    logs = [
        row for row in usage if row["res_id"] == res_id and row["quantity_used"] > 0
    ]
    for ts, log_id, requested in sorted(
        map(itemgetter("date_used", "log_id", "quantity_used"), logs)
    ):
        if order and order[3] + timedelta(lead_days) <= ts:
            stock, order = stock + order[5], None
        if requested <= stock:
            stock -= requested
            accepted.append((ts, requested))
        else:
            rejected.append(requested)
            if order:
                order[6] += requested
        if stock < threshold and not order:
            recent = [
                Fraction(qty) for used_at, qty in accepted if used_at >= ts - LOOKBACK
            ] or [0]
            forecast = (30 + lead_days) * Fraction(sum(recent), len(recent))
            order_qty = max(forecast, 2 * Fraction(threshold))
            order_qty = max(
                math.floor(order_qty + Fraction(1, 2)) or 2 * threshold, min_order_qty
            )
            if 0 < order_qty < 10**8:
                orders.append(
                    order := [res_id, len(orders) + 1, log_id, ts, stock, order_qty, 0]
                )
    used = sum(qty for _, qty in accepted)
    delivered = sum(row[5] for row in orders)
    counts = len(orders), len(accepted), len(rejected)
    closing = resource["stock_level"] + delivered - used
    return list(map(tuple, orders)), (
        res_id,
        *counts,
        used,
        sum(rejected),
        delivered,
        closing,
    )


def assert_loop_matches_reference(spark, input_dir: str, out_dir: str) -> list[tuple]:
    usage, resources = (
        read_rows(input_dir, name) for name in ("usage_log", "stock_resources")
    )
    orders, totals = zip(
        *(simulate_reference_loop(resource, usage) for resource in resources)
    )
    actual = sorted(
        map(tuple, repeat_reorder_loop(spark, input_dir, out_dir).collect())
    )
    assert actual == [order for resource_orders in orders for order in resource_orders]
    assert sorted(Store(spark, out_dir).read("replayed_totals").collect()) == list(
        totals
    )
    return actual


def test_two_reorder_cycles_match_hand_computed_values(spark, inputs, out_dir):
    usage = [(0, 6), (1, 9), (6.5, 5), (7, 200), (7, 300), (8, 23), (9, 50), (38, 4000)]
    input_dir = inputs(
        stock_resources=rows("res_id stock_level threshold", (1, 10, 5), (2, 1, 5)),
        usage_log=draws(
            "date_used quantity_used", *((START + timedelta(d), q) for d, q in usage)
        ),
    )
    # The first order arrives in time for day 7's usage. The second is 37 times the mean, 229 / 3.
    assert assert_loop_matches_reference(spark, input_dir, out_dir) == [
        (1, 1, 1, START, 4, 222, 14),
        (1, 2, 6, START + timedelta(8), 3, 2824, 50),
    ]
    orders_df = Store(spark, out_dir).read("replayed_orders")
    deliveries = [(1, START + WEEK), (6, START + timedelta(15))]
    assert values(orders_df, "order_id", "delivery_date") == deliveries


@pytest.mark.parametrize("slice_rows", [150, 100_000])
def test_edge_cases_match_reference_with_and_without_slicing(
    spark, inputs, out_dir, slice_rows
):
    rng = Random(1)
    stocks = [900, 50, -5, -9, 10**7, 3, 0]
    thresholds = [300, "0.2", 0, -4, 10**7, 6 * 10**7, "0.2"]

    def make_usage() -> tuple:
        res_id = rng.choice([0] * 8 + [1] * 4 + [*range(8)])
        sizes = (
            [3 * 10**6, 4 * 10**6, 10**6]
            if res_id == 4
            else [0, -3, "0.01", 1, "7.5", 30, 900]
        )
        return res_id, START + timedelta(rng.randrange(150)), rng.choice(sizes)

    input_dir = inputs(
        stock_resources=rows(
            "res_id stock_level threshold", *zip(range(7), stocks, thresholds)
        ),
        usage_log=draws(
            "res_id date_used quantity_used", *(make_usage() for _ in range(3000))
        ),
    )
    small_batches = {"spark.sql.execution.arrow.maxRecordsPerBatch": 50}
    with settings(spark, {MIN_SLICE_ROWS_SETTING: slice_rows, **small_batches}):
        orders = assert_loop_matches_reference(spark, input_dir, out_dir)
    assert max(row[1] for row in orders) > 10 and Decimal("0.4") in {
        row[5] for row in orders
    }


@pytest.mark.usefixtures("tiny_slices")
def test_replay_skips_slices_without_state_transitions(
    spark, inputs, out_dir, monkeypatch
):
    def replay_spy(draws, following):
        slice_counts.append(len(following) + 1)
        return original_replay(draws, following)

    slice_counts = []
    original_replay = reorder_loop._replay
    monkeypatch.setattr(reorder_loop, "_replay", replay_spy)
    timestamps = (START + timedelta(minutes=5 * i) for i in range(3500))
    input_dir = inputs(
        stock_resources=rows("res_id stock_level threshold", (1, 1500, 600)),
        usage_log=draws("date_used", *zip(timestamps), quantity_used=1),
    )
    assert assert_loop_matches_reference(spark, input_dir, out_dir)[0][6] > 1000
    assert len(slice_counts) <= 5 and slice_counts[0] > 12
