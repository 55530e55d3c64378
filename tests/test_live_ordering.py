"""Test streaming reorders against a sequential replay of all requests in event-time order."""

from datetime import timedelta
from decimal import Decimal
from random import Random

import pytest

from tallyard.primitives.slicing import MIN_SLICE_ROWS_SETTING
from tallyard.sources.store import Store
from tallyard.streaming.journal import Journal
from tallyard.streaming.stock import stream_reorder_loop
from tests.support import read_rows, values
from tests.test_reorder_loop import START, WEEK, simulate_reference_loop
from tests.test_streaming import StreamingInputFolder


def resources(*levels: tuple) -> list[dict]:
    columns = ("res_id", "stock_level", "threshold")
    return [dict(zip(columns, (res_id, *level))) for res_id, level in enumerate(levels)]


def make_usage_request(
    seq: int, day_offset: float, quantity: object, res_id: int = 0
) -> dict:
    amount = Decimal(str(quantity))
    return {
        "seq": seq,
        "ts": START + timedelta(day_offset),
        "res_id": res_id,
        "quantity_used": amount,
    }


def run_stream_and_verify(spark, input_dir: str, out_dir: str) -> list[tuple]:
    """Run the stream, assert that its output matches the reference loop, and return the orders."""
    orders_df = stream_reorder_loop(spark, input_dir, out_dir).drop("delivery_date")
    unique_requests = {
        req["seq"]: req for req in read_rows(input_dir, "usage_requests")
    }.values()
    usage = [
        req | {"log_id": req["seq"], "date_used": req["ts"]} for req in unique_requests
    ]
    expected_orders, expected_balances = [], []
    for resource in read_rows(input_dir, "stock_resources"):
        resource_orders, (res_id, *_, used, refused, _, inventory_position) = (
            simulate_reference_loop(resource, usage)
        )
        event_times = [
            req["ts"]
            for req in unique_requests
            if req["res_id"] == res_id and req["quantity_used"] > 0
        ]
        on_order = sum(
            order[5] for order in resource_orders if order[3] + WEEK > max(event_times)
        )
        expected_balances.append(
            (res_id, inventory_position - on_order, on_order, used, refused)
        )
        expected_orders += resource_orders
    stored_df = Store(spark, out_dir).read("stock_balances")
    balances_df = stored_df.select(
        "res_id", "stock_level", "on_order", "used", "refused"
    )
    assert sorted(map(tuple, orders_df.collect())) == expected_orders
    assert sorted(map(tuple, balances_df.collect())) == expected_balances
    return expected_orders


def test_late_request_updates_one_order_and_retracts_the_next(spark, tmp_path, out_dir):
    source = StreamingInputFolder(tmp_path / "live", stock_resources=resources((10, 5)))
    first_batch = [
        make_usage_request(1, 1, 3),
        make_usage_request(2, 2, 3),
        make_usage_request(3, 3, 9),
        make_usage_request(4, 9, 112),
    ]
    source.arrive("usage_requests", first_batch)
    assert run_stream_and_verify(spark, source.path, out_dir) == [
        (0, 1, 2, START + timedelta(2), 4, 111, 9),
        (0, 2, 4, START + timedelta(9), 3, 1455, 0),
    ]
    # The late request for 8 triggers an order of 37 * 8, so the request for 112 needs no reorder.
    source.arrive("usage_requests", [make_usage_request(5, 0, 8), first_batch[0]])
    assert run_stream_and_verify(spark, source.path, out_dir) == [
        (0, 1, 5, START, 2, 296, 15)
    ]


@pytest.mark.parametrize(("seed", "slice_rows"), [(1, 100_000), (2, 120)])
def test_output_matches_reference_after_every_batch(
    spark, tmp_path, at_once, seed, slice_rows
):
    def run_scenario(seed: int, slice_rows: int) -> list[tuple]:
        session = spark.newSession()
        rng = Random(seed)
        batches = [[], [], [], []]
        session.conf.set(MIN_SLICE_ROWS_SETTING, slice_rows)
        for seq in range(1200):
            res_id = rng.choice([0] * 12 + [*range(25)])
            event_day = rng.randrange(120)
            quantity = rng.choice([0, -3, "0.01", 1, "7.5", 30, 900])
            arrival_day = event_day + rng.choice([0] * 8 + [3, 40 * (res_id % 2)])
            batches[min(arrival_day // 30, 3)].append(
                make_usage_request(seq, event_day, quantity, res_id)
            )
        edge_case_levels = [
            (900, 1000),
            (50, "0.2"),
            (-5, 0),
            (-9, -4),
            (3, 6 * 10**7),
            (0, "0.2"),
        ]
        typical_levels = [(rng.randrange(3000), rng.randrange(900)) for _ in range(18)]
        source = StreamingInputFolder(
            tmp_path / f"live-{seed}",
            stock_resources=resources(*edge_case_levels, *typical_levels),
        )
        for batch in batches:
            source.arrive("usage_requests", batch)
            orders = run_stream_and_verify(
                session, source.path, str(tmp_path / f"out-{seed}")
            )
        return orders

    assert max(order[1] for order in at_once(run_scenario)) > 4


def test_journal_is_read_only_for_resources_with_late_data_or_possible_reorders(
    spark, tmp_path, out_dir, monkeypatch
):
    def spy_since(journal, starts):
        journal_reads.append(values(starts, "res_id"))
        return original_since(journal, starts)

    # Resource 0 is well stocked, 1 has an open order, 2 is about to fall below its threshold,
    # and 3 receives a late request.
    resource_rows = resources((100, 5), (6, 5), (8, 5), (100, 5))
    source = StreamingInputFolder(tmp_path / "live", stock_resources=resource_rows)
    journal_reads = []
    original_since = Journal.since
    source.arrive("usage_requests", [make_usage_request(i, 1, 2, i) for i in range(4)])
    stream_reorder_loop(spark, source.path, out_dir)
    monkeypatch.setattr(Journal, "since", spy_since)
    source.arrive(
        "usage_requests",
        [make_usage_request(4 + i, 2 * (i < 3), 2, i) for i in range(4)],
    )
    run_stream_and_verify(spark, source.path, out_dir)
    assert journal_reads == [[3], [2]]
