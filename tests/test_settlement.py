"""Compare atomic settlement of receipts and returns with a sequential replay of the calls."""

from datetime import datetime, timedelta
from random import Random

import pytest

from tallyard.operators import settlement
from tallyard.plans.posting.receipts import settle_receipts_with_returns
from tallyard.primitives.slicing import MIN_SLICE_ROWS_SETTING
from tallyard.session import settings
from tallyard.sources.store import Store
from tests.support import read_rows, values
from tests.worked.tables import add_sequential_ids, rows

START = datetime(2026, 1, 1)


def make_calls(*batches: list[tuple]) -> list[dict]:
    """Build one delivery call per list of (res_id, quantity) pairs, in chronological order."""
    calls = (
        (START + timedelta(hours=n // 2), *map(list, zip(*b)))
        for n, b in enumerate(batches)
    )
    return add_sequential_ids("seq", rows("ts res_ids quantities", *calls))


def replay_sequentially(input_dir: str) -> tuple[list[tuple], dict[int, tuple]]:
    """Return each call's outcome and each resource's closing stock and last-updated time."""
    resources = read_rows(input_dir, "stock_resources")
    outcomes = []
    balances = {
        row["res_id"]: (row["stock_level"], row["last_updated"]) for row in resources
    }
    unique_calls = {
        (row["ts"], row["seq"]): row for row in read_rows(input_dir, "delivery_batches")
    }
    for (ts, seq), call in sorted(unique_calls.items()):
        ids = call["res_ids"]
        quantities = call["quantities"]
        uncommitted = {}
        booked = []
        if ids is None or quantities is None or len(quantities) < len(ids):
            outcomes.append((seq, "BAD_LISTS", None, 0, 0))
            continue
        for position, (res_id, quantity) in enumerate(zip(ids, quantities), start=1):
            if res_id not in balances:
                continue
            level = uncommitted.get(res_id, balances[res_id])[0] + (quantity or 0)
            if quantity is None or quantity < 0 > level:
                outcome = "NULL_QUANTITY" if quantity is None else "OVERDRAWN"
                outcomes.append((seq, outcome, position, 0, 0))
                break
            uncommitted[res_id] = level, call["delivery_date"] or ts
            booked.append(quantity)
        else:
            balances |= uncommitted
            outcomes.append((seq, "BOOKED", None, len(booked), sum(booked)))
    return sorted(outcomes), balances


def assert_settlement_matches_reference(
    spark, input_dir: str, out_dir: str
) -> list[str]:
    actual = sorted(settle_receipts_with_returns(spark, input_dir, out_dir).collect())
    (expected, balances), output_store = replay_sequentially(input_dir), Store(
        spark, out_dir
    )
    stock = output_store.read("stock_resources").collect()
    assert actual == expected
    assert {
        row.res_id: (row.stock_level, row.last_updated) for row in stock
    } == balances
    rejected = [row[:2] for row in actual if row.outcome != "BOOKED"]
    assert (
        values(output_store.read("rejected_delivery_calls"), "seq", "outcome")
        == rejected
    )
    return [row.outcome for row in actual]


@pytest.fixture
def replays(monkeypatch) -> list[int]:
    """Return a list that records the number of unresolved claims at each replay."""
    counts, original_replay = [], settlement._replayed

    def replay_spy(unresolved, count):
        counts.append(count)
        return original_replay(unresolved, count)

    monkeypatch.setattr(settlement, "_replayed", replay_spy)
    return counts


def test_rejected_delivery_causes_later_return_to_overdraw(
    spark, inputs, out_dir, tmp_path
):
    input_dir = inputs(
        stock_resources=rows("res_id stock_level", (1, 0), (2, 5), (3, -4)),
        delivery_batches=make_calls(
            [(1, 10), (2, -6)],
            [(2, 9), (1, -10)],
            [(3, 1), (9, None), (2, -5), (2, "99999999.99"), (2, 1)],
            [(3, 4), (3, -2), (3, 9)],
            [(1, None), (3, -1)],
        ),
    )
    outcomes = ["OVERDRAWN", "OVERDRAWN", "BOOKED", "OVERDRAWN", "NULL_QUANTITY"]
    assert assert_settlement_matches_reference(spark, input_dir, out_dir) == outcomes
    assert settle_receipts_with_returns(
        spark, out_dir, rerun_dir := str(tmp_path / "again")
    ).isEmpty()
    assert values(Store(spark, rerun_dir).read("stock_resources"), "stock_level")[
        :2
    ] == [-3, 0]


def test_edge_case_calls_match_reference(spark, odd_dir, out_dir):
    assert len(set(assert_settlement_matches_reference(spark, odd_dir, out_dir))) == 4


def test_sufficient_stock_skips_replay(spark, inputs, out_dir, replays):
    batches = [[(1, -3), (2, -900 if n % 5 else 1)] for n in range(300)]
    stock = rows("res_id stock_level", (1, 1000), (2, 0))
    assert_settlement_matches_reference(
        spark,
        inputs(stock_resources=stock, delivery_batches=make_calls(*batches)),
        out_dir,
    )
    assert not replays


def test_hot_key_with_near_zero_stock_is_replayed_in_bounded_chunks(
    spark, inputs, out_dir, replays, monkeypatch
):
    def make_lines() -> list[tuple]:
        ids = rng.choice([[0, rng.randrange(1, 9)], [0, 0], [10, 11], [12]])
        return [(res_id, rng.randint(-9, 6)) for res_id in ids]

    rng = Random(1)
    monkeypatch.setattr(settlement, "REPLAYED_CLAIMS", 200)
    input_dir = inputs(
        stock_resources=rows("res_id", *zip(range(13)), stock_level=8),
        delivery_batches=make_calls(*(make_lines() for _ in range(600))),
    )
    with settings(spark, {MIN_SLICE_ROWS_SETTING: 60}):
        outcomes = assert_settlement_matches_reference(spark, input_dir, out_dir)
    assert 100 < outcomes.count("OVERDRAWN") < 500
    assert replays[0] > 600 and 1 < len(replays) < 4
