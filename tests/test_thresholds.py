"""Test the threshold backtest against a sequential reference simulation of each trial."""

from datetime import timedelta
from decimal import Decimal
from random import Random

import pytest

from tallyard.operators import reorder_loop
from tallyard.plans.forecasting.supply import threshold_backtest
from tallyard.primitives.slicing import MIN_SLICE_ROWS_SETTING
from tallyard.session import settings
from tallyard.sources.store import Store
from tests.support import read_rows, values
from tests.test_reorder_loop import START, simulate_reference_loop
from tests.worked.tables import draws, rows

TERMS_FIELDS = "supplier_id min_order_value lead_weeks"
COUNT_COLUMNS = ("orders", "accepted_draws", "refused_draws")
AMOUNT_COLUMNS = ("accepted", "refused", "delivered", "closing_stock")


def test_longer_lead_time_requires_higher_threshold(spark, inputs):
    daily_usage = [
        (res_id, START + timedelta(day)) for res_id in range(1, 5) for day in range(50)
    ]
    folder = inputs(
        supplier_terms=rows(TERMS_FIELDS, (1, 0, 0), (3, 0, 3), (4, 0, 50)),
        stock_resources=rows(
            "res_id supplier_id threshold",
            (1, 1, 8),
            (2, 2, 8),
            (3, 3, 8),
            (4, 4, 1),
            (5, 1, 8),
        ),
        usage_log=draws("res_id date_used", *daily_usage, quantity_used=1),
    )
    assert values(threshold_backtest(spark, folder)) == [
        (1, 0, 8, 2, 1.0, Decimal("0.8"), 2, 1.0, True),
        (2, 7, 8, 2, 1.0, 8, 2, 1.0, True),
        # The order is placed with 7 in stock, and 20 usage events occur before it arrives.
        (3, 21, 8, 1, 37 / 50, 32, 1, 1.0, True),
        # No order ever arrives, so the largest opening stock gives the highest fill rate.
        (4, 350, 1, 1, 2 / 50, 8, 1, 16 / 50, False),
    ]


@pytest.mark.parametrize("slice_rows", [500, 100_000])
def test_each_trial_matches_reference_simulation(spark, inputs, out_dir, slice_rows):
    rng = Random(4)

    def make_usage_row() -> tuple:
        quantity = rng.choice([0, -3, "0.01", 1, "7.5", 30, 900])
        return (
            rng.choice([1, 1, 1, 2, 3, 4]),
            START + timedelta(rng.randrange(120)),
            quantity,
        )

    resources = [
        (1, 1, 300, 3),
        (2, 2, "0.21", "0.07"),
        (3, None, 10**7, 1),
        (4, 1, -2, 1),
    ]
    folder = inputs(
        supplier_terms=rows(TERMS_FIELDS, (1, 10_000, 2), (2, 1, -1)),
        stock_resources=rows("res_id supplier_id threshold unit_price", *resources),
        usage_log=draws(
            "res_id date_used quantity_used", *(make_usage_row() for _ in range(2500))
        ),
    )
    with settings(spark, {MIN_SLICE_ROWS_SETTING: slice_rows}):
        threshold_backtest(spark, folder, out_dir)
    usage = read_rows(folder, "usage_log")
    trials_df = Store(spark, out_dir).read("threshold_trials")
    terms = {1: (14, Decimal("3333.34")), 2: (0, Decimal("14.29")), 3: (7, 0)}
    assert values(trials_df, "res_id") == sorted([*terms] * 7)
    for trial in trials_df.collect():
        _, expected = simulate_reference_loop(
            trial.asDict(), usage, *terms[trial.res_id]
        )
        assert (
            tuple(
                trial[column] for column in ("res_id", *COUNT_COLUMNS, *AMOUNT_COLUMNS)
            )
            == expected
        )


def test_low_volume_resources_and_trial_orders_are_not_staged(
    spark, inputs, monkeypatch
):
    def stage_spy(df):
        df = original_stage(df)
        staged_rows.extend(row.asDict() for row in df.collect())
        return df

    staged_rows = []
    original_stage = reorder_loop.stage
    monkeypatch.setattr(reorder_loop, "stage", stage_spy)
    row_counts = {1: 600, 2: 20, 3: 20}
    usage = [
        (res_id, START + timedelta(day))
        for res_id in row_counts
        for day in range(row_counts[res_id])
    ]
    folder = inputs(
        supplier_terms=rows(TERMS_FIELDS, (1, 0, 1)),
        stock_resources=rows(
            "res_id supplier_id threshold", *((res_id, 1, 8) for res_id in row_counts)
        ),
        usage_log=draws("res_id date_used", *usage, quantity_used=1),
    )
    with settings(spark, {MIN_SLICE_ROWS_SETTING: 500}):
        order_counts = values(threshold_backtest(spark, folder), "res_id", "orders")
    assert order_counts == [(1, 16), (2, 1), (3, 1)]
    assert [row["res_id"] for row in staged_rows if "time" in row] == [1] * 600
    assert not any(row.get("raised") for row in staged_rows)
