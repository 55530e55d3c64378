"""Test the order plan against exhaustive search, a baseline policy and hand-computed cases."""

import math
from datetime import date, timedelta
from functools import reduce

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyard.models import procurement
from tallyard.models.procurement import CostParameters
from tallyard.plans.forecasting.supply import joint_replenishment_plan
from tallyard.rules import DEFAULT_AS_OF
from tallyard.sources.store import Store
from tests.support import get_sample_data_dir, values
from tests.worked.tables import draws, orders, rows

CYCLES = 2 ** np.arange(18)
SAFETY_FACTORS = np.arange(0, 5, 0.001)
EXPECTED_SHORTAGES = np.array(
    [procurement.expected_shortage(factor) for factor in SAFETY_FACTORS]
)


def compute_min_annual_costs(resource, costs: CostParameters) -> np.ndarray:
    """Return a resource's minimum annual cost for each cycle length, excluding per-order costs."""
    price = (
        float(resource.unit_price)
        if (resource.unit_price or 0) > 0
        else costs.fallback_price
    )
    demand = resource.daily_mean * CYCLES[:, None]
    lot_size = np.minimum(demand, resource.largest_lot or math.inf)
    demand_stddev = resource.daily_stddev * np.sqrt(
        CYCLES[:, None] + resource.lead_days
    )
    shortage = EXPECTED_SHORTAGES * demand_stddev + demand - lot_size
    cycle_cost = costs.per_line + shortage * price * costs.downtime_multiple
    holding_cost = (
        (lot_size / 2 + SAFETY_FACTORS * demand_stddev)
        * price
        * costs.yearly_holding_share
    )
    annual_costs = (holding_cost + cycle_cost * 365 / CYCLES[:, None]).min(axis=1)
    return np.where((lot_size < demand).ravel() & (CYCLES > 1), math.inf, annual_costs)


def load_planning_facts(spark, folder: str):
    input_dfs = Store(spark, folder).tables(
        "stock_resources", "suppliers", "reorders", "usage_log"
    )
    return procurement.build_planning_inputs(*input_dfs, DEFAULT_AS_OF)


@pytest.mark.parametrize("tables", ["odd", "sample"])
def test_plan_cost_matches_exhaustive_search_minimum(spark, odd_dir, tables):
    all_facts_df = load_planning_facts(
        spark, odd_dir if tables == "odd" else get_sample_data_dir("sf0.001")
    )
    row_number = F.expr("row_number() OVER (PARTITION BY supplier_id ORDER BY res_id)")
    facts_df = (
        all_facts_df.where("daily_mean > 0")
        .withColumn("place", row_number)
        .where("place <= 4")
    )
    costs = CostParameters(per_order=40)
    plan = procurement.build_order_plan(facts_df, DEFAULT_AS_OF, costs).collect()
    facts = facts_df.collect()
    assert len(plan) == len(facts) > 4

    for supplier_id in {fact.supplier_id for fact in facts}:
        resource_costs = [
            compute_min_annual_costs(fact, costs)
            for fact in facts
            if fact.supplier_id == supplier_id
        ]
        min_cycles = reduce(np.minimum.outer, [CYCLES] * len(resource_costs))
        min_cost = (
            reduce(np.add.outer, resource_costs) + costs.per_order * 365 / min_cycles
        ).min()
        lines = [row for row in plan if row.supplier_id == supplier_id]
        planned_cost = sum(
            row.holding_cost + row.ordering_cost + row.downtime_cost for row in lines
        )
        assert planned_cost == pytest.approx(min_cost)


def test_plan_satisfies_constraints_and_costs_less_than_independent_ordering(spark):
    folder = get_sample_data_dir("sf0.01")
    costs = CostParameters()
    resources_df, suppliers_df = Store(spark, folder).tables(
        "stock_resources", "suppliers"
    )
    plan_df = joint_replenishment_plan(spark, folder)
    lines = plan_df.join(load_planning_facts(spark, folder), "res_id").collect()
    assert len(lines) == resources_df.join(suppliers_df, "supplier_id").count()

    planned_cost = independent_cost = 0
    for row in lines:
        assert max(row.order_quantity, row.first_order_quantity) <= (
            row.largest_lot or math.inf
        )
        assert (row.next_order_date is not None) == (row.first_order_quantity > 0)
        if row.daily_mean:
            total_supply = (
                float(row.position) + row.first_order_quantity + row.catch_up_quantity
            )
            coverage_days = row.days_to_first_order + row.lead_days + row.cycle_days
            assert (
                total_supply + 1e-5 >= row.daily_mean * coverage_days + row.safety_stock
            )
            planned_cost += row.holding_cost + row.ordering_cost + row.downtime_cost
            independent_cost += (
                compute_min_annual_costs(row, costs) + costs.per_order * 365 / CYCLES
            ).min()
    assert planned_cost < independent_cost


def test_lot_sizes_order_dates_and_opening_deficits(spark, inputs):
    daily_usage = {1: 2, 2: 20, 3: 50, 4: 2}
    days = [DEFAULT_AS_OF - timedelta(days=days_ago) for days_ago in range(1, 91)]
    stock_rows = [
        (1, 80, 1),
        (2, 0, 2),
        (3, 500, 3),
        (4, 2020, 4),
        (5, 1, 5),
        (6, 5, 5),
    ]
    folder = inputs(
        suppliers=rows("supplier_id", *zip(range(1, 6))),
        stock_resources=rows(
            "res_id stock_level supplier_id", *stock_rows, threshold=5, unit_price=1
        ),
        reorders=orders(
            "res_id",
            *zip(daily_usage),
            quantity=30,
            status="Delivered",
            order_date="2025-06-01",
            actual_delivery="2025-06-11",
        ),
        usage_log=draws(
            "res_id quantity_used date_used",
            *((*item, day) for item in daily_usage.items() for day in days),
        ),
    )
    plan_df = joint_replenishment_plan(spark, folder)
    schedule_columns = (
        "cycle_days",
        "order_quantity",
        "next_order_date",
        "first_order_quantity",
    )
    assert values(plan_df, "res_id", *schedule_columns) == [
        # 40 days of stock minus 10 days of lead time defers the first order by three full cycles.
        (1, 8, 16, date(2026, 1, 24), 4),
        (2, 1, 20, date(2025, 12, 31), 30),
        (3, 1, 30, date(2025, 12, 31), 30),
        (4, 8, 16, date(2025, 12, 31) + timedelta(days=1000), 16),
        (5, None, 0, date(2025, 12, 31), 4),
        (6, None, 0, None, 0),
    ]
    # Resource 2 has an opening deficit of 220 units, 200 of which incur downtime costs.
    # Resource 3 has a shortfall of 20 units per day.
    deficit_columns = (
        "catch_up_quantity",
        "catch_up_orders",
        "opening_cost",
        "downtime_cost",
    )
    assert values(plan_df.where("res_id IN (2, 3)"), "res_id", *deficit_columns) == [
        (2, 190, 7, 200 * 4 + 7 * 165, 0),
        (3, 20, 1, 165, 20 * 365 * 4),
    ]
