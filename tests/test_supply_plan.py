"""Test the weekly order plan against a reference simulation, a baseline and exhaustive search."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from fractions import Fraction
from itertools import product
from random import Random

import numpy as np
import pytest

from tallyard.models import lot_sizing, supply_plan
from tallyard.models.lot_sizing import (
    Requirements,
    CostRates,
    optimize_orders,
    improve_orders_pairwise,
)
from tallyard.plans.forecasting.supply import procurement_cost_optimization
from tallyard.session import settings
from tallyard.sources.store import Store
from tests.odd_tables import TERMS_COLUMNS
from tests.support import read_rows, get_sample_data_dir, values
from tests.worked.tables import draws, orders, rows

TERMS_FIELDS = " ".join(TERMS_COLUMNS)


def to_non_negative_fraction(value) -> Fraction:
    return max(Fraction(value), 0)


def ceil_to_hundredths(value: Fraction) -> Fraction:
    return Fraction(math.ceil(value * 100), 100)


class ReferencePlanner:
    """Reference implementation of the planning rules, per resource and in exact fractions."""

    def __init__(self, folder: str, weeks: int) -> None:
        self.terms = {
            row["supplier_id"]: row for row in read_rows(folder, "supplier_terms")
        }
        self.resources = {
            row["res_id"]: row | self.terms[row["supplier_id"]]
            for row in read_rows(folder, "stock_resources")
            if row["supplier_id"] in self.terms and (row["unit_price"] or 0) > 0
        }
        self.weeks = range(1, weeks + 1)
        self.used = Counter()
        self.due = Counter()
        for row in read_rows(folder, "usage_log"):
            if date(2025, 12, 1) <= row["date_used"].date() <= date(2025, 12, 30):
                self.used[row["res_id"]] += to_non_negative_fraction(
                    row["quantity_used"]
                )
        for row in read_rows(folder, "reorders"):
            days = (
                (row["expected_delivery"] or datetime.min).date() - date(2025, 12, 31)
            ).days
            if row["status"] in ("Pending", "Approved", "Ordered"):
                self.due[
                    row["res_id"], max(days, 0) // 7 + 1
                ] += to_non_negative_fraction(row["quantity"])

    def simulated(
        self, res_id: int, orders_by_week: dict[int, Fraction]
    ) -> list[tuple]:
        resource, weekly_rows = self.resources[res_id], []
        stock = to_non_negative_fraction(resource["stock_level"])
        demand = ceil_to_hundredths(self.used[res_id] * 7 / 30)
        for week in self.weeks:
            arrivals = self.due[res_id, week] + orders_by_week.get(
                week - max(resource["lead_weeks"], 0), 0
            )
            balance = stock + arrivals - demand
            quantity = orders_by_week.get(week, 0)
            stock = max(balance, 0)
            shortage = max(-balance, 0)
            cost = to_non_negative_fraction(resource["unit_price"]) * (
                Fraction(stock) / 200 + 2 * shortage
            )
            cost += to_non_negative_fraction(resource["order_cost"]) * (quantity > 0)
            weekly_rows.append(
                (res_id, week, demand, quantity, arrivals, shortage, stock, cost)
            )
        return weekly_rows

    def plain_costs(self) -> Counter:
        costs, used_capacity = Counter(), Counter()
        for res_id, resource in sorted(self.resources.items()):
            orders_by_week = {}
            price = to_non_negative_fraction(resource["unit_price"])
            supplier_id = resource["supplier_id"]
            weekly_rows = self.simulated(res_id, orders_by_week)
            lot_size = max(
                4 * weekly_rows[0][2],
                ceil_to_hundredths(
                    to_non_negative_fraction(resource["min_order_value"]) / price
                ),
            )
            for week, arrival_week in zip(
                self.weeks, self.weeks[max(resource["lead_weeks"], 0) :]
            ):
                has_capacity = used_capacity[
                    supplier_id, week
                ] + lot_size * price <= self.capacity(supplier_id)
                if weekly_rows[arrival_week - 1][5] and has_capacity:
                    orders_by_week[week], used_capacity[supplier_id, week] = (
                        lot_size,
                        used_capacity[supplier_id, week] + lot_size * price,
                    )
                    weekly_rows = self.simulated(res_id, orders_by_week)
            costs[supplier_id] += float(sum(row[-1] for row in weekly_rows))
        return costs

    def capacity(self, supplier_id: int) -> Fraction | float:
        limit = self.terms[supplier_id]["weekly_capacity"]
        return math.inf if limit is None else to_non_negative_fraction(limit)


def verify_plan_and_get_savings(
    spark, folder: str, out_dir: str, weeks: int = 13
) -> float:
    """Verify a plan's rows, constraints and costs; return the fraction saved over the baseline."""
    plan = sorted(
        procurement_cost_optimization(spark, folder, out_dir, weeks=weeks).collect()
    )
    planner = ReferencePlanner(folder, weeks)
    orders_by_resource = defaultdict(dict)
    used_capacity = Counter()
    costs = Counter()
    for row in plan:
        resource = planner.resources[row.res_id]
        orders_by_resource[row.res_id][row.week] = quantity = Fraction(
            row.order_quantity
        )
        value = quantity * Fraction(resource["unit_price"])
        used_capacity[resource["supplier_id"], row.week] += value
        costs[resource["supplier_id"]] += row.cost
        assert quantity == 0 or value >= to_non_negative_fraction(
            resource["min_order_value"]
        )
    assert all(
        value <= planner.capacity(supplier_id)
        for (supplier_id, _), value in used_capacity.items()
    )
    expected = [
        row
        for res_id in sorted(planner.resources)
        for row in planner.simulated(res_id, orders_by_resource[res_id])
    ]
    assert [row[:-1] for row in plan] == [row[:-1] for row in expected]
    assert np.allclose(
        [row.cost for row in plan], [float(row[-1]) for row in expected], 1e-12
    )

    baseline_costs = planner.plain_costs()
    reported_df = Store(spark, out_dir).read("procurement_costs")
    for policy, expected_costs in (("plan", costs), ("plain", baseline_costs)):
        policy_df = reported_df.where(reported_df.policy == policy)
        assert dict(values(policy_df, "supplier_id", "cost")) == pytest.approx(
            dict(expected_costs), rel=1e-12
        )
    assert all(
        cost <= baseline_costs[supplier_id] * (1 + 1e-12)
        for supplier_id, cost in costs.items()
    )
    return 1 - costs.total() / baseline_costs.total()


@pytest.fixture
def scarce(inputs) -> str:
    """Write inputs for 60 low-stock resources whose suppliers have barely enough capacity."""
    rng = Random(1)
    prices = rng.choices(["0.7", 3, 12], k=60)
    resources = [
        (res_id, rng.randrange(30), min(res_id % 8, 2), price)
        for res_id, price in enumerate(prices)
    ]
    usage = ((res_id, rng.randint(1, 150)) for res_id in range(60))
    return inputs(
        stock_resources=rows("res_id stock_level supplier_id unit_price", *resources),
        supplier_terms=rows(
            TERMS_FIELDS, (0, 15, 40, 900, 1), (1, 5, 0, 400, 0), (2, 10, 25, 5000, 1)
        ),
        usage_log=draws("res_id quantity_used", *usage, date_used="2025-12-30 23:59"),
    )


def test_plan_satisfies_constraints_with_edge_case_terms_and_negative_inputs(
    spark, odd_dir, out_dir
):
    assert verify_plan_and_get_savings(spark, odd_dir, out_dir) >= 0


def test_sample_plan_saves_at_least_one_percent_over_baseline(spark, out_dir):
    assert (
        verify_plan_and_get_savings(spark, get_sample_data_dir("sf0.01"), out_dir)
        >= 0.01
    )


def test_splitting_supplier_into_pools_respects_capacity_and_retains_most_savings(
    spark, scarce, out_dir, monkeypatch
):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        unsplit_savings = verify_plan_and_get_savings(spark, scarce, out_dir, weeks=5)
        monkeypatch.setattr(supply_plan, "POOL_SIZE", 20)
        split_savings = verify_plan_and_get_savings(spark, scarce, out_dir, weeks=5)
    assert unsplit_savings > 0.3 and split_savings > 0.7 * unsplit_savings


def compute_optimal_cost(
    requirements: Requirements, capacity: np.ndarray, rates: CostRates
) -> float:
    """Return the minimum cost for integer quantities, by dynamic programming over used capacity."""
    costs = np.full(capacity.astype(int) + 1, np.inf)
    costs[(0,) * len(capacity)] = 0
    for row, price in enumerate(requirements.price[:, 0].astype(int)):
        min_lot_size = int(requirements.smallest_lot[row, 0])
        lot_sizes = (
            [0, *range(min_lot_size, int(limit) // price + 1)] for limit in capacity
        )
        plans = np.array(list(product(*lot_sizes)))
        next_costs = np.full_like(costs, np.inf)
        for order_values, cost in zip(
            plans * price, requirements.take([row] * len(plans)).costs(plans, rates)
        ):
            target = next_costs[tuple(slice(value, None) for value in order_values)]
            np.minimum(
                target, costs[tuple(map(slice, target.shape))] + cost, out=target
            )
        costs = next_costs
    return costs.min()


def make_small_case(
    seed: int, count: int, weeks: int
) -> tuple[Requirements, np.ndarray]:
    rng = np.random.default_rng(seed)
    price = rng.integers(1, 3, (count, 1)).astype(float)
    net_demand = rng.integers(1, 4, (count, 1)) * (
        np.arange(weeks) >= rng.integers(0, 3, (count, 1))
    )
    order_cost = np.full((count, 1), rng.choice([0.5, 2, 5]))
    terms = price, order_cost, np.ceil(rng.integers(1, 5) / price)
    requirements = Requirements(
        np.zeros(count, int), net_demand.astype(float), net_demand >= 0, *terms
    )
    weekly_value = (net_demand * price)[:, -1].sum()
    return requirements, np.full(
        (1, weeks), np.ceil(weekly_value * rng.uniform(0.6, 1.3))
    )


def test_small_plans_are_close_to_exhaustive_search_optimum():
    rates = CostRates(holding=0.05)
    actual_costs = []
    optimal_costs = []
    for seed in range(40):
        requirements, capacity = make_small_case(seed, count=3, weeks=4)
        initial_plan = optimize_orders(
            requirements, capacity, 0 * requirements.lacking, rates
        )
        plan = improve_orders_pairwise(requirements, capacity, initial_plan, rates)
        assert (requirements.spare(plan, capacity) >= 0).all()
        assert ((plan == 0) | (plan >= requirements.smallest_lot)).all()
        actual_costs.append(requirements.costs(plan, rates).sum())
        optimal_costs.append(compute_optimal_cost(requirements, capacity[0], rates))
    gaps = np.divide(actual_costs, optimal_costs) - 1
    assert (
        gaps.min() > -1e-9
        and sum(actual_costs) / sum(optimal_costs) < 1.01
        and np.median(gaps) < 0.01
    )


def test_capacity_shadow_prices_reduce_total_cost(monkeypatch):
    def compute_total_cost() -> float:
        cases = (make_small_case(seed, count=12, weeks=13) for seed in range(5))
        plans = (
            (
                requirements,
                optimize_orders(
                    requirements, capacity, 0 * requirements.lacking, rates
                ),
            )
            for requirements, capacity in cases
        )
        return sum(
            requirements.costs(plan, rates).sum() for requirements, plan in plans
        )

    rates = CostRates()
    cost_with_shadow_prices = compute_total_cost()
    monkeypatch.setattr(lot_sizing, "PRICE_STEPS", 1)
    assert cost_with_shadow_prices < 0.95 * compute_total_cost()


def test_pairwise_improvement_never_increases_pool_cost_and_respects_constraints():
    cases = [
        make_small_case(seed, count, 8) for seed, count in enumerate((1, 2, 7, 24))
    ]
    rates = CostRates()
    pools = (
        case._replace(pool=case.pool + pool_id)
        for pool_id, (case, _) in enumerate(cases)
    )
    requirements = Requirements(*map(np.concatenate, zip(*pools)))
    capacity = np.vstack([limits for _, limits in cases])
    initial_plan = optimize_orders(
        requirements, capacity, 0 * requirements.lacking, rates
    )
    improved_plan = improve_orders_pairwise(requirements, capacity, initial_plan, rates)
    assert (requirements.spare(improved_plan, capacity) >= 0).all()
    assert ((improved_plan == 0) | (improved_plan >= requirements.smallest_lot)).all()
    after, before = (
        np.bincount(requirements.pool, requirements.costs(plan, rates))
        for plan in (improved_plan, initial_plan)
    )
    assert (after <= before + 1e-9).all() and after.sum() < before.sum()


def test_planned_orders_have_dates_and_unplanned_resources_have_reasons(
    spark, inputs, out_dir
):
    resources = [(1, 1, 2), (2, None, 2), (3, 2, 2), (4, 1, None), (5, 1, 0)]
    folder = inputs(
        stock_resources=rows(
            "res_id supplier_id unit_price", *resources, stock_level=21
        ),
        supplier_terms=rows(TERMS_FIELDS, (1, 5, 40, None, 2)),
        usage_log=draws(
            "quantity_used date_used", (30, "2026-01-02"), (99, "2026-02-01")
        ),
        reorders=orders(
            "quantity status expected_delivery", (7, "Ordered", "2026-02-09")
        ),
    )
    procurement_cost_optimization(
        spark, folder, out_dir, as_of=datetime(2026, 2, 1), weeks=6
    )
    planned_df, unplanned_df = Store(spark, out_dir).tables(
        "planned_orders", "unplanned_resources"
    )
    # Stock and the open order cover four weeks. The other two need 14, but the minimum order is 20.
    order_date = datetime(2026, 2, 15)
    assert values(planned_df) == [
        (1, 1, order_date, order_date + timedelta(weeks=2), 20, 40)
    ]
    reasons = {2: "NO_SUPPLIER", 3: "NO_TERMS", 4: "NO_PRICE", 5: "NO_PRICE"}
    assert dict(values(unplanned_df, "res_id", "reason")) == reasons
