"""Minimum-cost order cycles for each supplier and its resources, and the initial orders.

This is the joint replenishment problem under a power-of-two policy (Roundy, 1985). Each supplier
receives orders at a regular interval with a fixed cost per order, and each of its resources is
included in every order, every second order, every fourth, and so on. Longer cycles reduce ordering
costs but increase inventory; more safety stock increases holding costs but reduces downtime.

For a fixed supplier cycle, the resources are independent, so the optimum over all cycles is exact:
find each resource's best cycle under every supplier cycle, sum the costs per supplier, and select
the supplier cycle with the lowest total.
"""

import math
from dataclasses import dataclass
from datetime import date, datetime
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard import rules
from tallyard.functions import orders
from tallyard.functions.amounts import or_zero
from tallyard.functions.text import build_struct
from tallyard.operators.stock_planning import with_daily_demand
from tallyard.primitives.keyed import join_lookup
from tallyard.sources.scratch import stage

DEFAULT_DEMAND_DAYS = 90
DAYS_PER_YEAR = 365


@dataclass(frozen=True)
class CostParameters:
    """Ordering, holding and stockout cost parameters, in the same currency as the unit prices."""

    per_order: float = 150.0
    per_line: float = 15.0
    yearly_holding_share: float = 0.25
    downtime_multiple: float = 4.0
    fallback_price: float = 1.0

    def __post_init__(self) -> None:
        if self.yearly_holding_share <= 0 or self.downtime_multiple <= 0:
            raise ValueError("holding and downtime must both cost something")

    def safety_factor(self, cycle_days: int) -> float:
        """Return the safety stock z-score at which marginal holding and downtime costs balance."""
        cycle_holding_rate = self.yearly_holding_share * cycle_days / DAYS_PER_YEAR
        return NormalDist().inv_cdf(
            1 - min(cycle_holding_rate / self.downtime_multiple, 0.5)
        )


def build_planning_inputs(
    resources: DataFrame,
    suppliers: DataFrame,
    reorders: DataFrame,
    usage: DataFrame,
    as_of: datetime,
    demand_days: int = DEFAULT_DEMAND_DAYS,
) -> DataFrame:
    """Return demand, inventory position and supplier constraints for each resource with a supplier.

    The constraints come from the order history: lead time is the supplier's mean lead time, and
    the maximum lot size is the largest quantity of the resource ever delivered.
    """
    is_delivered = orders.has_lead_time()
    order_stats = reorders.groupBy("res_id").agg(
        F.sum(F.when(orders.is_active(), F.col("quantity"))).alias("on_order"),
        F.max(F.when(is_delivered & (F.col("quantity") > 0), F.col("quantity"))).alias(
            "largest_lot"
        ),
        F.sum(F.when(is_delivered, orders.lead_days().cast("decimal(18,6)"))).alias(
            "lead_total"
        ),
        F.count_if(is_delivered).alias("deliveries"),
    )
    supplied_resources = resources.join(suppliers, "supplier_id", "left_semi")
    resource_stats = supplied_resources.join(order_stats, "res_id", "left")
    mean_lead_days = F.try_divide(F.sum("lead_total"), F.sum("deliveries")).cast(
        "double"
    )
    lead_times = resource_stats.groupBy("supplier_id").agg(
        F.coalesce(mean_lead_days, F.lit(rules.LEAD_DAYS)).alias("lead_days")
    )
    resource_demand = with_daily_demand(resource_stats, usage, as_of, demand_days)
    return join_lookup(resource_demand, lead_times, ["supplier_id"]).select(
        "res_id",
        "supplier_id",
        "unit_price",
        "threshold",
        "daily_mean",
        "daily_stddev",
        "lead_days",
        F.col("largest_lot").cast("double"),
        (F.col("stock_level") + or_zero("on_order")).alias("position"),
    )


def build_order_plan(
    inputs: DataFrame, as_of: datetime, costs: CostParameters
) -> DataFrame:
    """Return each resource's order cycle, lot size, safety stock, annual costs and initial orders.

    The first order raises the inventory position (stock plus open orders) to the cycle's
    order-up-to level. Any quantity above the maximum lot size is split into ``catch_up_orders``.
    ``opening_cost`` is the cost of those orders plus the downtime until the first order arrives.
    A resource without demand has no cycle, and gets one order only if it is below its threshold.
    """
    price = F.when(F.col("unit_price") > 0, F.col("unit_price")).otherwise(
        costs.fallback_price
    )
    optimized = _with_optimal_cycles(stage(inputs.withColumn("price", price)), costs)
    plan = F.col("plan")
    supplier_cycle = F.col("rhythm")
    daily_demand = F.col("daily_mean")

    # Place the first order in the last supplier cycle before stock reaches the reorder point.
    lead_time_demand = daily_demand * F.col("lead_days")
    surplus = F.col("position") - lead_time_demand - plan["safety_stock"]
    wait_days = or_zero(
        F.greatest(
            F.floor(F.try_divide(surplus, daily_demand * supplier_cycle)), F.lit(0)
        )
        * supplier_cycle
    )
    shortfall = daily_demand * (plan["cycle_days"] + wait_days) - surplus
    shortfall = F.coalesce(shortfall, F.col("threshold") - F.col("position"))
    required_qty = F.greatest(
        _ceil_with_tolerance(shortfall), (daily_demand > 0).cast("double")
    )
    first_order_qty = F.least(required_qty, "largest_lot")
    catch_up_orders = or_zero(
        F.ceil((required_qty - first_order_qty) / F.col("largest_lot"))
    )
    units_short = F.greatest(
        lead_time_demand - F.greatest("position", F.lit(0)), F.lit(0)
    )
    downtime_cost = units_short * F.col("price") * costs.downtime_multiple
    capped_wait_days = F.least(wait_days, F.lit((date.max - as_of.date()).days)).cast(
        "int"
    )
    allocated_order_cost = (
        costs.per_order * DAYS_PER_YEAR / supplier_cycle / F.col("resources")
    )
    return optimized.select(
        "res_id",
        "supplier_id",
        supplier_cycle.alias("supplier_cycle_days"),
        "plan.cycle_days",
        or_zero("plan.lot").alias("order_quantity"),
        or_zero("plan.safety_stock").alias("safety_stock"),
        F.when(first_order_qty > 0, wait_days).alias("days_to_first_order"),
        F.when(
            first_order_qty > 0, F.date_add(F.lit(as_of.date()), capped_wait_days)
        ).alias("next_order_date"),
        first_order_qty.alias("first_order_quantity"),
        (required_qty - first_order_qty).alias("catch_up_quantity"),
        catch_up_orders.alias("catch_up_orders"),
        (downtime_cost + catch_up_orders * (costs.per_order + costs.per_line)).alias(
            "opening_cost"
        ),
        or_zero("plan.holding_cost").alias("holding_cost"),
        or_zero(plan["line_cost"] + allocated_order_cost).alias("ordering_cost"),
        or_zero("plan.downtime_cost").alias("downtime_cost"),
    )


def expected_shortage(safety_factor: float) -> float:
    """Return the expected shortage in standard deviations (the standard normal loss function)."""
    normal = NormalDist()
    return normal.pdf(safety_factor) - safety_factor * (1 - normal.cdf(safety_factor))


def _with_optimal_cycles(inputs: DataFrame, costs: CostParameters) -> DataFrame:
    """Add the optimal supplier cycle (``rhythm``) and the ``plan`` for each resource with demand.

    Also add ``resources``, the number of the supplier's resources that have demand.
    """
    has_demand = F.col("daily_mean") > 0
    cycles = _get_candidate_cycles(inputs.where(has_demand), costs)
    cycle_options = F.when(
        has_demand, F.array(*(_evaluate_cycle(days, costs) for days in cycles))
    )
    options = stage(inputs.withColumn("options", cycle_options))

    def get_cheapest_option(min_index: Column | int) -> Column:
        return F.array_min(F.slice("options", min_index + 1, len(cycles)))

    total_costs = [
        F.sum(get_cheapest_option(index)["total"])
        + costs.per_order * DAYS_PER_YEAR / days
        for index, days in enumerate(cycles)
    ]
    candidates = F.array(
        *(
            build_struct(total=cost, step=F.lit(index))
            for index, cost in enumerate(total_costs)
        )
    )
    supplier_cycles = (
        options.where(has_demand)
        .groupBy("supplier_id")
        .agg(
            F.array_min(candidates)["step"].alias("step"),
            F.count("*").alias("resources"),
        )
    )
    return join_lookup(options, supplier_cycles, ["supplier_id"]).withColumns(
        {
            "plan": get_cheapest_option(F.col("step")),
            "rhythm": F.get(F.lit(cycles), F.col("step")),
        }
    )


def _get_candidate_cycles(
    active_resources: DataFrame, costs: CostParameters
) -> list[int]:
    """Return power-of-two cycle lengths from one day up to a bound on every resource's optimum.

    Beyond that bound, the holding cost of the cycle stock alone exceeds the total cost under the
    economic order quantity (EOQ) cycle with no safety stock and no shared orders.
    """
    fixed_cost = (costs.per_order + costs.per_line) * DAYS_PER_YEAR
    holding_per_day = (
        F.col("daily_mean") * F.col("price") * costs.yearly_holding_share / 2
    )
    eoq_cycle = F.greatest(F.sqrt(fixed_cost / holding_per_day), F.lit(1.0))
    units_short = (
        F.col("daily_stddev")
        * F.sqrt(eoq_cycle + F.col("lead_days"))
        * expected_shortage(0)
    )
    downtime_cost = (
        units_short * F.col("price") * costs.downtime_multiple * DAYS_PER_YEAR
    )
    max_cycle = active_resources.agg(
        F.max(eoq_cycle + (fixed_cost + downtime_cost) / eoq_cycle / holding_per_day)
    ).first()[0]
    return [
        2**exponent for exponent in range(math.ceil(max_cycle or 1).bit_length() + 1)
    ]


def _evaluate_cycle(cycle_days: int, costs: CostParameters) -> Column:
    """Return a struct of a resource's lot size, safety stock and annual costs for one cycle length.

    A cycle that exceeds the maximum lot size is infeasible and gets an infinite total. The daily
    cycle is the exception: it orders the maximum lot and counts the unmet demand as downtime.
    """
    price = F.col("price")
    safety_factor = costs.safety_factor(cycle_days)
    demand = F.col("daily_mean") * cycle_days
    orders_per_year = DAYS_PER_YEAR / cycle_days
    met_demand = F.least(demand, "largest_lot")
    demand_stddev = F.col("daily_stddev") * F.sqrt(cycle_days + F.col("lead_days"))
    holding_cost = (
        (met_demand / 2 + demand_stddev * safety_factor)
        * price
        * costs.yearly_holding_share
    )
    line_cost = F.lit(orders_per_year * costs.per_line)
    units_short = (
        demand_stddev * expected_shortage(safety_factor) + (demand - met_demand)
    ) * orders_per_year
    downtime_cost = units_short * price * costs.downtime_multiple
    is_infeasible = (demand > met_demand) & F.lit(cycle_days > 1)
    return build_struct(
        total=F.when(is_infeasible, math.inf).otherwise(
            holding_cost + line_cost + downtime_cost
        ),
        cycle_days=F.lit(cycle_days),
        lot=F.least(_ceil_with_tolerance(demand), "largest_lot"),
        safety_stock=demand_stddev * safety_factor,
        holding_cost=holding_cost,
        line_cost=line_cost,
        downtime_cost=downtime_cost,
    )


def _ceil_with_tolerance(quantity: Column) -> Column:
    """Round up, ignoring floating-point error in the last digits."""
    return F.ceil(F.round(quantity, 6)).cast("double")
