"""Weekly order planning under supplier terms, with a fixed-lot baseline policy for comparison.

Spark computes each resource's net requirements, groups resources that share a capacity limit, and
passes them to :mod:`~tallyard.models.lot_sizing` to optimize their orders. A supplier with too many
resources for one task is split into pools. Each pool gets the capacity its baseline orders use plus
a share of the remainder, so at any scale the plan respects the limit and costs no more than the
baseline (the ``plain`` policy).

Until the weekly projection is built, quantities and prices are in hundredths and monetary values
are in ten-thousandths.
"""

from datetime import datetime, time, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyard.functions import orders
from tallyard.functions.amounts import (
    MONEY_TYPE,
    from_hundredths,
    or_zero,
    to_hundredths,
)
from tallyard.functions.dates import DAYS_PER_WEEK, in_time_range, timestamp_literal
from tallyard.models.lot_sizing import (
    Requirements,
    CostRates,
    optimize_orders,
    plan_fixed_lot_orders,
    improve_orders_pairwise,
)
from tallyard.primitives.batches import (
    Batches,
    group_start_mask,
    map_batches,
    rebatch_by_group,
)
from tallyard.primitives.keyed import join_lookup, union_all
from tallyard.primitives.ledger import post_entries
from tallyard.primitives.ordered import OrderedGroups
from tallyard.session import get_shuffle_partitions
from tallyard.sources.scratch import releases_stages, stage

DEFAULT_WEEKS = 13
DEMAND_DAYS = 30

# Lot size of the baseline policy, in weeks of demand.
BASELINE_LOT_WEEKS = 4

# Approximate maximum number of resources that share a capacity limit within one task.
POOL_SIZE = 2000

PLAN, PLAIN = "plan", "plain"

_POOL_KEYS = ("supplier_id", "pool")


def with_supplier_terms(resources: DataFrame, terms: DataFrame) -> DataFrame:
    """Join resources to their supplier terms, setting ``reason`` on any that cannot be planned."""
    reason = (
        F.when(F.col("supplier_id").isNull(), "NO_SUPPLIER")
        .when(F.col("has_terms").isNull(), "NO_TERMS")
        .when(or_zero("unit_price") <= 0, "NO_PRICE")
    )
    flagged_terms = terms.withColumn("has_terms", F.lit(True))
    return resources.join(flagged_terms, "supplier_id", "left").withColumn(
        "reason", reason
    )


def planning_facts(
    plannable_resources: DataFrame,
    reorders: DataFrame,
    usage: DataFrame,
    as_of: datetime,
    weeks: int,
) -> DataFrame:
    """Return each resource's weekly ``demand``, open orders ``due`` by week, and order constraints.

    Negative stock levels, usage, order quantities and supplier terms are clamped to 0. Overdue or
    undated orders are treated as due in the first week.
    """
    if weeks < 1:
        raise ValueError("a plan needs at least one week")

    def clamped_hundredths(name: str) -> Column:
        return to_hundredths(F.greatest(name, F.lit(0)))

    def ceil_div(dividend: Column, divisor: Column) -> Column:
        return F.call_function("div", dividend + divisor - 1, divisor)

    today = datetime.combine(as_of, time.min)
    recent_usage = usage.where(
        in_time_range(F.col("date_used"), today - timedelta(days=DEMAND_DAYS), today)
    )
    usage_totals = recent_usage.groupBy("res_id").agg(
        F.sum(clamped_hundredths("quantity_used")).alias("used")
    )
    days_until_due = F.greatest(
        F.datediff("expected_delivery", F.lit(as_of.date())), F.lit(0)
    )
    due_week = F.floor(days_until_due / DAYS_PER_WEEK)
    quantity = clamped_hundredths("quantity")
    due_by_week = F.array(
        *(
            F.sum(F.when(due_week == week, quantity).otherwise(0))
            for week in range(weeks)
        )
    )
    open_orders = (
        reorders.where(orders.is_active())
        .groupBy("res_id")
        .agg(due_by_week.alias("due"))
    )

    price = clamped_hundredths("unit_price")
    capacity = clamped_hundredths("weekly_capacity") * 100
    demand = ceil_div(or_zero("used") * DAYS_PER_WEEK, F.lit(DEMAND_DAYS))
    min_lot = F.greatest(
        ceil_div(clamped_hundredths("min_order_value") * 100, price), F.lit(1)
    )
    joined = plannable_resources.join(usage_totals, "res_id", "left").join(
        open_orders, "res_id", "left"
    )
    return joined.select(
        "res_id",
        "supplier_id",
        price.alias("price"),
        clamped_hundredths("stock_level").alias("opening"),
        demand.alias("demand"),
        F.coalesce("due", F.array_repeat(F.lit(0), weeks)).alias("due"),
        F.least(F.greatest("lead_weeks", F.lit(0)), F.lit(weeks)).alias("lead_weeks"),
        (clamped_hundredths("order_cost") * 100).alias("order_cost"),
        F.when(F.col("weekly_capacity").isNotNull(), capacity).alias("weekly_capacity"),
        min_lot.alias("smallest_lot"),
        F.greatest(demand * BASELINE_LOT_WEEKS, min_lot).alias("plain_lot"),
    )


@releases_stages
def choose_orders(facts: DataFrame, weeks: int, rates: CostRates) -> DataFrame:
    """Add the optimized (``plan``) and baseline (``plain``) weekly orders and stage the result."""

    def solve_partition(batches: Batches) -> Batches:
        return (
            _solve_pools(batch, weeks, rates)
            for batch in rebatch_by_group(batches, _POOL_KEYS)
        )

    pooled = _assign_capacity_pools(_with_net_requirements(facts, weeks), weeks)
    partitioned = pooled.repartition(
        get_shuffle_partitions(facts.sparkSession), *_POOL_KEYS
    )
    schema = StructType([*pooled.schema, *StructType.fromDDL(f"{PLAN} array<bigint>")])
    return stage(
        map_batches(
            partitioned.sortWithinPartitions(*_POOL_KEYS, "res_id"),
            solve_partition,
            schema,
        )
    )


def build_weekly_projection(
    order_plans: DataFrame, policy: str, rates: CostRates
) -> DataFrame:
    """Project stock and costs per resource and week under the ``plan`` or ``plain`` policy."""
    order_quantities = F.col(policy)
    week_index = F.col("index")
    arrivals = F.transform(
        "due",
        lambda due, week: due
        + or_zero(F.get(order_quantities, week - F.col("lead_weeks"))),
    )
    exploded = (
        order_plans.withColumn("arrivals", arrivals)
        .withColumn("levels", _project_stock_levels("arrivals"))
        .select("*", F.posexplode(order_quantities).alias("index", "ordered"))
    )
    closing_stock = F.get("levels", week_index + 1)
    shortage = _compute_shortage("arrivals", week_index)
    unit_value = F.col("price") / 10_000
    costs = {
        "holding_cost": closing_stock * unit_value * rates.holding,
        "ordering_cost": F.when(
            F.col("ordered") > 0, F.col("order_cost") / 10_000
        ).otherwise(0),
        "downtime_cost": shortage * unit_value * rates.shortage,
    }
    amounts = {
        "unit_price": F.col("price"),
        "demand": F.col("demand"),
        "order_quantity": F.col("ordered"),
        "arrivals": F.get("arrivals", week_index),
        "shortage": shortage,
        "closing_stock": closing_stock,
    }
    return exploded.select(
        "res_id",
        "supplier_id",
        "lead_weeks",
        F.lit(policy).alias("policy"),
        (week_index + 1).alias("week"),
        *(from_hundredths(amount).alias(name) for name, amount in amounts.items()),
        *(cost.alias(name) for name, cost in costs.items()),
        sum(costs.values()).alias("cost"),
    )


def planned_orders(projection: DataFrame, as_of: datetime) -> DataFrame:
    """Extract the orders from :func:`build_weekly_projection`, dated at the start of their week."""

    def week_start(week: Column) -> Column:
        return timestamp_literal(as_of) + F.make_dt_interval((week - 1) * DAYS_PER_WEEK)

    return projection.where(F.col("order_quantity") > 0).select(
        "res_id",
        "supplier_id",
        week_start(F.col("week")).alias("order_date"),
        week_start(F.col("week") + F.col("lead_weeks")).alias("expected_delivery"),
        F.col("order_quantity").alias("quantity"),
        (F.col("order_quantity") * F.col("unit_price"))
        .cast(MONEY_TYPE)
        .alias("order_value"),
    )


def aggregate_costs(costs: DataFrame, *keys: str) -> DataFrame:
    """Sum the holding, ordering, downtime and total costs by ``keys`` and policy."""
    cost_columns = ("holding_cost", "ordering_cost", "downtime_cost", "cost")
    return costs.groupBy(*keys, "policy").agg(
        *(F.sum(name).alias(name) for name in cost_columns)
    )


def _project_stock_levels(arrivals: str) -> Column:
    """Return the opening stock followed by each week's closing stock. Unmet demand is lost."""

    def append_closing_stock(levels: Column, received: Column) -> Column:
        balance = F.element_at(levels, -1) + received - F.col("demand")
        return F.array_append(levels, F.greatest(balance, F.lit(0)))

    return F.aggregate(arrivals, F.array("opening"), append_closing_stock)


def _compute_shortage(arrivals: str, week_index: Column) -> Column:
    fulfilled = (
        F.get("levels", week_index)
        + F.get(arrivals, week_index)
        - F.get("levels", week_index + 1)
    )
    return F.col("demand") - fulfilled


def _with_net_requirements(facts: DataFrame, weeks: int) -> DataFrame:
    arrival_weeks = F.sequence(F.col("lead_weeks"), F.col("lead_weeks") + weeks - 1)
    net_requirements = F.transform(
        arrival_weeks, lambda week: or_zero(_compute_shortage("due", week))
    )
    return (
        facts.withColumn("levels", _project_stock_levels("due"))
        .withColumn("lacking", net_requirements)
        .drop("levels")
    )


def _assign_capacity_pools(facts: DataFrame, weeks: int) -> DataFrame:
    """Add each resource's ``pool`` and that pool's weekly ``capacity``.

    A resource with no capacity limit forms its own pool. Resources of a supplier that is split
    across pools also get their baseline (``plain``) orders here.
    """
    capped_suppliers = facts.where(F.col("weekly_capacity").isNotNull()).groupBy(
        "supplier_id"
    )
    pool_counts = capped_suppliers.agg(F.ceil(F.count("*") / POOL_SIZE).alias("pools"))
    pool_id = F.coalesce(F.pmod(F.xxhash64("res_id"), "pools"), "res_id")
    pooled = stage(
        join_lookup(facts, pool_counts, ["supplier_id"]).withColumn("pool", pool_id)
    )
    is_split = or_zero("pools") > 1
    unsplit_df = pooled.where(~is_split).withColumns(
        {
            "capacity": F.array_repeat("weekly_capacity", weeks),
            PLAIN: F.lit(None).cast("array<bigint>"),
        }
    )
    if pooled.where(is_split).isEmpty():
        return unsplit_df
    return union_all(
        unsplit_df,
        _allocate_pool_capacity(
            _with_baseline_orders(pooled.where(is_split), weeks), weeks
        ),
    )


def _with_baseline_orders(split_df: DataFrame, weeks: int) -> DataFrame:
    """Compute baseline orders across tasks, using weekly supplier capacity as a ledger balance."""
    capacity = from_hundredths(F.col("weekly_capacity"))
    lot_value = F.try_multiply("plain_lot", "price")
    state_df = split_df.withColumns(
        {PLAIN: F.array().cast("array<bigint>"), "extra": F.lit(0)}
    )
    for week in range(weeks):
        net_requirement = F.get("lacking", week)
        should_order = (F.col("extra") < net_requirement) & (
            lot_value <= F.col("weekly_capacity")
        )
        requested_value = F.when(should_order, from_hundredths(lot_value))
        supplier_groups = OrderedGroups.of(state_df, ["supplier_id"], ["res_id"])
        order_quantity = F.when(
            F.col("stock_before") >= requested_value, F.col("plain_lot")
        ).otherwise(0)
        next_state_df = post_entries(
            supplier_groups, capacity, change=-requested_value, needs=requested_value
        ).select(
            *split_df.columns,
            F.array_append(PLAIN, order_quantity).alias(PLAIN),
            F.greatest(
                F.col("extra") + order_quantity - net_requirement, F.lit(0)
            ).alias("extra"),
        )
        state_df = stage(next_state_df)
    return state_df.drop("extra")


def _allocate_pool_capacity(split_df: DataFrame, weeks: int) -> DataFrame:
    """Allocate each pool the capacity its baseline orders use, plus a share of the remainder.

    The share is proportional to the value of the pool's net requirements.
    """
    required_value = F.aggregate("lacking", F.lit(0.0), lambda acc, x: acc + x) * F.col(
        "price"
    )
    pool_usage = F.array(
        *(F.sum(F.get(PLAIN, week) * F.col("price")) for week in range(weeks))
    )
    pool_totals = split_df.groupBy(*_POOL_KEYS).agg(
        F.sum(required_value).alias("need"), pool_usage.alias("taken")
    )
    supplier_usage = F.array(
        *(F.sum(F.get("taken", week)) for week in range(weeks))
    ).alias("all_taken")
    supplier_totals = pool_totals.groupBy("supplier_id").agg(
        F.sum("need").alias("all_need"), supplier_usage
    )

    def allocate(used_by_pool: Column, used_by_supplier: Column) -> Column:
        unused = F.col("weekly_capacity") - used_by_supplier
        return used_by_pool + or_zero(
            F.floor(unused * F.try_divide("need", "all_need"))
        )

    joined = join_lookup(
        split_df, join_lookup(pool_totals, supplier_totals, ["supplier_id"]), _POOL_KEYS
    )
    return joined.select(
        *split_df.columns, F.zip_with("taken", "all_taken", allocate).alias("capacity")
    )


def _solve_pools(batch: pa.RecordBatch, weeks: int, rates: CostRates) -> pa.RecordBatch:
    def to_weekly_matrix(list_array: pa.Array) -> np.ndarray:
        return (
            list_array.flatten()
            .to_numpy(zero_copy_only=False)
            .astype(float)
            .reshape(-1, weeks)
        )

    def get_column_vector(name: str) -> np.ndarray:
        return batch[name].to_numpy().astype(float)[:, None]

    def to_list_array(order_quantities: np.ndarray) -> pa.Array:
        offsets = np.arange(len(batch) + 1) * weeks
        return pa.ListArray.from_arrays(
            offsets, order_quantities.ravel().astype(np.int64)
        )

    is_pool_start = group_start_mask(batch, _POOL_KEYS)
    requirements = Requirements(
        np.cumsum(is_pool_start) - 1,
        to_weekly_matrix(batch["lacking"]),
        np.arange(weeks) + get_column_vector("lead_weeks") < weeks,
        *map(get_column_vector, ("price", "order_cost", "smallest_lot")),
    )
    capacity = np.nan_to_num(
        to_weekly_matrix(batch["capacity"])[is_pool_start], nan=np.inf
    )
    baseline = plan_fixed_lot_orders(
        requirements, capacity, get_column_vector("plain_lot")[:, 0]
    )
    baseline[np.flatnonzero(batch[PLAIN].is_valid())] = to_weekly_matrix(batch[PLAIN])
    result = batch.drop_columns(PLAIN).append_column(PLAIN, to_list_array(baseline))
    plan = improve_orders_pairwise(
        requirements,
        capacity,
        optimize_orders(requirements, capacity, baseline, rates),
        rates,
    )
    return result.append_column(PLAN, to_list_array(plan))
