"""Apply supplier terms to purchase orders and detect violations.

Each order must meet its supplier's minimum order value, and a week's orders must not exceed the
supplier's weekly capacity in total. Capacity is allocated in request order. An order that does not
fit is deferred to the next week, ahead of that week's own requests; a later, smaller order may
still fit in the current week.

Each week's capacity is modeled as a ledger account, so a supplier may have any number of orders.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard import rules
from tallyard.functions import stock
from tallyard.functions.amounts import (
    MONEY_TYPE,
    from_hundredths,
    or_zero,
    divide_truncated,
)
from tallyard.functions.dates import (
    DAYS_PER_WEEK,
    timestamp_literal,
    start_of_week,
    week_number,
)
from tallyard.functions.text import message
from tallyard.functions.verdicts import (
    OUTCOME_COLUMNS,
    Refusal,
    with_validation_outcome,
)
from tallyard.operators import ordering
from tallyard.operators.feeds import EVENT_ORDER_COLUMNS, deduplicate
from tallyard.primitives.keyed import join_lookup, union_all
from tallyard.primitives.ledger import post_entries
from tallyard.primitives.measures import running_sum
from tallyard.primitives.ordered import OrderedGroups
from tallyard.sources.scratch import stage

MAX_WAIT_WEEKS = 4

# Cap lead times to keep due dates within the supported date range.
MAX_LEAD_WEEKS = 520

_CAPACITY_KEYS = ("supplier_id", "week")


def resolve_resource_terms(resources: DataFrame, terms: DataFrame) -> DataFrame:
    """Return each resource with its ``lead_days``, ``smallest_lot`` and ``largest_lot``.

    Negative terms are clamped to 0. Resources without terms use the default lead time. Order value
    limits apply only to resources that have both terms and a positive price.
    """
    price = F.when(F.col("unit_price") > 0, F.col("unit_price"))
    min_order_value, capacity, lead_weeks = (
        F.when(F.col(name).isNotNull(), F.greatest(name, F.lit(0)))
        for name in ("min_order_value", "weekly_capacity", "lead_weeks")
    )
    min_lot = from_hundredths(divide_truncated(min_order_value * 100, price))
    min_lot += F.when(
        min_lot * price < min_order_value, rules.MIN_ORDER_QUANTITY
    ).otherwise(0)
    supplier_lead_days = F.least(lead_weeks, F.lit(MAX_LEAD_WEEKS)) * DAYS_PER_WEEK
    return resources.join(terms, "supplier_id", "left").select(
        "res_id",
        "supplier_id",
        "stock_level",
        "threshold",
        price.alias("unit_price"),
        min_order_value.alias("min_order_value"),
        capacity.alias("weekly_capacity"),
        F.when(lead_weeks.isNull(), rules.LEAD_DAYS)
        .otherwise(supplier_lead_days)
        .alias("lead_days"),
        F.greatest(min_lot, F.lit(rules.MIN_ORDER_QUANTITY)).alias("smallest_lot"),
        from_hundredths(divide_truncated(capacity * 100, price)).alias("largest_lot"),
    )


def evaluate_requests(
    requests: DataFrame,
    resource_terms: DataFrame,
    reorders: DataFrame,
    usage: DataFrame,
    week_start: date,
    max_wait_weeks: int = MAX_WAIT_WEEKS,
) -> DataFrame:
    """Evaluate reorder requests against :func:`resolve_resource_terms` and add the order columns.

    Each order is sized to cover the supplier's lead time, then clamped to the allowed lot range.
    If no capacity is available within ``max_wait_weeks``, the request is rejected along with all
    later requests for the same resource.
    """
    if max_wait_weeks < 0:
        raise ValueError("an order cannot wait for less than no time")
    has_no_valid_lot = F.col("largest_lot") < F.col("smallest_lot")
    target_quantity = stock.reorder_quantity(
        F.col("threshold"), stock.usage_rate(), F.col("lead_days")
    )
    clamped_quantity = F.least(
        F.greatest(target_quantity, F.col("smallest_lot")), F.col("largest_lot")
    )
    size = F.when(has_no_valid_lot | (target_quantity <= 0), 0).otherwise(
        clamped_quantity
    )
    enriched_df = ordering.with_active_orders(
        join_lookup(deduplicate(requests), resource_terms, ["res_id"]), reorders
    )
    attempts = ordering.evaluate_attempts(
        enriched_df, usage, open_ended=True, size=size
    )
    error_message = message(
        "Supplier ID ", F.col("supplier_id"), " has no capacity for its minimum order"
    )
    rejection_rule = Refusal(
        has_no_valid_lot & (F.col("outcome") == "INVALID_QUANTITY"),
        "NO_LOT",
        None,
        error_message,
    )
    existing_orders = _with_order_values(reorders, resource_terms, week_start)
    return _schedule_orders(
        stage(_override_results(attempts, rejection_rule)),
        existing_orders,
        week_start,
        max_wait_weeks,
    )


def evaluate_planned_orders(
    planned_orders: DataFrame,
    resource_terms: DataFrame,
    reorders: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Evaluate one planned ``order_quantity`` per resource for the week starting at ``as_of``.

    Existing orders for that week take priority. Planned orders that exceed the remaining capacity
    are rejected and left to the next plan.
    """
    attempts = planned_orders.select(
        "res_id",
        timestamp_literal(as_of).alias("ts"),
        F.col("res_id").alias("seq"),
        F.lit(rules.SWEEP_APPROVER).alias("approved_by"),
        F.col("order_quantity").alias("size"),
    ).join(resource_terms, "res_id")
    evaluated_df = stage(
        with_validation_outcome(
            attempts, [ordering.reject_invalid_size()], ordering.CREATED
        )
    )
    return _schedule_orders(
        evaluated_df,
        _with_order_values(reorders, resource_terms, as_of.date()),
        as_of.date(),
        max_wait_weeks=0,
    )


def find_term_violations(
    reorders: DataFrame, resource_terms: DataFrame, week_start: date
) -> DataFrame:
    """Return one row per order and violated term, excluding cancelled orders.

    ``week_value`` is the running total of the supplier's orders that week, including this one.
    """
    order_value = F.col("order_value")
    earliest_delivery = F.col("order_date") + F.make_dt_interval("lead_days")
    violation_conditions = {
        "BELOW_MINIMUM": order_value < F.col("min_order_value"),
        "OVER_CAPACITY": (order_value > 0)
        & (F.col("week_value") > F.col("weekly_capacity")),
        "DUE_TOO_EARLY": F.col("expected_delivery") < earliest_delivery,
    }
    violations = F.array_compact(
        F.array(
            *(
                F.when(condition, name)
                for name, condition in violation_conditions.items()
            )
        )
    )
    order_values_df = stage(_with_order_values(reorders, resource_terms, week_start))
    by_week = OrderedGroups.of(
        order_values_df, _CAPACITY_KEYS, ["order_date", "order_id"]
    )
    return by_week.measured(week_value=running_sum(order_value)).rows.select(
        "order_id",
        "res_id",
        "supplier_id",
        F.explode(violations).alias("breach"),
        order_value,
        F.col("week_value").cast(MONEY_TYPE),
    )


def _compute_order_value(quantity_col: str) -> Column:
    return (F.greatest(quantity_col, F.lit(0)) * F.col("unit_price")).cast(MONEY_TYPE)


def _with_order_values(
    reorders: DataFrame, resource_terms: DataFrame, week_start: date
) -> DataFrame:
    """Return non-cancelled orders subject to supplier terms, with ``week`` and ``order_value``."""
    non_cancelled_df = reorders.where(F.col("status") != rules.CANCELLED)
    terms_df = resource_terms.dropna(subset="min_order_value")
    return join_lookup(non_cancelled_df, terms_df, ["res_id"], "inner").withColumns(
        {
            "week": week_number("order_date", week_start),
            "order_value": _compute_order_value("quantity"),
        }
    )


def _override_results(attempts: DataFrame, rejection_rule: Refusal) -> DataFrame:
    """Apply an additional rejection rule that takes precedence over existing outcomes."""
    existing_rejection = Refusal(~ordering.is_created(), *map(F.col, OUTCOME_COLUMNS))
    return with_validation_outcome(
        attempts, [rejection_rule, existing_rejection], ordering.CREATED
    )


def _schedule_orders(
    attempts: DataFrame,
    existing_orders: DataFrame,
    week_start: date,
    max_wait_weeks: int,
) -> DataFrame:
    """Assign order and delivery dates to staged attempts, or reject them for lack of capacity."""
    queued_orders = attempts.where(
        ordering.is_created() & F.col("largest_lot").isNotNull()
    ).select(
        "res_id",
        "supplier_id",
        "weekly_capacity",
        *EVENT_ORDER_COLUMNS,
        week_number("ts", week_start).alias("week"),
        (week_number("ts", week_start) + max_wait_weeks).alias("last_week"),
        _compute_order_value("size").alias("order_value"),
    )
    scheduled_df = join_lookup(
        attempts,
        _find_earliest_available_weeks(queued_orders, existing_orders),
        ["res_id"],
    )
    error_message = message(
        "Supplier ID ", F.col("supplier_id"), " has no capacity left"
    )
    rejection_rule = Refusal(
        F.struct(*EVENT_ORDER_COLUMNS) >= F.col("given_up"),
        "NO_CAPACITY",
        None,
        error_message,
    )
    order_date = F.when(
        ordering.is_created(), F.greatest("ts", start_of_week("week", week_start))
    )
    date_columns = {
        "order_date": order_date,
        "expected_delivery": order_date + F.make_dt_interval("lead_days"),
    }
    evaluated_df = ordering.with_order_columns(
        _override_results(scheduled_df, rejection_rule)
    )
    return evaluated_df.withColumns(date_columns).drop("week", "given_up")


def _find_earliest_available_weeks(
    queued_orders: DataFrame, existing_orders: DataFrame
) -> DataFrame:
    """Find the earliest ``week`` with capacity for each resource's order.

    If there is none, ``given_up`` holds the sort key of the rejected request.

    Each iteration finalizes a supplier's weeks up to and including the first overbooked one, since
    only later weeks depend on the deferred orders. The iteration count therefore scales with the
    number of weeks, not the number of orders.
    """
    week, fits = F.col("week"), F.col("fits")
    first_week = queued_orders.agg(F.min(week)).first()[0]
    by_week = existing_orders.where(week >= first_week).groupBy(*_CAPACITY_KEYS)
    booked_df = stage(by_week.agg(F.sum("order_value").alias("booked")))
    # Scale by 100: the ledger works in hundredths, but order values have four decimal places.
    available_capacity = (F.col("weekly_capacity") - or_zero("booked")) * 100
    required_capacity = F.col("order_value") * 100
    is_week_final = F.col("first_full").isNull() | (week <= F.col("first_full"))
    is_resolved = is_week_final & (fits | (week == F.col("last_week")))
    result_columns = F.when(fits, week).alias("week"), F.when(
        ~fits, F.struct(*EVENT_ORDER_COLUMNS)
    ).alias("given_up")

    resolved_dfs, pending_df = [], queued_orders
    while True:
        accounts = OrderedGroups.of(
            pending_df, _CAPACITY_KEYS, EVENT_ORDER_COLUMNS
        ).joined(booked_df)
        posted_df = post_entries(
            accounts,
            available_capacity,
            change=-required_capacity,
            needs=required_capacity,
        )
        allocations_df = stage(
            posted_df.withColumn("fits", F.col("stock_before") >= required_capacity)
        )
        first_overbooked_df = (
            allocations_df.where(~fits)
            .groupBy("supplier_id")
            .agg(F.min(week).alias("first_full"))
        )
        joined_df = join_lookup(allocations_df, first_overbooked_df, ["supplier_id"])
        resolved_dfs.append(
            joined_df.where(is_resolved).select("res_id", *result_columns)
        )
        retry_df = joined_df.where(~is_resolved).withColumn(
            "week", week + is_week_final.cast("int")
        )
        pending_df = retry_df.select(*queued_orders.columns)
        if pending_df.isEmpty():
            return union_all(*resolved_dfs)
