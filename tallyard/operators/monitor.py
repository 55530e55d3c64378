"""Maintain live balances from usage requests and order events, processed in event-time order.

The journal records every call (a request or an event) with its outcome and balance deltas. The
deltas are additive, so a balance can be rolled back to any earlier time by subtracting them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard import rules
from tallyard.functions import orders, stock
from tallyard.functions.amounts import TOTAL
from tallyard.functions.dates import days
from tallyard.functions.verdicts import with_validation_outcome
from tallyard.operators import order_status, ordering, usage_posting
from tallyard.operators.lookback import place, with_usage_at_request_time
from tallyard.operators.order_status import APPLIED, EVENT_COLUMNS, is_applied
from tallyard.operators.usage_posting import (
    ACCEPTED,
    REQUIRED_REQUEST_COLUMNS,
    is_accepted,
)
from tallyard.primitives.keyed import (
    update_totals,
    first_per_key,
    last_per_key,
    union_all,
)
from tallyard.primitives.ledger import post_entries
from tallyard.primitives.measures import running_sum
from tallyard.primitives.ordered import OrderedGroups
from tallyard.sources.scratch import stage

EVENT_KEYS = ("seq", "feed")
JOURNAL_SCHEMA = """
    feed string, seq bigint, ts timestamp_ntz, res_id bigint, quantity_used decimal(10,2),
    order_id bigint, new_status string, updated_by string,
    outcome string, error_code int, error_message string,
    old_status string, received decimal(10,2), opened int
"""

# The feed name breaks timestamp ties: the names sort in the order the calls must be applied.
_EVENT_ORDER_COLUMNS = ("ts", "feed", "seq")


def _is_request() -> Column:
    return F.col("feed") == "usage_requests"


def is_successful() -> Column:
    """Return whether an evaluated call is an accepted request or an applied event."""
    return is_accepted() | is_applied()


def union_feeds(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Union both feeds, tagging each row with its source ``feed``. Supports streaming."""
    return union_all(
        requests.select(
            F.lit("usage_requests").alias("feed"), *REQUIRED_REQUEST_COLUMNS
        ),
        events.withColumn("feed", F.lit("status_events")),
    )


def with_resource_ids(calls: DataFrame, reorders: DataFrame) -> DataFrame:
    """Populate each order event's ``res_id`` from its order, leaving requests unchanged."""
    events = calls.where(~_is_request()).drop("res_id")
    enriched_df = events.join(reorders.select("order_id", "res_id"), "order_id", "left")
    return calls.where(_is_request()).unionByName(enriched_df)


def opening_balances(resources: DataFrame, reorders: DataFrame) -> DataFrame:
    """Build the initial balances, before any call is applied."""
    return ordering.with_active_orders(resources, reorders).select(
        "res_id",
        "threshold",
        F.col("stock_level").cast(TOTAL),
        F.lit(0).cast("bigint").alias("accepted"),
        F.lit(0).cast("bigint").alias("rejected"),
        F.lit(0).cast(TOTAL).alias("delivered"),
        "active_orders",
        F.lit(None).cast("timestamp_ntz").alias("order_date"),
        F.lit(None).cast(TOTAL).alias("order_quantity"),
    )


def rewind(balances: DataFrame, reverted_calls: DataFrame) -> DataFrame:
    """Roll each balance back to its ``since`` timestamp, given the calls from that time onward."""
    is_order_retained = F.col("order_date") < F.col("since")
    order_columns = {
        name: F.when(is_order_retained, F.col(name))
        for name in ("order_date", "order_quantity")
    }
    rolled_back_df = update_totals(
        balances, reverted_calls, ["res_id"], _get_balance_deltas(), sign=-1
    )
    return rolled_back_df.withColumns(order_columns)


def rewind_orders(
    reorders: DataFrame, current_statuses: DataFrame, reverted_calls: DataFrame
) -> DataFrame:
    """Roll orders back to their status before the reverted events.

    Orders with no reverted event fall back to their current status, then to the stored one.
    """
    first_reverted_df = first_per_key(
        reverted_calls.where(~_is_request()), ["order_id"]
    )
    return (
        reorders.join(
            first_reverted_df.select("order_id", "old_status"), "order_id", "left"
        )
        .join(
            current_statuses.select("order_id", F.col("status").alias("present")),
            "order_id",
            "left",
        )
        .withColumn("status", F.coalesce("old_status", "present", "status"))
        .select(*reorders.columns)
    )


def judge_calls(calls: DataFrame, opening: DataFrame, reorders: DataFrame) -> DataFrame:
    """Post calls against the opening balances and orders, and stage them with their outcomes."""
    entries_df = union_all(
        calls.where(_is_request()), _compute_order_transitions(calls, reorders)
    )
    accounts = (
        OrderedGroups.of(stage(entries_df), ["res_id"], _EVENT_ORDER_COLUMNS)
        .measured(orders_opened=running_sum("opened"))
        .joined(opening)
    )
    requested_quantity = F.when(F.col("quantity_used") > 0, F.col("quantity_used"))
    posted_df = post_entries(
        accounts,
        F.col("stock_level"),
        F.coalesce("received", -requested_quantity),
        requested_quantity,
    )
    rejection_rules = [
        *(
            rule.only_if(_is_request())
            for rule in usage_posting.usage_rejection_rules()
        ),
        *(
            rule.only_if(~_is_request())
            for rule in order_status.get_event_rejection_rules()
        ),
    ]
    success_outcome = F.when(_is_request(), ACCEPTED).otherwise(APPLIED)
    return stage(with_validation_outcome(posted_df, rejection_rules, success_outcome))


def find_order_triggers(evaluated_calls: DataFrame) -> DataFrame:
    """Find and stage the request that triggers a new order, at most one per resource.

    This is the first request that takes stock below the threshold while no order is active.
    """
    threshold = F.col("threshold")
    crossings_df = evaluated_calls.where(
        is_accepted()
        & stock.crosses_below_threshold(
            F.col("stock_before"), threshold, F.col("stock_after"), threshold
        )
        & (F.col("active_orders") + F.col("orders_opened") == 0)
        & F.col("order_date").isNull()
    ).select("res_id", "ts", "seq", threshold, place().alias("place"))
    return stage(first_per_key(crossings_df, ["res_id"]))


def closing_balances(
    opening: DataFrame,
    evaluated_calls: DataFrame,
    triggers: DataFrame,
    usage: DataFrame,
) -> DataFrame:
    """Compute the balances after the calls, sizing each new order from usage as of its trigger."""
    order_size = stock.reorder_quantity(F.col("threshold"), stock.usage_rate())
    new_orders_df = with_usage_at_request_time(triggers, usage).rows.select(
        "res_id", "ts", order_size.alias("size")
    )
    closing_df = update_totals(
        opening, evaluated_calls, ["res_id"], _get_balance_deltas()
    ).join(new_orders_df, "res_id", "left")
    order_columns = {
        "order_date": F.coalesce("order_date", "ts"),
        "order_quantity": F.coalesce("order_quantity", "size"),
    }
    return closing_df.withColumns(order_columns).select(*opening.columns)


def order_statuses(evaluated_calls: DataFrame) -> DataFrame:
    """Return each order's status after its latest evaluated event."""
    matched_df = evaluated_calls.where(F.col("old_status").isNotNull()).select(
        "order_id", "ts", "seq", "status"
    )
    return last_per_key(matched_df, ["order_id"]).select("order_id", "status")


def raised_orders(balances: DataFrame) -> DataFrame:
    """Return one order row per balance, with a null date if no order was created.

    Orders have no ID because a late-arriving call can still revert them.
    """
    return balances.select(
        "res_id",
        "order_date",
        F.col("order_quantity").alias("quantity"),
        F.lit(rules.PENDING).alias("status"),
        (F.col("order_date") + days(rules.LEAD_DAYS)).alias("expected_delivery"),
    )


def _compute_order_transitions(calls: DataFrame, reorders: DataFrame) -> DataFrame:
    """Return order events with the quantity ``received`` and the change in active order count."""
    events = calls.where(~_is_request()).select("feed", *EVENT_COLUMNS)
    is_delivery = is_applied() & (F.col("new_status") == rules.DELIVERED)
    active_orders_delta = orders.is_active().cast("int") - orders.is_active(
        "old_status"
    ).cast("int")
    return order_status.evaluate_events(events, reorders).select(
        *events.columns,
        "res_id",
        "old_status",
        "status",
        F.when(is_delivery, F.col("quantity")).alias("received"),
        active_orders_delta.alias("opened"),
    )


def _get_balance_deltas() -> dict[str, Column]:
    """Return the delta that an evaluated call adds to each balance column."""
    return {
        "stock_level": F.coalesce(
            "received", -F.when(is_accepted(), F.col("quantity_used"))
        ),
        "accepted": is_accepted().cast("int"),
        "rejected": (_is_request() & ~is_accepted()).cast("int"),
        "delivered": F.col("received"),
        "active_orders": F.col("opened"),
    }
