"""Apply status events to purchase orders.

An order's state depends on at most four milestone events: the first closing event, the last valid
event, the first approval and the first approval with a named approver. Milestones are min/max
aggregates, so they can be computed in parallel and are unaffected by duplicates or arrival order.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard import rules
from tallyard.functions.amounts import or_zero
from tallyard.functions.text import message
from tallyard.functions.verdicts import (
    OUTCOME_COLUMNS,
    Refusal,
    with_validation_outcome,
)
from tallyard.operators.feeds import EVENT_ORDER_COLUMNS, to_row_changes, deduplicate
from tallyard.primitives.keyed import apply_changes, last_per_key
from tallyard.primitives.measures import running_max, running_min
from tallyard.primitives.ordered import OrderedGroups
from tallyard.sources.schemas import FEED_SCHEMAS

APPLIED = "APPLIED"
EVENT_COLUMNS = tuple(FEED_SCHEMAS["status_events"].names)

Extreme = TypeVar("Extreme")


def is_applied() -> Column:
    """Return whether an evaluated event was applied to its order."""
    return F.col("outcome") == APPLIED


def _has_new_status(*statuses: str) -> Column:
    return F.col("new_status").isin(*statuses)


def _build_milestone_aggregates(
    min_fn: Callable[[Column], Extreme], max_fn: Callable[[Column], Extreme]
) -> dict[str, Extreme]:
    event = F.struct(*EVENT_ORDER_COLUMNS, "new_status", "updated_by")
    return {
        "closing": min_fn(F.when(_has_new_status(*rules.CLOSED_STATUSES), event)),
        "last_move": max_fn(F.when(_has_new_status(*rules.ORDER_STATUSES), event)),
        "approval": min_fn(F.when(_has_new_status(rules.APPROVED), event)),
        "signature": min_fn(
            F.when(
                _has_new_status(rules.APPROVED) & F.col("updated_by").isNotNull(), event
            )
        ),
    }


def _was_open() -> Column:
    return ~F.col("status").isin(*rules.CLOSED_STATUSES)


def _resolve_status(closing_col: str, last_transition_col: str) -> Column:
    new_status = F.when(
        _was_open(), F.coalesce(closing_col, last_transition_col)["new_status"]
    )
    return F.coalesce(new_status, "status")


def _resolve_order_state() -> dict[str, Column]:
    def get_effective_milestone(milestone: str) -> Column:
        is_not_after_closing = F.col("closing").isNull() | (
            F.col(milestone) <= F.col("closing")
        )
        return F.when(_was_open() & is_not_after_closing, F.col(milestone))

    delivery = F.when(
        F.col("closing.new_status") == rules.DELIVERED,
        get_effective_milestone("closing"),
    )
    return {
        "status": _resolve_status("closing", "last_move"),
        "approval_date": F.coalesce(
            "approval_date", get_effective_milestone("approval")["ts"]
        ),
        "approved_by": F.coalesce(
            "approved_by", get_effective_milestone("signature")["updated_by"]
        ),
        "actual_delivery": F.coalesce("actual_delivery", delivery["ts"]),
        "delivery": delivery,
    }


def aggregate_milestones(events: DataFrame) -> DataFrame:
    """Aggregate the milestone events for each order. Supports streaming."""
    aggregates = _build_milestone_aggregates(F.min, F.max)
    return events.groupBy("order_id").agg(
        *(value.alias(name) for name, value in aggregates.items())
    )


def apply_milestones(reorders: DataFrame, order_milestones: DataFrame) -> DataFrame:
    """Update orders from their milestones, adding the ``delivery`` event to newly delivered ones."""
    joined_df = reorders.join(order_milestones, "order_id", "left")
    return joined_df.withColumns(_resolve_order_state()).select(
        *reorders.columns, "delivery"
    )


def get_new_receipts(updated_orders: DataFrame) -> DataFrame:
    """Return the resource, quantity and delivery event of each newly delivered order."""
    delivered_df = updated_orders.where(F.col("delivery").isNotNull())
    return delivered_df.select("res_id", "quantity", "delivery.*")


def _reject_invalid_status() -> Refusal:
    error_message = f"Status must be one of {', '.join(rules.ORDER_STATUSES)}"
    return Refusal(
        ~_has_new_status(*rules.ORDER_STATUSES).eqNullSafe(True),
        "INVALID_STATUS",
        None,
        error_message,
    )


def get_event_rejection_rules() -> list[Refusal]:
    """Return the rejection rules for status events. Requires the order's ``old_status`` column."""
    old_status = F.col("old_status")
    unknown_order_message = message(
        "Reorder ID ", F.col("order_id"), " does not exist."
    )
    closed_order_message = message("Cannot update a ", old_status, " reorder.")
    return [
        Refusal(old_status.isNull(), "UNKNOWN_ORDER", -20006, unknown_order_message),
        Refusal(
            old_status.isin(*rules.CLOSED_STATUSES),
            "CLOSED_ORDER",
            -20005,
            closed_order_message,
        ),
        _reject_invalid_status(),
    ]


def evaluate_events(
    events: DataFrame, reorders: DataFrame, keys: Sequence[str] = ("order_id",)
) -> DataFrame:
    """Return each event with its outcome, its order's ``old_status`` and the resulting order state.

    Events for unknown or closed orders are rejected. Any other transition to a valid status is
    allowed, including a backward one.
    """
    prior_milestones = _build_milestone_aggregates(
        partial(running_min, own_row=False), partial(running_max, own_row=False)
    )
    histories = (
        OrderedGroups.of(events, keys, EVENT_ORDER_COLUMNS)
        .without_repeats()
        .measured(
            closed_before=prior_milestones["closing"],
            moved_before=prior_milestones["last_move"],
            **_build_milestone_aggregates(running_min, running_max),
        )
        .joined(reorders)
    )
    order_columns = [name for name in reorders.columns if name not in keys]
    states_df = histories.rows.withColumns(
        {
            "old_status": _resolve_status("closed_before", "moved_before"),
            **_resolve_order_state(),
        }
    ).select(*events.columns, "old_status", *order_columns)
    return with_validation_outcome(states_df, get_event_rejection_rules(), APPLIED)


def apply_evaluated_events(
    reorders: DataFrame, evaluated_events: DataFrame
) -> DataFrame:
    """Update each order to its state after the latest applied event."""
    applied_df = evaluated_events.where(is_applied()).select(
        *EVENT_ORDER_COLUMNS, *reorders.columns
    )
    return apply_changes(reorders, last_per_key(applied_df, ["order_id"]), ["order_id"])


def filter_rejected_events(evaluated_events: DataFrame) -> DataFrame:
    """Return the rejected events with their original columns and outcomes."""
    return evaluated_events.where(~is_applied()).select(
        *EVENT_COLUMNS, *OUTCOME_COLUMNS
    )


def to_order_updates(evaluated_events: DataFrame) -> DataFrame:
    """Convert applied events to CDC update records for the orders table."""
    old_fields = {"status": "old_status"}
    new_fields = {"status": "new_status"}
    applied_df = evaluated_events.where(is_applied())
    return to_row_changes(
        applied_df,
        rules.REORDERS,
        rules.UPDATE,
        old_fields,
        new_fields,
        user="updated_by",
    )


def evaluate_overwrites(events: DataFrame) -> DataFrame:
    """Deduplicate events and add their outcomes, checking only that the new status is valid."""
    return with_validation_outcome(
        deduplicate(events), [_reject_invalid_status()], APPLIED
    )


def overwrite_statuses(reorders: DataFrame, evaluated_events: DataFrame) -> DataFrame:
    """Set each order's status from its latest applied event.

    Approval fields, delivery dates and stock are left unchanged.
    """
    latest_status_df = (
        evaluated_events.where(is_applied())
        .groupBy("order_id")
        .agg(
            F.max_by("new_status", F.struct(*EVENT_ORDER_COLUMNS)).alias("new_status"),
            F.count("*").alias("events_applied"),
        )
    )
    return reorders.join(latest_status_df, "order_id", "left").withColumns(
        {
            "old_status": F.col("status"),
            "status": F.coalesce("new_status", "status"),
            "events_applied": or_zero("events_applied"),
        }
    )
