"""Apply the period's edits and status events to the stored orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard import rules
from tallyard.functions import orders
from tallyard.functions.verdicts import with_validation_outcome
from tallyard.operators import gate, merges, order_status
from tallyard.operators.order_status import APPLIED
from tallyard.operators.period.edits import filter_applied_edits
from tallyard.operators.period.timeline import (
    EDIT,
    EVENT,
    TIME_ORDER_COLUMNS,
    is_from_feed,
    version,
)
from tallyard.primitives.keyed import apply_changes, last_per_key, union_all
from tallyard.primitives.measures import last_non_null, previous_row, running_sum
from tallyard.primitives.ordered import OrderedGroups
from tallyard.sources.scratch import stage


def build_edited_versions(edits: DataFrame, reorders: DataFrame) -> DataFrame:
    """Return the order version produced by each applied edit. Deletes have a null status.

    ``life`` counts the order's earlier deletes. Only rows with ``life`` 0 inherit the stored
    row's dates and approver.
    """
    order_edits = filter_applied_edits(edits, rules.REORDERS).select(
        *TIME_ORDER_COLUMNS,
        "order_id",
        "res_id",
        "new_row.quantity",
        F.when(~merges.is_delete(), F.col("new_row.status")).alias("status"),
    )
    prior_deletes = running_sum(F.col("status").isNull().cast("int"), own_row=False)
    versions = (
        OrderedGroups.of(order_edits, ["order_id"], TIME_ORDER_COLUMNS)
        .measured(life=prior_deletes)
        .rows
    )
    stored_metadata = reorders.drop("res_id", "quantity", "status").withColumn(
        "life", F.lit(0)
    )
    enriched = versions.join(stored_metadata, ["order_id", "life"], "left")
    return enriched.withColumn("order_date", F.coalesce("order_date", "ts"))


def judge_events(
    events: DataFrame, edited_orders: DataFrame, reorders: DataFrame
) -> DataFrame:
    """Validate each status event against the order version in effect at the event time."""
    versions = union_all(
        reorders.select("*", F.lit(0).alias("life"), version()),
        edited_orders.select(*reorders.columns, "life", version("seq")),
    )
    edit_markers = edited_orders.select(*TIME_ORDER_COLUMNS, "order_id")
    matched = (
        OrderedGroups.of(
            stage(union_all(events, edit_markers)), ["order_id"], TIME_ORDER_COLUMNS
        )
        .measured(edit=last_non_null(F.when(is_from_feed(EDIT), F.col("seq"))))
        .rows.where(is_from_feed(EVENT))
    )

    # A delivery denied by the gate must not close its order, so mask its status during evaluation.
    denial_rule = gate.build_rejection_rule(rules.UPDATE).only_if(
        F.col("new_status") == rules.DELIVERED
    )
    masked = matched.withColumns(
        {
            "version": version("edit"),
            "asked_status": F.col("new_status"),
            "new_status": F.when(~denial_rule.applies, F.col("new_status")),
        }
    )
    evaluated = order_status.evaluate_events(
        stage(masked), versions, keys=["order_id", "version"]
    )
    restored = evaluated.withColumn("new_status", F.col("asked_status"))
    return with_validation_outcome(
        restored, [*order_status.get_event_rejection_rules(), denial_rule], APPLIED
    )


def openings(reorders: DataFrame, order_states: DataFrame) -> DataFrame:
    """Return the changes to each resource's active order count (``opened`` is 1 or -1).

    Stored orders have a null timestamp, so they sort first.
    """
    active_res_id = F.when(orders.is_active(), F.col("res_id")).alias("on_order_for")
    all_states = union_all(reorders.where(orders.is_active()), order_states)
    histories = OrderedGroups.of(
        all_states.select("order_id", *TIME_ORDER_COLUMNS, active_res_id),
        ["order_id"],
        TIME_ORDER_COLUMNS,
    ).measured(before=previous_row("on_order_for"))
    stacked_deltas = F.stack(
        F.lit(2), "before.on_order_for", F.lit(-1), "on_order_for", F.lit(1)
    )
    deltas = histories.rows.select(
        *TIME_ORDER_COLUMNS, stacked_deltas.alias("res_id", "opened")
    )
    # Use line -1 so that an order closes just before its delivered stock is posted.
    return deltas.where(F.col("res_id").isNotNull()).withColumn("line", F.lit(-1))


def build_order_snapshot(reorders: DataFrame, order_states: DataFrame) -> DataFrame:
    """Return the latest state of each order. Only a delete resets its dates and approver."""
    sort_key = F.struct(*TIME_ORDER_COLUMNS)
    date_columns = (
        "order_date",
        "expected_delivery",
        "approval_date",
        "actual_delivery",
    )
    approval_sort_key = F.when(F.col("approved_by").isNotNull(), sort_key)
    lifecycles = order_states.groupBy("order_id", "life").agg(
        *(
            F.max_by(name, sort_key).alias(name)
            for name in ("res_id", "quantity", "status")
        ),
        *(F.min(name).alias(name) for name in date_columns),
        F.min_by("approved_by", approval_sort_key).alias("approved_by"),
    )
    latest_changes = last_per_key(lifecycles, ["order_id"], ["life"])
    return apply_changes(
        reorders, latest_changes, ["order_id"], deleted=F.col("status").isNull()
    )
