"""Jobs that apply status events.

Each updates ``reorders`` and writes ``rejected_status_events``.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyard.operators import audit_trail, order_status
from tallyard.sources.outputs import TruncateOutput, InsertOutput
from tallyard.sources.scratch import stage
from tallyard.sources.store import Store


def update_reorder_status(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply status events to open orders and return each event's outcome.

    Approval and delivery fields are set only once. Each applied event is recorded in ``audit_log``.
    """
    source = Store(spark, data_dir)
    events, reorders = source.tables("status_events", "reorders")
    evaluated_events = stage(order_status.evaluate_events(events, reorders))
    source.publish(
        out_dir,
        reorders=order_status.apply_evaluated_events(reorders, evaluated_events),
        rejected_status_events=order_status.filter_rejected_events(evaluated_events),
        audit_log=InsertOutput(
            audit_trail.success_entries(order_status.to_order_updates(evaluated_events))
        ),
        status_events=TruncateOutput(),
    )
    return evaluated_events.select(
        "seq",
        "order_id",
        "new_status",
        "outcome",
        "error_code",
        "old_status",
        "approval_date",
        "approved_by",
        "actual_delivery",
    )


def set_reorder_status(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite order statuses, even for closed orders, and return the old and new statuses."""
    source = Store(spark, data_dir)
    events, reorders = source.tables("status_events", "reorders")
    evaluated_events = order_status.evaluate_overwrites(events)
    updated_orders = order_status.overwrite_statuses(reorders, evaluated_events)
    source.publish(
        out_dir,
        reorders=updated_orders,
        rejected_status_events=order_status.filter_rejected_events(evaluated_events),
        status_events=TruncateOutput(),
    )
    return updated_orders.select(
        "order_id", "res_id", "old_status", "status", "events_applied"
    )
