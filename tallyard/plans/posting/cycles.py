"""Jobs that run several steps of the business process and publish them in a single commit."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.verdicts import OUTCOME_COLUMNS
from tallyard.operators import (
    audit_trail,
    deliveries,
    order_status,
    ordering,
    usage_posting,
)
from tallyard.operators.audit_trail import ENTRY_COLUMNS
from tallyard.operators.lookback import place
from tallyard.plans.records import build_audit_outputs
from tallyard.primitives.keyed import union_all
from tallyard.rules import DEFAULT_PERIOD_END, LOOKBACK_DAYS
from tallyard.sources.history import read_usage_for_lookback
from tallyard.sources.inserts import with_defaults
from tallyard.sources.outputs import AppendOutput, TruncateOutput
from tallyard.sources.scratch import releases_stages, stage
from tallyard.sources.store import Store


@releases_stages
def usage_to_reorder_cascade(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Post usage, reorder resources that drop below their threshold, and audit every step.

    Returns one row per resource. Updates ``stock_resources``, appends to ``usage_log``,
    ``reorders`` and ``audit_log``, and writes ``rejected_usage_requests``.
    """
    source = Store(spark, data_dir)
    requests, resources, reorders = source.tables(
        "usage_requests", "stock_resources", "reorders"
    )
    posted = stage(usage_posting.post_requests(requests, resources))
    accepted = usage_posting.get_accepted_requests(posted)
    stock_updates = usage_posting.build_stock_updates(accepted, user="operator_id")
    crossings = stock_updates.where(ordering.is_threshold_crossing()).withColumn(
        "place", place()
    )
    usage = usage_posting.union_usage_with_accepted(
        read_usage_for_lookback(source, requests), posted
    )
    attempts = ordering.evaluate_crossings(crossings, reorders, usage)

    # From here on, each usage row's outcome columns describe the order it triggered, if any.
    order_outcomes = stage(attempts.select("seq", "size", *OUTCOME_COLUMNS))
    order_attempted = F.col("outcome").isNotNull()
    order_created = ordering.is_created().eqNullSafe(True)
    usage_with_ids = source.reserve_ids(
        accepted.drop(*OUTCOME_COLUMNS).join(order_outcomes, "seq", "left"),
        usage_log=F.lit(1),
        reorders=order_created,
        audit_log=2 + order_created.cast("int") + order_attempted.cast("int"),
    )
    usage_inserts, resource_updates = usage_posting.draw_changes(
        with_defaults("usage_log", usage_with_ids)
    )
    new_orders = with_defaults(
        "reorders", ordering.with_order_columns(resource_updates.where(order_created))
    )
    audit_steps = [
        (audit_trail.success_entries(usage_inserts), 0),
        (audit_trail.success_entries(resource_updates), 1),
        (
            audit_trail.success_entries(
                ordering.to_order_inserts(new_orders, user="user_name")
            ),
            2,
        ),
        (
            ordering.build_auto_order_audit_entries(
                resource_updates.where(order_attempted)
            ),
            2 + order_created.cast("int"),
        ),
    ]
    audit_entries = (
        entries.select(
            (F.col("audit_id") + id_offset).alias("audit_id"), *ENTRY_COLUMNS
        )
        for entries, id_offset in audit_steps
    )
    opening_resources = resources.withColumn("opening_stock", F.col("stock_level"))
    closing_resources = usage_posting.deduct_stock(
        opening_resources, posted, stamp=True
    )
    source.publish(
        out_dir,
        usage_log=AppendOutput(usage_inserts),
        stock_resources=closing_resources,
        reorders=AppendOutput(new_orders),
        audit_log=AppendOutput(union_all(*audit_entries)),
        rejected_usage_requests=usage_posting.get_rejected_requests(posted),
        usage_requests=TruncateOutput(),
    )

    # Usage only decreases stock, so a resource crosses its threshold at most once.
    crossing_times = crossings.select("res_id", F.col("ts").alias("crossed_at"))
    order_quantity = F.col("quantity").alias("order_quantity")
    order_details = new_orders.select("res_id", order_quantity, "expected_delivery")
    closing_stock = F.col("stock_level").alias("closing_stock")
    return (
        closing_resources.select(
            "res_id", "opening_stock", "accepted", "rejected", closing_stock
        )
        .join(crossing_times, "res_id", "left")
        .join(order_details, "res_id", "left")
    )


@releases_stages
def replenishment_cycle(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    closing_time: datetime = DEFAULT_PERIOD_END,
    audit: bool = False,
) -> DataFrame:
    """Close a period: apply status events, post deliveries and usage, then reorder low stock.

    Returns one row per resource. Updates ``stock_resources`` and ``reorders``, appends to
    ``usage_log``, and writes ``rejected_status_events`` and ``rejected_usage_requests``. If
    ``audit`` is set, every change is recorded in ``audit_log``.
    """
    source = Store(spark, data_dir)
    events, reorders, requests, resources, suppliers = source.tables(
        "status_events", "reorders", "usage_requests", "stock_resources", "suppliers"
    )
    (usage,) = source.tables(
        "usage_log", since=closing_time - timedelta(days=LOOKBACK_DAYS)
    )
    evaluated_events = order_status.evaluate_events(events, reorders)
    updated_orders = stage(
        order_status.apply_milestones(
            reorders, order_status.aggregate_milestones(events)
        )
    )
    opening_resources = resources.withColumn("opening_stock", F.col("stock_level"))
    receipts = order_status.get_new_receipts(updated_orders)
    restocked_resources = deliveries.apply_receipts(opening_resources, receipts)
    posted = stage(usage_posting.post_requests(requests, restocked_resources))
    closing_resources = stage(
        usage_posting.deduct_stock(restocked_resources, posted, stamp=True)
    )

    all_usage = usage_posting.union_usage_with_accepted(usage, posted)
    attempts = ordering.reorder_low_stock(
        closing_resources, suppliers, updated_orders, all_usage, closing_time
    )
    new_orders = source.with_new_ids("reorders", ordering.raised_orders(attempts))
    new_usage = source.with_new_ids(
        "usage_log", usage_posting.get_accepted_requests(posted)
    )
    audit_outputs = {}
    if audit:
        audit_outputs = build_audit_outputs(
            order_status.to_order_updates(evaluated_events),
            usage_posting.build_stock_updates(
                deliveries.with_stock_levels(receipts, resources), "updated_by"
            ),
            *usage_posting.draw_changes(new_usage),
            *ordering.order_changes(new_orders),
        )
    source.publish(
        out_dir,
        stock_resources=closing_resources,
        reorders=updated_orders.select(*reorders.columns).union(
            new_orders.select(*reorders.columns)
        ),
        usage_log=AppendOutput(new_usage),
        **audit_outputs,
        rejected_status_events=order_status.filter_rejected_events(evaluated_events),
        rejected_usage_requests=usage_posting.get_rejected_requests(posted),
        status_events=TruncateOutput(),
        usage_requests=TruncateOutput(),
    )
    closing_stock = F.col("stock_level").alias("closing_stock")
    order_quantities = new_orders.select(
        "res_id", F.col("quantity").alias("order_quantity")
    )
    stock_summary = closing_resources.select(
        "res_id", "opening_stock", "delivered", "used", closing_stock
    )
    return stock_summary.join(order_quantities, "res_id", "left")
