"""Create purchase orders from requests, low-stock sweeps or threshold crossings.

Each source produces order attempts: rows with ``ts``, ``seq``, ``res_id``, ``size`` and an outcome.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard import rules
from tallyard.functions import orders, stock
from tallyard.functions.amounts import AMOUNT_TYPE, or_zero, shortest
from tallyard.functions.dates import days, timestamp_literal
from tallyard.functions.text import build_json_object, message
from tallyard.functions.verdicts import (
    OUTCOME_COLUMNS,
    Refusal,
    with_validation_outcome,
)
from tallyard.operators.audit_trail import build_audit_entries
from tallyard.operators.calendar_rule import filter_unrestricted_days
from tallyard.operators.feeds import to_row_changes, deduplicate
from tallyard.operators.lookback import with_usage_at_request_time
from tallyard.operators.metrics import with_recent_usage
from tallyard.operators.stock_reports import is_below_threshold, with_supplier
from tallyard.primitives.keyed import join_lookup
from tallyard.primitives.measures import running_max
from tallyard.sources.schemas import FEED_SCHEMAS
from tallyard.sources.scratch import stage

CREATED = "CREATED"
ACTIVE_ORDER = "ACTIVE_ORDER"

# Maps each rejection outcome of an unchecked request to the table constraint it violates.
CONSTRAINTS = {
    "UNKNOWN_RESOURCE": "reorders.res_id is in stock_resources",
    "INVALID_QUANTITY": f"0 < reorders.quantity <= {rules.MAX_ORDER_QUANTITY}",
}

_LEVEL_FIELDS = ("stock_level", "threshold")


def is_created() -> Column:
    """Return whether an attempt created an order."""
    return F.col("outcome") == CREATED


def _reject_unknown_resource() -> Refusal:
    error_message = message("Resource ID ", F.col("res_id"), " not found")
    return Refusal(
        F.col("threshold").isNull(), "UNKNOWN_RESOURCE", -20004, error_message
    )


def _reject_sufficient_stock() -> Refusal:
    stock_level = F.col("stock_level")
    threshold = F.col("threshold")
    error_message = message(
        "Stock level (",
        shortest(stock_level),
        ") is above threshold (",
        shortest(threshold),
        ")",
    )
    return Refusal(stock_level >= threshold, "NOT_LOW", -20002, error_message)


def _reject_active_order() -> Refusal:
    active_orders = F.col("active_orders")
    error_message = message(
        "There are already ", active_orders, " active reorders for this resource"
    )
    return Refusal(active_orders > 0, ACTIVE_ORDER, -20003, error_message)


def reject_invalid_size() -> Refusal:
    """Return a rule that rejects a ``size`` outside the valid order quantity range."""
    error_message = f"The order quantity must be from {rules.MIN_ORDER_QUANTITY} to {rules.MAX_ORDER_QUANTITY}"
    return Refusal(
        ~stock.is_valid_order_quantity(F.col("size")),
        "INVALID_QUANTITY",
        None,
        error_message,
    )


def _compute_order_size() -> Column:
    return stock.reorder_quantity(F.col("threshold"), stock.usage_rate())


def with_active_orders(df: DataFrame, reorders: DataFrame) -> DataFrame:
    """Add the ``active_orders`` count for each row's resource."""
    active_df = reorders.where(orders.is_active())
    counts_df = active_df.groupBy("res_id").agg(F.count("*").alias("active_orders"))
    return join_lookup(df, counts_df, ["res_id"]).withColumn(
        "active_orders", or_zero("active_orders")
    )


def evaluate_attempts(
    attempts: DataFrame,
    usage: DataFrame,
    open_ended: Column | bool = False,
    ties: Sequence[str] = ("seq",),
    size: Column | None = None,
) -> DataFrame:
    """Size and validate attempts that have ``stock_level``, ``threshold`` and ``active_orders``.

    The first eligible attempt for each resource creates an order, which blocks later attempts.
    ``size`` overrides the default quantity formula and may use the usage rate as of the attempt.
    """
    active_orders = F.col("active_orders")
    is_eligible = (
        is_below_threshold()
        & (active_orders == 0)
        & stock.is_valid_order_quantity(F.col("size"))
    )
    sized_attempts = (
        with_usage_at_request_time(stage(attempts), usage, open_ended, ties)
        .with_columns(size=_compute_order_size() if size is None else size)
        .measured(raised_before=running_max(is_eligible.cast("int"), own_row=False))
        .with_columns(active_orders=active_orders + or_zero("raised_before"))
    )
    rejection_rules = [
        _reject_unknown_resource(),
        _reject_sufficient_stock(),
        _reject_active_order(),
        reject_invalid_size(),
    ]
    return with_validation_outcome(
        sized_attempts.rows.select(*attempts.columns, "size"), rejection_rules, CREATED
    )


def judge_requests(
    requests: DataFrame, resources: DataFrame, reorders: DataFrame, usage: DataFrame
) -> DataFrame:
    """Evaluate reorder requests, accepting them only if stock is low and no order is active."""
    enriched_df = deduplicate(requests).join(
        resources.select("res_id", *_LEVEL_FIELDS), "res_id", "left"
    )
    return evaluate_attempts(
        with_active_orders(enriched_df, reorders), usage, open_ended=True
    )


def evaluate_requests_unchecked(
    requests: DataFrame, resources: DataFrame, usage: DataFrame
) -> DataFrame:
    """Evaluate reorder requests without checking stock levels or active orders."""
    attempts = deduplicate(requests).join(
        resources.select("res_id", "threshold"), "res_id", "left"
    )
    with_usage_df = with_usage_at_request_time(
        stage(attempts), usage, open_ended=True
    ).rows
    size = stock.suggested_quantity(F.col("threshold"), stock.usage_rate())
    rejection_rules = [_reject_unknown_resource(), reject_invalid_size()]
    return with_validation_outcome(
        with_usage_df.select(*attempts.columns, size.alias("size")),
        rejection_rules,
        CREATED,
    )


def filter_rejected_requests(attempts: DataFrame) -> DataFrame:
    """Return the rejected requests with their original columns and outcomes."""
    return attempts.where(~is_created()).select(
        *FEED_SCHEMAS["reorder_requests"].names, *OUTCOME_COLUMNS
    )


def reorder_low_stock(
    resources: DataFrame,
    suppliers: DataFrame,
    reorders: DataFrame,
    usage: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Generate one system order attempt per resource that is below threshold and has a supplier."""
    low_stock_df = with_supplier(
        resources.where(is_below_threshold()), suppliers, "inner"
    )
    attempts = with_recent_usage(
        with_active_orders(low_stock_df, reorders), usage, as_of
    ).select(
        "res_id",
        "name",
        "supplier_name",
        timestamp_literal(as_of).alias("ts"),
        F.col("res_id").alias("seq"),
        F.lit(rules.SWEEP_APPROVER).alias("approved_by"),
        "active_orders",
        _compute_order_size().alias("size"),
    )
    return with_validation_outcome(
        attempts, [_reject_active_order(), reject_invalid_size()], CREATED
    )


def is_threshold_crossing() -> Column:
    """Return whether a row change takes a resource from at or above its threshold to below it."""
    level_columns = [
        F.col(f"{image}_row.{field}")
        for image in ("old", "new")
        for field in _LEVEL_FIELDS
    ]
    is_update = (F.col("table_name") == rules.RESOURCES) & (F.col("op") == rules.UPDATE)
    return is_update & stock.crosses_below_threshold(*level_columns)


def filter_allowed_crossings(row_changes: DataFrame, holidays: DataFrame) -> DataFrame:
    """Return the deduplicated threshold crossings that the calendar rule allows.

    Each change is evaluated independently, using its own before and after images.
    """
    return deduplicate(
        filter_unrestricted_days(row_changes.where(is_threshold_crossing()), holidays)
    )


def evaluate_crossings(
    crossings: DataFrame, reorders: DataFrame, usage: DataFrame
) -> DataFrame:
    """Generate automatic order attempts from threshold crossings, sized from usage as of each one.

    Crossings for resources with an active order are skipped.
    """
    stock_levels_df = crossings.withColumns(
        {name: F.col(f"new_row.{name}") for name in _LEVEL_FIELDS}
    )
    candidates_df = with_active_orders(stock_levels_df, reorders).where(
        F.col("active_orders") == 0
    )
    return evaluate_attempts(candidates_df, usage).where(
        F.col("outcome") != ACTIVE_ORDER
    )


def with_order_columns(attempts: DataFrame) -> DataFrame:
    """Add the order columns to each attempt, leaving them null if no order was created."""
    order_columns = {
        "quantity": F.col("size").cast(AMOUNT_TYPE),
        "status": F.lit(rules.PENDING),
        "order_date": F.col("ts"),
        "expected_delivery": F.col("ts") + days(rules.LEAD_DAYS),
    }
    return attempts.withColumns(
        {name: F.when(is_created(), value) for name, value in order_columns.items()}
    )


def raised_orders(attempts: DataFrame) -> DataFrame:
    """Return the newly created orders, ready for ID assignment."""
    return with_order_columns(attempts.where(is_created())).drop("order_id")


def to_order_inserts(new_orders: DataFrame, user: str | None) -> DataFrame:
    """Convert new orders to CDC insert records for the orders table."""
    new_fields = {"quantity": "quantity", "status": "status"}
    return to_row_changes(
        new_orders, rules.REORDERS, rules.INSERT, new=new_fields, user=user
    )


def order_changes(new_orders: DataFrame) -> list[DataFrame]:
    """Return the CDC insert records for requested orders, each attributed to its approver."""
    return [to_order_inserts(new_orders, user="approved_by")]


def build_auto_order_audit_entries(attempts: DataFrame) -> DataFrame:
    """Build audit entries for automatic attempts, recording the order's inputs or the error."""
    created = is_created()
    old_values = build_json_object(
        old_stock=F.col("old_row.stock_level"), threshold=F.col("old_row.threshold")
    )
    new_values = build_json_object(
        new_stock=F.col("new_row.stock_level"), reorder_qty=F.col("size")
    )
    success_message = message("Automatic reorder triggered for ", F.col("new_row.name"))
    failure_message = message("Failed to create auto-reorder: ", F.col("error_message"))
    return build_audit_entries(
        attempts,
        operation_type=F.when(created, rules.AUTO_REORDER).otherwise(
            rules.AUTO_REORDER_ERROR
        ),
        status=F.when(created, rules.SUCCESS).otherwise(rules.ERROR),
        old_values=F.when(created, old_values),
        new_values=F.when(created, new_values),
        error_message=F.when(created, success_message).otherwise(failure_message),
    )
