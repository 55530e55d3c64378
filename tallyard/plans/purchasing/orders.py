"""Jobs that create purchase orders.

Jobs that write append the new orders to ``reorders``. If ``audit`` is set, they also append one
entry per order to ``audit_log``.
"""

import logging
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.verdicts import with_violated_constraint
from tallyard.operators import order_terms, ordering
from tallyard.operators.audit_trail import IMAGE_COLUMNS
from tallyard.operators.ordering import order_changes
from tallyard.operators.reorder_loop import replay_usage
from tallyard.plans.records import build_audit_outputs, build_insert_outputs
from tallyard.rules import DEFAULT_AS_OF, LOOKBACK_DAYS
from tallyard.sources import logged
from tallyard.sources.history import read_usage_for_lookback
from tallyard.sources.outputs import AppendOutput, TruncateOutput, InsertOutput
from tallyard.sources.scratch import releases_stages, stage
from tallyard.sources.store import Store

log = logging.getLogger(__name__)

_REQUEST_OUTCOME_COLUMNS = (
    "seq",
    "res_id",
    "approved_by",
    "outcome",
    "error_code",
    "quantity",
    "order_date",
    "expected_delivery",
)


@releases_stages
def reorder_sweep(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    audit: bool = False,
) -> DataFrame:
    """Reorder each low-stock resource with a supplier and no open order; return the outcomes.

    A failure for one resource does not block the others. Also writes ``sweep_summary``
    with the number of orders created.
    """
    source = Store(spark, data_dir)
    lookback_start = as_of - timedelta(days=LOOKBACK_DAYS)
    tables = source.tables(
        "stock_resources", "suppliers", "reorders", "usage_log", since=lookback_start
    )
    attempts = stage(ordering.reorder_low_stock(*tables, as_of))
    new_orders = ordering.raised_orders(attempts)
    published = source.publish(
        out_dir,
        **build_insert_outputs(source, "reorders", new_orders, audit, order_changes),
        sweep_summary=new_orders.agg(F.count("*").alias("orders_created")),
    )
    log.info("Orders created: %d", published.read("sweep_summary").first()[0])
    return ordering.with_order_columns(attempts).select(
        "res_id",
        "name",
        "supplier_name",
        "outcome",
        "quantity",
        "status",
        "order_date",
        "expected_delivery",
        F.when(ordering.is_created(), F.col("approved_by")).alias("approved_by"),
    )


@releases_stages
def create_reorders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    audit: bool = False,
) -> DataFrame:
    """Create requested orders for low-stock resources with no open order; return the outcomes.

    Also writes ``rejected_reorder_requests``.
    """
    source = Store(spark, data_dir)
    requests, *tables = source.tables("reorder_requests", "stock_resources", "reorders")
    attempts = stage(
        ordering.judge_requests(
            requests, *tables, read_usage_for_lookback(source, requests)
        )
    )
    source.publish(
        out_dir,
        **build_insert_outputs(
            source, "reorders", ordering.raised_orders(attempts), audit, order_changes
        ),
        rejected_reorder_requests=ordering.filter_rejected_requests(attempts),
        reorder_requests=TruncateOutput(),
    )
    return ordering.with_order_columns(attempts).select(*_REQUEST_OUTCOME_COLUMNS)


@releases_stages
def create_reorders_within_terms(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    week_start: date = DEFAULT_AS_OF.date(),
    max_wait_weeks: int = order_terms.MAX_WAIT_WEEKS,
    audit: bool = False,
) -> DataFrame:
    """Create requested orders subject to supplier terms and return the outcomes.

    Each order is sized for the agreed lead time, increased to the minimum order value and capped
    at the weekly capacity. It is scheduled in the first week with enough capacity left after
    existing orders and earlier requests, at most ``max_wait_weeks`` later.

    Weeks begin on the weekday of ``week_start``. Also writes ``rejected_reorder_requests``.
    """
    source = Store(spark, data_dir)
    table_names = ("reorder_requests", "reorders", "stock_resources", "supplier_terms")
    requests, reorders, *tables = source.tables(*table_names)
    resource_terms = stage(order_terms.resolve_resource_terms(*tables))
    usage = read_usage_for_lookback(source, requests)
    attempts = stage(
        order_terms.evaluate_requests(
            requests, resource_terms, reorders, usage, week_start, max_wait_weeks
        )
    )
    source.publish(
        out_dir,
        **build_insert_outputs(
            source,
            "reorders",
            attempts.where(ordering.is_created()),
            audit,
            order_changes,
        ),
        rejected_reorder_requests=ordering.filter_rejected_requests(attempts),
        reorder_requests=TruncateOutput(),
    )
    return attempts.select(*_REQUEST_OUTCOME_COLUMNS)


@releases_stages
def create_reorders_unchecked(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    audit: bool = False,
) -> DataFrame:
    """Create and return an order per request, with no eligibility checks or expected delivery.

    Requests that would violate a table constraint are written to ``rejected_reorder_requests``.
    """
    source = Store(spark, data_dir)
    requests, resources = source.tables("reorder_requests", "stock_resources")
    usage = read_usage_for_lookback(source, requests)
    attempts = stage(ordering.evaluate_requests_unchecked(requests, resources, usage))
    orders_without_due_date = ordering.raised_orders(attempts).drop("expected_delivery")
    new_orders = source.with_new_ids("reorders", orders_without_due_date)
    rejected = ordering.filter_rejected_requests(attempts)
    source.publish(
        out_dir,
        reorders=AppendOutput(new_orders),
        **(build_audit_outputs(*order_changes(new_orders)) if audit else {}),
        rejected_reorder_requests=with_violated_constraint(
            rejected, ordering.CONSTRAINTS
        ),
        reorder_requests=TruncateOutput(),
    )
    return new_orders.select(
        "order_id", "seq", "res_id", "order_date", "quantity", "status", "approved_by"
    )


def threshold_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allowed resource updates in which stock dropped below its threshold."""
    return _read_threshold_crossings(Store(spark, data_dir)).select(
        "seq",
        "ts",
        "res_id",
        F.col("old_row.stock_level").alias("old_stock"),
        F.col("old_row.threshold").alias("old_threshold"),
        F.col("new_row.stock_level").alias("new_stock"),
        F.col("new_row.threshold").alias("new_threshold"),
    )


def _read_threshold_crossings(source: Store) -> DataFrame:
    return ordering.filter_allowed_crossings(*source.tables("row_changes", "holidays"))


def _evaluate_auto_reorders(source: Store, crossings: DataFrame) -> DataFrame:
    usage = read_usage_for_lookback(source, crossings)
    return ordering.evaluate_crossings(crossings, source.read("reorders"), usage)


@releases_stages
def auto_reorder(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reorder resources that an allowed update takes below their threshold; return the orders.

    Every attempt, including a failed one, is recorded in ``audit_log``. Updates already processed
    by an earlier run are skipped.
    """
    source = Store(spark, data_dir)
    crossings = stage(
        logged.filter_unrecorded(
            source, _read_threshold_crossings(source), "automatic_order"
        )
    )
    attempts = stage(_evaluate_auto_reorders(source, crossings))
    new_orders = ordering.raised_orders(attempts)
    source.publish(
        out_dir,
        reorders=InsertOutput(new_orders),
        audit_log=InsertOutput(ordering.build_auto_order_audit_entries(attempts)),
        **logged.mark_recorded(source, automatic_order=crossings),
    )
    return new_orders.select(
        "res_id", "seq", "order_date", "quantity", "status", "expected_delivery"
    )


def audit_auto_reorders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit entries for automatic reorders: each order's basis and each failure."""
    source = Store(spark, data_dir)
    entries = ordering.build_auto_order_audit_entries(
        _evaluate_auto_reorders(source, _read_threshold_crossings(source))
    )
    return entries.select(
        "seq", "res_id", "operation_type", "status", *IMAGE_COLUMNS, "error_message"
    )


@releases_stages
def repeat_reorder_loop(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backtest automatic reordering by replaying all usage, and return the simulated orders.

    Each delivery replenishes stock, and the next drop below the threshold triggers a new order.
    Writes ``replayed_orders`` and per-resource ``replayed_totals``; stored tables are unchanged.
    """
    source = Store(spark, data_dir)
    replay = replay_usage(*source.tables("stock_resources", "usage_log"))
    published = source.publish(
        out_dir, replayed_orders=replay.orders, replayed_totals=replay.totals
    )
    return published.read("replayed_orders").drop("order_id", "delivery_date")
