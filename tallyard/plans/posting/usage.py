"""Jobs that post the usage request feed.

Each updates ``stock_resources`` and appends the accepted requests to ``usage_log``. If ``audit``
is set, each request's usage insert and stock update are also recorded in ``audit_log``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.verdicts import with_violated_constraint
from tallyard.operators import gate, usage_posting
from tallyard.operators.usage_posting import REQUIRED_REQUEST_COLUMNS, draw_changes
from tallyard.plans.records import (
    build_audit_outputs,
    build_denial_outputs,
    build_insert_outputs,
)
from tallyard.sources.outputs import AppendOutput, TruncateOutput, InsertOutput
from tallyard.sources.schemas import STORED_TABLE_SCHEMAS
from tallyard.sources.scratch import releases_stages, stage
from tallyard.sources.store import Store


@releases_stages
def record_usage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    audit: bool = False
) -> DataFrame:
    """Post requests that have sufficient stock and return every request with its outcome.

    Only the resource and quantity are logged, and ``last_updated`` is left unchanged. Also
    writes ``rejected_usage_requests``.
    """
    source = Store(spark, data_dir)
    requests, resources = source.tables("usage_requests", "stock_resources")
    posted = stage(
        usage_posting.post_requests(
            requests.select(*REQUIRED_REQUEST_COLUMNS), resources
        )
    )
    accepted = usage_posting.get_accepted_requests(posted)
    source.publish(
        out_dir,
        **build_insert_outputs(source, "usage_log", accepted, audit, draw_changes),
        stock_resources=usage_posting.deduct_stock(resources, posted, stamp=False),
        rejected_usage_requests=usage_posting.get_rejected_requests(posted),
        usage_requests=TruncateOutput(),
    )
    warning = usage_posting.low_stock_warning().alias("warning")
    return posted.select(
        *REQUIRED_REQUEST_COLUMNS, "error_code", "stock_after", warning
    )


@releases_stages
def record_usage_detailed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    audit: bool = False
) -> DataFrame:
    """Post requests with their requester and purpose details and return the new usage log rows.

    Also writes ``rejected_usage_requests`` with the constraint each request would have violated.
    """
    source = Store(spark, data_dir)
    requests, resources = source.tables("usage_requests", "stock_resources")
    posted = stage(usage_posting.post_requests(requests, resources))
    new_usage = source.with_new_ids(
        "usage_log", usage_posting.get_accepted_requests(posted)
    )
    rejected = usage_posting.get_rejected_requests(posted)
    source.publish(
        out_dir,
        usage_log=AppendOutput(new_usage),
        **(build_audit_outputs(*draw_changes(new_usage)) if audit else {}),
        stock_resources=usage_posting.deduct_stock(resources, posted, stamp=True),
        rejected_usage_requests=with_violated_constraint(
            rejected, usage_posting.CONSTRAINTS
        ),
        usage_requests=TruncateOutput(),
    )
    return new_usage.select(
        "log_id", "seq", *STORED_TABLE_SCHEMAS["usage_log"].names[1:]
    )


@releases_stages
def record_usage_clamped(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    audit: bool = False
) -> DataFrame:
    """Allocate stock in request order, capped at the remaining stock, and return allocations."""
    source = Store(spark, data_dir)
    requests, resources = source.tables("usage_requests", "stock_resources")
    allocations = stage(usage_posting.allocate_stock(requests, resources))
    accepted = usage_posting.get_accepted_requests(allocations)
    source.publish(
        out_dir,
        **build_insert_outputs(source, "usage_log", accepted, audit, draw_changes),
        stock_resources=usage_posting.deduct_stock(resources, allocations, stamp=True),
        usage_requests=TruncateOutput(),
    )
    granted_quantity = F.col("quantity_used").alias("granted")
    return allocations.select(
        "seq", "ts", "res_id", "requested", granted_quantity, "stock_after"
    )


@releases_stages
def gated_usage_posting(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Post requests subject to the calendar restriction and return a daily outcome summary.

    A request on a restricted day adds one row each to ``security_violations`` and ``audit_log``.
    Other failed requests are written to ``rejected_usage_requests``.
    """
    source = Store(spark, data_dir)
    requests, resources, holidays = source.tables(
        "usage_requests", "stock_resources", "holidays"
    )
    posted = stage(usage_posting.post_requests(requests, resources, holidays))
    source.publish(
        out_dir,
        usage_log=InsertOutput(usage_posting.get_accepted_requests(posted)),
        stock_resources=usage_posting.deduct_stock(resources, posted, stamp=True),
        **build_denial_outputs(source, usage_posting.build_denied_updates(posted)),
        rejected_usage_requests=usage_posting.get_rejected_requests(
            posted.where(~gate.is_denied())
        ),
        usage_requests=TruncateOutput(),
    )
    return usage_posting.summarize_daily_outcomes(posted)


def late_request_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare balances in arrival order and event-time order to show the effect of late requests.

    This job is read-only.
    """
    tables = Store(spark, data_dir).tables("usage_requests", "stock_resources")
    return usage_posting.reconcile_late_requests(*tables)


def unmet_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the stock shortages that would occur if the requests were posted.

    This is a dry run and writes nothing.
    """
    tables = Store(spark, data_dir).tables("usage_requests", "stock_resources")
    return usage_posting.summarize_shortages(usage_posting.post_requests(*tables))
