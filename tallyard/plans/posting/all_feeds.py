"""Job that posts all feeds for a period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard import rules
from tallyard.operators import gate, merges, ordering
from tallyard.operators.period import order_book, posting, stock_book
from tallyard.operators.period.edits import filter_applied_edits
from tallyard.operators.period.timeline import (
    EDIT,
    FEED_ORDER,
    TIME_ORDER_COLUMNS,
    is_from_feed,
)
from tallyard.primitives.keyed import union_all
from tallyard.sources import history
from tallyard.sources.inserts import build_insert_rows
from tallyard.sources.logged import filter_unrecorded, with_missing_record_flags
from tallyard.sources.outputs import TruncateOutput, InsertOutput
from tallyard.sources.schemas import id_column
from tallyard.sources.scratch import releases_stages, stage
from tallyard.sources.store import Store

_TABLES = ("stock_resources", "usage_log", "reorders", "holidays")


@releases_stages
def post_all_feeds(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Post all five feeds in time order, applying all business rules, and return closing stock.

    Updates ``stock_resources``, ``usage_log``, ``reorders``, ``audit_log`` and
    ``security_violations``, and writes each call's outcome to ``call_outcomes``. Order quantities
    are based on the usage log as of the order time, including earlier corrections and usage.
    """
    source = Store(spark, data_dir)
    table_names = (*FEED_ORDER, *_TABLES)
    tables = dict(zip(table_names, source.tables(*table_names)))
    resources = tables["stock_resources"]
    reorders = tables["reorders"]
    result = posting.post_period(tables)

    def with_new_ids(table: str, calls: DataFrame) -> DataFrame:
        max_edited_id = result.edits.agg(F.max(id_column(table))).first()[0] or 0
        return stage(
            build_insert_rows(
                table,
                calls,
                max(source.highest_id(table), max_edited_id),
                TIME_ORDER_COLUMNS,
            )
        )

    new_usage = with_new_ids("usage_log", posting.accepted_draws(result))
    new_orders = with_new_ids("reorders", ordering.raised_orders(result.attempts))

    corrections = filter_applied_edits(result.edits, rules.USAGE_LOG)
    latest_changes = stage(
        merges.get_latest_usage_changes(corrections, tables["usage_log"])
    )
    affected_dates = union_all(
        latest_changes.select("stored_date", "date_used"), new_usage.select("date_used")
    )
    affected_usage, partition_days = history.get_partitions_to_rewrite(
        source, "usage_log", affected_dates
    )
    usage = union_all(merges.merge_usage(affected_usage, latest_changes), new_usage)

    def filter_unrecorded_edits(record_type: str) -> posting.PostingResult:
        return result._replace(
            edits=filter_unrecorded(source, result.edits, record_type)
        )

    # If an edit's automatic order failed in an earlier job, that failure is already audited.
    needs_audit = (
        ~is_from_feed(EDIT) | ordering.is_created() | F.col("needs_automatic_order")
    )
    attempts = with_missing_record_flags(
        source, result.attempts, "automatic_order"
    ).where(needs_audit)
    audit_entries = posting.build_audit_trail(
        filter_unrecorded_edits("audit_log")._replace(attempts=attempts),
        new_usage,
        new_orders,
    )
    violations = gate.violations(
        posting.collect_denials(filter_unrecorded_edits("security_violations"))
    )
    published = source.publish(
        out_dir,
        stock_resources=stock_book.build_resource_snapshot(
            resources, result.edits, result.movements
        ),
        usage_log=(
            usage
            if partition_days is None
            else history.partition_by_day("usage_log", usage, partition_days)
        ),
        reorders=union_all(
            order_book.build_order_snapshot(reorders, result.order_states), new_orders
        ),
        audit_log=InsertOutput(audit_entries, (*TIME_ORDER_COLUMNS, "step")),
        security_violations=InsertOutput(violations, TIME_ORDER_COLUMNS),
        call_outcomes=posting.outcomes(result),
        **dict.fromkeys(FEED_ORDER, TruncateOutput()),
    )
    return ordering.with_active_orders(*published.tables("stock_resources", "reorders"))
