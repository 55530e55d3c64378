"""Jobs that build audit entries and store them for lookup."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard import rules
from tallyard.operators import audit_trail
from tallyard.operators.audit_trail import (
    SUMMARY_COLUMNS,
    IMAGE_COLUMNS,
    SESSION_COLUMN_WIDTHS,
)
from tallyard.operators.calendar_rule import filter_unrestricted_days
from tallyard.operators.feeds import filter_table_changes, deduplicate
from tallyard.operators.integrity import is_valid
from tallyard.primitives.keyed import union_all
from tallyard.sources import logged, trails
from tallyard.sources.outputs import AppendOutput
from tallyard.sources.scratch import releases_stages, stage
from tallyard.sources.store import Store

# Sentinel audit ID for entries that fail validation and are not written to the audit log.
NOT_STORED = -1

BACKFILL_ORDER = ("table_name", "order_id", "log_id")


def _build_audit_entries(changes: DataFrame, *extra_columns: str) -> DataFrame:
    return audit_trail.success_entries(deduplicate(changes)).select(
        "seq", *SUMMARY_COLUMNS, *extra_columns
    )


def audit_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build audit entries with before/after images for resource changes on unrestricted days."""
    row_changes, holidays = Store(spark, data_dir).tables("row_changes", "holidays")
    allowed = filter_unrestricted_days(
        filter_table_changes(row_changes, rules.RESOURCES), holidays
    )
    return _build_audit_entries(allowed, *IMAGE_COLUMNS)


def audit_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build audit entries with before/after images for usage log changes."""
    row_changes = Store(spark, data_dir).read("row_changes")
    return _build_audit_entries(
        filter_table_changes(row_changes, rules.USAGE_LOG), *IMAGE_COLUMNS
    )


def audit_reorders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build audit entries for order changes, with each change described in ``error_message``."""
    row_changes = Store(spark, data_dir).read("row_changes")
    return _build_audit_entries(
        filter_table_changes(row_changes, rules.REORDERS), "error_message"
    )


def capture_audit_entries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append an entry to ``audit_log`` for each captured change and return the assigned IDs.

    Invalid entries get the ID -1 and are written to ``quarantined_audit_entries``. Changes already
    audited by an earlier job are not appended again and keep their existing IDs.
    """
    source = Store(spark, data_dir)
    captured = audit_trail.capture(*source.tables("row_changes", "holidays"))
    entries = stage(logged.with_audit_ids(source, captured))
    is_new = F.col("audit_id").isNull()
    new_entries = source.with_new_ids(
        "audit_log", entries.where(is_valid() & is_new).drop("audit_id")
    )
    invalid_entries = entries.where(~is_valid()).drop("audit_id")
    source.publish(
        out_dir,
        audit_log=AppendOutput(new_entries),
        quarantined_audit_entries=invalid_entries,
        **logged.mark_recorded(source, audit_log=new_entries),
    )
    existing_entries = entries.where(is_valid() & ~is_new)
    all_entries = union_all(
        new_entries,
        existing_entries,
        invalid_entries.withColumn("audit_id", F.lit(NOT_STORED)),
    )
    return all_entries.select(
        "seq", "audit_id", *SUMMARY_COLUMNS, *SESSION_COLUMN_WIDTHS
    )


@releases_stages
def backfill_audit_trail(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = rules.DEFAULT_AS_OF,
) -> DataFrame:
    """Backfill ``audit_log`` for unaudited order and usage rows and return the new entries.

    Entries are dated ``as_of`` and attributed to the BACKFILL user to distinguish them from those
    captured at the time of the change. Run this on the output of a job that posted without
    auditing.
    """
    source = Store(spark, data_dir)
    tables = source.tables("reorders", "usage_log", "audit_log")
    unaudited = stage(audit_trail.find_unaudited_inserts(*tables, as_of))
    # Stage only for a partitioned log, where range partitioning reads the appended rows twice.
    is_partitioned = source.partitioning("audit_log") is not None
    with_ids = source.with_new_ids(
        "audit_log", unaudited, BACKFILL_ORDER, staged=is_partitioned
    )
    output_store = source.publish(
        out_dir, audit_log=AppendOutput(audit_trail.success_entries(with_ids))
    )
    entries = output_store.read("audit_log").where(
        F.col("audit_id") > source.highest_id("audit_log")
    )
    return entries.select("audit_id", *SUMMARY_COLUMNS, "new_values", "error_message")


def write_user_audit_trails(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the audit log to ``user_audit_trails``, numbered per user, and read it back.

    This lets ``read_audit_trail`` look up entries by user or ID without a full scan.
    """
    source = Store(spark, data_dir)
    output_store = source.publish(
        out_dir, **trails.build_trail_outputs(source.read("audit_log"))
    )
    detail_columns = (
        "operation_date",
        "table_name",
        "operation_type",
        "record_id",
        "status",
    )
    return output_store.read(trails.TRAILS_TABLE).select(
        "audit_id", "user_name", "entry_no", *detail_columns
    )
