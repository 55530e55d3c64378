"""Reports for auditors and security staff."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyard.operators import audit_reports, investigations, sql_compliance
from tallyard.rules import DEFAULT_AS_OF
from tallyard.sources.store import Store

REPORT_DAYS = 7

# Changes to the usage log have been audited since this time.
USAGE_AUDITED_SINCE = datetime(2025, 12, 1)


def _read_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return Store(spark, data_dir).read("audit_log")


def _read_recent_audit_entries(
    source: Store, as_of: datetime, days_back: int
) -> DataFrame:
    start = as_of - timedelta(days=days_back)
    return audit_reports.since(*source.tables("audit_log", since=start), start)


def audit_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    days_back: int = REPORT_DAYS,
) -> DataFrame:
    """Write the four sections of the weekly audit report and return its summary.

    Writes ``audit_summary``, ``audit_by_table``, ``audit_denied`` and ``audit_top_users``.
    """
    source = Store(spark, data_dir)
    entries = _read_recent_audit_entries(source, as_of, days_back)
    output_store = source.publish(
        out_dir,
        audit_summary=audit_reports.summary(entries),
        audit_by_table=audit_reports.count_entries_by_table(entries),
        audit_denied=audit_reports.get_latest_denials(entries),
        audit_top_users=audit_reports.get_most_active_users(entries),
    )
    return output_store.read("audit_summary")


def audit_by_table(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    days_back: int = REPORT_DAYS,
) -> DataFrame:
    """Count audit entries in the lookback window by table, operation and status."""
    entries = _read_recent_audit_entries(Store(spark, data_dir), as_of, days_back)
    return audit_reports.count_entries_by_table(entries)


def audit_denied(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    days_back: int = REPORT_DAYS,
) -> DataFrame:
    """Return the ten latest denials in the lookback window."""
    entries = _read_recent_audit_entries(Store(spark, data_dir), as_of, days_back)
    return audit_reports.get_latest_denials(entries)


def audit_top_users(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    days_back: int = REPORT_DAYS,
) -> DataFrame:
    """Return the five most active users in the lookback window."""
    entries = _read_recent_audit_entries(Store(spark, data_dir), as_of, days_back)
    return audit_reports.get_most_active_users(entries)


def register_sql_compliance(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> None:
    """Register the audit report sections and the calendar rule as SQL functions."""
    audit_log, holidays = Store(spark, data_dir).tables("audit_log", "holidays")
    sql_compliance.register_audit_reports(audit_log, as_of, REPORT_DAYS)
    sql_compliance.register_calendar_rule(holidays, as_of)


def sql_audit_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    days_back: int = 30,
) -> DataFrame:
    """Count each user's denials and successful changes on restricted days via the SQL functions."""
    register_sql_compliance(spark, data_dir, as_of=as_of)
    return spark.sql(
        """
        WITH judged AS (
            SELECT user_name, status,
                   table_name = 'RESOURCES' AND operation_type IN ('INSERT', 'UPDATE', 'DELETE')
                   AND operation_restriction(date(operation_date)) IS NOT NULL AS is_restricted
            FROM audit_entries(:days_back)
        ), per_user AS (
            SELECT user_name, count(*) AS operations, count_if(status = 'DENIED') AS denied,
                   count_if(is_restricted AND status = 'SUCCESS') AS passed_on_closed_days
            FROM judged GROUP BY user_name
        )
        SELECT per_user.*, operation_count IS NOT NULL AS among_busiest
        FROM per_user LEFT JOIN audit_top_users(days_back => :days_back) USING (user_name)
        """,
        args={"days_back": days_back},
    )


def recent_audit(spark: SparkSession, data_dir: str, *, count: int = 5) -> DataFrame:
    """Return the latest ``count`` entries written to the audit log."""
    return audit_reports.get_latest_entries(_read_audit_log(spark, data_dir), count)


def recent_violations(
    spark: SparkSession, data_dir: str, *, count: int = 3
) -> DataFrame:
    """Return the latest ``count`` recorded security violations."""
    violations = Store(spark, data_dir).read("security_violations")
    return audit_reports.get_latest_violations(violations, count)


def compliance_summary(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return compliance record counts and whether changes are restricted at ``as_of``."""
    tables = Store(spark, data_dir).tables(
        "audit_log", "security_violations", "holidays"
    )
    return audit_reports.compliance_summary(*tables, as_of)


def violation_compliance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and unaudited violations by month, rule and operation."""
    tables = Store(spark, data_dir).tables("security_violations", "audit_log")
    return investigations.count_unaudited_violations(*tables)


def usage_audit_reconciliation(
    spark: SparkSession, data_dir: str, *, audited_since: datetime = USAGE_AUDITED_SINCE
) -> DataFrame:
    """Reconcile the usage log with its audit trail and return the mismatched rows."""
    tables = Store(spark, data_dir).tables("usage_log", "audit_log")
    return investigations.reconcile_usage(*tables, audited_since)


def reorder_stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time between order status transitions from the audit trail."""
    return investigations.compute_order_stage_durations(
        _read_audit_log(spark, data_dir)
    )


def shared_machine_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users connected by shared machines so denials can be traced across accounts."""
    return investigations.group_users_by_shared_machine(
        _read_audit_log(spark, data_dir)
    )
