"""Standard reports on the audit trail and the violation log."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard import rules
from tallyard.functions.amounts import divide_rounded, shortest
from tallyard.functions.dates import format_day_time, timestamp_literal
from tallyard.operators import calendar_rule
from tallyard.primitives.keyed import union_all

# Messages in the denials report are truncated to this many characters.
MESSAGE_WIDTH = 50

DEFAULT_DENIAL_LIMIT = 10
DEFAULT_USER_LIMIT = 5


def since(audit_log: DataFrame, start: datetime) -> DataFrame:
    """Return the audit entries at or after ``start``."""
    return audit_log.where(F.col("operation_date") >= timestamp_literal(start))


def summary(entries: DataFrame) -> DataFrame:
    """Return one row with the total, successful and denied counts and the success rate."""
    counts = entries.agg(
        F.count("*").alias("total_operations"),
        F.sum(F.col("status").eqNullSafe(rules.SUCCESS).cast("int")).alias(
            "successful"
        ),
        F.sum(F.col("status").eqNullSafe(rules.DENIED).cast("int")).alias("denied"),
    )
    success_percent = divide_rounded(
        F.col("successful") * 100, F.col("total_operations"), decimals=1
    )
    success_rate = F.coalesce(
        F.concat(shortest(success_percent), F.lit("%")), F.lit("N/A")
    )
    return counts.withColumn("success_rate", success_rate)


def count_entries_by_table(entries: DataFrame) -> DataFrame:
    """Count audit entries by table, operation and status."""
    group_keys = ["table_name", "operation_type", "status"]
    counts = entries.groupBy(*group_keys).agg(F.count("*").alias("operation_count"))
    return counts.orderBy(*map(F.asc_nulls_last, group_keys))


def get_latest_denials(
    entries: DataFrame, limit: int = DEFAULT_DENIAL_LIMIT
) -> DataFrame:
    """Return the latest denied operations, newest first."""
    return (
        entries.where(F.col("status") == rules.DENIED)
        .orderBy(F.desc("operation_date"), F.desc("audit_id"))
        .limit(limit)
        .select(
            "audit_id",
            format_day_time(F.col("operation_date")).alias("op_time"),
            "user_name",
            "operation_type",
            "table_name",
            F.substring("error_message", 1, MESSAGE_WIDTH).alias("message"),
        )
    )


def get_most_active_users(
    entries: DataFrame, limit: int = DEFAULT_USER_LIMIT
) -> DataFrame:
    """Return the users with the most audit entries."""
    counts = entries.groupBy("user_name").agg(F.count("*").alias("operation_count"))
    return counts.orderBy(F.desc("operation_count"), F.desc("user_name")).limit(limit)


def get_latest_entries(audit_log: DataFrame, limit: int) -> DataFrame:
    """Return the audit entries with the highest IDs."""
    op_time = format_day_time(F.col("operation_date")).alias("op_time")
    latest = audit_log.orderBy(F.desc("audit_id")).limit(limit)
    return latest.select("audit_id", "table_name", "operation_type", "status", op_time)


def get_latest_violations(violations: DataFrame, limit: int) -> DataFrame:
    """Return the violations with the highest IDs."""
    violation_time = format_day_time(F.col("violation_date")).alias("violation_time")
    latest = violations.orderBy(F.desc("violation_id")).limit(limit)
    return latest.select("violation_id", "restriction_type", violation_time)


def compliance_summary(
    audit_log: DataFrame, violations: DataFrame, holidays: DataFrame, as_of: datetime
) -> DataFrame:
    """Return one row of audit, violation and holiday counts, plus the restriction at ``as_of``."""
    today = F.lit(as_of.date())
    counts = union_all(
        audit_log.agg(F.count("*").alias("audit_entries")),
        violations.agg(F.count("*").alias("violations")),
        holidays.agg(
            F.count("*").alias("holidays_defined"),
            F.bool_or(F.col("holiday_date") == today).alias("is_holiday"),
        ),
    )
    restriction = calendar_rule.get_restriction(F.bool_or("is_holiday"), today)
    gate_status = F.when(restriction.isNull(), "INACTIVE (allowed)").otherwise(
        "ACTIVE (blocked)"
    )
    return counts.agg(
        *(
            F.sum(name).alias(name)
            for name in ("audit_entries", "violations", "holidays_defined")
        ),
        gate_status.alias("gate_status"),
        F.coalesce(restriction, F.lit("NONE")).alias("restriction"),
    )
