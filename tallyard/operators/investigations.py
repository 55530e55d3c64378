"""Analyses that require the full audit log."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyard import rules
from tallyard.functions.dates import (
    SECONDS_PER_HOUR,
    timestamp_literal,
    month_start,
    seconds_between,
    time_bucket,
)
from tallyard.functions.text import extract_audit_amount, blank_to_null
from tallyard.operators.audit_trail import parse_record_id
from tallyard.primitives.components import connected_components
from tallyard.primitives.keyed import last_per_key, join_lookup, union_all
from tallyard.primitives.measures import previous_row
from tallyard.primitives.ordered import OrderedGroups, median, with_group_positions
from tallyard.sources.scratch import stage

# Maximum delay between a violation and its audit entry.
AUDIT_DELAY_SECONDS = 1

_STATUS_PATTERN = "|".join(rules.ORDER_STATUSES)
_STATUS_TRANSITION_PATTERN = rf"\AReorder ID [0-9]+ status changed from ({_STATUS_PATTERN}) to ({_STATUS_PATTERN})\z"
_ENTRY_ORDER = ("operation_date", "audit_id")


def _filter_successful_entries(audit_log: DataFrame, table: str) -> DataFrame:
    return audit_log.where(
        (F.col("table_name") == table)
        & (F.col("status") == rules.SUCCESS)
        & F.col("record_id").isNotNull()
    )


def count_unaudited_violations(
    violations: DataFrame, audit_log: DataFrame
) -> DataFrame:
    """Count total and unaudited violations by month, restriction and operation.

    Timestamps are bucketed by the allowed delay. A violation is audited if the last DENIED entry
    in its bucket or the first in the next follows it within that delay. Each violation therefore
    joins to at most one aggregated row, however many denials its user has.
    """
    join_keys = ["user_name", "attempted_table", "attempted_operation", "slot"]
    audit_ts = F.col("operation_date")
    violation_ts = F.col("violation_date")
    denial_buckets = (
        audit_log.where(F.col("status") == rules.DENIED)
        .withColumn("ahead", F.explode(F.lit([0, 1])))
        .groupBy(
            "user_name",
            F.col("table_name").alias("attempted_table"),
            F.col("operation_type").alias("attempted_operation"),
            (time_bucket(audit_ts, AUDIT_DELAY_SECONDS) - F.col("ahead")).alias("slot"),
        )
        .agg(
            F.max(F.when(F.col("ahead") == 0, audit_ts)).alias("last_in_slot"),
            F.min(F.when(F.col("ahead") == 1, audit_ts)).alias("first_in_next"),
        )
    )
    bucketed = violations.withColumn(
        "slot", time_bucket(violation_ts, AUDIT_DELAY_SECONDS)
    )
    is_audited = (F.col("last_in_slot") >= violation_ts) | (
        seconds_between(violation_ts, F.col("first_in_next")) <= AUDIT_DELAY_SECONDS
    )
    month = month_start(violation_ts).alias("month_start")
    return (
        join_lookup(bucketed, denial_buckets, join_keys)
        .groupBy(month, "restriction_type", "attempted_operation")
        .agg(
            F.count("*").alias("violations"),
            F.count_distinct("user_name").alias("users"),
            (F.count("*") - F.count_if(is_audited)).alias("unaudited"),
        )
    )


def reconcile_usage(
    usage: DataFrame, audit_log: DataFrame, audited_since: datetime
) -> DataFrame:
    """Find usage rows that were inserted, updated, deleted or restored without an audit entry."""
    audit_entries = _filter_successful_entries(audit_log, rules.USAGE_LOG).select(
        "record_id",
        *_ENTRY_ORDER,
        (F.col("operation_type") == rules.DELETE).alias("deleted"),
        extract_audit_amount(F.col("new_values"), "quantity_used").alias(
            "audited_quantity"
        ),
    )
    latest_entries = last_per_key(
        audit_entries.dropna(subset="record_id"), ["record_id"], _ENTRY_ORDER
    )
    latest_entries = stage(latest_entries.withColumn("log_id", parse_record_id()))
    unaudited = (
        usage.where(F.col("date_used") >= timestamp_literal(audited_since))
        .join(latest_entries, "log_id", "left_anti")
        .withColumns(
            {"record_id": F.col("log_id").cast("string"), "finding": F.lit("UNAUDITED")}
        )
    )

    # Ids increase over time, so filtering on the audited id range lets the scan skip older data.
    min_id, max_id = latest_entries.agg(F.min("log_id"), F.max("log_id")).first()
    audited_usage = usage.where(F.col("log_id").between(min_id, max_id))
    audited_usage = audited_usage.join(
        latest_entries, "log_id", "left_semi"
    ).withColumn("is_stored", F.lit(True))
    finding = (
        F.when(F.col("is_stored").isNull(), F.when(~F.col("deleted"), "VANISHED"))
        .when(F.col("deleted"), "RESTORED")
        .when(~F.col("audited_quantity").eqNullSafe(F.col("quantity_used")), "ALTERED")
    )
    compared = latest_entries.join(audited_usage, "log_id", "left").withColumn(
        "finding", finding
    )
    discrepancies = union_all(unaudited, compared.where(F.col("finding").isNotNull()))
    return discrepancies.select(
        "record_id", "finding", "audit_id", "audited_quantity", "quantity_used"
    )


def compute_order_stage_durations(audit_log: DataFrame) -> DataFrame:
    """Compute the mean, median and maximum hours orders waited before each status transition."""
    entries = _filter_successful_entries(audit_log, rules.REORDERS).select(
        "record_id",
        *_ENTRY_ORDER,
        F.regexp_extract("error_message", _STATUS_TRANSITION_PATTERN, 1).alias(
            "from_status"
        ),
        F.regexp_extract("error_message", _STATUS_TRANSITION_PATTERN, 2).alias(
            "to_status"
        ),
    )
    histories = OrderedGroups.of(entries, ["record_id"], _ENTRY_ORDER)
    wait_seconds = seconds_between(
        F.col("previous.operation_date"), F.col("operation_date")
    )
    transitions = (
        histories.measured(previous=previous_row("operation_date"))
        .rows.where(F.col("from_status") != "")
        .select(
            "from_status",
            "to_status",
            "audit_id",
            wait_seconds.isNotNull().alias("timed"),
            (wait_seconds.cast("double") / SECONDS_PER_HOUR).alias("hours"),
        )
    )
    return (
        with_group_positions(
            stage(transitions),
            ["from_status", "to_status", "timed"],
            ["hours", "audit_id"],
        )
        .rows.groupBy("from_status", "to_status")
        .agg(
            F.count("*").alias("moves"),
            F.count("hours").alias("timed_moves"),
            F.avg("hours").alias("mean_hours"),
            median("hours").alias("median_hours"),
            F.max("hours").alias("max_hours"),
        )
    )


def group_users_by_shared_machine(audit_log: DataFrame) -> DataFrame:
    """Group users into connected components by shared machine, with group size and denial count."""
    user_machines = stage(
        audit_log.groupBy(
            "user_name", blank_to_null(F.col("machine_name")).alias("machine")
        ).agg(F.count_if(F.col("status") == rules.DENIED).alias("denials"))
    )
    # Link each machine's users to one representative to avoid generating all pairwise edges.
    known_machines = user_machines.where(F.col("machine").isNotNull())
    representatives = known_machines.groupBy("machine").agg(
        F.min("user_name").alias("first_user")
    )
    edges = join_lookup(known_machines, representatives, ["machine"]).select(
        "user_name", "first_user"
    )
    components = connected_components(edges).toDF("user_name", "smallest")
    users = (
        user_machines.groupBy("user_name")
        .agg(F.sum("denials").alias("denials"))
        .join(components, "user_name", "left")
        .withColumn("group_id", F.coalesce("smallest", "user_name"))
    )
    groups = users.groupBy("group_id").agg(
        F.count("*").alias("group_users"), F.sum("denials").alias("group_denials")
    )
    return join_lookup(users, groups, ["group_id"]).select(
        "user_name", "group_id", "group_users", "group_denials"
    )


def sessionize_denials(denials: DataFrame, gap_seconds: int) -> DataFrame:
    """Group each user's denials into sessions, splitting on gaps longer than ``gap_seconds``.

    Denials in the same ``gap_seconds`` bucket always share a session, so only the buckets are
    sorted. The time range bounds the size of each window partition, however active the user is.
    """
    bucketed = denials.withColumn("slot", time_bucket(F.col("ts"), gap_seconds))
    user_window = Window.partitionBy("user_name").orderBy("slot")
    continues_session = (
        seconds_between(F.lag("ends").over(user_window), F.col("starts")) <= gap_seconds
    )
    bucket_sessions = (
        bucketed.groupBy("user_name", "slot")
        .agg(F.min("ts").alias("starts"), F.max("ts").alias("ends"))
        .withColumn(
            "opens", F.when(~continues_session.eqNullSafe(True), F.col("starts"))
        )
        .select("user_name", "slot", F.max("opens").over(user_window).alias("first_ts"))
    )
    return (
        join_lookup(bucketed, bucket_sessions, ["user_name", "slot"])
        .groupBy("user_name", "first_ts")
        .agg(
            F.max("ts").alias("last_ts"),
            F.count("*").alias("denials"),
            F.count_distinct("res_id").alias("resources_touched"),
        )
    )
