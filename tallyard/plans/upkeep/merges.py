"""Jobs that merge the change data capture (CDC) feed into the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard import rules
from tallyard.operators import audit_trail, gate, merges
from tallyard.operators.calendar_rule import filter_unrestricted_days
from tallyard.operators.feeds import filter_table_changes, deduplicate
from tallyard.operators.integrity import is_valid
from tallyard.sources import history, logged
from tallyard.sources.outputs import AppendOutput, InsertOutput
from tallyard.sources.scratch import releases_stages, stage
from tallyard.sources.store import Store


@releases_stages
def guarded_resource_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge valid resource changes from unrestricted days and return the new ``stock_resources``.

    Applied and denied changes are appended to ``audit_log``. Denied changes are also written to
    ``security_violations``, and invalid changes to ``quarantined_changes``.
    """
    source = Store(spark, data_dir)
    row_changes, resources, holidays = source.tables(
        "row_changes", "stock_resources", "holidays"
    )
    evaluated = stage(
        gate.judge(
            deduplicate(filter_table_changes(row_changes, rules.RESOURCES)), holidays
        )
    )
    denied = gate.denied_changes(evaluated)
    validated = merges.validate(gate.allowed_changes(evaluated))
    applied = validated.where(is_valid())
    audit_entries = audit_trail.union_with_step_order(
        gate.denial_entries(denied), audit_trail.success_entries(applied)
    )
    audit_entries = source.with_new_ids(
        "audit_log", logged.filter_unrecorded(source, audit_entries, "audit_log")
    )
    violations = logged.filter_unrecorded(
        source, gate.violations(denied), "security_violations"
    )
    published = source.publish(
        out_dir,
        stock_resources=merges.merge_resources(
            resources, merges.get_latest_resource_changes(applied)
        ),
        audit_log=AppendOutput(audit_entries),
        security_violations=InsertOutput(violations),
        quarantined_changes=validated.where(~is_valid()),
        **logged.mark_recorded(
            source, audit_log=audit_entries, security_violations=violations
        ),
    )
    return published.read("stock_resources")


@releases_stages
def merge_usage_corrections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge late-arriving rows, corrections and deletes into ``usage_log`` and return the table.

    The output is partitioned by day. If the stored table already is, only the affected partitions
    are rewritten. Invalid changes are written to ``quarantined_changes``.
    """
    source = Store(spark, data_dir)
    row_changes, usage = source.tables("row_changes", "usage_log")
    changes = filter_table_changes(row_changes, rules.USAGE_LOG).where(
        F.col("log_id").isNotNull()
    )
    validated = merges.validate(changes)
    latest_changes = stage(
        merges.get_latest_usage_changes(validated.where(is_valid()), usage)
    )
    changed_dates = latest_changes.select("stored_date", "date_used")
    affected_rows, partitions = history.get_partitions_to_rewrite(
        source, "usage_log", changed_dates
    )
    published = source.publish(
        out_dir,
        usage_log=history.partition_by_day(
            "usage_log", merges.merge_usage(affected_rows, latest_changes), partitions
        ),
        quarantined_changes=deduplicate(validated.where(~is_valid())),
    )
    return published.read("usage_log")


def resource_versions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return ``resource_versions``, the SCD Type 2 history of each resource."""
    source = Store(spark, data_dir)
    row_changes, resources, holidays = source.tables(
        "row_changes", "stock_resources", "holidays"
    )
    allowed = filter_unrestricted_days(
        filter_table_changes(row_changes, rules.RESOURCES), holidays
    )
    versions = merges.resource_versions(resources, allowed)
    return source.publish(out_dir, resource_versions=versions).read("resource_versions")


def lost_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return updates that a merge would apply even though they are based on a stale stock level.

    ``overwritten_seq`` identifies the overwritten change, and is null if the update overwrites
    the stored row.
    """
    source = Store(spark, data_dir)
    row_changes, resources, holidays = source.tables(
        "row_changes", "stock_resources", "holidays"
    )
    allowed = filter_unrestricted_days(
        filter_table_changes(row_changes, rules.RESOURCES), holidays
    )
    return merges.lost_updates(resources, merges.validate(allowed).where(is_valid()))
