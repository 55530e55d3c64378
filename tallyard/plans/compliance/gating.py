"""Jobs that apply the calendar rule to the row change feed."""

from pyspark.sql import DataFrame, SparkSession

from tallyard import rules
from tallyard.operators import calendar_rule, gate
from tallyard.operators.audit_trail import IMAGE_COLUMNS
from tallyard.operators.feeds import filter_table_changes, deduplicate
from tallyard.plans.records import build_missing_denial_outputs
from tallyard.sources import logged
from tallyard.sources.outputs import InsertOutput, Output
from tallyard.sources.schemas import STORED_TABLE_SCHEMAS
from tallyard.sources.scratch import releases_stages, stage
from tallyard.sources.store import Store


def _read_resource_changes_and_holidays(source: Store) -> tuple[DataFrame, DataFrame]:
    row_changes, holidays = source.tables("row_changes", "holidays")
    return deduplicate(filter_table_changes(row_changes, rules.RESOURCES)), holidays


def _build_missing_violation_outputs(
    source: Store, violations: DataFrame
) -> dict[str, Output]:
    unrecorded = logged.filter_unrecorded(source, violations, "security_violations")
    return {"security_violations": InsertOutput(unrecorded)} | logged.mark_recorded(
        source, security_violations=unrecorded
    )


def holiday_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holidays on which the calendar rule blocks changes, ordered by date."""
    holidays = Store(spark, data_dir).read("holidays")
    selected = holidays.select(
        "holiday_id", "holiday_date", "holiday_name", "is_recurring"
    )
    return selected.orderBy("holiday_date", "holiday_id")


def classify_restrictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day type and resulting restriction for each captured change."""
    row_changes, holidays = Store(spark, data_dir).tables("row_changes", "holidays")
    return calendar_rule.with_restriction(
        deduplicate(row_changes.select("seq", "ts")), holidays
    )


def gate_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate resource changes against the calendar rule without applying or logging them."""
    evaluated = gate.judge(*_read_resource_changes_and_holidays(Store(spark, data_dir)))
    return gate.describe_dry_run_results(evaluated)


def unlisted_holiday_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return resource changes allowed because a recurring holiday has no entry for that year."""
    tables = _read_resource_changes_and_holidays(Store(spark, data_dir))
    holiday_changes = calendar_rule.filter_unlisted_holidays(*tables)
    return holiday_changes.select(
        "seq", "ts", "op", "res_id", "user_name", "holiday_name"
    )


@releases_stages
def gate_denials(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deny resource changes made on restricted days and return their DENIED audit entries.

    Appends denials to ``audit_log`` and ``security_violations``, and writes the remaining changes
    to ``allowed_changes``.
    """
    source = Store(spark, data_dir)
    evaluated = stage(gate.judge(*_read_resource_changes_and_holidays(source)))
    denied = gate.denied_changes(evaluated)
    denial_outputs = build_missing_denial_outputs(source, denied)
    source.publish(
        out_dir, allowed_changes=gate.allowed_changes(evaluated), **denial_outputs
    )
    return gate.denial_entries(denied).select(
        "seq",
        "operation_type",
        "operation_date",
        "user_name",
        "record_id",
        "restriction",
        "error_code",
        "status",
        "error_message",
        *IMAGE_COLUMNS,
    )


def violation_entries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append a record with session details to ``security_violations`` for each denied change."""
    source = Store(spark, data_dir)
    denied = gate.denied_changes(
        gate.judge(*_read_resource_changes_and_holidays(source))
    )
    columns = STORED_TABLE_SCHEMAS["security_violations"].names[1:]
    violations = stage(gate.violations(denied).select("seq", "ts", *columns))
    source.publish(out_dir, **_build_missing_violation_outputs(source, violations))
    return violations.drop("ts")


def gate_changes_compound(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate resource changes with the combined calendar check and return each outcome.

    Appends denials to ``security_violations`` only, and writes the remaining changes to
    ``allowed_changes``.
    """
    source = Store(spark, data_dir)
    evaluated = stage(
        gate.evaluate_combined(*_read_resource_changes_and_holidays(source))
    )
    source.publish(
        out_dir,
        allowed_changes=gate.allowed_changes(evaluated),
        **_build_missing_violation_outputs(
            source, gate.violations(gate.denied_changes(evaluated))
        ),
    )
    return evaluated.select(
        "seq",
        "op",
        "res_id",
        "allowed",
        "restriction",
        "error_code",
        "error_message",
        "violation_details",
    )
