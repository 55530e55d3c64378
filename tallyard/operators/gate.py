"""Enforce calendar restrictions on resource changes and build records for denied changes.

All functions support both streaming and batch DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard import rules
from tallyard.functions.text import case_when, message
from tallyard.functions.verdicts import Refusal
from tallyard.operators.audit_trail import (
    build_audit_entries,
    format_denial_reason,
    serialize_resource_image,
)
from tallyard.operators.calendar_rule import with_restriction
from tallyard.rules import (
    DELETE,
    HOLIDAY_RESTRICTION,
    INSERT,
    UPDATE,
    WEEKDAY_RESTRICTION,
)
from tallyard.sources.schemas import FEED_SCHEMAS

# Error codes and messages for denied changes.
DENIAL_CODES = {
    WEEKDAY_RESTRICTION: {INSERT: -20901, UPDATE: -20903, DELETE: -20905},
    HOLIDAY_RESTRICTION: {INSERT: -20902, UPDATE: -20904, DELETE: -20906},
}
DENIAL_MESSAGES = {
    WEEKDAY_RESTRICTION: (
        "operation not allowed on weekdays (Monday-Friday). Please try on weekends only."
    ),
    HOLIDAY_RESTRICTION: "operation not allowed on holidays. Please try on non-holiday days.",
}
COMBINED_DENIAL_CODES = {INSERT: -20907, UPDATE: -20908, DELETE: -20909}

# Row image fields included in a denied change's audit entry. Denied inserts include none.
DENIED_IMAGE_FIELDS = {
    UPDATE: ("name", "stock_level", "threshold", "unit_price"),
    DELETE: ("name", "stock_level", "threshold", "supplier_id"),
}


def build_rejection_rule(op: Column | str) -> Refusal:
    """Build the rule that rejects a request or change whose ``restriction`` is not null."""
    restriction = F.col("restriction")
    error_codes = {
        name: codes_by_op[op] if isinstance(op, str) else case_when(op, codes_by_op)
        for name, codes_by_op in DENIAL_CODES.items()
    }
    error_message = message(op, " ", case_when(restriction, DENIAL_MESSAGES))
    return Refusal(
        restriction.isNotNull(),
        restriction,
        case_when(restriction, error_codes),
        error_message,
    )


def is_denied() -> Column:
    """Return whether a request was rejected by the rule from :func:`build_rejection_rule`."""
    return F.col("outcome").isin(*rules.RESTRICTIONS)


def describe_attempted_change() -> Column:
    """Describe an attempted resource change for its violation record."""
    res_id = F.col("res_id")
    old_name = F.col("old_row.name")
    new_name = F.col("new_row.name")
    messages_by_op = {
        INSERT: message(
            "Attempted to insert resource: ", new_name, " (ID would be: ", res_id, ")"
        ),
        UPDATE: message(
            "Attempted to update resource ID: ",
            res_id,
            " from ",
            old_name,
            " to ",
            new_name,
        ),
        DELETE: message(
            "Attempted to delete resource ID: ", res_id, " (", old_name, ")"
        ),
    }
    return case_when(F.col("op"), messages_by_op)


def _evaluate_restrictions(
    changes: DataFrame, holidays: DataFrame, **denial_columns: Column
) -> DataFrame:
    denied = F.col("restriction").isNotNull()
    details = {name: F.when(denied, value) for name, value in denial_columns.items()}
    return with_restriction(changes, holidays).withColumns(
        {"allowed": ~denied, **details}
    )


def judge(changes: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add an ``allowed`` flag to changes, with an error code per operation and restriction."""
    rejection_rule = build_rejection_rule(F.col("op"))
    return _evaluate_restrictions(
        changes,
        holidays,
        error_code=rejection_rule.code,
        error_message=rejection_rule.message,
        violation_details=describe_attempted_change(),
    )


def evaluate_combined(changes: DataFrame, holidays: DataFrame) -> DataFrame:
    """Like :func:`judge`, but with one code per operation and messages that need no row images."""
    op = F.col("op")
    return _evaluate_restrictions(
        changes,
        holidays,
        error_code=case_when(op, COMBINED_DENIAL_CODES),
        error_message=message(op, " restricted: ", F.col("restriction")),
        violation_details=message(
            "Compound trigger prevented operation on resource ID: ", F.col("res_id")
        ),
    )


def allowed_changes(evaluated: DataFrame) -> DataFrame:
    """Return the allowed changes with only their original feed columns."""
    return evaluated.where("allowed").select(*FEED_SCHEMAS["row_changes"].names)


def denied_changes(evaluated: DataFrame) -> DataFrame:
    """Return the denied changes with their error details."""
    return evaluated.where(~F.col("allowed"))


def describe_dry_run_results(evaluated: DataFrame) -> DataFrame:
    """Return a message for each change stating whether it would be allowed or denied."""
    op = F.col("op")
    result_message = F.when(F.col("allowed"), message(op, " ALLOWED")).otherwise(
        message(op, " DENIED: ", F.col("error_message"))
    )
    return evaluated.select("seq", "res_id", result_message.alias("verdict"))


def denial_entries(denied: DataFrame) -> DataFrame:
    """Add the columns of a DENIED audit entry to denied changes."""
    return build_audit_entries(
        denied,
        status=F.lit(rules.DENIED),
        old_values=serialize_resource_image("old_row", DENIED_IMAGE_FIELDS),
        new_values=serialize_resource_image("new_row", DENIED_IMAGE_FIELDS),
        error_message=format_denial_reason(),
    )


def violations(denied: DataFrame) -> DataFrame:
    """Add the columns of a security violation to denied changes."""
    sid = F.col("sid")
    module = F.col("module_name")
    action = F.col("action_name")
    return denied.withColumns(
        {
            "violation_date": F.col("ts"),
            "attempted_operation": F.col("op"),
            "attempted_table": F.col("table_name"),
            "restriction_type": F.col("restriction"),
            "session_info": message(
                "SID: ", sid, ", Module: ", module, ", Action: ", action
            ),
        }
    )
