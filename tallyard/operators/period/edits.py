"""Validate the period's direct edits to stored rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard import rules
from tallyard.functions.text import message
from tallyard.functions.verdicts import Refusal, with_validation_outcome
from tallyard.operators import audit_trail, gate, merges
from tallyard.operators.integrity import is_valid
from tallyard.operators.order_status import APPLIED, is_applied


def evaluate_edits(changes: DataFrame) -> DataFrame:
    """Add the validation outcome to each row change. Requires the ``restriction`` column."""
    op = F.col("op")
    first_violation = F.get("broken_rules", 0)
    is_unsupported = ~op.isin(*rules.ROW_OPERATIONS) | audit_trail.record_id().isNull()
    violation_message = message(
        first_violation["column_name"], ": ", first_violation["rule"]
    )
    rejection_rules = [
        Refusal(
            is_unsupported,
            "UNSUPPORTED_CHANGE",
            None,
            "No known operation or no row is named",
        ),
        gate.build_rejection_rule(op).only_if(F.col("table_name") == rules.RESOURCES),
        Refusal(~is_valid(), "INVALID_ROW", None, violation_message),
    ]
    return with_validation_outcome(merges.validate(changes), rejection_rules, APPLIED)


def filter_applied_edits(edits: DataFrame, table: str) -> DataFrame:
    """Return the applied edits for the given table."""
    return edits.where(is_applied() & (F.col("table_name") == table))
