"""Prepare rows for insertion by assigning sequential IDs and defaults for missing columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard import rules
from tallyard.primitives.ordered import add_sequence_numbers
from tallyard.sources.schemas import STORED_TABLE_SCHEMAS, id_column

# Columns that default to the call's timestamp, and columns that default to a constant.
CALL_TIME_COLUMNS = (
    "date_used",
    "order_date",
    "created_date",
    "operation_date",
    "violation_date",
)
FIXED_DEFAULTS = {
    "reorders": {"status": rules.PENDING},
    "holidays": {"is_recurring": "N"},
    "audit_log": {"user_name": rules.SYSTEM_USER, "status": rules.SUCCESS},
    "security_violations": {"user_name": rules.SYSTEM_USER},
}


def build_insert_rows(
    table: str, calls_df: DataFrame, last_id: int, order: Sequence[str] = ("ts", "seq")
) -> DataFrame:
    """Assign sequential IDs starting at ``last_id`` + 1 and add defaults for missing columns."""
    return with_defaults(
        table, add_sequence_numbers(calls_df, id_column(table), order, last_id)
    )


def with_defaults(table: str, calls_df: DataFrame) -> DataFrame:
    """Add the table's columns that are missing from ``calls_df``, with their default values."""

    def get_default(column: str) -> Column:
        if column in CALL_TIME_COLUMNS:
            return F.col("ts")
        return F.lit(FIXED_DEFAULTS.get(table, {}).get(column))

    missing_fields = [
        field
        for field in STORED_TABLE_SCHEMAS[table]
        if field.name not in calls_df.columns
    ]
    return calls_df.select(
        "*",
        *(get_default(f.name).cast(f.dataType).alias(f.name) for f in missing_fields)
    )
