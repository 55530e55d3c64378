"""Build audit entries for row changes. These are projections, so they also work on streams."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard import rules
from tallyard.functions.amounts import shortest
from tallyard.functions.dates import timestamp_literal, format_timestamp
from tallyard.functions.text import case_when, build_json_object, message
from tallyard.operators import integrity
from tallyard.operators.calendar_rule import with_restriction
from tallyard.operators.feeds import (
    EVENT_ORDER_COLUMNS,
    to_row_changes,
    deduplicate,
    nullify_empty_strings,
)
from tallyard.primitives.keyed import union_all
from tallyard.rules import DELETE, INSERT, REORDERS, RESOURCES, UPDATE, USAGE_LOG
from tallyard.sources.schemas import STORED_TABLE_SCHEMAS

# Columns of an audit entry before its ID is assigned.
ENTRY_COLUMNS = tuple(STORED_TABLE_SCHEMAS["audit_log"].names[1:])

# Columns that identify the operation, user, affected row and outcome.
SUMMARY_COLUMNS = (
    "table_name",
    "operation_type",
    "operation_date",
    "user_name",
    "record_id",
    "status",
)
IMAGE_COLUMNS = ("old_values", "new_values")

# Fields included in the row images of an applied resource change, by operation.
RESOURCE_IMAGE_FIELDS = {
    INSERT: ("name", "stock_level", "threshold"),
    UPDATE: ("name", "stock_level", "threshold", "unit_price"),
    DELETE: ("name", "stock_level", "supplier_id"),
}

# Maximum length, in code points, that the audit log accepts for each session column.
SESSION_COLUMN_WIDTHS = {"ip_address": 50, "session_id": 50, "machine_name": 100}

_OPERATIONS_BY_IMAGE = {"old_row": (UPDATE, DELETE), "new_row": (INSERT, UPDATE)}


def serialize_resource_image(
    side: str, fields_by_op: Mapping[str, Sequence[str]]
) -> Column:
    """Serialize a resource change's ``old_row`` or ``new_row`` to JSON with its operation's fields."""
    images = {
        op: build_json_object(
            **{name: F.col(f"{side}.{name}") for name in fields_by_op[op]}
        )
        for op in _OPERATIONS_BY_IMAGE[side]
        if op in fields_by_op
    }
    return case_when(F.col("op"), images)


def format_denial_reason() -> Column:
    """Format the error message of a DENIED entry from the row's ``restriction``."""
    return message("Operation restricted: ", F.col("restriction"))


def _serialize_usage_image(side: str) -> Column:
    image = build_json_object(
        res_id=F.col("res_id"),
        date_used=format_timestamp(F.col(f"{side}.date_used")),
        quantity_used=F.col(f"{side}.quantity_used"),
        department=F.col(f"{side}.department"),
    )
    return F.when(F.col("op").isin(*_OPERATIONS_BY_IMAGE[side]), image)


@cache
def _serialize_row_image(side: str) -> Column:
    images = {
        RESOURCES: serialize_resource_image(side, RESOURCE_IMAGE_FIELDS),
        USAGE_LOG: _serialize_usage_image(side),
    }
    return case_when(F.col("table_name"), images)


@cache
def _describe_order_change() -> Column:
    res_id = F.col("res_id")
    order_id = F.col("order_id")
    old_status = F.col("old_row.status")
    new_status = F.col("new_row.status")
    quantity = shortest(F.col("new_row.quantity"))
    descriptions = {
        INSERT: message(
            "New reorder for resource ID ", res_id, ", quantity: ", quantity
        ),
        UPDATE: message(
            "Reorder ID ",
            order_id,
            " status changed from ",
            old_status,
            " to ",
            new_status,
        ),
        DELETE: message(
            "Reorder ID ", order_id, " deleted, was for resource ID ", res_id
        ),
    }
    return F.when(F.col("table_name") == REORDERS, case_when(F.col("op"), descriptions))


def record_id() -> Column:
    """Return the primary key of the changed row as a string."""
    keys_by_table = {
        RESOURCES: F.col("res_id"),
        USAGE_LOG: F.col("log_id"),
        REORDERS: F.col("order_id"),
    }
    return case_when(F.col("table_name"), keys_by_table).cast("string")


def parse_record_id() -> Column:
    """Parse ``record_id`` as a bigint, returning null unless it is a canonical integer string."""
    parsed_id = F.col("record_id").try_cast("bigint")
    return F.when(parsed_id.cast("string") == F.col("record_id"), parsed_id)


def build_audit_entries(changes: DataFrame, **overrides: Column) -> DataFrame:
    """Add the audit entry columns to ``changes``. ``overrides`` replace the default values."""
    defaults = {
        "operation_type": F.col("op"),
        "operation_date": F.col("ts"),
        "record_id": record_id(),
        "status": F.lit(rules.SUCCESS),
        **dict.fromkeys((*IMAGE_COLUMNS, "error_message"), F.lit(None).cast("string")),
    }
    return changes.withColumns({**defaults, **overrides})


def success_entries(changes: DataFrame) -> DataFrame:
    """Build entries for applied changes: row images for resources and usage, a message for orders."""
    return build_audit_entries(
        changes,
        old_values=_serialize_row_image("old_row"),
        new_values=_serialize_row_image("new_row"),
        error_message=_describe_order_change(),
    )


def union_with_step_order(
    *entry_dfs: DataFrame, order: Sequence[str] = EVENT_ORDER_COLUMNS
) -> DataFrame:
    """Union audit entries, adding a ``step`` that sorts one event's entries in argument order."""
    return union_all(
        *(
            df.select(*order, F.lit(step).alias("step"), *ENTRY_COLUMNS)
            for step, df in enumerate(entry_dfs)
        )
    )


def capture(row_changes: DataFrame, holidays: DataFrame) -> DataFrame:
    """Build an audit entry for each captured change.

    ``broken_rules`` lists any validation failures that exclude the entry from the audit log.
    """
    changes = with_restriction(
        nullify_empty_strings(deduplicate(row_changes)), holidays
    )
    is_denied = (F.col("table_name") == RESOURCES) & F.col("restriction").isNotNull()
    entries = success_entries(changes).withColumns(
        {
            "status": F.when(is_denied, rules.DENIED).otherwise(rules.SUCCESS),
            "error_message": F.when(is_denied, format_denial_reason()).otherwise(
                F.col("error_message")
            ),
        }
    )
    length_rules = [
        integrity.build_max_length_rule(column, width)
        for column, width in SESSION_COLUMN_WIDTHS.items()
    ]
    violated_rules = integrity.broken_rules(
        [*integrity.get_row_rules("audit_log"), *length_rules]
    )
    return entries.select(
        *EVENT_ORDER_COLUMNS, *ENTRY_COLUMNS, violated_rules.alias("broken_rules")
    )


def find_unaudited_inserts(
    reorders: DataFrame, usage: DataFrame, audit_log: DataFrame, as_of: datetime
) -> DataFrame:
    """Return stored rows that have no successful audit entry, as inserts timestamped ``as_of``."""

    def build_inserts(
        df: DataFrame, table: str, key: str, fields: Sequence[str]
    ) -> DataFrame:
        is_table_success = (F.col("table_name") == table) & (
            F.col("status") == rules.SUCCESS
        )
        audited_ids = (
            audit_log.where(is_table_success)
            .select(parse_record_id().alias(key))
            .dropna()
            .distinct()
        )
        unaudited = df.select(key, "res_id", *fields).join(
            audited_ids, key, "left_anti"
        )
        backfill_df = unaudited.withColumns(
            {"ts": timestamp_literal(as_of), "caller": F.lit(rules.BACKFILL_USER)}
        )
        return to_row_changes(
            backfill_df, table, INSERT, new=dict(zip(fields, fields)), user="caller"
        )

    return union_all(
        build_inserts(reorders, REORDERS, "order_id", ["quantity"]),
        build_inserts(
            usage, USAGE_LOG, "log_id", ["date_used", "quantity_used", "department"]
        ),
    )
