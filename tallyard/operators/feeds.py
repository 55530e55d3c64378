"""Helpers for request feeds and change data capture (CDC) feeds."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyard import rules
from tallyard.functions.text import blank_to_null, build_struct
from tallyard.sources.schemas import FEED_SCHEMAS, ROW_IMAGE_SCHEMA, typed_null

# Requests are applied in event-time order, with ties broken by arrival sequence.
EVENT_ORDER_COLUMNS = ("ts", "seq")


def deduplicate(feed: DataFrame) -> DataFrame:
    """Drop redelivered rows, keeping one per ``seq``."""
    return feed.dropDuplicates(["seq"])


def nullify_empty_strings(df: DataFrame, condition: Column | bool = True) -> DataFrame:
    """Replace empty strings with null in the rows matching ``condition`` (all by default)."""
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    empty_string = F.when(F.lit(condition), "")
    return df.withColumns(
        {name: F.nullif(name, empty_string) for name in string_columns}
    )


def filter_table_changes(row_changes: DataFrame, *tables: str) -> DataFrame:
    """Return the inserts, updates and deletes for the given tables, without deduplicating."""
    return row_changes.where(
        F.col("table_name").isin(*tables) & F.col("op").isin(*rules.ROW_OPERATIONS)
    )


def to_row_changes(
    requests: DataFrame,
    table: str,
    op: str,
    old: Mapping[str, str] | None = None,
    new: Mapping[str, str] | None = None,
    user: str | None = None,
) -> DataFrame:
    """Convert requests to row changes so they go through the usual restriction checks and audit.

    ``old`` and ``new`` map the fields of the before and after images to request columns, and
    ``user`` names the column that identifies the caller.
    """

    def build_row_image(field_mapping: Mapping[str, str] | None) -> Column:
        if field_mapping is None:
            return F.lit(None).cast(ROW_IMAGE_SCHEMA)
        values = {
            field.name: (
                F.col(field_mapping[field.name])
                if field.name in field_mapping
                else typed_null(field)
            )
            for field in ROW_IMAGE_SCHEMA
        }
        return build_struct(**values)

    caller = blank_to_null(F.col(user)) if user else F.lit(None)
    change_columns = {
        "table_name": F.lit(table),
        "op": F.lit(op),
        "old_row": build_row_image(old),
        "new_row": build_row_image(new),
        "user_name": F.coalesce(caller, F.lit(rules.SYSTEM_USER)),
    }
    present_names = {*requests.columns, *change_columns}
    null_columns = {
        field.name: typed_null(field)
        for field in FEED_SCHEMAS["row_changes"]
        if field.name not in present_names
    }
    return requests.withColumns({**change_columns, **null_columns})
